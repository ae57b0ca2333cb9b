"""Results that must stay complete where a column or table has little to offer; rows are made up for the tests."""

from quarry.plans import screen_time_jobs
from quarry.sources.sinks import write_lines


def screen_time(spark, folder, rows):
    schema = "individual_id long, actual_average_screen_time double, perceived_average_screen_time double"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/screen_time.parquet")
    return str(folder)


def test_column_without_observed_values_keeps_its_row(spark, tmp_path):
    folder = screen_time(spark, tmp_path, [(1, 2.0, -1.0), (2, 4.0, -1.0)])
    rows = {r.column_name: r for r in screen_time_jobs.approx_iqr_fences_query(spark, folder).collect()}
    missing = rows["perceived_average_screen_time"]
    assert len(rows) == 2 and (missing.n, missing.q1, missing.outliers) == (0, None, 0)


def test_fill_values_are_known_when_nothing_is_missing(spark, tmp_path):
    folder = screen_time(spark, tmp_path, [(1, 2.0, 1.0), (2, 3.0, 1.0), (3, 7.0, 1.0)])
    rows = {r.method: r.fill_value for r in screen_time_jobs.screen_time_imputation_study_query(spark, folder).collect()}
    assert rows == {"median": 3.0, "mean": 4.0, "random": None}


def test_single_row_is_counted_in_the_missingness_table(spark, tmp_path):
    folder = screen_time(spark, tmp_path, [(1, 2.0, -1.0)])
    row = screen_time_jobs.missingness_mechanism_test_query(spark, folder).first()
    assert (row.missing_high, row.missing_low, row.observed_high, row.observed_low) == (0, 1, 0, 0)


def test_single_file_keeps_its_order(spark, tmp_path):
    rows = spark.range(1000).selectExpr("id", "CAST(id AS string) AS value").repartition(7, "value")
    write_lines(rows, str(tmp_path / "out"), single_file=True, order_by="id")
    (file,) = (tmp_path / "out").glob("part-*")
    assert file.read_text().split() == [str(i) for i in range(1000)]
