"""Readers keep file positions whatever the input splits."""

import datetime as dt

from pyspark.sql import functions as F

from quarry.functions.calendar import parse_time
from quarry.operators.ordering import zip_with_index
from quarry.plans.weather_jobs import run_weather_study
from quarry.sources.tables import read_catalog, read_header_csv


def test_catalog_ids_are_line_positions_across_splits(spark, tmp_path):
    # Made-up business names, some with commas, quotes, accents and blanks.
    names = [f'Cafe "{i}", Ünïon  ' if i % 7 == 0 else f"shop {i}" for i in range(3000)]
    path = tmp_path / "names.txt"
    path.write_text("\n".join(names) + "\n", encoding="utf-8")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_catalog(spark, str(path))
        assert got.rdd.getNumPartitions() > 1
        rows = {r.business_id: r.name for r in got.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert rows == dict(enumerate(names))


def test_zip_with_index_after_a_shuffle_is_contiguous(spark):
    df = spark.range(0, 5000, 1, 7).select((F.col("id") * 3 % 1000).alias("v")).distinct()
    got = zip_with_index(df, "pos").collect()
    assert sorted(r.pos for r in got) == list(range(len(got)))
    assert len({r.v for r in got}) == len(got) == 1000


def test_quoted_cells_keep_commas_and_quotes(spark, tmp_path):
    (tmp_path / "a.csv").write_text('name,reviews\n"Left, ""Right""","12,345"\nplain,7\n')
    rows = [tuple(r) for r in read_header_csv(spark, str(tmp_path / "a.csv"), "name string, reviews string").collect()]
    assert rows == [('Left, "Right"', "12,345"), ("plain", "7")]


def test_report_times_have_no_zone(spark):
    df = spark.createDataFrame([("1990-02-03 04:00:00", "03.02.1990 04")], "a string, b string")
    row = df.select(parse_time(F.col("a")).alias("a"), parse_time(F.col("b"), "dd.MM.yyyy HH").alias("b")).first()
    assert row.a == row.b == dt.datetime(1990, 2, 3, 4)


def test_weather_study_reads_a_csv_report(spark, tmp_path):
    # Made-up reports: one station, 59 °F in January and 50 °F in July 1990, 41 °F in December 1991.
    (tmp_path / "w.csv").write_text(
        "station_id,time,Ktemp\n1,1990-01-05 00:00:00,288.15\n1,1990-07-05 00:00:00,283.15\n1,1991-12-05 00:00:00,278.15\n"
    )
    tables = run_weather_study(spark, str(tmp_path / "w.csv"))
    summary = {r.year: (round(r.annual_f, 6), r.winter_f and round(r.winter_f, 6), r.first_above_55) for r in tables["summary"].collect()}
    assert summary == {1990: (54.5, 59, False), 1991: (41, 41, False)}
    assert sorted((r.year, r.month, round(r.mean_f, 6)) for r in tables["monthly"].collect()) == [(1990, 1, 59), (1990, 7, 50), (1991, 12, 41)]
