"""Screen-time missing-data study.

``-1`` marks a missing value.  The jobs count the marker, profile observed
values (quartiles, IQR fences and outliers, skewness, histograms), fill the
gaps three ways, test each fill against a benchmark normal sample and test
whether perceived time goes missing more often for heavy users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.hypothesis import chi_square_2x2, pooled_t_test
from quarry.operators.impute import fill_statistics, impute_three_ways, random_fill_moments
from quarry.operators.profile import (
    approx_iqr_fences,
    at_or_above_threshold,
    drop_sentinel,
    equal_width_histogram,
    histogram_on_ranges,
    iqr_fences,
    long_values,
    outside_fences,
    sentinel_counts,
    sigma_threshold,
    skewness_profile,
)
from quarry.sources.tables import read_table

SENTINEL = -1.0
ACTUAL = "actual_average_screen_time"
PERCEIVED = "perceived_average_screen_time"
COLUMNS = [ACTUAL, PERCEIVED]
# Benchmark population the fills are tested against: normal, mean 3.85 h, deviation 1.25 h.
BENCHMARK_MEAN = 3.85
BENCHMARK_SD = 1.25
# Draws of donors whose effect on the t-test is compared.
FILL_SEEDS = 20


def screen_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "screen_time").select("individual_id", ACTUAL, PERCEIVED)


def observed_long(df: DataFrame) -> DataFrame:
    """``(individual_id, column_name, value)`` of observed values of both columns."""
    return drop_sentinel(long_values(df, ["individual_id"], COLUMNS), "value", SENTINEL)


def sentinel_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentinel_counts(screen_time(spark, data_dir), COLUMNS, SENTINEL)


def iqr_outliers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    values = observed_long(screen_time(spark, data_dir))
    fences = iqr_fences(values, ["column_name"])
    return outside_fences(values, fences, ["column_name"]).select("column_name", "individual_id", "value", "low", "high")


def skewness_profile_query(spark: SparkSession, data_dir: str) -> DataFrame:
    values = observed_long(screen_time(spark, data_dir))
    names = screen_time(spark, data_dir).sparkSession.createDataFrame([(c,) for c in COLUMNS], "column_name string")
    prof = skewness_profile(values, ["column_name"])
    # A column with no observed value still gets its row (n = 0, NULL skewness).
    return names.join(prof, "column_name", "left").select(
        "column_name", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "skewness", "label5", "label4"
    )


def approx_iqr_fences_query(spark: SparkSession, data_dir: str) -> DataFrame:
    values = observed_long(screen_time(spark, data_dir))
    fences = approx_iqr_fences(values, ["column_name"])
    outliers = outside_fences(values, fences, ["column_name"]).groupBy("column_name").agg(F.count(F.lit(1)).alias("outliers"))
    # A column with no observed value still gets its row (n = 0, NULL quartiles).
    names = spark.createDataFrame([(c,) for c in COLUMNS], "column_name string")
    return names.join(fences, "column_name", "left").join(outliers, "column_name", "left").select(
        "column_name", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "q1", "q3", "low", "high", F.coalesce("outliers", F.lit(0)).cast("long").alias("outliers")
    )


def impute_screen_time_query(spark: SparkSession, data_dir: str) -> DataFrame:
    filled = impute_three_ways(screen_time(spark, data_dir).select("individual_id", ACTUAL), "individual_id", ACTUAL, SENTINEL)
    return filled.select("individual_id", F.col(ACTUAL).alias("actual"), "filled_median", "filled_mean", "filled_random")


def _filled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(series, value)``: observed actual values and the three filled columns."""
    df = screen_time(spark, data_dir)
    filled = impute_three_ways(df.select("individual_id", ACTUAL), "individual_id", ACTUAL, SENTINEL)
    fills = filled.select(
        F.col("filled_median").alias("median"), F.col("filled_mean").alias("mean"), F.col("filled_random").alias("random")
    ).unpivot([], ["median", "mean", "random"], "series", "value")
    observed = drop_sentinel(df.select(F.col(ACTUAL).alias("value")), "value", SENTINEL).select(F.lit("observed").alias("series"), "value")
    return observed.unionByName(fills.select("series", "value")).where(F.col("value").isNotNull())


def imputation_histograms_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed and filled series on 30 bins over their common range.

    Every fill is an observed value, the observed median or the observed mean,
    so the common range is the observed range (widened to the mean), taken
    from the observed rows alone; the filled series are built once, for the
    bin counts.  A series
    with no values (nothing observed) is left out.
    """
    df = screen_time(spark, data_dir)
    series = _filled_series(spark, data_dir)
    observed = drop_sentinel(df.select(F.col(ACTUAL).alias("value")), "value", SENTINEL).where(F.col("value").isNotNull())
    # The mean of equal values can round an ulp outside them, so it joins the range.
    stats = observed.agg(F.min("value").alias("_min"), F.max("value").alias("_max"), F.avg("value").alias("_mean"))
    ranges = stats.where(F.col("_min").isNotNull()).select(
        F.least("_min", "_mean").alias("_lo"), F.greatest("_max", "_mean").alias("_hi")
    )
    names = spark.createDataFrame([(s,) for s in ("observed", "median", "mean", "random")], "series string")
    return histogram_on_ranges(series, ["series"], 30, ranges, names).select("series", "bin", "lower", "upper", "n")


def value_histogram_query(spark: SparkSession, data_dir: str) -> DataFrame:
    values = long_values(screen_time(spark, data_dir), ["individual_id"], COLUMNS)
    return equal_width_histogram(values, ["column_name"], 50)


def high_usage_users_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold from every row, the -1 markers included as numbers."""
    df = screen_time(spark, data_dir)
    threshold = sigma_threshold(df, ACTUAL)
    return at_or_above_threshold(df, ACTUAL, threshold).select("individual_id", F.col(ACTUAL).alias("actual"), "threshold")


def missingness_mechanism_test_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Is perceived time missing more often for heavy users?  MNAR if p < 0.05, else MAR."""
    rows = drop_sentinel(screen_time(spark, data_dir), ACTUAL, SENTINEL)
    threshold = sigma_threshold(rows, ACTUAL)
    tagged = rows.crossJoin(F.broadcast(threshold)).select(
        (F.col(PERCEIVED) == SENTINEL).alias("missing"), F.coalesce(F.col(ACTUAL) >= F.col("threshold"), F.lit(False)).alias("high")
    )
    cells = tagged.agg(
        F.count_if(F.col("missing") & F.col("high")).alias("a"),
        F.count_if(F.col("missing") & ~F.col("high")).alias("b"),
        F.count_if(~F.col("missing") & F.col("high")).alias("c"),
        F.count_if(~F.col("missing") & ~F.col("high")).alias("d"),
    )
    tested = chi_square_2x2(cells)
    return tested.select(
        F.col("a").alias("missing_high"),
        F.col("b").alias("missing_low"),
        F.col("c").alias("observed_high"),
        F.col("d").alias("observed_low"),
        "statistic",
        "dof",
        "p_value",
        F.when(F.col("p_value") < 0.05, "MNAR").otherwise("MAR").alias("verdict"),
    )


def imputation_t_tests(filled: DataFrame) -> DataFrame:
    """t-test of each filled column against a benchmark sample of the same size.

    The benchmark has mean exactly ``BENCHMARK_MEAN`` and sample deviation exactly
    ``BENCHMARK_SD``, which is all a pooled t-test needs from it.
    """
    long = filled.select("filled_median", "filled_mean", "filled_random").unpivot(
        [], ["filled_median", "filled_mean", "filled_random"], "_col", "value"
    )
    moments = long.groupBy("_col").agg(F.count("value").alias("n"), F.avg("value").alias("mean"), F.var_samp("value").alias("var"))
    bench = moments.select("_col", "n", F.lit(BENCHMARK_MEAN).alias("mean"), F.lit(BENCHMARK_SD ** 2).alias("var"))
    tested = pooled_t_test(moments, bench, ["_col"])
    return tested.select(F.regexp_replace("_col", "^filled_", "").alias("method"), "t_statistic", "p_value")


def screen_time_imputation_study_query(spark: SparkSession, data_dir: str) -> DataFrame:
    df = screen_time(spark, data_dir)
    filled = impute_three_ways(df.select("individual_id", ACTUAL), "individual_id", ACTUAL, SENTINEL)
    tests = imputation_t_tests(filled)
    # From the observed values, so that they are known even if nothing had to be filled.
    fill_values = fill_statistics(df, ACTUAL, SENTINEL).select(F.col("_median").alias("median"), F.col("_mean").alias("mean"))
    values = fill_values.unpivot([], ["median", "mean"], "method", "fill_value")
    order = F.when(F.col("method") == "median", 0).when(F.col("method") == "mean", 1).otherwise(2)
    out = tests.join(values, "method", "left").withColumn("_order", order)
    # One row per fill method, so this window is over three rows.
    first = F.row_number().over(Window.orderBy(F.col("p_value").desc_nulls_last(), "_order")) == 1
    return out.select("method", "fill_value", "t_statistic", "p_value", first.alias("best"))


def random_fill_tests(df: DataFrame, seeds: int = FILL_SEEDS) -> DataFrame:
    """t-test of the donor-filled column against the benchmark, for every seed of the draw."""
    moments = random_fill_moments(df, "individual_id", ACTUAL, seeds, SENTINEL)
    bench = moments.select("seed", "n", F.lit(BENCHMARK_MEAN).alias("mean"), F.lit(BENCHMARK_SD ** 2).alias("var"))
    tested = pooled_t_test(moments.where("n > 1"), bench, ["seed"])
    means = moments.select("seed", F.col("mean").alias("filled_mean"))
    return means.join(tested, "seed", "left").select("seed", "filled_mean", "t_statistic", "p_value")


def p_value_spread(tests: DataFrame) -> DataFrame:
    """One row ``lowest, median, highest``: how far the p-value depends on the draw."""
    return tests.agg(F.min("p_value").alias("lowest"), F.median("p_value").alias("median"), F.max("p_value").alias("highest"))


def screen_time_random_fill_test_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return random_fill_tests(screen_time(spark, data_dir))


def screen_time_profile(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The study's profile of observed actual time: sentinels, quartiles, fences, outliers, skewness."""
    df = screen_time(spark, data_dir)
    values = observed_long(df).where(F.col("column_name") == ACTUAL)
    fences = iqr_fences(values, ["column_name"])
    return {
        "sentinels": sentinel_counts(df, [ACTUAL], SENTINEL),
        "fences": fences,
        # A row even if nothing lies outside.
        "outliers": outside_fences(values, fences, ["column_name"]).agg(F.count(F.lit(1)).alias("count")).select(F.lit(ACTUAL).alias("column_name"), "count"),
        "skewness": skewness_profile(values, ["column_name"]),
    }


# Reference SQL (DuckDB).
SENTINEL_COUNTS_SQL = """
SELECT 'actual_average_screen_time' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE actual_average_screen_time = -1)::BIGINT AS missing,
  count(*) FILTER (WHERE actual_average_screen_time <> -1)::BIGINT AS observed FROM screen_time
UNION ALL
SELECT 'perceived_average_screen_time', count(*)::BIGINT,
  count(*) FILTER (WHERE perceived_average_screen_time = -1)::BIGINT,
  count(*) FILTER (WHERE perceived_average_screen_time <> -1)::BIGINT FROM screen_time
"""

_OBSERVED_LONG_SQL = """
SELECT individual_id, 'actual_average_screen_time' AS column_name, actual_average_screen_time AS value
FROM screen_time WHERE actual_average_screen_time <> -1
UNION ALL
SELECT individual_id, 'perceived_average_screen_time', perceived_average_screen_time
FROM screen_time WHERE perceived_average_screen_time <> -1
"""

IQR_OUTLIERS_SQL = f"""
WITH v AS ({_OBSERVED_LONG_SQL}),
q AS (SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM v GROUP BY column_name),
f AS (SELECT column_name, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high FROM q)
SELECT v.column_name, v.individual_id, v.value, f.low, f.high
FROM v JOIN f USING (column_name) WHERE v.value < f.low OR v.value > f.high
"""

SKEWNESS_PROFILE_SQL = f"""
WITH v AS ({_OBSERVED_LONG_SQL}),
c(column_name) AS (VALUES ('actual_average_screen_time'), ('perceived_average_screen_time')),
s AS (SELECT column_name, count(*)::BIGINT AS n,
        CASE WHEN count(*) < 3 THEN NULL WHEN var_pop(value) = 0 THEN 0.0 ELSE skewness(value) END AS skewness
      FROM v GROUP BY column_name)
SELECT c.column_name, coalesce(s.n, 0)::BIGINT AS n, s.skewness,
  CASE WHEN s.skewness < -1 THEN 'highly left' WHEN s.skewness < -0.5 THEN 'moderately left'
       WHEN s.skewness <= 0.5 THEN 'symmetric' WHEN s.skewness <= 1 THEN 'moderately right'
       WHEN s.skewness > 1 THEN 'highly right' END AS label5,
  CASE WHEN s.skewness < -1 THEN 'highly left' WHEN s.skewness < 0 THEN 'moderately left'
       WHEN s.skewness <= 1 THEN 'moderately right' WHEN s.skewness > 1 THEN 'highly right' END AS label4
FROM c LEFT JOIN s USING (column_name)
"""

IMPUTE_SCREEN_TIME_SQL = """
WITH o AS (SELECT individual_id, actual_average_screen_time AS v,
             row_number() OVER (ORDER BY individual_id) - 1 AS pos
           FROM screen_time WHERE actual_average_screen_time <> -1),
s AS (SELECT median(v) AS med, avg(v) AS mean, count(*) AS d FROM o)
SELECT t.individual_id, t.actual_average_screen_time AS actual,
  CASE WHEN t.actual_average_screen_time = -1 THEN s.med ELSE t.actual_average_screen_time END AS filled_median,
  CASE WHEN t.actual_average_screen_time = -1 THEN s.mean ELSE t.actual_average_screen_time END AS filled_mean,
  CASE WHEN t.actual_average_screen_time = -1 THEN o.v ELSE t.actual_average_screen_time END AS filled_random
FROM screen_time t CROSS JOIN s
LEFT JOIN o ON t.actual_average_screen_time = -1 AND o.pos = t.individual_id % s.d
"""

HIGH_USAGE_USERS_SQL = """
WITH s AS (SELECT avg(actual_average_screen_time) + stddev_samp(actual_average_screen_time) AS threshold FROM screen_time)
SELECT individual_id, actual_average_screen_time AS actual, threshold
FROM screen_time CROSS JOIN s WHERE actual_average_screen_time >= threshold
"""
