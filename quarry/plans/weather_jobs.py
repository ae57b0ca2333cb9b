"""Weather station study: monthly, annual and seasonal mean temperatures in
Fahrenheit, their summary statistics, and the first year above 55 °F."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.calendar import parse_time
from quarry.operators.climate import (
    annual_means,
    describe,
    fahrenheit_readings,
    first_year_above,
    monthly_means,
    seasonal_pivot,
    warming_trend,
)
from quarry.sources.tables import read_header_csv, read_table


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return fahrenheit_readings(read_table(spark, data_dir, "weather_readings"))


def monthly_mean_temperature_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_means(readings(spark, data_dir))


def annual_mean_temperature_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return annual_means(readings(spark, data_dir))


def first_year_above_55_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_year_above(annual_means(readings(spark, data_dir)), 55.0)


def seasonal_pivot_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonal_pivot(readings(spark, data_dir))


def describe_monthly_means_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe(monthly_means(readings(spark, data_dir)), ["station_id"], "mean_f")


def station_warming_trend_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast each station warms, in °F per decade, without the seasons."""
    return warming_trend(monthly_means(readings(spark, data_dir)))


def climate_summary(r: DataFrame) -> DataFrame:
    """Per station and year: annual and seasonal means, and the first year above 55 °F."""
    annual = annual_means(r)
    seasons = seasonal_pivot(r)
    first = first_year_above(annual, 55.0).select("station_id", F.col("year").alias("_first_year"))
    return (
        annual.join(seasons, ["station_id", "year"])
        .join(first, "station_id", "left")
        .select(
            "station_id",
            "year",
            F.col("mean_f").alias("annual_f"),
            F.col("Winter").alias("winter_f"),
            F.col("Spring").alias("spring_f"),
            F.col("Summer").alias("summer_f"),
            F.col("Fall").alias("fall_f"),
            F.coalesce(F.col("year") == F.col("_first_year"), F.lit(False)).alias("first_above_55"),
        )
    )


def weather_climate_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate_summary(readings(spark, data_dir))


def run_weather_study(spark: SparkSession, csv_path: str) -> dict[str, DataFrame]:
    """Read a header CSV of station reports, parse times without zone, return every table."""
    raw = read_header_csv(spark, csv_path).select(
        F.col("station_id").cast("long").alias("station_id"),
        parse_time(F.col("time")).alias("time"),
        F.col("Ktemp").cast("double").alias("Ktemp"),
    )
    r = fahrenheit_readings(raw).cache()
    monthly = monthly_means(r)
    return {
        "monthly": monthly,
        "describe": describe(monthly, ["station_id"], "mean_f"),
        "summary": climate_summary(r),
    }


# Reference SQL (DuckDB).
_F_SQL = """
SELECT station_id, year(time) AS year, month(time) AS month,
  CASE WHEN month(time) IN (12, 1, 2) THEN 'Winter' WHEN month(time) IN (3, 4, 5) THEN 'Spring'
       WHEN month(time) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season,
  (Ktemp - 273.15) * 9 / 5 + 32 AS f
FROM (SELECT DISTINCT station_id, time, Ktemp FROM weather_readings) WHERE Ktemp IS NOT NULL
"""

MONTHLY_MEAN_TEMPERATURE_SQL = f"""
SELECT station_id, year::INTEGER AS year, month::INTEGER AS month, avg(f) AS mean_f, count(*)::BIGINT AS readings
FROM ({_F_SQL}) GROUP BY ALL
"""

ANNUAL_MEAN_TEMPERATURE_SQL = f"""
SELECT station_id, year::INTEGER AS year, avg(f) AS mean_f, count(*)::BIGINT AS readings FROM ({_F_SQL}) GROUP BY ALL
"""

FIRST_YEAR_ABOVE_55_SQL = f"""
SELECT station_id, arg_min(year, year)::INTEGER AS year, arg_min(mean_f, year) AS mean_f
FROM ({ANNUAL_MEAN_TEMPERATURE_SQL}) WHERE mean_f > 55 GROUP BY station_id
"""

SEASONAL_PIVOT_SQL = f"""
SELECT station_id, year::INTEGER AS year,
  avg(f) FILTER (WHERE season = 'Winter') AS Winter, avg(f) FILTER (WHERE season = 'Spring') AS Spring,
  avg(f) FILTER (WHERE season = 'Summer') AS Summer, avg(f) FILTER (WHERE season = 'Fall') AS Fall
FROM ({_F_SQL}) GROUP BY ALL
"""

DESCRIBE_MONTHLY_MEANS_SQL = f"""
SELECT station_id, count(*)::BIGINT AS count, avg(mean_f) AS mean, stddev_samp(mean_f) AS std, min(mean_f) AS min,
  quantile_cont(mean_f, 0.25) AS p25, quantile_cont(mean_f, 0.5) AS p50, quantile_cont(mean_f, 0.75) AS p75, max(mean_f) AS max
FROM ({MONTHLY_MEAN_TEMPERATURE_SQL}) GROUP BY station_id
"""

WEATHER_CLIMATE_SUMMARY_SQL = f"""
WITH a AS ({ANNUAL_MEAN_TEMPERATURE_SQL}), s AS ({SEASONAL_PIVOT_SQL}), fy AS ({FIRST_YEAR_ABOVE_55_SQL})
SELECT a.station_id, a.year, a.mean_f AS annual_f, s.Winter AS winter_f, s.Spring AS spring_f,
  s.Summer AS summer_f, s.Fall AS fall_f, coalesce(a.year = fy.year, false) AS first_above_55
FROM a JOIN s USING (station_id, year) LEFT JOIN fy ON a.station_id = fy.station_id
"""
