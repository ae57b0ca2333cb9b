"""Calendar aggregates of temperature readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.calendar import SEASONS, kelvin_to_fahrenheit, season
from quarry.operators.ordering import exact_quantiles


def fahrenheit_readings(raw: DataFrame, station: str = "station_id", time: str = "time", kelvin: str = "Ktemp") -> DataFrame:
    """Distinct reports with a temperature, as ``(station_id, year, month, season, f)``.

    Exact repeated reports count once; re-reports of an hour with another
    value are separate readings.
    """
    distinct = raw.select(station, time, kelvin).dropDuplicates()
    return distinct.where(F.col(kelvin).isNotNull()).select(
        F.col(station).alias("station_id"),
        F.year(time).alias("year"),
        F.month(time).alias("month"),
        season(F.month(time)).alias("season"),
        kelvin_to_fahrenheit(F.col(kelvin)).alias("f"),
    )


def monthly_means(readings: DataFrame) -> DataFrame:
    return readings.groupBy("station_id", "year", "month").agg(
        F.avg("f").alias("mean_f"), F.count(F.lit(1)).alias("readings")
    )


def annual_means(readings: DataFrame) -> DataFrame:
    """Mean of all readings of a year (not the mean of monthly means)."""
    return readings.groupBy("station_id", "year").agg(F.avg("f").alias("mean_f"), F.count(F.lit(1)).alias("readings"))


def first_year_above(annual: DataFrame, limit: float = 55.0) -> DataFrame:
    """Per station, the earliest year whose annual mean is strictly above ``limit``."""
    first = annual.where(F.col("mean_f") > limit).groupBy("station_id").agg(
        F.min(F.struct("year", "mean_f")).alias("_first")
    )
    return first.select("station_id", F.col("_first.year").alias("year"), F.col("_first.mean_f").alias("mean_f"))


def seasonal_pivot(readings: DataFrame) -> DataFrame:
    """Year-by-season mean table; December stays in its own calendar year."""
    return readings.groupBy("station_id", "year").pivot("season", list(SEASONS)).agg(F.avg("f"))


def describe(values: DataFrame, keys: list[str], value_col: str) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max per key."""
    basic = values.groupBy(*keys).agg(
        F.count(value_col).alias("count"),
        F.avg(value_col).alias("mean"),
        F.stddev_samp(value_col).alias("std"),
        F.min(value_col).alias("min"),
        F.max(value_col).alias("max"),
    )
    q = exact_quantiles(values, keys, value_col, [0.25, 0.5, 0.75], ["p25", "p50", "p75"]).drop("n")
    return basic.join(q, keys).select(*keys, "count", "mean", "std", "min", "p25", "p50", "p75", "max")


def warming_trend(monthly: DataFrame) -> DataFrame:
    """``(station_id, months, trend_f_per_decade)`` from monthly means.

    Each month counts by its distance from the station's average for that calendar month, so
    neither the seasons nor uneven reporting bend the line; one month alone gives no trend.
    """
    usual = monthly.groupBy("station_id", "month").agg(F.avg("mean_f").alias("_usual"))
    years = F.col("year") + (F.col("month") - 1) / 12
    slope = F.regr_slope(F.col("mean_f") - F.col("_usual"), years)
    return monthly.join(usual, ["station_id", "month"]).groupBy("station_id").agg(
        F.count(F.lit(1)).alias("months"), F.when(F.count(F.lit(1)) > 1, slope * 10).alias("trend_f_per_decade")
    )
