"""Sensor and weather jobs against DuckDB and the worked examples."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators.climate import warming_trend
from quarry.operators.series import gap_fill, hold_out_errors, missing_stretches
from quarry.plans import sensor_jobs as sj
from quarry.plans import weather_jobs as wj
from tests.helpers import assert_same_rows, duckdb_rows


@pytest.mark.parametrize(
    "query,sql,key",
    [
        (sj.low_battery_location_loss_query, sj.LOW_BATTERY_LOCATION_LOSS_SQL, ["uuid"]),
        (sj.sensor_location_study_query, sj.SENSOR_LOCATION_STUDY_SQL, ["uuid"]),
        (sj.sensor_null_counts_query, sj.SENSOR_NULL_COUNTS_SQL, ["uuid"]),
        (sj.device_reading_counts_query, sj.DEVICE_READING_COUNTS_SQL, ["uuid"]),
        (sj.location_gap_fill_query, sj.LOCATION_GAP_FILL_SQL, ["uuid", "seq"]),
        (sj.gap_fill_accuracy_query, sj.GAP_FILL_ACCURACY_SQL, ["coordinate", "method"]),
        (sj.location_outages_query, sj.LOCATION_OUTAGES_SQL, ["uuid", "first_seq"]),
    ],
)
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_sensor_queries_match_sql(spark, request, folder, query, sql, key):
    path = request.getfixturevalue(folder)
    assert_same_rows(query(spark, path), duckdb_rows(sql, path, ["sensor_readings"]), key, tol=1e-9)


@pytest.mark.parametrize(
    "query,sql,key",
    [
        (wj.monthly_mean_temperature_query, wj.MONTHLY_MEAN_TEMPERATURE_SQL, ["station_id", "year", "month"]),
        (wj.annual_mean_temperature_query, wj.ANNUAL_MEAN_TEMPERATURE_SQL, ["station_id", "year"]),
        (wj.first_year_above_55_query, wj.FIRST_YEAR_ABOVE_55_SQL, ["station_id"]),
        (wj.seasonal_pivot_query, wj.SEASONAL_PIVOT_SQL, ["station_id", "year"]),
        (wj.describe_monthly_means_query, wj.DESCRIBE_MONTHLY_MEANS_SQL, ["station_id"]),
        (wj.weather_climate_summary_query, wj.WEATHER_CLIMATE_SUMMARY_SQL, ["station_id", "year"]),
    ],
)
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_weather_queries_match_sql(spark, request, folder, query, sql, key):
    path = request.getfixturevalue(folder)
    assert_same_rows(query(spark, path), duckdb_rows(sql, path, ["weather_readings"]), key, tol=1e-9)


@pytest.mark.parametrize("block", [2, 3, 1000])
def test_gap_fill_worked_example(spark, block):
    vals = [None, 1.0, None, None, 7.0, None, None]
    rows = [("d", i * 3 + 10, v) for i, v in enumerate(vals)] + [("e", 1, None), ("e", 2, 4.0)]
    df = spark.createDataFrame(rows, "uuid string, seq long, lat double").repartition(3)
    got = {(r.uuid, r.seq): r for r in gap_fill(df, ["uuid"], "seq", ["lat"], ["lat"], block=block).collect()}
    d = [got[("d", i * 3 + 10)] for i in range(7)]
    assert [r.lat_ffill for r in d] == [None, 1, 1, 1, 7, 7, 7]
    assert [r.lat_bfill for r in d] == [1, 1, 7, 7, 7, None, None]
    assert [r.lat_interp for r in d] == [None, 1, 3, 5, 7, 7, 7]
    assert got[("e", 1)].lat_ffill is None and got[("e", 1)].lat_bfill == 4.0


@pytest.mark.parametrize("block", [1, 2, 1000])
def test_only_enclosed_values_are_judged(spark, block):
    rows = [("d", i, v) for i, v in enumerate([1.0, None, 4.0, 5.0])] + [("e", 0, 9.0)]
    df = spark.createDataFrame(rows, "uuid string, seq long, lat double").withColumn("lon", F.lit(None).cast("double"))
    got = {(r.value_col, r.method): (r.readings, r.mean_abs_error) for r in hold_out_errors(df, ["uuid"], "seq", ["lat", "lon"], block).collect()}
    assert got["lat", "ffill"] == (1, 3.0) and got["lat", "bfill"] == (1, 1.0)
    assert got["lat", "interp"] == (1, pytest.approx(1 / 3))
    assert [got["lon", m] for m in ("ffill", "bfill", "interp")] == [(0, None)] * 3


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_stretches_cross_blocks(spark, block):
    rows = [("d", s, s * 10, v) for s, v in ((1, None), (2, 5.0), (4, None), (7, None))] + [("e", 3, 30, 1.0)]
    df = spark.createDataFrame(rows, "uuid string, seq long, t long, lat double")
    got = missing_stretches(df, ["uuid"], "seq", "lat", "t", F.col("t") > 40, block).collect()
    assert sorted(tuple(r) for r in got) == [("d", 1, 10, 20, 1, 0), ("d", 4, 40, None, 2, 1)]


def test_sensor_study_writes_filled_series(spark, odd, tmp_path):
    report = sj.run_sensor_location_study(spark, f"{odd}/sensor_readings.parquet", str(tmp_path / "filled"))
    assert_same_rows(report, duckdb_rows(sj.SENSOR_LOCATION_STUDY_SQL, odd, ["sensor_readings"]), ["uuid"])
    filled = spark.read.parquet(str(tmp_path / "filled"))
    assert_same_rows(filled, duckdb_rows(sj.LOCATION_GAP_FILL_SQL, odd, ["sensor_readings"]), ["uuid", "seq"])


def test_low_battery_worked_example(spark):
    rows = [("x", 1, 0.1, None), ("y", 1, 0.1, None), ("y", 2, 0.1, 5.0), ("z", 1, 0.2, None), ("x", 1, 0.1, None)]
    df = spark.createDataFrame(rows, "uuid string, seq long, battery_level double, raw_latitude double")
    assert [(r.uuid, r.minutes_lost) for r in sj.low_battery_location_loss(df).collect()] == [("x", 1)]


def test_december_stays_in_its_year(spark):
    from quarry.operators.climate import fahrenheit_readings, seasonal_pivot

    def k(f):
        return (f - 32) * 5 / 9 + 273.15

    rows = [(1, dt.datetime(2000, 1, 5), k(30.0)), (1, dt.datetime(2000, 12, 5), k(40.0)), (1, dt.datetime(2001, 1, 5), k(20.0))]
    df = spark.createDataFrame(rows, "station_id long, time timestamp_ntz, Ktemp double")
    got = {r.year: r.Winter for r in seasonal_pivot(fahrenheit_readings(df)).collect()}
    assert got[2000] == pytest.approx(35.0) and got[2001] == pytest.approx(20.0)


def test_warming_trend(spark):
    # Station 1: Januaries of 30, 31 and 35 °F; station 2 adds Julys, as far from their own average; 3 has one month.
    rows = [(1, 2000 + i, 1, f) for i, f in enumerate((30.0, 31.0, 35.0))] + [(3, 2000, 5, 60.0)]
    rows += [(2, 2000, 1, 10.0), (2, 2001, 1, 12.0), (2, 2000, 7, 70.0), (2, 2001, 7, 72.0)]
    got = {r.station_id: r for r in warming_trend(spark.createDataFrame(rows, "station_id long, year int, month int, mean_f double")).collect()}
    assert got[1].trend_f_per_decade == pytest.approx(25.0) and got[1].months == 3
    assert got[2].trend_f_per_decade == pytest.approx(10 * np.polyfit([0, 1, 0.5, 1.5], [-1, 1, -1, 1], 1)[0])
    assert (got[3].months, got[3].trend_f_per_decade) == (1, None)


@pytest.mark.parametrize(
    "fill",
    [
        lambda df, columns: gap_fill(df, ["uuid"], "seq", columns, columns),
        lambda df, columns: hold_out_errors(df, ["uuid"], "seq", columns),
    ],
)
def test_more_columns_need_no_more_sorts(spark, fill):
    # Each sort holds a task's rows in memory.
    df = spark.createDataFrame([("a", 1, 1.0, 2.0)], "uuid string, seq long, lat double, lon double")
    one, two = (fill(df, c)._jdf.queryExecution().executedPlan().toString().count("Sort [") for c in (["lat"], ["lat", "lon"]))
    assert one == two
