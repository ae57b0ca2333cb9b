"""Phone sensor study: which devices lose location whenever battery is low,
how many readings and gaps each device has, and gap-filled location series.

A reading is a distinct ``(uuid, seq)``; exact repeated rows count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.profile import null_counts
from quarry.operators.series import gap_fill, hold_out_errors, missing_stretches
from quarry.sources.tables import read_table

LOW_BATTERY = 0.2
SENSOR_SCHEMA = (
    "uuid string, seq long, ts timestamp_ntz, battery_level double, raw_latitude double, raw_longitude double"
)


def sensor_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_readings")


def distinct_readings(log: DataFrame) -> DataFrame:
    return log.dropDuplicates(["uuid", "seq"])


def low_battery_location_loss(log: DataFrame, threshold: float = LOW_BATTERY) -> DataFrame:
    """Devices whose every low-battery reading lacks a latitude, with minutes lost.

    Only low readings matter, so they are filtered before de-duplication.
    """
    low = distinct_readings(log.where(F.col("battery_level") < threshold))
    per_device = low.groupBy("uuid").agg(
        F.count(F.lit(1)).alias("minutes_lost"),
        F.count_if(F.col("raw_latitude").isNotNull()).alias("_with_location"),
    )
    return per_device.where(F.col("_with_location") == 0).select("uuid", "minutes_lost")


def low_battery_location_loss_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return low_battery_location_loss(sensor_log(spark, data_dir))


def sensor_null_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = distinct_readings(sensor_log(spark, data_dir))
    return null_counts(
        readings,
        ["uuid"],
        ["battery_level", "raw_latitude", "raw_longitude"],
        ["battery_nulls", "latitude_nulls", "longitude_nulls"],
    )


def device_reading_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return sensor_log(spark, data_dir).groupBy("uuid").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("seq").alias("readings"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def location_gap_fill(log: DataFrame) -> DataFrame:
    readings = distinct_readings(log).select(
        "uuid", "seq", "ts", F.col("raw_latitude").alias("lat"), F.col("raw_longitude").alias("lon")
    )
    filled = gap_fill(readings, ["uuid"], "seq", ["lat", "lon"], ["lat", "lon"])
    return filled.select(
        "uuid", "seq", "ts", "lat", "lat_ffill", "lat_bfill", "lat_interp", "lon", "lon_ffill", "lon_bfill", "lon_interp"
    )


def location_gap_fill_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return location_gap_fill(sensor_log(spark, data_dir))


def gap_fill_accuracy(log: DataFrame) -> DataFrame:
    """Which way of filling gaps restores known latitudes and longitudes best."""
    readings = distinct_readings(log).select(
        "uuid", "seq", F.col("raw_latitude").alias("latitude"), F.col("raw_longitude").alias("longitude")
    )
    return hold_out_errors(readings, ["uuid"], "seq", ["latitude", "longitude"]).withColumnRenamed("value_col", "coordinate")


def gap_fill_accuracy_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return gap_fill_accuracy(sensor_log(spark, data_dir))


def location_outages(log: DataFrame, threshold: float = LOW_BATTERY) -> DataFrame:
    """Every stretch of readings without a latitude: when it began and ended, and its readings on low battery."""
    low = F.coalesce(F.col("battery_level") < threshold, F.lit(False))
    runs = missing_stretches(distinct_readings(log), ["uuid"], "seq", "raw_latitude", "ts", low)
    return runs.withColumnRenamed("flagged", "low_readings")


def location_outages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return location_outages(sensor_log(spark, data_dir))


def sensor_location_study(log: DataFrame) -> DataFrame:
    """Location-loss devices with their reading and missing-longitude counts."""
    lost = low_battery_location_loss(log)
    counts = distinct_readings(log).groupBy("uuid").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("raw_longitude").isNull() | F.isnan("raw_longitude")).alias("longitude_nulls"),
    )
    return lost.join(counts, "uuid").select("uuid", "minutes_lost", "readings", "longitude_nulls")


def sensor_location_study_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return sensor_location_study(sensor_log(spark, data_dir))


def run_sensor_location_study(spark: SparkSession, log_path: str, filled_output: str) -> DataFrame:
    """Read the sensor log with its schema, write the gap-filled series, return the device report."""
    log = spark.read.schema(SENSOR_SCHEMA).parquet(log_path)
    location_gap_fill(log).write.mode("overwrite").parquet(filled_output)
    return sensor_location_study(log)


# Reference SQL (DuckDB).
_READINGS_SQL = "SELECT DISTINCT ON (uuid, seq) * FROM sensor_readings"

LOW_BATTERY_LOCATION_LOSS_SQL = f"""
WITH r AS ({_READINGS_SQL})
SELECT uuid, count(*)::BIGINT AS minutes_lost FROM r WHERE battery_level < 0.2
GROUP BY uuid HAVING count(raw_latitude) = 0
"""

SENSOR_LOCATION_STUDY_SQL = f"""
WITH r AS ({_READINGS_SQL}),
l AS ({LOW_BATTERY_LOCATION_LOSS_SQL})
SELECT l.uuid, l.minutes_lost, count(*)::BIGINT AS readings,
  count(*) FILTER (WHERE r.raw_longitude IS NULL OR isnan(r.raw_longitude))::BIGINT AS longitude_nulls
FROM l JOIN r USING (uuid) GROUP BY l.uuid, l.minutes_lost
"""

SENSOR_NULL_COUNTS_SQL = f"""
WITH r AS ({_READINGS_SQL})
SELECT uuid, count(*)::BIGINT AS readings,
  count(*) FILTER (WHERE battery_level IS NULL OR isnan(battery_level))::BIGINT AS battery_nulls,
  count(*) FILTER (WHERE raw_latitude IS NULL OR isnan(raw_latitude))::BIGINT AS latitude_nulls,
  count(*) FILTER (WHERE raw_longitude IS NULL OR isnan(raw_longitude))::BIGINT AS longitude_nulls
FROM r GROUP BY uuid
"""

DEVICE_READING_COUNTS_SQL = """
SELECT uuid, count(*)::BIGINT AS rows, count(DISTINCT seq)::BIGINT AS readings, min(ts) AS first_ts, max(ts) AS last_ts
FROM sensor_readings GROUP BY uuid
"""

LOCATION_GAP_FILL_SQL = f"""
WITH r AS (SELECT uuid, seq, ts, raw_latitude AS lat, raw_longitude AS lon,
             row_number() OVER (PARTITION BY uuid ORDER BY seq) - 1 AS pos
           FROM ({_READINGS_SQL})),
f AS (
  SELECT *,
    last_value(CASE WHEN lat IS NOT NULL THEN pos END IGNORE NULLS) OVER w AS lat_pi,
    last_value(lat IGNORE NULLS) OVER w AS lat_ffill,
    first_value(CASE WHEN lat IS NOT NULL THEN pos END IGNORE NULLS) OVER v AS lat_pk,
    first_value(lat IGNORE NULLS) OVER v AS lat_bfill,
    last_value(CASE WHEN lon IS NOT NULL THEN pos END IGNORE NULLS) OVER w AS lon_pi,
    last_value(lon IGNORE NULLS) OVER w AS lon_ffill,
    first_value(CASE WHEN lon IS NOT NULL THEN pos END IGNORE NULLS) OVER v AS lon_pk,
    first_value(lon IGNORE NULLS) OVER v AS lon_bfill
  FROM r
  WINDOW w AS (PARTITION BY uuid ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         v AS (PARTITION BY uuid ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT uuid, seq, ts, lat, lat_ffill, lat_bfill,
  CASE WHEN lat IS NOT NULL THEN lat WHEN lat_ffill IS NULL THEN NULL WHEN lat_bfill IS NULL THEN lat_ffill
       ELSE lat_ffill + (lat_bfill - lat_ffill) * (pos - lat_pi) / (lat_pk - lat_pi) END AS lat_interp,
  lon, lon_ffill, lon_bfill,
  CASE WHEN lon IS NOT NULL THEN lon WHEN lon_ffill IS NULL THEN NULL WHEN lon_bfill IS NULL THEN lon_ffill
       ELSE lon_ffill + (lon_bfill - lon_ffill) * (pos - lon_pi) / (lon_pk - lon_pi) END AS lon_interp
FROM f
"""

GAP_FILL_ACCURACY_SQL = f"""
WITH r AS (SELECT uuid, raw_latitude AS latitude, raw_longitude AS longitude,
             row_number() OVER (PARTITION BY uuid ORDER BY seq) AS pos
           FROM ({_READINGS_SQL})),
v AS (SELECT uuid, pos, 'latitude' AS coordinate, latitude AS x FROM r WHERE latitude IS NOT NULL AND NOT isnan(latitude)
      UNION ALL SELECT uuid, pos, 'longitude', longitude FROM r WHERE longitude IS NOT NULL AND NOT isnan(longitude)),
n AS (SELECT *, lag(x) OVER w AS p, lag(pos) OVER w AS pp, lead(x) OVER w AS q, lead(pos) OVER w AS qp FROM v
      WINDOW w AS (PARTITION BY uuid, coordinate ORDER BY pos)),
e AS (SELECT coordinate, abs(x - p) AS ffill, abs(x - q) AS bfill, abs(x - (p + (q - p) * (pos - pp) / (qp - pp))) AS interp
      FROM n WHERE p IS NOT NULL AND q IS NOT NULL),
m AS (SELECT * FROM (VALUES ('ffill'), ('bfill'), ('interp')) t(method)), c AS (SELECT * FROM (VALUES ('latitude'), ('longitude')) t(coordinate))
SELECT c.coordinate, m.method, count(e.coordinate)::BIGINT AS readings,
  avg(CASE m.method WHEN 'ffill' THEN ffill WHEN 'bfill' THEN bfill ELSE interp END) AS mean_abs_error
FROM c CROSS JOIN m LEFT JOIN e ON e.coordinate = c.coordinate GROUP BY c.coordinate, m.method
"""

LOCATION_OUTAGES_SQL = f"""
WITH r AS (SELECT *, count(raw_latitude) OVER (PARTITION BY uuid ORDER BY seq) AS run,
             min(CASE WHEN raw_latitude IS NOT NULL THEN seq END)
               OVER (PARTITION BY uuid ORDER BY seq ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS back
           FROM ({_READINGS_SQL})),
o AS (SELECT uuid, min(seq) AS first_seq, arg_min(ts, seq) AS started_at, min(back) AS back, count(*)::BIGINT AS readings,
        count(*) FILTER (WHERE battery_level < 0.2)::BIGINT AS low_readings
      FROM r WHERE raw_latitude IS NULL GROUP BY uuid, run)
SELECT o.uuid, o.first_seq, o.started_at, r.ts AS restored_at, o.readings, o.low_readings
FROM o LEFT JOIN r ON r.uuid = o.uuid AND r.seq = o.back
"""
