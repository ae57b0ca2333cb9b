"""Streaming versions of the raw word count and the low-battery location study.

Each ``*_query(spark, data_dir)`` streams the table's files from ``data_dir``
until it has caught up, publishing after every micro-batch, and returns the
published result.  Progress and output live in a fresh folder under the
session's shared checkpoint folder.  ``run_*`` functions take explicit
checkpoint and output folders, so a stopped job resumes from its own progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.session import scratch_path
from quarry.streaming.live_counts import (
    CORPUS_LINE_SCHEMA,
    SENSOR_READING_SCHEMA,
    low_battery_location_loss_stream,
    read_stream,
    run_until_caught_up,
    word_count_stream,
)

WORD_COUNT_SCHEMA = "word string, n bigint"
LOCATION_LOSS_SCHEMA = "uuid string, minutes_lost bigint"


def run_word_count_stream(
    spark: SparkSession, lines_path: str, checkpoint_path: str, output_path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Count raw tokens of the corpus-line files under ``lines_path`` as they arrive."""
    lines = read_stream(spark, lines_path, CORPUS_LINE_SCHEMA, files_per_batch)
    return run_until_caught_up(
        spark, word_count_stream(lines), output_path, checkpoint_path, "word_count_stream", WORD_COUNT_SCHEMA
    )


def run_low_battery_location_loss_stream(
    spark: SparkSession, readings_path: str, checkpoint_path: str, output_path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Maintain the devices that lose location on low battery from the reading files under ``readings_path``."""
    readings = read_stream(spark, readings_path, SENSOR_READING_SCHEMA, files_per_batch)
    return run_until_caught_up(
        spark,
        low_battery_location_loss_stream(readings),
        output_path,
        checkpoint_path,
        "low_battery_location_loss_stream",
        LOCATION_LOSS_SCHEMA,
    )


def word_count_stream_query(spark: SparkSession, data_dir: str) -> DataFrame:
    work = scratch_path(spark, "word-count-stream")
    return run_word_count_stream(
        spark, f"{data_dir.rstrip('/')}/corpus_lines.parquet", f"{work}/progress", f"{work}/counts"
    )


def low_battery_location_loss_stream_query(spark: SparkSession, data_dir: str) -> DataFrame:
    work = scratch_path(spark, "location-loss-stream")
    return run_low_battery_location_loss_stream(
        spark, f"{data_dir.rstrip('/')}/sensor_readings.parquet", f"{work}/progress", f"{work}/devices"
    )
