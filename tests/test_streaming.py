"""Streaming jobs equal their batch versions after every row has arrived, across restarts."""

import os

import pytest

from quarry.plans import sensor_jobs, stream_jobs, text_jobs
from quarry.streaming.live_counts import CORPUS_LINE_SCHEMA, SENSOR_READING_SCHEMA


def _same(a, b):
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def _write_batch(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))


# Made-up corpus lines: odd spacing, tabs, no-break spaces, empty lines and a repeated text.
LINES_1 = [(1, 0, "the cat  sat"), (1, 1, ""), (1, 5, " leading and trailing ")]
LINES_2 = [(2, 0, "Tab\there nbsp"), (2, 3, "the cat  sat"), (1, 7, "Ünïcode ελληνικά 中文")]
# The second batch again, after a restart, plus one new line.
LINES_3 = LINES_2 + [(3, 0, "the end")]


def test_word_count_stream_resumes_without_double_counting(spark, tmp_path):
    source = str(tmp_path / "lines")
    progress, out = str(tmp_path / "progress"), str(tmp_path / "counts")
    _write_batch(spark, LINES_1, CORPUS_LINE_SCHEMA, source, "batch-1")
    _write_batch(spark, LINES_2, CORPUS_LINE_SCHEMA, source, "batch-2")
    first = stream_jobs.run_word_count_stream(spark, source, progress, out, files_per_batch=1)
    _same(first, text_jobs.word_count(spark.createDataFrame(LINES_1 + LINES_2, CORPUS_LINE_SCHEMA)))

    _write_batch(spark, LINES_3, CORPUS_LINE_SCHEMA, source, "batch-3")
    second = stream_jobs.run_word_count_stream(spark, source, progress, out, files_per_batch=1)
    unique = {(d, n): line for d, n, line in LINES_1 + LINES_3}
    want = text_jobs.word_count(spark.createDataFrame([(d, n, t) for (d, n), t in unique.items()], CORPUS_LINE_SCHEMA))
    _same(second, want)
    got = {r.word: r.n for r in second.collect()}
    assert got["the"] == 3 and got[""] == 5 and got["Tab\there nbsp"] == 1


# Made-up sensor readings arriving late, out of order and twice.
READINGS_1 = [
    ("X", 2, "2016-01-01 00:02:00", 0.10, None, None),
    ("Y", 1, "2016-01-01 00:01:00", 0.10, None, None),
    ("Z", 1, "2016-01-01 00:01:00", 0.20, None, None),
]
READINGS_2 = [
    ("X", 2, "2016-01-01 00:02:00", 0.10, None, None),  # repeated
    ("X", 1, "2016-01-01 00:01:00", 0.15, None, 3.0),  # late, longitude only
    ("W", 1, "2016-01-01 00:01:00", None, None, None),  # battery unknown: not low
]
READINGS_3 = [("Y", 2, "2016-01-01 00:02:00", 0.05, 5.0, 5.0)]  # Y leaves the result


def _readings(spark, rows):
    return spark.createDataFrame(rows, SENSOR_READING_SCHEMA.replace("timestamp_ntz", "string")).selectExpr(
        "uuid", "seq", "to_timestamp_ntz(ts) AS ts", "battery_level", "raw_latitude", "raw_longitude"
    )


def test_location_loss_stream_accepts_late_and_repeated_readings(spark, tmp_path):
    source = str(tmp_path / "readings")
    progress, out = str(tmp_path / "progress"), str(tmp_path / "devices")
    for i, rows in enumerate([READINGS_1, READINGS_2], start=1):
        _readings(spark, rows).coalesce(1).write.parquet(os.path.join(source, f"batch-{i}"))
    first = stream_jobs.run_low_battery_location_loss_stream(spark, source, progress, out, files_per_batch=1)
    assert {(r.uuid, r.minutes_lost) for r in first.collect()} == {("X", 2), ("Y", 1)}

    _readings(spark, READINGS_3).coalesce(1).write.parquet(os.path.join(source, "batch-3"))
    second = stream_jobs.run_low_battery_location_loss_stream(spark, source, progress, out)
    assert {(r.uuid, r.minutes_lost) for r in second.collect()} == {("X", 2)}
    batch = sensor_jobs.low_battery_location_loss(_readings(spark, READINGS_1 + READINGS_2 + READINGS_3))
    _same(second, batch)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_streams_equal_batch_jobs_on_tables(spark, request, folder):
    path = request.getfixturevalue(folder)
    _same(stream_jobs.word_count_stream_query(spark, path), text_jobs.word_count_query(spark, path))
    _same(
        stream_jobs.low_battery_location_loss_stream_query(spark, path),
        sensor_jobs.low_battery_location_loss_query(spark, path),
    )
