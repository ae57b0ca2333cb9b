"""Continuously maintained results over tables that arrive as a stream of files.

Both jobs read a folder of Parquet files with Structured Streaming, remove
re-delivered rows with streaming de-duplication on the row's identity, keep a
running aggregate in the state store, and publish the whole current result
after every micro-batch.

Fault tolerance comes from the checkpoint folder: the file source logs which
files each batch read and the state store is versioned per batch, so a job
restarted on the same checkpoint resumes where it stopped, and a batch that
was cut short is re-run with the same input instead of being counted twice.
Publishing overwrites the output folder with the complete result, so a
re-run batch rewrites the same rows.

Use a RocksDB state store on large inputs (``build_session`` sets it): the
de-duplication state holds one key per distinct row identity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.text import tokens_raw

CORPUS_LINE_SCHEMA = "doc_id long, line_no long, line string"
SENSOR_READING_SCHEMA = (
    "uuid string, seq long, ts timestamp_ntz, battery_level double, raw_latitude double, raw_longitude double"
)
LOW_BATTERY = 0.2


def _as_glob(path: str) -> str:
    """``path`` as a glob matching just that entry.

    The file stream source treats a plain path as the base folder of the
    table, which fails for a single file; a glob works for files and folders.
    """
    if any(c in path for c in "*?[{"):
        return path
    head, _, tail = path.rstrip("/").rpartition("/")
    return f"{head}/{{{tail}}}"


def read_stream(spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files under ``path`` (a folder, a glob or one file).

    Files in sub-folders at any depth are picked up as they appear; folder
    names are not read as partition values.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(_as_glob(path))


def word_count_stream(lines: DataFrame) -> DataFrame:
    """Running raw-token counts ``(word, n)`` over a stream of corpus lines.

    A line is identified by ``(doc_id, line_no)``; a line delivered again is
    dropped before it reaches the counts.  Tokens are the U+0020 split, empty
    tokens included, exactly as in the batch word count.
    """
    unique = lines.dropDuplicates(["doc_id", "line_no"])
    return (
        unique.select(F.explode(tokens_raw(F.col("line"))).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def low_battery_location_loss_stream(readings: DataFrame, threshold: float = LOW_BATTERY) -> DataFrame:
    """Running set of devices whose every low-battery reading lacks a latitude.

    Only low readings (``battery_level < threshold``) enter the state, each
    ``(uuid, seq)`` once, so late, out-of-order and repeated readings give the
    same result as the batch job over the finished table.  A device leaves the
    result as soon as one of its low readings carries a latitude.
    """
    low = readings.where(F.col("battery_level") < threshold).dropDuplicates(["uuid", "seq"])
    per_device = low.groupBy("uuid").agg(
        F.count(F.lit(1)).alias("minutes_lost"),
        F.count_if(F.col("raw_latitude").isNotNull()).alias("_with_location"),
    )
    return per_device.where(F.col("_with_location") == 0).select("uuid", "minutes_lost")


def publish(
    result: DataFrame,
    output_path: str,
    checkpoint_path: str,
    name: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream; after each micro-batch overwrite ``output_path`` with the full result.

    ``available_now`` processes everything present and stops; otherwise the
    query keeps running with the given ``processing_time`` trigger.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output_path)

    writer = (
        result.writeStream.queryName(name)
        .outputMode("complete")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(write_batch)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_until_caught_up(
    spark: SparkSession,
    result: DataFrame,
    output_path: str,
    checkpoint_path: str,
    name: str,
    schema: str,
) -> DataFrame:
    """Process every file present, wait for the stream to stop, and read the published result."""
    query = publish(result, output_path, checkpoint_path, name, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.schema(schema).parquet(output_path)
