"""Readers for the input formats the jobs accept.

Every reader returns a DataFrame with a declared schema; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.session import cut_lineage


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_text_lines(spark: SparkSession, path: str, file_col: str | None = None) -> DataFrame:
    """``(doc_id, line_no, line)`` of all text files under ``path``, with the file's path if ``file_col`` names it.

    ``doc_id`` is a hash of the file's path.  ``line_no`` rises along the file, with gaps:
    it is the place where the line's split starts plus the lines of that split before it, so
    splits need not know of each other.  A split holds the lines that start after its first
    byte, up to the first byte of the next one, which keeps the numbers apart.
    """

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, n = None, 0
        for batch in batches:
            doc, start = (batch.column(i).to_numpy() for i in (0, 1))
            # A batch may hold the end of one split and the start of others.
            cuts = np.flatnonzero((np.diff(doc) != 0) | (np.diff(start) != 0)) + 1
            numbers = np.empty(len(doc), np.int64)
            for lo, hi in zip([0, *cuts], [*cuts, len(doc)]):
                if hi == lo:
                    continue
                if split != (doc[lo], start[lo]):
                    split, n = (doc[lo], start[lo]), 0
                numbers[lo:hi] = start[lo] + (start[lo] > 0) + n + np.arange(hi - lo)
                n += hi - lo
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(numbers), *batch.columns[2:]], names=names)

    names = ["doc_id", "line_no", "line", *([file_col] if file_col else [])]
    raw = spark.read.option("recursiveFileLookup", "true").text(path).select(
        F.xxhash64("_metadata.file_path").alias("doc_id"),
        "_metadata.file_block_start",
        "value",
        *([F.col("_metadata.file_path").alias(file_col)] if file_col else []),
    )
    return raw.mapInArrow(number, "doc_id long, line_no long, line string" + (f", `{file_col}` string" if file_col else ""))


def _filled_cells(lines: pa.Array) -> pa.Array:
    """Place and text of each line's cells that are not just ``0``, without a row or string for each zero."""
    found = []
    for line in lines:
        text = (line.as_py() or "").encode()
        chars = np.frombuffer(text + b",", np.uint8)
        ends = np.flatnonzero(chars == ord(","))
        starts = np.append(0, ends[:-1] + 1)
        filled = np.flatnonzero((ends - starts != 1) | (chars[starts] != ord("0")))
        found.append([(i, text[a:b].decode()) for i, a, b in zip(filled.tolist(), starts[filled].tolist(), ends[filled].tolist())])
    return pa.array(found, pa.list_(pa.struct([("place", pa.int64()), ("cell", pa.string())])))


def read_matrix(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """``(user_index, business_index, rating)``: the cells other than 0 of headerless dense CSV files.

    A row is a line and a column a cell of it, both from 0; the lines of a file follow those of
    the files before it in ``paths``.  A path may be a folder, whose files are read by name.
    """
    from quarry.operators.ordering import positions_in_blocks

    lines = None
    for order, path in enumerate(paths):
        part = read_text_lines(spark, path, "_name").withColumn("_file", F.struct(F.lit(order).alias("order"), "_name"))
        lines = part if lines is None else lines.unionByName(part)
    # Lines are numbered without their zeros, and read once.
    filled = F.arrow_udf(_filled_cells, "array<struct<place: long, cell: string>>")
    short = cut_lineage(lines.select("_file", "line_no", filled("line").alias("_cells")))
    rows = positions_in_blocks(short, "_file", "line_no", "user_index")
    return rows.select("user_index", F.inline("_cells").alias("business_index", "_cell")).select(
        "user_index", "business_index", F.trim("_cell").cast("double").alias("rating")
    ).where("rating <> 0")


def read_header_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Header CSV; every column is read as a string unless a schema is given."""
    reader = spark.read.option("header", "true").option("escape", '"')
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """One JSON object per line; pass a schema to skip inference on large inputs."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_catalog(spark: SparkSession, path: str, id_col: str = "business_id", name_col: str = "name") -> DataFrame:
    """Headerless one-name-per-line catalogue; the 0-based line position is the id.

    Positions follow the file's line order: each split's rows are numbered in
    place and offset by the row counts of the splits before it, so no task
    ever holds the whole catalogue.
    """
    from quarry.operators.ordering import zip_with_index

    lines = spark.read.text(path).select(F.col("value").alias(name_col))
    return zip_with_index(lines, id_col).select(F.col(id_col).cast("long"), name_col)


def read_edge_list(spark: SparkSession, path: str, src: str = "src", dst: str = "dst") -> DataFrame:
    """Whitespace-separated node pairs (plain or gzipped text); ``#`` lines are comments."""
    lines = spark.read.text(path)
    parts = F.split(F.trim(F.col("value")), r"\s+")
    return (
        lines.where(~F.col("value").startswith("#") & (F.length(F.trim("value")) > 0))
        .select(parts.getItem(0).alias(src), parts.getItem(1).alias(dst))
    )
