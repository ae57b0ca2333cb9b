"""Count tokens per document in flat token files that have no index.

Such a file is nothing but token ids one after the other, each document closed by the same
end mark.  Tasks search fixed blocks for the mark; a document may begin in one block and end
many blocks later, so a running scan over the blocks' last marks stitches them together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.shared_files import store
from quarry.session import scratch_path

BLOCK_TOKENS = 1 << 20


def document_token_counts(
    files: DataFrame, end_id: int, token_bytes: int = 4, block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """``path, document, start, n_tokens`` for every document of the token files.

    ``files`` is ``path, n_bytes``; ids are little-endian and unsigned, ``token_bytes`` wide.
    ``document`` counts from 0 in each file, ``start`` is its first token's place, and the end
    mark is not counted.  Tokens after the last mark are one more document.  Empty files
    have no documents.
    """
    if token_bytes not in (2, 4):
        raise ValueError("token ids are 2 or 4 bytes wide")
    step = block_tokens * token_bytes
    blocks = files.where("n_bytes > 0").select(
        "path", F.explode(F.expr(f"sequence(0L, (n_bytes - 1) div {step})")).alias("block"), "n_bytes"
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                files_at, path = store(row["path"])
                with files_at.open_input_file(path) as f:
                    f.seek(row["block"] * step)
                    data = f.read(min(step, row["n_bytes"] - row["block"] * step))
                ids = np.frombuffer(data, f"<u{token_bytes}")
                first = row["block"] * block_tokens
                ends = np.flatnonzero(ids == end_id) + first
                if first + len(ids) == row["n_bytes"] // token_bytes and len(ids) and ids[-1] != end_id:
                    ends = np.append(ends, first + len(ids))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["path"]]), pa.array([row["block"]]), pa.array([ends], pa.list_(pa.int64()))],
                    names=["path", "block", "ends"],
                )

    table = scratch_path(files.sparkSession, "separators")
    spread = blocks.repartition(F.col("path"), F.col("block"))
    spread.mapInArrow(search, "path string, block long, ends array<long>").write.parquet(table)
    found = files.sparkSession.read.parquet(table)
    # One narrow row per block; the marks themselves stay where they are.
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    marks = found.select("path", "block", F.size("ends").alias("_n"), F.array_max("ends").alias("_last"))
    before = marks.select(
        "path",
        "block",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_documents"),
        F.coalesce(F.max("_last").over(earlier) + 1, F.lit(0)).alias("_start"),
    )
    starts = F.expr("concat(array(_start), transform(slice(ends, 1, size(ends) - 1), x -> x + 1))")
    each = found.where(F.size("ends") > 0).join(before, ["path", "block"])
    documents = each.select("path", "_documents", F.posexplode(F.arrays_zip(starts.alias("start"), F.col("ends").alias("end"))))
    return documents.select(
        "path",
        (F.col("_documents") + F.col("pos")).alias("document"),
        F.col("col.start").alias("start"),
        (F.col("col.end") - F.col("col.start")).alias("n_tokens"),
    )
