"""Exact ranked search by words: products of dense tiles of terms and documents.

Every document gets an integer score for every query, so ranks never depend on rounding or on
how the work is split.  The queries are taken in blocks.  For each block, one scan counts how
often each document holds the block's terms; these short counts are stored, and the terms'
document frequencies are taken from them.  Then tasks turn tiles of documents into matrices of
term impacts and multiply them with the queries' term weights.  All numbers are whole and a
product's sums stay below 2**53, so double-precision arithmetic is exact.  A task keeps only its
best documents of each query, ties included, until all tasks' best are merged.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import scratch_path
from quarry.sources.tables import read_table

HITS = 50
QUERY_BLOCK = 256  # about as many queries share one scan
DOCUMENT_TILE = 1024
TERM_TILE = 4096
# Impacts are below this number, as a term's count in a document weighs 1000 in the divisor.
IMPACT_LIMIT = 10**6
NO_ID = np.iinfo(np.int64).max

# Letters and digits of ASCII, the capitals lowered, and all bytes of other characters; the rest are blanks.
_TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def terms(text: bytes) -> list[bytes]:
    """Terms of a UTF-8 text in order, repeats included."""
    return text.translate(_TERM_BYTES).split()


def term_weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def length_norm(n_terms: int, documents: int, all_terms: int) -> int:
    """50 for an empty document, 100 for one of average length."""
    return 50 + 50 * n_terms * documents // all_terms


def count_terms(docs: DataFrame, vocabulary: list[bytes], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_terms, term, times``: a text's length in terms, and its terms by their place in ``vocabulary``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {t: i for i, t in enumerate(vocabulary)}
        for batch in batches:
            lengths, ends, term, times = [], [0], [], []
            for body in batch.column(1):
                words = terms(body.as_py())
                found = Counter(map(place.get, words))
                found.pop(None, None)
                term += found.keys()
                times += found.values()
                lengths.append(len(words))
                ends.append(len(term))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(v, t)) for v, t in ((term, pa.int32()), (times, pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), *lists], names=["doc_id", "n_terms", "term", "times"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    return rows.mapInArrow(count, "doc_id long, n_terms long, term array<int>, times array<long>")


def _best(found: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` best columns ``(query, score, doc_id)`` of each query; equal scores by the smaller id."""
    found = found[:, np.lexsort((found[2], -found[1], found[0]))]
    return found[:, np.arange(found.shape[1]) - np.searchsorted(found[0], found[0]) < k]


def score_tile(row: np.ndarray, term: np.ndarray, impact: np.ndarray, n_rows: int, weights: np.ndarray) -> np.ndarray:
    """Scores of a tile's documents (rows) for all queries (columns), summed over tiles of the terms that occur."""
    scores = np.zeros((n_rows, weights.shape[1]), np.int64)
    used, column = np.unique(term, return_inverse=True)
    width = max(1, min(TERM_TILE, 2**53 // (IMPACT_LIMIT * int(max(weights.max(initial=0), 1)))))
    for start in range(0, len(used), width):
        tile = used[start : start + width]
        inside = (column >= start) & (column < start + width)
        dense = np.zeros((n_rows, len(tile)))
        dense[row[inside], column[inside] - start] = impact[inside]
        scores += (dense @ weights[tile]).astype(np.int64)
    return scores


def _rank_block(docs: DataFrame, queries: list, k: int, id_type: str) -> DataFrame:
    """``query_id, doc_id, score``: each task's best documents for a few queries ``(id, texts)``."""
    spark = docs.sparkSession
    asked = [sorted({t for text in texts for t in terms(text.encode())}) for _, texts in queries]
    vocabulary = sorted(set().union(*asked))
    folder = scratch_path(spark, "term-counts")
    count_terms(docs, vocabulary).write.parquet(folder)
    counted = spark.read.parquet(folder)
    documents, all_terms = counted.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    # One row for each term of this block of queries, however many documents there are.
    holding = dict(counted.select(F.explode("term").alias("t")).groupBy("t").count().collect())
    weight = np.array([term_weight(documents, holding.get(i, 0)) for i in range(len(vocabulary))], np.float64)
    place = {t: i for i, t in enumerate(vocabulary)}
    columns = [np.array([place[t] for t in words], np.int64) for words in asked]
    query_ids = [q for q, _ in queries]

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros((len(vocabulary), len(columns)))
        for i, words in enumerate(columns):
            weights[words, i] = weight[words]
        top, least = np.empty((3, 0), np.int64), np.ones(len(columns), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, DOCUMENT_TILE):
                tile = batch.slice(at, DOCUMENT_TILE)
                ids = tile.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False)
                norm = np.array([length_norm(n.as_py(), documents, max(all_terms, 1)) for n in tile.column(1)], np.int64)
                row = np.repeat(np.arange(len(ids)), tile.column(2).value_lengths().to_numpy(zero_copy_only=False))
                term, times = (tile.column(i).flatten().to_numpy(zero_copy_only=False) for i in (2, 3))
                impact = 10**9 * times // (1000 * times + 20 * norm[row])
                scores = score_tile(row, term, impact, len(ids), weights)
                # Scores equal to a query's last place may still win by their id.
                doc, query = np.nonzero(scores >= least)
                top = _best(np.hstack([top, [query, scores[doc, query], ids[doc]]]), k)
                full = np.flatnonzero(np.bincount(top[0], minlength=len(columns)) == k)
                least[full] = top[1, np.searchsorted(top[0], full, side="right") - 1]
        found = pa.array(top[2], mask=top[2] == NO_ID)
        names = pa.array(query_ids, out_type).take(pa.array(top[0]))
        yield pa.RecordBatch.from_arrays([names, found, pa.array(top[1])], names=["query_id", "doc_id", "score"])

    out_type = pa.string() if id_type == "string" else pa.int64()
    return counted.mapInArrow(rank, f"query_id {id_type}, doc_id long, score long")


def ranked_search(
    docs: DataFrame, queries: DataFrame, k: int = HITS, query_id: str = "item_id", query_text: str = "text"
) -> DataFrame:
    """``query_id, rank, doc_id, score``: the ``k`` highest-scoring documents of each query.

    ``docs`` has ``doc_id`` and ``text``.  Only scores above 0 count, and equal scores go to the
    smaller ``doc_id``; rows without one come last.  Repeated rows of documents are ranked one by one.  Rows
    that share a query id are one query with the terms of all of them; null texts have no terms,
    and queries without a known term return nothing.
    """
    id_type = "string" if queries.schema[query_id].dataType.simpleString() == "string" else "long"
    asked = queries.select(F.col(query_id).cast(id_type).alias("query_id"), F.coalesce(F.col(query_text), F.lit("")).alias("text"))
    asked = asked.groupBy("query_id").agg(F.collect_set("text").alias("texts"))
    blocks = max(1, math.ceil(asked.count() / QUERY_BLOCK))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)))
    parts = [
        _rank_block(docs, asked.where(F.col("block") == b).select("query_id", "texts").collect(), k, id_type) for b in range(blocks)
    ]
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = reduce(DataFrame.unionAll, parts).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents most alike to each benchmark item, to look for leaked test questions."""
    found = ranked_search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.withColumnRenamed("query_id", "item_id")
