"""Exact nearest vectors by inner product, pruned a block at a time.

Vectors are cut into blocks of alike ones.  A block's largest and smallest value in each
dimension bound every score in it.  A query visits blocks from the highest bound down and
stops as soon as the next bound is below its k-th best score: nothing further can enter.

Queries and vectors are dealt over a grid of cells of bounded size, so each task compares
some queries with some vectors; each query's few best of every cell are then merged.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

NEIGHBOURS = 5
BLOCK_VECTORS = 128
CELL_VECTORS = 16_384
CELL_QUERIES = 2_048
SCALE = 256
QUERY_STEP = 50


def integer_vectors(table: DataFrame, scale: int = SCALE, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``vec_id, values``: components as ``floor(scale * x)``; rows without an id, or with null or non-finite ones, are left out."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    values = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return table.where(F.col(vec_id).isNotNull() & F.col(vector).isNotNull() & F.coalesce(whole, F.lit(False))).select(
        F.col(vec_id).alias("vec_id"), values.alias("values")
    )


def _matrix(values: pd.Series, width: int) -> np.ndarray:
    """Rows padded with zeros; floats if they hold every possible score exactly."""
    out = np.zeros((len(values), width), np.int64)
    for i, v in enumerate(values):
        out[i, : len(v)] = v
    return out


def _one_per_id(ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of rows that share an id only the one with the smallest vector, by its first different component."""
    order = np.lexsort((*vectors.T[::-1], ids))
    ids, first = np.unique(ids[order], return_index=True)
    return ids, vectors[order[first]]


def best_in_cell(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of each query's ``k`` best vectors but itself; -1 and the least score where there are fewer."""
    none = np.iinfo(np.int64).min
    top_ids = np.full((len(queries), k), -1, np.int64)
    top = np.full((len(queries), k), none, np.int64)
    # Alike vectors in a block keep its bounds near its scores: order by the strongest dimensions.
    strongest = np.argsort(-np.abs(vectors), axis=1, kind="stable")[:, :2]
    sign = np.take_along_axis(vectors, strongest, axis=1) < 0
    order = np.lexsort([*(2 * strongest + sign).T[::-1]])
    ids, vectors = ids[order], vectors[order]
    starts = np.arange(0, len(ids), BLOCK_VECTORS)
    most, least = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    exact = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * vectors.shape[1] < 2**53
    kind = np.float64 if exact else np.int64  # doubles are faster and still exact below 2**53
    queries, vectors = queries.astype(kind), vectors.astype(kind)
    bounds = np.maximum(queries, 0) @ most.T.astype(kind) + np.minimum(queries, 0) @ least.T.astype(kind)
    visits = np.argsort(-bounds, axis=1, kind="stable")
    for turn in range(len(starts)):
        block = visits[:, turn]
        open_ = np.flatnonzero(np.take_along_axis(bounds, block[:, None], axis=1)[:, 0] >= top[:, -1])
        if not len(open_):
            break
        for b in np.unique(block[open_]):
            q = open_[block[open_] == b]
            own = slice(starts[b], starts[b] + BLOCK_VECTORS)
            scores = (queries[q] @ vectors[own].T).astype(np.int64)
            near = np.broadcast_to(ids[own], scores.shape)
            scores = np.where(near == query_ids[q][:, None], none, scores)
            scores, near = np.hstack([top[q], scores]), np.hstack([top_ids[q], near])
            best = np.lexsort((near, -scores.astype(np.float64) if exact else ~scores), axis=1)[:, :k]
            top[q], top_ids[q] = np.take_along_axis(scores, best, 1), np.take_along_axis(near, best, 1)
    return np.where(top == none, -1, top_ids), top


def exact_neighbours(queries: DataFrame, vectors: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` highest inner products.

    Both inputs are ``vec_id, values`` with integers.  A vector is never its own neighbour;
    ties go to the smaller id; queries with fewer than ``k`` others return all.  Shorter
    vectors count as padded with zeros.  Of rows that share an id, only the one with the smallest
    vector takes part, so repeated rows change nothing.  Empty tables give an empty result.
    """
    n, m = vectors.count(), queries.count()
    columns, rows = max(1, math.ceil(n / CELL_VECTORS)), max(1, math.ceil(m / CELL_QUERIES))
    spread = lambda i, parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias(i)
    each = lambda i, parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias(i)
    left = queries.select("vec_id", "values", spread("row", rows), each("column", columns))
    right = vectors.select("vec_id", "values", spread("column", columns), each("row", rows))

    def search(asked: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or there.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        width = max(1, asked["values"].map(len).max(), there["values"].map(len).max())
        query_ids, wanted = _one_per_id(asked["vec_id"].to_numpy(np.int64), _matrix(asked["values"], width))
        near_ids, near = _one_per_id(there["vec_id"].to_numpy(np.int64), _matrix(there["values"], width))
        ids, scores = best_in_cell(query_ids, wanted, near_ids, near, k)
        found = (scores != np.iinfo(np.int64).min).ravel()
        return pd.DataFrame(
            {"query_id": np.repeat(query_ids, k)[found], "vec_id": ids.ravel()[found], "score": scores.ravel()[found]}
        )

    cells = left.groupBy("row", "column").cogroup(right.groupBy("row", "column"))
    found = cells.applyInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, over the whole table."""
    vectors = integer_vectors(read_table(spark, data_dir, "embeddings"))
    return exact_neighbours(vectors.where(F.col("vec_id") % QUERY_STEP == 0), vectors)
