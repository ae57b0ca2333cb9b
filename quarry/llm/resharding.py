"""Move a sharded corpus to new shard capacities with as few bytes moved as possible.

Each old shard is summed up as blocks of documents of similar size.  Which blocks stay and
which go is a minimum-cost flow: a document that stays costs nothing, one that moves costs
its bytes, and every new shard takes exactly its number of documents.  The network has a few
hundred nodes however large the corpus.  Its answer is runs of documents per block, which
tasks look up; only shards that lose or gain documents are written anew.
"""

from __future__ import annotations

import heapq
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import scratch_path
from quarry.sources.tables import read_table

SHARDS = 40
OLD_SHARDS = 32
# Bytes that a document takes besides its text.
ROW_BYTES = 16


def min_cost_flow(edges: list[tuple[int, int, int, float]], source: int, sink: int) -> list[int]:
    """Flow on each ``(from, to, capacity, cost)`` edge of a maximum flow of least cost.

    Successive shortest paths with potentials; costs must not be negative.
    """
    graph: dict[int, list[int]] = defaultdict(list)
    to, left, cost = [], [], []
    for a, b, capacity, price in edges:
        for x, y, c, p in ((a, b, capacity, price), (b, a, 0, -price)):
            graph[x].append(len(to))
            to.append(y)
            left.append(c)
            cost.append(p)
    potential: dict[int, float] = defaultdict(float)
    while True:
        distance, via, heap = {source: 0.0}, {}, [(0.0, source)]
        while heap:
            d, x = heapq.heappop(heap)
            if d > distance[x]:
                continue
            for e in graph[x]:
                far = d + max(0.0, cost[e] + potential[x] - potential[to[e]])
                if left[e] and far < distance.get(to[e], np.inf) - 1e-9:
                    distance[to[e]], via[to[e]] = far, e
                    heapq.heappush(heap, (far, to[e]))
        if sink not in distance:
            return [left[2 * i + 1] for i in range(len(edges))]
        furthest = max(distance.values())
        for x in list(graph):
            potential[x] += distance.get(x, furthest)
        path, x = [], sink
        while x != source:
            path.append(via[x])
            x = to[via[x] ^ 1]
        amount = min(left[e] for e in path)
        for e in path:
            left[e] -= amount
            left[e ^ 1] += amount


def plan_transfers(blocks: dict[tuple[int, int], tuple[int, int]], capacities: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Runs ``(old shard, size class, first, count, new shard)`` of each block's documents.

    ``blocks[old shard, size class]`` is ``(documents, bytes)``; ``capacities`` must add up to
    the number of documents.
    """
    names, shards = sorted(blocks), len(capacities)
    source, sink, pool, base = 0, 1, 2, 3
    edges, kept, moved = [], {}, {}
    for i, (old, size) in enumerate(names):
        count, total = blocks[old, size]
        edges.append((source, base + shards + i, count, 0.0))
        if old < shards:
            kept[old, size] = len(edges)
            edges.append((base + shards + i, base + old, count, 0.0))
        # What moves may go to any shard at the same cost, so it passes through one pool.
        moved[old, size] = len(edges)
        edges.append((base + shards + i, pool, count, total / max(count, 1)))
    arrive = len(edges)
    edges += [(pool, base + j, c, 0.0) for j, c in enumerate(capacities)]
    edges += [(base + j, sink, c, 0.0) for j, c in enumerate(capacities)]
    flow = min_cost_flow(edges, source, sink)
    runs, room = [], [[j, flow[arrive + j]] for j in range(shards) if flow[arrive + j]]
    for old, size in names:
        first = flow[kept[old, size]] if (old, size) in kept else 0
        if first:
            runs.append((old, size, 0, first, old))
        go = flow[moved[old, size]]
        while go:
            n = min(go, room[-1][1])
            runs.append((old, size, first, n, room[-1][0]))
            first, go = first + n, go - n
            room[-1][1] -= n
            if not room[-1][1]:
                room.pop()
    return runs


def reshard(docs: DataFrame, old_shard: F.Column, shards: int, folder: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Spread documents evenly over ``shards`` and write the shards that change below ``folder``.

    New shards differ by one document at most.  Returns ``doc_id, size, text_crc32, old_shard,
    shard, slot`` for every row; ``slot`` numbers a shard's documents from 0 without gaps.
    The files hold ``doc_id, text, slot`` in one folder per shard.  Null texts have size 0
    besides ROW_BYTES; an empty table writes nothing.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"), old_shard.cast("int").alias("old_shard"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, seen = TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            size, crc, kind, rank = [], [], [], []
            for body, old in zip(batch.column("text"), batch.column("old_shard").to_pylist()):
                body = (body.as_py() or "").encode()
                size.append(len(body) + ROW_BYTES)
                crc.append(zlib.crc32(body))
                kind.append(size[-1].bit_length())
                rank.append(seen[old, kind[-1]])
                seen[old, kind[-1]] += 1
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns,
                    *(pa.array(x, pa.int64()) for x in (size, crc)),
                    pa.array(kind, pa.int32()),
                    pa.array([part] * len(size), pa.int32()),
                    pa.array(rank, pa.int64()),
                ],
                names=["doc_id", "text", "old_shard", "size", "text_crc32", "kind", "part", "rank"],
            )

    id_kind = rows.schema["doc_id"].dataType.simpleString()
    # The texts are stored with their measures, so that neither step below has to look them up.
    rows.mapInArrow(
        measure, f"doc_id {id_kind}, text string, old_shard int, size long, text_crc32 long, kind int, part int, rank long"
    ).write.parquet(f"{folder}/measured")
    measured = spark.read.parquet(f"{folder}/measured")

    per_part = measured.groupBy("old_shard", "kind", "part").agg(F.count(F.lit(1)).alias("_n"), F.sum("size").alias("_bytes"))
    sums = per_part.groupBy("old_shard", "kind").agg(F.sum("_n"), F.sum("_bytes")).collect()  # old shards x size classes
    blocks = {(r[0], r[1]): (r[2], r[3]) for r in sums}
    total = sum(n for n, _ in blocks.values())
    runs = plan_transfers(blocks, [total // shards + (j < total % shards) for j in range(shards)])
    slots, placed = [0] * shards, defaultdict(list)
    for old, kind, first, count, new in runs:
        placed[old, kind].append((first, new, slots[new]))
        slots[new] += count
    changed = sorted({x for old, _, _, _, new in runs if old != new for x in (old, new) if x < shards})
    before = F.sum("_n").over(Window.partitionBy("old_shard", "kind").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    # Once stored its size is known, and while it is small it is sent to the texts instead of shuffling them.
    per_part.select("old_shard", "kind", "part", F.coalesce(before, F.lit(0)).alias("_base")).write.parquet(f"{folder}/bases")
    bases = spark.read.parquet(f"{folder}/bases")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = {k: np.array(v, np.int64) for k, v in placed.items()}
        for batch in batches:
            old, kind, rank = (batch.column(c).to_numpy() for c in ("old_shard", "kind", "_rank"))
            shard, slot = np.empty(len(rank), np.int32), np.empty(len(rank), np.int64)
            for o, k in {*zip(old.tolist(), kind.tolist())}:
                own, table = (old == o) & (kind == k), tables[o, k]
                run = table[np.searchsorted(table[:, 0], rank[own], "right") - 1]
                shard[own], slot[own] = run[:, 1], run[:, 2] + rank[own] - run[:, 0]
            names = [n for n in batch.schema.names if n not in ("kind", "_rank")]
            yield pa.RecordBatch.from_arrays([*batch.select(names).columns, pa.array(shard), pa.array(slot)], names=[*names, "shard", "slot"])

    ranked = measured.join(bases, ["old_shard", "kind", "part"]).withColumn("_rank", F.col("rank") + F.col("_base"))
    ranked.select("doc_id", "size", "text_crc32", "old_shard", "kind", "_rank").mapInArrow(
        place, f"doc_id {id_kind}, size long, text_crc32 long, old_shard int, shard int, slot long"
    ).write.parquet(f"{folder}/places")
    moved = ranked.select("doc_id", "text", "old_shard", "kind", "_rank").mapInArrow(
        place, f"doc_id {id_kind}, text string, old_shard int, shard int, slot long"
    ).where(F.col("shard").isin(changed))
    moved.select("doc_id", "text", "slot", "shard").write.partitionBy("shard").parquet(f"{folder}/shards")
    return spark.read.parquet(f"{folder}/places")


def even_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the documents from 32 shards, dealt by source and so uneven, to 40 even ones."""
    docs = read_table(spark, data_dir, "documents")
    old = F.pmod(F.xxhash64(F.coalesce("source", F.lit(""))), F.lit(OLD_SHARDS))
    places = reshard(docs, old, SHARDS, scratch_path(spark, "shards"))
    return places.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "old_shard"
    )
