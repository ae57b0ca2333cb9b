"""Near-duplicate documents: a set similarity join by chosen paths.

Documents are sets of word shingles.  In each of several independent trees a document walks
down a path of its own minwise tokens, so two documents stay together from level to level
with a chance equal to their similarity.  Walking ends in the first node small enough to
compare all its members; the number of trees follows from the wanted recall.  In every node
the members are first compared with one of them, another one in each tree, which links
most copies of one text at linear cost.  Only members that are then still in different groups
are compared with each other: pair by pair in small nodes and, in those still large at the bottom,
such as pages of one template, block by block.

Equal sets are one class from the start.  Candidates pass a filter on minwise signatures and
are confirmed on the full sets.  Only links that could still join two groups are confirmed,
because the result is each document's group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.graph import connected_components
from quarry.operators.ordering import zip_with_index
from quarry.session import cut_lineage, scratch_path
from quarry.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
RECALL = 0.9999
LEVELS = 3
# Nodes of up to so many documents are compared exhaustively.
SMALL_NODE = 32
# Documents in a block of those that are compared in full.
BLOCK = 512
# Up to so many links between groups are followed in one task instead of in rounds.
FEW_LINKS = 50_000

_ROLL = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def trees_for(recall: float, similarity: float, levels: int = LEVELS) -> int:
    """Trees needed for a pair at the threshold to share a bottom node at least once."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**levels))


def shingles(text: bytes, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a UTF-8 text's runs of ``size`` words.

    A to Z are lower-cased and words end at ASCII blanks.  Fewer words make one shingle
    together; none make an empty set.
    """
    words = text.lower().split()  # on bytes both change and split at ASCII only
    if not words:
        return np.empty(0, np.uint64)
    one = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = min(size, len(words))
    run = one[: len(one) - n + 1] + np.uint64(n)
    for k in range(1, n):
        run = (run ^ (run >> np.uint64(32))) * _ROLL + one[k : len(one) - n + 1 + k]
    run = (run ^ (run >> np.uint64(29))) * _MIX
    return np.unique(run ^ (run >> np.uint64(32)))


def signature(hashes: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """For each factor the set's minwise token: the least product, of which 32 bits are kept."""
    least = np.full(len(factors), np.iinfo(np.uint64).max)
    for at in range(0, len(hashes), 4096):
        least = np.minimum(least, (factors[:, None] * hashes[None, at : at + 4096]).min(axis=1))
    return (least * _MIX >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _as_bytes(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    return docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))


def signatures(docs: DataFrame, length: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, digest, tokens``: equal digests mean equal sets; tokens are minwise."""
    factors = np.random.default_rng(7).integers(1, 2**63, length, np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(x.as_py()) for x in batch.column(1)]
            tokens = [signature(s, factors) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(map(len, sets), pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                    pa.array(tokens, pa.list_(pa.int32())),
                ],
                names=["doc_id", "n_shingles", "digest", "tokens"],
            )

    rows = _as_bytes(docs, doc_id, text)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(sign, f"doc_id {kind}, n_shingles long, digest binary, tokens array<int>")


def _stars(nodes: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of every node's members with one of them.

    That member is least by a hash that differs from node to node, found without gathering a node.
    """
    pivots = nodes.groupBy("node").agg(F.min_by("id", F.xxhash64("id", "node")).alias("pivot"))
    pairs = nodes.join(pivots, "node").where("id != pivot")
    return pairs.select(F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b")).distinct()


def _pairs_between_groups(nodes: DataFrame, groups: DataFrame) -> DataFrame:
    """Every pair ``a < b`` within small nodes whose ends are in different groups so far."""
    grouped = nodes.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "node", F.struct("id", F.coalesce("component", "id").alias("group")).alias("member")
    )
    members = grouped.groupBy("node").agg(F.sort_array(F.collect_set("member")).alias("m"))
    pairs = F.expr(
        "flatten(transform(m, (x, i) -> transform(filter(slice(m, i + 2, size(m)), y -> y.group != x.group), y -> struct(x.id AS a, y.id AS b))))"
    )
    return members.select(F.explode(pairs).alias("p")).select("p.a", "p.b").distinct()


def chosen_path_nodes(classes: DataFrame, trees: int, small: int = SMALL_NODE) -> DataFrame:
    """``id, node, large``: the nodes with two documents or more in which the paths end."""
    paths = ", ".join(
        f"xxhash64(t, {', '.join(f'tokens[t * {LEVELS} + {i}]' for i in range(level + 1))}) AS n{level}" for level in range(LEVELS)
    )
    walk = classes.select(
        "id", F.explode(F.expr(f"transform(sequence(0, {trees - 1}), t -> struct(t AS tree, {paths}))")).alias("p")
    ).select("id", "p.*")
    ended = []
    for level in range(LEVELS):
        walk = walk.drop("node").withColumnRenamed(f"n{level}", "node")
        sizes = walk.groupBy("node").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
        nodes = cut_lineage(walk.join(sizes, "node"))
        last = level == LEVELS - 1
        ended.append((nodes if last else nodes.where(F.col("_n") <= small)).select("id", "node", (F.col("_n") > small).alias("large")))
        walk = nodes.where(F.col("_n") > small).drop("_n")
    return reduce(DataFrame.union, ended)


def _likely(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Drop pairs whose sizes or signatures rule the similarity out; add the signatures' agreement.

    The signature of a pair at the threshold agrees in fewer places than asked here about
    once in ten million times.
    """
    length = classes.select(F.size("tokens")).first()
    if length is None:
        return pairs.withColumn("agree", F.lit(0))
    share = percent / 100
    least = max(1, math.floor(length[0] * share - 5.2 * math.sqrt(length[0] * share * (1 - share))))
    # Seven bits of each token tell enough, and travel with every pair.
    short = F.expr("transform(tokens, x -> CAST(x & 127 AS tinyint))")
    left = classes.select(F.col("id").alias("a"), F.col("n_shingles").alias("_na"), short.alias("_ta"))
    right = classes.select(F.col("id").alias("b"), F.col("n_shingles").alias("_nb"), short.alias("_tb"))
    agree = F.expr("aggregate(zip_with(_ta, _tb, (x, y) -> int(x = y)), 0, (s, x) -> s + x)")
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .where(100 * F.least("_na", "_nb") >= percent * F.greatest("_na", "_nb"))
        .select("a", "b", agree.alias("agree"))
        .where(F.col("agree") >= least)
    )


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full sets reach the similarity."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("_sa"), batch.column("_sb")):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    both = pairs.select("a", "b").join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("_sa")), "a")
    both = both.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("_sb")), "b")
    kind = pairs.schema["a"].dataType.simpleString()
    return both.mapInArrow(confirm, f"a {kind}, b {kind}")


def _across(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs whose ends are in different groups so far."""
    side = lambda c: groups.select(F.col("node").alias(c), F.col("component").alias(f"_g{c}"))
    joined = pairs.join(side("a"), "a", "left").join(side("b"), "b", "left")
    return joined.where(F.coalesce("_ga", "a") != F.coalesce("_gb", "b")).select("a", "b")


def _united(links: DataFrame) -> DataFrame:
    """``node, component`` of the ends of links ``a, b``; the component is its smallest node."""
    links = cut_lineage(links.where("a != b").distinct())
    if links.count() > FEW_LINKS:
        return _groups(links)

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends = [batch.column(c) for batch in batches for c in ("a", "b")]
        if not ends:
            return
        nodes = pa.concat_arrays(ends[::2] + ends[1::2])
        _, first, codes = np.unique([str(n) for n in nodes.to_pylist()], return_index=True, return_inverse=True)
        parent = list(range(len(first)))

        def root(x: int) -> int:
            while parent[x] != x:
                parent[x] = x = parent[parent[x]]
            return x

        half = len(codes) // 2
        for a, b in zip(codes[:half].tolist(), codes[half:].tolist()):
            parent[root(a)] = root(b)
        yield pa.RecordBatch.from_arrays(
            [nodes.take(pa.array(first)), pa.array([root(x) for x in range(len(first))], pa.int64())], names=["node", "_root"]
        )

    kind = links.schema["a"].dataType.simpleString()
    rooted = links.coalesce(1).mapInArrow(unite, f"node {kind}, _root long")
    return cut_lineage(rooted.select("node", F.min("node").over(Window.partitionBy("_root")).alias("component")))


def _unsettled(large: DataFrame, groups: DataFrame) -> DataFrame:
    """``id, group, crowd``: members of large nodes that hold more than one group.

    Groups that meet in a node are in one crowd, so that documents sharing many nodes are
    compared once.
    """
    grouped = large.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "id", "node", F.coalesce("component", "id").alias("group")
    )
    mixed = grouped.groupBy("node").agg(F.min("group").alias("_low"), F.max("group").alias("_high")).where("_low != _high")
    members = cut_lineage(grouped.join(mixed, "node").select("id", "group", "_low").distinct())
    if members.isEmpty():
        return members.withColumnRenamed("_low", "crowd")
    crowds = _united(members.select(F.col("_low").alias("a"), F.col("group").alias("b")))
    crowds = crowds.select(F.col("node").alias("group"), F.col("component").alias("crowd"))
    return members.select("id", "group").distinct().join(crowds, "group")


def _common_counts(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, width: int = 4096) -> np.ndarray:
    """How many elements each of the sets ``left`` has in common with each of ``right``."""
    _, codes, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = np.flatnonzero(times[codes] > 1)
    codes, row = (np.cumsum(times > 1) - 1)[codes[shared]], row[shared]
    order = np.argsort(codes)
    codes, row = codes[order], row[order]
    common = np.zeros((len(left), len(right)))
    for start in range(0, int(codes[-1]) + 1 if len(codes) else 0, width):
        a, b = np.searchsorted(codes, (start, start + width))
        present = np.zeros((len(sets), width), np.float32)
        present[row[a:b], codes[a:b] - start] = 1
        common += present[left] @ present[right].T
    return common


def _links_in_crowds(members: DataFrame, sets: DataFrame, percent: int, block: int = BLOCK) -> DataFrame:
    """Pairs ``a, b`` that link all groups of a crowd with similar documents, each with each compared.

    A task holds two blocks of documents at a time.  Blocks follow the order of the groups, and
    two blocks of one and the same group are not compared.
    """
    placed = zip_with_index(members.orderBy("crowd", "group", "id"), "_at").withColumn("block", F.expr(f"_at div {block}"))
    placed = cut_lineage(placed.select("crowd", "block", "group", "id"))
    blocks = placed.groupBy("crowd", "block").agg(F.min("group").alias("low"), F.max("group").alias("high"))
    x, y = (blocks.select("crowd", *(F.col(c).alias(f"{c}_{side}") for c in ("block", "low", "high"))) for side in "xy")
    meetings = x.join(y, "crowd").where("block_x <= block_y AND NOT (low_x = high_y AND high_x = low_y)")
    meetings = meetings.select("crowd", "block_x", "block_y", F.explode(F.array_distinct(F.array("block_x", "block_y"))).alias("block"))

    def link(table: pa.Table) -> pa.Table:
        found = [np.frombuffer(s.as_buffer(), np.uint64) for s in table["shingles"]]
        sizes = np.array([len(s) for s in found])
        place, first = table["block"].to_numpy(), table["block_x"][0].as_py()
        left = np.flatnonzero(place == first)
        right = np.flatnonzero(place != first) if (place != first).any() else left
        common = _common_counts(found, left, right)
        i, j = np.nonzero(100 * common >= percent * (sizes[left][:, None] + sizes[right] - common))
        i, j = left[i], right[j]
        group = np.unique([str(g) for g in table["group"].to_pylist()], return_inverse=True)[1]
        a, b = [], []
        while len(apart := np.flatnonzero(group[i] != group[j])):
            i, j = i[apart], j[apart]
            a.append(i[0])
            b.append(j[0])
            group[group == group[j[0]]] = group[i[0]]
        named = table["group"].combine_chunks()
        return pa.table({"a": named.take(pa.array(a, pa.int64())), "b": named.take(pa.array(b, pa.int64()))})

    kind = members.schema["group"].dataType.simpleString()
    both = meetings.join(placed, ["crowd", "block"]).join(sets, "id")
    return both.groupBy("crowd", "block_x", "block_y").applyInArrow(link, f"a {kind}, b {kind}")


def near_duplicate_groups(
    docs: DataFrame,
    percent: int = SIMILARITY_PERCENT,
    recall: float = RECALL,
    small: int = SMALL_NODE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent``.

    Returns one row per input row: ``doc_id, n_shingles, component_id, kept``.  The group is
    named by its smallest id, and only that document is kept.  Null texts and texts
    without words are in no group but their own.  Rows must not share an id, or each
    counts as kept where the id is the group's smallest.  Rows without an id are in no group:
    their component is null and they are kept.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    trees = trees_for(recall, percent / 100)
    path = scratch_path(spark, "near-duplicates")
    signatures(docs, trees * LEVELS, doc_id, text).write.parquet(f"{path}/signed")
    signed = spark.read.parquet(f"{path}/signed")
    # One class for each different set, named by its smallest document.
    names = signed.where("digest IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("id"))
    names.write.parquet(f"{path}/names")
    names = spark.read.parquet(f"{path}/names")
    named = names.withColumnRenamed("digest", "_digest")
    classes = signed.join(named, (F.col("doc_id") == F.col("id")) & (F.col("digest") == F.col("_digest")))
    classes.select("id", "n_shingles", "tokens").dropDuplicates(["id"]).write.parquet(f"{path}/classes")
    classes = spark.read.parquet(f"{path}/classes")

    chosen_path_nodes(classes, trees, small).write.parquet(f"{path}/nodes")
    nodes = spark.read.parquet(f"{path}/nodes")
    wanted, large = nodes.select("id").distinct(), nodes.where("large").select("id", "node")

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([shingles(x.as_py()).tobytes() for x in batch.column(1)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), sets], names=["id", "shingles"])

    texts = _as_bytes(docs, doc_id, text).withColumnRenamed("doc_id", "id").join(wanted, "id", "left_semi")
    kind = texts.schema["id"].dataType.simpleString()
    texts.mapInArrow(full_sets, f"id {kind}, shingles binary").write.parquet(f"{path}/sets")
    sets = spark.read.parquet(f"{path}/sets")

    # First each document's likeliest partner, then only what could still join two groups.
    candidates = cut_lineage(_likely(_stars(nodes), classes, percent))
    best = candidates.groupBy("b").agg(F.max_by("a", F.struct("agree", "a")).alias("a")).select("a", "b")
    links = cut_lineage(_confirmed(best, sets, percent))
    groups = _united(links)
    links = cut_lineage(links.union(_confirmed(_across(candidates, groups), sets, percent)))
    groups = _united(links)
    apart = _pairs_between_groups(nodes.where("NOT large").select("id", "node"), groups)
    more = cut_lineage(_confirmed(_likely(apart, classes, percent), sets, percent))
    if not more.isEmpty():
        groups = _united(links.union(more))
    found = names.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "digest", F.coalesce("component", "id").alias("_group")
    )
    unsettled = _unsettled(large, groups)
    if not unsettled.isEmpty():
        joined = _united(_links_in_crowds(unsettled, sets, percent)).withColumnRenamed("node", "_group")
        found = found.join(joined, "_group", "left").select("digest", F.coalesce("component", "_group").alias("_group"))
    return signed.join(found, "digest", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("_group", "doc_id")).alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("_group", "doc_id"), F.lit(True)).alias("kept"),
    )


def _groups(links: DataFrame) -> DataFrame:
    return cut_lineage(connected_components(links.select(F.col("a").alias("node_a"), F.col("b").alias("node_b"))))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, by five-word shingles at a similarity of 0.75."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
