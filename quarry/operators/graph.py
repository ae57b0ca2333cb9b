"""Graph operators over edge DataFrames.

Graphs are undirected edge tables ``(node_a, node_b)`` with ``node_a <= node_b``;
node ids are any orderable type (strings compare by code point).  Iterative
algorithms run one Spark job per round and checkpoint their state to the
shared checkpoint folder, so plans stay small and survive lost executors.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import cut_lineage, scratch_tables

MAX_ROUNDS = 200
# Nodes whose shortest paths are followed when betweenness is estimated.
SAMPLED_SOURCES = 128
# Rows that the shortest-path searches of one batch of sources may hold, over all levels.
BATCH_ROWS = 50_000_000


def undirected_edges(raw: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """One row per distinct unordered pair; self-loops kept once as ``(x, x)``."""
    a, b = F.col(src), F.col(dst)
    return raw.select(F.least(a, b).alias("node_a"), F.greatest(a, b).alias("node_b")).distinct()


def without_self_loops(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("node_a") != F.col("node_b"))


def graph_nodes(edges: DataFrame) -> DataFrame:
    """Every node named by an edge, self-loop-only nodes included."""
    return edges.select(F.col("node_a").alias("node")).union(edges.select(F.col("node_b").alias("node"))).distinct()


def both_directions(edges: DataFrame) -> DataFrame:
    """``(src, dst)`` twice per undirected edge."""
    return edges.select(F.col("node_a").alias("src"), F.col("node_b").alias("dst")).union(
        edges.select(F.col("node_b").alias("src"), F.col("node_a").alias("dst"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the smallest node of u's neighbourhood."""
    adj = both_directions(edges)
    low = adj.groupBy("src").agg(F.min("dst").alias("_m")).withColumn("_m", F.least("_m", "src"))
    out = adj.where(F.col("dst") > F.col("src")).join(low, "src").select(
        F.col("dst").alias("_v"), F.col("_m")
    )
    return out.select(F.least("_v", "_m").alias("node_a"), F.greatest("_v", "_m").alias("node_b")).where(
        F.col("node_a") != F.col("node_b")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    adj = both_directions(edges).where(F.col("dst") < F.col("src"))
    low = adj.groupBy("src").agg(F.min("dst").alias("_m"))
    members = adj.select(F.col("src").alias("_u"), F.col("dst").alias("_v")).union(
        low.select(F.col("src").alias("_u"), F.col("src").alias("_v"))
    )
    out = members.join(low.withColumnRenamed("src", "_u"), "_u").select("_v", "_m")
    kept = out.select(F.least("_v", "_m").alias("node_a"), F.greatest("_v", "_m").alias("node_b")).where(
        F.col("node_a") != F.col("node_b")
    )
    # Edges whose larger end has no smaller neighbour are untouched by small-star.
    return kept.distinct()


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """``(node, component)``: component is the smallest node id connected to the node.

    Alternates large-star and small-star rounds (Kiveris et al., 2014) until the
    edge set stops changing; every round is checkpointed.  ``nodes`` adds
    isolated nodes (they are their own component).
    """
    current = cut_lineage(without_self_loops(edges).select("node_a", "node_b").distinct())
    for _ in range(MAX_ROUNDS):
        nxt = cut_lineage(_small_star(_large_star(current)))
        same = nxt.count() == current.count() and nxt.exceptAll(current).isEmpty()
        current = nxt
        if same:
            break
    else:
        raise RuntimeError("connected components did not converge")
    labels = both_directions(current).groupBy("src").agg(F.min("dst").alias("_m")).select(
        F.col("src").alias("node"), F.least("src", "_m").alias("component")
    )
    all_nodes = nodes if nodes is not None else graph_nodes(edges)
    return all_nodes.join(labels, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def modularity(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """One row ``(edges, communities, modularity)`` for a node labelling.

    Q = sum over communities c of L_c / m - (d_c / 2m)^2 on the simple graph
    without self-loops.  ``labels`` is ``(node, community)``.
    """
    simple = without_self_loops(edges)
    lab_a = labels.select(F.col("node").alias("node_a"), F.col("community").alias("_ca"))
    lab_b = labels.select(F.col("node").alias("node_b"), F.col("community").alias("_cb"))
    tagged = simple.join(lab_a, "node_a").join(lab_b, "node_b")
    m = simple.agg(F.count(F.lit(1)).alias("edges"))
    inside = tagged.where(F.col("_ca") == F.col("_cb")).groupBy(F.col("_ca").alias("community")).agg(F.count(F.lit(1)).alias("_l"))
    degree = (
        tagged.select(F.col("_ca").alias("community"))
        .union(tagged.select(F.col("_cb").alias("community")))
        .groupBy("community")
        .agg(F.count(F.lit(1)).alias("_d"))
    )
    per = degree.join(inside, "community", "left").crossJoin(F.broadcast(m))
    term = F.coalesce(F.col("_l"), F.lit(0)) / F.col("edges") - F.pow(F.col("_d") / (2 * F.col("edges")), 2)
    q = per.agg(F.sum(term).alias("modularity"))
    communities = labels.agg(F.count_distinct("community").alias("communities"))
    return m.crossJoin(communities).crossJoin(q).select(
        "edges", "communities", F.coalesce("modularity", F.lit(0.0)).alias("modularity")
    )


def _bfs_levels(adj: DataFrame, sources: DataFrame, store: Callable[[DataFrame], DataFrame]) -> list[DataFrame]:
    """Shortest-path levels from every source at once.

    ``adj`` is ``(src, dst)`` and ``sources`` is ``(s)``.  Returns one stored table
    per distance ``(s, v, sigma)`` where sigma counts shortest s-v paths.  In an
    undirected graph the neighbours of level k lie in levels k-1, k or k+1, so
    the next level is the neighbours of level k minus levels k-1 and k: no
    ever-growing visited set is joined.
    """
    level = store(sources.select("s", F.col("s").alias("v"), F.lit(1.0).alias("sigma")))
    levels = [level]
    previous = None
    while True:
        reached = (
            level.join(adj.withColumnRenamed("src", "v"), "v")
            .groupBy("s", F.col("dst").alias("v"))
            .agg(F.sum("sigma").alias("sigma"))
        )
        seen = level.select("s", "v") if previous is None else level.select("s", "v").union(previous.select("s", "v"))
        nxt = store(reached.join(seen, ["s", "v"], "left_anti"))
        if nxt.isEmpty():
            break
        previous, level = level, nxt
        levels.append(level)
    return levels


def dense_node_ids(edges: DataFrame) -> DataFrame:
    """``(node, _id)``: a unique long id for every node, so graph searches shuffle numbers, not text.

    The ids are assigned once and written with the checkpoint, so every later
    use sees the same ids.
    """
    return cut_lineage(graph_nodes(edges).withColumn("_id", F.monotonically_increasing_id()))


def _batch_credits(adj: DataFrame, sources: DataFrame) -> DataFrame:
    """``(x, y, credit)`` of the shortest paths from a batch of sources ``(s)``, written once.

    The searches' state holds a row for each source and node it reaches; it is deleted
    before the batch's credits are returned.
    """
    with scratch_tables(adj.sparkSession, "searches") as store:
        levels = _bfs_levels(adj, sources, store)
        credits = []
        delta = None
        for k in range(len(levels) - 1, 0, -1):
            below = levels[k].select("s", F.col("v").alias("w"), F.col("sigma").alias("_sw"))
            if delta is not None:
                below = below.join(delta.withColumnRenamed("v", "w"), ["s", "w"], "left")
            else:
                below = below.withColumn("_delta", F.lit(0.0))
            below = below.withColumn("_delta", F.coalesce("_delta", F.lit(0.0)))
            above = levels[k - 1].select("s", "v", F.col("sigma").alias("_sv"))
            linked = below.join(adj.select(F.col("src").alias("w"), F.col("dst").alias("v")), "w").join(above, ["s", "v"])
            c = linked.select("s", "v", "w", (F.col("_sv") / F.col("_sw") * (1 + F.col("_delta"))).alias("_c"))
            c.persist(StorageLevel.MEMORY_AND_DISK)
            delta = store(c.groupBy("s", "v").agg(F.sum("_c").alias("_delta")))
            credits.append(store(c.groupBy(F.least("v", "w").alias("x"), F.greatest("v", "w").alias("y")).agg(F.sum("_c").alias("credit"))))
            c.unpersist()
        if not credits:
            return adj.sparkSession.createDataFrame([], "x long, y long, credit double")
        return cut_lineage(reduce(DataFrame.unionByName, credits).groupBy("x", "y").agg(F.sum("credit").alias("credit")))


def edge_credits(edges: DataFrame, sources: DataFrame, batch_rows: int = BATCH_ROWS) -> DataFrame:
    """Brandes' dependency accumulation summed over the given sources.

    Returns ``(node_a, node_b, credit)``: the sum over sources s and targets t of
    the fraction of shortest s-t paths through the edge.  Over all sources
    every unordered pair is counted twice.  The searches run on dense long ids, in batches of
    sources that reach about ``batch_rows`` nodes in all; between batches only the
    edges' running sums are kept.
    """
    ids = dense_node_ids(edges)
    simple = (
        without_self_loops(edges)
        .join(ids.select(F.col("node").alias("node_a"), F.col("_id").alias("a")), "node_a")
        .join(ids.select(F.col("node").alias("node_b"), F.col("_id").alias("b")), "node_b")
    )
    adj = cut_lineage(
        simple.select(F.col("a").alias("src"), F.col("b").alias("dst")).union(
            simple.select(F.col("b").alias("src"), F.col("a").alias("dst"))
        )
    )
    asked = cut_lineage(sources.join(ids, "node").select(F.col("_id").alias("s")))
    batches = max(1, math.ceil(asked.count() * ids.count() / batch_rows))
    summed = None
    for i in range(batches):
        part = _batch_credits(adj, asked.where(F.pmod(F.xxhash64("s"), F.lit(batches)) == i))
        if summed is not None:
            part = cut_lineage(summed.unionByName(part).groupBy("x", "y").agg(F.sum("credit").alias("credit")))
        summed = part
    named = summed.join(ids.select(F.col("_id").alias("x"), F.col("node").alias("_nx")), "x").join(
        ids.select(F.col("_id").alias("y"), F.col("node").alias("_ny")), "y"
    )
    return named.select(
        F.least("_nx", "_ny").alias("node_a"), F.greatest("_nx", "_ny").alias("node_b"), "credit"
    )


def edge_betweenness(edges: DataFrame) -> DataFrame:
    """Exact unnormalised edge betweenness of the simple graph (self-loops dropped)."""
    simple = without_self_loops(edges)
    credits = edge_credits(simple, graph_nodes(simple))
    return simple.join(credits, ["node_a", "node_b"], "left").select(
        "node_a", "node_b", (F.coalesce("credit", F.lit(0.0)) / 2).alias("betweenness")
    )


def approx_edge_betweenness(edges: DataFrame, sources: int = SAMPLED_SOURCES, seed: int = 7) -> DataFrame:
    """Edge betweenness estimated from shortest paths of ``sources`` nodes, chosen by hash.

    Their credits are scaled by nodes / sources.  The cost grows with the edges, not with
    their square; a graph with no more nodes than ``sources`` gets the exact values.
    """
    simple = without_self_loops(edges)
    nodes = graph_nodes(simple)
    sampled = cut_lineage(nodes.orderBy(F.xxhash64(F.col("node"), F.lit(seed)), "node").limit(sources))
    counts = nodes.agg(F.count(F.lit(1)).alias("_n")).crossJoin(sampled.agg(F.count(F.lit(1)).alias("_k")))
    credits = edge_credits(simple, sampled)
    return (
        simple.join(credits, ["node_a", "node_b"], "left")
        .crossJoin(F.broadcast(counts))
        .select(
            "node_a",
            "node_b",
            (F.coalesce("credit", F.lit(0.0)) * F.col("_n") / F.col("_k") / 2).alias("betweenness"),
            F.col("_k").alias("sources"),
        )
    )


def _significant(v, digits: int = 9):
    """``v`` rounded to ``digits`` significant digits (0 stays 0)."""
    e = F.floor(F.log10(F.abs(v))) - (digits - 1)
    return F.when(v == 0, F.lit(0.0)).otherwise(F.round(v / F.pow(F.lit(10.0), e)) * F.pow(F.lit(10.0), e))


def _connected(edges: DataFrame, a, b) -> bool:
    """Whether ``b`` is reachable from ``a`` (single-source breadth-first search)."""
    spark = edges.sparkSession
    adj = both_directions(edges)
    schema = edges.schema["node_a"].dataType.simpleString()
    frontier = spark.createDataFrame([(a,)], f"v {schema}")
    seen = frontier
    while True:
        nxt = frontier.join(adj.withColumnRenamed("src", "v"), "v").select(F.col("dst").alias("v")).distinct()
        nxt = cut_lineage(nxt.join(seen, "v", "left_anti"))
        if nxt.isEmpty():
            return False
        if not nxt.where(F.col("v") == F.lit(b)).isEmpty():
            return True
        seen = cut_lineage(seen.union(nxt))
        frontier = nxt


def girvan_newman_split(edges: DataFrame) -> DataFrame:
    """First Girvan-Newman split: ``(node, community)``.

    Repeatedly removes the edge of highest exact betweenness (values equal to 9
    significant digits tie; the smallest (node_a, node_b) goes first) until the
    number of components rises, which happens exactly when the removed edge's
    ends are no longer connected.  Communities are named by their smallest node.
    """
    nodes = graph_nodes(edges)
    current = cut_lineage(without_self_loops(edges).select("node_a", "node_b"))
    while not current.isEmpty():
        eb = edge_betweenness(current)
        top = eb.orderBy(_significant(F.col("betweenness")).desc(), "node_a", "node_b").select("node_a", "node_b").first()
        current = cut_lineage(current.where(~((F.col("node_a") == F.lit(top.node_a)) & (F.col("node_b") == F.lit(top.node_b)))))
        if not _connected(current, top.node_a, top.node_b):
            break
    labels = connected_components(current, nodes)
    return labels.select("node", F.col("component").alias("community"))


def girvan_newman_approx_split(edges: DataFrame, sources: int = SAMPLED_SOURCES, share: float = 0.01) -> DataFrame:
    """First community split of a large graph: ``(node, community)``, named by the smallest node.

    Each round estimates betweenness on the edges still there and removes those above its
    ``1 - share`` quantile, or the highest where none is above, until there are more
    components than at the start.  The share doubles from round to round, so a graph of any
    size splits after a few.
    """
    nodes = cut_lineage(graph_nodes(edges))
    current = cut_lineage(without_self_loops(edges).select("node_a", "node_b"))
    labels = cut_lineage(connected_components(current, nodes))
    start = labels.select("component").distinct().count()
    while not current.isEmpty():
        ranked = cut_lineage(
            approx_edge_betweenness(current, sources).select("node_a", "node_b", _significant(F.col("betweenness")).alias("_b"))
        )
        limits = ranked.agg(F.percentile_approx("_b", max(0.0, 1 - share), 10000).alias("_limit"), F.max("_b").alias("_top"))
        kept = (F.col("_b") <= F.col("_limit")) & (F.col("_b") < F.col("_top"))
        current = cut_lineage(ranked.crossJoin(F.broadcast(limits)).where(kept).select("node_a", "node_b"))
        labels = cut_lineage(connected_components(current, nodes))
        if labels.select("component").distinct().count() > start:
            break
        share *= 2
    return labels.select("node", F.col("component").alias("community"))


def community_sizes(labels: DataFrame) -> DataFrame:
    """``(community, size, rank)``: sizes descending, ties by community id.

    The rank is the row position after a global sort: the sorted ranges are
    numbered in place and offset by the sizes of the ranges before them, so
    no task holds every community.
    """
    from quarry.operators.ordering import zip_with_index

    sizes = labels.groupBy("community").agg(F.count(F.lit(1)).alias("size"))
    ordered = sizes.orderBy(F.col("size").desc(), F.col("community"))
    return zip_with_index(ordered, "_pos").select(
        "community", "size", (F.col("_pos") + 1).cast("int").alias("rank")
    )
