"""Louvain community detection (Blondel et al., 2008) as Spark jobs.

A level repeats parallel local-moving rounds.  In a round every node scores
each neighbouring community c by ``k_in(c) - tot(c) * k / 2m`` (the
modularity gain of joining c, up to a constant factor) against staying put,
and moves to the best community when that gains.  All nodes decide at once,
so three rules keep the rounds from undoing each other: when one of two
neighbours would join the community the other is leaving, only the one with
the larger gain moves, so no pair swaps or chases the other; a node alone in its community moves
to another lone node's community only if that id is smaller (Lu, Halappanavar
and Kalyanaraman, 2015); and a round whose moves do not raise modularity is
retried with only a hash-chosen half of the nodes allowed to move; if that
fails too the level ends.  The whole state is
one edge table that carries the communities of both ends, so the links into each
community, the modularity and the next level's contracted graph are plain
aggregates of it; only moves are joined back, once for each end.

The result is deterministic; the single-machine algorithm visits nodes in a
random order, so partitions differ between implementations and are judged by
modularity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.graph import graph_nodes, without_self_loops
from quarry.operators.ordering import zip_with_index
from quarry.session import cut_lineage

# A level stops when a round raises modularity by less than this.
MIN_GAIN = 1e-7


def _edge_state(g: DataFrame) -> DataFrame:
    """``(u, v, w, k, cu, cv, old)`` of the weighted graph ``(a, b, w)``, every node its own community.

    Edges stand both ways.  Every node also has one row with ``u = v``, whose weight is twice
    that of its self-loops, so that it always meets its own community.  ``k`` is the weighted
    degree of ``u``, ``cu`` and ``cv`` are the ends' communities and ``old`` is ``cu`` a round ago.
    """
    ends = g.select(F.explode(F.array(F.struct(F.col("a").alias("u"), F.col("b").alias("v")), F.struct(F.col("b").alias("u"), F.col("a").alias("v")))).alias("e"), "w")
    both = ends.select("e.u", "e.v", "w")
    nodes = both.groupBy("u").agg(F.sum("w").alias("k"), F.sum(F.when(F.col("u") == F.col("v"), F.col("w")).otherwise(0.0)).alias("w"))
    edges = both.where("u != v").join(nodes.select("u", "k"), "u").select("u", "v", "w", "k")
    rows = edges.union(nodes.select("u", F.col("u").alias("v"), "w", "k"))
    return rows.select("*", F.col("u").alias("cu"), F.col("v").alias("cv"), F.col("u").alias("old"))


def _wanted_moves(state: DataFrame, m2: float, active: Column) -> DataFrame:
    """``(u, c, new, rank)``: nodes that gain by leaving ``c`` for ``new``; the largest gain has the largest rank."""
    members = state.where("u = v").groupBy(F.col("cu").alias("cv")).agg(F.sum("k").alias("tot"), F.count(F.lit(1)).alias("size"))
    links = state.groupBy("u", "cv").agg(
        F.sum(F.when(F.col("u") != F.col("v"), F.col("w")).otherwise(0.0)).alias("kin"),
        F.first("k").alias("k"),
        F.first("cu").alias("c"),
    )
    own = F.col("cv") == F.col("c")
    # Highest gain; equal gains go to the smallest community id.
    option = F.struct((F.col("tot") * F.col("k") / m2 - F.col("kin")).alias("loss"), F.col("cv").alias("new"))
    upwards = (F.col("size") == 1) & (F.col("cv") > F.col("c"))
    best = (
        links.join(members, "cv")
        .groupBy("u", "c")
        .agg(
            F.max(F.when(own, F.col("kin") - (F.col("tot") - F.col("k")) * F.col("k") / m2)).alias("stay"),
            F.max(F.when(own, F.col("size"))).alias("size"),
            F.min(F.when(~own, option)).alias("any"),
            F.min(F.when(~own & ~upwards, option)).alias("down"),
        )
        # A lone node joins another lone node only if that node's id is smaller.
        .select("u", "c", "stay", F.when(F.col("size") == 1, F.col("down")).otherwise(F.col("any")).alias("best"))
    )
    gain = -F.col("best.loss") - F.col("stay")
    return best.where(active & (gain > 1e-12)).select(
        "u", "c", "best.new", F.struct(gain.alias("gain"), (-F.xxhash64("u")).alias("hash")).alias("rank")
    )


def _moved(state: DataFrame, wanted: DataFrame) -> DataFrame:
    """The edge table after the moves that no neighbour's move contradicts."""
    # Two neighbours conflict when one would join the community the other is
    # leaving; of such a pair only the larger gain (then a hash order) moves.
    rivals = (
        state.where("u != v").select("u", "v")
        .join(wanted, "u")
        .join(wanted.select(F.col("u").alias("v"), F.col("c").alias("vc"), F.col("new").alias("vnew"), F.col("rank").alias("vrank")), "v")
        .where("(new = vc OR vnew = c) AND vrank > rank")
        .select("u")
        .distinct()
    )
    moves = cut_lineage(wanted.join(rivals, "u", "left_anti").select("u", "new"))
    return (
        state.join(moves.withColumnRenamed("new", "nu"), "u", "left")
        .join(moves.select(F.col("u").alias("v"), F.col("new").alias("nv")), "v", "left")
        .select("u", "v", "w", "k", F.coalesce("nu", "cu").alias("cu"), F.coalesce("nv", "cv").alias("cv"), F.col("cu").alias("old"))
    )


def _modularity_and_moves(state: DataFrame, m2: float) -> tuple[float, int]:
    """Modularity of the communities and the number of nodes that moved in the last round."""
    node = F.col("u") == F.col("v")
    row = (
        state.groupBy("cu")
        .agg(
            F.sum(F.when(F.col("cu") == F.col("cv"), F.col("w")).otherwise(0.0)).alias("inside"),
            F.sum(F.when(node, F.col("k"))).alias("tot"),
            F.count_if(node & (F.col("cu") != F.col("old"))).alias("moved"),
        )
        .agg(F.sum("inside").alias("inside"), F.sum(F.col("tot") * F.col("tot")).alias("spread"), F.sum("moved").alias("moved"))
        .first()
    )
    return row["inside"] / m2 - row["spread"] / (m2 * m2), row["moved"]


def _one_level(g: DataFrame, max_rounds: int, seed: int) -> tuple[DataFrame, bool]:
    """Local moving on the weighted graph ``(a, b, w)``; returns the edge table and whether it improved."""
    state = cut_lineage(_edge_state(g))
    m2 = state.agg(F.sum("w")).first()[0] or 0.0
    if m2 == 0:
        return state, False
    start_q, _ = _modularity_and_moves(state, m2)
    best_q = start_q
    for r in range(max_rounds):
        accepted = False
        for half in (False, True):
            active = F.lit(True) if not half else F.pmod(F.xxhash64(F.col("u"), F.lit(seed + r)), F.lit(2)) == 0
            proposal = cut_lineage(_moved(state, cut_lineage(_wanted_moves(state, m2, active))))
            q, moved = _modularity_and_moves(proposal, m2)
            if moved == 0:
                break
            if q > best_q + MIN_GAIN:
                state, best_q, accepted = proposal, q, True
                break
        if not accepted:
            break
    else:
        raise RuntimeError(f"no local optimum after {max_rounds} rounds")
    return state, best_q > start_q + MIN_GAIN


def louvain(edges: DataFrame, max_levels: int = 20, max_rounds: int = 100, seed: int = 17) -> DataFrame:
    """``(node, community)`` at resolution 1, communities named by their smallest node.

    ``edges`` is an undirected ``(node_a, node_b)`` table; self-loops are
    ignored and isolated nodes form their own community.
    """
    # Numbers in the order of the names travel through the rounds instead of the names.
    membership = cut_lineage(zip_with_index(graph_nodes(edges).select("node").orderBy("node"), "c"))
    a, b = (membership.select(F.col("node").alias(f"node_{x}"), F.col("c").alias(x)) for x in "ab")
    g = without_self_loops(edges).join(a, "node_a").join(b, "node_b").select("a", "b", F.lit(1.0).alias("w"))
    for level in range(max_levels):
        state, improved = _one_level(g, max_rounds, seed + 1000 * level)
        if not improved:
            break
        joined = state.where("u = v").select(F.col("u").alias("c"), F.col("cu").alias("_next"))
        membership = cut_lineage(membership.join(joined, "c", "left").select("node", F.coalesce("_next", "c").alias("c")))
        # Each edge once; rows of single nodes hold their loops twice.
        once = state.where("u <= v AND w > 0").withColumn("w", F.when(F.col("u") == F.col("v"), F.col("w") / 2).otherwise(F.col("w")))
        g = once.groupBy(F.least("cu", "cv").alias("a"), F.greatest("cu", "cv").alias("b")).agg(F.sum("w").alias("w"))
    else:
        raise RuntimeError(f"communities still merge after {max_levels} levels")
    named = membership.groupBy("c").agg(F.min("node").alias("community"))
    return membership.join(named, "c").select("node", "community")
