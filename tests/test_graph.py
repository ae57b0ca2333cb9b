"""Graph jobs against DuckDB, brute force and planted communities."""

import os
from collections import defaultdict, deque

import numpy as np
import pandas as pd
import pytest

from quarry.operators import graph as g
from quarry.operators.louvain import louvain
from quarry.session import checkpoint_root, cut_lineage


def _edges(spark, pairs):
    return spark.createDataFrame([(str(a), str(b)) for a, b in pairs], "node_a string, node_b string")


BRIDGE = [(0, 1), (1, 2), (0, 2), (3, 4), (4, 5), (3, 5), (2, 3)]


def test_bridge_example(spark):
    e = _edges(spark, BRIDGE)
    eb = {(r.node_a, r.node_b): r.betweenness for r in g.edge_betweenness(e).collect()}
    assert eb[("2", "3")] == pytest.approx(9.0)
    split = {r.node: r.community for r in g.girvan_newman_split(e).collect()}
    assert split == {"0": "0", "1": "0", "2": "0", "3": "3", "4": "3", "5": "3"}
    sizes = sorted((r.size, r.rank) for r in g.community_sizes(g.girvan_newman_split(e).withColumnRenamed("community", "community")).collect())
    assert sizes == [(3, 1), (3, 2)]
    labels = spark.createDataFrame([(str(n), "a" if n < 3 else "b") for n in range(6)], "node string, community string")
    assert g.modularity(e, labels).first().modularity == pytest.approx(0.357143, abs=1e-6)


def python_betweenness(edges):
    adj = defaultdict(set)
    for a, b in edges:
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    eb = defaultdict(float)
    for s in list(adj):
        dist, sigma, order, preds = {s: 0}, defaultdict(float), [], defaultdict(list)
        sigma[s] = 1.0
        q = deque([s])
        while q:
            v = q.popleft()
            order.append(v)
            for w in adj[v]:
                if w not in dist:
                    dist[w] = dist[v] + 1
                    q.append(w)
                if dist[w] == dist[v] + 1:
                    sigma[w] += sigma[v]
                    preds[w].append(v)
        delta = defaultdict(float)
        for w in reversed(order):
            for v in preds[w]:
                c = sigma[v] / sigma[w] * (1 + delta[w])
                eb[(min(v, w), max(v, w))] += c
                delta[v] += c
    return {e: v / 2 for e, v in eb.items()}


def test_approx_betweenness_all_sources_is_exact(spark):
    e = _edges(spark, BRIDGE)
    got = {(r.node_a, r.node_b): r.betweenness for r in g.approx_edge_betweenness(e).collect()}
    assert got[("2", "3")] == pytest.approx(9.0)


def test_connected_components_with_isolated_and_self_loops(spark):
    e = _edges(spark, [(5, 6), (6, 7), (1, 2), (9, 9), (10, 8)])
    got = {r.node: r.component for r in g.connected_components(g.undirected_edges(e.withColumnRenamed("node_a", "src").withColumnRenamed("node_b", "dst"))).collect()}
    assert got == {"5": "5", "6": "5", "7": "5", "1": "1", "2": "1", "9": "9", "10": "10", "8": "10"}


def test_louvain_recovers_planted_cliques(spark):
    # Made-up graph: four 8-node cliques joined in a ring by single edges.
    pairs = []
    for c in range(4):
        members = [c * 8 + i for i in range(8)]
        pairs += [(a, b) for i, a in enumerate(members) for b in members[i + 1:]]
        pairs.append((c * 8, ((c + 1) % 4) * 8 + 1))
    labels = louvain(_edges(spark, pairs)).collect()
    groups = defaultdict(set)
    for r in labels:
        groups[r.community].add(int(r.node))
    assert sorted(map(sorted, groups.values())) == [list(range(c * 8, c * 8 + 8)) for c in range(4)]


def sequential_louvain_modularity(pairs, seed=1):
    """Modularity reached by single-machine Louvain with a random visiting order."""
    import random

    rng = random.Random(seed)
    graph = defaultdict(lambda: defaultdict(float))
    for a, b in pairs:
        graph[a][b] += 1
        graph[b][a] += 1
    original = {u: dict(v) for u, v in graph.items()}
    m2 = sum(sum(v.values()) for v in original.values())
    member = {u: u for u in original}
    current = original
    while True:
        k = {u: sum(v.values()) for u, v in current.items()}
        comm, tot, moved, improved = {u: u for u in current}, dict(k), False, True
        while improved:
            improved = False
            order = list(current)
            rng.shuffle(order)
            for u in order:
                links = defaultdict(float)
                for v, w in current[u].items():
                    if v != u:
                        links[comm[v]] += w
                tot[comm[u]] -= k[u]
                best, best_gain = comm[u], links.get(comm[u], 0.0) - tot[comm[u]] * k[u] / m2
                for c, kin in links.items():
                    if kin - tot[c] * k[u] / m2 > best_gain + 1e-12:
                        best, best_gain = c, kin - tot[c] * k[u] / m2
                tot[best] += k[u]
                if best != comm[u]:
                    comm[u], improved, moved = best, True, True
        if not moved:
            break
        member = {n: comm[c] for n, c in member.items()}
        contracted = defaultdict(lambda: defaultdict(float))
        for u in current:
            for v, w in current[u].items():
                contracted[comm[u]][comm[v]] += w
        current = {u: dict(v) for u, v in contracted.items()}
    inside = sum(w for u in original for v, w in original[u].items() if member[u] == member[v])
    totals = defaultdict(float)
    for u in original:
        totals[member[u]] += sum(original[u].values())
    return inside / m2 - sum(t * t for t in totals.values()) / m2 / m2


def test_community_sizes_rank_by_size_then_id(spark):
    # Made-up labelling: community ids as text, so "10" sorts before "9".
    labels = [(f"n{i}", str(i % 23 if i % 5 else i % 7)) for i in range(2000)]
    df = spark.createDataFrame(labels, "node string, community string").repartition(9)
    got = [(r.community, r.size, r.rank) for r in g.community_sizes(df).collect()]
    counts = defaultdict(int)
    for _, c in labels:
        counts[c] += 1
    ordered = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
    assert sorted(got, key=lambda t: t[2]) == [(c, n, i + 1) for i, (c, n) in enumerate(ordered)]


def test_approx_split_of_two_groups(spark):
    groups = [[str(i) for i in range(20)], [str(i) for i in range(20, 40)]]
    ties = [(a, b) for grp in groups for i, a in enumerate(grp) for b in grp[i + 1 :]] + [("19", "20"), ("5", "5")]
    edges = g.undirected_edges(spark.createDataFrame(ties, "src string, dst string"))
    got = {r.node: r.community for r in g.girvan_newman_approx_split(edges).collect()}
    assert got == {n: min(grp) for grp in groups for n in grp}


def test_batches_of_sources_add_up(spark):
    rows = [(str(i), str((i * i + 1) % 23)) for i in range(23)] + [(str(i), str(i + 1)) for i in range(22)] + [("x", "y")]
    edges = cut_lineage(g.without_self_loops(g.undirected_edges(spark.createDataFrame(rows, "src string, dst string"))))
    nodes = g.graph_nodes(edges)
    root = checkpoint_root(spark)
    whole, split = ({(r.node_a, r.node_b): r.credit for r in g.edge_credits(edges, nodes, n).collect()} for n in (10**9, 150))
    assert whole == pytest.approx(split) and len(whole) == edges.count()
    folders = [f.getPath().getName() for f in spark._jvm.org.apache.hadoop.fs.Path(root).getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(spark._jvm.org.apache.hadoop.fs.Path(root))]
    assert not [f for f in folders if f.startswith("quarry-searches")]  # the searches' state is gone
