"""Exact Girvan-Newman splits of many small graphs, each worked on whole inside one task."""

from __future__ import annotations

from collections import defaultdict, deque

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tie_betweenness(friends: dict[int, set[int]]) -> dict[tuple[int, int], float]:
    """Unnormalised shortest-path betweenness of every tie ``(lower, higher)``."""
    score: dict[tuple[int, int], float] = defaultdict(float)
    for source in friends:
        distance, paths, order, queue = {source: 0}, {source: 1.0}, [], deque([source])
        while queue:
            v = queue.popleft()
            order.append(v)
            for w in friends[v]:
                if w not in distance:
                    distance[w], paths[w] = distance[v] + 1, 0.0
                    queue.append(w)
                if distance[w] == distance[v] + 1:
                    paths[w] += paths[v]
        flow = dict.fromkeys(order, 1.0)
        for w in reversed(order):
            for v in friends[w]:
                if distance[v] == distance[w] - 1:
                    part = flow[w] * paths[v] / paths[w]
                    flow[v] += part
                    score[min(v, w), max(v, w)] += part / 2  # each pair is met from both its ends
    return score


def components(friends: dict[int, set[int]]) -> dict[int, int]:
    """Lowest member reachable from each member."""
    lowest: dict[int, int] = {}
    for start in sorted(friends):
        stack = [start]
        while stack:
            v = stack.pop()
            if v not in lowest:
                lowest[v] = start
                stack += friends[v]
    return lowest


def split_club(ties: pd.DataFrame) -> pd.DataFrame:
    """Remove the tie of highest betweenness until the club has more components than before."""
    friends: dict[int, set[int]] = defaultdict(set)
    for a, b in zip(ties["low"].tolist(), ties["high"].tolist()):
        friends[a], friends[b]  # a tie to oneself only makes the member known
        if a != b:
            friends[a].add(b)
            friends[b].add(a)
    found = components(friends)
    start = len(set(found.values()))
    while len(set(found.values())) == start and any(friends.values()):
        # Equal to nine significant digits is equal; then the lowest pair goes.
        a, b = min(((-float(f"{s:.8e}"), tie) for tie, s in tie_betweenness(friends).items()))[1]
        friends[a].discard(b)
        friends[b].discard(a)
        found = components(friends)
    out = pd.DataFrame(sorted(found.items()), columns=["member", "community"])
    out.insert(0, "club_id", ties["club_id"].iloc[0])
    out["size"] = out.groupby("community")["member"].transform("size")
    return out


def club_splits(ties: DataFrame) -> DataFrame:
    """``(club_id, member, community, size)`` of clubs given as ``(club_id, member_a, member_b)``.

    Meant for clubs of up to some hundred members: each is a group held in memory.
    """
    pairs = ties.select("club_id", F.least("member_a", "member_b").alias("low"), F.greatest("member_a", "member_b").alias("high"))
    return pairs.distinct().groupBy("club_id").applyInPandas(split_club, "club_id long, member long, community long, size long")
