"""Remove long passages that occur more than once anywhere in a corpus, byte for byte.

Sorting every suffix of a corpus would move many times its size.  Instead every window of the
wanted length picks an anchor, the short byte run in it with the least hash.  Equal windows
pick equal anchors, so only anchors that occur twice are worth sorting, and all equal
windows of an anchor stand at the same distance from it.

The contexts after each repeated anchor, and those before it read backwards, are then
sorted as in deep-shallow suffix sorting: multikey quicksort to a shallow depth, and blind
tries for groups that still agree there.  Neighbours' common prefixes in the two orders tell
how far every place agrees with any other to both sides, which settles each window.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import scratch_path
from quarry.sources.tables import read_table

PASSAGE_BYTES = 400
# Depth in bytes to which contexts are sorted before blind tries take over.
SHALLOW = 32
KEY = 8
# An anchor with more different places than this is divided before its contexts are sorted.
HOT_PLACES = 20_000
# Such anchors are broadcast only up to this number, 8 MB.
BROADCAST_ANCHORS = 1_000_000
# Contexts sorted at once in a task, and bytes hashed at once.
BATCH = 10_000
BLOCK = 1 << 20

_ROLL = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def anchor_bytes(length: int) -> int:
    """Bytes in an anchor: the largest power of two up to a sixth of the passage length.

    In short passages up to a third, but no more than 32: shorter runs are often equal by chance.
    """
    return 1 << max(0, max(length // 6, min(32, length // 3)).bit_length() - 1)


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while done * 2 <= width:
        x = np.minimum(x[:-done], x[done:])
        done *= 2
    return np.minimum(x[: len(x) - width + done], x[width - done :]) if width > done else x


def anchors(text: bytes, length: int = PASSAGE_BYTES) -> dict[int, list[int]]:
    """Places of the anchors of all windows of ``length`` bytes, by anchor hash."""
    size = anchor_bytes(length)
    found: dict[int, list[int]] = defaultdict(list)
    data = np.frombuffer(text, np.uint8)
    for start in range(0, len(data) - length + 1, BLOCK):
        h = (data[start : start + BLOCK + length - 1] + np.uint64(1)) * _MIX
        h ^= h >> np.uint64(29)
        done = 1
        while done < size:
            h = h[:-done] * (_ROLL + np.uint64(2 * done)) + h[done:]
            h ^= h >> np.uint64(31)
            done *= 2
        least = _sliding_min(h, length - size + 1)
        least = np.unique(least[np.flatnonzero(np.diff(least, prepend=~least[:1]))])
        # A small table of the low bits finds the few places worth a real comparison.
        table = np.zeros(1 << 16, bool)
        table[least & np.uint64(0xFFFF)] = True
        at = np.flatnonzero(table[h & np.uint64(0xFFFF)])
        at = at[np.isin(h[at], least)]
        for value, place in zip(h[at].view(np.int64).tolist(), (at + start).tolist()):
            if not found[value] or found[value][-1] < place:
                found[value].append(place)
    return found


def _common(x: bytes, y: bytes) -> int:
    """Length of the common prefix."""
    n = min(len(x), len(y))
    differ = int.from_bytes(x[:n], "big") ^ int.from_bytes(y[:n], "big")
    return n - (differ.bit_length() + 7) // 8


class BlindTrie:
    """Sorts strings with long common prefixes.

    Inner nodes hold only a depth and one branching byte for each child.  An insertion walks
    down without comparing, compares once with the leaf it meets, and branches where the
    two differ.
    """

    def __init__(self, strings: list[bytes]):
        self.strings = strings
        self.root: list | None = None  # leaf: [None, members]; inner node: [depth, {byte: node}]

    def add(self, i: int) -> None:
        s = self.strings[i]
        if self.root is None:
            self.root = [None, [i]]
            return
        node = self.root
        while node[0] is not None:
            byte = s[node[0]] if node[0] < len(s) else -1
            node = node[1].get(byte) or next(iter(node[1].values()))
        other = self.strings[node[1][0]]
        if s == other:
            node[1].append(i)
            return
        depth = _common(s, other)
        node = self.root
        while node[0] is not None and node[0] < depth:
            node = node[1][s[node[0]] if node[0] < len(s) else -1]
        byte = s[depth] if depth < len(s) else -1
        if node[0] == depth:
            node[1][byte] = [None, [i]]
        else:
            below = other[depth] if depth < len(other) else -1
            node[:] = [depth, {below: node[:], byte: [None, [i]]}]

    def order(self) -> list[int]:
        out, todo = [], [self.root] if self.root else []
        while todo:
            depth, below = todo.pop()
            if depth is None:
                out += below
            else:
                todo += [below[b] for b in sorted(below, reverse=True)]
        return out


def deep_shallow_order(members: list[int], strings: list[bytes], shallow: int = SHALLOW) -> list[int]:
    """``members`` in the order of their strings."""
    out: list[int] = []
    todo = [(members, 0)]
    while todo:
        group, depth = todo.pop()
        if len(group) < 2:
            out += group
        elif depth >= shallow:
            trie = BlindTrie(strings)
            for i in group:
                trie.add(i)
            out += trie.order()
        else:
            keys = [strings[i][depth : depth + KEY] for i in group]
            pivot = keys[len(keys) // 2]
            same = [i for i, k in zip(group, keys) if k == pivot]
            todo.append(([i for i, k in zip(group, keys) if k > pivot], depth))
            # A key cut short by the end of its string leaves nothing more to compare.
            todo.append((same, depth + KEY if len(pivot) == KEY else shallow))
            todo.append(([i for i, k in zip(group, keys) if k < pivot], depth))
    return out


def _ranked(groups: np.ndarray, strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Place of each string in the order within its group, and common prefix with the one before.

    Across groups the common prefix is -1.  ``groups`` must be in order.
    """
    starts = np.flatnonzero(np.diff(groups, prepend=groups[0] - 1)).tolist()
    order: list[int] = []
    shared = np.full(len(groups), -1, np.int64)
    for a, b in zip(starts, [*starts[1:], len(groups)]):
        order += deep_shallow_order(list(range(a, b)), strings)
        for k in range(a + 1, b):
            shared[k] = _common(strings[order[k - 1]], strings[order[k]])
    rank = np.empty(len(groups), np.int64)
    rank[order] = np.arange(len(groups))
    return rank, shared


def repeated_reach(groups: np.ndarray, before: list[bytes], after: list[bytes], room: int) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest distance before each anchor at which a repeated window starts.

    A window that starts ``a`` bytes before an anchor takes ``room - a`` bytes after it.  It is
    repeated if another place of the anchor agrees in both.  ``before`` is read backwards.
    -1 where no window is repeated.
    """
    low, high = np.full(len(groups), -1, np.int64), np.full(len(groups), -1, np.int64)
    rank_a, shared_a = _ranked(groups, after)
    rank_b, shared_b = _ranked(groups, before)
    best = [np.maximum(s, np.append(s[1:], -1))[r] for r, s in ((rank_a, shared_a), (rank_b, shared_b))]
    live = np.flatnonzero((best[0] >= 0) & (best[0] + best[1] >= room))
    if not len(live):
        return low, high
    rank_a, rank_b = rank_a[live], rank_b[live]
    for a in range(room + 1):
        # Places agree on one side if no shorter common prefix lies between them in that order.
        same = np.cumsum(shared_a < room - a)[rank_a] * (len(groups) + 1) + np.cumsum(shared_b < a)[rank_b]
        order = np.argsort(same, kind="stable")
        equal = same[order][1:] == same[order][:-1]
        twice = np.zeros(len(live), bool)
        twice[order[1:][equal]] = True
        twice[order[:-1][equal]] = True
        at = live[twice]
        high[at] = a
        low[at] = np.where(low[at] < 0, a, low[at])
    return low, high


def _contexts(texts: DataFrame, length: int) -> DataFrame:
    """``anchor, doc, text_hash, places, before, after`` for each repeated anchor of a text.

    Places of one text with equal contexts share a row.
    """
    size = anchor_bytes(length)
    room = length - size

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text_hash, text, found in zip(*(batch.column(c) for c in ("doc", "text_hash", "text", "found"))):
                text, rows = text.as_py(), {}
                for anchor in found.as_py():
                    for p in anchor["places"]:
                        before, after = text[max(0, p - room) : p][::-1], text[p + size : p + length]
                        rows.setdefault((anchor["anchor"], before, after), []).append(p)
                if rows:
                    value, before, after = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(value, pa.int64()),
                            pa.array([doc.as_py()] * len(rows), batch.schema.field("doc").type),
                            pa.array([text_hash.as_py()] * len(rows), pa.int64()),
                            pa.array(list(rows.values()), pa.list_(pa.int32())),
                            pa.array(before, pa.binary()),
                            pa.array(after, pa.binary()),
                        ],
                        names=["anchor", "doc", "text_hash", "places", "before", "after"],
                    )

    kind = texts.schema["doc"].dataType.simpleString()
    return texts.mapInArrow(
        cut, f"anchor long, doc {kind}, text_hash long, places array<int>, before binary, after binary"
    )


def _sorted_spans(contexts: DataFrame, length: int) -> DataFrame:
    """Repeated passages found by sorting the contexts of each anchor: ``doc, text_hash, start, end``."""
    room = length - anchor_bytes(length)

    def settle(table: pa.Table) -> pa.RecordBatch:
        before, after = table["before"].to_pylist(), table["after"].to_pylist()
        low, high = repeated_reach(table["anchor"].to_numpy(), before, after, room)
        rows, start, end = [], [], []
        for i, places in enumerate(table["places"].to_pylist()):
            least, most = int(low[i]), int(high[i])
            if len(places) > 1 and len(before[i]) + len(after[i]) >= room:  # repeats itself in its own text
                least, most = max(0, room - len(after[i])), len(before[i])
            if most >= 0:
                rows += [i] * len(places)
                start += [p - most for p in places]
                end += [p - least + length for p in places]
        own = table.select(["doc", "text_hash"]).take(pa.array(rows, pa.int64())).combine_chunks()
        arrays = [c.chunk(0) if c.num_chunks else pa.array([], c.type) for c in own.columns]
        return pa.RecordBatch.from_arrays(
            [*arrays, pa.array(start, pa.int64()), pa.array(end, pa.int64())], names=["doc", "text_hash", "start", "end"]
        )

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come in the order of their anchors; the last anchor seen may go on in the next batch.
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            if len(held) >= BATCH:
                value = held["anchor"].to_numpy()
                whole = int(np.searchsorted(value, value[-1]))
                if whole:
                    yield settle(held.slice(0, whole))
                    held = held.slice(whole).combine_chunks()
        if held is not None and len(held):
            yield settle(held)

    kind = contexts.schema["doc"].dataType.simpleString()
    ordered = contexts.repartition("anchor").sortWithinPartitions("anchor")
    return ordered.mapInArrow(sort, f"doc {kind}, text_hash long, start long, end long")


def _split_hot_anchors(
    contexts: DataFrame, length: int, hot_places: int, path: str
) -> tuple[DataFrame, DataFrame | None]:
    """Divide anchors with very many places until every part can be sorted in one task.

    A window starts up to ``room`` bytes before its anchor.  All windows that start ``low`` to ``high``
    bytes before it hold the nearest ``low`` bytes on that side and ``room - high`` on the other, so
    only places equal in both can share one.  Halving the range of distances makes these bytes
    more, until the range is one distance and they are the whole window.

    Places equal in every byte that a range can reach are repeated all over it.  They are settled by
    a count, and one of them stays to be compared with the rest.

    Returns the contexts to sort, and the spans settled on the way (None if no anchor was hot).
    """
    spark, room = contexts.sparkSession, length - anchor_bytes(length)
    columns = ["anchor", "doc", "text_hash", "places", "before", "after"]
    to_sort, settled = None, None
    part = contexts.select(*columns, F.lit(0).alias("low"), F.lit(room).alias("high"))
    for level in range(room.bit_length() + 2):
        # Places with equal contexts share a row, so rows tell what a task would have to sort.
        sizes = part.groupBy("anchor").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > hot_places)
        sizes.select("anchor").write.parquet(f"{path}/hot{level}")
        hot = spark.read.schema("anchor long").parquet(f"{path}/hot{level}")
        found = hot.count()
        if found <= BROADCAST_ANCHORS:
            hot = F.broadcast(hot)
        calm = (part.join(hot, "anchor", "left_anti") if found else part).select(*columns)
        to_sort = to_sort.union(calm) if to_sort else calm
        if not found:
            break
        rest = part.join(hot, "anchor", "left_semi").withColumn("_same", F.concat(F.md5("before"), F.md5("after")))
        one = F.struct("text_hash", F.col("places")[0].alias("place"))
        equal = rest.groupBy("anchor", "_same").agg(F.sum(F.size("places")).alias("_times"), F.min(one).alias("_one"))
        marked = rest.join(equal.where("_times > 1"), ["anchor", "_same"], "left")
        marked.withColumn("_stays", F.col("_one").isNull() | (F.col("_one") == one)).drop("_same", "_one").write.parquet(
            f"{path}/divided{level}"
        )
        marked = spark.read.parquet(f"{path}/divided{level}")
        least, most = F.greatest(F.lit(0), room - F.octet_length("after")), F.octet_length("before")
        spans = marked.where((F.col("_times") > 1) & (least <= most)).select(
            "doc", "text_hash", F.explode("places").alias("p"), least.alias("least"), most.alias("most")
        )
        spans = spans.selectExpr(
            "doc", "text_hash", "CAST(p - most AS long) AS start", f"CAST(p - least + {length} AS long) AS end"
        )
        settled = settled.union(spans) if settled else spans
        halves = F.expr(
            "explode(array(struct(low, (low + high) div 2 AS high), struct((low + high) div 2 + 1 AS low, high)))"
        )
        part = (
            marked.where("_stays AND low < high")
            .select(*columns, halves.alias("half"))
            .selectExpr(*columns, "CAST(half.low AS int) AS low", "CAST(half.high AS int) AS high")
            .where(f"octet_length(before) >= low AND octet_length(after) >= {room} - high")
            .selectExpr(
                f"xxhash64(anchor, low, substring(before, 1, low), substring(after, 1, {room} - high)) AS anchor",
                "doc",
                "text_hash",
                "places",
                "substring(before, 1, high) AS before",
                f"substring(after, 1, {room} - low) AS after",
                "low",
                "high",
            )
        )
    return to_sort, settled


def repeated_spans(docs: DataFrame, length: int = PASSAGE_BYTES, hot_places: int = HOT_PLACES) -> DataFrame:
    """``doc, text_hash, start, end``: where texts hold passages of ``length`` bytes that occur elsewhere.

    ``docs`` is ``doc, text_hash, text`` with the text as bytes.  Of texts with whole copies
    only one is searched; the caller removes those copies whole.
    """
    path = scratch_path(docs.sparkSession, "passages")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, value, places = [], [], []
            for i, text in enumerate(batch.column("text")):
                found = anchors(text.as_py(), length)
                row += [i] * len(found)
                value += found
                places += found.values()
            own = batch.select(["doc", "text_hash"]).take(pa.array(row, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*own.columns, pa.array(value, pa.int64()), pa.array(places, pa.list_(pa.int32()))],
                names=["doc", "text_hash", "anchor", "places"],
            )

    kind = docs.schema["doc"].dataType.simpleString()
    long_enough = docs.where(F.octet_length("text") >= length)
    long_enough.mapInArrow(find, f"doc {kind}, text_hash long, anchor long, places array<int>").write.parquet(f"{path}/anchors")
    found = docs.sparkSession.read.parquet(f"{path}/anchors")
    repeated = found.groupBy("anchor").agg(
        F.min("text_hash").alias("_a"), F.max("text_hash").alias("_b"), F.max(F.size("places")).alias("_own")
    )
    repeated = repeated.where("_a != _b OR _own > 1").select("anchor")
    one_copy = docs.groupBy("text_hash").agg(F.min("doc").alias("doc"))
    places = (
        found.join(repeated, "anchor")
        .groupBy("doc", "text_hash")
        .agg(F.collect_list(F.struct("anchor", "places")).alias("found"))
        .join(one_copy, ["doc", "text_hash"], "left_semi")
    )
    _contexts(long_enough.join(places, ["doc", "text_hash"]), length).write.parquet(f"{path}/contexts")
    contexts = docs.sparkSession.read.parquet(f"{path}/contexts")
    to_sort, settled = _split_hot_anchors(contexts, length, hot_places, path)
    spans = _sorted_spans(to_sort, length)
    return spans.union(settled) if settled else spans


def remove_repeated_passages(
    docs: DataFrame,
    length: int = PASSAGE_BYTES,
    hot_places: int = HOT_PLACES,
    doc_id: str = "doc_id",
    text: str = "text",
    words: int | None = None,
) -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that also starts anywhere else.

    With ``words``, runs of repeated text that hold so many words go too, however few bytes they have.
    Shorter repeats that touch or overlap make one run, even if they are repeated in different places.

    Returns one row per input row: ``doc_id, n_bytes, spans, kept``.  ``spans`` are the
    maximal removed runs and ``kept`` the remaining bytes, in order.  All copies go, and
    overlapping ones count.  Null texts are empty; texts shorter than ``length`` stay whole.
    """
    # Every word has a byte, and a blank parts it from the next.
    wanted, length = length, length if words is None else min(length, 2 * words - 1)
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    # Within a struct a null id equals another one, so that joins find it.
    rows = docs.select(F.struct(F.col(doc_id).alias("id")).alias("doc"), body.alias("text")).withColumn("text_hash", F.xxhash64("text"))
    # Whole copies go as one span.  Gathering all spans first leaves one shuffle of the texts themselves.
    sizes = rows.select("doc", "text_hash", F.octet_length("text").cast("long").alias("end")).where(F.col("end") >= length)
    copies = sizes.groupBy("text_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("text_hash")
    whole = sizes.join(copies, "text_hash").select("doc", "text_hash", F.lit(0).cast("long").alias("start"), "end")
    spans = repeated_spans(rows, length, hot_places).union(whole).groupBy("doc", "text_hash")
    spans = spans.agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cuts, kept = [], []
            for text, found in zip(batch.column("text"), batch.column("spans")):
                text, runs = text.as_py(), []
                for s in found.as_py() or []:
                    if runs and s["start"] <= runs[-1]["end"]:
                        runs[-1]["end"] = max(runs[-1]["end"], s["end"])
                    else:
                        runs.append(s)
                if words is not None:
                    runs = [r for r in runs if r["end"] - r["start"] >= wanted or len(text[r["start"] : r["end"]].split()) >= words]
                edges = [0, *(x for r in runs for x in (r["start"], r["end"])), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                cuts.append(runs)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc"),
                    pa.array([len(t) for t in batch.column("text").to_pylist()], pa.int64()),
                    pa.array(cuts, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                    pa.array(kept, pa.binary()),
                ],
                names=["doc_id", "n_bytes", "spans", "kept"],
            )

    kind = docs.select(doc_id).schema[0].dataType.simpleString()
    marked = rows.join(spans, ["doc", "text_hash"], "left")
    return marked.select(F.col("doc.id").alias("doc"), "text", "spans").mapInArrow(
        remove, f"doc_id {kind}, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"
    )


def corpus_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, removed bytes and digest of what stays of every document after removing repeated passages."""
    cut = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
