"""Pack tokenised documents into fixed-length training sequences.

A document becomes one piece, or several if it is longer than a sequence.  How pieces share
sequences depends on their lengths alone, and there are at most ``capacity`` different
lengths.  So the packing is solved on the counts of pieces per length, whose size does not
grow with the corpus, and its answer is a list of runs: "pieces number 500 to 900 of length
700 go to sequences 80 to 480 at offset 1348".  Tasks then look up their own pieces' places.

The solver first fixes dominating sets (Martello and Toth): a set of pieces for which no
other choice of companions for its longest piece can ever be better.  What is left is
placed longest first, each piece where it leaves the least room.
"""

from __future__ import annotations

import bisect
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.words import WordCache, WordVocabulary, byte_symbols
from quarry.session import scratch_path
from quarry.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
VOCABULARY_FILE = "word_bpe_49k.json"

Run = tuple[int, int, int, int, int]  # length, first rank, count, first sequence, offset


class DocumentTokenizer:
    """Token ids of texts as little-endian unsigned 32-bit numbers, word by word from a cache."""

    def __init__(self, vocabulary_path: str):
        from tokenizers import Tokenizer

        self.rules = WordVocabulary(vocabulary_path)
        # A piece is normalised and split already, so the merge model alone encodes it.
        self.model = Tokenizer.from_file(vocabulary_path).model
        self.pieces = WordCache(self._encode)
        self.cache = WordCache(self._encode_word)

    def _encode(self, piece: str) -> bytes:
        return b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(byte_symbols(piece))])

    def _encode_word(self, word: str) -> bytes:
        # The letters of "word," are cached apart from the comma, so fewer words are new.
        return b"".join(map(self.pieces.__getitem__, self.rules.pieces(word)))

    def encode(self, text: str) -> bytes:
        out = []
        for plain, special in self.rules.sections(text):
            out += map(self.cache.__getitem__, self.rules.words(self.rules.normalise(plain)))
            if special is not None:
                out.append(np.array([special], "<u4").tobytes())
        return b"".join(out)


_tokenizers: dict[str, DocumentTokenizer] = {}


def document_tokenizer(path: str) -> DocumentTokenizer:
    """The worker's tokenizer for a file; kept between tasks with its cache."""
    if path not in _tokenizers:
        _tokenizers[path] = DocumentTokenizer(path)
    return _tokenizers[path]


def token_pieces(
    docs: DataFrame, vocabulary_path: str, capacity: int = SEQUENCE_TOKENS, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Cut each document's tokens, with one end mark, into pieces of at most ``capacity``.

    Returns ``doc_id, piece, start, length, ids_crc32, part, rank``: ``rank`` counts the
    pieces of equal length within one input partition ``part``, from 0.  Null texts are
    empty documents, of the end mark only.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        tokenizer = document_tokenizer(vocabulary_path)
        part = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        for batch in batches:
            owner, piece, start, length, crc, rank = [], [], [], [], [], []
            for row, content in enumerate(batch.column(1)):
                ids = tokenizer.encode(content.as_py()) + end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at : at + 4 * capacity]
                    n = len(own) // 4
                    owner.append(row)
                    piece.append(k)
                    start.append(at // 4)
                    length.append(n)
                    crc.append(zlib.crc32(own))
                    rank.append(int(seen[n]))
                    seen[n] += 1
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(owner, pa.int64())),
                    pa.array(piece, pa.int32()),
                    *(pa.array(x, pa.int64()) for x in (start, length, crc)),
                    pa.array([part] * len(owner), pa.int32()),
                    pa.array(rank, pa.int64()),
                ],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "part", "rank"],
            )

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, part int, rank long"
    )


class _Stock:
    """Counts of unplaced pieces per length, handing out runs of them."""

    def __init__(self, counts: dict[int, int]):
        self.left = {n: c for n, c in counts.items() if c > 0}
        self.taken = dict.fromkeys(self.left, 0)
        self.lengths = sorted(self.left)

    def largest(self, limit: int, used: tuple[int, ...] = ()) -> int:
        """Longest length up to ``limit`` with a piece left beside those in ``used``; 0 if none."""
        i = bisect.bisect_right(self.lengths, limit) - 1
        while i >= 0 and self.left[self.lengths[i]] <= used.count(self.lengths[i]):
            i -= 1
        return self.lengths[i] if i >= 0 else 0

    def smallest(self, k: int, above: int = 0, used: tuple[int, ...] = ()) -> list[int]:
        """Lengths of the ``k`` shortest pieces longer than ``above``, beside those in ``used``."""
        out: list[int] = []
        i = bisect.bisect_right(self.lengths, above)
        while i < len(self.lengths) and len(out) < k:
            n = self.lengths[i]
            out += [n] * min(k - len(out), self.left[n] - used.count(n))
            i += 1
        return out

    def take(self, length: int, count: int) -> int:
        """Rank of the first of ``count`` pieces taken."""
        first = self.taken[length]
        self.taken[length] += count
        self.left[length] -= count
        if not self.left[length]:
            del self.left[length]
            self.lengths.remove(length)
        return first


def _dominating_set(stock: _Stock, longest: int, capacity: int) -> tuple[int, ...] | None:
    """Companions that no other choice for a sequence with ``longest`` can beat, or None.

    A set dominates another if its pieces can be matched with disjoint groups of the
    other's pieces that are no longer: swapping them can then never cost a sequence.
    """
    room, own = capacity - longest, (longest,)
    mate = stock.largest(room, own)
    if not mate:
        return own
    low = stock.smallest(3, used=own)
    if mate == room or len(low) < 2 or sum(low[:2]) > room:
        return (longest, mate)  # fills the room, or at most one companion fits
    if len(low) == 3 and sum(low) <= room:
        return None
    third = stock.largest(room - mate, (longest, mate))
    if not third:
        return None  # a pair without ``mate`` may fill the room better
    # At most two fit: {mate, third} beats every pair unless both of a pair exceed ``third``.
    rivals = stock.smallest(2, above=third, used=own)
    return (longest, mate, third) if len(rivals) < 2 or sum(rivals) > room else None


def plan_packing(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[Run]:
    """Places for ``counts[length]`` pieces of each length: runs of ranks, sequences and offsets.

    The work and the answer depend on the number of different lengths, not of pieces.
    """
    if any(n < 1 or n > capacity for n, c in counts.items() if c):
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    stock, runs, sequences = _Stock(counts), [], 0
    rooms: dict[int, list[tuple[int, int]]] = {}  # free tokens: runs of sequences (first, count)

    def put(length: int, count: int, first: int, offset: int) -> None:
        runs.append((length, stock.take(length, count), count, first, offset))

    found = True
    while found:
        found = False
        for longest in stock.lengths[::-1]:
            while stock.left.get(longest) and (chosen := _dominating_set(stock, longest, capacity)):
                count = min(stock.left[n] // chosen.count(n) for n in chosen)
                offset = 0
                for n in chosen:
                    put(n, count, sequences, offset)
                    offset += n
                sequences += count
                found = True

    for length in stock.lengths[::-1]:
        while count := stock.left.get(length, 0):
            free = min((r for r in rooms if r >= length), default=0)
            if not free:  # as many new sequences as hold the rest, full of this length but for the last
                each = capacity // length
                free, full = capacity, max(1, count // each)
                rooms[free] = [(sequences, full)]
                sequences += full
                for _ in range(min(each, count) - 1):
                    first, n = rooms[free].pop()
                    if not rooms[free]:
                        del rooms[free]
                    put(length, n, first, capacity - free)
                    free -= length
                    rooms.setdefault(free, []).append((first, n))
                count = stock.left[length]
            first, n = rooms[free].pop()
            if n > count:
                rooms[free].append((first + count, n - count))
                n = count
            if not rooms[free]:
                del rooms[free]
            put(length, n, first, capacity - free)
            if free > length:
                rooms.setdefault(free - length, []).append((first, n))
    return runs


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the rows of ``token_pieces``.

    ``pieces`` must be a stored table, because its ranks are read twice.  An empty table
    gives an empty result.  Pieces of one length are interchangeable, so ties need no rule.
    """
    per_part = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("_n"))
    # One row per length is at most ``capacity`` rows on the driver.
    counts = {r["length"]: r["_n"] for r in per_part.groupBy("length").agg(F.sum("_n").alias("_n")).collect()}
    runs = sorted(plan_packing(counts, capacity))
    table = np.array(runs, np.int64).reshape(-1, 5)
    before = F.sum("_n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    bases = per_part.select("part", "length", F.coalesce(before, F.lit(0)).alias("_base"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = [table[table[:, 0] == n] for n in range(capacity + 1)]
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("_rank").to_numpy()
            sequence, offset = np.empty(len(length), np.int64), np.empty(len(length), np.int64)
            for n in np.unique(length):
                own = length == n
                run = starts[n][np.searchsorted(starts[n][:, 1], rank[own], "right") - 1]
                sequence[own] = run[:, 3] + rank[own] - run[:, 1]
                offset[own] = run[:, 4]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence), pa.array(offset)],
                names=[*batch.schema.names[:-1], "sequence_id", "offset"],
            )

    kept = ["doc_id", "piece", "start", "length", "ids_crc32"]
    ranked = pieces.join(bases, ["part", "length"]).select(*kept, (F.col("rank") + F.col("_base")).alias("_rank"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ranked.schema[:-1])
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def pack_documents(
    docs: DataFrame,
    vocabulary_path: str,
    capacity: int = SEQUENCE_TOKENS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Pack whole documents into as few sequences of ``capacity`` tokens as the lengths allow.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id,
    offset``.  Every row of ``docs`` is packed, repeated rows and ids too; a null id stays null.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "pieces")
    token_pieces(docs, vocabulary_path, capacity, doc_id, text).write.parquet(path)
    return pack_pieces(spark.read.parquet(path), capacity)


def vocabulary_path(folder: str | None = None) -> str:
    """The word vocabulary's file in ``folder``, by default the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), vocabulary_path())
