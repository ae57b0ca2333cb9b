"""Byte-pair encoding as a streaming transducer, and its inverse.

Merges are applied by rank, so a merge far to the right can still change an earlier one, but
only through a chain of overlapping merges of ever lower rank.  The longest such chain the
merge list allows is its lookahead: symbols further from the end of what has been read than
that can no longer change.  The encoder reads a long word in blocks, emits every token
outside the lookahead and keeps the rest, so its memory does not grow with the text.
"""

from __future__ import annotations

import codecs
import hashlib
import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.packing import vocabulary_path
from quarry.llm.words import BYTE_SYMBOLS, SPLIT_ONLY, WordCache, WordVocabulary, byte_symbols
from quarry.sources.tables import read_table

WORD_END = "</w>"
# Texts and words are read in blocks of so many characters or symbols.
BLOCK = 1 << 14
# Longer symbol runs are merged with a queue, whose cost does not grow with their square.
SHORT_RUN = 48


def sufficient_lookahead(merges: list[tuple[str, str]]) -> int:
    """Symbols after a token's end that must be known before the token is final.

    ``reach[t]`` bounds how far before the end of the input a difference can start once
    merge ``t`` takes part in it: ``t`` either crosses the end itself, or overlaps an
    earlier merge that differed already.  Ranks only rise along a chain, so one pass
    over the merge list finds the longest.
    """
    reach: dict[str, int] = {}
    by_prefix: dict[str, int] = {}
    for left, right in merges:
        token = left + right
        # The last symbol of a word is one symbol, unlike the same letter within a word.
        if token.endswith(WORD_END):
            token = token[: -len(WORD_END) - 1] + chr(0xF0000 + ord(token[-len(WORD_END) - 1]))
        far = len(token) - 1
        for at in range(1, len(token)):
            rest = token[at:]
            known = [by_prefix.get(rest, 0), *(reach.get(rest[:n], 0) for n in range(2, len(rest)))]
            far = max(far, at + max(known))
        reach[token] = far
        for n in range(1, len(token) + 1):
            by_prefix[token[:n]] = max(by_prefix.get(token[:n], 0), far)
    return max(reach.values(), default=0)


class StreamEncoder:
    """Encodes texts of any length with a word-end BPE vocabulary file."""

    def __init__(self, vocabulary: str, lookahead: int | None = None, block: int = BLOCK):
        self.rules = WordVocabulary(vocabulary)
        model = self.rules.spec["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.ids = model["vocab"]
        self.rank = {pair: i for i, pair in enumerate(merges)}
        self.lookahead = sufficient_lookahead(merges) if lookahead is None else lookahead
        self.block = block
        self.pieces = WordCache(self._encode_piece)
        self.cache = WordCache(self._encode_word)

    def _merge(self, symbols: list[str]) -> list[str]:
        """Apply the merges by rank, leftmost first, until none is left."""
        if len(symbols) > SHORT_RUN:
            return self._merge_queued(symbols)
        rank, none = self.rank, len(self.rank)
        while len(symbols) > 1:
            ranks = [rank.get(pair, none) for pair in zip(symbols, symbols[1:])]
            best = min(ranks)
            if best == none:
                break
            out, i, n = [], 0, len(symbols)
            while i < n:
                if i < n - 1 and ranks[i] == best:
                    out.append(symbols[i] + symbols[i + 1])
                    i += 2
                else:
                    out.append(symbols[i])
                    i += 1
            symbols = out
        return symbols

    def _merge_queued(self, symbols: list[str]) -> list[str]:
        """The same merges, taken from a queue of all pairs ordered by rank and place."""
        rank, n = self.rank, len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [(rank[pair], i) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in rank]
        heapq.heapify(queue)
        while queue:
            order, i = heapq.heappop(queue)
            j = after[i]
            # Either symbol may have been merged away, or grown, since the pair was queued.
            if j >= n or rank.get((symbols[i], symbols[j])) != order:
                continue
            symbols[i] += symbols[j]
            symbols[j] = ""
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < n and (pair := (symbols[k], symbols[after[k]])) in rank:
                    heapq.heappush(queue, (rank[pair], k))
        return [s for s in symbols if s]

    def tokens(self, piece: str) -> Iterator[str]:
        """Tokens of one piece, emitted as soon as no later symbol can change them."""
        kept = ""
        for at in range(0, len(piece), self.block):
            part = kept + byte_symbols(piece[at : at + self.block])
            if at + self.block >= len(piece):
                yield from self._merge([*part[:-1], part[-1] + WORD_END])
                return
            end = 0
            for token in self._merge(list(part)):
                if end + len(token) > len(part) - self.lookahead:
                    break
                end += len(token)
                yield token
            kept = part[end:]

    def _encode_piece(self, piece: str) -> bytes:
        return np.array([self.ids[t] for t in self.tokens(piece)], "<u4").tobytes()

    def _encode_word(self, word: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.rules.pieces(word)))

    def encode(self, text: str) -> Iterator[np.ndarray]:
        """Arrays of token ids, one for each block of text."""
        for plain, special in self.rules.sections(text):
            plain = self.rules.normalise(plain)
            at = 0
            while at < len(plain):
                end = at + self.block
                # A cut must fall on a blank that the vocabulary drops.
                while end < len(plain) and (not plain[end].isspace() or SPLIT_ONLY.match(plain[end])):
                    end += 1
                words = self.rules.words(plain[at:end])
                yield np.frombuffer(b"".join(map(self.cache.__getitem__, words)), "<u4")
                at = end
            if special is not None:
                yield np.array([special], "<u4")


class StreamDecoder:
    """Turns token ids back into text, byte by byte.

    Bytes of a character may be spread over tokens; an incremental UTF-8 decoder holds the
    unfinished ones back.  A vocabulary file without a decoder of its own writes the
    tokens' spellings with a space between them.
    """

    def __init__(self, vocabulary: str):
        spec = WordVocabulary(vocabulary).spec
        names = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        kind = (spec.get("decoder") or {}).get("type")
        if kind not in (None, "ByteLevel"):
            raise ValueError(f"decoder {kind} is not supported")
        self.between = b"" if kind else b" "
        values = {s: b for b, s in enumerate(BYTE_SYMBOLS)}
        as_bytes = (lambda t: bytes(values[c] for c in t)) if kind else str.encode
        self.spelling = [as_bytes(names[i]) if i in names else b"" for i in range(max(names) + 1)]

    def decode(self, blocks: Iterable[np.ndarray]) -> Iterator[str]:
        state = codecs.getincrementaldecoder("utf-8")("replace")
        first = True
        for ids in blocks:
            if len(ids):
                data = self.between.join(map(self.spelling.__getitem__, ids.tolist()))
                yield state.decode(data if first else self.between + data)
                first = False
        yield state.decode(b"", final=True)


_coders: dict[tuple[str, int], tuple[StreamEncoder, StreamDecoder, list[bytes]]] = {}


def _coder(vocabulary: str, lookahead: int) -> tuple[StreamEncoder, StreamDecoder, list[bytes]]:
    """The worker's encoder and decoder for a file; kept between tasks with their caches."""
    key = (vocabulary, lookahead)
    if key not in _coders:
        decoder = StreamDecoder(vocabulary)
        _coders[key] = (StreamEncoder(vocabulary, lookahead), decoder, [b"%d" % i for i in range(len(decoder.spelling))])
    return _coders[key]


def encode_and_decode(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text, decode it again, and return digests of both.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256``, one row per input row.  Null
    texts count as empty: no tokens and the digests of nothing.
    """
    merges = WordVocabulary(vocabulary).spec["model"]["merges"]
    lookahead = sufficient_lookahead([tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in merges])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder, decimals = _coder(vocabulary, lookahead)
        for batch in batches:
            counts, ids_hex, text_hex = [], [], []
            for content in batch.column(1):
                n, ids_sha, text_sha = 0, hashlib.sha256(), hashlib.sha256()

                def counted() -> Iterator[np.ndarray]:
                    nonlocal n
                    for ids in encoder.encode(content.as_py()):
                        if len(ids):
                            ids_sha.update((b" " if n else b"") + b" ".join(map(decimals.__getitem__, ids.tolist())))
                            n += len(ids)
                            yield ids

                for part in decoder.decode(counted()):
                    text_sha.update(part.encode())
                counts.append(n)
                ids_hex.append(ids_sha.hexdigest())
                text_hex.append(text_sha.hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_hex), pa.array(text_hex)],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(digests, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    return encode_and_decode(read_table(spark, data_dir, "documents"), vocabulary_path())
