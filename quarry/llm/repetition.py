"""Quality rules on repetition: how much of a text lies in repeated word runs and lines.

Each text is one pass: its words become 64-bit hashes, and hashes of longer and longer word
runs are rolled up from them in numpy.  Nothing is compared across texts, so the job is a
scan without a shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEAT_WORDS_PERCENT = 50
# Largest share of a text's word characters, as published for the MassiveText corpus: in the most
# common run of n words, in repeats of earlier runs of n words, and in repeats of earlier lines.
MAX_TOP_RUN = {2: 0.20, 3: 0.18, 4: 0.16}
MAX_REPEATED_RUNS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
MAX_REPEATED_LINE_CHARS = 0.20
# One sentence said twice is no fault, however short the text: runs count from the third time
# on, repeats from so many words and lines.
MIN_RUN_TIMES = 3
MIN_REPEATED_WORDS = 20
MIN_REPEATED_LINES = 2

SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
BLANKS = np.frombuffer(b" \t\n\x0b\x0c\r", np.uint8)
_ROLL = np.uint64(0x9E3779B97F4A7C15)


def _covered(windows: np.ndarray, n: int, total: int) -> np.ndarray:
    """Mask of the words inside any marked window of ``n`` words."""
    edges = np.zeros(total + 1, np.int32)
    edges[: len(windows)] += windows
    edges[n : n + len(windows)] -= windows
    return np.cumsum(edges[:-1]) > 0


def repetition_measures(text: bytes) -> tuple[int, int, int, int, int, float, float, float]:
    """Measures of one UTF-8 text.

    Words, characters in words, symbols, repeated lines, words in repeated three-word runs;
    then the largest ratio to its limit of the most common runs, the repeated runs and the
    repeated lines: above 1, the text breaks that rule.
    """
    words = text.split()  # on bytes, exactly the six ASCII blanks
    total = len(words)
    count = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    # Bytes 0x80 to 0xBF continue a character.
    chars = len(text) - int(count[BLANKS].sum()) - int(count[0x80:0xC0].sum())
    symbols = int(count[SYMBOLS].sum())

    seen: set[bytes] = set()
    dup_lines = dup_line_chars = 0
    for line in text.split(b"\n"):
        if line in seen:
            dup_lines += 1
            dup_line_chars += sum(map(len, line.decode(errors="replace").split()))
        elif line and not line.isspace():
            seen.add(line)
    lines = dup_line_chars / max(chars, 1) / MAX_REPEATED_LINE_CHARS if dup_lines >= MIN_REPEATED_LINES else 0.0

    size = np.fromiter(map(len, words if text.isascii() else [w.decode(errors="replace") for w in words]), np.int64, total)
    ends = np.concatenate([[0], np.cumsum(size)])
    one = np.fromiter(map(hash, words), np.int64, total).view(np.uint64)
    run, repeat_words, top, repeated = one, 0, 0.0, 0.0
    for n in range(2, max(MAX_REPEATED_RUNS) + 1):
        if total < n:
            break
        run = run[:-1] * _ROLL + one[n - 1 :]
        _, first, of, times = np.unique(run, return_index=True, return_inverse=True, return_counts=True)
        if len(first) == len(run):
            break  # no repeated run of n words, so none longer
        if n == 3:
            repeat_words = int(_covered(times[of] > 1, n, total).sum())
        if n in MAX_TOP_RUN:
            length = ends[n:][first] - ends[:-n][first]
            top = max(top, float((length * times * (times >= MIN_RUN_TIMES)).max()) / chars / MAX_TOP_RUN[n])
        if n in MAX_REPEATED_RUNS:
            again = np.ones(len(run), bool)
            again[first] = False
            inside = _covered(again, n, total)
            if inside.sum() >= MIN_REPEATED_WORDS:
                repeated = max(repeated, float(size[inside].sum()) / chars / MAX_REPEATED_RUNS[n])
    return total, chars, symbols, dup_lines, repeat_words, top, repeated, lines


def repetition_rules(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Measure every text and decide whether to keep it.

    Returns one row per input row: ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept`` and how near the text comes to each limit
    (``top_run_ratio, repeated_run_ratio, repeated_line_ratio``; above 1 it is rejected).
    Null and empty texts have no words and fail the length rule.
    """

    names = [
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "top_run_ratio", "repeated_run_ratio", "repeated_line_ratio",
    ]
    kinds = [pa.int64()] * 5 + [pa.float64()] * 3

    # Only the texts go to Python and only the measures come back, however wide the rows are.
    @F.arrow_udf(", ".join([*(f"{n} long" for n in names[:5]), *(f"{n} double" for n in names[5:])]))
    def measure(texts: pa.Array) -> pa.Array:
        columns = list(zip(*[repetition_measures(x.as_py() or b"") for x in texts])) or [()] * 8
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    measured = docs.select(F.col(doc_id).alias("doc_id"), measure(F.col(text).cast("binary")).alias("_m")).select("doc_id", "_m.*")
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_WORDS_PERCENT * F.col("n_words")
    )
    return measured.select(
        "doc_id",
        *names[:5],
        failed.alias("base_failed"),
        (~failed & (F.greatest(*names[5:]) <= 1)).alias("kept"),
        *names[5:],
    )


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures and verdict for every document."""
    return repetition_rules(read_table(spark, data_dir, "documents"))
