"""Word and bigram statistics over a corpus of ``(doc_id, line_no, line)`` rows.

Bigram scopes:

* ``"line"``     - pairs only inside one line.
* ``"document"`` - each document's tokens in ``line_no`` order form one sequence;
  pairs cross line ends and skip lines without tokens, never documents.
* ``"corpus"``   - all tokens ordered by ``(doc_id, line_no)`` form one sequence.

Cross-line pairs need each line's predecessor among non-empty lines.  One
large document (or the whole corpus) must not become one window partition,
so the predecessor is found level by level: inside blocks of lines, then
inside blocks of blocks, then across documents, each level being a window
over bounded partitions plus a join of one summary row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import array_bigrams, tokens_clean, tokens_lower, tokens_raw
from quarry.session import cut_lineage

TOKENIZERS = {"raw": tokens_raw, "clean": tokens_clean, "lower": tokens_lower}

# Lines per block at each level of the predecessor search (blocks of 4096 lines,
# then blocks of 4096 blocks, and the same for documents in corpus scope).
LEVEL_WIDTH = 4096


def tokenize(lines: DataFrame, kind: str, line_col: str = "line", out: str = "tokens") -> DataFrame:
    """Add a token-array column using one of the tokenizers ``raw``, ``clean`` or ``lower``."""
    return lines.withColumn(out, TOKENIZERS[kind](F.col(line_col)))


def token_counts(lines: DataFrame, kind: str, line_col: str = "line") -> DataFrame:
    """``(word, n)``: occurrences of each distinct token over all lines.

    Map-side partial aggregation absorbs very frequent tokens before the shuffle.
    """
    return (
        lines.select(F.explode(TOKENIZERS[kind](F.col(line_col))).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _within_line_pairs(tok: DataFrame) -> DataFrame:
    return tok.select(F.inline(array_bigrams("tokens")))


def _previous_last(rows: DataFrame, levels: list[list[str]]) -> DataFrame:
    """Add ``prev``: ``last`` of the preceding row in ``(_o1, _o2)`` order.

    ``levels[0]`` partitions the rows; the first row of each partition takes its
    predecessor from the next coarser level, computed recursively on one summary
    row per partition.  The coarsest level bounds how far back we look (a
    document, or the whole corpus when it is ``[]``).
    """
    part = levels[0]
    order = [F.col("_o1"), F.col("_o2")]
    w = (Window.partitionBy(*part) if part else Window.partitionBy()).orderBy(*order)
    cur = rows.withColumn("prev", F.lag("last").over(w))
    if len(levels) == 1:
        return cur
    carried = sorted({c for lvl in levels[1:] for c in lvl} - set(part))
    key = F.struct("_o1", "_o2")
    groups = cur.groupBy(*part).agg(
        F.min("_o1").alias("_g1"),
        F.min_by("_o2", key).alias("_g2"),
        F.max_by("last", key).alias("last"),
        *[F.first(c).alias(c) for c in carried],
    ).withColumnRenamed("_g1", "_o1").withColumnRenamed("_g2", "_o2")
    up = _previous_last(groups, levels[1:]).select(*part, F.col("prev").alias("_up"))
    heads = (
        cur.where(F.col("prev").isNull())
        .join(up, part)
        .withColumn("prev", F.col("_up"))
        .drop("_up")
    )
    return cur.where(F.col("prev").isNotNull()).unionByName(heads)


def cross_line_pairs(tok: DataFrame, scope: str, width: int = LEVEL_WIDTH, with_doc: bool = False) -> DataFrame:
    """One pair per non-empty line: the last token before the line, and its first token.

    ``w1`` is NULL where a sequence starts.  ``with_doc`` puts the line's ``doc_id`` first.
    The end tokens are written once, so that the levels of the search do not tokenize the
    corpus again.
    """
    w2 = width * width
    ends = tok.where(F.size("tokens") > 0).select(
        F.col("doc_id").alias("_o1"),
        F.col("line_no").alias("_o2"),
        F.element_at("tokens", 1).alias("first"),
        F.element_at("tokens", -1).alias("last"),
        F.col("doc_id").alias("_doc"),
        F.floor(F.col("line_no") / width).alias("_l1"),
        F.floor(F.col("line_no") / w2).alias("_l2"),
        F.floor(F.col("doc_id") / width).alias("_d1"),
        F.floor(F.col("doc_id") / w2).alias("_d2"),
    )
    rows = cut_lineage(ends)
    levels = [["_doc", "_l1"], ["_doc", "_l2"], ["_doc"]]
    if scope == "corpus":
        levels += [["_d1"], ["_d2"], []]
    doc = [F.col("_doc").alias("doc_id")] if with_doc else []
    return _previous_last(rows, levels).select(*doc, F.col("prev").alias("w1"), F.col("first").alias("w2"))


# Stands for the missing word before a sequence's first token; no line holds one.
START = "\n"


def _linked_token_counts(lines: DataFrame, kind: str = "clean", scope: str = "document", line_col: str = "line") -> DataFrame:
    """``(w1, w2, n)``: how often ``w2`` follows ``w1``; ``w1`` is ``START`` for a sequence's first token.

    Every token is some row's ``w2``, so the rows hold the token counts too.  Neither column
    can be NULL, which lets a join of the counts with themselves share one scan and shuffle.
    """
    if scope not in ("line", "document", "corpus"):
        raise ValueError(f"unknown bigram scope {scope!r}")
    tok = lines.select("doc_id", "line_no", TOKENIZERS[kind](F.col(line_col)).alias("tokens"))
    if scope == "line":
        started = F.concat(F.array(F.lit(None).cast("string")), "tokens")
        pairs = _within_line_pairs(tok.withColumn("tokens", started))
    else:
        pairs = _within_line_pairs(tok).unionByName(cross_line_pairs(tok, scope))
    filled = pairs.select(F.coalesce("w1", F.lit(START)).alias("w1"), F.coalesce("w2", F.lit("")).alias("w2"))
    return filled.groupBy("w1", "w2").agg(F.count(F.lit(1)).alias("n"))


def bigram_counts(lines: DataFrame, kind: str = "clean", scope: str = "document", line_col: str = "line") -> DataFrame:
    """``(w1, w2, n)`` adjacent-pair counts at the given scope."""
    return _linked_token_counts(lines, kind, scope, line_col).where(F.col("w1") != START)


def bigram_probabilities(
    lines: DataFrame, kind: str = "clean", scope: str = "document", line_col: str = "line"
) -> DataFrame:
    """``(w1, w2, n, probability)`` with probability = n / occurrences of w1 as a token.

    The denominator counts every occurrence of ``w1``, final tokens included, so
    a word's probabilities may sum to less than 1.  No smoothing.
    """
    counts = _linked_token_counts(lines, kind, scope, line_col)
    occurrences = counts.groupBy(F.col("w2").alias("w1")).agg(F.sum("n").alias("_n1"))
    # No token is START, so the join leaves sequence starts out.
    return counts.join(occurrences, "w1").select(
        "w1", "w2", "n", (F.col("n") / F.col("_n1")).alias("probability")
    )


def likeliest_followers(model: DataFrame, k: int = 5) -> DataFrame:
    """``(w1, rank, w2, n, probability)``: each word's ``k`` most frequent followers, ties by code point."""
    order = Window.partitionBy("w1").orderBy(F.col("n").desc(), "w2")
    ranked = model.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k).select("w1", "rank", "w2", "n", "probability")
