"""How well word models predict documents that they have not seen."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import array_bigrams
from quarry.operators.text import START, cross_line_pairs, tokenize
from quarry.session import cut_lineage

FOLDS = 5


def _pair_counts_by_fold(lines: DataFrame, kind: str) -> DataFrame:
    """``(w1, w2, held)``: how often ``w2`` follows ``w1`` in the documents of each fold.

    ``w1`` is ``START`` for a document's first token, so that every token is some row's ``w2``.
    """
    tok = tokenize(lines.select("doc_id", "line_no", "line"), kind).select("doc_id", "line_no", "tokens")
    within = tok.select("doc_id", F.inline(array_bigrams("tokens")))
    pairs = within.unionByName(cross_line_pairs(tok, "document", with_doc=True))
    fold = F.pmod("doc_id", F.lit(FOLDS))
    return pairs.groupBy(F.coalesce("w1", F.lit(START)).alias("w1"), "w2").agg(
        F.array(*[F.count(F.when(fold == f, F.lit(1))) for f in range(FOLDS)]).alias("held")
    )


def evaluate_bigram_model(lines: DataFrame, kind: str = "clean") -> DataFrame:
    """``(fold, pairs, unseen_pairs, word_perplexity, bigram_perplexity)``, one row per fold.

    Each fold holds the documents whose id leaves that remainder; the models count the others.  The
    word model gives every word its share of all tokens, with one added to each count so that new
    words stay possible.  The bigram model averages that with the word's share after the previous one.

    All folds are counted in one pass: what a fold's models saw is the total less the fold's own.
    """
    counts = cut_lineage(_pair_counts_by_fold(lines, kind))
    words = counts.groupBy(F.col("w2").alias("word")).agg(
        F.array(*[F.sum(F.col("held")[f]) for f in range(FOLDS)]).alias("own")
    )
    total = reduce(lambda a, b: a + b, [F.col("own")[f] for f in range(FOLDS)])
    words = words.select("word", F.transform("own", lambda n: total - n).alias("seen"))
    sizes = words.agg(
        F.array(*[F.coalesce(F.sum(F.col("seen")[f]), F.lit(0)) for f in range(FOLDS)]).alias("tokens"),
        F.array(*[F.count(F.when(F.col("seen")[f] > 0, F.lit(1))) + 1 for f in range(FOLDS)]).alias("distinct"),
    )
    everywhere = reduce(lambda a, b: a + b, [F.col("held")[f] for f in range(FOLDS)])
    each = (
        counts.where(F.col("w1") != START)
        .join(words.select(F.col("word").alias("w1"), F.col("seen").alias("seen1")), "w1")
        .join(words.select(F.col("word").alias("w2"), F.col("seen").alias("seen2")), "w2")
        .withColumn("fold", F.sequence(F.lit(0), F.lit(FOLDS - 1)))
        .select(everywhere.alias("n"), F.inline(F.arrays_zip("fold", "held", "seen1", "seen2")))
        .where("held > 0")
        .crossJoin(F.broadcast(sizes))
    )
    tokens, distinct = F.get("tokens", F.col("fold")), F.get("distinct", F.col("fold"))
    word = (F.col("seen2") + 1) / (tokens + distinct)
    after = F.when(F.col("seen1") > 0, (F.col("n") - F.col("held")) / F.col("seen1")).otherwise(0.0)
    measured = each.groupBy("fold").agg(
        F.sum("held").alias("pairs"),
        F.sum(F.when(F.col("n") == F.col("held"), F.col("held")).otherwise(0)).alias("unseen_pairs"),
        F.exp(-F.sum(F.col("held") * F.log(word)) / F.sum("held")).alias("word_perplexity"),
        F.exp(-F.sum(F.col("held") * F.log((after + word) / 2)) / F.sum("held")).alias("bigram_perplexity"),
    )
    folds = lines.sparkSession.range(FOLDS).select(F.col("id").cast("int").alias("fold"))
    return folds.join(measured, "fold", "left").select(
        "fold",
        F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs"),
        F.coalesce("unseen_pairs", F.lit(0)).cast("long").alias("unseen_pairs"),
        "word_perplexity",
        "bigram_perplexity",
    )
