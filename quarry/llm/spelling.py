"""Spelling variants: words one letter apart, grouped under their most common form.

Two words are near if one inserted, deleted or replaced character turns one into the other.
One edit cannot touch both halves of a word: of the two disjoint chunks that the longer word
contributes, one stands whole in the other word, at its own place or one place to the left.
The other word contributes its grams at those places, a join on the chunk finds every
candidate, and an exact distance check confirms it.  Many words may share a chunk (all that
begin with "inter"), so a chunk is joined together with the quarter of the word that the same
edit left whole beside it; groups then hold only words alike in three quarters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import cut_lineage, scratch_path
from quarry.sources.tables import read_table

LETTER_RUN = "[A-Za-zÀ-ÿ]"
MIN_LETTERS = 6
MIN_TIMES = 5
# A form must be this many times as common as its variant.
FORM_RATIO = 5
# One run in this many loses a letter, which gives a clean corpus misspellings to find.
TYPO_EVERY = 199
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def with_typos(run: Column, doc_id: Column, every: int = TYPO_EVERY) -> Column:
    """Drop a letter of the runs whose checksum, taken with the document's id, ``every`` divides.

    The same run in the same document always fares the same.  Rows without an id keep their runs.
    """
    h = F.crc32(F.concat_ws(":", doc_id.cast("string"), run).cast("binary"))
    at = (h % F.length(run)).cast("int")
    cut = F.concat(F.substring(run, F.lit(1), at), F.substring(run, at + 2, F.length(run)))
    return F.when(doc_id.isNotNull() & (h % every == 0), cut).otherwise(run)


def word_counts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", typo_every: int | None = None) -> DataFrame:
    """``word, n``: letter runs of at least six characters, A to Z in lower case, found five times or more."""
    runs = F.regexp_extract_all(F.col(text), F.lit(f"{LETTER_RUN}{{{MIN_LETTERS},}}"), F.lit(0))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.explode(runs).alias("run"))
    word = F.translate("run", CAPITALS, CAPITALS.lower())
    if typo_every:
        word = with_typos(word, F.col("doc_id"), typo_every)
    counted = rows.select(word.alias("word")).where(F.length("word") >= MIN_LETTERS).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counted.where(F.col("n") >= MIN_TIMES)


def _signatures(words: DataFrame, length: Column) -> DataFrame:
    """A row for each quarter that an edit may have hit: what is left of the word without it.

    ``length`` is that of the longer word of a pair.  In a word one shorter, the quarters after
    the edit stand one place to the left.
    """
    shift = length - F.length("word")
    start = lambda i: (length * F.lit(i) / 4).cast("int")
    quarters = [
        F.struct(
            F.lit(i).alias("quarter"),
            start(i).alias("start"),
            F.concat_ws(
                "\n", F.substring("word", F.lit(1), start(i)), F.substring(F.col("word"), start(i + 1) - shift + 1, F.length("word"))
            ).alias("rest"),
        )
        for i in range(4)
    ]
    return words.select("word", "n", length.alias("length"), F.explode(F.array(*quarters)).alias("q")).select("word", "n", "length", "q.*")


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n``: both directions of every pair of distinct words one edit apart.

    ``words`` has distinct ``word`` of two characters or more, with its count ``n``.
    """
    longer = _signatures(words, F.length("word"))
    other = _signatures(words, F.length("word")).unionByName(_signatures(words, F.length("word") + 1))
    other = other.select("length", "quarter", "rest", F.col("word").alias("near"), F.col("n").alias("near_n"))
    # In "book" either o may be the one that "bok" lacks; the leftmost quarter that explains a pair counts.
    first = (F.col("start") == 0) | (
        F.expr("right(word, length - start)") != F.expr("right(near, length - start)")
    ) | (F.length("near") == F.length("word"))
    pairs = longer.join(other, ["length", "quarter", "rest"]).where(first & (F.levenshtein("word", "near", 1) == 1))
    forth = F.struct("word", "near", "near_n")
    back = F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    # Words of equal length meet in both roles, others once.
    both = F.when(F.length("near") == F.length("word"), F.array(forth)).otherwise(F.array(forth, back))
    return pairs.select(F.explode(both).alias("p")).select("p.*")


def _last_forms(links: DataFrame) -> DataFrame:
    """``word, root``: follow ``word, root`` links to their ends, twice as far in each round.

    A form is at least ``FORM_RATIO`` times as common as its variant, so chains are short and never close.
    """
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = cut_lineage(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        if links.where("next IS NOT NULL").isEmpty():
            return links.drop("next")
        links = links.drop("next")


def variant_groups(words: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of a stored table of distinct words and their counts.

    ``form`` is the most common near word (ties: the first in code-point order) if it is at
    least ``FORM_RATIO`` times as common as the word, else null; ``root`` is where the forms of
    forms end, the word itself if it has none.
    """
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    common = -F.col("best.less") >= FORM_RATIO * F.col("n")
    found = cut_lineage(
        words.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(common, F.col("best.near")).alias("form"), F.when(common, -F.col("best.less")).alias("form_n"),
        )
    )
    roots = _last_forms(found.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variant groups of all frequent words of the documents, with planted misspellings.

    Null texts have no words, and repeated rows count each time.
    """
    folder = scratch_path(spark, "words")
    word_counts(read_table(spark, data_dir, "documents"), typo_every=TYPO_EVERY).write.parquet(folder)
    return variant_groups(spark.read.parquet(folder))
