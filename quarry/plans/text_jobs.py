"""Corpus jobs: word counts, unigram counts, tokenized lines and bigram models.

Each ``*_query(spark, data_dir)`` reads the ``corpus_lines`` table from
``data_dir`` and returns a lazy DataFrame.  ``run_*`` functions are the
command-line style entry points that also write the text outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import bigram_label, tokens_clean, tokens_lower, tokens_raw
from quarry.operators.text import bigram_probabilities, likeliest_followers, token_counts
from quarry.operators.text_evaluation import evaluate_bigram_model
from quarry.sources.sinks import write_lines, write_pair_lines
from quarry.sources.tables import read_table, read_text_lines


def corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corpus_lines").select("doc_id", "line_no", "line")


def word_count(lines: DataFrame) -> DataFrame:
    """Raw space-split token counts: ``(word, n)``; empty tokens count."""
    return token_counts(lines, "raw")


def word_count_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_count(corpus_lines(spark, data_dir))


def run_word_count(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """Count raw tokens of text files and write one file of ``('word', n)`` lines."""
    counts = word_count(read_text_lines(spark, input_path)).cache()
    write_pair_lines(counts, F.col("word"), F.col("n"), output_dir)
    return counts


def clean_unigram_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return token_counts(corpus_lines(spark, data_dir), "clean")


def lower_unigram_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return token_counts(corpus_lines(spark, data_dir), "lower")


def tokenize_lines_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with its raw, cleaned and lower-cased token lists."""
    return corpus_lines(spark, data_dir).select(
        "doc_id",
        "line_no",
        tokens_raw("line").alias("raw_tokens"),
        tokens_clean("line").alias("clean_tokens"),
        tokens_lower("line").alias("lower_tokens"),
    )


def bigram_model(lines: DataFrame) -> DataFrame:
    """Cleaned tokens, pairs through each document across line ends."""
    return bigram_probabilities(lines, kind="clean", scope="document")


def bigram_model_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return bigram_model(corpus_lines(spark, data_dir))


def next_word_predictions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five likeliest next words after every word of the corpus."""
    return likeliest_followers(bigram_model_query(spark, data_dir))


def bigram_model_evaluation_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the bigram model predicts held-out documents, beside word frequencies alone."""
    return evaluate_bigram_model(corpus_lines(spark, data_dir))


def run_bigram_model(spark: SparkSession, input_path: str, output_prefix: str) -> DataFrame:
    """Model text files, each one document; write its two files of pair lines.

    They are ``<prefix>_bigram_counts`` and ``<prefix>_bigram_probabilities``.
    """
    model = bigram_model(read_text_lines(spark, input_path)).cache()
    label = bigram_label("w1", "w2")
    write_pair_lines(model, label, F.col("n"), f"{output_prefix}_bigram_counts")
    write_pair_lines(model, label, F.col("probability"), f"{output_prefix}_bigram_probabilities")
    return model


def corpus_bigram_probabilities_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole corpus as one token stream ordered by (doc_id, line_no)."""
    return bigram_probabilities(corpus_lines(spark, data_dir), kind="clean", scope="corpus")


def line_bigram_model(lines: DataFrame) -> DataFrame:
    """Lower-cased whitespace tokens, pairs within lines only."""
    return bigram_probabilities(lines, kind="lower", scope="line")


def line_bigram_model_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_bigram_model(corpus_lines(spark, data_dir))


def run_line_bigram_model(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """Model the lines of text files; write one ``(w1 w2) = p`` line per pair, any number of files."""
    model = line_bigram_model(read_text_lines(spark, input_path)).cache()
    lines = model.select(
        F.concat(F.lit("("), bigram_label("w1", "w2"), F.lit(") = "), F.col("probability").cast("string")).alias("value")
    )
    write_lines(lines, output_dir)
    return model


# Reference SQL (DuckDB) for the counts that SQL can state directly.
WORD_COUNT_SQL = """
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest(string_split(line, ' ')) AS word FROM corpus_lines)
GROUP BY word
"""
