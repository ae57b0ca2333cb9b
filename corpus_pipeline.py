"""Prepare a document corpus for language-model training, one written stage after the other.

``run(spark, data_dir)`` takes the ``documents`` table through all of STAGES: toxic documents
go, repetitive ones go, one of each group of near-duplicates stays, passages that many
documents share are cut out, and what is left is packed into training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.near_duplicates import near_duplicate_groups
from quarry.llm.packing import pack_documents, vocabulary_path
from quarry.llm.repeated_passages import remove_repeated_passages
from quarry.llm.repetition import repetition_rules
from quarry.llm.toxicity import fit_toxicity, score_toxicity
from quarry.session import scratch_path
from quarry.sources.tables import read_table

# Repeated passages of so many words are cut, even if they are short in bytes.
PASSAGE_WORDS = 50


def _with_key(docs: DataFrame) -> DataFrame:
    """Add ``_row``, the id and a hash of the text: only repeated rows share it."""
    return docs.withColumn("_row", F.struct("doc_id", F.xxhash64("text").alias("text_hash")))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents whose key is not among the ids of ``rejected``."""
    return docs.join(rejected.select(F.col("doc_id").alias("_row")), "_row", "left_anti")


def _whole_rows(docs: DataFrame) -> DataFrame:
    """Each row as the value ``_row`` beside its text, so a verdict on the text comes back with the row."""
    return docs.select(F.struct("*").alias("_row"), "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier, fitted on the labels, rejects."""
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    return score_toxicity(_whole_rows(docs), model, "_row").where("predicted = 0").select("doc_id.*")


def drop_repetitive(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that break the length and repetition rules."""
    return repetition_rules(_whole_rows(docs), "_row").where("kept").select("doc_id.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and one row of those that repeat id and text."""
    keyed = _with_key(docs)
    kept = _without(keyed, near_duplicate_groups(keyed, doc_id="_row").where("NOT kept"))
    return kept.dropDuplicates(["_row"]).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of PASSAGE_WORDS words or 400 bytes that occur more than once.

    Parts of a character left at a cut go too.

    Every document stays, even if nothing of its text does.
    """
    keyed = _with_key(docs)
    cut = remove_repeated_passages(keyed, doc_id="_row", words=PASSAGE_WORDS).where(F.size("spans") > 0)
    whole = F.expr("try_validate_utf8(CAST(kept AS string))")
    mended = F.expr("replace(make_valid_utf8(CAST(kept AS string)), '\ufffd', '')")
    fixed = cut.select(F.col("doc_id").alias("_row"), F.coalesce(whole, mended).alias("_text")).dropDuplicates(["_row"])
    joined = keyed.join(fixed, "_row", "left").withColumn("text", F.coalesce("_text", "text"))
    return joined.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences."""
    return pack_documents(docs, vocabulary_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_repetitive),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to ``documents``; each stage's result is stored before the next reads it."""
    docs, folder = read_table(spark, data_dir, "documents"), scratch_path(spark, "pipeline")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
