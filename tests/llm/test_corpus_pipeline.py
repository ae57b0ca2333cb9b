"""Stages of the corpus pipeline on rows made up for the tests."""

import random

from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, n_chars long"


def prose(seed, words=120):
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choice("abcdefghij") for _ in range(rnd.randint(3, 8))) for _ in range(words))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, len(t)) for i, t in rows], SCHEMA)


def test_a_row_delivered_twice_stays_once_with_its_text(spark):
    rows = [(1, prose(1)), (1, prose(1)), (2, prose(2)), (2, prose(3)), (None, prose(4))]
    docs = corpus_pipeline.drop_near_duplicates(spark, frame(spark, rows), "").checkpoint()
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()
    assert sorted((r.text, r.doc_id, r.n_chars) for r in cut) == sorted((t, i, len(t)) for i, t in set(rows))


def test_repetitive_documents_without_an_id_go(spark):
    rows = [(None, "the same old words again\n" * 40), (None, prose(5)), (3, prose(6))]
    kept = corpus_pipeline.drop_repetitive(spark, frame(spark, rows), "").collect()
    assert {(r.doc_id, r.text) for r in kept} == set(rows[1:])


def test_verdicts_on_one_text_shuffle_no_texts(spark, tmp_path):
    # Made-up prose and labels.
    docs = frame(spark, [(i, prose(i)) for i in range(20)])
    spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.drop_repetitive):
        plan = stage(spark, docs, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan and "Join" not in plan


def test_verdicts_send_python_the_text_alone(spark, tmp_path):
    # Made-up prose and labels.
    docs = frame(spark, [(i, prose(i)) for i in range(20)]).withColumn("source", F.lit("web"))
    spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.drop_repetitive):
        plan = stage(spark, docs, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
        assert "ArrowEvalPython" in plan and "MapInArrow" not in plan


def test_repeated_passages_of_fifty_words_go_however_short(spark):
    # Made-up prose; the passages have 50 words of one letter, 50 longer words, 49 words, and 400 bytes without a blank.
    letters = " ".join(random.Random(1).choice("abcdefghij") for _ in range(50))
    passages = [letters, prose(20, 50), prose(21, 49), prose(22, 100).replace(" ", "")[:400]]
    assert len(passages[1]) < 400 and len(passages[2]) < 400 and len(passages[3]) == 400
    # Digits around the passages differ, so that chance adds nothing to what is repeated.
    rows = [(10 * i + k, f"{prose(100 + 10 * i + k)} {k} <{p}> {k} {prose(200 + 10 * i + k)}") for i, p in enumerate(passages) for k in (1, 2)]
    cut = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, frame(spark, rows), "").collect()}
    gone = [0, 1, 3]
    for doc_id, text in rows:
        i, k = divmod(doc_id, 10)
        # The blank and the bracket on either side are repeated too.
        assert cut[doc_id] == (text.replace(f" <{passages[i]}> ", "") if i in gone else text)
