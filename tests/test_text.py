"""Text jobs against plain-Python brute force on the corpus tables."""

import math
import os
from collections import Counter

import pandas as pd
import pytest

from quarry.operators.text import bigram_probabilities
from quarry.operators.text import likeliest_followers
from quarry.operators.text_evaluation import evaluate_bigram_model
from quarry.plans import text_jobs
from quarry.sources.tables import read_text_lines
from tests.helpers import assert_same_rows


def py_raw(line):
    return line.split(" ")


def py_clean(line):
    kept = "".join(ch for ch in line.lower() if ("a" <= ch <= "z") or ("0" <= ch <= "9") or ch.isspace())
    return kept.split()


def py_lower(line):
    return line.lower().split()


def load_corpus(folder):
    pdf = pd.read_parquet(os.path.join(folder, "corpus_lines.parquet"))
    return pdf.sort_values(["doc_id", "line_no"])


def brute_bigrams(pdf, tokenizer, scope):
    unigrams = Counter()
    pairs = Counter()
    stream = []
    for doc_id, group in pdf.groupby("doc_id", sort=True):
        doc_tokens = []
        for line in group["line"]:
            toks = tokenizer(line)
            unigrams.update(toks)
            if scope == "line":
                pairs.update(zip(toks, toks[1:]))
            doc_tokens.extend(toks)
        if scope == "document":
            pairs.update(zip(doc_tokens, doc_tokens[1:]))
        stream.extend(doc_tokens)
    if scope == "corpus":
        pairs.update(zip(stream, stream[1:]))
    return [
        {"w1": a, "w2": b, "n": n, "probability": n / unigrams[a]} for (a, b), n in pairs.items()
    ]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_word_count_matches_python(spark, folder_name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    pdf = load_corpus(folder)
    expected = Counter(t for line in pdf["line"] for t in py_raw(line))
    got = text_jobs.word_count_query(spark, folder)
    assert_same_rows(got, [{"word": w, "n": n} for w, n in expected.items()], ["word"])
    assert sum(expected.values()) == sum(line.count(" ") + 1 for line in pdf["line"])


@pytest.mark.parametrize(
    "query,tokenizer",
    [(text_jobs.clean_unigram_counts_query, py_clean), (text_jobs.lower_unigram_counts_query, py_lower)],
)
def test_unigram_counts_match_python(spark, sf01, query, tokenizer):
    pdf = load_corpus(sf01)
    expected = Counter(t for line in pdf["line"] for t in tokenizer(line))
    assert_same_rows(query(spark, sf01), [{"word": w, "n": n} for w, n in expected.items()], ["word"])


@pytest.mark.parametrize(
    "query,tokenizer,scope",
    [
        (text_jobs.bigram_model_query, py_clean, "document"),
        (text_jobs.corpus_bigram_probabilities_query, py_clean, "corpus"),
        (text_jobs.line_bigram_model_query, py_lower, "line"),
    ],
)
@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_bigram_models_match_python(spark, folder_name, query, tokenizer, scope):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    expected = brute_bigrams(load_corpus(folder), tokenizer, scope)
    assert_same_rows(query(spark, folder), expected, ["w1", "w2"])


def test_bigram_levels_stitch_small_blocks(spark):
    """Tiny block widths force every level of the predecessor search to be used."""
    from quarry.operators import text as text_ops

    rows = [
        (1, 0, "a b"), (1, 3, ""), (1, 5, "c"), (1, 9, "  "), (1, 10, "d e"), (1, 11, "f"),
        (2, 0, "g"), (2, 7, "h i"), (3, 4, ""), (5, 1, "j"), (9, 2, "k"), (9, 40, "l"),
    ]
    df = spark.createDataFrame(rows, "doc_id long, line_no long, line string").repartition(5)
    pdf = pd.DataFrame(rows, columns=["doc_id", "line_no", "line"]).sort_values(["doc_id", "line_no"])
    old = text_ops.LEVEL_WIDTH
    try:
        for width in (2, 3):
            text_ops.LEVEL_WIDTH = width
            for scope in ("document", "corpus"):
                tok = df.select("doc_id", "line_no", text_ops.tokens_clean("line").alias("tokens"))
                got = text_ops._within_line_pairs(tok).unionByName(text_ops.cross_line_pairs(tok, scope, width))
                got_counts = Counter((r.w1, r.w2) for r in got.where("w1 IS NOT NULL").collect())
                exp = Counter((r["w1"], r["w2"]) for r in brute_bigrams(pdf, py_clean, scope) for _ in range(r["n"]))
                assert got_counts == exp, (width, scope)
    finally:
        text_ops.LEVEL_WIDTH = old


def test_tokenize_examples(spark):
    # Lines made up for the test: spacing, punctuation and accents.
    df = spark.createDataFrame(
        [(1, 0, "a  b "), (1, 1, "Don't STOP, café"), (1, 2, ""), (1, 3, " \t  ")],
        "doc_id long, line_no long, line string",
    )
    from quarry.functions.text import tokens_clean, tokens_lower, tokens_raw

    got = {r.line_no: r for r in df.select("line_no", tokens_raw("line").alias("r"), tokens_clean("line").alias("c"), tokens_lower("line").alias("l")).collect()}
    assert got[0].r == ["a", "", "b", ""]
    assert got[1].c == ["dont", "stop", "caf"]
    assert got[1].l == ["don't", "stop,", "café"]
    assert got[2].r == [""]
    assert got[3].c == [] and got[3].l == []


def test_bigram_probabilities_small_case(spark):
    df = spark.createDataFrame([(1, 0, "a b"), (1, 1, ""), (1, 2, "a c a")], "doc_id long, line_no long, line string")
    doc = {(r.w1, r.w2): r.probability for r in bigram_probabilities(df, "clean", "document").collect()}
    assert doc == pytest.approx({("a", "b"): 1 / 3, ("b", "a"): 1.0, ("a", "c"): 1 / 3, ("c", "a"): 1.0})
    line = {(r.w1, r.w2): r.probability for r in bigram_probabilities(df, "clean", "line").collect()}
    assert line == pytest.approx({("a", "b"): 1 / 3, ("a", "c"): 1 / 3, ("c", "a"): 1.0})


def test_word_count_writes_one_pair_file(spark, sf001, tmp_path):
    import ast

    out = str(tmp_path / "wc")
    text_jobs.corpus_lines(spark, sf001).select("line").write.text(str(tmp_path / "lines"))
    counts = text_jobs.run_word_count(spark, str(tmp_path / "lines"), out)
    assert_same_rows(counts, [r.asDict() for r in text_jobs.word_count_query(spark, sf001).collect()], ["word"])
    files = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(files) == 1
    parsed = {}
    with open(os.path.join(out, files[0]), encoding="utf-8") as fh:
        for line in fh.read().split("\n"):
            if line:
                w, n = ast.literal_eval(line)
                parsed[w] = n
    assert parsed == {r.word: r.n for r in counts.collect()}


def _pair_file(path):
    """The pairs of a folder's single text file."""
    import ast

    (part,) = [f for f in os.listdir(path) if f.startswith("part-")]
    with open(os.path.join(path, part), encoding="utf-8") as fh:
        return dict(ast.literal_eval(line) for line in fh.read().splitlines())


def test_bigram_model_of_text_files_split_for_reading(spark, tmp_path):
    # Two made-up documents; the files are read in splits of a few bytes.
    texts = {"one.txt": "a b\n\n\n\n\n\n\nc a\nb\n", "two.txt": "b a b"}
    folder = tmp_path / "docs"
    folder.mkdir()
    for name, text in texts.items():
        (folder / name).write_text(text, encoding="utf-8")
    expected = {"a b": 3, "b c": 1, "c a": 1, "b a": 1}
    words = Counter(" ".join(texts.values()).split())
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for size in ("3", "7", "1000000"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            spark.conf.set("spark.sql.files.openCostInBytes", "0")
            lines = read_text_lines(spark, str(folder)).collect()
            for name, text in texts.items():
                mine = [[r.line for r in sorted(g, key=lambda r: r.line_no)] for g in _by_document(lines)]
                assert text.splitlines() in mine
            assert len({(r.doc_id, r.line_no) for r in lines}) == len(lines)
            prefix = str(tmp_path / f"out{size}")
            text_jobs.run_bigram_model(spark, str(folder), prefix)
            assert _pair_file(f"{prefix}_bigram_counts") == expected
            got = _pair_file(f"{prefix}_bigram_probabilities")
            assert got == pytest.approx({p: n / words[p[0]] for p, n in expected.items()})
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def _by_document(lines):
    groups = {}
    for r in lines:
        groups.setdefault(r.doc_id, []).append(r)
    return groups.values()


def test_line_bigram_files(spark, tmp_path):
    (tmp_path / "in.txt").write_text("A b a\nb\n", encoding="utf-8")
    text_jobs.run_line_bigram_model(spark, str(tmp_path / "in.txt"), str(tmp_path / "out"))
    lines = [r.value for r in spark.read.text(str(tmp_path / "out")).collect()]
    assert sorted(lines) == ["(a b) = 0.5", "(b a) = 0.5"]


def test_next_words(spark):
    df = spark.createDataFrame([(1, 0, "a B a"), (1, 1, "c a b")], "doc_id long, line_no long, line string")
    got = [tuple(r) for r in likeliest_followers(text_jobs.bigram_model(df), 5).orderBy("w1", "rank").collect()]
    assert [g[:4] for g in got] == [("a", 1, "b", 2), ("a", 2, "c", 1), ("b", 1, "a", 1), ("c", 1, "a", 1)]
    assert [g[4] for g in got] == pytest.approx([2 / 3, 1 / 3, 1 / 2, 1])
    assert likeliest_followers(text_jobs.bigram_model(df), 1).where("w1 = 'a'").count() == 1


def test_bigram_model_evaluation_worked_example(spark):
    lines = spark.createDataFrame([(0, 0, "a b c"), (1, 0, "a b"), (1, 1, ""), (1, 2, "a")], "doc_id long, line_no int, line string")
    rows = {r.fold: tuple(r)[1:] for r in evaluate_bigram_model(lines).collect()}
    assert rows[0] == pytest.approx((2, 1, 4.242641, 5.366563), abs=1e-6)
    assert rows[1] == pytest.approx((2, 1, 3.5, 3.299832), abs=1e-6)
    assert [rows[f] for f in (2, 3, 4)] == [(0, 0, None, None)] * 3


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_bigram_model_evaluation_equals_brute_force(spark, request, folder):
    path = request.getfixturevalue(folder)
    docs = {d: [t for line in g["line"] for t in py_clean(line or "")] for d, g in load_corpus(path).groupby("doc_id")}
    expected = []
    for fold in range(5):
        seen = [tokens for d, tokens in docs.items() if d % 5 != fold]
        words = Counter(t for tokens in seen for t in tokens)
        follows = Counter(p for tokens in seen for p in zip(tokens, tokens[1:]))
        held = [p for d, tokens in docs.items() if d % 5 == fold for p in zip(tokens, tokens[1:])]
        size = sum(words.values()) + len(words) + 1
        alone = [(words[w] + 1) / size for _, w in held]
        after = [((follows[v, w] / words[v] if words[v] else 0) + u) / 2 for (v, w), u in zip(held, alone)]
        perplexity = [math.exp(-sum(map(math.log, x)) / len(x)) if x else None for x in (alone, after)]
        expected.append(
            dict(zip(["fold", "pairs", "unseen_pairs", "word_perplexity", "bigram_perplexity"],
                     [fold, len(held), sum(p not in follows for p in held), *perplexity]))
        )
    assert_same_rows(text_jobs.bigram_model_evaluation_query(spark, path), expected, ["fold"], tol=1e-6)
