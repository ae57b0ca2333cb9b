"""Ranked search against a plain scorer, on texts made up for the tests."""

import math
import random
import re

import pytest

from quarry.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return TERM.findall(lowered)


def plain_ranking(docs, queries, k):
    lists = [(i, words(t)) for i, t in docs]
    n_docs, n_terms = sum(bool(w) for _, w in lists), sum(len(w) for _, w in lists)
    out = []
    for q, text in queries.items():
        scores = []
        for i, w in lists:
            m = 100 - 50 + (50 * len(w) * n_docs) // n_terms if w else 0
            score = 0
            for t in set(words(text)) & set(w):
                df, tf = sum(t in v for _, v in lists), w.count(t)
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * ((10**9 * tf) // (1000 * tf + 20 * m))
            if score > 0:
                scores.append((-score, i is None, i or 0))
        out += [(q, r + 1, None if none else i, -s) for r, (s, none, i) in enumerate(sorted(scores)[:k])]
    return out


@pytest.fixture
def texts():
    rnd = random.Random(3)
    vocabulary = [*"abcdefgh", "É", "é", "Ab", "x9", "日本", "K"]
    made = [" ".join(rnd.choices(vocabulary, k=rnd.randint(0, 12))) for _ in range(150)]
    return [*made, None, "", " .,;\x00\x1c", made[0], made[0], "a" * 5000, "a_b\x1cA b " * 3000]


@pytest.mark.parametrize("small", [False, True])
def test_ranking_equals_plain_scorer(spark, texts, monkeypatch, small):
    if small:  # many tiles and several blocks of queries
        monkeypatch.setattr(lexical_search, "QUERY_BLOCK", 3)
    docs = [*enumerate(texts), (4, texts[4]), (None, texts[0]), (-7, texts[0])]
    queries = {1: "a b c", 2: "É x9!", 3: "", 4: None, 5: "unseen", 6: "AB ab 日本 K k", 7: "a a a h", 8: "h g f e d c b a"}
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, score int, term string").repartition(5)
    asked = spark.createDataFrame([*queries.items(), (1, "a b c")], "item_id long, text string")
    found = [tuple(r) for r in lexical_search.ranked_search(table, asked, 9).collect()]
    assert sorted(found, key=lambda r: r[:2]) == plain_ranking(docs, queries, 9)


def test_tiles_add_up(monkeypatch):
    import numpy as np

    rng = np.random.default_rng(1)
    dense = rng.integers(0, 10**6, (7, 40)) * (rng.random((7, 40)) < 0.3)
    weights = rng.integers(0, 40_000, (40, 5)).astype(float)
    row, term = np.nonzero(dense)
    monkeypatch.setattr(lexical_search, "TERM_TILE", 3)
    assert (lexical_search.score_tile(row, term, dense[row, term], 7, weights) == dense @ weights.astype(np.int64)).all()


def test_empty_tables_have_no_hits(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.ranked_search(docs, items).collect() == []
    assert lexical_search.ranked_search(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).collect() == []
