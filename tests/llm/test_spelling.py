"""Spelling variants against a comparison of all words, on texts made up for the tests."""

import random
import re
import zlib
from collections import Counter

from quarry.llm import spelling


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def expected_groups(counts):
    near = {w: [v for v in counts if v != w and one_edit(v, w)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None
    out = {}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, counts[w], len(near[w]), counts.get(form[w]))
    return out


def test_groups_equal_comparison_of_all_words(spark):
    rnd = random.Random(4)
    words = {"".join(rnd.choices("abé", k=rnd.randint(6, 8))) for _ in range(500)} | {"aaaaaa", "aaaaaaa", "a" * 30_000, "a" * 29_999}
    counts = {w: 5 ** rnd.randint(1, 6) for w in words}
    table = spark.createDataFrame([*counts.items()], "word string, n long")
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.variant_groups(table).collect()}
    assert got == expected_groups(counts)
    assert any(v[0] and v[0] != v[1] for v in got.values())  # some forms have forms of their own


def test_words_are_counted_with_planted_typos(spark):
    rnd = random.Random(5)
    vocabulary = ["Étoile", "letter", "LETTER", "lettered", "müßigen", "short", "KELVINS", "naïve", "×÷×÷×÷"]
    texts = [" ".join(rnd.choices(vocabulary, k=40)) + "-x_letters9" for _ in range(300)] + [None, "", "a" * 100_000]
    docs = [*enumerate(texts), (3, texts[3])]
    expected = Counter()
    for i, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            h = zlib.crc32(f"{i}:{run}".encode())
            if h % 7 == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            expected[run] += len(run) >= 6
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, word string")
    got = {r.word: r.n for r in spelling.word_counts(table, typo_every=7).collect()}
    assert got == {w: n for w, n in expected.items() if n >= 5}


def test_empty_table_has_no_groups(spark):
    assert spelling.variant_groups(spark.createDataFrame([], "word string, n long")).collect() == []


def test_rows_without_an_id_keep_their_words(spark):
    docs = spark.createDataFrame([(None, "letters " * 5)], "doc_id long, text string")
    assert [tuple(r) for r in spelling.word_counts(docs, typo_every=1).collect()] == [("letters", 5)]
