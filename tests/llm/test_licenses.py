"""Licence scan against a plain one, on texts made up for the tests."""

import random
import re

from quarry.llm import licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text))


def plain_scan(text, templates, containment):
    w = words(text)
    places = [(i, label) for p, label in licenses.PHRASES.items() for i in range(len(w)) if w[i : i + len(p.split())] == p.split()]
    base = {label for _, label in places}
    shares = {}
    for line in text.split("\n"):
        for label, sentence in templates:
            t = set(words(sentence))
            share = len(t & set(words(line))) / len(t)
            if share >= containment - 1e-12:
                shares[label] = max(share, shares.get(label, 0))
    starts = [i for i, _ in places]
    return (
        len(w), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)),
        ",".join(sorted(base | set(shares))), 1.0 if places else max(shares.values(), default=0.0),
    )


def test_scan_equals_plain_one(spark):
    rnd = random.Random(6)
    pieces = [
        "GNU", "general", "Public", "license", "Apache License", "mit", "CC-BY", "by", "cc", "Version", "2.0", "the", "under", "licensed",
        "\n", "é", "ſ", "K", "日本", ",", "permission is hereby granted free of charge to person obtaining a copy", "GNU\x00general--public\nLICENSE",
    ]
    texts = [" ".join(rnd.choices(pieces, k=rnd.randint(0, 40))) for _ in range(400)]
    texts += ["", "CC BY", "xcc by", "cc byé", "mit license mit license", "MIT LİCENSE", "word " * 50_000 + "mit license", *texts[:3]]
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, None, "x", 1)], "doc_id long, text string, body string, n_words int")
    for containment in (0.5, licenses.CONTAINMENT, 1.0):
        rows = licenses.license_scan(table, containment=containment).collect()
        got = {r.doc_id: tuple(r)[1:] for r in rows}
        assert len(rows) == len(texts) + 1 and got[None] == (0, 0, None, None, "", "", 0.0)
        for i, text in enumerate(texts):
            assert got[i] == plain_scan(text, licenses.TEMPLATES, containment), (text, containment)


def test_empty_table(spark):
    assert licenses.license_scan(spark.createDataFrame([], "doc_id long, text string")).collect() == []
