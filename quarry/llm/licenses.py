"""Licence scan: phrases that name a licence, and lines that hold most of a licence notice.

Notices are found by an exact set-similarity join of all lines with a short list of template
sentences: a line matches if it holds at least ``CONTAINMENT`` of a template's distinct words.
The words of the templates are counted over all lines first and kept in that order, rarest
first.  If a line is to hold ``need`` of a template's words, the two must already share one among
their first few rare ones (prefix), the line must have ``need`` of the words at all (length), and
enough words must follow the first one they share (position); few lines are left to compare in
full.  The templates are part of the plan and every document is judged where it lies, so nothing
is shuffled but the word counts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

# Phrases whose words name a licence wherever they stand next to each other.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Sentences or first lines of notices, each short enough to stand on one line.
TEMPLATES = [
    ("apache-2.0", "licensed under the apache license version 2.0"),
    ("gpl-2.0", "gnu general public license version 2"),
    ("gpl-3.0", "gnu general public license version 3"),
    ("gpl", "this program is free software you can redistribute it and or modify"),
    ("lgpl", "gnu lesser general public license"),
    ("agpl", "gnu affero general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("bsd", "redistribution and use in source and binary forms with or without"),
    ("isc", "permission to use copy modify and or distribute this software for any"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2.0"),
    ("cc-by-4.0", "creative commons attribution 4.0 international license"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4.0"),
    ("cc-by-sa-4.0", "licensed under cc by sa 4.0"),
]
CONTAINMENT = 0.9

# Digits, letters of ASCII and all other characters beyond it.
WORD_CHARACTER = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _phrase_pattern(phrases: Sequence[str]) -> str:
    """Matches the phrases as whole words, whatever separates them; only A to Z match in either case."""
    gap = WORD_CHARACTER.replace("[^", "[") + "+"
    words = "|".join(gap.join(p.split()) for p in phrases)
    return f"(?i)(?<!{WORD_CHARACTER})(?:{words})(?!{WORD_CHARACTER})"


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.translate(text, CAPITALS, CAPITALS.lower()), F.lit(f"{WORD_CHARACTER}+"), F.lit(0))


def _template_words(templates: Sequence[tuple[str, str]]) -> list[list[str]]:
    return [sorted(set(sentence.replace(".", " ").split())) for _, sentence in templates]


def rare_first(docs: DataFrame, text: str, templates: Sequence[tuple[str, str]]) -> list[str]:
    """The templates' words by the number of lines that hold them; as many rows as the templates have words."""
    vocabulary = sorted({w for words in _template_words(templates) for w in words})
    lines = docs.select(F.explode(F.split(text, "\n")).alias("line"))
    held = lines.select(F.explode(F.array_intersect(F.lit(vocabulary), _words(F.col("line")))).alias("word"))
    counts = dict(held.groupBy("word").count().collect())
    return sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))


def notice_matches(text: Column, templates: Sequence[tuple[str, str]], order: list[str], containment: float) -> Column:
    """``array<struct<label, share>>``: every template that a line of the text holds to ``containment``.

    ``order`` lists all words of the templates, rarest first.
    """
    place = {w: i for i, w in enumerate(order)}
    known = []
    for (label, _), words in zip(templates, _template_words(templates)):
        words = sorted(words, key=place.get)
        need = math.ceil(round(containment * len(words), 9))
        prefix = words[: len(words) - need + 1]
        known.append((need, F.struct(F.lit(label).alias("label"), F.lit(words).alias("words"), F.lit(prefix).alias("prefix"), F.lit(need).alias("need"))))
    least = min(need for need, _ in known)

    def similar(template: Column, line: Column) -> Column:
        need, words = template["need"], template["words"]
        start = F.slice(line, F.lit(1), F.greatest(F.size(line) - need + 1, F.lit(0)))
        first = F.get(F.array_intersect(template["prefix"], start), F.lit(0))
        after = F.least(F.size(words) - F.array_position(words, first), F.size(line) - F.array_position(line, first))
        return (F.size(line) >= need) & first.isNotNull() & (after + 1 >= need) & (F.size(F.array_intersect(words, line)) >= need)

    def matches(line: Column) -> Column:
        found = F.filter(F.array(*(t for _, t in known)), lambda t: similar(t, line))
        share = lambda t: F.size(F.array_intersect(t["words"], line)) / F.size(t["words"])
        return F.transform(found, lambda t: F.struct(t["label"].alias("label"), share(t).alias("share")))

    # The intersection keeps the order of its first array: a line's template words, rarest first.
    lines = F.transform(F.split(text, "\n"), lambda line: F.array_intersect(F.lit(order), _words(line)))
    return F.flatten(F.transform(F.filter(lines, lambda line: F.size(line) >= least), matches))


def license_scan(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    containment: float = CONTAINMENT,
) -> DataFrame:
    """Licence phrases and notices of every text, one row per input row.

    ``n_words``; ``n_base``, the places of ``PHRASES``, with ``first_word`` and ``last_word``, the
    smallest and largest number of a word that begins one (from 0, else null); ``base_labels``
    and ``labels``, the latter with those of the notices; ``score``, 1 for a phrase, else the largest share
    of a notice, or 0.  Null texts count as empty, rows without an id like others, repeated rows one by one.
    """
    order = rare_first(docs, text, templates)
    body, any_phrase, word = F.col("body"), _phrase_pattern([*PHRASES]), F.lit(f"{WORD_CHARACTER}+")
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("body"))
    scanned = rows.select(
        "doc_id",
        "body",
        F.regexp_count(body, word).cast("long").alias("n_words"),
        F.regexp_count(body, F.lit(any_phrase)).cast("long").alias("n_base"),
        notice_matches(body, templates, order, containment).alias("notices"),
    )
    found = F.col("n_base") > 0
    before_first = F.substring(body, F.lit(1), F.regexp_instr(body, F.lit(any_phrase)) - 1)
    before_last = F.regexp_extract(body, f"(?s)^(.*){any_phrase}", 1)
    named = [F.when(body.rlike(_phrase_pattern([p])), F.lit(label)) for p, label in PHRASES.items()]
    return scanned.select(
        "doc_id",
        "n_words",
        "n_base",
        F.when(found, F.regexp_count(before_first, word)).cast("long").alias("first_word"),
        F.when(found, F.regexp_count(before_last, word)).cast("long").alias("last_word"),
        F.when(found, F.array_compact(F.array(*named))).otherwise(F.array().cast("array<string>")).alias("base"),
        "notices",
    ).select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.array_join(F.array_sort("base"), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", "notices.label")), ",").alias("labels"),
        F.when(found, F.lit(1.0)).otherwise(F.coalesce(F.array_max("notices.share"), F.lit(0.0))).alias("score"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or granted in every document."""
    return license_scan(read_table(spark, data_dir, "documents"))
