"""Tokenizers and pair helpers as native Column expressions (no Python UDFs).

Three tokenizers with different rules:

* ``tokens_raw``   - split on the space character only; keeps case, punctuation
  and empty tokens ("a  b " gives ["a", "", "b", ""]).
* ``tokens_clean`` - Unicode lower-case, delete everything but a-z, 0-9 and
  whitespace, split on whitespace runs ("Don't STOP, café" gives dont stop caf).
* ``tokens_lower`` - Unicode lower-case, split on whitespace runs, punctuation kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Python's str.split() sees it: tab, LF, VT, FF, CR, U+001C-U+001F,
# space, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F,
# U+3000.  Written as a Java regex character-class body.
WHITESPACE_CLASS = (
    "\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{0085}\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens_raw(line: Column | str) -> Column:
    """Split on U+0020 only, keeping empty strings."""
    return F.split(_col(line), " ", -1)


def clean_text(line: Column | str) -> Column:
    """Lower-case and delete every character other than a-z, 0-9 and whitespace."""
    return F.regexp_replace(F.lower(_col(line)), f"[^a-z0-9{WHITESPACE_CLASS}]", "")


def tokens_clean(line: Column | str) -> Column:
    """Cleaned alphanumeric tokens (see ``clean_text``); never empty strings."""
    return F.regexp_extract_all(clean_text(line), F.lit("[a-z0-9]+"), 0)


def tokens_lower(line: Column | str) -> Column:
    """Lower-cased whitespace-separated tokens with punctuation kept."""
    return F.regexp_extract_all(F.lower(_col(line)), F.lit(f"[^{WHITESPACE_CLASS}]+"), 0)


def array_bigrams(tokens: Column | str) -> Column:
    """Adjacent pairs inside one token array as ``array<struct<w1, w2>>``."""
    t = _col(tokens)
    n = F.greatest(F.size(t) - 1, F.lit(0))
    return F.arrays_zip(F.slice(t, 1, n).alias("w1"), F.slice(t, 2, n).alias("w2"))


def bigram_label(w1: Column | str, w2: Column | str) -> Column:
    """``w1 w2`` joined by one space."""
    return F.concat_ws(" ", _col(w1), _col(w2))
