"""Word-by-word encoding with the vocabulary files whose tokens never cross white space.

In these files (lower-casing, white space dropped, byte-level symbols, an end-of-word mark)
a text's token ids are the ids of its words one after the other.  Natural text repeats its
words, so a cache in each Python worker saves most of the work.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable

import regex

# Cached words per worker; a full cache is emptied, so its memory stays bounded.
CACHED_WORDS = 600_000
# Characters that str.split() takes for white space and the vocabulary's pattern does not.
SPLIT_ONLY = re.compile("[\x1c-\x1f]")


def _printable_bytes() -> list[str]:
    """Symbol of each byte: itself if it prints in Latin-1, else the next code point from 256 on."""
    prints = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b if b in prints else next(spare)) for b in range(256)]


BYTE_SYMBOLS = _printable_bytes()


def byte_symbols(piece: str) -> str:
    """A piece in the vocabulary's alphabet, one symbol for each UTF-8 byte."""
    if piece.isascii() and piece.isprintable():
        return piece
    return "".join([BYTE_SYMBOLS[b] for b in piece.encode()])


class WordCache(dict):
    """Dictionary that computes missing entries and empties itself when full."""

    def __init__(self, compute: Callable[[str], bytes], limit: int = CACHED_WORDS):
        super().__init__()
        self.compute = compute
        self.limit = limit

    def __missing__(self, word: str) -> bytes:
        value = self.compute(word)
        if len(self) >= self.limit:
            self.clear()
        if len(word) <= 64:
            self[word] = value
        return value


class WordVocabulary:
    """Text rules of a word-end BPE vocabulary file: normalisation, word pattern, special tokens."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            self.spec = json.load(f)
        steps = [s["type"] for s in (self.spec.get("normalizer") or {}).get("normalizers", [])]
        splits = (self.spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
        if (
            steps != ["NFC", "Replace", "Lowercase"]
            or [s["type"] for s in splits] != ["Split", "ByteLevel"]
            or splits[0]["behavior"] != "Removed"
            or not splits[0]["invert"]
            or "</w>" != self.spec["model"].get("end_of_word_suffix")
        ):
            raise ValueError(f"{path} is not a lower-casing BPE vocabulary with word ends")
        self.word_pattern = regex.compile(splits[0]["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in self.spec.get("added_tokens", [])}
        self.special_pattern = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")

    @staticmethod
    def normalise(text: str) -> str:
        """NFC and lower case; white space is left, as no token holds any."""
        if not text.isascii():
            if not unicodedata.is_normalized("NFC", text):
                text = unicodedata.normalize("NFC", text)
            # lower() writes a word's last capital sigma differently; the vocabulary's rule does not.
            text = text.replace("Σ", "σ")
        return text.lower()

    def sections(self, text: str):
        """``(plain text, special id or None)`` pairs; special tokens' own spellings become their ids."""
        at = 0
        for m in self.special_pattern.finditer(text):
            yield text[at : m.start()], self.special[m.group()]
            at = m.end()
        yield text[at:], None

    def pieces(self, word: str) -> list[str]:
        """Parts of a word between which no merge ever happens."""
        if word.isalpha():
            return [word]
        if word[:-1].isalpha() and word[-1] in ".,;:!?":
            return [word[:-1], word[-1]]
        return self.word_pattern.findall(word)

    def words(self, text: str):
        """White-space separated pieces of normalised text, each to be encoded by itself."""
        return [text] if SPLIT_ONLY.search(text) else text.split()
