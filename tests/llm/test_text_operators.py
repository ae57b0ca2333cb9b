"""Text operators against brute force, exact round trips and held-out accuracy, on rows made up for the tests."""

import hashlib
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarry.llm import bpe_stream, near_duplicates, packing, repeated_passages, repetition, toxicity

ODD_TEXTS = [None, "", "   ", "one", "ΑΣ Σ don't IT'S", "x\x1cy é́ İ", "a<|endoftext|>B", "你好 1234 ...!!", "in" * 3000, "a b " * 400]
SCHEMA = "doc_id long, text string, part int, rank int, spans int"


def frame(spark, texts):
    """Rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 1, 1, 1) for i, t in enumerate(texts)], SCHEMA)


def library_ids(texts):
    tokenizer = Tokenizer.from_file(packing.vocabulary_path())
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_packing_places_every_token_once(spark):
    texts = ODD_TEXTS * 2
    rows = packing.pack_documents(frame(spark, texts), packing.vocabulary_path(), 64).collect()
    expected = [np.array([*ids, 0], "<u4") for ids in library_ids(texts)]
    covered, sequences = Counter(), {}
    for r in rows:
        own = expected[r.doc_id][r.start : r.start + r.length]
        assert (len(own), zlib.crc32(own.tobytes()), r.start) == (r.length, r.ids_crc32, 64 * r.piece)
        covered[r.doc_id] += r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert covered == {i: len(e) for i, e in enumerate(expected)}
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64


@pytest.mark.parametrize("seed", range(40))
def test_packing_plan_is_gapless_and_never_worse_than_first_fit(seed):
    rnd = random.Random(seed)
    counts = {rnd.randint(1, 50): rnd.randint(1, 30) for _ in range(rnd.randint(0, 25))}
    fill = Counter()
    for length, _, count, first, offset in sorted(packing.plan_packing(counts, 50), key=lambda r: r[4]):
        for s in range(first, first + count):
            assert fill[s] == offset
            fill[s] += length
    rooms = []
    for n in sorted((n for n, c in counts.items() for _ in range(c)), reverse=True):
        at = next((i for i, r in enumerate(rooms) if r >= n), None)
        if at is None:
            rooms.append(50 - n)
        else:
            rooms[at] -= n
    assert max(fill.values(), default=0) <= 50 and len(fill) <= len(rooms)


def test_encoding_equals_the_library_and_decodes(spark):
    tokenizer = Tokenizer.from_file(packing.vocabulary_path())
    rows = bpe_stream.encode_and_decode(frame(spark, ODD_TEXTS), packing.vocabulary_path()).collect()
    for r, ids in zip(sorted(rows), library_ids(ODD_TEXTS)):
        text = tokenizer.decode(ids, skip_special_tokens=False)
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_long_word_is_emitted_before_its_end():
    encoder = bpe_stream.StreamEncoder(packing.vocabulary_path(), block=3000)
    rnd = random.Random(5)
    word = "".join(rnd.choice(["in", "th", "an", "tion", "s", "é"]) for _ in range(9000))
    ids = [int(i) for part in encoder.encode(word) for i in part]
    assert len(word) > 4 * encoder.lookahead and ids == library_ids([word])[0]


def test_texts_are_cut_only_at_blanks_the_vocabulary_drops():
    encoder = bpe_stream.StreamEncoder(packing.vocabulary_path(), block=64)
    for blank in "\x1c\x1d\x1e\x1f\x85\u2003 \n":
        for letters in (62, 63, 64, 65):
            text = "a" * letters + f"!{blank}! {blank}{blank}b"
            assert [int(i) for part in encoder.encode(text) for i in part] == library_ids([text])[0]


def test_long_words_are_merged_like_short_ones():
    encoder = bpe_stream.StreamEncoder(packing.vocabulary_path())
    rnd = random.Random(6)
    for letters in ("ab", "aeinrst", "the ñandú".replace(" ", ""), "a"):
        for length in (60, 500, 48_000):
            word = "".join(rnd.choices(letters, k=length))
            assert [int(i) for part in encoder.encode(word) for i in part] == library_ids([word])[0]


def test_repetition_measures(spark):
    clean = " ".join(f"word{i}" for i in range(80))
    sentence = "the same old words again\n"
    texts = [clean, sentence * 20, None, clean + " " + " ".join(f"word{i}" for i in range(40)), "a b é #\n\n a"]
    got = {r.doc_id: r for r in repetition.repetition_rules(frame(spark, texts)).collect()}
    assert got[0].kept and not got[0].base_failed and got[0].n_repeat_words == 0
    assert (got[1].n_words, got[1].n_dup_lines, got[1].n_repeat_words, got[1].base_failed) == (100, 19, 100, True)
    assert got[2].n_words == 0 and got[2].base_failed
    assert got[3].n_repeat_words == 80 and not got[3].kept
    assert (got[4].n_words, got[4].word_chars, got[4].n_symbols, got[4].n_dup_lines) == (4, 6, 1, 0)


def test_toxicity_on_unseen_texts():
    rnd = random.Random(2)
    # Invented words; "grobnak" and "vilpish" stand for toxic ones.
    plain = lambda: " ".join(rnd.choice(["ta", "lo", "mi", "re", "su"]) + rnd.choice("abcdefgh") for _ in range(60))
    toxic = lambda: f"{plain()} {rnd.choice(['grobnak', 'vilpish'])}{rnd.choice(['', 'es', 'ed'])}. {plain()}"
    weights, bias = toxicity.fit_positive_unlabelled(
        [toxic() for _ in range(100)], [toxic() if rnd.random() < 0.1 else plain() for _ in range(600)], 0.1
    )
    score = lambda t: bias + sum(weights.get(f, 0) for f in toxicity.text_features(t))
    assert sum(score(toxic()) > 0 for _ in range(100)) >= 97 and sum(score(plain()) > 0 for _ in range(100)) <= 3


def test_scoring_toxicity_remembers_few_words():
    known = toxicity.weighted_features({"bad": 1.0, "word*": 2.0})
    tracemalloc.start()
    try:
        found = {known[f"word{i}"] for i in range(400_000)} | {known["(bad)"], known["good"]}
        used = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert found == {("word*",), ("bad",), ()} and used < 40e6


def test_toxicity_without_examples_scores_zero(spark):
    docs = frame(spark, ["bad", None])
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [(r.score, r.predicted) for r in toxicity.score_toxicity(docs, model).collect()] == [(0.0, 0)] * 2


@pytest.mark.parametrize("hot", [20_000, 3])
def test_repeated_passages_equal_brute_force(spark, hot):
    rnd, length = random.Random(3), 24
    base = ["".join(rnd.choice("ab ") for _ in range(rnd.randint(0, 120))) for _ in range(20)]
    texts = ["".join(rnd.choice(base)[rnd.randint(0, 40) :] for _ in range(rnd.randint(0, 4))) for _ in range(60)]
    texts += [None, "", "a" * 300, "ab" * 150, texts[5], "é" * length]
    data = [(t or "").encode() for t in texts]
    times = Counter(t[i : i + length] for t in data for i in range(len(t) - length + 1))
    rows = repeated_passages.remove_repeated_passages(frame(spark, texts), length, hot).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text, gone = data[r.doc_id], set()
        for i in range(len(text) - length + 1):
            if times[text[i : i + length]] > 1:
                gone.update(range(i, i + length))
        assert bytes(r.kept) == bytes(b for i, b in enumerate(text) if i not in gone)
        assert len(r.spans) == sum(i - 1 not in gone for i in gone)


def near_duplicate_groups_by_brute_force(texts):
    """``n_shingles, component_id, kept`` of each text, every pair compared."""
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    times = Counter(x for s in sets for x in s)
    column = {x: k for k, x in enumerate(x for x, n in times.items() if n > 1)}
    holds = np.zeros((len(sets), len(column)), np.float32)
    for i, s in enumerate(sets):
        holds[i, [column[x] for x in s if x in column]] = 1
    common, sizes = holds @ holds.T, np.array([len(s) for s in sets])
    group = list(range(len(texts)))
    for i, j in np.argwhere((common > 0) & (100 * common >= 75 * (sizes[:, None] + sizes - common))).tolist():
        low, high = sorted((group[i], group[j]))
        if low != high:
            group = [low if g == high else g for g in group]
    return {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}


def test_near_duplicates_equal_brute_force(spark):
    rnd = random.Random(4)
    texts = [None, "", "one two", "ONE two", " \t"]
    for _ in range(12):
        words = [f"w{rnd.randint(0, 400)}" for _ in range(60)]
        for _ in range(rnd.randint(1, 12)):
            copy = list(words)
            for _ in range(rnd.randint(0, 3)):
                copy[rnd.randrange(60)] = f"x{rnd.random()}"
            texts.append(" ".join(copy))
    expected = near_duplicate_groups_by_brute_force(texts)
    for small in (32, 3):
        rows = near_duplicates.near_duplicate_groups(frame(spark, texts), small=small).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == expected


def test_near_duplicates_in_a_large_family_around_the_threshold(spark):
    """Pages of one template: most are just too different, and a few have one partner each."""
    rnd = random.Random(6)
    template, texts = [f"w{i}" for i in range(300)], []
    for _ in range(2400):
        page = list(template)
        for at in rnd.sample(range(0, 300, 6), 7):
            page[at] = f"x{rnd.random()}"
        texts.append(" ".join(page))
        if rnd.random() < 0.1:
            for at in rnd.sample(range(0, 300, 6), 8):
                page[at] = f"y{rnd.random()}"
            texts.append(" ".join(page))
    rnd.shuffle(texts)
    expected = near_duplicate_groups_by_brute_force(texts)
    assert 100 < sum(not kept for _, _, kept in expected.values()) < 400
    rows = near_duplicates.near_duplicate_groups(frame(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == expected


def test_repeated_passage_of_a_document_without_an_id(spark):
    shared = "".join(random.Random(8).choice("abcdefgh") for _ in range(60))
    docs = spark.createDataFrame([(None, "one " + shared), (7, shared + " two"), (None, "three" * 2)], "doc_id long, text string")
    rows = repeated_passages.remove_repeated_passages(docs, 60).collect()
    assert {(r.doc_id, bytes(r.kept)) for r in rows} == {(None, b"one "), (7, b" two"), (None, b"threethree")}


def test_hot_anchor_is_divided_and_still_exact(spark):
    rnd, length, hot = random.Random(9), 60, 30
    word = lambda n: "".join(rnd.choice("abcdefgh") for _ in range(n))
    whole, nearly, start = word(75), word(length - 2), word(40)
    texts = ["".join(word(30) + whole for _ in range(20)) for _ in range(2)]
    texts += [word(rnd.randint(0, 40)) + nearly + rnd.choice("xyz") * 3 + word(rnd.randint(0, 40)) for _ in range(80)]
    texts += [start + rnd.choice("xyz") * 30 + word(9) for _ in range(50)]
    times = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    rows = repeated_passages.remove_repeated_passages(frame(spark, texts), length, hot).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id]
        gone = {j for i in range(len(text)) if times[text[i : i + length]] > 1 for j in range(i, i + length)}
        assert bytes(r.kept).decode() == "".join(c for i, c in enumerate(text) if i not in gone)


def test_near_duplicates_leave_rows_without_an_id_alone(spark):
    text = "one two three four five six seven eight"
    rows = [(None, text), (3, text), (5, text), (None, "another text without an id"), (6, None)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, n_shingles string")
    found = [(r.doc_id, r.component_id, r.kept) for r in near_duplicates.near_duplicate_groups(docs).collect()]
    assert sorted(found, key=str) == sorted([(None, None, True), (3, 3, True), (5, 3, False), (None, None, True), (6, 6, True)], key=str)


@pytest.mark.parametrize(
    "operator",
    [near_duplicates.near_duplicate_groups, repetition.repetition_rules, repeated_passages.remove_repeated_passages],
)
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(frame(spark, [])).count() == 0
