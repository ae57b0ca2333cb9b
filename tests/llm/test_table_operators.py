"""Archives, vectors, shards and token files against brute force, on rows made up for the tests."""

import random
import zlib

import numpy as np

from quarry.llm import resharding, separators, vector_search, web_archive
from quarry.session import scratch_path


def test_archives_hold_every_page_at_any_split(spark):
    rnd = random.Random(1)
    html = [None, "", "<p>x</p>", "<p>x</p>", *("".join(rnd.choices("abc <>é\r\n", k=rnd.randint(0, 4000))) for _ in range(60))]
    pages = spark.createDataFrame([(i, f"http://a/{i}\n", h, "x") for i, h in enumerate(html)], "page_id long, url string, html string, path string")
    archives = web_archive.write_archives(pages, scratch_path(spark, "test"))
    data = [(h or "").encode() for h in html]
    for split in (500, 1 << 20):
        rows = web_archive.read_archives(archives, split).collect()
        assert sorted(int(r.record_id.removeprefix(web_archive.PAGE)) for r in rows) == list(range(len(html)))
        for r in rows:
            i = int(r.record_id.removeprefix(web_archive.PAGE))
            first = data.index(data[i])
            assert (r.payload_bytes, r.payload_digest) == (len(data[i]), web_archive.payload_digest(data[i]))
            assert r.refers_to == (None if first == i else f"{web_archive.PAGE}{first}")


def test_neighbours_equal_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CELL_VECTORS", 100)
    rng = np.random.default_rng(1)
    values = rng.integers(-3, 4, (400, 8))
    values[7] = values[8]
    rows = [(i, [float(x) / 4 for x in v]) for i, v in enumerate(values)] + [(900, None), (901, [1.0, None]), (902, [float("nan")] * 8)]
    table = vector_search.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), 4)
    found = vector_search.exact_neighbours(table.where("vec_id % 20 = 0"), table).collect()
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found}
    for q in range(0, 400, 20):
        scores = values @ values[q]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:5]
        assert [got[q, k + 1] for k in range(5)] == [(i, scores[i]) for i in best]
    assert len(got) == 100


def test_shards_differ_by_one_row_and_keep_texts(spark):
    texts = [None, "", *("é" * (i % 37) for i in range(200))]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)] + [(3, texts[3], 5)], "doc_id long, text string, size int")
    folder = scratch_path(spark, "test")
    old = (docs["doc_id"] * docs["doc_id"]) % 5
    places = resharding.reshard(docs, old, 7, folder).collect()
    shards = {}
    for r in places:
        shards.setdefault(r.shard, []).append(r.slot)
        body = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(body) + 16, zlib.crc32(body))
    assert len(places) == 203 and len(shards) == 7
    assert all(sorted(s) == list(range(len(s))) and len(s) in (29, 30) for s in shards.values() if sorted(s))
    files = spark.read.parquet(f"{folder}/shards").collect()
    assert sorted((r.shard, r.slot) for r in files) == sorted((r.shard, r.slot) for r in places)
    assert all(r.text == texts[r.doc_id] for r in files)


def test_only_the_surplus_moves():
    runs = resharding.plan_transfers({(0, 3): (6, 60), (0, 9): (4, 4000), (1, 3): (2, 20)}, [6, 6])
    assert sum(n for old, size, _, n, new in runs if old != new) == 4
    assert all(size == 3 for old, size, _, _, new in runs if old != new)


def test_documents_are_stitched_across_blocks(spark, tmp_path):
    rng = np.random.default_rng(2)
    files, expected = [], {}
    for name, ids in {"a": rng.integers(0, 9, 5000), "b": np.full(1000, 3), "c": np.array([0, 0, 4, 0]), "d": np.empty(0)}.items():
        path = str(tmp_path / name)
        ids.astype("<u2").tofile(path)
        files.append((path, 2 * len(ids)))
        documents, start = [], 0
        for end in [*np.flatnonzero(ids == 0), *([len(ids)] if len(ids) and ids[-1] else [])]:
            documents.append((start, end - start))
            start = end + 1
        expected |= {(path, i): d for i, d in enumerate(documents)}
    rows = separators.document_token_counts(spark.createDataFrame(files, "path string, n_bytes long"), 0, 2, 64).collect()
    assert {(r.path, r.document): (r.start, r.n_tokens) for r in rows} == expected


def test_repeated_vectors_and_vectors_without_id_change_no_neighbours(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [2.0, 0.0]), (1, [2.0, 0.0]), (1, [9.0, 0.0]), (2, [1.0, 5.0]), (None, [9.0, 9.0])]
    table = vector_search.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), 1)
    found = vector_search.exact_neighbours(table.where("vec_id = 0"), table)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 1, 2), (0, 2, 2, 1)]
    assert vector_search.exact_neighbours(table.limit(0), table.limit(0)).count() == 0


def test_pages_without_id_and_repeated_pages_are_archived(spark, tmp_path):
    rows = [(None, "a"), (4, "a"), (4, "a"), (7, "a"), (None, "b"), (None, None)]
    pages = spark.createDataFrame([(i, None, h) for i, h in rows], "page_id long, url string, html string")
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    found = [(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in web_archive.archived_pages(spark, str(tmp_path)).collect()]
    assert sorted(found, key=str) == sorted(
        [(None, 1, "revisit", 4), (4, 1, "response", None), (4, 1, "response", None), (7, 1, "revisit", 4),
         (None, 1, "response", None), (None, 0, "response", None)],
        key=str,
    )
