"""Recommenders against DuckDB, numpy and the worked examples."""

import os
import re

import numpy as np
import pandas as pd
import pytest

from quarry.operators import recommend as rec
from quarry.plans import recommend_jobs as rj
from quarry.sources.tables import read_matrix
from tests.helpers import assert_same_rows, duckdb_rows

TABLES = ["business_ratings", "businesses"]


@pytest.mark.parametrize(
    "query,sql,key",
    [
        (rj.ratings_matrix_query, rj.RATINGS_MATRIX_SQL, ["user_id", "business_id"]),
        (rj.user_user_scores_query, rj.USER_USER_SCORES_SQL, ["user_id", "business_id"]),
        (rj.item_item_scores_query, rj.ITEM_ITEM_SCORES_SQL, ["user_id", "business_id"]),
        (rj.item_item_scores_all_users_query, rj.ITEM_ITEM_SCORES_ALL_USERS_SQL, ["user_id", "business_id"]),
        (rj.candidate_item_similarity_query, rj.CANDIDATE_ITEM_SIMILARITY_SQL, ["business_id", "other_id"]),
    ],
)
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_recommenders_match_sql(spark, request, folder, query, sql, key):
    path = request.getfixturevalue(folder)
    assert_same_rows(query(spark, path), duckdb_rows(sql, path, TABLES), key, tol=1e-9)


def _small(spark):
    # Made-up 4 x 4 matrix: rows 1011, 1010, 0101, 1111.
    rows = [(u, b) for u, bits in enumerate(["1011", "1010", "0101", "1111"]) for b, c in enumerate(bits) if c == "1"]
    R = spark.createDataFrame(rows, "user_id long, business_id long")
    users = spark.createDataFrame([(u,) for u in range(4)], "user_id long")
    return R, users


def test_worked_examples(spark):
    R, users = _small(spark)
    uu = {r.business_id: r.score for r in rec.user_user_scores(R, users, n_candidates=2).where("user_id = 0").collect()}
    assert uu[0] == pytest.approx(2.707107, abs=1e-6) and uu[1] == pytest.approx(1.707107, abs=1e-6)
    ii = {r.business_id: r.score for r in rec.item_item_scores(R, users, n_candidates=2).where("user_id = 0").collect()}
    assert ii[0] == pytest.approx(1.5) and ii[1] == pytest.approx(2.0)


def _broadcasts(df):
    """Joins planned as broadcasts, those with a table of at most a row per candidate left out."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    by_candidate = re.compile(r"BroadcastHashJoin \[(business_id|_b)#\d+L\], \[(business_id|_b)#\d+L\]")
    return [line for line in plan.splitlines() if "BroadcastHashJoin" in line and not by_candidate.search(line)]


@pytest.mark.parametrize(
    "query",
    [
        rj.item_item_scores_query,
        rj.item_item_scores_all_users_query,
        rj.top5_recommendations_query,
        rj.ensemble_scores_query,
        rj.threshold_flags_query,
        rj.business_recommendation_eval_query,
        rj.user_user_scores_query,
        rj.candidate_item_similarity_query,
        rj.recommender_holdout_comparison_query,
    ],
)
def test_ratings_do_not_pass_through_the_driver(spark, sf01, query):
    # A small compressed file may hold many ratings, so its size must not choose a broadcast.
    assert not _broadcasts(query(spark, sf01))


def _dense(folder, splits=("train",)):
    r = pd.read_parquet(os.path.join(folder, "business_ratings.parquet"))
    n_items = int(pd.read_parquet(os.path.join(folder, "businesses.parquet"))["business_id"].max()) + 1
    r = r[r["split"].isin(splits)]
    users = sorted(r["user_id"].unique())
    index = {u: i for i, u in enumerate(users)}
    M = np.zeros((len(users), n_items))
    for u, b, v in zip(r["user_id"], r["business_id"], r["rating"]):
        if v == 1:
            M[index[u], b] = 1.0
    return users, M


def _numpy_scores(M):
    # Latent factor: rank-10 reconstruction from numpy's SVD.
    _, s, vt = np.linalg.svd(M, full_matrices=False)
    k = min(10, int((s > s[0] * 1e-9).sum()))
    lf = M @ vt[:k].T @ vt[:k]
    return lf[:, :100], s


def test_latent_factor_matches_numpy(spark, sf01):
    users, M = _dense(sf01)
    lf, s = _numpy_scores(M)
    got = {(r.user_id, r.business_id): r.score for r in rj.latent_factor_scores_query(spark, sf01).collect()}
    if len(s) > 10:
        assert s[9] - s[10] > 1e-6
    for i, u in enumerate(users):
        for b in range(100):
            assert got[(u, b)] == pytest.approx(lf[i, b], abs=1e-6)


def _minmax(x):
    lo, hi = x.min(1, keepdims=True), x.max(1, keepdims=True)
    out = np.where(hi > lo, (x - lo) / np.where(hi > lo, hi - lo, 1), 0.0)
    return out


def test_ensemble_and_flags_match_numpy(spark, sf01):
    users, M = _dense(sf01)
    got_uu = rj.user_user_scores_query(spark, sf01).toPandas()
    got_ii = rj.item_item_scores_query(spark, sf01).toPandas()

    def dense_of(df):
        out = np.zeros((len(users), 100))
        idx = {u: i for i, u in enumerate(users)}
        for u, b, s in zip(df.user_id, df.business_id, df.score):
            out[idx[u], b] = s
        return out

    lf, _ = _numpy_scores(M)
    ens = _minmax((_minmax(dense_of(got_uu)) + _minmax(dense_of(got_ii)) + _minmax(lf)) / 3)
    got = {(r.user_id, r.business_id): r.score for r in rj.ensemble_scores_query(spark, sf01).collect()}
    for i, u in enumerate(users):
        for b in range(100):
            assert got[(u, b)] == pytest.approx(ens[i, b], abs=1e-6)
    evals = {r.user_id: r for r in rj.business_recommendation_eval_query(spark, sf01).collect()}
    for i, u in enumerate(users):
        order = sorted(range(100), key=lambda b: (-round(got[(u, b)], 9), b))[:10]
        labels = M[i, :100]
        tp = int(sum(labels[b] for b in order))
        assert (evals[u].tp, evals[u].fp, evals[u].fn) == (tp, 10 - tp, int(labels.sum()) - tp)


def test_new_user_lines(spark, sf01):
    lines = rj.new_user_recommendations_query(spark, sf01).collect()
    r = pd.read_parquet(os.path.join(sf01, "business_ratings.parquet"))
    assert {x.user_id for x in lines} == set(r[r.split == "test"].user_id)
    for x in lines:
        flags = x.flags.split(",")
        assert len(flags) == 100 and flags.count("1") == 10 and set(flags) <= {"0", "1"}


def _flags(scores, k=10):
    order = np.argsort(-np.round(scores, 9), axis=1, kind="stable")[:, :k]
    out = np.zeros(scores.shape, int)
    np.put_along_axis(out, order, 1, axis=1)
    return out


def _all_scores(M, wanted):
    """Scores of the users at ``wanted`` by the definitions, on the dense matrix."""
    rest = M[:, 100:]
    norm = np.sqrt(rest.sum(1, keepdims=True))
    unit = np.divide(rest, norm, out=np.zeros_like(rest), where=norm > 0)
    uu = unit @ unit.T @ M[:, :100]
    ii = np.zeros((len(M), 100))
    gram = M.T @ M
    for u in wanted:
        less = gram[:100] - np.outer(M[u, :100], M[u])
        den = np.sqrt(np.outer(np.diag(gram)[:100] - M[u, :100], np.diag(gram) - M[u]))
        cos = np.divide(less, den, out=np.zeros_like(less), where=den > 0)
        cos[np.arange(100), np.arange(100)] = 0
        ii[u] = cos @ M[u]
    lf, _ = _numpy_scores(M)
    parts = [x[wanted] for x in (uu, ii, lf)]
    return [*parts, _minmax(sum(map(_minmax, parts)) / 3)]


def test_new_users_and_hidden_ratings_match_numpy(spark, sf01, tmp_path):
    users, M = _dense(sf01, ("train", "test"))
    r = pd.read_parquet(os.path.join(sf01, "business_ratings.parquet"))
    new = sorted(set(r[r.split == "test"].user_id))
    at = [users.index(u) for u in new]
    expected = [",".join(map(str, row)) for row in _flags(_all_scores(M, at)[3])]
    rj.run_new_user_recommendations(spark, sf01, str(tmp_path / "out"))
    (part,) = [f for f in os.listdir(tmp_path / "out") if f.startswith("part-")]
    assert (tmp_path / "out" / part).read_text().splitlines() == expected

    hidden = M[at][:, :100]
    M[at, :100] = 0
    got = {x.method: x for x in rj.recommender_holdout_comparison_query(spark, sf01).collect()}
    for method, scores in zip(("user_user", "item_item", "latent_factor", "ensemble"), _all_scores(M, at)):
        flags = _flags(scores)
        f1 = 2 * (flags * hidden).sum(1) / (10 + hidden.sum(1))
        assert got[method].users == len(new) and got[method].mean_f1 == pytest.approx(f1.mean(), abs=1e-9)


def test_weight_search_matches_numpy(spark, sf01):
    users, M = _dense(sf01, ("train", "test"))
    r = pd.read_parquet(os.path.join(sf01, "business_ratings.parquet"))
    at = [users.index(u) for u in sorted(set(r[r.split == "test"].user_id))]
    hidden = M[at][:, :100]
    M[at, :100] = 0
    parts = [_minmax(x) for x in _all_scores(M, at)[:3]]
    expected = {}
    for a in range(7):
        for b in range(7 - a):
            weights = (a, b, 6 - a - b)
            flags = _flags(_minmax(sum(w / 6 * x for w, x in zip(weights, parts))))
            expected[weights] = (2 * (flags * hidden).sum(1) / (10 + hidden.sum(1))).mean()
    rows = rj.ensemble_weight_search_query(spark, sf01).collect()
    assert {tuple(x)[:3]: x.mean_f1 for x in rows} == pytest.approx(expected, abs=1e-9)
    assert [tuple(x)[:3] for x in rows if x.best] == [max(expected, key=lambda w: (round(expected[w], 9), w))]


def test_weight_search_without_users(spark):
    scores = spark.createDataFrame([], "user_id long, business_id long, score double")
    rows = rec.search_weights({"one": scores, "two": scores}, scores.drop("score"), steps=2).collect()
    assert sorted(map(tuple, rows)) == [(0, 2, None, False), (1, 1, None, False), (2, 0, None, False)]


def test_top_five_and_threshold_values(spark, sf001):
    names = {r.business_id: r.name for r in spark.read.parquet(f"{sf001}/businesses.parquet").collect()}
    top = rj.top5_recommendations_query(spark, sf001).toPandas()
    scores = {"user_user": rj.user_user_scores_query, "item_item": rj.item_item_scores_query, "latent_factor": rj.latent_factor_scores_query}
    for method, query in scores.items():
        s = query(spark, sf001).toPandas()
        s["r"] = -s.score.round(9)
        best = s.sort_values(["user_id", "r", "business_id"]).groupby("user_id").head(5)
        mine = top[top.method == method].sort_values(["user_id", "rank"])
        assert mine.business_id.tolist() == best.business_id.tolist()
        assert [names[b] for b in mine.business_id] == mine.name.tolist()
    blend = {(r.user_id, r.business_id): r.score for r in rj.ensemble_scores_query(spark, sf001).collect()}
    flags = {(r.user_id, r.business_id): r.flag for r in rj.threshold_flags_query(spark, sf001).collect()}
    assert set(flags) == set(blend) and all(flags[k] == (s > 0.5) for k, s in blend.items() if abs(s - 0.5) > 1e-9)


def test_evaluation_reports_mean_f1(spark, sf001):
    per_user, mean = rj.run_recommendation_eval(spark, f"{sf001}/business_ratings.parquet", f"{sf001}/businesses.parquet")
    assert mean.first().mean_f1 == pytest.approx(np.mean([r.f1 for r in per_user.collect()]))


def test_dense_matrix_files(spark, tmp_path):
    (tmp_path / "train.csv").write_text("0,1,0\n0,0,0\n1,0,1\n")
    (tmp_path / "test.csv").write_text("0,0,1")
    got = read_matrix(spark, [str(tmp_path / "train.csv"), str(tmp_path / "test.csv")]).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 1.0), (2, 0, 1.0), (2, 2, 1.0), (3, 2, 1.0)]


def test_dense_matrix_folder_of_several_files(spark, tmp_path):
    for i, text in enumerate(["0,1,0\n0,0,0\n", "2,0,10\n", "0, 0 ,1.5\n0,0,1\n"]):
        (tmp_path / f"part-{i}.csv").write_text(text)
    got = read_matrix(spark, [str(tmp_path)]).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 1.0), (2, 0, 2.0), (2, 2, 10.0), (3, 2, 1.5), (4, 2, 1.0)]
