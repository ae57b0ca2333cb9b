"""Screen-time profiling, imputation and tests against DuckDB and numpy."""

import hashlib
import math
import os

import numpy as np
import pandas as pd
import pytest

from quarry.operators.hypothesis import chi_square_2x2, pooled_t_test
from quarry.operators.ordering import exact_quantiles
from quarry.operators.profile import equal_width_histogram, skewness_profile
from quarry.plans import screen_time_jobs as st
from tests.helpers import assert_same_rows, duckdb_rows


@pytest.mark.parametrize(
    "query,sql,key",
    [
        (st.sentinel_counts_query, st.SENTINEL_COUNTS_SQL, ["column_name"]),
        (st.iqr_outliers_query, st.IQR_OUTLIERS_SQL, ["column_name", "individual_id"]),
        (st.skewness_profile_query, st.SKEWNESS_PROFILE_SQL, ["column_name"]),
        (st.impute_screen_time_query, st.IMPUTE_SCREEN_TIME_SQL, ["individual_id"]),
        (st.high_usage_users_query, st.HIGH_USAGE_USERS_SQL, ["individual_id"]),
    ],
)
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_screen_time_queries_match_sql(spark, request, folder, query, sql, key):
    path = request.getfixturevalue(folder)
    assert_same_rows(query(spark, path), duckdb_rows(sql, path, ["screen_time"]), key, tol=1e-9)


def _numpy_hist(values, bins, lo, hi):
    w = (hi - lo) / bins
    out = np.zeros(bins, dtype=int)
    for v in values:
        if hi == lo:
            out[0] += 1
            continue
        i = 1
        while i < bins and v >= lo + i * w:
            i += 1
        out[i - 1] += 1
    return out


def test_value_histogram_matches_numpy(spark, sf01):
    pdf = pd.read_parquet(os.path.join(sf01, "screen_time.parquet"))
    got = st.value_histogram_query(spark, sf01).collect()
    for c in st.COLUMNS:
        vals = pdf[c].to_numpy()
        exp = _numpy_hist(vals, 50, vals.min(), vals.max())
        rows = sorted((r.bin, r.n) for r in got if r.column_name == c)
        assert [n for _, n in rows] == list(exp)
        assert sum(exp) == len(pdf)


def test_imputation_histograms_cover_every_value(spark, sf01):
    got = st.imputation_histograms_query(spark, sf01).collect()
    assert len(got) == 120
    values = [r.value for r in st._filled_series(spark, sf01).where("series = 'median'").collect()]
    bins = sorted((r.bin, r.n, r.lower, r.upper) for r in got if r.series == "median")
    assert [b[1] for b in bins] == list(_numpy_hist(values, 30, bins[0][2], bins[-1][3]))
    pdf = pd.read_parquet(os.path.join(sf01, "screen_time.parquet"))
    observed = int((pdf[st.ACTUAL] != -1).sum())
    totals = {}
    for r in got:
        totals[r.series] = totals.get(r.series, 0) + r.n
    assert totals == {"observed": observed, "median": len(pdf), "mean": len(pdf), "random": len(pdf)}


def test_exact_quantiles_small_case(spark):
    df = spark.createDataFrame([(1, float(v)) for v in [1, 2, 3, 4, 5, 21]] + [(2, 7.0)], "k int, value double")
    got = {r.k: r for r in exact_quantiles(df, ["k"], "value", [0.25, 0.5, 0.75], ["q1", "q2", "q3"], blocks=3).collect()}
    assert (got[1].q1, got[1].q2, got[1].q3) == (2.25, 3.5, 4.75)
    assert (got[2].q1, got[2].q2, got[2].q3, got[2].n) == (7.0, 7.0, 7.0, 1)


def test_exact_quantiles_many_ties_match_numpy(spark):
    rng = np.random.default_rng(3)
    vals = np.concatenate([np.full(500, 2.5), rng.normal(size=700).round(2)])
    df = spark.createDataFrame([(float(v),) for v in vals], "value double").repartition(7)
    got = exact_quantiles(df, [], "value", [0.1, 0.25, 0.5, 0.75, 0.99], list("abcde"), blocks=16).first()
    exp = np.quantile(vals, [0.1, 0.25, 0.5, 0.75, 0.99])
    assert [got.a, got.b, got.c, got.d, got.e] == pytest.approx(list(exp), abs=1e-12)


def test_skewness_small_case(spark):
    df = spark.createDataFrame([("x", float(v)) for v in [1, 2, 3, 4, 5, 21]] + [("c", 2.0)] * 4, "column_name string, value double")
    got = {r.column_name: r for r in skewness_profile(df, ["column_name"]).collect()}
    assert got["x"].skewness == pytest.approx(2.255017, abs=1e-6)
    assert got["x"].label5 == "highly right"
    assert got["c"].skewness == 0.0 and got["c"].label5 == "symmetric" and got["c"].label4 == "moderately right"


def test_t_test_small_case(spark):
    a = spark.createDataFrame([(2, 2.0, 2.0)], "n long, mean double, var double")
    b = spark.createDataFrame([(2, 5.0, 8.0)], "n long, mean double, var double")
    r = pooled_t_test(a, b).first()
    assert r.t_statistic == pytest.approx(-1.341641, abs=1e-6)
    assert r.p_value == pytest.approx(0.311753, abs=1e-6)


def test_chi_square_cases(spark):
    df = spark.createDataFrame([(10, 20, 20, 10), (5, 0, 7, 0), (3, 4, 0, 0)], "a long, b long, c long, d long")
    rows = chi_square_2x2(df).collect()
    assert rows[0].statistic == pytest.approx(5.4) and rows[0].p_value == pytest.approx(0.020137, abs=1e-6)
    assert rows[1].dof == 0 and rows[1].statistic == 0 and rows[1].p_value == 1.0
    assert rows[2].dof == 0


def test_missingness_test_matches_python(spark, sf01):
    pdf = pd.read_parquet(os.path.join(sf01, "screen_time.parquet"))
    rows = pdf[pdf[st.ACTUAL] != -1]
    thr = rows[st.ACTUAL].mean() + rows[st.ACTUAL].std()
    high = rows[st.ACTUAL] >= thr
    miss = rows[st.PERCEIVED] == -1
    cells = [int((miss & high).sum()), int((miss & ~high).sum()), int((~miss & high).sum()), int((~miss & ~high).sum())]
    table = np.array(cells, dtype=float).reshape(2, 2)
    e = table.sum(1, keepdims=True) * table.sum(0, keepdims=True) / table.sum()
    stat = float((np.maximum(abs(table - e) - 0.5, 0) ** 2 / e).sum())
    p = math.erfc(math.sqrt(stat / 2))
    r = st.missingness_mechanism_test_query(spark, sf01).first()
    assert [r.missing_high, r.missing_low, r.observed_high, r.observed_low] == cells
    assert r.statistic == pytest.approx(stat, rel=1e-9)
    assert r.p_value == pytest.approx(p, rel=1e-7)
    assert r.verdict == ("MNAR" if p < 0.05 else "MAR")


def test_imputation_study_matches_python(spark, sf01):
    pdf = pd.read_parquet(os.path.join(sf01, "screen_time.parquet")).sort_values("individual_id")
    obs = pdf[pdf[st.ACTUAL] != -1]
    n = len(pdf)
    fills = {
        "median": pdf[st.ACTUAL].replace(-1, obs[st.ACTUAL].median()),
        "mean": pdf[st.ACTUAL].replace(-1, obs[st.ACTUAL].mean()),
    }
    donors = obs[st.ACTUAL].to_numpy()
    fills["random"] = pd.Series(
        [v if v != -1 else donors[i % len(donors)] for i, v in zip(pdf["individual_id"], pdf[st.ACTUAL])]
    )
    got = {r.method: r for r in st.screen_time_imputation_study_query(spark, sf01).collect()}
    ps = {}
    for m, s in fills.items():
        sp = ((n - 1) * s.var() + (n - 1) * 1.25 ** 2) / (2 * n - 2)
        t = (s.mean() - 3.85) / math.sqrt(sp * 2 / n)
        assert got[m].t_statistic == pytest.approx(t, rel=1e-9)
        ps[m] = got[m].p_value
    best = max(["median", "mean", "random"], key=lambda m: ps[m])
    assert [m for m, r in got.items() if r.best] == [best]


def test_random_fill_worked_example(spark):
    df = spark.createDataFrame([(i + 1, v) for i, v in enumerate([2.0, -1.0, 4.0, 6.0])], f"individual_id long, {st.ACTUAL} double")
    tests = st.random_fill_tests(df)
    got = {r.seed: tuple(r)[1:] for r in tests.collect()}
    assert got[0] == pytest.approx((4, 0.145879, 0.888794), abs=1e-6)
    assert got[1] == pytest.approx((4.5, 0.568496, 0.590325), abs=1e-6)
    p = sorted(v[2] for v in got.values())
    assert len(p) == 20 and tuple(st.p_value_spread(tests).first()) == pytest.approx((p[0], (p[9] + p[10]) / 2, p[-1]))


@pytest.mark.parametrize("values,mean", [([-1.0, -1.0], None), ([3.0], 3.0), ([], None)])
def test_random_fill_without_donors_or_spread(spark, values, mean):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"individual_id long, {st.ACTUAL} double")
    assert {tuple(r)[1:] for r in st.random_fill_tests(df).collect()} == {(mean, None, None)}


def test_random_fill_matches_filled_columns(spark, sf01):
    pdf = pd.read_parquet(os.path.join(sf01, "screen_time.parquet")).sort_values("individual_id")
    donors = pdf[st.ACTUAL][pdf[st.ACTUAL] != -1].to_numpy()
    for r in st.screen_time_random_fill_test_query(spark, sf01).collect():
        draw = lambda i: int(hashlib.md5(f"{r.seed}:{i}".encode()).hexdigest()[:15], 16) % len(donors)
        filled = np.array([donors[draw(i)] if v == -1 else v for i, v in zip(pdf["individual_id"], pdf[st.ACTUAL])])
        t = (filled.mean() - 3.85) / math.sqrt((filled.var(ddof=1) + 1.25**2) / len(filled))
        assert (r.filled_mean, r.t_statistic) == pytest.approx((filled.mean(), t), rel=1e-9)


def test_profile_counts_no_outliers(spark, tmp_path):
    rows = [(i, float(v), -1.0) for i, v in enumerate([1, 2, 3, 4, -1])]
    spark.createDataFrame(rows, f"individual_id long, {st.ACTUAL} double, {st.PERCEIVED} double").write.parquet(str(tmp_path / "screen_time.parquet"))
    profile = {name: df.first().asDict() for name, df in st.screen_time_profile(spark, str(tmp_path)).items()}
    assert profile["outliers"]["count"] == 0 and profile["sentinels"]["missing"] == 1
    assert profile["fences"]["q1"] == 1.75 and profile["skewness"]["skewness"] == pytest.approx(0)


def test_approx_fences_rank_error(spark, sf01):
    pdf = pd.read_parquet(os.path.join(sf01, "screen_time.parquet"))
    for r in st.approx_iqr_fences_query(spark, sf01).collect():
        vals = np.sort(pdf[r.column_name][pdf[r.column_name] != -1].to_numpy())
        n = len(vals)
        assert r.n == n
        for q, p in ((r.q1, 0.25), (r.q3, 0.75)):
            lo = np.searchsorted(vals, q, "left") + 1
            hi = np.searchsorted(vals, q, "right")
            assert lo <= hi
            assert lo - 0.001 * n - 1 <= p * n <= hi + 0.001 * n + 1
        assert r.outliers == int(((vals < r.low) | (vals > r.high)).sum())


def test_histogram_constant_series(spark):
    df = spark.createDataFrame([("a", 3.0)] * 4, "k string, value double")
    rows = sorted((r.bin, r.n) for r in equal_width_histogram(df, ["k"], 5).collect())
    assert rows == [(1, 4), (2, 0), (3, 0), (4, 0), (5, 0)]
