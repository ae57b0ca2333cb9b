"""Small comparison helpers shared by the tests."""

import math

import duckdb


def rows_as_dict(df, key_cols):
    out = {}
    for r in df.collect():
        d = r.asDict()
        out[tuple(d[k] for k in key_cols)] = d
    return out


def close(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def assert_same_rows(spark_df, expected_rows, key_cols, tol=1e-9):
    """Compare Spark rows with a list of dicts on the key columns and every value."""
    got = rows_as_dict(spark_df, key_cols)
    exp = {tuple(r[k] for k in key_cols): r for r in expected_rows}
    assert set(got) == set(exp), (sorted(set(got) - set(exp))[:5], sorted(set(exp) - set(got))[:5])
    for k, e in exp.items():
        g = got[k]
        for col, v in e.items():
            assert close(g[col], v, tol), (k, col, g[col], v)


def duckdb_rows(sql, folder, tables):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, row)) for row in cur.fetchall()]
