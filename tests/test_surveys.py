"""Survey harmonisation, join and prevalence against DuckDB and the golden case."""

import math

import numpy as np
import pytest

from quarry.operators.hypothesis import chi_square_independence, contingency_table

TABLES = ["nhis_adults", "brfss_responses"]


def test_contingency_tables_of_any_size(spark):
    counts = [("t", r, c, n) for r, row in enumerate([[10, 20, 30], [20, 20, 20]]) for c, n in enumerate(row)]
    # Two further tables: an empty cell, and a single row.
    counts += [("z", 0, 0, 4), ("z", 1, 1, 6), ("s", 0, 0, 3), ("s", 0, 1, 2)]
    df = spark.createDataFrame(counts, "k string, r int, c int, n long")
    table = contingency_table(df, ["k"], "r", "c")
    assert {(x.r, x.c): (x.observed, x.expected) for x in table.where("k = 'z'").collect()}[0, 1] == (0, pytest.approx(2.4))
    got = {x.k: x for x in chi_square_independence(table, ["k"], "r", "c").collect()}
    assert (got["t"].n, got["t"].dof, got["t"].min_expected) == (120, 2, 15.0)
    assert got["t"].statistic == pytest.approx(5.333333, abs=1e-6) and got["t"].p_value == pytest.approx(0.069483, abs=1e-6)
    # Yates: every cell is 2.4 off its expected count, less a half.
    assert got["z"].statistic == pytest.approx(1.9**2 * (1 / 1.6 + 2 / 2.4 + 1 / 3.6))
    assert (got["s"].dof, got["s"].statistic, got["s"].p_value) == (0, 0.0, 1.0)


HARMONIZED = "SEX double, _AGEG5YR double, _IMPRACE double, DIBEV1 double"
