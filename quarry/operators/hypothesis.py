"""Two-sample t-test and chi-square test of independence.

Sufficient statistics are aggregated in Spark; only the few aggregate rows
pass through the tail-probability UDFs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.distributions import chi2_upper_tail_udf, t_two_sided_p_udf


def sample_moments(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Per key: ``n``, ``mean`` and sample variance ``var`` of ``value_col``."""
    return df.groupBy(*keys).agg(
        F.count(value_col).alias("n"), F.avg(value_col).alias("mean"), F.var_samp(value_col).alias("var")
    )


def pooled_t_test(first: DataFrame, second: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Two-sided, pooled-variance t-test of two moment tables (``n, mean, var``).

    Returns ``t_statistic``, ``dof`` = n1 + n2 - 2 and ``p_value``; t is positive
    when the first mean is larger.
    """
    a = first.select(*keys, F.col("n").alias("n1"), F.col("mean").alias("m1"), F.col("var").alias("v1"))
    b = second.select(*keys, F.col("n").alias("n2"), F.col("mean").alias("m2"), F.col("var").alias("v2"))
    joined = a.join(b, list(keys)) if keys else a.crossJoin(b)
    dof = F.col("n1") + F.col("n2") - 2
    pooled = ((F.col("n1") - 1) * F.col("v1") + (F.col("n2") - 1) * F.col("v2")) / dof
    t = (F.col("m1") - F.col("m2")) / F.sqrt(pooled * (F.lit(1.0) / F.col("n1") + F.lit(1.0) / F.col("n2")))
    out = joined.withColumn("dof", dof).withColumn("t_statistic", t)
    return out.withColumn("p_value", t_two_sided_p_udf(F.col("t_statistic"), F.col("dof").cast("double")))


def chi_square_2x2(counts: DataFrame) -> DataFrame:
    """Chi-square test on a one-row table of cells ``a, b, c, d`` = [[a, b], [c, d]].

    A row or column whose total is 0 is absent from the table, which lowers the
    degrees of freedom; with 1 degree of freedom Yates' correction
    ``max(|O - E| - 0.5, 0)`` applies; with none the statistic is 0 and p is 1.
    """
    a, b, c, d = (F.col(x).cast("double") for x in "abcd")
    n = a + b + c + d
    r1, r2, c1, c2 = a + b, c + d, a + c, b + d
    rows_present = (r1 > 0).cast("int") + (r2 > 0).cast("int")
    cols_present = (c1 > 0).cast("int") + (c2 > 0).cast("int")
    dof = (F.greatest(rows_present - 1, F.lit(0)) * F.greatest(cols_present - 1, F.lit(0))).cast("int")

    def term(obs, rt, ct):
        e = rt * ct / n
        diff = F.when(dof == 1, F.greatest(F.abs(obs - e) - 0.5, F.lit(0.0))).otherwise(F.abs(obs - e))
        return F.when((rt > 0) & (ct > 0), diff * diff / e).otherwise(F.lit(0.0))

    stat = F.when(dof == 0, F.lit(0.0)).otherwise(term(a, r1, c1) + term(b, r1, c2) + term(c, r2, c1) + term(d, r2, c2))
    out = counts.withColumn("dof", dof).withColumn("statistic", stat)
    return out.withColumn("p_value", chi2_upper_tail_udf(F.col("statistic"), F.col("dof").cast("double")))


def contingency_table(counts: DataFrame, keys: Sequence[str], row: str, col: str) -> DataFrame:
    """Every cell of each key's table, empty ones included: ``observed`` and ``expected`` counts.

    ``counts`` holds ``n`` for the cells that occur.  The table spans the codes that occur;
    expected counts follow from its margins.
    """
    keys = list(keys)
    rows = counts.groupBy(*keys, row).agg(F.sum("n").alias("_row"))
    cols = counts.groupBy(*keys, col).agg(F.sum("n").alias("_col"))
    total = counts.groupBy(*keys).agg(F.sum("n").alias("_n"))
    grid = rows.join(cols, keys).join(total, keys)
    return grid.join(counts, [*keys, row, col], "left").select(
        *keys, row, col, F.coalesce("n", F.lit(0)).alias("observed"), (F.col("_row") * F.col("_col") / F.col("_n")).alias("expected")
    )


def chi_square_independence(table: DataFrame, keys: Sequence[str], row: str, col: str) -> DataFrame:
    """Chi-square test of each key's contingency table: ``n, dof, statistic, p_value, min_expected``.

    With 1 degree of freedom Yates' correction applies; a table of one row or one column has
    none, statistic 0 and p 1.
    """
    off = F.abs(F.col("observed") - F.col("expected"))
    corrected = F.greatest(off - 0.5, F.lit(0.0))
    sums = table.groupBy(*keys).agg(
        F.sum("observed").alias("n"),
        ((F.size(F.collect_set(row)) - 1) * (F.size(F.collect_set(col)) - 1)).alias("dof"),
        F.sum(off * off / F.col("expected")).alias("_plain"),
        F.sum(corrected * corrected / F.col("expected")).alias("_corrected"),
        F.min("expected").alias("min_expected"),
    )
    stat = F.when(F.col("dof") == 0, F.lit(0.0)).when(F.col("dof") == 1, F.col("_corrected")).otherwise(F.col("_plain"))
    out = sums.withColumn("statistic", stat)
    p = chi2_upper_tail_udf(F.col("statistic"), F.col("dof").cast("double"))
    return out.select(*keys, "n", "dof", "statistic", p.alias("p_value"), "min_expected")
