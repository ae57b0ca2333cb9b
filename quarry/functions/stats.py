"""Statistical Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def adjusted_skewness(c: Column | str) -> Column:
    """Bias-adjusted sample skewness aggregate: sqrt(n(n-1)) / (n-2) * m3 / m2^1.5.

    NULL below three values, 0 when all values are equal.
    """
    col = F.col(c) if isinstance(c, str) else c
    n = F.count(col)
    g1 = F.skewness(col)
    return (
        F.when(n < 3, F.lit(None).cast("double"))
        .when(F.var_pop(col) == 0, F.lit(0.0))
        .otherwise(g1 * F.sqrt(n * (n - 1)) / (n - 2))
    )


def skew_label_five(s: Column) -> Column:
    """Five-class skew name: highly/moderately left, symmetric, moderately/highly right."""
    return (
        F.when(s < -1, "highly left")
        .when(s < -0.5, "moderately left")
        .when(s <= 0.5, "symmetric")
        .when(s <= 1, "moderately right")
        .when(s > 1, "highly right")
    )


def skew_label_four(s: Column) -> Column:
    """Four-class skew name with no symmetric class; 0 counts as right-skewed."""
    return (
        F.when(s < -1, "highly left")
        .when(s < 0, "moderately left")
        .when(s <= 1, "moderately right")
        .when(s > 1, "highly right")
    )
