"""Column profiling: sentinel counts, IQR fences and outliers, skewness,
equal-width histograms and mean-plus-deviation thresholds.

Columns are profiled together by unpivoting to ``(column_name, value)`` so one
pass and one shuffle serve every column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.stats import adjusted_skewness, skew_label_five, skew_label_four
from quarry.operators.ordering import SKETCH_ACCURACY, exact_quantiles


def long_values(df: DataFrame, id_cols: Sequence[str], value_cols: Sequence[str], name: str = "column_name") -> DataFrame:
    """Unpivot ``value_cols`` into ``(name, value)`` rows, keeping ``id_cols``."""
    return df.unpivot(list(id_cols), list(value_cols), name, "value")


def drop_sentinel(df: DataFrame, col: str, sentinel: float | None) -> DataFrame:
    """Rows whose value is not the missing marker (NULL/NaN are dropped too)."""
    v = F.col(col)
    keep = v.isNotNull() & ~F.isnan(v)
    if sentinel is not None:
        keep = keep & (v != F.lit(sentinel))
    return df.where(keep)


def sentinel_counts(df: DataFrame, cols: Sequence[str], sentinel: float) -> DataFrame:
    """``(column_name, rows, missing, observed)``: values equal to the marker count as missing."""
    aggs = []
    for c in cols:
        aggs += [F.count(F.lit(1)).alias(f"{c}__rows"), F.count_if(F.col(c) == F.lit(sentinel)).alias(f"{c}__missing")]
    wide = df.agg(*aggs)
    parts = [
        wide.select(F.lit(c).alias("column_name"), F.col(f"{c}__rows").alias("rows"), F.col(f"{c}__missing").alias("missing"))
        for c in cols
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("observed", F.col("rows") - F.col("missing"))


def iqr_fences(values: DataFrame, keys: Sequence[str], value_col: str = "value", k: float = 1.5) -> DataFrame:
    """Exact quartiles and fences ``q1 - k IQR``, ``q3 + k IQR`` per key; keys are few, such as column names."""
    q = exact_quantiles(values, keys, value_col, [0.25, 0.5, 0.75], ["q1", "median", "q3"], few_keys=True)
    iqr = F.col("q3") - F.col("q1")
    return q.withColumn("low", F.col("q1") - k * iqr).withColumn("high", F.col("q3") + k * iqr)


def approx_iqr_fences(values: DataFrame, keys: Sequence[str], value_col: str = "value", k: float = 1.5, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Quartiles from a mergeable quantile sketch (rank error about ``n / accuracy``)."""
    q = values.groupBy(*keys).agg(
        F.count(value_col).alias("n"),
        F.percentile_approx(value_col, [0.25, 0.75], accuracy).alias("_q"),
    )
    q = q.select(*keys, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    return q.withColumn("low", F.col("q1") - k * iqr).withColumn("high", F.col("q3") + k * iqr)


def outside_fences(values: DataFrame, fences: DataFrame, keys: Sequence[str], value_col: str = "value") -> DataFrame:
    """Rows strictly below ``low`` or above ``high`` of their key; fences carry one row per key."""
    v = F.col(value_col)
    return values.join(F.broadcast(fences.select(*keys, "low", "high")), list(keys)).where((v < F.col("low")) | (v > F.col("high")))


def skewness_profile(values: DataFrame, keys: Sequence[str], value_col: str = "value") -> DataFrame:
    """Adjusted skewness per key with five- and four-class names."""
    out = values.groupBy(*keys).agg(F.count(value_col).alias("n"), adjusted_skewness(value_col).alias("skewness"))
    return out.withColumn("label5", skew_label_five(F.col("skewness"))).withColumn("label4", skew_label_four(F.col("skewness")))


def histogram_on_ranges(
    values: DataFrame, keys: Sequence[str], bins: int, ranges: DataFrame, key_table: DataFrame | None, value_col: str = "value"
) -> DataFrame:
    """``(keys, bin, lower, upper, n)`` over ``bins`` equal-width bins of given ranges.

    ``ranges`` holds ``_lo`` and ``_hi`` per key (or one row shared by all
    keys); ``key_table`` lists the key combinations to report, so keys with
    empty bins still appear.  ``values`` is read once.
    """
    keys = list(keys)
    v = F.col(value_col)
    range_keys = [k for k in keys if k in ranges.columns]
    width = (F.col("_hi") - F.col("_lo")) / bins
    if range_keys:
        tagged = values.join(F.broadcast(ranges), range_keys)
    else:
        tagged = values.crossJoin(F.broadcast(ranges))
    raw = F.floor((v - F.col("_lo")) / width).cast("int") + 1
    # Correct floating-point rounding so the bin agrees with its stated bounds.
    guess = F.least(F.greatest(raw, F.lit(1)), F.lit(bins))
    lower = F.col("_lo") + (guess - 1) * width
    upper = F.col("_lo") + guess * width
    fixed = (
        F.when(v < lower, guess - 1)
        .when((v >= upper) & (guess < bins), guess + 1)
        .otherwise(guess)
    )
    bin_expr = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(F.least(F.greatest(fixed, F.lit(1)), F.lit(bins)))
    counts = tagged.groupBy(*keys, bin_expr.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    if not keys:
        grid_src = ranges
    elif range_keys:
        grid_src = key_table.join(F.broadcast(ranges), range_keys)
    else:
        grid_src = key_table.crossJoin(F.broadcast(ranges))
    grid = grid_src.select(*keys, "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(counts, [*keys, "bin"], "left").select(
        *keys,
        F.col("bin").cast("int").alias("bin"),
        (F.col("_lo") + (F.col("bin") - 1) * width).alias("lower"),
        (F.col("_lo") + F.col("bin") * width).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


def equal_width_histogram(values: DataFrame, keys: Sequence[str], bins: int, value_col: str = "value", shared_range: bool = False) -> DataFrame:
    """``(keys, bin, lower, upper, n)`` over ``bins`` equal-width bins of ``[min, max]``.

    Bin i holds ``lower <= v < upper``; the last bin also holds the maximum; a
    constant series puts everything in bin 1.  Empty bins appear with n = 0.
    With ``shared_range`` every key uses the range of all values together.
    One aggregate gives every key's range and the key list, then the values
    are read a second time to count bins.
    """
    keys = list(keys)
    v = F.col(value_col)
    per_key = values.groupBy(*keys).agg(F.min(v).alias("_lo"), F.max(v).alias("_hi"))
    if not keys:
        return histogram_on_ranges(values, keys, bins, per_key, None, value_col)
    ranges = per_key.agg(F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi")) if shared_range else per_key
    return histogram_on_ranges(values, keys, bins, ranges, per_key.select(*keys), value_col)


def sigma_threshold(df: DataFrame, col: str, k: float = 1.0) -> DataFrame:
    """One row: ``threshold`` = mean + k * sample standard deviation of ``col``."""
    return df.agg((F.avg(col) + k * F.stddev_samp(col)).alias("threshold"))


def at_or_above_threshold(df: DataFrame, col: str, threshold: DataFrame) -> DataFrame:
    """Rows with ``col >= threshold`` (the one-row threshold is broadcast)."""
    return df.crossJoin(F.broadcast(threshold)).where(F.col(col) >= F.col("threshold"))


def null_counts(df: DataFrame, keys: Sequence[str], cols: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Per key: rows and NULL-or-NaN counts of each column, in one pass."""
    def missing(c):
        return F.col(c).isNull() | F.isnan(c)

    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("readings"),
        *[F.count_if(missing(c)).alias(n) for c, n in zip(cols, names)],
    )
