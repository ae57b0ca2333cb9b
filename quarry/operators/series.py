"""Per-entity ordered series: de-duplication, positions and gap filling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordering import fill_forward_backward, prefix_in_blocks

# Readings per block when positions and fills are computed inside one entity.
SERIES_BLOCK = 65536


def series_positions(df: DataFrame, keys: Sequence[str], order_col: str, position_col: str = "position", block: int = SERIES_BLOCK) -> DataFrame:
    """0-based position in ``order_col`` order within ``keys`` (order values unique per key).

    Blocks are fixed-width ranges of the order value, so one very long series is
    processed as many bounded window partitions.  Adds ``_block`` too.
    """
    tagged = df.withColumn("_block", F.floor(F.col(order_col) / block))
    rows, _ = prefix_in_blocks(tagged, keys, order_col)
    return rows.withColumnRenamed("_before", position_col).drop("_w")


def _known(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def gap_fill(df: DataFrame, keys: Sequence[str], order_col: str, value_cols: Sequence[str], names: Sequence[str], block: int = SERIES_BLOCK) -> DataFrame:
    """Forward fill, backward fill and linear interpolation by position.

    For value column ``c`` named ``n`` adds ``n_ffill``, ``n_bfill`` and ``n_interp``.
    ffill leaves leading gaps NULL and bfill trailing ones; interpolation uses row
    positions (not time), keeps leading gaps NULL and repeats the last known value
    through trailing gaps.  Nothing crosses keys.
    """
    pos = series_positions(df, keys, order_col, "_pos", block)
    filled = fill_forward_backward(pos, keys, order_col, "_block", value_cols, position_col="_pos")
    for c, n in zip(value_cols, names):
        prev, nxt = F.col(f"{c}__prev"), F.col(f"{c}__next")
        interp = (
            F.when(_known(F.col(c)), F.col(c))
            .when(prev.isNull(), F.lit(None).cast("double"))
            .when(nxt.isNull(), prev["v"])
            .otherwise(prev["v"] + (nxt["v"] - prev["v"]) * (F.col("_pos") - prev["o"]) / (nxt["o"] - prev["o"]))
        )
        filled = (
            filled.withColumn(f"{n}_ffill", prev["v"])
            .withColumn(f"{n}_bfill", nxt["v"])
            .withColumn(f"{n}_interp", interp)
            .drop(f"{c}__prev", f"{c}__next")
        )
    return filled.drop("_pos", "_block")


def hold_out_errors(df: DataFrame, keys: Sequence[str], order_col: str, value_cols: Sequence[str], block: int = SERIES_BLOCK) -> DataFrame:
    """How well each way of filling gaps restores values that are known.

    Every known value is hidden in turn, all others staying, and predicted from its neighbours: the
    value before it (``ffill``), the one after it (``bfill``) and the straight line between them by row
    position (``interp``).  Only values with a known one on either side are judged.  Returns
    ``value_col, method, readings, mean_abs_error``, one row for each column and method.
    """
    pos = series_positions(df.select(*keys, order_col, *value_cols), keys, order_col, "_pos", block)
    beside = fill_forward_backward(pos, keys, order_col, "_block", value_cols, own=False, position_col="_pos")
    errors = []
    for c in value_cols:
        prev, nxt = F.col(f"{c}__prev"), F.col(f"{c}__next")
        line = prev["v"] + (nxt["v"] - prev["v"]) * (F.col("_pos") - prev["o"]) / (nxt["o"] - prev["o"])
        judged = _known(F.col(c)) & prev.isNotNull() & nxt.isNotNull()
        for method, guess in (("ffill", prev["v"]), ("bfill", nxt["v"]), ("interp", line)):
            errors.append((c, method, F.when(judged, F.abs(F.col(c) - guess))))
    # One pass over the series; the few sums are then set out as rows.
    sums = beside.agg(*[F.struct(F.count(e).alias("readings"), F.avg(e).alias("mean_abs_error")).alias(f"_{i}") for i, (_, _, e) in enumerate(errors)])
    rows = [F.struct(F.lit(c).alias("value_col"), F.lit(m).alias("method"), F.col(f"_{i}").alias("_e")) for i, (c, m, _) in enumerate(errors)]
    return sums.select(F.explode(F.array(*rows)).alias("r")).select("r.value_col", "r.method", "r._e.readings", "r._e.mean_abs_error")


def missing_stretches(df: DataFrame, keys: Sequence[str], order_col: str, value_col: str, time_col: str, flag: Column, block: int = SERIES_BLOCK) -> DataFrame:
    """Maximal runs of consecutive rows without ``value_col``.

    Returns ``keys, first_<order_col>, started_at, restored_at, readings, flagged``: the first row's order
    value and time, the time of the next row that has the value (NULL if none follows), the
    number of rows and how many of them meet ``flag``.
    """
    tagged = df.withColumn("_block", F.floor(F.col(order_col) / block)).withColumn(
        "_there", F.when(F.col(value_col).isNotNull(), F.col(time_col))
    ).withColumn("_flag", flag)
    beside = fill_forward_backward(tagged.select(*keys, "_block", order_col, time_col, "_there", "_flag"), keys, order_col, "_block", ["_there"])
    # The rows of a run share the last row before them that has the value.
    runs = beside.where(F.col("_there").isNull()).groupBy(*keys, F.col("_there__prev.o").alias("_after"))
    return runs.agg(
        F.min(order_col).alias(f"first_{order_col}"),
        F.min_by(time_col, order_col).alias("started_at"),
        F.min("_there__next")["v"].alias("restored_at"),
        F.count(F.lit(1)).alias("readings"),
        F.count_if("_flag").alias("flagged"),
    ).drop("_after")
