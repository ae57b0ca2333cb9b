"""Order-dependent building blocks that never put a whole column or key in one task.

Row positions, exact quantiles and gap filling all need an order.  A plain
``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one task,
and an unpartitioned window sends the whole table there.  The helpers below
split each key's order into blocks, work inside blocks in parallel, and stitch
the blocks together with prefix sums over one summary row per block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage

DEFAULT_BLOCKS = 256
SKETCH_ACCURACY = 10000


def zip_with_index(df: DataFrame, id_col: str = "position") -> DataFrame:
    """Add the 0-based row position in partition order (``zipWithIndex``).

    ``monotonically_increasing_id`` is contiguous inside a partition and starts
    at ``partition_index << 33``; adding each partition's row offset (a prefix
    sum over one row per partition) gives exact contiguous positions.
    """
    # The ids depend on partition layout and row order, which a re-run after a
    # shuffle need not repeat; write them once so both uses below agree.
    tagged = cut_lineage(
        df.withColumn("_mid", F.monotonically_increasing_id()).withColumn("_part", F.shiftright(F.col("_mid"), 33))
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(id_col, F.col("_off") + F.col("_mid") - F.shiftleft(F.col("_part"), 33))
        .drop("_mid", "_part", "_off")
    )


def positions_in_blocks(df: DataFrame, file_col: str, line_col: str, position_col: str, width: int = 65536) -> DataFrame:
    """0-based position of each row by ``(file_col, line_col)``, numbered in blocks of ``width`` line numbers."""
    tagged = df.withColumn("_block", F.struct(F.col(file_col), F.floor(F.col(line_col) / width)))
    rows, _ = prefix_in_blocks(tagged, [], line_col)
    return rows.withColumnRenamed("_before", position_col).drop("_w", "_block")


def quantile_blocks(
    df: DataFrame, keys: Sequence[str], order_col: str, blocks: int = DEFAULT_BLOCKS, few_keys: bool = False
) -> DataFrame:
    """Add ``_block``: which of ~``blocks`` equal-count ranges of ``order_col`` a row is in.

    Block edges are approximate quantiles per key, so blocks hold similar row
    counts whatever the value distribution.  Equal values always share a block.
    Pass ``few_keys`` where the keys are a fixed list, such as column names: the edges
    are then sent to the rows, which otherwise meet them in one task per key.
    """
    probs = [i / blocks for i in range(1, blocks)]
    edges = df.groupBy(*keys).agg(F.percentile_approx(order_col, probs, SKETCH_ACCURACY).alias("_edges"))
    if keys:
        tagged = df.join(F.broadcast(edges) if few_keys else edges, list(keys))
    else:
        tagged = df.crossJoin(F.broadcast(edges))
    value = F.col(order_col)
    return tagged.withColumn("_block", F.size(F.filter("_edges", lambda e: e < value))).drop("_edges")


def prefix_in_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    block_col: str = "_block",
    weight: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Weight of all rows strictly before each row in ``(keys, order_col)`` order.

    ``block_col`` must be non-decreasing in ``order_col`` within a key.  Returns
    ``(rows, blocks)``: rows gain ``_before``; blocks has one row per key and block
    with ``_block_start`` and ``_block_weight``.
    """
    keys = list(keys)
    w = weight if weight is not None else F.lit(1).cast("long")
    rows = df.withColumn("_w", w)
    block_tot = rows.groupBy(*keys, block_col).agg(F.sum("_w").alias("_block_weight"))
    over_blocks = Window.partitionBy(*keys).orderBy(block_col).rowsBetween(Window.unboundedPreceding, -1)
    block_tot = block_tot.withColumn(
        "_block_start", F.coalesce(F.sum("_block_weight").over(over_blocks), F.lit(0)).cast("long")
    )
    in_block = Window.partitionBy(*keys, block_col).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_local", F.coalesce(F.sum("_w").over(in_block), F.lit(0)))
    rows = (
        rows.join(block_tot.select(*keys, block_col, "_block_start"), [*keys, block_col])
        .withColumn("_before", (F.col("_block_start") + F.col("_local")).cast("long"))
        .drop("_local", "_block_start")
    )
    return rows, block_tot


def global_positions(
    df: DataFrame, order_col: str, keys: Sequence[str] = (), position_col: str = "position", blocks: int = DEFAULT_BLOCKS
) -> DataFrame:
    """0-based position of each row in ``order_col`` order within ``keys`` (order values unique)."""
    tagged = quantile_blocks(df, keys, order_col, blocks)
    rows, _ = prefix_in_blocks(tagged, keys, order_col)
    return rows.withColumnRenamed("_before", position_col).drop("_w", "_block")


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probs: Sequence[float],
    names: Sequence[str],
    blocks: int = DEFAULT_BLOCKS,
    few_keys: bool = False,
) -> DataFrame:
    """Exact quantiles by linear interpolation at 0-based position ``p (n - 1)``.

    Matches ``percentile`` / numpy's default, but without buffering every value of
    a key in one task: distinct values are counted (partial aggregation absorbs hot
    values), ranked by blocks, and only the rows holding the wanted ranks are read.
    Returns one row per key with ``n`` and one column per name; NULL/NaN skipped.
    """
    keys = list(keys)
    v = F.col(value_col)
    counts = (
        df.where(v.isNotNull() & ~F.isnan(v))
        .groupBy(*keys, value_col)
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    tagged = quantile_blocks(counts, keys, value_col, blocks, few_keys)
    rows, block_tot = prefix_in_blocks(tagged, keys, value_col, weight=F.col("_c"))
    totals = block_tot.groupBy(*keys).agg(F.sum("_block_weight").cast("long").alias("n"))

    targets = totals.select(
        *keys,
        "n",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i).alias("_q"), F.lit(float(p)).alias("_p"))
                    for i, p in enumerate(probs)
                ]
            )
        ).alias("_t"),
    ).select(*keys, "n", "_t._q", "_t._p")
    h = F.col("_p") * (F.col("n") - 1)
    targets = targets.withColumn("_lo", F.floor(h).cast("long")).withColumn(
        "_hi", F.least(F.col("_lo") + 1, F.col("n") - 1)
    ).withColumn("_frac", h - F.col("_lo"))
    wanted = targets.select(*keys, "_q", F.explode(F.array(F.col("_lo"), F.col("_hi"))).alias("_rank")).distinct()

    # Which block holds each wanted rank: a join between two small tables.
    wanted_blocks = (wanted.join(block_tot, keys) if keys else wanted.crossJoin(block_tot)).where(
        (F.col("_rank") >= F.col("_block_start"))
        & (F.col("_rank") < F.col("_block_start") + F.col("_block_weight"))
    ).select(*keys, "_q", "_rank", "_block")
    found = (
        rows.join(wanted_blocks, [*keys, "_block"])
        .where((F.col("_rank") >= F.col("_before")) & (F.col("_rank") < F.col("_before") + F.col("_w")))
        .select(*keys, "_q", "_rank", F.col(value_col).alias("_v"))
    )
    lo = found.select(*keys, "_q", F.col("_rank").alias("_lo"), F.col("_v").alias("_vlo"))
    hi = found.select(*keys, "_q", F.col("_rank").alias("_hi"), F.col("_v").alias("_vhi"))
    interp = (
        targets.join(lo, [*keys, "_q", "_lo"]).join(hi, [*keys, "_q", "_hi"])
        .withColumn("_val", F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * F.col("_frac"))
    )
    wide = interp.groupBy(*keys, "n").agg(
        *[F.max(F.when(F.col("_q") == i, F.col("_val"))).alias(name) for i, name in enumerate(names)]
    )
    return wide


def fill_forward_backward(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    block_col: str,
    value_cols: Sequence[str],
    own: bool = True,
    position_col: str | None = None,
) -> DataFrame:
    """For each value column add ``<c>__prev`` and ``<c>__next``.

    ``__prev`` is ``struct(order, value)`` of the last non-NULL value at or before
    the row; ``__next`` the first at or after it.  Without ``own`` the row's own value
    is passed over, as if it were missing.  ``position_col``, which must rise with ``order_col``,
    gives the structs' ``order`` if it is another column.  Work happens per ``(keys, block)``
    with running frames only (no unbounded-following frames); each block's last /
    first known value is carried across blocks through one summary row per block.
    """
    keys = list(keys)
    part, last = [*keys, block_col], 0 if own else -1
    fwd = Window.partitionBy(*part).orderBy(F.col(order_col)).rowsBetween(Window.unboundedPreceding, last)
    bwd = Window.partitionBy(*part).orderBy(F.col(order_col).desc()).rowsBetween(Window.unboundedPreceding, last)
    summaries, before_row, after_row = [], {}, {}
    for c in value_cols:
        there = F.col(c).isNotNull()
        if df.schema[c].dataType.typeName() in ("float", "double"):
            there &= ~F.isnan(c)
        known = F.when(there, F.struct(F.col(position_col or order_col).alias("o"), F.col(c).alias("v")))
        before_row[f"{c}__prev"], after_row[f"{c}__next"] = F.max(known).over(fwd), F.min(known).over(bwd)
        summaries += [F.max(known).alias(f"{c}__blast"), F.min(known).alias(f"{c}__bfirst")]
    # All columns at once: a task sorts its rows once for each direction.
    out = df.withColumns(before_row).withColumns(after_row)
    blocks = df.groupBy(*part).agg(*summaries)
    before = Window.partitionBy(*keys).orderBy(block_col).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*keys).orderBy(F.col(block_col).desc()).rowsBetween(Window.unboundedPreceding, -1)
    carried_on = {f"{c}__carry_prev": F.max(f"{c}__blast").over(before) for c in value_cols}
    carried_back = {f"{c}__carry_next": F.min(f"{c}__bfirst").over(after) for c in value_cols}
    blocks = blocks.withColumns(carried_on).withColumns(carried_back)
    carry_cols = [*carried_on, *carried_back]
    out = out.join(blocks.select(*part, *carry_cols), part)
    for c in value_cols:
        out = out.withColumn(f"{c}__prev", F.coalesce(f"{c}__prev", f"{c}__carry_prev")).withColumn(
            f"{c}__next", F.coalesce(f"{c}__next", f"{c}__carry_next")
        )
    return out.drop(*carry_cols)
