"""Fill a missing marker with the observed median, mean or a donor value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordering import exact_quantiles, global_positions


def fill_statistics(df: DataFrame, col: str, sentinel: float = -1.0) -> DataFrame:
    """One row ``(_mean, _d, _median)``: mean, count and exact median of the observed values."""
    v = F.col(col)
    observed = df.where(v != F.lit(sentinel))
    stats = exact_quantiles(observed.select(F.lit(1).alias("_k"), v.alias("value")), ["_k"], "value", [0.5], ["_median"], few_keys=True)
    # Global aggregates yield one row even when nothing is observed.
    means = observed.agg(F.avg(v).alias("_mean"), F.count(F.lit(1)).alias("_d"))
    return means.crossJoin(stats.agg(F.max("_median").alias("_median")))


def impute_three_ways(df: DataFrame, id_col: str, col: str, sentinel: float = -1.0) -> DataFrame:
    """Add ``filled_median``, ``filled_mean`` and ``filled_random`` copies of ``col``.

    Observed values are copied unchanged.  A missing row takes the median or mean
    of observed values, or the observed value at 0-based position
    ``id mod D`` among the D observed rows ordered by ``id_col`` (donors are rows,
    so frequent values weigh more).  With no observed rows the fills are NULL.
    The median is exact; donor positions are assigned block by block, so neither
    needs the whole column in one task.
    """
    v = F.col(col)
    missing = v == F.lit(sentinel)
    observed = df.where(~missing)
    one_row = fill_statistics(df, col, sentinel)

    donors = global_positions(observed.select(F.col(id_col).alias("_donor_id"), v.alias("_donor_value")), "_donor_id", position_col="_pos")
    with_stats = df.crossJoin(F.broadcast(one_row))
    needing = with_stats.where(missing).withColumn("_pos", F.when(F.col("_d") > 0, F.pmod(F.col(id_col), F.col("_d"))))
    filled_missing = needing.join(donors.select("_pos", "_donor_value"), "_pos", "left").select(
        *df.columns,
        F.col("_median").alias("filled_median"),
        F.col("_mean").alias("filled_mean"),
        F.col("_donor_value").alias("filled_random"),
    )
    kept = with_stats.where(~missing).select(
        *df.columns, v.alias("filled_median"), v.alias("filled_mean"), v.alias("filled_random")
    )
    return kept.unionByName(filled_missing)


def random_fill_moments(df: DataFrame, id_col: str, col: str, seeds: int, sentinel: float = -1.0) -> DataFrame:
    """``seed, n, mean, var`` of the column after donor filling, for each seed from 0.

    A missing row takes the observed value at a position drawn from the MD5 hash of ``seed:id``.  All
    seeds share one pass: the draws are counted per seed and donor position, so donors are
    read once and no filled column is ever built.  ``mean`` is NULL without donors.
    """
    v, missing = F.col(col), F.col(col) == F.lit(sentinel)
    observed = df.where(~missing)
    stats = df.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(~missing).alias("_d"),
        F.avg(F.when(~missing, v)).alias("_mean"), F.var_pop(F.when(~missing, v)).alias("_var"),
    )
    seed = F.explode(F.sequence(F.lit(0), F.lit(seeds - 1))).alias("seed")
    draw = F.conv(F.substring(F.md5(F.concat_ws(":", F.col("seed").cast("string"), F.col(id_col).cast("string")).cast("binary")), 1, 15), 16, 10)
    drawn = (
        df.where(missing).select(id_col, seed).crossJoin(F.broadcast(stats.where("_d > 0").select("_d")))
        .groupBy("seed", (draw.cast("long") % F.col("_d")).alias("_pos")).agg(F.count(F.lit(1)).alias("_times"))
    )
    donors = global_positions(observed.select(F.col(id_col).alias("_donor"), v.alias("_v")), "_donor", position_col="_pos")
    # Sums of differences from the observed mean keep the variance exact for large columns.
    away = F.col("_v") - F.col("_mean")
    sums = drawn.join(donors.select("_pos", "_v"), "_pos").crossJoin(F.broadcast(stats.select("_mean"))).groupBy("seed").agg(
        F.sum(F.col("_times") * away).alias("_s1"), F.sum(F.col("_times") * away * away).alias("_s2")
    )
    all_seeds = df.sparkSession.range(seeds).select(F.col("id").cast("int").alias("seed")).crossJoin(F.broadcast(stats))
    s1, s2 = F.coalesce("_s1", F.lit(0.0)), F.coalesce("_s2", F.lit(0.0))
    spread = F.col("_var") * F.col("_d") + s2 - s1 * s1 / F.col("n")
    return all_seeds.join(sums, "seed", "left").select(
        "seed", "n", (F.col("_mean") + F.try_divide(s1, F.col("n"))).alias("mean"),
        F.when(F.col("n") > 1, F.greatest(spread, F.lit(0.0)) / (F.col("n") - 1)).alias("var"),
    )
