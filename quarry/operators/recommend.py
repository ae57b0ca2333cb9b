"""Collaborative filtering over a sparse 0/1 ratings table.

``R`` is a DataFrame ``(user_id, business_id)`` holding the cells equal to 1;
every absent cell is 0.  Candidates are a bounded set of items (business ids
below ``n_candidates``) scored for every user.

No predictor forms all user pairs or all item pairs.  Each is rewritten so
that joins fan out by at most the number of candidates per rating:

* user-user: score(u, b) = (1/|u|) * sum over u's non-candidate items j of
  C[j, b], with C[j, b] = sum over users v holding j and b of 1/|v|;
* item-item: the Gram rows G[b, j] of the candidates, with a per-user
  correction when the user's own row is left out of the cosine;
* latent factors: R V V^T with V from MLlib's distributed truncated SVD.

The size of a ratings file says little about its rows, so joins of ratings are told to sort and
merge: a table that only looks small would otherwise be broadcast through the driver.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

N_CANDIDATES = 100
TOP_K = 10
ROUND_PLACES = 9


def _candidate_sums(users: DataFrame, terms: DataFrame, sums: Mapping[str, F.Column], n_candidates: int) -> DataFrame:
    """``(user_id, business_id, *sums)`` for every user and candidate, also those without terms.

    ``terms`` holds the lists ``_bs`` (candidates) and ``_xs`` (one number for each) beside what else
    ``sums`` needs.  The lists travel to their user whole and are set out as ``_b`` and ``_x`` only there,
    so what is shuffled grows with the ratings, not with ratings times candidates.
    """
    none = users.select(
        "user_id",
        F.array(*[F.lit(b) for b in range(n_candidates)]).alias("_bs"),
        F.array_repeat(F.lit(None).cast(terms.schema["_xs"].dataType.elementType), n_candidates).alias("_xs"),
    )
    # Only users asked for; a user without an id has no ratings.
    found = terms.join(users.select("user_id").hint("merge"), "user_id", "left_semi")
    rest = [c for c in terms.columns if c not in ("user_id", "_bs", "_xs")]
    cells = found.unionByName(none, allowMissingColumns=True).repartition("user_id").select(
        "user_id", *rest, F.inline(F.arrays_zip("_bs", "_xs")).alias("_b", "_x")
    )
    return cells.groupBy("user_id", F.col("_b").cast("long").alias("business_id")).agg(*[c.alias(name) for name, c in sums.items()])


def _lists_by_item(pairs: DataFrame, value: str) -> DataFrame:
    """``(_j, _bs, _xs)``: each item's candidates and their values from rows ``(_j, _b, value)``."""
    entry = F.struct(F.col("_b").cast("int").alias("b"), F.col(value).alias("x"))
    lists = pairs.where(F.col("_b") >= 0).groupBy("_j").agg(F.collect_list(entry).alias("_l"))
    return lists.select("_j", F.col("_l.b").alias("_bs"), F.col("_l.x").alias("_xs"))


def user_user_scores(
    R: DataFrame, users: DataFrame, n_candidates: int = N_CANDIDATES, own: DataFrame | None = None
) -> DataFrame:
    """Sum over all users v (u included) of cos(u, v) * R[v, b].

    Cosines use non-candidate items only; a user without such items has
    cosine 0.  The sum is not normalised by the similarities.  ``own`` holds the ratings of
    the users to score, if those are not all of R's.
    """
    is_cand = F.col("business_id") < n_candidates
    rest = R.where(~is_cand)
    cand = R.where(is_cand)
    norms = rest.groupBy("user_id").agg(F.sqrt(F.count(F.lit(1))).alias("_norm"))
    # C[j, b]: per user, its non-candidate items times its candidate items (at most n_candidates each).
    weighted = cand.join(norms.hint("merge"), "user_id").select("user_id", F.col("business_id").alias("_b"), (1.0 / F.col("_norm")).alias("_w"))
    held = rest.select("user_id", F.col("business_id").alias("_j"))
    C = held.join(weighted.hint("merge"), "user_id").groupBy("_j", "_b").agg(F.sum("_w").alias("_c"))
    asked = rest if own is None else own.where(~is_cand)
    terms = (
        asked.select("user_id", F.col("business_id").alias("_j"))
        .join(norms.hint("merge"), "user_id")
        .join(_lists_by_item(C, "_c").hint("merge"), "_j")
        .select("user_id", "_norm", "_bs", "_xs")
    )
    score = F.coalesce(F.sum("_x") / F.max("_norm"), F.lit(0.0))
    return _candidate_sums(users, terms, {"score": score}, n_candidates)


def candidate_gram(R: DataFrame, n_candidates: int = N_CANDIDATES) -> tuple[DataFrame, DataFrame]:
    """``(gram, popularity)``: G[b, j] > 0 for candidate b and any item j, and G[j, j]."""
    cand = R.where(F.col("business_id") < n_candidates).select("user_id", F.col("business_id").alias("_b"))
    gram = cand.join(R.select("user_id", F.col("business_id").alias("_j")).hint("merge"), "user_id").groupBy("_b", "_j").agg(
        F.count(F.lit(1)).alias("_g")
    )
    popularity = R.groupBy("business_id").agg(F.count(F.lit(1)).alias("_pop"))
    return gram, popularity


def candidate_similarity(R: DataFrame, n_candidates: int = N_CANDIDATES) -> DataFrame:
    """``(business_id, other_id, cosine)`` for candidate b and item j != b with cosine > 0."""
    gram, pop = candidate_gram(R, n_candidates)
    pb = pop.where(F.col("business_id") < n_candidates).select(F.col("business_id").alias("_b"), F.col("_pop").alias("_pb"))
    pj = pop.select(F.col("business_id").alias("_j"), F.col("_pop").alias("_pj"))
    return (
        gram.where(F.col("_b") != F.col("_j"))
        .join(F.broadcast(pb), "_b")
        .join(pj.hint("merge"), "_j")
        .select(
            F.col("_b").alias("business_id"),
            F.col("_j").alias("other_id"),
            (F.col("_g") / F.sqrt(F.col("_pb") * F.col("_pj"))).alias("cosine"),
        )
    )


def item_item_scores(
    R: DataFrame,
    users: DataFrame,
    n_candidates: int = N_CANDIDATES,
    leave_user_out: bool = True,
    own: DataFrame | None = None,
) -> DataFrame:
    """Sum over the user's items j != b of cos(b, j), candidates included.

    With ``leave_user_out`` the cosine of columns b and j is computed without
    the target user's row: (G[b,j] - r_ub) / sqrt((G[b,b] - r_ub)(G[j,j] - 1)),
    where r_ub is the user's own rating of b.  A zero column gives cosine 0.
    ``own`` holds the ratings of the users to score, if those are not all of R's.
    """
    asked = R if own is None else own
    gram, pop = candidate_gram(R, n_candidates)
    pb = pop.where(F.col("business_id") < n_candidates).select("business_id", F.col("_pop").alias("_pb"))
    pj = pop.select(F.col("business_id").alias("_j"), F.col("_pop").alias("_pj"))
    terms = (
        asked.select("user_id", F.col("business_id").alias("_j"))
        .join(_lists_by_item(gram, "_g").join(pj.hint("merge"), "_j").hint("merge"), "_j")
        .select("user_id", "_j", "_pj", "_bs", F.col("_xs").cast("array<int>").alias("_xs"))
    )
    left_out = 1 if leave_user_out else 0
    # A user who rated b meets b among the own items; that term only says so.
    other, weight = F.col("_j") != F.col("_b"), F.when(F.col("_pj") > left_out, 1 / F.sqrt(F.col("_pj") - left_out))
    sums = {
        "_s0": F.sum(F.when(other, F.col("_x") * weight)),
        "_s1": F.sum(F.when(other, (F.col("_x") - left_out) * weight)),
        "_rated": F.coalesce(F.max(~other), F.lit(False)),
    }
    scored = _candidate_sums(users, terms, sums, n_candidates).join(F.broadcast(pb), "business_id", "left")
    without_user = F.when(F.col("_pb") > left_out, F.col("_s1") / F.sqrt(F.col("_pb") - left_out))
    score = F.when(F.col("_rated"), without_user).otherwise(F.col("_s0") / F.sqrt("_pb"))
    return scored.select("user_id", "business_id", F.coalesce(score, F.lit(0.0)).alias("score"))


def right_singular_vectors(R: DataFrame, n_items: int, k: int):
    """Top-``k`` right singular vectors of R (users by ``n_items``) as a local matrix.

    Uses MLlib's ``RowMatrix.computeSVD``: Gram-vector products are computed
    on the cluster and only the k vectors of length ``n_items`` return to the
    driver.  Singular values below 1e-9 of the largest are dropped, so a matrix
    of rank below k yields fewer vectors.
    """
    from pyspark.ml.feature import CountVectorizerModel
    from pyspark.mllib.linalg.distributed import RowMatrix
    from pyspark.mllib.util import MLUtils

    items = R.groupBy("user_id").agg(F.array_sort(F.collect_list(F.col("business_id").cast("string"))).alias("_items"))
    # A vocabulary of the item numbers in order makes each user's items a sparse row, without Python.
    rows = CountVectorizerModel.from_vocabulary([str(i) for i in range(n_items)], "_items", "_row").transform(items)
    rows = MLUtils.convertVectorColumnsFromML(rows.select("_row"), "_row").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return RowMatrix(rows).computeSVD(k, computeU=False).V.toArray()
    finally:
        rows.unpersist()


def latent_factor_scores(
    R: DataFrame, users: DataFrame, n_items: int, k: int = 10, n_candidates: int = N_CANDIDATES, own: DataFrame | None = None
) -> DataFrame:
    """(R V V^T)[u, b] for candidates b: the rank-k reconstruction of the uncentred matrix.

    ``own`` holds the ratings of the users to score, if those are not all of R's.
    """
    spark = R.sparkSession
    V = right_singular_vectors(R, n_items, k)
    factors = spark.createDataFrame(
        [(int(j), [float(x) for x in V[j]]) for j in range(V.shape[0]) if any(V[j])],
        "_j long, _v array<double>",
    )
    # Each user's row projected onto the factors: sum of V rows of the user's items.
    projected = F.array(*(F.sum(F.col("_v")[i]) for i in range(V.shape[1])))
    place = (own if own is not None else R).join(factors.hint("merge"), F.col("business_id") == F.col("_j")).groupBy("user_id").agg(projected.alias("_p"))
    candidates = spark.createDataFrame(
        [([(b, [float(x) for x in V[b]] if b < len(V) else []) for b in range(n_candidates)],)],
        "_c array<struct<business_id: long, y: array<double>>>",
    )
    dot = F.aggregate(F.zip_with("_p", "y", lambda p, y: p * y), F.lit(0.0), lambda total, x: total + x)
    scored = users.select("user_id").join(place, "user_id", "left").crossJoin(F.broadcast(candidates))
    return scored.select("user_id", "_p", F.inline("_c")).select("user_id", "business_id", F.coalesce(dot, F.lit(0.0)).alias("score"))


def minmax_per_user(scores: DataFrame, col: str = "score", by: Sequence[str] = ("user_id",)) -> DataFrame:
    """(s - min) / (max - min) over each user's candidates; 0 for all when max = min."""
    w = Window.partitionBy(*by)
    lo, hi = F.min(col).over(w), F.max(col).over(w)
    return scores.withColumn(col, F.when(hi > lo, (F.col(col) - lo) / (hi - lo)).otherwise(F.lit(0.0)))


def _scaled_together(parts: list[DataFrame]) -> DataFrame:
    """``(user_id, business_id, _s0, _s1, ...)``: each predictor's scores, min-max scaled per user."""
    scaled = [minmax_per_user(p).withColumnRenamed("score", f"_s{i}") for i, p in enumerate(parts)]
    joined = scaled[0]
    for s in scaled[1:]:
        joined = joined.join(s.hint("merge"), ["user_id", "business_id"])
    return joined


def ensemble_scores(parts: list[DataFrame], weights: list[float] | None = None) -> DataFrame:
    """Min-max scale each predictor per user, take the weighted sum, scale again."""
    weights = weights or [1.0 / len(parts)] * len(parts)
    joined = _scaled_together(parts)
    blend = sum((F.col(f"_s{i}") * w for i, w in enumerate(weights)), F.lit(0.0))
    return minmax_per_user(joined.select("user_id", "business_id", blend.alias("score")))


def rank_candidates(scores: DataFrame, by: Sequence[str] = ("user_id",)) -> DataFrame:
    """Rank within each user by score rounded to 9 places, descending, then business id."""
    w = Window.partitionBy(*by).orderBy(F.round("score", ROUND_PLACES).desc(), F.col("business_id"))
    return scores.withColumn("rank", F.row_number().over(w).cast("int"))


def top_k_flags(scores: DataFrame, k: int = TOP_K) -> DataFrame:
    """1 for each user's k best candidates, else 0."""
    return rank_candidates(scores).select("user_id", "business_id", (F.col("rank") <= k).cast("int").alias("flag"))


def threshold_flags(scores: DataFrame, threshold: float = 0.5) -> DataFrame:
    return scores.select("user_id", "business_id", (F.col("score") > threshold).cast("int").alias("flag"))


def f1_by_user(flags: DataFrame, R: DataFrame, n_candidates: int = N_CANDIDATES) -> DataFrame:
    """tp, fp, fn of flags against the user's own candidate ratings; f1 = 2tp / (2tp + fp + fn)."""
    labels = R.where(F.col("business_id") < n_candidates).select("user_id", "business_id", F.lit(1).alias("_label"))
    joined = flags.join(labels.hint("merge"), ["user_id", "business_id"], "left").withColumn("_label", F.coalesce("_label", F.lit(0)))
    counts = joined.groupBy("user_id").agg(
        F.count_if((F.col("flag") == 1) & (F.col("_label") == 1)).alias("tp"),
        F.count_if((F.col("flag") == 1) & (F.col("_label") == 0)).alias("fp"),
        F.count_if((F.col("flag") == 0) & (F.col("_label") == 1)).alias("fn"),
    )
    den = 2 * F.col("tp") + F.col("fp") + F.col("fn")
    return counts.withColumn("f1", F.when(den > 0, 2 * F.col("tp") / den).otherwise(F.lit(0.0)))


def search_weights(parts: Mapping[str, DataFrame], hidden: DataFrame, steps: int = 6, k: int = TOP_K) -> DataFrame:
    """Mean F1 on ``hidden`` ratings of every blend of ``parts`` whose weights are whole ``steps``-ths.

    Returns one column of weights per predictor, ``mean_f1`` (NULL without users) and ``best``, true for
    one blend; of equally good ones that with more of the earlier predictors.

    The predictors are joined once.  All blends of a user are then made and ranked where the user's
    scores already are, without another shuffle of them.
    """
    names = list(parts)
    choices = [c for c in itertools.product(range(steps + 1), repeat=len(names)) if sum(c) == steps]
    schema = ", ".join(f"{name} int" for name in names)
    grid = F.array(*[F.struct(*[F.lit(w).alias(name) for name, w in zip(names, c)]) for c in choices])
    labels = hidden.select("user_id", "business_id", F.lit(1).alias("_label")).distinct()
    scored = _scaled_together(list(parts.values())).join(labels.hint("merge"), ["user_id", "business_id"], "left")
    blend = sum((F.col(f"_s{i}") * (F.col(name) / steps) for i, name in enumerate(names)), F.lit(0.0))
    blends = scored.select("*", F.inline(grid)).select("user_id", *names, "business_id", "_label", blend.alias("score"))
    each = ["user_id", *names]
    ranked = rank_candidates(minmax_per_user(blends, by=each), by=each)
    found = F.count_if((F.col("rank") <= k) & F.col("_label").isNotNull())
    # 2 tp + fp + fn is the number of flags plus the number of hidden ratings.
    f1 = ranked.groupBy(*each).agg((2 * found / (F.count_if(F.col("rank") <= k) + F.count("_label"))).alias("f1"))
    means = f1.groupBy(*names).agg(F.avg("f1").alias("mean_f1"))
    all_choices = hidden.sparkSession.createDataFrame(choices, schema).join(means, names, "left")
    # One row per choice, so a single window is small.
    order = Window.orderBy(F.round("mean_f1", ROUND_PLACES).desc_nulls_last(), *[F.desc(name) for name in names])
    first = F.row_number().over(order) == 1
    return all_choices.withColumn("best", first & F.col("mean_f1").isNotNull())


def flag_lines(flags: DataFrame) -> DataFrame:
    """``(user_id, flags)``: the user's flags in candidate order joined by commas."""
    per_user = flags.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("business_id", "flag"))).alias("_f"))
    return per_user.select("user_id", F.array_join(F.transform("_f", lambda s: s["flag"].cast("string")), ",").alias("flags"))
