"""Business recommendation study on implicit 0/1 ratings.

The matrix R holds the cells rated 1 (exact repeats once); absent cells and
explicit 0s are zeros.  Training users are scored on candidates 0-99 by
user-user, item-item and latent-factor predictors and their equal-weight
ensemble; the top 10 are flagged and compared with the user's own ratings.
New (test) users are appended to the training users, the model refitted on
everyone, and their flags written one line per user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import recommend as rec
from quarry.sources.sinks import write_lines
from quarry.sources.tables import read_table

RATINGS_SCHEMA = "user_id long, business_id long, rating double, split string"
LATENT_RANK = 10


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "business_ratings")


def ratings_matrix(raw: DataFrame) -> DataFrame:
    """``(user_id, business_id, split)`` for every distinct cell rated 1."""
    return raw.where(F.col("rating") == 1).select("user_id", "business_id", "split").distinct()


def ratings_matrix_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings_matrix(ratings(spark, data_dir))


class Model:
    """The recommenders fitted on ``ratings`` cells, scoring ``users`` (all of them if not named)."""

    def __init__(self, R: DataFrame, users: DataFrame, businesses: DataFrame, own: DataFrame | None = None):
        self.R, self.users, self.businesses, self.own = R, users, businesses, own

    @classmethod
    def of_training_users(cls, spark: SparkSession, data_dir: str) -> Model:
        return cls.of_users(ratings(spark, data_dir).where("split = 'train'"), read_table(spark, data_dir, "businesses"))

    @classmethod
    def of_users(cls, raw: DataFrame, businesses: DataFrame) -> Model:
        return cls(ratings_matrix(raw).select("user_id", "business_id"), raw.select("user_id").distinct(), businesses)

    def user_user(self) -> DataFrame:
        return rec.user_user_scores(self.R, self.users, own=self.own)

    def item_item(self, leave_user_out: bool = True) -> DataFrame:
        return rec.item_item_scores(self.R, self.users, leave_user_out=leave_user_out, own=self.own)

    def latent_factor(self) -> DataFrame:
        n_items = int(self.businesses.agg(F.max("business_id")).first()[0]) + 1
        return rec.latent_factor_scores(self.R, self.users, n_items, LATENT_RANK, own=self.own)

    def ensemble(self) -> DataFrame:
        return rec.ensemble_scores([self.user_user(), self.item_item(), self.latent_factor()])


def user_user_scores_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return Model.of_training_users(spark, data_dir).user_user()


def item_item_scores_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return Model.of_training_users(spark, data_dir).item_item()


def item_item_scores_all_users_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return Model.of_training_users(spark, data_dir).item_item(leave_user_out=False)


def latent_factor_scores_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return Model.of_training_users(spark, data_dir).latent_factor()


def ensemble_scores_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return Model.of_training_users(spark, data_dir).ensemble()


def threshold_flags_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.threshold_flags(Model.of_training_users(spark, data_dir).ensemble())


def candidate_item_similarity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.candidate_similarity(Model.of_training_users(spark, data_dir).R)


def top5_recommendations_query(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Model.of_training_users(spark, data_dir)
    methods = {"user_user": m.user_user(), "item_item": m.item_item(), "latent_factor": m.latent_factor()}
    ranked = None
    for name, scores in methods.items():
        top = rec.rank_candidates(scores).where(F.col("rank") <= 5).withColumn("method", F.lit(name))
        ranked = top if ranked is None else ranked.unionByName(top)
    names = m.businesses.where(F.col("business_id") < rec.N_CANDIDATES).select("business_id", "name")
    return ranked.join(names, "business_id", "left").select("user_id", "method", "rank", "business_id", "name", "score")


def business_recommendation_eval_query(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Model.of_training_users(spark, data_dir)
    flags = rec.top_k_flags(m.ensemble())
    return rec.f1_by_user(flags, m.R).select("user_id", "tp", "fp", "fn", "f1")


def mean_f1(evaluation: DataFrame) -> DataFrame:
    """Unweighted mean of the per-user F1 scores."""
    return evaluation.agg(F.avg("f1").alias("mean_f1"))


def run_recommendation_eval(spark: SparkSession, ratings_path: str, businesses_path: str) -> tuple[DataFrame, DataFrame]:
    """Read ratings and businesses from Parquet; return every training user's F1 and their mean."""
    raw = spark.read.schema(RATINGS_SCHEMA).parquet(ratings_path).where("split = 'train'")
    m = Model.of_users(raw, spark.read.parquet(businesses_path))
    evaluation = rec.f1_by_user(rec.top_k_flags(m.ensemble()), m.R).select("user_id", "tp", "fp", "fn", "f1").cache()
    return evaluation, mean_f1(evaluation)


def new_user_recommendations_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flags of the test users, from a model of everyone; only the test users are scored."""
    raw = ratings(spark, data_dir)
    new = raw.where("split = 'test'")
    m = Model(
        ratings_matrix(raw).select("user_id", "business_id"),
        new.select("user_id").distinct(),
        read_table(spark, data_dir, "businesses"),
        own=ratings_matrix(new).select("user_id", "business_id"),
    )
    return rec.flag_lines(rec.top_k_flags(m.ensemble()))


def holdout_scores(raw: DataFrame, businesses: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Each recommender's scores for the test users, whose ratings of the candidates are hidden, and these ratings."""
    cells = ratings_matrix(raw)
    hidden = (F.col("split") == "test") & (F.col("business_id") < rec.N_CANDIDATES)
    shown = cells.where(~hidden)
    users = raw.where("split = 'test'").select("user_id").distinct()
    own = shown.where("split = 'test'").select("user_id", "business_id")
    m = Model(shown.select("user_id", "business_id"), users, businesses, own)
    scores = {"user_user": m.user_user(), "item_item": m.item_item(), "latent_factor": m.latent_factor()}
    return scores, cells.where(hidden).select("user_id", "business_id")


def holdout_comparison(raw: DataFrame, businesses: DataFrame) -> DataFrame:
    """``(method, users, mean_f1)``: how well each recommender finds test users' hidden ratings of the candidates."""
    scores, labels = holdout_scores(raw, businesses)
    scores["ensemble"], out = rec.ensemble_scores(list(scores.values())), None
    for method, found in scores.items():
        f1 = rec.f1_by_user(rec.top_k_flags(found), labels)
        row = f1.agg(F.count(F.lit(1)).alias("users"), F.avg("f1").alias("mean_f1")).select(F.lit(method).alias("method"), "users", "mean_f1")
        out = row if out is None else out.unionByName(row)
    return out


def ensemble_weight_search_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The blend of the three recommenders that best finds hidden ratings, among all weights in sixths."""
    return rec.search_weights(*holdout_scores(ratings(spark, data_dir), read_table(spark, data_dir, "businesses")))


def recommender_holdout_comparison_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdout_comparison(ratings(spark, data_dir), read_table(spark, data_dir, "businesses"))


def run_new_user_recommendations(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Write one headerless line of 100 comma-separated flags per test user, ascending user id."""
    lines = new_user_recommendations_query(spark, data_dir)
    write_lines(lines.select("user_id", F.col("flags").alias("value")), output_dir, single_file=True, order_by="user_id")
    return lines


# Reference SQL (DuckDB).
_R_SQL = """
SELECT DISTINCT user_id, business_id FROM business_ratings WHERE split = 'train' AND rating = 1
"""
_USERS_SQL = "SELECT DISTINCT user_id FROM business_ratings WHERE split = 'train'"
_GRID_SQL = f"SELECT u.user_id, c.business_id FROM ({_USERS_SQL}) u CROSS JOIN (SELECT range AS business_id FROM range(100)) c"

RATINGS_MATRIX_SQL = """
SELECT DISTINCT user_id, business_id, split FROM business_ratings WHERE rating = 1
"""

USER_USER_SCORES_SQL = f"""
WITH r AS ({_R_SQL}),
rest AS (SELECT * FROM r WHERE business_id >= 100),
norm AS (SELECT user_id, sqrt(count(*)) AS nrm FROM rest GROUP BY user_id),
sim AS (SELECT a.user_id AS u, b.user_id AS v, count(*) / (na.nrm * nb.nrm) AS cos
        FROM rest a JOIN rest b ON a.business_id = b.business_id
        JOIN norm na ON na.user_id = a.user_id JOIN norm nb ON nb.user_id = b.user_id GROUP BY a.user_id, b.user_id, na.nrm, nb.nrm),
s AS (SELECT sim.u AS user_id, r.business_id, sum(sim.cos) AS score FROM sim JOIN r ON r.user_id = sim.v
      WHERE r.business_id < 100 GROUP BY sim.u, r.business_id)
SELECT g.user_id, g.business_id, coalesce(s.score, 0.0) AS score FROM ({_GRID_SQL}) g LEFT JOIN s USING (user_id, business_id)
"""

_GRAM_SQL = f"""
WITH r AS ({_R_SQL}),
pop AS (SELECT business_id, count(*) AS p FROM r GROUP BY business_id),
g AS (SELECT a.business_id AS b, c.business_id AS j, count(*) AS gbj FROM r a JOIN r c ON a.user_id = c.user_id
      WHERE a.business_id < 100 AND a.business_id <> c.business_id GROUP BY a.business_id, c.business_id)
"""

ITEM_ITEM_SCORES_ALL_USERS_SQL = f"""
{_GRAM_SQL},
s AS (SELECT r.user_id, g.b AS business_id, sum(g.gbj / sqrt(pb.p * pj.p)) AS score
      FROM r JOIN g ON g.j = r.business_id JOIN pop pb ON pb.business_id = g.b JOIN pop pj ON pj.business_id = g.j
      GROUP BY r.user_id, g.b)
SELECT g.user_id, g.business_id, coalesce(s.score, 0.0) AS score FROM ({_GRID_SQL}) g LEFT JOIN s USING (user_id, business_id)
"""

ITEM_ITEM_SCORES_SQL = f"""
{_GRAM_SQL},
t AS (SELECT r.user_id, g.b, g.j, g.gbj, pb.p AS pb, pj.p AS pj,
        EXISTS (SELECT 1 FROM r r2 WHERE r2.user_id = r.user_id AND r2.business_id = g.b) AS rated
      FROM r JOIN g ON g.j = r.business_id JOIN pop pb ON pb.business_id = g.b JOIN pop pj ON pj.business_id = g.j),
s AS (SELECT user_id, b AS business_id,
        sum(CASE WHEN rated THEN (CASE WHEN (pb - 1) * (pj - 1) > 0 THEN (gbj - 1) / sqrt((pb - 1) * (pj - 1)) ELSE 0 END)
                 ELSE (CASE WHEN pb * (pj - 1) > 0 THEN gbj / sqrt(pb * (pj - 1)) ELSE 0 END) END) AS score
      FROM t GROUP BY user_id, b)
SELECT g.user_id, g.business_id, coalesce(s.score, 0.0) AS score FROM ({_GRID_SQL}) g LEFT JOIN s USING (user_id, business_id)
"""

CANDIDATE_ITEM_SIMILARITY_SQL = f"""
{_GRAM_SQL}
SELECT g.b AS business_id, g.j AS other_id, g.gbj / sqrt(pb.p * pj.p) AS cosine
FROM g JOIN pop pb ON pb.business_id = g.b JOIN pop pj ON pj.business_id = g.j
"""
