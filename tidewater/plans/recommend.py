"""Recommender and evaluation jobs over ``user_ratings`` and ``item_texts``.

Every job starts from the de-duplicated ratings (one current rating per user
and item), materialized once because the similarity plans size their tiles
from it and read it several times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import evaluate as E
from tidewater.operators import recommend as R
from tidewater.operators import similarity as S
from tidewater.operators import text_similarity as X
from tidewater.operators.factors import factor_estimates
from tidewater.plans.text import write_content_similarity
from tidewater.session import fresh_output, materialize, read_table
from tidewater.sources.edges import write_edges, read_edges

SEED = 42
USER_FRACTION = 0.5
TRAIN_FRACTION = 0.7
ALPHA = 0.5


def _ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materialize(S.dedup_ratings(read_table(spark, tables_dir, "user_ratings")))


def _content_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materialize(X.content_similarity(read_table(spark, tables_dir, "item_texts")))


def _split(ratings: DataFrame) -> DataFrame:
    return materialize(E.holdout_split(ratings, SEED, USER_FRACTION, TRAIN_FRACTION))


def ratings_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.dedup_ratings(read_table(spark, tables_dir, "user_ratings"))


def user_pearson(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.user_pearson(_ratings(spark, tables_dir))


def item_pearson(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.item_pearson(_ratings(spark, tables_dir))


def user_log_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.user_log_likelihood(_ratings(spark, tables_dir))


def user_neighbors_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.user_pearson(_ratings(spark, tables_dir), at_least=0.5)


def user_nearest_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.nearest_users(_ratings(spark, tables_dir), 5)


def recommend_user_based(spark: SparkSession, tables_dir: str) -> DataFrame:
    ratings = _ratings(spark, tables_dir)
    votes = S.user_pearson(ratings, at_least=0.1, votes=True, unseen=True)
    return R.recommend_user_based(ratings, votes, k=10, unseen=True)


def recommend_user_based_llr(spark: SparkSession, tables_dir: str) -> DataFrame:
    ratings = _ratings(spark, tables_dir)
    nearest = S.nearest_users(ratings, 5).drop("rank")
    return R.recommend_user_based(ratings, nearest, k=10)


def recommend_item_based(spark: SparkSession, tables_dir: str, edge_path: str | None = None) -> DataFrame:
    """Item-based top ten on content similarity read from its written edge file."""
    edges = write_content_similarity(spark, tables_dir, edge_path or fresh_output(spark, "content-edges"))
    return R.recommend_item_based(_ratings(spark, tables_dir), edges, k=10)


def _blend(spark: SparkSession, tables_dir: str, ratings: DataFrame) -> DataFrame:
    return R.blend_similarity(_content_edges(spark, tables_dir), S.item_pearson(ratings), ALPHA)


def blend_similarity(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Half content, half rating correlation; written as a sorted edge file."""
    target = out_path or fresh_output(spark, "blended-edges")
    write_edges(_blend(spark, tables_dir, _ratings(spark, tables_dir)), target)
    return read_edges(spark, target)


def recommend_hybrid(spark: SparkSession, tables_dir: str) -> DataFrame:
    ratings = _ratings(spark, tables_dir)
    edges = materialize(_blend(spark, tables_dir, ratings))
    return R.recommend_item_based(ratings, edges, k=10)


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.holdout_split(_ratings(spark, tables_dir), SEED, USER_FRACTION, TRAIN_FRACTION)


def evaluate_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.evaluate_rmse(_split(_ratings(spark, tables_dir)), E.pearson_estimator(0.1))


def evaluate_precision_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.precision_recall(_ratings(spark, tables_dir), at=2, threshold=0.5)


def compare_recommenders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out RMSE of four models fitted on the same training rows."""
    split = _split(_ratings(spark, tables_dir))
    content = _content_edges(spark, tables_dir)
    models = {
        "content": E.item_estimator(content),
        "pearson": E.pearson_estimator(0.1),
        "log_likelihood": E.llr_estimator(0.1),
        "hybrid": E.item_estimator(lambda train: R.blend_similarity(content, S.item_pearson(train), ALPHA)),
    }
    return E.compare(split, models)


def evaluate_hybrid_rmse_fit_on_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hybrid RMSE with the rating correlation fitted on all ratings, test rows included."""
    ratings = _ratings(spark, tables_dir)
    edges = materialize(_blend(spark, tables_dir, ratings))
    return E.evaluate_rmse(_split(ratings), E.item_estimator(edges))


def estimate_given_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content-based and Pearson estimates for every held-out rating."""
    split = _split(_ratings(spark, tables_dir))
    train, test = (split.where(F.col("is_train") == kept).drop("is_train") for kept in (True, False))
    return E.estimate_pairs(train, test, {"content_estimate": E.item_estimator(_content_edges(spark, tables_dir)),
                                          "pearson_estimate": E.pearson_estimator(0.1)})


def active_users(events: DataFrame, hours: int = 168) -> DataFrame:
    """Users with a rating less than ``hours`` before the latest one."""
    latest = events.agg(F.max("rated_at")).first()[0]
    return events.where(F.col("rated_at") > F.lit(latest) - F.make_dt_interval(hours=F.lit(hours))).select("user_id").distinct()


def recommend_for_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both recommenders' top ten for users who rated something in the last seven days."""
    users = materialize(active_users(read_table(spark, tables_dir, "user_ratings")), "active-users")
    ratings = _ratings(spark, tables_dir)
    votes = S.user_pearson(ratings, users, at_least=0.1, votes=True, unseen=True)
    lists = {"content": R.recommend_item_based(ratings, _content_edges(spark, tables_dir), k=10, users=users),
             "pearson": R.recommend_user_based(ratings, votes, k=10, unseen=True)}
    content, pearson = (df.select(F.lit(name).alias("model"), "user_id", "rank", "item_id", "score") for name, df in lists.items())
    return content.unionByName(pearson)


def factor_model_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latent-factor estimates for every held-out rating."""
    split = _split(_ratings(spark, tables_dir))
    train, test = (split.where(F.col("is_train") == kept).drop("is_train") for kept in (True, False))
    return factor_estimates(train, test)
