"""Offline evaluation of the recommenders.

Splits are repeatable without a random generator: a user is sampled, and a
rating goes to training, by comparing the MD5-derived fraction of a string key
with a threshold (first 8 hex digits, read as an unsigned integer, divided by
2^32). The same rule in any engine gives the same split.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.operators import recommend as R
from tidewater.operators import similarity as S
from tidewater.session import materialize

Estimator = Callable[[DataFrame, tuple[float, float]], DataFrame]


def md5_fraction(key: Column) -> Column:
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def holdout_split(ratings: DataFrame, seed: int = 42, user_fraction: float = 0.5,
                  train: float = 0.7) -> DataFrame:
    """Ratings of sampled users with ``is_train``; unsampled users have no rows."""
    user = F.col("user_id").cast("string")
    sampled = md5_fraction(F.concat(F.lit(f"{seed}:"), user)) < user_fraction
    pair = F.concat(F.lit(f"{seed}:"), user, F.lit(":"), F.col("item_id").cast("string"))
    return (ratings.where(sampled)
            .select("user_id", "item_id", "rating", (md5_fraction(pair) < train).alias("is_train")))


def rmse(test: DataFrame, estimates: DataFrame) -> DataFrame:
    """``(rmse, n_scored, n_unscored)`` of estimates against held-out ratings."""
    scored = test.join(estimates, ["user_id", "item_id"], "left")
    err = F.col("score") - F.col("rating")
    return scored.agg(F.sqrt(F.avg(err * err)).alias("rmse"),
                      F.count("score").alias("n_scored"),
                      F.count_if(F.col("score").isNull()).alias("n_unscored"))


def _restrict(estimator_input: DataFrame, col: str, test: DataFrame, test_col: str) -> DataFrame:
    return estimator_input.join(test.select(F.col(test_col).alias(col)).distinct(), col, "left_semi")


def pearson_estimator(threshold: float = 0.1) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """User-based model on Pearson neighbours with ``similarity >= threshold``."""
    def fit(train: DataFrame, test: DataFrame) -> DataFrame:
        votes = S.user_pearson(train, test, at_least=threshold, votes=True, wanted=test)
        return R.user_based_estimates(train, votes, R.rating_range(train), pairs=test)
    return fit


def llr_estimator(threshold: float = 0.1) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """User-based model on log-likelihood neighbours with ``similarity >= threshold``."""
    def fit(train: DataFrame, test: DataFrame) -> DataFrame:
        votes = S.user_log_likelihood(train, users=test, at_least=threshold, votes=True, wanted=test)
        return R.user_based_estimates(train, votes, R.rating_range(train), pairs=test)
    return fit


def item_estimator(edges: DataFrame | Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Item-based model on fixed edges, or on edges fitted from the training ratings."""
    def fit(train: DataFrame, test: DataFrame) -> DataFrame:
        e = edges(train) if callable(edges) else edges
        return R.item_based_estimates(_restrict(train, "user_id", test, "user_id"), e,
                                      R.rating_range(train), pairs=test)
    return fit


def estimate_pairs(train: DataFrame, pairs: DataFrame,
                   models: dict[str, Callable[[DataFrame, DataFrame], DataFrame]]) -> DataFrame:
    """``pairs`` (any list of different user_id and item_id, with other columns or none)
    and each model's estimate under its name, null where its rule gives none."""
    for name, model in models.items():
        estimates = model(train, pairs).withColumnRenamed("score", name)
        pairs = pairs.join(estimates, ["user_id", "item_id"], "left")
    return pairs


def evaluate_rmse(split: DataFrame, model: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Fit on ``is_train`` rows and score the others."""
    train = split.where("is_train").select("user_id", "item_id", "rating")
    test = split.where(~F.col("is_train")).select("user_id", "item_id", "rating")
    return rmse(test, model(train, test))


def compare(split: DataFrame, models: dict[str, Callable[[DataFrame, DataFrame], DataFrame]],
            parallel: bool = True) -> DataFrame:
    """One row per model: ``(model, rmse, n_scored, n_unscored)`` on one split.

    Fitting a model runs a few small jobs (sizing tiles, storing neighbour
    tables); the models are independent, so they are fitted from a small
    thread pool and their jobs share the cluster instead of queueing.
    """
    def one(item: tuple[str, Callable[[DataFrame, DataFrame], DataFrame]]) -> DataFrame:
        name, model = item
        return evaluate_rmse(split, model).select(F.lit(name).alias("model"), "*")

    if parallel and len(models) > 1:
        with ThreadPoolExecutor(max_workers=len(models)) as pool:
            rows = list(pool.map(one, models.items()))
    else:
        rows = [one(item) for item in models.items()]
    out = rows[0]
    for row in rows[1:]:
        out = out.unionByName(row)
    return out


def precision_recall(ratings: DataFrame, at: int = 2, threshold: float = 0.5) -> DataFrame:
    """Precision and recall at ``at`` of the Pearson user-based recommender
    (Herlocker et al., 2004).

    A user's relevant items are their top ``at`` ratings that reach their mean
    plus one sample standard deviation; users with none, or with fewer than
    ``2 * at`` ratings, are skipped. Only the user's own relevant ratings are
    hidden: the similarity pairs the user's reduced ratings (left side) with
    everyone's full ratings (right side), so all users are evaluated in one
    product rather than one model per user. The hidden and the reduced ratings are
    stored, as several steps read them.
    """
    stats = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean"),
                                           F.stddev_samp("rating").alias("sd"))
    order = Window.partitionBy("user_id").orderBy(F.desc("rating"), F.asc("item_id"))
    relevant = (ratings.join(stats, "user_id")
                .withColumn("rk", F.row_number().over(order))
                .where((F.col("rk") <= at) & (F.col("n") >= 2 * at)
                       & (F.col("rating") >= F.col("mean") + F.col("sd")))
                .select("user_id", "item_id"))
    relevant = materialize(relevant, "relevant-ratings")
    users = relevant.select("user_id").distinct()
    reduced = (ratings.join(users, "user_id", "left_semi")
               .join(relevant, ["user_id", "item_id"], "left_anti"))
    reduced = materialize(reduced, "reduced-ratings")
    votes = S.user_pearson(reduced, at_least=threshold, others=ratings, votes=True, unseen=True)
    est = R.user_based_estimates(ratings, votes, R.rating_range(ratings))
    recs = R.top_k(est, None, at)
    hits = recs.join(relevant.withColumn("hit", F.lit(1)), ["user_id", "item_id"], "left")
    per_rec = hits.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_rec"), F.count("hit").alias("hits"))
    n_rel = relevant.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_rel"))
    per_user = n_rel.join(per_rec, "user_id", "left")
    precision = F.when(F.col("n_rec") > 0, F.col("hits") / F.col("n_rec"))
    recall = F.coalesce(F.col("hits"), F.lit(0)) / F.col("n_rel")
    return per_user.agg(F.avg(precision).alias("precision"), F.avg(recall).alias("recall"),
                        F.count(F.lit(1)).alias("n_users"))
