"""Latent-factor estimates of ratings by alternating least squares.

What is constant about a user and an item is taken out first; the factors then explain
the rest. Both constants are means drawn towards zero, so few ratings don't decide them.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import materialize, shared_dir

#: Ratings that a user's or an item's constant is drawn towards zero by.
DRAW = 5.0


def _constants(rows: DataFrame, key: str, value: str) -> DataFrame:
    return rows.groupBy(key).agg((F.sum(value) / (F.count(value) + DRAW)).alias(f"{key}_constant"))


def _numbered(rows: DataFrame, key: str) -> DataFrame:
    """A small number for each id: the solver takes 32-bit ids only."""
    ids = rows.select(key).distinct().repartitionByRange(key).sortWithinPartitions(key)
    parts = materialize(ids.select(key, F.spark_partition_id().alias("part"),
                                   F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("line")), f"{key}-numbers")
    sizes = parts.groupBy("part").count().collect()  # one row per task
    starts, total = {}, 0
    for part, count in sorted(map(tuple, sizes)):
        starts[part], total = total, total + count
    start = F.create_map(*[F.lit(x) for pair in (starts or {0: 0}).items() for x in pair])
    return parts.select(key, (F.element_at(start, F.col("part")) + F.col("line")).cast("int").alias(f"{key}_number"))


def factor_estimates(train: DataFrame, pairs: DataFrame, rank: int = 8, iterations: int = 12, penalty: float = 0.15,
                     seed: int = 42) -> DataFrame:
    """``pairs`` (user_id, item_id and any other columns) and ``estimate``, which is null where
    the user or the item has no rating in ``train`` and else lies in the range of those.

    The solver stores its state below the shared folder every few rounds, so a lost
    executor costs those since then and not the whole training.
    """
    shared_dir(train.sparkSession)
    about = train.agg(F.avg("rating").alias("mean"), F.min("rating").alias("low"), F.max("rating").alias("high")).first()
    if about["mean"] is None:
        return pairs.withColumn("estimate", F.lit(None).cast("double"))
    centred = train.select("user_id", "item_id", (F.col("rating") - about["mean"]).alias("rest"))
    items = materialize(_constants(centred, "item_id", "rest").join(_numbered(train, "item_id"), "item_id"), "item-constants")
    rest = centred.join(items, "item_id").withColumn("rest", F.col("rest") - F.col("item_id_constant"))
    users = materialize(_constants(rest, "user_id", "rest").join(_numbered(train, "user_id"), "user_id"), "user-constants")
    rest = materialize(rest.join(users, "user_id").withColumn("rest", F.col("rest") - F.col("user_id_constant")), "factor-training")
    model = ALS(rank=rank, maxIter=iterations, regParam=penalty, seed=seed, checkpointInterval=4, userCol="user_id_number",
                itemCol="item_id_number", ratingCol="rest", coldStartStrategy="nan").fit(rest)
    known = pairs.join(users, "user_id", "left").join(items, "item_id", "left")
    raw = about["mean"] + F.col("user_id_constant") + F.col("item_id_constant") + F.col("prediction")
    ask = known.fillna({"user_id_number": -1, "item_id_number": -1})
    estimate = F.when(raw.isNotNull(), F.greatest(F.lit(about["low"]), F.least(F.lit(about["high"]), raw)))
    return model.transform(ask).select(*[F.col(c) for c in pairs.columns], estimate.alias("estimate"))
