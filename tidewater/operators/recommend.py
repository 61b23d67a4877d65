"""Neighbourhood recommenders (Sarwar et al., 2001) as blocked products.

An estimate is a weighted mean of ratings with no mean-centring and a signed
denominator:

* user-based: ``Σ_v sim(u, v) · r(v, i) / Σ_v sim(u, v)`` over neighbours v of
  u who rated i;
* item-based: ``Σ_j sim(i, j) · r(u, j) / Σ_j sim(i, j)`` over items j rated by
  u with an edge to i.

An estimate needs at least two contributions and a non-zero denominator, and
is clamped to the ratings' range. The sums for all (user, item) pairs come from
one tiled product (``tiles``), or from the tasks that compared the users: no neighbour's
ratings or item's edges are expanded inside a single task. Top-k lists rank by the estimate rounded to six
decimals, then by item id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.operators.similarity import of_users
from tidewater.operators.tiles import Product, pair_products
from tidewater.session import materialize_if_costly
from tidewater.sources.edges import both_directions

MIN_CONTRIBUTIONS = 2
# Part of the absolute weights up to which their sum is a rounding error of zero.
ZERO = 1e-12


def rating_range(ratings: DataFrame) -> tuple[float, float]:
    row = ratings.agg(F.min("rating").alias("lo"), F.max("rating").alias("hi")).first()
    return float(row["lo"]), float(row["hi"])


def _finish(sums: DataFrame, lo: float, hi: float) -> DataFrame:
    ok = (F.col("n_shared") >= MIN_CONTRIBUTIONS) & (F.abs(F.col("den")) > ZERO * F.col("weight"))
    est = F.greatest(F.lit(lo), F.least(F.lit(hi), F.col("num") / F.col("den")))
    return sums.where(ok).select(F.col("row_l").alias("user_id"), F.col("row_r").alias("item_id"),
                                 est.alias("score"))


def _as_rows(pairs: DataFrame | None) -> DataFrame | None:
    if pairs is None:
        return None
    return pairs.select(F.col("user_id").alias("row_l"), F.col("item_id").alias("row_r")).distinct()


def user_based_estimates(ratings: DataFrame, neighbors: DataFrame, clamp: tuple[float, float],
                         pairs: DataFrame | None = None, **grid) -> DataFrame:
    """``(user_id, item_id, score)`` for every pair with an estimate, or for those of the
    given ``pairs`` of user_id and item_id that have one.

    ``neighbors`` holds ``(user_id, neighbor_id, similarity)``; ``ratings`` are
    the neighbours' ratings. Items the user rated are not removed here. The
    neighbour table is materialized first: it is usually the output of another
    pair product, and the tile grid is sized from it before it is read.

    Where nearly all users are neighbours, that table is far larger than the ratings. Then
    pass their votes instead (``similarity.user_pearson`` with ``votes``), already summed by
    user and item for the wanted ``pairs``.
    """
    if "num" in neighbors.columns:
        return _finish(neighbors, *clamp)
    neighbors = materialize_if_costly(neighbors, "neighbors")
    left = neighbors.select(F.col("user_id").alias("row"), F.col("neighbor_id").alias("key"),
                            F.col("similarity").alias("w"), F.abs("similarity").alias("a"))
    right = ratings.select(F.col("item_id").alias("row"), F.col("user_id").alias("key"),
                           F.col("rating").alias("r"))
    sums = pair_products(left, right, [Product("num", "w", "r"), Product("den", "w", None), Product("weight", "a", None)],
                         pairs=_as_rows(pairs), **grid)
    return _finish(sums, *clamp)


def item_based_estimates(ratings: DataFrame, edges: DataFrame, clamp: tuple[float, float],
                         pairs: DataFrame | None = None, **grid) -> DataFrame:
    """``(user_id, item_id, score)`` from a user's own ratings and item edges
    ``(id_a, id_b, similarity)``, valid in both directions; with ``pairs``, only for
    these. The edges are materialized first, as they are sized and then read."""
    edges = materialize_if_costly(edges, "edges")
    left = ratings.select(F.col("user_id").alias("row"), F.col("item_id").alias("key"),
                          F.col("rating").alias("r"))
    directed = both_directions(edges)
    right = directed.select(F.col("dst").alias("row"), F.col("src").alias("key"),
                            F.col("similarity").alias("w"), F.abs("similarity").alias("a"))
    sums = pair_products(left, right, [Product("num", "r", "w"), Product("den", None, "w"), Product("weight", None, "a")],
                         pairs=_as_rows(pairs), **grid)
    return _finish(sums, *clamp)


def top_k(estimates: DataFrame, ratings: DataFrame | None, k: int = 10) -> DataFrame:
    """``(user_id, rank, item_id, score)``: the k best unseen items per user. Without
    ``ratings``, the estimates are of unseen items only; then no more than k of a user leave a task."""
    unseen = estimates if ratings is None else estimates.join(
        ratings.select("user_id", "item_id"), ["user_id", "item_id"], "left_anti")
    w = Window.partitionBy("user_id").orderBy(F.desc(F.round("score", 6)), F.asc("item_id"))
    return (unseen.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("user_id", "rank", "item_id", "score"))


def recommend_user_based(ratings: DataFrame, neighbors: DataFrame, k: int = 10, unseen: bool = False, **grid) -> DataFrame:
    """``unseen`` says that ``neighbors`` are votes on items their users haven't rated."""
    est = user_based_estimates(ratings, neighbors, rating_range(ratings), **grid)
    return top_k(est, None if unseen else ratings, k)


def recommend_item_based(ratings: DataFrame, edges: DataFrame, k: int = 10, users: DataFrame | None = None, **grid) -> DataFrame:
    """Candidates are items that occur in the ratings and that the user has not rated.
    ``users`` limits the lists, and the work, to the users in its column ``user_id``."""
    est = item_based_estimates(of_users(ratings, users), edges, rating_range(ratings), **grid)
    rated_items = ratings.select("item_id").distinct()
    return top_k(est.join(rated_items, "item_id", "left_semi"), ratings, k)


def blend_similarity(a: DataFrame, b: DataFrame, alpha: float = 0.5) -> DataFrame:
    """``alpha * a + (1 - alpha) * b`` on pairs present in both; nothing clamped."""
    return (a.withColumnRenamed("similarity", "sa").join(b.withColumnRenamed("similarity", "sb"),
                                                         ["id_a", "id_b"])
            .select("id_a", "id_b", (F.lit(alpha) * F.col("sa") + F.lit(1 - alpha) * F.col("sb"))
                    .alias("similarity")))
