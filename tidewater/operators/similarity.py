"""User and item similarity from ratings: Pearson correlation and log-likelihood.

Both are sums over the items two users share (or the users two items share),
computed for all pairs at once: of users block by block (``neighborhoods``), of items,
or on a given grid, with blocked sparse products (``tiles``). No item's raters are ever
paired up inside one task.

Pearson (Resnick et al., 1994) runs over the co-rated entries only:

    r = (n·Σxy - Σx·Σy) / sqrt((n·Σx² - (Σx)²) · (n·Σy² - (Σy)²))

Ratings have two decimals, so the sums are taken over whole hundredths and are
exact; a pair whose variance factor is zero has no row. Log-likelihood
(Dunning, 1993) uses only who rated what:

    H(k…) = (Σk)·ln(Σk) - Σ k·ln(k)
    LLR   = max(0, 2 · (H(k11 + k12, k21 + k22) + H(k11 + k21, k12 + k22) - H(k11, k12, k21, k22)))
    sim   = 1 - 1 / (1 + LLR)
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.operators.neighborhoods import compare_users
from tidewater.operators.tiles import SLACK, Keep, Product, best_of_rows, pair_products, self_pair_products

HUNDREDTHS = 100.0

PEARSON_PRODUCTS = [
    Product("sx", "v", None), Product("sy", None, "v"),
    Product("sxx", "v2", None), Product("syy", None, "v2"),
    Product("sxy", "v", "v"),
]
# The sums of a reversed pair: left and right sums trade places.
PEARSON_MIRROR = {"sx": "sy", "sy": "sx", "sxx": "syy", "syy": "sxx", "sxy": "sxy"}


def _reaching(at_least: float) -> Keep:
    """Pairs whose correlation may reach ``at_least``."""
    lowest = at_least - SLACK

    def keep(p: pd.DataFrame) -> np.ndarray:
        n, sx, sy = (p[c].to_numpy(dtype=float) for c in ("n_shared", "sx", "sy"))
        vx, vy = n * p["sxx"].to_numpy(dtype=float) - sx * sx, n * p["syy"].to_numpy(dtype=float) - sy * sy
        varied = (vx > 0) & (vy > 0)
        r = (n * p["sxy"].to_numpy(dtype=float) - sx * sy) / np.sqrt(np.where(varied, vx * vy, 1.0))
        return varied & (np.clip(r, -1.0, 1.0) >= lowest)

    return keep


def _nearest_in_task(n: int, n_keys: int) -> Keep:
    """Pairs that may be among the ``n`` most alike of their left row, by log-likelihood."""
    def entropy(*ks: np.ndarray) -> np.ndarray:
        def xlogx(k):
            return np.where(k > 0, k * np.log(np.where(k > 0, k, 1.0)), 0.0)
        return xlogx(sum(ks)) - sum(xlogx(k) for k in ks)

    def similarity(p: pd.DataFrame) -> np.ndarray:
        k11 = p["n_shared"].to_numpy(dtype=float)
        k12, k21 = p["l_cnt"].to_numpy(dtype=float) - k11, p["r_cnt"].to_numpy(dtype=float) - k11
        k22 = n_keys - k11 - k12 - k21
        llr = 2.0 * (entropy(k11 + k12, k21 + k22) + entropy(k11 + k21, k12 + k22) - entropy(k11, k12, k21, k22))
        return 1.0 - 1.0 / (1.0 + np.maximum(llr, 0.0))

    return best_of_rows(n, similarity)


def dedup_ratings(events: DataFrame) -> DataFrame:
    """One current rating per (user, item): the latest ``rated_at`` wins, and at
    equal times the larger rating. Partial-then-final, so a heavy rater is
    combined map-side."""
    latest = F.max(F.struct("rated_at", "rating")).alias("last")
    return (events.groupBy("user_id", "item_id").agg(latest)
            .select("user_id", "item_id", F.col("last.rating").alias("rating")))


def entries(ratings: DataFrame, row: str, key: str) -> DataFrame:
    """Ratings as tile entries: rating in whole hundredths and its square."""
    v = F.round(F.col("rating") * HUNDREDTHS)
    return ratings.select(F.col(row).alias("row"), F.col(key).alias("key"),
                          v.alias("v"), (v * v).alias("v2"))


def pearson_from_sums(sums: DataFrame) -> DataFrame:
    """Finish Pearson from the pair sums; no row for a zero variance factor."""
    n = F.col("n_shared")
    vx = n * F.col("sxx") - F.col("sx") * F.col("sx")
    vy = n * F.col("syy") - F.col("sy") * F.col("sy")
    num = n * F.col("sxy") - F.col("sx") * F.col("sy")
    r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), num / F.sqrt(vx * vy)))
    return sums.where((vx > 0) & (vy > 0)).select("row_l", "row_r", r.alias("similarity"))


def _limited(pairs: DataFrame, at_least: float | None) -> DataFrame:
    return pairs if at_least is None else pairs.where(F.col("similarity") >= at_least)


def pearson_pairs(left: DataFrame, right: DataFrame, at_least: float | None = None, **grid) -> DataFrame:
    """``(row_l, row_r, similarity)`` between tile entries of two sides, ``at_least`` so alike."""
    keep = None if at_least is None else _reaching(at_least)
    sums = pair_products(left, right, PEARSON_PRODUCTS, keep=keep, **grid)
    return _limited(pearson_from_sums(sums.where(F.col("row_l") != F.col("row_r"))), at_least)


def self_pearson(e: DataFrame, at_least: float | None = None, **grid) -> DataFrame:
    """Pearson between every two rows of one entry table (symmetric grid)."""
    keep = None if at_least is None else _reaching(at_least)
    sums = self_pair_products(e, PEARSON_PRODUCTS, mirror=PEARSON_MIRROR, keep=keep, **grid)
    return _limited(pearson_from_sums(sums.where(F.col("row_l") != F.col("row_r"))), at_least)


def of_users(table: DataFrame, users: DataFrame | None) -> DataFrame:
    """The rows of the given users (column ``user_id``), or all rows."""
    return table if users is None else table.join(users.select("user_id").distinct(), "user_id", "left_semi")


def user_pearson(ratings: DataFrame, users: DataFrame | None = None, at_least: float | None = None,
                 others: DataFrame | None = None, votes: bool = False, wanted: DataFrame | None = None,
                 unseen: bool = False, **grid) -> DataFrame:
    """Pearson correlation of every two users over co-rated items, both directions; with
    ``users``, of these with everyone, and nothing is computed for the others. With
    ``at_least``, only correlations that reach it, and the rest don't leave their tasks.
    ``others`` holds the ratings of the neighbours where they differ from the users' own.

    With ``votes``, the neighbours of a user are not listed but asked for their ratings,
    which ``recommend.user_based_estimates`` takes in place of neighbours; ``wanted`` limits
    these to its pairs of user_id and item_id, and ``unseen`` to items the user hasn't rated."""
    if grid:
        e = entries(ratings, "user_id", "item_id")
        pairs = self_pearson(e, at_least, **grid) if users is None else pearson_pairs(
            entries(of_users(ratings, users), "user_id", "item_id"), e, at_least, **grid)
        return _as_neighbors(pairs)
    found = compare_users(of_users(ratings, users), ratings if others is None else others, "pearson",
                          "votes" if votes else "pairs", at_least, wanted=wanted, unseen=unseen)
    return found if votes else _as_neighbors(found)


def _as_neighbors(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("row_l").alias("user_id"), F.col("row_r").alias("neighbor_id"), "similarity")


def item_pearson(ratings: DataFrame, **grid) -> DataFrame:
    """Pearson correlation of every two items over common raters, id_a < id_b."""
    return (self_pearson(entries(ratings, "item_id", "user_id"), **grid).where(F.col("row_l") < F.col("row_r"))
            .select(F.col("row_l").alias("id_a"), F.col("row_r").alias("id_b"), "similarity"))


def _xlogx(k: Column) -> Column:
    return F.when(k > 0, k * F.log(k)).otherwise(F.lit(0.0))


def _entropy(*ks: Column) -> Column:
    total = ks[0]
    for k in ks[1:]:
        total = total + k
    out = _xlogx(total)
    for k in ks:
        out = out - _xlogx(k)
    return out


def log_likelihood_ratio(k11: Column, k12: Column, k21: Column, k22: Column) -> Column:
    row = _entropy(k11 + k12, k21 + k22)
    col = _entropy(k11 + k21, k12 + k22)
    mat = _entropy(k11, k12, k21, k22)
    return F.greatest(F.lit(0.0), F.lit(2.0) * (row + col - mat))


def log_likelihood_similarity(k11: Column, k12: Column, k21: Column, k22: Column) -> Column:
    llr = log_likelihood_ratio(k11, k12, k21, k22)
    return F.lit(1.0) - F.lit(1.0) / (F.lit(1.0) + llr)


def _llr_from_counts(sums: DataFrame, n_keys: int) -> DataFrame:
    k11 = F.col("n_shared")
    k12 = F.col("l_cnt") - k11
    k21 = F.col("r_cnt") - k11
    k22 = F.lit(float(n_keys)) - k11 - k12 - k21
    return (sums.where(F.col("row_l") != F.col("row_r"))
            .select("row_l", "row_r", log_likelihood_similarity(k11, k12, k21, k22).alias("similarity")))


def llr_pairs(e: DataFrame, n_keys: int, nearest: int | None = None, **grid) -> DataFrame:
    """Log-likelihood similarity between every two rows of one entry table;
    ``n_keys`` is the number of distinct keys of the whole table (for k22). With ``nearest``,
    pairs beyond that many of a row may be missing."""
    counted = e.withColumn("cnt", F.count(F.lit(1)).over(Window.partitionBy("row")).cast("double"))
    keep = None if nearest is None else _nearest_in_task(nearest, n_keys)
    return _llr_from_counts(self_pair_products(counted, [], attrs=("cnt",), mirror={}, keep=keep, **grid), n_keys)


def user_log_likelihood(ratings: DataFrame, nearest: int | None = None, users: DataFrame | None = None,
                        at_least: float | None = None, votes: bool = False, wanted: DataFrame | None = None, **grid) -> DataFrame:
    """Log-likelihood similarity of every two users with a shared item, both directions.
    ``nearest`` is for callers that rank: pairs beyond that many of a user may be missing.
    The other arguments are those of ``user_pearson``."""
    n_items = ratings.agg(F.count_distinct("item_id")).first()[0]
    if grid:
        return _as_neighbors(llr_pairs(entries(ratings, "user_id", "item_id").select("row", "key"), n_items, nearest, **grid))
    give = "votes" if votes else "pairs" if nearest is None else "nearest"
    found = compare_users(of_users(ratings, users), ratings, "log_likelihood", give, at_least, nearest or 0, n_items, wanted)
    return found if votes else _as_neighbors(_llr_from_counts(found, n_items))


def neighbors_by_threshold(sims: DataFrame, threshold: float) -> DataFrame:
    return sims.where(F.col("similarity") >= threshold)


def neighbors_nearest(sims: DataFrame, n: int = 5) -> DataFrame:
    """Each user's n most similar others; ties to the smaller neighbour id."""
    w = Window.partitionBy("user_id").orderBy(F.desc("similarity"), F.asc("neighbor_id"))
    return (sims.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
            .select("user_id", "rank", "neighbor_id", "similarity"))


def nearest_users(ratings: DataFrame, n: int = 5, **grid) -> DataFrame:
    """``neighbors_nearest`` by log-likelihood. Each task passes on only its own best pairs
    where it holds all ratings of its users."""
    return neighbors_nearest(user_log_likelihood(ratings, nearest=n, **grid), n)
