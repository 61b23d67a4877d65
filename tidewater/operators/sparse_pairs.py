"""Sums over shared keys for pairs of rows, where few rows hold a key.

Dense products (``tiles``) do the same work for a key that two rows hold as for one that
all hold, and copy every entry once per block of rows. A plain join does work only for
pairs that exist, but makes a row for each of them. So keys are told apart by how many
rows hold them: rare ones are joined, common ones stay with the tiles, and the sums of
both are added up.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Making one joined pair takes as long as this many steps of a dense product.
PAIR_COST = 1600
#: A joined key makes at most this many pairs per entry, so its task stays small.
PAIRS_PER_ENTRY = 256
#: Dense steps that joining must save before it pays for its own shuffles.
WORTHWHILE_STEPS = 10_000_000_000


@dataclass(frozen=True)
class KeySplit:
    """Common keys, and how many entries of both sides hold them."""
    common: DataFrame
    left_entries: int
    right_entries: int


def split_keys(left: DataFrame, right: DataFrame | None, left_rows: int, right_rows: int) -> KeySplit | None:
    """Which keys to leave to the tiles, or None if joining the others saves too little.

    ``right`` is None where both sides are one table.
    """
    counts = left.groupBy("key").agg(F.count(F.lit(1)).alias("nl"))
    if right is None:
        counts = counts.withColumn("nr", F.col("nl"))
    else:
        counts = counts.join(right.groupBy("key").agg(F.count(F.lit(1)).alias("nr")), "key")
    pairs = F.col("nl").cast("double") * F.col("nr")
    rare = (pairs <= PAIRS_PER_ENTRY * (F.col("nl") + F.col("nr"))) & (pairs <= left_rows * right_rows / PAIR_COST)
    found = counts.agg(F.count_if(rare).alias("rare"), F.sum(F.when(~rare, F.col("nl"))).alias("nl"),
                       F.sum(F.when(~rare, F.col("nr"))).alias("nr")).first()
    if found["rare"] * left_rows * right_rows < WORTHWHILE_STEPS:
        return None
    return KeySplit(counts.where(~rare).select("key"), int(found["nl"] or 0), int(found["nr"] or 0))


def _value(side: str, name: str | None) -> Column:
    return F.lit(1.0) if name is None else F.col(f"_{side}_{name}").cast("double")


def joined_sums(left: DataFrame, right: DataFrame, products: list, left_attrs: tuple[str, ...],
                right_attrs: tuple[str, ...]) -> DataFrame:
    """The columns of ``tiles.pair_products``, by a join on the key."""
    sides = [df.select("key", F.col("row").alias(f"row_{side}"),
                       *[F.col(c).alias(f"_{side}_{c}") for c in df.columns if c not in ("row", "key")])
             for side, df in (("l", left), ("r", right))]
    sums = [F.sum(_value("l", p.left_col) * _value("r", p.right_col)).alias(p.name) for p in products]
    attrs = [F.first(f"_{side}_{a}").alias(f"{side}_{a}")
             for side, names in (("l", left_attrs), ("r", right_attrs)) for a in names]
    return sides[0].join(sides[1], "key").groupBy("row_l", "row_r").agg(
        F.count(F.lit(1)).cast("double").alias("n_shared"), *sums, *attrs)
