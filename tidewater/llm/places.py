"""Exact positions of rows in a sorted order, without sorting anything in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import materialize


def number_rows(rows: DataFrame, order: list[str | Column], group: Column | None = None) -> DataFrame:
    """``row``, ``group``, ``place`` and ``size`` for every row of ``rows``.

    ``row`` is the whole input row, ``place`` counts from 0 in the order of its group
    (nulls are one group and come first), and ``size`` is the number of rows there.

    Tasks sort ranges of the whole order, so a group may span many of them; each task's
    rows then follow those that earlier tasks have of the same group. Rows that are equal
    in ``order`` stand next to each other in any order.
    """
    whole = F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row")
    keys = [key if isinstance(key, Column) else F.col(key) for key in order]
    keyed = rows.select(whole, (F.lit(0) if group is None else group).alias("group"),
                        *[key.alias(f"key{i}") for i, key in enumerate(keys)])
    by = ["group", *[f"key{i}" for i in range(len(keys))]]
    ranged = keyed.repartitionByRange(*by).sortWithinPartitions(*by).select(
        "row", "group", F.spark_partition_id().alias("part"),
        # the lower 33 bits count the rows of a task
        F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("line"))
    ranged = materialize(ranged, "ranges")
    runs = ranged.groupBy("group", "part").agg(F.min("line").alias("first"), F.count(F.lit(1)).alias("n"))
    whole_group = Window.partitionBy("group")
    earlier = F.sum("n").over(whole_group.orderBy("part")) - F.col("n") - F.col("first")
    runs = materialize(runs.select(F.col("group").alias("of"), F.col("part").alias("at"), earlier.alias("shift"),
                                   F.sum("n").over(whole_group).alias("size")), "runs")
    on = F.col("group").eqNullSafe(F.col("of")) & (F.col("part") == F.col("at"))
    return ranged.join(runs, on).select("row", "group", (F.col("line") + F.col("shift")).alias("place"), "size")
