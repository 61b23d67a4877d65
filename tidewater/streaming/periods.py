"""Reporting periods of stations from a stream whose lines may arrive in any order.

Each micro-batch is reduced to the periods among its own lines, and these are appended. Two
periods that overlap, or lie no further apart than the longest gap, are one; merging them
when they are read gives what all lines together would have given, however late some came.
A batch that is written again after a failure counts once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PERIODS_SCHEMA = "{key} int, period_start bigint, period_end bigint, n_readings bigint, batch_id bigint, attempt string"


def merge_periods(periods: DataFrame, keys: list[str], gap: int) -> DataFrame:
    """Periods ``(keys…, period_start, period_end, n_readings)``, where those at most ``gap``
    seconds apart become one."""
    in_order = Window.partitionBy(*keys).orderBy("period_start", "period_end")
    reached = F.max("period_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(reached.isNull() | (F.col("period_start") - reached > gap), 1).otherwise(0)
    numbered = periods.withColumn("_begins", begins).withColumn(
        "_no", F.sum("_begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_no").agg(
        F.min("period_start").alias("period_start"), F.max("period_end").alias("period_end"),
        F.sum("n_readings").alias("n_readings")).drop("_no")


def find_periods(rows: DataFrame, key: str, time: str, gap: int) -> DataFrame:
    """Periods among ``rows``. They are found hour by hour first, so a station that sends a
    large share of all lines is worked on by many tasks."""
    moments = rows.groupBy(key, F.col(time).alias("period_start")).agg(F.count(F.lit(1)).alias("n_readings"))
    moments = moments.withColumn("period_end", F.col("period_start")).withColumn("_hour", F.floor(F.col("period_start") / 3600))
    return merge_periods(merge_periods(moments, [key, "_hour"], gap).drop("_hour"), [key], gap)


def run_periods(stream_rows: DataFrame, key: str, time: str, gap: int, out_path: str, checkpoint: str) -> None:
    """Add the input that is there to ``out_path``, and stop. Started again with the same
    paths, it goes on where it stopped."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (find_periods(batch, key, time, gap).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .withColumn("attempt", F.lit(uuid.uuid4().hex)).write.mode("append").parquet(out_path))

    (stream_rows.select(key, time).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def read_periods(spark: SparkSession, out_path: str, key: str, gap: int) -> DataFrame:
    """``(key, period_start, period_end, n_readings, silence_secs)`` of all lines so far."""
    parts = spark.read.schema(PERIODS_SCHEMA.format(key=key)).parquet(out_path)
    once = parts.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    periods = merge_periods(parts.join(once, ["batch_id", "attempt"], "left_semi"), [key], gap)
    following = F.lead("period_start").over(Window.partitionBy(key).orderBy("period_start"))
    return periods.withColumn("silence_secs", following - F.col("period_end"))
