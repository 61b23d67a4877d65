"""Distinct vehicles per day, week and four weeks, from stored daily sketches.

A sketch of a date is a few kilobytes that estimate how many different vehicles it has
seen, and sketches of several dates can be merged. So a further date needs only its own
trips and the stored sketches. Adding trips twice changes nothing, and late trips of a date
that is stored already are merged with it when the sketches are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Binary logarithm of a sketch's buckets; counts are off by about 0.8%, one standard error.
SKETCH_BITS = 14
SPANS = (1, 7, 28)


def add_trips(trips: DataFrame, store: str) -> None:
    """Add the sketches of the trips' pickup dates to the folder ``store``, new or not."""
    # sketches skip empty strings, so they take hashes
    vehicle = F.xxhash64("medallion")
    (trips.where(F.col("medallion").isNotNull() & F.col("pickup_datetime").isNotNull())
     .groupBy(F.to_date("pickup_datetime").alias("day")).agg(F.hll_sketch_agg(vehicle, SKETCH_BITS).alias("vehicles"))
     .write.mode("append").parquet(store))


def active_vehicles(spark: SparkSession, store: str, spans: tuple[int, ...] = SPANS) -> DataFrame:
    """``(day, active_<n>…)``: vehicles of the ``n`` dates that end with each stored date."""
    sketches = spark.read.parquet(store).groupBy("day").agg(F.hll_union_agg("vehicles").alias("vehicles"))
    # each date counts towards itself and the dates after it, as far as the longest span reaches
    later = sketches.select("vehicles", F.explode(F.sequence(F.lit(0), F.lit(max(spans) - 1))).alias("ago"), "day")
    later = later.withColumn("day", F.date_add("day", F.col("ago")))
    counts = [F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("ago") < n, F.col("vehicles")))).alias(f"active_{n}")
              for n in spans]
    return later.groupBy("day").agg(F.min("ago").alias("ago"), *counts).where(F.col("ago") == 0).drop("ago")
