"""A time-sorted log of telemetry that grows without being rewritten.

Rows lie in one folder per delivery and hour, sorted inside. A delivery writes the hours
that it has rows for anew, old rows included, and leaves all other hours' files alone. A
small table of hours names the delivery that holds each hour's current rows. It is written
last, so a delivery that fails halfway leaves the log as it was. Nothing is ever deleted:
replaced hours stay on disk until somebody clears them. One delivery runs at a time.

The hours of a delivery are collected by the driver; a year has 8,760.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

HOUR = 3600
HOURS_SCHEMA = "hour_start bigint, n_rows bigint, delivery string, number int"


def _hours(spark: SparkSession, log: str) -> DataFrame:
    """Each hour's current entry in the table of hours."""
    latest = F.max_by(F.struct("n_rows", "delivery", "number"), "number").alias("h")
    return (spark.read.schema(HOURS_SCHEMA).parquet(os.path.join(log, "hours"))
            .groupBy("hour_start").agg(latest).select("hour_start", "h.*"))


def _rows(spark: SparkSession, log: str, schema: T.StructType, hours: list[int] | None = None) -> DataFrame:
    """Current rows with their hour, of the given hours only or of all."""
    places = T.StructType(schema.fields + [T.StructField("delivery", T.StringType()), T.StructField("hour_start", T.LongType())])
    stored = spark.read.schema(places).parquet(os.path.join(log, "rows"))
    if hours is not None:
        stored = stored.where(F.col("hour_start").isin(hours))
    return stored.join(_hours(spark, log), ["hour_start", "delivery"], "left_semi").drop("delivery")


def write_log(rows: DataFrame, log: str, time: str, order: list[str]) -> None:
    """Begin a log in the new folder ``log``: ``rows`` by ``order``, whose first column is
    ``time`` in epoch seconds."""
    _deliver(rows.withColumn("hour_start", _hour(time)), log, order, 0)


def add_to_log(rows: DataFrame, log: str, time: str, order: list[str]) -> DataFrame:
    """Add ``rows`` to a log. Returns ``(hour_start, n_before, n_after, rewritten)`` for
    every hour of the log."""
    spark = rows.sparkSession
    new = rows.withColumn("hour_start", _hour(time))
    hours = [r[0] for r in new.select("hour_start").distinct().collect()]
    before = _hours(spark, log)
    entries = before.agg(F.max("number")).first()[0]
    number = 0 if entries is None else entries + 1
    if hours:
        _deliver(_rows(spark, log, rows.schema, hours).select(new.columns).unionByName(new), log, order, number)
    # the table of hours keeps earlier entries, so the counts before this delivery are still there
    entry = spark.read.schema(HOURS_SCHEMA).parquet(os.path.join(log, "hours"))
    earlier = F.coalesce(F.max_by(F.when(F.col("number") < number, F.col("n_rows")),
                                  F.when(F.col("number") < number, F.col("number"))), F.lit(0))
    return entry.where(F.col("number") <= number).groupBy("hour_start").agg(
        earlier.alias("n_before"), F.max_by("n_rows", "number").alias("n_after"),
        (F.max("number") == number).alias("rewritten"))


def read_log(spark: SparkSession, log: str, schema: T.StructType, order: list[str]) -> DataFrame:
    """All rows of a log, in order."""
    return _rows(spark, log, schema).drop("hour_start").orderBy(*order)


def _hour(time: str):
    return F.col(time) - F.pmod(F.col(time), F.lit(HOUR))


def _deliver(rows: DataFrame, log: str, order: list[str], number: int) -> None:
    spark, delivery = rows.sparkSession, f"d-{uuid.uuid4().hex}"
    folder = os.path.join(log, "rows", f"delivery={delivery}")
    schema = rows.schema
    # a global sort splits an hour with many rows over several tasks
    rows.orderBy("hour_start", *order).write.partitionBy("hour_start").parquet(folder)
    (spark.read.schema(schema).parquet(folder).groupBy("hour_start").agg(F.count(F.lit(1)).alias("n_rows"))
     .select("hour_start", "n_rows", F.lit(delivery).alias("delivery"), F.lit(number).alias("number"))
     .coalesce(1).write.mode("append").parquet(os.path.join(log, "hours")))
