"""How long taxis wait for their next fare, by hour of day and place of the last drop-off."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.parse import typed_value
from tidewater.operators.fares import kept_fares
from tidewater.session import materialize

DROPOFF_TIME = 3  # position in a fare line


def timed_fares(lines: DataFrame) -> DataFrame:
    """Kept fares whose drop-off time is readable and later than the pickup, in seconds."""
    dropoff = typed_value(F.get(F.split("line", ",", -1), F.lit(DROPOFF_TIME)), "timestamp_ntz")
    return (kept_fares(lines).withColumn("dropoff_datetime", dropoff)
            .where(F.col("dropoff_datetime") > F.col("pickup_datetime"))
            .select("medallion", _seconds("pickup_datetime").alias("pickup"), _seconds("dropoff_datetime").alias("dropoff"),
                    F.hour("dropoff_datetime").alias("hour"), F.col("dropoff_x").alias("cell_x"), F.col("dropoff_y").alias("cell_y")))


def _seconds(time: str):
    """Wall-clock seconds since 1970, whatever the session's time zone."""
    days = F.date_diff(F.to_date(time), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * 86400 + F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)


def waiting_time_by_cell(lines: DataFrame) -> DataFrame:
    """Drop-offs per hour of day and cell, those followed by a pickup of the same vehicle,
    and the median wait until then.

    Equal events are counted before anything else, and a vehicle's events are sorted day by
    day, so one that has a large share of all lines doesn't end up in one task. A drop-off
    after the day's last pickup waits for the first one of the vehicle's next days.
    """
    fares = materialize(timed_fares(lines), "timed-fares")  # read four times, parsed once
    none = F.lit(None).cast("bigint")
    pickups = fares.select("medallion", F.col("pickup").alias("at"), "pickup").distinct()
    dropoffs = fares.groupBy("medallion", F.col("dropoff").alias("at"), "hour", "cell_x", "cell_y").agg(F.count(F.lit(1)).alias("n"))
    events = (dropoffs.withColumn("pickup", none).unionByName(pickups, allowMissingColumns=True)
              .withColumn("day", F.floor(F.col("at") / 86400)))
    days = events.groupBy("medallion", "day").agg(F.min("pickup").alias("first"))
    # latest first: a frame that grows row by row is summed up once, one that shrinks anew for every row
    following = Window.partitionBy("medallion").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("medallion", "day", F.min("first").over(following).alias("later"))
    same_day = Window.partitionBy("medallion", "day").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, 0)
    waits = (events.withColumn("next", F.min("pickup").over(same_day)).where(F.col("n").isNotNull())
             .join(days, ["medallion", "day"]).withColumn("wait", F.coalesce("next", "later") - F.col("at")))
    return waits.groupBy("hour", "cell_x", "cell_y").agg(
        F.sum("n").alias("n_dropoffs"), F.coalesce(F.sum(F.when(F.col("wait").isNotNull(), F.col("n"))), F.lit(0)).alias("n_waits"),
        F.percentile("wait", 0.5, F.col("n")).alias("median_wait_secs"))
