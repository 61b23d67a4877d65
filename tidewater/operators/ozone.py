"""Daily ozone figures per station, as air-quality limits state them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STATION = ["longitude", "latitude"]
SPAN_HOURS = 8
LEAST_HOURS = 6


def ozone_daily_max(readings: DataFrame) -> DataFrame:
    """Each station's highest 8-hour mean per day, and the last hour that it covers.

    An 8-hour mean is the mean of hourly means, needs six of them, and belongs to the date of
    its last hour. Readings are reduced to hours first, so the window over a station's hours
    stays small however often it reports. Of equal means (to six decimals), the earliest counts.
    """
    hours = readings.groupBy(*STATION, F.to_date("timestamp").alias("day"), F.hour("timestamp").alias("hour")).agg(
        F.avg("ozone").alias("ozone"))
    at = F.date_diff("day", F.lit("1970-01-01").cast("date")) * 24 + F.col("hour")
    span = Window.partitionBy(*STATION).orderBy("at").rangeBetween(1 - SPAN_HOURS, 0)
    means = (hours.withColumn("at", at).withColumn("n", F.count("ozone").over(span))
             .withColumn("mean", F.avg("ozone").over(span)).where(F.col("n") >= LEAST_HOURS))
    return means.groupBy(*STATION, "day").agg(
        F.max("mean").alias("max_mean_ozone"),
        F.max_by("hour", F.struct(F.round("mean", 6), -F.col("hour"))).alias("last_hour"))
