"""Trip operators: validation, the six trip classes and per-vehicle trip times.

A trip's class is ``3 * inner + band``: ``inner`` is 1 when both ends lie in the
inner-city box, and ``band`` is 0 for one passenger, 1 for two or three and 2
otherwise (zero and negative counts included). Per-vehicle statistics are
partial-then-final aggregates, so a vehicle with a large share of all trips is
combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRIP_COLUMNS = [
    "medallion", "hack_license", "vendor_id", "rate_code", "store_and_fwd_flag",
    "pickup_datetime", "dropoff_datetime", "passenger_count", "trip_time_in_secs",
    "trip_distance", "pickup_longitude", "pickup_latitude", "dropoff_longitude",
    "dropoff_latitude",
]

# Fields the trip jobs read; a null marks a field that failed to parse.
REQUIRED_FIELDS = [
    "pickup_datetime", "dropoff_datetime", "passenger_count", "trip_time_in_secs",
    "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude",
]

# Inner-city box, bounds included: longitude, then latitude.
INNER_LONGITUDE = (-74.0, -73.95)
INNER_LATITUDE = (40.75, 40.8)


def validate_trips(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid trips, set-aside trips); together they are exactly the input."""
    ok = F.lit(True)
    for c in REQUIRED_FIELDS:
        ok = ok & F.col(c).isNotNull()
    return trips.where(ok), trips.where(~ok)


def _inside(lon: Column, lat: Column) -> Column:
    return (lon.between(*INNER_LONGITUDE) & lat.between(*INNER_LATITUDE)
            & ~F.isnan(lon) & ~F.isnan(lat))


def trip_class(trips: DataFrame) -> Column:
    """Class 0..5 of a trip with a non-null passenger count."""
    inner = F.coalesce(_inside(F.col("pickup_longitude"), F.col("pickup_latitude"))
                       & _inside(F.col("dropoff_longitude"), F.col("dropoff_latitude")),
                       F.lit(False))
    pc = F.col("passenger_count")
    band = F.when(pc == 1, 0).when(pc.isin(2, 3), 1).otherwise(2)
    return (F.when(inner, 3).otherwise(0) + band).cast("int")


def classify_trips(trips: DataFrame) -> DataFrame:
    """Trips with a passenger count, all source columns plus ``trip_class``."""
    return (trips.where(F.col("passenger_count").isNotNull())
            .select(*TRIP_COLUMNS, trip_class(trips).alias("trip_class")))


def _time_stats(df: DataFrame, keys: list[str]) -> DataFrame:
    t = F.col("trip_time_in_secs")
    return (df.where(t.isNotNull()).groupBy(*keys)
            .agg(F.min(t).alias("min_secs"), F.max(t).alias("max_secs"), F.sum(t).alias("total_secs")))


def report_line(prefix: Column | None = None) -> Column:
    """``medallion<TAB>(MIN, MAX) total: SUM`` with one decimal, no exponent."""
    body = F.format_string("(%.1f, %.1f) total: %.1f", "min_secs", "max_secs", "total_secs")
    return F.concat(prefix if prefix is not None else F.col("medallion"), F.lit("\t"), body)


def vehicle_trip_time_stats(trips: DataFrame) -> DataFrame:
    """Minimum, maximum and total trip time per vehicle, with a report line."""
    return _time_stats(trips, ["medallion"]).withColumn("report_line", report_line())


def trip_time_stats_by_hour(trips: DataFrame) -> DataFrame:
    """Trip-time statistics per hour of day of the pickup and vehicle, all dates pooled.
    All three are NaN where one of the times is."""
    stats = _time_stats(trips.withColumn("hour", F.hour("pickup_datetime")), ["hour", "medallion"])
    # NaN is the largest value, so the smallest one doesn't show it
    return stats.withColumn("min_secs", F.when(F.isnan("max_secs"), F.col("max_secs")).otherwise(F.col("min_secs")))


def trip_time_stats_by_class(trips: DataFrame) -> DataFrame:
    """Trip-time statistics per (trip_class, medallion) over classified trips."""
    return _time_stats(classify_trips(trips), ["trip_class", "medallion"])


def trips_per_class(trips: DataFrame) -> DataFrame:
    return classify_trips(trips).groupBy("trip_class").agg(F.count(F.lit(1)).alias("n_trips"))


def distinct_vehicles(trips: DataFrame) -> DataFrame:
    return trips.agg(F.count_distinct("medallion").alias("n_vehicles"))


def approx_distinct_vehicles(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate; mergeable sketches, so it runs in one pass at any size."""
    return trips.agg(F.approx_count_distinct("medallion", rsd).cast("bigint").alias("n_vehicles"))


def distinct_vehicles_per_class(trips: DataFrame) -> DataFrame:
    return (classify_trips(trips).groupBy("trip_class")
            .agg(F.count_distinct("medallion").alias("n_vehicles")))


def longest_total_vehicle(trips: DataFrame) -> DataFrame:
    """The vehicle with the largest total trip time; ties to the smallest medallion."""
    stats = _time_stats(trips, ["medallion"])
    return stats.orderBy(F.desc("total_secs"), F.asc("medallion")).limit(1)
