"""Trip jobs over the ``taxi_trips`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import trips as ops
from tidewater.session import fresh_output, materialize, read_table
from tidewater.sources.sinks import WRITE_MODE, write_csv, write_text


def taxi_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "taxi_trips")


def validate_trips(spark: SparkSession, tables_dir: str, rejects_path: str | None = None,
                   mode: str = WRITE_MODE) -> DataFrame:
    """Valid trips; invalid ones are written aside as Parquet."""
    good, bad = ops.validate_trips(taxi_trips(spark, tables_dir))
    bad.write.mode(mode).parquet(rejects_path or fresh_output(spark, "trip-rejects"))
    return good


def vehicle_trip_time_stats(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                            mode: str = WRITE_MODE) -> DataFrame:
    """Per-vehicle trip-time statistics; report lines are also written as text.

    The statistics (one row per vehicle) are stored once and both written and
    returned from that copy, so the trips are aggregated once.
    """
    stats = materialize(ops.vehicle_trip_time_stats(taxi_trips(spark, tables_dir)), "vehicle-stats")
    write_text(stats, "report_line", out_path or fresh_output(spark, "vehicle-trip-times"), mode=mode)
    return stats


def trip_class_split(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                     mode: str = WRITE_MODE) -> DataFrame:
    """Classified trips, written as one CSV folder per class with a header line.

    Every task writes its own part file per class it holds, so a large class
    does not funnel through one writer.
    """
    classified = ops.classify_trips(taxi_trips(spark, tables_dir))
    write_csv(classified, out_path or fresh_output(spark, "trip-classes"), partition_by="trip_class", mode=mode)
    return classified


def partitioned_trip_stats(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                           mode: str = WRITE_MODE) -> DataFrame:
    """Trip-time statistics per class and vehicle, one text folder per class;
    stored once, then written and returned from that copy."""
    stats = materialize(ops.trip_time_stats_by_class(taxi_trips(spark, tables_dir)), "class-stats")
    write_text(stats, ops.report_line(), out_path or fresh_output(spark, "class-trip-times"),
               partition_by="trip_class", mode=mode)
    return stats


def trips_per_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.trips_per_class(taxi_trips(spark, tables_dir))


def distinct_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.distinct_vehicles(taxi_trips(spark, tables_dir))


def approx_distinct_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_distinct_vehicles(taxi_trips(spark, tables_dir))


def distinct_vehicles_per_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.distinct_vehicles_per_class(taxi_trips(spark, tables_dir))


def longest_total_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.longest_total_vehicle(taxi_trips(spark, tables_dir))


def trip_time_stats_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.trip_time_stats_by_hour(taxi_trips(spark, tables_dir))
