"""Streaming jobs over the pollution and telemetry line tables.

Each job reads its table's files as a stream with a fixed schema, runs to the
end of the available input (``availableNow``) with a checkpoint below the
shared work folder, and returns what its sink holds. Started again with the
same checkpoint, a job resumes without losing or repeating rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import fresh_output
from tidewater.sources import lines as L
from tidewater.streaming.ingest import start_ingest
from tidewater.streaming.periods import read_periods, run_periods
from tidewater.streaming.sources import line_stream
from tidewater.streaming.windows import (read_arrival_windows, read_windows, run_arrival_window,
                                         run_sliding_window, utc_instant, utc_wall_time)

OZONE_WINDOW = (45, 15)       # size and slide, seconds
SOLAR_WINDOW = (60, 10)
SILENCE_SECS = 120            # a station that is quiet for longer begins a new period


def _table_stream(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    # as a pattern, the path stands for a single file as well as for a folder of part files
    return line_stream(spark, os.path.join(tables_dir, f"{table}.parque[t]"))


def _ingest(spark: SparkSession, tables_dir: str, table: str, scan, job: str,
            out_path: str | None) -> DataFrame:
    target = out_path or fresh_output(spark, job)
    for q in start_ingest(_table_stream(spark, tables_dir, table), scan, target,
                          os.path.join(target, "_checkpoints")):
        q.awaitTermination()
    return spark.read.parquet(os.path.join(target, "records"))


def stream_pollution_ingest(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Typed pollution readings with their file and line; bad lines set aside."""
    return _ingest(spark, tables_dir, "pollution_lines", L.scan_pollution, "pollution-ingest", out_path)


def stream_sensor_ingest(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Typed telemetry records with their file and line; bad lines set aside."""
    return _ingest(spark, tables_dir, "sensor_lines", L.scan_sensor, "sensor-ingest", out_path)


def _ozone_rows(lines: DataFrame) -> DataFrame:
    readings, _ = L.scan_pollution(lines, keep=())
    return readings.withColumn("event_time", utc_instant(F.col("timestamp")))


def _solar_rows(lines: DataFrame) -> DataFrame:
    readings, _ = L.scan_sensor(lines, keep=())
    return readings.withColumn("event_time", F.timestamp_seconds("epoch_time"))


def stream_min_ozone(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Sliding 45-second minimum ozone per station (longitude, latitude), event time."""
    target = out_path or fresh_output(spark, "min-ozone")
    size, slide = OZONE_WINDOW
    keys, closed, saved = ["longitude", "latitude"], os.path.join(target, "closed"), os.path.join(target, "_checkpoints")
    run_sliding_window(_ozone_rows(_table_stream(spark, tables_dir, "pollution_lines")), "event_time", keys,
                       "ozone", "min", "min_ozone", size, slide, size, closed, saved)
    return read_windows(spark, closed, saved, keys, "min_ozone").select(
        utc_wall_time(F.col("window_start")).alias("window_start"),
        utc_wall_time(F.col("window_end")).alias("window_end"), "longitude", "latitude", "min_ozone")


def stream_max_solar_current(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Sliding 60-second maximum solar current per station, event time (epoch seconds)."""
    target = out_path or fresh_output(spark, "max-solar")
    size, slide = SOLAR_WINDOW
    keys, closed, saved = ["station_id"], os.path.join(target, "closed"), os.path.join(target, "_checkpoints")
    run_sliding_window(_solar_rows(_table_stream(spark, tables_dir, "sensor_lines")), "event_time", keys,
                       "solar_current", "max", "max_solar_current", size, slide, size, closed, saved)
    return read_windows(spark, closed, saved, keys, "max_solar_current")


def stream_min_ozone_arrival_time(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Sliding minimum ozone per station over arrival time, as micro-batches see it."""
    target = out_path or fresh_output(spark, "min-ozone-arrival")
    size, slide = OZONE_WINDOW
    readings, _ = L.scan_pollution(_table_stream(spark, tables_dir, "pollution_lines"), keep=())
    run_arrival_window(readings, ["longitude", "latitude"], "ozone", "min", "min_ozone", size, slide,
                       os.path.join(target, "windows"), os.path.join(target, "_checkpoints"))
    return read_arrival_windows(spark, os.path.join(target, "windows"), ["longitude", "latitude"], "min_ozone")


def stream_station_uptime(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Reporting periods of every telemetry station, and the silence after each."""
    target = out_path or fresh_output(spark, "station-uptime")
    periods = os.path.join(target, "periods")
    readings, _ = L.scan_sensor(_table_stream(spark, tables_dir, "sensor_lines"), keep=())
    run_periods(readings, "station_id", "epoch_time", SILENCE_SECS, periods, os.path.join(target, "_checkpoints"))
    return read_periods(spark, periods, "station_id", SILENCE_SECS)
