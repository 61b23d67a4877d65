"""Sensor jobs: merging station files, auditing line validity, binary round trips."""

from __future__ import annotations

import dataclasses
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.parse import parse_lines
from tidewater.operators import ozone
from tidewater.session import fresh_output, read_table
from tidewater.sources import lines as L
from tidewater.sources.seqfile import read_sequence_file, sensor_mean, write_sequence_file
from tidewater.sources.sinks import write_csv

POLLUTION_ORDER = ["timestamp", "longitude", "latitude", "ozone", "particullate_matter",
                   "carbon_monoxide", "sulfure_dioxide", "nitrogen_dioxide"]
SENSOR_ORDER = ["epoch_time", "station_id", "seq_number"]


def _read_back(spark: SparkSession, path: str, layout: L.Layout) -> DataFrame:
    """Parse written delimited files with the same layout; headers fail validation."""
    raw = spark.read.text(path).withColumnRenamed("value", "line")
    good, _ = L.scan_layout(raw, layout, keep=())
    return good


def merge_pollution(lines: DataFrame, out_path: str) -> DataFrame:
    """Valid readings of all ``*.csv`` station files, written as one time-ordered CSV.

    The global sort range-partitions the rows, so the part files read in name
    order give the whole data set in time order; the header repeats the source
    layout so the output reads back with the same parser.
    """
    readings, _ = L.scan_pollution(lines, keep=())
    write_csv(readings.orderBy(*POLLUTION_ORDER), out_path, header=True)
    return readings


def merge_sensor_logs(lines: DataFrame, out_path: str, sep: str = " ") -> DataFrame:
    """Valid telemetry of all ``*.txt`` station files, written in epoch-time order."""
    readings, _ = L.scan_sensor(lines, keep=())
    write_csv(readings.orderBy(*SENSOR_ORDER), out_path, header=False, sep=sep)
    return readings


def pollution_merge(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    target = out_path or fresh_output(spark, "pollution-merge")
    merge_pollution(read_table(spark, tables_dir, "pollution_lines"), target)
    return _read_back(spark, target, L.POLLUTION_LAYOUT).orderBy(*POLLUTION_ORDER)


def sensor_log_merge(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                     sep: str = " ") -> DataFrame:
    target = out_path or fresh_output(spark, "sensor-merge")
    merge_sensor_logs(read_table(spark, tables_dir, "sensor_lines"), target, sep)
    layout = dataclasses.replace(L.SENSOR_LAYOUT, sep=re.escape(sep))
    return _read_back(spark, target, layout).orderBy(*SENSOR_ORDER)


def validation_audit(pollution_lines: DataFrame, sensor_lines: DataFrame) -> DataFrame:
    """Lines, valid lines and scope per (source, file)."""
    def audit(lines: DataFrame, source: str, layout: L.Layout, suffix: str) -> DataFrame:
        parsed = parse_lines(lines, layout, keep=("file_name",))
        return (parsed.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_lines"),
                                                F.count_if("valid").alias("n_valid"))
                .select(F.lit(source).alias("source"), "file_name",
                        L.in_scope(F.col("file_name"), suffix).alias("in_scope"), "n_lines", "n_valid",
                        (F.col("n_lines") - F.col("n_valid")).alias("n_invalid")))
    return (audit(pollution_lines, "pollution", L.POLLUTION_LAYOUT, L.POLLUTION_SUFFIX)
            .unionByName(audit(sensor_lines, "sensor", L.SENSOR_LAYOUT, L.SENSOR_SUFFIX)))


def line_validation_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation_audit(read_table(spark, tables_dir, "pollution_lines"),
                            read_table(spark, tables_dir, "sensor_lines"))


def sensor_value_roundtrip(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write readings as a binary key/value file, read it back, mean per sensor."""
    target = out_path or fresh_output(spark, "sensor-values")
    write_sequence_file(read_table(spark, tables_dir, "sensor_values"), target)
    return sensor_mean(read_sequence_file(spark, target))


def ozone_daily_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's highest 8-hour mean ozone level per day."""
    readings, _ = L.scan_pollution(read_table(spark, tables_dir, "pollution_lines"), keep=())
    return ozone.ozone_daily_max(readings)
