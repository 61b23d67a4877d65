"""Fare jobs over the ``fare_lines`` table: grid filter, audit, cells and hot spots.

Each function takes a session and the folder holding the tables, runs the job
(writing its outputs below the shared work folder where the job has any) and
returns its result DataFrame.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import fares as ops
from tidewater.operators import waiting
from tidewater.session import fresh_output, materialize, read_table
from tidewater.sources.sinks import WRITE_MODE, write_text

log = logging.getLogger(__name__)


def fare_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fare_lines")


def scan_fares(spark: SparkSession, tables_dir: str, rejects_path: str | None = None,
               mode: str = WRITE_MODE) -> DataFrame:
    """Typed fare records; failing lines are written aside with their file and line."""
    good, bad = ops.scan_fares(fare_lines(spark, tables_dir))
    bad.write.mode(mode).parquet(rejects_path or fresh_output(spark, "fare-rejects"))
    return good


def fare_grid_filter(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                     mode: str = WRITE_MODE) -> DataFrame:
    """Kept fare lines; also written unchanged as text (map-only, no shuffle)."""
    kept = ops.fare_grid_filter(fare_lines(spark, tables_dir))
    write_text(kept, "line", out_path or fresh_output(spark, "fare-grid-filter"), mode=mode)
    return kept


def fare_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.fare_filter_audit(fare_lines(spark, tables_dir))


def fare_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.fare_cells(fare_lines(spark, tables_dir))


def hourly_cell_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.hourly_cell_totals(fare_lines(spark, tables_dir))


def hourly_top_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most travelled routes between grid cells per pickup hour of day."""
    return ops.hourly_top_routes(fare_lines(spark, tables_dir))


def hourly_hotspots(spark: SparkSession, tables_dir: str, log_path: str | None = None,
                    mode: str = WRITE_MODE) -> DataFrame:
    """Busiest and top-earning pickup cell per hour of day.

    Lines whose pickup time does not parse are logged to ``log_path``.
    """
    lines = fare_lines(spark, tables_dir)
    target = log_path or fresh_output(spark, "fare-bad-times")
    ops.unparsable_pickup_lines(lines).write.mode(mode).parquet(target)
    log.info("fare lines with an unparsable pickup time logged to %s", target)
    return ops.hourly_hotspots(lines)


def hourly_hotspot_report(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                          mode: str = WRITE_MODE) -> DataFrame:
    """Three report lines per hour, written to one output folder per hour.

    The report (three rows per hour) is stored once, so writing it and
    returning it do not scan the fare lines twice.
    """
    report = materialize(ops.hotspot_report_lines(ops.hourly_hotspots(fare_lines(spark, tables_dir))),
                         "hotspot-report")
    target = out_path or fresh_output(spark, "hotspot-report")
    (report.repartition("hour").sortWithinPartitions("hour", "line_no")
     .select("hour", "text").write.mode(mode).partitionBy("hour").text(target))
    return report


def fare_reject_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fare lines per outcome: the first rule each fails, or kept."""
    return ops.fare_reject_reasons(fare_lines(spark, tables_dir))


def waiting_time_by_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long taxis wait for their next fare, per hour of day and drop-off cell."""
    return waiting.waiting_time_by_cell(fare_lines(spark, tables_dir))
