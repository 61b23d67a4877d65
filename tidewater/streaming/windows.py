"""Sliding-window aggregates over event time, for streams and batches alike.

Windows are ``[start, end)``, ``size`` long, starting every ``slide``, aligned to
whole multiples of ``slide`` since the epoch. The watermark delay bounds the
state a stream keeps: a window is appended once the watermark passes its end,
and rows older than the watermark may be dropped.

A bounded input leaves the last windows open when it ends, because no later row moves the
watermark past them. Their values so far are in the state that the stream has saved, and
``read_windows`` takes them from there. Nothing is written for a window before it closes, so
a run that goes on later neither loses nor repeats one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

AGGREGATES: dict[str, Callable[[Column], Column]] = {"min": F.min, "max": F.max}


def utc_instant(wall_time: Column) -> Column:
    """The instant of a wall-clock time read as UTC, whatever the session zone."""
    return F.make_timestamp(F.year(wall_time), F.month(wall_time), F.dayofmonth(wall_time),
                            F.hour(wall_time), F.minute(wall_time), F.second(wall_time), F.lit("UTC"))


def utc_wall_time(instant: Column) -> Column:
    """The UTC wall-clock time of an instant, as ``timestamp_ntz``."""
    return F.expr("timestamp_ntz'1970-01-01 00:00:00'") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), F.unix_seconds(instant).cast("decimal(18,6)"))


def sliding_aggregate(rows: DataFrame, time_col: str, keys: list[str], value: str, how: str,
                      out: str, size_s: int, slide_s: int, watermark_s: int | None) -> DataFrame:
    """``(window_start, window_end, keys…, out)`` with ``out = how(value)`` per window and key."""
    if watermark_s is not None:
        rows = rows.withWatermark(time_col, f"{watermark_s} seconds")
    win = F.window(time_col, f"{size_s} seconds", f"{slide_s} seconds")
    return (rows.groupBy(win.alias("w"), *keys).agg(AGGREGATES[how](value).alias(out))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *keys, out))


def run_sliding_window(stream_rows: DataFrame, time_col: str, keys: list[str], value: str, how: str, out: str,
                       size_s: int, slide_s: int, watermark_s: int, out_path: str, checkpoint: str) -> None:
    """Run the windowed aggregate over the input that is there, and stop.

    Closed windows are appended to ``out_path``, one folder per window end, with a
    checkpoint. Started again with the same paths, it goes on where it stopped.
    """
    windows = sliding_aggregate(stream_rows, time_col, keys, value, how, out, size_s, slide_s, watermark_s)
    # each window end has one writer, so its folder gets one file
    tasks = int(stream_rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_end = windows.withColumn("end_s", F.unix_seconds("window_end")).repartition(tasks, "end_s")
    (by_end.writeStream.format("parquet").outputMode("append").option("path", out_path)
     .option("checkpointLocation", checkpoint).partitionBy("end_s").trigger(availableNow=True).start().awaitTermination())


def open_windows(spark: SparkSession, checkpoint: str, keys: list[str], out: str) -> DataFrame:
    """The windows that a stopped stream has not closed yet, with their values so far."""
    spark.streams  # sets up what the reader of saved states needs
    state = spark.read.format("statestore").load(checkpoint)
    window, value = state.schema["key"].dataType.names[0], state.schema["value"].dataType.names[0]
    names = state.schema["key"].dataType.names[1:]
    return state.select(F.col("key")[window]["start"].alias("window_start"), F.col("key")[window]["end"].alias("window_end"),
                        *[F.col("key")[n].alias(k) for n, k in zip(names, keys)], F.col("value")[value].alias(out))


def read_windows(spark: SparkSession, out_path: str, checkpoint: str, keys: list[str], out: str) -> DataFrame:
    """All windows of ``run_sliding_window``: the closed ones, and those still open."""
    still_open = open_windows(spark, checkpoint, keys, out)
    closed = spark.read.schema(still_open.schema).parquet(out_path).select(still_open.columns)
    return closed.unionByName(still_open)


def run_arrival_window(stream_rows: DataFrame, keys: list[str], value: str, how: str, out: str,
                       size_s: int, slide_s: int, out_path: str, checkpoint: str,
                       available_now: bool = True) -> None:
    """Windows over arrival (processing) time, the classic micro-batch behaviour.

    Rows are stamped with the time their micro-batch runs. Updated windows are
    written per batch; ``read_arrival_windows`` keeps each window's latest value,
    so a replayed batch after a restart changes nothing.
    """
    stamped = stream_rows.withColumn("arrival_time", F.current_timestamp())
    windows = sliding_aggregate(stamped, "arrival_time", keys, value, how, out, size_s, slide_s, size_s)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(out_path)

    writer = (windows.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    writer.start().awaitTermination()


def read_arrival_windows(spark: SparkSession, out_path: str, keys: list[str], out: str) -> DataFrame:
    latest = F.max_by(out, "batch_id").alias(out)
    return (spark.read.parquet(out_path).groupBy("window_start", "window_end", *keys).agg(latest)
            .select("window_start", "window_end", *keys, out))
