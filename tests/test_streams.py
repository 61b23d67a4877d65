import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from conftest import table_dirs
from oracle import assert_same
from tidewater.plans import streams
from tidewater.plans import streams_sql as S
from tidewater.sources import lines as L
from tidewater.streaming.ingest import start_ingest
from tidewater.streaming.sources import line_stream
from tidewater.streaming.windows import read_windows, run_sliding_window, sliding_aggregate


@pytest.mark.parametrize("job,sql", [
    (streams.stream_pollution_ingest, S.STREAM_POLLUTION_INGEST_SQL),
    (streams.stream_sensor_ingest, S.STREAM_SENSOR_INGEST_SQL),
    (streams.stream_min_ozone, S.STREAM_MIN_OZONE_SQL),
    (streams.stream_max_solar_current, S.STREAM_MAX_SOLAR_CURRENT_SQL),
], ids=["pollution_ingest", "sensor_ingest", "min_ozone", "max_solar_current"])
def test_streams_equal_batch(spark, data_root, job, sql):
    for d in table_dirs(data_root):
        assert_same(job(spark, d), d, sql)


def _write_lines(spark, folder, rows):
    """Add one Parquet file of made-up telemetry lines to a stream's source folder."""
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    df.coalesce(1).write.mode("append").parquet(folder)


def _sensor(station, epoch, solar, seq=1):
    t = dt.datetime.fromtimestamp(epoch, dt.timezone.utc)
    return (f"{station} {t.year} {t.month} {t.day} {t.hour} {t.minute} {t.second} {epoch} {seq} "
            f"0.0 30.0 1.5 15.0 868.0 3.3 4.1 {solar} 12.0 NaN")


def test_ingest_restart_loses_and_repeats_nothing(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, x) for x in ("src", "out", "ckpt"))
    base = 1704067200
    first = [("a.txt", i + 1, _sensor(100, base + i, 1.0)) for i in range(5)] + [("a.txt", 6, "bad line")]
    second = [("b.txt", i + 1, _sensor(101, base + i, 2.0)) for i in range(4)] + [("b.log", 1, _sensor(1, base, 1.0))]
    _write_lines(spark, src, first)
    for q in start_ingest(line_stream(spark, src, max_files_per_trigger=1), L.scan_sensor, out, ckpt):
        q.awaitTermination()
    _write_lines(spark, src, second)
    for _ in range(2):  # a second restart with nothing new must add nothing
        for q in start_ingest(line_stream(spark, src, max_files_per_trigger=1), L.scan_sensor, out, ckpt):
            q.awaitTermination()
    rows = spark.read.parquet(os.path.join(out, "records")).select("file_name", "line_no").collect()
    assert sorted(tuple(r) for r in rows) == [("a.txt", i) for i in range(1, 6)] + [("b.txt", i) for i in range(1, 5)]
    assert spark.read.parquet(os.path.join(out, "rejects")).count() == 1


def _readings(spark, rows):
    df = spark.createDataFrame(rows, "station_id int, epoch_time bigint, solar_current double")
    return df.withColumn("event_time", F.timestamp_seconds("epoch_time"))


def test_sliding_maximum_example(spark):
    minute = 1704067200
    df = _readings(spark, [(7, minute + 5, 9.0), (7, minute + 25, 4.0)])
    got = sliding_aggregate(df, "event_time", ["station_id"], "solar_current", "max", "m", 60, 10, None)
    by_start = {int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp()) - minute: r.m for r in got.collect()}
    assert by_start == {-50: 9.0, -40: 9.0, -30: 9.0, -20: 9.0, -10: 9.0, 0: 9.0, 10: 4.0, 20: 4.0}


def test_windows_go_on_after_a_stop(spark, scratch):
    src, out, saved = (os.path.join(scratch, name) for name in ("src", "out", "saved"))
    base = 1704067200
    rows1 = [("s.txt", i + 1, _sensor(100, base + 7 * i, float(i % 5), i)) for i in range(40)]
    rows2 = [("s.txt", 100 + i, _sensor(100, base + 280 + 7 * i, float(i % 3), 100 + i)) for i in range(40)]
    late = [("s.txt", 999, _sensor(100, base + 3, 50.0, 999))]  # far behind the watermark

    def rows_of(lines):
        readings, _ = L.scan_sensor(lines, keep=())
        return readings.withColumn("event_time", F.timestamp_seconds("epoch_time"))

    def run():
        run_sliding_window(rows_of(line_stream(spark, src)), "event_time", ["station_id"], "solar_current", "max", "m", 60, 10, 60, out, saved)
        return sorted(map(tuple, read_windows(spark, out, saved, ["station_id"], "m").collect()))

    def exact():
        rows = rows_of(spark.read.parquet(src)).where("seq_number <> 999")
        return sorted(map(tuple, sliding_aggregate(rows, "event_time", ["station_id"], "solar_current", "max", "m", 60, 10, None).collect()))

    _write_lines(spark, src, rows1)
    assert run() == exact()
    assert run() == exact()  # nothing new: every window once, open ones too
    _write_lines(spark, src, rows2)
    assert run() == exact()
    _write_lines(spark, src, late)
    assert run() == exact()


def test_windows_of_a_table_without_valid_lines(spark, scratch):
    _write_lines(spark, os.path.join(scratch, "sensor_lines.parquet"), [("s.txt", 1, "bad line")])
    found = streams.stream_max_solar_current(spark, scratch)
    assert found.columns == ["window_start", "window_end", "station_id", "max_solar_current"] and found.count() == 0


def test_row_on_a_window_start_belongs_to_that_window(spark):
    minute = 1704067200
    df = _readings(spark, [(7, minute + 10, 3.0)])
    got = sliding_aggregate(df, "event_time", ["station_id"], "solar_current", "max", "m", 60, 10, None)
    starts = sorted(int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp()) - minute for r in got.collect())
    assert starts == [-40, -30, -20, -10, 0, 10]


def test_ingest_from_raw_text_files(spark, scratch):
    from tidewater.streaming.sources import text_file_stream
    src, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    os.makedirs(src)
    # made-up air-quality files: a header, good lines, a bad line, a stale copy
    with open(os.path.join(src, "station_1.csv"), "w") as f:
        f.write("ozone,particullate_matter,carbon_monoxide,sulfure_dioxide,nitrogen_dioxide,longitude,latitude,timestamp\r\n"
                "1,2,3,4,5,10.1,56.2,2014-08-01 12:05:00\r\n"
                "x1,2,3,4,5,10.1,56.2,2014-08-01 12:06:00\r\n"
                "7,2,3,4,5,10.1,56.2,2014-08-01 00:00:00")
    with open(os.path.join(src, "station_1.csv.bak"), "w") as f:
        f.write("9,9,9,9,9,10.1,56.2,2014-08-01 12:05:00\n")
    for q in start_ingest(text_file_stream(spark, src), L.scan_pollution, out, os.path.join(out, "_ck")):
        q.awaitTermination()
    rows = spark.read.parquet(os.path.join(out, "records")).select("line_no", "ozone").collect()
    assert sorted(tuple(r) for r in rows) == [(2, 1), (4, 7)]
    assert spark.read.parquet(os.path.join(out, "rejects")).count() == 2


def test_a_table_of_several_files_is_streamed_whole(spark, sf001, scratch):
    table = spark.read.parquet(os.path.join(sf001, "pollution_lines.parquet"))
    table.repartition(3).write.parquet(os.path.join(scratch, "pollution_lines.parquet"))
    assert streams.stream_pollution_ingest(spark, scratch).count() == streams.stream_pollution_ingest(spark, sf001).count() > 0
