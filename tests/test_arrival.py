"""Arrival-time windows: every row of one micro-batch shares its arrival time."""

from pyspark.sql import functions as F

from tidewater.plans import streams
from tidewater.sources import lines as L
from tidewater.session import read_table


def test_arrival_windows_hold_each_station_minimum(spark, sf001, scratch):
    got = streams.stream_min_ozone_arrival_time(spark, sf001, out_path=scratch)
    readings, _ = L.scan_pollution(read_table(spark, sf001, "pollution_lines"), keep=())
    lows = {(r.longitude, r.latitude): r.m for r in
            readings.groupBy("longitude", "latitude").agg(F.min("ozone").alias("m")).collect()}
    rows = got.collect()
    assert rows and all(lows[(r.longitude, r.latitude)] == r.min_ozone for r in rows)
    per_station = got.groupBy("longitude", "latitude").count().collect()
    assert {(r.longitude, r.latitude) for r in per_station} == set(lows)
    assert all(r["count"] == 3 for r in per_station)  # a 45 s window sliding by 15 s holds an instant 3 times
