import os

import pytest
from pyspark.sql import functions as F

from conftest import table_dirs
from oracle import assert_same
from tidewater.operators import trips as ops
from tidewater.operators import trips_sql as S
from tidewater.plans import trips

CASES = [
    (trips.validate_trips, S.VALIDATE_TRIPS_SQL),
    (trips.vehicle_trip_time_stats, S.VEHICLE_TRIP_TIME_STATS_SQL),
    (trips.trip_class_split, S.TRIP_CLASS_SPLIT_SQL),
    (trips.partitioned_trip_stats, S.PARTITIONED_TRIP_STATS_SQL),
    (trips.trips_per_class, S.TRIPS_PER_CLASS_SQL),
    (trips.distinct_vehicles, S.DISTINCT_VEHICLES_SQL),
    (trips.distinct_vehicles_per_class, S.DISTINCT_VEHICLES_PER_CLASS_SQL),
    (trips.longest_total_vehicle, S.LONGEST_TOTAL_VEHICLE_SQL),
    (trips.trip_time_stats_by_hour, S.TRIP_TIME_STATS_BY_HOUR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_trip_jobs_match_sql(spark, data_root, job, sql):
    for d in table_dirs(data_root):
        assert_same(job(spark, d), d, sql)


def _trip(spark, rows):
    cols = ", ".join(f"{c} {t}" for c, t in [
        ("medallion", "string"), ("hack_license", "string"), ("vendor_id", "string"),
        ("rate_code", "string"), ("store_and_fwd_flag", "string"),
        ("pickup_datetime", "timestamp_ntz"), ("dropoff_datetime", "timestamp_ntz"),
        ("passenger_count", "int"), ("trip_time_in_secs", "double"), ("trip_distance", "double"),
        ("pickup_longitude", "double"), ("pickup_latitude", "double"),
        ("dropoff_longitude", "double"), ("dropoff_latitude", "double")])
    return spark.createDataFrame(rows, cols)


def test_class_examples(spark):
    import datetime as dt
    t = dt.datetime(2013, 1, 1, 15, 0)
    rows = []
    for pc in [0, 1, 2, 3, 4]:
        rows.append(("M", "H", "V", "1", None, t, t, pc, 60.0, 1.0, -74.0, 40.75, -73.95, 40.8))
    for pc in [0, 1, 2, 3, 4]:
        rows.append(("M", "H", "V", "1", None, t, t, pc, 60.0, 1.0, -74.01, 40.75, -73.95, 40.8))
    rows.append(("M", "H", "V", "1", None, t, t, 1, 60.0, 1.0, float("nan"), 40.75, -73.95, 40.8))
    rows.append(("M", "H", "V", "1", None, t, t, None, 60.0, 1.0, -74.0, 40.75, -73.95, 40.8))
    got = [r.trip_class for r in ops.classify_trips(_trip(spark, rows)).collect()]
    assert got == [5, 3, 4, 4, 5, 2, 0, 1, 1, 2, 0]


def test_class_stats_roll_up_to_vehicle_stats(spark, sf001):
    df = trips.taxi_trips(spark, sf001)
    by_class = ops.trip_time_stats_by_class(df).groupBy("medallion").agg(
        F.min("min_secs").alias("a"), F.max("max_secs").alias("b"), F.sum("total_secs").alias("c"))
    classified = ops.classify_trips(df)
    direct = ops.vehicle_trip_time_stats(classified)
    diff = by_class.join(direct, "medallion", "full").where(
        (F.col("a") != F.col("min_secs")) | (F.col("b") != F.col("max_secs"))
        | (F.abs(F.col("c") - F.col("total_secs")) > 1e-6) | F.col("a").isNull() | F.col("min_secs").isNull())
    assert diff.count() == 0
    n = df.where(F.col("passenger_count").isNotNull()).count()
    assert ops.trips_per_class(df).agg(F.sum("n_trips")).first()[0] == n


def test_valid_and_set_aside_trips_cover_the_input(spark, sf001):
    df = trips.taxi_trips(spark, sf001)
    good, bad = ops.validate_trips(df)
    assert good.count() + bad.count() == df.count()


def test_class_csv_outputs_have_headers(spark, sf001, scratch):
    out = os.path.join(scratch, "classes")
    trips.trip_class_split(spark, sf001, out_path=out)
    folders = sorted(d for d in os.listdir(out) if d.startswith("trip_class="))
    assert folders and all(d.split("=")[1] in "012345" for d in folders)
    for d in folders:
        for f in os.listdir(os.path.join(out, d)):
            if f.startswith("part-"):
                first = open(os.path.join(out, d, f)).readline().strip()
                assert first == ",".join(ops.TRIP_COLUMNS)


def test_report_line_format(spark):
    stats = spark.createDataFrame([("M1", 60.0, 3660.0, 134640.0)],
                                  "medallion string, min_secs double, max_secs double, total_secs double")
    line = stats.select(ops.report_line().alias("l")).first().l
    assert line == "M1\t(60.0, 3660.0) total: 134640.0"


def test_approximate_counts_are_close(spark, sf001):
    df = trips.taxi_trips(spark, sf001)
    exact = ops.distinct_vehicles(df).first()[0]
    approx = ops.approx_distinct_vehicles(df).first()[0]
    assert abs(approx - exact) <= 0.05 * exact


def test_a_time_that_is_no_number_shows_in_every_statistic(spark):
    import datetime as dt
    start = dt.datetime(2013, 1, 1, 5)
    table = spark.createDataFrame([("a", start, 5.0), ("a", start, float("nan")), ("b", start, 5.0)],
                                  "medallion string, pickup_datetime timestamp_ntz, trip_time_in_secs double")
    got = {r.medallion: str((r.min_secs, r.max_secs, r.total_secs)) for r in ops.trip_time_stats_by_hour(table).collect()}
    assert got == {"a": "(nan, nan, nan)", "b": "(5.0, 5.0, 5.0)"}
