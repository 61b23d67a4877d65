"""Stores that grow by deliveries, and jobs that reduce events to periods, waits and ages."""

import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import table_dirs
from oracle import assert_same
from tidewater.operators import activity, demographics_sql, fares_sql, phrases
from tidewater.operators.similarity import log_likelihood_ratio
from tidewater.plans import demographics, fares, files, sensors, sensors_sql, streams, streams_sql
from tidewater.session import read_table
from tidewater.sources import hour_log
from tidewater.streaming.periods import read_periods, run_periods


@pytest.mark.parametrize("job,sql", [
    (sensors.ozone_daily_max, sensors_sql.OZONE_DAILY_MAX_SQL),
    (fares.waiting_time_by_cell, fares_sql.WAITING_TIME_BY_CELL_SQL),
    (demographics.age_by_name, demographics_sql.AGE_BY_NAME_SQL),
    (streams.stream_station_uptime, streams_sql.STREAM_STATION_UPTIME_SQL),
], ids=["ozone", "waiting", "ages", "uptime"])
def test_jobs_match_sql(spark, data_root, job, sql):
    for d in table_dirs(data_root):
        assert_same(job(spark, d), d, sql)


def test_active_vehicles_by_day(spark, data_root, scratch):
    for number, tables in enumerate(table_dirs(data_root)):
        trips = read_table(spark, tables, "taxi_trips").withColumn("day", F.to_date("pickup_datetime"))
        seen = {}
        for r in trips.select("day", "medallion").distinct().collect():
            seen.setdefault(r.day, set()).add(r.medallion)
        store, last = os.path.join(scratch, str(number)), max(seen)
        activity.add_trips(trips.where(F.col("day") < last), store)
        before = {r.day: r for r in activity.active_vehicles(spark, store).collect()}
        for _ in range(2):  # the same trips again change nothing
            activity.add_trips(trips.where(F.col("day") == last), store)
            got = {r.day: r for r in activity.active_vehicles(spark, store).collect()}
            assert got.keys() == seen.keys() and all(got[d] == r for d, r in before.items())
            for day, row in got.items():
                for n in activity.SPANS:
                    exact = len(set().union(*(v for d, v in seen.items() if 0 <= (day - d).days < n)))
                    assert abs(row[f"active_{n}"] - exact) <= max(1, 0.05 * exact)


def _files(log):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns
            for d, _, names in os.walk(os.path.join(log, "rows")) for f in names if f.endswith(".parquet")}


def test_deliveries_rewrite_only_their_hours(spark, scratch):
    log, order = os.path.join(scratch, "log"), ["t", "k"]
    first = spark.createDataFrame([(h * 3600 + i, i) for h in range(5) for i in range(3)] + [(0, 0)], "t bigint, k int")
    second = spark.createDataFrame([(3600 * 4 + 1, 7), (3600 * 9, 1), (3600 * 4, 0)], "t bigint, k int")
    hour_log.write_log(first, log, "t", order)
    stored = _files(log)
    hours = {r.hour_start // 3600: tuple(r)[1:] for r in hour_log.add_to_log(second, log, "t", order).collect()}
    assert hours == {0: (4, 4, False), 1: (3, 3, False), 2: (3, 3, False), 3: (3, 3, False), 4: (3, 5, True), 9: (0, 1, True)}
    after = _files(log)
    assert {f: after.get(f) for f in stored} == stored
    assert {int(re.search(r"hour_start=(\d+)", f)[1]) // 3600 for f in after.keys() - stored.keys()} == {4, 9}
    whole = [tuple(r) for r in hour_log.read_log(spark, log, first.schema, order).collect()]
    assert whole == sorted(tuple(r) for r in first.unionByName(second).collect())
    # a delivery without rows changes nothing
    again = hour_log.add_to_log(second.limit(0), log, "t", order).collect()
    assert {(r.n_before == r.n_after, r.rewritten) for r in again} == {(True, False)}
    assert _files(log) == after


def test_late_lines_join_periods_and_restarts_repeat_nothing(spark, scratch):
    src, out, saved = (os.path.join(scratch, x) for x in ("src", "out", "saved"))

    def deliver(rows):
        spark.createDataFrame(rows, "station_id int, epoch_time bigint").coalesce(1).write.mode("append").parquet(src)
        for _ in range(2):
            stream = spark.readStream.schema("station_id int, epoch_time bigint").parquet(src)
            run_periods(stream, "station_id", "epoch_time", 120, out, saved)
        return sorted(tuple(r) for r in read_periods(spark, out, "station_id", 120).collect())

    columns = ["station_id", "period_start", "period_end", "n_readings", "silence_secs"]
    assert deliver([(1, 3500), (1, 3590), (1, 3800), (2, 0)]) == [(1, 3500, 3590, 2, 210), (1, 3800, 3800, 1, None), (2, 0, 0, 1, None)]
    assert deliver([(1, 3700), (1, 3700), (1, 100)]) == [(1, 100, 100, 1, 3400), (1, 3500, 3800, 5, None), (2, 0, 0, 1, None)]
    assert read_periods(spark, out, "station_id", 120).columns == columns


def test_phrases_by_counting(spark, sf001):
    lines = [r.line for r in files.corpus_lines(spark, sf001).select("line").collect()]
    stops, pairs = set(phrases.STOP_WORDS), Counter()
    for line in lines:
        words = re.findall(r"[^\W]+(?:['.][^\W]+)*", line.lower())
        pairs.update((a, b) for a, b in zip(words, words[1:]) if a not in stops and b not in stops)
    first, second, total = Counter(), Counter(), sum(pairs.values())
    for (a, b), n in pairs.items():
        first[a] += n
        second[b] += n
    rows = [(a, b, n, float(n), float(first[a] - n), float(second[b] - n), float(total - first[a] - second[b] + n))
            for (a, b), n in pairs.items() if n >= 2]
    table = spark.createDataFrame(rows, "a string, b string, n bigint, k11 double, k12 double, k21 double, k22 double")
    want = table.where("k11 * k22 > k12 * k21").select(
        "a", "b", "n", log_likelihood_ratio(*[F.col(k) for k in ("k11", "k12", "k21", "k22")]).alias("llr")).where("llr >= 10.83")
    got = files.corpus_phrases(spark, sf001)
    assert got.columns == ["first_term", "second_term", "n_pairs", "llr"]
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())
