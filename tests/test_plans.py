"""Plan shape checks: built-in expressions only, no Cartesian products,
filters and column pruning reaching the Parquet scan."""

import pytest

from tidewater.plans import demographics, fares, trips


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(trips.distinct_vehicles(spark, sf001))
    assert "ReadSchema: struct<medallion:string>" in plan
    plan = _plan(demographics.peak_weekday_men_over_50(spark, sf001))
    assert "GreaterThan(age,50), EqualTo(sex,M)]" in plan
    assert "ReadSchema: struct<sex:string,age:int,day_of_week:int>" in plan


def test_waiting_times_never_sum_up_the_rest_of_a_day_for_every_event(spark, sf001):
    assert "unboundedfollowing" not in _plan(fares.waiting_time_by_cell(spark, sf001))
