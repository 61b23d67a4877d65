"""Results must not depend on the session time zone."""

from oracle import assert_same, duckdb_rows, normalize
from tidewater.operators import fares_sql
from tidewater.plans import fares, streams, streams_sql


def test_results_do_not_depend_on_the_session_zone(spark, sf001):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same(fares.hourly_hotspots(spark, sf001), sf001, fares_sql.HOURLY_HOTSPOTS_SQL)
        ozone = streams.stream_min_ozone(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    _, want = duckdb_rows(sf001, streams_sql.STREAM_MIN_OZONE_SQL)
    assert normalize([tuple(r) for r in ozone]) == normalize(want)
