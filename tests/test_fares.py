import os

import pytest
from pyspark.sql import functions as F

from conftest import table_dirs
from oracle import assert_same
from tidewater.functions.grid import cell_x, cell_y
from tidewater.operators import fares as ops
from tidewater.operators import fares_sql as S
from tidewater.plans import fares

CASES = [
    (fares.hourly_hotspots, S.HOURLY_HOTSPOTS_SQL),
    (fares.fare_grid_filter, S.FARE_GRID_FILTER_SQL),
    (fares.hourly_hotspot_report, S.HOURLY_HOTSPOT_REPORT_SQL),
    (fares.fare_filter_audit, S.FARE_FILTER_AUDIT_SQL),
    (fares.hourly_cell_totals, S.HOURLY_CELL_TOTALS_SQL),
    (fares.fare_cells, S.FARE_CELLS_SQL),
    (fares.hourly_top_routes, S.HOURLY_TOP_ROUTES_SQL),
    (fares.scan_fares, S.SCAN_FARES_SQL),
    (fares.fare_reject_reasons, S.FARE_REJECT_REASONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_fare_jobs_match_sql(spark, data_root, job, sql):
    for d in table_dirs(data_root):
        assert_same(job(spark, d), d, sql)


def test_grid_cells_truncate_toward_zero(spark):
    pts = spark.createDataFrame([(41.474937, -74.913585), (40.75, -73.98), (40.75, -74.93),
                                 (40.75, -74.94), (40.75, -73.12), (40.75, -73.11), (0.0, 0.0),
                                 (40.75, float("nan"))], "lat double, lon double")
    got = [(r.x, r.y) for r in pts.select(cell_x(F.col("lon")).alias("x"), cell_y(F.col("lat")).alias("y")).collect()]
    assert got == [(1, 1), (78, 81), (0, 81), (-1, 81), (150, 81), (151, 81), (6258, 4617), (None, 81)]


def _lines(spark, rows):
    return spark.createDataFrame([("f.csv", i + 1, r) for i, r in enumerate(rows)],
                                 "file_name string, line_no int, line string")


def fare(time="2013-01-01 15:11:00", lon=-73.98, lat=40.75, dlon=-73.97, dlat=40.78, total="7.50", extra=""):
    return f"M1,H1,{time},x,x,x,{lon},{lat},{dlon},{dlat},x,x,x,x,x,x,{total}{extra}"


def test_validation_and_filter_rules(spark):
    rows = [
        "medallion,hack_license,pickup_datetime,a,b,c,d,e,f,g,h,i,j,k,l,m,total_amount",  # header
        "",                                         # blank
        "M1,H1,2013-01-01 15:11:00,x",              # short
        fare(extra=",18th"),                        # extra field: valid, kept
        fare(total="0.00"),                         # zero total: valid, rejected
        fare(total="-3.00"),                        # negative total
        fare(lon="NaN"),                            # NaN coordinate: valid, outside
        fare(lon="-"),                              # bad number: invalid
        fare(time="2013-1-01 15:11:00"),            # bad time: invalid
        fare(total="7,50"),                         # the comma adds a field; field 16 reads 7
        fare(lon=-74.93),                           # column 0: kept
        fare(dlon=-74.94),                          # drop-off column -1: rejected
        fare(),                                     # plain good line
        fare(),                                     # repeat counts again
    ]
    audit = ops.fare_filter_audit(_lines(spark, rows)).first()
    kept = sorted(r.line_no for r in ops.fare_grid_filter(_lines(spark, rows)).collect())
    assert kept == [4, 10, 11, 13, 14]
    assert (audit.n_total, audit.n_kept, audit.n_invalid, audit.n_rejected) == (14, 5, 5, 9)


def test_hotspot_ties_go_to_smallest_cell(spark):
    # two cells with two rides each in hour 15; the second has more revenue
    rows = [fare(lon=-73.98, total="5.00"), fare(lon=-73.98, total="5.00"),
            fare(lon=-73.97, total="9.00"), fare(lon=-73.97, total="9.00")]
    hot = ops.hourly_hotspots(_lines(spark, rows)).first()
    assert (hot.hour, hot.busiest_x, hot.n_rides) == (15, 78, 2)
    assert (hot.top_x, str(hot.revenue)) == (79, "18.00")


def test_report_has_one_folder_per_hour(spark, sf001, scratch):
    out = os.path.join(scratch, "report")
    report = fares.hourly_hotspot_report(spark, sf001, out_path=out)
    hours = {r.hour for r in report.select("hour").distinct().collect()}
    folders = [d for d in os.listdir(out) if d.startswith("hour=")]
    assert len(folders) == len(hours)
    text = "".join(open(os.path.join(out, folders[0], f)).read()
                   for f in sorted(os.listdir(os.path.join(out, folders[0]))) if f.startswith("part-"))
    lines = text.splitlines()
    assert len(lines) == 3 and lines[0] == folders[0].split("=")[1]
    assert lines[1].startswith("Cell (") and lines[2].split("-> ")[1].count(".") == 1


def test_reject_reasons_add_up_to_the_audit(spark, sf001):
    reasons = {r.reason: r.n_lines for r in fares.fare_reject_reasons(spark, sf001).collect()}
    audit = fares.fare_filter_audit(spark, sf001).first()
    assert sum(reasons.values()) == audit.n_total
    assert reasons.get("kept", 0) == audit.n_kept
    invalid = sum(reasons.get(r, 0) for r in ("too_few_fields", "bad_pickup_time", "bad_coordinate", "bad_amount"))
    assert invalid == audit.n_invalid
