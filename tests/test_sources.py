"""Delimited-file scanners: raw files written by the test, read back, compared."""

import os

import pytest
from pyspark.sql import functions as F

from tidewater.plans import trips
from tidewater.sources import lines as L
from tidewater.sources.corpus import corpus_lines, read_text_tree


def _write(path, text, encoding="utf-8"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding=encoding, newline="") as f:
        f.write(text)


def test_trip_csv_round_trip(spark, sf001, scratch):
    out = os.path.join(scratch, "classes")
    classified = trips.trip_class_split(spark, sf001, out_path=out)
    back, bad = L.scan_trips(L.read_text_files(spark, out, glob="*.csv"))
    # rejected lines are the headers and rows with an empty (null) field
    odd = bad.where(~F.col("line").startswith("medallion,") & ~F.col("line").rlike("(^,|,,|,$)"))
    assert odd.count() == 0
    cols = [c for c in classified.columns if c != "trip_class"]
    # empty fields read back as NULL; the six that every trip needs reject their line
    needed = ["passenger_count", "trip_time_in_secs"] + [c for c in cols if c.endswith("itude")]
    full = classified.select(*cols).where(" AND ".join(f"{c} IS NOT NULL" for c in needed))
    assert full.exceptAll(back.select(*cols)).count() == 0
    assert back.select(*cols).exceptAll(full).count() == 0


def test_death_and_name_lines(spark):
    fields = ["x"] * 22
    fields[5], fields[6], fields[8], fields[15], fields[16], fields[19], fields[21] = "6", "F", "51", "M", "3", "1", "Y"
    good_line = ",".join(fields)
    rows = [("d.csv", 1, good_line), ("d.csv", 2, good_line.replace(",51,", ",5x,")),
            ("d.csv", 3, ",".join(fields[:21])), ("d.csv", 4, good_line + ",extra")]
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    good, bad = L.scan_deaths(df)
    assert [r.line_no for r in good.collect()] == [1, 4] and bad.count() == 2
    names = spark.createDataFrame([("n.csv", 1, "id,name,year,gender,state,count"),
                                   ("n.csv", 2, "1,Mary,1946,F,AK,14"), ("n.csv", 3, "2,Ann,19x6,F,AK,5")],
                                  "file_name string, line_no int, line string")
    good, bad = L.scan_baby_names(names)
    assert [tuple(r)[2:] for r in good.collect()] == [(1, "Mary", 1946, "F", "AK", 14)] and bad.count() == 2


def test_fail_mode_stops_on_a_bad_line(spark):
    df = spark.createDataFrame([("n.csv", 1, "1,Mary,1946,F,AK,14"), ("n.csv", 2, "oops")],
                               "file_name string, line_no int, line string")
    good, _ = L.scan_layout(df, L.BABY_NAME_LAYOUT, on_error="fail")
    with pytest.raises(Exception, match="invalid line"):
        good.collect()


def test_ratings_with_regex_separator_last_line_wins(spark, scratch):
    _write(os.path.join(scratch, "r", "a.txt"), "1\t\t5\t\t-2.25\n1\t\t6\t\t3\n1\t\t5\t\t4.5\n")
    _write(os.path.join(scratch, "r", "b.txt"), "2\t7\t1.0\n1\t6\t-1\n")
    lines = L.read_text_files(spark, os.path.join(scratch, "r"))
    got = sorted(tuple(r) for r in L.scan_ratings(lines, sep=r"\t+").collect())
    assert got == [(1, 5, 4.5), (1, 6, -1.0), (2, 7, 1.0)]


def test_text_tree_scan(spark, scratch):
    root = os.path.join(scratch, "library")
    _write(os.path.join(root, "s1", "a", "one.txt"), "é ß\r\nline two\n", encoding="latin-1")
    _write(os.path.join(root, "s2", "b", "two.txt"), "solo")
    files = read_text_tree(spark, root)
    got = sorted((os.path.basename(r.path), r.line_no, r.line) for r in corpus_lines(files).collect())
    assert got == [("one.txt", 1, "é ß"), ("one.txt", 2, "line two"), ("two.txt", 1, "solo")]


def test_union_of_files_by_suffix(spark, scratch):
    folder = os.path.join(scratch, "stations")
    _write(os.path.join(folder, "s1.csv"), "1,2,3,4,5,10.1,56.2,2014-08-01 12:05:00\n")
    _write(os.path.join(folder, "s2.csv"), "1,2,3,4,5,10.1,56.2,2014-08-01 12:05:00\n")
    _write(os.path.join(folder, "s1.csv.bak"), "9,9,9,9,9,10.1,56.2,2014-08-01 12:05:00\n")
    lines = L.read_text_files(spark, folder)
    good, _ = L.scan_pollution(lines)
    assert good.count() == 2  # duplicates kept, the .bak file ignored


def test_one_large_file_is_read_by_several_tasks_in_line_order(spark, scratch):
    path = os.path.join(scratch, "big.txt")
    with open(path, "w", newline="") as f:
        f.write("".join(f"{i}\t\t{i % 7}\t{i}.5" + ("\r\n" if i % 3 else "\n") for i in range(20000)) + "3\t3\t-1.0")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "30000")
    try:
        lines = L.read_text_files(spark, path)
        assert L.read_text_lines(spark, path).select("block").distinct().count() > 5
        rows = sorted((r.line_no, r.line) for r in lines.collect())
        assert [n for n, _ in rows] == list(range(1, 20002))
        assert all(line.startswith(f"{n - 1}\t") for n, line in rows[:-1])
        ratings = {(r.user_id, r.item_id): r.rating for r in L.read_rating_files(spark, path).collect()}
        assert len(ratings) == 20000 and ratings[3, 3] == -1.0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
