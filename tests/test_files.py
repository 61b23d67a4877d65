import os
import re

import pyarrow.parquet as pq
import pytest

from conftest import table_dirs
from oracle import assert_same
from tidewater.functions.parse import typed_value
from tidewater.plans import files, sensors
from tidewater.plans import sensors_sql as S
from tidewater.session import read_table
from tidewater.sources import lines as L
from tidewater.sources.blocks import read_text_blocks, write_text_blocks
from tidewater.sources.corpus import corpus_lines, corpus_stats, corpus_stats_by_shelf
from tidewater.sources.seqfile import read_sequence_file, write_sequence_file

CASES = [
    (sensors.pollution_merge, S.POLLUTION_MERGE_SQL),
    (sensors.sensor_log_merge, S.SENSOR_LOG_MERGE_SQL),
    (sensors.line_validation_audit, S.LINE_VALIDATION_AUDIT_SQL),
    (sensors.sensor_value_roundtrip, S.SENSOR_VALUE_ROUNDTRIP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_line_jobs_match_sql(spark, data_root, job, sql):
    for d in table_dirs(data_root):
        assert_same(job(spark, d), d, sql)


def _lines(spark, name, rows):
    return spark.createDataFrame([(name, i + 1, r) for i, r in enumerate(rows)],
                                 "file_name string, line_no int, line string")


def test_pollution_layout_edge_cases(spark):
    rows = ["ozone,particullate_matter,carbon_monoxide,sulfure_dioxide,nitrogen_dioxide,longitude,latitude,timestamp",
            "1,2,3,4,5,10.1,56.2,2014-08-01 12:05:00",     # just after noon
            "1,2,3,4,5,10.1,56.2,2014-08-01 00:00:00",     # midnight
            "1,n/a,3,4,5,10.1,56.2,2014-08-01 12:05:00",
            "1,2,3,4,5,10.1,56.2",
            "x1,2,3,4,5,10.1,56.2,2014-08-01 12:05:00",
            "1,2,3,4,5,10.1,56.2,2014-08-01 12:05:00,9"]
    good, bad = L.scan_pollution(_lines(spark, "s.csv", rows))
    times = sorted(str(r.timestamp) for r in good.collect())
    assert times == ["2014-08-01 00:00:00", "2014-08-01 12:05:00"]
    assert bad.count() == 5
    other, _ = L.scan_pollution(_lines(spark, "s.csv.bak", rows))
    assert other.count() == 0


def test_sensor_layout_edge_cases(spark):
    good_line = "100 2024 1 1 0 0 0 1704067200 1 0.0 30.0 1.5 15.0 868.0 3.3 4.1 99.5 12.0 NaN"
    rows = [good_line, good_line.replace(" 1 0.0", "  1 0.0"), good_line.replace(" ", "\t", 1),
            good_line.rsplit(" ", 1)[0], good_line.replace("99.5", "9x")]
    good, bad = L.scan_sensor(_lines(spark, "t.txt", rows))
    assert good.count() == 1 and bad.count() == 4


def test_merged_files_read_back_in_order(spark, sf001, scratch):
    out = os.path.join(scratch, "pollution")
    merged = sensors.pollution_merge(spark, sf001, out_path=out)
    text = []
    for f in sorted(os.listdir(out)):
        if f.startswith("part-"):
            text += [ln for ln in open(os.path.join(out, f)).read().splitlines() if not ln.startswith("ozone")]
    assert len(text) == merged.count()
    stamps = [ln.split(",")[7] for ln in text]
    assert stamps == sorted(stamps) and re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", stamps[0])
    out2 = os.path.join(scratch, "sensor")
    readback = sensors.sensor_log_merge(spark, sf001, out_path=out2, sep=";")
    assert readback.count() == L.scan_sensor(read_table(spark, sf001, "sensor_lines"))[0].count()


def test_sequence_file_round_trip_is_bit_identical(spark, scratch):
    vals = [(1, 0.1), (1, 0.1), (2, 99.99999), (3, 1e-7)]
    df = spark.createDataFrame(vals, "sensor_id int, reading float")
    path = os.path.join(scratch, "seq")
    write_sequence_file(df, path)
    back = sorted(tuple(r) for r in read_sequence_file(spark, path).collect())
    assert back == sorted(tuple(r) for r in df.collect())


def _expected_lines(rows):
    out = []
    for r in rows:
        if r["content"] is None or r["content"] == b"":
            continue
        s = re.sub(r"(\r\n|\r|\n)\Z", "", r["content"].decode("latin-1"))
        out += [(r["path"], i + 1, x) for i, x in enumerate(re.split(r"\r\n|\r|\n", s))]
    return sorted(out)


def test_corpus_lines_match_plain_python(spark, data_root):
    for d in table_dirs(data_root):
        rows = pq.read_table(os.path.join(d, "corpus_files.parquet")).to_pylist()
        assert sorted(tuple(r) for r in files.corpus_lines(spark, d).collect()) == _expected_lines(rows)


def test_corpus_edge_cases_and_latin1_output(spark, scratch):
    rows = [("b/one.txt", "é ß\r\nsecond\rthird\n".encode("latin-1")),
            ("a/empty.txt", b""), ("c/blank.txt", b"\n\n"), ("d/noend.txt", b"last"),
            ("e/broken.txt", None)]
    df = spark.createDataFrame(rows, "path string, content binary")
    got = sorted(tuple(r) for r in corpus_lines(df).collect())
    assert got == _expected_lines([{"path": p, "content": c} for p, c in rows])
    stats = corpus_stats(df).first()
    assert (stats.n_files, stats.n_lines, stats.n_unreadable) == (4, 6, 1)
    out = os.path.join(scratch, "corpus")
    files.merge_corpus(df, out, out + "-bad")
    data = b"".join(open(os.path.join(out, f), "rb").read() for f in sorted(os.listdir(out)) if f.startswith("part-"))
    assert data.decode("latin-1").splitlines() == ["é ß", "second", "third", "", "", "last"]


def test_text_blocks_round_trip(spark, data_root):
    for d in table_dirs(data_root):
        rows = pq.read_table(os.path.join(d, "item_texts.parquet")).to_pylist()
        want = sorted((r["item_id"], re.sub(r"[\r\n]+", " ", r["text"])) for r in rows)
        assert sorted(tuple(r) for r in files.text_blocks_roundtrip(spark, d).collect()) == want


def test_text_blocks_keep_last_block_without_blank_line(spark, scratch):
    path = os.path.join(scratch, "blocks.txt")
    with open(path, "w") as f:
        f.write("1:\nfirst line\nsecond\n\n22#\nlast block")
    from tidewater.sources.blocks import read_text_blocks
    got = sorted(tuple(r) for r in read_text_blocks(spark, path).collect())
    assert got == [(1, "first line second"), (22, "last block")]


def test_block_file_parts_are_each_well_formed(spark, sf001, scratch):
    from tidewater.sources.blocks import read_text_blocks, write_text_blocks
    items = read_table(spark, sf001, "item_texts")
    path = os.path.join(scratch, "blocks")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_text_blocks(items, path)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    parts = [f for f in sorted(os.listdir(path)) if f.startswith("part-")]
    assert len(parts) > 1
    ids = []
    for f in parts:
        text = open(os.path.join(path, f), encoding="utf-8").read()
        if not text:
            continue
        assert not text.startswith("\n") and not text.endswith("\n\n")
        ids += [int(b.split("\n", 1)[0][:-1]) for b in text.rstrip("\n").split("\n\n")]
    assert ids == sorted(ids) and len(ids) == items.count()
    back = sorted(tuple(r) for r in read_text_blocks(spark, path).collect())
    want = sorted((r.item_id, re.sub(r"[\r\n]+", " ", r.text)) for r in items.collect())
    assert back == want


def test_corpus_counts_match_plain_python(spark, data_root, scratch):
    for d in table_dirs(data_root):
        rows = pq.read_table(os.path.join(d, "corpus_files.parquet")).to_pylist()
        got = files.corpus_merge(spark, d, out_path=os.path.join(scratch, os.path.basename(d))).first()
        readable = [r for r in rows if r["content"] is not None]
        assert (got.n_files, got.n_lines, got.n_unreadable) == (
            len(readable), len(_expected_lines(rows)), len(rows) - len(readable))


def test_shelf_statistics(spark):
    rows = [("library/a/x/1.txt", b"one\r\ntwo"), ("library/a/2.txt", b""), ("library/b/y/3.txt", None), ("library/4.txt", b"\n")]
    df = spark.createDataFrame(rows, "path string, content binary")
    got = {tuple(r) for r in corpus_stats_by_shelf(df).collect()}
    assert got == {("a", 2, 2, 0), ("b", 0, 0, 1), ("", 1, 1, 0)}


def test_blocks_keep_breaks_at_either_end(spark, scratch):
    rows = [(1, "\n\nfirst"), (2, "last\r\n"), (3, ""), (4, "\n"), (5, "a\n\nb")]
    path = os.path.join(scratch, "blocks")
    write_text_blocks(spark.createDataFrame(rows, "item_id bigint, text string"), path)
    got = {r.item_id: r.text for r in read_text_blocks(spark, path).collect()}
    assert got == {1: " first", 2: "last ", 3: "", 4: " ", 5: "a b"}


@pytest.mark.parametrize("raw,ok", [("1.5", True), ("-.5e3", True), ("NaN", True), ("1.5d", False), ("0x1p3", False),
                                    (" 1.5", False), ("1.5\t", False), ("1.5\r", False), ("", False)])
def test_doubles_are_parsed_strictly(spark, raw, ok):
    df = spark.createDataFrame([(raw,)], "raw string")
    assert (df.select(typed_value(df.raw, "double")).first()[0] is not None) == ok
