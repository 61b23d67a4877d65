"""Seeded fuzzing of the fare-line rules against a plain-Python statement."""

import datetime as dt
import math
import random
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from tidewater.operators import fares as ops

TIMES = ["2013-01-01 15:11:00", "2013-12-31 23:59:59", "2013-1-01 10:00:00", "2013-13-01 10:00:00",
         "2013-02-30 10:00:00", "2013-01-01 24:00:00", "", "NA", "2013-01-01T15:11:00"]
LONGITUDES = ["-73.98", "-73.97", "-74.93", "-74.94", "-73.12", "-73.11", "-74.913585", "0", "NaN", "",
              "NA", "12.3.4", "-", " -73.96", "-7.395e1"]
LATITUDES = ["40.75", "40.76", "40.8", "41.474937", "39.9", "0", "NaN", "", "NA", " 40.77", "4.075e1"]
AMOUNTS = ["7.50", "0.00", "-3.00", "NA", "", "7", "12.345", "1e2", "0.01"]


def _make_line(rnd):
    fields = ["M1", "H1", rnd.choice(TIMES), "x", "x", "x"]
    fields += [rnd.choice(LONGITUDES), rnd.choice(LATITUDES), rnd.choice(LONGITUDES), rnd.choice(LATITUDES)]
    fields += ["x"] * 6 + [rnd.choice(AMOUNTS)]
    cut = rnd.random()
    if cut < 0.1:
        fields = fields[: rnd.randint(0, 16)]       # too short
    elif cut < 0.2:
        fields.append("extra")                      # an 18th field
    return ",".join(fields)


def _num(s):
    if s != s.strip():
        return None  # fields are not trimmed
    try:
        return float(s)
    except ValueError:
        return None


def _time_ok(s):
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", s):
        return False
    try:
        dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
        return True
    except ValueError:
        return False


def _amount(s):
    try:
        return Decimal(s).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except (InvalidOperation, ValueError):
        return None


def _cell(v, origin, size, sign):
    if v is None or math.isnan(v) or math.isinf(v):
        return None
    return int((v - origin) / size + 1) if sign > 0 else int((origin - v) / size + 1)


def _expected(line):
    f = line.split(",")
    if len(f) < 17:
        return False, False
    coords = [_num(x) for x in f[6:10]]
    amount = _amount(f[16]) if f[16] else None
    valid = _time_ok(f[2]) and all(c is not None for c in coords) and amount is not None
    if not valid:
        return False, False
    cells = [_cell(coords[0], -74.913585, 0.011972, 1), _cell(coords[1], 41.474937, 0.008983112, -1),
             _cell(coords[2], -74.913585, 0.011972, 1), _cell(coords[3], 41.474937, 0.008983112, -1)]
    inside = all(c is not None and 0 <= c <= 150 for c in cells)
    return True, inside and amount > 0


def test_fare_rules_on_fuzzed_lines(spark):
    rnd = random.Random(20240601)
    lines = [_make_line(rnd) for _ in range(600)]
    df = spark.createDataFrame([("f.csv", i + 1, x) for i, x in enumerate(lines)],
                               "file_name string, line_no int, line string")
    got = {r.line_no: (r.valid, r.kept) for r in ops.flag_kept(df).select("line_no", "valid", "kept").collect()}
    for i, line in enumerate(lines):
        assert got[i + 1] == _expected(line), line
    assert 0 < sum(k for _, k in got.values()) < len(lines)


def _py_lines(text):
    if text == "":
        return []
    return re.split(r"\r\n|\r|\n", re.sub(r"(\r\n|\r|\n)\Z", "", text))


def test_line_splitting_rules_agree(spark):
    from pyspark.sql import functions as F

    from tidewater.sources.corpus import count_lines, joined_lines, split_lines
    rnd = random.Random(77)
    alphabet = ["a", "é", " ", "\r", "\n", "\r\n", "\x85", "ß"]
    texts = ["", "\n", "\r", "\r\n", "a", "a\n", "\n\n"]
    texts += ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(1, 12))) for _ in range(400)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: (r.lines, r.n, r.joined) for r in df.select(
        "i", split_lines(F.col("t")).alias("lines"), count_lines(F.col("t")).alias("n"),
        joined_lines(F.col("t")).alias("joined")).collect()}
    for i, t in enumerate(texts):
        want = _py_lines(t)
        lines, n, joined = got[i]
        assert list(lines) == want and n == len(want), repr(t)
        if want:
            assert joined == "\n".join(want), repr(t)
