"""Archives, URL rules and quality rules on many small made-up rows, against plain statements
of what they return, and the whole pipeline on the small tables."""

import base64
import hashlib
import os
import random
import re

import pytest

import corpus_pipeline
from tidewater.llm.quality import RULES, judge_quality
from tidewater.llm.url_rules import judge_urls
from tidewater.llm.warc import read_archives, write_archives


@pytest.mark.parametrize("least", [0, 5])
def test_archives_of_awkward_payloads(spark, scratch, least):
    # made-up payloads of the bytes that separate records and headers
    rnd = random.Random(least)
    payloads = {i: rnd.choice([None, "", "".join(rnd.choice(["\r", "\n", "\r\n\r\n", "é", "WARC/1.1"]) for _ in range(rnd.randint(1, 6)))])
                for i in range(300)} | {300: "long " * 500_000, 301: "long " * 500_000}
    path = os.path.join(scratch, "archives")
    pages = spark.createDataFrame([(i, f"http://a/{i}", p) for i, p in payloads.items()], "page_id bigint, url string, html string")
    write_archives(pages.repartition(3), path, "2024-01-01T00:00:00Z", min_revisit_bytes=least, records_per_file=40)
    want = {}
    for i, payload in payloads.items():
        data = (payload or "").encode()
        last = max(j for j, other in payloads.items() if (other or "") == (payload or ""))
        revisit = len(data) >= least and last != i
        want[i] = (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if revisit else "response", last if revisit else None)
    assert {r[0]: tuple(r[1:]) for r in read_archives(spark, path).collect()} == want


def test_archives_of_no_pages(spark, scratch):
    path = os.path.join(scratch, "archives")
    write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), path, "2024-01-01T00:00:00Z")
    assert read_archives(spark, path).count() == 0


def test_url_verdicts_of_many_rules(spark):
    rnd = random.Random(2)
    name = lambda: ".".join(rnd.choice("abc") for _ in range(rnd.randint(1, 3)))
    part = lambda: "/" + "".join(rnd.choice("xy/") for _ in range(rnd.randint(0, 3)))
    rules = {(name(), part()): rnd.choice(["allow", "block"]) for _ in range(60)}
    urls = {i: f"http://{name().upper()}{rnd.choice([part(), ''])}{rnd.choice(['', '?x/y', '#y'])}" for i in range(400)}
    table = spark.createDataFrame([(*rule, verdict) for rule, verdict in rules.items()], "host string, path string, verdict string")
    pages = spark.createDataFrame([*urls.items()], "page_id bigint, url string")
    for r in judge_urls(pages, table).collect():
        host, path = re.match("http://([^/?#]*)([^?#]*)", urls[r.page_id]).groups()
        host = host.lower()
        fits = [rule for rule in rules if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])]
        longest = max((len(a + b) for a, b in fits), default=0)
        assert (r.host, r.path) == (host, path)
        assert (r.rule, r.verdict) in ({(a + b, rules[a, b]) for a, b in fits if len(a + b) == longest} or {(None, "allow")})


def plain_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    echoes = sum(a == b for a, b in zip(words, words[1:]))
    n, chars, symbols = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or ""))
    again, base = len(lines) - len(set(lines)), len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    bad = base or 10 * symbols > n or 5 * echoes > n or 2 * again > len(lines) or chars < 2 * n or chars > 15 * n
    return n, chars, symbols, again, len(repeated), base, not bad


def test_quality_of_many_texts(spark):
    rnd = random.Random(3)
    texts = {0: None, 1: "", 2: " \n\t", 3: "word " * 100_000}
    for i in range(4, 400):
        vocabulary = [rnd.choice(["é", "ab", "#x", "word", "y" * 20]) + str(j) * rnd.randint(0, 1) for j in range(rnd.choice([3, 30, 300]))]
        texts[i] = "".join(rnd.choice(vocabulary) + rnd.choice([" ", " ", "  ", "\n", "\t"]) for _ in range(rnd.randint(1, 90)))
    docs = spark.createDataFrame([*texts.items()], "doc_id bigint, text string").repartition(3)
    want = {i: plain_statistics(text) for i, text in texts.items() if i != 3}
    want[3] = (100_000, 400_000, 0, 0, 100_000, True, False)
    full = {r.doc_id: r for r in judge_quality(docs).collect()}
    assert {i: tuple(r)[1:-1] for i, r in full.items()} == want
    assert 20 < sum(r.kept for r in full.values()) < 380
    short = judge_quality(docs, statistics=())
    assert short.columns == ["doc_id", "kept", "rejected_by"]
    assert {r.doc_id: r.kept for r in short.collect()} == {i: r.kept for i, r in full.items()}
    for rule in RULES:
        alone = judge_quality(docs, {rule: RULES[rule]}, statistics=()).where("not kept").collect()
        assert {r.doc_id for r in alone} >= {i for i, r in full.items() if r.rejected_by == rule}


def test_pipeline_on_small_tables(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    docs = {r.doc_id for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id").collect()}
    packed = corpus_pipeline.run(spark, tables).collect()
    kept = [r.doc_id for r in packed]
    assert len(kept) == len(set(kept)) and set(kept) <= docs and len(kept) > len(docs) / 2
    assert all(r.n_tokens <= r.padded_length for r in packed)
