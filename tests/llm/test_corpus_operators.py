"""Corpus operators on small made-up texts, against brute-force statements of their rules."""

import base64
import glob
import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.count_tree import fine_counts, group_counts, may_reach, near_pairs, shared_at_most
from tidewater.llm.decontaminate import drop_contaminated, find_items
from tidewater.llm.line_dedup import drop_common_lines
from tidewater.llm.near_duplicates import drop_near_duplicates, read_counts, similar_groups, stored_counts
from tidewater.llm.packing import best_boundaries, pack_documents
from tidewater.llm.quality import judge_quality
from tidewater.llm.queries import default_tokenizer
from tidewater.llm.substring_dedup import drop_repeated_passages
from tidewater.llm.tokens import read_tokens, token_checksums, token_index, write_token_files
from tidewater.llm.toxicity import drop_toxic, fit, score_texts
from tidewater.llm.url_rules import judge_urls
from tidewater.llm.warc import read_archives, write_archives

#: Columns that operators use as names inside; they must pass through unharmed.
SCHEMA = "doc_id bigint, text string, id string, row int, n_lines int"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def corpus():
    """Made-up texts: prose, near and exact copies, shared passages and lines, odd rows."""
    rnd = random.Random(7)
    prose = lambda n: " ".join(rnd.choice(["Ab", "cd.", "É", "ef,", "gh", "ij"]) + rnd.choice("abcdefghij") * rnd.randint(1, 3) for _ in range(n))
    texts = [None, "", " \n\t ", "one", "One two", "a\n\n  A \nb", "x" * 5000]
    passage, line = prose(40), "All Rights reserved"
    for i in range(14):
        base = prose(60)
        words = base.split()
        words[rnd.randrange(60)] = "changed"
        texts += [base, base, " ".join(words), f"{prose(30)} {passage}\n{line}\n{prose(5)}", f"{base}\n {line.upper()} "]
    return [(i, t, "x", i, None) for i, t in enumerate(texts)] + [(None, "no id", None, None, None)]


@pytest.fixture(scope="module")
def rows():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_common_lines(docs, rows):
    key = lambda line: lower(line.strip(" \t\n\x0b\x0c\r"))
    counts = Counter(k for r in rows for k in {key(x) for x in (r[1] or "").split("\n")})
    got = {r.doc_id: r for r in drop_common_lines(docs).collect()}
    assert len(got) == len(rows)
    for r in rows:
        lines = (r[1] or "").split("\n")
        kept = [x for x in lines if not (key(x) and counts[key(x)] >= 10)]
        assert (got[r[0]].text, got[r[0]].n_lines, got[r[0]].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
        assert (got[r[0]].id, got[r[0]].row) == (r[2], r[3])


def test_near_duplicates(docs, rows):
    sets = {}
    for r in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(r[1]))
        k = min(5, len(words))
        sets[r[0]] = {tuple(words[i:i + k]) for i in range(len(words) - k + 1)} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if None not in (a, b) and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in sets):
            break
    got = {r.id: (r.n_shingles, r.component_id) for r in similar_groups(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(group.values())


def test_repeated_passages(docs, rows):
    seen, got = set(), {r.doc_id: r for r in drop_repeated_passages(docs).collect()}
    for r in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        words, gone = re.findall(r"[^\x20\x09-\x0D]+", r[1] or ""), set()
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert (got[r[0]].text, got[r[0]].n_words, got[r[0]].n_removed) == (kept, len(words), len(gone))


def test_benchmark_items(spark, docs, rows):
    items = [(1, rows[10][1].split("\n")[0]), (2, "ONE"), (3, None), (4, ""), (5, rows[10][1]), (None, "two")]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    runs = defaultdict(set)
    for item, text in items:
        words = word.findall(lower(text))
        k = min(13, len(words))
        for i in range(len(words) - k + 1 if k else 0):
            runs[tuple(words[i:i + k])].add(item)
    table = spark.createDataFrame(items, "item_id bigint, text string")
    got = {r.id: r for r in find_items(docs, table).collect()}
    dirty = set()
    for r in rows:
        words, hit, found = word.findall(lower(r[1])), set(), set()
        for k in {len(run) for run in runs}:
            for i in range(len(words) - k + 1):
                if tuple(words[i:i + k]) in runs:
                    hit.update(range(i, i + k))
                    found |= runs[tuple(words[i:i + k])]
        bad = bool(hit) and 20 * len(hit) >= len(words)
        dirty |= {r[0]} if bad else set()
        assert (got[r[0]].n_words, got[r[0]].n_hit, got[r[0]].items, got[r[0]].contaminated) == (
            len(words), len(hit), sorted(str(i) for i in found if i is not None), bad)
    assert {r.doc_id for r in drop_contaminated(docs, table).collect()} == {r[0] for r in rows} - dirty
    assert drop_contaminated(docs, table.limit(0)).count() == len(rows)


def test_archives_store_equal_payloads_once(spark, scratch):
    # a made-up payload that looks like a record must not confuse the reader
    pages = [(1, "http://a/", "x"), (2, None, "x"), (3, "http://b c\r\n", None), (4, "u", ""), (5, "u", "é\r\n\r\nWARC/1.1\r\n"), (1, "http://a/", "x")]
    path = os.path.join(scratch, "archives")
    write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"), path, "2024-01-01T00:00:00Z")
    sha = lambda t: base64.b32encode(hashlib.sha1(t.encode()).digest()).decode()
    got = sorted(tuple(r) for r in read_archives(spark, path).collect())
    assert got == [(1, 1, sha("x"), "revisit", 2)] * 2 + [
        (2, 1, sha("x"), "response", None), (3, 0, sha(""), "revisit", 4), (4, 0, sha(""), "response", None),
        (5, 16, sha("é\r\n\r\nWARC/1.1\r\n"), "response", None)]


def test_longest_url_rule_wins(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("a.org", "/x", "block"), ("org", "/xyz/long", "allow")],
                                  "host string, path string, verdict string")
    urls = {1: "http://b.A.org/xy?q", 2: "http://a.org/xyz/longer", 3: "http://a.org", 4: None, 5: "nothing", 6: "x://aorg/x", 7: "http://z.org/#"}
    pages = spark.createDataFrame([*urls.items(), (1, urls[1])], "page_id bigint, url string")
    got = sorted((r.page_id, r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect())
    one = (1, "b.a.org", "/xy", "a.org/x", "block")
    assert got == [one, one, (2, "a.org", "/xyz/longer", "org/xyz/long", "allow"), (3, "a.org", "", None, "allow"),
                   (4, "", "", None, "allow"), (5, "", "", None, "allow"), (6, "aorg", "/x", None, "allow"), (7, "z.org", "/", "org/", "allow")]
    assert {r.verdict for r in judge_urls(pages, rules.limit(0), default="block").collect()} == {"block"}


def test_quality_verdicts(spark):
    good = " ".join(f"word{i}" for i in range(40))
    texts = {1: good, 2: None, 3: "too short", 4: "echo " * 50, 5: good.replace("word", "#$w"), 6: good + "\n" + good}
    got = {r.doc_id: r for r in judge_quality(spark.createDataFrame([*texts.items()], "doc_id bigint, text string")).collect()}
    assert {i for i, r in got.items() if r.kept} == {1}
    assert (got[6].n_words, got[6].n_dup_lines, got[6].n_repeat_words, got[6].base_failed) == (80, 1, 80, True)
    assert (got[5].n_symbols, got[5].word_chars, got[5].base_failed) == (80, sum(map(len, texts[5].split())), False)


@pytest.mark.parametrize("encoding", ["dictionary", "delta"])
def test_token_files_round_trip(spark, docs, rows, scratch, encoding):
    from tokenizers import Tokenizer

    path, plain = os.path.join(scratch, encoding), Tokenizer.from_file(default_tokenizer())
    write_token_files(docs, path, default_tokenizer(), end_id=2, encoding=encoding)
    index = {r.id: (r.start, r.n_tokens) for r in token_index(spark, path).collect()}
    sums, start = {r.id: r.ids_crc32 for r in token_checksums(spark, path).collect()}, 0
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = plain.encode(r[1] or "", add_special_tokens=False).ids + [2]
        assert index[r[0]] == (start, len(ids)) and sums[r[0]] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    chosen = read_tokens(spark, path, [3, 8])
    assert "In(id" in chosen._jdf.queryExecution().executedPlan().toString()
    assert {r.id: r.ids for r in chosen.collect()} == {i: plain.encode(rows[i][1], add_special_tokens=False).ids + [2] for i in (3, 8)}


@pytest.mark.parametrize("encoding,name", [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")])
def test_token_files_can_be_read_in_part(spark, scratch, encoding, name):
    path = os.path.join(scratch, "tokens")
    texts = spark.range(12000).select(F.col("id").alias("doc_id"), F.repeat(F.concat(F.lit("some words "), F.col("id").cast("string")), 50).alias("text"))
    write_token_files(texts, path, default_tokenizer(), end_id=2, encoding=encoding, row_group_bytes=64 << 10, page_bytes=4 << 10)
    files = [pq.ParquetFile(f).metadata for f in glob.glob(f"{path}/*.parquet")]
    assert sum(f.num_rows for f in files) == 12000 and max(f.num_row_groups for f in files) > 1
    for file in files:
        columns = {file.row_group(0).column(i).path_in_schema.split(".")[0]: file.row_group(0).column(i) for i in range(file.num_columns)}
        assert name in columns["ids"].encodings
        assert columns["id"].has_column_index and columns["id"].has_offset_index and columns["ids"].has_offset_index


def test_tokens_of_repeated_and_null_ids(spark, scratch):
    path = os.path.join(scratch, "tokens")
    table = [(None, "a b"), (5, "c"), (5, "d e f"), (1, None)]
    write_token_files(spark.createDataFrame(table, "doc_id int, text string"), path, default_tokenizer(), end_id=2)
    found = sorted(token_checksums(spark, path).collect(), key=lambda r: r.start)
    assert [r.id for r in found] == [None, 1, 5, 5] and sorted(r.n_tokens for r in found) == [1, 2, 3, 4]
    assert all(a.start + a.n_tokens == b.start for a, b in zip(found, found[1:]))
    write_token_files(spark.createDataFrame([], "doc_id int, text string"), path + "-none", default_tokenizer(), end_id=2)
    assert token_checksums(spark, path + "-none").count() == 0


def test_bucket_boundaries_are_optimal():
    from itertools import combinations

    rnd = np.random.default_rng(3)
    for buckets in (1, 2, 3, 5):
        lengths, counts = np.sort(rnd.choice(100, 7, replace=False)) + 1, rnd.integers(1, 9, 7)
        cost = lambda bounds: sum(n * min(b for b in bounds if b >= x) for x, n in zip(lengths, counts))
        best = min(cost((*c, lengths[-1])) for k in range(buckets) for c in combinations(lengths[:-1], k))
        found = best_boundaries(lengths, counts, buckets)
        assert len(found) <= buckets and cost(found) == best


def test_bucket_boundaries_of_many_lengths_are_optimal():
    """Against the same choice made without halving, on long and unevenly spread lengths."""
    rnd = np.random.default_rng(4)
    lengths = np.unique((10 ** rnd.uniform(0, 5, 300)).astype(np.int64))
    counts = rnd.integers(1, 1000, len(lengths))
    docs = np.concatenate([[0], np.cumsum(counts)])
    best = [lengths[j] * docs[j + 1] for j in range(len(lengths))]
    for _ in range(6):
        best = [min([best[j], *[best[i - 1] + lengths[j] * (docs[j + 1] - docs[i]) for i in range(1, j + 1)]]) for j in range(len(lengths))]
    bounds = best_boundaries(lengths, counts, 7)
    assert len(bounds) == 7 and np.sum(counts * np.array(bounds)[np.searchsorted(bounds, lengths)]) == best[-1]


def test_batches_keep_to_their_budget(spark):
    lengths = [(i, n) for i, n in enumerate([None, 0, 1, 5000, *range(1, 400)])] + [(7, 3)]
    table = spark.createDataFrame(lengths, "doc_id bigint, n_tokens bigint")
    got = pack_documents(table, buckets=4, batch_tokens=1000, batches_per_shard=3).toPandas()
    assert len(got) == len(lengths) and (got.n_tokens <= got.padded_length).all()
    batches = got.groupby(["bucket", "shard", "batch"])
    assert all(len(b) == 1 or len(b) * b.padded_length.max() <= 1000 for _, b in batches)
    assert all(sorted(b.place) == list(range(len(b))) for _, b in batches)
    assert pack_documents(table.limit(0)).count() == 0


def test_buckets_are_padded_to_their_longest_text(spark):
    table = spark.createDataFrame([(i, n) for i, n in enumerate([3, 65, 67, 1001, 5000])], "doc_id bigint, n_tokens bigint")
    got = pack_documents(table, buckets=3).toPandas().groupby("bucket")
    assert (got.n_tokens.max() == got.padded_length.max()).all()


def test_toxic_texts_are_found_on_held_out_rows(spark):
    # made-up marking words stand for abuse
    rnd = random.Random(5)
    plain = lambda: " ".join("".join(rnd.choice(["ba", "ke", "lo", "mi"]) for _ in range(rnd.randint(1, 4))) for _ in range(60))
    texts = [(i, plain() + (" zarquon " + plain()[:40] + " vexlorp grizzek" if i % 4 == 0 else "")) for i in range(600)]
    docs = spark.createDataFrame([*texts, (1000, None), (1001, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id bigint, toxic int")
    scores = {r.doc_id: r.score for r in score_texts(docs, labels).collect()}
    assert sum((scores[i] >= 0.7) == (i % 4 == 0) for i in range(400, 600)) >= 190
    assert scores[1000] < 0.7 and scores[1001] < 0.7
    assert {r.doc_id for r in drop_toxic(docs, labels).collect()} == {i for i, s in scores.items() if s < 0.7}
    assert {r.score for r in score_texts(docs, labels.where("toxic = 0")).collect()} == {0.0}


@pytest.mark.parametrize("marks", [["zarquon", "vexlorp", "grizzek"], ["home now you", "you walk alone", "alone home walk"]])
def test_marking_words_may_occur_in_ordinary_texts(marks):
    # made-up words, and phrases of everyday words, stand for abuse
    rnd = random.Random(6)
    everyday = ["home", "now", "you", "walk", "alone"]
    word = lambda: rnd.choice(everyday) if rnd.random() < 0.1 else "".join(rnd.choice(["ba", "ke", "lo", "mi"]) for _ in range(rnd.randint(1, 4)))

    def text(n_marks):
        return " ".join(x for i in range(60) for x in ([word(), rnd.choice(marks)] if i % 10 == 5 and i // 10 < n_marks else [word()]))

    toxic = [i % 4 == 0 for i in range(1600)]
    texts = [text(4 if bad else i % 10 == 1) for i, bad in enumerate(toxic)]
    labels = [bad and i % 100 > 0 for i, bad in enumerate(toxic)]  # some toxic texts are labelled ordinary
    scores = fit(texts[:1200], labels[:1200]).score(pa.array(texts[1200:]))
    assert sum((score >= 0.7) == bad for score, bad in zip(scores, toxic[1200:])) >= 380


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20, 40)] + [(7, i) for i in range(100, 130)] + [(5, 5)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {i: 20 for i in range(20, 41)} | {i: 7 for i in (7, *range(100, 130))}


def test_count_tree_loses_no_pair():
    rnd = np.random.default_rng(1)
    sets = [rnd.choice(5000, 90, replace=False) for _ in range(20)]
    sets += [np.concatenate([s[:85], rnd.choice(5000, 5) + 5000]) for s in sets for _ in range(4)]
    counts = group_counts(np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])]))
    found = {(min(a, b), max(a, b)) for a, b in zip(*(x.tolist() for x in near_pairs(counts, 75)))}
    true = {(a, b) for b in range(len(sets)) for a in range(b) if 100 * len({*sets[a]} & {*sets[b]}) >= 75 * len({*sets[a]} | {*sets[b]})}
    assert true <= found and len(found) < 0.2 * len(sets) ** 2


@pytest.mark.parametrize("size", [90, 400, 1500, 5000])
def test_bound_on_shared_tokens_excludes_unrelated_sets_of_any_size(size):
    """Made-up sets: 40 unrelated ones, and a similar one for each."""
    rnd = np.random.default_rng(size)
    sets = [rnd.integers(0, 1 << 62, size) for _ in range(40)]
    sets += [np.concatenate([s[:size - size // 8], rnd.integers(0, 1 << 62, size // 8)]) for s in sets]
    a, b = np.triu_indices(len(sets), 1)
    shared = shared_at_most([fine_counts(s) for s in sets], a, b)
    true = np.array([len(np.intersect1d(sets[i], sets[j])) for i, j in zip(a, b)])
    assert np.all(shared >= true) and np.sum(true > 0) == 40
    assert np.mean(may_reach(shared[true == 0], size, size, 75)) < 0.01
    assert np.all(may_reach(shared[true > 0], size, size, 75))


def test_group_counts_of_very_long_texts_are_kept():
    tokens = np.arange(70_000) * 64  # all in one group
    counts = read_counts(stored_counts(pa.array([tokens, tokens[:5]])))
    assert counts.sum(axis=1).tolist() == [70_000, 5] and counts[:, 0].tolist() == [70_000, 5]


@pytest.mark.parametrize("operator", [drop_common_lines, drop_near_duplicates, drop_repeated_passages, judge_quality])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
