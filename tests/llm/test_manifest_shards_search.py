"""Manifest proofs, mixed shards and ranked search on made-up rows, against brute-force statements."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm.merkle import fold, proof_digest, prove_rows, row_digest
from tidewater.llm.places import number_rows
from tidewater.llm.ranked_search import best_documents, best_of
from tidewater.llm.shards import interleave, write_shards

#: Columns that the operators use as names inside or for results.
SCHEMA = "doc_id bigint, lang string, source string, text string, row int, place string, size int, tree int, shard string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def made_up_rows(n):
    rnd = random.Random(n)
    word = lambda: rnd.choice("abcdefgh") * rnd.randint(1, 2)
    rows = [(i, rnd.choice(["de", "en", "en", "en", None, "É"]), rnd.choice(["web", "web", "books", None]),
             " ".join(word() for _ in range(rnd.randint(1, 30))), i, "p", 1, 2, "s") for i in range(n)]
    odd = [(n, "one", None, None, None, None, None, None, None), (None, "en", "web", "", 1, "", 1, 1, ""),
           (None, "en", "web", "Aa AA é-É", 1, "", 1, 1, ""), (7, "en", "web", "x " * 200_000, 1, "", 1, 1, "")]
    return rows + odd + [odd[2], odd[2]]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows(150)


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def test_places_follow_the_order_of_each_group(docs, rows):
    got = defaultdict(list)
    for r in number_rows(docs, ["doc_id"], F.col("lang")).collect():
        got[r.group].append((r.place, r["size"], r.row.doc_id))
    ids = defaultdict(list)
    for r in rows:
        ids[r[1]].append(r[0])
    for lang, found in got.items():
        want = sorted(ids[lang], key=lambda i: (i is not None, i))
        assert sorted(found) == [(p, len(want), i) for p, i in enumerate(want)]


def merkle(nodes, fanout):
    """Root and per node the digests before and after its path."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + fanout] for i in range(0, len(nodes), fanout)]
        for i, place in enumerate(at):
            run, j = runs[place // fanout], place % fanout
            paths[i].append(("".join(run[:j]), "".join(run[j + 1:])))
            at[i] = place // fanout
        nodes = [sha("".join(run)) for run in runs]
    return nodes[0], paths


@pytest.mark.parametrize("fanout,block_levels", [(2, 12), (2, 1), (2, 3), (3, 2), (5, 3)])
def test_proofs_match_a_tree_hashed_in_one_piece(docs, rows, fanout, block_levels):
    """Small blocks make trees of many blocks, whose last subtrees lack some."""
    leaf = lambda r: sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r[0], r[1], r[3])))
    groups = defaultdict(list)
    for r in rows:
        groups[r[1]].append(((r[0] is not None, r[0] or 0, leaf(r)), leaf(r)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: merkle([digest for _, digest in sorted(groups[g])], fanout) for g in names}
    root, upper = merkle([trees[g][0] for g in names], fanout)
    want = sorted((digest, trees[g][0], root, path + above) for g, above in zip(names, upper)
                  for (_, digest), path in zip(sorted(groups[g]), trees[g][1]))
    leaves = docs.withColumn("leaf", row_digest("doc_id", "lang", "text"))
    found = prove_rows(leaves, fanout=fanout, block_levels=block_levels)
    assert found.columns == [*leaves.columns, "subroot", "root", "proof"]
    got = found.select("leaf", "subroot", "root", "proof", fold(F.col("leaf"), F.col("proof")).alias("folded"),
                       fold(F.lit(sha("other")), F.col("proof")).alias("wrong"), proof_digest(F.col("proof")).alias("summary")).collect()
    assert sorted((r.leaf, r.subroot, r.root, [tuple(x) for x in r.proof]) for r in got) == want
    assert all(r.folded == root != r.wrong for r in got)
    assert all(r.summary == sha("".join(b + a for b, a in r.proof)) for r in got)


def test_a_single_leaf_is_the_root(spark):
    leaf = spark.createDataFrame([(1, None, "x")], "doc_id int, lang string, leaf string")
    assert [tuple(r) for r in prove_rows(leaf).collect()] == [(1, None, "x", "x", "x", [])]


@pytest.mark.parametrize("shards", [1, 3, 8, 500])
def test_shards_have_the_mixture_of_the_whole(docs, rows, shards):
    found = interleave(docs, shards)
    assert found.columns == [c for c in docs.columns if c != "shard"] + ["shard", "slot"]
    got = found.collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter((r[0], r[3]) for r in rows)
    slots, mixture = defaultdict(list), Counter((r.source, r.shard) for r in got)
    for r in got:
        slots[r.shard].append(r.slot)
    sizes = [len(slots[s]) for s in range(shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sources = Counter(r[2] for r in rows)
    for source, n in sources.items():
        assert all(abs(mixture[source, s] - n / shards) <= 2 + len(sources) * n / len(rows) for s in range(shards))


def test_shards_depend_on_the_seed_only(docs):
    one = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    place = lambda df, seed: {r.doc_id: (r.shard, r.slot) for r in interleave(df, 4, seed).collect()}
    assert place(one, 1) == place(one.repartition(2), 1) != place(one, 2)


def test_written_shards_hold_whole_rows_in_slot_order(spark, docs, scratch):
    one = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    path = os.path.join(scratch, "shards")
    write_shards(one, path, shards=3)
    back = spark.read.parquet(path)
    want = {(r.doc_id, r.shard, r.slot) for r in interleave(one, 3).collect()}
    assert {(r.doc_id, r.shard, r.slot) for r in back.collect()} == want
    columns = [c for c in one.columns if c != "shard"]
    assert back.select(columns).exceptAll(one.select(columns)).count() == 0
    with pytest.raises(ValueError):
        write_shards(docs, os.path.join(scratch, "none"))


def test_best_documents_match_full_scoring(spark, docs, rows):
    lower = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    terms = lambda text: Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text)))
    queries = [(1, "a bb cc a"), (2, "É x"), (3, None), (4, "zzz !"), (5, "a b c d e f g h aa"), (5, "hh"), (1, "a bb cc a")]
    found = [terms(r[3]) for r in rows]
    n = sum(1 for t in found if t)
    total = sum(sum(t.values()) for t in found)
    df = Counter(w for t in found for w in t)
    want = []
    for item, text in set(queries):
        scored = []
        for r, held in zip(rows, found):
            m = 25 + (75 * sum(held.values()) * n) // total
            score = sum(q * math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * ((10**9 * held[w]) // (1000 * held[w] + 8 * m))
                        for w, q in terms(text).items() if w in held)
            if score:
                scored.append((-score, r[0] is not None, r[0] or 0, r[0]))
        want += [(item, rank, doc, -score) for rank, (score, _, _, doc) in enumerate(sorted(scored, key=lambda x: x[:3])[:10], 1)]
    key = lambda r: tuple((v is not None, v) for v in r)
    got = best_documents(docs, spark.createDataFrame(queries, "item_id int, text string"))
    assert sorted(map(tuple, got.collect()), key=key) == sorted(want, key=key)


def test_reading_stops_when_the_best_are_certain():
    """Made-up lists in which one document leads far ahead and is in every list."""
    read = []

    class Watched(np.ndarray):
        def __getitem__(self, at):
            if isinstance(at, slice) and at.stop:
                read.append(at.stop)
            return super().__getitem__(at)

    rnd = np.random.default_rng(1)
    lists = []
    for _ in range(3):
        others = rnd.permutation(np.arange(1, 100_000))
        lists.append((np.concatenate([[0], others]).view(Watched), np.concatenate([[10**6], np.sort(rnd.integers(1, 1000, len(others)))[::-1]])))
    docs, scores = best_of(lists, 100_000, np.arange(100_000), 1)
    assert (docs.tolist(), scores.tolist()) == ([0], [3 * 10**6]) and max(read) < 1000


def test_best_of_random_lists_with_ties():
    rnd = np.random.default_rng(2)
    for n in (1, 5, 3000):
        total, lists = np.zeros(n, dtype=np.int64), []
        for _ in range(6):
            docs = rnd.permutation(n)[:rnd.integers(1, n + 1)]
            values = np.sort(rnd.integers(1, 5, len(docs)))[::-1]
            total[docs] += values
            lists.append((docs, values))
        ids = rnd.permutation(n)
        want = sorted(np.flatnonzero(total), key=lambda d: (-total[d], ids[d]))[:10]
        found, scores = best_of(lists, n, ids, 10)
        assert found.tolist() == want and scores.tolist() == total[want].tolist()


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert prove_rows(none.withColumn("leaf", F.lit("x"))).count() == 0
    assert interleave(none).count() == 0
    queries = spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert best_documents(none, queries).count() == 0
    assert best_documents(docs, queries.limit(0)).count() == 0
