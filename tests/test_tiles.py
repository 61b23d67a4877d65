"""Blocked pair products against a plain-Python statement, on skewed input."""

import itertools
import random

import pytest

from tidewater.operators import similarity, sparse_pairs, tiles
from tidewater.operators.tiles import Product, pair_products, self_pair_products


def _skewed(seed=7):
    rnd = random.Random(seed)
    rows = []
    for u in range(60):
        keys = {0} | set(rnd.sample(range(1, 40), rnd.randint(1, 6)))   # key 0 is held by every row
        if u == 0:
            keys = set(range(40))                                        # row 0 holds every key
        rows += [(u, k, float(rnd.randint(-5, 5)), float(rnd.randint(1, 3))) for k in keys]
    return rows


def _brute(left, right):
    out = {}
    by_l, by_r = {}, {}
    for r, k, a, b in left:
        by_l.setdefault(r, {})[k] = (a, b)
    for r, k, a, b in right:
        by_r.setdefault(r, {})[k] = (a, b)
    for (l, lk), (r, rk) in itertools.product(by_l.items(), by_r.items()):
        shared = lk.keys() & rk.keys()
        if shared:
            out[(l, r)] = (len(shared), sum(lk[k][0] * rk[k][0] for k in shared),
                           sum(lk[k][1] for k in shared), sum(rk[k][1] for k in shared))
    return out


PRODUCTS = [Product("vv", "a", "a"), Product("wl", "b", None), Product("wr", None, "b")]


@pytest.mark.parametrize("grid", [None, (3, 2, 4), (1, 5, 3)])
def test_pair_products_on_skewed_input(spark, grid):
    data = _skewed()
    left = spark.createDataFrame(data, "row bigint, key bigint, a double, b double")
    right = spark.createDataFrame(_skewed(11), "row bigint, key bigint, a double, b double")
    kw = {"grid": grid} if grid else {"rows_per_block": 16, "entries_per_tile": 40}
    got = {(r.row_l, r.row_r): (r.n_shared, r.vv, r.wl, r.wr)
           for r in pair_products(left, right, PRODUCTS, **kw).collect()}
    assert got == _brute(data, _skewed(11))


@pytest.mark.parametrize("grid", [None, (4, 3), (1, 1)])
def test_self_products_on_skewed_input(spark, grid):
    data = _skewed()
    e = spark.createDataFrame(data, "row bigint, key bigint, a double, b double")
    kw = {"grid": grid} if grid else {"rows_per_block": 16, "entries_per_tile": 40}
    got = {(r.row_l, r.row_r): (r.n_shared, r.vv, r.wl, r.wr)
           for r in self_pair_products(e, PRODUCTS, **kw).collect()}
    assert got == _brute(data, data)


@pytest.mark.parametrize("grid", [(4, 3), (3, 1)])
def test_mirrored_self_products(spark, grid):
    data = _skewed()
    e = spark.createDataFrame(data, "row bigint, key bigint, a double, b double")
    mirror = {"vv": "vv", "wl": "wr", "wr": "wl"}
    got = {(r.row_l, r.row_r): (r.n_shared, r.vv, r.wl, r.wr)
           for r in self_pair_products(e, PRODUCTS, grid=grid, mirror=mirror).collect()}
    assert got == _brute(data, data)


@pytest.mark.parametrize("pairs_per_entry", [2, 1000])
def test_rare_keys_are_joined_and_common_ones_tiled(spark, monkeypatch, pairs_per_entry):
    monkeypatch.setattr(tiles, "WORTHWHILE_STEPS", 1)
    monkeypatch.setattr(sparse_pairs, "WORTHWHILE_STEPS", 1)
    monkeypatch.setattr(sparse_pairs, "PAIR_COST", 1)
    monkeypatch.setattr(sparse_pairs, "PAIRS_PER_ENTRY", pairs_per_entry)
    left = spark.createDataFrame(_skewed(), "row bigint, key bigint, a double, b double")
    right = spark.createDataFrame(_skewed(11), "row bigint, key bigint, a double, b double")
    split = sparse_pairs.split_keys(left, right, 60, 60)
    assert (split.left_entries > 0) == (pairs_per_entry == 2)
    for got, want in [(pair_products(left, right, PRODUCTS), _brute(_skewed(), _skewed(11))),
                      (self_pair_products(left, PRODUCTS), _brute(_skewed(), _skewed()))]:
        assert {(r.row_l, r.row_r): (r.n_shared, r.vv, r.wl, r.wr) for r in got.collect()} == want
    some = spark.createDataFrame([(0, 1), (5, 5), (7, 900)], "row_l bigint, row_r bigint")
    asked = pair_products(left, right, PRODUCTS, pairs=some).collect()
    assert {(r.row_l, r.row_r) for r in asked} == {(0, 1), (5, 5)}


def test_tasks_drop_unwanted_pairs_early(spark):
    ratings = spark.createDataFrame([(r, k, 3.0 + a / 2) for r, k, a, _ in _skewed()],
                                    "user_id bigint, item_id bigint, rating double")
    everyone = similarity.user_pearson(ratings)
    early = similarity.user_pearson(ratings, at_least=0.4)
    assert sorted(early.collect()) == sorted(similarity.neighbors_by_threshold(everyone, 0.4).collect())
    pairs = similarity.user_log_likelihood(ratings)
    few = similarity.user_log_likelihood(ratings, nearest=3)
    assert few.count() < pairs.count()
    for grid in ({}, {"grid": (3, 1)}, {"grid": (2, 3)}):
        assert (sorted(similarity.nearest_users(ratings, 3, **grid).collect())
                == sorted(similarity.neighbors_nearest(pairs, 3).collect()))
