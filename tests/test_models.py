"""Hybrid recommendations and model evaluation against plain-Python estimators.

Similarity tables come from the Spark operators, which other tests check
against SQL or brute force; these tests check what is built on top of them.
"""

import math

import pytest
from pyspark.sql import functions as F

from tidewater.operators import similarity as SIM
from tidewater.plans import recommend as P


def _table(rows):
    out = {}
    for u, i, r in rows:
        out.setdefault(u, {})[i] = r
    return out


def _edges(df):
    return {(r.id_a, r.id_b): r.similarity for r in df.collect()}


def _item_estimate(own, sims, item, lo, hi):
    contrib = [(sims[item][j], r) for j, r in own.items() if j in sims.get(item, {})]
    den = sum(s for s, _ in contrib)
    if len(contrib) >= 2 and abs(den) > 1e-9:
        return max(lo, min(hi, sum(s * r for s, r in contrib) / den))
    return None


def _both(edges):
    sims = {}
    for (a, b), v in edges.items():
        sims.setdefault(a, {})[b] = v
        sims.setdefault(b, {})[a] = v
    return sims


def _user_estimate(neighbors, ratings, user, item, lo, hi):
    contrib = [(s, ratings[v][item]) for v, s in neighbors.get(user, {}).items() if item in ratings.get(v, {})]
    den = sum(s for s, _ in contrib)
    if len(contrib) >= 2 and abs(den) > 1e-9:
        return max(lo, min(hi, sum(s * r for s, r in contrib) / den))
    return None


def _rmse(test, estimate):
    errs = [(estimate(u, i), r) for u, i, r in test]
    scored = [(e - r) ** 2 for e, r in errs if e is not None]
    return (math.sqrt(sum(scored) / len(scored)) if scored else None), len(scored), len(errs) - len(scored)


@pytest.fixture(scope="module")
def pieces(spark, data_root):
    d = f"{data_root}/sf0.01"
    ratings = P._ratings(spark, d)
    content = P._content_edges(spark, d)
    split = P._split(ratings)
    return d, ratings, content, split


def test_blend_and_hybrid_top_ten(spark, pieces):
    d, ratings, content, _ = pieces
    a, b = _edges(content), _edges(SIM.item_pearson(ratings))
    want = {k: 0.5 * a[k] + 0.5 * b[k] for k in a.keys() & b.keys()}
    blended = _edges(P.blend_similarity(spark, d))
    assert blended.keys() == want.keys() and max(abs(blended[k] - want[k]) for k in want) < 1e-12
    table = _table(ratings.collect())
    lo = min(r for rs in table.values() for r in rs.values())
    hi = max(r for rs in table.values() for r in rs.values())
    sims = _both(want)
    items = {i for rs in table.values() for i in rs}
    got = {}
    for r in P.recommend_hybrid(spark, d).collect():
        got.setdefault(r.user_id, []).append((r.rank, r.item_id, r.score))
    for u, own in table.items():
        est = [(i, _item_estimate(own, sims, i, lo, hi)) for i in items - set(own)]
        ranked = sorted(((-round(e, 6), i, e) for i, e in est if e is not None))[:10]
        mine = sorted(got.get(u, []))
        assert [i for _, i, _ in ranked] == [i for _, i, _ in mine]
        assert all(abs(x[2] - y[2]) < 1e-9 for x, y in zip(ranked, mine))


def test_hybrid_rmse_fit_on_all(spark, pieces):
    d, ratings, content, split = pieces
    train = _table([(r.user_id, r.item_id, r.rating) for r in split.where("is_train").collect()])
    test = [(r.user_id, r.item_id, r.rating) for r in split.where("not is_train").collect()]
    lo = min(r for rs in train.values() for r in rs.values())
    hi = max(r for rs in train.values() for r in rs.values())
    a, b = _edges(content), _edges(SIM.item_pearson(ratings))
    sims = _both({k: 0.5 * a[k] + 0.5 * b[k] for k in a.keys() & b.keys()})
    want = _rmse(test, lambda u, i: _item_estimate(train.get(u, {}), sims, i, lo, hi))
    got = P.evaluate_hybrid_rmse_fit_on_all(spark, d).first()
    assert (got.n_scored, got.n_unscored) == want[1:]
    assert got.rmse == pytest.approx(want[0], rel=1e-9)


def test_compare_recommenders(spark, pieces):
    d, ratings, content, split = pieces
    train_df = split.where("is_train").select("user_id", "item_id", "rating")
    train = _table(train_df.collect())
    test = [(r.user_id, r.item_id, r.rating) for r in split.where("not is_train").collect()]
    lo = min(r for rs in train.values() for r in rs.values())
    hi = max(r for rs in train.values() for r in rs.values())
    content_sims = _both(_edges(content))
    a, b = _edges(content), _edges(SIM.item_pearson(train_df))
    hybrid_sims = _both({k: 0.5 * a[k] + 0.5 * b[k] for k in a.keys() & b.keys()})

    def neighbors(df):
        out = {}
        for r in df.where(F.col("similarity") >= 0.1).collect():
            out.setdefault(r.user_id, {})[r.neighbor_id] = r.similarity
        return out

    pear, llr = neighbors(SIM.user_pearson(train_df)), neighbors(SIM.user_log_likelihood(train_df))
    want = {
        "content": _rmse(test, lambda u, i: _item_estimate(train.get(u, {}), content_sims, i, lo, hi)),
        "pearson": _rmse(test, lambda u, i: _user_estimate(pear, train, u, i, lo, hi)),
        "log_likelihood": _rmse(test, lambda u, i: _user_estimate(llr, train, u, i, lo, hi)),
        "hybrid": _rmse(test, lambda u, i: _item_estimate(train.get(u, {}), hybrid_sims, i, lo, hi)),
    }
    for r in P.compare_recommenders(spark, d).collect():
        rmse, n_scored, n_unscored = want[r.model]
        assert (r.n_scored, r.n_unscored) == (n_scored, n_unscored), r.model
        assert r.rmse == pytest.approx(rmse, rel=1e-9), r.model
