
import pytest

from conftest import table_dirs
from oracle import assert_same
from tidewater.operators import evaluate as E
from tidewater.operators import recommend as R
from tidewater.operators import recommend_sql as S
from tidewater.operators import similarity as SIM
from tidewater.plans import recommend as P

CASES = [
    (P.ratings_dedup, S.RATINGS_DEDUP_SQL),
    (P.user_pearson, S.USER_PEARSON_SQL),
    (P.item_pearson, S.ITEM_PEARSON_SQL),
    (P.user_log_likelihood, S.USER_LOG_LIKELIHOOD_SQL),
    (P.user_neighbors_threshold, S.USER_NEIGHBORS_THRESHOLD_SQL),
    (P.user_nearest_neighbors, S.USER_NEAREST_NEIGHBORS_SQL),
    (P.recommend_user_based, S.RECOMMEND_USER_BASED_SQL),
    (P.recommend_user_based_llr, S.RECOMMEND_USER_BASED_LLR_SQL),
    (P.holdout_split, S.HOLDOUT_SPLIT_SQL),
    (P.evaluate_rmse, S.EVALUATE_RMSE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_rating_jobs_match_sql(spark, data_root, job, sql):
    for d in table_dirs(data_root):
        assert_same(job(spark, d), d, sql)


EXAMPLE = {1: {1: 5, 2: 3, 3: 1}, 2: {1: 4, 2: 3, 3: 2, 4: 5}, 3: {1: 5, 2: 1, 3: 2, 4: 2, 5: 4},
           4: {1: 1, 2: 3, 3: 5, 5: 1}, 5: {1: 3, 2: 3, 6: 3}}


def _ratings(spark, table):
    rows = [(u, i, float(r)) for u, rs in table.items() for i, r in rs.items()]
    return spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double")


@pytest.mark.parametrize("self_grid,grid", [(None, None), ((2, 2), (2, 3, 2)), ((3, 1), (1, 2, 3))])
def test_worked_example(spark, self_grid, grid):
    kw = {"grid": self_grid} if self_grid else {}
    ratings = _ratings(spark, EXAMPLE)
    p = {r.neighbor_id: round(r.similarity, 6) for r in SIM.user_pearson(ratings, **kw).collect() if r.user_id == 1}
    assert p == {2: 1.0, 3: 0.720577, 4: -1.0}
    llr = {r.neighbor_id: round(r.similarity, 6)
           for r in SIM.user_log_likelihood(ratings, **kw).collect() if r.user_id == 1}
    assert llr == {2: 0.792492, 3: 0.613549, 4: 0.792492, 5: 0.404619}
    neighbors = SIM.neighbors_by_threshold(SIM.user_pearson(ratings, **kw), 0.5)
    est_kw = {"grid": grid} if grid else {}
    recs = [(r.item_id, round(r.score, 6)) for r in R.recommend_user_based(ratings, neighbors, **est_kw).collect()
            if r.user_id == 1]
    assert recs == [(4, 3.743601)]


def test_dedup_keeps_latest_then_larger(spark):
    import datetime as dt
    t1, t2 = dt.datetime(2014, 1, 1), dt.datetime(2014, 2, 1)
    events = spark.createDataFrame([(1, 1, 2.0, t1), (1, 1, 3.0, t2), (1, 1, 3.0, t2), (1, 2, 1.0, t2),
                                    (1, 2, 4.0, t2)], "user_id bigint, item_id bigint, rating double, rated_at timestamp")
    got = sorted(tuple(r) for r in SIM.dedup_ratings(events).collect())
    assert got == [(1, 1, 3.0), (1, 2, 4.0)]


def _brute_item_based(ratings, edges, k=10):
    lo = min(r for rs in ratings.values() for r in rs.values())
    hi = max(r for rs in ratings.values() for r in rs.values())
    sim = {}
    for (a, b), v in edges.items():
        sim.setdefault(a, {})[b] = v
        sim.setdefault(b, {})[a] = v
    items = {i for rs in ratings.values() for i in rs}
    out = {}
    for u, rs in ratings.items():
        scored = []
        for i in items - set(rs):
            contrib = [(sim[i][j], r) for j, r in rs.items() if j in sim.get(i, {})]
            den = sum(s for s, _ in contrib)
            if len(contrib) >= 2 and abs(den) > 1e-9:
                est = max(lo, min(hi, sum(s * r for s, r in contrib) / den))
                scored.append((-round(est, 6), i, est))
        out[u] = [(i, e) for _, i, e in sorted(scored)[:k]]
    return out


def test_item_based_matches_plain_python(spark):
    ratings = {1: {1: 5, 2: 3, 3: 1}, 2: {1: 4, 3: 2, 4: 5}, 3: {2: 1, 3: 2, 4: 2, 5: 4}, 4: {1: 1, 5: 1}}
    edges = {(1, 2): 0.5, (1, 3): -0.25, (2, 4): 0.8, (3, 4): 0.3, (4, 5): 1.2, (1, 5): 0.1, (2, 3): 0.25}
    df = _ratings(spark, ratings)
    e = spark.createDataFrame([(a, b, v) for (a, b), v in edges.items()], "id_a bigint, id_b bigint, similarity double")
    got = {}
    for r in R.recommend_item_based(df, e, grid=(2, 2, 2)).collect():
        got.setdefault(r.user_id, []).append((r.rank, r.item_id, r.score))
    want = _brute_item_based(ratings, edges)
    for u, recs in want.items():
        assert [(i, round(s, 9)) for _, i, s in sorted(got.get(u, []))] == [(i, round(s, 9)) for i, s in recs]


def test_recommendations_are_unseen(spark, sf001):
    recs = P.recommend_user_based(spark, sf001)
    ratings = P.ratings_dedup(spark, sf001)
    assert recs.join(ratings, ["user_id", "item_id"]).count() == 0
    hybrid = P.recommend_hybrid(spark, sf001)
    assert hybrid.join(ratings, ["user_id", "item_id"]).count() == 0
    assert hybrid.groupBy("user_id").count().where("count > 10").count() == 0


def test_similarity_does_not_depend_on_tiling(spark, sf001):
    ratings = P.ratings_dedup(spark, sf001)
    a = {(r.id_a, r.id_b): r.similarity for r in SIM.item_pearson(ratings).collect()}
    c = {(r.user_id, r.neighbor_id): r.similarity for r in SIM.user_pearson(ratings).collect()}
    d = {(r.user_id, r.neighbor_id): r.similarity for r in SIM.user_pearson(ratings, grid=(4, 3)).collect()}
    assert c.keys() == d.keys() and max(abs(c[k] - d[k]) for k in c) < 1e-12
    b = {(r.id_a, r.id_b): r.similarity for r in SIM.item_pearson(ratings, grid=(3, 4)).collect()}
    assert a.keys() == b.keys() and max(abs(a[k] - b[k]) for k in a) < 1e-12


def test_split_is_repeatable_and_in_proportion(spark, sf001):
    ratings = P.ratings_dedup(spark, sf001)
    s1 = sorted(tuple(r) for r in E.holdout_split(ratings).collect())
    s2 = sorted(tuple(r) for r in E.holdout_split(ratings.repartition(7)).collect())
    assert s1 == s2
    share = sum(1 for r in s1 if r[3]) / len(s1)
    assert 0.6 < share < 0.8


def test_compare_models_share_the_test_rows(spark, sf001):
    rows = P.compare_recommenders(spark, sf001).collect()
    assert sorted(r.model for r in rows) == ["content", "hybrid", "log_likelihood", "pearson"]
    assert len({r.n_scored + r.n_unscored for r in rows}) == 1


def _brute_precision_recall(ratings, at=2, threshold=0.5):
    import math
    lo = min(r for rs in ratings.values() for r in rs.values())
    hi = max(r for rs in ratings.values() for r in rs.values())

    def pearson(x, y):
        common = [i for i in x if i in y]
        n = len(common)
        sx = sum(x[i] for i in common); sy = sum(y[i] for i in common)
        sxx = sum(x[i] ** 2 for i in common); syy = sum(y[i] ** 2 for i in common)
        sxy = sum(x[i] * y[i] for i in common)
        vx, vy = n * sxx - sx * sx, n * syy - sy * sy
        if n == 0 or vx <= 1e-9 or vy <= 1e-9:
            return None
        return max(-1, min(1, (n * sxy - sx * sy) / math.sqrt(vx * vy)))

    precisions, recalls = [], []
    for u, rs in ratings.items():
        vals = list(rs.values())
        if len(vals) < 2 * at:
            continue
        mean = sum(vals) / len(vals)
        sd = math.sqrt(sum((v - mean) ** 2 for v in vals) / (len(vals) - 1))
        top = sorted(rs.items(), key=lambda kv: (-kv[1], kv[0]))[:at]
        relevant = {i for i, r in top if r >= mean + sd}
        if not relevant:
            continue
        reduced = {i: r for i, r in rs.items() if i not in relevant}
        nbrs = {}
        for v, other in ratings.items():
            if v != u:
                s = pearson(reduced, other)
                if s is not None and s >= threshold:
                    nbrs[v] = s
        scored = []
        for i in {i for rs2 in ratings.values() for i in rs2} - set(reduced):
            contrib = [(s, ratings[v][i]) for v, s in nbrs.items() if i in ratings[v]]
            den = sum(s for s, _ in contrib)
            if len(contrib) >= 2 and abs(den) > 1e-9:
                est = max(lo, min(hi, sum(s * r for s, r in contrib) / den))
                scored.append((-round(est, 6), i))
        recs = [i for _, i in sorted(scored)[:at]]
        hits = len(set(recs) & relevant)
        if recs:
            precisions.append(hits / len(recs))
        recalls.append(hits / len(relevant))
    return (sum(precisions) / len(precisions) if precisions else None,
            sum(recalls) / len(recalls) if recalls else None, len(recalls))


def test_precision_recall_of_odd_rows_finds_the_hidden_ratings_once(spark):
    """Ratings without an item, a user or a value, and a user with a single one. What is hidden
    is stored, so the result's own plan no longer works it out."""
    rows = [(u, i, float((u * i + i) % 5 + u % 3)) for u in range(1, 9) for i in range(1, 10) if (u + i) % 4]
    rows += [(u, None, 9.0) for u in (1, 2, 3)] + [(None, i, float(i % 4)) for i in range(1, 7)] + [(4, 12, None), (20, 1, 3.0)]
    found = E.precision_recall(spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double"), threshold=0.0)
    assert tuple(found.first()) == pytest.approx((1 / 14, 1 / 16, 8))
    assert "stddev" not in found._jdf.queryExecution().executedPlan().toString()


def test_precision_recall_matches_plain_python(spark, sf001):
    ratings = P.ratings_dedup(spark, sf001).collect()
    table = {}
    for r in ratings:
        table.setdefault(r.user_id, {})[r.item_id] = r.rating
    want = _brute_precision_recall(table)
    got = P.evaluate_precision_recall(spark, sf001).first()
    assert got.n_users == want[2]
    assert got.precision == pytest.approx(want[0]) and got.recall == pytest.approx(want[1])


def test_lists_of_chosen_users_equal_the_full_run(spark, sf001):
    ratings = P.ratings_dedup(spark, sf001).cache()
    full = {(r.user_id, r["rank"], r.item_id): r.score for r in P.recommend_user_based(spark, sf001).collect()}
    for chosen in ([3], [1, 2, 9]):
        users = spark.createDataFrame([(u,) for u in chosen], "user_id bigint")
        neighbors = SIM.neighbors_by_threshold(SIM.user_pearson(ratings, users), 0.1)
        got = {(r.user_id, r["rank"], r.item_id): r.score for r in R.recommend_user_based(ratings, neighbors).collect()}
        want = {k: v for k, v in full.items() if k[0] in chosen}
        assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in got)


def test_active_users_have_the_lists_of_the_full_run(spark, data_root):
    for d in table_dirs(data_root):
        got = P.recommend_for_active_users(spark, d).collect()
        users = {r.user_id for r in P.active_users(spark.read.parquet(f"{d}/user_ratings.parquet")).collect()}
        for model, job in (("content", P.recommend_item_based), ("pearson", P.recommend_user_based)):
            want = {(r.user_id, r["rank"], r.item_id) for r in job(spark, d).collect() if r.user_id in users}
            assert {(r.user_id, r["rank"], r.item_id) for r in got if r.model == model} == want


@pytest.mark.parametrize("grid", [(1, 1, 1), (2, 3, 2)])
def test_estimates_of_given_pairs_are_those_of_all_pairs(spark, grid):
    ratings = _ratings(spark, EXAMPLE)
    neighbors = SIM.neighbors_by_threshold(SIM.user_pearson(ratings), 0.0)
    every = {(r.user_id, r.item_id): r.score for r in R.user_based_estimates(ratings, neighbors, (1, 5), grid=grid).collect()}
    for pairs in ([(1, 4)], [(1, 4), (2, 5), (9, 9), (1, 4)], [(u, i) for u in range(1, 6) for i in range(1, 7)]):
        asked = spark.createDataFrame(pairs, "user_id bigint, item_id bigint")
        got = {(r.user_id, r.item_id): r.score for r in R.user_based_estimates(ratings, neighbors, (1, 5), pairs=asked, grid=grid).collect()}
        want = {k: v for k, v in every.items() if k in pairs}
        assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in got)


def test_given_pairs_agree_with_the_evaluation(spark, data_root):
    for d in table_dirs(data_root):
        rows = P.estimate_given_pairs(spark, d).collect()
        held_out = {(r.user_id, r.item_id, r.rating) for r in P.holdout_split(spark, d).collect() if not r.is_train}
        assert {(r.user_id, r.item_id, r.rating) for r in rows} == held_out and len(rows) == len(held_out)
        errors = [(r.pearson_estimate - r.rating) ** 2 for r in rows if r.pearson_estimate is not None]
        assert P.evaluate_rmse(spark, d).first().rmse == pytest.approx((sum(errors) / len(errors)) ** 0.5)


@pytest.mark.parametrize("table,limit", [("sf0.01", 1.0), ("sf0.1", 0.65)])
def test_factor_model_beats_the_mean_rating(spark, data_root, table, limit):
    import os
    d = os.path.join(data_root, table)
    split = P.holdout_split(spark, d).collect()
    train = [r for r in split if r.is_train]
    users, items, ratings = ({r[i] for r in train} for i in range(3))
    rows = P.factor_model_estimates(spark, d).collect()
    assert len(rows) == len(split) - len(train)
    assert all((r.estimate is None) == (r.user_id not in users or r.item_id not in items) for r in rows)
    scored = [r for r in rows if r.estimate is not None]
    assert all(min(ratings) <= r.estimate <= max(ratings) for r in scored)
    mean = sum(r.rating for r in train) / len(train)
    assert sum((r.estimate - r.rating) ** 2 for r in scored) < limit**2 * sum((mean - r.rating) ** 2 for r in scored)
