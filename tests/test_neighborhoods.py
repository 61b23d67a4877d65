"""Users compared in blocks give the neighbours and estimates of the plain pair tables."""

import sys

import numpy as np
import pandas as pd
import pytest
from tidewater.operators import recommend as R
from tidewater.operators import similarity as S

USERS, ITEMS = 40, 30


@pytest.fixture(scope="module")
def ratings(spark):
    rows = [(u, i, ((u * 37 + i * 53 + u * i) % 91) / 10 - 3.0) for u in range(USERS) for i in range(ITEMS)
            if (u * 7 + i * 11 + u * i) % (2 + i % 9) == 0]
    return spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double").localCheckpoint()


def _rounded(df):
    return sorted(tuple(round(v, 8) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_ratings_without_an_id_count_as_unseen(spark):
    rows = [(u, i, float((u * i) % 5 + i % 3)) for u in range(1, 5) for i in range(1, 7) if u != i]
    rows += [(None, 1, 1.0), (None, 2, 4.0), (None, 3, 5.0), (1, None, 2.0), (2, None, 4.0), (3, None, 3.0)]
    odd = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double")
    found = [R.recommend_user_based(odd, S.user_pearson(odd, at_least=-1.0, votes=True, unseen=u), unseen=u) for u in (False, True)]
    old, new = (sorted((str(r.user_id), r["rank"], str(r.item_id), round(r.score, 6)) for r in df.collect()) for df in found)
    assert new == old and any(r[0] == "None" for r in new) and any(r[2] == "None" for r in new)
