"""DuckDB statements that state what the rating-based operators return.

They pair users with a plain self-join on the item, which is fine for checking
small tables; the Spark jobs use blocked products instead.
"""

RATINGS_SQL = """
WITH r AS (
  SELECT user_id, item_id, rating FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, rating DESC) AS rn
    FROM user_ratings) WHERE rn = 1
)
"""

RATINGS_DEDUP_SQL = RATINGS_SQL + "SELECT * FROM r"


def _pearson_cte(ratings: str, row: str, key: str, name: str) -> str:
    return f""", {name}_sums AS (
  SELECT a.{row} AS row_l, b.{row} AS row_r, count(*) AS n,
         sum(round(a.rating * 100)) AS sx, sum(round(b.rating * 100)) AS sy,
         sum(round(a.rating * 100) * round(a.rating * 100)) AS sxx,
         sum(round(b.rating * 100) * round(b.rating * 100)) AS syy,
         sum(round(a.rating * 100) * round(b.rating * 100)) AS sxy
  FROM {ratings} a JOIN {ratings} b ON a.{key} = b.{key} AND a.{row} <> b.{row}
  GROUP BY 1, 2
), {name} AS (
  SELECT row_l, row_r,
         greatest(-1.0, least(1.0, (n * sxy - sx * sy) / sqrt((n * sxx - sx * sx) * (n * syy - sy * sy)))) AS similarity
  FROM {name}_sums WHERE n * sxx - sx * sx > 0 AND n * syy - sy * sy > 0
)
"""


USER_PEARSON_SQL = RATINGS_SQL + _pearson_cte("r", "user_id", "item_id", "up") + """
SELECT row_l AS user_id, row_r AS neighbor_id, similarity FROM up
"""

ITEM_PEARSON_SQL = RATINGS_SQL + _pearson_cte("r", "item_id", "user_id", "ip") + """
SELECT row_l AS id_a, row_r AS id_b, similarity FROM ip WHERE row_l < row_r
"""

USER_NEIGHBORS_THRESHOLD_SQL = RATINGS_SQL + _pearson_cte("r", "user_id", "item_id", "up") + """
SELECT row_l AS user_id, row_r AS neighbor_id, similarity FROM up WHERE similarity >= 0.5
"""


def _xlogx(k: str) -> str:
    return f"(CASE WHEN ({k}) > 0 THEN ({k}) * ln({k}) ELSE 0 END)"


def _h(*ks: str) -> str:
    total = " + ".join(f"({k})" for k in ks)
    return f"({_xlogx(total)} - " + " - ".join(_xlogx(k) for k in ks) + ")"


_LLR = "greatest(0, 2 * (" + _h("k11 + k12", "k21 + k22") + " + " + _h("k11 + k21", "k12 + k22") \
    + " - " + _h("k11", "k12", "k21", "k22") + "))"

LLR_CTE = """, cnt AS (SELECT user_id, count(*) AS c FROM r GROUP BY 1),
nk AS (SELECT count(DISTINCT item_id) AS n FROM r),
co AS (SELECT a.user_id AS u, b.user_id AS v, count(*) AS k11
       FROM r a JOIN r b ON a.item_id = b.item_id AND a.user_id <> b.user_id GROUP BY 1, 2),
k AS (SELECT u, v, CAST(k11 AS DOUBLE) AS k11, CAST(cu.c - k11 AS DOUBLE) AS k12, CAST(cv.c - k11 AS DOUBLE) AS k21,
             CAST(nk.n - cu.c - cv.c + k11 AS DOUBLE) AS k22
      FROM co JOIN cnt cu ON cu.user_id = u JOIN cnt cv ON cv.user_id = v, nk),
llr AS (SELECT u AS user_id, v AS neighbor_id, 1 - 1 / (1 + """ + _LLR + """) AS similarity FROM k)
"""

USER_LOG_LIKELIHOOD_SQL = RATINGS_SQL + LLR_CTE + "SELECT * FROM llr"

NEAREST_CTE = """, nearest AS (
  SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY similarity DESC, neighbor_id) AS INTEGER) AS rank,
         neighbor_id, similarity FROM llr
  QUALIFY rank <= 5)
"""

USER_NEAREST_NEIGHBORS_SQL = RATINGS_SQL + LLR_CTE + NEAREST_CTE + "SELECT * FROM nearest"


def _user_based(neighbors: str, ratings: str, range_of: str) -> str:
    return f""", est AS (
  SELECT nb.user_id, x.item_id, sum(nb.similarity * x.rating) AS num, sum(nb.similarity) AS den, count(*) AS c
  FROM {neighbors} nb JOIN {ratings} x ON x.user_id = nb.neighbor_id GROUP BY 1, 2
), bounds AS (SELECT min(rating) AS lo, max(rating) AS hi FROM {range_of}),
scored AS (
  SELECT user_id, item_id, greatest(lo, least(hi, num / den)) AS score FROM est, bounds
  WHERE c >= 2 AND abs(den) > 1e-9
)
"""


TOP10 = """
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(score, 6) DESC, item_id) AS INTEGER) AS rank,
       item_id, score
FROM scored s WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.user_id = s.user_id AND r.item_id = s.item_id)
QUALIFY rank <= 10
"""

RECOMMEND_USER_BASED_SQL = (RATINGS_SQL + _pearson_cte("r", "user_id", "item_id", "up")
                            + ", nb AS (SELECT row_l AS user_id, row_r AS neighbor_id, similarity FROM up "
                              "WHERE similarity >= 0.1)\n"
                            + _user_based("nb", "r", "r") + TOP10)

RECOMMEND_USER_BASED_LLR_SQL = (RATINGS_SQL + LLR_CTE + NEAREST_CTE + _user_based("nearest", "r", "r") + TOP10)

SPLIT_CTE = """, split AS (
  SELECT user_id, item_id, rating,
         CAST(('0x' || substr(md5('42:' || CAST(user_id AS VARCHAR) || ':' || CAST(item_id AS VARCHAR)), 1, 8)) AS UBIGINT)
           / 4294967296.0 < 0.7 AS is_train
  FROM r
  WHERE CAST(('0x' || substr(md5('42:' || CAST(user_id AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.5
)
"""

HOLDOUT_SPLIT_SQL = RATINGS_SQL + SPLIT_CTE + "SELECT * FROM split"

EVALUATE_RMSE_SQL = (RATINGS_SQL + SPLIT_CTE
                     + ", train AS (SELECT user_id, item_id, rating FROM split WHERE is_train),"
                     + " test AS (SELECT user_id, item_id, rating FROM split WHERE NOT is_train)\n"
                     + _pearson_cte("train", "user_id", "item_id", "up")
                     + ", nb AS (SELECT row_l AS user_id, row_r AS neighbor_id, similarity FROM up "
                       "WHERE similarity >= 0.1)\n"
                     + _user_based("nb", "train", "train") + """
SELECT sqrt(avg((s.score - t.rating) * (s.score - t.rating))) AS rmse, count(s.score) AS n_scored,
       count(*) - count(s.score) AS n_unscored
FROM test t LEFT JOIN scored s ON s.user_id = t.user_id AND s.item_id = t.item_id
""")
