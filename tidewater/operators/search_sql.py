"""DuckDB statement of the ranked search: every matching document is scored."""

SEARCH_DOCUMENTS_SQL = r"""
WITH stops AS (SELECT unnest(string_split('a an and are as at be but by for if in into is it no not of on or such that the their then there these they this to was will with', ' ')) AS term),
doc_terms AS (SELECT doc_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]+(?:[''.][\p{L}\p{N}_]+)*')) AS term FROM documents),
query_terms AS (SELECT item_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]+(?:[''.][\p{L}\p{N}_]+)*')) AS term FROM benchmark),
tf AS (SELECT doc_id, term, count(*) AS tf FROM doc_terms ANTI JOIN stops USING (term) GROUP BY ALL),
len AS (SELECT doc_id, sum(tf)::DOUBLE AS len FROM tf GROUP BY ALL),
df AS (SELECT term, count(*)::DOUBLE AS df FROM tf GROUP BY ALL),
total AS (SELECT count(*)::DOUBLE AS n, avg(len) AS avg_len FROM len),
qtf AS (SELECT item_id, term, count(*) AS qtf FROM query_terms ANTI JOIN stops USING (term) GROUP BY ALL),
scores AS (
    SELECT item_id AS query_id, doc_id,
           sum(qtf * ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len / avg_len))) AS score
    FROM qtf JOIN tf USING (term) JOIN df USING (term) JOIN len USING (doc_id), total GROUP BY ALL)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, doc_id)::INT AS rank, doc_id, score
FROM scores QUALIFY rank <= 10
"""
