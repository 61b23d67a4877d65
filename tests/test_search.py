from pyspark.sql import functions as F
from tidewater.operators import search as S
from tidewater.session import read_table


def test_blocks_that_cannot_hold_a_result_are_skipped(spark, sf001):
    index = S.build_index(read_table(spark, sf001, "documents"), block_bits=3)
    queries = read_table(spark, sf001, "benchmark").withColumnRenamed("item_id", "query_id")
    terms = S.query_terms(queries).cache()
    bounds = S.block_bounds(index, terms).cache()
    scores = S.score_blocks(index, terms, bounds).cache()
    per_block = index.selectExpr("block", "explode(postings.item_id) AS doc_id").distinct()
    over = scores.join(per_block, "doc_id").join(bounds, ["query_id", "block"]).where("score > bound + 1e-9")
    assert over.count() == 0
    first = bounds.orderBy("query_id", "bound").limit(0)
    best = S._best(scores, 10)
    needed = S.promising_blocks(bounds, best, 10, first)
    assert 0 < needed.count() < 0.7 * bounds.count()


def test_search_ignores_case_word_order_and_other_queries(spark):
    docs = spark.createDataFrame([(1, "red fish"), (2, "Blue fish fish"), (3, None), (4, "the"), (5, "red fish")], "doc_id int, text string")
    index = S.build_index(docs)
    find = lambda *texts: {(r.query_id, r["rank"], r.doc_id, round(r.score, 9)) for r in S.search(
        index, spark.createDataFrame(list(enumerate(texts)), "query_id int, text string"), k=2).collect()}
    alone = find("red FISH")
    assert {(r, d) for _, r, d, _ in alone} == {(1, 1), (2, 5)}
    assert alone == find("fish Red") == {x for x in find("red fish", "blue") if x[0] == 0}
    assert find("the", "green") == set()


def test_documents_move_once_to_their_block(spark, monkeypatch):
    """Joins with tables of terms or blocks would send every weight through the network again."""
    plans, store = {}, S.materialize

    def record(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return store(df, name)

    monkeypatch.setattr(S, "materialize", record)
    docs = spark.createDataFrame([(1, "red fish"), (1, "fish"), (2, "blue fish")], "doc_id int, text string")
    index = S.build_index(docs)
    assert "Join" not in plans["search-index"]
    assert plans["search-index"].count("Exchange") == 1
    assert {(r.term, r.holders, r.n_docs) for r in index.collect()} == {("red", 1, 2), ("fish", 2, 2), ("blue", 1, 2)}


def test_tasks_hold_even_shares_of_the_terms(spark, monkeypatch):
    """All documents here have their commonest term in common, and still none of the tasks gets most of them."""
    monkeypatch.setattr(S, "TERMS_PER_TASK", 500)
    docs = spark.range(1000).selectExpr("id AS doc_id", "concat('fish ', id, ' ', id % 7) AS text")
    index = S.build_index(docs)
    tasks = index.groupBy(F.input_file_name()).agg(F.sum("holders").alias("n")).collect()
    assert sum(t.n for t in tasks) == 3000 - 7
    assert len(tasks) == 7 and max(t.n for t in tasks) < 2 * 500


def test_search_of_odd_rows(spark):
    """Texts and queries without an id are left out, texts that share one are one document, and empty ones match nothing."""
    docs = spark.createDataFrame([(None, "red fish"), (1, "red"), (1, "Fish"), (1, None), (2, ""), (3, None), (4, "it's fish.net")],
                                 "doc_id int, text string")
    queries = spark.createDataFrame([(0, "fish"), (1, "it's"), (2, "fish.net"), (3, None), (None, "red")], "query_id int, text string")
    assert {(r.query_id, r["rank"], r.doc_id) for r in S.search(S.build_index(docs), queries).collect()} == {
        (0, 1, 1), (1, 1, 4), (2, 1, 4)}
    assert S.search(S.build_index(docs.limit(0)), queries).count() == 0
