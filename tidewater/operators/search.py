"""Ranked search of a large collection with separate query texts.

The index holds BM25 weights by term and by block of documents, with the highest weight
of each block. Summed over a query's terms, these are an upper bound for every document of
the block, so a query scores its most promising blocks first and skips all blocks that
can't reach the k-th best score found there. The results are those of scoring everything.

Documents that have their commonest term in common and are about equally long share a
block. That keeps other languages and short texts apart, and the bounds close.

Documents travel once, as one row with their terms, to the task that makes their block. How
rare a term is counts only when a query asks for it, so the index needs no join of its
weights with a table of all terms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions import text as T
from tidewater.operators.text_similarity import B, K1
from tidewater.session import materialize

#: Documents in a block, as a power of two, and blocks that a query scores first.
BLOCK_BITS, FIRST_BLOCKS = 4, 32
#: So many of the commonest terms tell documents apart; those without any stand together.
COMMON_TERMS = 1000
#: A task makes the blocks of documents with about so many terms, so what it holds doesn't grow with the collection.
TERMS_PER_TASK = 1_000_000
#: Scores are compared after rounding to six decimals.
DIGITS, MARGIN = 6, 1e-6


def _terms(text_col: str) -> Column:
    found = F.regexp_extract_all(F.lower(text_col), F.lit(T.TERM_PATTERN), 0)
    return F.filter(found, lambda term: ~term.isin(T.STOP_WORDS))


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", k1: float = K1, b: float = B,
                block_bits: int = BLOCK_BITS) -> DataFrame:
    """``block, term, top, holders, n_docs, postings``: per block of documents and term the
    highest weight, the number of documents that hold the term, and the weight of each. The
    weights leave out how rare the term is. ``n_docs`` counts all documents with a term.
    Stored, so it can be searched again and again."""
    texts = docs.select(F.col(id_col).alias("item_id"), F.col(text_col).alias("text")).where(F.col("item_id").isNotNull())
    # only texts that share an id have to meet, to count as one document
    repeated = materialize(texts.groupBy("item_id").count().where(F.col("count") > 1).select("item_id"), "repeated-ids")
    joined = texts.join(repeated, "item_id", "left_semi").groupBy("item_id").agg(F.concat_ws("\n", F.collect_list("text")).alias("text"))
    whole = materialize(texts.join(repeated, "item_id", "left_anti").unionByName(joined).select(
        "item_id", _terms("text").alias("terms")).where(F.size("terms") > 0), "document-terms")
    n_docs, avg_len = whole.agg(F.count(F.lit(1)), F.avg(F.size("terms"))).first()
    doc_freq = whole.select(F.explode(F.array_distinct("terms")).alias("term")).groupBy("term").count()
    common = [F.lit(r["term"]) for r in doc_freq.orderBy(F.desc("count"), F.desc("term")).limit(COMMON_TERMS).collect()]

    shares = int(n_docs * (avg_len or 0.0)) // TERMS_PER_TASK + 1
    # the terms travel as one string, which takes less room than an array; none of them holds a space
    about = whole.select("item_id", F.size("terms").alias("doc_len"), F.array_join("terms", " ").alias("words"),
                         F.pmod(F.xxhash64("item_id"), F.lit(shares)).cast("int").alias("share"),
                         F.get(F.array_intersect(F.array(*common).cast("array<string>"), "terms"), F.lit(0)).alias("common"))
    blocks = about.repartitionById(shares, "share").sortWithinPartitions("common", "doc_len", "item_id").select(
        "share", "item_id", "doc_len", "words", F.shiftright(F.monotonically_increasing_id(), block_bits).alias("block"))
    # a share is in one task already, so neither grouping moves it
    tf = blocks.select("share", "block", "item_id", "doc_len", F.explode(F.split("words", " ")).alias("term")).groupBy(
        "share", "block", "term", "item_id", "doc_len").agg(F.count(F.lit(1)).cast("double").alias("tf"))
    norm = F.lit(k1) * (F.lit(1.0 - b) + F.lit(b) * F.col("doc_len") / F.lit(avg_len or 1.0))
    weight = F.col("tf") * F.lit(k1 + 1.0) / (F.col("tf") + norm)
    postings = tf.select("share", "block", "term", "item_id", weight.alias("weight")).groupBy("share", "block", "term").agg(
        F.max("weight").alias("top"), F.count(F.lit(1)).alias("holders"), F.lit(n_docs).alias("n_docs"),
        F.collect_list(F.struct("item_id", "weight")).alias("postings")).drop("share")
    return materialize(postings, "search-index")


def query_terms(queries: DataFrame, query_col: str = "query_id", text_col: str = "text") -> DataFrame:
    """``query_id, term, qtf`` of every query text."""
    return queries.select(F.col(query_col).alias("query_id"), F.explode(_terms(text_col)).alias("term")).groupBy(
        "query_id", "term").agg(F.count(F.lit(1)).alias("qtf"))


def weigh_terms(index: DataFrame, terms: DataFrame) -> DataFrame:
    """``query_id, term, asked``: the terms that the index holds. ``asked`` is the term's
    number in the query times its weight, which is higher for rare terms."""
    if "asked" in terms.columns:
        return terms
    held = index.select("term", "holders", "n_docs").join(terms.select("term").distinct(), "term", "left_semi")
    counts = held.groupBy("term").agg(F.sum("holders").alias("df"), F.first("n_docs").alias("n"))
    idf = F.log(F.lit(1.0) + (F.col("n") - F.col("df") + 0.5) / (F.col("df") + 0.5))
    return terms.join(counts, "term").select("query_id", "term", (F.col("qtf") * idf).alias("asked"))


def block_bounds(index: DataFrame, terms: DataFrame) -> DataFrame:
    """``query_id, block, bound`` for each block that shares a term with a query."""
    return weigh_terms(index, terms).join(index.select("block", "term", "top"), "term").groupBy("query_id", "block").agg(
        F.sum(F.col("asked") * F.col("top")).alias("bound"))


def score_blocks(index: DataFrame, terms: DataFrame, wanted: DataFrame) -> DataFrame:
    """``query_id, doc_id, score`` of all documents in the wanted blocks ``(query_id, block)``."""
    terms = weigh_terms(index, terms)
    askers = wanted.groupBy("block").agg(F.collect_set("query_id").alias("askers"))
    # a block's postings move once, however many queries want it
    held = index.select("block", "term", "postings").join(terms.select("term").distinct(), "term", "left_semi").join(askers, "block")
    hits = held.join(terms, "term").where(F.array_contains("askers", F.col("query_id"))).select(
        "block", "query_id", "asked", F.explode("postings").alias("hit"))
    return hits.groupBy("block", "query_id", F.col("hit.item_id").alias("doc_id")).agg(
        F.sum(F.col("asked") * F.col("hit.weight")).alias("score")).drop("block")


def _best(scores: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc(F.round("score", DIGITS)), F.asc("doc_id"))
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def promising_blocks(bounds: DataFrame, best: DataFrame, k: int, first: DataFrame) -> DataFrame:
    """The blocks, apart from the ``first`` ones, that may hold one of the ``k`` best
    documents, given the best of the first blocks."""
    least = best.where(F.col("rank") == k).select("query_id", F.col("score").alias("least"))
    return (bounds.join(first.select("query_id", "block"), ["query_id", "block"], "left_anti").join(least, "query_id", "left")
            .where(F.col("least").isNull() | (F.col("bound") >= F.col("least") - MARGIN)).select("query_id", "block"))


def search(index: DataFrame, queries: DataFrame, k: int = 10, first_blocks: int = FIRST_BLOCKS,
           query_col: str = "query_id", text_col: str = "text") -> DataFrame:
    """``query_id, rank, doc_id, score``: each query's ``k`` best documents among those that
    share a term with it. Ranks follow the score rounded to six decimals, then the id."""
    terms = materialize(weigh_terms(index, query_terms(queries, query_col, text_col)), "query-terms")
    bounds = materialize(block_bounds(index, terms), "block-bounds")
    order = Window.partitionBy("query_id").orderBy(F.desc("bound"), F.asc("block"))
    first = materialize(bounds.withColumn("place", F.row_number().over(order)).where(F.col("place") <= first_blocks), "first-blocks")
    best = materialize(_best(score_blocks(index, terms, first), k), "first-results")
    more = score_blocks(index, terms, promising_blocks(bounds, best, k, first))
    return _best(best.drop("rank").unionByName(more), k).select("query_id", "rank", "doc_id", "score")
