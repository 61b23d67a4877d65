"""The best documents of a collection for every query text, from impact-sorted lists.

A term's postings are sorted by what they add to a score, highest first, and a query reads
the lists of its terms side by side from the top, never jumping to a document. What was
read of a document is the lower end of its score. The upper end adds, for every list where
it has not turned up, the last value read there. Reading goes on until no document that
could be among the best has an open interval, so order, ties and scores are final.

Documents are dealt over shards of bounded size. Every shard answers every query from its
own lists, with weights from the whole collection, and the best of all shards are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.bitmap import Bitmap
from tidewater.llm.words import NOT_ALPHANUMERIC, Words, blocks
from tidewater.session import materialize

#: Postings in one shard, and terms of the queries that it answers at a time.
SHARD_POSTINGS, BLOCK_TERMS = 1_000_000, 200_000
#: Entries that a query first reads of each list; every further step reads four times as many.
FIRST_READ = 256
#: How much the length of a document counts, in hundredths.
LENGTH_PERCENT = 75


def term_counts(words: Words, use: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different terms of every text among the words in ``use``: text, term, occurrences."""
    text, term = words.text_of()[use], words.hash[use]
    order = np.lexsort((term, text))
    text, term = text[order], term[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (term[1:] != term[:-1])
    begins = np.flatnonzero(new)
    return text[begins], term[begins], np.diff(begins, append=len(order))


def _term_lists(texts: DataFrame, wanted: Bitmap | None = None) -> DataFrame:
    """``id, text_hash, n`` (terms with repeats) and the different ``terms`` with their
    number of ``times``; only ``wanted`` ones are listed. Texts without terms are left out."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches):
            words = Words(part.column("text"), NOT_ALPHANUMERIC, lower=True)
            text, term, times = term_counts(words, wanted.has(words.hash) if wanted else slice(None))
            bounds = pa.array(np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32))
            found = pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("text_hash"), pa.array(words.counts.astype(np.int64)),
                 pa.ListArray.from_arrays(bounds, pa.array(term.view(np.int64))), pa.ListArray.from_arrays(bounds, pa.array(times.astype(np.int64)))],
                names=["id", "text_hash", "n", "terms", "times"])
            yield found.filter(pa.array(words.counts > 0))

    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(count, f"id {id_type}, text_hash bigint, n bigint, terms array<bigint>, times array<bigint>")


def best_of(lists: list[tuple[np.ndarray, np.ndarray]], n_docs: int, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents and scores of the ``k`` highest sums, equal ones by ascending place in ``ids``.

    Each list has documents (no one twice) and positive values in descending order.
    """
    lower, read, depth = np.zeros(n_docs, dtype=np.int64), 0, FIRST_READ
    while True:
        upper = np.zeros(n_docs, dtype=np.int64)
        open_ends = 0
        for docs, values in lists:
            lower[docs[read:depth]] += values[read:depth]
            if depth < len(docs):
                open_ends += values[depth - 1]
                upper[docs[:depth]] -= values[depth - 1]
        upper += lower + open_ends
        least = np.partition(lower, -k)[-k] if n_docs > k else 0
        rivals = (upper >= least) & (upper > 0)
        if not open_ends or not np.any(upper[rivals] > lower[rivals]):
            break
        read, depth = depth, 4 * depth
    found = np.flatnonzero(rivals & (lower > 0))
    found = found[np.lexsort((ids[found], -lower[found]))][:k]
    return found, lower[found]


def _search(left: pa.Table, right: pa.Table, n_docs: int, n_terms: int, k: int) -> pa.Table:
    """The best documents of one shard (``left``) for a block of queries (``right``)."""
    left, right = left.combine_chunks(), right.combine_chunks()
    if not left.num_rows or not right.num_rows:
        return pa.table({"query": right["id"].slice(0, 0), "query_hash": right["text_hash"].slice(0, 0),
                         "doc": left["id"].slice(0, 0), "score": pa.array([], pa.int64())})

    def flat(table: pa.Table, name: str) -> np.ndarray:
        column = table[name].combine_chunks()
        return (column.chunk(0) if isinstance(column, pa.ChunkedArray) else column).flatten().to_numpy()

    # places in id order stand for ids of any type; null ids come first
    rank = np.empty(left.num_rows, dtype=np.int64)
    rank[pa.compute.sort_indices(left["id"], null_placement="at_start").to_numpy()] = np.arange(left.num_rows)
    length = 100 - LENGTH_PERCENT + (LENGTH_PERCENT * left["n"].to_numpy() * n_docs) // n_terms
    doc = np.repeat(np.arange(left.num_rows), pa.compute.list_value_length(left["terms"]).to_numpy())
    term, times = flat(left, "terms"), flat(left, "times")
    impact = (1_000_000_000 * times) // (1000 * times + 8 * length[doc])
    order = np.lexsort((-impact, term))
    doc, term, impact = doc[order], term[order], impact[order]
    bounds = np.cumsum([0, *pa.compute.list_value_length(right["terms"]).to_pylist()])
    query_terms, factors = flat(right, "terms"), flat(right, "factors")
    begins, ends = np.searchsorted(term, query_terms), np.searchsorted(term, query_terms, side="right")
    queries, docs, scores = [], [], []
    for i in range(right.num_rows):
        use = range(bounds[i], bounds[i + 1])
        lists = [(doc[begins[j]:ends[j]], factors[j] * impact[begins[j]:ends[j]]) for j in use if factors[j] and ends[j] > begins[j]]
        found, score = best_of(lists, left.num_rows, rank, k)
        queries.append(np.full(len(found), i))
        docs.append(found)
        scores.append(score)
    query, best = pa.array(np.concatenate(queries)), pa.array(np.concatenate(docs))
    return pa.table({"query": right["id"].take(query), "query_hash": right["text_hash"].take(query),
                     "doc": left["id"].take(best), "score": pa.array(np.concatenate(scores))})


def best_documents(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", query_col: str = "item_id",
                   text_col: str = "text") -> DataFrame:
    """``<query_col>, rank, <id_col>, score``: the ``k`` best documents for each query text.

    Terms are runs of letters and digits, A-Z in lower case; all bytes beyond ASCII count as
    letters. A term's weight falls with the documents that hold it, and its part of a score
    levels off with its occurrences in the document, the sooner the shorter the document is.
    Scores are whole numbers, so they are equal on every run. Equal scores rank by id.

    Null and empty texts match nothing. Repeated documents each take a rank. Queries equal
    in id and text are one query; those with the same id and other texts are ranked apart.
    """
    asked = materialize(_term_lists(queries.select(F.col(query_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                                                   F.col(text_col).alias("text")).distinct()), "queries")
    asked_terms = asked.select("id", "text_hash", F.explode(F.arrays_zip("terms", "times")).alias("x")).select(
        "id", "text_hash", F.col("x.terms").alias("term"), F.col("x.times").alias("times"))
    wanted = Bitmap.of(asked_terms.select("term").distinct(), "term")
    lists = materialize(_term_lists(docs.select(F.col(id_col).alias("id"), F.lit(0).cast("long").alias("text_hash"),
                                                F.col(text_col).alias("text")), wanted), "term-lists")
    sizes = lists.agg(F.count(F.lit(1)).alias("docs"), F.sum("n").alias("terms"), F.sum(F.size("terms")).alias("postings")).first()
    n_docs, n_terms = sizes["docs"], sizes["terms"] or 1

    holders = lists.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.col("df") + 1)))
    factors = asked_terms.join(holders, "term").select("id", "text_hash", "term", (weight * F.col("times")).alias("factor"))
    weighted = materialize(factors.groupBy("id", "text_hash").agg(F.collect_list(F.struct("term", "factor")).alias("x"))
                           .select("id", "text_hash", F.col("x.term").alias("terms"), F.col("x.factor").alias("factors")), "weighted-queries")
    shards = -(-(sizes["postings"] or 1) // SHARD_POSTINGS)
    query_blocks = -(-(weighted.agg(F.sum(F.size("terms"))).first()[0] or 1) // BLOCK_TERMS)

    def dealt(n: int):
        """Rows in turn, so that no id or text decides how full a shard gets."""
        return F.pmod(F.monotonically_increasing_id(), F.lit(n))

    def to_all(n: int):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    left = lists.select("id", "n", "terms", "times", dealt(shards).alias("shard")).withColumn("block", to_all(query_blocks))
    right = weighted.withColumn("block", dealt(query_blocks)).withColumn("shard", to_all(shards))

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search(shard, block, n_docs, n_terms, k)

    query_type, doc_type = (t.schema[c].dataType.simpleString() for t, c in ((queries, query_col), (docs, id_col)))
    found = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInArrow(
        search, f"query {query_type}, query_hash bigint, doc {doc_type}, score bigint")
    order = Window.partitionBy("query", "query_hash").orderBy(F.desc("score"), F.asc("doc"))
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(F.col("query").alias(query_col), "rank", F.col("doc").alias(id_col), "score"))
