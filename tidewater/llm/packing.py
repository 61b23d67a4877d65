"""Group documents into padded batches that waste few tokens.

A batch is padded to the length of its bucket. The global histogram of lengths is
small however many documents there are, and dynamic programming over it finds the
bucket boundaries with the least padding. Inside a bucket, batches are filled up to
a token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _with_one_more(before: np.ndarray, lengths: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least padded size of the lengths up to each one when a last bucket is added to
    ``before``, the least sizes of all shorter beginnings; and where that bucket begins.

    The longer the last length, the later its best bucket begins, so a middle length
    halves the choices of those on either side. All middles of a level are done at once.
    """
    size, first = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    begin, end = np.array([0]), np.array([len(lengths) - 1])
    low, high = begin, end
    while len(begin):
        middle = (begin + end) // 2
        count = np.minimum(high, middle) - low + 1
        at = np.cumsum(count) - count
        start, last = np.arange(count.sum()) + np.repeat(low - at, count), np.repeat(middle, count)
        sizes = before[start] + lengths[last] * (docs[last + 1] - docs[start])
        least = np.minimum.reduceat(sizes, at)
        hits = np.flatnonzero(sizes == np.repeat(least, count))
        best = start[hits[np.searchsorted(hits, at)]]
        size[middle], first[middle] = least, best
        begin, end = np.concatenate([begin, middle + 1]), np.concatenate([middle - 1, end])
        low, high = np.concatenate([low, best]), np.concatenate([best, high])
        begin, end, low, high = (x[begin <= end] for x in (begin, end, low, high))
    return size, first


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` buckets with the least total padding, for
    ``counts`` documents of each of the ascending ``lengths``."""
    docs = np.concatenate([[0], np.cumsum(counts)])
    before, begins = np.full(len(lengths), np.iinfo(np.int64).max // 2), []
    before[0] = 0
    for _ in range(min(buckets, len(lengths))):
        size, first = _with_one_more(before, lengths, docs)
        begins.append(first)
        before = np.concatenate([[0], size[:-1]])
    bounds, last = [], len(lengths) - 1
    for first in reversed(begins):
        if last >= 0:
            bounds.append(int(lengths[last]))
            last = first[last] - 1
    return sorted(bounds)


def pack_documents(lengths: DataFrame, buckets: int = 16, batch_tokens: int = 65536, batches_per_shard: int = 64,
                   id_col: str = "doc_id") -> DataFrame:
    """Assign each row of ``lengths`` (``<id_col>, n_tokens``) to a batch.

    Returns ``<id_col>, n_tokens, bucket, padded_length, shard, batch, place``. The rows
    with equal bucket, shard and batch are one batch; ``place`` counts from 0 in it. A
    batch holds as many rows as the token budget has room for at the bucket's length,
    and at least one, so a longer text has a batch to itself. Large buckets are dealt
    over shards of about ``batches_per_shard`` batches, so no task gets a whole bucket;
    only the last batch of a shard may be partly filled.

    Rows without tokens, null counts included, go to the shortest bucket. Repeated rows
    each get a place. An empty table gives an empty result.
    """
    rows = lengths.select(F.col(id_col), F.coalesce(F.col("n_tokens"), F.lit(0)).cast("long").alias("n_tokens"))
    length = F.greatest("n_tokens", F.lit(1))
    # as many rows as there are different lengths
    histogram = rows.groupBy(length.alias("bound")).agg(F.count(F.lit(1)).alias("docs")).orderBy("bound").toPandas()
    schema_tail = ("bucket int", "padded_length bigint", "shard bigint", "batch bigint", "place bigint")
    if histogram.empty:
        return rows.select("*", *[F.lit(None).cast(c.split()[1]).alias(c.split()[0]) for c in schema_tail])
    at, docs = histogram["bound"].to_numpy(), histogram["docs"].to_numpy()
    bounds = best_boundaries(at, docs, buckets)
    sizes = np.bincount(np.searchsorted(bounds, at), weights=docs, minlength=len(bounds))
    room = [max(1, batch_tokens // b) for b in bounds]
    shards = [int(-(-n // (r * batches_per_shard))) or 1 for n, r in zip(sizes, room)]

    def of_bucket(values: list[int]) -> Column:
        return F.element_at(F.array(*[F.lit(v).cast("long") for v in values]), F.col("bucket") + 1)

    bucket = F.size(F.filter(F.array(*[F.lit(b).cast("long") for b in bounds]), lambda b: b < F.col("n_tokens")))
    placed = (rows.withColumn("bucket", bucket).withColumn("padded_length", of_bucket(bounds))
              .withColumn("shard", F.pmod(F.xxhash64(id_col), of_bucket(shards))))
    row = F.row_number().over(Window.partitionBy("bucket", "shard").orderBy("n_tokens", id_col)).cast("long") - 1
    return (placed.withColumn("row", row).withColumn("batch", F.floor(F.col("row") / of_bucket(room)))
            .withColumn("place", F.col("row") % of_bucket(room)).drop("row"))
