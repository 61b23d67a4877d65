"""Token ids of whole texts, and token files that can be read in part.

A tokenizer that drops white space treats every word alike wherever it stands, so
each different word is encoded once and its ids are copied to all its places.
"""

from __future__ import annotations

import ctypes
import gc
import os
import sys
import zlib
from collections.abc import Iterator
from itertools import chain
from types import ModuleType

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.words import WHITE_SPACE, Words, blocks, byte_set

CACHED_WORDS = 1_000_000
#: Text for one task at most.
TASK_BYTES = 32 << 20
ASCII_LETTERS = byte_set((0x41, 0x5A), (0x61, 0x7A))


def closing_marks(data: np.ndarray) -> np.ndarray:
    """Where a full stop or comma ends a word after an ASCII letter. Tokenizers part the
    two anyway, and the same word without the mark is likely to be known."""
    if len(data) < 3:
        return np.empty(0, dtype=np.int64)
    mark = (data[1:-1] == 0x2E) | (data[1:-1] == 0x2C)
    return 1 + np.flatnonzero(mark & ASCII_LETTERS[data[:-2]] & WHITE_SPACE[data[2:]])


class WordEncoder:
    """Encodes texts word by word with a tokenizer file of the ``tokenizers`` library.

    Words met before are kept as sorted hashes with the place of their ids in one array.
    """

    def __init__(self, tokenizer_file: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self._forget()

    def _forget(self) -> None:
        self.known = np.empty(0, dtype=np.uint64)
        self.begins = self.sizes = np.empty(0, dtype=np.int64)
        self.ids = np.empty(0, dtype=np.int32)

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        found = [encoding.ids for encoding in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        begins = len(self.ids) + np.cumsum(sizes) - sizes
        at = np.searchsorted(self.known, keys)
        self.known, self.begins, self.sizes = (
            np.insert(old, at, new) for old, new in ((self.known, keys), (self.begins, begins), (self.sizes, sizes)))
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), dtype=np.int32, count=int(sizes.sum()))])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All token ids one after the other, and the number of ids of each text."""
        words = Words(texts, WHITE_SPACE, breaks=closing_marks)
        keys, at, which = np.unique(words.hash, return_index=True, return_inverse=True)
        if len(self.known) > CACHED_WORDS:
            self._forget()
        new = np.ones(len(keys), dtype=bool)
        if len(self.known):
            new = self.known[np.minimum(np.searchsorted(self.known, keys), len(self.known) - 1)] != keys
        data = words.data.tobytes()
        spans = zip(words.start[at[new]].tolist(), words.end[at[new]].tolist())
        self._learn(keys[new], [data[a:b].decode() for a, b in spans])
        place = np.searchsorted(self.known, keys)[which]
        lengths = self.sizes[place]
        upto = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.arange(upto[-1]) + np.repeat(self.begins[place] - upto[:-1], lengths)]
        return ids, np.diff(upto[words.first])


def worker_encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder of this Python process, which keeps its words from task to task."""
    # a function's own globals are new in every task, modules are not
    kept = sys.modules.setdefault("_kept_encoders", ModuleType("_kept_encoders")).__dict__
    if tokenizer_file not in kept:
        kept[tokenizer_file] = WordEncoder(tokenizer_file)
    return kept[tokenizer_file]


def return_memory() -> None:
    """Give freed memory back to the system, which a waiting Python process would keep
    from whatever its executor runs next. What earlier tasks left behind goes too."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def encoding_tasks(docs: DataFrame, text_col: str) -> int:
    """Tasks for ``TASK_BYTES`` of text each, and for all cores if there are more."""
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0]
    return max(-(-(total or 1) // TASK_BYTES), docs.sparkSession.sparkContext.defaultParallelism)


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>`` and ``n_tokens`` of every row; null and empty texts have none."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_file)
        for part in blocks(batches):
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(encoder.encode(part.column("text"))[1])],
                                             names=["id", "n_tokens"])
        del encoder
        return_memory()

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).coalesce(encoding_tasks(docs, text_col))
    return rows.mapInArrow(count, f"id {id_type}, n_tokens bigint").withColumnRenamed("id", id_col)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int,
                      encoding: str = "dictionary", row_group_bytes: int = 32 << 20, page_bytes: int = 256 << 10,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, append ``end_id`` and write the ids in ascending id order.

    The files are Parquet with the columns part (the place of the file in the order),
    id, before (the token ids that the part holds before this document), n_tokens and ids
    (a list). ``encoding`` is ``dictionary`` or ``delta`` for the ids. Row groups and pages
    are kept small, and page indexes say which ids a page holds, so a reader can fetch
    some documents or only the lengths.

    Null and empty texts hold the end id alone. Rows with a null id come first. Repeated
    ids each keep their row, in any order among them. A long text is encoded whole.
    """
    if encoding not in ("dictionary", "delta"):
        raise ValueError(f"unknown encoding: {encoding}")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before = worker_encoder(tokenizer_file), 0
        for part in blocks(batches):
            ids, counts = encoder.encode(part.column("text"))
            ends = np.cumsum(counts)
            ids = np.insert(ids, ends, end_id)
            offsets = np.concatenate([[0], ends + np.arange(1, len(ends) + 1)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("part"), part.column("id"), pa.array(before + offsets[:-1].astype(np.int64)), pa.array(counts + 1),
                 pa.ListArray.from_arrays(offsets, pa.array(ids))], names=["part", "id", "before", "n_tokens", "ids"])
            before += len(ids)
        return_memory()

    id_type = docs.schema[id_col].dataType.simpleString()
    ordered = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
               .repartitionByRange(encoding_tasks(docs, text_col), "id").sortWithinPartitions("id")
               .select(F.spark_partition_id().alias("part"), "id", "text"))
    (ordered.mapInArrow(encode, f"part int, id {id_type}, before bigint, n_tokens bigint, ids array<int>").write
     .option("parquet.block.size", row_group_bytes).option("parquet.page.size", page_bytes)
     .option("parquet.enable.dictionary", str(encoding == "dictionary").lower())
     .option("parquet.writer.version", "v2").option("compression", "zstd").parquet(path))


def read_tokens(spark: SparkSession, path: str, ids: list | None = None) -> DataFrame:
    """``part, id, start, n_tokens, ids`` of each document, or of those with the given ids.

    ``start`` counts the token ids of all documents before it. Columns that are not used
    are not read, and neither are row groups and pages without one of the given ids.
    """
    rows = spark.read.parquet(path)
    totals = rows.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    earlier = totals.select(F.col("part").alias("of"), (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("earlier"))
    if ids is not None:
        rows = rows.where(F.col("id").isin(ids))
    return rows.join(F.broadcast(earlier), F.col("part") == F.col("of")).select(
        "part", "id", (F.col("earlier") + F.col("before")).alias("start"), "n_tokens", "ids")


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """``part, id, start, n_tokens`` of each document, read without the ids."""
    return read_tokens(spark, path).drop("ids")


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """``id, start, n_tokens`` and ``ids_crc32``: the CRC-32 of a document's ids as
    little-endian 32-bit numbers."""
    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            offsets, values = lists.offsets.to_numpy(), lists.values.to_numpy().astype("<u4")
            sums = [zlib.crc32(values[a:b].tobytes()) for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in ("id", "start", "n_tokens")], pa.array(sums, pa.int64())],
                                             names=["id", "start", "n_tokens", "ids_crc32"])

    rows = read_tokens(spark, path).drop("part")
    return rows.mapInArrow(checksum, f"id {rows.schema['id'].dataType.simpleString()}, start bigint, n_tokens bigint, ids_crc32 bigint")
