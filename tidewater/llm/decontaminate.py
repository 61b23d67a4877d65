"""Find benchmark items inside documents.

Every run of ``window`` words of an item is a set of word shingles, and so is every
equally long run of a document. An item's run is contained in a document when a run of
the document holds all its shingles in the same places. Such a join needs one shingle of
each item run: the rarest in the documents, since whole containment leaves a prefix of
length one. Matches of that shingle must then agree in its place within the run and in
the run's length before the lists of all shingles are compared.

Documents are read once. Only runs whose shingles all pass a bitmap of the benchmark's
shingles leave the scan, so the joins see little more than true occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.bitmap import Bitmap
from tidewater.llm.rows import join_findings, packed, row_key, unpacked
from tidewater.llm.words import NOT_ALPHANUMERIC, Words, blocks
from tidewater.session import materialize

RUN = "start int, length int, shingles array<bigint>"


def _runs(words: Words, length: int, shingle: int, passes: Bitmap | None) -> tuple[np.ndarray, np.ndarray]:
    """First words and shingle hashes (one row each) of the runs whose shingles all pass."""
    shingle = min(shingle, length)
    hashes, at = words.sequences(shingle)
    place = np.zeros(len(words) + 1, dtype=np.uint64)
    place[at] = hashes
    starts = words.starts(length)
    if passes is not None and len(starts):
        good = np.zeros(len(words) + 1, dtype=np.int64)
        good[at + 1] = passes.has(hashes)
        upto = np.cumsum(good)
        whole = upto[starts + length - shingle + 1] - upto[starts] == length - shingle + 1
        starts = starts[whole]
    return starts, place[starts[:, None] + np.arange(length - shingle + 1)]


def _as_batch(words: Words, columns: dict[str, pa.Array], found: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """One row per run, with the columns of the text that it is from."""
    text_of = words.text_of()
    parts = []
    for length, starts, shingles in found:
        text = text_of[starts]
        lists = pa.ListArray.from_arrays(np.arange(len(starts) + 1, dtype=np.int32) * shingles.shape[1],
                                         pa.array(shingles.ravel().view(np.int64)))
        parts.append(pa.table({
            **{name: values.take(pa.array(text)) for name, values in columns.items()},
            "start": pa.array((starts - words.first[text]).astype(np.int32)),
            "length": pa.array(np.full(len(starts), length, np.int32)),
            "shingles": lists}))
    return pa.concat_tables(parts)


def item_runs(items: DataFrame, window: int, shingle: int, id_col: str, text_col: str) -> DataFrame:
    """``item_id`` and each run of an item; an item of fewer words than ``window`` is one run."""
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches):
            words = Words(part.column("text"), NOT_ALPHANUMERIC, lower=True)
            counts = words.counts[words.text_of()]
            found = []
            for length in sorted({min(int(n), window) for n in words.counts} - {0}):
                starts, shingles = _runs(words, length, shingle, None)
                own = np.minimum(counts[starts], window) == length
                found.append((length, starts[own], shingles[own]))
            if found:
                yield from _as_batch(words, {"item_id": part.column("id")}, found).to_batches()

    rows = items.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(runs, f"item_id string, {RUN}")


def find_items(docs: DataFrame, items: DataFrame, window: int = 13, shingle: int = 5, min_percent: int = 5,
               id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id",
               item_text_col: str = "text") -> DataFrame:
    """What each document holds of the items.

    Returns a row per row of ``docs``: ``id, text_hash, n_words, n_hit`` (words inside an
    occurrence of an item's run), ``items`` (their ids as strings, sorted) and
    ``contaminated`` (at least ``min_percent`` of the words are hit, and one at least).

    Words are letters, digits and all that is not ASCII, A-Z in lower case. Null texts
    have no words and are clean, as are all documents when there are no items. Items with
    a null id count for hits and are not listed. Rows that repeat an id and text get
    equal findings. Very long texts are read whole, a text at a time.
    """
    runs = materialize(item_runs(items, window, shingle, item_id_col, item_text_col), "item-runs")
    lengths = sorted(row.length for row in runs.select("length").distinct().collect())  # window values at most
    known = Bitmap.of(runs.select(F.explode("shingles").alias("hash")))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches):
            words = Words(part.column("text"), NOT_ALPHANUMERIC, lower=True)
            columns = {"id": part.column("id"), "text_hash": part.column("text_hash"), "n_words": pa.array(words.counts)}
            nothing = {"start": pa.int32(), "length": pa.int32(), "shingles": pa.list_(pa.int64())}
            yield pa.RecordBatch.from_pydict(columns | {n: pa.nulls(part.num_rows, t) for n, t in nothing.items()})
            found = [(n, *_runs(words, n, shingle, known)) for n in lengths]
            if found:
                yield from _as_batch(words, columns, found).to_batches()

    id_type = docs.schema[id_col].dataType.simpleString()
    # a row without a run for every document, then a row for every run that may match
    scanned = materialize(docs.select(*row_key(id_col, text_col), F.col(text_col).alias("text")).mapInArrow(
        scan, f"id {id_type}, text_hash bigint, n_words bigint, {RUN}"), "document-runs")
    doc_runs = (scanned.where("start is not null")
                .select("id", "text_hash", "start", "length", "shingles", F.posexplode("shingles").alias("place", "shingle")))

    frequency = doc_runs.groupBy("shingle").agg(F.count_distinct("text_hash").alias("documents"))
    item_shingles = runs.select("item_id", "length", "shingles", F.posexplode("shingles").alias("place", "shingle"))
    rarest = (item_shingles.join(frequency, "shingle", "left").groupBy("item_id", "length", "shingles")
              .agg(F.min(F.struct(F.coalesce("documents", F.lit(0)).alias("documents"), "shingle", "place")).alias("prefix"))
              .select("item_id", "length", F.col("shingles").alias("item_shingles"), "prefix.shingle", "prefix.place"))
    hits = (doc_runs.join(materialize(rarest, "item-prefixes"), ["shingle", "place", "length"])
            .where(F.col("shingles") == F.col("item_shingles")))

    # spans in order of their start; each adds the words beyond the furthest end so far
    spans = F.sort_array(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end"))))
    covered = F.aggregate("spans", F.struct(F.lit(0).alias("words"), F.lit(0).alias("upto")), lambda so_far, span: F.struct(
        (so_far["words"] + F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], so_far["upto"]))).alias("words"),
        F.greatest(so_far["upto"], span["end"]).alias("upto")), lambda so_far: so_far["words"])
    by_doc = (hits.groupBy("id", "text_hash").agg(spans.alias("spans"), F.sort_array(F.collect_set("item_id")).alias("items"))
              .select("id", "text_hash", covered.cast("long").alias("n_hit"), "items"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return join_findings(scanned.where("start is null").select("id", "text_hash", "n_words"), by_doc).select(
        "id", "text_hash", "n_words", n_hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))).alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options: object) -> DataFrame:
    """The rows of ``docs`` that ``find_items`` calls clean, with their columns unchanged."""
    found = find_items(docs, items, id_col=id_col, text_col=text_col, **options)
    bad = found.where("contaminated").select("id", "text_hash").distinct()
    return unpacked(join_findings(packed(docs, id_col, text_col), bad, "left_anti"), docs.columns)
