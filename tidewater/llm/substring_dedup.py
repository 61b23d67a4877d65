"""Remove passages that occur earlier in the corpus, however they are cut.

Two texts that share ``window`` words also share the anchor of those words: the
sequence of ``seed`` words with the smallest hash among them. Anchors are about a
seventh of all positions, and one that occurs once in the corpus settles all the windows
that it stands for. From an anchor that recurs, the match is extended both ways over its
windows. Where all its occurrences have the same surroundings, one row speaks for all of
them; only where surroundings differ are the windows compared one by one. Overlapping
windows join into maximal repeats, whose words go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.bitmap import Bitmap
from tidewater.llm.rows import join_findings, row_key
from tidewater.llm.words import WHITE_SPACE, Words, blocks, covered
from tidewater.session import materialize


def anchored_runs(words: Words, window: int, seed: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that have one anchor in common.

    Returns the anchor's hash, the first window and the number of windows of each run.
    """
    hashes, at = words.sequences(seed)
    places = np.full(len(words) + 1, np.iinfo(np.uint64).max, dtype=np.uint64)
    places[at] = hashes
    _, starts = words.sequences(window)
    least, anchor = places[starts], np.zeros(len(starts), dtype=np.int64)
    for step in range(1, window - seed + 1):
        here = places[starts + step]
        smaller = here < least
        least[smaller], anchor[smaller] = here[smaller], step
    first = np.flatnonzero(np.diff(starts + anchor, prepend=-1))
    return least[first], starts[first], np.diff(first, append=len(starts))


def _first_of_each(text: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Indices of the first row of each different (text, key); rows come in text order."""
    order = np.lexsort((np.arange(len(keys)), keys, text))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (text[order][1:] != text[order][:-1]) | (keys[order][1:] != keys[order][:-1])
    return order[new]


def _without(words: Words, removed: np.ndarray) -> pa.Array:
    """The texts made of the remaining words, joined by one space."""
    text = words.text_of()[~removed]
    starts, ends = words.start[~removed], words.end[~removed]
    last = np.ones(len(text), dtype=bool)
    last[:-1] = text[1:] != text[:-1]
    sizes = ends - starts + ~last
    upto = np.concatenate([[0], np.cumsum(sizes)])
    source = np.arange(upto[-1]) + np.repeat(starts - upto[:-1], sizes)
    data = words.data[np.minimum(source, max(len(words.data) - 1, 0))]
    data[upto[1:][~last] - 1] = 0x20
    bounds = upto[np.searchsorted(text, np.arange(len(words.first)))]
    return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [
        None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]).cast(pa.string())


def drop_repeated_passages(docs: DataFrame, window: int = 20, seed: int = 8, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """Remove each word covered by ``window`` words that also start earlier.

    Earlier means in a row with a smaller id, or before in the same text; the input
    decides, not what is left of it. Returns ``<id_col>, <text_col>, n_words, n_removed``,
    the remaining words joined by one space. Other columns are ignored.

    Null and empty texts have no words and come back empty, texts shorter than a window
    keep all words. A null id comes after all others. Rows that repeat an id are not
    earlier than one another.
    """
    rows = docs.select(*row_key(id_col, text_col), F.col(text_col).alias("text"))
    id_type = docs.schema[id_col].dataType.simpleString()

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches):
            words = Words(part.column("text"), WHITE_SPACE)
            anchor, starts, counts = anchored_runs(words, window, seed)
            around = words.span_hash(starts, counts + window - 1)
            yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(around.view(np.int64))],
                                             names=["anchor", "around"])

    recurring = materialize(
        rows.select("text").mapInArrow(anchors, "anchor bigint, around bigint").groupBy("anchor")
        .agg(F.count(F.lit(1)).alias("n"), (F.min("around") != F.max("around")).alias("differs"))
        .where("n > 1").select("anchor", "differs"), "recurring-anchors")
    recurs, differs = Bitmap.of(recurring, "anchor"), Bitmap.of(recurring.where("differs"), "anchor")

    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches):
            words = Words(part.column("text"), WHITE_SPACE)
            anchor, starts, counts = anchored_runs(words, window, seed)
            single = differs.has(anchor)
            whole = recurs.has(anchor) & ~single
            # window by window around the anchors whose surroundings differ
            each = np.repeat(starts[single] - np.cumsum(counts[single]) + counts[single], counts[single])
            each = each + np.arange(len(each))
            start = np.concatenate([starts[whole], each])
            windows = np.concatenate([counts[whole], np.ones(len(each), dtype=np.int64)])
            keys = words.span_hash(start, windows + window - 1)
            text = words.text_of()[start]
            first = _first_of_each(text, keys)
            text, start = text[first], start[first]
            yield pa.RecordBatch.from_arrays([
                part.column("id").take(pa.array(text)), part.column("text_hash").take(pa.array(text)),
                pa.array(keys[first].view(np.int64)), pa.array((start - words.first[text]).astype(np.int32)),
                pa.array((windows[first] + window - 1).astype(np.int32))], names=["id", "text_hash", "key", "start", "length"])

    found = materialize(rows.mapInArrow(
        matches, f"id {id_type}, text_hash bigint, key bigint, start int, length int"), "anchored-matches")
    earliest = materialize(found.groupBy("key").agg(F.min("id").alias("earliest"), F.count(F.lit(1)).alias("n"))
                           .where("n > 1 and earliest is not null").select("key", "earliest"), "earliest-matches")
    later = found.join(earliest, "key").where("id is null or id > earliest")
    spans = later.groupBy("id", "text_hash").agg(
        F.collect_list("start").alias("starts"), F.collect_list("length").alias("lengths"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches):
            words = Words(part.column("text"), WHITE_SPACE)
            listed = part.column("starts")
            start = listed.flatten().to_numpy() + np.repeat(words.first[:-1], listed.value_lengths().fill_null(0).to_numpy())
            length = part.column("lengths").flatten().to_numpy()
            keys, at = words.sequences(window)
            again = np.ones(len(at), dtype=bool)
            again[_first_of_each(words.text_of()[at], keys)] = False
            removed = covered(len(words), np.concatenate([start, at[again]]),
                              np.concatenate([length, np.full(again.sum(), window)]))
            gone = np.concatenate([[0], np.cumsum(removed)])
            yield pa.RecordBatch.from_arrays([part.column("id"), _without(words, removed), pa.array(words.counts),
                                              pa.array(np.diff(gone[words.first]))], names=["id", "text", "n_words", "n_removed"])

    joined = join_findings(rows, spans).select("id", "text", "starts", "lengths")
    return joined.mapInArrow(remove, f"id {id_type}, text string, n_words bigint, n_removed bigint").withColumnsRenamed(
        {"id": id_col, "text": text_col})
