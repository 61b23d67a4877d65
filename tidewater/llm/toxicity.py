"""Tell toxic texts by which of two dictionaries compresses them better.

One zstandard dictionary is trained on what toxic texts say much more often than
ordinary ones, and one on the rest of ordinary text. A window of text that the first
shortens and the second does not speaks for toxicity. Windows are single words, since
marking words are rare in a toxic text, and phrases of up to three words, since everyday
words can be abuse together. A phrase can only be in the toxic dictionary if all its
words are, so no other phrases are tried. Each different window is compressed once per
task.

How much a pair of compressed lengths says, and from which score on a text counts as
toxic, is calibrated on labelled texts that took no part in the dictionaries.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard as zstd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.words import NOT_ALPHANUMERIC, Words, blocks, mix

THRESHOLD = 0.7
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Both dictionaries end with this, and so does every window. The compressor looks for no
#: match in the last bytes of its input, which would otherwise hide short words.
PADDING = b" 0123456789."
ORDINARY_BYTES, TOXIC_BYTES = 16384, 8192
LONGEST = 15  # compressed lengths are told apart up to so many bytes
CELLS = (LONGEST + 1) ** 2
PHRASE = 3  # words of the longest windows
#: Toxic texts say a typical word or phrase so many times as often as ordinary ones.
TYPICAL = 3
#: By so many standard deviations at least. Texts hold far more different phrases than
#: words, so more phrases are typical by chance.
SURE_WORD, SURE_PHRASE = 4, 5


def words_of(text: str) -> list[bytes]:
    return WORD.findall(text.encode().lower())


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """The content of a trained dictionary; the samples themselves where they are too few to train on."""
    try:
        content = zstd.train_dictionary(size, samples, level=3).as_bytes()
        return content[content.find(b" ", 200):]  # without the entropy tables at its head
    except zstd.ZstdError:
        return b"".join(samples)[-size:]


@dataclass
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    evidence: np.ndarray | None = None  # log odds of toxic text for each pair of compressed lengths
    slope: float = 1.0
    cut: float = 0.0

    def __post_init__(self) -> None:
        self.compressors, self.cells = None, {}

    def __getstate__(self) -> dict[str, object]:
        return self.__dict__ | {"compressors": None, "cells": {}}

    def cell(self, window: bytes) -> int:
        """The pair of lengths that both dictionaries compress a window to, as one number."""
        if self.compressors is None:
            parameters = zstd.ZstdCompressionParameters(
                format=zstd.FORMAT_ZSTD1_MAGICLESS, write_content_size=False, write_checksum=False, write_dict_id=False,
                strategy=zstd.STRATEGY_BTLAZY2, min_match=4, window_log=15, hash_log=15, chain_log=16, search_log=5)
            self.compressors = []
            for content in (self.ordinary, self.ordinary + self.toxic):
                dictionary = zstd.ZstdCompressionDict(content + PADDING, dict_type=zstd.DICT_TYPE_RAWCONTENT)
                dictionary.precompute_compress(compression_params=parameters)
                self.compressors.append(zstd.ZstdCompressor(dict_data=dictionary, compression_params=parameters))
            self.shortest = len(self.compressors[0].compress(PADDING))
        window = b" " + window + PADDING
        a, b = (min(max(len(c.compress(window)) - self.shortest, 0), LONGEST) for c in self.compressors)
        return a * (LONGEST + 1) + b

    def windows(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, Words]:
        """Cell and text number of every word, and of the phrases that the toxic dictionary
        may hold. Each length of phrase has cells of its own."""
        words = Words(texts, NOT_ALPHANUMERIC, lower=True)
        known = np.isin(words.hash, Words(pa.array([self.toxic]), NOT_ALPHANUMERIC).hash)
        text, data = words.text_of(), words.data.tobytes()
        found, owners = [], []
        for length in range(1, PHRASE + 1):
            hashes, starts = (words.hash, np.arange(len(words))) if length == 1 else words.sequences(length)
            if length > 1:
                possible = np.logical_and.reduce([known[starts + i] for i in range(length)])
                hashes, starts = hashes[possible], starts[possible]
            keys, at, which = np.unique(hashes, return_index=True, return_inverse=True)
            if len(self.cells) > 1_000_000:
                self.cells = {}
            cells = np.empty(len(keys), dtype=np.int64)
            spans = zip(words.start[starts[at]].tolist(), words.end[starts[at] + length - 1].tolist())
            for i, (key, (begin, end)) in enumerate(zip(keys.tolist(), spans)):
                cell = self.cells.get(key)
                if cell is None:
                    cell = self.cells[key] = self.cell(b" ".join(WORD.findall(data[begin:end].lower())))
                cells[i] = cell
            found.append(cells[which] + (length - 1) * CELLS)
            owners.append(text[starts])
        return np.concatenate(found), np.concatenate(owners), words

    def statistic(self, texts: pa.Array) -> np.ndarray:
        """Evidence per text, in units of its spread, which grows with the root of the length."""
        cells, text, words = self.windows(texts)
        return np.bincount(text, self.evidence[cells], minlength=len(texts)) / np.sqrt(words.counts + 5)

    def score(self, texts: pa.Array) -> np.ndarray:
        """From 0 to 1; toxic from ``THRESHOLD`` on."""
        level = np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(self.slope * (self.statistic(texts) - self.cut) + level, -30, 30)))


def _best_cut(statistic: np.ndarray, toxic: np.ndarray) -> float:
    """The middle of the gap at which the F1 score is best."""
    order = np.argsort(-statistic, kind="stable")
    value, hits = statistic[order], np.cumsum(toxic[order])
    f1 = 2 * hits / (np.arange(1, len(value) + 1) + toxic.sum())
    f1[:-1][value[:-1] == value[1:]] = 0
    best = int(f1.argmax())
    return float(value[best] + value[best + 1]) / 2 if best + 1 < len(value) else float(value[best]) - 1


def typical_places(said: np.ndarray, toxic: np.ndarray, least: int) -> np.ndarray:
    """Which places hold a word or phrase that is typical of toxic texts.

    ``said`` has a number for each word, and 0 before and after each text; ``toxic`` tells
    which places are of toxic texts. Copies of one text repeat its chance words, so a
    phrase counts once for each pair of words that it stands between, and must stand
    between ``least`` different ones in toxic texts. Phrases with a typical part are left out.
    """
    typical = np.zeros(len(said), dtype=bool)
    for length in range(1, PHRASE + 1):
        free = (said > 0) & ~typical
        starts = np.arange(1, max(len(said) - length, 1))
        starts = starts[np.logical_and.reduce([free[starts + i] for i in range(length)])]
        phrase = said[starts]
        for i in range(1, length):
            phrase = mix(phrase) + said[starts + i]
        between = mix(mix(mix(phrase) + said[starts - 1]) + said[starts + length]) + toxic[starts]
        once = np.unique(between, return_index=True)[1]
        which = np.unique(phrase, return_inverse=True)[1]
        in_toxic, in_ordinary = (np.bincount(which[once[toxic[starts[once]] == label]], minlength=which.max(initial=-1) + 1)
                                 for label in (True, False))
        expected = (in_ordinary + 1) * in_toxic.sum() / max(in_ordinary.sum(), 1)
        sure = 2 * (np.sqrt(in_toxic) - np.sqrt(expected)) >= (SURE_WORD if length == 1 else SURE_PHRASE)
        chosen = sure & (in_toxic >= least) & (in_toxic >= TYPICAL * expected)
        places = starts[chosen[which]]
        for i in range(length):
            typical[places + i] = True
    return typical


def fit(texts: Iterable[str], toxic: Iterable[bool]) -> ToxicityModel | None:
    """Train on labelled texts; every third is kept for calibration. None unless both
    labels occur in either part."""
    rows = list(zip(texts, map(bool, toxic)))
    held, used = rows[::3], [row for i, row in enumerate(rows) if i % 3]
    if any(len({label for _, label in part}) < 2 for part in (held, used)):
        return None
    numbers: dict[bytes, int] = {}
    said, bounds = array("Q", [0]), [1]
    for text, _ in used:
        said.extend(numbers.setdefault(word, len(numbers) + 1) for word in words_of(text))
        said.append(0)
        bounds.append(len(said))
    del numbers
    of_toxic = np.repeat([False, *(label for _, label in used)], np.diff(bounds, prepend=0))
    least = max(2, round(sum(label for _, label in used) / 250))
    typical = typical_places(np.array(said, dtype=np.uint64), of_toxic, least)
    samples: tuple[list[bytes], list[bytes]] = ([], [])
    for (text, label), begin, end in zip(used, bounds, bounds[1:]):
        runs = groupby(zip(typical[begin:end].tolist(), words_of(text)), key=lambda place: place[0])
        if kept := [b" ".join(word for _, word in run) for is_typical, run in runs if is_typical == label]:
            samples[label].append(b" " + b" . ".join(kept) + b" ")
    model = ToxicityModel(_dictionary(samples[False], ORDINARY_BYTES), _dictionary(samples[True], TOXIC_BYTES))

    texts_held, labels = pa.array([text for text, _ in held]), np.array([label for _, label in held])
    cells, text, _ = model.windows(texts_held)
    of_toxic = labels[text]
    size = PHRASE * CELLS
    ordinary = np.bincount(cells[~of_toxic], minlength=size) + 0.2
    share = ordinary / ordinary.sum()
    marked = np.bincount(cells[of_toxic], minlength=size) + 0.2 * size * share
    model.evidence = np.log(marked / marked.sum() / share)
    statistic = model.statistic(texts_held)
    model.cut = _best_cut(statistic, labels)
    model.slope = 4 / max(float(np.median(statistic[labels])) - model.cut, 1e-3)
    return model


def learn(docs: DataFrame, labels: DataFrame, per_label: tuple[int, int], id_col: str, text_col: str,
          label_col: str) -> ToxicityModel | None:
    """Fit on at most ``per_label`` ordinary and toxic rows, drawn by a hash of the id. The
    sample has a fixed size, so one task trains on it and only the model reaches the driver."""
    chosen = [labels.where(F.col(label_col) == label).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(rows) for label, rows in enumerate(per_label)]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    sample = texts.join(F.broadcast(chosen[0].unionAll(chosen[1])), "id").repartition(1)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [batch for batch in batches if batch.num_rows]
        if rows:
            table = pa.Table.from_batches(rows).sort_by("id")
            if model := fit(table["text"].to_pylist(), table["label"].to_pylist()):
                yield pa.RecordBatch.from_pylist([{
                    "ordinary": model.ordinary, "toxic": model.toxic, "evidence": model.evidence.tolist(),
                    "slope": model.slope, "cut": model.cut}])

    found = sample.mapInArrow(train, "ordinary binary, toxic binary, evidence array<double>, slope double, cut double").first()
    return found and ToxicityModel(bytes(found.ordinary), bytes(found.toxic), np.array(found.evidence), found.slope, found.cut)


def score_texts(docs: DataFrame, labels: DataFrame, per_label: tuple[int, int] = (8000, 1500), id_col: str = "doc_id",
                text_col: str = "text", label_col: str = "toxic") -> DataFrame:
    """The columns of ``docs`` followed by ``score``, from 0 to 1 and toxic from 0.7 on.

    The model learns from ``labels`` (``<id_col>, <label_col>`` 0 or 1), at most
    ``per_label`` ordinary and toxic rows of it, and sees nothing of a row but its text.
    Null and empty texts score as texts that say nothing, below 0.7. When either label is
    missing there is nothing to learn, and all scores are 0. An existing column ``score``
    is replaced.
    """
    model = learn(docs, labels, per_label, id_col, text_col, label_col)
    if model is None:
        return docs.withColumn("score", F.lit(0.0))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches, text_col):
            column = pa.array(model.score(part.column(text_col)))
            yield pa.RecordBatch.from_arrays([*part.columns, column], names=[*part.schema.names, "score"])

    docs = docs.drop("score")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(score, f"{fields}, score double")


def drop_toxic(docs: DataFrame, labels: DataFrame, per_label: tuple[int, int] = (8000, 1500), id_col: str = "doc_id",
               text_col: str = "text", label_col: str = "toxic") -> DataFrame:
    """The rows of ``docs`` that score below 0.7, columns unchanged; all rows where the
    labels leave nothing to learn."""
    model = learn(docs, labels, per_label, id_col, text_col, label_col)
    if model is None:
        return docs

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches, text_col):
            yield part.filter(pa.array(model.score(part.column(text_col)) < THRESHOLD))

    return docs.mapInArrow(keep, docs.schema)
