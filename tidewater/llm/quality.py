"""Keep or reject texts by rules that run in the cheapest order.

A sample tells how long each rule takes and how many texts it rejects. Rules then run
by rejections per second, each only on the texts that the ones before it let through.
A text is kept when no rule rejects it, so the order changes the time and not the
verdict.

Statistics that the caller wants reported are worked out for all texts. Rules that need
nothing else cost next to nothing then, and the order takes that into account.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.words import WHITE_SPACE, Words, blocks, byte_set, covered

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
LINE_FEED = byte_set((0x0A, 0x0A))


class TextBlock:
    """Texts and their statistics, each worked out when it is first asked for."""

    def __init__(self, texts: pa.Array) -> None:
        self.texts = texts

    def only(self, rows: np.ndarray) -> TextBlock:
        """The chosen texts, with the numbers that are already known of them."""
        if rows.all():
            return self
        block = TextBlock(self.texts.filter(pa.array(rows)))
        block.__dict__.update({name: self.__dict__[name][rows] for name in PER_TEXT if name in self.__dict__})
        return block

    def known(self, names: Iterable[str]) -> dict[str, np.ndarray]:
        """The named statistics of every text."""
        return {name: getattr(self, name) for name in names}

    @cached_property
    def words(self) -> Words:
        return Words(self.texts, WHITE_SPACE)

    def _bytes_per_text(self, marked: np.ndarray) -> np.ndarray:
        upto = np.concatenate([[0], np.cumsum(marked)])
        return np.diff(upto[self.words.bounds])

    def _words_per_text(self, marked: np.ndarray) -> np.ndarray:
        upto = np.concatenate([[0], np.cumsum(marked)])
        return np.diff(upto[self.words.first])

    @cached_property
    def n_words(self) -> np.ndarray:
        return self.words.counts

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Characters in words: bytes that begin a character and are not white space."""
        data = self.words.data
        return self._bytes_per_text(~WHITE_SPACE[data] & ((data & 0xC0) != 0x80))

    @cached_property
    def n_symbols(self) -> np.ndarray:
        return self._bytes_per_text(SYMBOLS[self.words.data])

    @cached_property
    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Text number and hash of each line that has a word."""
        lines = Words(self.texts, LINE_FEED)
        filled = np.searchsorted(self.words.start, lines.end) > np.searchsorted(self.words.start, lines.start)
        return lines.text_of()[filled], lines.hash[filled]

    @cached_property
    def n_lines(self) -> np.ndarray:
        """Lines that have a word."""
        return np.bincount(self.lines[0], minlength=len(self.texts))

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """Lines with a word that equal an earlier line of their text."""
        text, line = self.lines
        self.n_lines  # counted while the lines are at hand, since narrower blocks keep only numbers
        order = np.lexsort((line, text))
        again = (text[order][1:] == text[order][:-1]) & (line[order][1:] == line[order][:-1])
        return np.bincount(text[order][1:][again], minlength=len(self.texts))

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Words in sequences of eight that their text has twice or more."""
        hashes, starts = self.words.sequences(8)
        text = self.words.text_of()[starts]
        order = np.lexsort((hashes, text))
        same = (text[order][1:] == text[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
        repeated = np.zeros(len(order), dtype=bool)
        repeated[1:] |= same
        repeated[:-1] |= same
        return self._words_per_text(covered(len(self.words), starts[order[repeated]], 8))

    @cached_property
    def n_echoes(self) -> np.ndarray:
        """Words that repeat the word right before them."""
        same = np.zeros(len(self.words), dtype=bool)
        same[1:] = self.words.hash[1:] == self.words.hash[:-1]
        first = self.words.first[:-1]
        same[first[first < len(same)]] = False
        return self._words_per_text(same)

    @cached_property
    def base_failed(self) -> np.ndarray:
        """Too few words, or too many in repeated sequences."""
        return (self.n_words < 20) | (100 * self.n_repeat_words > 30 * self.n_words)


Rule = Callable[[TextBlock], np.ndarray]

#: Each rule tells which texts it rejects.
RULES: dict[str, Rule] = {
    "few_words": lambda t: t.n_words < 20,
    "repeated_sequences": lambda t: 100 * t.n_repeat_words > 30 * t.n_words,
    "symbols": lambda t: 10 * t.n_symbols > t.n_words,
    "echoed_words": lambda t: 5 * t.n_echoes > t.n_words,
    "repeated_lines": lambda t: 2 * t.n_dup_lines > t.n_lines,
    "word_length": lambda t: (t.word_chars < 2 * t.n_words) | (t.word_chars > 15 * t.n_words),
}
#: What can be reported of a text, with the type of the column.
STATISTICS = {"n_words": "bigint", "word_chars": "bigint", "n_symbols": "bigint", "n_dup_lines": "bigint",
              "n_repeat_words": "bigint", "base_failed": "boolean"}
PER_TEXT = (*STATISTICS, "n_lines", "n_echoes")


def rule_order(docs: DataFrame, rules: dict[str, Rule], sample_rows: int = 2000, text_col: str = "text",
               statistics: Sequence[str] = ()) -> list[str]:
    """Rule names by rejections per second on about ``sample_rows`` rows, where ``statistics``
    are known beforehand."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches):
            known = TextBlock(part.column("text")).known(statistics)
            for name, rule in rules.items():
                block = TextBlock(part.column("text"))
                block.__dict__.update(known)
                begin = time.perf_counter()
                rejected = int(rule(block).sum())
                yield pa.RecordBatch.from_pylist([{"rule": name, "seconds": time.perf_counter() - begin, "rejected": rejected}])

    share = min(1.0, sample_rows / max(docs.count(), 1))
    figures = (docs.select(F.col(text_col).alias("text")).sample(share, seed=1)
               .mapInArrow(measure, "rule string, seconds double, rejected bigint")
               .groupBy("rule").agg((F.sum("rejected") / F.sum("seconds")).alias("value")).collect())
    value = {row.rule: row.value for row in figures}
    return sorted(rules, key=lambda name: -value.get(name, 0.0))


def first_rejection(block: TextBlock, rules: dict[str, Rule], order: Sequence[str]) -> np.ndarray:
    """Number in ``order`` of the rule that rejects each text, or -1."""
    verdict, left = np.full(len(block.texts), -1), np.arange(len(block.texts))
    for number, name in enumerate(order):
        if len(left):
            rejected = rules[name](block)
            verdict[left[rejected]] = number
            block, left = block.only(~rejected), left[~rejected]
    return verdict


def judge_quality(docs: DataFrame, rules: dict[str, Rule] | None = None, sample_rows: int = 2000,
                  id_col: str = "doc_id", text_col: str = "text", statistics: Sequence[str] = tuple(STATISTICS)) -> DataFrame:
    """Statistics and verdict of each row.

    Returns ``<id_col>``, the chosen ``statistics`` (``n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words`` and ``base_failed``: too few words, or too many in
    repeated sequences), ``kept`` and ``rejected_by``, the rule that rejected the text
    first. Without statistics, a rejected text costs no more than the rules up to its own.

    Null and empty texts have no words and fail. Very long texts are judged whole. Repeated
    rows are judged alike; an empty table gives an empty result.
    """
    rules = rules or RULES
    order = rule_order(docs, rules, sample_rows, text_col, statistics)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(order, pa.string())
        for part in blocks(batches):
            block = TextBlock(part.column("text"))
            reported = {name: pa.array(values).cast("bool" if values.dtype == bool else "int64")
                        for name, values in block.known(statistics).items()}
            verdict = first_rejection(block, rules, order)
            yield pa.RecordBatch.from_pydict({
                "id": part.column("id"), **reported, "kept": pa.array(verdict < 0),
                "rejected_by": names.take(pa.array(verdict, mask=verdict < 0))})

    id_type = docs.schema[id_col].dataType.simpleString()
    columns = "".join(f"{name} {STATISTICS[name]}, " for name in statistics)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(judge, f"id {id_type}, {columns}kept boolean, rejected_by string"
                           ).withColumnRenamed("id", id_col)
