"""Words and word sequences of whole Arrow text columns, as numpy arrays.

Texts are handled as UTF-8 bytes: a word is a run of bytes that are not
separators, and separators are ASCII, so characters are never cut. A word's
64-bit hash is a polynomial over random byte values, read off prefix sums, so
the cost is a few vector operations per byte however the words fall.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table that is true for the bytes in the given inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = byte_set((0x20, 0x20), (0x09, 0x0D))
#: All of ASCII that is neither a letter nor a digit.
NOT_ALPHANUMERIC = byte_set((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, dtype=np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


class _PowerTable:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.empty(0, dtype=np.uint64)

    def upto(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < count:
            size = max(count, BLOCK_BYTES + 1)
            self.up, self.down = _powers(_BASE, size), _powers(_INVERSE, size)
        return self.up, self.down


_TABLE = _PowerTable()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Words:
    """The words of a block of texts.

    ``first[i]:first[i + 1]`` are the words of text ``i``; ``start`` and ``end``
    are byte positions in ``data``, and ``hash`` holds one value per word.
    """

    def __init__(self, texts: pa.Array, separators: np.ndarray, lower: bool = False,
                 breaks: Callable[[np.ndarray], np.ndarray] | None = None) -> None:
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        self.data = np.frombuffer(data, dtype=np.uint8)[bounds[0]:bounds[-1]] if data else np.empty(0, np.uint8)
        self.bounds = bounds - bounds[0]
        inside = np.zeros(len(self.data) + 1, dtype=bool)
        inside[:-1] = ~separators[self.data]
        edge = np.empty_like(inside)
        edge[0] = inside[0]
        np.not_equal(inside[1:], inside[:-1], out=edge[1:])
        # a word also ends where its text does, and before the bytes that breaks() gives
        cuts = self.bounds[1:-1]
        if breaks:
            cuts = np.concatenate([cuts, breaks(self.data)])
        cuts = cuts[(cuts > 0) & (cuts < len(self.data))]
        cuts = np.unique(cuts[inside[cuts] & inside[cuts - 1]]) if len(cuts) else cuts
        changes = np.flatnonzero(edge)
        if len(cuts):
            changes = np.sort(np.concatenate([changes, cuts, cuts]))
        self.start, self.end = changes[0::2], changes[1::2]
        self.first = np.searchsorted(self.start, self.bounds)
        values = _BYTE_VALUES
        if lower:
            values = values.copy()
            values[0x41:0x5B] = values[0x61:0x7B]
        up, down = _TABLE.upto(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(values[self.data] * up[:len(self.data)], out=sums[1:])
        self.hash = mix((sums[self.end] - sums[self.start]) * down[self.start])

    def __len__(self) -> int:
        return len(self.start)

    @property
    def counts(self) -> np.ndarray:
        """Words per text."""
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    @cached_property
    def _sums(self) -> np.ndarray:
        sums = np.zeros(len(self) + 1, dtype=np.uint64)
        np.cumsum(self.hash * _TABLE.upto(len(self) + 1)[0][:len(self)], out=sums[1:])
        return sums

    def span_hash(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Hashes of the ``lengths`` words from each of ``starts`` on."""
        down = _TABLE.upto(len(self) + 1)[1]
        return mix((self._sums[starts + lengths] - self._sums[starts]) * down[starts] + np.asarray(lengths, dtype=np.uint64))

    def starts(self, length: int) -> np.ndarray:
        """Words from which on a text has ``length`` words."""
        starts = np.arange(max(len(self) - length + 1, 0))
        return starts[starts + length <= np.repeat(self.first[1:], self.counts)[:len(starts)]]

    def sequences(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of ``length`` consecutive words of one text, and their first words."""
        starts = self.starts(length)
        return self.span_hash(starts, length), starts


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches into pieces of about ``BLOCK_BYTES`` of text, one row at least,
    so that a task's memory follows the longest text and not the batch size."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        part = np.cumsum(sizes) // BLOCK_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def covered(count: int, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
    """Which of ``count`` positions lie in any of the spans."""
    change = np.zeros(count + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.subtract.at(change, starts + lengths, 1)
    return np.cumsum(change[:-1]) > 0
