"""Vectorised word handling on Arrow text columns.

The corpus operators that run in Python tasks read whole texts as one byte buffer per batch and
work on word positions and 64-bit word hashes, so their cost per word is a few array operations.
Every text is followed by one added space in the buffer; null texts are empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 2 << 20
_SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15

# Words are runs of anything but the space and the control characters tab to carriage return.
PLAIN_WORD = np.ones(256, dtype=bool)
PLAIN_WORD[[0x20, *range(0x09, 0x0E)]] = False

# Words are runs of ASCII letters, digits and non-ASCII characters.
LETTER_WORD = np.zeros(256, dtype=bool)
LETTER_WORD[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_POWERS = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def _powers(n: int) -> list[np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    if len(_POWERS[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, 1 << 16), base, dtype=np.uint64)
            steps[0] = 1
            _POWERS[i] = np.multiply.accumulate(steps)
    return _POWERS


def _range_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of each range of ``values``, whatever the range's place."""
    power, inverse = _powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * power[: len(values)], out=sums[1:])
    return (sums[ends] - sums[starts]) * inverse[starts]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes of each span; spans are in order and do not overlap."""
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        low = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, low + _SLICE_BYTES, side="right")))
        out[i:j] = _range_sums(_BYTE_CODES[data[low : ends[j - 1]]], starts[i:j] - low, ends[i:j] - low)
        i = j
    return mix(out)


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one buffer, each followed by a space, and where each text begins."""
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], texts.type)
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    n = len(texts)
    if not n:
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offsets, raw = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + n + 1]
    raw = np.frombuffer(raw, dtype=np.uint8)[offsets[0] : offsets[-1]] if raw else np.zeros(0, dtype=np.uint8)
    begins = np.concatenate([[0], np.cumsum(np.diff(offsets) + 1)])
    data = np.full(begins[-1], 0x20, dtype=np.uint8)
    own = np.ones(len(data), dtype=bool)
    own[begins[1:] - 1] = False
    data[own] = raw
    return data, begins


@dataclass
class Words:
    """The words of a batch of texts: byte spans in order, and each text's first word."""

    data: np.ndarray
    begins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """Words per text."""
        return np.diff(self.first)

    @property
    def texts(self) -> np.ndarray:
        """For each word, the number of its text in the batch."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)

    def spaced(self) -> tuple[bytes, np.ndarray, np.ndarray]:
        """The words one space apart, whatever stood between them, with their new places."""
        sizes = self.ends - self.starts
        ends = np.cumsum(sizes + 1) - 1
        steps = np.zeros(len(self.data) + 2, dtype=np.int8)
        steps[self.starts] += 1
        steps[self.ends + 1] -= 1
        data = self.data[np.cumsum(steps[:-2], dtype=np.int8) > 0]
        data[ends] = 0x20
        return data.tobytes(), ends - sizes, ends

    def per_text(self, of_words: np.ndarray) -> np.ndarray:
        """Sum of a value per word over each text."""
        sums = np.concatenate([[0], np.cumsum(of_words)])
        return sums[self.first[1:]] - sums[self.first[:-1]]


def read_words(texts: pa.Array | pa.ChunkedArray, word: np.ndarray = PLAIN_WORD, lower: bool = False) -> Words:
    """Find the words of each text; ``lower`` first lower-cases A-Z and nothing else."""
    data, begins = text_bytes(texts)
    if lower:
        data = LOWER[data]
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = word[data]
    edges = np.diff(inside)
    starts = np.flatnonzero(edges == 1)
    return Words(data, begins, starts, np.flatnonzero(edges == -1), np.searchsorted(starts, begins))


def windows(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``size`` consecutive words within one text."""
    n = len(hashes)
    if n < size:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    left = np.repeat(words.first[1:], words.counts) - np.arange(n)
    at = np.flatnonzero(left >= size)
    return at, mix(_range_sums(hashes, at, at + size))


def covered(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of ``n`` places lie in a run of ``size`` that begins at one of the distinct ``starts``."""
    steps = np.zeros(n + size + 1, dtype=np.int64)
    steps[starts] += 1
    steps[starts + size] -= 1
    return np.cumsum(steps)[:n] > 0


def sum_equal(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of their counts."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, dtype=np.int64)
    return keys[first], np.add.reduceat(counts[order], first) if len(keys) else counts


def small_batches(
    batches: Iterable[pa.RecordBatch], texts: Callable[[pa.RecordBatch], pa.Array], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that one holds at most ``max_bytes`` of text, or a single longer text."""
    for batch in batches:
        sizes = np.asarray(pc.binary_length(texts(batch).cast(pa.large_binary())).fill_null(0))
        total = np.cumsum(sizes + 1)
        i = 0
        while i < batch.num_rows:
            done = total[i - 1] if i else 0
            j = max(i + 1, int(np.searchsorted(total, done + max_bytes, side="right")))
            yield batch.slice(i, j - i)
            i = j
