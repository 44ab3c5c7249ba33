"""Words, lines and their hashes for whole Arrow columns of text at a time.

A word is a maximal run of characters other than space and the controls 0x09 to 0x0D. All of these
are single bytes in UTF-8, so words are found on the raw bytes of an Arrow string column. Spans are
hashed with a polynomial over 64-bit integers, from prefix sums: every word, line and n-gram of a
slice of the column costs a few vectorised passes and no Python loop.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text per slice. A longer document makes a slice of its own; arrays of eight bytes per text byte
# then still fit a worker's memory.
SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_STEP = np.uint64(0xD6E8FEB86659FD93)

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of the public SplitMix64 generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
_BYTES_FOLDED = _BYTES.copy()
_BYTES_FOLDED[65:91] = _BYTES[97:123]

_powers = {int(_BASE): np.ones(1, np.uint64), int(_BASE_INVERSE): np.ones(1, np.uint64)}


def _power(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n-1; kept between slices up to the usual slice length."""
    known = _powers[int(base)]
    if len(known) < n:
        size = max(n, SLICE_BYTES + (1 << 16))
        known = np.full(size, base, dtype=np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if n <= SLICE_BYTES + (1 << 16):
            _powers[int(base)] = known
    return known[:n]


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Batches cut between rows so that the text of ``column`` in each is at most ``size`` bytes,
    unless a single row is longer."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = int(ends[at - 1]) if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(at, to - at)
            at = to


class Text:
    """The bytes of one text column with the positions of its words.

    ``starts``/``ends`` are byte positions of words in ``data``, ``doc`` the row of each word;
    ``bounds[i]:bounds[i + 1]`` are the bytes of row i. Null texts are empty. ``between`` flags the
    single-byte characters that separate words."""

    def __init__(self, column: pa.Array, between: np.ndarray = SPACE):
        column = pc.fill_null(column, "").cast(pa.large_string())
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
        raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        self.data = raw[bounds[0]:bounds[-1]]
        self.bounds = bounds - bounds[0]
        self.rows = len(column)
        self.in_word = ~between[self.data]
        cut = np.zeros(len(self.data) + 1, dtype=bool)
        cut[self.bounds] = True
        outside = np.concatenate(([True], ~self.in_word, [True]))
        self.starts = np.flatnonzero(self.in_word & (outside[:-2] | cut[:-1]))
        self.ends = np.flatnonzero(self.in_word & (outside[2:] | cut[1:])) + 1
        self.doc = self.row_of(self.starts)
        self.n_words = np.bincount(self.doc, minlength=self.rows)

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds[1:], positions, side="right")

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray, fold: bool = True) -> np.ndarray:
        """64-bit hashes of byte spans; with ``fold``, A-Z count as a-z."""
        n = len(self.data)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((_BYTES_FOLDED if fold else _BYTES)[self.data] * _power(_BASE, n), out=sums[1:])
        return mix((sums[ends] - sums[starts]) * _power(_BASE_INVERSE, n + 1)[starts])

    def word_hashes(self, fold: bool = True) -> np.ndarray:
        return self.hash_spans(self.starts, self.ends, fold)

    def per_row(self, flags: np.ndarray) -> np.ndarray:
        """How many of the flagged bytes lie in each row."""
        return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[self.bounds])


def ngrams(hashes: np.ndarray, doc: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``n`` words within a row, and the index of each run's first word."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    last = len(hashes) - n + 1
    total = np.zeros(last, np.uint64)
    for k in range(n):
        total = total * _STEP + hashes[k:k + last]
    at = np.flatnonzero(doc[:last] == doc[n - 1:])
    return mix(total[at]), at


def counts_in_row(hashes: np.ndarray, row: np.ndarray) -> np.ndarray:
    """For each item, how often its hash occurs in its row."""
    _, inverse, counts = np.unique(hashes + mix(row.astype(np.uint64) + np.uint64(1)), return_inverse=True, return_counts=True)
    return counts[inverse]
