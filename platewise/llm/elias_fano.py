"""Sorted integers in little more than their entropy, searched many at a time."""

from __future__ import annotations

import numpy as np

_HEADER = 4
#: Low parts packed at a time; a multiple of 8, so that each lot begins with a new byte.
_KEYS_AT_ONCE = 1 << 16

#: Place of the k-th one in a byte.
_ONE_AT = np.array([[([i for i in range(8) if byte >> i & 1] + [8] * 8)[k] for k in range(8)] for byte in range(256)], np.int64)


def encode(keys: np.ndarray) -> np.ndarray:
    """Elias-Fano code of increasing integers below 2**63, as 64-bit words.

    High parts are a bit string with one zero per step and one 1 per key; low parts are packed."""
    n = len(keys)
    base = keys[0] if n else np.uint64(0)
    keys = keys - base
    top = int(keys[-1]) if n else 0
    low_bits = min(56, max(0, (top // max(n, 1)).bit_length() - 1))
    high = (keys >> np.uint64(low_bits)).astype(np.int64)
    words = (n + (int(high[-1]) if n else 0) + 1 + 63) // 64
    bits = np.zeros(words * 64, np.uint8)
    bits[high + np.arange(n)] = 1
    unary = np.packbits(bits, bitorder="little").view(np.uint64)
    low = np.zeros((n * low_bits + 63) // 64 * 8 + 8, np.uint8)
    for a in range(0, n if low_bits else 0, _KEYS_AT_ONCE):
        part = keys[a:a + _KEYS_AT_ONCE]
        digits = np.empty((len(part), low_bits), np.uint8)
        for k in range(low_bits):
            digits[:, k] = (part >> np.uint64(k)).astype(np.uint8) & 1
        packed = np.packbits(digits.ravel(), bitorder="little")
        low[a * low_bits // 8:][:len(packed)] = packed
    zeros = np.concatenate(([0], np.cumsum(64 - np.bitwise_count(unary).astype(np.int64))))[:-1].astype(np.uint64)
    return np.concatenate((np.array([n, low_bits, words, base], np.uint64), unary, zeros, low.view(np.uint64)))


class EliasFano:
    """Reads what :func:`encode` wrote, from memory or a mapped file."""

    def __init__(self, words: np.ndarray):
        self.n, self.low_bits, size, self.base = int(words[0]), int(words[1]), int(words[2]), words[3]
        self.unary, self.zeros = words[_HEADER:_HEADER + size], words[_HEADER + size:_HEADER + 2 * size]
        low = words[_HEADER + 2 * size:].view(np.uint8)
        self.low = np.ndarray((len(low) - 7,), "<u8", low, strides=(1,))

    def _zero(self, k: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of the k-th zero of the bit string (from 0): its word and the bit within."""
        word = np.searchsorted(self.zeros, k.astype(np.uint64), side="right") - 1
        left = k - self.zeros[word].astype(np.int64)
        zeros = ~self.unary[word]
        bit = np.zeros(len(k), np.int64)
        for half in (32, 16, 8):
            lower = np.bitwise_count(zeros & np.uint64((1 << half) - 1)).astype(np.int64)
            above = left >= lower
            left -= lower * above
            bit += above * half
            zeros >>= (above * half).astype(np.uint64)
        return word, bit + _ONE_AT[(zeros & np.uint64(255)).astype(np.int64), np.minimum(left, 7)]

    def _range(self, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of the first key with this high part and of the first one after it: the keys
        between two zeros."""
        word, bit = self._zero(np.maximum(step - 1, 0))
        first = step == 0
        word[first], bit[first] = 0, -1
        start = word * 64 + bit + 1 - step
        # Most often the next zero is in the same word.
        later = ~self.unary[word] & ~((np.uint64(1) << (bit + 1).astype(np.uint64)) - np.uint64(1))
        later[bit == 63] = 0
        end = word * 64 + np.bitwise_count((later & (~later + np.uint64(1))) - np.uint64(1)).astype(np.int64) - step
        far = np.flatnonzero(later == 0)
        if len(far):
            word, bit = self._zero(step[far])
            end[far] = word * 64 + bit - step[far]
        return start, np.minimum(end, self.n)

    def _low_part(self, at: np.ndarray) -> np.ndarray:
        bit = at * self.low_bits
        return (self.low[bit >> 3] >> (bit & 7).astype(np.uint64)) & np.uint64((1 << self.low_bits) - 1)

    def rank(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many keys are below each ``x``, and whether ``x`` itself is a key."""
        if not self.n:
            return np.zeros(len(x), np.int64), np.zeros(len(x), dtype=bool)
        # A number below the first key wraps around to one beyond the last.
        below = x < self.base
        x = x - self.base
        last = self.unary.size * 64 - self.n
        step, low = x >> np.uint64(self.low_bits), x & np.uint64((1 << self.low_bits) - 1)
        beyond = step >= np.uint64(last)
        start, high = self._range(np.minimum(step, np.uint64(last - 1)).astype(np.int64))
        found = np.zeros(len(x), dtype=bool)
        # Most high parts have one key or none, so the first one decides; the others are halved.
        open_ = np.flatnonzero(start < high)
        first, sought = start[open_], low[open_]
        key = self._low_part(first)
        found[open_] = key == sought
        less = np.flatnonzero(key < sought)
        open_, first, sought = open_[less], first[less] + 1, sought[less]
        start[open_] = first
        end = high[open_]
        more = np.flatnonzero(first < end)
        open_, first, end, sought = open_[more], first[more], end[more], sought[more]
        halved, wanted = open_, sought
        while len(open_):
            middle = (first + end) >> 1
            less = (self._low_part(middle) < sought) & (first < end)
            first, end = np.where(less, middle + 1, first), np.where(less, end, middle)
            more = first < end
            left = np.count_nonzero(more)
            if left < 0.7 * len(more):
                start[open_[~more]] = first[~more]
                open_, first, end, sought = open_[more], first[more], end[more], sought[more]
        at = start[halved]
        found[halved] = (at < high[halved]) & (self._low_part(np.minimum(at, self.n - 1)) == wanted)
        if beyond.any():
            start[beyond], found[beyond] = self.n, False
        if below.any():
            start[below], found[below] = 0, False
        return start, found
