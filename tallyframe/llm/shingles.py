"""Word shingles of whole texts as 64-bit hashes, computed over Arrow buffers with numpy.

Words are maximal runs of characters other than space, tab, line feed, vertical tab, form feed and
carriage return; A-Z count as a-z. A text with fewer than five words has its whole word sequence as
its only shingle, and a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WIDTH = 5

_RNG = np.random.default_rng(20_240_101)
_BYTE = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_PLACE = _RNG.integers(1, 1 << 63, WIDTH, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 5
_UNBASE = pow(_BASE, -1, 1 << 64)
#: Texts are hashed in slices of about this many bytes, cut between words.
_SLICE = 1 << 18
#: The shingles of texts are made together up to this many bytes.
_TOGETHER = 1 << 22


def mixed(x: np.ndarray) -> np.ndarray:
    """Every bit of the result depends on every bit of ``x`` (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct(x: np.ndarray) -> np.ndarray:
    """The sorted distinct values of ``x``."""
    x = np.sort(x)
    return x[np.concatenate(([True], x[1:] != x[:-1]))] if len(x) else x


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


class WordHasher:
    """Hashes the words of texts. A word's hash is a polynomial in its bytes, taken from running
    sums over the slice, so no word becomes a Python object."""

    def __init__(self):
        self._up, self._down = _powers(_BASE, 2 * _SLICE), _powers(_UNBASE, 2 * _SLICE)

    def _slice(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(data) > len(self._up):  # a word longer than a slice
            self._up, self._down = _powers(_BASE, len(data)), _powers(_UNBASE, len(data))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * self._up[: len(data)], out=sums[1:])
        return mixed((sums[ends] - sums[starts]) * self._down[starts])

    def words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of all words in order, and where each text's words begin (one more entry
        than texts). Null texts have no words."""
        texts = pc.fill_null(texts, "") if texts.null_count else texts
        kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
        bounds = np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1]
        bounds = bounds.astype(np.int64)
        if not len(texts) or bounds[0] == bounds[-1]:
            return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
        data = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
        bounds = bounds - bounds[0]
        inner = bounds[:-1][np.diff(bounds) > 0]  # where a text with bytes begins
        space = _SPACE[data]
        before = np.empty(len(data), bool)
        before[0], before[1:] = True, space[:-1]
        before[inner] = True
        starts = np.flatnonzero(~space & before)
        after = np.empty(len(data), bool)
        after[-1], after[:-1] = True, space[1:]
        after[inner[1:] - 1] = True
        ends = np.flatnonzero(~space & after) + 1
        hashes = np.empty(len(starts), np.uint64)
        at = 0
        while at < len(starts):
            till = max(at + 1, int(np.searchsorted(ends, starts[at] + _SLICE, "right")))
            low = starts[at]
            hashes[at:till] = self._slice(data[low : ends[till - 1]], starts[at:till] - low, ends[at:till] - low)
            at = till
        return hashes, np.searchsorted(starts, bounds)

    def shingles(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """For each text, the hashes of its shingles in text order, repeats included."""
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(ends):
            before = ends[at - 1] if at else 0
            till = max(at + 1, int(np.searchsorted(ends, before + _TOGETHER, "right")))
            yield from self._shingles(texts.slice(at, till - at))
            at = till

    def _shingles(self, texts: pa.Array) -> Iterator[np.ndarray]:
        words, bounds = self.words(texts)
        runs = np.zeros(max(0, len(words) - WIDTH + 1), np.uint64)
        for i in range(WIDTH):
            runs += words[i : i + len(runs)] * _PLACE[i]
        runs = mixed(runs)
        for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if high - low >= WIDTH:
                yield runs[low : high - WIDTH + 1]
            elif high > low:
                yield mixed((words[low:high] * _PLACE[: high - low]).sum(keepdims=True) + np.uint64(high - low))
            else:
                yield words[:0]
