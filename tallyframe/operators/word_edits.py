"""How one text became another, word by word, with as few words dropped and added as possible.

The words that stay are a longest common subsequence. It is found row by row with the old text's words
as the bits of one large integer, so a row costs a few machine operations for each 64 words. Only every
so many rows are kept, and those between them are made again on the way back.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

CHANGES = "array<struct<pos:int,dropped:array<string>,added:array<string>>>"
_ARROW_CHANGES = pa.list_(
    pa.struct([("pos", pa.int32()), ("dropped", pa.list_(pa.string())), ("added", pa.list_(pa.string()))])
)


def words_kept(old: list[str], new: list[str]) -> list[tuple[int, int]]:
    """The places in ``old`` and in ``new`` of the words of a longest common subsequence, in order."""
    places: dict[str, list[int]] = {}
    for at, word in enumerate(old):
        places.setdefault(word, []).append(at)

    @lru_cache(1024)
    def bits(word: str) -> int:
        there = np.zeros(len(old), np.uint8)
        there[places.get(word, [])] = 1
        return int.from_bytes(np.packbits(there, bitorder="little").tobytes(), "little")

    every = (1 << len(old)) - 1

    def rows(row: int, words: list[str]) -> Iterator[int]:
        """After each word the row: its bit is 0 where the old text up to there has one more word in common."""
        for word in words:
            hit = row & bits(word)
            row = ((row + hit) | (row - hit)) & every
            yield row

    step = isqrt(len(new)) + 1
    starts = [every]
    for low in range(0, len(new), step):
        for row in rows(starts[-1], new[low : low + step]):
            last = row
        starts.append(last)
    kept, i = [], len(old)
    for low, start in reversed(list(zip(range(0, len(new), step), starts))):
        known = list(rows(start, new[low : low + step]))
        j = low + len(known)
        while i and j > low:
            if known[j - 1 - low] >> (i - 1) & 1:
                i -= 1
            elif old[i - 1] != new[j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                kept.append((i, j))
    return kept[::-1]


def word_changes(old: list[str], new: list[str]) -> list[tuple[int, list[str], list[str]]]:
    """``(pos, dropped, added)`` in order: after ``pos`` words of ``old``, which words go and which come."""
    same = next((i for i, (a, b) in enumerate(zip(old, new)) if a != b), min(len(old), len(new)))
    left, right = old[same:], new[same:]
    changes, i, j = [], 0, 0
    for a, b in [*words_kept(left, right), (len(left), len(right))]:
        if a > i or b > j:
            changes.append((same + i, left[i:a], right[j:b]))
        i, j = a + 1, b + 1
    return changes


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [word_changes(old.as_py(), new.as_py()) for old, new in zip(batch.column(2), batch.column(3))]
        rows = [[{"pos": pos, "dropped": dropped, "added": added} for pos, dropped, added in changes] for changes in found]
        sums = [pa.array([sum(len(x[part]) for x in changes) for changes in found], pa.int64()) for part in (1, 2)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), *sums, pa.array(rows, _ARROW_CHANGES)],
            ["id", "parent", "dropped_words", "added_words", "changes"],
        )


def edits(pairs: DataFrame) -> DataFrame:
    """``(id, parent, dropped_words, added_words, changes)`` for ``pairs`` (id, parent, old, new), where old
    and new are the words of the parent and of the text made from it."""
    return pairs.select("id", "parent", "old", "new").mapInArrow(
        _edits, f"id long, parent long, dropped_words long, added_words long, changes {CHANGES}"
    )
