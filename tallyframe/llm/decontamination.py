"""Benchmark passages inside documents: SimHash over item-sized windows, verified exactly.

An item is the multiset of its five-word shingles. Every document window with as many shingles as
an item is compared with it: by their 64-bit SimHash fingerprints first, then by exact weighted
similarity (the sum of the smaller counts over the sum of the larger ones). A document with fewer
shingles than the item is compared with it as a whole.

**No window is missed for the sake of speed.** A window as similar as asked for shares most of its
shingles with the benchmark, so windows with fewer known shingles need no fingerprint. Fingerprints
are looked up in eight tables, one for each byte: two fingerprints within ``RADIUS`` differ by at
most two bits in some byte, and each item stands under all such bytes. At a similarity of 0.8 the
fingerprints differ by 10 bits on average, and by more than ``RADIUS`` in one of 100,000 cases.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.shingles import WordHasher, mixed
from tallyframe.sources.tables import read_table

RADIUS = 23
#: Items sent to the tasks at once. A larger benchmark is searched in several blocks.
BLOCK_ITEMS = 5_000

_NEAR = [0, *(1 << i for i in range(8)), *(1 << i | 1 << j for i, j in combinations(range(8), 2))]
_KNOWN_BITS = 20
_WINDOWS = 2_000


def _signs(shingles: np.ndarray) -> np.ndarray:
    """+1 or -1 for each bit of each shingle."""
    bits = np.unpackbits(shingles.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1)
    return bits.astype(np.int32) * 2 - 1


def _packed(sums: np.ndarray) -> np.ndarray:
    """Fingerprints, as rows of eight bytes, of the summed signs."""
    return np.packbits(sums > 0, axis=1)


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared over all occurrences of the shingles of ``a`` and ``b``."""
    names, place = np.unique(np.concatenate((a, b)), return_inverse=True)
    x, y = np.bincount(place[: len(a)], minlength=len(names)), np.bincount(place[len(a) :], minlength=len(names))
    return float(np.minimum(x, y).sum() / np.maximum(x, y).sum())


class ItemIndex:
    """A block of benchmark items, ready to be searched for in documents."""

    def __init__(self, item_ids: list[int], texts: list[str], least: float):
        shingles = list(WordHasher().shingles(pa.array(texts, pa.string())))
        filled = [i for i, x in enumerate(shingles) if len(x)]
        self.ids, self.items, self.least = [item_ids[i] for i in filled], [shingles[i] for i in filled], least
        self.known = np.unique(np.concatenate(self.items or [np.zeros(0, np.uint64)]))
        self.maybe = np.zeros(1 << _KNOWN_BITS, bool)
        self.maybe[self.known >> np.uint64(64 - _KNOWN_BITS)] = True
        self.prints = _packed(np.array([_signs(x).sum(axis=0) for x in self.items]).reshape(-1, 64))
        #: For each item size: its items, and which of them stand under a byte at each of eight places.
        self.tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        sizes = np.array([len(x) for x in self.items], np.int64)
        for size in np.unique(sizes).tolist():
            items = np.flatnonzero(sizes == size)
            near = np.zeros((8, 256, len(items)), bool)
            for flips in _NEAR:
                near[np.arange(8)[:, None], self.prints[items].T ^ flips, np.arange(len(items))] = True
            self.tables[size] = items, near

    def _windows(self, known: np.ndarray, size: int) -> np.ndarray:
        """Where windows begin that hold enough known shingles to be similar to an item of ``size``.
        A shorter document is one window."""
        width = min(size, len(known) - 1)
        return np.flatnonzero(known[width:] - known[:-width] >= self.least * size - 1e-9)

    def search(self, shingles: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
        """``(item_id, start, size, similarity)`` of the best window for each item found in a
        document; start and size count shingles."""
        hits = np.flatnonzero(self.maybe[shingles >> np.uint64(64 - _KNOWN_BITS)])
        if len(hits):  # some are false
            place = np.minimum(np.searchsorted(self.known, shingles[hits]), len(self.known) - 1)
            hits = hits[self.known[place] == shingles[hits]]
        if not len(hits):
            return
        known = np.zeros(len(shingles) + 1, np.int64)
        known[hits + 1] = 1
        known = np.cumsum(known)
        low = max(0, int(hits[0]) - max(self.tables))
        near_hits = shingles[low : int(hits[-1]) + max(self.tables)]
        sums = np.zeros((len(near_hits) + 1, 64), np.int32)
        np.cumsum(_signs(near_hits), axis=0, out=sums[1:])
        best: dict[int, tuple[float, int]] = {}
        for size, (items, near) in self.tables.items():
            every = self._windows(known, size)
            width = min(size, len(shingles))
            for at in range(0, len(every), _WINDOWS):
                starts = every[at : at + _WINDOWS]
                prints = _packed(sums[starts - low + width] - sums[starts - low])
                looked_up = near[np.arange(8), prints].any(axis=1)  # windows by items
                windows, found = np.nonzero(looked_up)
                apart = np.bitwise_count(prints[windows] ^ self.prints[items[found]]).sum(axis=1)
                close = apart <= RADIUS
                for start, item in zip(starts[windows[close]].tolist(), items[found[close]].tolist()):
                    similarity = weighted_similarity(shingles[start : start + width], self.items[item])
                    if similarity >= self.least:
                        best[item] = max(best.get(item, (0.0, 0)), (similarity, -start))
        for item, (similarity, start) in sorted(best.items()):
            yield self.ids[item], -start, min(len(self.items[item]), len(shingles)), similarity


FOUND = "doc_id long, item_id long, start long, words long, similarity double"


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, least: float = 0.8) -> DataFrame:
    """Each item of ``benchmark`` (item_id, text) that a document of ``docs`` (doc_id, text) holds:
    ``doc_id, item_id``, the ``start`` and number of ``words`` of the most similar window, and the
    ``similarity``, at least ``least``.

    Null and empty texts hold nothing and are held by nothing. An item with fewer than five words is
    only found as a whole document of the same words. Repeated rows are repeated in the result."""
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null")
    blocks = max(1, -(-items.count() // BLOCK_ITEMS))
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()  # one block
        part = docs.mapInArrow(_searcher(ItemIndex([r[0] for r in rows], [r[1] for r in rows], least)), FOUND)
        found = part if found is None else found.unionByName(part)
    return found


def _searcher(index: ItemIndex):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            rows = [
                (doc_id.as_py(), item_id, start, size + 4, similarity)
                for doc_id, shingles in zip(batch.column(0), hasher.shingles(batch.column(1)))
                for item_id, start, size, similarity in index.search(shingles)
            ]
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.int64()] * 4 + [pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, kinds)],
                ["doc_id", "item_id", "start", "words", "similarity"],
            )

    return search


def benchmark_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of the ``benchmark`` table in the whole ``documents`` table."""
    return benchmark_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
