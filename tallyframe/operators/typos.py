"""Words that are one edit apart, found through the strings that deleting one character leaves.

Two words of the same length differ in one place if both leave the same string without the character
there. A word is another one with a character inserted if it leaves that word without it. Hashes
stand for these strings, so that a word of any length costs a few numbers for each of its characters;
the words behind equal hashes are then compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.session import stored

_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(_BASE)
_BACK = np.uint64(pow(_BASE, -1, 1 << 64))


def _without_one(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word a row for itself (``place`` -1) and for each character left out: the hash of what
    remains. ``first`` is false where leaving out the character before gives the same string."""
    for batch in batches:
        words = batch.column("word").to_pylist()
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
        sizes = np.array([len(word) for word in words], np.int64)
        ends = np.cumsum(sizes)
        starts = ends - sizes
        # A string's hash is the sum of its codes times powers of a fixed odd number. Dividing by a power,
        # which multiplies by the inverse, moves a part of the text to another place.
        sums = np.concatenate(([np.uint64(0)], np.cumsum(codes * np.cumprod(np.full(len(codes), _STEP)))))
        to_front = np.cumprod(np.concatenate(([np.uint64(1)], np.full(len(codes), _BACK))))
        whole = (sums[ends] - sums[starts]) * to_front[starts]
        row = np.repeat(np.arange(len(words)), sizes)
        at = np.arange(len(codes))
        rest = (sums[at] - sums[starts[row]] + (sums[ends[row]] - sums[at + 1]) * _BACK) * to_front[starts[row]]
        place = at - starts[row]
        first = np.ones(len(codes), bool)
        first[1:] = (place[1:] == 0) | (codes[1:] != codes[:-1])
        rows = np.concatenate((np.arange(len(words)), row))
        columns = [
            batch.column("id").take(pa.array(rows)),
            batch.column("n").take(pa.array(rows)),
            pa.array(np.concatenate((whole, rest)).view(np.int64)),
            pa.array(np.concatenate((np.full(len(words), -1), place))),
            pa.array(np.concatenate((np.ones(len(words), bool), first))),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["id", "n", "rest", "place", "first"])


def one_edit_apart(counts: DataFrame) -> DataFrame:
    """``(word, n, suggestion, suggestion_n)``: every two words of ``counts`` (word, n; each word once) that
    differ by one inserted, deleted or replaced character, the rarer one first. Two words that occur
    equally often give no row, nor do null words.

    The joins are on what remains of a word, so only words that are one edit apart meet."""
    known = counts.where("word is not null").select("word", "n", F.monotonically_increasing_id().alias("id"))
    known = stored(known)
    rests = stored(known.mapInArrow(_without_one, "id long, n long, rest long, place long, first boolean"))
    left, right = rests.where("place >= 0"), rests.select("rest", "place", F.col("id").alias("id2"), F.col("n").alias("n2"))
    replaced = left.join(right, ["rest", "place"]).where("n < n2").select("id", "id2")
    longer = left.where("first").drop("place").join(right.where("place = -1").drop("place"), "rest").where("n <> n2")
    rarer = F.col("n") < F.col("n2")
    inserted = longer.select(
        F.when(rarer, F.col("id")).otherwise(F.col("id2")).alias("id"), F.when(rarer, F.col("id2")).otherwise(F.col("id")).alias("id2")
    )
    suggested = known.select(F.col("id").alias("id2"), F.col("word").alias("suggestion"), F.col("n").alias("suggestion_n"))
    pairs = replaced.unionByName(inserted).join(known, "id").join(suggested, "id2")
    return pairs.where(F.levenshtein("word", "suggestion", 1) == 1).select("word", "n", "suggestion", "suggestion_n")
