"""Spelling variants: words one edit away from a much more frequent word.

An edit inserts, deletes or replaces one character. To find all pairs of words one edit apart without
comparing all words, letters are hashed to ``SYMBOLS`` symbols. Words one edit apart are then equal or
one edit apart in the reduced alphabet too, where a word has few neighbours: each word's reduced form
and whole one-edit neighbourhood are generated and joined with the reduced vocabulary. Every match is
verified on the words themselves.

A replacement is generated from the word with the smaller symbol, and an insertion into one word is a
deletion from the other, so each pair of words meets once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.shingles import mixed
from tallyframe.operators.graph import roots_and_depths
from tallyframe.operators.ordering import number_rows
from tallyframe.session import stored

SYMBOLS = 8
#: Longer words are not copied to each of their neighbours but looked up again for those that match.
COPIED = 64
#: Neighbours generated at once.
_AT_ONCE = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 5
_UNBASE = np.uint64(pow(_BASE, -1, 1 << 64))


UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows (place, word) whose words have the same length, with the words' symbols from 1 on."""
    lengths = pc.utf8_length(batch.column("word")).to_numpy(zero_copy_only=False)
    order = np.argsort(lengths, kind="stable")
    at = 0
    while at < len(order):
        length = int(lengths[order[at]])
        till = int(np.searchsorted(lengths[order], length, "right"))
        till = min(till, at + max(1, _AT_ONCE // (length * (SYMBOLS + 1) + 1)))
        rows = batch.take(pa.array(order[at:till]))
        points = np.frombuffer("".join(rows.column("word").to_pylist()).encode("utf-32-le"), "<u4")
        symbols = mixed(points.astype(np.uint64)) % np.uint64(SYMBOLS) + np.uint64(1)
        yield rows, symbols.reshape(till - at, length)
        at = till


def _sums(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums of the polynomials that name reduced words, and the powers in them."""
    powers = np.full(symbols.shape[1], _BASE, np.uint64)
    powers[:1] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    sums = np.zeros((symbols.shape[0], symbols.shape[1] + 1), np.uint64)
    np.cumsum(symbols * powers, axis=1, out=sums[:, 1:])
    return sums, powers


def _tail(length: int) -> np.uint64:
    """What tells reduced words of different lengths apart."""
    return np.uint64(length * 0xD1B54A32D192ED03 % (1 << 64))


def _reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(place, word, key)``: the key of each word's reduced form."""
    for batch in batches:
        for rows, symbols in _by_length(batch):
            keys = mixed(_sums(symbols)[0][:, -1] + _tail(symbols.shape[1]))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(keys.view(np.int64))], ["place", "word", "key"])


def neighbourhoods(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The keys of the reduced words, each followed by those of its neighbours, and how many each has."""
    sums, powers = _sums(symbols)
    n, length = symbols.shape
    whole, tail = sums[:, -1:], _tail(length)
    keys, used = [mixed(whole + tail)], [np.ones((n, 1), bool)]
    for symbol in range(2, SYMBOLS + 1):
        keys.append(mixed(whole + (np.uint64(symbol) - symbols) * powers + tail))
        used.append(symbols < symbol)
    without = sums[:, :-1] + (whole - sums[:, 1:]) * _UNBASE
    keys.append(mixed(without + _tail(length - 1)))
    used.append(np.concatenate((np.ones((n, min(length, 1)), bool), symbols[:, 1:] != symbols[:, :-1]), axis=1))
    used = np.concatenate(used, axis=1)
    return np.concatenate(keys, axis=1)[used], used.sum(axis=1)


def _near_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(place, word, keys)``; ``word`` is null where it is longer than ``COPIED``."""
    for batch in batches:
        for rows, symbols in _by_length(batch):
            keys, counts = neighbourhoods(symbols)
            bounds = pa.array(np.concatenate(([0], np.cumsum(counts))).astype(np.int32))
            words = rows.column("word") if symbols.shape[1] <= COPIED else pa.nulls(len(rows), pa.string())
            lists = pa.ListArray.from_arrays(bounds, pa.array(keys.view(np.int64)))
            yield pa.RecordBatch.from_arrays([rows.column("place"), words, lists], ["place", "word", "keys"])


def near_words(words: DataFrame) -> DataFrame:
    """``(a, b)``: the places of each two of ``words`` (place, word) that are one edit apart, once."""
    kinds = "place long, word string"
    reduced = stored(words.select("place", "word").mapInArrow(_reduced, f"{kinds}, key long"))
    met = (
        words.select("place", "word").mapInArrow(_near_keys, f"{kinds}, keys array<long>")
        .select(F.col("place").alias("a"), F.col("word").alias("word_a"), F.posexplode("keys").alias("i", "key"))
        .join(reduced.select("key", F.col("place").alias("b"), F.col("word").alias("word_b")).hint("shuffle_hash"), "key")
        # The first key is the word's own, by which words of the same reduced form meet twice.
        .where("a <> b and (i > 0 or a < b)")
    )
    near = stored(met.where("word_a is null or levenshtein(word_a, word_b, 1) = 1").select("a", "b", F.col("word_a").isNull().alias("unsure")))
    long = near.where("unsure").select("a", "b")
    for side in "ab":
        long = long.join(words.select(F.col("place").alias(side), F.col("word").alias(f"word_{side}")), side)
    return near.where("not unsure").select("a", "b").unionByName(
        long.where("levenshtein(word_a, word_b, 1) = 1").select("a", "b")
    )


def letter_runs(docs: DataFrame) -> DataFrame:
    """``(doc_id, word)``: every maximal run of letters (ASCII and Latin-1) in ``docs`` (doc_id, text)
    with A-Z lower-cased. Null and empty texts have none."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit("[A-Za-zÀ-ÿ]+"), F.lit(0))).alias("word"))
    lowered = F.when(F.col("word").rlike("[A-Z]"), F.translate("word", UPPER, LOWER)).otherwise(F.col("word"))
    return runs.select("doc_id", lowered.alias("word"))


def spelling_variants(words: DataFrame, least_length: int = 7, least_count: int = 2, times: int = 10) -> DataFrame:
    """Every distinct word of ``words`` (word: one row for each occurrence) that has at least
    ``least_length`` characters and occurs ``least_count`` times or more.

    ``word, n``: the word and its count; ``n_near``: how many of the words are one edit away;
    ``form, form_n``: the most frequent of these (the first in byte order of several) where it is at
    least ``times`` as frequent as the word, else null; ``root``: where following the forms ends.
    Null words are left out."""
    counts = words.where(F.length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    # Places follow frequency, so the best of several words is the one with the smallest place.
    placed = stored(number_rows(counts.where(F.col("n") >= least_count), [F.col("n").desc(), F.col("word").asc()], "place"))
    both = F.explode(F.array(F.struct(F.col("a").alias("place"), F.col("b").alias("near")), F.struct(F.col("b").alias("place"), F.col("a").alias("near"))))
    best = near_words(placed).select(both.alias("pair")).select("pair.*").groupBy("place").agg(
        F.count(F.lit(1)).alias("n_near"), F.min("near").alias("form_place")
    )
    forms = placed.select(F.col("place").alias("form_place"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    judged = stored(
        placed.join(stored(best), "place", "left").join(forms, "form_place", "left")
        .withColumn("follows", F.coalesce(F.col("form_n") >= times * F.col("n"), F.lit(False)))
    )
    followed = roots_and_depths(judged.where("follows").select(F.col("word").alias("child"), F.col("form").alias("parent")))
    return judged.join(followed, F.col("word") == F.col("child"), "left").select(
        "word", F.when(F.col("follows"), F.col("form")).alias("form"), F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(F.col("follows"), F.col("form_n")).alias("form_n"),
    )
