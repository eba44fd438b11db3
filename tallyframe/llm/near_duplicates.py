"""Near-duplicate documents: MinHash with tensored banding, confirmed on full shingle sets.

A document's set holds its distinct five-word shingles. Two documents are linked when the Jaccard
similarity of their sets reaches a threshold, and linked documents form groups of which the one
with the smallest id stays.

**Table keys.** Plain banding needs fresh minhashes for every table. Here two collections of
``COLLECTION`` bands with ``ROWS`` minhashes each are computed, and every pair of a band from the
first and one from the second forms a table key: 64 tables of six minhashes cost 48 minhashes
instead of 384. A pair at the threshold of 0.85 shares a table with probability 0.999, a pair at
0.9 with 0.99994.

**No pair lists of whole groups.** Documents with equal sets are one class from the start. In each
bucket every class is compared with the bucket's smallest one only. Where confirmed links already
join a whole bucket, it is done. The members of every other bucket are compared completely, in
blocks of bounded size, skipping those already joined; so no candidate of a shared table is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.shingles import WordHasher, distinct, mixed
from tallyframe.operators.graph import connected_components
from tallyframe.session import stored
from tallyframe.sources.tables import read_table

COLLECTION = 8
ROWS = 3
#: Members of an undecided bucket are compared in blocks of this many.
BLOCK = 512
#: Shingles taken at once when the members of two blocks are compared.
COLUMNS = 1 << 14

_RNG = np.random.default_rng(7)
_FACTORS = _RNG.integers(1, 1 << 63, 2 * COLLECTION * ROWS, dtype=np.uint64) | np.uint64(1)
_MIX = _RNG.integers(1, 1 << 63, (2, ROWS), dtype=np.uint64) | np.uint64(1)


def table_keys(shingles: np.ndarray) -> np.ndarray:
    """The keys of one document's set (not empty), one for each pair of bands."""
    lows = np.full(len(_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 4096):  # a bounded table even for very long texts
        part = shingles[at : at + 4096, None] * _FACTORS
        np.minimum(lows, part.min(axis=0), out=lows)
    bands = mixed((lows.reshape(2, COLLECTION, ROWS) * _MIX[:, None]).sum(axis=2, dtype=np.uint64))
    table = np.arange(COLLECTION * COLLECTION, dtype=np.uint64)
    return mixed((bands[0][:, None] + bands[1] * np.uint64(3)).ravel() + table)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for batch in batches:
        sizes, classes, keys = [], [], []
        for shingles in hasher.shingles(batch.column(1)):
            shingles = distinct(shingles)
            sizes.append(len(shingles))
            # Two independent sums name the set; equal sets have equal names.
            names = [int(mixed(shingles + np.uint64(salt)).sum(dtype=np.uint64)) for salt in (1, 2)]
            classes.append(b"".join(x.to_bytes(8, "big") for x in names) if len(shingles) else None)
            keys.append(table_keys(shingles).view(np.int64) if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(classes, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "class", "keys"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for batch in batches:
        sets = [distinct(x).tobytes() for x in hasher.shingles(batch.column(1))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["doc_id", "shingles"])


def _linked(common, a, b, percent: int):
    return 100 * common >= percent * (a + b - common)


def _confirm(percent: int):
    """Keeps the pairs ``(a, b, set of a, set of b)`` that are similar enough."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_buffer(), "<u8"), np.frombuffer(y.as_buffer(), "<u8")
                both = np.sort(np.concatenate((x, y)))
                keep.append(bool(_linked(int((both[1:] == both[:-1]).sum()), len(x), len(y), percent)))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return confirm


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of ``sets`` share, by products of 0/1 matrices over slices of
    the shingles that occur more than once."""
    every = np.concatenate(sets)
    rows = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    order = np.argsort(every, kind="stable")
    every, rows = every[order], rows[order]
    new = np.concatenate(([True], every[1:] != every[:-1]))
    number = np.cumsum(new) - 1
    shared = np.bincount(number)[number] > 1
    rows, number = rows[shared], np.cumsum(new & shared)[shared] - 1
    common = np.zeros((len(sets), len(sets)), np.float64)
    for low in range(0, int(number[-1]) + 1 if len(number) else 0, COLUMNS):
        a, b = np.searchsorted(number, [low, low + COLUMNS])
        matrix = np.zeros((len(sets), COLUMNS), np.float32)
        matrix[rows[a:b], number[a:b] - low] = 1
        common += matrix @ matrix.T
    return common.astype(np.int64)


def joining_links(near: np.ndarray, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The fewest links that join what the symmetric matrix ``near`` connects, given that members with
    the same value in ``joined`` are connected already: one for each such value but the first of a group."""
    near = near | (joined[:, None] == joined)
    root = np.arange(len(joined))
    while True:
        low = np.where(near, root, len(root)).min(axis=1, initial=len(root))
        low = low[low]  # a root's own root is as near
        if (low == root).all():
            break
        root = low
    _, firsts = np.unique(joined, return_index=True)
    firsts = firsts[joined[firsts] != joined[root[firsts]]]
    return root[firsts], firsts


def _compare_block(percent: int):
    """Compares all members of a group of at most two blocks and links those that are connected but not
    joined yet. There are fewer links than members, however many of them are similar to each other."""

    def compare(table: pa.Table) -> pa.Table:
        ids, joined = table["doc_id"].to_numpy(), table["component"].to_numpy()
        sets = [np.frombuffer(x.as_buffer(), "<u8") for x in table["shingles"]]
        sizes = np.array([len(x) for x in sets])
        a, b = joining_links(_linked(common_shingles(sets), sizes[:, None], sizes, percent), joined)
        return pa.table({"a": ids[a], "b": ids[b]})

    return compare


def _undecided(members: DataFrame, labels: DataFrame) -> DataFrame:
    """``(key, doc_id, component, members)`` of the buckets whose members are not all joined.
    Of buckets with the same members, one is kept."""
    placed = stored(
        members.join(labels, F.col("doc_id") == F.col("node"), "left").select(
            "key", "doc_id", F.coalesce("component", "doc_id").alias("component")
        )
    )
    buckets = placed.groupBy("key").agg(
        F.count(F.lit(1)).alias("members"),
        F.bit_xor(F.xxhash64("doc_id")).alias("who"),
        F.min("component").alias("low"),
        F.max("component").alias("high"),
    ).where("low < high")
    kept = stored(buckets.groupBy("members", "who").agg(F.min("key").alias("key")).select("key", "members"))
    return placed.join(kept, "key")


def link_documents(docs: DataFrame, percent: int = 85) -> tuple[DataFrame, DataFrame]:
    """``(classes, components)`` of ``docs`` (doc_id, text): the documents with ``n_shingles`` and
    their ``class_id`` (the smallest doc_id with the same set), and ``(node, component)`` for the
    classes that are linked with another one at ``percent`` or more."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = stored(
        docs.where("doc_id is not null").mapInArrow(
            _signatures, "doc_id long, n_shingles long, class binary, keys array<long>"
        )
    )
    names = stored(signed.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("class_id")))
    classes = stored(
        signed.select("doc_id", "n_shingles", "class").join(names, "class", "left").select(
            "doc_id", "n_shingles", F.coalesce("class_id", "doc_id").alias("class_id")
        )
    )
    entries = signed.join(names, (F.col("doc_id") == F.col("class_id")), "left_semi").select(
        "doc_id", F.explode("keys").alias("key")
    )
    entries = stored(entries)
    shared = stored(
        entries.groupBy("key").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
        .select("key", "first")
    )
    members = stored(entries.join(shared, "key"))
    pairs = stored(members.where("doc_id <> first").select(F.col("first").alias("a"), F.col("doc_id").alias("b")).distinct())
    sets = stored(
        docs.join(members.select("doc_id").distinct().hint("shuffle_hash"), "doc_id", "left_semi")
        .mapInArrow(_sets, "doc_id long, shingles binary")
    )
    of_a = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
    of_b = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
    links = stored(
        pairs.join(of_a, "a").join(of_b, "b").select("a", "b", "set_a", "set_b")
        .mapInArrow(_confirm(percent), "a long, b long")
    )
    open_members = _undecided(members.select("key", "doc_id"), connected_components(links))
    # Each member meets its own block and every other one of the bucket once.
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    dealt = (
        open_members.withColumn("blocks", blocks)
        .withColumn("own", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "doc_id", "component")
        .join(sets, "doc_id")
    )
    more = dealt.groupBy("key", "i", "j").applyInArrow(_compare_block(percent), "a long, b long")
    return classes, connected_components(links.unionByName(stored(more)))


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` (the size of its set), ``component_id``
    (the smallest doc_id that links lead to, itself included) and ``kept`` (true for that one).

    Documents are linked when 100 * shared shingles >= ``percent`` * shingles of both. A null text
    and one without words have an empty set and are linked with nothing; a text with fewer than
    five words has its whole word sequence as its only shingle. Rows without a doc_id are left out,
    as nothing can refer to them; a repeated row is repeated in the result."""
    classes, components = link_documents(docs, percent)
    component = F.coalesce("component", "class_id")
    return classes.join(components, F.col("class_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
