"""Exact duplicates through an index of live digests that documents can enter and leave.

Texts are compared without their white space: two documents are copies when the SHA-256 digests of
their texts without space, tab, line feed, vertical tab, form feed and carriage return are equal.

The index keeps one entry for each live digest (``digest, copies, chars, keep_id``), dealt out over
shards by the digest's hash, and a cuckoo filter for each shard. A table enters in parts, so that the
later ones meet the digests of the earlier ones. Shards that outgrow their size are dealt out anew. A digest that the filter
does not know is new and enters without a search. A hit may be false, so it is verified against the
shard's stored digests. Digests without copies left are deleted from the filter. A filter that
overflows is built anew at twice the size from the stored digests.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.session import stored
from tallyframe.sources.tables import read_table

#: Documents for each shard of an index.
SHARD_DIGESTS = 4_000
#: A new index takes its documents in this many inserts.
PARTS = 2

SLOTS = 4
_MAX_MOVES = 200


class CuckooFilter:
    """A set of 64-bit keys that answers "maybe" or "surely not" from 16-bit fingerprints.

    Each key has two buckets of four slots; the second follows from the first and the fingerprint,
    so fingerprints can move without their keys. All methods take arrays of keys."""

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def of(cls, keys: np.ndarray, buckets: int = 16) -> CuckooFilter:
        """A filter of ``keys`` with at least ``buckets`` buckets, doubled until all keys fit."""
        while True:
            made = cls(np.zeros((buckets, SLOTS), np.uint16))
            if len(keys) <= 0.9 * buckets * SLOTS and made.insert(keys):
                return made
            buckets *= 2

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        marks = ((keys >> np.uint64(48)) | np.uint64(1)).astype(np.uint16)
        return marks, (keys & np.uint64(len(self.table) - 1)).astype(np.int64)

    def _other(self, marks: np.ndarray, at: np.ndarray) -> np.ndarray:
        return at ^ (marks.astype(np.int64) * 0x5BD1E995 & (len(self.table) - 1))

    def contains(self, keys: np.ndarray) -> np.ndarray:
        marks, at = self._places(keys)
        there = (self.table[at] == marks[:, None]) | (self.table[self._other(marks, at)] == marks[:, None])
        return there.any(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """Add ``keys``; False when the filter overflows, after which it must be built anew."""
        marks, at = self._places(keys)
        for turn in range(_MAX_MOVES):
            if not len(marks):
                return True
            order = np.argsort(at, kind="stable")
            marks, at = marks[order], at[order]
            taken = self.table[at] != 0
            rank = np.arange(len(at)) - np.searchsorted(at, at)  # among the keys that want this bucket
            free = SLOTS - taken.sum(axis=1)
            fits = rank < free
            slots = np.argsort(taken, axis=1, kind="stable")[np.arange(len(at)), np.minimum(rank, SLOTS - 1)]
            self.table[at[fits], slots[fits]] = marks[fits]
            if turn:  # both buckets were full: one key of each puts another out of its slot
                swaps = rank == free
                out = (turn + marks[swaps]) % SLOTS
                marks[swaps], self.table[at[swaps], out] = self.table[at[swaps], out], marks[swaps].copy()
            marks, at = marks[~fits], self._other(marks[~fits], at[~fits])
        return not len(marks)

    def delete(self, keys: np.ndarray) -> None:
        """Remove ``keys``, each of which must have been inserted."""
        for mark, at in zip(*self._places(keys)):
            for place in (at, self._other(mark, at)):
                found = np.flatnonzero(self.table[place] == mark)
                if len(found):
                    self.table[place, found[0]] = 0
                    break


#: An index row is an entry, or a shard's filter in ``slots`` without a digest. Numbers are never null,
#: as pandas would round them then; ``unnamed`` marks a ``keep_id`` that is.
INDEX = "shard long, digest binary, copies long, chars long, unnamed boolean, keep_id long, slots binary"
_ENTRY = ["copies", "chars", "unnamed", "keep_id"]


def _keys(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(digests), ">u8").reshape(-1, 4)[:, 3].astype(np.uint64)


def _update_shard(state: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
    """The shard's rows after ``changes``: entries to merge, or with ``whole`` set to put in place
    of what is stored (no copies: to delete)."""
    shard = int((changes if len(changes) else state)["shard"].iloc[0])
    saved = state.loc[state["digest"].isna(), "slots"]
    entries = state.loc[state["digest"].notna(), ["digest", *_ENTRY]].set_index("digest")
    if len(saved):
        filled = CuckooFilter(np.frombuffer(saved.iloc[0], np.uint16).reshape(-1, SLOTS).copy())
    else:  # a new shard, or one dealt out anew
        filled = CuckooFilter.of(_keys(entries.index))
    if len(changes):
        changes = changes.set_index("digest")
        maybe = filled.contains(_keys(changes.index))
        stored_too = np.zeros(len(changes), bool)
        stored_too[maybe] = changes.index[maybe].isin(entries.index)  # a hit may be false
        gone = changes.index[stored_too & (changes["copies"] == 0).to_numpy()]
        filled.delete(_keys(gone))
        new = changes.index[~stored_too & (changes["copies"] > 0).to_numpy()]
        merged = pd.concat([
            entries[~entries.index.isin(changes.index[stored_too & changes["whole"].to_numpy()])],
            changes.loc[changes["copies"] > 0, _ENTRY],
        ])
        if stored_too.any():
            merged = merged.sort_values(["chars", "unnamed", "keep_id"], ascending=[False, False, True])
            copies = merged.groupby(level=0)["copies"].sum()
            merged = merged[~merged.index.duplicated()]
            merged["copies"] = copies
        entries = merged
        if len(new) and not filled.insert(_keys(new)):
            filled = CuckooFilter.of(_keys(entries.index), 2 * len(filled.table))
    rows = entries.rename_axis("digest").reset_index().assign(shard=shard, slots=None)
    own = pd.DataFrame([dict.fromkeys(_ENTRY, 0) | {"shard": shard, "digest": None, "unnamed": False, "slots": filled.table.tobytes()}])
    return (pd.concat([rows, own]) if len(rows) else own)[["shard", "digest", *_ENTRY, "slots"]]


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without its white space; null counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), "[ \\x09-\\x0D]+", ""), 256))


def digests(docs: DataFrame) -> DataFrame:
    """``(doc_id, digest, chars)`` of ``docs`` (doc_id, text); chars counts the original text."""
    text = F.col("text").cast("string")
    return docs.select(
        F.col("doc_id").cast("long"), text_digest(text).alias("digest"),
        F.coalesce(F.length(text), F.lit(0)).cast("long").alias("chars"),
    )


class DigestIndex:
    """The live documents (``members``: doc_id, digest, chars) and the sharded index of their
    digests. Every change returns a new index and leaves the old one as it was."""

    def __init__(self, members: DataFrame, rows: DataFrame, shards: int, shard_digests: int):
        self.members, self._rows, self._shards, self._shard_digests = members, rows, shards, shard_digests

    @classmethod
    def build(cls, docs: DataFrame, shard_digests: int = SHARD_DIGESTS, parts: int = PARTS) -> DigestIndex:
        """An index of ``docs`` (doc_id, text), inserted in ``parts``."""
        members = stored(digests(docs))
        shards = -(-members.count() // shard_digests) or 1
        index = cls(members, members.sparkSession.createDataFrame([], INDEX), shards, shard_digests)
        part = F.pmod(F.xxhash64("doc_id"), F.lit(parts))
        for number in range(parts):
            index = index._changed(members, members.where(part == number))
        return index

    def _changed(self, members: DataFrame, touched: DataFrame, whole: bool = False) -> DigestIndex:
        copy = F.struct((-F.col("chars")).alias("less"), F.col("doc_id"))
        best = F.min(F.when(F.col("chars").isNotNull(), copy)).alias("best")
        shard = F.pmod(F.xxhash64("digest"), F.lit(self._shards)).alias("shard")
        changes = touched.groupBy("digest").agg(F.count("chars").alias("copies"), best).select(
            shard, "digest", "copies", F.coalesce(-F.col("best.less"), F.lit(0)).alias("chars"),
            F.col("best.doc_id").isNull().alias("unnamed"), F.coalesce("best.doc_id", F.lit(0)).alias("keep_id"),
            F.lit(whole).alias("whole"),
        )
        updated = self._rows.groupBy("shard").cogroup(changes.groupBy("shard")).applyInPandas(_update_shard, INDEX)
        return DigestIndex(members, stored(updated), self._shards, self._shard_digests)

    def _grown(self, members: DataFrame) -> DigestIndex:
        """The index with enough shards for ``members``: where they need more than twice as many as there
        are, the entries are dealt out anew, and the next change fills the new shards' filters."""
        needed = -(-members.count() // self._shard_digests)
        if needed <= 2 * self._shards:
            return self
        shard = F.pmod(F.xxhash64("digest"), F.lit(needed))
        return DigestIndex(self.members, self._rows.where("digest is not null").withColumn("shard", shard), needed, self._shard_digests)

    def insert(self, docs: DataFrame) -> DigestIndex:
        """The index with ``docs`` (doc_id, text), none of which is in it yet."""
        new = stored(digests(docs))
        members = self.members.unionByName(new)
        return self._grown(members)._changed(members, new)

    def delete(self, doc_ids: DataFrame) -> DigestIndex:
        """The index without the documents in ``doc_ids`` (doc_id)."""
        left = stored(self.members.join(doc_ids, "doc_id", "left_anti"))
        gone = stored(self.members.join(doc_ids, "doc_id", "left_semi").select("digest").distinct())
        # One row without chars stands for each touched digest, so that one without copies shows too.
        touched = left.join(gone, "digest", "left_semi").select("doc_id", "digest", "chars").unionByName(
            gone.select(F.lit(None).cast("long").alias("doc_id"), "digest", F.lit(None).cast("long").alias("chars"))
        )
        return self._changed(left, touched, whole=True)

    def entries(self) -> DataFrame:
        """``(digest, copies, chars, keep_id)`` of every live digest."""
        keep = F.when(~F.col("unnamed"), F.col("keep_id")).alias("keep_id")
        return self._rows.where("digest is not null").select("digest", "copies", "chars", keep)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): ``doc_id``, ``keep_id`` (the copy that stays:
    the longest original text, then the smallest doc_id), ``group_size``, ``kept``, ``text_sha256``.

    Null, empty and white-space-only texts are copies of each other. Rows that share a doc_id and
    a text count as copies and are kept or dropped together; a null doc_id goes before all others."""
    index = DigestIndex.build(docs)
    copied = index.entries().where("copies > 1").select("digest", "copies", "keep_id")
    keep = F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return index.members.join(copied, "digest", "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"),
    )


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal texts in the whole ``documents`` table."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
