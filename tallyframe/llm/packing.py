"""Packing documents into fixed-length training sequences with certified bin counts.

Documents are cut into pieces no longer than a sequence, and pieces are packed by best-fit
decreasing in parallel partitions. A dual feasible function gives each partition a lower bound on
the number of sequences any packing of its pieces needs. Partitions that meet their bound are
proven optimal and stay. The others put the pieces of their unfilled sequences together, deal them
out anew and pack again, as long as that saves sequences.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.tokens import SPACE_DROPS, text_encoder, tokenizer_json
from tallyframe.session import stored
from tallyframe.sources.tables import read_table

#: Pieces packed together by one task.
PARTITION_PIECES = 4_000
#: A task returns pieces once their ids take this many bytes.
HELD_BYTES = 1 << 22


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    arrays = [pa.array(column, kind) for column, kind in zip(list(zip(*rows)) or [()] * 6, kinds)]
    return pa.RecordBatch.from_arrays(arrays, ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])


def _cut(json_text: str, end_id: int, capacity: int, with_ids: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(json_text, SPACE_DROPS)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows, held = [], 0
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode_all(batch.column(1))):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), part if with_ids else None))
                held += len(ids)
                if held > HELD_BYTES:
                    yield _pieces(rows)
                    rows, held = [], 0
            yield _pieces(rows)
        encoder.rest()

    return cut


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int, with_ids: bool = False) -> DataFrame:
    """The documents' ids, ``end_id`` after each, cut into pieces of at most ``capacity`` ids:
    ``doc_id, piece, start, length, ids_crc32, ids``; ``ids`` (little-endian 32-bit) is null unless
    asked for. Null and empty texts are one piece that holds the end id."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _cut(tokenizer_json(tokenizer_path), end_id, capacity, with_ids),
        "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary",
    )


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """No packing of ``lengths`` needs fewer bins: the best bound over the dual feasible functions
    that count lengths above capacity - t as whole bins and lengths below t as nothing."""
    counts = np.bincount(lengths, minlength=capacity + 1)
    number, total = np.cumsum(counts), np.cumsum(counts * np.arange(capacity + 1))
    t = np.arange(capacity // 2 + 1)
    whole = number[-1] - number[capacity - t]
    middle = total[capacity - t] - np.where(t > 0, total[t - 1], 0)
    return int((whole + -(-middle // capacity)).max())


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each length and the place where it begins there. Equal lengths are placed
    together, each time into the fullest bins that still take one."""
    bins, places = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    room: list[list[int]] = [[] for _ in range(capacity + 1)]  # the bins by the room left in them
    opened, at = 0, 0
    while at < len(order):
        length = int(lengths[order[at]])
        till = at + int(np.searchsorted(-lengths[order[at:]], -length, "right"))
        left = length
        while at < till:
            while left < capacity and not room[left]:
                left += 1
            if left >= capacity:
                number, left = opened, capacity
                opened += 1
            else:
                number = room[left].pop()
            fit = min(left // length, till - at)
            chosen = order[at : at + fit]
            bins[chosen] = number
            places[chosen] = capacity - left + length * np.arange(fit)
            at += fit
            room[left - fit * length].append(number)
            left = length
    return bins, places


def _pack_group(capacity: int):
    def pack(table: pa.Table) -> pa.Table:
        # A fixed order gives the same packing when a lost task runs again.
        table = table.sort_by([("length", "descending"), ("row", "ascending")])
        lengths = table["length"].to_numpy()
        bins, places = best_fit_decreasing(lengths, capacity)
        used = np.bincount(bins, lengths)
        proven = len(used) <= lower_bound(lengths, capacity)
        rows = table["row"].to_numpy()
        # A sequence is named after the first piece put into it: no other sequence has that row.
        names = np.zeros(len(used), np.int64)
        names[bins[places == 0]] = rows[places == 0]
        loose = (used[bins] < capacity) & (not proven)
        return pa.table({"row": rows, "length": lengths, "sequence_id": names[bins], "offset": places, "loose": loose})

    return pack


def place_pieces(pieces: DataFrame, capacity: int, partition_pieces: int = PARTITION_PIECES) -> DataFrame:
    """``(row, sequence_id, offset)`` for ``pieces`` (row: any unique long, length): sequences
    without gaps between their pieces, none longer than ``capacity``."""
    pieces = pieces.select("row", F.col("length").cast("long").alias("length"))
    full = pieces.where(F.col("length") == capacity)
    placed = ["row", "sequence_id", "offset"]
    done = full.select("row", F.col("row").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    loose, kept, turn = pieces.where(F.col("length") < capacity), None, 0
    while count := loose.count():
        groups = -(-count // partition_pieces)
        packed = stored(
            loose.groupBy(F.pmod(F.xxhash64("row", F.lit(turn)), F.lit(groups)).alias("home")).applyInArrow(
                _pack_group(capacity), "row long, length long, sequence_id long, offset long, loose boolean"
            )
        )
        opened = packed.where("offset = 0")
        if kept is not None and opened.count() >= kept.where("offset = 0").count():
            break  # dealing out anew saved nothing, so the packing before stays
        done = done.unionByName(packed.where("not loose").select(*placed))
        kept = packed.where("loose")
        loose, turn = kept.select("row", "length"), turn + 1
        if groups == 1:
            break  # there is no other partition to exchange with
    return done if kept is None else done.unionByName(kept.select(*placed))


def packed_sequences(
    docs: DataFrame, tokenizer_path: str, end_id: int = 0, capacity: int = 2048, with_ids: bool = False
) -> DataFrame:
    """``docs`` (doc_id, text) packed into sequences of at most ``capacity`` ids: one row per piece
    with ``doc_id, piece, start, length, ids_crc32, sequence_id, offset`` and, if asked for, ``ids``.
    Only documents longer than a sequence are cut. Repeated rows and null doc_ids are packed like
    any other."""
    pieces = token_pieces(docs, tokenizer_path, end_id, capacity, with_ids)
    if not with_ids:
        pieces = pieces.drop("ids")
    pieces = stored(pieces.withColumn("row", F.monotonically_increasing_id()))
    return pieces.join(place_pieces(pieces, capacity), "row").drop("row")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The whole ``documents`` table packed into sequences of 2048 tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed_sequences(read_table(spark, tables_dir, "documents"), path)
