"""Token ids in fixed-width bit-packed blocks with random access.

A vocabulary of V ids needs ceil(log2 V) bits an id. Documents are written in ascending order of
their id, in blocks of whole documents; a block's row holds

- ``part``, ``first``: the file part, and how many of the part's ids come before the block,
- ``doc_ids``, ``starts``: its documents, and where in the block each one's ids begin,
- ``n_ids``, ``bits``: how many ids it holds, and the ids, ``width`` bits each, lowest bit first.

The blocks are rows of a Parquet table: any store that Spark can write serves, a range of doc_id
finds its blocks through the files' statistics, and ``starts`` times ``width`` gives the bit where a
document begins.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.tokens import SPACE_JOINS, text_encoder, tokenizer_json
from tallyframe.session import stored
from tallyframe.sources.tables import read_table

#: A block is closed once it holds this many ids.
BLOCK_IDS = 1 << 18

BLOCKS = (
    "part int, block int, first long, n_ids long, width int, first_doc long, last_doc long, "
    "doc_ids array<long>, starts array<long>, bits binary"
)


def pack(ids: np.ndarray, width: int) -> bytes:
    """``ids`` in ``width`` bits each, lowest bit first."""
    bits = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(bits[:, :width], bitorder="little").tobytes()


def unpack(data: bytes | memoryview, width: int, start: int, count: int) -> np.ndarray:
    """``count`` ids from the ``start``-th on, reading only the bytes that hold them."""
    if width in (8, 16, 32):
        return np.frombuffer(data, f"<u{width // 8}", count, start * width // 8).astype("<u4")
    low = start * width
    span = np.frombuffer(data, np.uint8)[low // 8 : -(-(low + count * width) // 8)]
    bits = np.unpackbits(span, bitorder="little")[low % 8 :][: count * width].reshape(count, width)
    whole = np.zeros((count, 32), np.uint8)
    whole[:, :width] = bits
    return np.packbits(whole, axis=1, bitorder="little").view("<u4").ravel()


def _blocks(json_text: str, end_id: int, width: int, block_ids: int):
    """Encodes the sorted documents of one partition into blocks."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(json_text, SPACE_JOINS)
        end = np.array([end_id], "<u4").tobytes()
        part = block = first = held = 0
        docs, starts, ids = [], [], []

        def closed() -> pa.RecordBatch:
            known = [x for x in docs if x is not None]
            row = {
                "part": part, "block": block, "first": first, "n_ids": held, "width": width,
                "first_doc": known[0] if known else None, "last_doc": known[-1] if known else None,
                "doc_ids": docs, "starts": starts, "bits": pack(np.frombuffer(b"".join(ids), "<u4"), width),
            }
            return pa.RecordBatch.from_pylist([row], _ARROW_BLOCKS)

        for batch in batches:
            columns = batch.column(0).to_pylist(), batch.column(1).to_pylist(), encoder.encode_all(batch.column(2))
            for number, doc_id, encoded in zip(*columns):
                part = number
                encoded += end
                docs.append(doc_id)
                starts.append(held)
                ids.append(encoded)
                held += len(encoded) // 4
                if held >= block_ids:
                    yield closed()
                    block, first, held = block + 1, first + held, 0
                    docs, starts, ids = [], [], []
        if docs:
            yield closed()
        encoder.rest()

    return encode


_ARROW_BLOCKS = pa.schema(
    [("part", pa.int32()), ("block", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int64()), ("width", pa.int32()),
     ("first_doc", pa.int64()), ("last_doc", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
     ("starts", pa.list_(pa.int64())), ("bits", pa.binary())]
)


def encode_blocks(docs: DataFrame, tokenizer_path: str, end_id: int, block_ids: int = BLOCK_IDS) -> DataFrame:
    """The blocks of ``docs`` (doc_id, text) in ascending doc_id order, ``end_id`` after each
    document. Null and empty texts have the end id only; null doc_ids come first. Write the result
    as Parquet; reading it back gives the archive."""
    from tokenizers import Tokenizer

    json_text = tokenizer_json(tokenizer_path)
    width = max(Tokenizer.from_str(json_text).get_vocab_size() - 1, end_id).bit_length()
    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id")
    return ordered.sortWithinPartitions("doc_id").select(
        F.spark_partition_id().alias("part"), "doc_id", "text"
    ).mapInArrow(_blocks(json_text, end_id, width, block_ids), BLOCKS)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i] for name in ("part", "first", "n_ids", "width", "doc_ids", "starts")}
            row = {name: value.as_py() for name, value in row.items()}
            starts = np.array([*row["starts"], row["n_ids"]], np.int64)
            ids = unpack(batch.column("bits")[i].as_buffer(), row["width"], 0, row["n_ids"])
            crcs = [zlib.crc32(ids[a:b]) for a, b in zip(starts[:-1], starts[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["part"]] * len(crcs), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                 pa.array(row["first"] + starts[:-1]), pa.array(np.diff(starts)), pa.array(crcs, pa.int64())],
                ["part", "doc_id", "start", "n_tokens", "ids_crc32"],
            )


def document_index(blocks: DataFrame) -> DataFrame:
    """Per document, read from the blocks: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32``, the checksum of its ids as little-endian 32-bit integers."""
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").collect()  # one row per file part
    before, total = [], 0
    for part in parts:
        before.append((part["part"], total))
        total += part["n"]
    offsets = blocks.sparkSession.createDataFrame(before, "part int, before long")
    local = blocks.select("part", "first", "n_ids", "width", "doc_ids", "starts", "bits").mapInArrow(
        _documents, "part int, doc_id long, start long, n_tokens long, ids_crc32 long"
    )
    return local.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"
    )


def read_document(blocks: DataFrame, doc_id: int) -> np.ndarray | None:
    """The ids of one document, from the one block that holds it; None where there is none."""
    row = blocks.where(F.lit(doc_id).between(F.col("first_doc"), F.col("last_doc"))).where(
        F.array_contains("doc_ids", F.lit(doc_id).cast("long"))
    ).first()
    if row is None:
        return None
    at = row["doc_ids"].index(doc_id)
    till = row["starts"][at + 1] if at + 1 < len(row["starts"]) else row["n_ids"]
    return unpack(row["bits"], row["width"], row["starts"][at], till - row["starts"][at])


def packed_token_ids(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The index of the ``documents`` table, read back from its packed token ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return document_index(stored(encode_blocks(read_table(spark, tables_dir, "documents"), path, end_id=2)))
