"""Chat conversations as token ids with an exact loss mask.

A conversation is rendered whole, encoded once with character offsets, and the spans of its
assistant turns are found among the sorted token spans by binary search. Turns are marked by control
tokens of their own, which always stand between tokens of text, so no token is part masked.

Texts may hold the template's control strings, or those of others. All of this template's begin with
``<|``; inside a role or text one backslash is put between the two characters (and one more where
backslashes already stand there), which is undone when reading back.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.tokens import tokenizer_json
from tallyframe.session import stored

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


class Turn(NamedTuple):
    role: str
    text: str


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[Turn], learned: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """The conversation as one text, and the spans of the texts of role ``learned`` in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == learned:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def parse(text: str) -> list[Turn]:
    """The turns of a rendered conversation."""
    turns = []
    for part in text.split(TURN)[1:]:
        role, _, body = part.partition(TEXT)
        turns.append(Turn(unescape(role), unescape(body.removesuffix(END))))
    return turns


def loss_mask(offsets: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """True for the tokens inside ``spans``; ``offsets`` has each token's start and stop, ascending."""
    mask = np.zeros(len(offsets), bool)
    if len(offsets) and spans:
        starts, stops = np.array(spans).T
        first = np.searchsorted(offsets[:, 0], starts, "left")
        last = np.searchsorted(offsets[:, 0], stops, "left")
        for a, b in zip(first.tolist(), last.tolist()):
            mask[a:b] = True
    return mask


def _tokenizer(json_text: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(json_text)
    tokenizer.add_special_tokens([TURN, TEXT, END])
    return tokenizer


def _encode(json_text: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(json_text)
        for batch in batches:
            ids, masks = [], []
            for turns in batch.column(1):
                text, spans = render([Turn(x["role"], x["text"]) for x in turns.as_py()])
                encoded = tokenizer.encode(text, add_special_tokens=False)
                ids.append(encoded.ids)
                masks.append(loss_mask(np.array(encoded.offsets, np.int64).reshape(-1, 2), spans))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array(masks, pa.list_(pa.bool_()))],
                ["conv_id", "ids", "loss"],
            )

    return encode


def format_conversations(turns: DataFrame, tokenizer_path: str) -> DataFrame:
    """One training row per conversation of ``turns`` (conv_id, turn, role, text): ``conv_id``,
    ``ids`` and ``loss``, whether each id is learned from.

    Turns are ordered by number, then role, then text; repeated rows are repeated turns. Null roles
    and texts count as empty, and rows without a conv_id are one conversation."""
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    whole = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.sort_array(F.collect_list(F.struct(F.col("turn").cast("long"), text("role"), text("text")))).alias("turns")
    )
    return whole.mapInArrow(_encode(tokenizer_json(tokenizer_path)), "conv_id long, ids array<int>, loss array<boolean>")


def _read(json_text: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(json_text)
        for batch in batches:
            rows = []
            for conv_id, ids, loss in zip(*(batch.column(i) for i in range(3))):
                ids, loss = ids.values.to_numpy(), loss.values.to_numpy(zero_copy_only=False)
                text = tokenizer.decode(ids.tolist(), skip_special_tokens=False)
                turns = parse(text)
                edges = np.flatnonzero(np.diff(np.concatenate(([False], loss, [False])).astype(np.int8)))
                runs = tokenizer.decode_batch(
                    [ids[a:b].tolist() for a, b in zip(edges[::2], edges[1::2])], skip_special_tokens=False
                )
                learned = "".join(unescape(run) for run in runs)
                said = "".join(f"{role}\n{words}\n" for role, words in turns)
                digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
                rows.append((conv_id.as_py(), len(turns), digest(said), len(learned), digest(learned), len(text)))
            columns = list(zip(*rows)) or [()] * 6
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, kinds)],
                ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"],
            )

    return read


def conversation_digests(rows: DataFrame, tokenizer_path: str) -> DataFrame:
    """What formatted ``rows`` hold, decoded from their ids: ``conv_id``, ``n_turns``,
    ``turns_sha256`` (of role, line end, text, line end for each turn), ``loss_chars`` and
    ``loss_sha256`` of the text under the loss mask, and ``formatted_chars``."""
    return rows.select("conv_id", "ids", "loss").mapInArrow(
        _read(tokenizer_json(tokenizer_path)),
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )


def formatted_and_read_back(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format ``turns``, write the training rows, and describe what they hold."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return conversation_digests(stored(format_conversations(turns, path)), path)
