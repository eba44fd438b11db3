"""Unordered neighbour pairs of normalised words, including pairs that bridge line breaks.

Per line, the text is stripped of U+0000..U+0020 at both ends, split at every single space and
each piece normalised, giving the list ``t``:

* pairs inside the line are the neighbours in ``t`` before its first empty word;
* a bridge pair (carry, t[1]) joins the line to the stream's carry when ``t`` has two or more
  words, t[1] is not empty and the carry is not empty;
* afterwards the carry becomes the last word of ``t`` when ``t`` has one word or no empty word
  (an empty last word clears it); otherwise it is left as it was.

A line's effect on the carry never depends on the incoming carry, so each line's update is
known on its own and the carry is the last update of the earlier lines (see ``carry``). The
pairs inside lines need no shuffle; only a narrow (stream, position, update, first word) record
per line travels to the carry windows.

The list ``t`` is never built. The pairs come from the part of the line before its first emptied
token, normalised in one pass and split at its spaces; the carry record needs one pattern test
(is any token emptied?), the token count, and the first and last tokens normalised on their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.text import (
    first_token,
    has_emptied_token,
    kept_tokens,
    last_token,
    neighbour_pairs,
    token_count,
    trimmed_line,
    unordered,
)
from tallyframe.operators.carry import carry_forward


def pair_line_parts(lines: DataFrame, streams: Sequence[str], position: str, line: str = "line") -> DataFrame:
    """Per line: ``trimmed``, the line stripped of U+0000..U+0020 at both ends; its tokens are
    the pieces between single spaces."""
    return lines.select(*streams, position, trimmed_line(F.col(line)).alias("trimmed"))


def pairs_in_lines(parts: DataFrame, streams: Sequence[str], position: str) -> DataFrame:
    """Pairs inside each line: ``pos`` i pairs tokens i and i+1 (1-based) of the normalised
    tokens before the line's first emptied token."""
    # The kept tokens get their own projection: the pair expression reads them four times, and
    # Spark does not share a repeated expression inside a generator.
    kept = parts.select(*streams, position, kept_tokens(F.col("trimmed")).alias("kept"))
    exploded = kept.select(*streams, position, F.posexplode(neighbour_pairs(F.col("kept"))).alias("pos", "p"))
    w1, w2 = unordered(F.col("p.a"), F.col("p.b"))
    return exploded.select(
        *streams, position, (F.col("pos") + 1).cast("int").alias("pos"), w1.alias("w1"), w2.alias("w2")
    )


def carry_info(parts: DataFrame, streams: Sequence[str], position: str) -> DataFrame:
    """The narrow per-line record the carry needs: ``update`` (the word the carry becomes after
    the line, or null when the line leaves it unchanged) and ``first`` (the line's first word
    when a bridge into the line is possible, else null). It takes one pattern test and two
    single-token normalisations per line. No filter is applied here: Spark would push it below
    the projection and evaluate these expressions once more inside it."""
    trimmed = F.col("trimmed")
    facts = parts.select(
        *streams,
        position,
        token_count(trimmed).alias("size"),
        has_emptied_token(trimmed).alias("emptied"),
        first_token(trimmed).alias("first_word"),
        last_token(trimmed).alias("last_word"),
    )
    size = F.col("size")
    update = F.when((size == 1) | ~F.col("emptied"), F.col("last_word"))
    first = F.when((size >= 2) & (F.col("first_word") != ""), F.col("first_word"))
    return facts.select(*streams, position, update.alias("update"), first.alias("first"))


def bridges_from_info(info: DataFrame, streams: Sequence[str], position: str) -> DataFrame:
    """Bridge pairs (``pos`` 0) joining each line's first word to the carry from earlier lines."""
    carried = carry_forward(info, streams, position, "update", "carry")
    bridged = carried.where(
        F.col("first").isNotNull() & F.col("carry").isNotNull() & (F.col("carry") != "")
    )
    w1, w2 = unordered(F.col("carry"), F.col("first"))
    return bridged.select(*streams, position, F.lit(0).alias("pos"), w1.alias("w1"), w2.alias("w2"))


def bridge_pairs(parts: DataFrame, streams: Sequence[str], position: str) -> DataFrame:
    """Pairs that join each line's first word to the carry from earlier lines (``pos`` 0)."""
    return bridges_from_info(carry_info(parts, streams, position), streams, position)


def line_pair_rows(
    lines: DataFrame, streams: Sequence[str] = ("file_id",), position: str = "line_no", line: str = "line"
) -> DataFrame:
    """One row per pair occurrence: ``streams``, ``position``, ``pos`` (0 for the bridge into the
    line, i for words i and i+1), ``w1 <= w2`` in byte order."""
    streams = list(streams)
    parts = pair_line_parts(lines, streams, position, line)
    return pairs_in_lines(parts, streams, position).unionByName(bridge_pairs(parts, streams, position))
