"""Words of text lines: raw words, and the normalised words the ranked counts count.

The counted words of a line are its raw words before the first one that normalises to empty.
``counted_part`` cuts each line there with one regular expression, so the kept words can be
exploded to rows and normalised with generated code rather than array lambdas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.text import counted_part, normalize_word, raw_words


def raw_token_rows(lines: DataFrame) -> DataFrame:
    """One row per raw word of every line: ``(file_id, line_no, pos, token)``, pos from 1."""
    exploded = lines.select(
        "file_id", "line_no", F.posexplode(raw_words(F.col("line"))).alias("pos", "token")
    )
    return exploded.select("file_id", "line_no", (F.col("pos") + 1).cast("int").alias("pos"), "token")


def with_counted_words(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Per line: ``raw`` (its raw words), ``counted`` (the raw words that count, a prefix of
    ``raw``) and ``kept`` (how many count)."""
    both = lines.select(
        *keep,
        raw_words(F.col(line)).alias("raw"),
        raw_words(counted_part(F.col(line))).alias("counted"),
    )
    return both.select(*keep, "raw", "counted", F.size("counted").alias("kept"))


def counted_tokens(lines: DataFrame, keep: tuple[str, ...] = ("file_id", "line_no")) -> DataFrame:
    """One row per counted word occurrence: ``keep`` columns, ``pos`` (1-based position among
    the line's raw words), ``raw`` and ``word`` (normalised, never empty)."""
    exploded = lines.select(*keep, F.posexplode(raw_words(counted_part(F.col("line")))).alias("pos", "raw"))
    return exploded.select(
        *keep,
        (F.col("pos") + 1).cast("int").alias("pos"),
        "raw",
        _word(F.col("raw")).alias("word"),
    )


def counted_words(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per counted word occurrence with only ``keep`` columns and ``word``."""
    exploded = lines.select(*keep, F.explode(raw_words(counted_part(F.col("line")))).alias("raw"))
    return exploded.select(*keep, _word(F.col("raw")).alias("word"))


def _word(raw):
    # Never null (raw words are never null); saying so keeps joins on the word from inferring
    # a not-null filter that Spark would push below this projection and evaluate twice.
    return F.coalesce(normalize_word(raw), F.lit(""))
