"""Corpus profiles: per-folder and per-file summaries, line and reader checks, duplicates.

Per-file and per-line figures are computed where the file row is (array sizes and
higher-order functions over the file's own lines), so only small partial aggregates shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.text import counted_part, raw_words, split_lines
from tallyframe.operators.tokens import with_counted_words
from tallyframe.session import stored
from tallyframe.sources.tables import read_table
from tallyframe.sources.text_files import files_from_table, text_lines, visible_files


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files_from_table(spark, tables_dir)


def line_word_counts(lines: DataFrame, *keep: str) -> DataFrame:
    """Per line of a ``lines`` frame: ``keep`` file columns, ``raw_words`` (how many) and
    ``counted`` (how many of them count, i.e. come before the first word that normalises to
    empty)."""
    counted = with_counted_words(lines, keep=("file_id", *keep, "line_no"))
    return counted.select("file_id", *keep, "line_no", F.size("raw").alias("raw_words"), F.col("kept").alias("counted"))


def corpus_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per folder: files, null and empty bodies, lines, raw and counted words, UTF-8 bytes.

    One scan: each file's own figures are taken before its lines are exploded (an outer explode,
    so a file without lines still gives one row) and counted on that file's first row only."""
    files = visible_files(read_table(spark, tables_dir, "text_files"))
    body = F.col("body")
    per_file = files.select(
        "dir",
        "file_id",
        body.isNull().alias("null_body"),
        (body == "").alias("empty_body"),
        F.coalesce(F.octet_length(body), F.lit(0)).cast("long").alias("file_bytes"),
        F.posexplode_outer(split_lines(body)).alias("pos", "line"),
    )
    rows = per_file
    first = F.col("pos").isNull() | (F.col("pos") == 0)
    line = F.col("line")
    summary = rows.groupBy("dir").agg(
        F.count(F.when(first, 1)).alias("files"),
        F.count(F.when(first & F.col("null_body"), 1)).alias("null_bodies"),
        F.count(F.when(first & F.coalesce(F.col("empty_body"), F.lit(False)), 1)).alias("empty_files"),
        F.count(line).alias("lines"),
        F.coalesce(F.sum(F.size(raw_words(line))), F.lit(0)).cast("long").alias("raw_words"),
        F.coalesce(F.sum(F.when(line.isNotNull(), F.size(raw_words(counted_part(line))))), F.lit(0))
        .cast("long")
        .alias("counted_words"),
        F.sum(F.when(first, F.col("file_bytes")).otherwise(F.lit(0))).cast("long").alias("bytes"),
    )
    return summary.select(
        "dir", "files", "null_bodies", "empty_files", "lines", "raw_words", "counted_words", "bytes"
    )


def line_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per number of raw words (0 for blank or white-space-only lines)."""
    lines = text_lines(spark, tables_dir)
    words = F.size(raw_words(F.col("line"))).cast("int").alias("words")
    return lines.groupBy(words).agg(F.count(F.lit(1)).alias("lines"))


def cut_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file with lines: lines, lines cut by the empty-word rule, raw words, and the raw
    words the cut discards (the emptied word and all after it)."""
    per_line = line_word_counts(text_lines(spark, tables_dir))
    return per_line.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("counted") < F.col("raw_words"), 1)).alias("cut_lines"),
        F.sum("raw_words").cast("long").alias("raw_words"),
        F.sum(F.col("raw_words") - F.col("counted")).cast("long").alias("lost_words"),
    )


def file_format_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per readable file: its kind of line end, whether it ends with one, its line count, its
    code points above U+007F and its longest line in code points."""
    files = _files(spark, tables_dir).where(F.col("body").isNotNull())
    body = F.col("body")
    crlf = body.contains("\r\n").cast("int")
    cr = body.rlike("\\r(?!\\n)").cast("int")
    lf = body.rlike("(?<!\\r)\\n").cast("int")
    kinds = crlf + cr + lf
    line_end = (
        F.when(kinds == 0, "none")
        .when(kinds > 1, "mixed")
        .when(crlf == 1, "CRLF")
        .when(cr == 1, "CR")
        .otherwise("LF")
    )
    lines = split_lines(body)
    longest = F.coalesce(F.array_max(F.transform(lines, lambda x: F.length(x))), F.lit(0))
    return files.select(
        "file_id",
        line_end.alias("line_end"),
        body.rlike("[\\r\\n]\\z").alias("final_line_end"),
        F.size(lines).cast("long").alias("lines"),
        F.length(F.regexp_replace(body, "[\\x00-\\x7F]+", "")).cast("long").alias("non_ascii"),
        longest.cast("int").alias("max_line_chars"),
    )


def duplicate_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose bodies are byte for byte equal to another's: group id (smallest file_id of
    the group) and group size.

    Files are grouped by the SHA-256 digest and byte length of their body, so only 40 bytes per
    file cross the shuffle instead of the whole text. The digests and the groups are stored, so
    texts are read once and the rows of a much-copied file are split over many tasks."""
    files = _files(spark, tables_dir).where(F.col("body").isNotNull() & (F.col("body") != ""))
    digests = stored(
        files.select("file_id", F.sha2(F.col("body"), 256).alias("digest"), F.octet_length("body").alias("size"))
    )
    groups = stored(
        digests.groupBy("digest", "size")
        .agg(F.min("file_id").alias("group_id"), F.count(F.lit(1)).alias("files"))
        .where(F.col("files") >= 2)
    )
    return digests.join(groups, ["digest", "size"]).select("file_id", "group_id", "files")
