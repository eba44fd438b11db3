"""Streaming jobs over files landing in a folder: each file is processed once, in order of
modification time, and its contribution is merged into a kept table exactly once (see
``kept``); a stopped job resumes from its checkpoint without counting a file twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyframe.plans import ballots
from tallyframe.plans.words import count_raw_words
from tallyframe.sources.text_files import visible_files
from tallyframe.streaming.kept import sum_fold, write_batch, write_snapshot


WORD_TOTALS = "word STRING, n BIGINT"
DISTRICT_TOTALS = "district STRING, total BIGINT, lines BIGINT"
FOLD_EVERY = 50

fold_word_totals = sum_fold(["word"], ["n"])
fold_district_totals = sum_fold(["district"], ["total", "lines"])


def _start(df: DataFrame, write, checkpoint: str, name: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_text_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Whole text files landing in ``folder`` as ``(file_id, dir, name, body, modified_at)``,
    oldest first. Names starting with '_' or '.' are skipped by the file index."""
    reader = spark.readStream.option("wholetext", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.text(folder).select(
        F.col("value").alias("body"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
    )
    return raw.select(
        F.xxhash64("path").alias("file_id"),
        F.regexp_replace(F.col("path"), "/[^/]*$", "").alias("dir"),
        F.regexp_extract(F.col("path"), "[^/]*$", 0).alias("name"),
        "body",
        "modified_at",
    )


def read_csv_line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw lines of CSV files landing in ``folder`` as ``(line_id, file_name, line_no, line)``;
    ``line_id`` and ``line_no`` are not tracked for files read this way."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder).select(
        F.lit(None).cast("bigint").alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.lit(None).cast("int").alias("line_no"),
        F.col("value").alias("line"),
    )


def merge_word_totals(files: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Merge each batch's raw word counts of non-hidden files into the kept ``table``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(count_raw_words(visible_files(batch)), table, batch_id)
        if (batch_id + 1) % FOLD_EVERY == 0:
            write_snapshot(batch.sparkSession, table, WORD_TOTALS, fold_word_totals, batch_id)

    return _start(files, write, checkpoint, "merge_word_totals", available_now)


def keep_district_totals(
    lines: DataFrame, totals_table: str, quarantine_table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Merge each batch's checked district totals into ``totals_table`` and write its malformed
    lines, with reasons, into ``quarantine_table``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = batch.persist()
        try:
            write_batch(ballots.totals(ballots.typed_rows(parsed)), totals_table, batch_id)
            write_batch(ballots.quarantine(parsed), quarantine_table, batch_id)
            if (batch_id + 1) % FOLD_EVERY == 0:
                write_snapshot(batch.sparkSession, totals_table, DISTRICT_TOTALS, fold_district_totals, batch_id)
        finally:
            parsed.unpersist()

    return _start(lines, write, checkpoint, "keep_district_totals", available_now)
