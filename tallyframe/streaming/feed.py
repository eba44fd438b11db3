"""Streaming jobs over a feed of text lines delivered at least once by many sources.

Messages (``msg_id, source, seq, sent_at, received_at, line``) arrive as Parquet files in a
folder. A message may be delivered several times; copies agree in every column except
``received_at``. Every job runs as a Structured Streaming query with a checkpoint, so it can stop
and resume without losing or double counting, and writes exactly-once batch folders (see
``kept``):

* ``land_deliveries``: per batch and message, the copies delivered and the earliest arrival; the
  landed message table folds them into one row per message.
* ``count_words``, ``count_normalized_words``, ``count_words_by_hour``: the first delivery of
  each message (streaming de-duplication on ``msg_id``, whose state survives restarts) is
  counted once; each batch writes additive count deltas.
* ``count_line_pairs``: pairs inside each message line are counted the same way; the narrow per
  line record (source, seq, carry update, first word) is kept so that cross-line bridges, which
  depend on the order of seq and not on arrival order, are computed over the kept records.
* ``count_words_by_hour_watermarked``: hourly counts closed two hours (of send time) after the
  latest send time seen; later arrivals are dropped and state stays bounded.

No watermark bounds the de-duplication state of the exact jobs, because a message may arrive
arbitrarily late; the state holds one key per message. A RocksDB state store keeps that on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyframe.functions.text import raw_words
from tallyframe.operators.pairs import carry_info, pair_line_parts, pairs_in_lines
from tallyframe.operators.tokens import counted_words
from tallyframe.streaming.kept import delta_writer, sum_fold, write_batch, write_snapshot

FEED_SCHEMA = "msg_id BIGINT, source STRING, seq BIGINT, sent_at TIMESTAMP, received_at TIMESTAMP, line STRING"

# Kept tables: their row layout and how their rows fold into the current result.
DELIVERIES = (
    "msg_id BIGINT, source STRING, seq BIGINT, sent_at TIMESTAMP, line STRING, "
    "first_received_at TIMESTAMP, copies BIGINT"
)
WORD_COUNTS = "word STRING, n BIGINT"
HOURLY_COUNTS = "window_start TIMESTAMP, word STRING, n BIGINT"
PAIR_COUNTS = "w1 STRING, w2 STRING, n BIGINT"
CARRY_RECORDS = "source STRING, seq BIGINT, update STRING, first STRING"

FOLD_EVERY = 50


def fold_deliveries(rows: DataFrame) -> DataFrame:
    """One row per message from delivery rows folded per batch: copies add up, the earliest
    arrival wins, and the other columns agree between copies."""
    return rows.groupBy("msg_id").agg(
        F.min("source").alias("source"),
        F.min("seq").alias("seq"),
        F.min("sent_at").alias("sent_at"),
        F.min("line").alias("line"),
        F.min("first_received_at").alias("first_received_at"),
        F.sum("copies").alias("copies"),
    )


fold_word_counts = sum_fold(["word"], ["n"])
fold_hourly_counts = sum_fold(["window_start", "word"], ["n"])
fold_pair_counts = sum_fold(["w1", "w2"], ["n"])


def read_feed_stream(
    spark: SparkSession, folder: str, glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming DataFrame of the feed files landing in ``folder``, or in the one file it names; names must match ``glob``."""
    reader = spark.readStream.schema(FEED_SCHEMA).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _start(df: DataFrame, write, checkpoint: str, name: str, available_now: bool, mode: str = "append") -> StreamingQuery:
    writer = df.writeStream.queryName(name).outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def delivery_deltas(batch: DataFrame) -> DataFrame:
    """Per message of a batch: its columns, the copies delivered and the earliest arrival."""
    return batch.groupBy("msg_id").agg(
        F.min("source").alias("source"),
        F.min("seq").alias("seq"),
        F.min("sent_at").alias("sent_at"),
        F.min("line").alias("line"),
        F.min("received_at").alias("first_received_at"),
        F.count(F.lit(1)).alias("copies"),
    )


def land_deliveries(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Land every delivery, folded per batch and message, into the kept table ``table``."""
    writer = delta_writer(table, delivery_deltas, fold_deliveries, DELIVERIES, FOLD_EVERY)
    return _start(stream, writer, checkpoint, "land_deliveries", available_now)


def first_deliveries(stream: DataFrame) -> DataFrame:
    """Each message once: later deliveries of a known ``msg_id`` are dropped, across batches
    and restarts."""
    return stream.dropDuplicates(["msg_id"])


def raw_word_deltas(batch: DataFrame) -> DataFrame:
    words = batch.select(F.explode(raw_words(F.col("line"))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def normalized_word_deltas(batch: DataFrame) -> DataFrame:
    words = counted_words(batch.select("line"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def utc_hour(ts: str):
    """A timestamp cut down to the whole UTC hour, whatever the session time zone."""
    hour_us = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(F.col(ts)) / hour_us) * hour_us)


def hourly_word_deltas(batch: DataFrame) -> DataFrame:
    hour = utc_hour("sent_at").alias("window_start")
    words = batch.select(hour, F.explode(raw_words(F.col("line"))).alias("word"))
    return words.groupBy("window_start", "word").agg(F.count(F.lit(1)).alias("n"))


def count_words(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Raw word count deltas of first deliveries into ``table``."""
    writer = delta_writer(table, raw_word_deltas, fold_word_counts, WORD_COUNTS, FOLD_EVERY)
    return _start(first_deliveries(stream), writer, checkpoint, "count_words", available_now)


def count_normalized_words(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Counted normalised word deltas (each line cut at its first emptied word) into ``table``."""
    writer = delta_writer(table, normalized_word_deltas, fold_word_counts, WORD_COUNTS, FOLD_EVERY)
    return _start(first_deliveries(stream), writer, checkpoint, "count_normalized_words", available_now)


def count_words_by_hour(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Hourly (send time) raw word count deltas into ``table``; a late message still updates its
    hour, however late it arrives."""
    writer = delta_writer(table, hourly_word_deltas, fold_hourly_counts, HOURLY_COUNTS, FOLD_EVERY)
    return _start(first_deliveries(stream), writer, checkpoint, "count_words_by_hour", available_now)


def line_records(batch: DataFrame) -> DataFrame:
    """Per message: ``source, seq, trimmed`` (its line stripped at both ends); a null line acts
    as a blank line."""
    return pair_line_parts(batch, ["source"], "seq")


def count_line_pairs(
    stream: DataFrame, pairs_table: str, records_table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Pair count deltas inside message lines into ``pairs_table`` and carry records into
    ``records_table``, for first deliveries."""

    def write(batch: DataFrame, batch_id: int) -> None:
        records = line_records(batch).persist()
        try:
            inner = pairs_in_lines(records, ["source"], "seq")
            write_batch(inner.groupBy("w1", "w2").agg(F.count(F.lit(1)).alias("n")), pairs_table, batch_id)
            write_batch(carry_info(records, ["source"], "seq"), records_table, batch_id)
            if (batch_id + 1) % FOLD_EVERY == 0:
                write_snapshot(batch.sparkSession, pairs_table, PAIR_COUNTS, fold_pair_counts, batch_id)
        finally:
            records.unpersist()

    return _start(first_deliveries(stream), write, checkpoint, "count_line_pairs", available_now)


def count_words_by_hour_watermarked(
    stream: DataFrame, table: str, checkpoint: str, delay: str = "2 hours", available_now: bool = True
) -> StreamingQuery:
    """Hourly raw word counts that close each hour ``delay`` after the latest send time seen.

    The watermark trails the latest send time by ``delay``. An hour is written once, in the
    batch where the watermark passes its end; a message arriving after that is dropped (Spark
    judges lateness against the previous batch's watermark, so a message in the very batch that
    closes its hour still counts). De-duplication and window state are evicted as the watermark
    passes, so state stays bounded."""
    timed = stream.withWatermark("sent_at", delay).dropDuplicatesWithinWatermark(["msg_id"])
    words = timed.select("sent_at", F.explode(raw_words(F.col("line"))).alias("word"))
    counts = words.groupBy(F.window("sent_at", "1 hour"), "word").agg(F.count(F.lit(1)).alias("n"))
    closed = counts.select(F.col("window.start").alias("window_start"), "word", "n")

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table, batch_id)

    return _start(closed, write, checkpoint, "count_words_by_hour_watermarked", available_now, mode="append")
