"""Results over the line feed: the landed message table, streaming counts read back as current
views, and batch checks of delivery, lateness, completeness and bursts.

The streaming queries run with ``availableNow`` over the feed table's folder and keep their
checkpoints and result tables under ``<checkpoint dir>/tallyframe-streams/``. The checkpoint dir
comes from the session (``spark.checkpoint.dir`` or the context's checkpoint dir, else the
warehouse folder), which on a cluster is shared storage. Calling a query again resumes from its
checkpoint: files already processed are not read again. Where one of them was replaced or taken away,
the query starts afresh from the files that are there.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.text import raw_words
from tallyframe.operators.pairs import bridges_from_info
from tallyframe.plans.pairs import rank_pairs
from tallyframe.plans.words import rank_words
from tallyframe.session import work_root
from tallyframe.sources.tables import read_table, stream_path
from tallyframe.streaming import feed as jobs
from tallyframe.streaming import daily_files, silence
from tallyframe.streaming.inputs import input_generation
from tallyframe.streaming.kept import read_batches, read_current, summed

TABLE = "line_feed"

SESSION_GAP_SECONDS = 30 * 60


# Part of every streaming job's folder name. Raise it when a job's logic or kept-table layout
# changes, so the new version starts from its own checkpoint instead of resuming an old one.
STATE_VERSION = 3


def work_folder(spark: SparkSession, name: str, tables_dir: str, table: str = TABLE) -> str:
    """The shared folder of the streaming job ``name`` over ``table`` in ``tables_dir``: a new one
    when files that the job has counted were replaced or taken away."""
    tag = format(zlib.crc32(tables_dir.rstrip("/").encode("utf-8")), "08x")
    work = f"{work_root(spark)}/tallyframe-streams/{name}-v{STATE_VERSION}-{tag}"
    return f"{work}/{input_generation(spark, stream_path(tables_dir, table), f'{work}/inputs')}"


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.read_feed_stream(spark, stream_path(tables_dir, TABLE))


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query to finish, raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def landed_messages(deliveries: DataFrame) -> DataFrame:
    """One row per message from delivery rows or per-batch delivery deltas."""
    return jobs.fold_deliveries(deliveries)


def feed_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivered message once, with its earliest arrival and number of copies."""
    work = work_folder(spark, "feed_dedup", tables_dir)
    run_to_end(jobs.land_deliveries(_feed(spark, tables_dir), f"{work}/deliveries", f"{work}/checkpoint"))
    return read_current(spark, f"{work}/deliveries", jobs.DELIVERIES, jobs.fold_deliveries).select(
        "msg_id", "source", "seq", "sent_at", "first_received_at", "line", "copies"
    )


def streaming_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw word counts of the feed, each message counted once."""
    work = work_folder(spark, "streaming_word_count", tables_dir)
    run_to_end(jobs.count_words(_feed(spark, tables_dir), f"{work}/counts", f"{work}/checkpoint"))
    return read_current(spark, f"{work}/counts", jobs.WORD_COUNTS, jobs.fold_word_counts)


def streaming_ranked_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked counted normalised words of the feed, each message counted once."""
    work = work_folder(spark, "streaming_ranked_words", tables_dir)
    run_to_end(jobs.count_normalized_words(_feed(spark, tables_dir), f"{work}/counts", f"{work}/checkpoint"))
    counts = read_current(spark, f"{work}/counts", jobs.WORD_COUNTS, jobs.fold_word_counts)
    return rank_words(counts)


def streaming_ranked_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked unordered pair counts of the feed; each source is one stream of lines in seq
    order, so bridges follow seq whatever the arrival order."""
    work = work_folder(spark, "streaming_ranked_pairs", tables_dir)
    run_to_end(
        jobs.count_line_pairs(
            _feed(spark, tables_dir), f"{work}/pairs", f"{work}/records", f"{work}/checkpoint"
        )
    )
    inner = read_current(spark, f"{work}/pairs", jobs.PAIR_COUNTS, jobs.fold_pair_counts)
    records = read_batches(spark, f"{work}/records", jobs.CARRY_RECORDS).select("source", "seq", "update", "first")
    bridges = bridges_from_info(records, ["source"], "seq").select("w1", "w2", F.lit(1).cast("long").alias("n"))
    counts = summed(inner.unionByName(bridges), ["w1", "w2"], ["n"])
    return rank_pairs(counts)


def windowed_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw word counts per hour of send time, late messages included."""
    work = work_folder(spark, "windowed_word_count", tables_dir)
    run_to_end(jobs.count_words_by_hour(_feed(spark, tables_dir), f"{work}/counts", f"{work}/checkpoint"))
    return read_current(spark, f"{work}/counts", jobs.HOURLY_COUNTS, jobs.fold_hourly_counts)


def windowed_word_count_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly raw word counts closed two hours after the latest send time seen; arrivals behind
    the watermark are dropped, and hours still open at the end are not yet reported."""
    work = work_folder(spark, "windowed_word_count_watermark", tables_dir)
    run_to_end(jobs.count_words_by_hour_watermarked(_feed(spark, tables_dir), f"{work}/counts", f"{work}/checkpoint"))
    return read_batches(spark, f"{work}/counts", jobs.HOURLY_COUNTS).select("window_start", "word", "n")


def feed_silence_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(source, silent_since, alert_at, resumed_at)``: an alert for each hour or more without a delivery from
    a source that had sent before; ``resumed_at`` is null while the source is still silent."""
    work = work_folder(spark, "feed_silence_alerts", tables_dir)
    run_to_end(silence.raise_alerts(_feed(spark, tables_dir), work, f"{work}/checkpoint"))
    alerts = read_current(spark, f"{work}/alerts", silence.ALERTS, silence.fold_alerts).where("n > 0")
    known = silence.silences(read_current(spark, f"{work}/signs", silence.SIGNS, silence.fold_signs))
    return alerts.join(known, ["source", "silent_us"]).select(
        "source",
        F.timestamp_micros("silent_us").alias("silent_since"),
        F.timestamp_micros(F.col("silent_us") + silence.SILENCE_SECONDS * 1_000_000).alias("alert_at"),
        F.timestamp_micros("resumed_us").alias("resumed_at"),
    )


def feed_to_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(source, day, lines, body)``: the feed as a plain text file per source and UTC day of sending, each
    message once and in the order of seq, read back from the files."""
    work = work_folder(spark, "feed_to_files", tables_dir)
    run_to_end(daily_files.write_daily_files(_feed(spark, tables_dir), work, f"{work}/checkpoint"))
    return daily_files.daily_files(spark, work)


def messages_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed table's messages, one row each (batch de-duplication on msg_id)."""
    return jobs.delivery_deltas(read_table(spark, tables_dir, TABLE))


def late_feed_rows(spark: SparkSession, tables_dir: str, late_seconds: int = 3600) -> DataFrame:
    """Messages whose first arrival came more than ``late_seconds`` after sending."""
    msgs = messages_of(spark, tables_dir)
    delay_us = F.unix_micros("first_received_at") - F.unix_micros("sent_at")
    delay_s = F.floor(delay_us / F.lit(1_000_000)).cast("long")
    late = msgs.where(delay_us > F.lit(late_seconds * 1_000_000))
    return late.select("msg_id", "source", "seq", "sent_at", delay_s.alias("delay_s"))


def feed_source_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: distinct sequence numbers received, the largest, how many of 1..max are
    missing, and deliveries including repeats."""
    feed = read_table(spark, tables_dir, TABLE)
    per_seq = feed.groupBy("source", "seq").agg(F.count(F.lit(1)).alias("copies"))
    in_range = (F.col("seq") >= 1)
    agg = per_seq.groupBy("source").agg(
        F.count(F.lit(1)).alias("messages"),
        F.max("seq").alias("max_seq"),
        F.count(F.when(in_range, 1)).alias("in_range"),
        F.sum("copies").alias("deliveries"),
    )
    missing = F.greatest(F.col("max_seq") - F.col("in_range"), F.lit(0)).cast("long")
    return agg.select("source", "messages", "max_seq", missing.alias("missing"), "deliveries")


def feed_sessions(spark: SparkSession, tables_dir: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Bursts of each source's messages separated by ``gap_seconds`` or more of silence.

    Messages are first folded into fixed buckets of ``gap_seconds`` of send time: two messages
    in one bucket are less than a gap apart, so a bucket never splits. Only the bucket summaries
    (first and last send time, messages, words) are ordered per source to find where a new
    burst starts, so a source with most of the traffic still sorts just a few rows per bucket.
    """
    msgs = messages_of(spark, tables_dir)
    gap_us = gap_seconds * 1_000_000
    micros = F.unix_micros("sent_at")
    buckets = msgs.groupBy("source", F.floor(micros / F.lit(gap_us)).alias("bucket")).agg(
        F.min(micros).alias("first_us"),
        F.max(micros).alias("last_us"),
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.size(raw_words(F.col("line")))).alias("words"),
    )
    by_time = Window.partitionBy("source").orderBy("bucket")
    starts = F.when(
        F.lag("last_us").over(by_time).isNull()
        | (F.col("first_us") - F.lag("last_us").over(by_time) >= F.lit(gap_us)),
        1,
    ).otherwise(0)
    numbered = buckets.withColumn("start", starts).withColumn(
        "session", F.sum("start").over(by_time.rowsBetween(Window.unboundedPreceding, 0))
    )
    sessions = numbered.groupBy("source", "session").agg(
        F.min("first_us").alias("first_us"),
        F.max("last_us").alias("last_us"),
        F.sum("messages").alias("messages"),
        F.sum("words").cast("long").alias("words"),
    )
    return sessions.select(
        "source",
        F.timestamp_micros("first_us").alias("session_start"),
        F.timestamp_micros("last_us").alias("session_end"),
        "messages",
        "words",
    )


def feed_words_per_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(source, word, n)``: raw word counts per feed source, each message counted once."""
    msgs = messages_of(spark, tables_dir)
    words = msgs.select("source", F.explode(raw_words(F.col("line"))).alias("word"))
    return words.groupBy("source", "word").agg(F.count(F.lit(1)).alias("n"))
