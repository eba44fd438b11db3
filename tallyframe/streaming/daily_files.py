"""The line feed as plain text files, one for each source and UTC day of sending.

Every micro-batch lands its deliveries and then writes the files of the days it touched, whole and in
order, into a folder of its own: ``files/batch_id=<n>/source=<source>/day=<day>/part-...``. The newest
batch holds a day's present file. Files of earlier batches stay as they were, so a reader never meets
half a file, and a batch replayed after a stop writes the same files again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyframe.streaming import feed as jobs
from tallyframe.streaming.kept import batch_folder, read_current, write_batch, write_snapshot

_FILES = "value string, batch_id long, source string, day date"


def utc_day(ts: str):
    """The UTC day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))


def _lines(messages: DataFrame) -> DataFrame:
    return messages.where("line is not null").select("source", utc_day("sent_at").alias("day"), "seq", "msg_id", "line")


def write_daily_files(stream: DataFrame, work: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the daily files under ``work`` up to date with ``stream``. A day's lines are sorted and written
    by one task, as they make one file; they need not fit in its memory."""

    def write(batch: DataFrame, batch_id: int) -> None:
        deliveries = f"{work}/deliveries"
        write_batch(jobs.delivery_deltas(batch), deliveries, batch_id)
        landed = read_current(batch.sparkSession, deliveries, jobs.DELIVERIES, jobs.fold_deliveries, before=batch_id + 1)
        touched = _lines(batch).select("source", "day").distinct()
        lines = _lines(landed).join(touched, ["source", "day"], "left_semi")
        # Dealt out by a hash of its own: Spark may reuse the join's shuffle for one by the same columns, and
        # read it in pieces, which would split each file.
        ordered = lines.repartition(F.xxhash64("source", "day")).sortWithinPartitions("source", "day", "seq", "msg_id")
        ordered.select("source", "day", F.col("line").alias("value")).write.mode("overwrite").partitionBy("source", "day").option(
            "lineSep", "\n"
        ).text(batch_folder(f"{work}/files", batch_id))
        if (batch_id + 1) % jobs.FOLD_EVERY == 0:
            write_snapshot(batch.sparkSession, deliveries, jobs.DELIVERIES, jobs.fold_deliveries, batch_id)

    return jobs._start(stream, write, checkpoint, "write_daily_files", available_now)


def daily_files(spark: SparkSession, work: str) -> DataFrame:
    """``(source, day, lines, body)``: the present file of each source and day, read back whole."""
    landed = read_current(spark, f"{work}/deliveries", jobs.DELIVERIES, jobs.fold_deliveries)
    lines = _lines(landed).groupBy("source", "day").agg(F.count(F.lit(1)).alias("lines"))
    if lines.isEmpty():  # then there is no folder to read either
        return spark.createDataFrame([], "source string, day date, lines long, body string")
    # An empty name has no folder of its own and is read back as null.
    files = spark.read.schema(_FILES).text(f"{work}/files", wholetext=True).withColumn("source", F.coalesce("source", F.lit("")))
    newest = files.groupBy("source", "day").agg(F.max_by("value", "batch_id").alias("body"))
    return newest.join(lines, ["source", "day"]).select("source", "day", "lines", "body")
