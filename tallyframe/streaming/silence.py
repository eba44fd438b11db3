"""Alerts for feed sources from which nothing has arrived for a while.

Two kept tables (see ``kept``) lie in the job's folder:

* ``signs``: each source's first and last delivery in every stretch of time as long as the silence that
  raises an alert. Deliveries within a stretch have no such silence between them;
* ``alerts``: what each batch changed: 1 for an alert raised, -1 for one taken back because a delivery
  that came late, or out of order, lies within its silence.

Time is that of the latest delivery of any source, so that a source's alert does not wait for its own
next message. Both tables follow from the batches kept so far: one that runs again after a failure
writes the same rows again, so no alert is lost or raised twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyframe.streaming.kept import read_current, sum_fold, write_batch, write_snapshot

SIGNS = "source STRING, stretch BIGINT, first_us BIGINT, last_us BIGINT"
ALERTS = "source STRING, silent_us BIGINT, n BIGINT"
SILENCE_SECONDS = 3600
FOLD_EVERY = 50

fold_alerts = sum_fold(["source", "silent_us"], ["n"])


def fold_signs(rows: DataFrame) -> DataFrame:
    """Each source's first and last delivery per stretch."""
    return rows.groupBy("source", "stretch").agg(F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us"))


def signs_of_life(deliveries: DataFrame, seconds: int = SILENCE_SECONDS) -> DataFrame:
    """The rows that ``deliveries`` (source, received_at) add to ``signs``."""
    us = F.unix_micros("received_at")
    stretch = F.floor(us / F.lit(seconds * 1_000_000)).alias("stretch")
    return fold_signs(deliveries.select("source", stretch, us.alias("first_us"), us.alias("last_us")))


def silences(signs: DataFrame, seconds: int = SILENCE_SECONDS) -> DataFrame:
    """``(source, silent_us, resumed_us)``: each silence of ``seconds`` or more after a delivery; the last is
    null while it goes on."""
    now = signs.agg(F.max("last_us")).first()[0]
    resumed = F.lead("first_us").over(Window.partitionBy("source").orderBy("stretch"))
    gaps = signs.select("source", F.col("last_us").alias("silent_us"), resumed.alias("resumed_us"))
    until = F.coalesce("resumed_us", F.lit(now).cast("long"))
    return gaps.where(until - F.col("silent_us") >= seconds * 1_000_000)


def raise_alerts(
    stream: DataFrame, folder: str, checkpoint: str, seconds: int = SILENCE_SECONDS, available_now: bool = True
) -> StreamingQuery:
    """Keep the alerts for ``stream`` (source, received_at) in ``folder``."""
    signs, alerts = f"{folder}/signs", f"{folder}/alerts"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(signs_of_life(batch, seconds), signs, batch_id)
        known = read_current(spark, signs, SIGNS, fold_signs, before=batch_id + 1)
        due = silences(known, seconds).select("source", "silent_us", F.lit(1).cast("long").alias("n"))
        raised = read_current(spark, alerts, ALERTS, fold_alerts, before=batch_id)
        changes = fold_alerts(due.unionByName(raised.withColumn("n", -F.col("n")))).where("n <> 0")
        write_batch(changes, alerts, batch_id)
        if (batch_id + 1) % FOLD_EVERY == 0:
            write_snapshot(spark, signs, SIGNS, fold_signs, batch_id)
            write_snapshot(spark, alerts, ALERTS, fold_alerts, batch_id)

    writer = stream.writeStream.queryName("raise_alerts").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
