"""District totals that follow corrected files: a newer revision of an office's file takes the place of
the earlier one, and what that had added is taken back.

Three kept tables (see ``kept``) lie in the job's folder:

* ``revisions``: what each batch brought of each revision, per district;
* ``totals``: per batch, by how much it changed the district totals, so that they are a plain sum;
* ``quarantine``: malformed lines with reasons.

A batch compares the newest revisions of the offices in it before and after it. Both follow from the
batches kept so far, so a batch that runs again after a failure writes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyframe.plans.offices import malformed_exports, newest_revisions, parse_exports, revision_totals
from tallyframe.session import stored
from tallyframe.streaming.kept import read_current, sum_fold, write_batch, write_snapshot

REVISION_TOTALS = "office STRING, revision INT, district STRING, total BIGINT, lines BIGINT"
DISTRICT_CHANGES = "district STRING, total BIGINT, lines BIGINT"
FOLD_EVERY = 50

fold_changes = sum_fold(["district"], ["total", "lines"])


def keep_restated_totals(lines: DataFrame, folder: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Merge exported ``lines`` into the kept tables in ``folder``, whatever their order."""
    revisions, totals = f"{folder}/revisions", f"{folder}/totals"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = parse_exports(batch).persist()
        try:
            write_batch(malformed_exports(parsed), f"{folder}/quarantine", batch_id)
            write_batch(revision_totals(parsed), revisions, batch_id)
            offices = stored(parsed.select("office").distinct())
        finally:
            parsed.unpersist()

        def counted(before: int, sign: int) -> DataFrame:
            rows = read_current(spark, revisions, REVISION_TOTALS, newest_revisions, before=before)
            rows = rows.where("district is not null").join(offices, "office", "left_semi")
            return rows.select("district", *[(F.col(x) * sign).alias(x) for x in ("total", "lines")])

        changes = fold_changes(counted(batch_id + 1, 1).unionByName(counted(batch_id, -1)))
        write_batch(changes.where("total <> 0 or lines <> 0"), totals, batch_id)
        if (batch_id + 1) % FOLD_EVERY == 0:
            write_snapshot(spark, revisions, REVISION_TOTALS, newest_revisions, batch_id)
            write_snapshot(spark, totals, DISTRICT_CHANGES, fold_changes, batch_id)

    writer = lines.writeStream.queryName("keep_restated_totals").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
