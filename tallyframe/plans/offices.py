"""District totals over ballot files that offices send again when they correct them.

Each line of the ``office_exports`` table belongs to a revision of its office's file and brings the mark
that separates its fields. A later revision replaces the file as a whole, even if it holds only a header.
Fields mean the same as in other ballot files (see ``ballots``): field 0 is the district as exact text,
field 3 the people count; headers are skipped wherever they stand, and malformed lines are set aside
with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.records import field, is_integer_text, split_at
from tallyframe.plans.ballots import HEADER_MARK
from tallyframe.session import stored
from tallyframe.sources.tables import read_table

TABLE = "office_exports"
EXPORTS = "line_id BIGINT, office STRING, revision INT, separator STRING, line_no INT, line STRING"


def parse_exports(lines: DataFrame) -> DataFrame:
    """``lines`` with ``fields``, ``is_header`` and ``reason`` (null for headers and good lines)."""
    split = lines.withColumn("fields", split_at(F.col("line"), F.col("separator")))
    header = F.coalesce(field(F.col("fields"), 0) == HEADER_MARK, F.lit(False))
    reason = F.when(F.size("fields") < 4, "short").when(~is_integer_text(field(F.col("fields"), 3)), "bad_people")
    return split.select("*", header.alias("is_header"), F.when(~header, reason).alias("reason"))


def malformed_exports(parsed: DataFrame) -> DataFrame:
    """``(line_id, office, revision, line_no, line, reason)`` of the lines that no total can count."""
    return parsed.where("reason is not null").select("line_id", "office", "revision", "line_no", "line", "reason")


def revision_totals(parsed: DataFrame) -> DataFrame:
    """``(office, revision, district, total, lines)``: what each revision counts. A revision also has
    one row without a district, which keeps it known if it counts nothing."""
    counts = ~F.col("is_header") & F.col("reason").isNull()
    rows = parsed.select(
        "office", "revision", F.when(counts, field(F.col("fields"), 0)).alias("district"),
        F.when(counts, field(F.col("fields"), 3).cast("long")).alias("people"), counts.cast("long").alias("one"),
    )
    known = parsed.select("office", "revision").distinct().select(
        "office", "revision", F.lit(None).cast("string").alias("district"), F.lit(0).cast("long").alias("total"), F.lit(0).cast("long").alias("lines")
    )
    totals = rows.where("one = 1").groupBy("office", "revision", "district").agg(F.sum("people").alias("total"), F.sum("one").alias("lines"))
    return totals.unionByName(known)


def newest_revisions(rows: DataFrame) -> DataFrame:
    """The rows of ``revision_totals`` that still count: those of each office's highest revision, with
    what several batches brought of it added up."""
    summed = rows.groupBy("office", "revision", "district").agg(F.sum("total").alias("total"), F.sum("lines").alias("lines"))
    highest = rows.groupBy("office").agg(F.max("revision").alias("revision"))
    return summed.join(highest, ["office", "revision"])


def split_office_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line_id, fields)``: every exported line split by its own separator."""
    return read_table(spark, tables_dir, TABLE).select("line_id", split_at(F.col("line"), F.col("separator")).alias("fields"))


def restated_district_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(district, total, lines)`` over the newest revision of each office's file, kept current as
    lines arrive in any order: what a replaced revision had added is taken back."""
    from tallyframe.plans.feed import run_to_end, work_folder
    from tallyframe.sources.tables import stream_path
    from tallyframe.streaming import offices as jobs
    from tallyframe.streaming.kept import read_current

    work = work_folder(spark, "restated_district_totals", tables_dir, TABLE)
    lines = spark.readStream.schema(EXPORTS).parquet(stream_path(tables_dir, TABLE))
    run_to_end(jobs.keep_restated_totals(lines, work, f"{work}/checkpoint"))
    return read_current(spark, f"{work}/totals", jobs.DISTRICT_CHANGES, jobs.fold_changes).where("lines <> 0")


def totals_history(revisions: DataFrame) -> DataFrame:
    """``(district, from_revision, until_revision, total, lines)`` from ``revision_totals``: the totals
    as known at each revision number, in ranges as long as they stay the same.

    A revision's totals come in at its number and go out at the next one of its office. These changes
    are added up per district, so a window orders at most one row for each revision number."""
    revisions = stored(revisions)
    replaced = F.lead("revision").over(Window.partitionBy("office").orderBy("revision"))
    until = stored(revisions.select("office", "revision").distinct().withColumn("until", replaced))
    counted = revisions.where("district is not null").join(until, ["office", "revision"])
    enters = counted.select("district", F.col("revision").alias("at"), "total", "lines")
    leaves = counted.where("until is not null").select("district", F.col("until").alias("at"), (-F.col("total")).alias("total"), (-F.col("lines")).alias("lines"))
    changes = enters.unionByName(leaves).groupBy("district", "at").agg(F.sum("total").alias("total"), F.sum("lines").alias("lines"))
    by_revision = Window.partitionBy("district").orderBy("at")
    return changes.where("total <> 0 or lines <> 0").select(
        "district", F.col("at").alias("from_revision"), F.lead("at").over(by_revision).alias("until_revision"),
        F.sum("total").over(by_revision).alias("total"), F.sum("lines").over(by_revision).alias("lines"),
    ).where("lines > 0")


def district_totals_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """District totals as known at every revision number; the malformed lines are written with their
    reasons to the work folder."""
    parsed = parse_exports(read_table(spark, tables_dir, TABLE))
    stored(malformed_exports(parsed))
    return totals_history(revision_totals(parsed))


def district_totals_history_job(spark: SparkSession, exports_path: str, history_path: str, quarantine_path: str) -> None:
    """Write the history of the totals over the exported lines at ``exports_path``, and beside it the
    malformed lines, as two new Parquet folders."""
    parsed = parse_exports(spark.read.schema(EXPORTS).parquet(exports_path))
    malformed_exports(parsed).write.parquet(quarantine_path)
    totals_history(revision_totals(parsed)).write.parquet(history_path)
