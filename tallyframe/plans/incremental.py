"""Kept totals maintained by streaming jobs as input files land, read back as current results.

Run over a folder of Parquet tables, the table file itself is the landing stream; the jobs keep
their checkpoints and tables under the session's shared work folder (see ``session.work_root``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.plans.feed import run_to_end, work_folder
from tallyframe.sources.tables import stream_path
from tallyframe.streaming import files as jobs
from tallyframe.streaming.kept import read_current

TEXT_FILES_SCHEMA = "file_id BIGINT, dir STRING, name STRING, body STRING, modified_at TIMESTAMP"
LINES_SCHEMA = "line_id BIGINT, file_name STRING, line_no INT, line STRING"


def word_totals_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw word totals kept by merging in the ``text_files`` rows as they arrive."""
    work = work_folder(spark, "word_totals_merge", tables_dir, "text_files")
    files = spark.readStream.schema(TEXT_FILES_SCHEMA).parquet(stream_path(tables_dir, "text_files"))
    run_to_end(jobs.merge_word_totals(files, f"{work}/totals", f"{work}/checkpoint"))
    return read_current(spark, f"{work}/totals", jobs.WORD_TOTALS, jobs.fold_word_totals)


def incremental_district_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checked district totals kept current as ``ballot_lines`` arrive; malformed lines go to a
    kept quarantine table beside them."""
    work = work_folder(spark, "incremental_district_totals", tables_dir, "ballot_lines")
    lines = spark.readStream.schema(LINES_SCHEMA).parquet(stream_path(tables_dir, "ballot_lines"))
    run_to_end(jobs.keep_district_totals(lines, f"{work}/totals", f"{work}/quarantine", f"{work}/checkpoint"))
    return read_current(spark, f"{work}/totals", jobs.DISTRICT_TOTALS, jobs.fold_district_totals)
