"""Lines of delimited (CSV) files, from a table of lines or from files on disk.

Both give ``(line_id, file_name, line_no, line)``. Lines are kept raw: the record parsing is
positional and done by the jobs, because a quote-aware CSV reader would parse differently from
the plain comma split the jobs define.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.sources.tables import read_table


def lines_from_table(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """A table of raw CSV lines: ``line_id, file_name, line_no, line``."""
    return read_table(spark, tables_dir, table).select("line_id", "file_name", "line_no", "line")


def read_delimited_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of the text files under ``path`` (a folder, file or glob; names starting with
    '_' or '.' skipped). ``line_id`` is unique within the run; ``line_no`` is not tracked."""
    raw = spark.read.text(path)
    return raw.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.lit(None).cast("int").alias("line_no"),
        F.col("value").alias("line"),
    )
