"""Text inputs: files (one row per file with its whole body) and their numbered lines.

Two ways in give the same ``files`` shape (``file_id, dir, name, body, modified_at``):
a table with one row per file, or a folder of text files on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.text import split_lines
from tallyframe.sources.tables import read_table


def visible_files(files: DataFrame, name: str = "name") -> DataFrame:
    """Drop side files (job markers, checksums) whose name starts with '_' or '.', as a folder
    reader does."""
    first = F.substring(F.col(name), 1, 1)
    return files.where(~first.isin("_", "."))


def files_from_table(spark: SparkSession, tables_dir: str, table: str = "text_files") -> DataFrame:
    """The non-hidden files of the ``text_files`` table."""
    files = read_table(spark, tables_dir, table)
    return visible_files(files)


def read_text_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read every non-hidden file under ``path`` (a folder, a file or a glob) as one row per file.

    ``file_id`` is a 64-bit hash of the file's full path, so it is stable across runs. The body is
    the whole file decoded as UTF-8; line ends are kept, so the same line splitting applies as for
    the table input. Spark's file index already skips names starting with '_' or '.', and a file
    source plans no split for an empty file, so empty files give no row (they have no lines and
    no words). Each file is one row; ``read_folder_lines`` splits large files over many tasks.
    """
    raw = spark.read.text(path, wholetext=True).select(
        F.col("value").alias("body"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
    )
    parts = F.split(F.col("path"), "/")
    files = raw.select(
        F.xxhash64("path").alias("file_id"),
        F.regexp_replace(F.col("path"), "/[^/]*$", "").alias("dir"),
        F.element_at(parts, -1).alias("name"),
        "body",
        "modified_at",
    )
    return files


def read_unnumbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(line)`` for every line of the non-hidden files under ``path``, in one scan: for jobs that
    need no line numbers."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def read_folder_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(file_id, line_no, line)`` for every line of the non-hidden files under ``path``, read
    with Spark's splittable line reader, so one large file is read by many tasks.

    Line numbers are built in two levels, without sorting a whole file in one task: each split
    (file and block start) numbers its own lines in scan order, and a small table of per-split
    line counts, ordered by block start within each file, gives every split its offset. LF, CR and
    CRLF end a line and a final line end adds no line, as for the table input. ``file_id`` is a
    64-bit hash of the file's full path."""
    raw = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.xxhash64(F.col("_metadata.file_path")).alias("file_id"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("scan_pos"),
    )
    splits = raw.groupBy("file_id", "block").agg(
        F.count(F.lit(1)).alias("lines"), F.min("scan_pos").alias("first_pos")
    )
    earlier = Window.partitionBy("file_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file_id", "block", "first_pos", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("offset")
    )
    numbered = raw.join(offsets, ["file_id", "block"])
    line_no = F.col("offset") + F.col("scan_pos") - F.col("first_pos") + F.lit(1)
    return numbered.select("file_id", line_no.cast("int").alias("line_no"), "line")


def lines_of(
    files: DataFrame, id_col: str = "file_id", body_col: str = "body", keep: tuple[str, ...] = ()
) -> DataFrame:
    """One row per line of every file: ``(file_id, *keep, line_no, line)``, numbered from 1.

    Lines end at CRLF, CR or LF; a final line end adds no line; blank lines are kept; a null or
    empty body has none. The explode runs where the file row already is, so no shuffle happens.
    """
    exploded = files.select(
        F.col(id_col).alias("file_id"),
        *keep,
        F.posexplode(split_lines(F.col(body_col))).alias("pos", "line"),
    )
    return exploded.select("file_id", *keep, (F.col("pos") + 1).cast("int").alias("line_no"), "line")


#: Session setting with the number of partitions that ``text_lines`` deals lines out to.
LINE_PARTITIONS = "tallyframe.text.linePartitions"


def text_lines(
    spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = (), table: str = "text_files", partitions: int | None = None
) -> DataFrame:
    """Numbered lines of the non-hidden files of the ``text_files`` table, with ``keep`` file
    columns.

    Lines stay in the task that reads their file, which needs no shuffle. Where the table is a single
    Parquet file, or a few texts hold most of the lines, that leaves most tasks idle: ``partitions``, or
    the session setting ``tallyframe.text.linePartitions``, then deals the lines out to so many."""
    files = visible_files(read_table(spark, tables_dir, table))
    lines = lines_of(files, keep=keep)
    partitions = partitions or int(spark.conf.get(LINE_PARTITIONS, "0"))
    return lines.repartition(partitions, "file_id", "line_no") if partitions else lines


def read_text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbered lines of every non-hidden file of the ``text_files`` table."""
    return text_lines(spark, tables_dir)
