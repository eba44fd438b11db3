"""Loading the Parquet tables a job works on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stream_path(tables_dir: str, name: str) -> str:
    """The path by which a stream reads the table ``name``, be it one file or a folder of files.

    Spark takes a plain path for a folder; a pattern (here one that fits this name only) may also
    fit a file."""
    return f"{tables_dir.rstrip('/')}/{name}.{{parquet}}"
