"""Session-level helpers: the shared work folder, intermediate tables and cutting long lineages."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir`` or the context's).

    When none is set, one is set under the session's warehouse folder, which on a cluster lies on
    the shared storage the tables live on."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current:
        return current
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/tallyframe-checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """A shared folder for the library's own streaming checkpoints and kept tables."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    # Not the context's checkpoint folder, which is another one in each session: kept tables and
    # streaming progress must be found again after a restart.
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/tallyframe-work"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and return a DataFrame reading it, so that
    iterative jobs keep short plans and a lost executor recomputes from the checkpoint."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet in the shared work folder and return a DataFrame reading it.

    Every later use reads the same rows, whichever executors are lost meanwhile. The result also
    carries no partitioning, so a join on it shuffles both sides and adaptive execution can split
    a hot key. The folder has a fresh name and is left to the retention of the work folder."""
    spark = df.sparkSession
    path = f"{work_root(spark)}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
