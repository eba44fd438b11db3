"""Kept result tables written by streaming jobs, exactly once, and read back as current views.

Each micro-batch writes its rows into its own folder ``<table>/batch_id=<n>``, replacing that
folder if it exists. A batch that is replayed after a failure has the same id and the same input
(the checkpoint pins both), so it rewrites the same folder: no row is lost or doubled.

The rows of a kept table fold into the current result with an associative ``fold`` (for counts,
a sum per key). Every ``fold_every`` batches the writer also folds everything up to that batch
into a snapshot folder ``<table>.snapshots/upto=<n>``; readers start from the newest snapshot
and fold only the batches after it, so reading stays cheap however long the job runs. Snapshots
are written to new folders and, like the batch folders, rewritten identically on a replay.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Fold = Callable[[DataFrame], DataFrame]


def batch_folder(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/batch_id={batch_id}"


def snapshot_root(table: str) -> str:
    return f"{table.rstrip('/')}.snapshots"


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows into the batch's own folder of ``table``, replacing it."""
    df.write.mode("overwrite").parquet(batch_folder(table, batch_id))


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except Exception as err:  # the folder has no data yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise


def read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All batch folders of a kept table (empty with ``schema`` before the first batch)."""
    return _read_or_empty(spark, table, schema)


def read_current(spark: SparkSession, table: str, schema: str, fold: Fold, before: int | None = None) -> DataFrame:
    """The current result of a kept table: the newest snapshot folded with the batches after
    it. Only one number, the newest snapshot's batch id, comes to Spark's driver. With ``before``,
    the result as it was before that batch."""
    columns = _columns(schema)
    snapshots = _read_or_empty(spark, snapshot_root(table), schema + ", upto BIGINT")
    batches = read_batches(spark, table, schema)
    if before is not None:
        snapshots = snapshots.where(F.col("upto") < before)
        if "batch_id" in batches.columns:  # else there is none yet
            batches = batches.where(F.col("batch_id") < before)
    upto = snapshots.agg(F.max("upto")).first()[0]
    if upto is None:
        return fold(batches.select(*columns))
    newest = snapshots.where(F.col("upto") == F.lit(upto)).select(*columns)
    later = batches.where(F.col("batch_id") > F.lit(upto)).select(*columns)
    return fold(newest.unionByName(later))


def delta_writer(
    table: str,
    deltas: Callable[[DataFrame], DataFrame],
    fold: Fold | None = None,
    schema: str | None = None,
    fold_every: int = 50,
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing ``deltas(batch)`` into ``table`` and, when ``fold``
    and the table's ``schema`` are given, a folded snapshot every ``fold_every`` batches."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(deltas(batch), table, batch_id)
        if fold is not None and schema is not None and (batch_id + 1) % fold_every == 0:
            write_snapshot(batch.sparkSession, table, schema, fold, batch_id)

    return write


def write_snapshot(spark: SparkSession, table: str, schema: str, fold: Fold, upto: int) -> None:
    """Fold the newest snapshot before ``upto`` and the batches after it, up to ``upto``, into
    the new snapshot ``upto``."""
    columns = _columns(schema)
    snapshots = _read_or_empty(spark, snapshot_root(table), schema + ", upto BIGINT")
    previous = snapshots.where(F.col("upto") < F.lit(upto)).agg(F.max("upto")).first()[0]
    base = (
        spark.createDataFrame([], schema)
        if previous is None
        else snapshots.where(F.col("upto") == F.lit(previous)).select(*columns)
    )
    start = -1 if previous is None else previous
    batches = read_batches(spark, table, schema)
    later = batches.where((F.col("batch_id") > F.lit(start)) & (F.col("batch_id") <= F.lit(upto))).select(*columns)
    fold(base.unionByName(later)).write.mode("overwrite").parquet(f"{snapshot_root(table)}/upto={upto}")


def _columns(schema: str) -> list[str]:
    return [c.strip().split(" ")[0] for c in schema.split(",")]


def summed(batches: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The current result of an additive delta table: ``values`` summed per ``keys``."""
    return batches.groupBy(*keys).agg(*[F.sum(v).alias(v) for v in values])


def sum_fold(keys: Sequence[str], values: Sequence[str]) -> Fold:
    """A fold that sums ``values`` per ``keys``."""
    return lambda rows: summed(rows, keys, values)
