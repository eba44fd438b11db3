"""Numbering rows in a total order without funnelling them through one task.

``row_number()`` over a window with no partition moves every row into a single partition. For
large results the ordinal is built the way a distributed ``zipWithIndex`` works instead: a range
exchange sorts the rows in parallel, each partition counts its rows, and a small table of
per-partition offsets (one row per partition and group) turns local positions into global ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.session import stored

_PART = "__part"
_ROW = "__row"


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "rank",
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``name``: 1, 2, 3, ... following ``order``, restarting for each group of ``within``.

    ``order`` should be a total order (break ties with the key) for the numbering to be
    repeatable. The rows of one group may span many range partitions, so a group holding a third
    of all rows is still sorted by many tasks.
    """
    within = list(within)
    keys = [F.col(c).asc_nulls_first() for c in within] + list(order)
    ranged = df.repartitionByRange(_shuffle_partitions(df), *keys).sortWithinPartitions(*keys)
    part = F.spark_partition_id()
    # Stored once: the offsets and the rows must come from the very same partitions.
    tagged = stored(ranged.select(
        "*",
        part.alias(_PART),
        (F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)).alias(_ROW),
    ))
    counts = tagged.groupBy(_PART, *within).agg(
        F.count(F.lit(1)).alias("__count"), F.min(_ROW).alias("__first")
    )
    before = Window.partitionBy(*within).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        _PART,
        *within,
        "__first",
        F.coalesce(F.sum("__count").over(before), F.lit(0)).alias("__offset"),
    )
    if not within:
        # One row per range partition: a size bounded by the partition count.
        offsets = F.broadcast(offsets)
    joined = tagged.join(offsets, on=[_PART, *within], how="inner")
    numbered = joined.withColumn(
        name, F.col("__offset") + F.col(_ROW) - F.col("__first") + F.lit(1)
    )
    return numbered.drop(_PART, _ROW, "__first", "__offset")
