"""Compact, mergeable summaries built from DataFrame operations.

Count-Min sketch: ``depth`` rows of ``width`` counters; an item adds 1 to one counter per row,
chosen by a seeded 64-bit hash. The estimate of an item is the smallest of its counters, which
never undercounts and, with probability at least 1 - exp(-depth), overcounts by at most
e / width of all items. Each partition folds its items into at most depth * width counters
before the shuffle, so the summary costs the same whatever the number of distinct items; the
finished sketch is depth * width rows, a fixed size that is safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cells(item: Column, width: int, depth: int) -> Column:
    """Array of structs (row, cell) of an item's counters."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(depth - 1)),
        lambda row: F.struct(row.alias("row"), F.pmod(F.xxhash64(item, row), F.lit(width)).alias("cell")),
    )


def count_min_sketch(items: DataFrame, item: str, width: int, depth: int, weight: str | None = None) -> DataFrame:
    """The sketch of the ``item`` column as ``(row, cell, count)`` rows (counters left at zero
    are absent). ``weight`` adds that column's value instead of 1 per row."""
    add = F.col(weight) if weight else F.lit(1)
    cells = items.select(F.explode(_cells(F.col(item), width, depth)).alias("c"), add.alias("w"))
    return cells.groupBy(F.col("c.row").alias("row"), F.col("c.cell").alias("cell")).agg(
        F.sum("w").alias("count")
    )


def count_min_estimates(keys: DataFrame, item: str, sketch: DataFrame, width: int, depth: int) -> DataFrame:
    """``keys`` with ``est``: the Count-Min estimate of each ``item`` from ``sketch``."""
    probes = keys.select("*", F.posexplode(_cells(F.col(item), width, depth)).alias("_p", "_c"))
    probes = probes.select(*keys.columns, F.col("_c.row").alias("row"), F.col("_c.cell").alias("cell"))
    joined = probes.join(F.broadcast(sketch), ["row", "cell"], "left")
    return joined.groupBy(*keys.columns).agg(F.min(F.coalesce("count", F.lit(0))).alias("est"))
