"""Carrying the last value of earlier rows forward, per stream, at any stream length.

A plain ``last(value, ignorenulls) OVER (PARTITION BY stream ORDER BY pos)`` sends a whole
stream to one task, which breaks down when one file or one feed source holds a large share of
all rows. Here the stream is cut into fixed blocks of positions:

1. rows are hash-partitioned by (stream, block) and a window finds, per row, the last value
   earlier in its block, and per block, its final value;
2. a second, much smaller window over the block summaries finds the value each block inherits
   from earlier blocks;
3. the inherited value is joined back on (stream, block) and fills rows with no earlier value in
   their own block.

Both uses of the first exchange are the same plan, so Spark reuses its shuffle output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 16384


def carry_forward(
    df: DataFrame,
    streams: Sequence[str],
    position: str,
    value: str,
    out: str = "carry",
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add ``out``: the last non-null ``value`` among the rows of the same stream with a smaller
    ``position`` (null when there is none). Positions are integers, unique within a stream; rows
    with a null stream key or position are dropped."""
    streams = list(streams)
    # Rows without a stream or position cannot be ordered. Stating that filter here, before the
    # exchange, also keeps the join below from inferring it for one branch only.
    keyed = df.where(F.col(position).isNotNull())
    for stream in streams:
        keyed = keyed.where(F.col(stream).isNotNull())
    # An explicit exchange on (stream, block): both uses below read the same shuffle output, so
    # the rows are computed once, and a long stream spreads over many tasks. With no fixed
    # partition count, adaptive execution may merge small partitions.
    blocked = keyed.withColumn("__block", F.floor(F.col(position) / F.lit(block_size))).repartition(
        *streams, "__block"
    )
    in_block = Window.partitionBy(*streams, "__block").orderBy(position)
    windowed = blocked.select(
        "*",
        F.last(value, ignorenulls=True)
        .over(in_block.rowsBetween(Window.unboundedPreceding, -1))
        .alias("__local"),
        F.last(value, ignorenulls=True)
        .over(in_block.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        .alias("__block_last"),
    )
    # The summary branch references every input column (through counts and an always-true filter
    # on them), so column pruning leaves it the same exchange as the row branch above, and Spark
    # reads one shuffle output for both instead of computing the input twice.
    others = [c for c in df.columns if c not in streams and c != position]
    seen = sum((F.count(c) for c in others), F.lit(0))
    summaries = windowed.groupBy(*streams, "__block").agg(
        F.first("__block_last").alias("__last"), seen.alias("__seen")
    ).where(F.col("__seen") >= 0)
    earlier_blocks = Window.partitionBy(*streams).orderBy("__block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    inherited = summaries.select(
        *streams, "__block", F.last("__last", ignorenulls=True).over(earlier_blocks).alias("__in")
    )
    joined = windowed.join(inherited, on=[*streams, "__block"], how="left")
    return joined.withColumn(out, F.coalesce("__local", "__in")).drop(
        "__block", "__local", "__block_last", "__in"
    )
