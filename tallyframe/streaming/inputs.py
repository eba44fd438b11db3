"""Noticing that input files which a stream has already counted were changed or taken away.

A file source remembers files by name only, so kept totals would go on holding the rows of a file
that was replaced meanwhile.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tallyframe.streaming.kept import read_batches

SEEN = "path STRING, modified TIMESTAMP, length BIGINT, generation INT"


def input_generation(spark: SparkSession, inputs: str, seen: str) -> int:
    """The generation of kept state that fits the files at ``inputs``.

    It stays the same while files are only added, and rises by one when a file recorded for it has
    changed or is gone. The kept table ``seen`` records each generation's files; their contents are
    not read."""
    files = spark.read.format("binaryFile").load(inputs).select(
        "path", F.col("modificationTime").alias("modified"), "length"
    )
    known = read_batches(spark, seen, SEEN)
    generation = known.agg(F.max("generation")).first()[0] or 0
    known = known.where(F.col("generation") == generation).select("path", "modified", "length")
    if not known.join(files, ["path", "modified", "length"], "left_anti").isEmpty():
        generation += 1
        new = files
    else:
        new = files.join(known, "path", "left_anti")
    if not new.isEmpty():
        new.withColumn("generation", F.lit(generation)).write.mode("append").parquet(seen)
    return generation
