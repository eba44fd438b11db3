"""An index of neighbouring words by position, and searches for many phrases in it.

The index is a Parquet table with a row for each two neighbouring words of a line: ``word, next,
file_id, line_no, pos``. It is partitioned into blocks by the hash of ``word`` and sorted within them,
so that a search reads only the blocks of its phrases' words, and equal neighbours lie together.

A search looks up the rarest neighbours of each phrase first. Only where these stand are the phrase's
other words looked up, so frequent words cost nothing in phrases that also have rare ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.text import neighbour_pairs
from tallyframe.session import stored

BLOCKS = 256


def _block(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BLOCKS)).cast("int")


def write_phrase_index(lines: DataFrame, folder: str) -> None:
    """Write the index of ``lines`` (file_id, line_no, words) to the new folder ``folder``."""
    pairs = lines.select("file_id", "line_no", F.posexplode(neighbour_pairs(F.col("words"))).alias("pos", "pair"))
    places = pairs.select(
        _block(F.col("pair.a")).alias("block"),
        F.col("pair.a").alias("word"),
        F.col("pair.b").alias("next"),
        "file_id",
        "line_no",
        (F.col("pos") + 1).alias("pos"),
    )
    order = ["block", "word", "next", "file_id", "line_no", "pos"]
    places.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("block").parquet(folder)


def indexed_places(spark: SparkSession, folder: str, words: DataFrame) -> DataFrame:
    """The index rows in the blocks of ``words`` (word). At most ``BLOCKS`` numbers are collected."""
    blocks = [row[0] for row in words.select(_block(F.col("word"))).distinct().collect()]
    return spark.read.parquet(folder).where(F.col("block").isin(blocks)).drop("block")


def find_phrases(spark: SparkSession, folder: str, phrases: DataFrame) -> DataFrame:
    """``(phrase, file_id, line_no, pos)``: every place in the index at ``folder`` where the words of a phrase
    follow one another in a line; ``pos`` is that of its first word, from 1.

    ``phrases`` has the arrays ``words``. Equal phrases are searched once; those of fewer than two words
    are not searched."""
    phrases = stored(phrases.where(F.size("words") > 1).select("words").distinct().withColumn("id", F.monotonically_increasing_id()))
    pairs = phrases.select("id", F.posexplode(neighbour_pairs(F.col("words"))).alias("at", "pair"))
    pairs = pairs.select("id", "at", F.col("pair.a").alias("word"), F.col("pair.b").alias("next"))
    wanted = stored(pairs.select("word", "next").distinct())
    places = stored(indexed_places(spark, folder, wanted).join(wanted, ["word", "next"], "left_semi"))
    frequency = places.groupBy("word", "next").agg(F.count(F.lit(1)).alias("n"))
    rarest = pairs.join(frequency, ["word", "next"]).groupBy("id").agg(F.min(F.struct("n", "at", "word", "next")).alias("low"))
    rarest = stored(rarest.select("id", "low.at", "low.word", "low.next").join(phrases, "id"))
    # Every second pair of neighbours, and the last one, hold all words of a phrase.
    last = F.size("words") - 1
    steps = F.array_distinct(F.concat(F.sequence(F.lit(1), last, F.lit(2)), F.array(last)))
    starts = places.join(rarest, ["word", "next"]).select(
        "id", "file_id", "line_no", (F.col("pos") - F.col("at")).alias("start"), "words", steps.alias("steps")
    )
    checks = starts.where("start > 0").select(
        "id", "file_id", "line_no", "start", F.size("steps").alias("needed"), "words", F.explode("steps").alias("step")
    )
    checks = checks.select(
        "id",
        "file_id",
        "line_no",
        "start",
        "needed",
        (F.col("start") + F.col("step") - 1).alias("pos"),
        F.element_at("words", F.col("step")).alias("word"),
        F.element_at("words", F.col("step") + 1).alias("next"),
    )
    met = checks.join(places, ["file_id", "line_no", "pos", "word", "next"], "left_semi")
    found = met.groupBy("id", "file_id", "line_no", "start").agg(F.count(F.lit(1)).alias("n"), F.first("needed").alias("needed"))
    texts = phrases.select("id", F.array_join("words", " ").alias("phrase"))
    return found.where("n = needed").join(texts, "id").select("phrase", "file_id", "line_no", F.col("start").alias("pos"))
