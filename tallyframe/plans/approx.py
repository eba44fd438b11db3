"""Approximate and sampled summaries of the counted words and pairs, and near-duplicate files.

* distinct counts from HyperLogLog sketches (Apache DataSketches, built into Spark): one sketch
  per folder, merged for the corpus, so the words are scanned once;
* word frequencies from a Count-Min sketch that never undercounts;
* heavy words from the same sketch;
* word frequencies scaled up from a Bernoulli sample of lines;
* near-duplicate files from MinHash LSH with exact Jaccard similarity for the candidates.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.text import raw_words
from tallyframe.operators.minhash import shingle_sets, similar_pairs
from tallyframe.operators.sketches import count_min_estimates, count_min_sketch
from tallyframe.operators.tokens import counted_words
from tallyframe.plans.pairs import line_pairs_of
from tallyframe.sources.text_files import files_from_table, text_lines

# HLL sketches with 2^16 buckets: relative standard error about 0.4%.
HLL_LG_K = 16

# Count-Min sketch: 4096 counters per row (overcount at most e/4096, about 0.00066, of all words)
# and 7 rows (that bound fails for a word with probability at most exp(-7), about 0.1%).
CMS_WIDTH = 4096
CMS_DEPTH = 7


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files_from_table(spark, tables_dir)


def _counted(spark: SparkSession, tables_dir: str, *keep: str) -> DataFrame:
    lines = text_lines(spark, tables_dir, keep=keep).drop("line_no")
    return counted_words(lines, keep=keep)


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct counted words per folder, and for the corpus (dir null)."""
    words = _counted(spark, tables_dir, "dir")
    per_dir = words.groupBy("dir").agg(F.hll_sketch_agg("word", HLL_LG_K).alias("sketch"))
    overall = per_dir.agg(F.hll_union_agg("sketch").alias("sketch")).select(
        F.lit(None).cast("string").alias("dir"), "sketch"
    )
    both = per_dir.unionByName(overall)
    return both.select("dir", F.hll_sketch_estimate("sketch").cast("double").alias("estimate"))


def approx_distinct_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct unordered neighbour pairs."""
    pairs = line_pairs_of(text_lines(spark, tables_dir))
    key = F.concat(F.length("w1").cast("string"), F.lit(":"), F.col("w1"), F.col("w2"))
    return pairs.agg(F.hll_sketch_estimate(F.hll_sketch_agg(key, HLL_LG_K)).cast("double").alias("estimate"))


def _sketched_counts(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """``(estimates, counts)``. Occurrences are combined per word first, so the sketch adds one
    weighted row per word, and both uses of the counts read one shuffle."""
    counts = _counted(spark, tables_dir).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    sketch = count_min_sketch(counts, "word", CMS_WIDTH, CMS_DEPTH, weight="n")
    return count_min_estimates(counts, "word", sketch, CMS_WIDTH, CMS_DEPTH), counts


def approx_word_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every counted word with its Count-Min estimate (never below the true count)."""
    estimates, _ = _sketched_counts(spark, tables_dir)
    return estimates.select("word", F.col("est").cast("long").alias("est_n"))


def approx_heavy_words(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Words whose Count-Min estimate reaches ``share`` of all counted words: every word that
    truly does is listed (estimates never undercount), and one below half of it only if the
    sketch overcounts it by more than its bound."""
    estimates, counts = _sketched_counts(spark, tables_dir)
    total = counts.agg(F.sum("n")).scalar()
    heavy = estimates.where(F.col("est") >= total.cast("double") * F.lit(share))
    return heavy.select("word", F.col("est").cast("long").alias("est_n"))


def sampled_word_frequencies(
    spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 20260301
) -> DataFrame:
    """Counted word frequencies of a Bernoulli sample of lines (each kept with probability
    ``fraction``), scaled up by 1 / ``fraction``.

    A line is kept when a seeded 64-bit hash of its (file_id, line_no) falls below ``fraction``
    of the hash range: independent per line, and the same lines whatever the partitioning, so a
    task retried after a lost executor keeps exactly the lines it kept before."""
    buckets = 1 << 30
    keep = F.pmod(F.xxhash64("file_id", "line_no", F.lit(seed)), F.lit(buckets)) < F.lit(int(fraction * buckets))
    lines = text_lines(spark, tables_dir).where(keep)
    counts = counted_words(lines.select("line")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("word", (F.col("n").cast("double") / F.lit(fraction)).alias("est_n"))


def near_duplicate_files(spark: SparkSession, tables_dir: str, min_jaccard: float = 0.6) -> DataFrame:
    """Pairs of files whose sets of three-word runs overlap with Jaccard similarity at least
    ``min_jaccard``, found by MinHash LSH and scored exactly."""
    shingles = shingle_sets(_files(spark, tables_dir), "file_id", raw_words(F.col("body")), k=3)
    pairs = similar_pairs(shingles, min_jaccard)
    return pairs.select(F.col("id_a").alias("file_a"), F.col("id_b").alias("file_b"), "jaccard")


def cms_error_bound(total: int) -> float:
    """The Count-Min overcount bound e / width * total for ``total`` counted words."""
    return math.e / CMS_WIDTH * total
