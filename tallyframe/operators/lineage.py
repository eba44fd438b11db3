"""Which earlier text each text was made from, by the similarity of their shingles.

Candidates come from a prefix-filtered similarity join. With the shingles of every text ordered from
rare to frequent, two texts of similarity t or more share a shingle among the first
``size - ceil(t * size) + 1`` of each, so only these are joined; every pair found is then measured on the
full sets. No pair is missed. Texts with equal sets are searched for once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.graph import roots_and_depths
from tallyframe.operators.minhash import jaccard
from tallyframe.session import stored


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """``(id, shingle)``: the rarest shingles of each set, enough to meet every similar one."""
    single = stored(sets.select("id", F.explode("shingles").alias("shingle")))
    counts = stored(single.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    # Shingles of one text only meet nothing. They come first in the order and need no row.
    shared = single.join(counts, "shingle").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("shared"))
    size, known = F.size("shingles"), F.size("shared")
    needed = size - F.ceil(size * percent / 100) + 1 - (size - known)
    return sets.join(shared, "id").where(needed > 0).select("id", F.explode(F.slice("shared", F.lit(1), needed.cast("int"))).alias("s")).select("id", "s.shingle")


def parents_by_similarity(sets: DataFrame, percent: int = 50) -> DataFrame:
    """``(id, parent, jaccard)`` for ``sets`` (id, time, shingles: distinct hashes): of the earlier texts
    with a similarity of at least ``percent``, the most similar one, the earliest of several; texts
    without one are left out. Earlier means a smaller ``time``, then a smaller ``id``.

    Every two texts of a group that are similar to each other are compared, so a very large group of
    different texts costs the square of its size; equal ones do not."""
    age = F.struct("time", "id")
    sets = stored(sets.withColumn("digest", F.sha2(F.to_json(F.array_sort("shingles")), 256)))
    firsts = stored(sets.groupBy("digest").agg(F.min(age).alias("first"), F.count(F.lit(1)).alias("copies")))
    copies = sets.join(firsts, "digest").where("id <> first.id").select("id", F.col("first.id").alias("parent"), F.lit(1.0).alias("jaccard"))
    single = stored(sets.join(firsts, F.col("id") == F.col("first.id"), "left_semi").select("id", "time", "shingles"))
    keys = stored(_prefixes(single, percent))
    place = lambda side: single.select(F.col("id").alias(side), F.struct("time", "id").alias(f"age_{side}"), F.col("shingles").alias(f"set_{side}"))
    pairs = stored(
        keys.withColumnRenamed("id", "a").join(keys.withColumnRenamed("id", "b"), "shingle").where("a < b").select("a", "b").distinct()
    )
    close = stored(
        pairs.join(place("a"), "a").join(place("b"), "b")
        .withColumn("jaccard", jaccard(F.col("set_a"), F.col("set_b"))).where(F.col("jaccard") >= percent / 100)
        .select(F.greatest("age_a", "age_b").alias("later"), F.least("age_a", "age_b").alias("earlier"), "jaccard")
    )
    best = close.groupBy(F.col("later.id").alias("id")).agg(F.min(F.struct((-F.col("jaccard")).alias("far"), "earlier")).alias("best"))
    return copies.unionByName(best.select("id", F.col("best.earlier.id").alias("parent"), (-F.col("best.far")).alias("jaccard")))


def lineage(texts: DataFrame, parents: DataFrame) -> DataFrame:
    """Every row of ``texts`` (id) with its ``parent`` and ``jaccard`` (null without one), its ``root``, which
    is the text without a parent that the parents lead to, and ``depth``, the steps to it."""
    parents = stored(parents)
    above = roots_and_depths(parents.select(F.col("id").alias("child"), "parent"))
    return texts.join(parents, "id", "left").join(above, F.col("id") == F.col("child"), "left").select(
        "id", "parent", "jaccard", F.coalesce("root", "id").alias("root"), F.coalesce("depth", F.lit(0)).alias("depth")
    )
