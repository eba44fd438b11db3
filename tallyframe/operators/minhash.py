"""Near-duplicate detection: word shingles, MinHash signatures and banded locality-sensitive
hashing, with the exact Jaccard similarity computed for every candidate pair.

Shingles are the set of 64-bit hashes of each run of ``k`` consecutive words. A MinHash
signature takes, for each of ``bands * rows`` seeded hashes, the smallest hash over the set; the
probability that two sets agree on one entry equals their Jaccard similarity J. Two sets become
candidates when all ``rows`` entries of at least one band agree, which happens with probability
1 - (1 - J^rows)^bands: with 20 bands of 5 rows, above 0.9999 at J = 0.9.

Sets that are exactly equal are folded into one representative before the banding, so a text
copied many times is compared once; its copies are paired only in the final output, which has to
list them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.session import cut_lineage


def shingle_sets(docs: DataFrame, id_col: str, words: Column, k: int = 3) -> DataFrame:
    """``(id, shingles)``: the distinct hashes of the ``k``-word runs of each document; documents
    with fewer than ``k`` words are left out."""
    with_words = docs.select(F.col(id_col).alias("id"), words.alias("words"))
    long_enough = with_words.where(F.size("words") >= k)
    starts = F.sequence(F.lit(1), F.size("words") - F.lit(k - 1))
    hashed = F.transform(
        starts, lambda i: F.xxhash64(*[F.element_at("words", i + F.lit(j)) for j in range(k)])
    )
    return long_enough.select("id", F.array_distinct(hashed).alias("shingles"))


def signatures(shingles: DataFrame, bands: int, rows: int) -> DataFrame:
    """``(id, sig)``: the MinHash signature of each set, ``bands * rows`` longs, computed where
    the set is, without a shuffle."""
    seeds = F.sequence(F.lit(0), F.lit(bands * rows - 1))
    sig = F.transform(seeds, lambda seed: F.array_min(F.transform("shingles", lambda s: F.xxhash64(s, seed))))
    return shingles.select("id", sig.alias("sig"))


def band_keys(sigs: DataFrame, bands: int, rows: int) -> DataFrame:
    """``(id, band, bucket)``: one bucket hash per band of each signature."""
    buckets = F.array(
        *[
            F.struct(F.lit(b).alias("band"), F.xxhash64(F.slice("sig", b * rows + 1, rows)).alias("bucket"))
            for b in range(bands)
        ]
    )
    return sigs.select("id", F.inline(buckets))


def jaccard(a: Column, b: Column) -> Column:
    """Exact Jaccard similarity of two arrays of distinct values."""
    inter = F.size(F.array_intersect(a, b))
    return inter.cast("double") / (F.size(a) + F.size(b) - inter).cast("double")


def similar_pairs(shingles: DataFrame, min_jaccard: float, bands: int = 20, rows: int = 5) -> DataFrame:
    """``(id_a, id_b, jaccard)`` with id_a < id_b: pairs whose exact Jaccard similarity is at
    least ``min_jaccard`` among the LSH candidates (all pairs of exactly equal sets included)."""
    # The sets feed several joins below; materialise them once in the checkpoint folder instead
    # of recomputing them from the text for each.
    keyed = cut_lineage(
        shingles.select(
            "id",
            "shingles",
            F.sha2(F.array_join(F.array_sort(F.transform("shingles", lambda s: s.cast("string"))), ","), 256).alias("digest"),
        )
    )
    groups = keyed.groupBy("digest").agg(F.min("id").alias("rep"))
    members = keyed.join(groups, "digest").select("id", "rep")
    reps = keyed.join(groups.select(F.col("rep").alias("id")), "id", "left_semi").select("id", "shingles")

    keys = band_keys(signatures(reps, bands, rows), bands, rows)
    left, right = keys.alias("l"), keys.alias("r")
    candidates = (
        left.join(right, (F.col("l.band") == F.col("r.band")) & (F.col("l.bucket") == F.col("r.bucket")))
        .where(F.col("l.id") < F.col("r.id"))
        .select(F.col("l.id").alias("rep_a"), F.col("r.id").alias("rep_b"))
        .distinct()
    )
    sa = reps.select(F.col("id").alias("rep_a"), F.col("shingles").alias("sa"))
    sb = reps.select(F.col("id").alias("rep_b"), F.col("shingles").alias("sb"))
    scored = candidates.join(sa, "rep_a").join(sb, "rep_b").select(
        "rep_a", "rep_b", jaccard(F.col("sa"), F.col("sb")).alias("jaccard")
    )
    near = scored.where(F.col("jaccard") >= F.lit(min_jaccard))

    ma = members.select(F.col("id").alias("a"), F.col("rep").alias("rep_a"))
    mb = members.select(F.col("id").alias("b"), F.col("rep").alias("rep_b"))
    across = near.join(ma, "rep_a").join(mb, "rep_b").select(
        F.least("a", "b").alias("id_a"), F.greatest("a", "b").alias("id_b"), "jaccard"
    )
    m1, m2 = members.alias("m1"), members.alias("m2")
    copies = (
        m1.join(m2, F.col("m1.rep") == F.col("m2.rep"))
        .where(F.col("m1.id") < F.col("m2.id"))
        .select(F.col("m1.id").alias("id_a"), F.col("m2.id").alias("id_b"), F.lit(1.0).alias("jaccard"))
    )
    return across.unionByName(copies)
