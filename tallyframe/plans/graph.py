"""The graph of neighbour words: its connected clusters and word centrality.

Edges come from the unordered pair counts of the ranked pair count (self-pairs left out)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.graph import connected_components, pagerank
from tallyframe.plans.pairs import count_pairs, line_pairs_of
from tallyframe.sources.text_files import text_lines


def _pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_pairs(line_pairs_of(text_lines(spark, tables_dir)))


def word_graph_components(spark: SparkSession, tables_dir: str, min_count: int = 2) -> DataFrame:
    """Per word on an edge (distinct words paired at least ``min_count`` times): its
    component (the byte-order smallest word in it) and the component's size."""
    edges = _pair_counts(spark, tables_dir).where((F.col("w1") != F.col("w2")) & (F.col("n") >= min_count))
    labels = connected_components(edges, "w1", "w2")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("node").alias("word"), "component", "size")


def word_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of each word in the graph weighted by pair counts (self-pairs left out)."""
    edges = _pair_counts(spark, tables_dir).where(F.col("w1") != F.col("w2"))
    scores = pagerank(edges, "w1", "w2", "n")
    return scores.select(F.col("node").alias("word"), "score")
