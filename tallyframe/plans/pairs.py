"""Counting unordered neighbour word pairs, including pairs that bridge line breaks.

The carry runs per file in line order (see ``operators.pairs``). Results are ranked by count,
ties by w1 then w2 descending, and written as ``n<TAB>w1 w2`` lines in rank order as one file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.text import counted_words_of_line, neighbour_pairs
from tallyframe.operators.ordering import number_rows
from tallyframe.operators.pairs import line_pair_rows
from tallyframe.session import stored
from tallyframe.sinks.text import write_ranked
from tallyframe.sources.text_files import lines_of, read_folder_lines, text_lines


def count_pairs(pairs: DataFrame) -> DataFrame:
    """``(w1, w2, n)`` from pair occurrences; partial counts are combined before the shuffle."""
    return pairs.groupBy("w1", "w2").agg(F.count(F.lit(1)).alias("n"))


def rank_pairs(counts: DataFrame) -> DataFrame:
    """``(rank, n, w1, w2)``: rank 1 for the highest n, ties by w1 then w2 descending."""
    order = [F.col("n").desc(), F.col("w1").desc(), F.col("w2").desc()]
    return number_rows(counts, order, "rank").select("rank", "n", "w1", "w2")


def file_pairs(files: DataFrame) -> DataFrame:
    """Pair occurrences of a ``files`` frame, the carry starting empty in each file."""
    return line_pairs_of(lines_of(files))


def line_pairs_of(lines: DataFrame) -> DataFrame:
    """Pair occurrences of a ``lines`` frame, the carry starting empty in each file."""
    return line_pair_rows(lines, ["file_id"], "line_no")


def line_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(file_id, line_no, pos, w1, w2)``: every pair occurrence of the ``text_files`` table."""
    return line_pairs_of(text_lines(spark, tables_dir))


def ranked_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked unordered neighbour pair counts of the ``text_files`` table."""
    return rank_pairs(count_pairs(line_pairs_of(text_lines(spark, tables_dir))))


def ranked_pairs_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Rank pairs of the text files under ``input_path``; write ``n<TAB>w1 w2`` lines in rank
    order as one file in the new folder ``output_path``."""
    ranked = rank_pairs(count_pairs(line_pairs_of(read_folder_lines(spark, input_path))))
    write_ranked(ranked, output_path, "n", ["w1", "w2"])


def _pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_pairs(line_pairs_of(text_lines(spark, tables_dir)))


def top_pairs(spark: SparkSession, tables_dir: str, top: int = 100) -> DataFrame:
    """The ``top`` most frequent unordered pairs, ties by w1 then w2 ascending, ranked 1..top."""
    order = [F.col("n").desc(), F.col("w1").asc(), F.col("w2").asc()]
    best = _pair_counts(spark, tables_dir).orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "w1", "w2", "n")


def ordered_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directed neighbour pairs (first, second) of counted normalised words within lines."""
    lines = text_lines(spark, tables_dir).select("line")
    # The words get their own projection: the pair expression reads them four times.
    words = lines.select(counted_words_of_line(F.col("line")).alias("words"))
    pairs = words.select(F.inline(neighbour_pairs(F.col("words"))))
    return pairs.groupBy(F.col("a").alias("first"), F.col("b").alias("second")).agg(
        F.count(F.lit(1)).alias("n")
    )


def word_sides(counts: DataFrame) -> DataFrame:
    """``(word, sides)``: each pair occurrence gives one side to w1 and one to w2."""
    sides = counts.select(F.explode(F.array("w1", "w2")).alias("word"), "n")
    return sides.groupBy("word").agg(F.sum("n").alias("sides"))


def pair_association(spark: SparkSession, tables_dir: str, min_count: int = 5) -> DataFrame:
    """Pointwise mutual information of pairs seen at least ``min_count`` times. Both sides of the
    joins are stored, so the pairs of a word found in most of them are split over many tasks."""
    counts = stored(_pair_counts(spark, tables_dir))
    sides = stored(word_sides(counts))
    pairs_total = counts.agg(F.sum("n")).scalar().cast("double")
    frequent = counts.where(F.col("n") >= min_count)
    s1 = sides.select(F.col("word").alias("w1"), F.col("sides").alias("c1"))
    s2 = sides.select(F.col("word").alias("w2"), F.col("sides").alias("c2"))
    joined = frequent.join(s1, "w1").join(s2, "w2")
    all_sides = pairs_total * F.lit(2.0)
    pmi = F.log(
        (F.col("n") / pairs_total) / ((F.col("c1") / all_sides) * (F.col("c2") / all_sides))
    )
    return joined.select("w1", "w2", "n", pmi.alias("pmi"))


def pair_neighbors(spark: SparkSession, tables_dir: str, top: int = 5) -> DataFrame:
    """For each word, its ``top`` most frequent partners by pair count, ties by partner
    ascending. The ``rank <= top`` filter is cut per partition before the shuffle, so a word
    with a huge number of partners moves only ``top`` rows per partition."""
    counts = _pair_counts(spark, tables_dir)
    forward = counts.select(F.col("w1").alias("word"), F.col("w2").alias("partner"), "n")
    backward = counts.where(F.col("w1") != F.col("w2")).select(
        F.col("w2").alias("word"), F.col("w1").alias("partner"), "n"
    )
    partners = forward.unionByName(backward)
    order = Window.partitionBy("word").orderBy(F.col("n").desc(), F.col("partner").asc())
    ranked = partners.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("word", "rank", "partner", "n")


def pair_counts_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(file_id, w1, w2, n)``: unordered pair counts per file, bridges included. Summed over
    files they give the ranked pair counts, so per-file results can be merged incrementally."""
    pairs = line_pairs_of(text_lines(spark, tables_dir))
    return pairs.groupBy("file_id", "w1", "w2").agg(F.count(F.lit(1)).alias("n"))
