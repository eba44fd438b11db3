"""Vocabulary statistics over the counted normalised words of text files.

Counted words are those the ranked word count counts: raw words of each line, normalised, cut
at the first word that normalises to empty. Every statistic starts from per-(group, word)
counts that Spark combines before shuffling; joins attach small per-group or per-word totals.
Adaptive execution splits a hot key only where neither side of the join is an aggregation, so a
join that may have one reads stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.operators.tokens import counted_tokens, counted_words
from tallyframe.operators.typos import one_edit_apart
from tallyframe.plans.words import count_line_words
from tallyframe.session import stored
from tallyframe.sources.text_files import files_from_table, text_lines


def utc_day(ts: str):
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files_from_table(spark, tables_dir)


def _words_with(lines: DataFrame, *keep: str) -> DataFrame:
    """Counted word occurrences with ``keep`` file columns of a ``lines`` frame."""
    return counted_words(lines.drop("line_no"), keep=("file_id", *keep))


def _lines(spark: SparkSession, tables_dir: str, *keep: str) -> DataFrame:
    return text_lines(spark, tables_dir, keep=keep)


def per_file_counts(lines: DataFrame) -> DataFrame:
    """``(file_id, word, n)`` of a ``lines`` frame."""
    return _words_with(lines).groupBy("file_id", "word").agg(F.count(F.lit(1)).alias("n"))


def word_count_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted normalised words per file."""
    return per_file_counts(_lines(spark, tables_dir))


def document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word: the number of files holding it and its total occurrences."""
    per_file = per_file_counts(_lines(spark, tables_dir))
    return per_file.groupBy("word").agg(F.count(F.lit(1)).alias("files"), F.sum("n").alias("n"))


def tf_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (file, word): tf = share of the file's counted words, idf = ln(D / df), and their
    product; D counts files with at least one counted word. Both sides of the join on the word are
    stored, so the rows of a word found in every file are split over many tasks."""
    per_file = stored(per_file_counts(_lines(spark, tables_dir)))
    file_sizes = per_file.groupBy("file_id").agg(F.sum("n").alias("size"))
    doc_freq = stored(per_file.groupBy("word").agg(F.count(F.lit(1)).alias("df")))
    files_with_words = file_sizes.agg(F.count(F.lit(1))).scalar()
    scored = per_file.join(file_sizes, "file_id").join(doc_freq, "word")
    tf = F.col("n").cast("double") / F.col("size").cast("double")
    idf = F.log(files_with_words.cast("double") / F.col("df").cast("double"))
    return scored.select("file_id", "word", tf.alias("tf"), idf.alias("idf")).withColumn(
        "score", F.col("tf") * F.col("idf")
    )


def top_words(spark: SparkSession, tables_dir: str, top: int = 100) -> DataFrame:
    """The ``top`` most frequent normalised words, ties by word ascending, ranked 1..top.

    ``orderBy().limit()`` plans as a per-partition top-k merged once, so only ``top`` rows per
    partition ever move; the final numbering runs over at most ``top`` rows."""
    counts = count_line_words(_lines(spark, tables_dir))
    order = [F.col("n").desc(), F.col("word").asc()]
    best = counts.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "word", "n")


def top_words_per_dir(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` most frequent normalised words of each folder, ties by word ascending.

    A ``row_number() <= k`` filter lets Spark cut each partition to its local top k per folder
    before the shuffle, so one folder holding most of the text still moves few rows."""
    words = _words_with(_lines(spark, tables_dir, "dir"), "dir")
    counts = words.groupBy("dir", "word").agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("dir").orderBy(F.col("n").desc(), F.col("word").asc())
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("dir", "rank", "word", "n")


def hapax_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that occur exactly once in the corpus, with the file and line holding them."""
    tokens = counted_tokens(_lines(spark, tables_dir))
    agg = tokens.groupBy("word").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("file_id", "line_no")).alias("at")
    )
    return agg.where(F.col("n") == 1).select("word", "at.file_id", "at.line_no")


def word_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which raw spellings fold into each normalised word, with counts."""
    tokens = counted_tokens(_lines(spark, tables_dir), keep=())
    return tokens.groupBy("word", "raw").agg(F.count(F.lit(1)).alias("n"))


def word_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word length in code points: occurrences and distinct words."""
    words = _words_with(_lines(spark, tables_dir)).select("word")
    per_word = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return per_word.groupBy(F.length("word").alias("length")).agg(
        F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("distinct_words")
    )


def daily_word_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (UTC day of file modification, word): occurrences in files modified that day."""
    lines = text_lines(spark, tables_dir, keep=("modified_at",)).withColumn("day", utc_day("modified_at"))
    words = _words_with(lines.drop("modified_at"), "day")
    return words.groupBy("day", "word").agg(F.count(F.lit(1)).alias("n"))


def new_words_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day with modified files: files modified that day and words first seen that day."""
    files = _files(spark, tables_dir).withColumn("day", utc_day("modified_at"))
    lines = text_lines(spark, tables_dir, keep=("modified_at",)).withColumn("day", utc_day("modified_at"))
    first_days = _words_with(lines.drop("modified_at"), "day").groupBy("word").agg(F.min("day").alias("day"))
    new = first_days.groupBy("day").agg(F.count(F.lit(1)).alias("new_words"))
    days = files.groupBy("day").agg(F.count(F.lit(1)).alias("files"))
    joined = days.join(new, "day", "left")
    return joined.select("day", "files", F.coalesce("new_words", F.lit(0)).cast("long").alias("new_words"))


def dir_word_contrast(spark: SparkSession, tables_dir: str, min_count: int = 20) -> DataFrame:
    """Per (folder, word) with at least ``min_count`` occurrences in the folder: lift = the
    word's share of the folder's counted words over its share of the corpus."""
    words = _words_with(_lines(spark, tables_dir, "dir"), "dir")
    per_dir = words.groupBy("dir", "word").agg(F.count(F.lit(1)).alias("n_dir"))
    dir_sizes = per_dir.groupBy("dir").agg(F.sum("n_dir").alias("dir_size"))
    corpus = per_dir.groupBy("word").agg(F.sum("n_dir").alias("n"))
    total = per_dir.agg(F.sum("n_dir")).scalar()
    frequent = per_dir.where(F.col("n_dir") >= min_count)
    joined = frequent.join(dir_sizes, "dir").join(corpus, "word")
    lift = (F.col("n_dir").cast("double") / F.col("dir_size").cast("double")) / (
        F.col("n").cast("double") / total.cast("double")
    )
    return joined.select("dir", "word", "n_dir", lift.alias("lift"))


def word_typos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, n, suggestion, suggestion_n)``: likely misspellings, which are the counted words one edit
    away from a word that occurs more often."""
    return one_edit_apart(count_line_words(_lines(spark, tables_dir)))
