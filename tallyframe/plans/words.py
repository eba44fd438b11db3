"""Word counting jobs over text files.

* ``word_count``: every raw word, case and punctuation kept, with its number of occurrences;
  written as ``word<TAB>n`` lines in byte order of the word.
* ``ranked_words``: normalised words (see ``functions.text.normalize_word``), counting in each
  line only the words before the first one that normalises to empty; ranked by count, ties by
  word descending, and written as ``n<TAB>word`` lines in rank order as one file.

Each job has three forms: a DataFrame transformation over a ``files`` frame
(``file_id, dir, name, body, modified_at``), a query over a folder of Parquet tables, and a
path-to-path job that reads a folder of text files and writes the text result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.text import raw_words
from tallyframe.operators.ordering import number_rows
from tallyframe.operators.tokens import counted_tokens, counted_words, raw_token_rows
from tallyframe.sinks.text import write_ranked, write_totals
from tallyframe.sources.text_files import files_from_table, lines_of, read_unnumbered_lines, text_lines


def count_raw_words(files: DataFrame) -> DataFrame:
    """``(word, n)`` for every distinct raw word. Words never span a line end, so the body is
    split directly, without numbering lines. Partial counts are combined before the shuffle."""
    words = files.select(F.explode(raw_words(F.col("body"))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def count_normalized_words(files: DataFrame) -> DataFrame:
    """``(word, n)`` for every distinct counted normalised word of a ``files`` frame."""
    return count_line_words(lines_of(files))


def count_line_words(lines: DataFrame) -> DataFrame:
    """``(word, n)`` for every distinct counted normalised word of a ``lines`` frame."""
    words = counted_words(lines.select("line"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def rank_words(counts: DataFrame) -> DataFrame:
    """``(rank, n, word)``: rank 1 for the highest n, ties by word descending, no gaps."""
    ranked = number_rows(counts, [F.col("n").desc(), F.col("word").desc()], "rank")
    return ranked.select("rank", "n", "word")


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw word counts over the non-hidden files of the ``text_files`` table."""
    return count_raw_words(files_from_table(spark, tables_dir))


def ranked_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked normalised word counts over the non-hidden files of the ``text_files`` table."""
    return rank_words(count_line_words(text_lines(spark, tables_dir)))


def read_text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(file_id, line_no, line)``: every line of the non-hidden files, numbered from 1."""
    return text_lines(spark, tables_dir).select("file_id", "line_no", "line")


def raw_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(file_id, line_no, pos, token)``: every raw word of every line."""
    return raw_token_rows(text_lines(spark, tables_dir))


def normalized_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(file_id, line_no, pos, raw, word)``: every counted normalised word occurrence."""
    return counted_tokens(text_lines(spark, tables_dir))


def word_count_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Count raw words of the text files under ``input_path``; write ``word<TAB>n`` lines in
    byte order of the word to the new folder ``output_path``."""
    lines = read_unnumbered_lines(spark, input_path).withColumnRenamed("line", "body")
    write_totals(count_raw_words(lines), output_path, ["word"], "n")


def ranked_words_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Rank normalised words of the text files under ``input_path``; write ``n<TAB>word`` lines
    in rank order as one file in the new folder ``output_path``."""
    ranked = rank_words(count_line_words(read_unnumbered_lines(spark, input_path)))
    write_ranked(ranked, output_path, "n", ["word"])
