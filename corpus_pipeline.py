"""Preparing a corpus for training: from raw documents to packed token sequences.

Each stage takes ``(spark, docs, tables_dir)`` and works on all documents that the one before it
kept. All but the last return documents with the columns they came with. Between stages the
documents are written as Parquet in the shared work folder, so a lost executor repeats one stage at
most. Each row is a document of its own, whether its ``doc_id`` is null, repeated or unique.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.decontamination import benchmark_passages
from tallyframe.llm.exact_duplicates import exact_duplicates
from tallyframe.llm.languages import UNKNOWN, fit_on_labels, predict_languages
from tallyframe.llm.near_duplicates import near_duplicates
from tallyframe.llm.packing import packed_sequences
from tallyframe.session import stored
from tallyframe.sources.tables import read_table


def _numbered(docs: DataFrame) -> DataFrame:
    """``(doc, row)``: each document as a whole, whatever its columns are called, and a number of its own,
    the same at every reading: the place of the row's file among all files, then its place in that file."""
    docs = docs if docs.inputFiles() else stored(docs)
    placed = docs.select(F.struct("*").alias("doc"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at"))
    paths = sorted(row[0] for row in placed.select("file").distinct().collect())  # a row a file
    files = docs.sparkSession.createDataFrame(list(enumerate(paths)), "number long, file string")
    return placed.join(F.broadcast(files), "file").select("doc", (F.shiftleft("number", 40) + F.col("at")).alias("row"))


def _by_row(numbered: DataFrame) -> DataFrame:
    """The texts, each with its row's number as its id."""
    return numbered.select(F.col("row").alias("doc_id"), F.col("doc.text").alias("text"))


def _without(numbered: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose ``row`` is not in ``dropped``."""
    return numbered.join(stored(dropped.select("row").distinct()), "row", "left_anti").select("doc.*")


def _first_of_each(numbered: DataFrame, groups: DataFrame, *order: Column) -> DataFrame:
    """The documents without those in ``groups`` (row, group), but with the first of each group by
    ``order``, then by doc_id; one without a doc_id comes after the others."""
    groups = stored(groups)
    place = F.struct(*order, F.col("doc.doc_id").isNull().alias("unnamed"), "doc.doc_id", "row").alias("place")
    first = numbered.select("row", place).join(groups, "row").groupBy("group").agg(F.min("place").alias("place"))
    return _without(numbered, groups.join(first.select("place.row"), "row", "left_anti"))


def in_known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in one of the languages that the labelled ones are in. Those without a letter go, and
    those of which no word and no part of a word occurs in the labelled ones."""
    numbered = _numbered(docs)
    judged = predict_languages(_by_row(numbered), fit_on_labels(docs), familiar=True)
    return _without(numbered, judged.where(F.col("lang_pred") == UNKNOWN).select(F.col("doc_id").alias("row")))


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that differs in white space at most: the longest text."""
    numbered = _numbered(docs)
    copies = exact_duplicates(_by_row(numbered)).where("group_size > 1")
    groups = copies.select(F.col("doc_id").alias("row"), F.col("keep_id").alias("group"))
    return _first_of_each(numbered, groups, (-F.length("doc.text")).alias("less"))


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group linked by a similarity of at least 0.8 of the five-word shingles.

    Two documents at 0.8 share a table, and so are compared, with a probability of 99.4 percent;
    at 0.85 it is 99.9."""
    numbered = _numbered(docs)
    linked = stored(near_duplicates(_by_row(numbered), percent=80).select(F.col("doc_id").alias("row"), F.col("component_id").alias("group")))
    several = stored(linked.where("row <> group").select("group").distinct())
    return _first_of_each(numbered, linked.join(several, "group").select("row", "group"))


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    numbered = _numbered(docs)
    found = benchmark_passages(_by_row(numbered), read_table(spark, tables_dir, "benchmark"))
    return _without(numbered, found.select(F.col("doc_id").alias("row")))


def in_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens packed into sequences of 2048: a row for each piece, with its ids."""
    return packed_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("language", in_known_language),
    ("exact_duplicates", without_copies),
    ("near_duplicates", without_near_copies),
    ("decontamination", without_benchmark),
    ("packing", in_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir))
    return docs
