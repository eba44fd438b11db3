"""Results over saved drafts: phrases that recur in them, and which draft each was copied from."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.text import counted_words_of_line, raw_words
from tallyframe.operators import lineage, phrase_index, repeats, word_edits
from tallyframe.operators.minhash import shingle_sets
from tallyframe.session import stored, work_root
from tallyframe.sources.tables import read_table
from tallyframe.sources.text_files import lines_of

TABLE = "draft_files"


def repeated_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(phrase, length, n, files)``: phrases of three counted words or more that occur at least five
    times in the drafts, each at its full length."""
    lines = lines_of(read_table(spark, tables_dir, TABLE), id_col="draft_id")
    return repeats.repeated_phrases(lines.select("file_id", "line_no", counted_words_of_line(F.col("line")).alias("words")))


def _timed_sets(drafts: DataFrame) -> DataFrame:
    """``(id, time, shingles)`` of the drafts with three words or more."""
    sets = shingle_sets(drafts, "draft_id", raw_words(F.col("body")))
    return stored(sets.join(drafts.select(F.col("draft_id").alias("id"), F.col("saved_at").alias("time")), "id"))


def draft_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(draft_id, parent, dropped_words, added_words, changes)``: how each draft with a parent, as in
    ``draft_lineage``, differs from it: the fewest words to drop and to add, and where."""
    drafts = read_table(spark, tables_dir, TABLE)
    parents = stored(lineage.parents_by_similarity(_timed_sets(drafts)).select("id", "parent"))
    # Stored words carry no partitioning, so those of a draft that was copied often are split over tasks.
    words = stored(drafts.select("draft_id", raw_words(F.col("body")).alias("words")))
    old = words.select(F.col("draft_id").alias("parent"), F.col("words").alias("old"))
    new = words.select(F.col("draft_id").alias("id"), F.col("words").alias("new"))
    return word_edits.edits(parents.join(old, "parent").join(new, "id")).withColumnRenamed("id", "draft_id")


def draft_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(draft_id, parent, jaccard, root, depth)``: each draft with the earlier one it is most similar to,
    from a similarity of 0.5 of their three-word runs, and the original that these lead to. Drafts with
    fewer than three words are left out."""
    sets = _timed_sets(read_table(spark, tables_dir, TABLE))
    return lineage.lineage(sets.select("id"), lineage.parents_by_similarity(sets)).withColumnRenamed("id", "draft_id")


def phrase_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(phrase, draft_id, line_no, pos)``: where the opening lines of the drafts occur in all drafts. The
    phrase of a draft is its first line with two counted words or more. All are looked up in an index
    of the drafts' words, which stays in the work folder."""
    lines = lines_of(read_table(spark, tables_dir, TABLE), id_col="draft_id")
    lines = stored(lines.select("file_id", "line_no", counted_words_of_line(F.col("line")).alias("words")).where(F.size("words") > 1))
    index = f"{work_root(spark)}/phrase-index-{uuid.uuid4().hex}"
    phrase_index.write_phrase_index(lines, index)
    opening = lines.groupBy("file_id").agg(F.min_by("words", "line_no").alias("words"))
    return phrase_index.find_phrases(spark, index, opening).withColumnRenamed("file_id", "draft_id")
