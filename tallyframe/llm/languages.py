"""Language identification: known words first, character n-grams for the others.

A model holds, for each language, the log frequencies of words and of character n-grams. A word of
the model scores by its own frequencies. An unseen word scores by its longest n-grams that the model
knows, falling back from five characters to one. The language with the largest sum over all words of
the text wins.

The model is fitted on a bounded sample of labelled documents, so it fits into every task whatever
the size of the corpus; prediction reads every word of every text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.session import stored
from tallyframe.sources.tables import read_table

#: About this many labelled documents of each language are learned from.
DOCS_PER_LANGUAGE = 1_000
LONGEST = 5
UNKNOWN = "und"

_WORD = re.compile(r"[^\W\d_]+")
_REMEMBERED = 150_000


def _words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _grams(word: str, n: int) -> list[str]:
    """The word's n-grams, with its ends marked."""
    word = f"^{word}$" if n > 1 else word
    return [word[i : i + n] for i in range(len(word) - n + 1)]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(lang, size, term, n)``: words with size 0, n-grams with size n."""
    for batch in batches:
        words: dict[str, Counter] = {}
        for lang, text in zip(*(column.to_pylist() for column in batch.columns)):
            words.setdefault(lang, Counter()).update(_words(text))
        for lang, counts in words.items():
            for size in range(LONGEST + 1):
                terms = counts
                if size:
                    terms = Counter()
                    for word, n in counts.items():
                        for gram in _grams(word, size):
                            terms[gram] += n
                columns = [[lang] * len(terms), [size] * len(terms), list(terms), list(terms.values())]
                kinds = [pa.string(), pa.int32(), pa.string(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(columns, kinds)], ["lang", "size", "term", "n"]
                )


class LanguageModel:
    """``tables[0]`` names the row of a word and ``tables[n]`` that of an n-gram in ``frequencies``,
    whose rows hold log frequencies by language."""

    def __init__(self, languages: list[str], tables: list[dict[str, int]], frequencies: np.ndarray):
        self.languages, self.tables, self.frequencies = languages, tables, frequencies
        self._rows: dict[str, int] = {}
        self._scores = np.zeros((0, len(languages)))

    def _unseen(self, word: str) -> np.ndarray:
        for n in range(LONGEST, 0, -1):
            known = [self.tables[n][gram] for gram in _grams(word, n) if gram in self.tables[n]]
            if known:
                return self.frequencies[known].mean(axis=0)
        return np.zeros(len(self.languages))

    def _learn(self, words: list[str]) -> None:
        if len(self._rows) > _REMEMBERED:
            self._rows, self._scores = {}, self._scores[:0]
        new = [word for word in dict.fromkeys(words) if word not in self._rows]
        at = len(self._rows)
        if at + len(new) > len(self._scores):
            self._scores = np.concatenate((self._scores, np.zeros((at + 2 * len(new), len(self.languages)))))
        for row, word in enumerate(new, at):
            own = self.tables[0].get(word)
            self._scores[row] = self._unseen(word) if own is None else self.frequencies[own]
            self._rows[word] = row

    def predict(self, text: str | None, familiar: bool = False) -> tuple[str, float]:
        """The text's language and its probability among the learned ones; ``und`` and 0 for a null
        text and one without letters. If texts must be ``familiar``, so is one of which the model
        knows no word and no n-gram."""
        words = _words(text or "")
        if not self.languages or not any(letter.isalpha() for word in words for letter in word):
            return UNKNOWN, 0.0
        try:
            rows = [self._rows[word] for word in words]
        except KeyError:
            self._learn(words)
            rows = [self._rows[word] for word in words]
        total = self._scores[rows].sum(axis=0)
        if familiar and not total.any():  # whatever the model knows scores below 0
            return UNKNOWN, 0.0
        odds = np.exp(total - total.max())
        best = int(odds.argmax())
        return self.languages[best], float(odds[best] / odds.sum())


def fit_languages(labelled: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> LanguageModel:
    """A model of ``labelled`` (text, lang, and pick: a column by which documents are sampled)."""
    labelled = labelled.where("lang is not null and text is not null")
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}  # a row a language
    if not sizes:
        return LanguageModel([], [{} for _ in range(LONGEST + 1)], np.zeros((0, 0)))
    # Of 2**62 parts, so that even a language with billions of documents gets its share.
    shares = [part for lang, n in sizes.items() for part in (F.lit(lang), F.lit(min(2**62, 2**62 * docs_per_language // n)))]
    picked = F.shiftrightunsigned(F.xxhash64("pick"), 2) < F.element_at(F.create_map(*shares), F.col("lang"))
    counted = labelled.where(picked).select("lang", "text").mapInArrow(
        _count_terms, "lang string, size int, term string, n long"
    )
    terms = stored(counted.groupBy("size", "term", "lang").agg(F.sum("n").alias("n")))
    languages = sorted(sizes)
    totals = {(r["size"], r["lang"]): r["n"] for r in terms.groupBy("size", "lang").agg(F.sum("n").alias("n")).collect()}
    by_term = terms.groupBy("size", "term").pivot("lang", languages).agg(F.first("n"))
    most = sum((F.coalesce(F.col(f"`{lang}`"), F.lit(0)) for lang in languages), F.lit(0))
    top = by_term.where(most > 1).toPandas()  # bounded by the sample
    counts = top[languages].fillna(0).to_numpy(float)
    total = np.array([[totals.get((size, lang), 0) for lang in languages] for size in range(LONGEST + 1)], float)
    # What a language lacks costs the same in all of them, whatever the size of their samples.
    least = 0.1 / np.maximum(total.max(axis=1), 1)
    kinds = top["size"].to_numpy(int)
    scores = np.log(counts / np.maximum(total[kinds], 1) + least[kinds, None])
    tables: list[dict[str, int]] = [{} for _ in range(LONGEST + 1)]
    for row, (size, term) in enumerate(zip(top["size"], top["term"])):
        tables[size][term] = row
    return LanguageModel(languages, tables, scores)


def predict_languages(docs: DataFrame, model: LanguageModel, familiar: bool = False) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for each row of ``docs`` (doc_id, text), from the text alone (see
    ``LanguageModel.predict``)."""
    sent = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the sample it was fitted on

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sent.value.predict(text.as_py(), familiar) for text in batch.column(1)]
            languages, scores = [x[0] for x in found], [x[1] for x in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"]
            )

    named = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return named.mapInArrow(predict, "doc_id long, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: a quarter of all, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def fit_on_labels(docs: DataFrame) -> LanguageModel:
    """A model of the labelled ``docs`` (doc_id, text, lang) that are not held out."""
    return fit_languages(docs.where(~held_out(F.col("doc_id"))).select("text", "lang", F.col("doc_id").alias("pick")))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for the whole ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    return predict_languages(docs, fit_on_labels(docs)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"
    )
