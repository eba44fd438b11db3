"""Phrase collocations: word sequences that occur together more often than their parts let expect.

Frequent phrases are found level by level. A phrase can only be frequent if both phrases one word
shorter inside it are, so windows of a text are looked at only where these are. At each level the
windows' hashes are counted; the phrases behind the frequent hashes are the candidates. Double-array
tries of at most ``TRIE_PHRASES`` candidates are then sent to the texts one after the other, where
numpy follows all places of a text through the trie at once and counts the phrases that it reaches.
The sums over all tasks are the exact frequencies.

What is sent to every task has a fixed size whatever the number of phrases: a trie, or a filter of
``1 << FILTER_BITS`` bits that may let too many windows pass, but never too few.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm.shingles import WordHasher, mixed
from tallyframe.llm.tries import PhraseTrie
from tallyframe.session import stored
from tallyframe.sources.tables import read_table

LONGEST = 4
LEAST_COUNT = 30
TRIE_PHRASES = 1 << 19
FILTER_BITS = 26
#: Tasks return their counts for this many phrases of a trie in one row.
SHARD_PHRASES = 1 << 10
#: One in this many blocks is searched for all frequent phrases, the others for those not found there.
FEW_BLOCKS = 16
#: Texts are hashed together up to this many bytes, and kept in blocks of about as many words.
TOGETHER = 1 << 21
BLOCK_WORDS = 1 << 18

_BREAKS = ".,;:!?\\x0A-\\x0D"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PLACE = np.random.default_rng(11).integers(1, 1 << 63, LONGEST, dtype=np.uint64) | np.uint64(1)
_WORDS = [f"w{i}" for i in range(LONGEST)]
_WORD_KINDS = ", ".join(f"{name} long" for name in _WORDS)


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of each window of ``length`` words."""
    sums = np.zeros(max(0, len(words) - length + 1), np.uint64)
    for i in range(length):
        sums += words[i : i + len(sums)] * _PLACE[i]
    return mixed(sums)


class HashFilter:
    """Tells of hashes whether they may be in a set: never wrong about those that are."""

    def __init__(self, hashes: DataFrame):
        """``hashes`` has them in its column ``hash``. At most ``1 << FILTER_BITS`` bits are collected."""
        slot = F.shiftrightunsigned("hash", 64 - FILTER_BITS) + 1
        parts = hashes.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")
        )
        self.bits = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
        for row in parts.collect():
            part = np.frombuffer(row["bits"], np.uint8)
            self.bits[(row["part"] - 1) * len(part) : row["part"] * len(part)] = part

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        slots = hashes >> np.uint64(64 - FILTER_BITS)
        return (self.bits[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _language(docs: DataFrame) -> Column:
    return F.coalesce(F.col("lang").cast("string"), F.lit("und"))


def count_words(docs: DataFrame) -> DataFrame:
    """``(lang, word, f)``: how often each word occurs in the texts of each language."""
    words = docs.select(
        _language(docs).alias("lang"), F.explode(F.split(F.col("text").cast("string"), f"[\\x20\\x09{_BREAKS}]+", -1)).alias("word")
    ).where("word <> ''")
    lowered = F.when(F.col("word").rlike("[A-Z]"), F.translate("word", UPPER, LOWER)).otherwise(F.col("word"))
    return words.select("lang", lowered.alias("word")).groupBy("lang", "word").agg(F.count(F.lit(1)).alias("f"))


def _word_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ``hash`` of each row's word in its language."""
    hasher = WordHasher()
    for batch in batches:
        salts = batch.column("salt").to_numpy(zero_copy_only=False).view(np.uint64)
        hashes = mixed(hasher.words(batch.column("word"))[0] + salts)
        yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(hashes.view(np.int64))], [*batch.schema.names[1:], "hash"])


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts of at most ``TOGETHER`` bytes of text, or a single longer text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(ends):
        before = ends[at - 1] if at else 0
        till = max(at + 1, int(np.searchsorted(ends, before + TOGETHER, "right")))
        yield batch.slice(at, till - at)
        at = till


def _coded(frequent) -> Callable:
    """Texts as hashes of their words; those that are not frequent and the breaks between pieces are 0."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        mark = hasher.words(pa.array(["."]))[0][0]
        for batch in (part for batch in batches for part in _parts(batch)):
            words, bounds = hasher.words(batch.column("text"))
            salts = batch.column("salt").to_numpy(zero_copy_only=False).view(np.uint64)
            codes = mixed(words + np.repeat(salts, np.diff(bounds)))
            codes[(words == mark) | ~frequent.value.passes(codes)] = 0
            codes = np.insert(codes, bounds[1:-1], 0)  # texts are pieces of their own
            codes = codes[np.concatenate(([True], (codes[1:] != 0) | (codes[:-1] != 0)))] if len(codes) else codes
            breaks = np.flatnonzero(codes == 0)
            wanted = np.searchsorted(breaks, np.arange(BLOCK_WORDS, len(codes), BLOCK_WORDS))
            parts = np.split(codes, np.unique(breaks[wanted[wanted < len(breaks)]]))
            yield pa.RecordBatch.from_arrays([pa.array([part.tobytes() for part in parts], pa.binary())], ["words"])

    return code


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for block in batch.column(0):
            yield np.frombuffer(block.as_buffer(), np.uint64)


def _open_windows(words: np.ndarray, length: int, shorter) -> np.ndarray:
    """Whether each window of ``length`` words may be frequent: it has no break, and both windows one
    word shorter inside it pass the filter ``shorter`` (None for single words)."""
    found = np.ones(max(0, len(words) - length + 1), bool)
    for i in range(length):
        found &= words[i : i + len(found)] != 0
    if shorter is not None and len(found):
        passes = shorter.value.passes(window_hashes(words, length - 1))
        found &= passes[:-1] & passes[1:]
    return found


def _count_windows(length: int, shorter) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _blocks(batches):
            hashes = window_hashes(words, length)[_open_windows(words, length, shorter)]
            hashes, n = np.unique(hashes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(n)], ["hash", "n"])

    return count


def _list_windows(filters: dict, missing=None) -> Callable:
    """The words of the windows that may be frequent, with their hash; with the filter ``missing``, only
    of those that pass it too."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _blocks(batches):
            for length, frequent in filters.items():
                hashes = window_hashes(words, length)
                at = np.flatnonzero(_open_windows(words, length, filters.get(length - 1)))
                at = at[frequent.value.passes(hashes[at])]
                if missing is not None:
                    at = at[missing.value.passes(hashes[at])]
                hashes, first = np.unique(hashes[at], return_index=True)
                columns = [words[at[first] + i] if i < length else np.zeros(len(first), np.uint64) for i in range(LONGEST)]
                yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (hashes, *columns)], ["hash", *_WORDS])

    return find


def _count_in_trie(trie) -> Callable:
    """How often the texts of a task hold each phrase of the trie, in shards of ``SHARD_PHRASES`` phrases."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(trie.value.base), np.int64)
        for words in _blocks(batches):
            trie.value.count(words, totals)
        n = totals[trie.value.ends]
        starts = [start for start in range(0, len(n), SHARD_PHRASES) if n[start : start + SHARD_PHRASES].any()]
        counts = [n[start : start + SHARD_PHRASES].tobytes() for start in starts]
        yield pa.RecordBatch.from_arrays([pa.array(starts, pa.int64()), pa.array(counts, pa.binary())], ["start", "counts"])

    return count


def _sum_shards(trie) -> Callable:
    """The phrases of the shards that a task is given, with the sums of their counts."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(trie.value.phrases), np.int64)
        for batch in batches:
            for start, counts in zip(batch.column("start").to_pylist(), batch.column("counts")):
                counts = np.frombuffer(counts.as_buffer(), np.int64)
                totals[start : start + len(counts)] += counts
        found = np.flatnonzero(totals)
        columns = [*trie.value.phrases[found].T, totals[found]]
        yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(x).view(np.int64)) for x in columns], [*_WORDS, "f"])

    return add


def frequent_phrases(coded: DataFrame, least: int, trie_phrases: int = TRIE_PHRASES) -> DataFrame:
    """``(w0, w1, .., f)``: the phrases of two words or more that occur ``least`` times or more in
    ``coded`` texts, as word hashes padded with 0, and how often they do."""
    spark = coded.sparkSession
    filters, counted = {}, []
    for length in range(2, LONGEST + 1):
        hashes = coded.mapInArrow(_count_windows(length, filters.get(length - 1)), "hash long, n long")
        often = stored(hashes.groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("hash"))
        counted.append(often)
        filters[length] = spark.sparkContext.broadcast(HashFilter(often))
    often = counted[0]
    for more in counted[1:]:
        often = often.unionByName(more)

    def listed(blocks: DataFrame, missing=None) -> DataFrame:
        found = blocks.mapInArrow(_list_windows(filters, missing), f"hash long, {_WORD_KINDS}").distinct()
        return stored(found.join(often, "hash", "left_semi"))

    # Most frequent phrases stand in any few blocks; the other blocks only list those that are missing there.
    few = F.pmod(F.xxhash64("words"), F.lit(FEW_BLOCKS)) == 0
    first = listed(coded.where(few))
    missing = spark.sparkContext.broadcast(HashFilter(often.join(first, "hash", "left_anti")))
    candidates = stored(first.unionByName(listed(coded.where(~few), missing)).select(*_WORDS).distinct())
    tries = -(-candidates.count() // trie_phrases)
    sums = spark.createDataFrame([], f"{_WORD_KINDS}, f long")
    for number in range(tries):
        part = candidates.where(F.pmod(F.xxhash64(*_WORDS), F.lit(tries)) == number).toArrow()  # about trie_phrases rows
        phrases = np.stack([part[name].to_numpy().view(np.uint64) for name in _WORDS], axis=1)
        trie = spark.sparkContext.broadcast(PhraseTrie(phrases))
        shards = coded.mapInArrow(_count_in_trie(trie), "start long, counts binary").repartition("start")
        sums = sums.unionByName(stored(shards.mapInArrow(_sum_shards(trie), f"{_WORD_KINDS}, f long")))
        trie.unpersist()
    return sums.where(F.col("f") >= least)


def _spelled(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """``(lang, phrase, size, f)`` from word hashes; ``words`` has each hash's ``lang`` and ``word``."""
    out = phrases
    for i, name in enumerate(_WORDS):
        known = words.select(F.col("hash").alias(name), F.col("word").alias(f"t{i}"), *(["lang"] if i == 0 else []))
        out = out.join(known, name, "inner" if i == 0 else "left")
    texts = [f"t{i}" for i in range(LONGEST)]
    return out.select("lang", F.concat_ws(" ", *texts).alias("phrase"), F.size(F.array_compact(F.array(*texts))).alias("size"), "f")


def _words_of(count: Column) -> Column:
    """The first ``count`` words of ``phrase``, or the last ones if it is negative."""
    return F.call_function("substring_index", F.col("phrase"), F.lit(" "), count.cast("int"))


def _scored(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """``phrases`` with ``l``, ``r`` and ``score`` of their lowest-scoring cut."""
    parts = stored(phrases.select("lang", "phrase", "f").unionByName(words.select("lang", F.col("word").alias("phrase"), "f")))
    cut = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).withColumn(
        "first", _words_of(F.col("cut"))
    ).withColumn("rest", F.col("phrase").substr(F.length("first") + 2, F.length("phrase")))
    for side, count in (("first", "l"), ("rest", "r")):
        cut = cut.join(parts.select("lang", F.col("phrase").alias(side), F.col("f").alias(count)), ["lang", side])
    score = F.expr("(2000000 * cast(f as decimal(20, 0))) div (cast(l as decimal(20, 0)) + r)")
    return cut.groupBy("lang", "phrase", "size", "f").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("low")).select(
        "lang", "phrase", "size", "f", "low.l", "low.r", "low.score"
    )


def _covered(phrases: DataFrame) -> DataFrame:
    """``(lang, phrase, longer)``: how often the most frequent phrase one word longer around each occurs.
    A phrase still longer occurs no more often than one of these, which is a candidate too."""
    parts = F.array(_words_of(F.col("size") - 1), _words_of(1 - F.col("size")))
    return phrases.where("size > 2").select("lang", F.explode(parts).alias("phrase"), "f").groupBy("lang", "phrase").agg(
        F.max("f").alias("longer")
    )


def collocations(docs: DataFrame, top: int = 2000, least: int = LEAST_COUNT, trie_phrases: int = TRIE_PHRASES) -> DataFrame:
    """The ``top`` phrases of two to four words in each language of ``docs`` (text, lang).

    A-Z count as a-z. Texts are cut into pieces at ``. , ; : ! ?`` and line ends, and these into words
    at spaces and tabs. A phrase lies within a piece and occurs ``least`` times or more, ``a`` times. Cut
    after one of its words, its parts occur ``l`` and ``r`` times; the cut with the lowest score
    floor(2000000 a / (l + r)) counts, the earliest of several. A phrase goes if 80 percent of its
    occurrences or more lie in one longer phrase. ``n`` is the number of words in the language, and
    ``rank`` follows score, then ``a``, then the phrase in byte order.

    Null and empty texts have no words; those without a language form the language ``und``."""
    counted = stored(count_words(docs))
    frequent = counted.where(F.col("f") >= least).withColumn("salt", F.xxhash64("lang"))
    words = stored(frequent.select("salt", "lang", "word", "f").mapInArrow(_word_hashes, "lang string, word string, f long, hash long"))
    filtered = docs.sparkSession.sparkContext.broadcast(HashFilter(words))
    pieces = F.regexp_replace(F.col("text").cast("string"), f"[{_BREAKS}]+", " . ")
    coded = docs.select(F.xxhash64(_language(docs)).alias("salt"), pieces.alias("text")).mapInArrow(_coded(filtered), "words binary")
    coded = stored(coded.hint("rebalance"))  # a task gets all its blocks at once, so none should have many
    phrases = stored(_spelled(frequent_phrases(coded, least, trie_phrases), words))
    kept = _scored(phrases, words).join(_covered(phrases), ["lang", "phrase"], "left").where(
        "longer is null or 100 * cast(longer as decimal(20, 0)) < 80 * cast(f as decimal(20, 0))"
    )
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("f").desc(), F.col("phrase").asc())
    ranked = kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    totals = counted.groupBy("lang").agg(F.sum("f").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", F.col("f").alias("a"), "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collocations of the whole ``documents`` table."""
    return collocations(read_table(spark, tables_dir, "documents"))
