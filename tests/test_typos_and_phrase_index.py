"""Words one edit apart and phrases found through the index, against plain searches."""

import random

from made_tables import write_tables
from tallyframe.operators.phrase_index import find_phrases, indexed_places, write_phrase_index
from tallyframe.operators.typos import one_edit_apart
from tallyframe.plans.drafts import phrase_search


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_words_one_edit_apart(spark):
    rng = random.Random(4)
    words = {"".join(rng.choice("abé\U0001d11e") for _ in range(rng.randrange(1, 7))) for _ in range(400)}
    words |= {"\u00e9", "e\u0301", "x" * 20_000, "x" * 20_001, "x" * 9_999 + "y" + "x" * 10_000, "ab" * 50, "ba" * 50}
    counts = {word: rng.randrange(1, 6) for word in sorted(words)}
    frame = spark.createDataFrame([*counts.items(), (None, 9)], "word string, n long")
    got = [tuple(row) for row in one_edit_apart(frame).collect()]
    want = {(a, n, b, m) for a, n in counts.items() for b, m in counts.items() if n < m and one_edit(a, b)}
    assert len(got) == len(set(got)) and set(got) == want
    assert one_edit_apart(frame.where("false")).count() == 0


def plain_search(lines, phrases):
    return {
        (" ".join(phrase), file_id, line_no, i + 1)
        for file_id, line_no, words in lines
        for phrase in phrases
        for i in range(len(words) - len(phrase) + 1)
        if words[i : i + len(phrase)] == phrase
    }


def test_phrases_are_found_through_the_index(spark, tmp_path):
    rng = random.Random(5)
    lines = [(i % 9, i, [rng.choice("aaabcd") for _ in range(rng.randrange(0, 15))]) for i in range(200)]
    lines.append((20, 1, ["rare", "word", "a", "a"]))
    phrases = [words[: rng.randrange(2, 6)] for _, _, words in lines if len(words) > 5] + [["a", "a"], ["a", "a"], ["not", "there"]]
    folder = str(tmp_path / "index")
    write_phrase_index(spark.createDataFrame(lines, "file_id long, line_no int, words array<string>"), folder)
    frame = spark.createDataFrame([(x,) for x in [*phrases, ["a"], [], None]], "words array<string>")
    got = [tuple(row) for row in find_phrases(spark, folder, frame).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_search(lines, phrases)
    read = indexed_places(spark, folder, spark.createDataFrame([("rare",)], "word string"))
    files = spark.read.parquet(folder).where("word = 'rare'").select("_metadata.file_path").distinct().collect()
    blocks = {row[0].split("block=")[1].split("/")[0] for row in files}
    scanned = {row[0].split("block=")[1].split("/")[0] for row in read.select("_metadata.file_path").distinct().collect()}
    assert scanned == blocks and len(blocks) == 1


def test_opening_lines_are_searched_in_all_drafts(spark, tmp_path):
    bodies = ["One\n\ntan fox runs\nx", "a tan fox runs\ntan fox runs tan fox runs", None, "", "a tan fox runs"]
    drafts = spark.createDataFrame(list(enumerate(bodies)), "draft_id long, body string")
    got = phrase_search(spark, write_tables(tmp_path, draft_files=drafts)).collect()
    places = {("tan fox runs", 0, 3, 1), ("tan fox runs", 1, 1, 2), ("tan fox runs", 1, 2, 1), ("tan fox runs", 1, 2, 4)}
    places |= {("tan fox runs", 4, 1, 2), ("a tan fox runs", 1, 1, 1), ("a tan fox runs", 4, 1, 1)}
    assert len(got) == len(places) and set(map(tuple, got)) == places
