"""Stages of the corpus pipeline on small tables."""

import zlib

import corpus_pipeline
from made_tables import write_tables
from tallyframe.session import stored


def test_near_copies_at_four_fifths_go(documents, spark):
    words = [f"w{i}" for i in range(104)]  # 100 shingles
    near = [*words[:30], "x", *words[31:60], "y", *words[61:]]  # 90 of 110 are shared: 0.818
    far = [*near[:80], "z", *near[81:]]  # 85 of 115 with the first, 95 of 105 with the second
    docs = stored(documents([" ".join(words), " ".join(near), "something else"]))
    assert {r.doc_id for r in corpus_pipeline.without_near_copies(spark, docs, "").collect()} == {0, 2}
    docs = stored(documents([" ".join(words), " ".join(far)]))
    assert corpus_pipeline.without_near_copies(spark, docs, "").count() == 2


def test_stages_drop_rows_whatever_their_ids(spark, tmp_path):
    item, other = (" ".join(f"{x}{i}" for i in range(60)) for x in "ab")
    near = other.replace("b59", "x")
    rows = [(3, other), (3, other), (None, other), (4, item), (4, "clean"), (None, item), (None, "free"), (2, near), (2, near + " ")]
    docs = stored(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    tables = write_tables(tmp_path, benchmark=spark.createDataFrame([(1, item)], "item_id long, text string"))
    left = lambda x: sorted(((r.doc_id, r.text) for r in x.collect()), key=str)
    docs = stored(corpus_pipeline.without_copies(spark, docs, tables))
    assert left(docs) == sorted([(3, other), (4, item), (4, "clean"), (None, "free"), (2, near + " ")], key=str)
    docs = stored(corpus_pipeline.without_near_copies(spark, docs, tables))
    assert left(docs) == sorted([(4, item), (4, "clean"), (None, "free"), (2, near + " ")], key=str)
    assert left(corpus_pipeline.without_benchmark(spark, docs, tables)) == [(2, near + " "), (4, "clean"), (None, "free")]


def test_texts_in_an_unseen_script_go(spark):
    rows = [(1, "the cat and the dog", "en"), (3, "the cat and the dog", "en"), (4, "der hund und die katze", "de")] * 4
    rows += [(20, "привет мир", None), (21, "the привет", None), (22, "12", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    left = {r.doc_id for r in corpus_pipeline.in_known_language(spark, docs, "").collect()}
    assert left == {1, 3, 4, 21}


def test_documents_keep_their_own_columns(spark, tmp_path):
    """A whole run over documents whose columns have names that the stages use too."""
    columns = "doc_id long, text string, lang string, score string, lang_pred string, row int, doc int, file string, _row int, _file int"
    rest = ("s", "p", 1, 2, "f", 3, 4)
    texts = ["the cat and the dog", "the cat  and the dog", "a dog and a cat", "12", None, " ".join(f"w{i}" for i in range(60))]
    rows = [(i, text, "en", *rest) for i, text in enumerate(texts * 2)]
    item = spark.createDataFrame([(1, texts[-1])], "item_id long, text string")
    for name, kept in (("full", rows), ("empty", [])):
        (tmp_path / name).mkdir()
        tables = write_tables(tmp_path / name, documents=spark.createDataFrame(kept, columns), benchmark=item)
        docs = spark.read.parquet(f"{tables}/documents.parquet")
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stored(stage(spark, docs, tables))
            assert docs.columns == [x.split()[0] for x in columns.split(", ")]
        assert {tuple(r)[3:] for r in docs.collect()} == ({rest} if kept else set())
        pieces = corpus_pipeline.run(spark, tables).collect()
        assert {r.doc_id for r in pieces} == {r.doc_id for r in docs.collect()} == ({1, 2} if kept else set())
        assert all(len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32 for r in pieces)
