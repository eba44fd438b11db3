"""Packed ids, packed sequences and chat rows: exact round trips."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyframe.llm.chat import Turn, escape, format_conversations, conversation_digests, parse, render, unescape
from tallyframe.llm.packed_ids import document_index, encode_blocks, pack, read_document, unpack
from tallyframe.llm.packing import best_fit_decreasing, lower_bound, packed_sequences
from tallyframe.llm.tokens import SPACE_DROPS, SPACE_JOINS, TextEncoder, tokenizer_json
from tallyframe.session import stored

TEXTS = ["", None, " ", "a   b \n c", "don't, stop!", "É é. ½ a² x\x1cy", "<|endoftext|> x", "word " * 5_000]


@pytest.mark.parametrize("name, kind", [("byte_bpe_50k.json", SPACE_JOINS), ("word_bpe_49k.json", SPACE_DROPS)])
def test_encoder_gives_the_tokenizers_ids(tokenizer_dir, name, kind):
    path = os.path.join(tokenizer_dir, name)
    plain, cached = Tokenizer.from_file(path), TextEncoder(tokenizer_json(path), kind, capacity=50)
    plain.encode_special_tokens = True

    @given(st.one_of(st.sampled_from(TEXTS), st.text("ab É,.\n\t\x1c'1", max_size=40), st.text(max_size=20)))
    def same(text):
        assert np.frombuffer(cached.encode(text), "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids

    @settings(deadline=None)
    @given(st.lists(st.one_of(st.sampled_from(TEXTS), st.text("ab É,.\n\t\x1c\xa0'1", max_size=40), st.text(max_size=20))))
    def same_together(texts):
        want = [plain.encode(text or "", add_special_tokens=False).ids for text in texts]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in cached.encode_all(pa.array(texts, pa.string()))] == want

    same()
    same_together()


@given(st.integers(1, 32).flatmap(lambda w: st.tuples(st.just(w), st.lists(st.integers(0, 2**w - 1), min_size=1))))
def test_bits_round_trip(case):
    width, ids = case
    data = pack(np.array(ids, "<u4"), width)
    assert len(data) == -(-len(ids) * width // 8)
    assert unpack(data, width, len(ids) // 2, len(ids) - len(ids) // 2).tolist() == ids[len(ids) // 2 :]


def test_packed_ids_round_trip(documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    blocks = stored(encode_blocks(documents(TEXTS), path, end_id=2, block_ids=100))
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    start = 0
    for row, text in zip(document_index(blocks).orderBy("doc_id").collect(), TEXTS, strict=True):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids))
        assert read_document(blocks, row.doc_id).tolist() == ids.tolist()
        start += len(ids)
    assert read_document(blocks, 99) is None


@given(st.lists(st.integers(1, 20), min_size=1))
def test_best_fit_fills_bins_without_gaps(lengths):
    lengths = np.array(lengths)
    bins, places = best_fit_decreasing(lengths, 20)
    for number in np.unique(bins):
        mine = np.argsort(places[bins == number])
        assert places[bins == number][mine].tolist() == [0, *np.cumsum(lengths[bins == number][mine])[:-1]]
        assert lengths[bins == number].sum() <= 20
    assert lower_bound(lengths, 20) <= bins.max() + 1


def test_sequences_hold_every_piece_once(documents, tokenizer_dir):
    rows = packed_sequences(documents(TEXTS * 3), os.path.join(tokenizer_dir, "word_bpe_49k.json"), capacity=64).collect()
    by_sequence = {}
    for row in rows:
        by_sequence.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    assert len({(r.doc_id, r.piece) for r in rows}) == len(rows)
    assert {r.doc_id for r in rows} == set(range(3 * len(TEXTS)))


# Made-up chat turns with control strings of this template and of another.
TURNS = [Turn("user", "<|end|> <\\|x <"), Turn("assistant", "</s>[INST] é 😀"), Turn("assistant", ""), Turn("assistant", "<|turn|>")]


@given(st.text("<|\\a", max_size=12))
def test_escapes_are_undone(text):
    assert unescape(escape(text)) == text and "<|" not in escape(text)


def test_chat_rows_hold_the_turns_and_the_mask(spark, tokenizer_dir):
    import hashlib

    assert parse(render(TURNS)[0]) == TURNS
    rows = [(1, i, *turn, "x") for i, turn in enumerate(TURNS)] + [(2, 0, None, None, "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, ids string")
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    got = {r.conv_id: r for r in conversation_digests(format_conversations(turns, path), path).collect()}
    learned = "".join(turn.text for turn in TURNS if turn.role == "assistant")
    assert (got[1].n_turns, got[1].loss_chars) == (4, len(learned))
    assert got[1].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert got[1].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in TURNS).encode()).hexdigest()
    assert (got[2].n_turns, got[2].loss_chars) == (1, 0)
