"""Byte-level BPE against the tokenizer library, which uses the same vocabulary."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logscope.llm import byte_pairs, tokens

# made-up texts: empty, blank, one long word, many scripts, repeated rows
TEXTS = [None, "", " \n\t ", "It's 12 o'clock,  isn't it?\n\n", "ab" * 5000 + "é" * 999, "Übermäßig große Straße", "メモリキュー🚀✓ 漢字", "<|endoftext|>", "same", "same"]


@pytest.fixture(scope="module")
def library():
    return tokens.encoder(None, byte_pairs.VOCABULARY)


def test_ids_equal_the_library_and_decode_to_the_text(spark, library):
    docs = spark.createDataFrame([(k, text, b"x", "y") for k, text in enumerate(TEXTS)], "doc_id long, text string, ids binary, decoded string")
    decoded = byte_pairs.decode_documents(byte_pairs.encode_documents(docs)).collect()
    assert sorted(row.doc_id for row in decoded) == list(range(len(TEXTS)))
    for row in decoded:
        text = TEXTS[row.doc_id] or ""
        assert np.frombuffer(row.ids, dtype="<u4").tolist() == library.encode_ordinary(text)
        assert row.decoded == text.encode()


def test_whole_table(spark, small_dir, library):
    texts = {row.doc_id: row.text or "" for row in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    found = byte_pairs.encoded_documents(spark, small_dir).collect()
    assert len(found) == len(texts)
    for row in found:
        ids = np.array(library.encode_ordinary(texts[row.doc_id]), dtype="<u4")
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(alphabet=st.one_of(st.sampled_from("aeinrst 'd.1\n"), st.characters(max_codepoint=0x2FFFF, exclude_categories=["Cs", "Cn"])))))
def test_any_texts(library, texts):
    found = byte_pairs._vocabulary(None, byte_pairs.VOCABULARY).encode(texts)
    assert [np.frombuffer(ids, dtype="<u4").tolist() for ids in found] == [library.encode_ordinary(text) for text in texts]


def test_pieces_one_by_one_and_together_agree(library):
    vocabulary = byte_pairs._vocabulary(None, byte_pairs.VOCABULARY)
    rng = np.random.default_rng(1)
    pieces = ["".join(rng.choice(list("etaoinsh"), length)).encode() for length in range(1, 130) for _ in range(5)]
    together = byte_pairs.encode_pieces(pieces, vocabulary.ranks, vocabulary.pairs)
    assert [np.frombuffer(ids, dtype="<u4").tolist() for ids in together] == [byte_pairs.encode_piece(piece, vocabulary.ranks) for piece in pieces]


def test_parts_do_not_change_the_ids(library, monkeypatch):
    monkeypatch.setattr(byte_pairs, "PART", 16)
    text = "Some  words,\n\n and   3 more 's  \t  words . " * 5
    assert np.frombuffer(byte_pairs._vocabulary(None, byte_pairs.VOCABULARY).encode([text])[0], dtype="<u4").tolist() == library.encode_ordinary(text)


def test_bytes_within_characters_decode_and_null_ids_stay_null(spark, library):
    ids = np.array(library.encode_ordinary("漢字")[:1], dtype="<u4")
    found = byte_pairs.decode_documents(spark.createDataFrame([(1, ids.tobytes()), (2, None)], "doc_id long, ids binary"))
    assert {row.doc_id: row.decoded for row in found.collect()} == {1: library.decode_single_token_bytes(int(ids[0])), 2: None}
    assert byte_pairs.encode_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
