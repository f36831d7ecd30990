"""Byte-level BPE against the library's own encoding and an exact round trip, on invented texts."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from settlewise.llm import byte_bpe


@pytest.fixture(scope="module")
def coder():
    return byte_bpe.ByteEncoder(byte_bpe.read_ranks())


def library_ids(coder, text: str | None) -> bytes:
    return np.array(coder.library.encode_ordinary(text or ""), "<u4").tobytes()


def test_random_texts_equal_the_library_and_come_back(coder):
    rng = random.Random(4)
    signs = ["a", "b", "th", "ing", " ", "  ", "\n", "\t", "\x1c", "\x85", "　", "'s", "'ll", "é", "é", "中文", "7", "½", "=", "!?", "😀"]
    texts = ["".join(rng.choice(signs) for _ in range(rng.randint(0, 50))) for _ in range(3000)]
    found = coder.encode(texts)
    assert found == [library_ids(coder, t) for t in texts]
    assert coder.decode(found) == [t.encode("utf-8") for t in texts]


def test_words_of_any_length(coder):
    texts = ["ab" * 240, "ab" * 3000, " " * 900, "=" * 450, "é" * 260, None, ""]
    found = coder.encode(texts)
    assert found == [library_ids(coder, t) for t in texts]
    assert coder.decode(found) == [(t or "").encode("utf-8") for t in texts]


def test_forgotten_words_and_small_queries_change_nothing(coder, monkeypatch):
    texts = [f"word{i}ly unthinkable, re{i}do" for i in range(60)]
    want = [library_ids(coder, t) for t in texts]
    for name, value in (("REMEMBERED", 5), ("WORDS_AT_ONCE", 7), ("IDS_AT_ONCE", 11), ("CHARACTERS_AT_ONCE", 40)):
        monkeypatch.setattr(byte_bpe, name, value)
    assert coder.encode(texts[:30]) + coder.encode(texts[30:]) == want
    assert coder.decode(want) == [t.encode() for t in texts]
    assert list(byte_bpe._groups(["x" * 30, None, "y" * 30, "z" * 100, ""])) == [(0, 2), (2, 3), (3, 4), (4, 5)]


def test_documents_keep_their_other_columns(spark, coder):
    rows = [(1, "two words", 5, "x"), (1, "two words", 5, "x"), (2, None, None, None), (None, "", 1, "y")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int, merges string")
    found = byte_bpe.encode_documents(documents).collect()
    assert [(r.doc_id, r.n_tokens, r.merges) for r in found] == [(1, 2, "x"), (1, 2, "x"), (2, 0, None), (None, 0, "y")]
    ids = library_ids(coder, "two words")
    assert found[0].token_ids == list(np.frombuffer(ids, "<i4"))
    assert found[0].ids_sha256 == hashlib.sha256(ids).hexdigest()
    assert found[0].decoded_sha256 == hashlib.sha256(b"two words").hexdigest()
    assert found[2].ids_sha256 == found[2].decoded_sha256 == hashlib.sha256(b"").hexdigest()
    assert byte_bpe.encode_documents(documents.limit(0), ids=False).collect() == []
