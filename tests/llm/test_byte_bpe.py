"""Encoding and decoding against the tokenizer libraries. All texts are made up."""

from __future__ import annotations

import os
from array import array

import pytest
from tokenizers import Tokenizer

from areatally.llm import byte_bpe
from areatally.llm.queries import byte_codec

TEXTS = {
    1: "It's a test,  isn't it?\n\n\nYes: 1234 ünïcödé 日本語 🙂",
    2: None,
    3: "",
    4: "   \n\t ",
    5: "<|endoftext|> stays ordinary text",
    6: " ".join(f"word{i}'ll  \n\n{i}" for i in range(3000)),
    7: "a" * 5000 + " b\n\n\n\nc" * 700,
    8: " " * 7000 + "x" + "'re" * 900,
}
SCHEMA = "doc_id long, text string, ids string"


@pytest.fixture(scope="module")
def codec():
    return byte_codec()


@pytest.fixture()
def small_chunks(monkeypatch):
    monkeypatch.setattr(byte_bpe, "CHUNK_CHARS", 1000)
    monkeypatch.setattr(byte_bpe, "OVERLAP_CHARS", 40)


def test_equals_the_tokenizer_library_and_decodes_to_the_text(spark, codec, small_chunks):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    docs = spark.createDataFrame([(i, t, "other") for i, t in TEXTS.items()], SCHEMA)
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, codec), codec).collect()
    assert sorted(r.doc_id for r in rows) == sorted(TEXTS)
    for r in rows:
        text = TEXTS[r.doc_id] or ""
        assert array("I", r.ids).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        assert bytes(r.bytes) == text.encode()


@pytest.mark.parametrize("overlap", [5, 17, 64])
def test_chunks_join_to_the_same_ids_for_any_overlap(codec, monkeypatch, overlap):
    monkeypatch.setattr(byte_bpe, "OVERLAP_CHARS", overlap)
    for text in filter(None, TEXTS.values()):
        for size in (97, 1000):
            if overlap > size:
                continue
            chunks = [byte_bpe.encode_chunk(codec, text[i:i + size + overlap], min(size, len(text) - i), i == 0)
                      for i in range(0, len(text), size)]
            assert byte_bpe.join_chunks(codec, chunks) == codec.encode(text)


def test_repeated_rows_and_empty_tables(spark, codec, small_chunks):
    docs = spark.createDataFrame([(6, TEXTS[6], ""), (6, TEXTS[6], ""), (1, "a", ""), (1, "a", "")], SCHEMA)
    rows = byte_bpe.encode_texts(docs, codec).collect()
    assert sorted(r.doc_id for r in rows) == [1, 1, 6, 6]
    assert {bytes(r.ids) for r in rows if r.doc_id == 6} == {codec.encode(TEXTS[6])}
    assert byte_bpe.encoding_digests(docs.limit(0), codec).count() == 0


def test_large_ids_stay_exact_beside_null_ones(spark, codec, small_chunks):
    big = 2**60 + 1
    docs = spark.createDataFrame([(big, TEXTS[6], ""), (None, TEXTS[7], ""), (big + 1, "a", "")], SCHEMA).coalesce(1)
    assert {r.doc_id for r in byte_bpe.encode_texts(docs, codec).collect()} == {big, None, big + 1}
