"""Packing keeps every id exactly once. All texts are made up."""

from __future__ import annotations

import zlib
from array import array

import numpy as np

from areatally.llm import packing
from areatally.llm.queries import byte_codec


def test_first_fit_equals_a_plain_search():
    lengths = sorted(np.random.default_rng(2).integers(1, 65, 300).tolist(), reverse=True)
    used, expected = [], []
    for n in lengths:
        at = next((i for i, u in enumerate(used) if u + n <= 64), len(used))
        used += [0] * (at == len(used))
        expected.append((at, used[at]))
        used[at] += n
    assert list(zip(*packing.first_fit(lengths, 64))) == expected


def test_each_id_lies_in_one_piece_and_sequences_have_no_gaps(spark):
    codec = byte_codec()
    texts = {1: None, 2: "", 3: "short", 4: "many words " * 900, 5: "more " * 130}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, length string")
    pieces = packing.pack_documents(docs, codec, capacity=128).toPandas()
    for i, t in texts.items():
        ids = array("I", codec.encode(t or "")).tolist() + [1]
        own = pieces[pieces.doc_id == i].sort_values("start")
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() == len(ids)
        assert set(own.doc_tokens) == {len(ids)}
        for p in own.itertuples():
            assert p.ids_crc32 == zlib.crc32(array("I", ids[p.start:p.start + p.length]).tobytes())
    for _, s in pieces.sort_values("offset").groupby("sequence_id"):
        assert s.offset.tolist() == [0, *s.length.cumsum()[:-1]] and s.length.sum() <= 128


def test_padding_is_small_and_repeats_and_empty_tables_work(spark):
    pieces = spark.range(20_000).selectExpr("id % 9000 AS doc_id", "1 + id * 7919 % 2048 AS length")
    packed = packing.pack_pieces(pieces).toPandas()
    assert len(packed) == 20_000
    assert packed.length.sum() > 0.98 * 2048 * packed.sequence_id.nunique()
    assert packing.pack_pieces(pieces.limit(0)).count() == 0
