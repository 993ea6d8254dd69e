"""Pack tokenised documents into fixed-length training sequences.

Each document's ids are cut into full sequences and one shorter rest. The pieces
are dealt at random into groups of bounded size, and each group is packed on its own by
first-fit decreasing: longest piece first, each into the first open sequence with
room for it. A tournament tree over the room left finds that sequence in
logarithmic time.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areatally.llm.byte_bpe import Codec, encode_texts, small_batches

SEQUENCE_TOKENS = 2048
PIECES_A_GROUP = 1 << 15
PIECE_FIELDS = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def first_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Sequence and offset of each piece, taken in the given order."""
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    room = [capacity] * (2 * leaves)  # node i holds the most room below it
    sequences, offsets = [], []
    for length in lengths:
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < length:
                node += 1
        sequences.append(node - leaves)
        offsets.append(capacity - room[node])
        room[node] -= length
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    return sequences, offsets


def cut_pieces(tokens: DataFrame, end_id: int, capacity: int) -> DataFrame:
    """Cut each document's ids (with ``end_id`` after them) into pieces of
    ``capacity`` ids and a last shorter one."""
    end = array("I", [end_id]).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small_batches(batches):
            rows = []
            for doc_id, ids in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                ids += end
                n = len(ids) // 4
                rows += [(doc_id, s, min(capacity, n - s), zlib.crc32(ids[4 * s:4 * (s + capacity)]), n)
                         for s in range(0, n, capacity)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 5,
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return tokens.select(F.col("doc_id").cast("long"), "ids").mapInArrow(cut, PIECE_FIELDS)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Pieces follow each other in a sequence without gaps from offset 0.
    Repeated rows are pieces of their own.
    """
    names = pieces.columns

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, held = TaskContext.get().partitionId() << 32, None
        for batch in _then_none(batches):
            held = held if batch is None else batch if held is None else pd.concat([held, batch])
            while held is not None and len(held) and (batch is None or len(held) >= PIECES_A_GROUP):
                group = held.iloc[:PIECES_A_GROUP].sort_values("length", ascending=False, kind="stable")
                held = held.iloc[PIECES_A_GROUP:]
                sequence, offset = first_fit(group.length.tolist(), capacity)
                yield group.assign(sequence_id=[first + s for s in sequence], offset=offset)
                first += max(sequence) + 1

    order = F.xxhash64(*names)
    return (pieces.withColumn("_order", order).repartition("_order")
            .sortWithinPartitions("_order", *names).drop("_order")
            .mapInPandas(packed, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
                         + ", sequence_id long, offset long"))


def _then_none(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    yield from batches
    yield None


def pack_documents(docs: DataFrame, codec: Codec, end_id: int = 1,
                   capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise all documents and pack them into sequences of ``capacity`` ids.

    Returns a row per piece: ``doc_id``, ``start`` (ids of its document before
    it), ``length``, ``ids_crc32`` (of its little-endian unsigned 32-bit ids),
    ``doc_tokens``, ``sequence_id`` and ``offset``. A null or empty text is the
    single ``end_id``. Each id lies in exactly one piece; repeated rows are
    packed as documents of their own.
    """
    return pack_pieces(cut_pieces(encode_texts(docs, codec), end_id, capacity), capacity)
