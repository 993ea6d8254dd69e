"""Byte-level BPE encoding and decoding of whole texts.

Long texts are cut into overlapping chunks, so one huge document is encoded
by many tasks. Pre-tokens only depend on the text to the right of where they
start. Once two tokenisations of the same text share a boundary, they
therefore agree from there on. Each chunk tokenises its overlap twice, once
coming from its own text and once from where the next chunk starts, and hands
over at the first boundary that both share. A run without such a boundary (a
megabyte of one letter, say) is put together from the chunks' bytes and encoded
as a whole.

Token ids are binary columns of little-endian unsigned 32-bit integers, as
``numpy.frombuffer(ids, "<u4")`` reads them.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split pattern that belongs to the byte-level vocabularies.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")
CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 10
ROWS_AT_ONCE = 256


class Codec:
    """A vocabulary of byte strings with their ranks, built where it is used."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        self._args = (rank_file, pattern)
        self._encoding = self._pattern = None

    def __reduce__(self):
        return Codec, self._args

    @property
    def encoding(self):
        if self._encoding is None:
            import tiktoken
            rank_file, pattern = self._args
            ranks = {base64.b64decode(token): int(rank)
                     for token, rank in map(bytes.split, rank_file.splitlines())}
            self._encoding = tiktoken.Encoding("byte_bpe", pat_str=pattern,
                                               mergeable_ranks=ranks, special_tokens={})
        return self._encoding

    @property
    def pattern(self):
        if self._pattern is None:
            import regex
            self._pattern = regex.compile(self._args[1])
        return self._pattern

    def encode(self, text: str) -> bytes:
        return array("I", self.encoding.encode_ordinary(text)).tobytes()

    def encode_by_piece(self, text: str) -> bytes:
        """As :meth:`encode`, for texts with runs that are too long for the
        tokenizer's own splitting."""
        ids = array("I")
        for piece in self.pattern.finditer(text):
            ids.extend(self.encoding._encode_single_piece(piece.group()))
        return ids.tobytes()

    def decode(self, ids: bytes) -> bytes:
        return self.encoding.decode_bytes(array("I", ids).tolist())

    def boundaries(self, text: str, start: int, stop: int, is_end: bool) -> list[int]:
        """Ends of the pre-tokens of ``text[start:stop]`` that more text to
        the right can't move, and at which the text can be cut: the character
        before them is no white space."""
        return [m.end() for m in self.pattern.finditer(text, start, stop)
                if (is_end or m.end() + 2 <= stop) and not text[m.end() - 1].isspace()]


def load_codec(rank_path: str, pattern: str = SPLIT_PATTERN) -> Codec:
    """The codec of a rank file (one ``base64-token rank`` pair per line)."""
    with open(rank_path, "rb") as f:
        return Codec(f.read(), pattern)


def encode_chunk(codec: Codec, window: str, own: int, is_first: bool) -> dict:
    """Encode a chunk of ``own`` characters followed by the overlap.

    ``entries`` holds the boundaries near the start where the previous chunk
    may hand over, ``skip`` the number of ids before each, ``hand_over`` the
    boundary where the next chunk goes on, counted from its start (-1: none).
    """
    is_last = own == len(window)
    entries, skip, ids, at = [], [], b"", 0
    if not is_first:
        stop = min(own, OVERLAP_CHARS)
        for end in codec.boundaries(window, 0, stop, stop == len(window)):
            ids += codec.encode(window[at:end])
            at = end
            entries.append(end)
            skip.append(len(ids) // 4)
    stop, hand_over = own, 0
    if not is_last:
        fresh = set(codec.boundaries(window, own, len(window), False))
        # Go on from a known boundary shortly before the overlap.
        near = codec.boundaries(window, at, own, False)
        shared = (b for b in codec.boundaries(window, near[-1] if near else at, len(window), False)
                  if b in fresh)
        stop = next(shared, -1)
        hand_over, stop = (stop - own, stop) if stop >= 0 else (-1, own)
    if stop >= at:
        ids += codec.encode(window[at:stop])
    return {"ids": ids, "entries": entries, "skip": skip, "hand_over": hand_over,
            "own_bytes": len(window[:own].encode())}


def join_chunks(codec: Codec, chunks: list[dict]) -> bytes:
    """The ids of a text from those of its chunks, in order."""
    out, entry = [], 0
    for i, c in enumerate(chunks):
        at = dict(zip(c["entries"], c["skip"])) | ({0: 0} if i == 0 else {})
        if entry not in at or (c["hand_over"] < 0 and i + 1 < len(chunks)):
            whole = b"".join(codec.decode(x["ids"])[:x["own_bytes"]] for x in chunks)
            return codec.encode_by_piece(whole.decode())
        out.append(c["ids"][4 * at[entry]:])
        entry = c["hand_over"]
    return b"".join(out)


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller steps, so that few texts are held in memory at once."""
    for b in batches:
        for i in range(0, b.num_rows, ROWS_AT_ONCE):
            yield b.slice(i, ROWS_AT_ONCE)


CHUNK_FIELDS = ("ids binary, entries array<int>, skip array<int>, hand_over int, own_bytes int")


def encode_texts(docs: DataFrame, codec: Codec, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Encode every text: one row (``id_col``, ``ids``) for each input row.

    Null and empty texts give no ids. Repeated rows give repeated results.
    Texts of up to ``CHUNK_CHARS`` characters are encoded where they are read;
    longer ones are cut into chunks that are dealt out and joined again, so
    only their ids are shuffled.
    """
    rows = docs.select(F.col(id_col).alias("_id"), F.coalesce(text_col, F.lit("")).alias("_text"))
    kind = rows.schema["_id"].dataType.simpleString()
    size = F.length("_text")

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small_batches(batches):
            ids = [codec.encode(t) for t in b.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(ids, pa.binary())],
                                             ["_id", "ids"])

    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            made = [encode_chunk(codec, w, min(CHUNK_CHARS, n - CHUNK_CHARS * k), k == 0)
                    for w, k, n in zip(b._window, b._chunk, b._size)]
            yield pd.concat([b[["_id", "_hash", "_chunk"]].reset_index(drop=True),
                             pd.DataFrame(made)], axis=1)

    def joined(chunks: pd.DataFrame) -> pd.DataFrame:
        once = chunks.drop_duplicates("_chunk").sort_values("_chunk")
        ids = join_chunks(codec, once.to_dict("records"))
        copies = int((chunks._chunk == 0).sum())
        return pd.DataFrame({"_id": [once._id.iloc[0]] * copies, "ids": [ids] * copies})

    short = (rows.where(size <= CHUNK_CHARS)
             .mapInArrow(whole, f"_id {kind}, ids binary"))
    chunk = F.explode(F.sequence(F.lit(0), F.floor((size - 1) / CHUNK_CHARS).cast("int")))
    # Ids travel as text, since pandas rounds large numbers when some are null.
    windows = (rows.where(size > CHUNK_CHARS)
               .select(F.col("_id").cast("string"), F.xxhash64("_text").alias("_hash"), size.alias("_size"), "_text",
                       chunk.alias("_chunk"))
               .withColumn("_window", F.substring("_text", F.col("_chunk") * CHUNK_CHARS + 1,
                                                  F.lit(CHUNK_CHARS + OVERLAP_CHARS)))
               .drop("_text").repartition("_id", "_hash", "_chunk"))
    long = (windows.mapInPandas(parts, f"_id string, _hash bigint, _chunk int, {CHUNK_FIELDS}")
            .groupBy("_id", "_hash").applyInPandas(joined, "_id string, ids binary")
            .select(F.col("_id").cast(kind), "ids"))
    return short.unionByName(long).withColumnRenamed("_id", id_col)


def decode_ids(tokens: DataFrame, codec: Codec, id_col: str = "doc_id",
               ids_col: str = "ids") -> DataFrame:
    """Decode token ids into the raw bytes they stand for: one row
    (``id_col``, ``ids_col``, ``bytes``) for each input row. Null ids give no bytes."""
    rows = tokens.select(F.col(id_col).alias("_id"),
                         F.coalesce(ids_col, F.lit(b"")).alias("_ids"))
    kind = rows.schema["_id"].dataType.simpleString()

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small_batches(batches):
            raw = [codec.decode(i) for i in b.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(raw, pa.binary())],
                                             ["_id", "_ids", "bytes"])

    return (rows.mapInArrow(decoded, f"_id {kind}, _ids binary, bytes binary")
            .withColumnsRenamed({"_id": id_col, "_ids": ids_col}))


def encoding_digests(docs: DataFrame, codec: Codec) -> DataFrame:
    """Per document: the number of tokens and the digests of its ids and of
    the bytes they decode to."""
    return (decode_ids(encode_texts(docs, codec), codec)
            .select(F.col("doc_id").cast("long"),
                    (F.length("ids") / 4).cast("long").alias("n_tokens"),
                    F.sha2("ids", 256).alias("ids_sha256"),
                    F.sha2("bytes", 256).alias("decoded_sha256")))
