"""SimHash near-duplicates: 64-bit fingerprints of word shingles, linked when
they differ in few bits.

Fingerprints within four bits of each other agree in at least two of six bit
fields, so each fingerprint is listed under its 15 pairs of fields and meets only
those with an equal pair. Inside a bucket the fingerprints are stored as 64 bit planes:
one machine word holds a bit of 64 fingerprints, and a few bitwise operations
count the differences of all 64 at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areatally.llm.links import connected_components, meeting_groups, merge_labels
from areatally.operators.ranking import materialize

ROWS_A_BLOCK = 4096
FIELDS_EQUAL = 2
WORDS_AT_ONCE = 1 << 15
EVERY_BIT = np.uint64(2**64 - 1)
# Which bits are set in each value of a byte.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")


def fingerprint(text: str, shingle_words: int) -> int:
    """The fingerprint of a text, as an unsigned integer."""
    import xxhash
    words = text.encode().lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    k = min(shingle_words, len(words))
    line, digest = b" ".join(words), xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], 42) for a, b in
                       zip(starts[:len(words) - k + 1].tolist(), (ends[k - 1:] - 1).tolist())],
                      dtype="<u8")
    # Count each byte value at each of the eight places, then the bits of the values.
    places = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    counts = np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ BYTE_BITS
    return int.from_bytes(np.packbits(counts.ravel() * 2 > len(hashes), bitorder="little").tobytes(),
                          "little")


def close_pairs(prints: np.ndarray, group: np.ndarray, radius: int
                ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows (i < j) of one group whose fingerprints differ in at most
    ``radius`` bits. ``group`` must be sorted."""
    n = len(prints)
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    sizes = np.diff(np.r_[starts, n])
    of = np.repeat(np.arange(len(starts)), sizes)
    first_word = np.r_[0, np.cumsum((sizes + 63) // 64)]
    slot = first_word[of] * 64 + np.arange(n) - starts[of]
    owner = np.full(first_word[-1] * 64, -1)
    owner[slot] = np.arange(n)
    padded = np.where(owner >= 0, prints[owner], np.uint64(0))

    def packed(bits: np.ndarray) -> np.ndarray:
        return np.packbits(bits, bitorder="little").view("<u8")

    empty = packed(owner < 0)
    planes = [packed((padded >> np.uint64(b)) & np.uint64(1) != 0) for b in range(64)]
    words = first_word[of + 1] - slot // 64  # a row meets its own word and the later ones
    upto = np.r_[0, np.cumsum(words)]
    digits = (radius + 1).bit_length()
    start = 2**digits - 1 - radius  # so that one difference too many overflows the counter
    lo = 0
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(upto, upto[lo] + WORDS_AT_ONCE, "right")) - 1)
        row = np.repeat(np.arange(lo, hi), words[lo:hi])
        word = slot[row] // 64 + np.arange(len(row)) - (upto[row] - upto[lo])
        far, mine = empty[word], prints[row]
        counter = [np.full(len(row), EVERY_BIT if start >> d & 1 else 0, np.uint64)
                   for d in range(digits)]
        for b in range(64):
            carry = planes[b][word] ^ (EVERY_BIT * ((mine >> np.uint64(b)) & np.uint64(1)))
            for d in range(digits):
                carry, counter[d] = carry & counter[d], carry ^ counter[d]
            far = far | carry
            if b % 8 == 7:  # go on only with words that still hold a close fingerprint
                open_ = far != EVERY_BIT
                row, word, far, mine = row[open_], word[open_], far[open_], mine[open_]
                counter = [c[open_] for c in counter]
        at, bit = np.nonzero(np.unpackbits((~far).view(np.uint8).reshape(-1, 8), axis=1,
                                           bitorder="little"))
        i, j = row[at], owner[word[at] * 64 + bit]
        yield i[i < j], j[i < j]
        lo = hi


def fingerprints(docs: DataFrame, shingle_words: int = 4, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Rows (``id_col``, ``fingerprint`` as a signed long) for each input row.

    Letters A to Z are lower-cased and words are what ASCII white space
    separates. A bit is set if it is set in over half of the shingles' hashes.
    Texts with fewer words than a shingle are one shingle; null, empty and
    blank texts have fingerprint 0.
    """
    rows = docs.select(F.col(id_col).alias("_id"), F.coalesce(text_col, F.lit("")).alias("_text"))
    kind = rows.schema["_id"].dataType.simpleString()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            made = np.array([fingerprint(t.as_py(), shingle_words) for t in b.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(made.view(np.int64))],
                                             ["_id", "fingerprint"])

    return (rows.mapInArrow(hashed, f"_id {kind}, fingerprint long")
            .withColumnRenamed("_id", id_col))


def field_keys(print_col: str, radius: int) -> Column:
    """Keys of a fingerprint: each choice of ``FIELDS_EQUAL`` of its bit fields,
    with their bits. Two fingerprints within ``radius`` share at least one."""
    fields = radius + FIELDS_EQUAL
    edges = [round(i * 64 / fields) for i in range(fields + 1)]
    masks = [sum((1 << b) - (1 << a) for a, b in chosen)
             for chosen in combinations(zip(edges, edges[1:]), FIELDS_EQUAL)]
    signed = [m - 2**64 if m >= 2**63 else m for m in masks]
    return F.array(*(F.struct(F.lit(i).alias("choice"),
                              F.col(print_col).bitwiseAND(F.lit(m)).alias("bits"))
                     for i, m in enumerate(signed)))


def link_fingerprints(prints: DataFrame, radius: int = 4, id_col: str = "doc_id") -> DataFrame:
    """Add ``component_id``: the smallest ``id_col`` that is reachable over links
    between fingerprints that differ in at most ``radius`` bits.

    Rows with a null ``id_col`` are left out. Equal fingerprints are folded
    into one first, so large groups of copies cost one row each.
    """
    rows = materialize(prints.select(F.col(id_col).alias("_id"), "fingerprint")
                       .where(F.col("_id").isNotNull()), "fingerprints")
    distinct = materialize(rows.groupBy("fingerprint").agg(F.min("_id").alias("_first")), "fingerprints")
    listed = (distinct.select("fingerprint", "_first",
                              F.explode(field_keys("fingerprint", radius)).alias("_key"))
              .select("fingerprint", "_first", "_key.choice", "_key.bits"))
    key = ["choice", "bits", "_lo", "_hi"]
    groups = (meeting_groups(listed, ["choice", "bits"], F.col("fingerprint"), ROWS_A_BLOCK)
              .select(*key, "fingerprint", "_first"))
    kind = rows.schema["_id"].dataType.simpleString()

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted by group; the last group of a batch may go on in the next."""
        held = None
        for batch in _with_end(batches):
            rows = batch if held is None else held if batch is None else pd.concat([held, batch])
            if rows is None or not len(rows):
                continue
            at = rows[key].to_numpy()
            change = np.r_[True, (at[1:] != at[:-1]).any(axis=1)]
            cut = len(rows) if batch is None else np.flatnonzero(change)[-1]
            held = rows.iloc[cut:]
            if not cut:
                continue
            first = rows._first.to_numpy()[:cut]
            label = np.arange(cut)
            for i, j in close_pairs(rows.fingerprint.to_numpy()[:cut].view(np.uint64),
                                    np.cumsum(change[:cut]), radius):
                label = merge_labels(label, i, j)
            moved = label != np.arange(cut)
            yield pd.DataFrame({"u": first[moved], "v": first[label[moved]]})

    links = (groups.repartition(*key).sortWithinPartitions(*key)
             .mapInPandas(linked, f"u {kind}, v {kind}"))
    reach = connected_components(links)
    components = (distinct.join(reach.withColumnRenamed("id", "_first"), "_first", "left")
                  .select("fingerprint", F.coalesce("component", "_first").alias("component_id")))
    return rows.join(components, "fingerprint").select(
        F.col("_id").alias(id_col), "fingerprint", "component_id")


def _with_end(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    yield from batches
    yield None


def near_duplicate_texts(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """Per document its ``fingerprint`` (16 hex digits) and ``component_id``."""
    found = link_fingerprints(fingerprints(docs, shingle_words), radius)
    return found.select(F.col("doc_id").cast("long"),
                        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        F.col("component_id").cast("long"))
