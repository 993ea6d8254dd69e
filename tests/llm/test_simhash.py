"""Fingerprints and their links against plain versions. All texts are made up."""

from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash

from areatally.llm import simhash


def plain_fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_links_and_odd_texts(spark):
    rng = np.random.default_rng(1)
    base = [f"w{i}" for i in rng.integers(0, 900, 600)]
    texts = [None, "", " \n", "One two", "one TWO", "É é x y z", "a b c d e"]
    for i in range(60):
        words = base.copy()
        words[i * 7] = f"new{i}"
        texts.append(" ".join(words))
    texts += [" ".join(f"w{i}" for i in rng.integers(0, 900, 80)) for _ in range(60)]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:3], "doc_id long, text string, component_id string")
    got = simhash.near_duplicate_texts(docs).collect()
    assert len(got) == len(texts) + 3
    by_id = {r.doc_id: r for r in got}
    prints = [plain_fingerprint(t or "") for t in texts]
    assert [by_id[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    reach = list(range(len(texts)))
    for _ in texts:
        reach = [min(reach[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
    assert [by_id[i].component_id for i in range(len(texts))] == reach
    assert reach[10] == 7  # the altered copies do link


@pytest.mark.parametrize("radius", [0, 3, 4, 7])
def test_bit_planes_find_exactly_the_close_pairs(radius):
    rng = np.random.default_rng(radius)
    seeds = rng.integers(0, 2**63, 9, dtype=np.uint64)
    prints = seeds[rng.integers(0, 9, 500)]
    for _ in range(6):
        prints = prints ^ (np.uint64(1) << rng.integers(0, 64, 500).astype(np.uint64)) * (rng.random(500) < 0.5)
    group = np.sort(rng.integers(0, 5, 500))
    got = {(int(i), int(j)) for a, b in simhash.close_pairs(prints, group, radius) for i, j in zip(a, b)}
    assert got == {(i, j) for i in range(500) for j in range(i + 1, 500) if group[i] == group[j]
                   and (int(prints[i]) ^ int(prints[j])).bit_count() <= radius}


def test_crowded_buckets_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "ROWS_A_BLOCK", 8)
    # A chain in which each fingerprint has one bit more than the one before.
    rows = [(i, (1 << i) - 1) for i in range(60)]
    found = simhash.link_fingerprints(spark.createDataFrame(rows, "doc_id long, fingerprint long")).collect()
    assert {r.component_id for r in found} == {0} and len(found) == 60
    empty = spark.createDataFrame([], "doc_id long, fingerprint long")
    assert simhash.link_fingerprints(empty).count() == 0
