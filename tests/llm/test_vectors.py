"""Vector search and near-duplicate vectors against brute force. All vectors are made up."""

from __future__ import annotations

import math
import tracemalloc

import numpy as np
import pytest

from areatally.llm import cover_tree, vector_dedup, vector_search

SCHEMA = "vec_id long, embedding array<float>, label int, kept string"


def made_vectors(n: int = 400) -> dict[int, np.ndarray]:
    rng = np.random.default_rng(5)
    hubs = rng.normal(size=(12, 8))
    near = hubs[rng.integers(0, 12, n)] + rng.normal(scale=0.08, size=(n, 8))
    near[::7] = near[3]  # a vector that many rows share
    return dict(enumerate(near.astype(np.float32)))


ODD = [(9001, None, 1, ""), (9002, [], 1, ""), (9003, [0.0] * 8, 1, ""), (9004, [math.nan] * 8, 1, ""),
       (9005, [math.inf] + [0.0] * 7, 1, ""), (9006, [None] + [1.0] * 7, 1, ""), (9007, [1.0] * 8, None, "")]


@pytest.fixture(scope="module")
def table(spark):
    rows = [(i, v.tolist(), i % 3, "") for i, v in made_vectors().items()]
    return spark.createDataFrame(rows + ODD, SCHEMA)


def test_every_row_lies_within_the_radius_of_its_nodes():
    points = np.array(list(made_vectors().values()), float)
    stack = [cover_tree.build(points)]
    assert sorted(np.concatenate([x.rows for x in cover_tree.leaves(stack[0])])) == list(range(len(points)))
    while stack:
        node = stack.pop()
        assert np.linalg.norm(points[node.rows] - node.centre, axis=1).max() <= node.radius + 1e-9
        stack += node.children


@pytest.mark.parametrize("block", [50, 4096])
def test_links_equal_those_of_all_pairs(table, monkeypatch, block):
    monkeypatch.setattr(vector_dedup, "VECTORS_A_BLOCK", block)
    got = {r.vec_id: r for r in vector_dedup.near_duplicate_vectors(table).collect()}
    v = np.array(list(made_vectors().values()), float)
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    same = np.arange(len(v)) % 3
    linked = (unit @ unit.T >= 0.98) & (same[:, None] == same) & ~np.eye(len(v), dtype=bool)
    reach = np.arange(len(v))
    for _ in v:
        reach = np.minimum(reach, np.where(linked, reach, len(v)).min(axis=1))
    assert [got[i].n_links for i in range(len(v))] == linked.sum(axis=1).tolist()
    assert [got[i].component_id for i in range(len(v))] == reach.tolist()
    for i, *_ in ODD:
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True)


def test_vectors_of_far_clusters_never_meet(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "VECTORS_A_BLOCK", 50)
    rng = np.random.default_rng(8)
    hubs = np.eye(16)[rng.integers(0, 16, 1600)]
    vectors = hubs + rng.normal(scale=0.02, size=hubs.shape)
    classes = spark.createDataFrame([(1, 16, v.tolist(), i, 1) for i, v in enumerate(vectors)],
                                    "label int, _dim int, _v array<double>, _first long, _copies long")
    rows = vector_dedup.meeting_cells(classes, 0.98).toPandas()
    met = sum(len(g) ** 2 for _, g in rows.groupby(["_cell", "_lo", "_hi"]))
    assert met < 1600**2 / 4
    for _, g in rows.groupby(["_cell", "_lo", "_hi"]):
        assert len(set(hubs[g._first].argmax(axis=1))) == 1


@pytest.mark.parametrize("block", [60, 8192])
def test_best_candidates_equal_a_full_sort(table, monkeypatch, block):
    monkeypatch.setattr(vector_search, "CANDIDATES_A_BLOCK", block)
    monkeypatch.setattr(vector_search, "QUERIES_A_BLOCK", block // 10)
    vectors = vector_search.quantised(table)
    vectors = vectors.union(vectors.limit(9).selectExpr("CAST(NULL AS long)", "vector"))
    found = vector_search.top_k_inner_product(vectors.where("vec_id % 20 = 0"), vectors, 7).collect()
    whole = {i: np.floor(1024 * v.astype(float)).astype(int) for i, v in made_vectors().items()}
    whole[9007] = np.full(8, 1024)
    whole[9003] = np.zeros(8, int)
    expected = {(q, rank, i, s) for q in whole if q % 20 == 0 for rank, (s, i) in enumerate(
        sorted(((int(whole[q] @ x), i) for i, x in whole.items() if i != q), key=lambda t: (-t[0], t[1]))[:7], 1)}
    assert {tuple(r) for r in found} == expected


def test_copies_need_little_memory_and_low_scores_are_left_out():
    queries, points = np.full((1000, 4), 3), np.full((20000, 4), 2)
    tracemalloc.start()
    found = vector_search.best_in_block(queries, np.arange(1000), np.full(1000, 24), points, np.arange(20000), 3)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 50e6  # all scores at once take 160 MB
    assert found[1].reshape(1000, 3)[[0, 2, 999]].tolist() == [[1, 2, 3], [0, 1, 3], [0, 1, 2]]
    nothing = vector_search.best_in_block(queries, np.arange(1000), np.full(1000, 25), points, np.arange(20000), 3)
    assert not len(nothing[0])


def test_few_and_no_candidates(spark, table):
    two = vector_search.quantised(table.where("vec_id < 2"))
    assert two.transform(lambda d: vector_search.top_k_inner_product(d, d)).count() == 2
    none = vector_search.quantised(table.limit(0))
    assert vector_search.top_k_inner_product(two, none).count() == 0
    assert vector_dedup.near_duplicate_vectors(table.limit(0)).count() == 0
