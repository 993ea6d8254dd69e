"""Exact top-k search by inner product over integer vectors.

Candidates are dealt to cells around sampled centres. Each query first searches its most
promising cell, and then only those cells that may beat its k-th score so far. Within a cell, queries and candidates
meet in blocks of bounded size. Each pair of blocks builds a cover tree over each side and traverses both together. For
points within ``r`` and ``s`` of centres ``p`` and ``q`` no inner product exceeds ``p.q + |p| s + |q| r + r s``.
A pair of nodes is left out once that is below the worst k-th score of its queries.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areatally.llm import cover_tree, vector_cells
from areatally.operators.ranking import materialize

# Rows go to each block that they have to meet, so large blocks mean few copies.
QUERIES_A_BLOCK = 32768
CANDIDATES_A_BLOCK = 32768
CENTRES_A_BLOCK = 1  # more would prune better and copy queries to more cells
LEAST, NOBODY = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def highest_products(node: cover_tree.Node, others: list[cover_tree.Node], top: float) -> np.ndarray:
    """Upper bounds of the inner products between the points of a node and those of each other node."""
    centres, radii = np.stack([o.centre for o in others]), np.array([o.radius for o in others])
    most = (centres @ node.centre + np.linalg.norm(centres, axis=1) * node.radius
            + np.linalg.norm(node.centre) * radii + node.radius * radii)
    return most + 1e-9 * (1 + np.abs(most) + top)


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, floors: np.ndarray, points: np.ndarray,
                  ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows (query id, candidate id, score) of each query's ``k`` best candidates, without those that
    score below the query's floor."""
    # Products and sums of whole numbers are exact in double precision up to 2^53.
    top = float(np.abs(queries).max(initial=0)) * float(np.abs(points).max(initial=0))
    exact = top * points.shape[1] < 2**53
    as_float, query_float = points.astype(float), queries.astype(float)
    scores = np.full((len(queries), k), LEAST)
    found = np.full((len(queries), k), NOBODY)
    worst = floors.copy()
    stack = [(math.inf, cover_tree.build(query_float), cover_tree.build(as_float))]
    while stack:
        most, asking, node = stack.pop()
        if most < worst[asking.rows].min():
            continue
        if asking.children and (not node.children or asking.radius >= node.radius):
            bounds = highest_products(node, asking.children, top)
            stack += [(float(m), child, node) for m, child in zip(bounds, asking.children)]
        elif node.children:  # the most promising child comes off the stack first
            bounds = highest_products(asking, node.children, top)
            stack += [(float(bounds[i]), asking, node.children[i]) for i in np.argsort(bounds)]
        else:
            near = node.rows
            if len(near) > cover_tree.LEAF_ROWS:  # equal points: the smallest ids win, one may be the query's own
                near = near[np.argsort(ids[near])[:k + 1]]
            for start in range(0, len(asking.rows), cover_tree.LEAF_ROWS):
                own = asking.rows[start:start + cover_tree.LEAF_ROWS]
                if exact:
                    new = (query_float[own] @ as_float[near].T).astype(np.int64)
                else:
                    new = queries[own] @ points[near].T
                better = new.max(axis=1) >= worst[own]
                own, new = own[better], new[better]
                who = np.broadcast_to(ids[near], new.shape)
                mine = who == query_ids[own, None]
                both = np.hstack([scores[own], np.where(mine, LEAST, new)])
                names = np.hstack([found[own], np.where(mine, NOBODY, who)])
                order = np.lexsort((names, ~both))[:, :k]  # ~x falls as x rises
                scores[own], found[own] = (np.take_along_axis(x, order, 1) for x in (both, names))
                worst[own] = np.maximum(floors[own], scores[own, -1])
    real = (found != NOBODY) & (scores >= floors[:, None])
    return np.repeat(query_ids, k).reshape(real.shape)[real], found[real], scores[real]


def _search_cells(asked: DataFrame, offered: DataFrame, k: int) -> DataFrame:
    """Each query's ``k`` best candidates over the cells (``_dim``, ``_cell``) that ``asked`` names,
    as far as they reach its ``floor``."""
    cell = ["_dim", "_cell"]
    # Only counts of blocks are joined here: a row per cell.
    blocks = (asked.groupBy(*cell).agg(F.ceil(F.count(F.lit(1)) / QUERIES_A_BLOCK).cast("int").alias("_qs"))
              .join(offered.groupBy(*cell).agg(F.ceil(F.count(F.lit(1)) / CANDIDATES_A_BLOCK).cast("int").alias("_cs")),
                    cell))

    def dealt(df: DataFrame, own: str, n_own: str, other: str, n_other: str) -> DataFrame:
        return (df.join(blocks, cell).withColumn(own, F.pmod(F.xxhash64("vec_id"), F.col(n_own)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(n_other) - 1))).drop("_qs", "_cs"))

    def search(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        if not len(q) or not len(c):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        found = best_in_block(np.stack(q.vector), q.vec_id.to_numpy(), q.floor.to_numpy(),
                              np.stack(c.vector), c.vec_id.to_numpy(), k)
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), found)))

    keys = [*cell, "_q", "_c"]
    found = (dealt(asked, "_q", "_qs", "_c", "_cs").groupBy(*keys)
             .cogroup(dealt(offered, "_c", "_cs", "_q", "_qs").groupBy(*keys))
             .applyInPandas(search, "query_id long, vec_id long, score long"))
    return _best(found, k)


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)


def top_k_inner_product(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """Each query's ``k`` candidates with the highest inner product.

    Both sides hold ``vec_id`` and ``vector`` (array of long, of one length in each
    row). Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``. Ties
    go to the smaller ``vec_id``; a query never finds its own ``vec_id``; with
    fewer candidates than ``k`` all are returned. Null and empty vectors and rows without ``vec_id`` take no part,
    of rows that repeat a ``vec_id`` one counts, and vectors of different lengths
    don't meet. Scores must fit 64 bits.
    """
    asked, offered = (
        materialize(df.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0))
                    .select("vec_id", "vector", F.size("vector").alias("_dim")).dropDuplicates(["vec_id"]),
                    "search-vectors") for df in (queries, candidates))
    centres = vector_cells.sample_centres(offered, ["_dim"], "vector", "vec_id", CANDIDATES_A_BLOCK,
                                          CENTRES_A_BLOCK)
    kinds = "vec_id long, vector array<long>, _dim int, _cell int"

    def nearest(batches):
        for g in batches:
            cell, far = np.zeros(len(g), np.int32), np.zeros(len(g))
            for dim, rows in g.groupby("_dim").indices.items():
                for at in vector_cells.slices(rows) if (dim,) in centres else ():
                    v, c = np.stack(g.vector.iloc[at]).astype(float), centres[dim,]
                    cell[at] = ((c**2).sum(axis=1) - 2 * v @ c.T).argmin(axis=1)
                    far[at] = np.linalg.norm(v - c[cell[at]], axis=1)
            yield g.assign(_cell=cell, _far=far)

    def most_promising(batches):
        for g in batches:
            cell = np.zeros(len(g), np.int32)
            for dim, rows in g.groupby("_dim").indices.items():
                for at in vector_cells.slices(rows) if (dim,) in centres else ():
                    cell[at] = (np.stack(g.vector.iloc[at]) @ centres[dim,].T).argmax(axis=1)
            yield g.assign(_cell=cell)

    floor = F.lit(int(LEAST)).alias("floor")
    if not centres:
        one_cell = [df.withColumn("_cell", F.lit(0)) for df in (asked, offered)]
        found = _search_cells(one_cell[0].select("*", floor), one_cell[1], k)
        return found.select("query_id", "rank", "vec_id", "score")

    placed = materialize(offered.mapInPandas(nearest, f"{kinds}, _far double"), "search-cells")
    # A row per centre at the most.
    radii: dict[int, dict[int, float]] = {}
    sampled = placed.where(F.col("_dim").isin([dim for dim, in centres]))
    for row in sampled.groupBy("_dim", "_cell").agg(F.max("_far").alias("far")).collect():
        radii.setdefault(row._dim, {})[row._cell] = row.far
    first_cells = materialize(asked.mapInPandas(most_promising, kinds), "search-queries")
    first = materialize(_search_cells(first_cells.select("*", floor), placed.drop("_far"), k), "search-first")

    def promising(batches):
        for g in batches:
            cells = [np.zeros(0, np.int32)] * len(g)
            for dim, rows in g.groupby("_dim").indices.items():
                if dim not in radii:
                    continue
                held = np.array(sorted(radii[dim]), np.int32)
                c, r = centres[dim,][held], np.array([radii[dim][i] for i in held])
                for at in vector_cells.slices(rows):
                    v = np.stack(g.vector.iloc[at]).astype(float)
                    most = v @ c.T + np.linalg.norm(v, axis=1)[:, None] * r
                    slack = 1e-9 * (1 + np.linalg.norm(v, axis=1)[:, None] * (np.linalg.norm(c, axis=1) + r))
                    reach = (most + slack >= g.floor.to_numpy()[at, None]) & (held != g._cell.to_numpy()[at, None])
                    for i, row in zip(at, reach):
                        cells[i] = held[row]
            yield g.drop(columns="_cell").assign(_cells=cells)

    floors = first.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("floor"))
    others = materialize(first_cells.join(floors, "vec_id", "left")
                         .select("vec_id", "vector", "_dim", "_cell", F.coalesce("floor", floor).alias("floor"))
                         .mapInPandas(promising, "vec_id long, vector array<long>, _dim int, floor long, _cells array<int>"),
                         "search-others")
    rest = _search_cells(others.withColumn("_cell", F.explode("_cells")).drop("_cells"), placed.drop("_far"), k)
    return _best(first.drop("rank").unionByName(rest.drop("rank")), k).select("query_id", "rank", "vec_id", "score")


def quantised(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id`` and ``vector``: ``floor(scale * x)`` of each component x of
    ``embedding``; null if a component is null or not finite."""
    v = F.col("embedding").cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    return vectors.select(F.col("vec_id").cast("long"), F.when(
        finite, F.transform(v, lambda x: F.floor(F.lit(scale) * x))).alias("vector"))
