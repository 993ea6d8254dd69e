"""Near-duplicate embeddings: all pairs with a cosine at or above a threshold.

Unit vectors have a cosine of at least ``c`` exactly when they lie within
``sqrt(2 - 2 c)`` of each other. Equal vectors of a label are first folded into
one, so a vector that a third of all rows share is compared once. The rest
is dealt to cells around sampled centres, and a vector also visits those cells that may
hold a partner. A cell's rows meet in groups of bounded size. In each, two cover trees are traversed
together: a pair of nodes further apart than their radii and that distance allow is
dropped as a whole. Only counts and spanning forests leave a task, never all pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areatally.llm import cover_tree, vector_cells
from areatally.llm.links import connected_components, merge_labels
from areatally.operators.ranking import materialize

VECTORS_A_BLOCK = 4096
CENTRES_A_BLOCK = 4  # more would prune better and copy rows to more cells


def near_leaves(a: cover_tree.Node, b: cover_tree.Node, most: float):
    """Pairs of leaves under two nodes that may hold rows within ``most``.
    Below a node paired with itself each pair of leaves comes once."""
    stack = [(a, b)]
    while stack:
        x, y = stack.pop()
        if np.linalg.norm(x.centre - y.centre) - x.radius - y.radius > most + 1e-9:
            continue
        if not x.children and not y.children:
            yield x, y
        elif x is y:
            stack += [(c, d) for i, c in enumerate(x.children) for d in x.children[i:]]
        elif not y.children or (x.children and x.radius >= y.radius):
            stack += [(c, y) for c in x.children]
        else:
            stack += [(x, d) for d in y.children]


def link_block(vectors: np.ndarray, copies: np.ndarray, split: int, cosine: float
               ) -> tuple[np.ndarray, np.ndarray]:
    """Links among the rows of ``vectors``: per row the number of vectors (with
    ``copies``) linked to it, and the first row of its component. With
    ``split`` only rows before it are compared with rows from it on."""
    norm = np.linalg.norm(vectors, axis=1)
    unit = vectors / norm[:, None]
    links, label = np.zeros(len(unit), np.int64), np.arange(len(unit))
    if split:
        left, right = np.arange(split), np.arange(split, len(unit))
        trees = cover_tree.build(unit, left), cover_tree.build(unit, right)
    else:
        trees = (cover_tree.build(unit),) * 2
    for x, y in near_leaves(*trees, math.sqrt(2 - 2 * cosine)):
        dots = vectors[x.rows] @ vectors[y.rows].T
        i, j = np.nonzero(dots / (norm[x.rows, None] * norm[y.rows]) >= cosine)
        i, j = x.rows[i], y.rows[j]
        if x is y:
            i, j = i[i < j], j[i < j]
        np.add.at(links, i, copies[j])
        np.add.at(links, j, copies[i])
        label = merge_labels(label, i, j)
    return links, label


def cells_to_visit(unit: np.ndarray, centres: np.ndarray, most: float) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centre of each unit vector, and a matrix of the later cells that it has to visit.

    A vector y in the cell of centre b is no nearer to centre a: ``y.(a - b) <= 0``. So a vector x in the cell of a
    that lies within ``most`` of y has ``x.(a - b) <= most |a - b|``. Of two cells the earlier one's rows
    visit, so each pair meets once.
    """
    near = unit @ centres.T
    home = near.argmax(axis=1)
    ahead = near[np.arange(len(unit)), home][:, None] - near
    apart = np.sqrt(np.maximum(2 - 2 * centres[home] @ centres.T, 0))
    return home, (ahead <= most * apart + 1e-7) & (np.arange(len(centres)) > home[:, None])


def meeting_cells(classes: DataFrame, cosine: float) -> DataFrame:
    """The rows of ``classes`` (``label``, ``_dim``, ``_v``, ``_first``, ``_copies``) in groups in which all
    pairs of a label that may be linked meet once.

    A group is a pair of blocks (``_lo``, ``_hi``) of a ``_cell``; ``_block`` is the row's own. The first blocks hold the
    cell's own rows, the others its visitors, who don't meet each other.
    """
    keys = ["label", "_dim"]
    centres = {key: c / np.linalg.norm(c, axis=1, keepdims=True) for key, c in
               vector_cells.sample_centres(classes, keys, "_v", "_first", VECTORS_A_BLOCK, CENTRES_A_BLOCK).items()}
    most = math.sqrt(2 - 2 * cosine)

    def deal(batches):
        for g in batches:
            cell, visits = np.zeros(len(g), np.int32), [[] for _ in range(len(g))]
            for key, rows in g.groupby(keys).indices.items():
                for at in vector_cells.slices(rows) if key in centres else ():
                    v = np.stack(g._v.iloc[at])
                    cell[at], visited = cells_to_visit(v / np.linalg.norm(v, axis=1, keepdims=True), centres[key], most)
                    for i, row in zip(at, visited):
                        visits[i] = np.flatnonzero(row).astype(np.int32)
            yield g.assign(_home=cell, _visits=visits)

    if centres:
        kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in classes.schema)
        placed = materialize(classes.mapInPandas(deal, f"{kinds}, _home int, _visits array<int>"), "vector-cells")
    else:
        placed = classes.withColumns({"_home": F.lit(0), "_visits": F.array().cast("array<int>")})
    present = placed.withColumn("_cell", F.explode(F.concat(F.array("_home"), "_visits")))
    own = F.col("_cell") == F.col("_home")
    sizes = (present.groupBy(*keys, "_cell").agg(F.count_if(own).alias("_own"), F.count_if(~own).alias("_visitors"))
             .where("_own > 0 AND _own + _visitors > 1")
             .select(*keys, "_cell", *(F.ceil(F.col(n) / VECTORS_A_BLOCK).cast("int").alias(n)
                                       for n in ("_own", "_visitors"))))
    mixed = F.xxhash64("_first")
    last = F.when(own, F.col("_own") + F.col("_visitors")).otherwise(F.col("_own")) - 1
    return (present.join(sizes, [*keys, "_cell"])
            .withColumn("_block", F.when(own, F.pmod(mixed, F.col("_own")))
                        .otherwise(F.col("_own") + F.pmod(mixed, F.col("_visitors"))).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), last)))
            .withColumns({"_lo": F.least("_block", "_other"), "_hi": F.greatest("_block", "_other")})
            .drop("_home", "_visits", "_own", "_visitors", "_other"))


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Link the vectors of each label whose cosine is at least ``cosine``.

    Reads ``vec_id``, ``embedding`` and ``label``. Returns one row per input row:
    ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    (smallest ``vec_id`` reachable over links, itself included) and ``kept``
    (true for that smallest one). Vectors that are null, empty or zero or
    hold null or non-finite components, and those without a label, link with
    nothing. Repeated rows of one ``vec_id`` count as linked copies. Vectors
    of different lengths never link.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), "label",
                          F.col("embedding").cast("array<double>").alias("_v"))
    finite = F.forall("_v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    fit = F.col("label").isNotNull() & finite & F.exists("_v", lambda x: x != 0)
    classes = materialize(
        rows.where(fit).groupBy("label", "_v").agg(F.min("vec_id").alias("_first"),
                                          F.count(F.lit(1)).alias("_copies")), "vector-classes")
    groups = meeting_cells(classes.withColumn("_dim", F.size("_v")), cosine)

    def compare(g: pd.DataFrame) -> pd.DataFrame:
        lo, hi = g._lo.iloc[0], g._hi.iloc[0]
        g = g.sort_values(["_block", "_first"])
        split = int((g._block == lo).sum()) if lo != hi else 0
        if split == len(g):
            return pd.DataFrame({"_first": [], "links": [], "root": []})
        first = g._first.to_numpy()
        links, label = link_block(np.stack(g._v), g._copies.to_numpy(), split, cosine)
        return pd.DataFrame({"_first": first, "links": links, "root": first[label]})[links > 0]

    found = materialize(
        groups.groupBy("label", "_dim", "_cell", "_lo", "_hi")
        .applyInPandas(compare, "_first long, links long, root long"), "vector-links")
    reach = connected_components(found.select(F.col("_first").alias("u"), F.col("root").alias("v")))
    totals = found.groupBy("_first").agg(F.sum("links").alias("_links"))
    judged = (classes.join(totals, "_first", "left")
              .join(reach.select(F.col("id").alias("_first"), "component"), "_first", "left")
              .select("label", "_v", (F.col("_copies") - 1 + F.coalesce("_links", F.lit(0))).alias("n_links"),
                      F.coalesce("component", "_first").alias("component_id"))
              .where("n_links > 0"))
    out = (rows.withColumn("_v", F.when(fit, F.col("_v")))
           .join(judged, ["label", "_v"], "left")
           .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                   F.coalesce("component_id", "vec_id").alias("component_id")))
    return out.withColumn("kept", F.col("vec_id") == F.col("component_id"))
