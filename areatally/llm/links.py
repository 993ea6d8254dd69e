"""Shared steps of similarity joins: groups of bounded size in which rows
meet, spanning forests inside a task, and connected components over links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areatally.operators.ranking import materialize


def meeting_groups(rows: DataFrame, keys: list[str], by: Column, most: int) -> DataFrame:
    """Deal the rows of each key into groups of at most about ``2 * most``
    rows, so that any two rows of a key meet in one group.

    A key with more than ``most`` rows is cut into blocks by the hash of
    ``by``, and each pair of blocks is a group. Adds ``_lo`` and ``_hi``, the
    blocks of the group, and ``_block``, the row's own block. Keys with a
    single row are left out: nothing meets there.
    """
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    blocks = F.ceil(F.col("_rows") / most)
    return (rows.join(sizes, keys)
            .withColumn("_block", F.pmod(F.xxhash64(by), blocks).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), (blocks - 1).cast("int"))))
            .withColumn("_lo", F.least("_block", "_other"))
            .withColumn("_hi", F.greatest("_block", "_other"))
            .drop("_rows", "_other"))


def merge_labels(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Join the components of each linked pair (i, j). ``label`` holds each
    node's smallest known fellow and is returned with that of the merged
    components."""
    while len(i):
        a, b = label[i], label[j]
        apart = a != b
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(up := label[label], label):
            label = up
    return label


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node named in ``links`` (``u``, ``v``, of one
    type): rows (``id``, ``component``), the component being its smallest node.

    Each node takes the smallest label among its neighbours and then the
    label that this label's node holds, until nothing changes. The labels of
    each round are a written table, so a lost executor costs one round at most.
    """
    one_way = links.select("u", "v").where("u <> v")
    edges = materialize(one_way.union(one_way.select("v", "u")).distinct(), "links")
    labels = materialize(edges.groupBy(F.col("u").alias("id"))
                         .agg(F.least("u", F.min("v")).alias("label")), "labels")
    while True:
        offers = (edges.join(labels.select(F.col("id").alias("v"), "label"), "v")
                  .groupBy(F.col("u").alias("id")).agg(F.min("label").alias("_offer")))
        near = labels.join(offers, "id").select("id", "label", F.least("label", "_offer").alias("_near"))
        held = labels.select(F.col("id").alias("_near"), F.col("label").alias("_held"))
        new = materialize(near.join(held, "_near").select(
            "id", F.least("_near", "_held").alias("label"),
            (F.least("_near", "_held") < F.col("label")).alias("_changed")), "labels")
        labels = new.drop("_changed")
        if new.where("_changed").isEmpty():
            return labels.withColumnRenamed("label", "component")
