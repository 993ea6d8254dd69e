"""Bounded, repeatable samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """True for the fold of documents that no classifier learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % folds == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, most: int,
                    longest: int | None = None) -> DataFrame:
    """About ``most`` labelled documents of each class, as (``text``, ``label``,
    ``weight``), chosen by the hash of their ids.

    ``weight`` is the number of labelled documents that one stands for. Rows
    with a null label or id take no part, nor do texts of over ``longest`` characters.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col("doc_id").isNotNull()).select(
        "doc_id", F.col(label_col).cast("int").alias("label"))
    of_class = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    share = F.create_map(*(F.lit(x) for c, n in of_class.items() for x in (c, min(1.0, most / n)))) \
        if of_class else F.lit(None).cast("map<int,double>")
    kept = known.withColumn("_share", share[F.col("label")]).where(
        F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.col("_share") * (1 << 20))
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"))
    if longest is not None:
        rows = rows.where(F.length("text") <= longest)
    # The sample's ids are few by construction, so they can go to every task.
    return (rows.join(F.broadcast(kept), "doc_id")
            .select("text", "label", (1 / F.col("_share")).alias("weight")))
