"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder): what the stage before it kept, and the folder
of Parquet tables with the labels that the classifiers learn from. All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areatally.llm import packing, quality, queries, simhash, toxicity
from areatally.operators.ranking import materialize


def _scored(docs: DataFrame, score, model) -> tuple[DataFrame, str]:
    """``docs`` with a score in a column whose name none of theirs has."""
    name = "_score" + "_" * max(map(len, docs.columns), default=0)
    return score(docs, model, name), name


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the toxicity classifier lets pass."""
    scored, score = _scored(docs, toxicity.score_toxicity, queries.fitted_toxicity(spark, folder))
    return scored.where(F.col(score) < queries.TOXIC_FROM).select(*docs.columns)


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents of good quality."""
    scored, score = _scored(docs, quality.score_quality, queries.fitted_quality(spark, folder))
    return scored.where(F.col(score) >= queries.GOOD_FROM).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Of rows that share an id one stays. Rows without an id are not compared and all stay.
    """
    groups = simhash.link_fingerprints(simhash.fingerprints(docs))
    kept = docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti")
    row = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    return kept.withColumn("_row", row).dropDuplicates(["doc_id", "_row"]).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack_documents(docs, queries.byte_codec())


STAGES = [("toxicity", drop_toxic), ("quality", drop_poor), ("near_copies", drop_near_copies), ("packing", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` in ``folder``; each stage's result is a written table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
