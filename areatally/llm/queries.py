"""Ready-made jobs over a folder of Parquet tables: each takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areatally.llm import (byte_bpe, language, licenses, packing, quality, simhash, toxicity, vector_dedup,
                           vector_search, warc)
from areatally.llm.labelled import is_held_out

GOOD_FROM = 0.3  # scores from which a text counts as good: when in doubt it stays
TOXIC_FROM = 0.5
QUERY_EVERY = 100


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def byte_codec(tokenizer_dir: str | None = None) -> byte_bpe.Codec:
    """The byte-level codec in ``tokenizer_dir`` (default: the folder that ``TOKENIZER_DIR`` names)."""
    return byte_bpe.load_codec(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"],
                                            "byte_bpe_50k.tiktoken"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's ids and of the bytes they decode to."""
    return byte_bpe.encoding_digests(_table(spark, folder, "documents"), byte_codec())


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth one, by integer inner product."""
    vectors = vector_search.quantised(_table(spark, folder, "embeddings"))
    return vector_search.top_k_inner_product(vectors.where(F.col("vec_id") % QUERY_EVERY == 0), vectors)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, packed into training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), byte_codec())


def fitted_quality(spark: SparkSession, folder: str) -> quality.QualityModel:
    """A quality model that has not seen the held-out fold."""
    return quality.fit_quality(_table(spark, folder, "documents"),
                               _table(spark, folder, "labels").where(~is_held_out()))


def fitted_toxicity(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """A toxicity model that has not seen the held-out fold."""
    return toxicity.fit_toxicity(_table(spark, folder, "documents"),
                                 _table(spark, folder, "labels").where(~is_held_out()))


def _judged(scored: DataFrame, least: float) -> DataFrame:
    return scored.select(F.col("doc_id").cast("long"), is_held_out().alias("held_out"), "score",
                         (F.col("score") >= least).cast("int").alias("predicted"))


def score_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return _judged(quality.score_quality(docs, fitted_quality(spark, folder), "score"), GOOD_FROM)


def score_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return _judged(toxicity.score_toxicity(docs, fitted_toxicity(spark, folder), "score"), TOXIC_FROM)


def link_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate embeddings within each label, at a cosine of 0.98."""
    return vector_dedup.near_duplicate_vectors(_table(spark, folder, "embeddings"))


def link_near_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and the groups of near copies that they form."""
    return simhash.near_duplicate_texts(_table(spark, folder, "documents"))


def scan_document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and lines that are a known licence or licence notice."""
    return licenses.scan_licenses(_table(spark, folder, "documents"), licenses.known_licenses(spark))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages, written to WARC archives and read back."""
    return warc.archive_round_trip(_table(spark, folder, "pages"))


def identify_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that has not seen the held-out third of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language.fit_languages(docs.where(~held_out))
    return language.identify_languages(docs, model).select(
        F.col("doc_id").cast("long"), held_out.alias("held_out"), "lang_pred", "score")
