"""Streaming manifest: digests of download files as they land in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from areatally.operators.catalog import file_digests

BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def update_manifest(spark: SparkSession, folder: str, manifest: str, checkpoint: str,
                    files_per_batch: int = 10_000) -> DataFrame:
    """Add the files that landed under ``folder`` since the last call to the stored ``manifest``, and return it.

    Only new files are read: the checkpoint keeps the names of those that are done, and
    the file sink's log makes each count once, also after a stopped run. A file is never
    read again under the same name, so changed downloads need a new one. Empty files are passed over, as Spark reads none. Columns: ``path``, ``category``
    (the folder above the file), ``file``, ``bytes``, ``sha256`` and ``landed_at``.
    """
    landed = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("recursiveFileLookup", "true").option("maxFilesPerTrigger", files_per_batch).load(folder))
    digests = file_digests(landed, "modificationTime")
    (digests.withColumnRenamed("modificationTime", "landed_at").writeStream.format("parquet")
     .option("path", manifest).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    return spark.read.schema("path string, category string, file string, bytes bigint, sha256 string, "
                             "landed_at timestamp").parquet(manifest)
