"""Jobs over landed downloads: each takes a session and a folder of raw tables.

The decoded rows are stored once per job, beside a quarantine table with
the path and reason of every unusable file; what a job returns derives from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areatally.plans.queries import publish
from areatally.sources import downloads
from areatally.sources.tables import DOWNLOADS_TABLE, read_table


def _stored_rows(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Decoded rows of the downloads whose path matches, stored, with unusable files quarantined."""
    files = read_table(spark, folder, DOWNLOADS_TABLE).where(F.col("path").rlike(pattern))
    rows = publish(downloads.decode_downloads(files), "decoded-downloads")
    publish(rows.where("error IS NOT NULL").select("path", "error"), "unusable-downloads")
    return rows


def import_download_folder_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every table in the landed downloads with its rows, and every failed file."""
    return downloads.account_of_files(_stored_rows(spark, folder, ""))


def import_count_downloads_job(spark: SparkSession, folder: str) -> DataFrame:
    """Long monthly counts of every landed count file, whatever its form and header layout."""
    return publish(downloads.count_tables(_stored_rows(spark, folder, "^downloads/counts/")), "count-downloads")


def import_hotspot_downloads_job(spark: SparkSession, folder: str) -> DataFrame:
    """Polygon features of every landed shapefile layer, archived or plain."""
    return publish(downloads.hotspot_layers(_stored_rows(spark, folder, "^downloads/hotspots/")), "hotspot-downloads")


def read_geojson_layers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Features of every landed GeoJSON document."""
    return downloads.geojson_layers(_stored_rows(spark, folder, r"(?i)\.geojson\z"))


def verify_download_manifests_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every listed download checked against the bytes that landed."""
    return downloads.verify_manifests(read_table(spark, folder, DOWNLOADS_TABLE))


def _text_lines(rows: DataFrame, kind: str) -> DataFrame:
    return rows.where((F.col("kind") == kind) & F.col("row_no").isNotNull() | F.col("error").isNotNull()).select(
        "path", "member", "row_no", "cells", (F.col("row_no") == 0).alias("is_header"), "error")


def decode_count_archives_job(spark: SparkSession, folder: str) -> DataFrame:
    """Text cells of the first CSV member of every count archive; an error row for each without one."""
    return _text_lines(_stored_rows(spark, folder, r"(?i)^downloads/counts/.*\.zip\z"), "csv")


def decode_workbook_sheets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Text cells of every sheet of the landed workbooks."""
    return _text_lines(_stored_rows(spark, folder, r"(?i)\.xls[xm]\z"), "sheet")


def decode_shapefile_archives_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every shapefile record, archived or plain, with its fields; an error row for each unusable file."""
    rows = _stored_rows(spark, folder, "^downloads/hotspots/")
    return rows.where("row_no IS NOT NULL AND kind = 'shapefile' OR error IS NOT NULL").select(
        "path", "member", F.col("row_no").alias("record_no"), "shape_type", "parts", "points", "attrs", "error")
