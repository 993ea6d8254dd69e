"""Landed downloads of any form, decoded on the executors.

``decode_downloads`` reads each file once and gives the rows of every table in it.
The other functions turn those rows into counts, features and an account of
the files, with column expressions only.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areatally.kernels import ship
from areatally.kernels.landed_tables import tables_of
from areatally.operators.catalog import file_digests
from areatally.operators.joins import broadcast_if_small
from areatally.sources import counts as counts_src
from areatally.sources.shapes import features_of_records
from areatally.sources.tables import tasks_for

TABLE_FILES = ["csv", "zip", "xlsx", "xlsm", "geojson", "shp"]
ROWS_SCHEMA = (
    "path string, member string, kind string, row_no int, cells array<string>, shape_type int, "
    "parts array<int>, points array<array<double>>, attrs map<string,string>, feature_id string, "
    "geometry_type string, polygons array<array<array<array<double>>>>, error string")
_POINTS = pa.list_(pa.list_(pa.float64()))
_ARROW = pa.schema([
    ("path", pa.string()), ("member", pa.string()), ("kind", pa.string()), ("row_no", pa.int32()),
    ("cells", pa.list_(pa.string())), ("shape_type", pa.int32()), ("parts", pa.list_(pa.int32())),
    ("points", _POINTS), ("attrs", pa.map_(pa.string(), pa.string())), ("feature_id", pa.string()),
    ("geometry_type", pa.string()), ("polygons", pa.list_(pa.list_(_POINTS))), ("error", pa.string())])
ROWS_AT_ONCE = 2000


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, extension, content, fields in zip(*batch.columns):
            rows = [{"path": path.as_py()} | r
                    for r in tables_of(extension.as_py(), content.as_py(), fields.as_py())]
            for i in range(0, len(rows), ROWS_AT_ONCE):
                yield from pa.Table.from_pylist(rows[i:i + ROWS_AT_ONCE], _ARROW).to_batches()


def decode_downloads(files: DataFrame) -> DataFrame:
    """Rows of every table in the files (``path``, ``content``), by ``ROWS_SCHEMA``.

    ``kind`` is csv, sheet, shapefile or geojson. ``row_no`` counts a table's rows from 0; one more
    row without it stands for the table itself, so empty tables show too. An
    unusable file is one row with ``error``. Files of other types give nothing.
    """
    ship("areatally.kernels.decoders")
    ship("areatally.kernels.landed_tables")
    ship("areatally.sources.downloads")
    extension = F.lower(F.regexp_extract("path", r"\.([^./]+)\z", 1))
    named = files.select("path", extension.alias("extension"), "content",
                         F.regexp_replace("path", r"\.[^./]*\z", "").alias("_stem"))
    fields = (named.where("extension = 'dbf'").groupBy("_stem")
              .agg(F.min_by("content", "path").alias("fields")))
    plain = named.where((F.col("extension") != "shp") & F.col("extension").isin(TABLE_FILES))
    wanted = (plain.withColumn("fields", F.lit(None).cast("binary"))
              .unionByName(named.where("extension = 'shp'").join(fields, "_stem", "left")))
    n = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (wanted.select("path", "extension", "content", "fields").repartition(n, "path")
            .mapInArrow(_decoded, ROWS_SCHEMA))


def account_of_files(rows: DataFrame) -> DataFrame:
    """One row per table with its number of rows, and one per failed file."""
    filled = F.col("cells").isNull() | F.exists("cells", lambda c: F.coalesce(c != "", F.lit(False)))
    counted = F.count(F.when(F.col("row_no").isNotNull() & filled, 1))
    return (rows.groupBy("path", "member", "kind")
            .agg(F.when(F.col("kind").isNotNull(), counted).alias("row_count"))
            .withColumn("status", F.when(F.col("kind").isNull(), "failed").otherwise("ok")))


def count_tables(rows: DataFrame) -> DataFrame:
    """Long monthly counts of each file's count table: its CSV, or its sheet ``Data``.

    The first line is the header. Statewide files have no area column and get
    the area ''. Lines that repeat the header or lack a category or area don't count.
    """
    lines = rows.where("row_no IS NOT NULL AND (kind = 'csv' OR (kind = 'sheet' AND member = 'Data'))").select(
        F.col("path").alias("file_id"), "row_no", "cells")
    headers = lines.where("row_no = 0").select("file_id", F.col("cells").alias("headers"))
    area = F.when(F.array_contains("headers", "Suburb"), "Suburb").when(F.array_contains("headers", "LGA"), "LGA")
    layouts = counts_src.file_layouts(headers.select(
        "file_id", F.col("file_id").alias("source"), F.lit(None).cast("timestamp").alias("released_at"), "headers",
        area.alias("area_header")))
    found = counts_src.count_lines(lines.where("row_no > 0"), layouts, dedupe=False)
    in_area = F.col("area_header").isNull() | ((F.col("area") != "") & (F.col("area") != F.col("area_header")))
    kept = (found.where((F.col("category") != "") & (F.col("category") != counts_src.CATEGORY_HEADER) & in_area)
            .withColumn("area", F.when(F.col("area_header").isNull(), "").otherwise(F.col("area"))))
    years = counts_src.year_sums(counts_src.with_months_text(kept), broadcast_if_small(counts_src.year_columns(layouts)),
                                 tasks_for(lines, counts_src.LINES_A_TASK))
    return counts_src.months_of_years(years.withColumnRenamed("file_id", "path"))


def hotspot_layers(rows: DataFrame) -> DataFrame:
    """Polygon features of every decoded shapefile layer, with the LGA that each names."""
    name = F.when(F.col("member") != "", F.col("member")).otherwise(F.col("path"))
    records = rows.where("kind = 'shapefile' AND row_no IS NOT NULL").select(
        "path", F.regexp_extract(name, r"([^/]*)\.[^./]*\z", 1).alias("layer"), F.col("row_no").cast("long").alias("record_no"),
        "shape_type", "parts", "points", "attrs")
    lga = F.regexp_replace(F.try_element_at("attrs", F.lit("LGA_NAME")), r"^\s+|\s+\z", "")
    return features_of_records(records, ["path", "attrs"]).select(
        "path", "layer", "record_no", "id", "crime_type", "crime_label", "period", lga.alias("lga"), "density",
        "geometry_type", "rings")


def geojson_layers(rows: DataFrame) -> DataFrame:
    """Features of ordinary GeoJSON documents; a polygon is a list of rings."""
    return rows.where("kind = 'geojson' AND row_no IS NOT NULL").select(
        "path", F.col("row_no").alias("feature_no"), F.col("feature_id").alias("id"),
        *(F.try_element_at("attrs", F.lit(c)).alias(c) for c in ("crime_type", "crime_label", "period", "density")),
        "geometry_type", "polygons")


def verify_manifests(files: DataFrame) -> DataFrame:
    """Every line of the stored manifests, with what became of the file it lists:
    ``missing``, ``changed`` (another length or digest) or ``ok``."""
    text = F.regexp_replace(F.decode("content", "UTF-8"), r"^\uFEFF", "")
    lines = (files.where(F.col("path").rlike(r"^downloads/manifests/.*\.tsv\z"))
             .select(F.col("path").alias("manifest"), F.split(text, r"\r?\n").alias("_lines"))
             .select("manifest", F.split(F.element_at("_lines", 1), "\t").alias("_names"),
                     F.explode(F.slice("_lines", 2, F.size("_lines"))).alias("_line"))
             .where("_line <> ''").withColumn("_cells", F.split("_line", "\t")))

    def under(name: str):
        at = F.array_position("_names", name)
        return F.when(at > 0, F.try_element_at("_cells", at.cast("int")))

    listed = lines.select(
        "manifest", *(under(c).alias(c) for c in ("category", "file", "url")), under("bytes").try_cast("long").alias("bytes"),
        under("sha256").alias("sha256"), F.try_to_timestamp(under("downloaded_at")).alias("downloaded_at"),
        F.concat(F.lit("downloads/"), under("category"), F.lit("/"), under("file")).alias("path"))
    landed = file_digests(files).select("path", F.col("bytes").alias("_bytes"), F.col("sha256").alias("_sha256"))
    same = F.col("bytes").eqNullSafe(F.col("_bytes")) & F.coalesce(F.lower("sha256") == F.col("_sha256"), F.lit(True))
    return listed.join(landed, "path", "left").select(
        "manifest", "category", "file", "url", "bytes", "sha256", "downloaded_at",
        F.when(F.col("_bytes").isNull(), "missing").when(same, "ok").otherwise("changed").alias("status"))
