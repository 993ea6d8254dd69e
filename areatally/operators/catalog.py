"""Catalogue and provenance: landed files, manifests, links and tables.

File contents are reduced to their length and SHA-256 right after the scan,
so no shuffle ever moves file bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areatally.functions.text import size_mb

# Column order of the six-column download manifest.
MANIFEST_COLUMNS = ["category", "file", "url", "bytes", "sha256", "downloaded_at"]
# Default pattern of workbook links on the statistics pages.
WORKBOOK_LINK_PATTERN = r'/content/dam/[^" ]+\.xlsx'
DEFAULT_BASE_URL = "https://opendata.crimestats.example"


def file_digests(landed: DataFrame, *others: str) -> DataFrame:
    """path, category (folder above the file), file, bytes, sha256 and the ``others`` of its columns."""
    return landed.select(
        "path",
        F.element_at(F.split("path", "/"), -2).alias("category"),
        F.substring_index("path", "/", -1).alias("file"),
        F.length("content").cast("bigint").alias("bytes"),
        F.sha2("content", 256).alias("sha256"), *others)


def _latest_url(manifest: DataFrame) -> DataFrame:
    """Per (category, file): url of the listing downloaded last (nulls last),
    then the greatest url."""
    key = F.struct(F.col("downloaded_at").isNotNull(), F.col("downloaded_at"), F.col("url"))
    return manifest.groupBy("category", "file").agg(F.max_by("url", key).alias("url"))


def audit_landed_files(landed: DataFrame, manifest: DataFrame) -> DataFrame:
    """A manifest rebuilt from the landed bytes, with the URL each came from."""
    return (file_digests(landed)
            .join(_latest_url(manifest), ["category", "file"], "left")
            .select("path", "category", "file", "url", "bytes", "sha256",
                    F.current_timestamp().alias("audited_at")))


def write_manifest(audit: DataFrame, path: str, keep_existing: bool = False) -> None:
    """Write an audit as the six-column tab-separated manifest with a header.

    If ``path`` exists, that is an error, or with ``keep_existing`` what is there stays.
    """
    (audit.select("category", "file", "url", "bytes", "sha256",
                  F.date_format(F.to_utc_timestamp("audited_at", F.current_timezone()),
                                "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("downloaded_at"))
     .coalesce(1).write.mode("ignore" if keep_existing else "errorifexists")
     .option("sep", "\t").option("header", True).csv(path))


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a six- or four-column manifest; missing columns become null and
    an absent manifest gives an empty table."""
    from areatally.plans import storage

    if not storage.exists(spark, path):
        return spark.createDataFrame([], "category string, file string, url string, "
                                     "bytes bigint, sha256 string, downloaded_at timestamp")
    df = spark.read.option("sep", "\t").option("header", True).csv(path)
    cols = []
    for c in MANIFEST_COLUMNS:
        v = F.col(c) if c in df.columns else F.lit(None)
        if c == "bytes":
            v = v.try_cast("bigint")
        elif c == "downloaded_at":
            v = F.try_to_timestamp(v.cast("string"))
        else:
            v = v.cast("string")
        cols.append(v.alias(c))
    return df.select(*cols)


def reconcile_manifest(manifest: DataFrame, landed: DataFrame) -> DataFrame:
    """Listed-versus-landed check per (category, file).

    status is 'missing' (listed, not landed), 'unlisted' (landed, not
    listed), 'size_mismatch' (a listing's bytes differ) or 'ok'.
    """
    re_landed = r"^raw/([^/]+)/([^/]+)\z"
    landed_keys = (landed.where(F.col("path").rlike(re_landed))
                   .select(F.regexp_extract("path", re_landed, 1).alias("category"),
                           F.regexp_extract("path", re_landed, 2).alias("file"),
                           F.length("content").cast("bigint").alias("actual_bytes")))
    key = F.struct(F.col("downloaded_at").isNotNull(), F.col("downloaded_at"), F.col("bytes"))
    listed = manifest.groupBy("category", "file").agg(
        F.count(F.lit(1)).alias("listings"),
        F.max_by("bytes", key).alias("recorded_bytes"),
        F.min("bytes").alias("_lo"), F.max("bytes").alias("_hi"))
    j = landed_keys.join(listed, ["category", "file"], "full")
    status = (F.when(F.col("actual_bytes").isNull(), F.lit("missing"))
              .when(F.col("listings").isNull(), F.lit("unlisted"))
              .when((F.col("_lo") != F.col("actual_bytes")) | (F.col("_hi") != F.col("actual_bytes")),
                    F.lit("size_mismatch"))
              .otherwise(F.lit("ok")))
    return j.select("category", "file", "actual_bytes", F.col("recorded_bytes").cast("bigint"),
                    F.coalesce("listings", F.lit(0)).cast("bigint").alias("listings"),
                    status.alias("status"))


def duplicate_landed_content(landed: DataFrame) -> DataFrame:
    """Landed files whose bytes equal another landed file's.

    Groups are keyed by (SHA-256, length) and summarised with a map-side
    combined aggregation, so even a group holding most files is never sorted
    in one task; the summary is then joined back to the per-file digests.
    """
    d = file_digests(landed).select("path", "sha256", "bytes")
    groups = (d.groupBy("sha256", "bytes")
              .agg(F.count(F.lit(1)).alias("group_size"), F.min("path").alias("first_path"))
              .where(F.col("group_size") > 1))
    return (d.join(groups, ["sha256", "bytes"])
            .select("path", "sha256", "group_size", "first_path"))


def discover_table_links(pages: DataFrame, pattern: str = WORKBOOK_LINK_PATTERN,
                         base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Distinct workbook links of all pages, unescaped and made absolute."""
    links = (pages.select(F.explode(F.regexp_extract_all("html", F.lit(pattern), 0)).alias("m"))
             .select(F.replace("m", F.lit("&amp;"), F.lit("&")).alias("path"))
             .distinct())
    return links.select("path", F.concat(F.lit(base_url), F.col("path")).alias("url"),
                        F.substring_index("path", "/", -1).alias("file"))


def manifest_report(manifest: DataFrame) -> DataFrame:
    """Every manifest row with its size in MB and the row count of its manifest."""
    per = manifest.groupBy("manifest").agg(F.count(F.lit(1)).alias("file_count"))
    return (manifest.join(per, "manifest")
            .select("manifest", "category", "file", "url", "bytes",
                    size_mb(F.col("bytes")).alias("size_mb"), "sha256", "downloaded_at",
                    "file_count"))


def input_table_catalog(spark: SparkSession, folder: str, tables) -> DataFrame:
    """Rows, top-level columns and stored megabytes of each named table.

    Row counts use Parquet metadata (no column is read); sizes come from a
    ``binaryFile`` listing that never reads file contents.
    """
    root = folder.rstrip("/")
    stats = None
    for name in tables:
        df = spark.read.parquet(f"{root}/{name}.parquet")
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count",
            F.lit(len(df.columns)).cast("int").alias("column_count"))
        stats = one if stats is None else stats.unionByName(one)
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load([f"{root}/{n}.parquet" for n in tables])
             .select("path", "length"))
    sizes = files.select(F.regexp_extract("path", r"/([^/]+)\.parquet(/|\z)", 1).alias("table_name"),
                         "length").groupBy("table_name").agg(F.sum("length").alias("_bytes"))
    n = len(list(tables))
    return (stats.join(sizes, "table_name", "left")
            .select("table_name", F.col("row_count").cast("bigint"), "column_count",
                    size_mb(F.coalesce("_bytes", F.lit(0))).alias("size_mb"),
                    F.lit(n).cast("bigint").alias("table_count")))
