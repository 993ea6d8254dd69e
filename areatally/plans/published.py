"""What a build publishes, for its readers: paths, a catalogue and one metadata document."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areatally.operators import catalog, league, rollups, spatial, trends
from areatally.plans import build as B
from areatally.plans import queries as Q
from areatally.session import scratch_path
from areatally.sources import counts as counts_src
from areatally.sources import geojson
from areatally.sources.tables import RawTables, table_path, tasks_for, write_table

# Names under which readers know the outputs that a build stores under other names.
READER_NAMES = {"lga_trends": "trends", "state_monthly": "statewide", "hotspots": "geojson"}
RAW_MANIFEST = "raw/download_manifest.tsv"
PUBLISHER = "Published incident statistics"


def published_paths(spark: SparkSession, root: str) -> DataFrame:
    """Each output of the latest finished build under ``root``: ``output``, ``path``, ``row_count``.

    The paths come from the build's metadata row alone, so unfinished builds, which have
    none, and half-written attempts never show.
    """
    rows = spark.read.schema(B.METADATA_SCHEMA).json(f"{root.rstrip('/')}/build=*/metadata*")
    latest = rows.agg(F.max_by("outputs", F.struct("built_at", "run_id")).alias("outputs"))
    found = latest.select(F.explode("outputs").alias("output", "path")).collect()  # one row an output

    def counted(output: str, path: str) -> DataFrame:
        stored = geojson.read_geojson(spark, path) if output == "hotspots" else spark.read.parquet(path)
        return stored.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(READER_NAMES.get(output, output)).alias("output"), F.lit(path).alias("path"), "row_count")

    return reduce(DataFrame.unionByName, (counted(r.output, r.path) for r in found))


def build_dashboard_outputs_paths_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build everything, then find the outputs as a reader does."""
    root = scratch_path(spark, "dashboard")
    B.build_dashboard_outputs(spark, folder, root)
    return published_paths(spark, root)


def build_output_catalog_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store every table that the dashboard publishes and catalogue them as stored."""
    root, raw = scratch_path(spark, "catalogued"), RawTables(spark, folder)
    tables = {}
    for source in B.AREA_SOURCES:
        counts = Q.publish(Q.source_counts(spark, folder, source), f"{source}_counts")
        # An area and category's months together, in tasks of bounded size.
        dealt = counts.repartition(tasks_for(raw.count_rows, counts_src.LINES_A_TASK), "area", "category")
        yearly = Q.publish(rollups.yearly_by_category(dealt), f"{source}_yearly")
        months = [r.month for r in counts_src.layout_months(raw.source_files, [source]).distinct().sort("month").collect()]
        tables |= {f"{source}_category_wide": rollups.export_area_category_wide(dealt, months),
                   f"{source}_monthly_by_category": rollups.monthly_by_category(counts),
                   f"{source}_yearly_by_category": yearly, f"{source}_index": league.area_index(yearly)}
    tables |= {"lga_trends": Q.ingest_lga_trends_job(spark, folder),
               "state_monthly_by_category": Q.statewide_counts(spark, folder),
               "hotspot_layers": Q.layer_summary_job(spark, folder)}
    for name, table in tables.items():
        write_table(table, table_path(root, name), mode="errorifexists")
    return catalog.input_table_catalog(spark, root, list(tables)).drop("table_count")


def metadata_document(spark: SparkSession, folder: str, publisher: str = PUBLISHER) -> DataFrame:
    """The metadata of the dashboard's data as one row."""
    def summary(source: str):
        s = rollups.dataset_summary(Q.source_counts(spark, folder, source))
        return s.select(F.struct(
            "latest_year", *(F.date_format(c, "yyyy-MM").alias(c) for c in ("month_min", "month_max")),
            "area_count", "category_count")).scalar()

    def row(df: DataFrame):
        return df.select(F.struct(*df.columns)).scalar()

    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    state = Q.statewide_counts(spark, folder).agg(F.countDistinct("category").alias("category_count"))
    return spark.range(1).select(
        F.lit(publisher).alias("source"), F.lit(RAW_MANIFEST).alias("raw_manifest"), now.alias("built_at"),
        summary("suburb").alias("suburb"), summary("lga").alias("lga_monthly"),
        row(trends.trend_summary(Q.ingest_lga_trends_job(spark, folder))).alias("lga_trends"), row(state).alias("state"),
        row(spatial.layer_totals(Q.layer_summary_job(spark, folder))).alias("hotspots"))


def build_metadata_document_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the metadata as one JSON document and read it back."""
    document, path = metadata_document(spark, folder), scratch_path(spark, "metadata-document")
    document.coalesce(1).write.json(path)
    return spark.read.schema(document.schema).json(path)
