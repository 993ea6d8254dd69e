"""The dashboard build: raw tables to every stored output, metadata last.

Layout under the output root::

    build=<run_id>/<output>[-<attempt>]/   one folder per output, committed by _SUCCESS
    build=<run_id>/metadata/               one JSON row, written after all others

A build never deletes or rewrites an earlier build: each run writes a new
``build=<run_id>`` folder, and readers take the newest build whose metadata is
committed (:func:`published_build`). Publishing is therefore atomic per build,
and a rerun replaces the published outputs without appending to them.

Facts are written once and every later output is derived from the written
table, which cuts lineage and lets a lost executor recompute from storage.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from areatally.operators import league, rollups, spatial, trends
from areatally.plans import storage
from areatally.sources import counts as counts_src
from areatally.sources import geojson
from areatally.sources import shapes as shapes_src
from areatally.sources import trends as trends_src
from areatally.sources.tables import RawTables, tasks_if_many, write_table

AREA_SOURCES = ("suburb", "lga")
# Outputs in the order a build writes them; metadata is always last.
OUTPUTS = (
    "suburb_counts", "suburb_yearly", "suburb_index",
    "lga_counts", "lga_yearly", "lga_index",
    "lga_trends", "state_monthly", "features", "hotspots", "layer_summary",
)
# Partition columns of the stored tables.
PARTITIONS = {
    "suburb_counts": ["year"], "lga_counts": ["year"],
    "suburb_yearly": ["year"], "lga_yearly": ["year"],
    "features": ["layer"],
}
# Tables that views read for one area at a time.
CLUSTERS = dict.fromkeys(("suburb_counts", "lga_counts", "suburb_yearly", "lga_yearly"), ("area",))
METADATA_COLUMNS = [
    "suburb_latest_year", "suburb_month_min", "suburb_month_max", "suburb_area_count",
    "suburb_category_count", "lga_latest_year", "lga_month_min", "lga_month_max",
    "lga_area_count", "lga_category_count", "trend_lga_count", "trend_offence_type_count",
    "state_category_count", "layer_count", "feature_count", "built_at",
]


def new_run_id() -> str:
    """Sortable, unique build id: UTC time then a random suffix."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{now}-{uuid.uuid4().hex[:8]}"


@dataclass
class Build:
    """One build folder and the outputs committed in it so far."""

    spark: SparkSession
    raw_folder: str
    root: str
    run_id: str
    sources: tuple[str, ...] = AREA_SOURCES  # whose monthly counts it holds

    @property
    def outputs(self) -> list[str]:
        """The outputs of this build, in the order in which it writes them."""
        left_out = tuple(f"{s}_{table}" for s in AREA_SOURCES if s not in self.sources
                         for table in ("counts", "yearly", "index"))
        return [name for name in OUTPUTS if name not in left_out]

    @property
    def folder(self) -> str:
        return f"{self.root.rstrip('/')}/build={self.run_id}"

    def committed_path(self, name: str) -> str | None:
        """The committed folder of output ``name``: first attempt or a retry."""
        for d in storage.list_dirs(self.spark, self.folder):
            if (d == name or d.startswith(name + "-")) and \
                    storage.is_committed(self.spark, f"{self.folder}/{d}"):
                return f"{self.folder}/{d}"
        return None

    def fresh_path(self, name: str) -> str:
        """Where to write ``name`` now: its own folder, or a new attempt
        folder when an earlier attempt left files behind."""
        first = f"{self.folder}/{name}"
        if not storage.exists(self.spark, first):
            return first
        return f"{first}-{uuid.uuid4().hex[:8]}"

    def read(self, name: str) -> DataFrame:
        path = self.committed_path(name)
        if path is None:
            raise FileNotFoundError(f"output {name} is not committed in {self.folder}")
        if name == "hotspots":
            return geojson.read_geojson(self.spark, path)
        return self.spark.read.parquet(path)


# ------------------------------------------------------------------ outputs

def _compute(build: Build, name: str):
    """The DataFrame of one output, reading earlier outputs from storage."""
    raw = RawTables(build.spark, build.raw_folder)
    if name.endswith("_counts"):
        source = name.split("_")[0]
        years = counts_src.counts_for(
            counts_src.file_year_counts(raw.source_files, raw.count_rows, [source], latest_only=True), source)
        ranged = counts_src.ranged_by_area(years.drop("file_id", "released_at"), raw.count_rows)
        return counts_src.months_of_years(ranged).withColumn("year", F.year("month"))
    if name.endswith("_yearly"):
        source = name.split("_")[0]
        return rollups.yearly_by_category(build.read(f"{source}_counts").drop("year"))
    if name.endswith("_index"):
        source = name.split("_")[0]
        return league.area_index(build.read(f"{source}_yearly"))
    if name == "lga_trends":
        return trends_src.ingest_lga_trends(raw.source_files, raw.trend_cells)
    if name == "state_monthly":
        return counts_src.ingest_statewide_monthly(raw.source_files, raw.count_rows)
    if name == "features":
        return shapes_src.hotspot_features(raw.hotspot_shapes)
    if name == "layer_summary":
        hotspots = build.committed_path("hotspots") or f"{build.folder}/hotspots"
        return spatial.layer_summary(spatial.layer_catalog(raw.hotspot_members),
                                     raw.hotspot_shapes, build.read("features"), hotspots)
    raise KeyError(name)


def _layers(build: Build) -> DataFrame:
    raw = RawTables(build.spark, build.raw_folder)
    return (spatial.layer_catalog(raw.hotspot_members).select("layer")
            .unionByName(raw.hotspot_shapes.select("layer")).distinct())


def write_output(build: Build, name: str) -> int:
    """Write one output into a fresh folder and return its row count."""
    path, raw = build.fresh_path(name), RawTables(build.spark, build.raw_folder)
    if name == "hotspots":
        geojson.write_geojson(build.read("features"), _layers(build), path)
        return build.read("hotspots").count()
    return write_table(_compute(build, name), path, PARTITIONS.get(name, ()), mode="errorifexists",
                       cluster_by=CLUSTERS.get(name, ()),
                       tasks=tasks_if_many(raw.count_rows, counts_src.LINES_A_TASK) if name in CLUSTERS else (),
                       is_dealt=name.endswith("_counts"))


def output_rows(build: Build, name: str) -> int:
    return build.read(name).count()


# ----------------------------------------------------------------- metadata

def _metadata(build: Build) -> DataFrame:
    """One row of summaries over the committed outputs, built as scalar
    subqueries over small aggregates. Those of a source that was left out are null."""
    spark = build.spark
    cols = []
    for source in build.sources:
        s = rollups.dataset_summary(build.read(f"{source}_counts").drop("year"))
        row = s.select(F.struct(*s.columns)).scalar()
        for c in ["latest_year", "month_min", "month_max", "area_count", "category_count"]:
            cols.append(row.getField(c).alias(f"{source}_{c}"))
    ts = trends.trend_summary(build.read("lga_trends")).select(
        F.struct("lga_count", "offence_type_count")).scalar()
    cols += [ts.getField("lga_count").alias("trend_lga_count"),
             ts.getField("offence_type_count").alias("trend_offence_type_count")]
    cols.append(build.read("state_monthly").select(F.countDistinct("category")).scalar()
                .alias("state_category_count"))
    lt = spatial.layer_totals(build.read("layer_summary")).select(
        F.struct("layer_count", "feature_count")).scalar()
    cols += [lt.getField("layer_count").alias("layer_count"),
             lt.getField("feature_count").alias("feature_count")]
    cols += [F.lit(None).alias(c) for c in METADATA_COLUMNS
             for s in AREA_SOURCES if s not in build.sources and c.startswith(f"{s}_")]
    outputs = F.create_map(*[x for name in build.outputs
                             for x in (F.lit(name), F.lit(build.committed_path(name)))])
    return spark.range(1).select(*cols, F.current_timestamp().alias("built_at"),
                                 F.lit(build.run_id).alias("run_id"), outputs.alias("outputs"))


def write_metadata(build: Build) -> DataFrame:
    """Write the metadata row last; it publishes the build."""
    missing = [n for n in build.outputs if build.committed_path(n) is None]
    if missing:
        raise RuntimeError(f"cannot publish build {build.run_id}: missing {missing}")
    path = build.fresh_path("metadata")
    _metadata(build).coalesce(1).write.mode("errorifexists").json(path)
    return read_metadata(build.spark, path)


METADATA_SCHEMA = T.StructType([
    *[T.StructField(c, t) for c, t in [
        ("suburb_latest_year", T.IntegerType()), ("suburb_month_min", T.DateType()),
        ("suburb_month_max", T.DateType()), ("suburb_area_count", T.LongType()),
        ("suburb_category_count", T.LongType()), ("lga_latest_year", T.IntegerType()),
        ("lga_month_min", T.DateType()), ("lga_month_max", T.DateType()),
        ("lga_area_count", T.LongType()), ("lga_category_count", T.LongType()),
        ("trend_lga_count", T.LongType()), ("trend_offence_type_count", T.LongType()),
        ("state_category_count", T.LongType()), ("layer_count", T.LongType()),
        ("feature_count", T.LongType()), ("built_at", T.TimestampType())]],
    T.StructField("run_id", T.StringType()),
    T.StructField("outputs", T.MapType(T.StringType(), T.StringType())),
])


def read_metadata(spark: SparkSession, path: str) -> DataFrame:
    """The stored metadata row, typed, with its published columns."""
    return spark.read.schema(METADATA_SCHEMA).json(path).select(*METADATA_COLUMNS)


# ------------------------------------------------------------------- entry

def build_dashboard_outputs(spark: SparkSession, raw_folder: str, root: str,
                            run_id: str | None = None, sources: tuple[str, ...] = AREA_SOURCES) -> DataFrame:
    """Run the whole build into a new build folder and return its metadata.

    ``sources`` names the area sources whose monthly counts are built; without ``lga`` a build
    needs no monthly LGA file.
    """
    build = Build(spark, raw_folder, root, run_id or new_run_id(), sources)
    for name in build.outputs:
        write_output(build, name)
    return write_metadata(build)


def published_build(spark: SparkSession, raw_folder: str, root: str) -> Build | None:
    """The newest build whose metadata is committed, or None."""
    for d in reversed(storage.list_dirs(spark, root)):
        if d.startswith("build="):
            b = Build(spark, raw_folder, root, d[len("build="):])
            if b.committed_path("metadata"):
                return b
    return None


def resume_interrupted_build(spark: SparkSession, raw_folder: str, root: str,
                             sources: tuple[str, ...] = AREA_SOURCES) -> DataFrame:
    """Finish the newest unpublished build, rebuilding only what is missing.

    Outputs with a committed folder are kept; a missing or half-written one is
    written again into a fresh attempt folder (nothing is deleted). The
    metadata is written once every output is committed. Returns one row per
    output with its row count. Without an unpublished build, a new build runs.
    """
    builds = [d for d in storage.list_dirs(spark, root) if d.startswith("build=")]
    build = None
    if builds:
        last = Build(spark, raw_folder, root, builds[-1][len("build="):], sources)
        if last.committed_path("metadata") is None:
            build = last
    if build is None:
        build = Build(spark, raw_folder, root, new_run_id(), sources)
    rows = []
    for name in build.outputs:
        if build.committed_path(name) is None:
            count = write_output(build, name)
        else:
            count = output_rows(build, name)
        if name != "hotspots":  # GeoJSON files, not a table
            rows.append((name, count))
    if build.committed_path("metadata") is None:
        write_metadata(build)
    rows.append(("metadata", 1))
    return spark.createDataFrame(rows, "output string, rows bigint")
