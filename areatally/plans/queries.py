"""Runnable jobs: each takes a session and an input folder of raw tables.

Every job reads the raw tables through :class:`RawTables`, so its work grows
with them, and returns a lazy DataFrame. Parameters have the defaults the
dashboard uses; pass others through the operator functions directly.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areatally.operators import (
    approx,
    area_months,
    catalog,
    drilldown,
    league,
    map_tiles,
    releases,
    rollups,
    spatial,
    statewide,
    trends,
    validation,
)
from areatally.session import scratch_path
from areatally.sources import counts as counts_src
from areatally.sources import geojson
from areatally.sources import shapes as shapes_src
from areatally.sources import trends as trends_src
from areatally.sources.tables import RAW_TABLES, RawTables, table_path, write_table

DEFAULT_SOURCE = "suburb"
log = logging.getLogger(__name__)


def publish(df: DataFrame, name: str, partition_by: tuple = (), is_dealt: bool = False) -> DataFrame:
    """Write ``df`` as a table in a fresh folder under the checkpoint root,
    log the rows written, and return the stored table (same columns).

    Jobs whose result is a stored table of the dashboard end with this step,
    so what they return is what was written.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    rows = write_table(df, path, partition_by, mode="errorifexists", is_dealt=is_dealt)
    log.info("wrote %d rows of %s to %s", rows, name, path)
    # The written schema, so partition columns keep their types.
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


# ---------------------------------------------------------------- counts

def area_counts(spark: SparkSession, folder: str) -> DataFrame:
    raw = RawTables(spark, folder)
    return counts_src.ingest_area_counts(raw.source_files, raw.count_rows)


def source_counts(spark: SparkSession, folder: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Long counts of one area source: area, category, month, incidents."""
    raw = RawTables(spark, folder)
    return counts_src.counts_for(
        counts_src.ingest_area_counts(raw.source_files, raw.count_rows, [source]), source)


def source_yearly(spark: SparkSession, folder: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Yearly facts of one area source: area, category, year, incidents."""
    raw = RawTables(spark, folder)
    return counts_src.counts_for(
        counts_src.ingest_area_yearly(raw.source_files, raw.count_rows, [source]), source)


def statewide_counts(spark: SparkSession, folder: str) -> DataFrame:
    raw = RawTables(spark, folder)
    return counts_src.ingest_statewide_monthly(raw.source_files, raw.count_rows)


def suburb_latest_year(spark: SparkSession, folder: str):
    """Scalar subquery: latest year of the suburb counts (dashboard default),
    read from the header layout of the latest suburb file."""
    return source_latest_year(spark, folder, "suburb")


def source_latest_year(spark: SparkSession, folder: str, source: str):
    return counts_src.latest_year(RawTables(spark, folder).source_files, [source])


def source_has_year(spark: SparkSession, folder: str, source: str, year):
    return counts_src.has_year(RawTables(spark, folder).source_files, [source], year)


def source_index(spark: SparkSession, folder: str, source: str = DEFAULT_SOURCE,
                 year=None) -> DataFrame:
    y = source_latest_year(spark, folder, source) if year is None else F.lit(year)
    return league.area_index(source_yearly(spark, folder, source), y,
                             source_has_year(spark, folder, source, y - 1))


def ingest_area_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Long counts of both area sources, stored partitioned by year."""
    raw = RawTables(spark, folder)
    years = counts_src.file_year_counts(raw.source_files, raw.count_rows, latest_only=True).drop("file_id", "released_at")
    counts = counts_src.months_of_years(counts_src.dealt_by_year(years, raw.count_rows))
    stored = publish(counts.withColumn("year", F.year("month")), "counts", ("year",), is_dealt=True)
    return stored.select(*counts.columns)


def ingest_statewide_monthly_job(spark: SparkSession, folder: str) -> DataFrame:
    return publish(statewide_counts(spark, folder), "state_monthly")


def yearly_by_category_job(spark: SparkSession, folder: str) -> DataFrame:
    return publish(source_yearly(spark, folder), "suburb_yearly", ("year",))


def monthly_by_category_job(spark: SparkSession, folder: str) -> DataFrame:
    return publish(rollups.monthly_by_category(source_counts(spark, folder)),
                   "suburb_monthly_by_category")


def area_year_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    y = source_latest_year(spark, folder, DEFAULT_SOURCE)
    return rollups.area_year_totals(source_counts(spark, folder), y,
                                    source_has_year(spark, folder, DEFAULT_SOURCE, y - 1))


def area_index_job(spark: SparkSession, folder: str) -> DataFrame:
    return publish(source_index(spark, folder), "suburb_index")


def dataset_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.dataset_summary(source_counts(spark, folder))


def top_areas_job(spark: SparkSession, folder: str) -> DataFrame:
    return league.leading_areas(source_yearly(spark, folder), suburb_latest_year(spark, folder), 15)


def area_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """The headline of the area with most incidents in the latest year."""
    y = source_latest_year(spark, folder, DEFAULT_SOURCE)
    return league.area_profile(source_yearly(spark, folder), _area_param(spark, folder), y,
                               source_has_year(spark, folder, DEFAULT_SOURCE, y - 1))


def area_options_job(spark: SparkSession, folder: str) -> DataFrame:
    return league.area_options(source_index(spark, folder), 250)


def yoy_area_league_job(spark: SparkSession, folder: str) -> DataFrame:
    return league.yoy_area_league(source_yearly(spark, folder))


def rank_movers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rank changes between the latest two years; only those are ranked."""
    latest = suburb_latest_year(spark, folder)
    two_years = source_yearly(spark, folder).where(F.col("year") >= latest - 1)
    return league.rank_movers(league.yoy_area_league(two_years), latest)


def area_category_movers_job(spark: SparkSession, folder: str) -> DataFrame:
    return league.area_category_movers(source_yearly(spark, folder), None, 100)


def format_index_display_job(spark: SparkSession, folder: str) -> DataFrame:
    return league.format_index_display(source_index(spark, folder))


def category_share_by_area_job(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.category_share_by_area(source_yearly(spark, folder))


def category_concentration_job(spark: SparkSession, folder: str) -> DataFrame:
    """How concentrated each suburb's yearly incidents are in one category."""
    return rollups.category_concentration(source_yearly(spark, folder))


def rolling_12_month_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.rolling_12_month_totals(source_counts(spark, folder))


# ------------------------------------------------------------ drill-downs

def _area_param(spark, folder, source=DEFAULT_SOURCE):
    leader = league.index_leader(source_yearly(spark, folder, source), source_latest_year(spark, folder, source))
    return leader.select("area").scalar()


def area_annual_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return drilldown.area_annual_trend(source_yearly(spark, folder), _area_param(spark, folder),
                                       None, 2016, suburb_latest_year(spark, folder))


def compare_areas_job(spark: SparkSession, folder: str) -> DataFrame:
    yearly = source_yearly(spark, folder)
    # The four best-ranked areas: at most four rows to broadcast.
    chosen = league.leading_areas(yearly, suburb_latest_year(spark, folder), 4).select("area")
    return drilldown.compare_areas(yearly.join(F.broadcast(chosen), "area", "left_semi"),
                                   None, None, 2016, suburb_latest_year(spark, folder))


def area_monthly_detail_job(spark: SparkSession, folder: str) -> DataFrame:
    return drilldown.area_monthly_detail(source_counts(spark, folder),
                                         _area_param(spark, folder), None, 2016,
                                         suburb_latest_year(spark, folder))


def area_series_job(spark: SparkSession, folder: str) -> DataFrame:
    return drilldown.area_series(source_counts(spark, folder), _area_param(spark, folder))


def area_categories_job(spark: SparkSession, folder: str) -> DataFrame:
    return drilldown.area_categories(source_yearly(spark, folder), _area_param(spark, folder))


def _statewide_totals(spark: SparkSession, folder: str) -> DataFrame:
    return statewide.category_totals(statewide_counts(spark, folder),
                                     suburb_latest_year(spark, folder))


def preferred_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The statewide top five of the latest year, as (category, pref)."""
    return (statewide.top_categories(_statewide_totals(spark, folder), 5)
            .select("category", F.col("rank").alias("pref")))


def default_categories_job(spark: SparkSession, folder: str) -> DataFrame:
    cats = drilldown.area_categories(source_yearly(spark, folder), _area_param(spark, folder))
    return drilldown.default_categories(cats, preferred_categories(spark, folder), 4)


def intensity_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    latest = suburb_latest_year(spark, folder)
    return drilldown.intensity_matrix(source_yearly(spark, folder), _area_param(spark, folder),
                                      2016, latest, latest)


# -------------------------------------------------------------- statewide

def category_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    return _statewide_totals(spark, folder)


def top_categories_job(spark: SparkSession, folder: str) -> DataFrame:
    return statewide.top_categories(_statewide_totals(spark, folder), 5)


def headline_kpis_job(spark: SparkSession, folder: str) -> DataFrame:
    """The overview headline. The suburb yearly table and the statewide counts
    feed several figures each, so both are written once to the checkpoint
    folder and every figure reads the written tables."""
    from areatally.operators.ranking import materialize

    yearly = materialize(source_yearly(spark, folder, "suburb"), "kpi-yearly")
    state = materialize(statewide_counts(spark, folder), "kpi-state")
    y = suburb_latest_year(spark, folder)
    leader = league.index_leader(yearly, y)
    summary = yearly.agg(F.max("year").alias("latest_year"),
                         F.countDistinct("area").alias("area_count"),
                         F.countDistinct("category").alias("category_count"))
    return statewide.headline_kpis(state, statewide.category_totals(state, y), leader, summary)


def monthly_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    top5 = statewide.top_categories(_statewide_totals(spark, folder), 5)
    return statewide.monthly_trend(statewide_counts(spark, folder), None, top5, 2016,
                                   suburb_latest_year(spark, folder))


def seasonality_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    return statewide.seasonality_matrix(statewide_counts(spark, folder), 2016,
                                        suburb_latest_year(spark, folder))


def state_area_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = RawTables(spark, folder)
    return statewide.state_area_reconciliation(
        statewide_counts(spark, folder),
        counts_src.ingest_area_yearly(raw.source_files, raw.count_rows))


def forecast_state_monthly_job(spark: SparkSession, folder: str) -> DataFrame:
    return statewide.forecast_state_monthly(statewide_counts(spark, folder), 12)


# ------------------------------------------------------------------ trends

def lga_trends(spark: SparkSession, folder: str) -> DataFrame:
    raw = RawTables(spark, folder)
    return trends_src.ingest_lga_trends(raw.source_files, raw.trend_cells)


def ingest_lga_trends_job(spark: SparkSession, folder: str) -> DataFrame:
    return publish(lga_trends(spark, folder), "lga_trends")


def trend_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return trends.trend_summary(lga_trends(spark, folder))


def default_offence_type_job(spark: SparkSession, folder: str) -> DataFrame:
    return trends.default_offence_type(lga_trends(spark, folder))


def rank_lgas_by_metric_job(spark: SparkSession, folder: str) -> DataFrame:
    return trends.rank_lgas_by_metric(lga_trends(spark, folder), None, "rate", 25)


def rate_vs_volume_job(spark: SparkSession, folder: str) -> DataFrame:
    return trends.rate_vs_volume(lga_trends(spark, folder))


def compare_trend_years_job(spark: SparkSession, folder: str) -> DataFrame:
    return trends.compare_trend_years(lga_trends(spark, folder))


def trends_long_job(spark: SparkSession, folder: str) -> DataFrame:
    return trends.trends_long(lga_trends(spark, folder))


def lga_options_job(spark: SparkSession, folder: str) -> DataFrame:
    return trends.lga_options(lga_trends(spark, folder))


def validate_trend_cells_job(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged trend lines, written to a quarantine table."""
    raw = RawTables(spark, folder)
    return publish(trends_src.validate_trend_cells(raw.source_files, raw.trend_cells),
                   "trend_quarantine")


# ---------------------------------------------------------------- releases

def _all_file_counts(spark: SparkSession, folder: str):
    raw = RawTables(spark, folder)
    layouts = counts_src.file_layouts(raw.source_files, counts_src.AREA_SOURCES)
    fc = counts_src.file_counts(raw.source_files, raw.count_rows, counts_src.AREA_SOURCES)
    return fc, layouts


def merge_release_into_counts_job(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Merge the releases of every area source into the stored counts in ``store``.

    Releases that the store already has are not read again. Without ``store`` a new
    one is made in the checkpoint folder.
    """
    from areatally.plans import counts_store

    raw = RawTables(spark, folder)
    return counts_store.merge_new_releases(spark, store or scratch_path(spark, "counts-store"),
                                           raw.source_files, raw.count_rows)


def release_revisions_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = RawTables(spark, folder)
    return releases.year_revisions(counts_src.file_year_counts(raw.source_files, raw.count_rows),
                                   counts_src.file_layouts(raw.source_files, counts_src.AREA_SOURCES))


def union_release_periods_job(spark: SparkSession, folder: str) -> DataFrame:
    fc, layouts = _all_file_counts(spark, folder)
    return releases.union_release_periods(fc, layouts)


def validate_count_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged count lines, written with their cells to a quarantine table.

    Flagging never changes the counts: ingest reads every line by the same
    rules whether or not it is quarantined.
    """
    raw = RawTables(spark, folder)
    layouts = counts_src.file_layouts(raw.source_files)
    quarantine = publish(validation.validate_count_rows(raw.count_rows, layouts),
                         "count_quarantine")
    return quarantine.drop("cells")


def month_header_map_job(spark: SparkSession, folder: str) -> DataFrame:
    return counts_src.header_month_map(RawTables(spark, folder).source_files)


# ----------------------------------------------------------------- spatial

def features(spark: SparkSession, folder: str, keep_attrs: bool = False) -> DataFrame:
    return shapes_src.hotspot_features(RawTables(spark, folder).hotspot_shapes, keep_attrs)


def ingest_hotspot_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """Features stored partitioned by layer, one GeoJSON collection per layer
    and the layer summary, all written; returns the stored features."""
    raw = RawTables(spark, folder)
    feats = features(spark, folder)
    stored = publish(feats, "features", ("layer",))
    root = scratch_path(spark, "hotspots")
    catalog_layers = spatial.layer_catalog(raw.hotspot_members)
    layers = (catalog_layers.select("layer").unionByName(raw.hotspot_shapes.select("layer"))
              .distinct())
    geojson.write_geojson(stored, layers, root)
    publish(spatial.layer_summary(catalog_layers, raw.hotspot_shapes, stored, root),
            "layer_summary")
    return stored


def split_rings_job(spark: SparkSession, folder: str) -> DataFrame:
    return shapes_src.split_rings(RawTables(spark, folder).hotspot_shapes)


def explode_vertices_job(spark: SparkSession, folder: str) -> DataFrame:
    return spatial.explode_vertices(features(spark, folder))


def layer_bounds_job(spark: SparkSession, folder: str) -> DataFrame:
    return spatial.layer_bounds(features(spark, folder))


def density_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    return spatial.density_mix(features(spark, folder))


def feature_attributes_job(spark: SparkSession, folder: str) -> DataFrame:
    return spatial.feature_attributes(features(spark, folder, keep_attrs=True))


def hotspot_lga_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    return spatial.hotspot_lga_mix(
        spatial.feature_attributes(features(spark, folder, keep_attrs=True)))


def layer_catalog_job(spark: SparkSession, folder: str) -> DataFrame:
    return spatial.layer_catalog(RawTables(spark, folder).hotspot_members)


def _layer_summary(spark: SparkSession, folder: str, geojson_root: str) -> DataFrame:
    raw = RawTables(spark, folder)
    return spatial.layer_summary(spatial.layer_catalog(raw.hotspot_members), raw.hotspot_shapes,
                                 features(spark, folder), geojson_root)


def layer_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return publish(_layer_summary(spark, folder, "hotspots"), "layer_summary")


def layer_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    return spatial.layer_totals(_layer_summary(spark, folder, "hotspots"))


def select_layer_job(spark: SparkSession, folder: str) -> DataFrame:
    summary = _layer_summary(spark, folder, "hotspots")
    return spatial.select_layer(summary, label=summary.select(F.min("crime_label")).scalar())


def geojson_round_trip_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = RawTables(spark, folder)
    feats = features(spark, folder)
    layers = spatial.layer_catalog(raw.hotspot_members).select("layer") \
        .unionByName(raw.hotspot_shapes.select("layer")).distinct()
    root = scratch_path(spark, "geojson")
    geojson.write_geojson(feats, layers, root)
    return geojson.read_geojson(spark, root)


# --------------------------------------------------------------- catalogue

def audit_landed_files_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = RawTables(spark, folder)
    # Every scan task hashes its own files; the manifest and the result share the stored rows.
    audit = publish(catalog.audit_landed_files(raw.landed_files, raw.manifest_rows), "landed-audit")
    catalog.write_manifest(audit, scratch_path(spark, "audit-manifest"))
    return audit


def discover_table_links_job(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.discover_table_links(RawTables(spark, folder).site_pages)


def manifest_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.manifest_report(RawTables(spark, folder).manifest_rows)


def reconcile_manifest_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = RawTables(spark, folder)
    return catalog.reconcile_manifest(raw.manifest_rows, raw.landed_files)


def duplicate_landed_content_job(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.duplicate_landed_content(RawTables(spark, folder).landed_files)


def input_table_catalog_job(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.input_table_catalog(spark, folder, RAW_TABLES)


# ------------------------------------------------------- exports, sketches

def export_area_category_wide_job(spark: SparkSession, folder: str) -> DataFrame:
    """Suburb counts as published: one column per month header of the file.

    The month list comes from the header layout of the file (a few hundred
    dates of metadata), so the pivot needs no extra pass over the counts.
    """
    raw = RawTables(spark, folder)
    layout = (counts_src.file_layouts(raw.source_files, [DEFAULT_SOURCE])
              .where(F.col("release_no") == 1))
    months = sorted({m for r in layout.select(F.explode("months").alias("m")).collect()
                     for m in [r["m"]]})
    return rollups.export_area_category_wide(source_counts(spark, folder), months)


def approx_active_areas_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx.active_areas(source_yearly(spark, folder))


def approx_area_total_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx.area_total_quantiles(source_yearly(spark, folder))


# ------------------------------------------------------------------ build

def build_dashboard_outputs_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Run the whole build. In a lasting ``root`` it replaces the last build for readers;
    without one it goes to a new folder under the checkpoint root."""
    from areatally.plans.build import build_dashboard_outputs

    return build_dashboard_outputs(spark, folder, root or scratch_path(spark, "dashboard"))


def stream_count_releases_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the count lines through the streaming ingest and return the
    counts it keeps current."""
    from areatally.streaming.releases import run_count_stream

    run = scratch_path(spark, "count-stream")
    raw = RawTables(spark, folder)
    return run_count_stream(spark, table_path(folder, "count_rows"), raw.source_files,
                            f"{run}/sink", f"{run}/checkpoint")


def hotspot_overlap_components_job(spark: SparkSession, folder: str) -> DataFrame:
    from areatally.operators.components import overlap_components

    return overlap_components(features(spark, folder))


# ------------------------------------------------- views beyond the dashboard

def release_area_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = RawTables(spark, folder)
    layouts = counts_src.file_layouts(raw.source_files, counts_src.AREA_SOURCES)
    lines = counts_src.keep_data_lines(counts_src.count_lines(raw.count_rows, layouts))
    return releases.release_area_changes(lines, layouts)


def hotspot_period_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return spatial.hotspot_period_trend(_layer_summary(spark, folder, "hotspots"))


def category_change_league_job(spark: SparkSession, folder: str) -> DataFrame:
    return statewide.category_change_league(statewide_counts(spark, folder),
                                            suburb_latest_year(spark, folder))


def area_series_all_areas_job(spark: SparkSession, folder: str) -> DataFrame:
    return area_months.area_series_all_areas(area_counts(spark, folder))


def unusual_area_months_job(spark: SparkSession, folder: str) -> DataFrame:
    return area_months.unusual_area_months(area_counts(spark, folder))


def label_area_trends_job(spark: SparkSession, folder: str) -> DataFrame:
    months = counts_src.layout_months(RawTables(spark, folder).source_files, counts_src.AREA_SOURCES)
    return area_months.label_area_trends(area_counts(spark, folder), months)


def reconcile_lga_trends_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = RawTables(spark, folder)
    return trends.reconcile_trends(trends_long_job(spark, folder), raw.source_files, raw.count_rows)


def hotspot_map_tiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store all features by map tile and count each stored tile's."""
    path = scratch_path(spark, "map-tiles")
    map_tiles.store_tiles(map_tiles.map_tiles(shapes_src.hotspot_features(RawTables(spark, folder).hotspot_shapes)), path)
    return map_tiles.tile_counts(spark.read.parquet(path))
