"""Streaming ingest, the dashboard build and its resume, GeoJSON round trip."""

from __future__ import annotations

from pyspark.sql import functions as F

from areatally.plans import build as B
from areatally.plans.queries import area_counts, features
from areatally.sources import geojson
from areatally.sources.tables import RawTables
from areatally.plans.published import published_paths
from areatally.streaming.releases import run_count_stream
from tests.compare import assert_same_rows


def _rows(df):
    return df.collect()


def test_stream_equals_batch_ingest(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    raw = RawTables(spark, folder)
    lines = raw.count_rows
    # Split the lines into several files; some lines land again in a later file.
    src = f"{scratch}/lines"
    parts = lines.withColumn("_p", F.pmod(F.xxhash64("file_id", "row_no"), F.lit(4)))
    for p in range(4):
        parts.where(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(f"{src}/part{p}")
    lines.where(F.col("row_no") % 7 == 0).coalesce(1).write.parquet(f"{src}/part9_copies")
    staged = f"{scratch}/staged"
    sink, ckpt = f"{scratch}/sink", f"{scratch}/ckpt"
    # First run sees two files, then stops; the restart picks up the rest.
    for p in ("part0", "part1"):
        spark.read.parquet(f"{src}/{p}").write.parquet(f"{staged}/{p}")
    run_count_stream(spark, staged, raw.source_files, sink, ckpt, files_per_batch=1)
    for p in ("part2", "part3", "part9_copies"):
        spark.read.parquet(f"{src}/{p}").write.parquet(f"{staged}/{p}")
    got = run_count_stream(spark, staged, raw.source_files, sink, ckpt, files_per_batch=1)
    want = area_counts(spark, folder)
    assert_same_rows(got.select(*want.columns), want.columns, _rows(want))


def test_a_build_can_leave_out_the_monthly_lga_counts(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    meta = B.build_dashboard_outputs(spark, folder, scratch, sources=("suburb",)).collect()[0]
    assert meta.suburb_area_count > 0 and meta.trend_lga_count > 0
    assert (meta.lga_latest_year, meta.lga_area_count) == (None, None)
    build = B.published_build(spark, folder, scratch)
    assert build.committed_path("lga_trends") and not build.committed_path("lga_counts")
    paths = {r.output: r.row_count for r in published_paths(spark, scratch).collect()}
    assert len(paths) == len(B.OUTPUTS) - 3
    assert paths["suburb_counts"] == build.read("suburb_counts").count()


def test_geojson_round_trip(spark, data_root, scratch):
    folder = f"{data_root}/sf0.01"
    feats = features(spark, folder)
    layers = feats.select("layer").distinct().unionByName(
        spark.createDataFrame([("Empty_2025_Q1",)], "layer string"))
    geojson.write_geojson(feats, layers, f"{scratch}/gj")
    back = geojson.read_geojson(spark, f"{scratch}/gj")
    assert_same_rows(back.select(*feats.columns), feats.columns, _rows(feats))
    import json
    import glob
    for path in glob.glob(f"{scratch}/gj/layer=*/*.txt"):
        doc = json.loads(open(path).read())
        assert doc["type"] == "FeatureCollection" and doc["name"] in path
