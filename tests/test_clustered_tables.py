"""Stored tables that are read for one area or one map window at a time."""

from __future__ import annotations

import re
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from areatally.operators import map_tiles
from areatally.operators.drilldown import slice_counts
from areatally.plans import build as B
from areatally.sources import counts
from areatally.sources.shapes import hotspot_features
from areatally.sources.tables import tasks_if_many, write_table
from tests.builders import COUNT_ROWS_SCHEMA, SHAPES_SCHEMA, SOURCE_FILES_SCHEMA, WIDE_HEADERS, ts, write_raw


def test_one_area_lies_in_few_row_groups(spark, scratch):
    counts = spark.range(200_000).select(
        F.concat(F.lit("area "), F.xxhash64("id") % 997).alias("area"), (F.col("id") % 7).alias("category"),
        F.lit(2024).alias("year"), F.col("id").alias("incidents"))
    spark.conf.set("parquet.block.size", 1 << 16)
    write_table(counts, f"{scratch}/t", ("year",), cluster_by=("area",))
    spark.conf.unset("parquet.block.size")
    groups = holding = 0
    for file in Path(scratch).rglob("*.parquet"):
        meta = pq.ParquetFile(file).metadata
        for i in range(meta.num_row_groups):
            area = meta.row_group(i).column(0)
            assert area.path_in_schema == "area"
            groups += 1
            holding += area.statistics.min <= "area 500" <= area.statistics.max
    assert groups >= 8 and holding <= 2
    stored = slice_counts(spark.read.parquet(f"{scratch}/t"), areas=["area 500"])
    assert stored.count() == counts.where("area = 'area 500'").count() > 0


def test_many_rows_are_sorted_in_tasks_of_bounded_size(spark, scratch):
    """However small the rows are when compressed."""
    rows = spark.range(4000).select((F.col("id") % 2).alias("year"), "id")
    stored = spark.range(4000)
    assert tasks_if_many(stored, 4000) == []
    write_table(rows, f"{scratch}/t", ("year",), cluster_by=("id",), tasks=tasks_if_many(stored, 100))
    assert len(list(Path(f"{scratch}/t").rglob("*.parquet"))) >= 40


def test_stored_counts_are_shuffled_a_year_a_row(spark, scratch, monkeypatch):
    """Months are unfolded after the shuffle, and each file still has its range of areas. All rows are made up."""
    monkeypatch.setattr(counts, "LINES_A_TASK", 10)
    files = [(1, "a.csv", "suburb", "Suburb", ts(1), 0, WIDE_HEADERS)]
    lines = [(1, n, [f"Area {n:02}", "Theft", "", "1", "2", "3", "4"]) for n in range(40)]
    folder = write_raw(spark, f"{scratch}/raw", source_files=(files, SOURCE_FILES_SCHEMA),
                       count_rows=(lines, COUNT_ROWS_SCHEMA))
    build = B.Build(spark, folder, f"{scratch}/built", "1")
    plan = B._compute(build, "suburb_counts")._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Generate posexplode.*Exchange rangepartitioning\(year", plan, re.DOTALL)
    assert B.write_output(build, "suburb_counts") == 160
    stored = build.read("suburb_counts").groupBy("area").agg(F.sum("incidents").alias("n"), F.count_distinct("month"))
    assert sorted(map(tuple, stored.collect())) == [(f"Area {n:02}", 10, 4) for n in range(40)]
    of_year = [pq.ParquetFile(f).read(["area"])["area"].to_pylist() for f in Path(build.folder).rglob("year=2025/*.parquet")]
    assert len(of_year) > 1 and sum(len(set(areas)) for areas in of_year) == 40
    assert all(areas == sorted(areas) for areas in of_year)


def test_a_map_window_holds_exactly_its_features(spark, scratch):
    def square(x: float, y: float, size: float) -> list:
        return [[x, y], [x, y + size], [x + size, y + size], [x + size, y], [x, y]]

    rows = [("Arson_2025_Q1", i, 5, [0], square(10.0 * i, 5.0 * i, 0.01), {}) for i in range(8)]
    rows += [("Arson_2025_Q1", 50, 5, [0], square(-179.0, -89.0, 358.99), {}), ("Arson_2025_Q1", 51, 5, [0],
                                                                              square(179.9, 10.0, 0.1), {})]
    features = hotspot_features(spark.createDataFrame(rows, SHAPES_SCHEMA))
    map_tiles.store_tiles(map_tiles.map_tiles(features, (2, 6)), f"{scratch}/tiles")
    # Zoom 2 has four columns; the third is longitude 0 to 90.
    found = map_tiles.read_window(spark, f"{scratch}/tiles", 2, (2, 2), (1, 1)).collect()
    assert {r.id for r in found} == {f"Arson_2025_Q1-{i}" for i in (*range(8), 50)}
    edge = map_tiles.read_window(spark, f"{scratch}/tiles", 6, (63, 63), (0, 63), "Arson_2025_Q1")
    assert {r.id for r in edge.collect()} == {"Arson_2025_Q1-50", "Arson_2025_Q1-51"}
    plan = edge._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(zoom" in plan and "GreaterThanOrEqual(tile_x,63)" in plan
