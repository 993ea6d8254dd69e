"""Long count cells, slanted overlapping polygons, reversed ranges and tables that grow."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from areatally.functions.cells import count_value
from areatally.operators.spatial import hotspot_period_trend
from areatally.operators.statewide import seasonality_matrix
from areatally.plans import queries as Q
from areatally.sources.tables import RawTables


def test_long_and_zero_padded_cells_keep_their_value(spark):
    cells = {"0000000000000000012": 12, "1234567890123456789": 1234567890123456789, " 00000000000000000000007.0": 7}
    df = spark.createDataFrame([(c,) for c in cells], "c string").select("c", count_value(F.col("c")).alias("v"))
    assert {r.c: r.v for r in df.collect()} == cells
    with pytest.raises(Exception, match="beyond the bigint range"):
        spark.createDataFrame([("92233720368547758080",)], "c string").select(count_value(F.col("c"))).collect()


def test_a_reversed_year_range_is_empty(spark):
    state = spark.sql("SELECT 'Theft' AS category, date'2019-01-01' AS month, 3L AS incidents")
    assert seasonality_matrix(state, 2020, 2018).count() == 0
    assert seasonality_matrix(state, 2019, 2019).count() == 12


def test_the_quarter_before_is_the_calendar_one(spark):
    rows = [("Arson", "Arson", "2024_Q4", 5), ("Arson", "Arson", "2025_Q1", 7), ("Arson", "Arson", "2025_Q3", 9)]
    summary = spark.createDataFrame(rows, "crime_type string, crime_label string, period string, features long")
    assert {(r.period, r.prior_period, r.change) for r in hotspot_period_trend(summary).collect()} == {
        ("2024_Q4", None, None), ("2025_Q1", "2024_Q4", 2), ("2025_Q3", None, None)}


def test_rows_that_land_later_are_seen(spark, scratch):
    raw = RawTables(spark, scratch)
    for n in (3, 8):
        spark.range(n).write.mode("overwrite").parquet(f"{scratch}/site_pages.parquet")
        assert raw.site_pages.count() == n


def test_the_stream_reads_a_table_folder(spark, data_root, scratch):
    for name in ("source_files", "count_rows"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    batch, stream = (job(spark, scratch) for job in (Q.ingest_area_counts_job, Q.stream_count_releases_job))
    assert batch.count() == stream.count() > 0
    assert batch.exceptAll(stream.select(*batch.columns)).isEmpty()
