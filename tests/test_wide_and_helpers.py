"""Wide CSV files, inventory helpers and small operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from areatally.functions.text import calendar_parts
from areatally.operators import catalog, drilldown, league, rollups, spatial
from areatally.sources import wide
from tests.builders import WIDE_HEADERS, WIDE_LINES


def _write_csv(path: str) -> None:
    import csv
    with open(path, "w", newline="") as fh:
        w = csv.writer(fh)
        w.writerow(WIDE_HEADERS)
        w.writerows(WIDE_LINES)


def test_wide_csv_to_league(spark, scratch):
    _write_csv(f"{scratch}/suburb.csv")
    df = wide.read_wide_csv(spark, f"{scratch}/suburb.csv")
    renamed = wide.normalize_month_headers(df)
    assert renamed.columns == ["Suburb", "Offence category", "Detail", "2024-11", "2024-12",
                               "2025-01", "2025-02"]
    assert wide.select_month_columns(renamed, ["Suburb"], 2025).columns == \
        ["Suburb", "2025-01", "2025-02"]
    long = (wide.unpivot_months(df, ["Suburb", "Offence category"])
            .withColumnsRenamed({"Suburb": "area", "Offence category": "category"})
            .where(F.col("area").isNotNull() & (F.col("area") != "")))
    index = league.area_index(rollups.yearly_by_category(long))
    assert [tuple(r) for r in index.orderBy("rank").collect()] == [
        ("Alder", 2025, 10, 8, "Assault", 5, 2, 25.0, 1),
        ("Birch", 2025, 10, 0, "Theft", 10, 10, None, 2),
        ("Cedar", 2025, 0, 4, "Assault", 0, -4, -100.0, 3)]
    top = league.top_category_per_area(rollups.yearly_by_category(long), 2025)
    assert {r.area: r.top_category for r in top.collect()} == \
        {"Alder": "Assault", "Birch": "Theft", "Cedar": "Assault"}


def test_slice_distinct_topk(spark):
    yearly = spark.createDataFrame(
        [("A", "Theft", 2020, 5), ("A", "Fraud", 2021, 7), ("B", "Theft", 2021, 1),
         ("B", "Arson", 2021, 7), ("C", None, 2021, 3)],
        "area string, category string, year int, incidents bigint")
    assert drilldown.slice_counts(yearly, ["A"], None, 2021, 2021).count() == 1
    assert drilldown.slice_counts(yearly, [], None).count() == 0
    assert drilldown.slice_counts(yearly, None, ["Theft"]).count() == 2
    vals = [tuple(r) for r in drilldown.distinct_values(yearly, "category").orderBy("position").collect()]
    assert vals == [("Arson", 1), ("Fraud", 2), ("Theft", 3)]
    kept = drilldown.keep_top_categories(yearly.where(F.col("category").isNotNull()), 2)
    assert sorted({r.category for r in kept.collect()}) == ["Arson", "Fraud"]


def test_calendar_parts_and_absent_manifest(spark, scratch):
    df = spark.createDataFrame([(dt.date(2025, 3, 1),)], "m date")
    assert tuple(df.select(*calendar_parts(F.col("m"))).collect()[0]) == (2025, 3, "Mar", "2025-03")
    assert catalog.read_manifest(spark, f"{scratch}/none.tsv").count() == 0


def test_list_layer_files(spark, scratch):
    import os
    os.makedirs(f"{scratch}/layers/sub")
    for name in ("DVAssault_2025_Q1.shp", "DVAssault_2025_Q1.dbf", "sub/Robbery_2024_Q4.SHP"):
        open(f"{scratch}/layers/{name}", "wb").write(b"made up")
    cat = spatial.layer_catalog(spatial.list_layer_files(spark, f"{scratch}/layers"))
    assert sorted(r.layer for r in cat.collect()) == ["DVAssault_2025_Q1", "Robbery_2024_Q4"]


def test_wide_export_sums_a_year_at_a_time(spark):
    day = dt.date
    counts = spark.createDataFrame(
        [("Alder", "Theft", day(2023, 12, 1), 2), ("Alder", "Theft", day(2023, 12, 1), 3), ("Alder", "Theft", day(2024, 1, 1), None),
         ("Birch", "Theft", None, 4)], "area string, category string, month date, incidents bigint")
    wide = rollups.export_area_category_wide(counts, [day(2023, 12, 1), day(2024, 1, 1), day(2025, 1, 1)])
    assert wide.columns == ["area", "category", "2023-12", "2024-01", "2025-01"]
    assert sorted(map(tuple, wide.collect())) == [("Alder", "Theft", 5, 0, 0), ("Birch", "Theft", 0, 0, 0)]
    assert "pivotfirst" not in wide._jdf.queryExecution().executedPlan().toString()
