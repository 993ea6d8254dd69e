"""Count ingest and the area league on a small made-up release history."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from areatally.operators import league, rollups
from areatally.sources import counts
from areatally.sources.counts import ingest_area_counts, ingest_statewide_monthly
from tests.builders import COUNT_ROWS_SCHEMA, SOURCE_FILES_SCHEMA, WIDE_HEADERS, WIDE_LINES, ts


@pytest.fixture(scope="module")
def raw(spark):
    files = [
        (1, "old.zip!a.csv", "suburb", "Suburb", ts(1), 0, WIDE_HEADERS[:3] + ["2024-11"]),
        (2, "new.zip!b.csv", "suburb", "Suburb", ts(2), 0, WIDE_HEADERS),
        (0, "tie.zip!c.csv", "suburb", "Suburb", ts(2), 0, WIDE_HEADERS[:3]),
        (9, "state.xlsx#Data", "state", None, ts(2), 0,
         ["Offence category", "Subcategory", "2024-11-01", "2024-12-01 00:00:00", "Jan 2025"]),
    ]
    lines = [(1, 0, ["Zed", "Theft", "x", "100"])]
    for i, cells in enumerate(WIDE_LINES):
        lines.append((2, i, cells))
    lines += [
        (2, 1, WIDE_LINES[1]),                      # a copy of line 1
        (2, 10, ["Suburb", "Offence category", "Detail", "Nov 2024"]),  # repeated header
        (2, 11, [None, "Theft", "Retail", "5"]),     # no area
        (2, 12, ["Birch", "Theft"]),                 # truncated: months count 0
        (9, 0, ["Theft", "a", "3", " 4", "nc"]),
        (9, 1, ["Theft", "b", "1", "1,204", "2"]),
        (9, 2, ["", "c", "7", "7", "7"]),
    ]
    sf = spark.createDataFrame(files, "file_id bigint, path string, source string, "
                               "area_header string, released_at timestamp, header_row int, "
                               "headers array<string>")
    cr = spark.createDataFrame(lines, "file_id bigint, row_no bigint, cells array<string>")
    return sf, cr


def test_latest_release_dense_counts(spark, raw):
    sf, cr = raw
    counts = ingest_area_counts(sf, cr).where(F.col("source") == "suburb")
    got = {(r.area, r.category, r.month.isoformat()): r.incidents for r in counts.collect()}
    # File 2 wins: file 0 has the same release time, and ties go to the larger id.
    assert ("Zed", "Theft", "2024-11-01") not in got
    assert got[("Alder", "Theft", "2024-11-01")] == 3
    assert got[("Alder", "Theft", "2025-02-01")] == 2
    assert got[("Birch", "Theft", "2025-01-01")] == 6
    assert got[("Cedar", "Assault", "2025-02-01")] == 0
    assert len(got) == 4 * 4  # (Alder x2, Birch, Cedar) x four months


def test_statewide(spark, raw):
    sf, cr = raw
    got = {(r.category, r.month): r.incidents
           for r in ingest_statewide_monthly(sf, cr).collect()}
    assert got == {("Theft", dt.date(2024, 11, 1)): 4, ("Theft", dt.date(2024, 12, 1)): 4,
                   ("Theft", dt.date(2025, 1, 1)): 2}


def test_area_index_fixture(spark, raw):
    sf, cr = raw
    counts = ingest_area_counts(sf, cr).where(F.col("source") == "suburb").drop("source")
    index = league.area_index(rollups.yearly_by_category(counts))
    got = [tuple(r) for r in index.orderBy("rank").collect()]
    assert got == [
        ("Alder", 2025, 10, 8, "Assault", 5, 2, 25.0, 1),
        ("Birch", 2025, 10, 0, "Theft", 10, 10, None, 2),
        ("Cedar", 2025, 0, 4, "Assault", 0, -4, -100.0, 3),
    ]
    totals = {r.area: (r.incidents, r.prior_incidents)
              for r in rollups.area_year_totals(counts).collect()}
    assert totals == {"Alder": (10, 8), "Birch": (10, 0), "Cedar": (0, 4)}
    # Without the prior year in the data, prior and percent are null.
    no_prior = league.area_index(rollups.yearly_by_category(
        counts.where(F.year("month") == 2025)))
    assert {r.area: (r.prior_incidents, r.change_vs_prior) for r in no_prior.collect()} == {
        "Alder": (None, 10), "Birch": (None, 10), "Cedar": (None, 0)}


def test_index_leader_matches_rank_one(spark, raw):
    sf, cr = raw
    counts = ingest_area_counts(sf, cr).where(F.col("source") == "suburb").drop("source")
    yearly = rollups.yearly_by_category(counts)
    # Alder and Birch tie on 10 in 2025; the smaller name leads.
    assert tuple(league.index_leader(yearly, 2025).collect()[0]) == ("Alder", 10)
    assert tuple(league.index_leader(yearly, 2024).collect()[0]) == ("Alder", 8)
    # A year where every area totals 0 (or has no row) still names the
    # smallest area, as rank 1 of the full index does.
    zero = yearly.withColumn("incidents", F.lit(0).cast("long"))
    assert tuple(league.index_leader(zero, 2025).collect()[0]) == ("Alder", 0)
    index = league.area_index(zero, 2025).where(F.col("rank") == 1).collect()[0]
    assert (index.area, index.incidents) == ("Alder", 0)


def test_summary_and_monthly(spark, raw):
    sf, cr = raw
    counts = ingest_area_counts(sf, cr).where(F.col("source") == "suburb").drop("source")
    s = rollups.dataset_summary(counts).collect()[0]
    assert tuple(s) == (2025, dt.date(2024, 11, 1), dt.date(2025, 2, 1), 3, 2)
    m = {(r.category, r.month.month): r.incidents
         for r in rollups.monthly_by_category(counts).collect()}
    assert [m[("Assault", k)] for k in (11, 12, 1, 2)] == [3, 3, 4, 1]
    assert [m[("Theft", k)] for k in (11, 12, 1, 2)] == [3, 3, 9, 6]


def test_line_copies_collapse_before_the_shuffle(spark):
    """Every copy of one line lands in one task after the shuffle, so copies
    must be dropped in the scan tasks first (partial aggregation)."""
    from areatally.sources.counts import unique_lines

    rows = [(1, 0, ["a", "1"])] * 50 + [(1, 1, ["b", "2"]), (2, 0, ["c", "3"])]
    lines = spark.createDataFrame(rows, "file_id long, row_no long, cells array<string>")
    files = spark.createDataFrame([(1,), (2,)], "file_id long")
    got = unique_lines(lines.repartition(4), files)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\(file_id#\d+L, row_no", plan)) == 1
    assert "partial_first" in plan
    assert sorted(tuple(r) for r in got.collect()) == [
        (1, 0, ["a", "1"]), (1, 1, ["b", "2"]), (2, 0, ["c", "3"])]


def test_category_concentration(spark):
    rows = [("Alder", "Theft", 2024, 6), ("Alder", "Assault", 2024, 2),
            ("Alder", "Fraud", 2024, 0),
            ("Birch", "Theft", 2024, 5),                               # one category
            ("Cedar", "Theft", 2024, 0), ("Cedar", "Assault", 2024, 0),  # all zero
            ("Alder", "Theft", 2025, 3), ("Alder", "Assault", 2025, 3)]
    yearly = spark.createDataFrame(rows, "area string, category string, year int, incidents long")
    got = {(r.area, r.year): (r.incidents, r.categories, r.top_share, r.hhi)
           for r in rollups.category_concentration(yearly).collect()}
    want = {}
    for area, year in {(a, y) for a, _, y, _ in rows}:
        inc = [n for a, _, y, n in rows if (a, y) == (area, year)]
        total = sum(inc)
        share = [n / total for n in inc] if total else None
        want[(area, year)] = (total, sum(1 for n in inc if n > 0),
                              max(share) if share else None,
                              sum(s * s for s in share) if share else None)
    assert got.keys() == want.keys()
    for k, (total, cats, top, hhi) in want.items():
        g = got[k]
        assert g[:2] == (total, cats)
        if top is None:
            assert (g[2], g[3]) == (None, None)
        else:
            assert (g[2], g[3]) == (pytest.approx(top), pytest.approx(hhi))
    assert got[("Birch", 2024)][2:] == (1.0, 1.0)
    assert got[("Alder", 2025)][3] == pytest.approx(0.5)


def test_tasks_grow_with_the_count_lines(spark, monkeypatch):
    """A task's share of the monthly counts stays the same however many lines there are. All rows are made up."""
    monkeypatch.setattr(counts, "LINES_A_TASK", 2)
    files = spark.createDataFrame([(1, "a", "suburb", "Suburb", ts(1), 0, WIDE_HEADERS)], SOURCE_FILES_SCHEMA)
    lines = spark.createDataFrame([(1, n, [f"Area {n}", "Theft", "", "1"]) for n in range(40)], COUNT_ROWS_SCHEMA)
    years = counts.file_year_counts(files, lines)
    assert "hashpartitioning(area" in (plan := years._jdf.queryExecution().executedPlan().toString())
    assert ", 20), REPARTITION_BY_NUM" in plan
    assert years.where("m11 = 1").count() == 40


def test_a_year_is_stored_by_few_tasks_of_bounded_size(spark, raw, monkeypatch):
    sf, cr = raw
    years = counts.file_year_counts(sf, cr, latest_only=True)

    def years_of_tasks():
        dealt = counts.dealt_by_year(years, cr).select(F.spark_partition_id().alias("task"), "year").distinct().collect()
        return [r.year for r in dealt], {r.task for r in dealt}

    found, tasks = years_of_tasks()
    assert len(found) == len(set(found)) == len(tasks) > 1
    monkeypatch.setattr(counts, "LINES_A_YEARS_PART", 1)
    split, tasks = years_of_tasks()
    assert set(split) == set(found) and len(split) == len(tasks) > len(found)
