"""Trend sheet ingest and the LGA views on a made-up sheet."""

from __future__ import annotations

import pytest

from areatally.operators import trends
from areatally.sources.trends import ingest_lga_trends, validate_trend_cells
from tests.builders import ts

HEADER = (["Local Government Area", "Offence type"] + [f"Jan - Dec {y}" for y in range(2016, 2026)]
          + ["Rate per 100,000 population Jan - Dec 2025", "LGA Rank \n Jan - Dec 2025",
             "2 year trend and annual percent change (Jan 2024-Dec 2025)",
             "10 year trend and average annual percent change (Jan 2016-Dec 2025)"])


def line(lga, offence, c2024, c2025, rate, rank, t2, t10):
    return [lga, offence] + [""] * 8 + [c2024, c2025, rate, rank, t2, t10]


@pytest.fixture(scope="module")
def sheet(spark):
    sf = spark.createDataFrame(
        [(7, "t.xlsx#Local Government Area", "trends", None, ts(3), 3, None),
         (6, "old.xlsx#Local Government Area", "trends", None, ts(1), 0, None)],
        "file_id bigint, path string, source string, area_header string, "
        "released_at timestamp, header_row int, headers array<string>")
    rows = [
        (7, 0, ["Recorded incidents (title)"] + [None] * 15),
        (7, 1, [None] * 16),
        (7, 2, ["Source: made up"] + [None] * 15),
        (7, 3, HEADER),
        (7, 4, line("North", "Robbery", "100", "120", "60.0", "2", "Up 20.0%", "Stable")),
        (7, 5, line("South", "Robbery", "40", "40.0", "80.0", "1", "Stable", "Stable")),
        (7, 6, line("West", "Robbery", "nc", "3", "nc", "nc", "nc", "nc")),
        (7, 6, line("West", "Robbery", "nc", "3", "nc", "nc", "nc", "nc")),  # a copy
        (7, 7, HEADER),
        (7, 8, [None] * 16),
        (7, 9, ["Note: provisional"] + [None] * 15),
        (6, 0, HEADER),
        (6, 1, line("Old", "Robbery", "1", "1", "1", "1", "x", "x")),
    ]
    tc = spark.createDataFrame(rows, "file_id bigint, row_no bigint, cells array<string>")
    return sf, tc


def test_ingest_keeps_footnotes(spark, sheet):
    t = ingest_lga_trends(*sheet)
    got = {r.row_no: (r.lga, r.offence_type, r.incidents_2024, r.incidents_2025, r.rate,
                      r.published_rank, r.trend_2y) for r in t.collect()}
    assert got == {
        4: ("North", "Robbery", 100.0, 120.0, 60.0, 2.0, "Up 20.0%"),
        5: ("South", "Robbery", 40.0, 40.0, 80.0, 1.0, "Stable"),
        6: ("West", "Robbery", None, 3.0, None, None, "nc"),
        9: ("Note: provisional", None, None, None, None, None, None),
    }
    s = trends.trend_summary(t).collect()[0]
    assert (s.lga_count, s.offence_type_count) == (4, 1)


def test_views(spark, sheet):
    t = ingest_lga_trends(*sheet)
    by_rate = trends.rank_lgas_by_metric(t, "Robbery", "rate", 25)
    assert [r.lga for r in by_rate.orderBy("position").collect()] == ["South", "North"]
    by_count = trends.rank_lgas_by_metric(t, "Robbery", "incidents_2025", 25)
    assert [r.lga for r in by_count.orderBy("position").collect()] == ["North", "South", "West"]
    assert [r.lga for r in trends.rate_vs_volume(t, "Robbery").collect()] == ["North", "South"] \
        or sorted(r.lga for r in trends.rate_vs_volume(t, "Robbery").collect()) == ["North", "South"]
    cmp = trends.compare_trend_years(t, "Robbery", ["West"], 2024, 2025)
    assert sorted(tuple(r) for r in cmp.collect()) == [(6, "West", 2024, None), (6, "West", 2025, 3.0)]
    assert trends.default_offence_type(t).collect()[0].offence_type == "Robbery"
    assert trends.trends_long(t).count() == 40
    opts = [tuple(r) for r in trends.lga_options(t).orderBy("position").collect()]
    assert opts == [("North", 1), ("Note: provisional", 2), ("South", 3), ("West", 4)]


def test_validation(spark, sheet):
    got = {r.row_no: (r.reason, r.bad_cells) for r in validate_trend_cells(*sheet).collect()}
    assert got == {6: ("bad_cells", 3), 7: ("header_repeat", 12), 8: ("blank", 0),
                   9: ("no_offence_type", 0)}


def test_a_sheet_with_a_later_year_is_read_with_that_year(spark, sheet):
    files, cells = sheet
    later = HEADER[:3] + ["Jan - Dec 2026", *HEADER[12:]]
    newer = spark.createDataFrame([(9, "n", "trends", None, ts(9), 0, None)], files.schema)
    lines = spark.createDataFrame([(9, 0, later), (9, 1, ["North", "Robbery", "7", "11", "5.5", "1", "Up", "Up"])], cells.schema)
    found = ingest_lga_trends(files.union(newer), cells.union(lines), range(2016, 2027))
    row = found.first()
    assert (row.incidents_2016, row.incidents_2025, row.incidents_2026, row.rate) == (7, None, 11, 5.5)
    assert {(r.year, r.incidents) for r in trends.trends_long(found).where("incidents IS NOT NULL").collect()} == {
        (2016, 7), (2026, 11)}
    assert "incidents_2026" not in ingest_lga_trends(files, cells).columns
