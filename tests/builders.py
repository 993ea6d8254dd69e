"""Small raw tables built in tests. All names and numbers are made up."""

from __future__ import annotations

import datetime as dt

SOURCE_FILES_SCHEMA = ("file_id bigint, path string, source string, area_header string, "
                       "released_at timestamp, header_row int, headers array<string>")
COUNT_ROWS_SCHEMA = "file_id bigint, row_no bigint, cells array<string>"
TREND_CELLS_SCHEMA = "file_id bigint, row_no bigint, cells array<string>"
SHAPES_SCHEMA = ("layer string, record_no bigint, shape_type int, parts array<int>, "
                 "points array<array<double>>, attrs map<string,string>")


def ts(day: int) -> dt.datetime:
    return dt.datetime(2025, 1, day, 0, 0, 0)


def write_raw(spark, folder: str, **tables) -> str:
    """Write the given tables (name -> (rows, schema)) as raw Parquet tables."""
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


# The wide suburb file of the fixture: four months, a repeated key, a blank
# cell, a category tie, an area with no prior year and an inactive area.
WIDE_HEADERS = ["Suburb", "Offence category", "Detail", "Nov 2024", "Dec 2024", "Jan 2025",
                "Feb 2025"]
WIDE_LINES = [
    ["Alder", "Theft", "Retail", "3", "1", "2", "2"],
    ["Alder", "Theft", "Vehicle", "0", "2", "1", ""],
    ["Alder", "Assault", "Common", "1", "1", "4", "1"],
    ["Birch", "Theft", "Retail", "0", "0", "6", "4"],
    ["Cedar", "Assault", "Common", "2", "2", "0", "0"],
    ["", "Theft", "Retail", "9", "9", "9", "9"],
]
