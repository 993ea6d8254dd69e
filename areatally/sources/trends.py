"""The published LGA trend sheet: header binding and typed rows.

The sheet arrives as text lines (``trend_cells``); its header is the line at
``header_row`` of its file in ``source_files``. Columns are bound by header
text, once per file, so a sheet with reordered columns reads the same.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areatally.functions.cells import decimal_value, is_bad_decimal_cell

TREND_YEARS = range(2016, 2026)  # what the sheet covers unless years are given
LGA_HEADER = "Local Government Area"
OFFENCE_HEADER = "Offence type"
# Header text prefixes of the published measures, and the names we give them.
PREFIXED_COLUMNS = [
    ("Rate per 100,000", "rate"),
    ("LGA Rank", "published_rank"),
    ("2 year trend", "trend_2y"),
    ("10 year trend", "trend_10y"),
]


def numeric_columns(years: Iterable[int]) -> list[str]:
    """The columns that hold numbers, with one count for each of ``years``."""
    return [f"incidents_{y}" for y in years] + ["rate", "published_rank"]


def _first_position(headers, predicate):
    """0-based position of the first header satisfying ``predicate``, or null."""
    flags = F.transform(headers, lambda h: F.coalesce(predicate(h), F.lit(False)))
    pos = F.array_position(flags, F.lit(True))
    return F.when(pos > 0, (pos - 1).cast("int"))


def trend_layout(source_files: DataFrame, trend_cells: DataFrame, years: Iterable[int] = TREND_YEARS) -> DataFrame:
    """The latest trend file and the positions of its named columns.

    One row: file_id, header_row and one ``<name>_pos`` per output column.
    """
    latest = Window.partitionBy("source").orderBy(F.col("released_at").desc(),
                                                  F.col("file_id").desc())
    files = (source_files.where(F.col("source") == "trends")
             .withColumn("_r", F.row_number().over(latest)).where(F.col("_r") == 1)
             .select("file_id", "header_row"))
    header = (trend_cells.join(files, "file_id")
              .where(F.col("row_no") == F.col("header_row"))
              .dropDuplicates(["file_id"])
              .select("file_id", "header_row", F.col("cells").alias("h")))
    cols = [
        _first_position("h", lambda c: c == F.lit(LGA_HEADER)).alias("lga_pos"),
        _first_position("h", lambda c: c == F.lit(OFFENCE_HEADER)).alias("offence_type_pos"),
    ]
    for y in years:
        cols.append(_first_position("h", lambda c, y=y: c == F.lit(f"Jan - Dec {y}"))
                    .alias(f"incidents_{y}_pos"))
    for prefix, name in PREFIXED_COLUMNS:
        cols.append(_first_position("h", lambda c, p=prefix: c.startswith(p))
                    .alias(f"{name}_pos"))
    return header.select("file_id", "header_row", *cols)


def _cell(name: str):
    pos = F.col(f"{name}_pos")
    return F.when(pos.isNotNull(), F.try_element_at("cells", pos + 1))


def trend_data_lines(source_files: DataFrame, trend_cells: DataFrame, years: Iterable[int] = TREND_YEARS) -> DataFrame:
    """Lines after the header of the latest trend file, with raw named cells."""
    layout = trend_layout(source_files, trend_cells, years)
    names = ["lga", "offence_type", *numeric_columns(years), "trend_2y", "trend_10y"]
    # The layout is one row; broadcasting it avoids a shuffle, and only lines of its file are left to deduplicate.
    lines = trend_cells.join(F.broadcast(layout.select("file_id")), "file_id", "left_semi")
    return (lines.dropDuplicates(["file_id", "row_no"]).join(F.broadcast(layout), "file_id")
            .where(F.col("row_no") > F.col("header_row"))
            .select("row_no", *[_cell(n).alias(n) for n in names]))


def ingest_lga_trends(source_files: DataFrame, trend_cells: DataFrame, years: Iterable[int] = TREND_YEARS) -> DataFrame:
    """Typed rows of the published trend table, with a count for each of ``years`` (null for
    those that the sheet lacks).

    Lines whose LGA cell is null, empty or a repeated header are dropped;
    footnote lines stay. Numbers become doubles when they are plain decimals,
    else null ('nc', blank, 'NaN'); labels pass through unchanged. Rates,
    ranks and trend labels are read, never computed.
    """
    raw = trend_data_lines(source_files, trend_cells, years)
    keep = (F.col("lga").isNotNull() & (F.col("lga") != "") & (F.col("lga") != LGA_HEADER))
    return raw.where(keep).select(
        "row_no", "lga", "offence_type",
        *[decimal_value(F.col(c)).alias(c) for c in numeric_columns(years)],
        "trend_2y", "trend_10y")


def validate_trend_cells(source_files: DataFrame, trend_cells: DataFrame) -> DataFrame:
    """Data lines that ingest drops or whose numeric cells cannot be read.

    reason is the first of: 'blank', 'header_repeat', 'no_offence_type',
    'bad_cells'; bad_cells counts unreadable numeric cells of the line.
    """
    raw = trend_data_lines(source_files, trend_cells)
    bad = sum((is_bad_decimal_cell(F.col(c)).cast("int") for c in numeric_columns(TREND_YEARS)),
              F.lit(0))
    reason = (F.when(F.col("lga").isNull() | (F.col("lga") == ""), F.lit("blank"))
              .when(F.col("lga") == LGA_HEADER, F.lit("header_repeat"))
              .when(F.col("offence_type").isNull() | (F.col("offence_type") == ""),
                    F.lit("no_offence_type"))
              .when(F.col("bad_cells") > 0, F.lit("bad_cells")))
    return (raw.withColumn("bad_cells", bad.cast("int"))
            .withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .select("row_no", "reason", "bad_cells"))
