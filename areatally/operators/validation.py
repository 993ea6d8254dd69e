"""Quality checks on count lines: flag and quarantine malformed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areatally.functions.cells import is_bad_count_cell
from areatally.sources.counts import CATEGORY_HEADER, count_lines


def validate_count_rows(count_rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """Every flagged line of every count file, with its cells.

    reason is the first of 'header_repeat', 'no_area', 'no_category',
    'short' (fewer cells than headers) and 'bad_cells'; bad_cells counts the
    month cells that are neither empty nor a whole number.
    """
    lines = count_lines(count_rows, layouts)
    bad = F.size(F.filter(
        F.transform("month_pos", lambda p: is_bad_count_cell(F.try_element_at("cells", p + 1))),
        lambda b: b))
    reason = (
        F.when(F.col("category") == CATEGORY_HEADER, F.lit("header_repeat"))
        .when(F.col("area_header").isNotNull() & (F.col("area").isNull() | (F.col("area") == "")),
              F.lit("no_area"))
        .when(F.col("category").isNull() | (F.col("category") == ""), F.lit("no_category"))
        .when(F.size("cells") < F.col("n_headers"), F.lit("short"))
        .when(F.col("bad_cells") > 0, F.lit("bad_cells")))
    return (lines.withColumn("bad_cells", bad.cast("int"))
            .withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .select("file_id", "row_no", "reason", "bad_cells", "cells"))
