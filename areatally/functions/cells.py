"""Parsing of header text and of the text cells of count files and sheets.

Published files carry months as header text and counts as text cells. These
expressions bind the two to typed values without leaving the JVM, so they stay
inside whole-stage code generation on the largest table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter month abbreviations, the only spelling of 'Mon yyyy' headers.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Patterns end in \z (end of text) so a trailing line break never matches.
_MON_YYYY = r"^(" + "|".join(MONTH_ABBREVIATIONS) + r") [0-9]{4}\z"
_YYYY_MM = r"^[0-9]{4}-[0-9]{2}\z"
_YYYY_MM_DD = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_YYYY_MM_DD_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# A count cell, after stripping spaces and tabs, is a whole number: digits,
# optionally a dot and zeros ('12.0'). Group 1 holds the digits.
COUNT_CELL_PATTERN = r"^[ \t]*([0-9]+)(\.0+)?[ \t]*\z"
# Up to 18 plain digits: always fits a bigint, so a cast cannot fail.
_PLAIN_DIGITS = r"^[0-9]{1,18}\z"
# A count cell that is fine but empty after stripping spaces and tabs.
EMPTY_CELL_PATTERN = r"^[ \t]*\z"
# A published numeric cell, trimmed: optional minus, digits, optional dot and digits.
DECIMAL_CELL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"


def month_of_header(header: Column) -> Column:
    """First day of the month a header names, or null for non-month headers.

    Accepted spellings are exactly ``Mon yyyy`` (case as in ``Jan``),
    ``yyyy-MM``, ``yyyy-MM-dd`` and ``yyyy-MM-dd HH:mm:ss``; the date must be
    valid. Anything else, including key headers, is not a month.
    """
    h = header
    return (
        F.when(h.rlike(_MON_YYYY),
               F.try_to_date(F.concat(F.lit("01 "), h), "dd MMM yyyy"))
        .when(h.rlike(_YYYY_MM), F.try_to_date(h, "yyyy-MM"))
        .when(h.rlike(_YYYY_MM_DD),
              F.trunc(F.try_to_date(h, "yyyy-MM-dd"), "month"))
        .when(h.rlike(_YYYY_MM_DD_TIME),
              F.trunc(F.try_to_date(F.substring(h, 1, 10), "yyyy-MM-dd"), "month"))
        .otherwise(F.lit(None).cast("date"))
    )


def strip_spaces_tabs(cell: Column) -> Column:
    """The cell without leading and trailing spaces and tabs (other blanks stay)."""
    return F.regexp_replace(cell, r"^[ \t]+|[ \t]+\z", "")


def count_value(cell: Column) -> Column:
    """Incidents a count cell contributes: its whole number, else 0.

    Blank, null, missing, negative, fractional, thousands-separated and junk
    cells all count 0, so one bad cell never removes its month. Plain digit
    cells (nearly all of them) take a fast path: one simple pattern test and
    a cast that cannot fail; the rest go through the full pattern. A whole
    number beyond the bigint range is an error, never a silent 0.
    """
    digits = F.regexp_extract(cell, COUNT_CELL_PATTERN, 1)
    too_large = F.raise_error(F.concat(F.lit("count beyond the bigint range: "), cell)).cast("bigint")
    return (F.when(cell.rlike(_PLAIN_DIGITS), cell.cast("bigint"))
            .when(digits != "", F.coalesce(digits.try_cast("bigint"), too_large))
            .otherwise(F.lit(0).cast("bigint")))


def is_bad_count_cell(cell: Column) -> Column:
    """True for a non-empty cell that is not a whole number; null/empty are fine."""
    return F.coalesce(
        ~(cell.rlike(COUNT_CELL_PATTERN) | cell.rlike(EMPTY_CELL_PATTERN)),
        F.lit(False))


def _strip_blanks(cell: Column) -> Column:
    return F.regexp_replace(cell, r"^\s+|\s+\z", "")


def decimal_value(cell: Column) -> Column:
    """A published number as double when the trimmed cell is a plain decimal."""
    s = _strip_blanks(cell)
    return F.when(s.rlike(DECIMAL_CELL_PATTERN), s.try_cast("double")) \
        .otherwise(F.lit(None).cast("double"))


def is_bad_decimal_cell(cell: Column) -> Column:
    """True for a non-empty cell that is not a plain decimal number ('nc')."""
    s = _strip_blanks(cell)
    return F.coalesce(~((s == F.lit("")) | s.rlike(DECIMAL_CELL_PATTERN)), F.lit(False))
