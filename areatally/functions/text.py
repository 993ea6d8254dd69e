"""Labels and display formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def period_of_layer(layer: Column) -> Column:
    """The last two '_'-separated parts of a layer name ('2025_Q2')."""
    return F.substring_index(layer, "_", -2)


def quarter_number(period: Column) -> Column:
    """A number for periods like '2025_Q2' that rises by 1 each quarter; else null."""
    year, quarter = (F.regexp_extract(period, r"^([0-9]{4})_Q([1-4])\z", i).try_cast("int") for i in (1, 2))
    return year * 4 + quarter


def crime_type_of_layer(layer: Column) -> Column:
    """Everything before the period ('Retail_Theft' in 'Retail_Theft_2025_Q1')."""
    return F.regexp_extract(layer, r"^(.*)_[^_]*_[^_]*$", 1)


def camel_label(text: Column) -> Column:
    """A space before every upper-case letter but the first character."""
    return F.regexp_replace(text, r"(?<!^)(?=[A-Z])", " ")


def density_class(attrs: Column) -> Column:
    """The stripped 'Density' attribute; 'Hotspot' when the field is absent."""
    raw = F.try_element_at(attrs, F.lit("Density"))
    return F.when(F.map_contains_key(attrs, F.lit("Density")),
                  F.regexp_replace(raw, r"^\s+|\s+$", "")) \
        .otherwise(F.lit("Hotspot"))


def format_count(value: Column) -> Column:
    """Whole number with ',' every three digits, halves to even; '-' for null."""
    return F.coalesce(F.format_number(F.bround(value.cast("double"), 0), 0), F.lit("-"))


def format_signed_pct(value: Column) -> Column:
    """Sign, one decimal and '%' ('+25.0%', '-100.0%'); '-' for null.

    ``format_number`` with a decimal pattern rounds the exact binary value
    half to even, which matches Python's ``'{:+.1f}'`` formatting.
    """
    return F.coalesce(
        F.concat(F.call_function("format_number", value.cast("double"), F.lit("+0.0;-0.0")),
                 F.lit("%")),
        F.lit("-"))


def size_mb(num_bytes: Column) -> Column:
    """Bytes in megabytes (1,048,576), two decimals, halves to even."""
    return F.bround(num_bytes.cast("double") / F.lit(1048576.0), 2)


def calendar_parts(month: Column) -> list[Column]:
    """Year, month number, short month name and 'YYYY-MM' key of a month."""
    return [F.year(month).alias("year"), F.month(month).alias("month_num"),
            F.date_format(month, "MMM").alias("month_name"),
            F.date_format(month, "yyyy-MM").alias("month_key")]
