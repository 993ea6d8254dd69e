"""Column expressions shared by the operators. All run inside the JVM."""

from areatally.functions.cells import (
    count_value,
    decimal_value,
    is_bad_count_cell,
    is_bad_decimal_cell,
    month_of_header,
    strip_spaces_tabs,
)
from areatally.functions.text import (
    calendar_parts,
    camel_label,
    crime_type_of_layer,
    density_class,
    format_count,
    format_signed_pct,
    period_of_layer,
    size_mb,
)

__all__ = [
    "calendar_parts",
    "camel_label",
    "count_value",
    "crime_type_of_layer",
    "decimal_value",
    "density_class",
    "format_count",
    "format_signed_pct",
    "is_bad_count_cell",
    "is_bad_decimal_cell",
    "month_of_header",
    "period_of_layer",
    "size_mb",
    "strip_spaces_tabs",
]
