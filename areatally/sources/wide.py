"""Wide count tables: one column per month, as published in CSV files.

A wide file is read as text (no schema inference), its month headers are
recognised once per layout, and it is unpivoted to the long form early, so
no later stage carries hundreds of columns (whole-stage code generation stops
at 100 fields). Files whose header lines differ are read separately and
unioned after unpivoting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areatally.functions.cells import count_value, month_of_header


def read_wide_csv(spark: SparkSession, paths) -> DataFrame:
    """Headed CSV files with one header layout, every column as text."""
    return (spark.read.option("header", True).option("escape", '"')
            .option("inferSchema", False).option("enforceSchema", False)
            .csv(paths))


def month_header_names(spark: SparkSession, headers: list[str]) -> dict[str, str]:
    """Header -> 'YYYY-MM' for the headers that name a month (others absent).

    The header list is metadata of one file layout; it is parsed by the same
    column expression as every other header.
    """
    df = spark.createDataFrame([(h,) for h in headers], "h string")
    rows = df.select("h", F.date_format(month_of_header(F.col("h")), "yyyy-MM").alias("m")).collect()
    return {r["h"]: r["m"] for r in rows if r["m"] is not None}


def normalize_month_headers(wide: DataFrame) -> DataFrame:
    """Rename month headers to 'YYYY-MM'; other columns keep their names."""
    names = month_header_names(wide.sparkSession, wide.columns)
    return wide.withColumnsRenamed(names)


def select_month_columns(wide: DataFrame, keys: list[str], from_year: int | None = None,
                         to_year: int | None = None) -> DataFrame:
    """The key columns and the 'YYYY-MM' columns inside an inclusive year range
    (Parquet reads only the selected columns)."""
    months = [c for c in wide.columns if len(c) == 7 and c[4] == "-" and c[:4].isdigit()
              and (from_year is None or int(c[:4]) >= from_year)
              and (to_year is None or int(c[:4]) <= to_year)]
    return wide.select(*keys, *months)


def unpivot_months(wide: DataFrame, keys: list[str]) -> DataFrame:
    """Wide to long: (keys..., month date, incidents bigint).

    Month columns are recognised by header; cells count as in the count
    files (whole numbers, everything else 0).
    """
    names = month_header_names(wide.sparkSession, wide.columns)
    months = [c for c in wide.columns if c in names]
    long = wide.select(*keys, *[F.col(f"`{c}`").cast("string").alias(names[c]) for c in months])
    long = long.unpivot(keys, [names[c] for c in months], "_ym", "_cell")
    return long.select(*keys, F.to_date(F.col("_ym"), "yyyy-MM").alias("month"),
                       count_value(F.col("_cell")).alias("incidents"))
