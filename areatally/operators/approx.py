"""Cheap distribution summaries for scales and legends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = [0.5, 0.9, 0.99]


def active_areas(yearly: DataFrame) -> DataFrame:
    """Areas with any incidents per (category, year).

    The yearly table has exactly one row per (area, category, year), so the
    number of distinct active areas is a filtered row count: exact, one
    map-side combined aggregation, and cheaper than any distinct sketch.
    Every present (category, year) appears, with 0 when no area is active.
    """
    return (yearly.groupBy("category", "year")
            .agg(F.count_if(F.col("incidents") > 0).alias("active_areas"))
            .select("category", F.col("year").cast("int"), "active_areas"))


def area_total_quantiles(yearly: DataFrame, quantiles=QUANTILES,
                         accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of yearly area totals, with the exact area count.

    ``percentile_approx`` keeps a bounded summary per task and merges them,
    so its memory does not grow with the number of areas; with the default
    accuracy the rank error is at most n / 10000.
    """
    totals = yearly.groupBy("area", "year").agg(F.sum("incidents").alias("total"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    per_year = totals.groupBy("year").agg(
        F.percentile_approx("total", qs, accuracy).alias("_v"),
        F.count(F.lit(1)).alias("n"))
    return (per_year.select("year", "n", F.posexplode("_v").alias("_i", "value"))
            .select(F.col("year").cast("int"),
                    F.element_at(qs, F.col("_i") + 1).alias("q"),
                    F.col("value").cast("bigint"), F.col("n").cast("bigint")))
