"""Rollups of the long monthly counts of one area source.

Inputs are ``counts`` frames with (area, category, month, incidents), dense
over the months of their file. All rollups are single group-bys with partial
(map-side) aggregation, so a busy area is pre-summed in every task before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def lit_or_col(value) -> Column:
    """A Column for a Python value or an existing Column."""
    return value if isinstance(value, Column) else F.lit(value)


def latest_year_of(counts: DataFrame) -> Column:
    """Scalar subquery: the calendar year of the latest month in ``counts``."""
    return counts.select(F.year(F.max("month"))).scalar()


def yearly_by_category(counts: DataFrame) -> DataFrame:
    """Calendar-year incidents per (area, category, year), zero years kept.

    Columns: area, category, year, incidents.
    """
    return (
        counts.groupBy("area", "category", F.year("month").alias("year"))
        .agg(F.sum("incidents").alias("incidents"))
        .select("area", "category", F.col("year").cast("int"), "incidents")
    )


def file_rollups(counts: DataFrame) -> DataFrame:
    """Monthly and yearly counts per file, area and category, and yearly area totals, from one pass over ``counts``.

    ``level`` tells them apart: ``monthly``, ``yearly`` and ``area_total``. Columns that a level
    doesn't have are null.
    """
    keys = ["file_id", "area", "year"]
    rows = counts.select(*keys[:2], "category", F.year("month").cast("int").alias("year"), "month", "incidents")
    # A row per year with its months side by side is all that is shuffled.
    years = (rows.groupingSets([[F.col(c) for c in (*keys, "category")], [F.col(c) for c in keys]],
                               *(F.col(c) for c in (*keys, "category")))
             .agg(F.grouping("category").alias("_all"), F.sum("incidents").alias("_total"),
                  *(F.sum(F.when(F.month("month") == m, F.col("incidents"))).alias(f"m{m}") for m in range(1, 13))))

    def entry(level, month, incidents):
        return F.struct(level.alias("level"), month.cast("date").alias("month"), incidents.alias("incidents"))

    total = entry(F.when(F.col("_all") == 0, "yearly").otherwise("area_total"), F.lit(None), F.col("_total"))
    months = [entry(F.lit("monthly"), F.make_date("year", F.lit(m), F.lit(1)), F.col(f"m{m}")) for m in range(1, 13)]
    entries = F.when(F.col("_all") == 0, F.array(total, *months)).otherwise(F.array(total))
    return (years.select(*keys[:2], "category", "year", F.explode(entries).alias("_e"))
            .select(*keys[:2], "category", "year", "_e.month", "_e.level", "_e.incidents")
            .where(F.col("incidents").isNotNull()))


def monthly_by_category(counts: DataFrame) -> DataFrame:
    """Incidents per (category, month) summed over all areas."""
    return counts.groupBy("category", "month").agg(F.sum("incidents").alias("incidents"))


def area_year_totals(counts: DataFrame, year=None, has_prior=None) -> DataFrame:
    """Per area: total in ``year`` and in the year before.

    ``year`` defaults to the latest calendar year of the counts, even when it
    is partial. ``prior_incidents`` is null when the counts have no month in
    the year before; inactive areas get 0 and never drop out. One pass over
    the counts with conditional sums, no self-join.
    """
    y = latest_year_of(counts) if year is None else lit_or_col(year)
    yr = F.year("month")
    if has_prior is None:
        has_prior = counts.select(
            F.max(F.when(F.year("month") == y - 1, F.lit(True)))).scalar()
    else:
        has_prior = lit_or_col(has_prior)
    return (
        counts.groupBy("area")
        .agg(F.sum(F.when(yr == y, F.col("incidents")).otherwise(F.lit(0)))
             .alias("incidents"),
             F.sum(F.when(yr == y - 1, F.col("incidents")).otherwise(F.lit(0)))
             .alias("_prior"))
        .select("area", y.cast("int").alias("year"),
                F.col("incidents").cast("bigint"),
                F.when(F.coalesce(has_prior, F.lit(False)), F.col("_prior"))
                .cast("bigint").alias("prior_incidents"))
    )


def dataset_summary(counts: DataFrame) -> DataFrame:
    """One row: latest year, first and last month, distinct areas and categories.

    The counts are first reduced to one row per (area, category), so the
    distinct counts run over a table far smaller than the facts.
    """
    pairs = counts.groupBy("area", "category").agg(
        F.min("month").alias("lo"), F.max("month").alias("hi"))
    return pairs.agg(
        F.year(F.max("hi")).cast("int").alias("latest_year"),
        F.min("lo").alias("month_min"),
        F.max("hi").alias("month_max"),
        F.countDistinct("area").alias("area_count"),
        F.countDistinct("category").alias("category_count"),
    )


def category_share_by_area(yearly: DataFrame) -> DataFrame:
    """Each yearly row with its area's total that year and its share of it."""
    w = Window.partitionBy("area", "year")
    total = F.sum("incidents").over(w)
    return yearly.select(
        "area", "category", "year", "incidents",
        total.alias("area_total"),
        F.when(total != 0, F.col("incidents") / total).alias("share"),
    )


def category_concentration(yearly: DataFrame) -> DataFrame:
    """Per (area, year): how much of the area's total one offence category
    holds, and how spread the total is over categories.

    ``top_share`` is the largest category's share of the total and ``hhi``
    the sum of squared category shares (1 when one category holds
    everything, 1/n for n equal categories); both are null when the total is
    0. ``categories`` counts categories with at least one incident. One
    aggregation (sum, sum of squares, max, count), partially combined in
    every task; no join back to the rows.
    """
    inc = F.col("incidents")
    g = yearly.groupBy("area", "year").agg(
        F.sum(inc).alias("_total"),
        F.sum(inc.cast("double") * inc.cast("double")).alias("_sq"),
        F.max(inc).alias("_top"),
        F.count(F.when(inc > 0, F.lit(1))).alias("categories"))
    total = F.col("_total")
    return g.select(
        "area", "year", total.cast("bigint").alias("incidents"),
        F.col("categories").cast("bigint"),
        F.when(total != 0, F.col("_top") / total).alias("top_share"),
        F.when(total != 0, F.col("_sq") / (total.cast("double") * total.cast("double")))
        .alias("hhi"))


def rolling_12_month_totals(counts: DataFrame) -> DataFrame:
    """Trailing twelve-month sum per (area, category) for every counts row.

    The window ranges over a month index, so months missing from the data
    count 0 and the first eleven months give partial sums. Each window
    partition is one (area, category) series, bounded by the number of months.
    """
    month_index = (F.year("month") * 12 + F.month("month")).cast("long")
    w = (Window.partitionBy("area", "category").orderBy(month_index)
         .rangeBetween(-11, 0))
    return counts.select("area", "category", "month", "incidents",
                         F.sum("incidents").over(w).alias("rolling_12"))


def export_area_category_wide(counts: DataFrame, months: list) -> DataFrame:
    """Summed counts per (area, category) with one column per month, as published.

    ``months`` are the output columns in order (dates), named 'YYYY-MM'. The counts are
    summed with a year's months side by side: a pivot would hold a row for each month
    and as many sums as there are columns.
    """
    sums = (F.sum(F.when(F.month("month") == m, F.col("incidents"))) for m in range(1, 13))
    years = counts.groupBy("area", "category", F.year("month").alias("_year")).agg(F.array(*sums).alias("_months"))
    entry = F.when(F.col("_year").isNotNull(), F.struct("_year", "_months"))
    pairs = years.groupBy("area", "category").agg(F.map_from_entries(F.collect_list(entry)).alias("_years"))
    return pairs.select("area", "category", *(
        F.coalesce(F.col("_years")[m.year][m.month - 1], F.lit(0)).alias(m.strftime("%Y-%m")) for m in months))
