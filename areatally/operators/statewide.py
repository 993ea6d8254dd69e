"""Statewide views: category totals, headline figures, trends and checks.

Statewide counts come from their own file and are never reconciled with the
area sources, except explicitly in :func:`state_area_reconciliation`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areatally.functions.cells import MONTH_ABBREVIATIONS
from areatally.operators.drilldown import DEFAULT_FROM_YEAR
from areatally.operators.ranking import small_rank
from areatally.operators.rollups import lit_or_col


def category_totals(state: DataFrame, year) -> DataFrame:
    """Per statewide category: total in ``year`` (0 if none) and its rank."""
    y = lit_or_col(year)
    totals = state.groupBy("category").agg(
        F.sum(F.when(F.year("month") == y, F.col("incidents")).otherwise(F.lit(0)))
        .cast("bigint").alias("incidents"))
    ranked = small_rank(totals, [F.col("incidents").desc(), F.col("category")])
    return ranked.select("category", y.cast("int").alias("year"), "incidents", "rank")


def top_categories(totals: DataFrame, k: int = 5) -> DataFrame:
    """The k best-ranked categories of :func:`category_totals`."""
    return totals.where(F.col("rank") <= k)


def headline_kpis(state: DataFrame, totals: DataFrame, top_area: DataFrame,
                  suburb_summary: DataFrame) -> DataFrame:
    """One-row overview headline.

    ``totals`` is :func:`category_totals` for the summary's latest year and
    ``top_area`` the one-row (area, incidents) leader of the area index. The
    statewide and suburb figures are combined as scalar subqueries over a
    one-row summary, never joined or reconciled.
    """
    y = suburb_summary.select("latest_year").scalar()
    yr = F.year("month")
    sums = state.select(F.struct(
        F.coalesce(F.sum(F.when(yr == y, F.col("incidents"))), F.lit(0)).alias("t"),
        F.coalesce(F.sum(F.when(yr == y - 1, F.col("incidents"))), F.lit(0)).alias("p"))
    ).scalar()
    total = sums.getField("t")
    prior = sums.getField("p")
    top_cat = totals.where(F.col("rank") == 1).select(
        F.struct("category", "incidents")).scalar()
    top_area = top_area.select(F.struct("area", "incidents")).scalar()
    return suburb_summary.select(
        F.col("latest_year").cast("int").alias("year"),
        total.cast("bigint").alias("total_incidents"),
        prior.cast("bigint").alias("prior_incidents"),
        F.when(prior != 0, (total - prior) / prior * 100.0).alias("change_pct"),
        top_cat.getField("category").alias("top_category"),
        top_cat.getField("incidents").cast("bigint").alias("top_category_incidents"),
        top_area.getField("area").alias("top_area"),
        top_area.getField("incidents").cast("bigint").alias("top_area_incidents"),
        F.col("area_count"), F.col("category_count"),
    )


def monthly_trend(state: DataFrame, categories=None, default_top: DataFrame | None = None,
                  from_year=DEFAULT_FROM_YEAR, to_year=None) -> DataFrame:
    """Statewide rows of the chosen categories in a year range.

    An empty or absent choice means the categories of ``default_top`` (the
    year's top five); it holds at most k rows, so it is broadcast.
    """
    to_year = state.select(F.year(F.max("month"))).scalar() if to_year is None else to_year
    rows = state.where(F.year("month").between(lit_or_col(from_year), lit_or_col(to_year)))
    if categories:
        rows = rows.where(F.col("category").isin(list(categories)))
    else:
        rows = rows.join(F.broadcast(default_top.select("category")), "category", "left_semi")
    return rows.select("category", "month", "incidents")


def seasonality_matrix(state: DataFrame, from_year=DEFAULT_FROM_YEAR, to_year=None) -> DataFrame:
    """Month-of-year x year statewide totals in long form; null where the
    statewide data has no such month."""
    to_year = state.select(F.year(F.max("month"))).scalar() if to_year is None else to_year
    sums = (state.groupBy(F.year("month").alias("year"), F.month("month").alias("month_num"))
            .agg(F.sum("incidents").alias("incidents")))
    spark = state.sparkSession
    names = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    grid = (spark.range(1, 13).select(F.col("id").cast("int").alias("month_num"))
            .select("month_num",
                    F.explode(F.sequence(lit_or_col(from_year), lit_or_col(to_year)))
                    .alias("year")))
    # A sequence from a later to an earlier year counts down; such a range is empty.
    grid = grid.where(lit_or_col(from_year) <= lit_or_col(to_year))
    return (grid.join(sums, ["year", "month_num"], "left")
            .select(F.col("month_num").cast("int"),
                    F.element_at(names, F.col("month_num")).alias("month_name"),
                    F.col("year").cast("int"),
                    F.col("incidents").cast("bigint")))


def _sum_of(src: str):
    """Sum of incidents of one tagged source; null when it has no rows."""
    return F.sum(F.when(F.col("src") == src, F.col("incidents")))


def state_area_reconciliation(state: DataFrame, area_yearly: DataFrame) -> DataFrame:
    """Statewide yearly totals per category against the LGA and suburb sums.

    ``area_yearly`` holds (source, area, category, year, incidents) for the
    area sources. The three inputs are tagged and unioned, then summed in one
    group-by with conditional sums; a source without a month of that year for
    the category gives null.
    """
    tagged = (
        state.select("category", F.year("month").alias("year"), F.lit("state").alias("src"),
                     "incidents")
        .unionByName(area_yearly.where(F.col("source").isin("lga", "suburb"))
                     .select("category", "year", F.col("source").alias("src"), "incidents"))
    )
    agg = tagged.groupBy("category", "year").agg(
        _sum_of("state").alias("state_incidents"), _sum_of("lga").alias("lga_incidents"),
        _sum_of("suburb").alias("suburb_incidents"))
    return agg.select(
        "category", F.col("year").cast("int"),
        F.col("state_incidents").cast("bigint"), F.col("lga_incidents").cast("bigint"),
        F.col("suburb_incidents").cast("bigint"),
        (F.col("state_incidents") - F.col("lga_incidents")).cast("bigint").alias("lga_gap"),
        (F.col("state_incidents") - F.col("suburb_incidents")).cast("bigint").alias("suburb_gap"),
    )


def forecast_state_monthly(state: DataFrame, horizon: int = 12) -> DataFrame:
    """Seasonal-naive forecast with a level adjustment, per category.

    For each of the ``horizon`` months after the last month of the data, the
    forecast is the same calendar month one year earlier, scaled by the ratio
    of the category's latest twelve months to the twelve before (1 when that
    ratio is undefined). Columns: category, month, forecast, base_month,
    level_ratio. The method is cheap, needs no Python, and is checked against
    a naive forecast on held-out months in the tests.
    """
    last = state.select(F.max("month")).scalar()
    months_back = F.months_between(last, F.col("month")).cast("int")
    level = state.groupBy("category").agg(
        F.sum(F.when(months_back.between(0, 11), F.col("incidents"))).alias("_recent"),
        F.sum(F.when(months_back.between(12, 23), F.col("incidents"))).alias("_before"))
    ratio = F.when(F.col("_before") > 0, F.col("_recent") / F.col("_before")).otherwise(F.lit(1.0))
    steps = (level.select("category", ratio.alias("level_ratio"),
                          F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
             .select("category", "level_ratio",
                     F.add_months(last, F.col("h")).alias("month"),
                     F.add_months(last, F.col("h") - 12).alias("base_month")))
    base = state.select("category", F.col("month").alias("base_month"),
                        F.col("incidents").alias("_base"))
    return (steps.join(base, ["category", "base_month"], "left")
            .select("category", "month",
                    (F.coalesce(F.col("_base"), F.lit(0)) * F.col("level_ratio"))
                    .alias("forecast"),
                    "base_month", "level_ratio"))


def category_change_league(state: DataFrame, year) -> DataFrame:
    """Statewide categories ranked by their change against the year before.

    Columns: category, year, incidents, prior_incidents, change, change_pct
    (null when the prior total is 0) and rank (largest rise first, ties by
    category). The category list is a fixed taxonomy, so the rank is a
    single small window.
    """
    y = lit_or_col(year)
    yr = F.year("month")
    t = state.groupBy("category").agg(
        F.sum(F.when(yr == y, F.col("incidents")).otherwise(0)).cast("bigint").alias("incidents"),
        F.sum(F.when(yr == y - 1, F.col("incidents")).otherwise(0)).cast("bigint")
        .alias("prior_incidents"))
    t = t.withColumn("change", F.col("incidents") - F.col("prior_incidents"))
    t = t.withColumn("change_pct", F.when(F.col("prior_incidents") != 0,
                                          F.col("change") / F.col("prior_incidents") * 100.0))
    ranked = small_rank(t, [F.col("change").desc(), F.col("category")])
    return ranked.select("category", y.cast("int").alias("year"), "incidents", "prior_incidents",
                         "change", "change_pct", "rank")
