"""Drill-downs into one area or a few areas: the tables behind area views.

Selections follow one rule: ``None`` means no filter and an empty list means
no rows. Year ranges are inclusive; the upper bound may be a Column (for
example the latest year of another source, as a scalar subquery).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areatally.operators.ranking import small_rank
from areatally.operators.rollups import lit_or_col

DEFAULT_FROM_YEAR = 2016


def _in_list(col: str, values):
    if values is None:
        return F.lit(True)
    values = list(values)
    if not values:
        return F.lit(False)
    return F.col(col).isin(values)


def _year_range(year_col, from_year, to_year):
    return year_col.between(lit_or_col(from_year), lit_or_col(to_year))


def _month_range(from_year, to_year):
    """Date bounds on ``month`` (pushed to Parquet, unlike ``year(month)``)."""
    lo = F.make_date(lit_or_col(from_year), F.lit(1), F.lit(1))
    hi = F.make_date(lit_or_col(to_year), F.lit(12), F.lit(1))
    return F.col("month").between(lo, hi)


def area_annual_trend(yearly: DataFrame, area: str, categories=None,
                      from_year=DEFAULT_FROM_YEAR, to_year=None) -> DataFrame:
    """Incidents per (year, category) of one area over a year range."""
    to_year = yearly.select(F.max("year")).scalar() if to_year is None else to_year
    return (
        yearly.where((F.col("area") == lit_or_col(area)) & _in_list("category", categories)
                     & _year_range(F.col("year"), from_year, to_year))
        .groupBy("year", "category").agg(F.sum("incidents").alias("incidents"))
    )


def compare_areas(yearly: DataFrame, areas=None, categories=None,
                  from_year=DEFAULT_FROM_YEAR, to_year=None) -> DataFrame:
    """Incidents per (area, year) over the chosen categories, for comparison."""
    to_year = yearly.select(F.max("year")).scalar() if to_year is None else to_year
    return (
        yearly.where(_in_list("area", areas) & _in_list("category", categories)
                     & _year_range(F.col("year"), from_year, to_year))
        .groupBy("area", "year").agg(F.sum("incidents").alias("incidents"))
    )


def area_monthly_detail(counts: DataFrame, area: str, categories=None,
                        from_year=DEFAULT_FROM_YEAR, to_year=None) -> DataFrame:
    """Incidents per (month, category) of one area in a year range."""
    to_year = counts.select(F.year(F.max("month"))).scalar() if to_year is None else to_year
    return (
        counts.where((F.col("area") == lit_or_col(area)) & _in_list("category", categories)
                     & _month_range(from_year, to_year))
        .groupBy("month", "category").agg(F.sum("incidents").alias("incidents"))
    )


def area_series(counts: DataFrame, area: str, category: str | None = None) -> DataFrame:
    """Monthly series of one area (one category or all) over every month of
    the source, 0 where the area has nothing."""
    months = counts.select("month").distinct()
    cond = F.col("area") == lit_or_col(area)
    if category is not None:
        cond = cond & (F.col("category") == lit_or_col(category))
    sums = counts.where(cond).groupBy("month").agg(F.sum("incidents").alias("_s"))
    return (months.join(sums, "month", "left")
            .select("month", F.coalesce("_s", F.lit(0)).cast("bigint").alias("incidents")))


def area_categories(yearly: DataFrame, area: str) -> DataFrame:
    """Sorted categories recorded for one area, with their 1-based position."""
    cats = yearly.where(F.col("area") == lit_or_col(area)).select("category").distinct()
    return small_rank(cats, [F.col("category")], name="position") \
        .select("category", F.col("position").cast("int"))


def default_categories(area_cats: DataFrame, preferred: DataFrame, k: int = 4) -> DataFrame:
    """Default category choice for an area.

    ``preferred`` has (category, pref) in preference order. The first k
    preferred categories the area has win; when it has none, its first k
    categories alphabetically.
    """
    matches = area_cats.select("category").join(preferred.select("category", "pref"),
                                                "category")
    has_match = matches.select(F.count(F.lit(1)) > 0).scalar()
    picked = (matches.where(has_match).select("category", F.col("pref").cast("double").alias("o"))
              .unionByName(area_cats.where(~has_match)
                           .select("category", F.col("position").cast("double").alias("o"))))
    ranked = small_rank(picked, [F.col("o"), F.col("category")], name="position")
    return ranked.where(F.col("position") <= k) \
        .select("category", F.col("position").cast("int"))


def intensity_matrix(yearly: DataFrame, area: str, from_year=DEFAULT_FROM_YEAR,
                     to_year=None, latest_year=None) -> DataFrame:
    """Category x year totals of one area's twelve largest categories.

    The window is ``max(from_year, latest_year - 9)`` to ``to_year``; an old
    range gives an empty window. Categories are ranked by their window total
    (ties by name); every year of the window that has data appears for each
    kept category, 0 where the category has none.
    """
    latest = yearly.select(F.max("year")).scalar() if latest_year is None \
        else lit_or_col(latest_year)
    hi = latest if to_year is None else lit_or_col(to_year)
    lo = F.greatest(lit_or_col(from_year), latest - 9)
    rows = yearly.where((F.col("area") == lit_or_col(area)) & F.col("year").between(lo, hi))
    totals = rows.groupBy("category").agg(F.sum("incidents").alias("_t"))
    top = small_rank(totals, [F.col("_t").desc(), F.col("category")], name="_r") \
        .where(F.col("_r") <= 12)
    years = rows.select("year").distinct()
    grid = (top.select("category", F.explode(F.sequence(lo, hi)).alias("year"))
            .join(years, "year", "left_semi"))
    sums = rows.groupBy("category", "year").agg(F.sum("incidents").alias("_s"))
    return (grid.join(sums, ["category", "year"], "left")
            .select("category", F.col("year").cast("int"),
                    F.coalesce("_s", F.lit(0)).cast("bigint").alias("incidents")))


def slice_counts(df: DataFrame, areas=None, categories=None, from_year=None,
                 to_year=None) -> DataFrame:
    """AND of area and category membership and an inclusive year range.

    Works on yearly tables (``year`` column) and monthly ones (``month``,
    filtered by dates so the range reaches the Parquet scan).
    """
    cond = _in_list("area", areas) & _in_list("category", categories)
    if from_year is not None or to_year is not None:
        lo = 1 if from_year is None else from_year
        hi = 9999 if to_year is None else to_year
        cond = cond & (_year_range(F.col("year"), lo, hi) if "year" in df.columns
                       else _month_range(lo, hi))
    return df.where(cond)


def distinct_values(df: DataFrame, col: str, where=None) -> DataFrame:
    """Sorted distinct non-null values of one column (optionally filtered),
    with their 1-based position; for pickers over small domains."""
    rows = df if where is None else df.where(where)
    vals = rows.where(F.col(col).isNotNull()).select(col).distinct()
    return small_rank(vals, [F.col(col)], name="position")


def keep_top_categories(df: DataFrame, k: int) -> DataFrame:
    """Rows of the k categories with the largest totals (ties by name).

    The top-k list has at most k rows, so the semi join broadcasts it.
    """
    totals = df.groupBy("category").agg(F.sum("incidents").alias("_t"))
    top = (small_rank(totals, [F.col("_t").desc(), F.col("category")], name="_r")
           .where(F.col("_r") <= k).select("category"))
    return df.join(F.broadcast(top), "category", "left_semi")
