"""League tables of areas: index, history, movers and display strings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areatally.functions.text import format_count, format_signed_pct
from areatally.operators.ranking import position_by
from areatally.operators.rollups import lit_or_col

INDEX_COLUMNS = ["area", "year", "incidents", "prior_incidents", "top_category",
                 "top_category_incidents", "change_vs_prior", "change_pct_vs_prior",
                 "rank"]


def _top_pick(cond):
    """Largest category under ``cond``, ties to the smallest name: min of
    (-incidents, category)."""
    return F.min(F.when(cond, F.struct((-F.col("incidents")).alias("neg"),
                                       F.col("category").alias("category"))))


def _with_change(df: DataFrame) -> DataFrame:
    change = F.col("incidents") - F.coalesce(F.col("prior_incidents"), F.lit(0))
    return (df.withColumn("change_vs_prior", change.cast("bigint"))
            .withColumn("change_pct_vs_prior",
                        F.when(F.col("prior_incidents") != 0,
                               F.col("change_vs_prior") / F.col("prior_incidents") * 100.0)))


def area_index(yearly: DataFrame, year=None, has_prior=None) -> DataFrame:
    """League table of areas for one year (default: latest year of the data).

    Per area: total in ``year``, total in the year before (null when the data
    has no such year), largest category and its total (ties to the smallest
    name; an all-zero area still gets one), change, percent change (null when
    the prior total is 0 or null) and a 1..n rank by total descending with
    ties by area. One aggregation over the yearly table, no self-join.
    ``year`` and ``has_prior`` (whether the data has the year before) may be
    given as scalar Columns computed from metadata, which spares two passes
    over the facts.
    """
    ranked = position_by(_year_rows(yearly, *_year_and_prior(yearly, year, has_prior)),
                         [F.col("incidents").desc(), F.col("area")])
    return ranked.select(*INDEX_COLUMNS)


def _year_and_prior(yearly: DataFrame, year, has_prior) -> tuple[Column, Column]:
    """The year of an index, and whether the data has the year before it."""
    y = (yearly.select(F.max("year")).scalar() if year is None else lit_or_col(year))
    if has_prior is None:
        has_prior = yearly.select(F.max(F.when(F.col("year") == y - 1, F.lit(True)))).scalar()
    else:
        has_prior = lit_or_col(has_prior)
    return y, has_prior


def _year_rows(yearly: DataFrame, y: Column, has_prior: Column) -> DataFrame:
    """The rows of :func:`area_index` without their rank."""
    # One aggregation over every yearly row of each area: areas without a row
    # in ``year`` still appear (with 0), and no self-join is needed.
    base = (
        yearly.groupBy("area")
        .agg(F.sum(F.when(F.col("year") == y, F.col("incidents")).otherwise(0))
             .alias("incidents"),
             F.sum(F.when(F.col("year") == y - 1, F.col("incidents")).otherwise(0))
             .alias("_prior"),
             _top_pick(F.col("year") == y).alias("_top"))
        .select("area", y.cast("int").alias("year"),
                F.col("incidents").cast("bigint"),
                F.when(F.coalesce(has_prior, F.lit(False)), F.col("_prior")).cast("bigint")
                .alias("prior_incidents"),
                F.col("_top.category").alias("top_category"),
                (-F.col("_top.neg")).cast("bigint").alias("top_category_incidents"))
    )
    return _with_change(base)


def area_indexes(yearly: DataFrame, key: str) -> DataFrame:
    """:func:`area_index` of the latest year for each ``key`` at once, each over its own rows of ``yearly``."""
    latest = (yearly.groupBy(key).agg(F.max("year").alias("_latest"), F.collect_set("year").alias("_years"))
              .select(key, "_latest", F.array_contains("_years", F.col("_latest") - 1).alias("_has_prior")))
    of_year = F.col("year") == F.col("_latest")
    base = (
        yearly.join(latest, key).groupBy(key, "area", "_latest", "_has_prior")
        .agg(F.sum(F.when(of_year, F.col("incidents")).otherwise(0)).alias("incidents"),
             F.sum(F.when(F.col("year") == F.col("_latest") - 1, F.col("incidents")).otherwise(0)).alias("_prior"),
             _top_pick(of_year).alias("_top"))
        .select(key, "area", F.col("_latest").cast("int").alias("year"), F.col("incidents").cast("bigint"),
                F.when(F.col("_has_prior"), F.col("_prior")).cast("bigint").alias("prior_incidents"),
                F.col("_top.category").alias("top_category"),
                (-F.col("_top.neg")).cast("bigint").alias("top_category_incidents")))
    ranked = position_by(_with_change(base), [F.col("incidents").desc(), F.col("area")], partition_by=[key])
    return ranked.select(key, *INDEX_COLUMNS)


def index_leader(yearly: DataFrame, year) -> DataFrame:
    """Rank 1 of :func:`area_index` for ``year``: one row of area and total,
    the largest total with ties to the smallest area. One aggregation and a
    global min; no area is ranked, so nothing is sorted."""
    y = lit_or_col(year)
    per_area = yearly.groupBy("area").agg(
        F.sum(F.when(F.col("year") == y, F.col("incidents")).otherwise(0)).alias("incidents"))
    top = per_area.agg(F.min(F.struct((-F.col("incidents")).alias("neg"),
                                      F.col("area").alias("area"))).alias("_top"))
    return top.select(F.col("_top.area").alias("area"),
                      (-F.col("_top.neg")).cast("bigint").alias("incidents"))


def yoy_area_league(yearly: DataFrame) -> DataFrame:
    """The area index for every year of the data at once.

    Per (area, year): total, largest category, the total of the year before
    (null when the data lacks that year), change and a per-year rank. The
    prior total comes from a window over each area's short yearly series.
    """
    per_year = (
        yearly.groupBy("area", "year")
        .agg(F.sum("incidents").alias("incidents"),
             _top_pick(F.lit(True)).alias("_top"))
    )
    w = Window.partitionBy("area").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_inc = F.lag("incidents").over(w)
    # One row per calendar year of the data: bounded by the time span.
    years = yearly.select("year").distinct()
    with_prior = (
        per_year.withColumn("_py", prev_year).withColumn("_pi", prev_inc)
        .join(F.broadcast(years.withColumnRenamed("year", "_data_py")
                          .withColumn("_ok", F.lit(True))),
              F.col("_data_py") == F.col("year") - 1, "left")
        .select("area", F.col("year").cast("int"), F.col("incidents").cast("bigint"),
                F.when(F.col("_ok"),
                       F.when(F.col("_py") == F.col("year") - 1, F.col("_pi"))
                       .otherwise(F.lit(0))).cast("bigint").alias("prior_incidents"),
                F.col("_top.category").alias("top_category"),
                (-F.col("_top.neg")).cast("bigint").alias("top_category_incidents"))
    )
    ranked = position_by(_with_change(with_prior),
                         [F.col("incidents").desc(), F.col("area")], partition_by=["year"])
    return ranked.select(*INDEX_COLUMNS)


def leading_areas(yearly: DataFrame, year, k: int) -> DataFrame:
    """The k best areas of a year (area, incidents, rank), without ranking the others:
    one aggregate and a bounded sort."""
    of_year = F.when(F.col("year") == lit_or_col(year), F.col("incidents")).otherwise(0)
    order = [F.desc("incidents"), F.col("area")]
    best = yearly.groupBy("area").agg(F.sum(of_year).cast("bigint").alias("incidents")).orderBy(*order).limit(k)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def top_areas(index: DataFrame, k: int = 15) -> DataFrame:
    """The k best-ranked areas of an index: area, incidents, rank."""
    return index.where(F.col("rank") <= k).select("area", "incidents", "rank")


def area_profile(yearly: DataFrame, area, year=None, has_prior=None) -> DataFrame:
    """One area's row of :func:`area_index`; none if the area is absent.

    Its rank is the number of areas ahead of it plus one, so no area is sorted and
    no ranking is stored. Only the totals of the others are computed.
    """
    y, has_prior = _year_and_prior(yearly, year, has_prior)
    name = lit_or_col(area)
    own = _year_rows(yearly.where(F.col("area") == name), y, has_prior)
    total = own.select("incidents").scalar()
    totals = yearly.groupBy("area").agg(
        F.sum(F.when(F.col("year") == y, F.col("incidents")).otherwise(0)).alias("_total"))
    ahead = totals.select(F.count_if((F.col("_total") > total) | ((F.col("_total") == total) & (F.col("area") < name))))
    return own.withColumn("rank", (ahead.scalar() + 1).cast("bigint")).select(*INDEX_COLUMNS)


def area_options(index: DataFrame, k: int = 250) -> DataFrame:
    """Picker order: areas ranked 1..k in rank order, then the rest by name."""
    top = index.where(F.col("rank") <= k).select("area", F.col("rank").alias("position"))
    n_top = top.select(F.count(F.lit(1))).scalar()
    rest = position_by(index.where(F.col("rank") > k).select("area"),
                       [F.col("area")], name="_p")
    return top.unionByName(rest.select("area", (F.col("_p") + n_top).alias("position")))


def rank_movers(league: DataFrame, year=None) -> DataFrame:
    """Areas ranked in both ``year`` and the year before, with the rank change."""
    y = league.select(F.max("year")).scalar() if year is None else lit_or_col(year)
    cur = league.where(F.col("year") == y).select("area", "rank")
    prev = league.where(F.col("year") == y - 1).select("area", F.col("rank").alias("prior_rank"))
    return (cur.join(prev, "area")
            .select("area", "rank", "prior_rank",
                    (F.col("prior_rank") - F.col("rank")).alias("rank_change")))


def area_category_movers(yearly: DataFrame, year=None, k: int = 100) -> DataFrame:
    """(area, category) pairs with the largest rises and falls against the year before.

    Both ranks are computed over every pair with a row in ``year``; rows are
    kept when either rank is at most ``k``.
    """
    y = yearly.select(F.max("year")).scalar() if year is None else lit_or_col(year)
    cur = yearly.where(F.col("year") == y).select("area", "category", "incidents")
    prev = (yearly.where(F.col("year") == y - 1)
            .select("area", "category", F.col("incidents").alias("prior_incidents")))
    pairs = (cur.join(prev, ["area", "category"], "left")
             .withColumn("prior_incidents", F.coalesce("prior_incidents", F.lit(0)).cast("bigint"))
             .withColumn("change", (F.col("incidents") - F.col("prior_incidents")).cast("bigint")))
    rise = position_by(pairs, [F.col("change").desc(), F.col("area"), F.col("category")],
                       name="rise_rank")
    both = position_by(rise, [F.col("change"), F.col("area"), F.col("category")],
                       name="fall_rank")
    return (both.where((F.col("rise_rank") <= k) | (F.col("fall_rank") <= k))
            .select("area", "category", "incidents", "prior_incidents", "change",
                    "rise_rank", "fall_rank"))


def format_index_display(index: DataFrame) -> DataFrame:
    """Display strings for the league: '12,345', '+25.0%', '-' for nulls."""
    return index.select(
        "area",
        format_count(F.col("incidents")).alias("incidents_text"),
        format_count(F.col("prior_incidents")).alias("prior_text"),
        format_signed_pct(F.col("change_pct_vs_prior")).alias("change_pct_text"),
    )


def top_category_per_area(yearly: DataFrame, year) -> DataFrame:
    """Largest category of each area in ``year`` (ties to the smallest name;
    an all-zero area still gets one), by one aggregation."""
    pick = (yearly.where(F.col("year") == lit_or_col(year)).groupBy("area")
            .agg(_top_pick(F.lit(True)).alias("_top")))
    return pick.select("area", F.col("_top.category").alias("top_category"),
                       (-F.col("_top.neg")).cast("bigint").alias("top_category_incidents"))
