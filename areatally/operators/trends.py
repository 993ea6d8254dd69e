"""Views over the published trend table: pickers, leagues and long form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areatally.operators.ranking import position_by, small_rank
from areatally.operators.rollups import lit_or_col
from areatally.sources import counts as counts_src

# Offence type the LGA views open with when it is published.
PREFERRED_OFFENCE_TYPE = "Domestic violence related assault"


def trend_summary(trends: DataFrame) -> DataFrame:
    """Exact numbers of distinct LGAs and offence types (footnotes included)."""
    return trends.agg(F.countDistinct("lga").alias("lga_count"),
                      F.countDistinct("offence_type").alias("offence_type_count"))


def default_offence_type(trends: DataFrame) -> DataFrame:
    """The preferred offence type when published, else the smallest name."""
    picked = trends.agg(
        F.max(F.when(F.col("offence_type") == PREFERRED_OFFENCE_TYPE, F.lit(True))).alias("_has"),
        F.min("offence_type").alias("_min"))
    return (picked.select(F.when(F.col("_has"), F.lit(PREFERRED_OFFENCE_TYPE))
                          .otherwise(F.col("_min")).alias("offence_type"))
            .where(F.col("offence_type").isNotNull()))


def _offence(trends: DataFrame, offence_type):
    if offence_type is None:
        return default_offence_type(trends).select("offence_type").scalar()
    return lit_or_col(offence_type)


def rank_lgas_by_metric(trends: DataFrame, offence_type=None, metric: str = "rate",
                        k: int = 25) -> DataFrame:
    """League of LGAs for one offence type by published rate or latest count.

    Top-k is taken with a bounded sort (each task keeps its best k), then the
    k survivors are numbered.
    """
    if metric not in ("rate", "incidents_2025"):
        raise ValueError(f"unknown metric {metric!r}")
    ot = _offence(trends, offence_type)
    order = [F.col(metric).desc(), F.col("lga"), F.col("row_no")]
    best = (trends.where((F.col("offence_type") == ot) & F.col(metric).isNotNull())
            .orderBy(*order).limit(k))
    return small_rank(best, order, name="position").select(
        F.col("position").cast("int"), "row_no", "lga", "incidents_2025", "rate",
        "published_rank", "trend_2y", "trend_10y")


def rate_vs_volume(trends: DataFrame, offence_type=None) -> DataFrame:
    """Rows of one offence type with both a published rate and a latest count."""
    ot = _offence(trends, offence_type)
    return (trends.where((F.col("offence_type") == ot) & F.col("rate").isNotNull()
                         & F.col("incidents_2025").isNotNull())
            .select("row_no", "lga", "incidents_2025", "rate", "trend_2y"))


def trends_long(trends: DataFrame) -> DataFrame:
    """One row per trend row and year of the table; null counts kept."""
    cols = [c for c in trends.columns if c.startswith("incidents_")]
    long = trends.unpivot(["row_no", "lga", "offence_type"], cols, "_name", "incidents")
    return long.select("row_no", "lga", "offence_type",
                       F.regexp_extract("_name", r"([0-9]{4})", 1).cast("int").alias("year"),
                       F.col("incidents").cast("double"))


def compare_trend_years(trends: DataFrame, offence_type=None, lgas=None,
                        from_year: int = 2016, to_year: int = 2025) -> DataFrame:
    """Published annual counts of chosen LGAs for one offence type, long form.

    ``lgas`` defaults to the LGAs of the five best rows by rate. Both year
    bounds apply.
    """
    ot = _offence(trends, offence_type)
    rows = trends.where(F.col("offence_type") == ot)
    if lgas is None:
        # At most five rows (the top five by rate).
        chosen = rank_lgas_by_metric(trends, offence_type, "rate", 5).select("lga")
        rows = rows.join(F.broadcast(chosen), "lga", "left_semi")
    else:
        rows = rows.where(F.col("lga").isin(list(lgas)))
    return (trends_long(rows)
            .where(F.col("year").between(from_year, to_year))
            .select("row_no", "lga", "year", "incidents"))


def lga_options(trends: DataFrame) -> DataFrame:
    """Distinct LGAs in code-point order with their 1-based position."""
    lgas = trends.where(F.col("lga").isNotNull()).select("lga").distinct()
    return position_by(lgas, [F.col("lga")], name="position")


def reconcile_trends(long_trends: DataFrame, source_files: DataFrame, count_rows: DataFrame) -> DataFrame:
    """Each published annual count of :func:`trends_long` against the latest monthly LGA counts.

    ``counted`` sums the lines of that LGA whose category or subcategory is the offence type; a line for which
    both are counts once. It is null without such a line and for years of which the counts lack a month.
    """
    layouts = counts_src.file_layouts(source_files, ["lga"]).where("release_no = 1")
    detail = F.array_position("headers", F.lit("Subcategory")).cast("int")
    layouts = layouts.join(source_files.select("file_id", F.nullif(detail, F.lit(0)).alias("detail")), "file_id")
    lines = counts_src.keep_data_lines(counts_src.count_lines(count_rows, layouts))
    names = F.array_distinct(F.array("category", F.try_element_at("cells", F.col("detail"))))
    named = lines.withColumn("name", F.explode(names))
    # Only what was published is counted.
    wanted = long_trends.select(F.col("lga").alias("area"), F.col("offence_type").alias("name")).distinct()
    counted = (counts_src.explode_months(named.join(wanted, ["area", "name"], "left_semi"), ["area", "name"])
               .groupBy(F.col("area").alias("lga"), F.col("name").alias("offence_type"), F.year("month").alias("year"))
               .agg(F.sum("incidents").alias("counted"), F.count_distinct("month").alias("_months"))
               .where("_months = 12").drop("_months"))
    return (long_trends.join(counted, ["lga", "offence_type", "year"], "left")
            .select("row_no", "year", "lga", "offence_type", F.col("incidents").alias("published"), "counted",
                    (F.col("incidents") - F.col("counted")).alias("gap")))
