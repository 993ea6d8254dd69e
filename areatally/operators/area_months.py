"""Every area's monthly series, its trend, and months that stand out from earlier years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

YEARS_BEFORE = 5
LEAST_SPREAD = 1
SPREADS = 3
WINDOW = 24


def area_series_all_areas(counts: DataFrame) -> DataFrame:
    """Incidents per source, area and month over all categories.

    The long counts hold every month of a source for each of its areas, so
    no series has gaps.
    """
    return counts.groupBy("source", "area", "month").agg(F.sum("incidents").alias("incidents"))


def unusual_area_months(counts: DataFrame) -> DataFrame:
    """Months far above the same calendar month of the five years before.

    ``expected`` is the mean of those five counts. A month is listed when it exceeds
    that by more than three times their standard deviation, taken as at least 1. Months
    without all five are not judged. The test runs on whole numbers (both
    sides times five, then squared), so no rounding can tip it.
    """
    before = (Window.partitionBy("source", "area", "category", F.month("month")).orderBy(F.year("month"))
              .rangeBetween(-YEARS_BEFORE, -1))
    n = F.col("incidents").cast("decimal(19,0)")
    judged = counts.select(
        "source", "area", "category", "month", "incidents", F.count(F.lit(1)).over(before).alias("_years"),
        F.sum(n).over(before).alias("_sum"), F.sum(n * n).over(before).alias("_squares"))
    excess = F.col("incidents") * YEARS_BEFORE - F.col("_sum")
    spread = F.col("_squares") * YEARS_BEFORE - F.col("_sum") * F.col("_sum")
    return (judged.where(F.col("_years") == YEARS_BEFORE)
            .where((excess > SPREADS * LEAST_SPREAD * YEARS_BEFORE) & (excess * excess > spread * SPREADS**2))
            .select("source", "area", "category", "month", "incidents",
                    (F.col("_sum").cast("double") / YEARS_BEFORE).alias("expected")))


def label_area_trends(counts: DataFrame, months: DataFrame | None = None) -> DataFrame:
    """Label the trend of every area and category over the ``WINDOW`` months up to its source's latest one.

    ``prior_incidents`` and ``incidents`` are the sums of the two halves. ``score`` is Kendall's: the pairs of
    months with a rise less those with a fall. The trend is ``Up`` or ``Down`` where that is unlikely by chance
    (two-sided, 5 %), with the variance that allows for equal values, else ``Stable``. All is compared in whole
    numbers. A source that lacks one of the months gives no rows. ``months`` has each ``month`` of each ``source``, if
    that is known without reading the counts.
    """
    latest = (counts if months is None else months).groupBy("source").agg(F.max("month").alias("_latest"))
    recent = counts.join(F.broadcast(latest), "source").where(F.col("month") > F.add_months("_latest", -WINDOW))
    series = recent.groupBy("source", "area", "category").agg(
        F.array_sort(F.collect_list(F.struct("month", "incidents"))).alias("_months")).where(F.size("_months") == WINDOW)

    def total(values: Column, of) -> Column:
        return F.aggregate(values, F.lit(0).cast("long"), lambda t, x: t + of(x))

    n = F.col("_n")
    places = F.sequence(F.lit(1), F.lit(WINDOW))
    score = total(places, lambda i: total(F.slice(n, 1, i - 1), lambda x: F.signum(F.element_at(n, i) - x).cast("long")))
    # A group of t equal values counts t (t - 1) (2t + 5): each of its values adds the rest.
    equal = total(n, lambda x: (F.size(F.filter(n, lambda y: y == x)) - 1) * (2 * F.size(F.filter(n, lambda y: y == x)) + 5))
    half, change = WINDOW // 2, F.col("incidents") - F.col("prior_incidents")
    square = F.col("score") * F.col("score")
    is_chance = 18 * 10_000 * square <= 38_416 * (WINDOW * (WINDOW - 1) * (2 * WINDOW + 5) - F.col("_equal"))
    return (series.withColumn("_n", F.transform("_months", lambda m: m.incidents))
            .select("source", "area", "category", total(F.slice(n, 1, half), lambda x: x).alias("prior_incidents"),
                    total(F.slice(n, half + 1, half), lambda x: x).alias("incidents"), score.alias("score"),
                    equal.alias("_equal"))
            .select("source", "area", "category", "prior_incidents", "incidents",
                    (F.try_divide(change, F.col("prior_incidents")) * 100.0).alias("change_pct"), "score",
                    F.when(is_chance, "Stable").when(F.col("score") > 0, "Up").otherwise("Down").alias("trend")))
