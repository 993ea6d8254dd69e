"""Releases of one area source: merging, revisions and period unions.

A later release of a source repeats the whole history, revises recent
months, adds areas and drops some. These operators work on per-file long
counts (``file_counts``), so each release is read with its own header layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areatally.operators.joins import broadcast_if_small
from areatally.sources.counts import MONTHS, years_of_months

_KEY = ["source", "area", "category", "month"]


def _release_order():
    return F.struct(F.col("released_at"), F.col("file_id"))


def newest_rows(file_counts: DataFrame) -> DataFrame:
    """Of each key the row of the newest release that has it, with that release's time and file."""
    best = F.max_by(F.struct("incidents", "file_id", "released_at"), _release_order())
    return file_counts.groupBy(*_KEY).agg(best.alias("_b")).select(*_KEY, "_b.*")


def newest_months(years: DataFrame) -> DataFrame:
    """:func:`newest_rows` of counts with a row per year: ``months`` has twelve structs like its rows, null for
    months that no release has."""
    def newest(m: int) -> Column:
        has = F.col(f"m{m}").isNotNull()
        return F.max_by(F.struct(F.col(f"m{m}").alias("incidents"), "file_id", "released_at"), F.when(has, _release_order()))

    return years.groupBy("source", "area", "category", "year").agg(F.array(*map(newest, MONTHS)).alias("months"))


def merge_releases(file_counts: DataFrame) -> DataFrame:
    """Fold every release into the counts, oldest first, as one aggregation.

    Applying releases in (released_at, file_id) order, where each release
    replaces the rows it has and keeps the others, leaves for every key the
    row of the newest release holding it. That is a ``max_by`` per key, which
    Spark pre-aggregates in every task; applying a release twice changes
    nothing.
    """
    return newest_rows(file_counts).select(*_KEY, "incidents", "file_id")


def apply_release(stored: DataFrame, release: DataFrame) -> DataFrame:
    """Upsert one release into stored counts (both with the merged schema).

    Rows of ``stored`` whose key the release has are replaced; all other rows
    stay. Re-applying the same release yields the same table.
    """
    kept = stored.join(release.select(*_KEY), _KEY, "left_anti")
    return kept.unionByName(release.select(*_KEY, "incidents", "file_id"))


def release_revisions(file_counts: DataFrame, layouts: DataFrame) -> DataFrame:
    """Monthly counts each release revised against the release just before it.

    Only keys present in both releases with different incidents are listed.
    """
    return year_revisions(years_of_months(file_counts, ["source", "file_id", "area", "category"]), layouts)


def year_revisions(years: DataFrame, layouts: DataFrame) -> DataFrame:
    """:func:`release_revisions` of counts with a row per year and the columns ``m1`` to ``m12``.

    The releases of an area, category and year stand side by side, so counts are compared without a join.
    """
    order = F.broadcast(layouts.select("file_id", "prev_file_id", "release_seq"))  # a row per file
    before = Window.partitionBy("source", "area", "category", "year").orderBy("release_seq")
    months = F.array(*(f"m{m}" for m in MONTHS))
    pairs = (years.join(order, "file_id")
             .select("source", "file_id", "prev_file_id", "release_seq", "area", "category", "year", months.alias("_new"))
             .withColumns({"_old_file": F.lag("file_id").over(before), "_old": F.lag("_new").over(before)})
             .where((F.col("_old_file") == F.col("prev_file_id")) & (F.col("_new") != F.col("_old"))))
    return (pairs.select("source", F.col("prev_file_id").alias("old_file_id"), F.col("file_id").alias("new_file_id"),
                         "area", "category", "year", "_old", F.posexplode("_new").alias("_i", "new_incidents"))
            .withColumn("old_incidents", F.element_at("_old", F.col("_i") + 1))
            .where(F.col("old_incidents") != F.col("new_incidents"))
            .select("source", "old_file_id", "new_file_id", "area", "category",
                    F.make_date("year", F.col("_i") + 1, F.lit(1)).alias("month"), "old_incidents", "new_incidents"))


def month_suppliers(layouts: DataFrame) -> DataFrame:
    """Per (source, month): the newest release whose headers include it."""
    months = layouts.select("source", "file_id", "released_at",
                            F.explode("months").alias("month"))
    return (months.groupBy("source", "month")
            .agg(F.max_by("file_id", _release_order()).alias("file_id")))


def union_release_periods(file_counts: DataFrame, layouts: DataFrame) -> DataFrame:
    """One series per source with each month taken from the newest release
    that has it; months are never counted twice."""
    sup = broadcast_if_small(month_suppliers(layouts))
    return (file_counts.join(sup, ["source", "file_id", "month"], "left_semi")
            .select("source", "area", "category", "month", "incidents", "file_id"))


def release_area_changes(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Areas each release added or dropped against the release before it.

    Presence is read from the data lines directly (distinct file and area),
    with no month explode. Columns: source, old_file_id, new_file_id, area,
    change ('added' or 'dropped').
    """
    present = lines.select("file_id", "area").distinct()
    pairs = broadcast_if_small(layouts.where(F.col("prev_file_id").isNotNull())
                               .select("source", "file_id", "prev_file_id"))
    new = present.join(pairs, "file_id").select(
        "source", F.col("prev_file_id").alias("old_file_id"),
        F.col("file_id").alias("new_file_id"), "area")
    old = present.join(pairs.withColumnRenamed("file_id", "new_file_id")
                       .withColumnRenamed("prev_file_id", "file_id"), "file_id") \
        .select("source", F.col("file_id").alias("old_file_id"), "new_file_id", "area")
    keys = ["source", "old_file_id", "new_file_id", "area"]
    added = new.join(old, keys, "left_anti").withColumn("change", F.lit("added"))
    dropped = old.join(new, keys, "left_anti").withColumn("change", F.lit("dropped"))
    return added.unionByName(dropped)
