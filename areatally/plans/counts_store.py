"""A stored long-counts table that releases are merged into.

The table lives in one folder, with a year's months side by side in a row, and grows by parts. Merging releases only writes their own rows. Readers
take each month's count from the newest release that has it, so the order of merges doesn't matter and a
release that is merged again changes nothing.

Parts are compacted by levels: once ``FANOUT`` parts of a level have gathered, they become one of the
next level, which keeps the newest count of each month. So a row is rewritten once a level, and after n merges
readers touch about ``FANOUT`` times log n parts. A state file, written last, names the parts that count. Readers
thus see a merge with its compactions as a whole or not at all, and keep their parts while
newer states appear. Of two writers at once the later one fails.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areatally.operators.releases import newest_months
from areatally.plans import storage
from areatally.sources.counts import (
    AREA_SOURCES,
    MONTHS,
    YEARS_A_TASK,
    file_year_counts,
    stored_years,
    years_of_months,
)
from areatally.sources.tables import tasks_for, write_table

FANOUT = 4
KEYS = "source string, released_at timestamp, area string, category string, file_id bigint"
KEY_COLUMNS = [f.split()[0] for f in KEYS.split(", ")]
STATE_SCHEMA = "parts array<struct<number:long,level:long>>, files array<long>"


@dataclass(frozen=True)
class State:
    """The parts that make up the table, as (number, level), and the files merged into it."""

    number: int = 0
    parts: tuple[tuple[int, int], ...] = ()
    files: frozenset[int] = frozenset()


def current_state(spark: SparkSession, root: str) -> State:
    """The newest complete state; an empty one for a new store."""
    for name in reversed(storage.list_dirs(spark, f"{root}/states")):
        if storage.is_committed(spark, f"{root}/states/{name}"):
            row = spark.read.schema(STATE_SCHEMA).json(f"{root}/states/{name}").first()
            return State(int(name), tuple((p.number, p.level) for p in row.parts), frozenset(row.files))
    return State()


def due_for_compaction(parts: tuple[tuple[int, int], ...]) -> tuple[tuple[int, int], ...]:
    """The parts of the lowest level that holds ``FANOUT`` or more; none if no level does."""
    for level in sorted({level for _, level in parts}):
        own = tuple(p for p in parts if p[1] == level)
        if len(own) >= FANOUT:
            return own
    return ()


def _read(spark: SparkSession, root: str, parts: tuple[tuple[int, int], ...]) -> DataFrame:
    return stored_years(spark, KEYS, [f"{root}/part={number:06d}" for number, _ in parts])


def _newest(stored: DataFrame) -> DataFrame:
    """The newest count of each month, found in tasks of bounded size."""
    return newest_months(stored.repartition(tasks_for(stored, YEARS_A_TASK), "area", "category"))


def _compacted(stored: DataFrame) -> DataFrame:
    """``stored`` without counts that a newer release replaces."""
    releases = F.array_distinct(F.transform(F.filter("months", lambda m: m.isNotNull()),
                                            lambda m: F.struct(m.released_at.alias("released_at"), m.file_id.alias("file_id"))))
    kept = _newest(stored).withColumn("_release", F.explode(releases))
    months = {m: F.element_at("months", m) for m in MONTHS}
    return kept.select("source", "_release.released_at", "area", "category", "_release.file_id", "year", *(
        F.when(month.file_id == F.col("_release.file_id"), month.incidents).alias(f"m{m}") for m, month in months.items()))


def stored_releases(spark: SparkSession, root: str) -> DataFrame:
    """The stored rows: of every month at least the count of the newest release that has it."""
    return _read(spark, root, current_state(spark, root).parts)


def current(spark: SparkSession, root: str) -> DataFrame:
    """The merged counts, with the ``file_id`` of the release that supplied each row."""
    return (_newest(stored_releases(spark, root))
            .select("source", "area", "category", "year", F.posexplode("months").alias("_i", "_m")).where("_m IS NOT NULL")
            .select("source", "area", "category", F.make_date("year", F.col("_i") + 1, F.lit(1)).alias("month"),
                    "_m.incidents", "_m.file_id"))


def merge_release(spark: SparkSession, root: str, counts: DataFrame, files: set[int] = frozenset()) -> None:
    """Merge the per-file counts of one or more releases, a row per month or year, into the store. ``files``
    are the ids of files without any count, which are merged by being noted."""
    if "month" in counts.columns:
        counts = years_of_months(counts, KEY_COLUMNS)
    before = current_state(spark, root)
    used = [int(d[len("part="):]) for d in storage.list_dirs(spark, root) if d.startswith("part=")]
    number = max(used, default=0) + 1
    write_table(counts.select(*KEY_COLUMNS, "year", *(f"m{m}" for m in MONTHS)), f"{root}/part={number:06d}", mode="errorifexists")
    parts = (*before.parts, (number, 0))
    merged = {r.file_id for r in _read(spark, root, ((number, 0),)).select("file_id").distinct().collect()}
    while old := due_for_compaction(parts):
        number += 1
        write_table(_compacted(_read(spark, root, old)), f"{root}/part={number:06d}", mode="errorifexists")
        parts = (*(p for p in parts if p not in old), (number, old[0][1] + 1))
    state = spark.createDataFrame([([*parts], sorted(before.files | merged | set(files)))], STATE_SCHEMA)
    state.coalesce(1).write.mode("errorifexists").json(f"{root}/states/{before.number + 1:06d}")


def merge_new_releases(spark: SparkSession, root: str, source_files: DataFrame, count_rows: DataFrame) -> DataFrame:
    """Merge the area releases that the store lacks, and return the merged counts. Only their lines are read."""
    known = current_state(spark, root).files
    ids = source_files.where(F.col("source").isin(*AREA_SOURCES)).select("file_id").collect()  # a row per release
    new = sorted({r.file_id for r in ids} - known)
    if new:
        counts = file_year_counts(source_files.where(F.col("file_id").isin(new)), count_rows)
        merge_release(spark, root, counts, set(new))
    return current(spark, root)
