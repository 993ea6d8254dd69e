"""Release merging, revisions and period unions against a plain fold."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from areatally.operators import releases
from areatally.operators.validation import validate_count_rows
from areatally.plans import counts_store
from areatally.sources.counts import file_counts, file_layouts, file_year_counts
from tests.builders import ts

H1 = ["Suburb", "Offence category", "Jan 2024", "Feb 2024"]
H2 = ["Suburb", "Offence category", "Feb 2024", "Mar 2024"]
H3 = ["Suburb", "Offence category", "Jan 2024", "Feb 2024", "Mar 2024", "Apr 2024"]


@pytest.fixture(scope="module")
def history(spark):
    sf = spark.createDataFrame(
        [(1, "a", "suburb", "Suburb", ts(1), 0, H1), (2, "b", "suburb", "Suburb", ts(2), 0, H2),
         (3, "c", "suburb", "Suburb", ts(3), 0, H3)],
        "file_id bigint, path string, source string, area_header string, "
        "released_at timestamp, header_row int, headers array<string>")
    cr = spark.createDataFrame([
        (1, 0, ["Ash", "Theft", "1", "2"]), (1, 1, ["Old", "Theft", "5", "5"]),
        (2, 0, ["Ash", "Theft", "3", "4"]), (2, 0, ["Ash", "Theft", "3", "4"]),
        (3, 0, ["Ash", "Theft", "1", "9", "4", "7"]), (3, 1, ["New", "Fraud", "0", "0", "1"]),
        (3, 2, ["Offence category", "Offence category", "x", "y", "z", "w"]),
        (3, 3, ["Ash", "", "1", "1", "1", "1"]), (3, 4, ["Ash", "Theft", "nc", "1", " 2", "3.5"]),
    ], "file_id bigint, row_no bigint, cells array<string>")
    return sf, cr


def test_merge_equals_sequential_fold(spark, history):
    sf, cr = history
    fc = file_counts(sf, cr)
    merged = {(r.area, r.category, r.month): (r.incidents, r.file_id)
              for r in releases.merge_releases(fc).collect()}
    stored = None
    for fid in (1, 2, 3, 3):  # the last release applied twice
        rel = fc.where(F.col("file_id") == fid).select("source", "area", "category", "month",
                                                     "incidents", "file_id")
        stored = rel if stored is None else releases.apply_release(stored, rel)
    folded = {(r.area, r.category, r.month): (r.incidents, r.file_id) for r in stored.collect()}
    assert merged == folded
    assert merged[("Old", "Theft", dt.date(2024, 1, 1))] == (5, 1)
    assert merged[("Ash", "Theft", dt.date(2024, 2, 1))] == (10, 3)


def test_revisions_and_union(spark, history):
    sf, cr = history
    fc = file_counts(sf, cr)
    lay = file_layouts(sf)
    rev = {(r.old_file_id, r.new_file_id, r.month): (r.old_incidents, r.new_incidents)
           for r in releases.release_revisions(fc, lay).collect()}
    assert rev == {(1, 2, dt.date(2024, 2, 1)): (2, 3),
                   (2, 3, dt.date(2024, 2, 1)): (3, 10), (2, 3, dt.date(2024, 3, 1)): (4, 6)}
    union = {(r.area, r.month): (r.incidents, r.file_id)
             for r in releases.union_release_periods(fc, lay).collect()}
    assert union[("Ash", dt.date(2024, 1, 1))] == (1, 3)
    assert ("Old", dt.date(2024, 1, 1)) not in union


def test_validation(spark, history):
    sf, cr = history
    got = {(r.file_id, r.row_no): (r.reason, r.bad_cells)
           for r in validate_count_rows(cr, file_layouts(sf)).collect()}
    assert got == {(3, 1): ("short", 0), (3, 2): ("header_repeat", 4),
                   (3, 3): ("no_category", 0), (3, 4): ("bad_cells", 2)}


def test_stored_merge_is_idempotent_in_any_order(spark, history, scratch):
    fc = file_counts(*history)
    root = f"{scratch}/store"
    folded = sorted(map(tuple, releases.merge_releases(fc).collect()))
    for fid in (2, 1, 3):
        counts_store.merge_release(spark, root, fc.where(F.col("file_id") == fid))
    assert sorted(map(tuple, counts_store.current(spark, root).collect())) == folded
    counts_store.merge_release(spark, root, fc.where(F.col("file_id") == 1))
    assert sorted(map(tuple, counts_store.current(spark, root).collect())) == folded


def test_many_merges_leave_few_parts_and_readers_keep_theirs(spark, history, scratch, monkeypatch):
    monkeypatch.setattr(counts_store, "FANOUT", 2)
    files, lines = history
    fc, root = file_counts(files, lines).cache(), f"{scratch}/store"
    expected = sorted(map(tuple, releases.merge_releases(fc).collect()))
    counts_store.merge_release(spark, root, fc.where("file_id = 1"))
    reader = counts_store.current(spark, root)
    before = sorted(map(tuple, reader.collect()))
    for fid in (2, 3, 1, 2):
        counts_store.merge_release(spark, root, fc.where(F.col("file_id") == fid))
    assert len(counts_store.current_state(spark, root).parts) == 2
    assert sorted(map(tuple, counts_store.current(spark, root).collect())) == expected
    assert sorted(map(tuple, reader.collect())) == before
    # A merge that stopped before its state was written doesn't show.
    fc.where("file_id = 1").withColumn("incidents", F.lit(99)).write.parquet(f"{root}/part=000099")
    assert sorted(map(tuple, counts_store.current(spark, root).collect())) == expected
    fc.unpersist()


def test_parts_grow_with_the_logarithm_of_merges():
    parts, most = (), 0
    for number in range(1000):
        parts = (*parts, (number, 0))
        while old := counts_store.due_for_compaction(parts):
            parts = (*(p for p in parts if p not in old), (number, old[0][1] + 1))
        most = max(most, len(parts))
    assert most <= 3 * 5  # up to three parts on each of five levels


def test_releases_are_compared_without_a_further_shuffle(spark, history):
    sf, cr = history
    revised = releases.year_revisions(file_year_counts(sf, cr), file_layouts(sf))
    dealt = re.findall(r"Exchange hashpartitioning\((\w+)#", revised._jdf.queryExecution().executedPlan().toString())
    assert [key for key in dealt if key in ("area", "old_file_id", "new_file_id")] == ["area"]
    plain = releases.release_revisions(file_counts(sf, cr), file_layouts(sf))
    assert sorted(map(tuple, revised.collect())) == sorted(map(tuple, plain.collect()))
    assert revised.count() == 3


def test_scattered_and_repeated_month_columns(spark):
    """Made-up cells: separators, blanks, nulls, a short line and numbers with spaces."""
    files = spark.createDataFrame(
        [(1, "suburb", "Suburb", dt.datetime(2024, 1, 1), ["Jan 2024", "Suburb", "Offence category", "Mar 2024", "Jan 2024"])],
        "file_id long, source string, area_header string, released_at timestamp, headers array<string>")
    lines = spark.createDataFrame(
        [(1, 0, ["5", "Ash", "Theft", "1\x1f2", " 7 "]), (1, 0, ["5", "Ash", "Theft", "1\x1f2", " 7 "]),
         (1, 1, ["1", "Ash", "Theft", "4"]), (1, 2, [None, "Elm", "Theft", "", "3"])],
        "file_id long, row_no long, cells array<string>")
    assert {(r.area, r.month.month): r.incidents for r in file_counts(files, lines).collect()} == {
        ("Ash", 1): 13, ("Ash", 3): 4, ("Elm", 1): 3, ("Elm", 3): 0}


def test_a_store_keeps_a_years_months_in_a_row_and_reads_older_parts(spark, history, scratch):
    files, lines = history
    fc, root = file_counts(files, lines), f"{scratch}/store"
    counts_store.merge_new_releases(spark, root, files.where("file_id > 1"), lines)
    assert counts_store.stored_releases(spark, root).count() == 4  # not one row per month
    # The first release as an older store has it: a row per month.
    fc.where("file_id = 1").write.parquet(f"{root}/part=000002")
    state = spark.createDataFrame([([(1, 0), (2, 0)], [1, 2, 3])], counts_store.STATE_SCHEMA)
    state.coalesce(1).write.json(f"{root}/states/000002")
    expected = releases.merge_releases(fc)
    assert sorted(map(tuple, counts_store.current(spark, root).collect())) == sorted(map(tuple, expected.collect()))
