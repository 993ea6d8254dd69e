"""The streaming ingest when lines and catalogue rows land out of order. All rows are made up."""

from __future__ import annotations

import pytest

from areatally.streaming import releases
from areatally.streaming.releases import COUNT_ROWS_SCHEMA, run_count_stream
from tests.builders import SOURCE_FILES_SCHEMA, WIDE_HEADERS, ts

HEADERS = WIDE_HEADERS[:4]
OLD = (1, "old.csv", "suburb", "Suburb", ts(1), 0, HEADERS)
NEW = (2, "new.csv", "suburb", "Suburb", ts(2), 0, HEADERS)


@pytest.fixture()
def ingest(spark, scratch):
    """Land lines, then run the stream with the catalogue as it is at that time."""
    def run(lines, files, schema=SOURCE_FILES_SCHEMA):
        spark.createDataFrame(lines, COUNT_ROWS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/lines")
        counts = run_count_stream(spark, f"{scratch}/lines", spark.createDataFrame(files, schema),
                                  f"{scratch}/sink", f"{scratch}/checkpoint")
        return {(r.area, r.category): r.incidents for r in counts.collect()}
    return run


def line(file_id, row_no, area, count):
    return file_id, row_no, [area, "Theft", "Retail", count]


def test_lines_wait_for_the_catalogue_row_of_their_file(ingest):
    assert ingest([line(1, 1, "Alder", "3")], [OLD]) == {("Alder", "Theft"): 3}
    early = [line(2, 1, "Alder", "5"), line(2, 2, "Birch", "1"), line(None, 1, "Lost", "1")]
    assert ingest(early, [OLD]) == {("Alder", "Theft"): 3}
    # A copy of an early line and one more line arrive together with the catalogue row.
    assert ingest([line(2, 1, "Alder", "5"), line(2, 3, "Birch", "2")], [OLD, NEW]) == {
        ("Alder", "Theft"): 5, ("Birch", "Theft"): 3}


def test_the_older_release_shows_until_the_newer_one_is_whole(ingest):
    schema = SOURCE_FILES_SCHEMA + ", n_lines long"
    files = [(*OLD, 1), (*NEW, 2)]
    assert ingest([line(1, 1, "Alder", "3"), line(2, 1, "Alder", "5")], files, schema) == {("Alder", "Theft"): 3}
    assert ingest([line(2, 2, "Birch", "1")], files, schema) == {("Alder", "Theft"): 5, ("Birch", "Theft"): 1}
    # Lines of the replaced release change nothing any more.
    assert ingest([line(1, 2, "Alder", "9")], files, schema) == {("Alder", "Theft"): 5, ("Birch", "Theft"): 1}


def test_no_lines_give_no_counts(ingest):
    assert ingest([], [OLD]) == {}


def test_batches_are_merged_by_levels(ingest, spark, scratch, monkeypatch):
    monkeypatch.setattr(releases, "MERGED_BATCHES", 2)
    for n in range(1, 6):
        # The first batches land before their file is known.
        assert ingest([line(1, n, "Alder", "3"), line(1, 1, "Alder", "3")], [OLD] if n > 2 else [NEW]) == (
            {("Alder", "Theft"): 3 * n} if n > 2 else {})
    folders = [f.split("/")[-2] for f in releases.committed_batches(spark, f"{scratch}/sink")]
    assert folders == ["batches=0-3", "batches=4-4"]
    assert releases.Stored(spark, releases.committed_batches(spark, f"{scratch}/sink")).waiting.isEmpty()


def test_batches_keep_a_years_months_in_a_row(ingest, spark, scratch):
    assert ingest([line(1, 1, "Alder", "3")], [(*OLD[:6], [*WIDE_HEADERS[:3], "Jan 2024", "Feb 2024", "Mar 2024"])])
    stored = releases.Stored(spark, releases.committed_batches(spark, f"{scratch}/sink")).sums
    assert [(r.year, r.m1, r.m2, r.m3, r.m4) for r in stored.collect()] == [(2024, 3, 0, 0, None)]
