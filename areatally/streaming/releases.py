"""Streaming ingest of count lines: keep the long counts current as lines land.

Count lines arrive as a stream in any order and batch split, also before the
file catalogue (``source_files``) names their file. The query is exactly-once
end to end:

* a repeated line (same file_id and row_no) is dropped by streaming
  deduplication, whose state (the line keys only) lives in the checkpoint,
  so copies arriving in different batches, or replayed after a restart,
  count once;
* each micro-batch writes three tables to a folder named by its batch id: the
  partial sums of its new lines per (file, area, category, year), the lines
  whose file isn't known yet, and last the number of lines per file, whose
  ``_SUCCESS`` marker commits the batch. A batch replayed after a failure
  writes a second attempt with identical rows, and readers use one attempt;
* every ``MERGED_BATCHES`` batches are merged into one folder, and as many of those
  again, so readers open few folders however many batches there were;
* readers add up all batches, and read the lines set aside with the layout of
  their file once the catalogue has it;
* a release replaces the one before it when all its lines have landed. Its
  number of lines is the catalogue's optional column ``n_lines``; without one,
  the first lines are taken for the whole. Until then the older release shows.

Large deduplication state should use the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from areatally.operators.joins import broadcast_if_small
from areatally.plans import storage
from areatally.sources import counts as counts_src
from areatally.sources.tables import tasks_for

_KEY = ["source", "file_id", "area", "category", "year"]
MERGED_BATCHES = 16
COUNT_ROWS_SCHEMA = "file_id bigint, row_no bigint, cells array<string>"


def _area_layouts(source_files: DataFrame) -> DataFrame:
    return counts_src.file_layouts(source_files, counts_src.AREA_SOURCES)


def _sums(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Monthly counts per file, area, category and year of unique lines; lines of other files are left out."""
    kept = counts_src.keep_data_lines(counts_src.count_lines(lines, layouts, dedupe=False))
    # A row per file and year, and one per file.
    columns, sources = F.broadcast(counts_src.year_columns(layouts)), F.broadcast(layouts.select("file_id", "source"))
    return (counts_src.year_sums(counts_src.with_months_text(kept), columns, tasks_for(lines, counts_src.LINES_A_TASK))
            .join(sources, "file_id"))


def _added_up(sums: DataFrame, keys: list[str]) -> DataFrame:
    return sums.groupBy(*keys).agg(*(F.sum(f"m{m}").alias(f"m{m}") for m in counts_src.MONTHS))


def _write_part(sink: str, first: int, last: int, source_files: DataFrame, lines: DataFrame,
                landed: DataFrame, sums: DataFrame | None = None) -> None:
    """Store batches ``first`` to ``last``: ``sums`` and those of ``lines``, as far as their files are known."""
    path = f"{sink.rstrip('/')}/batches={first}-{last}/attempt={uuid.uuid4().hex[:12]}"
    new = _sums(lines, _area_layouts(source_files))
    if sums is not None:
        tasks = tasks_for(sums, counts_src.YEARS_A_TASK)
        new = _added_up(sums.unionByName(new).repartition(tasks, "area", "category"), _KEY)
    new.write.parquet(f"{path}/sums")
    (lines.join(broadcast_if_small(source_files.select("file_id")), "file_id", "left_anti")
     .write.parquet(f"{path}/waiting"))
    landed.groupBy("file_id").agg(F.sum("lines").alias("lines")).write.parquet(f"{path}/landed")


def _writer(source_files: DataFrame, sink: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            _write_part(sink, batch_id, batch_id, source_files, batch,
                        batch.select("file_id", F.lit(1).cast("bigint").alias("lines")))
        finally:
            batch.unpersist()
        width = MERGED_BATCHES
        while (batch_id + 1) % width == 0:
            first = batch_id + 1 - width
            stored = Stored(source_files.sparkSession, committed_batches(source_files.sparkSession, sink, first))
            _write_part(sink, first, batch_id, source_files, stored.waiting, stored.landed, stored.sums)
            width *= MERGED_BATCHES
    return write_batch


def start_count_stream(lines: DataFrame, source_files: DataFrame, sink: str,
                       checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the streaming ingest; ``sink`` receives one folder per batch.

    Lines of files without areas, and of releases that were replaced before the start, never
    enter the state.
    """
    spark = source_files.sparkSession
    shown = _shown_releases(Stored(spark, committed_batches(spark, sink)), source_files)
    wanted = (_area_layouts(source_files).join(shown.select("source", F.col("release_no").alias("_shown")),
                                               "source", "left")
              .where("_shown IS NULL OR release_no <= _shown"))
    passed = source_files.join(wanted, "file_id", "left_anti").select("file_id")
    new = (lines.where("file_id IS NOT NULL").select("file_id", "row_no", "cells")
           .join(broadcast_if_small(passed), "file_id", "left_anti")
           .dropDuplicates(["file_id", "row_no"]))
    writer = (new.writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_writer(source_files, sink)))
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime="1 minute")
    return writer.start()


def committed_batches(spark: SparkSession, sink: str, start: int = 0) -> list[str]:
    """Folders that together hold each committed batch from ``start`` on once (folder metadata
    only). Of those that begin with the same batch the one with most batches is taken."""
    spans = [tuple(map(int, d.removeprefix("batches=").split("-")))
             for d in storage.list_dirs(spark, sink) if d.startswith("batches=")]
    paths = []
    for first, last in sorted(spans, key=lambda span: (span[0], -span[1])):
        if first < start:
            continue
        folder = f"{sink.rstrip('/')}/batches={first}-{last}"
        done = [a for a in storage.list_dirs(spark, folder) if storage.is_committed(spark, f"{folder}/{a}/landed")]
        if done:
            paths.append(f"{folder}/{done[0]}")
            start = last + 1
    return paths


class Stored:
    """The tables in the folders of some batches."""

    def __init__(self, spark: SparkSession, folders: list[str]):
        def table(name: str, schema: str) -> DataFrame:
            if not folders:
                return spark.createDataFrame([], schema)
            return spark.read.schema(schema).parquet(*(f"{f}/{name}" for f in folders))

        self.sums = counts_src.stored_years(spark, "source string, file_id bigint, area string, category string",
                                            [f"{f}/sums" for f in folders])
        self.waiting = table("waiting", COUNT_ROWS_SCHEMA)
        self.landed = table("landed", "file_id bigint, lines bigint")


def _shown_releases(stored: Stored, source_files: DataFrame) -> DataFrame:
    """The layout of each source's newest release that has landed in full: a row per source."""
    landed = stored.landed.groupBy("file_id").agg(F.sum("lines").alias("_lines"))
    layouts = _area_layouts(source_files)
    if "n_lines" in source_files.columns:
        layouts = layouts.join(source_files.select("file_id", "n_lines"), "file_id")
    else:
        layouts = layouts.withColumn("n_lines", F.lit(None).cast("long"))
    newest_first = Window.partitionBy("source").orderBy("release_no")
    return (layouts.join(landed, "file_id").where("_lines >= coalesce(n_lines, 1)")
            .withColumn("_nth", F.row_number().over(newest_first)).where("_nth = 1")
            .drop("_nth", "_lines", "n_lines"))


def current_counts(spark: SparkSession, sink: str, source_files: DataFrame) -> DataFrame:
    """The long counts as of the last committed batch: of each source the newest release
    that has landed in full, summed over all batches."""
    stored = Stored(spark, committed_batches(spark, sink))
    shown = _shown_releases(stored, source_files)
    late = _sums(stored.waiting, shown)
    # One row per area source: its shown file.
    sums = stored.sums.join(F.broadcast(shown.select("file_id")), "file_id", "left_semi").unionByName(late)
    dealt = sums.repartition(tasks_for(stored.sums, counts_src.YEARS_A_TASK), "area", "category")
    return counts_src.months_of_years(_added_up(dealt, ["source", "area", "category", "year"]))


def run_count_stream(spark: SparkSession, lines_dir: str, source_files: DataFrame,
                     sink: str, checkpoint: str, file_glob: str | None = None,
                     files_per_batch: int | None = None) -> DataFrame:
    """Process every count-line Parquet file available under ``lines_dir``
    (at any depth; optionally only names matching ``file_glob``) and return
    the current counts."""
    reader = spark.readStream.schema(COUNT_ROWS_SCHEMA).option("recursiveFileLookup", "true")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = reader.parquet(lines_dir)
    q = start_count_stream(lines, source_files, sink, checkpoint, available_now=True)
    q.awaitTermination()
    return current_counts(spark, sink, source_files)
