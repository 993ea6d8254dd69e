"""Count files: header layouts, count lines and long monthly counts.

A count file is a row of ``source_files`` (its header line, source and release
time) plus its data lines in ``count_rows`` (one array of text cells per line,
cell i under header i). Files of one source may use different header layouts,
so each line is read with the layout of its own file: the layout is bound once
per file on the small ``source_files`` table and joined to the lines, never
inferred per line.

The long form (source, area, category, month, incidents) is dense: every area
and category seen in a file gets every month header of that file, zero months
included, so inactive areas never drop out of later rollups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areatally.functions.cells import count_value, month_of_header
from areatally.sources.tables import tasks_for

AREA_SOURCES = ("suburb", "lga")
CATEGORY_HEADER = "Offence category"
MONTHS = range(1, 13)
_SEPARATOR = "\x1f"
YEARS_A_TASK = 100_000  # rows with a year's months side by side
# A line has hundreds of months, so this many make millions of monthly counts.
LINES_A_TASK = 10_000
# So many lines, of all releases, make about a million monthly counts in each year.
LINES_A_YEARS_PART = 400_000
YEARS_APART = 32  # consecutive years that never share a task


def _position_of(header):
    """0-based position of ``header`` in the file's headers, null if absent."""
    found = F.array_position("headers", header)
    return F.when(header.isNotNull() & (found > 0), (found - 1).cast("int"))


def _cell_at(pos):
    """The cell at a 0-based position; null when the line is too short."""
    return F.when(pos.isNotNull(), F.try_element_at("cells", pos + 1))


def file_layouts(source_files: DataFrame, sources=None) -> DataFrame:
    """One row per count file with its header positions bound to meaning.

    Columns: file_id, source, released_at, area_header, n_headers,
    area_pos and category_pos (0-based, null when absent), month_pos
    (0-based positions of month headers) and months (their first days),
    plus release_no (1 = latest release of its source) and prev_file_id.
    """
    files = source_files.where(F.col("headers").isNotNull())
    if sources is not None:
        files = files.where(F.col("source").isin(list(sources)))
    months_all = F.transform("headers", lambda h: month_of_header(h))
    idx = F.sequence(F.lit(0), F.greatest(F.size("headers") - 1, F.lit(0)))
    latest_first = Window.partitionBy("source").orderBy(
        F.col("released_at").desc(), F.col("file_id").desc())
    oldest_first = Window.partitionBy("source").orderBy("released_at", "file_id")
    return (
        files.select(
            "file_id", "source", "released_at", "area_header", "headers",
            months_all.alias("_months_all"))
        .select(
            "file_id", "source", "released_at", "area_header",
            F.size("headers").alias("n_headers"),
            _position_of(F.col("area_header")).alias("area_pos"),
            _position_of(F.lit(CATEGORY_HEADER)).alias("category_pos"),
            F.filter(idx, lambda i: F.element_at("_months_all", i + 1).isNotNull())
            .cast("array<int>").alias("month_pos"),
            F.filter("_months_all", lambda m: m.isNotNull()).alias("months"),
        )
        .withColumn("release_no", F.row_number().over(latest_first))
        .withColumn("release_seq", F.row_number().over(oldest_first))
        .withColumn("prev_file_id", F.lag("file_id").over(oldest_first))
    )


def header_month_map(source_files: DataFrame) -> DataFrame:
    """One row per count file and header position with the month it names."""
    return (
        source_files.where(F.col("headers").isNotNull())
        .select("file_id", F.posexplode("headers").alias("position", "header"))
        .select("file_id", F.col("position").cast("int"), "header",
                month_of_header(F.col("header")).alias("month"))
    )


def line_partitions(spark) -> int:
    """Partitions for exploding count lines: the shuffle width of the session.

    Each line fans out to one row per month header (hundreds), so the lines
    are spread over this many tasks before the explode; adaptive coalescing
    is not used here because it only sees the small pre-explode size.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def unique_lines(count_rows: DataFrame, file_ids: DataFrame) -> DataFrame:
    """Lines of the given files, each (file_id, row_no) once.

    The file filter is a broadcast semi-join (one row per file). Copies are
    dropped within each scan task before the shuffle (partial aggregation),
    so even a line repeated across a third of the input sends at most one
    copy per task. The shuffle on (file_id, row_no) that finishes the
    deduplication is the same one that spreads the lines over the session's
    shuffle width, so the expensive per-month work downstream runs on every
    core even when the input arrives as a few large row groups; Spark plans a
    single exchange for both.
    """
    spark = count_rows.sparkSession
    lines = (count_rows.select("file_id", "row_no", "cells")
             .join(file_ids.select("file_id"), "file_id", "left_semi"))
    return (lines.dropDuplicates(["file_id", "row_no"])
            .repartition(line_partitions(spark), "file_id", "row_no"))


def count_lines(count_rows: DataFrame, layouts: DataFrame, dedupe: bool = True) -> DataFrame:
    """Data lines joined to their file layout, with area and category cells.

    A line delivered twice (same file_id and row_no) is kept once. The layout
    side has one row per file and derives from the small file catalogue, so
    Spark's size estimate plans it as a broadcast (adaptive execution
    re-checks the real size); the lines are never shuffled for the join.
    """
    if dedupe:
        lines = unique_lines(count_rows, layouts)
    else:
        lines = count_rows.select("file_id", "row_no", "cells")
    return (
        lines.join(layouts, "file_id")
        .withColumn("area", _cell_at(F.col("area_pos")))
        .withColumn("category", _cell_at(F.col("category_pos")))
    )


def keep_data_lines(lines: DataFrame, with_area: bool = True) -> DataFrame:
    """Drop lines without a category, and (area files) without an area or
    repeating the area header text."""
    ok = F.col("category").isNotNull() & (F.col("category") != "")
    if with_area:
        ok = ok & F.col("area").isNotNull() & (F.col("area") != "") \
            & (F.col("area") != F.col("area_header"))
    return lines.where(ok)


def explode_months(lines: DataFrame, keys: list[str]) -> DataFrame:
    """One row per line and month header of its file, with the cell's count.

    Positions come from the file layout, so a truncated line still yields
    every month (its missing cells count 0). The generator walks the
    layout's position list; the month is looked up by index, so no array of
    pairs is built per line.
    """
    return (
        lines.select(*keys, "cells", "months",
                     F.posexplode("month_pos").alias("_i", "_pos"))
        .select(*keys,
                F.element_at("months", F.col("_i") + 1).alias("month"),
                count_value(F.try_element_at("cells", F.col("_pos") + 1)).alias("incidents"))
    )


def _month_text(cells: Column, places: Column) -> Column:
    """The cells at the 0-based ``places`` as one text, which takes a fraction of an array's room.

    Null cells turn empty, and a separator within a cell into ``?``: no count holds either.
    """
    first, n = F.try_element_at(places, F.lit(1)), F.size(places)
    side_by_side = F.try_element_at(places, F.lit(-1)) - first == n - 1
    of_months = (F.when(n == 0, F.array().cast("array<string>")).when(side_by_side, F.slice(cells, first + 1, n))
                 .otherwise(F.transform(places, lambda p: F.try_element_at(cells, p + 1))))
    plain = F.when(F.instr(F.array_join(of_months, ""), _SEPARATOR) == 0, of_months).otherwise(
        F.transform(of_months, lambda c: F.translate(c, _SEPARATOR, "?")))
    return F.array_join(plain, _SEPARATOR, "")


def _counts_of_text(text: Column) -> Column:
    """The counts in a text of :func:`_month_text`; nulls stand for 0. Texts of plain digits take a fast path."""
    cells = F.split(text, _SEPARATOR)
    plain = text.rlike(rf"^[0-9{_SEPARATOR}]*\z") & ~text.rlike("[0-9]{19}")
    return F.when(plain, cells.try_cast("array<bigint>")).otherwise(F.transform(cells, count_value))


def year_columns(layouts: DataFrame) -> DataFrame:
    """Where each file has the months of a year: ``file_id``, ``year`` and places ``_at1`` to ``_at12`` in ``months``.

    A row per file and year; one more for each time that a file repeats a month's header.
    """
    places = layouts.select("file_id", F.posexplode("months").alias("_at", "_month"))
    nth = F.row_number().over(Window.partitionBy("file_id", "_month").orderBy("_at"))
    return (places.withColumn("_nth", nth)
            .groupBy("file_id", F.year("_month").cast("int").alias("year"), "_nth")
            .agg(*(F.max(F.when(F.month("_month") == m, F.col("_at") + 1)).alias(f"_at{m}") for m in MONTHS))
            .drop("_nth"))


def year_sums(lines: DataFrame, columns: DataFrame, tasks: int) -> DataFrame:
    """Monthly counts of count lines, a row per file, area, category and year, with the columns ``m1`` to ``m12``.

    ``lines`` have their ``months_text`` and go to ``tasks`` tasks by area and category. ``columns`` are the
    :func:`year_columns` of their files. If these are broadcast, the result stays dealt like that.
    """
    def count(m: int) -> Column:
        at = F.col(f"_at{m}")
        return F.when(at.isNotNull(), F.coalesce(F.try_element_at("_counts", at), F.lit(0)))

    return (lines.repartition(tasks, "area", "category")
            .select("file_id", "area", "category", _counts_of_text(F.col("months_text")).alias("_counts"))
            .join(columns, "file_id")
            .groupBy("file_id", "area", "category", "year")
            .agg(*(F.sum(count(m)).alias(f"m{m}") for m in MONTHS)))


def with_months_text(lines: DataFrame) -> DataFrame:
    """Lines of :func:`count_lines` with their months' cells as the short ``months_text``."""
    return lines.select("file_id", "row_no", "area", "category",
                        _month_text(F.col("cells"), F.col("month_pos")).alias("months_text"))


def file_year_counts(source_files: DataFrame, count_rows: DataFrame,
                     sources=AREA_SOURCES, latest_only: bool = False) -> DataFrame:
    """Monthly counts per count file of the given area sources, a row per year.

    Columns: source, file_id, released_at, area, category, year and ``m1`` to ``m12``, which are null
    for months that the file lacks. Only whole lines are shuffled, as short texts: once to drop copies and once
    to bring an area and category together. The result stays dealt by these two, so rollups that keep both need no
    further shuffle.
    """
    layouts = file_layouts(source_files, sources)
    if latest_only:
        layouts = layouts.where(F.col("release_no") == 1)
    # A row per file, and one per file and year.
    bound = F.broadcast(layouts.select("file_id", "area_header", "area_pos", "category_pos", "month_pos"))
    columns, files = F.broadcast(year_columns(layouts)), F.broadcast(layouts.select("file_id", "source", "released_at"))
    lines = (with_months_text(keep_data_lines(count_lines(count_rows, bound, dedupe=False)))
             .dropDuplicates(["file_id", "row_no"]))
    return (year_sums(lines, columns, tasks_for(count_rows, LINES_A_TASK)).join(files, "file_id")
            .select("source", "file_id", "released_at", "area", "category", "year", *(f"m{m}" for m in MONTHS)))


def years_of_months(counts: DataFrame, keys: list[str]) -> DataFrame:
    """The reverse of :func:`months_of_years`: a row for each of ``keys`` and year, months without a count null."""
    return (counts.groupBy(*keys, F.year("month").alias("year"))
            .agg(*(F.max(F.when(F.month("month") == m, F.col("incidents"))).alias(f"m{m}") for m in MONTHS)))


def stored_years(spark: SparkSession, keys: str, paths: list[str]) -> DataFrame:
    """Stored counts with the columns ``keys`` (a schema), ``year`` and ``m1`` to ``m12``.

    Files of an older layout have a row per month, which is read as a year with one month.
    """
    months = [f"m{m}" for m in MONTHS]
    schema = f"{keys}, year int, {', '.join(f'{m} bigint' for m in months)}"
    if not paths:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(f"{schema}, month date, incidents bigint").parquet(*paths)
    return rows.withColumns({
        "year": F.coalesce("year", F.year("month")),
        **{f"m{m}": F.coalesce(f"m{m}", F.when(F.month("month") == m, F.col("incidents"))) for m in MONTHS},
    }).drop("month", "incidents")


def months_of_years(years: DataFrame) -> DataFrame:
    """Rows with ``year`` and ``m1`` to ``m12`` as one row per month that isn't null: ``month`` and ``incidents``."""
    kept = [c for c in years.columns if c != "year" and c not in {f"m{m}" for m in MONTHS}]
    return (years.select(*kept, "year", F.posexplode(F.array(*(f"m{m}" for m in MONTHS))).alias("_i", "incidents"))
            .where(F.col("incidents").isNotNull())
            .select(*kept, F.make_date("year", F.col("_i") + 1, F.lit(1)).alias("month"), "incidents"))


def dealt_by_year(years: DataFrame, count_rows: DataFrame) -> DataFrame:
    """Rows with a year's months side by side, each year in a task of its own, or in several if there are many ``count_rows``.

    So tables with a folder per year get few files, and only these short rows are shuffled for it.
    """
    parts = max(1, -(-count_rows.count() // LINES_A_YEARS_PART))
    part = F.pmod(F.hash("area", "category"), F.lit(parts))
    return years.repartitionById(YEARS_APART * parts, (F.pmod("year", F.lit(YEARS_APART)) * parts + part).cast("int"))


def ranged_by_area(years: DataFrame, count_rows: DataFrame) -> DataFrame:
    """Rows with a year's months side by side, in ranges of year and area, one for each task of bounded size.

    For tables that are sorted by area over all files: only these short rows are shuffled, and unfolded after it.
    """
    return years.repartitionByRange(max(1, -(-count_rows.count() // LINES_A_TASK)), "year", "area")


def file_counts(source_files: DataFrame, count_rows: DataFrame,
                sources=AREA_SOURCES, latest_only: bool = False) -> DataFrame:
    """Long monthly counts per count file of the given area sources.

    Columns: source, file_id, released_at, area, category, month, incidents.
    """
    return months_of_years(file_year_counts(source_files, count_rows, sources, latest_only))


def ingest_area_yearly(source_files: DataFrame, count_rows: DataFrame,
                       sources=AREA_SOURCES) -> DataFrame:
    """Calendar-year sums of the latest release of each area source, read
    straight from the lines.

    Equal to summing :func:`ingest_area_counts` by year (the long counts are
    dense, so every (area, category) has every year of its file). Columns: source, area,
    category, year, incidents.
    """
    total = sum((F.coalesce(f"m{m}", F.lit(0)) for m in MONTHS), F.lit(0).cast("bigint"))
    return (file_year_counts(source_files, count_rows, sources, latest_only=True)
            .select("source", "area", "category", "year", total.alias("incidents")))


def layout_months(source_files: DataFrame, sources) -> DataFrame:
    """Months of the latest file of each source: a few hundred rows.

    Long counts hold every month header of their file for every area and
    category, so these are exactly the months of the counts.
    """
    return (file_layouts(source_files, sources).where(F.col("release_no") == 1)
            .select("source", F.explode("months").alias("month")))


def latest_year(source_files: DataFrame, sources) -> Column:
    """Scalar subquery: latest calendar year of the sources' latest files."""
    return layout_months(source_files, sources).select(F.year(F.max("month"))).scalar()


def has_year(source_files: DataFrame, sources, year) -> Column:
    """Scalar subquery: whether the latest files have any month in ``year``."""
    return (layout_months(source_files, sources)
            .select(F.coalesce(F.max(F.year("month") == year), F.lit(False))).scalar())


def ingest_area_counts(source_files: DataFrame, count_rows: DataFrame,
                       sources=AREA_SOURCES) -> DataFrame:
    """Latest release of each area source as long monthly counts.

    The latest release is the largest ``released_at`` (ties to the larger
    file_id); a later release repeats the whole history, so older releases are
    not read at all. Columns: source, area, category, month, incidents.
    """
    return (
        file_counts(source_files, count_rows, sources, latest_only=True)
        .select("source", "area", "category", "month", "incidents")
    )


def ingest_statewide_monthly(source_files: DataFrame, count_rows: DataFrame) -> DataFrame:
    """Statewide monthly incidents per category from the latest statewide file.

    Lines are read like area files but carry no area; every line of a
    category (all its subcategories) is summed. Columns: category, month,
    incidents.
    """
    layouts = (file_layouts(source_files, ["state"])
               .where(F.col("release_no") == 1)
               .select("file_id", "source", "area_header", "area_pos",
                       "category_pos", "month_pos", "months"))
    lines = keep_data_lines(count_lines(count_rows, layouts), with_area=False)
    return (
        explode_months(lines, ["category"])
        .groupBy("category", "month")
        .agg(F.sum("incidents").alias("incidents"))
    )


def counts_for(counts: DataFrame, source: str) -> DataFrame:
    """Rows of one area source, without the source column."""
    return counts.where(F.col("source") == source).drop("source")
