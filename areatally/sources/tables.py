"""Raw input tables and stored outputs as Parquet.

Raw tables arrive as one Parquet dataset per name inside a folder. Reading
through ``spark.read.parquet`` keeps predicate pushdown and column pruning, so
an operator that needs two columns of ``count_rows`` reads only those.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_TABLES = (
    "source_files",
    "count_rows",
    "trend_cells",
    "hotspot_shapes",
    "hotspot_members",
    "landed_files",
    "manifest_rows",
    "site_pages",
)
# Whole landed downloads; the dashboard build doesn't read them.
DOWNLOADS_TABLE = "raw_downloads"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table (raw input or build output) by name."""
    return spark.read.parquet(table_path(folder, name))


@dataclass(frozen=True)
class RawTables:
    """Lazy handles on the raw tables of one input folder.

    Every access lists the table's files anew, so rows that landed since are seen.
    """

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def source_files(self) -> DataFrame:
        return self.table("source_files")

    @property
    def count_rows(self) -> DataFrame:
        return self.table("count_rows")

    @property
    def trend_cells(self) -> DataFrame:
        return self.table("trend_cells")

    @property
    def hotspot_shapes(self) -> DataFrame:
        return self.table("hotspot_shapes")

    @property
    def hotspot_members(self) -> DataFrame:
        return self.table("hotspot_members")

    @property
    def landed_files(self) -> DataFrame:
        return self.table("landed_files")

    @property
    def manifest_rows(self) -> DataFrame:
        return self.table("manifest_rows")

    @property
    def site_pages(self) -> DataFrame:
        return self.table("site_pages")


def tasks_for(stored: DataFrame, rows_a_task: int) -> int:
    """Number of tasks that get about ``rows_a_task`` rows of ``stored`` each, at least the session's shuffle width.

    So a task's memory doesn't grow with the table. ``stored`` is a table as read, which is counted by
    its files' footers.
    """
    width = int(stored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(width, -(-stored.count() // rows_a_task))


def tasks_if_many(stored: DataFrame, rows_a_task: int) -> list[int]:
    """The number of tasks for ``rows_a_task`` rows of ``stored`` each, if there are more than cores, else nothing.

    To be passed on to a repartitioning. Without a number Spark merges partitions up to a compressed size, whose
    rows can take many times that in memory.
    """
    tasks = -(-stored.count() // rows_a_task)
    return [tasks] if tasks > stored.sparkSession.sparkContext.defaultParallelism else []


def write_table(df: DataFrame, path: str, partition_by: list[str] | tuple[str, ...] = (),
                mode: str = "overwrite", cluster_by: tuple[str, ...] = (), tasks: list[int] | tuple[int, ...] = (),
                is_dealt: bool = False) -> int:
    """Write ``df`` as Parquet and return the number of rows written.

    With ``cluster_by`` the rows are sorted by these columns over all files, and Bloom filters
    are kept for the first. So a query for one of its values reads few row groups. ``tasks`` holds the number
    of tasks that sort them, if not left to Spark. With ``is_dealt`` the rows of a partition value are in few tasks
    already, and each task has its range of the ``cluster_by`` columns.

    The count is collected with ``DataFrame.observe`` during the write itself,
    so the data is computed once.
    """
    from pyspark.sql import Observation

    keys = [*partition_by, *cluster_by]
    if cluster_by:
        df = (df if is_dealt else df.repartitionByRange(*tasks, *keys)).sortWithinPartitions(*keys)
    elif partition_by and not is_dealt:  # few files per partition value; large values are still split over tasks
        df = df.hint("rebalance", *partition_by)
    obs = Observation("rows_written")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode(mode)
    if cluster_by:
        writer = writer.option(f"parquet.bloom.filter.enabled#{cluster_by[0]}", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])
