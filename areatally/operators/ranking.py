"""Positions in a total order without funnelling rows through one task.

``Window.orderBy`` without ``partitionBy`` sorts every row in a single task.
League tables rank one row per area (or per area and category), a number that
grows with the data, so ranks here are computed from a range-partitioned sort:
each partition is sorted locally, its row offsets come from the tiny table of
partition sizes, and a row's position is its partition's offset plus its local
index.

Two small tables are written to the shared checkpoint folder on the way:
the input (so its upstream work runs once, not again for the range sampling)
and the sorted, numbered rows (so the partition sizes and the local indexes
describe the same materialised rows even if executors are lost and tasks
rerun). Both are far smaller than the facts they summarise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areatally.session import scratch_path

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the in-partition index here


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh table in the checkpoint folder and read it back.

    This cuts the lineage: later stages read the table instead of
    recomputing (or re-sampling) the work that produced it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def _as_sort(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def position_by(df: DataFrame, order: list, partition_by: tuple | list = (),
                name: str = "rank") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``.

    With ``partition_by`` the position restarts at 1 in every group. The sort
    key must be unique within a group (ties broken by a key column) so that
    positions are deterministic. Rows are never gathered into one task.
    """
    keys = [F.col(c) for c in partition_by] + [_as_sort(c) for c in order]
    stored = materialize(df, "rank-input")
    staged = materialize(
        stored.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id()),
        "rank-sorted")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _LOCAL_BITS)
    sizes = staged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: bounded by the partition count, safe to broadcast.
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0))
                           .alias("_off"))
    ranked = (staged.join(F.broadcast(offsets), "_pid")
              .withColumn("_gpos", F.col("_off") + local + 1))
    if partition_by:
        firsts = ranked.groupBy(*partition_by).agg(F.min("_gpos").alias("_first"))
        ranked = (ranked.join(firsts, list(partition_by))
                  .withColumn(name, F.col("_gpos") - F.col("_first") + 1)
                  .drop("_first"))
    else:
        ranked = ranked.withColumn(name, F.col("_gpos"))
    return ranked.drop("_pid", "_mid", "_off", "_gpos")


def small_rank(df: DataFrame, order: list, name: str = "rank") -> DataFrame:
    """Rank over a table bounded by a fixed taxonomy (e.g. offence categories).

    A single-partition window is the cheapest plan when the row count does not
    grow with the data.
    """
    return df.withColumn(name, F.row_number().over(
        Window.orderBy(*[_as_sort(c) for c in order])).cast("bigint"))
