"""Clusters of hotspot features whose bounding boxes overlap.

Links are found cell by cell. Each layer starts as one cell, and cells that
many boxes touch are cut into smaller ones, with a box listed in every cell it
touches. Where one box covers a whole cell, all boxes there overlap it, so a plain
aggregate links them and the cell is done. Density therefore never
crowds a task: only cells without a covering box are cut further or tested
pairwise, and each then gives a spanning forest of its overlaps. Boxes with the
same extent are linked to one representative first. Connected components over those links are then
found by min-label propagation with pointer jumping: every feature takes the
smallest label among itself and its linked features, then the label that
this new label itself holds. Labels only decrease, so the loop ends, and
jumping lets it end in about logarithmically many rounds of the longest
overlap chain. Each round's labels are written to the checkpoint folder, so
the loop's lineage stays one round long.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areatally.kernels import ship
from areatally.kernels.box_forest import local_forest
from areatally.operators.ranking import materialize
from areatally.operators.spatial import feature_extent

FOREST_SCHEMA = "layer string, id string, root string"
# Boxes that are tested pairwise in one cell; a cell with more is cut further.
BOXES_PER_CELL = 500
CUTS = 4  # a power of two, so that smaller cells nest exactly in larger ones
MAX_LEVELS = 24  # cells then reach the precision of coordinates


EXTENT = ["min_lon", "min_lat", "max_lon", "max_lat"]


def _distinct_extents(boxes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Boxes with a known extent, one per (layer, extent) under its smallest
    id, and (id, root) links from every other copy to that representative.

    The grouping is a partially aggregated min, so a shape repeated across a
    third of all rows costs one row per map task in the shuffle.
    """
    known = boxes.where(F.col("min_lon").isNotNull() & F.col("min_lat").isNotNull())
    reps = known.groupBy("layer", *EXTENT).agg(F.min("id").alias("root"))
    copies = (known.join(reps, ["layer", *EXTENT])
              .where(F.col("id") != F.col("root"))
              .select("layer", "id", "root"))
    return reps.select("layer", F.col("root").alias("id"), *EXTENT), copies


def _cut(cells: DataFrame, level: int) -> DataFrame:
    """Boxes listed under each smaller cell that they touch inside their cell."""
    share = float(CUTS**level)

    def index(value: str, origin: str):
        return F.floor((F.col(value) - F.col(origin)) / F.col("size") * share)

    def inside(i, cell: str):
        first = F.col(cell) * CUTS
        return F.least(F.greatest(i, first), first + CUTS - 1)

    spans = {"cx": (index("min_lon", "gx"), index("max_lon", "gx")),
             "cy": (index("min_lat", "gy"), index("max_lat", "gy"))}
    covers = F.lit(True)
    for axis, (low, high) in spans.items():
        cells = cells.withColumn(f"_{axis}", F.explode(F.sequence(inside(low, axis), inside(high, axis))))
        covers = covers & (low < F.col(f"_{axis}")) & (high > F.col(f"_{axis}"))
    return (cells.withColumn("covers", covers).drop("cx", "cy")
            .withColumnsRenamed({"_cx": "cx", "_cy": "cy"}))


def overlap_links(boxes: DataFrame) -> DataFrame:
    """Links (layer, id, root) that join exactly the boxes of each cluster."""
    side = F.greatest(F.max("max_lon") - F.min("min_lon"), F.max("max_lat") - F.min("min_lat"))
    grid = boxes.groupBy("layer").agg(F.min("min_lon").alias("gx"), F.min("min_lat").alias("gy"),
                                      F.when(side > 0, side).otherwise(1.0).alias("size"))
    cells = (boxes.join(grid, "layer").withColumn("covers", F.lit(False))
             .withColumns({"cx": F.lit(0).cast("long"), "cy": F.lit(0).cast("long")}))
    key, found = ["layer", "cx", "cy"], []
    for level in range(1, MAX_LEVELS + 1):
        held = cells.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"),
                                       F.min(F.when(F.col("covers"), F.col("id"))).alias("root"))
        held = cells.join(held.where("_n > 1"), key)  # a lone box links to nothing there
        found.append(held.where("root IS NOT NULL").select("layer", "id", "root"))
        open_ = held.where("root IS NULL").drop("root")
        crowded = (F.col("_n") > BOXES_PER_CELL) & F.lit(level < MAX_LEVELS)
        found.append(open_.where(~crowded).groupBy(*key).applyInPandas(local_forest, FOREST_SCHEMA))
        rest = materialize(open_.where(crowded).drop("_n", "covers"), "crowded-cells")
        if rest.isEmpty():
            break
        cells = _cut(rest, level)
    return reduce(DataFrame.unionByName, found)


def overlap_components(features: DataFrame) -> DataFrame:
    """Per feature: the smallest id of its overlap cluster and the cluster size."""
    ship("areatally.kernels.box_forest")
    # One small row per feature, read by both the link search and the labels.
    boxes = materialize(feature_extent(features), "overlap-boxes")
    distinct, copies = _distinct_extents(boxes)
    links = overlap_links(materialize(distinct, "overlap-extents")).where("id <> root").unionByName(copies)
    edges = materialize(
        links.select(F.col("id").alias("u"), F.col("root").alias("v"))
        .unionByName(links.select(F.col("root").alias("u"), F.col("id").alias("v")))
        .distinct(), "overlap-links")
    labels = materialize(boxes.select("layer", "id", F.col("id").alias("label")), "overlap-labels")
    changed = 1
    while changed:
        offered = (edges.join(labels.select(F.col("id").alias("u"), "label"), "u")
                   .select(F.col("v").alias("id"), F.col("label").alias("offer"))
                   .groupBy("id").agg(F.min("offer").alias("offer")))
        step = (labels.join(offered, "id", "left")
                .select("layer", "id", F.col("label").alias("_old"),
                        F.least("label", F.coalesce("offer", "label")).alias("_step")))
        # Jump: the label of a feature's new label is in the same cluster and
        # never larger; a hot label is one key on the unique side of the join.
        held = labels.select(F.col("id").alias("_step"), F.col("label").alias("_held"))
        new = (step.join(held, "_step", "left")
               .select("layer", "id",
                       F.least("_step", F.coalesce("_held", "_step")).alias("label"), "_old"))
        new = materialize(new.select("layer", "id", "label",
                                     (F.col("label") < F.col("_old")).alias("_changed")),
                          "overlap-labels")
        changed = new.where(F.col("_changed")).limit(1).count()
        labels = new.drop("_changed")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return (labels.join(sizes, "label")
            .select("id", "layer", F.col("label").alias("component"), "component_size"))
