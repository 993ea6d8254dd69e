"""Hotspot features cut into web map tiles, so that a map view reads only what it shows."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areatally.sources.tables import write_table

ZOOMS = tuple(range(5, 13))
MOST_LATITUDE = 85.0511  # where the square map ends
TILE_COLUMNS = ["layer", "zoom", "tile_x", "tile_y", "id", "crime_label", "period", "density", "geometry_type", "rings"]


def _limited(value: Column) -> Column:
    """A tile number; the map's far edge belongs to the last tile."""
    return F.greatest(F.lit(0), F.least(F.pow(F.lit(2.0), "zoom") - 1, F.floor(value))).cast("int")


def tile_x(lon: Column) -> Column:
    """The column of tiles at ``zoom`` that holds a longitude."""
    return _limited((lon + 180) / 360 * F.pow(F.lit(2.0), "zoom"))


def tile_y(lat: Column) -> Column:
    """The row of tiles at ``zoom`` that holds a latitude, from the north."""
    lat = F.radians(F.greatest(F.lit(-MOST_LATITUDE), F.least(F.lit(MOST_LATITUDE), lat)))
    return _limited((1 - F.asinh(F.tan(lat)) / math.pi) / 2 * F.pow(F.lit(2.0), "zoom"))


def map_tiles(features: DataFrame, zooms: tuple[int, ...] = ZOOMS) -> DataFrame:
    """A row for each feature and each tile that the bounding box of its rings reaches, at every zoom."""
    def bound(best, i: int) -> Column:
        return best(F.transform("rings", lambda ring: best(F.transform(ring, lambda p: p[i]))))

    boxes = features.withColumns({"_west": bound(F.array_min, 0), "_east": bound(F.array_max, 0),
                                  "_south": bound(F.array_min, 1), "_north": bound(F.array_max, 1)})
    return (boxes.withColumn("zoom", F.explode(F.array(*(F.lit(z) for z in zooms))))
            .withColumn("tile_x", F.explode(F.sequence(tile_x(F.col("_west")), tile_x(F.col("_east")))))
            .withColumn("tile_y", F.explode(F.sequence(tile_y(F.col("_north")), tile_y(F.col("_south")))))
            .select(*TILE_COLUMNS))


def store_tiles(tiles: DataFrame, path: str) -> None:
    """Store tiles by zoom, and within a zoom sorted by place, so that near tiles share files."""
    write_table(tiles, path, ("zoom",), mode="errorifexists", cluster_by=("tile_x", "tile_y", "layer"))


def read_window(spark: SparkSession, path: str, zoom: int, columns: tuple[int, int], rows: tuple[int, int],
                layer: str | None = None) -> DataFrame:
    """The stored tiles from the first to the last of ``columns`` and ``rows``, all layers or one."""
    tiles = spark.read.parquet(path).where(
        (F.col("zoom") == zoom) & F.col("tile_x").between(*columns) & F.col("tile_y").between(*rows))
    return (tiles if layer is None else tiles.where(F.col("layer") == layer)).select(*TILE_COLUMNS)


def tile_counts(tiles: DataFrame) -> DataFrame:
    """The number of features in each tile that has any."""
    return tiles.groupBy("layer", "zoom", "tile_x", "tile_y").agg(F.count(F.lit(1)).alias("features"))
