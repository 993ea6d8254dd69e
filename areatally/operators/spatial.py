"""Operators over hotspot polygon features and layers.

Hotspots are published polygons: these operators summarise, flatten and
measure them; they never estimate densities.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areatally.functions.text import camel_label, crime_type_of_layer, period_of_layer, quarter_number

DENSITY_ORDER = ["Low", "Medium", "High"]


def explode_vertices(features: DataFrame) -> DataFrame:
    """Every vertex of every feature, closing points included."""
    return (
        features.select("id", "layer", F.posexplode("rings").alias("ring_no", "ring"))
        .select("id", "layer", F.col("ring_no").cast("int"),
                F.posexplode("ring").alias("vertex_no", "p"))
        .select("id", "layer", "ring_no", F.col("vertex_no").cast("int"),
                F.col("p")[0].alias("lon"), F.col("p")[1].alias("lat"))
    )


def feature_extent(features: DataFrame) -> DataFrame:
    """Per feature: min/max lon and lat of its kept rings, without exploding."""
    pts = F.flatten("rings")
    xs = F.transform(pts, lambda p: p[0])
    ys = F.transform(pts, lambda p: p[1])
    return features.select("layer", "id", F.array_min(xs).alias("min_lon"),
                           F.array_min(ys).alias("min_lat"), F.array_max(xs).alias("max_lon"),
                           F.array_max(ys).alias("max_lat"))


def layer_bounds(features: DataFrame) -> DataFrame:
    """Bounding box and midpoint of each layer with at least one feature."""
    b = feature_extent(features).groupBy("layer").agg(
        F.min("min_lon").alias("min_lon"), F.min("min_lat").alias("min_lat"),
        F.max("max_lon").alias("max_lon"), F.max("max_lat").alias("max_lat"))
    return b.select("layer", "min_lon", "min_lat", "max_lon", "max_lat",
                    ((F.col("min_lon") + F.col("max_lon")) / 2).alias("center_lon"),
                    ((F.col("min_lat") + F.col("max_lat")) / 2).alias("center_lat"))


def density_mix(features: DataFrame) -> DataFrame:
    """Features per (layer, density) with the Low/Medium/High display order."""
    order = F.array_position(F.array(*[F.lit(d) for d in DENSITY_ORDER]), F.col("density"))
    return (features.groupBy("layer", "density").agg(F.count(F.lit(1)).alias("features"))
            .select("layer", "density", "features",
                    F.when(order > 0, order.cast("int")).alias("density_order")))


def feature_attributes(features_with_attrs: DataFrame) -> DataFrame:
    """Flat attribute table: id, layer, density, label, period, LGA name."""
    return features_with_attrs.select(
        "id", "layer", "density", "crime_label", "period",
        F.try_element_at("attrs", F.lit("LGA_NAME")).alias("lga_name"))


def hotspot_lga_mix(attributes: DataFrame) -> DataFrame:
    """Features per (layer, LGA name), and how many are High density."""
    return attributes.groupBy("layer", "lga_name").agg(
        F.count(F.lit(1)).alias("features"),
        F.count_if(F.col("density") == "High").alias("high_features"))


def layer_catalog(members: DataFrame) -> DataFrame:
    """Layers listed in archives: members ending in '.shp' in any case."""
    name = F.regexp_extract("member", r"([^/]*)\z", 1)
    layer = F.regexp_replace(name, r"(?i)\.shp\z", "")
    shp = members.where(F.lower("member").endswith(".shp"))
    grouped = shp.groupBy("archive", layer.alias("layer")).agg(F.min("member").alias("member"))
    ctype = crime_type_of_layer(F.col("layer"))
    return grouped.select("archive", "layer", "member", ctype.alias("crime_type"),
                          camel_label(ctype).alias("crime_label"),
                          period_of_layer(F.col("layer")).alias("period"))


def list_layer_files(spark, root: str) -> DataFrame:
    """Shapefiles found under a folder (any depth), as (archive, member) rows
    for :func:`layer_catalog`. Only file paths are read, never contents."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.[sS][hH][pP]").load(root).select("path"))
    base = root.rstrip("/")
    return files.select(F.lit(base).alias("archive"),
                        F.regexp_replace("path", r"^.*?" + base.split("/")[-1] + "/", "")
                        .alias("member"))


def layer_summary(catalog: DataFrame, shapes: DataFrame, features: DataFrame,
                  geojson_root: str) -> DataFrame:
    """One row per layer listed in an archive or present in the records.

    ``features`` counts surviving features (0 for a listed layer without
    records); ``file`` is where the layer's GeoJSON collection is written.
    """
    layers = catalog.select("layer").unionByName(shapes.select("layer")).distinct()
    counts = features.groupBy("layer").agg(F.count(F.lit(1)).alias("_n"))
    ctype = crime_type_of_layer(F.col("layer"))
    root = geojson_root.rstrip("/")
    return (layers.join(counts, "layer", "left")
            .select("layer", ctype.alias("crime_type"), camel_label(ctype).alias("crime_label"),
                    period_of_layer(F.col("layer")).alias("period"),
                    F.concat(F.lit(root + "/layer="), F.col("layer")).alias("file"),
                    F.coalesce("_n", F.lit(0)).cast("bigint").alias("features")))


def layer_totals(summary: DataFrame) -> DataFrame:
    """Number of layers (empty ones included) and total features."""
    return summary.agg(F.count(F.lit(1)).alias("layer_count"),
                       F.coalesce(F.sum("features"), F.lit(0)).cast("bigint")
                       .alias("feature_count"))


def select_layer(summary: DataFrame, label: str | Column | None = None, crime_type: str | None = None,
                 period: str | None = None) -> DataFrame:
    """The layer to show: by label (smallest layer name wins, i.e. the oldest
    period), or by crime type and period."""
    cols = ["layer", "crime_type", "crime_label", "period", "features"]
    if label is not None:
        hits = summary.where(F.col("crime_label") == label)
        first = hits.select(F.min("layer")).scalar()
        return hits.where(F.col("layer") == first).select(*cols)
    return summary.where((F.col("crime_type") == F.lit(crime_type))
                         & (F.col("period") == F.lit(period))).select(*cols)


def hotspot_period_trend(summary: DataFrame) -> DataFrame:
    """Features per crime type and period, with the count of the calendar quarter before.

    Periods read ``2025_Q2``. Layers without features count 0; where the quarter
    before has no layer, its columns are null. Columns: crime_type, crime_label,
    period, features, prior_period, prior_features, change.
    """
    per = summary.groupBy("crime_type", "crime_label", "period").agg(
        F.sum("features").cast("bigint").alias("features"))
    before = Window.partitionBy("crime_type").orderBy("_quarter").rangeBetween(-1, -1)
    prior = [F.when(F.col("_quarter").isNotNull(), F.max(c).over(before)) for c in ("period", "features")]
    return per.withColumn("_quarter", quarter_number(F.col("period"))).select(
        "crime_type", "crime_label", "period", "features", prior[0].alias("prior_period"),
        prior[1].alias("prior_features"), (F.col("features") - prior[1]).alias("change"))
