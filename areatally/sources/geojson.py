"""GeoJSON FeatureCollections, one per layer, written and read by Spark.

A collection is written as lines: an opening line, one feature per line and a
closing line, sorted within the task that writes the layer's file. Features
are rendered by JSON functions in the JVM and streamed, so a large layer is
never gathered into one row. Reading splits the same files back into one
feature per line and parses each with a fixed schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from areatally.operators.joins import broadcast_if_small

_JSON_OPTS = {"ignoreNullFields": "false"}
_RINGS = T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType())))
_POLYGONS = T.ArrayType(_RINGS)


def feature_json(features: DataFrame) -> DataFrame:
    """(layer, record_no, json) with one GeoJSON Feature per row."""
    props = F.struct("crime_type", "crime_label", "period", "density").alias("properties")
    head = F.to_json(F.struct(F.lit("Feature").alias("type"), "id", props), _JSON_OPTS)
    coords = F.when(F.col("geometry_type") == "Polygon", F.to_json("rings")) \
        .otherwise(F.to_json(F.transform("rings", lambda r: F.array(r))))
    geom = F.concat(F.lit('{"type":"'), F.col("geometry_type"), F.lit('","coordinates":'),
                    coords, F.lit("}"))
    body = F.concat(F.expr("substring(__h, 1, length(__h) - 1)"), F.lit(',"geometry":'),
                    geom, F.lit("}"))
    return (features.select("layer", "record_no", head.alias("__h"), "geometry_type", "rings")
            .select("layer", "record_no", body.alias("json")))


def write_geojson(features: DataFrame, layers: DataFrame, root: str) -> None:
    """Write one FeatureCollection per layer under ``root/layer=<name>/``.

    ``layers`` lists every layer to write (one column ``layer``); a layer
    without features gets an empty collection.
    """
    feats = feature_json(features)
    firsts = broadcast_if_small(feats.groupBy("layer").agg(F.min("record_no").alias("_first")))
    body = (feats.join(firsts, "layer")
            .select("layer", F.lit(1).alias("_part"), "record_no",
                    F.when(F.col("record_no") == F.col("_first"), F.col("json"))
                    .otherwise(F.concat(F.lit(","), F.col("json"))).alias("value")))
    name = F.to_json(F.struct(F.col("layer").alias("n")))
    opening = layers.select(
        "layer", F.lit(0).alias("_part"), F.lit(None).cast("bigint").alias("record_no"),
        F.concat(F.lit('{"type":"FeatureCollection","name":'),
                 F.regexp_extract(name, r'^\{"n":(.*)\}$', 1),
                 F.lit(',"features":[')).alias("value"))
    closing = layers.select("layer", F.lit(2).alias("_part"),
                            F.lit(None).cast("bigint").alias("record_no"),
                            F.lit("]}").alias("value"))
    lines = opening.unionByName(body).unionByName(closing)
    (lines.repartition("layer")
     .sortWithinPartitions("layer", "_part", "record_no")
     .select("layer", "value")
     .write.mode("errorifexists").partitionBy("layer").text(root))


_FEATURE_SCHEMA = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("properties", T.StructType([
        T.StructField("crime_type", T.StringType()),
        T.StructField("crime_label", T.StringType()),
        T.StructField("period", T.StringType()),
        T.StructField("density", T.StringType()),
    ])),
    T.StructField("geometry", T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("coordinates", T.StringType()),
    ])),
])


def read_geojson(spark: SparkSession, root: str) -> DataFrame:
    """Features of every collection under ``root`` written by :func:`write_geojson`.

    Returns layer, record_no, id, crime_type, crime_label, period, density,
    geometry_type and rings (MultiPolygons flattened to their rings).
    """
    lines = spark.read.text(root)
    feats = (lines.where(F.col("value").rlike(r'^,?\{"type":"Feature"'))
             .select("layer", F.from_json(F.regexp_replace("value", "^,", ""),
                                          _FEATURE_SCHEMA).alias("f")))
    coords = F.col("f.geometry.coordinates")
    rings = F.when(F.col("f.geometry.type") == "Polygon", F.from_json(coords, _RINGS)) \
        .otherwise(F.flatten(F.from_json(coords, _POLYGONS)))
    rec = F.regexp_extract(F.col("f.id"), r"-([0-9]+)\z", 1).cast("bigint")
    return feats.select(
        F.col("layer").cast("string"), rec.alias("record_no"), F.col("f.id").alias("id"),
        F.col("f.properties.crime_type").alias("crime_type"),
        F.col("f.properties.crime_label").alias("crime_label"),
        F.col("f.properties.period").alias("period"),
        F.col("f.properties.density").alias("density"),
        F.col("f.geometry.type").alias("geometry_type"),
        rings.alias("rings"))
