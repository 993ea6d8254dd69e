"""Hotspot polygon layers: decoded shapefile records to polygon features.

A record holds one point list and the offsets where its rings start. Rings
are cut with array expressions (no Python), rings under four points are
dropped, and each surviving record becomes one feature. A record's id is its
layer and record number, so ids keep the gaps of dropped records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areatally.functions.text import (
    camel_label,
    crime_type_of_layer,
    density_class,
    period_of_layer,
)

FEATURE_COLUMNS = ["layer", "record_no", "id", "crime_type", "crime_label", "period",
                   "density", "geometry_type", "rings"]
MIN_RING_POINTS = 4


def unique_records(shapes: DataFrame) -> DataFrame:
    """One row per (layer, record_no); repeated deliveries are copies."""
    return shapes.dropDuplicates(["layer", "record_no"])


def _ring_bounds():
    """Per ring i: 1-based start and length inside ``points``."""
    n_parts = F.size("parts")
    n_points = F.size("points")
    starts = F.col("parts")
    ends = F.concat(F.slice(starts, 2, F.greatest(n_parts - 1, F.lit(0))),
                    F.array(n_points.cast("int")))
    return starts, ends


def all_rings(shapes: DataFrame) -> DataFrame:
    """Every ring of every non-null record, before any is dropped.

    Columns: layer, record_no, ring_no, n_points, points, plus attrs.
    """
    starts, ends = _ring_bounds()
    return (
        shapes.where((F.col("shape_type") != 0) & (F.size("parts") > 0))
        .select("layer", "record_no", "attrs", "points",
                F.posexplode(F.arrays_zip(starts.alias("s"), ends.alias("e"))).alias("ring_no", "b"))
        .select("layer", "record_no", "attrs", F.col("ring_no").cast("int"),
                F.slice("points", F.col("b.s") + 1,
                        F.greatest(F.col("b.e") - F.col("b.s"), F.lit(0))).alias("points"))
        .withColumn("n_points", F.size("points").cast("int"))
    )


def split_rings(shapes: DataFrame) -> DataFrame:
    """Rings of at least four points, numbered before any ring was dropped."""
    return (all_rings(unique_records(shapes))
            .where(F.col("n_points") >= MIN_RING_POINTS)
            .select("layer", "record_no", "ring_no", "n_points", "points"))


def kept_rings_expr():
    """Array of the record's rings with at least four points, in ring order."""
    starts, ends = _ring_bounds()
    cut = F.transform(F.arrays_zip(starts.alias("s"), ends.alias("e")),
                      lambda b: F.slice("points", b["s"] + 1,
                                        F.greatest(b["e"] - b["s"], F.lit(0))))
    return F.filter(cut, lambda r: F.size(r) >= MIN_RING_POINTS)


def hotspot_features(shapes: DataFrame, keep_attrs: bool = False) -> DataFrame:
    """Polygon features: one per record with at least one ring left.

    One ring gives a Polygon; more give a MultiPolygon with one ring per
    polygon (holes become polygons, as published). Type, label and period
    come from the layer name; density is the stripped 'Density' attribute,
    'Hotspot' when the field is absent.
    """
    return features_of_records(unique_records(shapes), ["attrs"] if keep_attrs else [])


def features_of_records(records: DataFrame, keep: list[str]) -> DataFrame:
    """As :func:`hotspot_features`, for records that hold no copies; ``keep``
    names further columns to pass on."""
    recs = (records.where(F.col("shape_type") != 0)
            .withColumn("rings", kept_rings_expr())
            .where(F.size("rings") > 0))
    ctype = crime_type_of_layer(F.col("layer"))
    out = recs.select(
        "layer", "record_no",
        F.concat_ws("-", F.col("layer"), F.col("record_no").cast("string")).alias("id"),
        ctype.alias("crime_type"),
        camel_label(ctype).alias("crime_label"),
        period_of_layer(F.col("layer")).alias("period"),
        density_class(F.col("attrs")).alias("density"),
        F.when(F.size("rings") == 1, F.lit("Polygon")).otherwise(F.lit("MultiPolygon"))
        .alias("geometry_type"),
        "rings",
        *keep,
    )
    return out
