"""Polygon features, layer summaries and the exact union measures."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from areatally.operators import spatial
from areatally.operators.components import overlap_components
from areatally.sources.shapes import hotspot_features, split_rings
from tests.builders import SHAPES_SCHEMA

SQUARE = [[0., 0.], [0., 4.], [4., 4.], [4., 0.], [0., 0.]]
SHORT = [[50., 50.], [51., 51.], [50., 50.]]
RECT_WITH_HOLE = [[2., 0.], [2., 4.], [8., 4.], [8., 0.], [2., 0.],
                  [5., 1.], [7., 1.], [7., 3.], [5., 3.], [5., 1.]]


@pytest.fixture(scope="module")
def shapes(spark):
    layer = "DVAssault_2025_Q3"
    rows = [
        (layer, 0, 5, [0], SQUARE, {"Density": " High ", "LGA_NAME": "Alpha"}),
        (layer, 1, 5, [0], SHORT, {"Density": "Low"}),
        (layer, 2, 5, [0, 5], RECT_WITH_HOLE, {"Density": "Medium\t"}),
        (layer, 2, 5, [0, 5], RECT_WITH_HOLE, {"Density": "Medium\t"}),   # a copy
        (layer, 3, 0, [], [], {"Density": "High"}),                        # null shape
        ("Robbery_2025_Q3", 0, 5, [0], SQUARE, {"LGA_NAME": "Beta"}),      # no Density field
        ("Retail_Theft_2024_Q1", 4, 5, [0], SQUARE, {"Density": ""}),
    ]
    return spark.createDataFrame(rows, SHAPES_SCHEMA)


def test_features(spark, shapes):
    f = {r.id: r for r in hotspot_features(shapes).collect()}
    assert sorted(f) == ["DVAssault_2025_Q3-0", "DVAssault_2025_Q3-2", "Retail_Theft_2024_Q1-4",
                         "Robbery_2025_Q3-0"]
    a = f["DVAssault_2025_Q3-0"]
    assert (a.crime_type, a.crime_label, a.period, a.density, a.geometry_type) == \
        ("DVAssault", "D V Assault", "2025_Q3", "High", "Polygon")
    b = f["DVAssault_2025_Q3-2"]
    assert (b.density, b.geometry_type, len(b.rings)) == ("Medium", "MultiPolygon", 2)
    assert f["Robbery_2025_Q3-0"].density == "Hotspot"
    assert f["Retail_Theft_2024_Q1-4"].density == ""
    assert f["Retail_Theft_2024_Q1-4"].crime_type == "Retail_Theft"
    rings = split_rings(shapes).where(F.col("layer") == "DVAssault_2025_Q3")
    assert sorted((r.record_no, r.ring_no, r.n_points) for r in rings.collect()) == \
        [(0, 0, 5), (2, 0, 5), (2, 1, 5)]


def test_vertices_bounds_mix(spark, shapes):
    f = hotspot_features(shapes).where(F.col("layer") == "DVAssault_2025_Q3")
    assert spatial.explode_vertices(f).count() == 15
    b = spatial.layer_bounds(f).collect()[0]
    assert (b.min_lon, b.min_lat, b.max_lon, b.max_lat, b.center_lon, b.center_lat) == \
        (0.0, 0.0, 8.0, 4.0, 4.0, 2.0)
    mix = {(r.density, r.features, r.density_order)
           for r in spatial.density_mix(hotspot_features(shapes)).collect()}
    assert mix == {("High", 1, 3), ("Medium", 1, 2), ("Hotspot", 1, None), ("", 1, None)}
    attrs = {r.id: r.lga_name for r in
             spatial.feature_attributes(hotspot_features(shapes, keep_attrs=True)).collect()}
    assert attrs["DVAssault_2025_Q3-0"] == "Alpha" and attrs["DVAssault_2025_Q3-2"] is None


def test_catalog_summary_select(spark, shapes):
    members = spark.createDataFrame(
        [("a.zip", "DVAssault_2025_Q3.shp"), ("a.zip", "DVAssault_2025_Q3.dbf"),
         ("a.zip", "Empty_2025_Q1.shp"), ("a.zip", "sub/DVAssault_2024_Q4.SHP"),
         ("a.zip", "ReadMe.txt")], "archive string, member string")
    cat = spatial.layer_catalog(members)
    assert sorted(r.layer for r in cat.collect()) == ["DVAssault_2024_Q4", "DVAssault_2025_Q3",
                                                      "Empty_2025_Q1"]
    summary = spatial.layer_summary(cat, shapes, hotspot_features(shapes), "out/hotspots")
    got = {r.layer: r.features for r in summary.collect()}
    assert got["Empty_2025_Q1"] == 0 and got["DVAssault_2025_Q3"] == 2
    tot = spatial.layer_totals(summary).collect()[0]
    assert (tot.layer_count, tot.feature_count) == (5, 4)
    pick = spatial.select_layer(summary, label="D V Assault").collect()
    assert [r.layer for r in pick] == ["DVAssault_2024_Q4"]
    pick = spatial.select_layer(summary, crime_type="DVAssault", period="2025_Q3").collect()
    assert [r.features for r in pick] == [2]


def _rect(x, y, w, h):
    return [[x, y], [x, y + h], [x + w, y + h], [x + w, y], [x, y]]


def _components(spark, rows):
    df = spark.createDataFrame(rows, SHAPES_SCHEMA)
    return {r.id: (r.component, r.component_size)
            for r in overlap_components(hotspot_features(df)).collect()}


def _brute_components(boxes):
    """Clusters by comparing every pair of boxes in a layer."""
    ids = sorted(boxes)
    parent = {i: i for i in ids}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for a in ids:
        for b in ids:
            la, ax0, ay0, ax1, ay1 = boxes[a]
            lb, bx0, by0, bx1, by1 = boxes[b]
            if a < b and la == lb and ax0 <= bx1 and bx0 <= ax1 and ay0 <= by1 and by0 <= ay1:
                parent[find(a)] = find(b)
    comp = {}
    for i in ids:
        comp.setdefault(find(i), []).append(i)
    return {i: (min(m), len(m)) for m in comp.values() for i in m}


@pytest.mark.parametrize("cell_limit", [2000, 2])
def test_overlap_components_brute_force(spark, monkeypatch, cell_limit):
    import areatally.operators.components as components
    monkeypatch.setattr(components, "BOXES_PER_CELL", cell_limit)
    rnd = random.Random(3)
    rows, boxes = [], {}
    for rec in range(60):
        layer = "L_2001_Q1" if rec % 2 else "M_2001_Q1"
        x, y, w, h = rnd.uniform(0, 50), rnd.uniform(0, 50), rnd.uniform(0.5, 6), rnd.uniform(0.5, 6)
        rows.append((layer, rec, 5, [0], _rect(x, y, w, h), {}))
        boxes[f"{layer}-{rec}"] = (layer, x, y, x + w, y + h)
    rows.append(("L_2001_Q1", 999, 5, [0], _rect(100.0, 100.0, 1.0, 1.0), {}))
    rows.append(("L_2001_Q1", 998, 5, [0], _rect(101.0, 100.0, 1.0, 1.0), {}))  # touching
    boxes["L_2001_Q1-999"] = ("L_2001_Q1", 100.0, 100.0, 101.0, 101.0)
    boxes["L_2001_Q1-998"] = ("L_2001_Q1", 101.0, 100.0, 102.0, 101.0)
    got = _components(spark, rows)
    assert got == _brute_components(boxes)
    assert got["L_2001_Q1-999"] == ("L_2001_Q1-998", 2)


def test_overlap_components_long_chain_and_copies(spark):
    """A chain of 240 boxes, each touching only its neighbours, ends in one
    cluster; 30 copies of one box collapse to a single kernel row but keep
    their own ids and count in the cluster size."""
    layer = "C_2001_Q1"
    rows, boxes = [], {}
    for rec in range(240):
        x = rec * 1.0
        rows.append((layer, rec, 5, [0], _rect(x, 0.0, 1.0, 1.0), {}))
        boxes[f"{layer}-{rec}"] = (layer, x, 0.0, x + 1.0, 1.0)
    for rec in range(500, 530):
        rows.append((layer, rec, 5, [0], _rect(7.0, 40.0, 2.0, 2.0), {}))
        boxes[f"{layer}-{rec}"] = (layer, 7.0, 40.0, 9.0, 42.0)
    got = _components(spark, rows)
    assert got == _brute_components(boxes)
    assert got[f"{layer}-239"] == (f"{layer}-0", 240)
    assert got[f"{layer}-529"] == (f"{layer}-500", 30)


def test_overlap_links_of_a_dense_pile_stay_few(spark, monkeypatch):
    """Thousands of boxes on one spot: covered cells link them without pairwise tests."""
    import areatally.operators.components as components
    monkeypatch.setattr(components, "BOXES_PER_CELL", 60)
    rnd = random.Random(6)
    rows = [("L", f"b{i}", x, y, x + 1.0, y + 1.0) for i in range(4000)
            for x, y in [(rnd.uniform(0, 0.5), rnd.uniform(0, 0.5))]] + [("L", "far", 9.0, 9.0, 9.5, 9.5)]
    boxes = spark.createDataFrame(rows, "layer string, id string, " + ", ".join(
        f"{c} double" for c in components.EXTENT))
    links = components.overlap_links(boxes).where("id <> root").toPandas()
    label = {r[1]: r[1] for r in rows}

    def top(i):
        while label[i] != i:
            i = label[i]
        return i
    for i, root in zip(links.id, links.root):
        label[top(i)] = top(root)
    assert len({top(i) for i in label}) == 2 and top("far") == "far"


def _slanted(n, seed, size=1.0):
    """Random polygons of five slanted edges around random places, some with crossing edges."""
    rnd = random.Random(seed)
    rows = []
    for rec in range(n):
        x, y = rnd.random() * 4, rnd.random() * 3
        points = [[x + rnd.uniform(-size, size), y + rnd.uniform(-size, size)] for _ in range(5)]
        rows.append(("Arson_2025_Q1", rec, 5, [0], [*points, points[0]], {}))
    return rows


def _scanned_area(rows, lines=20_000):
    """Area and centroid of the union by the midpoint rule over vertical lines."""
    rings = np.array([r[4] for r in rows])
    lo, hi = rings[:, :, 0].min(), rings[:, :, 0].max()
    step = (hi - lo) / lines
    area = mx = my = 0.0
    for x in lo + (np.arange(lines) + 0.5) * step:
        (x0, y0), (x1, y1) = rings[:, :-1].T.swapaxes(1, 2), rings[:, 1:].T.swapaxes(1, 2)
        on = (np.minimum(x0, x1) <= x) & (x < np.maximum(x0, x1))
        y = np.sort(np.where(on, y0 + (y1 - y0) / np.where(on, x1 - x0, 1) * (x - x0), np.inf), axis=1)
        reached = -np.inf
        for a, b in sorted((a, b) for k in (0, 2) for a, b in y[:, k:k + 2] if np.isfinite(b)):
            a = max(a, reached)
            if b > a:
                area, mx, my, reached = area + b - a, mx + x * (b - a), my + (b * b - a * a) / 2, b
    return area * step, mx / area, my / area
