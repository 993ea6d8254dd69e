"""Landed downloads of every form. All files, intact and damaged, are made up here."""

from __future__ import annotations

import io
import json
import struct
import zipfile

import pytest

from areatally.sources import downloads as D

HEADER = '"Suburb",Offence category,Detail,Jan 2024,2024-02\r\n'
LINES = HEADER + '"Oak, East",Theft,"two\nlines",3, 4\r\n' + HEADER + ',Theft,x,9,9\r\n\r\n"Oak, East",Theft,x,2\r\nElm,Arson,x,nc,1\r\n'
STATE = "Offence category,Jan 2024\nTheft,7\n,5\n"
PLACES = [[[[1.5, 2.0], [1.5, 3.0], [2.5, 3.0], [1.5, 2.0]]]]


def archive(**members: bytes) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name, content in members.items():
            z.writestr(name.replace("__", "/").replace("_dot_", "."), content)
    return out.getvalue()


def shapefile(rings: list) -> tuple[bytes, bytes]:
    """A .shp with one polygon per ring (None: a null shape) and its .dbf with LGA_NAME."""
    body = b""
    for i, ring in enumerate(rings):
        shape = struct.pack("<i", 0) if ring is None else struct.pack(
            f"<i4diii{2 * len(ring)}d", 5, 0, 0, 0, 0, 1, len(ring), 0, *(v for p in ring for v in p))
        body += struct.pack(">ii", i + 1, len(shape) // 2) + shape
    shp = struct.pack(">i20xi", 9994, (100 + len(body)) // 2) + bytes(72) + body
    names = b"".join(b" " + f" Lga{i} ".ljust(12).encode() for i in range(len(rings)))
    dbf = struct.pack("<4xIHH20x", len(rings), 65, 13) + b"LGA_NAME\0\0\0C" + bytes(4) + b"\x0c" + bytes(15) + b"\r"
    return shp, dbf + names


@pytest.fixture(scope="module")
def rows(spark):
    ring = PLACES[0][0]
    shp, dbf = shapefile([ring, None, ring[:3]])
    features = {"features": [
        {"id": "a-0", "properties": {"density": "", "period": None}, "geometry": {"type": "Polygon", "coordinates": PLACES[0]}},
        {"geometry": None, "id": "a-1"},
        {"id": "a-2", "geometry": {"coordinates": PLACES * 2, "type": "MultiPolygon"}}], "type": "FeatureCollection"}
    files = {
        "counts/a.CSV": b"\xef\xbb\xbf" + LINES.encode(), "counts/state.csv": STATE.encode(), "counts/empty.csv": b"",
        "counts/b.zip": archive(read_dot_txt=b"x", data__b_dot_Csv=LINES.encode(), z_dot_csv=b"no"),
        "counts/none.zip": archive(read_dot_txt=b"x"), "counts/cut.zip": archive(a_dot_csv=b"a,b")[:-30],
        "hotspots/h.zip": archive(more__Arson_2025_Q1_dot_SHP=shp, more__Arson_2025_Q1_dot_dbf=dbf, Lone_2025_Q1_dot_shp=shp),
        "hotspots/x/Fraud_2025_Q2.shp": shp, "hotspots/x/Fraud_2025_Q2.DBF": dbf, "hotspots/x/alone.shp": shp,
        "hotspots/x/cut.shp": shp[:-9], "hotspots/x/cut.dbf": dbf,
        "geojson/g.geojson": json.dumps(features, indent=1).encode(), "geojson/bad.geojson": json.dumps(features)[:-5].encode(),
        "other/readme.txt": b"hello"}
    table = spark.createDataFrame([(f"downloads/{p}", c) for p, c in files.items()], "path string, content binary")
    return D.decode_downloads(table).cache()


def test_every_file_is_accounted_for(rows):
    got = {(r.path[10:], r.member): (r.kind, r.row_count, r.status) for r in D.account_of_files(rows).collect()}
    failed = (None, None, "failed")
    assert got == {
        ("counts/a.CSV", ""): ("csv", 6, "ok"), ("counts/state.csv", ""): ("csv", 3, "ok"), ("counts/empty.csv", ""): failed,
        ("counts/b.zip", "data/b.Csv"): ("csv", 6, "ok"), ("counts/none.zip", ""): failed, ("counts/cut.zip", ""): failed,
        ("hotspots/h.zip", "more/Arson_2025_Q1.SHP"): ("shapefile", 3, "ok"),
        ("hotspots/x/Fraud_2025_Q2.shp", ""): ("shapefile", 3, "ok"), ("hotspots/x/alone.shp", ""): failed,
        ("hotspots/x/cut.shp", ""): failed, ("geojson/g.geojson", ""): ("geojson", 3, "ok"), ("geojson/bad.geojson", ""): failed}


def test_counts_of_files_with_and_without_areas(rows):
    got = {(r.path[17:], r.area, r.category, str(r.month)[:7]): r.incidents for r in D.count_tables(rows).collect()}
    of_file = {("Oak, East", "Theft", "2024-01"): 5, ("Oak, East", "Theft", "2024-02"): 4,
               ("Elm", "Arson", "2024-01"): 0, ("Elm", "Arson", "2024-02"): 1}
    assert got == {(f, *k): n for f in ("a.CSV", "b.zip") for k, n in of_file.items()} | {
        ("state.csv", "", "Theft", "2024-01"): 7}


def test_layers_of_shapefiles_and_documents(rows):
    layers = D.hotspot_layers(rows).collect()
    assert {(r.path[19:], r.layer, r.record_no, r.lga, r.density) for r in layers} == {
        ("h.zip", "Arson_2025_Q1", 0, "Lga0", "Hotspot"), ("x/Fraud_2025_Q2.shp", "Fraud_2025_Q2", 0, "Lga0", "Hotspot")}
    assert layers[0].rings == PLACES[0]
    found = {r.feature_no: r for r in D.geojson_layers(rows).collect()}
    assert [(found[i].id, found[i].geometry_type, found[i].polygons) for i in range(3)] == [
        ("a-0", "Polygon", PLACES), ("a-1", None, None), ("a-2", "MultiPolygon", PLACES * 2)]
    assert (found[0].density, found[0].period, found[1].density) == ("", None, None)


def test_manifests_are_checked_against_the_bytes(spark):
    digest = "2CF24DBA5FB0A30E26E83B2AC5B9E29E1B161E5C1FA7425E73043362938B9824"  # of b"hello"
    wide = f"category\tfile\turl\tbytes\tsha256\tdownloaded_at\nc\tx/a\tu\t5\t{digest}\t2025-01-02T03:04:05Z\nc\tx/a\tu\t5\t00\t\n"
    table = [("downloads/manifests/w.tsv", wide.encode()), ("downloads/c/x/a", b"hello"),
             ("downloads/manifests/n.tsv", b"file\tcategory\tbytes\turl\r\nx/a\tc\t6\tu\r\nb\tc\t1\tu\r\n"),
             ("downloads/manifests/e.tsv", b"category\tfile\turl\tbytes\n")]
    got = D.verify_manifests(spark.createDataFrame(table, "path string, content binary")).collect()
    assert sorted((r.manifest[20:], r.file, r.status) for r in got) == [
        ("n.tsv", "b", "missing"), ("n.tsv", "x/a", "changed"), ("w.tsv", "x/a", "changed"), ("w.tsv", "x/a", "ok")]
