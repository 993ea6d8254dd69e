"""The tables inside one landed file: text cells, shapefile records or GeoJSON features.

A file is decoded as a whole before any of it is passed on, so a damaged file
gives its error and no rows.
"""

from __future__ import annotations

import csv
import io
import json
import sys
import xml.etree.ElementTree as ET
import zipfile

from areatally.kernels.decoders import dbf_records, first_csv_member, sheet_rows, shp_records

csv.field_size_limit(min(sys.maxsize, 2**31 - 1))


def csv_table(content: bytes):
    for cells in csv.reader(io.StringIO(content.decode("utf-8-sig"), newline="")):
        yield {"cells": cells}


def sheet_table(content: bytes, name: str):
    for _, _, cells, error in sheet_rows(content, name):
        if error:
            raise ValueError(error)
        yield {"cells": cells}


def shape_table(shp: bytes, dbf: bytes):
    if len(shp) < 100 or 2 * int.from_bytes(shp[24:28], "big") > len(shp):
        raise ValueError("the shapefile is cut off")
    fields = list(dbf_records(dbf))
    for record_no, shape_type, parts, points in shp_records(shp):
        own = fields[record_no] if record_no < len(fields) else {}
        yield {"shape_type": shape_type, "parts": parts, "points": points, "attrs": list(own.items())}


def feature_table(content: bytes):
    document = json.loads(content.decode("utf-8-sig"))
    if not isinstance(document, dict) or not isinstance(document.get("features"), list):
        raise ValueError("not a feature collection")
    for feature in document["features"]:
        shape = feature.get("geometry") or {}
        kind, places = shape.get("type"), shape.get("coordinates")
        yield {"attrs": [(k, _text(v)) for k, v in (feature.get("properties") or {}).items()],
               "feature_id": _text(feature.get("id")), "geometry_type": kind,
               "polygons": [places] if kind == "Polygon" else places if kind == "MultiPolygon" else None}


def _text(value) -> str | None:
    return value if value is None or isinstance(value, str) else json.dumps(value)


def archive_tables(content: bytes):
    """(member, kind, rows) of the first CSV member and of every shapefile with its fields."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    names = archive.namelist()
    first = first_csv_member(archive)
    if first is not None:
        yield first, "csv", csv_table(archive.read(first))
    fields = {n[:-4]: n for n in reversed(names) if n.lower().endswith(".dbf")}
    for name in names:
        if name.lower().endswith(".shp") and name[:-4] in fields:
            yield name, "shapefile", shape_table(archive.read(name), archive.read(fields[name[:-4]]))


def workbook_tables(content: bytes):
    """(sheet, kind, rows) of every sheet."""
    book = ET.fromstring(zipfile.ZipFile(io.BytesIO(content)).read("xl/workbook.xml"))
    for sheet in book.iter("{http://schemas.openxmlformats.org/spreadsheetml/2006/main}sheet"):
        yield sheet.get("name"), "sheet", sheet_table(content, sheet.get("name"))


def tables_of(extension: str, content: bytes, fields: bytes | None) -> list[dict]:
    """All rows of a file's tables; each table starts with a row without ``row_no``.

    ``fields`` is the .dbf file beside a plain .shp file. A file without bytes,
    without a table or with damage gives a single row with its ``error``.
    """
    try:
        if not content:
            raise ValueError("the file is empty")
        if extension in ("xlsx", "xlsm"):
            tables = workbook_tables(content)
        elif extension == "zip":
            tables = archive_tables(content)
        elif extension == "shp":
            tables = [("", "shapefile", shape_table(content, fields))] if fields is not None else []
        else:
            kind, read = ("csv", csv_table) if extension == "csv" else ("geojson", feature_table)
            tables = [("", kind, read(content))]
        out = []
        for member, kind, rows in tables:
            out.append({"member": member, "kind": kind})
            out += [{"member": member, "kind": kind, "row_no": i} | r for i, r in enumerate(rows)]
        if not out:
            raise ValueError("the file holds no table")
        return out
    except Exception as error:  # whatever the damage is, it becomes the file's reason
        return [{"member": "", "error": f"{type(error).__name__}: {error}"}]
