"""Decoders for landed files: zipped CSVs, XLSX sheets and shapefiles.

Each function takes one file's bytes and yields plain Python rows; the
Spark jobs in :mod:`areatally.sources.archives` call them per file inside
``mapInPandas``/``applyInPandas`` and emit rows in bounded batches. Only the
standard library is used (zipfile, csv, xml.etree, struct).
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import posixpath
import re
import struct
import zipfile
import xml.etree.ElementTree as ET

BATCH_ROWS = 2000

# ----------------------------------------------------------------- zipped CSV


def first_csv_member(archive: zipfile.ZipFile) -> str | None:
    """The first member, in archive order, whose name ends in .csv (any case)."""
    for name in archive.namelist():
        if name.lower().endswith(".csv"):
            return name
    return None


def csv_rows(content: bytes):
    """(member, row_no, cells, error) for the first CSV member of an archive."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile as exc:
        yield None, None, None, f"not a zip archive: {exc}"
        return
    member = first_csv_member(archive)
    if member is None:
        yield None, None, None, "no CSV member"
        return
    with archive.open(member) as raw:
        text = io.TextIOWrapper(raw, encoding="utf-8-sig", newline="")
        for row_no, cells in enumerate(csv.reader(text)):
            yield member, row_no, cells, None


# ------------------------------------------------------------------- XLSX

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
# Built-in number formats that show dates or times.
_DATE_FORMAT_IDS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _is_date_code(code: str) -> bool:
    code = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code)
    return bool(re.search(r"[dmyhs]", code, re.I))


def _date_styles(book: zipfile.ZipFile) -> set[int]:
    try:
        root = ET.fromstring(book.read("xl/styles.xml"))
    except KeyError:
        return set()
    custom = {int(f.get("numFmtId")): f.get("formatCode", "")
              for f in root.iter(f"{{{_NS['m']}}}numFmt")}
    xfs = root.find("m:cellXfs", _NS)
    dates = set()
    if xfs is not None:
        for i, xf in enumerate(xfs.findall("m:xf", _NS)):
            fid = int(xf.get("numFmtId", "0"))
            if fid in _DATE_FORMAT_IDS or (fid in custom and _is_date_code(custom[fid])):
                dates.add(i)
    return dates


def _serial_text(value: str, date1904: bool) -> str:
    base = dt.datetime(1904, 1, 1) if date1904 else dt.datetime(1899, 12, 30)
    moment = base + dt.timedelta(days=float(value))
    moment = moment.replace(microsecond=0) + dt.timedelta(
        seconds=round(moment.microsecond / 1e6))
    return moment.strftime("%Y-%m-%d %H:%M:%S")


def _number_text(value: str) -> str:
    try:
        f = float(value)
    except ValueError:
        return value
    return str(int(f)) if f.is_integer() and "e" not in value.lower() else value


def sheet_rows(content: bytes, sheet: str | None):
    """(sheet, row_no, cells, error) of a named or the first sheet."""
    try:
        book = zipfile.ZipFile(io.BytesIO(content))
        wb = ET.fromstring(book.read("xl/workbook.xml"))
    except (zipfile.BadZipFile, KeyError, ET.ParseError) as exc:
        yield None, None, None, f"not a workbook: {exc}"
        return
    pr = wb.find("m:workbookPr", _NS)
    date1904 = pr is not None and pr.get("date1904") in ("1", "true")
    sheets = [(s.get("name"), s.get(f"{{{_NS['r']}}}id")) for s in wb.iter(f"{{{_NS['m']}}}sheet")]
    chosen = next((s for s in sheets if s[0] == sheet), None) if sheet else \
        (sheets[0] if sheets else None)
    if chosen is None:
        yield None, None, None, f"no sheet {sheet!r}"
        return
    rels = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.iter(f"{{{_NS['p']}}}Relationship")
                  if r.get("Id") == chosen[1])
    path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(
        posixpath.join("xl", target))
    shared = []
    if "xl/sharedStrings.xml" in book.namelist():
        for si in ET.fromstring(book.read("xl/sharedStrings.xml")).iter(f"{{{_NS['m']}}}si"):
            shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
    dates = _date_styles(book)
    with book.open(path) as handle:
        for _, row in ET.iterparse(handle):
            if row.tag != f"{{{_NS['m']}}}row":
                continue
            cells: list[str | None] = []
            for c in row.findall("m:c", _NS):
                i = _col_index(c.get("r")) if c.get("r") else len(cells)
                kind = c.get("t")
                v = c.find("m:v", _NS)
                if kind == "inlineStr":
                    text = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
                elif v is None or v.text is None:
                    text = None
                elif kind == "s":
                    text = shared[int(v.text)]
                elif kind in ("str", "e"):
                    text = v.text
                elif kind == "b":
                    text = "TRUE" if v.text == "1" else "FALSE"
                elif int(c.get("s", "0")) in dates:
                    text = _serial_text(v.text, date1904)
                else:
                    text = _number_text(v.text)
                cells.extend([None] * (i - len(cells)))
                cells.append(text)
            yield chosen[0], int(row.get("r")) - 1, cells, None
            row.clear()


# -------------------------------------------------------------- shapefiles


def shp_records(shp: bytes):
    """(record_no, shape_type, parts, points) of every record of a .shp file."""
    pos, record_no = 100, 0
    while pos + 8 <= len(shp):
        _, words = struct.unpack(">ii", shp[pos:pos + 8])
        body = shp[pos + 8:pos + 8 + 2 * words]
        pos += 8 + 2 * words
        shape_type = struct.unpack("<i", body[:4])[0] if len(body) >= 4 else 0
        parts: list[int] = []
        points: list[list[float]] = []
        if shape_type in (3, 5, 13, 15, 23, 25) and len(body) >= 44:
            n_parts, n_points = struct.unpack("<ii", body[36:44])
            parts = list(struct.unpack(f"<{n_parts}i", body[44:44 + 4 * n_parts]))
            start = 44 + 4 * n_parts
            xy = struct.unpack(f"<{2 * n_points}d", body[start:start + 16 * n_points])
            points = [[xy[2 * i], xy[2 * i + 1]] for i in range(n_points)]
        yield record_no, shape_type, parts, points
        record_no += 1


def dbf_records(dbf: bytes, encoding: str = "utf-8"):
    """Attribute dictionaries of a dBase file, in record order."""
    if len(dbf) < 32:
        return
    n, header_len, record_len = struct.unpack("<IHH", dbf[4:12])
    fields, pos = [], 32
    while pos + 32 <= header_len and dbf[pos] != 0x0D:
        name = dbf[pos:pos + 11].split(b"\x00")[0].decode(encoding, "replace")
        fields.append((name, dbf[pos + 16]))
        pos += 32
    for i in range(n):
        start = header_len + i * record_len
        rec = dbf[start:start + record_len]
        if len(rec) < record_len:
            break
        off, attrs = 1, {}
        for name, width in fields:
            raw = rec[off:off + width]
            off += width
            attrs[name] = raw.decode(encoding, "replace").rstrip("\x00 ")
        yield attrs


def zip_members(content: bytes):
    """(member, bytes, error) for every file member of an archive."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile as exc:
        yield None, None, f"not a zip archive: {exc}"
        return
    for info in archive.infolist():
        if not info.is_dir():
            yield info.filename, archive.read(info.filename), None
