"""Landed files, manifests and link discovery on made-up rows (paths, URLs,
bytes and hashes are invented for the tests)."""

from __future__ import annotations

import datetime as dt
import hashlib

from areatally.operators import catalog

LANDED = "path string, modified_at timestamp, content binary"
MANIFEST = ("manifest string, category string, file string, url string, bytes bigint, "
            "sha256 string, downloaded_at timestamp")
T0 = dt.datetime(2025, 1, 1)


def test_audit_and_duplicates(spark):
    landed = spark.createDataFrame(
        [("raw/core/a.zip", T0, bytearray(b"abc")), ("raw/core/b.zip", T0, bytearray(b"abc")),
         ("raw/x/e1.xlsx", T0, bytearray(b"")), ("raw/y/e2.xlsx", T0, bytearray(b"")),
         ("raw/core/u.zip", T0, bytearray(b"unique"))], LANDED)
    manifest = spark.createDataFrame(
        [("m4.tsv", "core", "a.zip", "https://h/old/a.zip", 3, None, None),
         ("m6.tsv", "core", "a.zip", "https://h/new/a.zip", 3, "f", T0),
         ("m6.tsv", "core", "b.zip", "https://h/b1.zip", 3, None, None),
         ("m6.tsv", "core", "b.zip", "https://h/b2.zip", 3, None, None)], MANIFEST)
    audit = {r.path: r for r in catalog.audit_landed_files(landed, manifest).collect()}
    assert audit["raw/core/a.zip"].url == "https://h/new/a.zip"
    assert audit["raw/core/b.zip"].url == "https://h/b2.zip"
    assert audit["raw/x/e1.xlsx"].url is None and audit["raw/x/e1.xlsx"].category == "x"
    assert audit["raw/core/a.zip"].sha256 == hashlib.sha256(b"abc").hexdigest()
    assert audit["raw/x/e1.xlsx"].sha256 == hashlib.sha256(b"").hexdigest()
    assert audit["raw/x/e1.xlsx"].bytes == 0
    assert len({r.audited_at for r in audit.values()}) == 1
    dup = {r.path: (r.group_size, r.first_path)
           for r in catalog.duplicate_landed_content(landed).collect()}
    assert dup == {"raw/core/a.zip": (2, "raw/core/a.zip"), "raw/core/b.zip": (2, "raw/core/a.zip"),
                   "raw/x/e1.xlsx": (2, "raw/x/e1.xlsx"), "raw/y/e2.xlsx": (2, "raw/x/e1.xlsx")}


def test_manifest_round_trip(spark, scratch):
    landed = spark.createDataFrame([("raw/core/a.zip", T0, bytearray(b"abc"))], LANDED)
    manifest = spark.createDataFrame(
        [("m6.tsv", "core", "a.zip", "https://h/a.zip", 3, None, None)], MANIFEST)
    audit = catalog.audit_landed_files(landed, manifest)
    catalog.write_manifest(audit, f"{scratch}/manifest")
    back = catalog.read_manifest(spark, f"{scratch}/manifest").collect()
    assert [(r.category, r.file, r.url, r.bytes, r.sha256) for r in back] == \
        [("core", "a.zip", "https://h/a.zip", 3, hashlib.sha256(b"abc").hexdigest())]
    assert back[0].downloaded_at is not None
    catalog.write_manifest(audit.limit(0), f"{scratch}/manifest", keep_existing=True)
    assert catalog.read_manifest(spark, f"{scratch}/manifest").collect() == back


def test_reconcile_and_report(spark):
    landed = spark.createDataFrame(
        [("raw/core/a.zip", T0, bytearray(b"abc")), ("raw/core/u.zip", T0, bytearray(b"zz")),
         ("raw/core/s.zip", T0, bytearray(b"12345"))], LANDED)
    manifest = spark.createDataFrame(
        [("m4.tsv", "core", "a.zip", "u", 3, None, None),
         ("m6.tsv", "core", "a.zip", "u", 3, "h", T0),
         ("m6.tsv", "core", "s.zip", "u", 4, "h", T0),
         ("m4.tsv", "core", "s.zip", "u", 5, None, None),
         ("m6.tsv", "core", "gone.zip", "u", 131072, "h", T0)], MANIFEST)
    got = {(r.category, r.file): (r.actual_bytes, r.recorded_bytes, r.listings, r.status)
           for r in catalog.reconcile_manifest(manifest, landed).collect()}
    assert got == {("core", "a.zip"): (3, 3, 2, "ok"),
                   ("core", "u.zip"): (2, None, 0, "unlisted"),
                   ("core", "s.zip"): (5, 4, 2, "size_mismatch"),
                   ("core", "gone.zip"): (None, 131072, 1, "missing")}
    rep = {(r.manifest, r.file): (r.size_mb, r.file_count)
           for r in catalog.manifest_report(manifest).collect()}
    assert rep[("m6.tsv", "gone.zip")] == (0.12, 3)
    assert rep[("m4.tsv", "a.zip")] == (0.0, 2)


def test_links(spark):
    # A made-up page: escaped, repeated, non-workbook, script and broken links.
    html = ('<a href="/content/dam/t/A&amp;B.xlsx">x</a> <a href="/content/dam/t/A&amp;B.xlsx">'
            '<a href="/content/dam/t/r.pdf"> <script>"/content/dam/s.xlsx"</script>'
            '<a href="/content/dam/old tables/Old.xlsx"> /Content/dam/c.xlsx')
    pages = spark.createDataFrame([(1, "u", T0, html)],
                                  "page_id bigint, url string, fetched_at timestamp, html string")
    got = sorted(tuple(r) for r in catalog.discover_table_links(pages, base_url="https://b").collect())
    assert got == [("/content/dam/s.xlsx", "https://b/content/dam/s.xlsx", "s.xlsx"),
                   ("/content/dam/t/A&B.xlsx", "https://b/content/dam/t/A&B.xlsx", "A&B.xlsx")]


def test_input_table_catalog(spark, data_root):
    from areatally.sources.tables import RAW_TABLES
    import duckdb
    folder = f"{data_root}/sf0.001"
    got = {r.table_name: r for r in catalog.input_table_catalog(spark, folder, RAW_TABLES).collect()}
    assert len(got) == len(RAW_TABLES)
    for name in RAW_TABLES:
        n = duckdb.connect().execute(f"select count(*) from '{folder}/{name}.parquet'").fetchall()[0][0]
        assert got[name].row_count == n and got[name].table_count == len(RAW_TABLES)
        assert got[name].size_mb >= 0
