"""Header and cell parsing rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from areatally.functions.cells import count_value, decimal_value, is_bad_count_cell, month_of_header
from areatally.functions.text import camel_label, format_count, format_signed_pct, size_mb


def test_month_headers(spark):
    cases = {
        "Jan 1995": dt.date(1995, 1, 1), "1995-02": dt.date(1995, 2, 1),
        "1995-03-17": dt.date(1995, 3, 1), "1995-04-01 00:00:00": dt.date(1995, 4, 1),
        "jan 1995": None, "JAN 1995": None, "January 1995": None, "1995-13": None,
        "1995-02-30": None, "Suburb": None, " Jan 1995": None, "Jan 1995\n": None,
        "1995-1": None, "": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "h string")
    got = {r["h"]: r["m"] for r in df.select("h", month_of_header(F.col("h")).alias("m")).collect()}
    assert got == cases


def test_count_cells(spark):
    # Made-up cells, deliberately malformed the ways published files are.
    cases = {"4": 4, " 4": 4, "7 ": 7, "\t5\t": 5, "12.0": 12, "12.00": 12, "0": 0,
             "": 0, None: 0, " 9": 0, "3.5": 0, "-2": 0, "-": 0, "1,204": 0,
             "NaN": 0, "nc": 0, "n/a": 0, "x": 0, "4\n": 0, "12.": 0}
    bad = {"4": False, " 4": False, "": False, None: False, " ": False, "nc": True,
           "3.5": True, " 9": True, "12.0": False, "-2": True}
    df = spark.createDataFrame([(k,) for k in set(cases) | set(bad)], "c string")
    rows = df.select("c", count_value(F.col("c")).alias("v"),
                     is_bad_count_cell(F.col("c")).alias("b")).collect()
    for r in rows:
        if r["c"] in cases:
            assert r["v"] == cases[r["c"]], r
        if r["c"] in bad:
            assert r["b"] == bad[r["c"]], r


def test_decimal_cells(spark):
    cases = {"12": 12.0, "12.0": 12.0, " 3.25 ": 3.25, "-4": -4.0, "nc": None, "": None,
             "NaN": None, "12d": None, "1e3": None, None: None, "n.c.": None}
    df = spark.createDataFrame([(k,) for k in cases], "c string")
    got = {r["c"]: r["v"] for r in df.select("c", decimal_value(F.col("c")).alias("v")).collect()}
    assert got == cases


def test_labels_and_formats(spark):
    df = spark.createDataFrame(
        [("DVAssault", 12345.0, 25.0, 131072), ("Retail_Theft", 2.5, 0.25, 0),
         ("Robbery", None, -100.0, 1048576), ("X", 3.5, 0.35, 5)],
        "t string, n double, p double, b long")
    rows = df.select(camel_label(F.col("t")).alias("l"), format_count(F.col("n")).alias("n"),
                     format_signed_pct(F.col("p")).alias("p"), size_mb(F.col("b")).alias("mb")
                     ).collect()
    assert [r["l"] for r in rows] == ["D V Assault", "Retail_ Theft", "Robbery", "X"]
    assert [r["n"] for r in rows] == ["12,345", "2", "-", "4"]
    assert [r["p"] for r in rows] == ["+25.0%", "+0.2%", "-100.0%", "+0.3%"]
    assert [r["mb"] for r in rows] == [0.12, 0.0, 1.0, 0.0]
