"""Distributed positions equal a single-task window."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from areatally.operators import league
from areatally.operators.ranking import position_by


def test_position_by_matches_window(spark):
    rnd = random.Random(11)
    rows = [(f"a{i:04d}", rnd.randint(0, 20), rnd.choice([2020, 2021, 2022])) for i in range(700)]
    df = spark.createDataFrame(rows, "area string, incidents bigint, year int").repartition(5)
    order = [F.col("incidents").desc(), F.col("area")]
    got = {r.area: r.rank for r in position_by(df, order).collect()}
    want = {r.area: r.r for r in df.select("area", F.row_number().over(
        Window.orderBy(*order)).alias("r")).collect()}
    assert got == want
    got = {(r.area, r.year): r.rank for r in position_by(df, order, ["year"]).collect()}
    want = {(r.area, r.year): r.r for r in df.select("area", "year", F.row_number().over(
        Window.partitionBy("year").orderBy(*order)).alias("r")).collect()}
    assert got == want


def test_a_profile_is_the_areas_row_of_the_index(spark):
    """Made-up areas, three of which tie."""
    rows = [(a, c, y, n) for a, n in [("Alder", 5), ("Birch", 7), ("Cedar", 5), ("Dune", 0), ("Elm", 5)]
            for c, y in [("Arson", 2024), ("Theft", 2023)]] + [("Fen", "Theft", 2023, 4)]
    yearly = spark.createDataFrame(rows, "area string, category string, year int, incidents bigint")
    index = {r.area: r for r in league.area_index(yearly).collect()}
    assert len(index) == 6
    for area in index:
        assert league.area_profile(yearly, area).collect() == [index[area]]
    assert league.area_profile(yearly, "alder").count() == 0
