"""Jobs without expected-result SQL, checked against plain Python versions."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from areatally.operators import approx, drilldown, league, rollups, statewide
from areatally.plans import queries as Q


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def yearly_rows(spark, folder):
    return [tuple(r) for r in Q.source_yearly(spark, folder).collect()]


def test_quantiles_against_sorted_totals(spark, folder, yearly_rows):
    got = Q.approx_area_total_quantiles_job(spark, folder).collect()
    totals = {}
    for area, _, year, n in yearly_rows:
        totals.setdefault(year, {}).setdefault(area, 0)
        totals[year][area] += n
    assert {r.year for r in got} == set(totals)
    for r in got:
        vals = sorted(totals[r.year].values())
        n = len(vals)
        assert r.n == n
        target = math.ceil(r.q * n)
        positions = [i + 1 for i, v in enumerate(vals) if v == r.value]
        tol = max(1, 0.01 * n)
        assert positions and min(abs(p - target) for p in positions) <= tol


def test_active_areas_exact(spark, folder, yearly_rows):
    got = {(r.category, r.year): r.active_areas
           for r in Q.approx_active_areas_job(spark, folder).collect()}
    want = {}
    for area, cat, year, n in yearly_rows:
        want.setdefault((cat, year), set())
        if n > 0:
            want[(cat, year)].add(area)
    assert got == {k: len(v) for k, v in want.items()}


def test_display_formats(spark, folder):
    index = {r.area: r for r in Q.source_index(spark, folder).collect()}
    for r in Q.format_index_display_job(spark, folder).collect():
        i = index[r.area]
        assert r.incidents_text == f"{i.incidents:,}"
        assert r.prior_text == ("-" if i.prior_incidents is None else f"{i.prior_incidents:,}")
        pct = i.change_pct_vs_prior
        assert r.change_pct_text == ("-" if pct is None else f"{pct:+.1f}%")


def test_wide_export_round_trip(spark, folder):
    wide = Q.export_area_category_wide_job(spark, folder)
    months = [c for c in wide.columns if c not in ("area", "category")]
    long = wide.unpivot(["area", "category"], months, "ym", "incidents").select(
        "area", "category", F.to_date("ym", "yyyy-MM").alias("month"),
        F.col("incidents").cast("bigint"))
    want = Q.source_counts(spark, folder)
    assert sorted(tuple(r) for r in long.collect()) == sorted(tuple(r) for r in want.collect())


def test_area_options_order(spark, folder):
    index = Q.source_index(spark, folder).collect()
    got = [r.area for r in league.area_options(Q.source_index(spark, folder), 5)
           .orderBy("position").collect()]
    top = [r.area for r in sorted(index, key=lambda r: r.rank) if r.rank <= 5]
    rest = sorted(r.area for r in index if r.rank > 5)
    assert got == top + rest


def test_series_detail_and_defaults(spark, folder):
    counts = Q.source_counts(spark, folder)
    rows = counts.collect()
    months = sorted({r.month for r in rows})
    area = sorted({r.area for r in rows})[0]
    series = {r.month: r.incidents for r in drilldown.area_series(counts, area).collect()}
    want = {m: 0 for m in months}
    for r in rows:
        if r.area == area:
            want[r.month] += r.incidents
    assert series == want
    missing = drilldown.area_series(counts, "No Such Area").collect()
    assert len(missing) == len(months) and all(r.incidents == 0 for r in missing)
    yearly = rollups.yearly_by_category(counts)
    cats = drilldown.area_categories(yearly, area)
    names = [r.category for r in cats.orderBy("position").collect()]
    assert names == sorted({r.category for r in rows if r.area == area})
    prefer = spark.createDataFrame([("Nothing", 1), (names[2], 2), (names[0], 3)],
                                   "category string, pref int")
    got = [r.category for r in drilldown.default_categories(cats, prefer, 4)
           .orderBy("position").collect()]
    assert got == [names[2], names[0]]
    none = spark.createDataFrame([("Nothing", 1)], "category string, pref int")
    got = [r.category for r in drilldown.default_categories(cats, none, 4)
           .orderBy("position").collect()]
    assert got == names[:4]


def test_intensity_window(spark, folder):
    yearly = Q.source_yearly(spark, folder)
    rows = yearly.collect()
    area = sorted({r.area for r in rows})[0]
    got = drilldown.intensity_matrix(yearly, area, 2016, None, 2025).collect()
    totals = {}
    for r in rows:
        if r.area == area and 2016 <= r.year <= 2025:
            totals[r.category] = totals.get(r.category, 0) + r.incidents
    top = sorted(totals, key=lambda c: (-totals[c], c))[:12]
    assert {r.category for r in got} == set(top)
    assert {r.year for r in got} == set(range(2016, 2026))
    assert drilldown.intensity_matrix(yearly, area, 1995, 2005, 2025).count() == 0


def test_headline_pieces(spark, folder):
    k = Q.headline_kpis_job(spark, folder).collect()[0]
    state = Q.statewide_counts(spark, folder).collect()
    total = sum(r.incidents for r in state if r.month.year == k.year)
    prior = sum(r.incidents for r in state if r.month.year == k.year - 1)
    assert (k.total_incidents, k.prior_incidents) == (total, prior)
    assert k.change_pct == pytest.approx((total - prior) / prior * 100)
    index = {r.rank: r for r in Q.source_index(spark, folder).collect()}
    assert (k.top_area, k.top_area_incidents) == (index[1].area, index[1].incidents)
    s = Q.dataset_summary_job(spark, folder).collect()[0]
    assert (k.area_count, k.category_count) == (s.area_count, s.category_count)


def test_forecast_held_out(spark, folder):
    state = Q.statewide_counts(spark, folder)
    last = state.agg(F.max("month")).collect()[0][0]
    cut = dt.date(last.year - 1, last.month, 1)
    history = state.where(F.col("month") <= F.lit(cut))
    fc = {(r.category, r.month): r.forecast
          for r in statewide.forecast_state_monthly(history, 12).collect()}
    actual = {(r.category, r.month): r.incidents for r in state.where(F.col("month") > F.lit(cut))
              .collect()}
    assert set(fc) == set(actual)
    hist = {(r.category, r.month): r.incidents for r in history.collect()}
    # A flat forecast from each category's last month, for comparison.
    flat = {k: hist[(k[0], cut)] for k in actual}
    err = sum(abs(fc[k] - actual[k]) for k in actual) / len(actual)
    err_flat = sum(abs(flat[k] - actual[k]) for k in actual) / len(actual)
    assert err <= err_flat * 1.5


def test_area_drilldowns(spark, folder):
    """Annual trend, monthly detail, comparison and profile of areas, checked
    against sums over the collected rows."""
    counts = Q.source_counts(spark, folder)
    yearly = rollups.yearly_by_category(counts)
    rows = counts.collect()
    areas = sorted({r.area for r in rows})
    cats = sorted({r.category for r in rows})
    area, chosen = areas[1], cats[:3]
    lo, hi = 2018, 2023

    want = {}
    for r in rows:
        if r.area == area and r.category in chosen and lo <= r.month.year <= hi:
            k = (r.month.year, r.category)
            want[k] = want.get(k, 0) + r.incidents
    got = {(r.year, r.category): r.incidents
           for r in drilldown.area_annual_trend(yearly, area, chosen, lo, hi).collect()}
    assert got == want
    assert drilldown.area_annual_trend(yearly, area, [], lo, hi).count() == 0

    want = {}
    for r in rows:
        if r.area == area and r.category in chosen and lo <= r.month.year <= hi:
            k = (r.month, r.category)
            want[k] = want.get(k, 0) + r.incidents
    got = {(r.month, r.category): r.incidents
           for r in drilldown.area_monthly_detail(counts, area, chosen, lo, hi).collect()}
    assert got == want

    pick = areas[:3] + ["No Such Area"]
    want = {}
    for r in rows:
        if r.area in pick and r.category in chosen and lo <= r.month.year <= hi:
            k = (r.area, r.month.year)
            want[k] = want.get(k, 0) + r.incidents
    got = {(r.area, r.year): r.incidents
           for r in drilldown.compare_areas(yearly, pick, chosen, lo, hi).collect()}
    assert got == want
    assert drilldown.compare_areas(yearly, [], None, lo, hi).count() == 0

    index = {r.area: tuple(r) for r in league.area_index(yearly).collect()}
    profile = Q.area_profile_job(spark, folder).collect()
    assert len(profile) == 1 and tuple(profile[0]) == index[profile[0].area]
