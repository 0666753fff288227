"""Repaired places, revisions, demand apart from reporting, and forecasts on small built inputs."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from voltaic.operators import demand, models, places, revisions, states
from voltaic.plans import jobs
from voltaic.sources.tables import RAW_SCHEMA

CODES = [("NR", "region", "Northern"), ("AV", "state", "Avelora"), ("UJ", "state", "Újtessa")]
SITES = "site_id long, state string, region string, gateway string, latitude double, longitude double"
LINES = "site_id long, reading_date date, usage_mw double, received_at timestamp"


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def repaired(spark, rows, sites):
    """Made-up lines of (site, state as sent, region as sent), with their places repaired."""
    raw = spark.createDataFrame([(f"f{n}", dt.datetime(2020, 1, 2), site, state, region, "1.5", "x", "1/1/2020", "2")
                                 for n, (site, state, region) in enumerate(rows)], RAW_SCHEMA)
    return places.repair_place_names(raw, spark.createDataFrame(CODES, "code string, kind string, full_name string"),
                                     spark.createDataFrame(sites, SITES))


def test_spellings_lead_to_proper_places(spark):
    sites = [(1, "Sarnė", "Western", "g", None, None), (2, "SARNĖ ", "Western", "g", None, None)]
    # Decomposed, upper-case, padded, coded, unknown and missing-by-site spellings, made up for the test.
    rows = [(None, "Sarnė", "NR"), (None, " ÚJTESSA ", "northern"), (None, "av", " WESTERN"), (None, "AV", "nr"),
            (1, "Sarn", "XX"), (9, "Sarn", "XX"), (None, "", "NR")]
    found = {r.file_name: (r.state, r.region, r.state_from_site, r.region_from_site)
             for r in repaired(spark, rows, sites).collect()}
    assert [found[f"f{n}"] for n in range(len(rows))] == [
        ("SARNĖ ", "Northern", False, False), ("Újtessa", "Northern", False, False), ("Avelora", "Western", False, False),
        ("Avelora", "Northern", False, False), ("Sarnė", "Western", True, True), (None, None, False, False),
        (None, "Northern", False, False)]


def test_reports_read_the_repaired_table(spark, small_dir):
    table = jobs.repair_place_names(spark, small_dir)
    assert table.count() == jobs.readings(spark, small_dir).count()
    totals = states.state_totals(table.where("state is not null"))
    registered = spark.read.parquet(f"{small_dir}/site_registry.parquet").select("state").distinct()
    assert totals.join(registered, "state", "left_anti").isEmpty()


def test_a_site_is_found_only_if_no_other_fits(spark):
    sites = [(1, "Avelora", "Northern", "g", 1.5, 2.0), (2, "Avelora", "Northern", "g", None, None),
             (3, "Újtessa", "Northern", "g", 1.5, 2.0), (4, "Avelora", "Northern", "h", 1.5, 2.0)]
    raw = repaired(spark, [(None, "AV", "NR"), (None, "UJ", "NR"), (None, "?", "NR"), (None, "AV", "NR"), (5, "AV", "NR")], sites)
    # The third line tells its coordinates, the fourth has an unlisted file.
    lines = raw.withColumn("longitude", F.when(F.col("file_name") == "f0", "2").otherwise(F.col("longitude")))
    manifest = spark.createDataFrame([(f"f{n}", "g") for n in (0, 1, 2, 4)], "file_name string, gateway string")
    found = places.recover_site_ids(lines, spark.createDataFrame(sites, SITES), manifest).collect()
    assert {r.file_name: (r.fitting_sites, r.site_id) for r in found} == {
        "f0": (1, 1), "f1": (1, 3), "f2": (3, None), "f3": (0, None)}


def test_later_arrivals_change_only_the_share(spark):
    def at(month, hour=0):
        return dt.datetime(2020, month, 5, hour)
    first = [(1, day("2020-01-01"), 10.0, at(1)), (1, day("2020-01-01"), 12.0, at(1, 5)), (2, day("2020-01-02"), 5.0, at(2)),
             (1, day("2020-01-01"), 12.0, at(2)), (3, day("2020-02-01"), 0.0, at(2))]
    later = [(1, day("2020-01-01"), 20.0, at(4)), (4, day("2020-01-09"), 3.0, at(4))]
    before, after = (sorted(revisions.monthly_total_revisions(spark.createDataFrame(rows, LINES)).collect())
                     for rows in (first, first + later))
    assert [tuple(r) for r in before] == [("2020-01", "2020-01", 1, 1, 0, 12.0, 12 / 17), ("2020-01", "2020-02", 2, 1, 0, 17.0, 1.0),
                                          ("2020-02", "2020-02", 1, 1, 0, 0.0, None)]
    assert [tuple(r)[:6] for r in after if r.known_month < "2020-04"] == [tuple(r)[:6] for r in before]
    assert tuple(after[2]) == ("2020-01", "2020-04", 3, 1, 1, 28.0, 1.0)


def test_both_parts_make_up_the_whole_drop(spark, small_dir):
    rows = jobs.lockdown_drop_attribution(spark, small_dir).collect()
    readings = jobs.readings(spark, small_dir)
    for column, month in (("baseline_mw", "2019-04"), ("lockdown_mw", "2020-04")):
        total = readings.where(F.date_format("reading_date", "yyyy-MM") == month).agg(F.sum("usage_mw")).first()[0]
        assert math.isclose(sum(r[column] for r in rows), total, rel_tol=1e-9)
    for r in rows:
        change = r.lockdown_mw - r.baseline_mw
        assert math.isclose(r.reporting_effect_mw + r.demand_effect_mw, change, rel_tol=1e-9, abs_tol=1e-5)
    # Halved lines at the same usage are all reporting; the same lines at half the usage are all demand.
    lines = [(site, day(f"{year}-04-0{n}"), mw, None) for site, year, mw, count in (
        (1, 2019, 8.0, 4), (1, 2020, 8.0, 2), (2, 2019, 8.0, 4), (2, 2020, 4.0, 4), (7, 2020, 3.0, 1), (None, 2020, 3.0, 1))
        for n in range(1, count + 1)]
    registry = spark.createDataFrame([(1, "A"), (2, "B")], "site_id long, state string")
    built = demand.lockdown_drop_attribution(spark.createDataFrame(lines, LINES), registry).collect()
    assert {r.state: (r.reporting_effect_mw, r.demand_effect_mw) for r in built} == {
        "A": (-16.0, 0.0), "B": (0.0, -16.0), None: (6.0, 0.0)}


def test_index_ignores_which_sites_report(spark):
    def days(site, month, mw, count):
        return [(site, dt.date(2019, month, n), mw) for n in range(1, count + 1)]
    # Site 1 uses a tenth more each month; site 2 reports only in February and March, and steadily.
    rows = [*days(1, 1, 100.0, 20), *days(1, 2, 110.0, 3), *days(1, 3, 121.0, 9), *days(2, 2, 500.0, 1), *days(2, 3, 500.0, 28)]
    latest = spark.createDataFrame(rows, "site_id long, reading_date date, usage_mw double")
    registry = spark.createDataFrame([(1, "North"), (2, "South")], "site_id long, region string")
    found = {(r.region, r.year_month): (r.matched_sites, r.demand_index and round(r.demand_index, 9))
             for r in demand.like_for_like_demand_index(latest, registry).collect()}
    assert len(found) == 72
    assert [found["North", f"2019-0{m}"] for m in (1, 2, 3, 4)] == [(0, 100.0), (1, 110.0), (1, 121.0), (0, None)]
    assert found["South", "2019-02"] == (0, None) and found["South", "2019-03"] == (1, None)
    assert found[None, "2019-03"] == (2, round(110 * 621 / 610, 9))


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 6), min_size=1, max_size=14))
def test_lowest_window_equals_a_search_of_all(levels):
    levels, best = np.array(levels, float), None
    for i in range(len(levels)):
        for j in range(i + 2, len(levels)):
            inside, outside = levels[i:j + 1], np.append(levels[:i], levels[j + 1:])
            if len(outside) >= 3 and inside.mean() < outside.mean() - 1e-12:
                error = round(((inside - inside.mean()) ** 2).sum() + ((outside - outside.mean()) ** 2).sum(), 9)
                if best is None or (error, i, j) < best:
                    best = (error, i, j)
    assert demand.lowest_window(levels, least=3) == (best and best[1:])


def weekly_readings(spark, until: dt.date):
    """Made-up demand that grows day by day and halves at weekends; more of it from a certain day on."""
    start = dt.date(2019, 10, 1)
    rows = []
    for n in range((dt.date(2020, 6, 30) - start).days + 1):
        date = start + dt.timedelta(days=n)
        mw = (100.0 + n / 2) * (0.5 if date.weekday() >= 5 else 1.0) * (1 if date < until else 7)
        rows.append((date, "Avelora", mw))
    return spark.createDataFrame(rows, "reading_date date, state string, usage_mw double")


def test_forecasts_use_only_the_past_and_beat_the_naive_one(spark):
    whole, changed = ({r.year_month: r for r in models.forecast_backtest(weekly_readings(spark, until)).collect()}
                      for until in (dt.date(2021, 1, 1), dt.date(2020, 4, 1)))
    assert sorted(whole) == [f"2020-0{m}" for m in range(1, 7)]
    assert all(r.mae_mw < r.naive_mae_mw / 2 for r in whole.values())
    for month in ("2020-01", "2020-02", "2020-03", "2020-04"):
        assert math.isclose(whole[month].forecast_mw, changed[month].forecast_mw, rel_tol=1e-12)
    assert whole["2020-04"].actual_mw < changed["2020-04"].actual_mw


def test_a_state_that_paused_has_no_forecast(spark):
    rows = [(day("2020-01-05"), "A", 0.0), (day("2020-02-05"), "A", 3.0), (day("2020-04-05"), "A", 3.0)]
    found = models.forecast_backtest(spark.createDataFrame(rows, "reading_date date, state string, usage_mw double")).collect()
    assert [tuple(r) for r in found] == [("A", "2020-02", 1, 3.0, 0.0, 3.0, 3.0)]
