"""Queries whose result SQL cannot state are checked against brute-force
versions, their own parts, exact round trips or held-out accuracy."""

from __future__ import annotations

import datetime as dt
import json
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from voltaic.operators import models, regions, sites, statistics
from voltaic.plans import jobs, scenarios
from voltaic.sources import sql


@pytest.fixture(scope="module")
def readings(spark, small_dir):
    return jobs.readings(spark, small_dir).cache()


@pytest.fixture(scope="module")
def site_lines(spark, small_dir):
    return jobs.site_lines(spark, small_dir).cache()


# ------------------------------------------------------------ trimming

def brute_force_trim(values, threshold=3.0):
    kept, passes = np.array(values, dtype=float), 0
    while True:
        mean, std = kept.mean(), kept.std()
        keep = np.abs(kept - mean) <= threshold * std
        if keep.all():
            return len(kept), passes, kept.mean()
        kept, passes = kept[keep], passes + 1


def test_trimming_matches_brute_force_on_built_sites(spark):
    rng = np.random.default_rng(3)
    rows = []
    for site in range(1, 6):
        values = list(rng.normal(100, 5, 200))
        values += [1000.0, -500.0, 400.0][: site % 4]  # outliers of several sizes
        rows += [(site, float(v)) for v in values]
    rows += [(99, 7.0)]  # a single reading: nothing to trim
    lines = spark.createDataFrame(rows, "site_id long, usage_mw double")
    got = {r["site_id"]: r for r in statistics.iterative_outlier_trimming(lines).collect()}
    frame = pd.DataFrame(rows, columns=["site_id", "usage_mw"])
    for site, group in frame.groupby("site_id"):
        kept, passes, mean = brute_force_trim(group["usage_mw"].to_numpy())
        row = got[site]
        assert row["initial_readings"] == len(group)
        assert (row["kept_readings"], row["passes"]) == (kept, passes)
        assert math.isclose(row["trimmed_mean_mw"], mean, rel_tol=1e-9)


def test_trimming_matches_brute_force_on_landed_sites(spark, site_lines):
    got = {r["site_id"]: r for r in statistics.iterative_outlier_trimming(site_lines).collect()}
    frame = site_lines.select("site_id", "usage_mw").toPandas()
    for site, group in frame.groupby("site_id"):
        kept, passes, mean = brute_force_trim(group["usage_mw"].to_numpy())
        assert (got[site]["kept_readings"], got[site]["passes"]) == (kept, passes)
        assert math.isclose(got[site]["trimmed_mean_mw"], mean, rel_tol=1e-9)


# ------------------------------------------------------------ approximate answers

def exact_percentile(sorted_values, p):
    p = min(max(p, 0.0), 1.0)
    rank = max(1, math.ceil(p * len(sorted_values) - 1e-12))
    return sorted_values[rank - 1]


def test_percentiles_of_a_group_dominated_by_one_value(spark):
    values = [5.0] * 9000 + [float(n) for n in range(10, 910)] + [1.0] * 100
    rows = spark.createDataFrame([("Northern", dt.date(2020, 1, 1), v) for v in values] + [("Southern", dt.date(2020, 1, 1), 2.0)],
                                 "region string, reading_date date, usage_mw double").repartition(7)
    found = {r.region: tuple(r)[2:] for r in statistics.usage_percentiles_by_region_month(rows).collect()}
    ordered = sorted(values)
    assert found == {"Northern": (10_000, *(ordered[q * 100 - 1] for q in (50, 90, 99))), "Southern": (1, 2.0, 2.0, 2.0)}


def test_approx_percentiles_within_rank_bounds(spark, readings):
    approx = statistics.approx_percentiles_by_region_month(readings).collect()
    frame = readings.select("region", F.date_format("reading_date", "yyyy-MM").alias("ym"),
                            "usage_mw").toPandas()
    groups = {k: sorted(g["usage_mw"]) for k, g in frame.groupby(["region", "ym"])}
    assert len(approx) == len(groups)
    for row in approx:
        values = groups[(row["region"], row["year_month"])]
        assert row["readings"] == len(values)
        for q, col in ((0.5, "p50_mw"), (0.9, "p90_mw"), (0.99, "p99_mw")):
            low, high = exact_percentile(values, q - 0.01), exact_percentile(values, q + 0.01)
            assert row[col] in values and low <= row[col] <= high


def test_approx_distinct_sites_bounds(spark, site_lines):
    got = statistics.approx_distinct_sites_by_state_month(site_lines).collect()
    exact = (site_lines.groupBy("state", F.date_format("reading_date", "yyyy-MM").alias("ym"))
             .agg(F.count_distinct("site_id").alias("n"), F.count("*").alias("lines")).collect())
    truth = {(r["state"], r["ym"]): (r["n"], r["lines"]) for r in exact}
    assert len(got) == len(truth)
    for row in got:
        n, lines = truth[(row["state"], row["year_month"])]
        assert row["readings"] == lines
        if n <= 100:
            assert row["sites_estimate"] == n
        else:
            assert abs(row["sites_estimate"] - n) <= 0.05 * n


def test_approx_distinct_sites_large_groups(spark):
    rows = [("A", dt.date(2020, 1, 1 + i % 28), i) for i in range(5000)]
    rows += [("B", dt.date(2020, 1, 1), i % 40) for i in range(400)]
    lines = spark.createDataFrame(rows, "state string, reading_date date, site_id long")
    got = {r["state"]: r["sites_estimate"] for r in statistics.approx_distinct_sites_by_state_month(lines).collect()}
    assert abs(got["A"] - 5000) <= 250 and got["B"] == 40


def test_approx_top_sites_bounds(spark, site_lines):
    got = statistics.approx_top_sites_by_usage(site_lines).collect()
    totals = site_lines.groupBy("site_id").agg(F.sum("usage_mw").alias("t")).toPandas()
    ranked = totals.sort_values("t", ascending=False)["t"].tolist()
    k = min(20, len(ranked))
    assert len(got) == k and [r["rank"] for r in got] == list(range(1, k + 1))
    t20 = ranked[k - 1]
    true = dict(zip(totals["site_id"], totals["t"]))
    returned = {r["site_id"] for r in got}
    assert all(site in returned for site, t in true.items() if t > 1.02 * t20)
    for row in got:
        assert true[row["site_id"]] >= 0.98 * t20
        assert math.isclose(row["total_mw"], true[row["site_id"]], rel_tol=0.01)


# ------------------------------------------------------------ documents and their parts


def test_summary_json_round_trip(spark, small_dir):
    text = jobs.summary_json_export(spark, small_dir).collect()
    assert len(text) == 1
    parsed = json.loads(text[0]["json"])
    doc = jobs.dashboard_summary(spark, small_dir).first().asDict(recursive=True)
    assert set(parsed) == set(doc)
    assert parsed["record_count"] == doc["record_count"]
    assert parsed["regions"] == doc["regions"]
    assert parsed["monthly_trend"] == doc["monthly_trend"]
    assert parsed["lockdown_impact"] == doc["lockdown_impact"]


def test_run_sql_default_statement(spark, readings):
    view = readings.withColumn("reading_year", F.year("reading_date"))
    got = sql.run_sql(view).collect()
    expected = (readings.groupBy("region", F.year("reading_date").alias("reading_year"))
                .agg(F.count("*").alias("readings"),
                     F.sum(F.col("usage_mw").cast("decimal(38,9)")).cast("double").alias("total_mw"))
                .collect())
    assert_same_rows(got, expected)
    custom = sql.run_sql(view, "SELECT COUNT(*) AS n FROM readings WHERE usage_mw < 0").first()["n"]
    assert custom == readings.where("usage_mw < 0").count()


def test_failed_scenario_is_reported_and_others_run(spark, readings, tmp_path):
    broken = readings.withColumnRenamed("usage_mw", "other")
    result = scenarios.run_scenarios(spark, broken, str(tmp_path / "broken"), show=False).collect()
    assert len(result) == 3 and all(r["total_rows"] is None and r["error"] for r in result)


# ------------------------------------------------------------ models

def test_forecast_recovers_a_trend_and_season_on_held_out_days(spark):
    start = dt.date(2019, 1, 1)
    days = [start + dt.timedelta(days=i) for i in range(731)]
    season = {m: 1.0 + 0.2 * math.sin(2 * math.pi * m / 12) for m in range(1, 13)}
    rows = [(d, "Test State", "Northern", (100 + 0.05 * i) * season[d.month], None, None)
            for i, d in enumerate(days)]
    built = spark.createDataFrame(
        rows, "reading_date date, state string, region string, usage_mw double, latitude double, longitude double")
    cutoff = dt.date(2020, 9, 30)
    forecast = models.demand_forecast(built, horizon_days=92, train_end=cutoff).toPandas()
    actual = {d: v for d, _, _, v, _, _ in rows}
    errors = [abs(r.forecast_mw - actual[r.forecast_date]) / actual[r.forecast_date]
              for r in forecast.itertuples() if r.forecast_date in actual]
    assert len(errors) == 92
    assert np.mean(errors) < 0.05
    naive = np.mean([v for d, v in actual.items() if d <= cutoff])
    naive_err = np.mean([abs(naive - actual[d]) / actual[d] for d in actual if d > cutoff])
    assert np.mean(errors) < naive_err


def test_load_shape_clusters_separate_distinct_shapes(spark):
    rows = []
    for s in range(6):
        summer_peak = s < 3
        for i in range(730):
            d = dt.date(2019, 1, 1) + dt.timedelta(days=i)
            level = 150.0 if (d.month in (5, 6, 7)) == summer_peak else 100.0
            rows.append((d, f"state{s}", "R", level + s, None, None))
    built = spark.createDataFrame(
        rows, "reading_date date, state string, region string, usage_mw double, latitude double, longitude double")
    got = {r["state"]: r["cluster"] for r in models.load_shape_clusters(built, k=2).collect()}
    assert len(set(got.values())) == 2
    assert got["state0"] == got["state1"] == got["state2"] != got["state3"] == got["state4"] == got["state5"]


def test_site_anomaly_scores_rank_an_injected_spike_first(spark):
    rows = [(7, dt.date(2020, 1, 1) + dt.timedelta(days=i), 50.0 + (i % 7) + 0.1 * (i % 3)) for i in range(210)]
    rows[100] = (7, rows[100][1], 500.0)
    latest = spark.createDataFrame(rows, "site_id long, reading_date date, usage_mw double")
    top = models.site_anomaly_scores(latest).orderBy(F.desc("anomaly_score")).first()
    assert top["reading_date"] == rows[100][1]


def test_site_with_few_days_can_score_high(spark):
    rows = [(1, dt.date(2020, 1, day), 10.0 + day % 2) for day in range(1, 60 // 2)]
    rows += [(2, dt.date(2020, 1, 1), 10.0), (2, dt.date(2020, 1, 2), 10.5), (2, dt.date(2020, 1, 3), 90.0),
             (3, dt.date(2020, 1, 1), 5.0)]
    lines = spark.createDataFrame(rows + rows[:1], "site_id long, reading_date date, usage_mw double")
    scores = models.site_anomaly_scores(lines).orderBy(F.desc("anomaly_score")).collect()
    assert len(scores) == len(rows) + 1
    assert (scores[0]["site_id"], scores[0]["usage_mw"]) == (2, 90.0)
    assert [r["anomaly_score"] for r in scores if r["site_id"] == 3] == [0.0]


def test_models_run_on_landed_tables(spark, small_dir):
    forecast = jobs.demand_forecast(spark, small_dir)
    assert forecast.count() > 0 and forecast.where(F.col("forecast_mw").isNull()).count() == 0
    clusters = jobs.load_shape_clusters(spark, small_dir)
    assert clusters.count() == jobs.readings(spark, small_dir).select("state").distinct().count()
    scores = jobs.site_anomaly_model(spark, small_dir)
    assert scores.count() == jobs.site_lines(spark, small_dir).count()


def test_missing_day_imputation_interpolates(spark):
    latest = spark.createDataFrame([(1, dt.date(2020, 1, 1), 10.0), (1, dt.date(2020, 1, 5), 30.0),
                                    (2, dt.date(2020, 1, 1), 4.0)], "site_id long, reading_date date, usage_mw double")
    got = [(r["site_id"], r["reading_date"].day, r["usage_mw"], r["imputed"])
           for r in sites.missing_day_imputation(latest).orderBy("site_id", "reading_date").collect()]
    assert got == [(1, 1, 10.0, False), (1, 2, 15.0, True), (1, 3, 20.0, True), (1, 4, 25.0, True),
                   (1, 5, 30.0, False), (2, 1, 4.0, False)]
