"""Physical plans: no pair-producing joins anywhere, and date ranges reach the
Parquet scan of the clean table."""

from __future__ import annotations

import re

import pytest
from voltaic.operators import quality, statistics
from voltaic.plans import jobs
from voltaic.sources.tables import read_usage_raw

STREAMS = {"incremental_load_by_file", "upsert_latest_readings", "streaming_monthly_totals",
           "streaming_state_day_totals", "streaming_zero_usage_alerts"}
MONTH_FILTERED = ["month_total", "lockdown_impact", "recovery_between", "recovery_trajectory",
                  "region_month_totals", "regional_recovery_trajectory", "months_to_recover"]


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_spread_only_shuffles_small_inputs(spark):
    from voltaic.sources.tables import spread
    cores = spark.sparkContext.defaultParallelism
    wide = spark.range(0, 1000, numPartitions=cores * 2)
    assert spread(wide) is wide
    narrow = spark.range(0, 1000, numPartitions=1)
    assert spread(narrow).rdd.getNumPartitions() == cores


def test_spread_leaves_inputs_that_keep_most_cores_busy(spark):
    from voltaic.sources.tables import spread
    busy = spark.range(0, 1000, numPartitions=spark.sparkContext.defaultParallelism - 1)
    assert spread(busy) is busy
    # Dealing rows in turn would sort each split in memory first.
    assert "RoundRobin" not in executed_plan(spread(spark.range(0, 1000, numPartitions=1)))


def test_site_values_are_not_counted_before_their_shuffle(spark, small_dir, monkeypatch):
    plans, stored = [], statistics.stored
    monkeypatch.setattr(statistics, "stored", lambda df, purpose: plans.append(executed_plan(df)) or stored(df, purpose))
    jobs.iterative_outlier_trimming(spark, small_dir)
    above, below = plans[0].split("== Initial Plan ==")[0].split("Exchange", 1)
    assert "HashAggregate" in above and "HashAggregate" not in below
    assert not any("SortMergeJoin" in plan for plan in plans[1:3])


def test_restated_lines_are_shuffled_once(spark, small_dir):
    raw = read_usage_raw(spark, small_dir)
    summary = quality.readings_data_quality_summary(raw, jobs.site_lines(spark, small_dir))
    assert summary._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(site_id") == 1


@pytest.mark.parametrize("name", MONTH_FILTERED)
def test_month_ranges_reach_the_scan(spark, small_dir, name):
    plan = executed_plan(getattr(jobs, name)(spark, small_dir))
    assert re.search(r"PushedFilters: \[[^\n]*(GreaterThanOrEqual|LessThan)\(reading_date,", plan)
