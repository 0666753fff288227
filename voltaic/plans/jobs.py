"""End-to-end jobs: each reads the landed tables from a folder and returns the
result of one analysis as a lazy DataFrame.

Every job takes ``(spark, data_dir)``; ``data_dir`` holds the landed tables as
``<name>.parquet``. Jobs that must store results (loads, rollups, scenario
runs, exports, streams) write under the session's store root
(``voltaic.session.store_root``) and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.operators import cleaning, demand, places, revisions
from voltaic.operators import models as MD
from voltaic.operators import national as N
from voltaic.operators import quality as Q
from voltaic.operators import recovery as RC
from voltaic.operators import regions as RG
from voltaic.operators import sites as SI
from voltaic.operators import states as ST
from voltaic.operators import statistics as SX
from voltaic.plans import load, materialize, reports, scenarios
from voltaic.session import run_folder, store_root
from voltaic.sources import sql, store, tables
from voltaic.streaming import feeds


def readings(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean readings of the landed raw lines (no ids), from the table
    materialized once per input version."""
    table = materialize.clean_readings_table(
        spark, tables.table_path(data_dir, "usage_raw"), tables.table_path(data_dir, "code_map"),
        lambda: (tables.read_usage_raw(spark, data_dir), tables.read_code_map(spark, data_dir)))
    return table.select(*cleaning.READING_COLUMNS, *keep)


def site_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings with a site id, keeping arrival time and file."""
    return SI.site_lines(readings(spark, data_dir, keep=("site_id", "received_at", "file_name")))


def latest_site_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current value per site and day after restatements."""
    return SI.latest_site_readings(site_lines(spark, data_dir))


# ------------------------------------------------------------ national

def national_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.national_total(readings(spark, data_dir))


def record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.record_count(readings(spark, data_dir))


def state_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.state_count(readings(spark, data_dir))


def distinct_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.distinct_regions(readings(spark, data_dir))


def load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.load_profile(readings(spark, data_dir))


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.monthly_totals(readings(spark, data_dir))


def month_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.month_total(readings(spark, data_dir))


def national_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.national_trend(readings(spark, data_dir))


def daily_national_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.daily_national_load(readings(spark, data_dir))


def national_peak_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.national_peak_days(readings(spark, data_dir))


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.seasonal_profile(readings(spark, data_dir))


def peak_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.peak_month(readings(spark, data_dir))


def seasonal_pct_of_max(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.seasonal_pct_of_max(readings(spark, data_dir))


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.weekday_profile(readings(spark, data_dir))


# ------------------------------------------------------------ regions

def region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return RG.region_summary(readings(spark, data_dir))


def region_pct_of_max(spark: SparkSession, data_dir: str) -> DataFrame:
    return RG.region_pct_of_max(RG.region_summary(readings(spark, data_dir)))


def region_report_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return RG.region_report_labels(readings(spark, data_dir))


def region_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return RG.region_year_totals(readings(spark, data_dir))


def yoy_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return RG.yoy_by_region(readings(spark, data_dir))


def regional_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    return RG.regional_variation(readings(spark, data_dir))


def region_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return RG.region_month_totals(readings(spark, data_dir))


def region_rank_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return RG.region_rank_by_month(readings(spark, data_dir))


def region_cumulative_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return RG.region_cumulative_usage(readings(spark, data_dir))


def regional_recovery_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    return RG.regional_recovery_trajectory(readings(spark, data_dir))


# ------------------------------------------------------------ states

def state_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.state_totals(readings(spark, data_dir))


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.top_states(readings(spark, data_dir))


def share_of_national(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.share_of_national(readings(spark, data_dir))


def top_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.top_state(readings(spark, data_dir))


def bottom_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.bottom_state(readings(spark, data_dir))


def state_month_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.state_month_avg(readings(spark, data_dir))


def state_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.state_share_by_month(readings(spark, data_dir))


def rolling_7day_state_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.rolling_7day_state_usage(readings(spark, data_dir))


def month_over_month_state_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.month_over_month_state_change(readings(spark, data_dir))


def state_yoy_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.state_yoy_by_month(readings(spark, data_dir))


def state_seasonal_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.state_seasonal_index(readings(spark, data_dir))


def state_region_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.state_region_conflicts(readings(spark, data_dir))


def usage_value_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.usage_value_flags(readings(spark, data_dir))


def period_comparison_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.period_comparison_by_state(readings(spark, data_dir))


# ------------------------------------------------------------ recovery

def lockdown_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return RC.lockdown_impact(readings(spark, data_dir))


def recovery_between(spark: SparkSession, data_dir: str) -> DataFrame:
    return RC.recovery_between(readings(spark, data_dir))


def fastest_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    return RC.fastest_recovery(readings(spark, data_dir))


def recovery_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    return RC.recovery_leader(readings(spark, data_dir))


def recovery_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    return RC.recovery_trajectory(readings(spark, data_dir))


def months_to_recover(spark: SparkSession, data_dir: str) -> DataFrame:
    return RC.months_to_recover(readings(spark, data_dir))


def counterfactual_lockdown_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return RC.counterfactual_lockdown_gap(readings(spark, data_dir))


# ------------------------------------------------------------ feed quality

def validate_raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.validate_raw_readings(tables.read_usage_raw(spark, data_dir))


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duplicate_lines(tables.read_usage_raw(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.late_arrivals(tables.read_usage_raw(spark, data_dir))


def manifest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.manifest_reconciliation(tables.read_usage_raw(spark, data_dir),
                                     tables.read_delivery_manifest(spark, data_dir))


def code_mapping_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.code_mapping_coverage(tables.read_usage_raw(spark, data_dir),
                                   tables.read_code_map(spark, data_dir))


def file_line_validity_by_gateway(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.file_line_validity_by_gateway(tables.read_usage_raw(spark, data_dir),
                                           tables.read_delivery_manifest(spark, data_dir))


def site_arrival_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.site_arrival_latency(tables.read_usage_raw(spark, data_dir))


def gateway_arrival_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.gateway_arrival_latency(tables.read_usage_raw(spark, data_dir),
                                     tables.read_delivery_manifest(spark, data_dir))


# ------------------------------------------------------------ sites

def upsert_latest_readings_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_site_values(spark, data_dir)


def restatement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return SI.restatement_audit(site_lines(spark, data_dir))


def site_gap_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return SI.site_gap_days(site_lines(spark, data_dir))


def missing_day_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    return SI.missing_day_imputation(SI.latest_site_usage(site_lines(spark, data_dir)))


def readings_before_service(spark: SparkSession, data_dir: str) -> DataFrame:
    return SI.readings_before_service(site_lines(spark, data_dir),
                                      tables.read_site_registry(spark, data_dir))


def site_registry_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return SI.site_registry_mismatch(site_lines(spark, data_dir),
                                     tables.read_site_registry(spark, data_dir))


def site_capacity_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    return SI.site_capacity_utilization(site_lines(spark, data_dir),
                                        tables.read_site_registry(spark, data_dir))


def state_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    return SI.state_centroids(tables.read_site_registry(spark, data_dir))


def state_daily_from_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return SI.state_daily_from_sites(SI.latest_site_usage(site_lines(spark, data_dir)),
                                     tables.read_site_registry(spark, data_dir))


def daily_reporting_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return SI.daily_reporting_completeness(site_lines(spark, data_dir),
                                           tables.read_site_registry(spark, data_dir))


def monthly_total_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return revisions.monthly_total_revisions(site_lines(spark, data_dir))


def lockdown_drop_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.lockdown_drop_attribution(readings(spark, data_dir, keep=("site_id",)),
                                            tables.read_site_registry(spark, data_dir))


def like_for_like_demand_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.like_for_like_demand_index(latest_site_values(spark, data_dir),
                                             tables.read_site_registry(spark, data_dir))


def lockdown_window_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.lockdown_window_by_state(latest_site_values(spark, data_dir),
                                           tables.read_site_registry(spark, data_dir))


# ------------------------------------------------------------ repaired lines

def _repaired_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return places.repair_place_names(tables.read_usage_raw(spark, data_dir), tables.read_code_map(spark, data_dir),
                                     tables.read_site_registry(spark, data_dir))


def repair_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the readings under their proper states and regions and return them.

    The table serves any report that takes readings.
    """
    repaired = _repaired_lines(spark, data_dir).select(
        "site_id", "reading_date", "state", "region", "usage_mw", "state_from_site", "region_from_site")
    return store.read_snapshot(spark, store.write_table(spark, repaired, _store(spark, "repaired_readings")))


def recover_site_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look for the site of every line sent without one; return all these lines.

    Those whose site was found are stored for site reports, as site lines with
    their repaired places.
    """
    found = places.recover_site_ids(_repaired_lines(spark, data_dir), tables.read_site_registry(spark, data_dir),
                                    tables.read_delivery_manifest(spark, data_dir))
    lines = store.read_snapshot(spark, store.write_table(spark, found, _store(spark, "lines_without_site")))
    sites = tables.read_site_registry(spark, data_dir).select("site_id", "state", "region", "latitude", "longitude")
    store.write_table(spark, lines.where("site_id is not null").drop("fitting_sites").join(sites, "site_id"),
                      _store(spark, "recovered_site_lines"))
    return lines


# ------------------------------------------------------------ statistics

def state_usage_trend_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    return SX.state_usage_trend_slope(readings(spark, data_dir))


def state_daily_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return SX.state_daily_anomalies(readings(spark, data_dir))


def iterative_outlier_trimming(spark: SparkSession, data_dir: str) -> DataFrame:
    return SX.iterative_outlier_trimming(site_lines(spark, data_dir))


def usage_percentiles_by_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return SX.usage_percentiles_by_region_month(readings(spark, data_dir))


def approx_percentiles_by_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return SX.approx_percentiles_by_region_month(readings(spark, data_dir))


def approx_distinct_sites_by_state_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return SX.approx_distinct_sites_by_state_month(site_lines(spark, data_dir))


def approx_top_sites_by_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return SX.approx_top_sites_by_usage(site_lines(spark, data_dir))


# ------------------------------------------------------------ loads and stored tables

def _store(spark: SparkSession, table: str) -> str:
    return f"{store_root(spark)}/{table}"


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, quarantine and store readings; return the stored rows."""
    snapshot = load.load_readings(spark, tables.read_usage_raw(spark, data_dir),
                                  tables.read_code_map(spark, data_dir), _store(spark, "readings"),
                                  readings=readings(spark, data_dir))
    return store.read_snapshot(spark, snapshot).select(*cleaning.STORED_COLUMNS)


def load_readings_from_csv(spark: SparkSession, csv_path: str, code_map: DataFrame) -> DataFrame:
    """Load one CSV file, or a folder of them, as the new stored readings.

    Prints the profile of the load and returns the stored rows.
    """
    snapshot = load.load_readings(spark, tables.read_raw_csv(spark, csv_path), code_map, _store(spark, "readings"))
    stored = store.read_snapshot(spark, snapshot).select(*cleaning.STORED_COLUMNS)
    N.load_profile(stored).show(truncate=False)
    return stored


def readings_data_quality_summary(spark: SparkSession, data_dir: str, since: dt.date | None = None) -> DataFrame:
    """Add a row for each new daily load to the stored summary, and return it.

    Loads are taken from the first new or changed one on; ``since`` runs those from
    that day on again, which leaves one row for each. Other rows stay as they are.
    """
    raw, lines = tables.read_usage_raw(spark, data_dir), site_lines(spark, data_dir)
    root = f"{_store(spark, 'data_quality')}/{hashlib.sha256(tables.table_path(data_dir, 'usage_raw').encode()).hexdigest()[:24]}"
    try:
        summary = store.read_table(spark, root)
    except FileNotFoundError:
        return store.read_snapshot(spark, store.write_table(spark, Q.readings_data_quality_summary(raw, lines), root))
    days = [day for day in (since, Q.first_changed_load(raw, summary)) if day]
    if not days:
        return summary
    rows = summary.where(F.col("load_date") < min(days)).unionByName(Q.readings_data_quality_summary(raw, lines, min(days)))
    return store.read_snapshot(spark, store.write_table(spark, rows, root))


def load_readings_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-or-nothing load; returns the failing-line count per rule.

    When any count is nonzero the load raises inside and nothing is written;
    the counts it carried are returned here as the job's report.
    """
    raw = tables.read_usage_raw(spark, data_dir)
    try:
        load.load_readings_strict(spark, raw, tables.read_code_map(spark, data_dir),
                                  _store(spark, "readings"))
    except load.LoadRejected as rejected:
        return spark.createDataFrame(rejected.counts, "rule string, failing_lines bigint")
    return Q.rule_failures(raw)


def quarantine_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantined lines beside the readings and return them."""
    snapshot = load.write_quarantine(spark, tables.read_usage_raw(spark, data_dir),
                                     _store(spark, "quarantine"))
    return store.read_snapshot(spark, snapshot)


def reprocess_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all lines, then add those readable in another form; return what was added."""
    load_readings(spark, data_dir)
    snapshot = load.reprocess_quarantine(spark, _store(spark, "readings"), tables.read_code_map(spark, data_dir))
    columns = ("file_name", "received_at", "site_id", *cleaning.READING_COLUMNS, "repaired")
    if not store.exists(spark, f"{snapshot}/{load.RECOVERED}"):
        return cleaning.clean_readings(cleaning.reread_lines(store.read_snapshot(spark, snapshot, load.QUARANTINE)),
                                       tables.read_code_map(spark, data_dir), keep=columns[:3] + columns[-1:]).select(*columns)
    return store.read_snapshot(spark, snapshot, load.RECOVERED).select(*columns)


def readings_between_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of May to December 2020 with their table ids."""
    return load.numbered_readings_between_months(readings(spark, data_dir))


def state_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the state-region-month rollup partitioned by year; return it."""
    snapshot = load.write_state_month_rollup(spark, readings(spark, data_dir),
                                             _store(spark, "state_month_rollup"))
    return store.read_snapshot(spark, snapshot).select(
        "state", "region", "year_month", "reading_count", "usage_sum", "usage_min", "usage_max")


# ------------------------------------------------------------ reports

def dashboard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dashboard_summary(readings(spark, data_dir))


def insights_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.insights_report(readings(spark, data_dir))


def summary_json_export(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the dashboard as JSON text to the new folder ``path`` and return it."""
    path = path or run_folder(spark, "summary_json")
    reports.summary_json(dashboard_summary(spark, data_dir)).coalesce(1).write.text(path)
    return spark.read.text(path).withColumnRenamed("value", "json")


def run_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and store the three scenarios; return the row count of each."""
    result = scenarios.run_scenarios(spark, readings(spark, data_dir), run_folder(spark, "scenarios"))
    return scenarios.scenario_counts(result)


def run_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the default statement over a ``readings`` view of the clean rows."""
    view = readings(spark, data_dir).withColumn("reading_year", F.year("reading_date"))
    return sql.run_sql(view)


# ------------------------------------------------------------ streams

def _usage_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed lines as a stream: a folder of part files, or one single file."""
    path = tables.table_path(data_dir, "usage_raw")
    if store.is_folder(spark, path):
        return feeds.raw_line_stream(spark, path)
    return feeds.raw_line_stream(spark, data_dir, file_glob="usage_raw.parquet")


def _stream_run(spark: SparkSession, purpose: str, data_dir: str) -> tuple[str, str]:
    """Lasting table and progress folders of one stream over one source, so that
    the next call goes on where the last one stopped. Changed cleaning rules or
    codes, or a single source file that was replaced, start anew."""
    path = tables.table_path(data_dir, "usage_raw")
    whole = [] if store.is_folder(spark, path) else [path]
    version = materialize.input_fingerprint(spark, [tables.table_path(data_dir, "code_map"), *whole])
    source = hashlib.sha256(f"{path}|{version}".encode()).hexdigest()[:24]
    root = f"{_store(spark, purpose)}/{source}"
    return f"{root}/tables", f"{root}/checkpoint"


def incremental_load_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _stream_run(spark, "incremental_load", data_dir)
    feeds.incremental_load(_usage_stream(spark, data_dir), tables.read_code_map(spark, data_dir), out, ckpt)
    return feeds.loaded_readings(spark, out)


def upsert_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _stream_run(spark, "upsert_latest", data_dir)
    feeds.upsert_latest(_usage_stream(spark, data_dir), tables.read_code_map(spark, data_dir), out, ckpt)
    return feeds.current_site_values(spark, out)


def streaming_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _stream_run(spark, "monthly_totals", data_dir)
    feeds.monthly_totals_stream(_usage_stream(spark, data_dir), tables.read_code_map(spark, data_dir),
                                out, ckpt)
    return feeds.monthly_totals_table(spark, out)


def streaming_state_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _stream_run(spark, "state_day_totals", data_dir)
    feeds.state_day_totals_stream(_usage_stream(spark, data_dir), tables.read_code_map(spark, data_dir),
                                  out, ckpt)
    return feeds.state_day_totals_table(spark, out)


def streaming_zero_usage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _stream_run(spark, "zero_usage_alerts", data_dir)
    feeds.zero_usage_alerts_stream(_usage_stream(spark, data_dir), tables.read_code_map(spark, data_dir),
                                   out, ckpt)
    return feeds.zero_usage_alerts_table(spark, out)


# ------------------------------------------------------------ models

def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return MD.demand_forecast(readings(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return MD.forecast_backtest(readings(spark, data_dir))


def load_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return MD.load_shape_clusters(readings(spark, data_dir))


def site_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return MD.site_anomaly_scores(site_lines(spark, data_dir),
                                  tables.read_site_registry(spark, data_dir))
