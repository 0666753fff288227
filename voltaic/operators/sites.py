"""Site-level operators: current values after restatements, restatement audit,
reporting gaps and imputation, registry checks, capacity use and coverage.

``site_lines`` are clean readings that keep ``site_id``, ``received_at`` and
``file_name`` and have a non-null ``site_id``. Lines are reduced per site and
day (or per site, state and region) with partial aggregation before any join
with the registry, so a site holding a large share of all lines never lands
whole in one task; Spark broadcasts the registry where it measures it as small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltaic.functions import expressions as E
from voltaic.operators.cleaning import READINGS_SQL

SPAN_START = dt.date(2019, 1, 1)
SPAN_END = dt.date(2020, 12, 31)


def site_lines(readings_with_sites: DataFrame) -> DataFrame:
    """Clean readings with a site id."""
    return readings_with_sites.where(F.col("site_id").isNotNull())


def latest_site_readings(lines: DataFrame) -> DataFrame:
    """One current value per site and day.

    The line with the latest ``received_at`` wins; among those the greatest
    usage, then the smallest state, region and file name. The choice is a
    minimum over a struct key, an associative aggregate, so the result does
    not depend on the order in which deliveries are merged and Spark combines
    it map-side.
    """
    key = F.struct(
        (-F.unix_micros("received_at")).alias("k_time"), (-F.col("usage_mw")).alias("k_usage"),
        F.col("state").alias("k_state"), F.col("region").alias("k_region"),
        F.col("file_name").alias("k_file"), "usage_mw", "received_at")
    best = lines.groupBy("site_id", "reading_date").agg(F.min(key).alias("b"))
    return best.select("site_id", "reading_date", F.col("b.k_state").alias("state"),
                       F.col("b.k_region").alias("region"), F.col("b.usage_mw").alias("usage_mw"),
                       F.col("b.received_at").alias("received_at"), F.col("b.k_file").alias("file_name"))


def latest_site_usage(lines: DataFrame) -> DataFrame:
    """The usage of ``latest_site_readings`` alone: the later columns of its order
    only break ties between equal values, so they need not be carried along."""
    best = lines.groupBy("site_id", "reading_date").agg(F.max(F.struct("received_at", "usage_mw")).alias("b"))
    return best.select("site_id", "reading_date", "b.usage_mw")


def restatement_audit(lines: DataFrame) -> DataFrame:
    """Site-days sent with two or more distinct usage values: first and
    latest value (by arrival; ties to the smaller first and larger latest
    value) and the change between them."""
    audit = (lines.groupBy("site_id", "reading_date")
             .agg(F.count_distinct("usage_mw").alias("versions"),
                  F.min(F.struct("received_at", "usage_mw")).alias("f"),
                  F.max(F.struct("received_at", "usage_mw")).alias("l"))
             .where(F.col("versions") >= 2))
    return audit.select("site_id", "reading_date", "versions",
                        F.col("f.usage_mw").alias("first_usage_mw"), F.col("l.usage_mw").alias("latest_usage_mw"),
                        F.col("f.received_at").alias("first_received_at"),
                        F.col("l.received_at").alias("latest_received_at"),
                        E.pct_change("l.usage_mw", "f.usage_mw").alias("change_pct"))


def site_gap_days(lines: DataFrame) -> DataFrame:
    """Per site: reporting span, days reported and days missing inside it."""
    days = lines.select("site_id", "reading_date").distinct()
    return (days.groupBy("site_id")
            .agg(F.min("reading_date").alias("first_date"), F.max("reading_date").alias("last_date"),
                 F.count(F.lit(1)).alias("reported_days"))
            .withColumn("missing_days",
                        (F.datediff("last_date", "first_date") + 1 - F.col("reported_days")).cast("bigint")))


def missing_day_imputation(latest: DataFrame) -> DataFrame:
    """Gap-free daily series per site by straight-line interpolation.

    Each reported day is paired with the site's next reported day (``lead``
    over the site's days, at most one row per day, so bounded per site) and
    emits itself plus the interpolated days before the next one. No calendar
    frame is joined.
    """
    w = Window.partitionBy("site_id").orderBy("reading_date")
    paired = latest.select("site_id", "reading_date", "usage_mw",
                           F.lead("reading_date").over(w).alias("_next_day"),
                           F.lead("usage_mw").over(w).alias("_next_value"))
    gap = F.coalesce(F.datediff("_next_day", "reading_date"), F.lit(1))
    steps = paired.select("*", gap.alias("_gap"),
                          F.explode(F.sequence(F.lit(0), gap - 1)).alias("_k"))
    value = F.when(F.col("_k") == 0, F.col("usage_mw")).otherwise(
        F.col("usage_mw") + (F.col("_next_value") - F.col("usage_mw")) * F.col("_k") / F.col("_gap"))
    return steps.select("site_id", F.date_add("reading_date", F.col("_k")).alias("reading_date"),
                        value.alias("usage_mw"), (F.col("_k") > 0).alias("imputed"))


def _registry(registry: DataFrame, *columns: str) -> DataFrame:
    return registry.select("site_id", *columns)


def readings_before_service(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Per registered site: readings dated before its commissioning date."""
    per_day = lines.groupBy("site_id", "reading_date").agg(F.count(F.lit(1)).alias("_n"))
    sites = _registry(registry.where(F.col("commissioned_on").isNotNull()), "commissioned_on")
    early = per_day.join(sites, "site_id").where(F.col("reading_date") < F.col("commissioned_on"))
    return (early.groupBy("site_id", "commissioned_on")
            .agg(F.sum("_n").alias("early_lines"), F.min("reading_date").alias("first_date"))
            .select("site_id", "commissioned_on", "early_lines", "first_date"))


def site_registry_mismatch(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Per registered site with disagreeing lines: line counts whose cleaned
    state or region differs from the registry."""
    per_label = lines.groupBy("site_id", "state", "region").agg(F.count(F.lit(1)).alias("_n"))
    reg = _registry(registry, F.col("state").alias("reg_state"), F.col("region").alias("reg_region"))
    joined = per_label.join(reg, "site_id")
    return (joined.groupBy("site_id", "reg_state", "reg_region")
            .agg(F.sum("_n").alias("lines"),
                 F.sum(F.when(F.col("state") != F.col("reg_state"), F.col("_n")).otherwise(0)).alias("state_mismatches"),
                 F.sum(F.when(F.col("region") != F.col("reg_region"), F.col("_n")).otherwise(0)).alias("region_mismatches"))
            .where((F.col("state_mismatches") > 0) | (F.col("region_mismatches") > 0))
            .select("site_id", F.col("reg_state").alias("state"), F.col("reg_region").alias("region"),
                    "lines", "state_mismatches", "region_mismatches"))


def site_capacity_utilization(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Per site and month: mean and peak usage against rated capacity and the
    number of days with any line above it."""
    per_day = (lines.groupBy("site_id", "reading_date")
               .agg(F.count(F.lit(1)).alias("_n"), E.exact_sum("usage_mw").alias("_sum"),
                    F.max("usage_mw").alias("_max")))
    sites = _registry(registry.where(F.col("capacity_mw") > 0), "capacity_mw")
    joined = per_day.join(sites, "site_id")
    monthly = (joined.groupBy("site_id", E.month_start("reading_date").alias("_m"), "capacity_mw")
               .agg(F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"), F.max("_max").alias("max_mw"),
                    F.count_if(F.col("_max") > F.col("capacity_mw")).alias("days_over_capacity")))
    return monthly.select("site_id", E.year_month("_m").alias("year_month"), "capacity_mw",
                          E.mean_of("_sum", "_n").alias("avg_mw"), "max_mw",
                          (E.mean_of("_sum", "_n") / F.col("capacity_mw")).alias("utilization"),
                          "days_over_capacity")


def state_centroids(registry: DataFrame) -> DataFrame:
    """Per registry state: sites, located sites and their mean position."""
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return (registry.groupBy("state")
            .agg(F.count(F.lit(1)).alias("sites"), F.count_if(located).alias("located_sites"),
                 F.avg(F.when(located, F.col("latitude"))).alias("latitude"),
                 F.avg(F.when(located, F.col("longitude"))).alias("longitude")))


def state_daily_from_sites(latest: DataFrame, registry: DataFrame) -> DataFrame:
    """Per registry state, region and day: total of the current site values
    and the number of sites summed."""
    # ``latest`` holds one row per site and day and the registry one row per
    # site, so counting rows counts distinct sites without a distinct step.
    reg = _registry(registry, F.col("state").alias("reg_state"), F.col("region").alias("reg_region"))
    joined = latest.select("site_id", "reading_date", "usage_mw").join(reg, "site_id")
    return (joined.groupBy("reg_state", "reg_region", "reading_date")
            .agg(E.exact_sum("usage_mw").alias("_sum"), F.count(F.lit(1)).alias("sites"))
            .select(F.col("reg_state").alias("state"), F.col("reg_region").alias("region"), "reading_date",
                    E.to_double("_sum").alias("total_mw"), "sites"))


def daily_reporting_completeness(lines: DataFrame, registry: DataFrame,
                                 start: dt.date = SPAN_START, end: dt.date = SPAN_END) -> DataFrame:
    """Per registry state and every day of the span: sites in service, sites
    that reported and their ratio.

    Sites in service on a day are a running count of commissioning events per
    state (sites without a date count from the start); the state-by-day grid
    is generated per state with ``sequence``, not by a cross join.
    """
    first, last = F.lit(start), F.lit(end)
    reg = registry.select("site_id", "state", "commissioned_on")
    states = reg.select("state").distinct()
    grid = states.select("state", F.explode(F.sequence(first, last)).alias("reading_date"))
    active_from = F.when(F.col("commissioned_on").isNull() | (F.col("commissioned_on") < first), first) \
        .otherwise(F.col("commissioned_on"))
    events = (reg.select("state", active_from.alias("reading_date"))
              .where(F.col("reading_date") <= last)
              .groupBy("state", "reading_date").agg(F.count(F.lit(1)).alias("_new")))
    site_state = reg.select("site_id", F.col("state").alias("_site_state"))
    reported = (lines.where((F.col("reading_date") >= first) & (F.col("reading_date") <= last))
                .select("site_id", "reading_date").distinct()
                .join(site_state, "site_id")
                .groupBy(F.col("_site_state").alias("state"), "reading_date")
                .agg(F.count(F.lit(1)).alias("reporting_sites")))
    running = Window.partitionBy("state").orderBy("reading_date") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full = grid.join(events, ["state", "reading_date"], "left").join(reported, ["state", "reading_date"], "left")
    return full.select("state", "reading_date",
                       F.sum(F.coalesce("_new", F.lit(0))).over(running).cast("bigint").alias("active_sites"),
                       F.coalesce("reporting_sites", F.lit(0)).cast("bigint").alias("reporting_sites")) \
        .withColumn("completeness", F.try_divide(F.col("reporting_sites").cast("double"), F.col("active_sites")))


# ---------------------------------------------------------------- reference SQL

SITE_LINES_SQL = READINGS_SQL + """
, sl AS (SELECT * FROM readings WHERE site_id IS NOT NULL),
latest AS (
    SELECT site_id, reading_date, state, region, usage_mw, received_at, file_name FROM (
        SELECT *, row_number() OVER (PARTITION BY site_id, reading_date
                                     ORDER BY received_at DESC, usage_mw DESC, state, region, file_name) AS rn
        FROM sl) WHERE rn = 1)
"""

UPSERT_LATEST_READINGS_SQL = SITE_LINES_SQL + "SELECT * FROM latest"

RESTATEMENT_AUDIT_SQL = SITE_LINES_SQL + """
, g AS (SELECT site_id, reading_date, count(DISTINCT usage_mw) AS versions FROM sl GROUP BY 1, 2
        HAVING count(DISTINCT usage_mw) >= 2),
o AS (SELECT site_id, reading_date, usage_mw, received_at,
             row_number() OVER (PARTITION BY site_id, reading_date ORDER BY received_at, usage_mw) AS a,
             row_number() OVER (PARTITION BY site_id, reading_date ORDER BY received_at DESC, usage_mw DESC) AS b
      FROM sl)
SELECT g.site_id, g.reading_date, g.versions, f.usage_mw AS first_usage_mw, l.usage_mw AS latest_usage_mw,
       f.received_at AS first_received_at, l.received_at AS latest_received_at,
       (l.usage_mw - f.usage_mw) / nullif(f.usage_mw, 0) * 100 AS change_pct
FROM g JOIN o f ON f.site_id = g.site_id AND f.reading_date = g.reading_date AND f.a = 1
JOIN o l ON l.site_id = g.site_id AND l.reading_date = g.reading_date AND l.b = 1
"""

SITE_GAP_DAYS_SQL = SITE_LINES_SQL + """
SELECT site_id, min(reading_date) AS first_date, max(reading_date) AS last_date,
       count(DISTINCT reading_date) AS reported_days,
       (max(reading_date) - min(reading_date) + 1 - count(DISTINCT reading_date))::BIGINT AS missing_days
FROM sl GROUP BY site_id
"""

MISSING_DAY_IMPUTATION_SQL = SITE_LINES_SQL + """
, days AS (SELECT site_id, unnest(generate_series(min(reading_date), max(reading_date), INTERVAL 1 DAY))::DATE AS d
           FROM latest GROUP BY site_id),
j AS (SELECT days.site_id, days.d, l.usage_mw FROM days
      LEFT JOIN latest l ON l.site_id = days.site_id AND l.reading_date = days.d),
w AS (SELECT *,
        last_value(CASE WHEN usage_mw IS NOT NULL THEN d END IGNORE NULLS) OVER
            (PARTITION BY site_id ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pd,
        last_value(usage_mw IGNORE NULLS) OVER
            (PARTITION BY site_id ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv,
        first_value(CASE WHEN usage_mw IS NOT NULL THEN d END IGNORE NULLS) OVER
            (PARTITION BY site_id ORDER BY d ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nd,
        first_value(usage_mw IGNORE NULLS) OVER
            (PARTITION BY site_id ORDER BY d ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv
      FROM j)
SELECT site_id, d AS reading_date,
       coalesce(usage_mw, pv + (nv - pv) * (d - pd) / (nd - pd)) AS usage_mw,
       usage_mw IS NULL AS imputed
FROM w
"""

READINGS_BEFORE_SERVICE_SQL = SITE_LINES_SQL + """
SELECT sl.site_id, r.commissioned_on, count(*) AS early_lines, min(sl.reading_date) AS first_date
FROM sl JOIN site_registry r ON r.site_id = sl.site_id
WHERE r.commissioned_on IS NOT NULL AND sl.reading_date < r.commissioned_on
GROUP BY 1, 2
"""

SITE_REGISTRY_MISMATCH_SQL = SITE_LINES_SQL + """
SELECT sl.site_id, r.state, r.region, count(*) AS lines,
       count(*) FILTER (WHERE sl.state <> r.state) AS state_mismatches,
       count(*) FILTER (WHERE sl.region <> r.region) AS region_mismatches
FROM sl JOIN site_registry r ON r.site_id = sl.site_id
GROUP BY 1, 2, 3
HAVING count(*) FILTER (WHERE sl.state <> r.state) > 0 OR count(*) FILTER (WHERE sl.region <> r.region) > 0
"""

SITE_CAPACITY_UTILIZATION_SQL = SITE_LINES_SQL + """
, j AS (SELECT sl.*, r.capacity_mw FROM sl JOIN site_registry r ON r.site_id = sl.site_id WHERE r.capacity_mw > 0)
SELECT site_id, strftime(reading_date, '%Y-%m') AS year_month, capacity_mw,
       sum(usage_dec)::DOUBLE / count(*) AS avg_mw, max(usage_mw) AS max_mw,
       sum(usage_dec)::DOUBLE / count(*) / capacity_mw AS utilization,
       count(DISTINCT reading_date) FILTER (WHERE usage_mw > capacity_mw) AS days_over_capacity
FROM j GROUP BY 1, 2, 3
"""

STATE_CENTROIDS_SQL = """
SELECT state, count(*) AS sites,
       count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS located_sites,
       avg(latitude) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS latitude,
       avg(longitude) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS longitude
FROM site_registry GROUP BY state
"""

STATE_DAILY_FROM_SITES_SQL = SITE_LINES_SQL + """
SELECT r.state, r.region, l.reading_date, sum(l.usage_mw::DECIMAL(38,9))::DOUBLE AS total_mw,
       count(DISTINCT l.site_id) AS sites
FROM latest l JOIN site_registry r ON r.site_id = l.site_id
GROUP BY 1, 2, 3
"""

DAILY_REPORTING_COMPLETENESS_SQL = SITE_LINES_SQL + """
, cal AS (SELECT unnest(generate_series(DATE '2019-01-01', DATE '2020-12-31', INTERVAL 1 DAY))::DATE AS d),
st AS (SELECT DISTINCT state FROM site_registry),
g AS (SELECT st.state, cal.d FROM st, cal),
act AS (SELECT g.state, g.d, count(r.site_id) AS active_sites FROM g
        LEFT JOIN site_registry r ON r.state = g.state AND (r.commissioned_on IS NULL OR r.commissioned_on <= g.d)
        GROUP BY 1, 2),
rep AS (SELECT r.state, sl.reading_date AS d, count(DISTINCT sl.site_id) AS reporting_sites
        FROM sl JOIN site_registry r ON r.site_id = sl.site_id GROUP BY 1, 2)
SELECT act.state, act.d AS reading_date, act.active_sites, coalesce(rep.reporting_sites, 0) AS reporting_sites,
       coalesce(rep.reporting_sites, 0)::DOUBLE / nullif(act.active_sites, 0) AS completeness
FROM act LEFT JOIN rep ON rep.state = act.state AND rep.d = act.d
"""
