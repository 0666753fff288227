"""Regional comparisons: summaries, year and month totals, rankings, running
totals and report labels.

Regions are compared as exact strings, so unmapped or lower-case codes form
their own groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltaic.functions import expressions as E
from voltaic.functions import periods as P
from voltaic.operators.cleaning import READINGS_SQL, sql_rounded_mean


def region_summary(readings: DataFrame) -> DataFrame:
    """Per region: mean reading (2 decimals) and total (whole MW), largest
    total first, then region."""
    return (readings.groupBy("region")
            .agg(E.exact_sum("usage_mw").alias("_sum"), F.count(F.lit(1)).alias("_n"))
            .select("region", E.rounded_mean("_sum", "_n", 2).alias("avg_mw"),
                    E.round_half_up("_sum", 0).alias("total_mw"))
            .orderBy(F.desc("total_mw"), "region"))


def region_pct_of_max(summary: DataFrame) -> DataFrame:
    """Adds ``pct_of_max``: region total over the largest total, percent, from
    the rounded totals, rounded to 1 decimal on the binary value."""
    largest = summary.agg(F.max("total_mw")).scalar()
    return (summary.withColumn("pct_of_max", E.round_half_even_binary(E.ratio_pct("total_mw", largest), 1))
            .orderBy(F.desc("total_mw"), "region"))


def region_report_labels(readings: DataFrame) -> DataFrame:
    """Report text per region: slug, ``1,457 MW`` total and bar width percent."""
    labelled = region_pct_of_max(region_summary(readings))
    return labelled.select(
        "region",
        E.region_slug("region").alias("region_slug"),
        E.number_label("total_mw", 0, " MW").alias("total_label"),
        "pct_of_max",
        F.when(F.col("pct_of_max").isNotNull(),
               F.format_string("%.1f%%", F.col("pct_of_max"))).alias("pct_label"))


def region_year_totals(readings: DataFrame) -> DataFrame:
    """Total per region and calendar year (year as text), ordered by both."""
    return (readings.groupBy("region", F.year("reading_date").alias("_y"))
            .agg(E.exact_sum("usage_mw").alias("_sum"))
            .select("region", F.lpad(F.col("_y").cast("string"), 4, "0").alias("year"),
                    E.round_half_up("_sum", 0).alias("total_mw"))
            .orderBy("region", "year"))


def yoy_by_region(readings: DataFrame, base_year: int = P.BASE_YEAR,
                  year: int = P.YEAR) -> DataFrame:
    """Change of each region's rounded total from ``base_year`` to ``year``.

    A missing year counts as 0; ``change_pct`` is 0 when the base is 0 and is
    rounded to 1 decimal on the binary value; ``impact`` is ``Decline`` only
    when the unrounded change is negative.
    """
    yearly = region_year_totals(readings)
    base_txt, year_txt = f"{base_year:04d}", f"{year:04d}"
    pivot = (yearly.groupBy("region")
             .agg(F.coalesce(F.sum(F.when(F.col("year") == base_txt, F.col("total_mw"))), F.lit(0.0)).alias("base_mw"),
                  F.coalesce(F.sum(F.when(F.col("year") == year_txt, F.col("total_mw"))), F.lit(0.0)).alias("year_mw")))
    change = F.when(F.col("base_mw") == 0, F.lit(0.0)).otherwise(E.pct_change("year_mw", "base_mw"))
    return (pivot.select("region", "base_mw", "year_mw", change.alias("_change"))
            .select("region", "base_mw", "year_mw",
                    E.round_half_even_binary("_change", 1).alias("change_pct"),
                    E.trend_label("_change").alias("impact"))
            .orderBy("region"))


def regional_variation(readings: DataFrame) -> DataFrame:
    """Per region and month: total, mean, minimum and maximum of single
    readings (2 decimals) and reporting states; ordered by region, month."""
    return (readings.groupBy("region", E.month_start("reading_date").alias("_m"))
            .agg(E.exact_sum("usage_mw").alias("_sum"), F.count(F.lit(1)).alias("_n"),
                 F.min("usage_mw").alias("_min"), F.max("usage_mw").alias("_max"),
                 F.count_distinct("state").alias("states_in_region"))
            .select("region", E.year_month("_m").alias("year_month"),
                    E.round_half_up("_sum", 2).alias("region_total_mw"),
                    E.rounded_mean("_sum", "_n", 2).alias("region_daily_avg_mw"),
                    E.round_half_up(E.exact("_min"), 2).alias("region_daily_min_mw"),
                    E.round_half_up(E.exact("_max"), 2).alias("region_daily_max_mw"),
                    "states_in_region")
            .orderBy("region", "year_month"))


def region_month_totals(readings: DataFrame, year: int = P.YEAR) -> DataFrame:
    """Total per month and region within one year, ordered by month, region."""
    return (readings.where(P.in_year("reading_date", year))
            .groupBy(E.month_start("reading_date").alias("_m"), "region")
            .agg(E.exact_sum("usage_mw").alias("_sum"))
            .select(E.year_month("_m").alias("month"), "region",
                    E.round_half_up("_sum", 0).alias("total_mw"))
            .orderBy("month", "region"))


def region_rank_by_month(readings: DataFrame) -> DataFrame:
    """Rank regions by exact total within each month; ties share a rank."""
    monthly = (readings.groupBy(E.month_start("reading_date").alias("_m"), "region")
               .agg(E.exact_sum("usage_mw").alias("_sum")))
    rank = F.rank().over(Window.partitionBy("_m").orderBy(F.desc("_sum")))
    return monthly.select(E.year_month("_m").alias("year_month"), "region",
                          E.to_double("_sum").alias("total_mw"), rank.cast("int").alias("rank"))


def region_cumulative_usage(readings: DataFrame) -> DataFrame:
    """Per region and day: the day's total and the running total since
    January 1 of that year."""
    daily = (readings.groupBy("region", "reading_date")
             .agg(E.exact_sum("usage_mw").alias("_sum")))
    ytd = Window.partitionBy("region", F.year("reading_date")).orderBy("reading_date") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("region", "reading_date", E.to_double("_sum").alias("daily_mw"),
                        E.to_double(F.sum("_sum").over(ytd)).alias("ytd_mw"))


def regional_recovery_trajectory(readings: DataFrame, baseline: str = P.BASELINE,
                                 trough: str = P.TROUGH, start: str = P.RECOVERY_START,
                                 end: str = P.RECOVERY_END) -> DataFrame:
    """Per region and recovery month: baseline, trough and that month's mean
    reading and the three percentage changes, unrounded."""
    wanted = (P.in_month("reading_date", baseline) | P.in_month("reading_date", trough)
              | P.in_months("reading_date", start, end))
    monthly = (readings.where(wanted)
               .groupBy("region", E.month_start("reading_date").alias("_m"))
               .agg(E.exact_sum("usage_mw").alias("_sum"), F.count(F.lit(1)).alias("_n"))
               .select("region", E.year_month("_m").alias("year_month"),
                       E.mean_of("_sum", "_n").alias("avg_mw")))
    per_region = Window.partitionBy("region")
    b = F.max(F.when(F.col("year_month") == baseline, F.col("avg_mw"))).over(per_region)
    lo = F.max(F.when(F.col("year_month") == trough, F.col("avg_mw"))).over(per_region)
    return (monthly.select("*", b.alias("baseline_avg_mw"), lo.alias("lockdown_avg_mw"))
            .where(F.col("year_month").between(start, end)
                   & F.col("baseline_avg_mw").isNotNull() & F.col("lockdown_avg_mw").isNotNull())
            .select("region", "year_month", "baseline_avg_mw", "lockdown_avg_mw",
                    F.col("avg_mw").alias("recovery_avg_mw"),
                    E.pct_change("lockdown_avg_mw", "baseline_avg_mw").alias("pct_drop_from_baseline"),
                    E.pct_change("avg_mw", "lockdown_avg_mw").alias("pct_recovery_from_lockdown"),
                    E.pct_change("avg_mw", "baseline_avg_mw").alias("pct_vs_baseline")))


# ---------------------------------------------------------------- reference SQL

_REGION_SUMMARY_BODY = f"""
    SELECT region, {sql_rounded_mean('sum(usage_nano)', 'count(*)', 2)} AS avg_mw,
           round(sum(usage_dec), 0)::DOUBLE AS total_mw
    FROM readings GROUP BY region
"""

REGION_SUMMARY_SQL = READINGS_SQL + _REGION_SUMMARY_BODY + "ORDER BY total_mw DESC, region"

REGION_PCT_OF_MAX_SQL = READINGS_SQL + f""", s AS ({_REGION_SUMMARY_BODY})
SELECT *, printf('%.1f', total_mw / nullif(max(total_mw) OVER (), 0) * 100)::DOUBLE AS pct_of_max
FROM s ORDER BY total_mw DESC, region
"""

REGION_REPORT_LABELS_SQL = READINGS_SQL + f""", s AS ({_REGION_SUMMARY_BODY}),
p AS (SELECT *, printf('%.1f', total_mw / nullif(max(total_mw) OVER (), 0) * 100)::DOUBLE AS pct_of_max FROM s)
SELECT region, lower(region) AS region_slug, format('{{:,.0f}}', total_mw) || ' MW' AS total_label,
       pct_of_max, printf('%.1f', pct_of_max) || '%' AS pct_label
FROM p
"""

REGION_YEAR_TOTALS_SQL = READINGS_SQL + """
SELECT region, strftime(reading_date, '%Y') AS year, round(sum(usage_dec), 0)::DOUBLE AS total_mw
FROM readings GROUP BY 1, 2 ORDER BY 1, 2
"""

YOY_BY_REGION_SQL = READINGS_SQL + """
, y AS (SELECT region, strftime(reading_date, '%Y') AS year, round(sum(usage_dec), 0)::DOUBLE AS total_mw
        FROM readings GROUP BY 1, 2),
p AS (SELECT region, coalesce(sum(total_mw) FILTER (WHERE year = '2019'), 0)::DOUBLE AS base_mw,
             coalesce(sum(total_mw) FILTER (WHERE year = '2020'), 0)::DOUBLE AS year_mw
      FROM y GROUP BY region),
c AS (SELECT *, CASE WHEN base_mw = 0 THEN 0.0 ELSE (year_mw - base_mw) / base_mw * 100 END AS ch FROM p)
SELECT region, base_mw, year_mw, printf('%.1f', ch)::DOUBLE AS change_pct,
       CASE WHEN ch < 0 THEN 'Decline' ELSE 'Growth' END AS impact
FROM c ORDER BY region
"""

REGIONAL_VARIATION_SQL = READINGS_SQL + f"""
SELECT region, strftime(reading_date, '%Y-%m') AS year_month,
       round(sum(usage_dec), 2)::DOUBLE AS region_total_mw,
       {sql_rounded_mean('sum(usage_nano)', 'count(*)', 2)} AS region_daily_avg_mw,
       round(min(usage_dec), 2)::DOUBLE AS region_daily_min_mw,
       round(max(usage_dec), 2)::DOUBLE AS region_daily_max_mw,
       count(DISTINCT state) AS states_in_region
FROM readings GROUP BY 1, 2 ORDER BY 1, 2
"""

REGION_MONTH_TOTALS_SQL = READINGS_SQL + """
SELECT strftime(reading_date, '%Y-%m') AS month, region, round(sum(usage_dec), 0)::DOUBLE AS total_mw
FROM readings WHERE reading_date >= DATE '2020-01-01' AND reading_date < DATE '2021-01-01'
GROUP BY 1, 2 ORDER BY 1, 2
"""

REGION_RANK_BY_MONTH_SQL = READINGS_SQL + """
SELECT year_month, region, t::DOUBLE AS total_mw,
       CAST(rank() OVER (PARTITION BY year_month ORDER BY t DESC) AS INTEGER) AS rank
FROM (SELECT strftime(reading_date, '%Y-%m') AS year_month, region, sum(usage_dec) AS t
      FROM readings GROUP BY 1, 2)
"""

REGION_CUMULATIVE_USAGE_SQL = READINGS_SQL + """
SELECT region, reading_date, t::DOUBLE AS daily_mw,
       sum(t) OVER (PARTITION BY region, year(reading_date) ORDER BY reading_date)::DOUBLE AS ytd_mw
FROM (SELECT region, reading_date, sum(usage_dec) AS t FROM readings GROUP BY 1, 2)
"""

REGIONAL_RECOVERY_TRAJECTORY_SQL = READINGS_SQL + """
, m AS (SELECT region, strftime(reading_date, '%Y-%m') AS ym, sum(usage_dec)::DOUBLE / count(*) AS a
        FROM readings GROUP BY 1, 2),
b AS (SELECT region, a AS b FROM m WHERE ym = '2019-04'),
l AS (SELECT region, a AS l FROM m WHERE ym = '2020-04')
SELECT m.region, m.ym AS year_month, b.b AS baseline_avg_mw, l.l AS lockdown_avg_mw, m.a AS recovery_avg_mw,
       (l.l - b.b) / nullif(b.b, 0) * 100 AS pct_drop_from_baseline,
       (m.a - l.l) / nullif(l.l, 0) * 100 AS pct_recovery_from_lockdown,
       (m.a - b.b) / nullif(b.b, 0) * 100 AS pct_vs_baseline
FROM m JOIN b USING (region) JOIN l USING (region)
WHERE m.ym BETWEEN '2020-05' AND '2020-12'
"""
