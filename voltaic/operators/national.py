"""National totals, monthly and daily trends, seasonality and profiles.

Inputs are readings (``reading_date, state, region, usage_mw``), repeats
included. Sums are exact decimals, means are over single readings, and month
buckets group on the month's first day (an integer-backed date) and are
formatted as ``yyyy-MM`` only after aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltaic.functions import expressions as E
from voltaic.functions import periods as P
from voltaic.operators.cleaning import READINGS_SQL, sql_rounded_mean


def national_total(readings: DataFrame) -> DataFrame:
    """Total usage rounded to whole megawatts; null when there are no readings."""
    return readings.agg(E.round_half_up(E.exact_sum("usage_mw"), 0).alias("total_consumption_mw"))


def record_count(readings: DataFrame) -> DataFrame:
    """Number of readings, repeated lines each time."""
    return readings.agg(F.count(F.lit(1)).alias("record_count"))


def state_count(readings: DataFrame) -> DataFrame:
    """Exact number of distinct state strings."""
    return readings.agg(F.count_distinct("state").alias("state_count"))


def distinct_regions(readings: DataFrame) -> DataFrame:
    """Each distinct region string once, in code-point order."""
    return readings.select("region").distinct().orderBy("region")


def load_profile(readings: DataFrame) -> DataFrame:
    """One-row profile: count, date range, distinct states and the regions.

    The region list is built from the distinct regions (a small, aggregated
    frame), never by collecting readings.
    """
    totals = readings.agg(F.count(F.lit(1)).alias("record_count"),
                          F.min("reading_date").alias("first_date"),
                          F.max("reading_date").alias("last_date"),
                          F.count_distinct("state").alias("state_count"))
    regions = (readings.select("region").distinct()
               .agg(F.sort_array(F.collect_list("region"))))
    return totals.select("*", regions.scalar().alias("regions"))


def monthly_totals(readings: DataFrame) -> DataFrame:
    """National total per calendar month with readings, in month order."""
    return (readings.groupBy(E.month_start("reading_date").alias("_m"))
            .agg(E.exact_sum("usage_mw").alias("_sum"))
            .select(E.year_month("_m").alias("month"),
                    E.round_half_up("_sum", 0).alias("total_mw"))
            .orderBy("month"))


def month_total(readings: DataFrame, month: str = P.BASELINE) -> DataFrame:
    """Total usage of one ``yyyy-MM`` month; one null row when it is empty."""
    return (readings.where(P.in_month("reading_date", month))
            .agg(E.round_half_up(E.exact_sum("usage_mw"), 0).alias("total_mw")))


def national_trend(readings: DataFrame, phases=P.DEFAULT_PHASES,
                   default: str = P.DEFAULT_LABEL) -> DataFrame:
    """Per month: total, mean reading (both to 2 decimals), reporting states
    and the disruption-phase label; in month order."""
    monthly = (readings.groupBy(E.month_start("reading_date").alias("_m"))
               .agg(E.exact_sum("usage_mw").alias("_sum"),
                    F.count(F.lit(1)).alias("_n"),
                    F.count_distinct("state").alias("state_count")))
    return (monthly.select(
                E.year_month("_m").alias("year_month"),
                E.round_half_up("_sum", 2).alias("total_national_mw"),
                E.rounded_mean("_sum", "_n", 2).alias("avg_daily_state_mw"),
                "state_count")
            .withColumn("period_label", P.label_periods("year_month", phases, default))
            .orderBy("year_month"))


def daily_national_load(readings: DataFrame) -> DataFrame:
    """Per day with readings: exact total, readings and reporting states."""
    return (readings.groupBy("reading_date")
            .agg(E.exact_sum("usage_mw").alias("_sum"),
                 F.count(F.lit(1)).alias("readings"),
                 F.count_distinct("state").alias("states"))
            .select("reading_date", E.to_double("_sum").alias("total_mw"), "readings", "states"))


def national_peak_days(readings: DataFrame, k: int = 10) -> DataFrame:
    """The k days with the largest national total, ties to the earlier day."""
    daily = (readings.groupBy("reading_date")
             .agg(E.exact_sum("usage_mw").alias("_sum")))
    top = daily.orderBy(F.desc("_sum"), "reading_date").limit(k)
    # At most k rows remain, so ranking them in one task is bounded.
    rank = F.row_number().over(Window.orderBy(F.desc("_sum"), "reading_date"))
    return top.select(rank.cast("int").alias("rank"), "reading_date",
                      E.to_double("_sum").alias("total_mw"))


def seasonal_profile(readings: DataFrame) -> DataFrame:
    """Mean reading per month of the year, pooled across years, to 2 decimals."""
    return (readings.groupBy(E.month_number("reading_date").alias("month_num"))
            .agg(E.exact_sum("usage_mw").alias("_sum"), F.count(F.lit(1)).alias("_n"))
            .select(E.month_name_of_number("month_num").alias("month_name"),
                    F.col("month_num").cast("int").alias("month_num"),
                    E.rounded_mean("_sum", "_n", 2).alias("avg_mw"))
            .orderBy("month_num"))


def peak_month(readings: DataFrame) -> DataFrame:
    """The month of the year with the highest rounded mean; earliest on ties."""
    return (seasonal_profile(readings).orderBy(F.desc("avg_mw"), "month_num").limit(1)
            .select("month_name", "avg_mw"))


def seasonal_pct_of_max(readings: DataFrame) -> DataFrame:
    """Each month-of-year mean as a percentage of the highest, from the rounded
    values, rounded to 1 decimal on the binary value with ties to even."""
    profile = seasonal_profile(readings)
    peak = profile.agg(F.max("avg_mw")).scalar()
    return (profile.select("month_name", "month_num", "avg_mw",
                           E.round_half_even_binary(E.ratio_pct("avg_mw", peak), 1).alias("pct_of_max"))
            .orderBy("month_num"))


def weekday_profile(readings: DataFrame) -> DataFrame:
    """Mean reading per region and ISO weekday over the whole span."""
    return (readings.groupBy("region", E.weekday_number("reading_date").alias("weekday_num"))
            .agg(E.exact_sum("usage_mw").alias("_sum"), F.count(F.lit(1)).alias("readings"))
            .select("region", "weekday_num", E.weekday_name("weekday_num").alias("weekday_name"),
                    E.mean_of("_sum", "readings").alias("avg_mw"), "readings"))


# ---------------------------------------------------------------- reference SQL

NATIONAL_TOTAL_SQL = READINGS_SQL + """
SELECT round(sum(usage_dec), 0)::DOUBLE AS total_consumption_mw FROM readings
"""

RECORD_COUNT_SQL = READINGS_SQL + "SELECT count(*) AS record_count FROM readings"

STATE_COUNT_SQL = READINGS_SQL + "SELECT count(DISTINCT state) AS state_count FROM readings"

DISTINCT_REGIONS_SQL = READINGS_SQL + "SELECT DISTINCT region FROM readings ORDER BY region"

LOAD_PROFILE_SQL = READINGS_SQL + """
SELECT count(*) AS record_count, min(reading_date) AS first_date, max(reading_date) AS last_date,
       count(DISTINCT state) AS state_count,
       (SELECT list(region ORDER BY region) FROM (SELECT DISTINCT region FROM readings)) AS regions
FROM readings
"""

MONTHLY_TOTALS_SQL = READINGS_SQL + """
SELECT strftime(reading_date, '%Y-%m') AS month, round(sum(usage_dec), 0)::DOUBLE AS total_mw
FROM readings GROUP BY 1 ORDER BY 1
"""

MONTH_TOTAL_SQL = READINGS_SQL + """
SELECT round(sum(usage_dec), 0)::DOUBLE AS total_mw FROM readings
WHERE reading_date >= DATE '2019-04-01' AND reading_date < DATE '2019-05-01'
"""

NATIONAL_TREND_SQL = READINGS_SQL + f"""
SELECT strftime(reading_date, '%Y-%m') AS year_month,
       round(sum(usage_dec), 2)::DOUBLE AS total_national_mw,
       {sql_rounded_mean('sum(usage_nano)', 'count(*)', 2)} AS avg_daily_state_mw,
       count(DISTINCT state) AS state_count,
       CASE WHEN strftime(reading_date, '%Y-%m') BETWEEN '2020-03' AND '2020-06' THEN 'Lockdown'
            WHEN strftime(reading_date, '%Y-%m') BETWEEN '2020-07' AND '2020-09' THEN 'Unlock Phase'
            ELSE 'Normal' END AS period_label
FROM readings GROUP BY 1 ORDER BY 1
"""

DAILY_NATIONAL_LOAD_SQL = READINGS_SQL + """
SELECT reading_date, sum(usage_dec)::DOUBLE AS total_mw, count(*) AS readings,
       count(DISTINCT state) AS states
FROM readings GROUP BY 1
"""

NATIONAL_PEAK_DAYS_SQL = READINGS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY t DESC, reading_date) AS INTEGER) AS rank,
       reading_date, t::DOUBLE AS total_mw
FROM (SELECT reading_date, sum(usage_dec) AS t FROM readings GROUP BY 1)
ORDER BY t DESC, reading_date LIMIT 10
"""

SEASONAL_PROFILE_SQL = READINGS_SQL + f"""
SELECT strftime(make_date(2000, month(reading_date), 1), '%B') AS month_name,
       CAST(month(reading_date) AS INTEGER) AS month_num,
       {sql_rounded_mean('sum(usage_nano)', 'count(*)', 2)} AS avg_mw
FROM readings GROUP BY 1, 2 ORDER BY 2
"""

PEAK_MONTH_SQL = READINGS_SQL + f"""
SELECT month_name, avg_mw FROM (
    SELECT strftime(make_date(2000, month(reading_date), 1), '%B') AS month_name,
           month(reading_date) AS month_num,
           {sql_rounded_mean('sum(usage_nano)', 'count(*)', 2)} AS avg_mw
    FROM readings GROUP BY 1, 2)
ORDER BY avg_mw DESC, month_num LIMIT 1
"""

SEASONAL_PCT_OF_MAX_SQL = READINGS_SQL + f"""
, profile AS (
    SELECT strftime(make_date(2000, month(reading_date), 1), '%B') AS month_name,
           CAST(month(reading_date) AS INTEGER) AS month_num,
           {sql_rounded_mean('sum(usage_nano)', 'count(*)', 2)} AS avg_mw
    FROM readings GROUP BY 1, 2)
SELECT month_name, month_num, avg_mw,
       printf('%.1f', avg_mw / nullif(max(avg_mw) OVER (), 0) * 100)::DOUBLE AS pct_of_max
FROM profile ORDER BY month_num
"""

WEEKDAY_PROFILE_SQL = READINGS_SQL + """
SELECT region, CAST(isodow(reading_date) AS INTEGER) AS weekday_num,
       strftime(reading_date, '%A') AS weekday_name,
       sum(usage_dec)::DOUBLE / count(*) AS avg_mw, count(*) AS readings
FROM readings GROUP BY 1, 2, 3
"""
