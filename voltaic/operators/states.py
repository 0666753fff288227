"""State totals, rankings, shares and per-state time series.

Rankings sort on the rounded value and break ties by name in code-point order.
Top-k selections use ``orderBy(...).limit(k)``, which Spark plans as a
per-partition top-k and a bounded merge rather than a global sort; ranks are
then numbered on the k survivors only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltaic.functions import expressions as E
from voltaic.functions import periods as P
from voltaic.operators.cleaning import READINGS_SQL, sql_rounded_mean
from voltaic.operators.national import national_total


def state_totals(readings: DataFrame) -> DataFrame:
    """Per state: smallest region string seen, total and mean reading, both
    rounded to whole MW."""
    return (readings.groupBy("state")
            .agg(F.min("region").alias("region"), E.exact_sum("usage_mw").alias("_sum"),
                 F.count(F.lit(1)).alias("_n"))
            .select("state", "region", E.round_half_up("_sum", 0).alias("total_mw"),
                    E.rounded_mean("_sum", "_n", 0).alias("avg_mw")))


def _ranked(frame: DataFrame, order: list, k: int) -> DataFrame:
    top = frame.orderBy(*order).limit(k)
    # Only the k selected rows are numbered.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *frame.columns)


def top_states(readings: DataFrame, k: int = 10) -> DataFrame:
    """The k states with the largest rounded totals, ranked 1..k."""
    return _ranked(state_totals(readings), [F.desc("total_mw"), F.asc("state")], k)


def share_of_national(readings: DataFrame, k: int = 10) -> DataFrame:
    """Top k states with their share of the rounded national total (all
    states), rounded to 1 decimal on the binary value."""
    national = national_total(readings).scalar()
    return (top_states(readings, k)
            .withColumn("share_pct", E.round_half_even_binary(E.ratio_pct("total_mw", national), 1))
            .orderBy("rank"))


def top_state(readings: DataFrame) -> DataFrame:
    """The state with the largest rounded total; smallest name on ties."""
    return (state_totals(readings).orderBy(F.desc("total_mw"), "state").limit(1)
            .select(F.col("state").alias("name"), "total_mw"))


def bottom_state(readings: DataFrame) -> DataFrame:
    """The state with the smallest rounded total; smallest name on ties."""
    return (state_totals(readings).orderBy("total_mw", "state").limit(1)
            .select(F.col("state").alias("name"), "total_mw"))


def state_month_rollup(readings: DataFrame) -> DataFrame:
    """One row per state, region and month: count, exact sum, min and max.

    Carries sums and counts, never means, so any coarser mean is a ratio of
    sums and reports can be rebuilt without rescanning readings.
    """
    return (readings.groupBy("state", "region", E.month_start("reading_date").alias("_m"))
            .agg(F.count(F.lit(1)).alias("reading_count"), E.exact_sum("usage_mw").alias("_sum"),
                 F.min("usage_mw").alias("usage_min"), F.max("usage_mw").alias("usage_max"))
            .select("state", "region", E.year_month("_m").alias("year_month"), "reading_count",
                    E.to_double("_sum").alias("usage_sum"), "usage_min", "usage_max"))


def state_month_avg(readings: DataFrame) -> DataFrame:
    """Unrounded mean reading per state, region and month."""
    return (readings.groupBy("state", "region", E.month_start("reading_date").alias("_m"))
            .agg(E.exact_sum("usage_mw").alias("_sum"), F.count(F.lit(1)).alias("_n"))
            .select("state", "region", E.year_month("_m").alias("year_month"),
                    E.mean_of("_sum", "_n").alias("avg_mw")))


def state_share_by_month(readings: DataFrame) -> DataFrame:
    """Each state's share of the national total in every month, unrounded."""
    monthly = (readings.groupBy("state", E.month_start("reading_date").alias("_m"))
               .agg(E.exact_sum("usage_mw").alias("_sum")))
    national = F.sum("_sum").over(Window.partitionBy("_m"))
    return (monthly.select("state", E.year_month("_m").alias("year_month"),
                           E.to_double("_sum").alias("state_mw"),
                           E.to_double(national).alias("national_mw"))
            .withColumn("share_pct", E.ratio_pct("state_mw", "national_mw")))


def rolling_7day_state_usage(readings: DataFrame) -> DataFrame:
    """Per state and day: daily total and its mean over the state's days with
    readings among the seven calendar days ending that day."""
    daily = (readings.groupBy("state", "reading_date")
             .agg(E.exact_sum("usage_mw").alias("_sum")))
    day_num = F.unix_date("reading_date")
    window = Window.partitionBy("state").orderBy(day_num).rangeBetween(-6, 0)
    return daily.select("state", "reading_date", E.to_double("_sum").alias("daily_mw"),
                        E.mean_of(F.sum("_sum").over(window), F.count(F.lit(1)).over(window)).alias("avg_7d_mw"),
                        F.count(F.lit(1)).over(window).cast("int").alias("days_in_window"))


def month_over_month_state_change(readings: DataFrame) -> DataFrame:
    """Per state and month: exact total and change from the calendar month
    just before (null when that month has no readings or totals 0)."""
    monthly = (readings.groupBy("state", E.month_start("reading_date").alias("_m"))
               .agg(E.exact_sum("usage_mw").alias("_sum")))
    w = Window.partitionBy("state").orderBy("_m")
    prev_m, prev_sum = F.lag("_m").over(w), F.lag("_sum").over(w)
    prev = F.when(prev_m == F.add_months("_m", -1), prev_sum)
    return (monthly.select("state", E.year_month("_m").alias("year_month"),
                           E.to_double("_sum").alias("total_mw"), E.to_double(prev).alias("prev_total_mw"))
            .withColumn("change_pct", E.pct_change("total_mw", "prev_total_mw")))


def state_yoy_by_month(readings: DataFrame, base_year: int = P.BASE_YEAR,
                       year: int = P.YEAR) -> DataFrame:
    """Per state and month of ``year``: mean reading against the same month
    of ``base_year``, unrounded."""
    both = readings.where(P.in_year("reading_date", base_year) | P.in_year("reading_date", year))
    is_base = F.year("reading_date") == base_year
    is_year = F.year("reading_date") == year
    monthly = (both.groupBy("state", F.month("reading_date").alias("month_num"))
               .agg(F.sum(F.when(is_base, E.exact("usage_mw"))).alias("_bs"),
                    F.count_if(is_base).alias("_bn"),
                    F.sum(F.when(is_year, E.exact("usage_mw"))).alias("_ys"),
                    F.count_if(is_year).alias("_yn")))
    return (monthly.where(F.col("_yn") > 0)
            .select("state", F.col("month_num").cast("int").alias("month_num"),
                    E.mean_of("_bs", "_bn").alias("avg_2019_mw"),
                    E.mean_of("_ys", "_yn").alias("avg_2020_mw"))
            .withColumn("change_pct", E.pct_change("avg_2020_mw", "avg_2019_mw")))


def state_seasonal_index(readings: DataFrame) -> DataFrame:
    """Per state and month of the year: mean reading relative to the state's
    overall mean, times 100, unrounded."""
    monthly = (readings.groupBy("state", F.month("reading_date").alias("month_num"))
               .agg(E.exact_sum("usage_mw").alias("_sum"), F.count(F.lit(1)).alias("_n")))
    per_state = Window.partitionBy("state")
    overall = E.mean_of(F.sum("_sum").over(per_state), F.sum("_n").over(per_state))
    return (monthly.select("state", F.col("month_num").cast("int").alias("month_num"),
                           E.mean_of("_sum", "_n").alias("month_avg_mw"),
                           overall.alias("overall_avg_mw"))
            .withColumn("seasonal_index", E.ratio_pct("month_avg_mw", "overall_avg_mw")))


def state_region_conflicts(readings: DataFrame) -> DataFrame:
    """States seen under two or more region strings, with those regions."""
    pairs = readings.groupBy("state", "region").agg(F.count(F.lit(1)).alias("_n"))
    return (pairs.groupBy("state")
            .agg(F.count(F.lit(1)).alias("region_count"),
                 F.sort_array(F.collect_list("region")).alias("regions"),
                 F.sum("_n").alias("lines"))
            .where(F.col("region_count") >= 2)
            .select("state", "region_count", "regions", "lines"))


def usage_value_flags(readings: DataFrame) -> DataFrame:
    """Per state and month: readings, zero readings and negative readings."""
    return (readings.groupBy("state", E.month_start("reading_date").alias("_m"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("usage_mw") == 0).alias("zero_lines"),
                 F.count_if(F.col("usage_mw") < 0).alias("negative_lines"))
            .select("state", E.year_month("_m").alias("year_month"), "lines", "zero_lines",
                    "negative_lines"))


def period_comparison_by_state(readings: DataFrame, year: int = P.YEAR,
                               phases=P.DEFAULT_PHASES, default: str = P.DEFAULT_LABEL) -> DataFrame:
    """Per state and phase label in ``year``: readings, mean reading and its
    change against the state's Normal-month mean."""
    labelled = (readings.where(P.in_year("reading_date", year))
                .withColumn("period_label", P.label_periods(E.year_month("reading_date"), phases, default)))
    per_label = (labelled.groupBy("state", "period_label")
                 .agg(F.count(F.lit(1)).alias("readings"), E.exact_sum("usage_mw").alias("_sum"))
                 .withColumn("avg_mw", E.mean_of("_sum", "readings")))
    normal = F.max(F.when(F.col("period_label") == default, F.col("avg_mw"))).over(Window.partitionBy("state"))
    return per_label.select("state", "period_label", "readings", "avg_mw",
                            E.pct_change("avg_mw", normal).alias("vs_normal_pct"))


# ---------------------------------------------------------------- reference SQL

_STATE_TOTALS_BODY = f"""
    SELECT state, min(region) AS region, round(sum(usage_dec), 0)::DOUBLE AS total_mw,
           {sql_rounded_mean('sum(usage_nano)', 'count(*)', 0)} AS avg_mw
    FROM readings GROUP BY state
"""

STATE_TOTALS_SQL = READINGS_SQL + _STATE_TOTALS_BODY

TOP_STATES_SQL = READINGS_SQL + f"""
SELECT CAST(row_number() OVER (ORDER BY total_mw DESC, state) AS INTEGER) AS rank, *
FROM ({_STATE_TOTALS_BODY}) ORDER BY total_mw DESC, state LIMIT 10
"""

SHARE_OF_NATIONAL_SQL = READINGS_SQL + f"""
, t AS (SELECT CAST(row_number() OVER (ORDER BY total_mw DESC, state) AS INTEGER) AS rank, *
        FROM ({_STATE_TOTALS_BODY}) ORDER BY total_mw DESC, state LIMIT 10),
n AS (SELECT round(sum(usage_dec), 0)::DOUBLE AS nat FROM readings)
SELECT t.*, printf('%.1f', t.total_mw / nullif(n.nat, 0) * 100)::DOUBLE AS share_pct FROM t, n
"""

TOP_STATE_SQL = READINGS_SQL + f"""
SELECT state AS name, total_mw FROM ({_STATE_TOTALS_BODY}) ORDER BY total_mw DESC, state LIMIT 1
"""

BOTTOM_STATE_SQL = READINGS_SQL + f"""
SELECT state AS name, total_mw FROM ({_STATE_TOTALS_BODY}) ORDER BY total_mw, state LIMIT 1
"""

STATE_MONTH_AVG_SQL = READINGS_SQL + """
SELECT state, region, strftime(reading_date, '%Y-%m') AS year_month, sum(usage_dec)::DOUBLE / count(*) AS avg_mw
FROM readings GROUP BY 1, 2, 3
"""

STATE_MONTH_ROLLUP_SQL = READINGS_SQL + """
SELECT state, region, strftime(reading_date, '%Y-%m') AS year_month, count(*) AS reading_count,
       sum(usage_dec)::DOUBLE AS usage_sum, min(usage_mw) AS usage_min, max(usage_mw) AS usage_max
FROM readings GROUP BY 1, 2, 3
"""

STATE_SHARE_BY_MONTH_SQL = READINGS_SQL + """
SELECT state, ym AS year_month, s::DOUBLE AS state_mw, (sum(s) OVER (PARTITION BY ym))::DOUBLE AS national_mw,
       s::DOUBLE / nullif((sum(s) OVER (PARTITION BY ym))::DOUBLE, 0) * 100 AS share_pct
FROM (SELECT state, strftime(reading_date, '%Y-%m') AS ym, sum(usage_dec) AS s FROM readings GROUP BY 1, 2)
"""

ROLLING_7DAY_STATE_USAGE_SQL = READINGS_SQL + """
SELECT state, reading_date, s::DOUBLE AS daily_mw,
       (sum(s) OVER w)::DOUBLE / count(*) OVER w AS avg_7d_mw,
       CAST(count(*) OVER w AS INTEGER) AS days_in_window
FROM (SELECT state, reading_date, sum(usage_dec) AS s FROM readings GROUP BY 1, 2)
WINDOW w AS (PARTITION BY state ORDER BY reading_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
"""

MONTH_OVER_MONTH_STATE_CHANGE_SQL = READINGS_SQL + """
, m AS (SELECT state, date_trunc('month', reading_date)::DATE AS m, sum(usage_dec)::DOUBLE AS t
        FROM readings GROUP BY 1, 2)
SELECT a.state, strftime(a.m, '%Y-%m') AS year_month, a.t AS total_mw, b.t AS prev_total_mw,
       (a.t - b.t) / nullif(b.t, 0) * 100 AS change_pct
FROM m a LEFT JOIN m b ON a.state = b.state AND b.m = (a.m - INTERVAL 1 MONTH)::DATE
"""

STATE_YOY_BY_MONTH_SQL = READINGS_SQL + """
, m AS (SELECT state, year(reading_date) AS y, month(reading_date) AS mn, sum(usage_dec)::DOUBLE / count(*) AS a
        FROM readings GROUP BY 1, 2, 3)
SELECT c.state, CAST(c.mn AS INTEGER) AS month_num, p.a AS avg_2019_mw, c.a AS avg_2020_mw,
       (c.a - p.a) / nullif(p.a, 0) * 100 AS change_pct
FROM m c LEFT JOIN m p ON p.state = c.state AND p.mn = c.mn AND p.y = 2019
WHERE c.y = 2020
"""

STATE_SEASONAL_INDEX_SQL = READINGS_SQL + """
, m AS (SELECT state, month(reading_date) AS mn, sum(usage_dec) AS s, count(*) AS n FROM readings GROUP BY 1, 2)
SELECT state, CAST(mn AS INTEGER) AS month_num, s::DOUBLE / n AS month_avg_mw,
       (sum(s) OVER (PARTITION BY state))::DOUBLE / sum(n) OVER (PARTITION BY state) AS overall_avg_mw,
       (s::DOUBLE / n) / nullif((sum(s) OVER (PARTITION BY state))::DOUBLE / sum(n) OVER (PARTITION BY state), 0) * 100
           AS seasonal_index
FROM m
"""

STATE_REGION_CONFLICTS_SQL = READINGS_SQL + """
SELECT state, count(DISTINCT region) AS region_count, list(DISTINCT region ORDER BY region) AS regions,
       count(*) AS lines
FROM readings GROUP BY state HAVING count(DISTINCT region) >= 2
"""

USAGE_VALUE_FLAGS_SQL = READINGS_SQL + """
SELECT state, strftime(reading_date, '%Y-%m') AS year_month, count(*) AS lines,
       count(*) FILTER (WHERE usage_mw = 0) AS zero_lines, count(*) FILTER (WHERE usage_mw < 0) AS negative_lines
FROM readings GROUP BY 1, 2
"""

PERIOD_COMPARISON_BY_STATE_SQL = READINGS_SQL + """
, l AS (SELECT state, usage_dec,
               CASE WHEN strftime(reading_date, '%Y-%m') BETWEEN '2020-03' AND '2020-06' THEN 'Lockdown'
                    WHEN strftime(reading_date, '%Y-%m') BETWEEN '2020-07' AND '2020-09' THEN 'Unlock Phase'
                    ELSE 'Normal' END AS period_label
        FROM readings WHERE year(reading_date) = 2020),
g AS (SELECT state, period_label, count(*) AS readings, sum(usage_dec)::DOUBLE / count(*) AS avg_mw
      FROM l GROUP BY 1, 2)
SELECT g.*, (g.avg_mw - n.avg_mw) / nullif(n.avg_mw, 0) * 100 AS vs_normal_pct
FROM g LEFT JOIN g n ON n.state = g.state AND n.period_label = 'Normal'
"""
