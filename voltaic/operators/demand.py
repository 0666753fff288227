"""Tell demand apart from reporting: how much sites really used, whatever part of
them reported and how often.

All of it starts from one aggregation of readings per site, so a site with very
many lines is combined where they lie.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltaic.functions import expressions as E
from voltaic.functions import periods as P
from voltaic.operators.sites import SITE_LINES_SQL, SPAN_END, SPAN_START

NEGLIGIBLE_MW = 1e-6
MIN_WINDOW_DAYS = 14


def lockdown_drop_attribution(readings: DataFrame, registry: DataFrame, baseline: str = P.BASELINE,
                              trough: str = P.TROUGH) -> DataFrame:
    """Split each state's change between two months into lines that were not
    reported and demand that changed.

    With fewer or more lines, a site's baseline changes in proportion: that is the
    reporting effect. The rest is demand. Lines without a registered site count
    as those of one site, in a row without a state. Readings keep their ``site_id``.
    """
    early, late = P.in_month("reading_date", baseline), P.in_month("reading_date", trough)
    usage = E.exact("usage_mw")
    lines = (readings.where(early | late).groupBy("site_id")
             .agg(F.count_if(early).alias("n0"), F.count_if(late).alias("n1"),
                  F.sum(F.when(early, usage).otherwise(0)).alias("s0"), F.sum(F.when(late, usage).otherwise(0)).alias("s1")))
    states = registry.groupBy("site_id").agg(F.min("state").alias("state"))
    sites = (lines.join(states, "site_id", "left")
             .groupBy("state", F.when(F.col("state").isNotNull(), F.col("site_id")).alias("site"))
             .agg(*[F.sum(c).alias(c) for c in ("n0", "n1", "s0", "s1")]))
    reporting = F.when(F.col("n0") == 0, E.to_double("s1")).otherwise(
        (F.col("n1") - F.col("n0")) * E.to_double("s0") / F.col("n0"))
    demand = E.to_double(F.col("s1") - F.col("s0")) - reporting
    rows = sites.groupBy("state").agg(
        E.to_double(F.sum("s0")).alias("baseline_mw"), E.to_double(F.sum("s1")).alias("lockdown_mw"),
        F.sum(reporting).alias("reporting_effect_mw"), F.sum(demand).alias("demand_effect_mw"))
    return rows.select("state", "baseline_mw", "lockdown_mw", *[
        F.when(F.abs(c) < NEGLIGIBLE_MW, 0.0).otherwise(F.col(c)).alias(c)
        for c in ("reporting_effect_mw", "demand_effect_mw")])


def like_for_like_demand_index(latest: DataFrame, registry: DataFrame, start: dt.date = SPAN_START,
                               end: dt.date = SPAN_END) -> DataFrame:
    """Monthly demand index per region, and nationwide in rows without a region.

    Each month is linked to the one before through the sites that reported in both,
    every site counting with its mean over the month. Links are multiplied up
    from 100. The index ends where no site links two months.
    """
    sites = registry.groupBy("site_id").agg(F.min("region").alias("region"))
    month = 12 * F.year("reading_date") + F.month("reading_date")
    values = latest.groupBy("site_id", month.alias("month")).agg(F.avg("usage_mw").alias("value"))
    before = F.first("value").over(Window.partitionBy("site_id").orderBy("month").rangeBetween(-1, -1))
    matched = values.withColumn("before", before).where("before is not null").join(sites, "site_id")
    everywhere = F.explode(F.array("region", F.lit(None).cast("string"))).alias("region")
    links = (matched.groupBy("region", "month").agg(F.count("*").alias("matched"), F.sum("value").alias("now"),
                                                    F.sum("before").alias("before")))
    links = (links.select(everywhere, "month", "matched", "now", "before").groupBy("region", "month")
             .agg(*[F.sum(c).alias(c) for c in ("matched", "now", "before")]))
    first = F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 month"))).alias("first")
    # A region's months are few, so that its series is put together in one place.
    grid = (registry.select("region").distinct().unionByName(
        registry.sparkSession.range(1).select(F.lit(None).cast("string").alias("region")))
            .select("region", first).withColumn("month", 12 * F.year("first") + F.month("first")))
    series = (grid.alias("g").join(links.alias("l"), F.col("g.region").eqNullSafe(F.col("l.region"))
                                   & (F.col("g.month") == F.col("l.month")), "left")
              .select("g.region", "first", F.coalesce("matched", F.lit(0)).alias("matched_sites"),
                      F.when(F.col("before") > 0, F.col("now") / F.col("before")).alias("link")))
    opening = F.col("first") == F.lit(start)
    so_far = Window.partitionBy("region").orderBy("first").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    unbroken = F.count_if(~opening & F.col("link").isNull()).over(so_far) == 0
    return series.select(
        "region", E.year_month("first").alias("year_month"),
        F.when(opening, 0).otherwise(F.col("matched_sites")).cast("long").alias("matched_sites"),
        F.when(unbroken, 100 * F.product(F.when(opening, 1.0).otherwise(F.col("link"))).over(so_far)).alias("demand_index"))


def lowest_window(levels: np.ndarray, least: int = MIN_WINDOW_DAYS) -> tuple[int, int] | None:
    """First and last place of the run of low values that best splits a series in two levels.

    Both the run and the rest have at least ``least`` values. The split with the
    smallest squared distance from both means wins, the earliest of equal ones.
    """
    size = len(levels)
    first, last = np.triu_indices(size)
    inside = last - first + 1
    fits = (inside >= least) & (size - inside >= least)
    first, last, inside = first[fits], last[fits], inside[fits]
    # Sums around the overall mean keep rounding small.
    sums = np.append(0.0, np.cumsum(levels - levels.mean()))
    total = sums[last + 1] - sums[first]
    low = total < -1e-12 * np.abs(levels).sum()
    if not low.any():
        return None
    first, last, inside, total = first[low], last[low], inside[low], total[low]
    gain = total ** 2 / inside + (sums[-1] - total) ** 2 / (size - inside)
    best = np.flatnonzero(gain >= gain.max() * (1 - 1e-12))[0]
    return int(first[best]), int(last[best])


def _window_of_state(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("reading_date", ignore_index=True)
    row = {"state": days["state"][0], "days": len(days), "start_date": None, "end_date": None,
           "inside_level": None, "outside_level": None}
    window = lowest_window(days["level"].to_numpy())
    if window:
        inside = days.index.to_series().between(*window)
        row |= {"start_date": days["reading_date"][window[0]], "end_date": days["reading_date"][window[1]],
                "inside_level": days["level"][inside].mean(), "outside_level": days["level"][~inside].mean()}
    return pd.DataFrame([row])


def lockdown_window_by_state(latest: DataFrame, registry: DataFrame, normal_year: int = P.BASE_YEAR) -> DataFrame:
    """The run of days in the year after ``normal_year`` in which each state's demand was low.

    A day's level is the usage of the sites that reported, over what is normal for
    the same sites. A state has at most 366 levels, and one task searches them.
    """
    sites = registry.groupBy("site_id").agg(F.min("state").alias("state"))
    latest = latest.select("site_id", "reading_date", "usage_mw")
    normal = (latest.where(P.in_year("reading_date", normal_year)).groupBy("site_id")
              .agg(F.avg("usage_mw").alias("normal")).where("normal > 0").join(sites, "site_id"))
    levels = (latest.where(P.in_year("reading_date", normal_year + 1)).join(normal, "site_id")
              .groupBy("state", "reading_date").agg((F.sum("usage_mw") / F.sum("normal")).alias("level")))
    return levels.groupBy("state").applyInPandas(
        _window_of_state, "state string, days long, start_date date, end_date date, inside_level double, outside_level double")


# ---------------------------------------------------------------- reference SQL

LOCKDOWN_DROP_ATTRIBUTION_SQL = SITE_LINES_SQL + """
, m AS (SELECT r.state, CASE WHEN r.site_id IS NOT NULL THEN l.site_id END AS site, l.usage_dec,
               l.reading_date < DATE '2020-01-01' AS early
        FROM readings l LEFT JOIN site_registry r ON r.site_id = l.site_id
        WHERE strftime(l.reading_date, '%Y-%m') IN ('2019-04', '2020-04')),
t AS (SELECT state, site, count(*) FILTER (WHERE early) AS n0, count(*) FILTER (WHERE NOT early) AS n1,
             coalesce(sum(usage_dec) FILTER (WHERE early), 0)::DOUBLE AS s0,
             coalesce(sum(usage_dec) FILTER (WHERE NOT early), 0)::DOUBLE AS s1 FROM m GROUP BY 1, 2),
e AS (SELECT *, CASE WHEN n0 = 0 THEN s1 ELSE (n1 - n0) * s0 / n0 END AS reporting FROM t),
a AS (SELECT state, sum(s0) AS baseline_mw, sum(s1) AS lockdown_mw, sum(reporting) AS r, sum(s1 - s0 - reporting) AS d
      FROM e GROUP BY 1)
SELECT state, baseline_mw, lockdown_mw, CASE WHEN abs(r) < 0.000001 THEN 0 ELSE r END AS reporting_effect_mw,
       CASE WHEN abs(d) < 0.000001 THEN 0 ELSE d END AS demand_effect_mw
FROM a
"""

LIKE_FOR_LIKE_DEMAND_INDEX_SQL = SITE_LINES_SQL.replace("WITH ", "WITH RECURSIVE ", 1) + """
, v AS (SELECT l.site_id, r.region, date_trunc('month', l.reading_date)::DATE AS m, avg(l.usage_mw) AS v
        FROM latest l JOIN site_registry r ON r.site_id = l.site_id GROUP BY 1, 2, 3),
p AS (SELECT a.region, a.m, a.v AS now, b.v AS before
      FROM v a JOIN v b ON b.site_id = a.site_id AND b.m = a.m - INTERVAL 1 MONTH),
k AS (SELECT region, m, count(*) AS n, sum(now) AS now, sum(before) AS before FROM p GROUP BY 1, 2
      UNION ALL SELECT NULL, m, count(*), sum(now), sum(before) FROM p GROUP BY m),
s AS (SELECT region, DATE '2019-01-01' AS m, 0::BIGINT AS n, 100::DOUBLE AS i
      FROM (SELECT DISTINCT region FROM site_registry UNION ALL SELECT NULL)
      UNION ALL
      SELECT s.region, (s.m + INTERVAL 1 MONTH)::DATE, coalesce(k.n, 0),
             CASE WHEN k.before > 0 THEN s.i * k.now / k.before END
      FROM s LEFT JOIN k ON k.region IS NOT DISTINCT FROM s.region AND k.m = s.m + INTERVAL 1 MONTH
      WHERE s.m < DATE '2020-12-01')
SELECT region, strftime(m, '%Y-%m') AS year_month, n AS matched_sites, i AS demand_index FROM s
"""

LOCKDOWN_WINDOW_BY_STATE_SQL = SITE_LINES_SQL + """
, n AS (SELECT l.site_id, r.state, avg(l.usage_mw) AS normal FROM latest l JOIN site_registry r ON r.site_id = l.site_id
        WHERE year(l.reading_date) = 2019 GROUP BY 1, 2 HAVING avg(l.usage_mw) > 0),
v AS (SELECT n.state, l.reading_date AS d, sum(l.usage_mw) / sum(n.normal) AS x FROM latest l
      JOIN n ON n.site_id = l.site_id WHERE year(l.reading_date) = 2020 GROUP BY 1, 2),
c AS (SELECT *, row_number() OVER w AS i, sum(x) OVER w AS s, sum(x * x) OVER w AS q, count(*) OVER (PARTITION BY state) AS n,
             sum(x) OVER (PARTITION BY state) AS ts, sum(x * x) OVER (PARTITION BY state) AS tq
      FROM v WINDOW w AS (PARTITION BY state ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
w AS (SELECT a.state, a.d AS start_date, b.d AS end_date, b.i - a.i + 1 AS k, a.n, b.s - a.s + a.x AS s, a.ts, a.tq
      FROM c a JOIN c b ON b.state = a.state AND b.i >= a.i + 13 AND a.n - (b.i - a.i + 1) >= 14),
e AS (SELECT *, s / k AS inside_level, (ts - s) / (n - k) AS outside_level,
             tq - s * s / k - (ts - s) * (ts - s) / (n - k) AS sse FROM w),
b AS (SELECT *, row_number() OVER (PARTITION BY state ORDER BY round(sse, 9), start_date, end_date) AS r
      FROM e WHERE outside_level - inside_level > 1e-12)
SELECT t.state, t.days, b.start_date, b.end_date, b.inside_level, b.outside_level
FROM (SELECT state, count(*) AS days FROM v GROUP BY 1) t LEFT JOIN b ON b.state = t.state AND b.r = 1
"""
