"""Statistics over readings: trend fits, anomalies, iterative trimming, exact
and approximate percentiles, approximate distinct counts and heavy hitters.

Each operator is built so no group of readings has to fit in one task:
moments come from mergeable aggregates, exact percentiles and trimmed means from
counts per distinct value, and the approximate operators from mergeable sketches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltaic.functions import expressions as E
from voltaic.functions import periods as P
from voltaic.operators.cleaning import READINGS_SQL
from voltaic.sources.store import stored
from voltaic.sources.tables import gather

QUANTILES = (50, 90, 99)  # percent


def state_usage_trend_slope(readings: DataFrame, year: int = P.BASE_YEAR) -> DataFrame:
    """Per state: least-squares line through its daily totals in ``year``
    against days since January 1, with the coefficient of determination."""
    daily = (readings.where(P.in_year("reading_date", year))
             .groupBy("state", "reading_date").agg(E.exact_sum("usage_mw").alias("_sum"))
             .select("state", F.datediff("reading_date", F.lit(f"{year}-01-01")).cast("double").alias("t"),
                     E.to_double("_sum").alias("y")))
    fit = daily.groupBy("state").agg(
        F.count(F.lit(1)).alias("days"), F.covar_pop("t", "y").alias("_cov"),
        F.var_pop("t").alias("_vt"), F.var_pop("y").alias("_vy"),
        F.avg("t").alias("_mt"), F.avg("y").alias("_my"))
    enough = (F.col("days") >= 2) & (F.col("_vt") > 0)
    slope = F.when(enough, F.col("_cov") / F.col("_vt"))
    r2 = F.when(enough & (F.col("_vy") > 0), F.col("_cov") * F.col("_cov") / (F.col("_vt") * F.col("_vy")))
    return fit.select("state", "days", slope.alias("slope_mw_per_day"),
                      F.when(enough, F.col("_my") - slope * F.col("_mt")).alias("intercept_mw"),
                      r2.alias("r_squared"))


def state_daily_anomalies(readings: DataFrame, threshold: float = 3.0) -> DataFrame:
    """State-days whose total is more than ``threshold`` population standard
    deviations from the state's mean daily total of that month."""
    daily = (readings.groupBy("state", "reading_date")
             .agg(E.exact_sum("usage_mw").alias("_sum"))
             .select("state", "reading_date", E.to_double("_sum").alias("daily_mw")))
    month = Window.partitionBy("state", E.month_start("reading_date"))
    scored = daily.select("*", F.avg("daily_mw").over(month).alias("month_mean_mw"),
                          F.stddev_pop("daily_mw").over(month).alias("month_std_mw"))
    z = (F.col("daily_mw") - F.col("month_mean_mw")) / F.col("month_std_mw")
    return (scored.where(F.col("month_std_mw") > 0).withColumn("z", z)
            .where(F.abs("z") > threshold))


def _moments(values: DataFrame, centre: str) -> DataFrame:
    """Per site, figures of its value counts. Squares are summed around
    ``centre``, a value near the mean, which keeps them exact enough."""
    n = F.sum("n")
    shift = F.sum(F.col("n") * (F.col("v") - F.col(centre))) / n
    squares = F.sum(F.col("n") * (F.col("v") - F.col(centre)) ** 2) / n
    return (values.groupBy("site_id", centre)
            .agg(n.alias("kept"), F.min("v").alias("low"), F.max("v").alias("high"), shift.alias("shift"), squares.alias("squares"))
            .select("site_id", "kept", "low", "high", (F.col(centre) + F.col("shift")).alias("mean"),
                    F.sqrt(F.greatest(F.col("squares") - F.col("shift") ** 2, F.lit(0.0))).alias("std")))


def iterative_outlier_trimming(lines: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Per site: drop readings farther than ``threshold`` standard deviations
    from the mean of the kept readings, pass after pass, until a pass drops
    nothing; report counts, passes with drops and the trimmed mean.

    Lines are read once, into counts per site and value. What a pass keeps lies
    between two bounds, so only a site's bounds and moments pass from one pass to
    the next, and sites that dropped nothing are done. Every pass but the last
    drops a reading, so the passes end. A site whose kept readings are all equal
    drops none, whatever rounding does to their mean.
    """
    values = gather(lines.select("site_id", F.col("usage_mw").alias("v")), lines.count(), "site_id", "v")
    counts = stored(values.groupBy("site_id", "v").agg(F.count("*").alias("n")), "value_counts")
    # Stored, so that Spark knows how few there are and need not sort all counts to join them.
    centres = stored(counts.groupBy("site_id").agg((F.sum(F.col("n") * F.col("v")) / F.sum("n")).alias("centre")), "site_centres")
    sites = stored(_moments(counts.join(centres, "site_id"), "centre")
                   .select("*", F.col("kept").alias("initial"), F.lit(0).alias("passes")), "trimmed_sites")
    done = []
    while True:
        near = (F.col("low") == F.col("high")) | (F.abs(F.col("v") - F.col("mean")) <= threshold * F.col("std"))
        inside = counts.join(sites, "site_id").where(F.col("v").between(F.col("low"), F.col("high")) & near)
        after = _moments(inside, "mean").join(sites.select("site_id", F.col("kept").alias("before"), "initial", "passes"), "site_id")
        after = stored(after.withColumn("dropped", F.col("kept") < F.col("before")), "trimmed_sites")
        done.append(after.where("not dropped"))
        sites = after.where("dropped").withColumn("passes", F.col("passes") + 1).drop("before", "dropped")
        if sites.isEmpty():
            break
    return reduce(DataFrame.unionByName, done).select(
        "site_id", F.col("initial").alias("initial_readings"), F.col("kept").alias("kept_readings"), "passes",
        F.col("mean").alias("trimmed_mean_mw"))


def _target_rank(n, pct: int):
    """Smallest rank r with r >= pct% of n, in integer arithmetic."""
    return F.floor((F.lit(pct) * n + 99) / 100).cast("bigint")


def usage_percentiles_by_region_month(readings: DataFrame) -> DataFrame:
    """Exact 50th, 90th and 99th percentiles of single readings per region and
    month: the smallest value with at least q of the group at or below it.

    Readings are counted per value, where they lie, so copies of a common value
    never gather in one task. Counts per whole megawatt then tell where each
    percentile lies, and only the values there are ranked one by one, so a group
    with very many values is no burden to one task either.
    """
    counts = (readings.groupBy("region", E.month_start("reading_date").alias("_m"), "usage_mw").agg(F.count("*").alias("n"))
              .withColumn("whole", F.floor("usage_mw")))
    group = Window.partitionBy("region", "_m")
    upto = group.orderBy("whole").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = (counts.groupBy("region", "_m", "whole").agg(F.sum("n").alias("_n"))
             .select("region", "_m", "whole", F.sum("_n").over(group).alias("readings"), F.sum("_n").over(upto).alias("upto"),
                     (F.sum("_n").over(upto) - F.col("_n")).alias("before")))
    targets = {q: _target_rank(F.col("readings"), q) for q in QUANTILES}
    hit = reduce(Column.__or__, [(F.col("before") < rank) & (rank <= F.col("upto")) for rank in targets.values()])
    within = (Window.partitionBy("region", "_m", "whole").orderBy("usage_mw")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = (counts.join(steps.where(hit), ["region", "_m", "whole"])
              .withColumn("rank", F.col("before") + F.sum("n").over(within)))
    return (ranked.groupBy("region", "_m", "readings")
            .agg(*[F.min(F.when(F.col("rank") >= rank, F.col("usage_mw"))).alias(f"p{q}_mw") for q, rank in targets.items()])
            .select("region", E.year_month("_m").alias("year_month"), "readings", *[f"p{q}_mw" for q in QUANTILES]))


def approx_percentiles_by_region_month(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles per region and month.

    ``percentile_approx`` keeps a mergeable quantile sketch per group; every
    answer is an actual reading whose rank is within ``1/accuracy`` of the
    group size of the exact rank (0.01% at the default).
    """
    return (readings.groupBy("region", E.month_start("reading_date").alias("_m"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.percentile_approx("usage_mw", [q / 100 for q in QUANTILES], accuracy).alias("_p"))
            .select("region", E.year_month("_m").alias("year_month"), "readings",
                    *[F.col("_p")[i].alias(f"p{q}_mw") for i, q in enumerate(QUANTILES)]))


def approx_distinct_sites_by_state_month(lines: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct sites per state and month.

    A mergeable theta sketch keeps up to ``2**lg_k`` hashes of a group, so it is exact
    for smaller groups; beyond, its standard error is 0.8% at the default.
    """
    return (lines.groupBy("state", E.month_start("reading_date").alias("_m"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.theta_sketch_estimate(F.theta_sketch_agg("site_id", lg_k)).cast("bigint").alias("sites_estimate"))
            .select("state", E.year_month("_m").alias("year_month"), "readings", "sites_estimate"))


def approx_top_sites_by_usage(lines: DataFrame, k: int = 20) -> DataFrame:
    """The k sites with the largest total usage.

    Totals are combined map-side per site (one small partial per site and
    partition, whatever a site's share of lines), and the k largest are taken
    with a per-partition top-k and a bounded merge, never a global sort. The
    totals are exact, so the result is within any error bound.
    """
    totals = lines.groupBy("site_id").agg(E.exact_sum("usage_mw").alias("_sum"))
    top = totals.orderBy(F.desc("_sum"), "site_id").limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("_sum"), "site_id"))
    return top.select(rank.cast("int").alias("rank"), "site_id", E.to_double("_sum").alias("total_mw"))


# ---------------------------------------------------------------- reference SQL

STATE_USAGE_TREND_SLOPE_SQL = READINGS_SQL + """
, d AS (SELECT state, (reading_date - DATE '2019-01-01')::DOUBLE AS t, sum(usage_dec)::DOUBLE AS y
        FROM readings WHERE year(reading_date) = 2019 GROUP BY state, reading_date),
f AS (SELECT state, count(*) AS days, covar_pop(t, y) AS c, var_pop(t) AS vt, var_pop(y) AS vy,
             avg(t) AS mt, avg(y) AS my FROM d GROUP BY state)
SELECT state, days,
       CASE WHEN days >= 2 AND vt > 0 THEN c / vt END AS slope_mw_per_day,
       CASE WHEN days >= 2 AND vt > 0 THEN my - c / vt * mt END AS intercept_mw,
       CASE WHEN days >= 2 AND vt > 0 AND vy > 0 THEN c * c / (vt * vy) END AS r_squared
FROM f
"""

STATE_DAILY_ANOMALIES_SQL = READINGS_SQL + """
, d AS (SELECT state, reading_date, sum(usage_dec)::DOUBLE AS daily_mw FROM readings GROUP BY 1, 2),
s AS (SELECT *, avg(daily_mw) OVER w AS month_mean_mw, stddev_pop(daily_mw) OVER w AS month_std_mw
      FROM d WINDOW w AS (PARTITION BY state, date_trunc('month', reading_date)))
SELECT *, (daily_mw - month_mean_mw) / month_std_mw AS z FROM s
WHERE month_std_mw > 0 AND abs((daily_mw - month_mean_mw) / month_std_mw) > 3
"""

USAGE_PERCENTILES_BY_REGION_MONTH_SQL = READINGS_SQL + """
, r AS (SELECT region, strftime(reading_date, '%Y-%m') AS year_month, usage_mw,
               row_number() OVER (PARTITION BY region, strftime(reading_date, '%Y-%m') ORDER BY usage_mw) AS rk,
               count(*) OVER (PARTITION BY region, strftime(reading_date, '%Y-%m')) AS n
        FROM readings)
SELECT region, year_month, max(n) AS readings,
       max(usage_mw) FILTER (WHERE rk = (50 * n + 99) // 100) AS p50_mw,
       max(usage_mw) FILTER (WHERE rk = (90 * n + 99) // 100) AS p90_mw,
       max(usage_mw) FILTER (WHERE rk = (99 * n + 99) // 100) AS p99_mw
FROM r GROUP BY 1, 2
"""

APPROX_TOP_SITES_BY_USAGE_SQL = READINGS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY s DESC, site_id) AS INTEGER) AS rank, site_id, s::DOUBLE AS total_mw
FROM (SELECT site_id, sum(usage_dec) AS s FROM readings WHERE site_id IS NOT NULL GROUP BY 1)
ORDER BY s DESC, site_id LIMIT 20
"""
