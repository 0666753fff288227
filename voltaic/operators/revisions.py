"""How totals grew and changed while late and restated readings came in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltaic.functions import expressions as E
from voltaic.operators.sites import SITE_LINES_SQL


def monthly_total_revisions(lines: DataFrame) -> DataFrame:
    """National total of each month as it was known at the end of every month
    in which lines for it arrived.

    Arrivals are reduced to one value per site, day and arrival month. Each is
    then a change to the value before it, and changes add up over time, so no
    past state is ever rebuilt. A later arrival adds rows and changes
    ``share_of_final`` in earlier ones, nothing else.
    """
    known = (lines.groupBy("site_id", "reading_date", E.month_start(E.utc_date("received_at")).alias("known"))
             .agg(F.max(F.struct("received_at", "usage_mw"))["usage_mw"].alias("value")))
    before = F.lag("value").over(Window.partitionBy("site_id", "reading_date").orderBy("known"))
    steps = (known.withColumn("before", before)
             .groupBy(E.month_start("reading_date").alias("month"), "known")
             .agg(F.count_if(F.col("before").isNull()).alias("new_site_days"),
                  F.count_if(F.col("before") != F.col("value")).alias("revised_site_days"),
                  F.sum(E.exact("value") - F.coalesce(E.exact("before"), F.lit(0))).alias("change")))
    so_far = Window.partitionBy("month").orderBy("known").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("month")
    total = E.to_double(F.sum("change").over(so_far))
    final = E.to_double(F.sum("change").over(whole))
    return steps.select(E.year_month("month").alias("year_month"), E.year_month("known").alias("known_month"),
                        F.sum("new_site_days").over(so_far).alias("site_days"), "new_site_days", "revised_site_days",
                        total.alias("total_mw"), F.try_divide(total, final).alias("share_of_final"))


# ---------------------------------------------------------------- reference SQL

# Rebuilds every past state from all lines received by then.
MONTHLY_TOTAL_REVISIONS_SQL = SITE_LINES_SQL + """
, a AS (SELECT *, strftime(reading_date, '%Y-%m') AS ym, strftime(timezone('UTC', received_at), '%Y-%m') AS km FROM sl),
p AS (SELECT DISTINCT ym, km FROM a),
v AS (SELECT p.ym, p.km, a.site_id, a.reading_date, bool_or(a.km < p.km) AS known_before,
             max({'at': a.received_at, 'v': a.usage_mw, 'd': a.usage_dec}) AS now,
             max({'at': a.received_at, 'v': a.usage_mw}) FILTER (WHERE a.km < p.km) AS earlier
      FROM p JOIN a ON a.ym = p.ym AND a.km <= p.km GROUP BY ALL),
t AS (SELECT ym, km, count(*) AS site_days, count(*) FILTER (WHERE NOT known_before) AS new_site_days,
             count(*) FILTER (WHERE known_before AND now.v <> earlier.v) AS revised_site_days,
             sum(now.d)::DOUBLE AS total_mw
      FROM v GROUP BY 1, 2)
SELECT ym AS year_month, km AS known_month, site_days, new_site_days, revised_site_days, total_mw,
       total_mw / nullif(last_value(total_mw) OVER (PARTITION BY ym ORDER BY km
                                                    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 0)
           AS share_of_final
FROM t
"""
