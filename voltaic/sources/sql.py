"""Ad-hoc Spark SQL over the readings."""

from __future__ import annotations

from pyspark.sql import DataFrame

READINGS_VIEW = "readings"

# Statement run when the caller gives none: totals and reading counts per
# region and year, largest total first.
DEFAULT_STATEMENT = """
SELECT region, year(reading_date) AS reading_year, COUNT(*) AS readings,
       CAST(SUM(CAST(usage_mw AS DECIMAL(38,9))) AS DOUBLE) AS total_mw
FROM readings
GROUP BY region, year(reading_date)
ORDER BY total_mw DESC, region, reading_year
"""


def run_sql(readings: DataFrame, statement: str = DEFAULT_STATEMENT,
            view: str = READINGS_VIEW) -> DataFrame:
    """Register ``readings`` as a temporary view and run the caller's
    statement against it; the full result is returned lazily."""
    readings.createOrReplaceTempView(view)
    return readings.sparkSession.sql(statement)
