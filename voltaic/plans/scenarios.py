"""The three analysis scenarios run as one batch: national trend, regional
variation and the state recovery trajectory.

Each scenario's full result is written to its own folder of the run; a
preview of its first rows, in its stated order, is printed; and a failing
scenario is reported without stopping the others.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltaic.operators.national import national_trend
from voltaic.operators.recovery import recovery_trajectory
from voltaic.operators.regions import regional_variation

log = logging.getLogger(__name__)

# Scenario name, operator and the order its rows are stated in.
SCENARIOS = (
    ("national_trend", national_trend, ("year_month",)),
    ("regional_variation", regional_variation, ("region", "year_month")),
    ("recovery_trajectory", recovery_trajectory, ("region", "state", "year_month")),
)

RESULT_SCHEMA = T.StructType([T.StructField("scenario", T.StringType()),
                              T.StructField("total_rows", T.LongType()),
                              T.StructField("error", T.StringType())])


def run_scenarios(spark: SparkSession, readings: DataFrame, out_dir: str,
                  preview_rows: int = 20, show: bool = True) -> DataFrame:
    """Run every scenario, store its full result under ``out_dir/<name>`` and
    return one row per scenario with its row count (null and the error text
    when it failed)."""
    outcomes = []
    for name, operator, order in SCENARIOS:
        path = f"{out_dir.rstrip('/')}/{name}"
        try:
            operator(readings).write.mode("errorifexists").parquet(path)
            stored = spark.read.parquet(path)
            if show:
                print(f"== {name}")
                stored.orderBy(*order).show(preview_rows, truncate=False)
            total = stored.count()
            outcomes.append((name, total, None))
        except Exception as exc:  # a failed scenario must not stop the others
            log.exception("scenario %s failed", name)
            outcomes.append((name, None, f"{type(exc).__name__}: {exc}"))
    return spark.createDataFrame(outcomes, RESULT_SCHEMA)


def scenario_counts(result: DataFrame) -> DataFrame:
    return result.select("scenario", F.col("total_rows").cast("bigint").alias("total_rows"))
