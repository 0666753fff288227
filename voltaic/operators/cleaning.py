"""Cleaning raw reading lines into readings.

``clean_readings`` keeps every valid line (repeats included), expands state and
region codes through ``code_map`` and types the values. It is narrow: a scan,
one parse per line and two lookups in the code map, which Spark broadcasts when
it measures it as small.

``assign_ids`` numbers rows 1..N in a total order without sending all rows to
one task: a range-partitioned sort, a reliable checkpoint that fixes each row's
partition and position, and a prefix sum over the per-partition counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltaic.functions import validation as V
from voltaic.session import checkpoint_dir

READING_COLUMNS = ("reading_date", "state", "region", "usage_mw", "latitude", "longitude")
ID_ORDER = ("reading_date", "region", "state", "usage_mw", "latitude", "longitude")
STORED_COLUMNS = ("id",) + READING_COLUMNS + ("reading_year",)


def code_lookup(code_map: DataFrame, kind: str, key: str, value: str) -> DataFrame:
    """``code -> full_name`` pairs of one kind; the smallest name of a repeated
    code, so that no line is multiplied."""
    return (code_map.where(F.col("kind") == kind).groupBy(F.col("code").alias(key))
            .agg(F.min("full_name").alias(value)))


def expand_codes(frame: DataFrame, code_map: DataFrame, states: str = "states",
                 regions: str = "regions") -> DataFrame:
    """Add ``state`` and ``region``: the full name where the raw value equals a
    code of that kind exactly (case, spaces and Unicode form matter), else the
    raw value unchanged.
    """
    state_codes = code_lookup(code_map, "state", "_state_code", "_state_name")
    region_codes = code_lookup(code_map, "region", "_region_code", "_region_name")
    return (frame
            .join(state_codes, F.col(states) == F.col("_state_code"), "left")
            .join(region_codes, F.col(regions) == F.col("_region_code"), "left")
            .withColumn("state", F.coalesce("_state_name", states))
            .withColumn("region", F.coalesce("_region_name", regions))
            .drop("_state_code", "_state_name", "_region_code", "_region_name"))


def valid_lines(raw: DataFrame) -> DataFrame:
    """Raw lines passing every rule, with ``reading_date`` and ``usage_mw``.

    Each line is parsed once: ``inline`` turns date and usage into columns, and the
    filter reads those. Without it the optimizer would evaluate the parsing again
    inside the filter and run it before any spreading of the input.
    """
    parsed = F.struct(V.reading_date("dates").alias("reading_date"), V.usage_value("usage").alias("usage_mw"))
    return (raw.where(F.col("states").isNotNull() & F.col("regions").isNotNull()).select("*", F.inline(F.array(parsed)))
            .where(F.col("reading_date").isNotNull() & F.col("usage_mw").isNotNull()))


def clean_readings(raw: DataFrame, code_map: DataFrame,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Readings from raw lines: one row per valid line, repeats included.

    Columns: ``reading_date, state, region, usage_mw, latitude, longitude``
    plus any raw columns named in ``keep`` (for example ``site_id``,
    ``file_name`` or ``received_at``).
    """
    lines = expand_codes(valid_lines(raw), code_map)
    return lines.select(
        "reading_date", "state", "region", "usage_mw",
        V.coordinate("latitude").alias("latitude"),
        V.coordinate("longitude").alias("longitude"),
        *keep)


def rule_counts_by(raw: DataFrame, *keys: str) -> DataFrame:
    """Lines and failing lines per rule, grouped by ``keys`` (none: one row)."""
    flags = V.rule_flags()
    any_bad = None
    for flag in flags.values():
        any_bad = flag if any_bad is None else (any_bad | flag)
    aggs = [F.count(F.lit(1)).alias("lines")]
    aggs += [F.count_if(flags[name]).alias(f"{name}_lines") for name in V.RULES]
    aggs.append(F.count_if(~any_bad).alias("valid_lines"))
    grouped = raw.groupBy(*keys) if keys else raw.groupBy()
    return grouped.agg(*aggs)


def quarantine_lines(raw: DataFrame) -> DataFrame:
    """Every raw line failing at least one rule, unchanged, with the names of
    the rules it fails in ascending order."""
    return raw.where(~V.is_valid()).select(*raw.columns, V.failed_rules().alias("failed_rules"))


def reread_lines(quarantine: DataFrame) -> DataFrame:
    """Quarantined lines with date and usage in plain form, where another form was used.

    ``repaired`` names the columns that failed before. Whether a line is valid now is
    for the usual rules to say.
    """
    flags = V.rule_flags()
    repaired = F.array_compact(F.array(F.when(flags["bad_date"], "dates"), F.when(flags["bad_usage"], "usage")))
    return quarantine.withColumns({"repaired": repaired, "dates": V.plain_date(), "usage": V.plain_usage()})


def assign_ids(df: DataFrame, order: tuple[str, ...] = ID_ORDER, start: int = 0,
               id_col: str = "id") -> DataFrame:
    """Number rows ``start+1 .. start+N`` by ``order`` ascending, nulls first.

    Fully equal rows take consecutive ids in any order. The sort is range
    partitioned, so no task holds more than its range; the checkpoint pins
    each row's partition and position so the per-partition counts and the
    numbering agree even if executors are lost and stages rerun.
    """
    checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*[F.col(c).asc_nulls_first() for c in order])
    tagged = ordered.select("*", F.spark_partition_id().alias("_part"),
                            F.monotonically_increasing_id().alias("_pos")).checkpoint(eager=True)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"),
                                        F.min("_pos").alias("_first"))
    # One row per partition: a bounded frame, safe to order in one task and
    # to broadcast.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", "_first",
                           F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    numbered = tagged.join(F.broadcast(offsets), "_part")
    ident = (F.lit(start) + F.col("_before") + (F.col("_pos") - F.col("_first")) + 1).cast("bigint")
    return numbered.select(ident.alias(id_col), *df.columns)


def stored_readings(readings: DataFrame, start: int = 0) -> DataFrame:
    """Readings in the stored layout: ids from ``start + 1`` on, the reading columns and the year."""
    with_ids = assign_ids(readings.select(*READING_COLUMNS), start=start)
    return with_ids.select(*[F.col(c) for c in ("id",) + READING_COLUMNS],
                           F.year("reading_date").alias("reading_year"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements that restate what the operators compute, used by the tests
# as an independent check. They run over views named after the landed tables.

READINGS_SQL = r"""
WITH _codes AS (
    SELECT code, kind, min(full_name) AS full_name FROM code_map GROUP BY code, kind
), _lines AS (
    SELECT *,
        CASE WHEN regexp_full_match(dates, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
             THEN CAST(try_strptime(dates, '%d/%m/%Y') AS DATE) END AS reading_date,
        CASE WHEN regexp_full_match(trim(usage, ' '), '-?[0-9]+(\.[0-9]+)?')
             THEN CAST(trim(usage, ' ') AS DECIMAL(38,9)) END AS usage_dec
    FROM usage_raw
), readings AS (
    SELECT l.reading_date,
           coalesce(s.full_name, l.states) AS state,
           coalesce(g.full_name, l.regions) AS region,
           CAST(trim(l.usage, ' ') AS DOUBLE) AS usage_mw,
           l.usage_dec,
           CAST(l.usage_dec * 1000000000 AS HUGEINT) AS usage_nano,
           TRY_CAST(l.latitude AS DOUBLE) AS latitude,
           TRY_CAST(l.longitude AS DOUBLE) AS longitude,
           l.site_id, l.file_name, l.received_at
    FROM _lines l
    LEFT JOIN _codes s ON s.kind = 'state' AND s.code = l.states
    LEFT JOIN _codes g ON g.kind = 'region' AND g.code = l.regions
    WHERE l.reading_date IS NOT NULL AND l.usage_dec IS NOT NULL
      AND l.states IS NOT NULL AND l.regions IS NOT NULL
)
"""


def sql_rounded_mean(nano_sum: str, count: str, digits: int) -> str:
    """DuckDB text: mean of nano-unit integers rounded half away from zero,
    computed in exact integer arithmetic."""
    scale = 10 ** digits
    return (f"(sign({nano_sum}) * ((2 * abs({nano_sum}) * {scale} + {count} * 1000000000)"
            f" // (2 * {count} * 1000000000)))::DOUBLE / {scale}")
