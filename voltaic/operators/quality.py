"""Audits of the landed feed: validity per file and gateway, repeats, lateness,
manifest reconciliation and code coverage.

Raw lines are first reduced to one row per delivered file (or per file and
lag) with partial aggregation, and only those per-file rows are joined to the
manifest, so the join input shrinks from lines to files before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltaic.functions import expressions as E
from voltaic.functions import validation as V
from voltaic.operators.cleaning import rule_counts_by
from voltaic.operators.sites import SITE_LINES_SQL
from voltaic.sources.tables import RAW_COLUMNS, gather

# Largest number of marks that ``perhaps_repeated`` looks rows up in; 16 MB.
MOST_MARKS = 1 << 27


def validate_raw_readings(raw: DataFrame) -> DataFrame:
    """Per delivered file: lines, lines failing each rule and valid lines."""
    counts = rule_counts_by(raw, "file_name")
    return counts.select("file_name", "lines", "bad_date_lines", "bad_usage_lines",
                         "missing_state_lines", "missing_region_lines", "valid_lines")


def rule_failures(raw: DataFrame) -> DataFrame:
    """One row per rule with the number of lines failing it (always four)."""
    counts = rule_counts_by(raw)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col(f"{name}_lines").alias("failing_lines"))
        for name in ("bad_date", "bad_usage", "missing_state", "missing_region")]))
    return counts.select(stacked.alias("r")).select("r.rule", "r.failing_lines")


def perhaps_repeated(rows: DataFrame, most_marks: int = MOST_MARKS) -> DataFrame:
    """The rows that have an equal one (nulls equal), and some that have none.

    Only the rows' hashes are shuffled. Each hash found more than once sets one mark, and
    a row whose mark is not set is surely single. Where there are more rows than
    marks, more single rows pass, but none that is repeated is lost.
    """
    total = rows.count()
    marks = min(most_marks, max(64, 1 << total.bit_length()))
    row_hash = F.xxhash64(*rows.columns)
    repeated = gather(rows.select(row_hash.alias("hash")), total, "hash").groupBy("hash").agg(F.count("*").alias("n")).where("n > 1")
    # Marks are bits, 64 to a word.
    words = (repeated.select(F.pmod("hash", F.lit(marks)).alias("mark")).groupBy(F.shiftright("mark", 6).alias("id"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(mark % 64 as int)))").alias("word")))
    every = (rows.sparkSession.range(marks // 64).join(words, "id", "left")
             .agg(F.sort_array(F.collect_list(F.struct("id", F.coalesce("word", F.lit(0).cast("long")).alias("word")))).alias("words"))
             .select("words.word"))
    mark = F.pmod(row_hash, F.lit(marks))
    return rows.where(F.getbit(F.get(every.scalar(), F.shiftright(mark, 6).cast("int")), (mark % 64).cast("int")) == 1)


def duplicate_lines(raw: DataFrame) -> DataFrame:
    """Lines delivered more than once, identical in all nine columns (nulls
    equal), with the number of copies."""
    return (perhaps_repeated(raw.select(*RAW_COLUMNS)).groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def lag_days(received_at: str = "received_at", reading_date: str = "reading_date"):
    """Days from the reading day to the UTC arrival day."""
    return F.datediff(E.utc_date(received_at), F.col(reading_date))


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Lines with a valid date per reading month and lateness band."""
    dated = raw.select(V.reading_date("dates").alias("reading_date"), "received_at") \
        .where(F.col("reading_date").isNotNull())
    lag = lag_days()
    band = (F.when(lag <= 1, "<=1").when(lag <= 7, "2-7").when(lag <= 30, "8-30").otherwise(">30"))
    return (dated.groupBy(E.month_start("reading_date").alias("_m"), band.alias("lag_band"))
            .agg(F.count(F.lit(1)).alias("lines"))
            .select(E.year_month("_m").alias("year_month"), "lag_band", "lines"))


def manifest_reconciliation(raw: DataFrame, manifest: DataFrame) -> DataFrame:
    """Declared against landed line counts for every file in either table."""
    landed = raw.groupBy("file_name").agg(F.count(F.lit(1)).alias("landed"))
    declared = manifest.groupBy("file_name").agg(F.max("declared_rows").alias("declared_rows"))
    joined = declared.join(landed, "file_name", "full_outer")
    landed_lines = F.coalesce(F.col("landed"), F.lit(0)).cast("bigint")
    status = (F.when(F.col("declared_rows").isNull(), "unlisted")
              .when(landed_lines == F.col("declared_rows"), "ok")
              .when(landed_lines < F.col("declared_rows"), "short")
              .otherwise("extra"))
    return joined.select("file_name", "declared_rows", landed_lines.alias("landed_lines"),
                         status.alias("status"))


def code_mapping_coverage(raw: DataFrame, code_map: DataFrame) -> DataFrame:
    """Every raw state and region value, what it maps to and its line count."""
    values = raw.select(F.explode(F.array(
        F.struct(F.lit("state").alias("kind"), F.col("states").alias("raw_value")),
        F.struct(F.lit("region").alias("kind"), F.col("regions").alias("raw_value")))).alias("v"))
    counts = values.groupBy("v.kind", "v.raw_value").agg(F.count(F.lit(1)).alias("lines"))
    codes = code_map.groupBy("kind", "code").agg(F.min("full_name").alias("mapped_to"))
    joined = counts.join(codes, (counts.kind == codes.kind) & (counts.raw_value == codes.code), "left")
    return joined.select(counts.kind, counts.raw_value, codes.mapped_to, counts.lines)


def _file_gateways(manifest: DataFrame) -> DataFrame:
    return manifest.groupBy("file_name").agg(F.min("gateway").alias("gateway"))


def file_line_validity_by_gateway(raw: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per gateway and UTC arrival month: lines, invalid lines and their share."""
    per_file = (raw.groupBy("file_name", E.utc_year_month("received_at").alias("arrival_month"))
                .agg(F.count(F.lit(1)).alias("_lines"), F.count_if(~V.is_valid()).alias("_bad")))
    joined = per_file.join(_file_gateways(manifest), "file_name")
    return (joined.groupBy("gateway", "arrival_month")
            .agg(F.sum("_lines").alias("lines"), F.sum("_bad").alias("invalid_lines"))
            .withColumn("invalid_share", F.col("invalid_lines") / F.col("lines")))


def gateway_arrival_latency(raw: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per gateway: lines, exact median and 95th percentile lag, worst lag and
    the share of lines more than 30 days late.

    Percentiles come from a per-gateway histogram of lags (one row per
    gateway and distinct lag), so no task ever holds a gateway's lines.
    """
    dated = raw.select("file_name", "received_at", V.reading_date("dates").alias("reading_date")) \
        .where(F.col("reading_date").isNotNull())
    per_file = dated.groupBy("file_name", lag_days().alias("lag")).agg(F.count(F.lit(1)).alias("_n"))
    hist = (per_file.join(_file_gateways(manifest), "file_name")
            .groupBy("gateway", "lag").agg(F.sum("_n").alias("_n")))
    return lag_profile(hist, "gateway")


def site_arrival_latency(raw: DataFrame) -> DataFrame:
    """Per site: lines with a valid date, exact median and 95th percentile
    lag, worst lag and the share more than 30 days late, to find slow meters
    rather than slow gateways."""
    dated = raw.select("site_id", "received_at", V.reading_date("dates").alias("reading_date")) \
        .where(F.col("reading_date").isNotNull() & F.col("site_id").isNotNull())
    hist = dated.groupBy("site_id", lag_days().alias("lag")).agg(F.count(F.lit(1)).alias("_n"))
    return lag_profile(hist, "site_id")


def lag_profile(hist: DataFrame, key: str, late_after: int = 30) -> DataFrame:
    """Lag statistics per ``key`` from a histogram of ``(key, lag, _n)``.

    The histogram has one row per key and distinct lag, so the running count
    that locates each percentile never holds a key's lines in one task.
    """
    upto = Window.partitionBy(key).orderBy("lag").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy(key)
    ranked = hist.select(key, "lag", "_n", F.sum("_n").over(upto).alias("_cum"),
                         F.sum("_n").over(total).alias("_total"))
    return (ranked.groupBy(key)
            .agg(F.max("_total").alias("lines"),
                 F.min(F.when(2 * F.col("_cum") >= F.col("_total"), F.col("lag"))).cast("int").alias("median_lag_days"),
                 F.min(F.when(100 * F.col("_cum") >= 95 * F.col("_total"), F.col("lag"))).cast("int").alias("p95_lag_days"),
                 F.max("lag").cast("int").alias("max_lag_days"),
                 (F.sum(F.when(F.col("lag") > late_after, F.col("_n")).otherwise(0)) / F.max("_total"))
                 .alias("late_share")))


def load_quality(raw: DataFrame) -> DataFrame:
    """Per daily load (UTC day of arrival): lines, valid and quarantined lines,
    and copies beyond the first of lines equal in every column."""
    load = E.utc_date("received_at").alias("load_date")
    loads = raw.groupBy(load).agg(F.count("*").alias("lines"), F.count_if(V.is_valid()).alias("valid_lines"))
    copies = duplicate_lines(raw).groupBy(load).agg(F.sum(F.col("copies") - 1).alias("repeated_lines"))
    return (loads.withColumn("quarantined_lines", F.col("lines") - F.col("valid_lines"))
            .join(copies, "load_date", "left").fillna(0, ["repeated_lines"]))


def restated_by_load(lines: DataFrame, rows: int) -> DataFrame:
    """Per daily load, site lines whose usage differs from the value that held
    for their site and day after all earlier loads.

    ``rows`` is the number of lines, or somewhat more. They are shuffled once, by site and day.
    """
    site_days = gather(lines.select("site_id", "reading_date", "received_at", "usage_mw"), rows, "site_id", "reading_date")
    values = (site_days.withColumn("load_date", E.utc_date("received_at"))
              .groupBy("site_id", "reading_date", "load_date", "usage_mw")
              .agg(F.count("*").alias("n"), F.max("received_at").alias("at")))
    before = (Window.partitionBy("site_id", "reading_date").orderBy(F.unix_date("load_date"))
              .rangeBetween(Window.unboundedPreceding, -1))
    held = F.max(F.struct("at", "usage_mw")).over(before)["usage_mw"]
    return (values.withColumn("held", held).where(F.col("held") != F.col("usage_mw"))
            .groupBy("load_date").agg(F.sum("n").alias("restated_lines")))


def readings_data_quality_summary(raw: DataFrame, lines: DataFrame, since: dt.date | None = None) -> DataFrame:
    """One row per daily load, to follow the health of the feed: ``raw`` holds
    the landed lines, ``lines`` the clean ones with a site.

    With ``since``, only loads from that day on get a row. Of earlier lines, just
    those of the site-days that these loads touch are looked at.
    """
    rows = lines.count()
    if since is not None:
        recent = F.col("received_at") >= F.lit(dt.datetime.combine(since, dt.time(), dt.timezone.utc))
        touched = lines.where(recent).select("site_id", "reading_date").distinct()
        raw, lines = raw.where(recent), lines.join(touched, ["site_id", "reading_date"], "left_semi")
    return load_quality(raw).join(restated_by_load(lines, rows), "load_date", "left").fillna(0, ["restated_lines"])


def first_changed_load(raw: DataFrame, summary: DataFrame) -> dt.date | None:
    """The earliest load that ``summary`` lacks or knows with another number of lines."""
    landed = raw.groupBy(E.utc_date("received_at").alias("load_date")).agg(F.count("*").alias("landed"))
    known = summary.select("load_date", "lines")
    return (landed.join(known, "load_date", "full").where(~F.col("landed").eqNullSafe(F.col("lines")))
            .agg(F.min("load_date")).first()[0])


# ---------------------------------------------------------------- reference SQL

_RAW_FLAGS_SQL = r"""
WITH f AS (
    SELECT *,
        (dates IS NULL OR NOT regexp_full_match(dates, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         OR try_strptime(dates, '%d/%m/%Y') IS NULL) AS bad_date,
        (usage IS NULL OR NOT regexp_full_match(trim(usage, ' '), '-?[0-9]+(\.[0-9]+)?')) AS bad_usage,
        states IS NULL AS missing_state, regions IS NULL AS missing_region
    FROM usage_raw
)
"""

VALIDATE_RAW_READINGS_SQL = _RAW_FLAGS_SQL + """
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE bad_date) AS bad_date_lines,
       count(*) FILTER (WHERE bad_usage) AS bad_usage_lines,
       count(*) FILTER (WHERE missing_state) AS missing_state_lines,
       count(*) FILTER (WHERE missing_region) AS missing_region_lines,
       count(*) FILTER (WHERE NOT (bad_date OR bad_usage OR missing_state OR missing_region)) AS valid_lines
FROM f GROUP BY file_name
"""

DUPLICATE_LINES_SQL = """
SELECT file_name, received_at, site_id, states, regions, latitude, longitude, dates, usage, count(*) AS copies
FROM usage_raw GROUP BY ALL HAVING count(*) >= 2
"""

LATE_ARRIVALS_SQL = r"""
WITH d AS (
    SELECT CAST(try_strptime(dates, '%d/%m/%Y') AS DATE) AS rd, CAST(timezone('UTC', received_at) AS DATE) AS ad
    FROM usage_raw WHERE regexp_full_match(dates, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
)
SELECT strftime(rd, '%Y-%m') AS year_month,
       CASE WHEN ad - rd <= 1 THEN '<=1' WHEN ad - rd <= 7 THEN '2-7' WHEN ad - rd <= 30 THEN '8-30' ELSE '>30' END
           AS lag_band,
       count(*) AS lines
FROM d WHERE rd IS NOT NULL GROUP BY 1, 2
"""

MANIFEST_RECONCILIATION_SQL = """
WITH l AS (SELECT file_name, count(*) AS n FROM usage_raw GROUP BY 1)
SELECT coalesce(m.file_name, l.file_name) AS file_name, m.declared_rows, coalesce(l.n, 0) AS landed_lines,
       CASE WHEN m.file_name IS NULL THEN 'unlisted' WHEN coalesce(l.n, 0) = m.declared_rows THEN 'ok'
            WHEN coalesce(l.n, 0) < m.declared_rows THEN 'short' ELSE 'extra' END AS status
FROM delivery_manifest m FULL OUTER JOIN l ON m.file_name = l.file_name
"""

CODE_MAPPING_COVERAGE_SQL = """
WITH v AS (SELECT 'state' AS kind, states AS raw_value FROM usage_raw
           UNION ALL SELECT 'region', regions FROM usage_raw),
c AS (SELECT kind, raw_value, count(*) AS lines FROM v GROUP BY 1, 2)
SELECT c.kind, c.raw_value, m.full_name AS mapped_to, c.lines
FROM c LEFT JOIN code_map m ON m.kind = c.kind AND m.code = c.raw_value
"""

FILE_LINE_VALIDITY_BY_GATEWAY_SQL = _RAW_FLAGS_SQL + """
SELECT m.gateway, strftime(timezone('UTC', f.received_at), '%Y-%m') AS arrival_month, count(*) AS lines,
       count(*) FILTER (WHERE bad_date OR bad_usage OR missing_state OR missing_region) AS invalid_lines,
       (count(*) FILTER (WHERE bad_date OR bad_usage OR missing_state OR missing_region))::DOUBLE / count(*)
           AS invalid_share
FROM f JOIN delivery_manifest m ON m.file_name = f.file_name GROUP BY 1, 2
"""

GATEWAY_ARRIVAL_LATENCY_SQL = r"""
WITH d AS (
    SELECT m.gateway, CAST(timezone('UTC', r.received_at) AS DATE) - CAST(try_strptime(r.dates, '%d/%m/%Y') AS DATE)
               AS lag
    FROM usage_raw r JOIN delivery_manifest m ON m.file_name = r.file_name
    WHERE regexp_full_match(r.dates, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(r.dates, '%d/%m/%Y') IS NOT NULL
), h AS (
    SELECT gateway, lag, count(*) AS n FROM d GROUP BY 1, 2
), c AS (
    SELECT *, sum(n) OVER (PARTITION BY gateway ORDER BY lag) AS cum, sum(n) OVER (PARTITION BY gateway) AS total
    FROM h
)
SELECT gateway, max(total)::BIGINT AS lines,
       CAST(min(lag) FILTER (WHERE 2 * cum >= total) AS INTEGER) AS median_lag_days,
       CAST(min(lag) FILTER (WHERE 100 * cum >= 95 * total) AS INTEGER) AS p95_lag_days,
       CAST(max(lag) AS INTEGER) AS max_lag_days,
       coalesce(sum(n) FILTER (WHERE lag > 30), 0)::DOUBLE / max(total) AS late_share
FROM c GROUP BY gateway
"""

SITE_ARRIVAL_LATENCY_SQL = r"""
WITH d AS (
    SELECT site_id, CAST(timezone('UTC', received_at) AS DATE) - CAST(try_strptime(dates, '%d/%m/%Y') AS DATE) AS lag
    FROM usage_raw
    WHERE site_id IS NOT NULL AND regexp_full_match(dates, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
      AND try_strptime(dates, '%d/%m/%Y') IS NOT NULL
), h AS (
    SELECT site_id, lag, count(*) AS n FROM d GROUP BY 1, 2
), c AS (
    SELECT *, sum(n) OVER (PARTITION BY site_id ORDER BY lag) AS cum, sum(n) OVER (PARTITION BY site_id) AS total
    FROM h
)
SELECT site_id, max(total)::BIGINT AS lines,
       CAST(min(lag) FILTER (WHERE 2 * cum >= total) AS INTEGER) AS median_lag_days,
       CAST(min(lag) FILTER (WHERE 100 * cum >= 95 * total) AS INTEGER) AS p95_lag_days,
       CAST(max(lag) AS INTEGER) AS max_lag_days,
       coalesce(sum(n) FILTER (WHERE lag > 30), 0)::DOUBLE / max(total) AS late_share
FROM c GROUP BY site_id
"""

READINGS_DATA_QUALITY_SUMMARY_SQL = SITE_LINES_SQL + r"""
, raw AS (SELECT CAST(timezone('UTC', received_at) AS DATE) AS load_date, usage_raw.*,
                 coalesce(regexp_full_match(dates, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(dates, '%d/%m/%Y') IS NOT NULL
                          AND regexp_full_match(trim(usage, ' '), '-?[0-9]+(\.[0-9]+)?') AND states IS NOT NULL
                          AND regions IS NOT NULL, false) AS ok FROM usage_raw),
c AS (SELECT *, count(*) AS n FROM raw GROUP BY ALL),
q AS (SELECT load_date, sum(n) AS lines, coalesce(sum(n) FILTER (WHERE ok), 0) AS valid_lines,
             coalesce(sum(n) FILTER (WHERE NOT ok), 0) AS quarantined_lines, sum(n - 1) AS repeated_lines FROM c GROUP BY 1),
d AS (SELECT site_id, reading_date, usage_mw, received_at, CAST(timezone('UTC', received_at) AS DATE) AS load_date FROM sl),
h AS (SELECT a.load_date, a.usage_mw, max({'at': b.received_at, 'v': b.usage_mw}).v AS held
      FROM (SELECT row_number() OVER () AS i, * FROM d) a
      JOIN d b ON b.site_id = a.site_id AND b.reading_date = a.reading_date AND b.load_date < a.load_date GROUP BY a.i, 1, 2)
SELECT q.*, (SELECT count(*) FROM h WHERE h.load_date = q.load_date AND h.held <> h.usage_mw) AS restated_lines FROM q
"""
