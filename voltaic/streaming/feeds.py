"""Structured Streaming over landed raw lines.

The source is a folder of landed Parquet files read as a file stream. A
micro-batch takes all files that have landed, so a delivery spread over several
of them is committed whole; ``max_files`` bounds it where each delivery is one
file. Progress lives in the checkpoint folder, so a restarted query resumes after
the last committed micro-batch.

Deliveries can land again, for instance when a folder is rewritten. Each stream
keeps a record of the lines it took from each delivery and leaves them out when
they come again; a line counts as often as the fullest landing holds it.

Sinks are ``foreachBatch`` writers. Every attempt at a micro-batch writes all its
tables to folders of its own, and one marker then names the attempt that counts:
a micro-batch commits whole, and what a stopped attempt left behind is never
read. A table either is the union of its committed folders, or is kept merged by
site and day: then a micro-batch rewrites only the groups of site-days it touches,
and readers find each group in the folder that holds it last.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltaic.functions import expressions as E
from voltaic.operators import cleaning
from voltaic.operators.sites import latest_site_readings
from voltaic.sources import store
from voltaic.sources.tables import RAW_SCHEMA

COMMITS = "commits"
# Site-days are kept in groups of one month and one of this many parts of the sites.
SITE_PARTS = 16
GROUPS_FILE = "_groups"
DELIVERY_SCHEMA = T.StructType([T.StructField("file_name", T.StringType())])
TAKEN_SCHEMA = T.StructType([*DELIVERY_SCHEMA, T.StructField("line", T.LongType())])


def raw_line_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet",
                    max_files: int | None = None) -> DataFrame:
    """Raw lines of the Parquet files landing in ``source_dir``, oldest first."""
    reader = spark.readStream.schema(RAW_SCHEMA).option("pathGlobFilter", file_glob).option("latestFirst", False)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir)


def _committed(spark: SparkSession, root: str) -> dict[int, str]:
    """The attempt that counts for each finished micro-batch."""
    return {int(name.split(".")[0]): name for name in store.list_children(spark, f"{root}/{COMMITS}")}


def write_batch(tables: dict[str, DataFrame], root: str, batch_id: int,
                merged: dict[str, DataFrame] | None = None) -> None:
    """Write one micro-batch's tables so that it counts exactly once.

    ``tables`` are added to; of ``merged`` ones, the given groups of site-days are
    replaced (see ``merge_site_days``). A micro-batch that is replayed after its
    marker was set adds nothing; one that stopped before is written anew.
    """
    spark = next(iter(tables.values())).sparkSession
    if batch_id in _committed(spark, root):
        return
    attempt = f"{batch_id:010d}.{uuid.uuid4().hex}"
    for name, frame in tables.items():
        frame.write.parquet(f"{root}/{name}/{attempt}")
    for name, frame in (merged or {}).items():
        folder = f"{root}/{name}/{attempt}"
        frame.repartition("group").write.partitionBy("group").parquet(folder)
        written = {child: f"{folder}/{child}" for child in store.list_children(spark, folder) if child.startswith("group=")}
        store.write_text(spark, f"{folder}/{GROUPS_FILE}", json.dumps(_groups(spark, root, name, batch_id) | written))
    store.touch(spark, f"{root}/{COMMITS}/{attempt}")


def _groups(spark: SparkSession, root: str, table: str, below: int | None = None) -> dict[str, str]:
    """The folder that holds each group of a merged table."""
    done = {batch: attempt for batch, attempt in _committed(spark, root).items() if below is None or batch < below}
    if not done:
        return {}
    return json.loads(store.read_text(spark, f"{root}/{table}/{done[max(done)]}/{GROUPS_FILE}"))


def _read_folders(spark: SparkSession, folders: list[str], schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def merge_site_days(new: DataFrame, root: str, table: str, batch_id: int,
                    merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """All rows of the groups that ``new`` touches, old and new ones merged.

    ``merge`` reduces rows to one a site and day, whatever their order.
    """
    group = F.concat_ws("-", E.year_month("reading_date"), F.pmod(F.xxhash64("site_id"), F.lit(SITE_PARTS)))
    touched = [f"group={row[0]}" for row in new.select(group).distinct().collect()]
    groups = _groups(new.sparkSession, root, table, batch_id)
    old = _read_folders(new.sparkSession, [groups[name] for name in touched if name in groups], new.schema)
    return merge(old.unionByName(new)).withColumn("group", group)


def read_site_days(spark: SparkSession, root: str, table: str, schema: T.StructType) -> DataFrame:
    """A merged table as it stands."""
    return _read_folders(spark, list(_groups(spark, root, table).values()), schema)


def new_lines(batch: DataFrame, root: str, batch_id: int) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The lines of a micro-batch that were not taken in before, and the record to write with them."""
    def record(lines: DataFrame) -> dict[str, DataFrame]:
        return {"deliveries": lines.select("file_name").distinct(), "taken": lines.select("file_name", "line")}

    spark = batch.sparkSession
    lines = batch.withColumn("line", F.xxhash64(*batch.columns))
    names = read_batches(spark, root, "deliveries", DELIVERY_SCHEMA, below=batch_id)
    again = names.distinct().join(batch.select("file_name").distinct(), "file_name", "left_semi")
    if not any(done < batch_id for done in _committed(spark, root)) or again.isEmpty():
        return batch, record(lines)
    held = (read_batches(spark, root, "taken", TAKEN_SCHEMA, below=batch_id).join(again, "file_name", "left_semi")
            .groupBy("file_name", "line").agg(F.count("*").alias("held")))
    copy = F.row_number().over(Window.partitionBy("file_name", "line").orderBy("line"))
    more = (lines.join(again, "file_name", "left_semi").withColumn("copy", copy).join(held, ["file_name", "line"], "left")
            .where(F.col("copy") > F.coalesce("held", F.lit(0))).select(*lines.columns))
    lines = lines.join(again, "file_name", "left_anti").unionByName(more)
    return lines.select(*batch.columns), record(lines)


def read_batches(spark: SparkSession, root: str, table: str, schema: T.StructType,
                 below: int | None = None) -> DataFrame:
    """Union of a table's committed micro-batches (those below ``below`` if given)."""
    paths = [f"{root}/{table}/{attempt}" for batch, attempt in sorted(_committed(spark, root).items())
             if below is None or batch < below]
    return _read_folders(spark, paths, schema)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


# ---------------------------------------------------------------- incremental load

LOADED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("reading_date", T.DateType()),
    T.StructField("state", T.StringType()), T.StructField("region", T.StringType()),
    T.StructField("usage_mw", T.DoubleType()), T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType())])


def incremental_load(stream: DataFrame, code_map: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Append each micro-batch's valid lines (with their file) to
    ``out_dir/readings`` and its invalid lines to ``out_dir/quarantine``."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        lines, record = new_lines(batch, out_dir, batch_id)
        valid = cleaning.clean_readings(lines, code_map, keep=("file_name",))
        write_batch({"readings": valid.select(*LOADED_SCHEMA.fieldNames()),
                     "quarantine": cleaning.quarantine_lines(lines)} | record, out_dir, batch_id)
    _run(stream.writeStream.foreachBatch(sink), checkpoint)


def loaded_readings(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, out_dir, "readings", LOADED_SCHEMA)


# ---------------------------------------------------------------- upsert

VERSION_SCHEMA = T.StructType([
    T.StructField("site_id", T.LongType()), T.StructField("reading_date", T.DateType()),
    T.StructField("state", T.StringType()), T.StructField("region", T.StringType()),
    T.StructField("usage_mw", T.DoubleType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("file_name", T.StringType())])


def upsert_latest(stream: DataFrame, code_map: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Merge each micro-batch into the current value per site and day.

    ``out_dir/current`` always holds one row a site and day. The choice between old
    and new is associative, so an earlier file can never replace a later value, and
    the outcome does not depend on merge order. Lines without a site id go to
    ``out_dir/quarantine``.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        taken, record = new_lines(batch, out_dir, batch_id)
        lines = cleaning.clean_readings(taken, code_map, keep=("site_id", "received_at", "file_name"))
        new = lines.where(F.col("site_id").isNotNull()).select(*VERSION_SCHEMA.fieldNames())
        write_batch({"quarantine": taken.where(F.col("site_id").isNull())} | record, out_dir, batch_id,
                    {"current": merge_site_days(new, out_dir, "current", batch_id, latest_site_readings)})
    _run(stream.writeStream.foreachBatch(sink), checkpoint)


def current_site_values(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_site_days(spark, out_dir, "current", VERSION_SCHEMA)


# ---------------------------------------------------------------- monthly totals

MONTH_STATE_SCHEMA = T.StructType([
    T.StructField("m", T.DateType()), T.StructField("state", T.StringType()),
    T.StructField("s", T.DecimalType(38, 9)), T.StructField("n", T.LongType())])


def monthly_totals_stream(stream: DataFrame, code_map: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Running national totals per month.

    Each micro-batch adds exact sums and counts per month and state, so a late
    line updates the month it belongs to, however late it is.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        lines, record = new_lines(batch, out_dir, batch_id)
        partial = (cleaning.clean_readings(lines, code_map)
                   .groupBy(E.month_start("reading_date").alias("m"), "state")
                   .agg(E.exact_sum("usage_mw").alias("s"), F.count(F.lit(1)).alias("n")))
        write_batch({"month_state": partial} | record, out_dir, batch_id)
    _run(stream.writeStream.foreachBatch(sink), checkpoint)


def monthly_totals_table(spark: SparkSession, out_dir: str) -> DataFrame:
    partials = read_batches(spark, out_dir, "month_state", MONTH_STATE_SCHEMA)
    return (partials.groupBy("m", "state").agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
            .groupBy("m").agg(F.sum("s").alias("s"), F.sum("n").alias("readings"),
                              F.count(F.lit(1)).alias("states"))
            .select(E.year_month("m").alias("year_month"), E.to_double("s").alias("total_mw"),
                    "readings", "states"))


# ---------------------------------------------------------------- state-day totals

PARTIAL_SCHEMA = T.StructType([
    T.StructField("state", T.StringType()), T.StructField("reading_date", T.DateType()),
    T.StructField("accepted", T.LongType()), T.StructField("s", T.DecimalType(38, 9)),
    T.StructField("dropped_late", T.LongType())])


def state_day_totals_stream(stream: DataFrame, code_map: DataFrame, out_dir: str, checkpoint: str,
                            max_lag_days: int = 30) -> None:
    """Daily state totals accepting lines up to ``max_lag_days`` late.

    Lateness is a property of each line (UTC arrival day minus reading day),
    so the outcome does not depend on how files arriving together are
    ordered. Each micro-batch appends additive partial counts and sums per
    state and day, and copies its too-late lines to ``out_dir/late``. Its lines
    are parsed once for both; only too-late ones keep more than the totals need.
    """
    kept = ("region", "latitude", "longitude", "received_at", "file_name", "site_id")

    def sink(batch: DataFrame, batch_id: int) -> None:
        taken, record = new_lines(batch, out_dir, batch_id)
        lines = cleaning.clean_readings(taken, code_map, keep=("received_at", "file_name", "site_id"))
        late = F.datediff(E.utc_date("received_at"), F.col("reading_date")) > max_lag_days
        flagged = store.stored(lines.select("reading_date", "state", "usage_mw", late.alias("_late"),
                                            *[F.when(late, F.col(name)).alias(name) for name in kept]), "dated_lines")
        partial = (flagged.groupBy("state", "reading_date")
                   .agg(F.count_if(~F.col("_late")).alias("accepted"),
                        F.sum(F.when(~F.col("_late"), E.exact("usage_mw"))).alias("s"),
                        F.count_if(F.col("_late")).alias("dropped_late")))
        write_batch({"partials": partial, "late": flagged.where(F.col("_late")).select(*lines.columns)} | record, out_dir, batch_id)
    _run(stream.writeStream.foreachBatch(sink), checkpoint)


def state_day_totals_table(spark: SparkSession, out_dir: str) -> DataFrame:
    partials = read_batches(spark, out_dir, "partials", PARTIAL_SCHEMA)
    return (partials.groupBy("state", "reading_date")
            .agg(F.sum("accepted").alias("accepted"), F.sum("s").alias("s"),
                 F.sum("dropped_late").alias("dropped_late"))
            .select("state", "reading_date", "accepted", E.to_double("s").alias("total_mw"),
                    "dropped_late"))


# ---------------------------------------------------------------- zero-usage alerts

ALERT_SCHEMA = T.StructType([
    T.StructField("site_id", T.LongType()), T.StructField("reading_date", T.DateType()),
    T.StructField("state", T.StringType()), T.StructField("alert_at", T.TimestampType()),
    T.StructField("lines", T.LongType())])


def _first_zeros(rows: DataFrame) -> DataFrame:
    """One alert a site and day: its earliest line, the smallest state on ties, and all lines added up."""
    return (rows.groupBy("site_id", "reading_date")
            .agg(F.min(F.struct("alert_at", "state")).alias("first"), F.sum("lines").alias("lines"))
            .select("site_id", "reading_date", "first.state", "first.alert_at", "lines"))


def zero_usage_alerts_stream(stream: DataFrame, code_map: DataFrame, out_dir: str, checkpoint: str) -> None:
    """One alert per site and day with a zero reading.

    ``out_dir/alerts`` is kept merged, so an alert moves to its earliest line even if
    files land out of order. ``out_dir/raised`` lists the alerts that each micro-batch
    raised first, for whoever is to be told; none is raised again.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        taken, record = new_lines(batch, out_dir, batch_id)
        lines = cleaning.clean_readings(taken, code_map, keep=("site_id", "received_at"))
        zeros = _first_zeros(lines.where(F.col("site_id").isNotNull() & (F.col("usage_mw") == 0)).select(
            "site_id", "reading_date", "state", F.col("received_at").alias("alert_at"), F.lit(1).cast("long").alias("lines")))
        alerts = merge_site_days(zeros, out_dir, "alerts", batch_id, _first_zeros)
        # An alert whose lines all came with this micro-batch is new.
        raised = alerts.join(zeros, ["site_id", "reading_date", "lines"], "left_semi").drop("group")
        write_batch({"raised": raised} | record, out_dir, batch_id, {"alerts": alerts})
    _run(stream.writeStream.foreachBatch(sink), checkpoint)


def zero_usage_alerts_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """All alerts."""
    return read_site_days(spark, out_dir, "alerts", ALERT_SCHEMA)


# ---------------------------------------------------------------- reference SQL
# Each stream's final table equals a batch statement over all landed lines.

INCREMENTAL_LOAD_BY_FILE_SQL = cleaning.READINGS_SQL + """
SELECT file_name, reading_date, state, region, usage_mw, latitude, longitude FROM readings
"""

STREAMING_MONTHLY_TOTALS_SQL = cleaning.READINGS_SQL + """
SELECT strftime(reading_date, '%Y-%m') AS year_month, sum(usage_dec)::DOUBLE AS total_mw,
       count(*) AS readings, count(DISTINCT state) AS states
FROM readings GROUP BY 1
"""

STREAMING_STATE_DAY_TOTALS_SQL = cleaning.READINGS_SQL + """
, l AS (SELECT *, (CAST(timezone('UTC', received_at) AS DATE) - reading_date) > 30 AS late FROM readings)
SELECT state, reading_date, count(*) FILTER (WHERE NOT late) AS accepted,
       (sum(usage_dec) FILTER (WHERE NOT late))::DOUBLE AS total_mw,
       count(*) FILTER (WHERE late) AS dropped_late
FROM l GROUP BY 1, 2
"""

STREAMING_ZERO_USAGE_ALERTS_SQL = cleaning.READINGS_SQL + """
, z AS (SELECT * FROM readings WHERE site_id IS NOT NULL AND usage_mw = 0),
g AS (SELECT site_id, reading_date, min(received_at) AS alert_at, count(*) AS lines FROM z GROUP BY 1, 2)
SELECT g.site_id, g.reading_date,
       (SELECT min(state) FROM z WHERE z.site_id = g.site_id AND z.reading_date = g.reading_date
                                   AND z.received_at = g.alert_at) AS state,
       g.alert_at, g.lines
FROM g
"""
