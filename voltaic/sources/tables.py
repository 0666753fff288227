"""Readers for the landed tables.

Columns are always taken by name, so extra columns in a delivery are ignored
and a missing one fails at analysis time with a clear error. Only the columns a
query needs survive Catalyst's column pruning down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltaic.session import checkpoint_dir
from voltaic.sources.store import stored

RAW_COLUMNS = ("file_name", "received_at", "site_id", "states", "regions",
               "latitude", "longitude", "dates", "usage")

RAW_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("states", T.StringType()),
    T.StructField("regions", T.StringType()),
    T.StructField("latitude", T.StringType()),
    T.StructField("longitude", T.StringType()),
    T.StructField("dates", T.StringType()),
    T.StructField("usage", T.StringType()),
])

# Column names of a header CSV export and the raw columns they feed.
CSV_COLUMNS = {"States": "states", "Regions": "regions", "latitude": "latitude",
               "longitude": "longitude", "Dates": "dates", "Usage": "usage"}

# Rows of a partition after ``gather``.
GATHERED_ROWS = 500_000

# Spellings of a missing value in CSV exports.
MISSING_TEXT = ("NA", "N/A", "n/a", "#N/A", "#NA", "#N/A N/A", "<NA>", "NaN", "nan", "-NaN", "-nan",
                "NULL", "null", "None", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when its splits would leave half of them idle.

    A Parquet file splits only at row-group boundaries, so a small delivery
    can arrive as two or three splits and leave most cores idle during the
    text parsing that follows. Such inputs are dealt by row number to the
    default parallelism, for which no task has to hold or sort its split; a
    larger input is returned unchanged and never shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() <= cores:
        return df.withColumn("_row", F.monotonically_increasing_id()).repartition(cores, "_row").drop("_row")
    return df


def gather(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Bring rows with equal ``keys`` together, in partitions of about ``GATHERED_ROWS``.

    ``rows`` is the number of rows, or somewhat more. Grouping by these keys, or by
    more, then needs no further shuffle, and what a task holds does not grow with the
    table. This suits keys that hardly repeat: counting them before the shuffle would
    fill each task's memory and save nothing.
    """
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, rows // GATHERED_ROWS + 1), *keys)


def read_usage_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed raw reading lines, the nine raw columns by name."""
    return read_table(spark, data_dir, "usage_raw").select(*RAW_COLUMNS)


def read_code_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "code_map").select("code", "kind", "full_name")


def read_site_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "site_registry").select(
        "site_id", "site_name", "state", "region", "gateway", "latitude",
        "longitude", "capacity_mw", "commissioned_on")


def read_delivery_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "delivery_manifest").select(
        "file_name", "gateway", "received_at", "declared_rows")


def read_raw_csv(spark: SparkSession, path: str, max_columns: int = 100) -> DataFrame:
    """Read one header CSV file, or a folder of them, as raw lines.

    Columns bind by the header of each file, so files may order them
    differently; others are ignored. Every field is text as sent, but an empty
    one or a spelling of ``MISSING_TEXT`` is null. ``file_name`` is the source
    file and ``received_at`` its modification time. A missing path raises, and so
    does a file that lacks a column among its first ``max_columns``. A repeated header line is no reading and is left out.
    """
    fields = [f"c{i}" for i in range(max_columns)]
    width = F.greatest(*[F.when(F.col(c).isNotNull(), i + 1).otherwise(0) for i, c in enumerate(fields)])
    # Parsing is the dear part, so the lines are parsed once and stored without the columns that they lack.
    lines = (spark.read.schema(", ".join(f"{c} string" for c in fields))
             .options(header=False, multiLine=True, quote='"', escape='"').csv(path)
             .select(F.col("_metadata.file_path").alias("file_name"),
                     F.col("_metadata.file_modification_time").alias("received_at"),
                     F.slice(F.array(*fields), 1, width).alias("fields"), F.monotonically_increasing_id().alias("line")))
    lines = stored(lines, "csv_lines")
    # One task reads a file from its start, so its first line has the least number.
    checkpoint_dir(spark)
    first = lines.groupBy("file_name").agg(F.min("line").alias("line"))
    headers = lines.join(first, ["file_name", "line"]).select("file_name", F.col("fields").alias("header")).checkpoint()
    needed = F.array(*map(F.lit, CSV_COLUMNS))
    lacking = headers.select("file_name", F.array_except(needed, "header").alias("missing")).where("size(missing) > 0")
    for file_name, missing in lacking.take(1):
        raise ValueError(f"{file_name} lacks columns {missing}")

    def field(name: str):
        text = F.get("fields", (F.array_position("header", name) - 1).cast("int"))
        return F.when(~text.isin("", *MISSING_TEXT), text)

    return (lines.join(headers, "file_name").where(F.col("fields") != F.col("header"))
            .select("file_name", "received_at", F.lit(None).cast("bigint").alias("site_id"),
                    *[field(src).alias(dst) for src, dst in CSV_COLUMNS.items()])
            .select(*RAW_COLUMNS))
