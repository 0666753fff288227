"""Clean readings materialized once per version of the landed input.

Cleaning parses and validates every raw line (regular expressions, calendar
checks, code lookups). Analyses run many times over the same delivery, so the
clean rows are written once to the store, keyed by a fingerprint of the input
files, and every analysis reads that typed table instead of re-cleaning text.

Layout: rows lie in the order in which they landed. The write is neither sorted nor
shuffled, so a task holds no more than one row group of its input split, however
many lines the split has. Lines land by day, so row groups still cover narrow date
ranges and date filters skip them through Parquet statistics. A changed input
gives a new fingerprint and a new table; a run that dies while writing leaves
no committed snapshot, and the next run writes a fresh one.
"""

from __future__ import annotations

import hashlib
import inspect
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltaic.functions import validation
from voltaic.operators import cleaning
from voltaic.session import store_root
from voltaic.sources import store
from voltaic.sources.tables import spread

SIDE_COLUMNS = ("site_id", "received_at", "file_name")

CLEAN_SCHEMA = T.StructType([
    T.StructField("reading_date", T.DateType()), T.StructField("state", T.StringType()),
    T.StructField("region", T.StringType()), T.StructField("usage_mw", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType()),
    T.StructField("site_id", T.LongType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("file_name", T.StringType())])


@cache
def rules_version() -> str:
    """Hash of the code that cleans a line, so that changed rules clean anew."""
    return hashlib.sha256("".join(map(inspect.getsource, (cleaning, validation))).encode()).hexdigest()


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Short hash of the cleaning rules and of every input file's path, length
    and modification time. Only file metadata is read; that of folders, which may
    hold very many files, is added up by Spark."""
    folders = [path for path in paths if store.is_folder(spark, path)]
    state = [(path, store.file_state(spark, path)) for path in paths if path not in folders]
    if folders:
        files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folders)
                 .select(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("file")))
        state.append((folders, tuple(files.agg(F.count("file"), F.sum("file")).first())))
    return hashlib.sha256(f"{state}|{rules_version()}".encode()).hexdigest()[:24]


def write_clean_readings(spark: SparkSession, raw: DataFrame, code_map: DataFrame, root: str) -> str:
    """Clean the raw lines and write them as a new snapshot under ``root``."""
    return store.write_table(spark, cleaning.clean_readings(spread(raw), code_map, keep=SIDE_COLUMNS), root)


def clean_readings_table(spark: SparkSession, raw_path: str, code_map_path: str,
                         inputs: Callable[[], tuple[DataFrame, DataFrame]]) -> DataFrame:
    """The clean readings of this input, written on first use and read after.

    ``inputs`` returns the raw lines and the code map; it is called only when
    the table has to be built. Columns: the reading columns, ``site_id``,
    ``received_at`` and ``file_name``.
    """
    key = input_fingerprint(spark, [raw_path, code_map_path])
    root = f"{store_root(spark)}/clean_readings/{key}"
    try:
        return store.read_table(spark, root, schema=CLEAN_SCHEMA)
    except FileNotFoundError:
        raw, code_map = inputs()
        return store.read_snapshot(spark, write_clean_readings(spark, raw, code_map, root),
                                   schema=CLEAN_SCHEMA)
