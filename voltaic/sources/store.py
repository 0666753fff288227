"""Snapshot store for the tables the jobs write.

Plain Parquet has no atomic replace, and an overwrite deletes the old files
before the new ones exist. A stored table is therefore a folder of snapshots:
every load writes a new ``_snap-<utc time>-<id>`` folder and, once every part
is written, an empty ``_COMMITTED`` marker inside it. Readers take the newest
committed snapshot, so a failed or running load never hides the previous table
and nothing is deleted. Snapshot names start with ``_`` so a plain
``spark.read.parquet(root)`` does not mix versions.

Listing and the marker go through the Hadoop FileSystem API, so the store works
on any file system the cluster mounts.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from voltaic.session import run_folder

MARKER = "_COMMITTED"
BASE = "_BASE"
PREFIX = "_snap-"


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _jvm_path(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _jvm_path(spark, path)
    return bool(fs.getFileStatus(hpath).isDirectory())


def file_state(spark: SparkSession, path: str) -> tuple[int, int]:
    """Length and modification time of one file."""
    fs, hpath = _jvm_path(spark, path)
    status = fs.getFileStatus(hpath)
    return status.getLen(), status.getModificationTime()


def touch(spark: SparkSession, path: str) -> None:
    fs, hpath = _jvm_path(spark, path)
    fs.create(hpath, False).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hpath = _jvm_path(spark, path)
    out = fs.create(hpath, False)
    out.write(bytearray(text, "utf-8"))
    out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _jvm_path(spark, path)
    source = fs.open(hpath)
    data = spark.sparkContext._jvm.org.apache.hadoop.io.IOUtils.readFullyToByteArray(source)
    source.close()
    return bytes(data).decode()


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _jvm_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def new_snapshot(root: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{root.rstrip('/')}/{PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"


def commit(spark: SparkSession, snapshot: str) -> None:
    touch(spark, f"{snapshot}/{MARKER}")


def latest_snapshot(spark: SparkSession, root: str) -> str:
    """Newest committed snapshot under ``root``; raises when there is none."""
    names = [n for n in list_children(spark, root) if n.startswith(PREFIX)]
    for name in reversed(names):
        candidate = f"{root.rstrip('/')}/{name}"
        if exists(spark, f"{candidate}/{MARKER}"):
            return candidate
    raise FileNotFoundError(f"no committed table under {root}")


def write_table(spark: SparkSession, df: DataFrame, root: str, partition_by: tuple[str, ...] = (),
                parts: dict[str, DataFrame] | None = None, base: str | None = None) -> str:
    """Write ``df`` (and optional named side tables) as one new snapshot.

    ``parts`` maps a sub-folder name to another frame written in the same
    snapshot, such as the quarantine written beside the readings. The snapshot
    becomes visible only after all of them are written. With ``base``, another
    snapshot, ``df`` is added to that one's rows, which are not written again.
    """
    snapshot = new_snapshot(root)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{snapshot}/data")
    for name, frame in (parts or {}).items():
        frame.write.mode("errorifexists").parquet(f"{snapshot}/{name}")
    if base:
        write_text(spark, f"{snapshot}/{BASE}", base)
    commit(spark, snapshot)
    return snapshot


def read_table(spark: SparkSession, root: str, part: str = "data", schema=None) -> DataFrame:
    """Read the newest committed snapshot of a stored table.

    A known ``schema`` (partition columns included) spares reading file
    footers to infer it.
    """
    return read_snapshot(spark, latest_snapshot(spark, root), part, schema)


def read_snapshot(spark: SparkSession, snapshot: str, part: str = "data", schema=None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    rows = reader.parquet(f"{snapshot}/{part}")
    if part == "data" and exists(spark, f"{snapshot}/{BASE}"):
        return read_snapshot(spark, read_text(spark, f"{snapshot}/{BASE}"), part, schema).unionByName(rows)
    return rows


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` computed once, written to a folder of its own and reread.

    Later steps do not repeat the work, and Spark knows the table's real size
    when it plans a join with it.
    """
    path = run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
