"""Deal documents into shards of bounded size by extendible hashing.

A directory maps the leading bits of a document's hash to a shard. It starts
with one bucket for everything; only a bucket over the byte limit is split, on
the next bit, so large and small regions of the hash space get deep and shallow
entries. The sizes of many possible buckets come from one aggregation over
fixed hash cells, not from a pass for each bit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.llm.stages import saved
from voltaic.sources.tables import read_table

SHARD_BYTES = 64 * 1024 * 1024
BITS_A_PASS = 12
HASH_BITS = 64


def _leading(bits: Column, size: int, kept: Column | int) -> Column:
    """The first ``kept`` of ``size`` bits; a shift by all 64 would do nothing."""
    kept = F.lit(kept) if isinstance(kept, int) else kept
    return F.when(kept == 0, F.lit(0).cast("long")).otherwise(
        F.call_function("shiftrightunsigned", bits, (F.lit(size) - kept).cast("int")))


def build_directory(sizes: DataFrame, max_bytes: int) -> list[tuple[int, DataFrame]]:
    """Directory entries for rows of (hash, bytes).

    Returns (bits, entries) for each pass: ``entries`` maps a cell, the first
    ``bits`` bits of the hash, to ``shard`` (its own leading bits as text) and
    ``shard_bytes``. A cell without an entry is split further by the next pass.
    A bucket whose rows all have one hash cannot be split and stays whole.
    """
    passes: list[tuple[int, DataFrame]] = []
    left = sizes
    for base in range(0, HASH_BITS, BITS_A_PASS):
        bits = min(base + BITS_A_PASS, HASH_BITS)
        cells = left.groupBy(_leading(F.col("hash"), HASH_BITS, bits).alias("cell")).agg(
            F.sum("bytes").alias("bytes"), F.min("hash").alias("low"), F.max("hash").alias("high"))
        nested = (cells.withColumn("depth", F.explode(F.sequence(F.lit(base), F.lit(bits))))
                  .withColumn("prefix", _leading(F.col("cell"), bits, F.col("depth"))))
        buckets = nested.groupBy("depth", "prefix").agg(
            F.sum("bytes").alias("shard_bytes"), F.min("low").alias("low"), F.max("high").alias("high"))
        final = buckets.where((F.col("shard_bytes") <= max_bytes) | (F.col("low") == F.col("high")))
        entries = saved(
            nested.select("cell", "depth", "prefix").join(final.drop("low", "high"), ["depth", "prefix"], "left")
            .groupBy("cell").agg(F.min(F.when(F.col("shard_bytes").isNotNull(),
                                              F.struct("depth", "prefix", "shard_bytes"))).alias("entry"))
            .select("cell", F.when(F.col("entry.depth") == 0, "").otherwise(
                F.lpad(F.bin("entry.prefix"), F.col("entry.depth"), F.lit("0"))).alias("shard"),
                F.col("entry.shard_bytes").alias("shard_bytes")))
        passes.append((bits, entries.where("shard_bytes is not null")))
        unsplit = entries.where("shard_bytes is null").select("cell")
        if unsplit.isEmpty():
            break
        left = left.join(unsplit, _leading(F.col("hash"), HASH_BITS, bits) == F.col("cell"), "left_semi")
    return passes


def assign_shards(docs: DataFrame, text: str = "text", key: str = "doc_id",
                  max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Add ``shard`` and ``shard_bytes`` to every row, and ``bytes``, its text's size.

    These replace input columns of the same names. No shard holds more than
    ``max_bytes`` of text, except where one document, or rows alike in key and
    text, exceed it by themselves. A null text counts as no bytes.
    """
    found = docs.drop("bytes", "shard", "shard_bytes").select(
        F.struct("*").alias("row"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("bytes"),
        F.xxhash64(key, text).alias("hash"))
    shards = []
    for n, (bits, entries) in enumerate(build_directory(saved(found.select("hash", "bytes")), max_bytes)):
        entries = entries.select(F.col("cell").alias(f"cell{n}"), F.struct("shard", "shard_bytes").alias(f"shard{n}"))
        found = found.join(entries, _leading(F.col("hash"), HASH_BITS, bits) == F.col(f"cell{n}"), "left")
        shards.append(f"shard{n}")
    return (found.withColumn("found", F.coalesce(*shards))
            .select("row.*", "bytes", "found.shard", "found.shard_bytes"))


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write each shard's rows to a folder of its own under ``path``."""
    assigned.repartition("shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document."""
    return assign_shards(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
