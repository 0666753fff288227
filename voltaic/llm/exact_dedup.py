"""Find rows whose texts are equal, by two passes of Bloom filtering.

The first pass marks a few cells of a filter for each text's hash and notes the
cells marked more than once. In the second pass, a text with any cell marked
once is surely unique and goes straight to the result. Only the others are
shuffled, and compared by their full digest, so a false alarm costs a little
time but changes nothing.

A filter has a fixed largest size. Beyond it, hashes are taken range by range;
rows are stored in order of their hash, so that each round reads its own range.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.llm.anchors import mixed
from voltaic.llm.stages import saved
from voltaic.sources.tables import read_table

CELLS_A_ROW, PROBES = 12, 3
SEGMENT_CELLS = 1 << 20
FILTER_BYTES = 256 << 20
HASHES = 1 << 32
# A group of copies with at least this share of all rows is large; there are at most 1,000.
LARGE_SHARE = 1e-3


def _digests(batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        texts = pc.ascii_lower(batch.column(1)).cast(pa.large_binary())
        digests = [hashlib.sha256(text.as_buffer() or b"").digest() for text in texts]
        places = [int.from_bytes(digest[:4], "big") for digest in digests]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(digests, pa.binary()), pa.array(places, pa.int64())],
                                         ["row", "digest", "place"])


def cells(digests: pa.Array, places: np.ndarray, first: int, width: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Segment of each hash, and the cells it marks there, one line for each probe.

    ``places`` are the leading bits of the digests; the filter covers ``width`` of
    them from ``first`` on.
    """
    rest = np.frombuffer(b"".join(d.as_buffer()[4:12] for d in digests), np.uint64)
    probes = [mixed(rest + np.uint64(n)) % np.uint64(SEGMENT_CELLS) for n in range(PROBES)]
    return (places - first) * segments // width, np.array(probes, np.int64).reshape(PROBES, len(rest))


def _packed(marked: np.ndarray) -> bytes:
    bits = np.zeros(SEGMENT_CELLS, bool)
    bits[marked] = True
    return zlib.compress(np.packbits(bits).tobytes(), 1)


def _mark(batches: Iterator[pa.RecordBatch], **span):
    """Cells that the rows of one task mark, and those marked more than once."""
    found = [np.zeros(0, np.int64)]
    for batch in batches:
        segment, probes = cells(batch.column(0), batch.column(1).to_numpy(), **span)
        found.append((segment * SEGMENT_CELLS + probes).ravel())
    cell, times = np.unique(np.concatenate(found), return_counts=True)
    ends = np.flatnonzero(np.diff(cell // SEGMENT_CELLS, append=-1)) + 1
    for start, end in zip([0, *ends], ends):
        own = cell[start:end] % SEGMENT_CELLS
        yield pa.RecordBatch.from_pydict({"segment": [int(cell[start]) // SEGMENT_CELLS], "once": [_packed(own)],
                                          "again": [_packed(own[times[start:end] > 1])]})


def _merge(batches: Iterator[pa.RecordBatch]):
    """Cells marked more than once by all tasks together, segment by segment."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for segment, own in groupby(rows, key=lambda row: row[0]):
        once = again = np.zeros(SEGMENT_CELLS // 8, np.uint8)
        for _, *parts in own:
            marked, repeated = (np.frombuffer(zlib.decompress(part), np.uint8) for part in parts)
            again = again | repeated | once & marked
            once = once | marked
        yield pa.RecordBatch.from_pydict({"segment": [segment], "again": [again.tobytes()]})


def _test(batches: Iterator[pa.RecordBatch], repeated, **span):
    for batch in batches:
        segment, probes = cells(batch.column(1), batch.column(2).to_numpy(), **span)
        bits = repeated.value[segment, probes >> 3] >> (7 - (probes & 7)).astype(np.uint8) & 1
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(bits.all(axis=0))], ["row", "digest", "repeated"])


def flag_repeated(hashed: DataFrame, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """Add ``repeated`` to rows of ``row``, ``digest`` and ``place``: false where no other digest is equal."""
    spark = hashed.sparkSession
    segments = hashed.count() * CELLS_A_ROW // SEGMENT_CELLS + 1
    rounds = -(-segments * SEGMENT_CELLS // 8 // filter_bytes)
    flagged = []
    for number in range(rounds):
        first, last = number * HASHES // rounds, (number + 1) * HASHES // rounds
        span = {"first": first, "width": last - first, "segments": -(-segments // rounds)}
        own = hashed.where(F.col("place").between(first, last - 1))
        marked = own.select("digest", "place").mapInArrow(partial(_mark, **span), "segment long, once binary, again binary")
        merged = marked.repartition("segment").sortWithinPartitions("segment").mapInArrow(_merge, "segment long, again binary")
        bits = np.zeros((span["segments"], SEGMENT_CELLS // 8), np.uint8)
        for segment, again in merged.collect():
            bits[segment] = np.frombuffer(again, np.uint8)
        flagged.append(own.select("row", "digest", "place").mapInArrow(
            partial(_test, repeated=spark.sparkContext.broadcast(bits), **span),
            hashed.select("row", "digest").schema.add("repeated", "boolean")))
    return reduce(DataFrame.unionByName, flagged)


def mark_copies(docs: DataFrame, text: str = "text", key: str = "doc_id", keep_text: bool = True,
                filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """Add ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` to every row.

    Texts are equal when they are after lower-casing A to Z; a null text counts as
    empty. One row of each group is kept, that of the largest key, whose key is
    ``keep_id``; a null key is smaller than any other, and of rows with equal keys any
    one is kept. The digest is that of the lower-cased text. Input columns of
    the added names go; all others stay, ``text`` only with ``keep_text``. A very long
    text is read whole, in one task.
    """
    added = ["keep_id", "group_size", "kept", "text_sha256"] + [text] * (not keep_text)
    own = F.struct(*[c for c in docs.columns if c not in added])
    packed = docs.select(F.struct(own.alias("own"), F.col(key).alias("key"), F.monotonically_increasing_id().alias("number"))
                         .alias("row"), F.coalesce(text, F.lit("")).alias("text"))
    return _with_groups(packed, filter_bytes)


def _with_groups(packed: DataFrame, filter_bytes: int) -> DataFrame:
    hashed = saved(packed.mapInArrow(_digests, packed.select("row").schema.add("digest", "binary").add("place", "long"))
                   .sortWithinPartitions("place"))
    flagged = flag_repeated(hashed, filter_bytes)
    candidates = saved(flagged.where("repeated").drop("repeated"))
    groups = saved(candidates.groupBy("digest").agg(
        F.max(F.struct("row.key", "row.number")).alias("keep"), F.count("*").alias("group_size")))
    large = F.col("group_size") >= hashed.count() * LARGE_SHARE
    # Few groups can be large, so that they are joined without a shuffle, which would bring each to one task.
    in_large = candidates.join(F.broadcast(groups.where(large)), "digest", "left")
    others = in_large.where("keep is null").select("row", "digest").join(groups.where(~large), "digest")
    single = flagged.where("not repeated").select(
        "row", "digest", F.struct("row.key", "row.number").alias("keep"), F.lit(1).cast("long").alias("group_size"))
    every = single.unionByName(in_large.where("keep is not null")).unionByName(others)
    return every.select("row.own.*", F.col("keep.key").alias("keep_id"), "group_size",
                        (F.col("row.number") == F.col("keep.number")).alias("kept"), _hex("digest").alias("text_sha256"))


def _hex(digest: str) -> Column:
    return F.lower(F.hex(digest))


def drop_copies(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Keep one row of each group of equal texts, that of the largest key."""
    return mark_copies(docs, text, key).where("kept").select(*docs.columns)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which of the documents with an equal text stays."""
    return mark_copies(read_table(spark, data_dir, "documents").select("doc_id", "text"), keep_text=False)
