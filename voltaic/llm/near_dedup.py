"""Group near-duplicate documents by fast weighted minwise hashing.

A document is a weighted set of five-word shingles. Hashed darts fall on the
region of every shingle, as many as its weight allows and only until the
document has enough of them, and each signature coordinate keeps its earliest
dart. Two documents agree in a coordinate with a probability equal to their
weighted Jaccard similarity, and the cost hardly depends on signature length.
Documents that agree in a whole band of coordinates meet in a bucket; those that
can be similar are compared exactly, unless they are connected already.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltaic.llm.anchors import mixed, prefix_sums, span_hashes
from voltaic.llm.components import components
from voltaic.llm.stages import saved
from voltaic.llm.units import Slice, slices, word_bounds, word_hashes
from voltaic.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 24, 5
STEP = np.uint64(0x9E3779B97F4A7C15)


def regions(piece: Slice, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every unit of shingle weight, ordered by row and hash.

    The n-th occurrence of a shingle is a region of its own, so weighted sets
    compare as plain ones. A text of fewer words is one shingle.
    """
    starts, stops = word_bounds(piece)
    ends = np.searchsorted(starts, piece.offsets[1:])
    begins = np.append(0, ends[:-1])
    count = np.where(ends > begins, np.maximum(ends - begins - words + 1, 1), 0)
    row = np.repeat(np.arange(len(count)), count)
    first = begins[row] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    shingle = span_hashes(prefix_sums(word_hashes(piece.data, starts, stops)), first,
                          np.minimum(first + words, ends[row]))
    order = np.lexsort((shingle, row))
    row, shingle = row[order], shingle[order]
    place = np.arange(len(row))
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (shingle[1:] != shingle[:-1])
    occurrence = place - np.maximum.accumulate(np.where(new, place, 0))
    return row, mixed(shingle + mixed(occurrence.astype(np.uint64) * STEP))


def signatures(row: np.ndarray, region: np.ndarray, rows: int, size: int) -> np.ndarray:
    """Earliest dart in each of ``size`` coordinates, one line for each row.

    Darts fall on a region at the times of a Poisson process, each into a
    hashed coordinate. A row is done when none of its coordinates is empty;
    the few that are not throw for twice as long. Rows without regions stay
    infinite.
    """
    best = np.full(rows * size, np.inf)
    weight = np.bincount(row, minlength=rows)
    until = size * (np.log(size) + 3) / np.maximum(weight, 1)
    left = weight > 0
    while left.any():
        chosen = left[row]
        owner, seed = row[chosen], region[chosen]
        time, thrown, burst = np.zeros(len(owner)), 0, 1
        while len(owner):
            number = np.arange(thrown + 1, thrown + burst + 1, dtype=np.uint64) * STEP
            dart = mixed(seed[:, None] + number)
            times = time[:, None] + np.cumsum(-np.log(((dart >> np.uint64(11)).astype(np.float64) + 1) / 2**53), axis=1)
            hit = times < until[owner][:, None]
            place = (mixed(dart) % np.uint64(size)).astype(np.int64) + owner[:, None] * size
            np.minimum.at(best, place[hit], times[hit])
            alive = hit[:, -1]
            owner, seed, time = owner[alive], seed[alive], times[alive, -1]
            thrown, burst = thrown + burst, min(burst * 2, 64)
        left &= np.isinf(best.reshape(rows, size)).any(axis=1)
        until[left] *= 2
    return best.reshape(rows, size)


def _bands(batches: Iterator[pa.RecordBatch], words: int, bands: int, band_rows: int):
    for batch in batches:
        for piece in slices(batch.column(1)):
            rows = len(piece.offsets) - 1
            row, region = regions(piece, words)
            darts = signatures(row, region, rows, bands * band_rows)
            filled = np.flatnonzero(np.isfinite(darts[:, 0]))
            parts = darts[filled].view(np.uint64).reshape(len(filled), bands, band_rows)
            bucket = np.broadcast_to(np.arange(bands, dtype=np.uint64), parts.shape[:2])
            for n in range(band_rows):
                bucket = mixed(bucket * STEP + parts[:, :, n])
            values = pa.array(bucket.ravel().view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(piece.first_row, rows).take(pa.array(filled)),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(filled) + 1, dtype=np.int32) * bands), values)],
                ["node", "buckets"])


def _region_sets(batches: Iterator[pa.RecordBatch], words: int):
    for batch in batches:
        for piece in slices(batch.column(1)):
            rows = len(piece.offsets) - 1
            row, region = regions(piece, words)
            # Half of each hash tells the regions of two documents apart well enough.
            values = pa.array((region >> np.uint64(32)).astype(np.uint32).view(np.int32))
            ends = np.searchsorted(row, np.arange(rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(piece.first_row, rows),
                                              pa.ListArray.from_arrays(pa.array(ends), values)], ["node", "regions"])


def _alike(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose regions are at least ``similarity`` alike."""
    both = (pairs.join(sets, "node")
            .join(sets.select(F.col("node").alias("other"), F.col("regions").alias("others")), "other"))
    shared = F.size(F.array_intersect("regions", "others"))
    return both.where(shared >= similarity * (F.size("regions") + F.size("others") - shared)).select("node", "other")


def _ordered(node, other) -> list:
    return [F.least(node, other).alias("node"), F.greatest(node, other).alias("other")]


def _pairs_across(sets: DataFrame, similarity: float) -> DataFrame:
    """All pairs of different ``root`` that can be ``similarity`` alike, by prefix filtering.

    ``sets`` has ``node``, ``root`` and ``regions``. With each set in order from
    rare to common regions, the first one that two similar sets share stands
    early in both, so text that a crowd has in common is not reached.
    """
    listed = sets.select("node", "root", F.size("regions").alias("size"), F.explode("regions").alias("region"))
    # The root with most sets at a region only needs comparing with the others.
    often = (listed.groupBy("region", "root").agg(F.count("*").alias("n")).groupBy("region")
             .agg(F.sum("n").alias("n"), F.count("*").alias("roots"), F.max_by("root", F.struct("n", "root")).alias("main"))
             .where("n > 1"))
    own = Window.partitionBy("node")
    # Regions without a second owner come first; they need no row, only their number.
    place = F.col("size") - F.count("*").over(own) + F.row_number().over(own.orderBy("n", "region"))
    # A little slack keeps rounding from shortening a prefix.
    longest = F.col("size") * (1 - similarity) + 1.001
    placed = saved(listed.join(often, "region").withColumn("place", place).where((F.col("place") <= longest) & (F.col("roots") > 1))
                   .select("region", "node", "root", "size", "place", (F.col("root") != F.col("main")).alias("minor")))
    total = similarity / (1 + similarity)
    first = placed.where(F.col("place") <= F.col("size") * (1 - 2 * total) + 1.001)
    second = placed.select("region", *(F.col(c).alias(f"{c}_2") for c in placed.columns[1:]))
    left = F.least(F.col("size") - F.col("place"), F.col("size_2") - F.col("place_2")) + 1.001
    possible = ((F.col("root") != F.col("root_2")) & (F.col("size") <= F.col("size_2"))
                & (left >= total * (F.col("size") + F.col("size_2"))))
    found = [a.join(b, "region").where(possible).select(*_ordered("node", "node_2"))
             for a, b in ((first.where("minor"), second), (first.where("not minor"), second.where("minor_2")))]
    return found[0].unionByName(found[1]).distinct()


def similar_texts(texts: DataFrame, words: int = SHINGLE_WORDS, similarity: float = SIMILARITY,
                  bands: int = BANDS, band_rows: int = BAND_ROWS) -> DataFrame:
    """Links between different texts at least ``similarity`` alike, enough to connect each group.

    ``texts`` has ``node`` and ``text``; copies share a node. In each bucket all
    nodes are first compared with two of them: the one that meets most others in
    all its buckets, as the original of many edited copies does, and one that
    varies from band to band. Where this leaves a bucket in several parts, every
    pair across them that can be similar is compared as well.
    """
    members = (texts.mapInArrow(partial(_bands, words=words, bands=bands, band_rows=band_rows),
                                "node long, buckets array<long>")
               .select("node", F.explode("buckets").alias("bucket")).distinct())
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    met = saved(members.join(sizes, "bucket"))
    weights = met.groupBy("node").agg(F.sum("n").alias("weight"))
    # Mixing in the bucket varies the second centre from band to band.
    centres = met.join(weights, "node").groupBy("bucket").agg(F.array(
        F.max_by("node", F.struct("weight", "node")), F.min_by("node", F.xxhash64("node", "bucket"))).alias("centres"))
    pairs = saved(met.join(centres, "bucket").select("node", F.explode("centres").alias("centre"))
                  .where("node != centre").select(*_ordered("node", "centre")).distinct())
    sets = saved(texts.mapInArrow(partial(_region_sets, words=words), "node long, regions array<int>")
                 .join(weights.select("node").hint("merge"), "node", "left_semi").dropDuplicates(["node"]))
    links = saved(_alike(pairs, sets, similarity))
    parts = (met.where("n > 2").join(components(links), "node", "left")
             .select("node", "bucket", F.coalesce("root", "node").alias("root")))
    split = parts.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    apart = parts.join(split, "bucket", "left_semi").select("node", "root").distinct()
    across = saved(_pairs_across(saved(sets.join(apart, "node")), similarity))
    return links.unionByName(_alike(across, sets, similarity))


def _grouped(docs: DataFrame, text: str, key: str) -> tuple[DataFrame, DataFrame]:
    """Rows as ``row`` with ``node``, the hash of their text, and a stored table of each row's
    ``key``, ``node`` and ``root``, the node that stands for its group."""
    node = F.xxhash64(F.coalesce(text, F.lit(""))).alias("node")
    texts = docs.select(node, F.coalesce(text, F.lit("")).alias("text"))
    own = docs.select(F.col(key).alias("key"), node).join(components(similar_texts(texts)), "node", "left")
    return (docs.select(F.struct("*").alias("row"), node),
            saved(own.select("key", "node", F.coalesce("root", "node").alias("root"))))


def group_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Add ``group_id``, the smallest key among a document's near duplicates, and
    ``group_size`` to every row; these replace input columns of the same names.

    Equal texts always share a group. Null texts count as empty; texts without
    words are only grouped with equal ones. Repeated rows stay and count as copies.
    """
    rows, grouped = _grouped(docs.drop("group_id", "group_size"), text, key)
    groups = grouped.groupBy("root").agg(F.min("key").alias("group_id"), F.count("*").alias("group_size"))
    found = grouped.select("node", "root").distinct().join(groups, "root").drop("root")
    return rows.join(found, "node").select("row.*", "group_id", "group_size")


def drop_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Keep one row of each group of near duplicates, that of the smallest key.

    A row with a null key is kept if its group has no other. Of rows alike in key and
    text, one is kept.
    """
    rows, grouped = _grouped(docs, text, key)
    counted = grouped.groupBy("key", "node", "root").agg(F.count("*").alias("copies"))
    chosen = saved(counted.groupBy("root").agg(F.min(F.struct(F.col("key").isNull(), "key", "node", "copies")).alias("first"))
                   .select(F.col("first.key").alias("key"), F.col("first.node").alias("chosen"), F.col("first.copies").alias("copies")))
    kept = rows.join(chosen, F.col(f"row.{key}").eqNullSafe(F.col("key")) & (F.col("node") == F.col("chosen")))
    repeated = chosen.where("copies > 1")
    if repeated.isEmpty():
        return kept.select("row.*")
    copy = F.row_number().over(Window.partitionBy("node").orderBy("node"))
    once = kept.where("copies > 1").withColumn("copy", copy).where("copy = 1")
    return kept.where("copies = 1").select("row.*").unionByName(once.select("row.*"))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return group_near_duplicates(docs).drop("text")
