"""Find every window of words or bytes that occurs more than once in a corpus.

Works from coarse to fine. Documents are cut into blocks of windows around
content-defined anchors (see ``anchors``). A block whose whole content occurs
again is repeated as it stands. Where blocks share an anchor but differ, as at
the edges of a shared passage, they are cut into smaller parts and compared
again, and only what is still open is listed window by window. Counting
uses plain aggregations and joins, so neither a passage that millions of
documents share nor a crowd of near copies gathers in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.llm.anchors import MAX_UNITS, find_blocks, mixed, prefix_sums, span_hashes
from voltaic.llm.stages import saved
from voltaic.llm.units import BYTE_VALUES, Slice, slices, word_bounds, word_hashes

# A run of windows: its first unit, its number of windows, and the units from there to its anchor.
PIECES = "row_key long, start int, count int, lead int, known boolean, key long, content long"


def keyed(docs: DataFrame, text: str, key: str) -> DataFrame:
    """Rows with a ``row_key`` from key and text: equal rows share it, rows that
    share only the key do not. A null text counts as empty."""
    return docs.withColumn("row_key", F.xxhash64(key, text)).withColumn(text, F.coalesce(text, F.lit("")))


def _units(piece, unit: str):
    """Length in units, row ends in units, and a reader of hashed unit ranges."""
    if unit == "byte":
        return len(piece.data), piece.offsets[1:], lambda lo, hi: BYTE_VALUES[piece.data[lo:hi]]
    starts, stops = word_bounds(piece)
    hashes = word_hashes(piece.data, starts, stops)
    return len(starts), np.searchsorted(starts, piece.offsets[1:]), lambda lo, hi: hashes[lo:hi]


def _list_blocks(batches: Iterator[pa.RecordBatch], unit: str, width: int, gram: int):
    for batch in batches:
        keys = batch.column(0).to_numpy(zero_copy_only=False)
        for piece in slices(batch.column(1)):
            length, ends, read = _units(piece, unit)
            begins = np.append(0, ends[:-1])
            for low in range(0, max(length - width + 1, 0), MAX_UNITS):
                high = min(length, low + MAX_UNITS + width - 1)
                found = find_blocks(prefix_sums(read(low, high)), ends[(ends > low) & (ends < high)] - low,
                                    width, gram)
                start = found.start + low
                row = np.searchsorted(ends, start, side="right")
                # Blocks are alike if their units, extent and anchor place are.
                content = mixed(found.content + mixed((found.lead << 32 | found.count).astype(np.uint64)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[piece.first_row + row]), pa.array((start - begins[row]).astype(np.int32)),
                     pa.array(found.count.astype(np.int32)), pa.array(found.lead.astype(np.int32)),
                     pa.array(np.zeros(len(start), bool)),
                     pa.array(found.anchor.view(np.int64)), pa.array(content.view(np.int64))],
                    ["row_key", "start", "count", "lead", "known", "key", "content"])


def _list_parts(batches: Iterator[pa.RecordBatch], unit: str, width: int, step: int):
    """Cut the pieces listed beside a text into parts of up to ``step`` windows.

    Cuts lie at multiples of ``step`` from the anchor, so equal windows fall into
    parts of the same place. A part's ``key`` hashes the units that all windows
    of its place have in common: parts with different keys share no window.
    """
    for batch in batches:
        keys = batch.column(0).to_numpy(zero_copy_only=False)
        pieces = batch.column(3)
        for piece in slices(batch.column(2)):
            length, ends, read = _units(piece, unit)
            begins = np.append(0, ends[:-1])
            own = pieces.slice(piece.first_row, len(ends))
            row = np.repeat(np.arange(len(ends)), own.value_lengths().to_numpy())
            start, count, lead, known, key = (x.to_numpy(zero_copy_only=False) for x in own.flatten().flatten())
            order = np.argsort(begins[row] + start, kind="stable")
            row, start, count, lead, known, key = (x[order] for x in (row, start, count, lead, known, key))
            first, last = (lead - count + 1) // step, lead // step
            at = 0
            while at < len(row):
                low = begins[row[at]] + start[at]
                reach = begins[row[at:]] + start[at:] + count[at:] + width - 1
                to = at + max(1, int(np.searchsorted(np.maximum.accumulate(reach), low + 2 * MAX_UNITS)))
                sums = prefix_sums(read(low, int(reach[: to - at].max())))
                parts = (last - first + 1)[at:to]
                of = np.repeat(np.arange(at, to), parts)
                place = last[of] - (np.arange(len(of)) - np.repeat(np.cumsum(parts) - parts, parts))
                # Windows are named by their distance to the anchor.
                far = np.minimum(place * step + step - 1, lead[of])
                near = np.maximum(place * step, lead[of] - count[of] + 1)
                anchor = begins[row[of]] + start[of] + lead[of] - low
                size = far - near + 1
                common = span_hashes(sums, anchor - place * step, anchor - place * step - step + 1 + width)
                whole = span_hashes(sums, anchor - far, anchor - near + width)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[piece.first_row + row[of]]), pa.array((start[of] + lead[of] - far).astype(np.int32)),
                     pa.array(size.astype(np.int32)), pa.array(far.astype(np.int32)), pa.array(known[of]),
                     pa.array(mixed(common + mixed(key[of].view(np.uint64) + place.astype(np.uint64))).view(np.int64)),
                     pa.array(mixed(whole + mixed((far.astype(np.int64) << 32 | size).astype(np.uint64))).view(np.int64))],
                    ["row_key", "start", "count", "lead", "known", "key", "content"])
                at = to


def repeated_spans(docs: DataFrame, text: str, unit: str, width: int, gram: int, steps: tuple[int, ...]) -> DataFrame:
    """Places of all windows of ``width`` units that occur at least twice.

    ``docs`` has ``row_key``, ``row`` and the text without nulls. ``steps`` are
    the sizes, in windows, of the parts that differing blocks are narrowed to in
    turn; the last is 1. Returns one row per document with a repeat:
    ``row_key`` and ``spans``, an array of (start, count) runs of window starts.
    """
    blocks = docs.select("row_key", text).mapInArrow(partial(_list_blocks, unit=unit, width=width, gram=gram), PIECES)
    # Listing the blocks again is cheaper than storing those that stand alone.
    anchors = blocks.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    pieces = saved(blocks.join(anchors, "key", "left_semi"))
    found = []
    for step in steps:
        contents = pieces.groupBy("key", "content").agg(
            F.count("*").alias("n"), F.min(F.struct("row_key", "start", "count", "lead", "known")).alias("first"))
        repeated = contents.where("n > 1").select("key", "content")
        found.append(pieces.where("not known").join(repeated, ["key", "content"], "left_semi"))
        # One piece of each content stands for all; where every content is known to be repeated, nothing is open.
        known = F.expr("n > 1 or first.known")
        differing = contents.groupBy("key").agg(F.count("*").alias("n"), F.min(known).alias("known"))
        unclear = (contents.join(differing.where("n > 1 and not known"), "key", "left_semi")
                   .groupBy(F.col("first.row_key").alias("row_key"))
                   .agg(F.collect_list(F.struct("first.start", "first.count", "first.lead", known.alias("known"), "key"))
                        .alias("pieces")))
        # The texts are shuffled as for the final cut, so that Spark does it once.
        pieces = (docs.join(unclear, "row_key").select("row_key", "row", text, "pieces")
                  .mapInArrow(partial(_list_parts, unit=unit, width=width, step=step), PIECES))
    twice = pieces.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    found.append(pieces.where("not known").join(twice, "key", "left_semi"))
    spans = reduce(DataFrame.unionByName, (f.select("row_key", "start", "count") for f in found))
    return spans.groupBy("row_key").agg(F.collect_list(F.struct("start", "count")).alias("spans"))


def _covered(spans, width: int) -> list[tuple[int, int]]:
    """Union of the windows in (start, count) runs, as maximal ranges."""
    ranges: list[tuple[int, int]] = []
    for start, count in sorted((s["start"], s["count"]) for s in spans or ()):
        stop = start + count + width - 1
        if ranges and start <= ranges[-1][1]:
            ranges[-1] = (ranges[-1][0], max(stop, ranges[-1][1]))
        else:
            ranges.append((start, stop))
    return ranges


def _without(data: bytes, ranges: list[tuple[int, int]]) -> bytes:
    """``data`` without the words in ``ranges`` and the white space inside each; all else stays."""
    if not ranges:
        return data
    starts, stops = word_bounds(Slice(0, np.frombuffer(data, np.uint8), np.array([0, len(data)])))
    edges = [0, *(int(x) for a, b in ranges for x in (starts[a], stops[b - 1])), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))


def _cut(batches: Iterator[pa.RecordBatch], unit: str, width: int, in_place: bool):
    for batch in batches:
        kept, rows = [], []
        for text, spans in zip(batch.column(1).cast(pa.large_binary()), batch.column(2)):
            data = text.as_py()
            units = data.split() if unit == "word" else data
            ranges = _covered(spans.as_py(), width)
            edges = [0, *(x for span in ranges for x in span), len(units)]
            left = [units[a:b] for a, b in zip(edges[::2], edges[1::2])]
            if unit == "word":
                kept.append(_without(data, ranges) if in_place else b" ".join(w for part in left for w in part))
            else:
                kept.append(b"".join(left))
            rows.append((len(units), sum(b - a for a, b in ranges), len(ranges)))
        counts = np.array(rows, np.int64).reshape(-1, 3)
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c) for c in counts.T), pa.array(kept, pa.binary())],
                                         ["row", "n_units", "n_removed", "n_spans", "kept"])


def without_repeats(docs: DataFrame, text: str, key: str, unit: str, width: int, gram: int,
                    in_place: bool = False, steps: tuple[int, ...] = (1,)) -> DataFrame:
    """Drop every unit that some repeated window covers.

    Kept words are joined by single spaces, or with ``in_place`` stay as they
    stand in the text, with all white space around them.

    Returns all columns of ``docs`` but ``text``, then ``n_units``,
    ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept`` (binary);
    these replace input columns of the same names.
    """
    own = ["n_units", "n_removed", "n_spans", "kept"]
    others = [c for c in docs.columns if c != text and c not in own]
    rows = keyed(docs, text, key).select("row_key", F.struct(*others).alias("row"), text)
    spans = repeated_spans(rows, text, unit, width, gram, steps)
    packed = rows.join(spans, "row_key", "left").select("row", text, "spans")
    schema = (packed.select("row").schema.add("n_units", "long").add("n_removed", "long")
              .add("n_spans", "long").add("kept", "binary"))
    return packed.mapInArrow(partial(_cut, unit=unit, width=width, in_place=in_place), schema).select("row.*", *own)
