"""Reject low-quality documents by their perplexity under a model of trusted text.

The model is an interpolated modified Kneser-Ney model over runs of ``ORDER``
bytes, so it covers every language and any text. The runs of all trusted texts
are counted into a stored table that grows with them. It is cut into shards by
the two bytes before a run's last one, which its shorter forms share; one shard
therefore holds all that the probability of its runs depends on, but for runs of
two bytes, of which there are at most 65,536.

To score documents, each block of texts sends the distinct runs it holds to the
shards that own them and gets their probabilities back. Only these lists and the
compressed texts are shuffled, never a row for each run of a document.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.llm.stages import saved
from voltaic.llm.units import Slice, slices
from voltaic.sources.tables import read_table

ORDER = 5
QUANTILE = 0.99
MARGIN = 1.1
# About what a random key of forty characters adds to a short clean text.
MIN_EVIDENCE = 100.0
# One trusted document in so many is not counted but sets the limits.
HELD_OUT = 10
BLOCK_BYTES = 8 << 20
SHARD_ENTRIES, SHARD_TEXT_BYTES = 500_000, 64 << 20
LINE_END = 10


@dataclass
class Model:
    """``counts`` has a row for each run of 3 to ``ORDER`` bytes: ``level``, ``gram`` and ``n``.

    ``discounts`` has a line for each level, and ``pairs`` the probability of
    each byte after each other one.
    """

    counts: DataFrame
    entries: int
    discounts: np.ndarray
    pairs: np.ndarray


def _grams(piece: Slice) -> np.ndarray:
    """The run that ends at each byte as one number; a row starts after line ends."""
    codes = np.zeros(len(piece.data), np.int64)
    size = np.diff(piece.offsets)
    for back in range(ORDER):
        codes[back:] |= piece.data[: max(len(codes) - back, 0)].astype(np.int64) << 8 * back
        for place in range(back):
            at = piece.offsets[:-1][size > place] + place
            codes[at] = codes[at] & ~(255 << 8 * back) | LINE_END << 8 * back
    return codes


def _count(batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        for piece in slices(batch.column(0), BLOCK_BYTES):
            place, gram = pd.factorize(_grams(piece))
            yield pa.RecordBatch.from_arrays([pa.array(gram), pa.array(np.bincount(place, minlength=len(gram)))],
                                             ["gram", "n"])


def estimate_discounts(once: int, twice: int, thrice: int, four: int) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and more, from how many runs occur once to four times."""
    ratio = once / max(once + 2 * twice, 1)
    return np.clip([0, 1 - 2 * ratio * twice / max(once, 1), 2 - 3 * ratio * thrice / max(twice, 1),
                    3 - 4 * ratio * four / max(thrice, 1)], 0, [0, 0.9, 1.8, 2.7])


def refine(grams: np.ndarray, below: np.ndarray, known: np.ndarray, counts: np.ndarray,
           discounts: np.ndarray) -> np.ndarray:
    """Probability of each run's last byte after the others, given ``below``, that after one byte less.

    ``known`` are the counted runs in ascending order, and all that begin like one of ``grams``.
    """
    if not len(known):
        return below
    discount = discounts[np.minimum(counts, 3)]
    context, first = np.unique(known >> 8, return_index=True)
    total, free = np.add.reduceat(counts, first), np.add.reduceat(discount, first)
    at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
    own = np.where(known[at] == grams, counts[at] - discount[at], 0)
    of = np.minimum(np.searchsorted(context, grams >> 8), len(context) - 1)
    return np.where(context[of] == grams >> 8, (own + free[of] * below) / total[of], below)


def train(texts: DataFrame, text: str = "text") -> Model:
    """Count all ``texts``; without any, every byte is as likely.

    The longest runs count how often they occur, shorter ones how many different
    bytes stand before them.
    """
    counted = texts.select(F.coalesce(text, F.lit("")).alias("text")).mapInArrow(_count, "gram long, n long")
    levels = {ORDER: saved(counted.groupBy("gram").agg(F.sum("n").alias("n")))}
    for level in range(ORDER - 1, 0, -1):
        shorter = F.col("gram").bitwiseAND(F.lit(256**level - 1)).alias("gram")
        levels[level] = saved(levels[level + 1].groupBy(shorter).agg(F.count("*").alias("n")))
    every = reduce(DataFrame.unionByName, (t.withColumn("level", F.lit(n)) for n, t in levels.items()))
    tally = np.zeros((ORDER + 1, 5), np.int64)
    for row in every.groupBy("level", F.least("n", F.lit(5)).alias("n")).agg(F.count("*").alias("runs")).collect():
        tally[row.level, row.n % 5] = row.runs
    discounts = np.array([estimate_discounts(*line[1:]) for line in tally])
    pairs, below = np.arange(65536), np.full(65536, 1 / 256)
    for level in (1, 2):
        known = levels[level].orderBy("gram").toPandas()  # at most 256 and 65,536 rows
        grams = pairs & 256**level - 1
        below = refine(grams, below, known["gram"].to_numpy(), known["n"].to_numpy(), discounts[level])
    return Model(every.where("level > 2"), int(tally[3:].sum()), discounts, below)


def _shard(gram, shards: int):
    """Shard of a run, by the two bytes before its last; for numbers and columns alike."""
    return (gram % 2**24 - gram % 2**8) / 2**8 * 7919 % 65537 % shards


def _owned(grams: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of distinct runs by shard and value, and their shards in that order."""
    shard = _shard(grams, shards).astype(np.int64)
    order = np.lexsort((grams, shard))
    return order, shard[order]


def _blocks(batches: Iterator[pa.RecordBatch]):
    """Blocks of texts with an id that is the same whenever the table is read."""
    number = 0
    for batch in batches:
        for piece in slices(batch.column(batch.num_columns - 1), BLOCK_BYTES):
            place = f"{TaskContext.get().partitionId()} {number} ".encode()
            name = hashlib.blake2b(place + piece.offsets.tobytes() + piece.data.tobytes(), digest_size=8).digest()
            yield batch, piece, int.from_bytes(name, "little", signed=True)
            number += 1


def _ask(batches: Iterator[pa.RecordBatch], shards: int, copies: int):
    """Distinct runs of each block, for each shard as compressed steps from one to the next."""
    for _, piece, block in _blocks(batches):
        grams = pd.unique(_grams(piece))
        order, shard = _owned(grams, shards)
        grams = grams[order]
        starts = np.flatnonzero(np.diff(shard, prepend=-1))
        packed = [zlib.compress(np.diff(own, prepend=0).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)
                  for own in np.split(grams, starts[1:]) if len(own)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(packed), block)), pa.array(shard[starts]), pa.array(np.full(len(packed), block % copies)),
             pa.array(packed, pa.binary())], ["block", "shard", "copy", "grams"])


def _answer(requests: pa.Table, counts: pa.Table, discounts: np.ndarray, pairs: np.ndarray) -> pa.Table:
    """Log-probabilities of the runs asked for, in thousandths."""
    level, gram, n = (counts[c].to_numpy() for c in ("level", "gram", "n"))
    order = np.lexsort((gram, level))
    known = {k: (gram[own], n[own]) for k in range(3, ORDER + 1) for own in [order[level[order] == k]]}
    answers = []
    for packed in requests["grams"]:
        steps = np.frombuffer(zlib.decompress(packed.as_py()), np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel()
        asked = np.cumsum(steps)
        chance = pairs[asked & 65535]
        for k, (own, times) in known.items():
            chance = refine(asked & 256**k - 1, chance, own, times, discounts[k])
        answers.append(np.round(1000 * np.log(np.maximum(chance, 1e-12))).astype(np.int16).tobytes())
    return pa.table({"block": requests["block"], "shard": requests["shard"], "logs": pa.array(answers, pa.binary())})


def _pack(batches: Iterator[pa.RecordBatch]):
    for batch, piece, block in _blocks(batches):
        size = len(piece.offsets) - 1
        texts = [zlib.compress(piece.data[a:b], 1) for a, b in zip(piece.offsets, piece.offsets[1:])]
        yield pa.RecordBatch.from_arrays([batch.column(0).slice(piece.first_row, size), pa.array(np.full(size, block)),
                                          batch.column(1).slice(piece.first_row, size), pa.array(texts, pa.binary())],
                                         ["row", "block", "missing", "packed"])


def _score(texts: pa.Table, answers: pa.Table, shards: int) -> pa.Table:
    """Perplexity of each text of a block, and the text itself."""
    data = [zlib.decompress(packed.as_py()) for packed in texts["packed"]]
    offsets = np.cumsum([0, *map(len, data)])
    place, grams = pd.factorize(_grams(Slice(0, np.frombuffer(b"".join(data), np.uint8), offsets)))
    parts = sorted(zip(answers["shard"].to_pylist(), answers["logs"].to_pylist()))
    logs = np.frombuffer(b"".join(part for _, part in parts), np.int16)
    if len(logs) != len(grams):
        raise ValueError("the texts changed while they were scored; store them first")
    own = np.empty(len(grams))
    own[_owned(grams, shards)[0]] = logs / 1000
    sums = np.append(0.0, np.cumsum(own[place]))
    values = np.exp(-np.diff(sums[offsets]) / np.maximum(np.diff(offsets), 1))
    known = [None if gone else text for text, gone in zip(data, texts["missing"].to_pylist())]
    return pa.table([texts["row"].combine_chunks(), pa.array(known, pa.binary()).cast(pa.string()), pa.array(values)],
                    names=["row", "text", "perplexity"])


def with_perplexity(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``perplexity`` a byte, 1 for a null or empty text; replaces such a column.

    ``docs`` is read twice and must come in the same order, as a stored table does.
    """
    filled = F.coalesce(text, F.lit("")).alias("text")
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    # A shard of the model is copied where many blocks ask it.
    shards = model.entries // SHARD_ENTRIES + 1
    copies = size // (shards * SHARD_TEXT_BYTES) + 1
    requests = docs.select(filled).mapInArrow(partial(_ask, shards=shards, copies=copies),
                                              "block long, shard long, copy long, grams binary")
    counts = (model.counts.withColumn("shard", _shard(F.col("gram"), shards).cast("long"))
              .withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long")))))
    discounts, pairs = model.discounts, model.pairs
    answers = (requests.groupBy("shard", "copy").cogroup(counts.groupBy("shard", "copy"))
               .applyInArrow(lambda asked, known: _answer(asked, known, discounts, pairs),
                             "block long, shard long, logs binary"))
    others = [c for c in docs.columns if c not in (text, "perplexity")]
    packed = docs.select(F.struct(*others).alias("row"), F.isnull(text).alias("missing"), filled)
    row = packed.select("row").schema
    texts = packed.mapInArrow(_pack, packed.select("row").schema.add("block", "long").add("missing", "boolean")
                              .add("packed", "binary"))
    scored = (texts.groupBy("block").cogroup(answers.groupBy("block"))
              .applyInArrow(lambda own, logs: _score(own, logs, shards), row.add("text", "string").add("perplexity", "double")))
    return scored.select(*(F.col("text").alias(c) if c == text else F.col("row")[c].alias(c)
                           for c in docs.columns if c != "perplexity"), "perplexity")


def classify(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id",
             language: str = "lang") -> DataFrame:
    """Add ``perplexity``, ``max_perplexity`` and ``keep`` to every document.

    ``labels`` has ``quality``, 1 for trusted documents. One in ten of these is
    not counted; the limit of a language is a high quantile of theirs, with a
    margin for kinds of text that they lack. A document is kept unless its
    perplexity exceeds the limit by enough evidence: summed over its bytes, the
    excess must reach ``MIN_EVIDENCE`` in logarithms, which a few odd words do
    not. Documents without a language are judged together. Where a language has no
    limit, all its documents are kept, and so are null and empty texts everywhere.
    Repeated rows are judged alike.
    """
    rows = docs.drop("perplexity", "max_perplexity", "keep")
    trusted = labels.where("quality = 1").select(F.col(key).alias("trusted_key")).distinct()
    own = rows.select(F.col(key).alias("key"), F.col(language).alias("language"), F.col(text).alias("text"))
    # Trusted keys grow with the documents, so they are joined alike at every size.
    own = own.join(trusted.hint("merge"), F.col("key") == F.col("trusted_key"), "left_semi")
    aside = F.pmod(F.xxhash64("key"), F.lit(HELD_OUT)) == 0
    model = train(own.where(~aside))
    limits = {r.language: r.limit * MARGIN for r in  # one short row for each language
              with_perplexity(saved(own.where(aside)), model).groupBy("language")
              .agg(F.percentile_approx("perplexity", QUANTILE, 10000).alias("limit")).collect()}
    limit = reduce(lambda rest, item: F.when(F.col(language).eqNullSafe(F.lit(item[0])), item[1]).otherwise(rest),
                   sorted(limits.items(), key=str), F.lit(None).cast("double"))
    excess = F.coalesce(F.octet_length(text), F.lit(0)) * F.log(F.col("perplexity") / F.col("max_perplexity"))
    return (with_perplexity(rows, model, text).withColumn("max_perplexity", limit)
            .withColumn("keep", F.coalesce(excess < MIN_EVIDENCE, F.lit(True))))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity and verdict for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    return classify(docs, read_table(spark, data_dir, "labels")).drop("text")
