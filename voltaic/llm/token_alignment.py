"""Align the tokens of two tokenizers over the same texts.

Both token lists of a text cover the same bytes. For each token start, a
backward merge finds the other side's token that covers it; both directions
together give all overlapping pairs. Starts that meet cut a text into groups,
the smallest stretches that both tokenizers end alike.

Pairs are counted over the whole corpus. Each text keeps its distinct pairs
once. The few pairs that make up a fixed share of all links go to every task as
a small table; only the rare ones are shuffled to meet their counts.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltaic.llm.byte_pairs import SPLIT
from voltaic.llm.stages import saved
from voltaic.llm.units import slices
from voltaic.sources.tables import read_table

BYTE_PAIRS_FILE, PIECES_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
SLICE_BYTES = 1 << 19
# Links gathered in a task before their pairs are counted, to bound its memory.
LINKS_AT_ONCE = 1 << 24
# A pair with at least this share of all links is common; there are at most 500,000.
COMMON_SHARE = 2e-6


@dataclass
class Vocabularies:
    """Both tokenizers, and the bytes that each of their tokens stands for."""

    encode_a: object
    encode_b: object
    bytes_a: list[bytes]
    bytes_b: list[bytes]

    def __post_init__(self):
        self.sizes_a, self.sizes_b = (np.array([*map(len, b)], np.int64) for b in (self.bytes_a, self.bytes_b))
        # Each id as text, followed by what comes after it inside and at the end of a group.
        self.names = [f"{n}{end}" for size, ends in ((len(self.bytes_a), ",|"), (len(self.bytes_b), ",;"))
                      for end in ends for n in range(size)]


def read_byte_pairs(path: str) -> tuple[tiktoken.Encoding, list[bytes]]:
    """A byte-level BPE tokenizer whose ids follow the order of its merges."""
    with open(path, encoding="utf-8") as file:
        settings = json.load(file)
    special = {token["content"] for token in settings["added_tokens"]}
    # Printable characters of Latin-1 stand for their own byte; the other bytes, in order, for U+0100 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}
    ranks = {bytes(map(byte.__getitem__, token)): rank for token, rank in settings["model"]["vocab"].items()
             if token not in special}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), tokens


def read_pieces(path: str) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes]]:
    """A piece tokenizer with byte fallback; it puts a space before each text."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return model, [bytes([int(model.id_to_piece(n)[3:5], 16)]) if model.is_byte(n)
                   else model.id_to_piece(n).replace("▁", " ").encode() for n in range(model.get_piece_size())]


@lru_cache(1)
def read_vocabularies(folder: str) -> Vocabularies:
    encoding, bytes_a = read_byte_pairs(os.path.join(folder, BYTE_PAIRS_FILE))
    model, bytes_b = read_pieces(os.path.join(folder, PIECES_FILE))
    return Vocabularies(lambda texts: [encoding.encode_ordinary(" " + text) for text in texts],
                        partial(model.encode, num_threads=1), bytes_a, bytes_b)


def _covering(starts: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token start, the other side's token that covers it, and whether both start there.

    A start is its document's place in the batch plus its offset there. Both sides
    open every document together, so that no token of another one is found.
    """
    covering = pd.merge_asof(pd.DataFrame({"start": starts}), pd.DataFrame({"start": others, "token": np.arange(len(others))}),
                             on="start")["token"].to_numpy()
    return covering, others[covering] == starts


def _align(texts: list[bytes], words: Vocabularies) -> tuple[dict[str, np.ndarray], list[str], np.ndarray, np.ndarray]:
    """Counts of each text, its groups as text, and all links: their row and pair."""
    plain = [text.decode() for text in texts]
    # Byte pairs keep every byte; pieces may not.
    both = [(a, b) if text and b"".join(map(words.bytes_b.__getitem__, b)) == b" " + text else ((), ())
            for text, a, b in zip(texts, words.encode_a(plain), words.encode_b(plain))]
    ids, rows, starts = [], [], []
    for side, sizes in enumerate((words.sizes_a, words.sizes_b)):
        count = np.array([len(pair[side]) for pair in both], np.int64)
        ids.append(np.fromiter(chain.from_iterable(pair[side] for pair in both), np.int64, count.sum()))
        size = sizes[ids[side]]
        rows.append(np.repeat(np.arange(len(texts)), count))
        starts.append(np.cumsum(size) - size)
    (covering_a, opens_a), (covering_b, opens_b) = _covering(*starts), _covering(*starts[::-1])
    # Where both sides open together, the two directions find the same pair.
    inner = ~opens_b
    pair = np.append(ids[0] * len(words.bytes_b) + ids[1][covering_a],
                     ids[0][covering_b[inner]] * len(words.bytes_b) + ids[1][inner])
    row_a, row_b = rows
    owner = np.append(row_a, row_b[inner])
    counts = {name: np.bincount(own, minlength=len(texts)) for name, own in (
        ("n_a", row_a), ("n_b", row_b), ("n_groups", row_a[opens_a]), ("n_links", owner))}
    # Each group lists its tokens of one side, then those of the other.
    group_a, group_b = np.cumsum(opens_a), np.cumsum(opens_b)
    names = np.empty(len(row_a) + len(row_b), np.int64)
    names[np.arange(len(row_a)) + np.searchsorted(group_b, group_a)] = (
        ids[0] + np.append(opens_a[1:], True)[:len(row_a)] * len(words.bytes_a))
    names[np.arange(len(row_b)) + np.searchsorted(group_a, group_b, side="right")] = (
        2 * len(words.bytes_a) + ids[1] + np.append(opens_b[1:], True)[:len(row_b)] * len(words.bytes_b))
    written = [*map(words.names.__getitem__, names.tolist())]
    ends = np.cumsum(counts["n_a"] + counts["n_b"]).tolist()
    groups = ["".join(written[start:end])[:-1] for start, end in zip([0, *ends], ends)]
    return counts, groups, owner, pair


def _aligned_slices(batches: Iterator[pa.RecordBatch], folder: str):
    words = read_vocabularies(folder)
    for batch in batches:
        for piece in slices(batch.column(1), SLICE_BYTES):
            data = piece.data.tobytes()
            texts = [data[start:end] for start, end in zip(piece.offsets, piece.offsets[1:])]
            yield batch.column(0).slice(piece.first_row, len(texts)), *_align(texts, words)


def _write_groups(batches: Iterator[pa.RecordBatch], folder: str):
    for row, counts, groups, _, _ in _aligned_slices(batches, folder):
        yield pa.RecordBatch.from_pydict({"row": row} | {name: pa.array(n) for name, n in counts.items()}
                                         | {"groups": pa.array(groups, pa.string())})


def align(docs: DataFrame, text: str = "text", tokenizers: str | None = None) -> DataFrame:
    """Replace ``text`` by its token groups and the numbers of tokens, groups and links.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3``: ids of the first tokenizer, then of the
    second, group by group. Adds ``n_a``, ``n_b``, ``n_groups`` and ``n_links``;
    input columns of these names go, all others stay. Null and empty texts, and
    those that a tokenizer changes, have no tokens. Repeated rows stay. A very long
    text is aligned whole, in one task. ``tokenizers`` is the folder of vocabulary
    files, by default the one that TOKENIZER_DIR names.
    """
    added = ["n_a", "n_b", "n_groups", "n_links", "groups"]
    packed = docs.select(F.struct(*[c for c in docs.columns if c not in (text, *added)]).alias("row"),
                         F.coalesce(text, F.lit("")).alias("text"))
    schema = packed.select("row").schema
    for name in added:
        schema = schema.add(name, "string" if name == "groups" else "long")
    return packed.mapInArrow(partial(_write_groups, folder=tokenizers or os.environ["TOKENIZER_DIR"]),
                             schema).select("row.*", *added)


def _list_pairs(batches: Iterator[pa.RecordBatch], folder: str):
    """Digest each text's groups, and list its distinct pairs with how often they are linked."""
    words = read_vocabularies(folder)
    for row, counts, groups, owner, pair in _aligned_slices(batches, folder):
        owned, times = np.unique(owner << 44 | pair, return_counts=True)
        ends = pa.array(np.searchsorted(owned >> 44, np.arange(len(row) + 1)).astype(np.int32))
        a, b = np.divmod(owned & ((1 << 44) - 1), len(words.bytes_b))
        digests = [hashlib.sha256(text.encode()).hexdigest() if text else "" for text in groups]
        yield pa.RecordBatch.from_pydict(
            {"row": row} | {name: pa.array(n) for name, n in counts.items()}
            | {"groups_sha256": pa.array(digests),
               **{name: pa.ListArray.from_arrays(ends, pa.array(values.astype(np.int32)))
                  for name, values in (("a", a), ("b", b), ("times", times))}})


def _linked(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a batch's lists ``a`` and ``b``, each as one number, and their ``times``."""
    a, b, times = (batch.column(name).flatten().to_numpy().astype(np.int64) for name in ("a", "b", "times"))
    return a << 32 | b, times


def _count_pairs(batches: Iterator[pa.RecordBatch]):
    def counted(parts):
        pairs, place = np.unique(np.concatenate([p for p, _ in parts]), return_inverse=True)
        times = np.bincount(place, np.concatenate([t for _, t in parts])).astype(np.int64)
        return pa.RecordBatch.from_pydict({"pair": pa.array(pairs), "n": pa.array(times)})

    parts, held = [], 0
    for batch in batches:
        parts.append(_linked(batch))
        held += len(parts[-1][0])
        if held > LINKS_AT_ONCE:
            yield counted(parts)
            parts, held = [], 0
    if held:
        yield counted(parts)


def _add_common(batches: Iterator[pa.RecordBatch], common):
    """Sum up each text's common pairs; hand on the others one by one."""
    known, n, best = common.value
    for batch in batches:
        owner = np.repeat(batch.column("id").to_numpy(), np.diff(batch.column("a").offsets.to_numpy()))
        pair, times = _linked(batch)
        place = np.minimum(np.searchsorted(known, pair), len(known) - 1)
        found = known[place] == pair if len(known) else np.zeros(len(pair), bool)
        rows, place_of = np.unique(owner[found], return_inverse=True)
        hit = place[found]
        sums = [np.bincount(place_of, weight * times[found], len(rows)).astype(np.int64) for weight in (n[hit], best[hit])]
        left = ~found
        none = np.zeros(left.sum(), np.int64)
        yield pa.RecordBatch.from_pydict({
            "id": np.append(rows, owner[left]), "pair": pa.array(np.append(np.full(len(rows), -1), pair[left])),
            "times": np.append(np.zeros(len(rows), np.int64), times[left]),
            "count_sum": np.append(sums[0], none), "n_best": np.append(sums[1], none)})


def count_links(listed: DataFrame) -> DataFrame:
    """For each ``id``, ``count_sum`` and ``n_best`` over its links.

    ``listed`` is a stored table of ``id`` and lists of its distinct pairs: ``a``, ``b`` and
    ``times``. A link's count is how many links of the corpus join the same two
    ids; it is best if no other partner of its second id has a higher one.
    """
    spark = listed.sparkSession
    counts = saved(listed.select("a", "b", "times").mapInArrow(_count_pairs, "pair long, n long")
                   .groupBy("pair").agg(F.sum("n").alias("n")).withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF)))
    highest = counts.groupBy("b").agg(F.max("n").alias("highest"))
    counts = saved(counts.join(highest, "b").select("pair", "n", (F.col("n") == F.col("highest")).cast("long").alias("best")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    common = counts.where(F.col("n") >= total * COMMON_SHARE).orderBy("pair").toPandas()
    shared = spark.sparkContext.broadcast(tuple(common[c].to_numpy(np.int64) for c in ("pair", "n", "best")))
    parts = listed.select("id", "a", "b", "times").mapInArrow(
        partial(_add_common, common=shared), "id long, pair long, times long, count_sum long, n_best long")
    rare = counts.where(F.col("n") < total * COMMON_SHARE)
    looked_up = (parts.where("pair >= 0").select("id", "pair", "times").join(rare, "pair")
                 .select("id", (F.col("n") * F.col("times")).alias("count_sum"), (F.col("best") * F.col("times")).alias("n_best")))
    return (parts.where("pair < 0").select("id", "count_sum", "n_best").unionByName(looked_up)
            .groupBy("id").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best")))


def alignment_statistics(docs: DataFrame, text: str = "text", tokenizers: str | None = None) -> DataFrame:
    """As ``align``, with a digest of the groups and how usual the links are in the corpus.

    Adds ``n_best`` and ``count_sum`` (see ``count_links``) and ``groups_sha256``, which
    is empty for a text without tokens, to the numbers that ``align`` adds.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    added = ["n_a", "n_b", "n_groups", "n_links"]
    own = [c for c in docs.columns if c not in (text, *added, "n_best", "count_sum", "groups_sha256")]
    packed = docs.select(F.struct(F.monotonically_increasing_id().alias("id"), F.struct(*own).alias("own")).alias("row"),
                         F.coalesce(text, F.lit("")).alias("text"))
    schema = packed.select("row").schema
    for name in added:
        schema = schema.add(name, "long")
    schema = schema.add("groups_sha256", "string")
    for name in ("a", "b", "times"):
        schema = schema.add(name, T.ArrayType(T.IntegerType()))
    listed = saved(packed.mapInArrow(partial(_list_pairs, folder=folder), schema).select(
        "row.id", "row.own", *added, "groups_sha256", "a", "b", "times"))
    return (listed.drop("a", "b", "times").join(count_links(listed), "id", "left")
            .select("own.*", *added, *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")), "groups_sha256"))


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers align in every document."""
    return alignment_statistics(read_table(spark, data_dir, "documents").select("doc_id", "text"))
