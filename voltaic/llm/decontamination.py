"""Find benchmark passages in documents by latent semantic retrieval.

Documents are cut into overlapping passages and weighted by TF-IDF over the
benchmark's own telling words. A randomised singular value decomposition gives
a small space in which related wordings lie close, so the search also reaches
passages with exchanged words. Word weights and the space both come from all
documents, and all are searched. Places that share a run of words with an item
are found by its hash as well, however common or few the item's words are. What
is found either way is then compared with the item word by word: by their
longest common subsequence, and by whether the item's last sentence, its
answer, stands there as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.llm.anchors import prefix_sums, span_hashes
from voltaic.llm.units import Slice, slices, word_bounds, word_hashes
from voltaic.sources.tables import read_table

PASSAGE_WORDS = 64
STRIDE = PASSAGE_WORDS // 2
RANK = 128
COMMON_SHARE = 0.02
OWN_TERMS = 10
MIN_TERMS = 3
MIN_COSINE = 0.45
MIN_OVERLAP = 0.75
MIN_OVERLAP_WITH_ANSWER, MIN_ANSWER = 0.65, 0.9
RUN_WORDS = 5
ITEMS_A_PASS = 2000
LEAKS = "array<struct<item_id:bigint,similarity:double,overlap:double,answer:double>>"


def letters_table() -> np.ndarray:
    """Lower-cases ASCII letters and turns other ASCII signs but digits into spaces."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[[b for b in range(128) if not chr(b).isalnum()]] = 32
    return table


LETTERS = letters_table()


class Words(NamedTuple):
    """Word hashes of many rows, and where each row's begin."""

    hashes: np.ndarray
    begins: np.ndarray


class Item(NamedTuple):
    item_id: int
    words: list[int]
    answer: int  # words of the last sentence


class Index(NamedTuple):
    """Sorted term hashes, their weights, their place in the latent space, and the items there."""

    terms: np.ndarray
    weights: np.ndarray
    space: np.ndarray
    items: list[Item]
    vectors: np.ndarray
    runs: dict[int, np.ndarray]


def read_words(piece: Slice) -> Words:
    plain = Slice(piece.first_row, LETTERS[piece.data], piece.offsets)
    starts, stops = word_bounds(plain)
    return Words(word_hashes(plain.data, starts, stops), np.searchsorted(starts, piece.offsets))


def read_items(texts: list[tuple[int, str]]) -> list[Item]:
    items = []
    for item_id, text in texts:
        last = re.split(r"[.?!]\s+", text.strip())[-1]
        column = pa.array([text, last], pa.string())
        whole, answer = (read_words(next(slices(column.slice(n, 1)))).hashes for n in (0, 1))
        if len(whole):
            items.append(Item(item_id, whole.tolist(), len(answer)))
    return items


def item_runs(items: list[Item]) -> dict[int, np.ndarray]:
    """By length, the runs of ``RUN_WORDS`` words in all items, or a shorter item as a
    whole: sorted rows of hash, item number and place in the item."""
    found: dict[int, list[np.ndarray]] = {}
    for n, item in enumerate(items):
        size = min(len(item.words), RUN_WORDS)
        at = np.arange(len(item.words) - size + 1)
        hashes = span_hashes(prefix_sums(np.array(item.words, np.uint64)), at, at + size)
        found.setdefault(size, []).append(np.stack([hashes, np.full(len(at), n, np.uint64), at.astype(np.uint64)], axis=1))
    joined = {size: np.concatenate(own) for size, own in found.items()}
    return {size: own[np.argsort(own[:, 0], kind="stable")] for size, own in joined.items()}


def find_items(words: Words, runs: dict[int, np.ndarray]) -> np.ndarray:
    """Row, item number and first word of each place where an item stands if it continues a shared run."""
    sums, places = prefix_sums(words.hashes), [np.zeros((0, 3), np.int64)]
    for size, own in runs.items():
        at = np.arange(max(len(words.hashes) - size + 1, 0))
        place, first = find_terms(span_hashes(sums, at, at + size), np.ascontiguousarray(own[:, 0]))
        row = np.searchsorted(words.begins[1:], place, side="right")
        inside = place + size <= words.begins[row + 1]
        place, first, row = place[inside], first[inside], row[inside]
        count = np.searchsorted(own[:, 0], own[first, 0], side="right") - first
        each = np.repeat(first, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        item, offset = own[each, 1:].astype(np.int64).T
        places.append(np.stack([np.repeat(row, count), item, np.repeat(place, count) - offset], axis=1))
    return np.unique(np.concatenate(places), axis=0)


def find_terms(hashes: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of words that are terms, and which; a small table rules out most words."""
    table = np.zeros(1 << 20, bool)
    low = np.uint64(len(table) - 1)
    table[terms & low] = True
    place = np.flatnonzero(table[hashes & low])
    term = np.minimum(np.searchsorted(terms, hashes[place]), max(len(terms) - 1, 0))
    same = terms[term] == hashes[place] if len(terms) else np.zeros(0, bool)
    return place[same], term[same]


def _count_documents(batches: Iterator[pa.RecordBatch], terms):
    counts, documents = np.zeros(len(terms.value), np.int64), 0
    for batch in batches:
        documents += len(batch)
        for piece in slices(batch.column(0)):
            words = read_words(piece)
            place, term = find_terms(words.hashes, terms.value)
            row = np.searchsorted(words.begins[1:], place, side="right")
            counts += np.bincount(np.unique(row * len(counts) + term) % max(len(counts), 1), minlength=len(counts))
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, len(counts))), pa.array(np.append(documents, counts))],
                                     ["term", "n"])


class Entries(NamedTuple):
    """TF-IDF entries ordered by passage: passage number, term, weight; and each passage's first word and row."""

    passage: np.ndarray
    term: np.ndarray
    weight: np.ndarray
    start: np.ndarray
    row: np.ndarray


def passage_entries(words: Words, terms: np.ndarray, weights: np.ndarray) -> Entries:
    """Entries of the passages that hold at least ``MIN_TERMS`` different terms;
    one that holds most of an item has more."""
    place, term = find_terms(words.hashes, terms)
    row = np.searchsorted(words.begins[1:], place, side="right")
    step = (place - words.begins[row]) // STRIDE
    # A word stands in the passage that starts at its stride and in the one before.
    row, term, step = np.tile(row, 2), np.tile(term, 2), np.append(step, step - 1)
    order = np.lexsort((term, step, row))
    row, term, step = row[order], term[order], step[order]
    change = np.ones(len(row), bool)
    change[1:] = (row[1:] != row[:-1]) | (step[1:] != step[:-1])
    entry = change.copy()
    entry[1:] |= term[1:] != term[:-1]
    first = np.flatnonzero(entry)
    often = np.diff(np.append(first, len(row)))
    passage = (np.cumsum(change) - 1)[first]
    enough = (np.bincount(passage, minlength=1) >= MIN_TERMS)[passage]
    first, often, passage = first[enough], often[enough], passage[enough]
    kept, passage = np.unique(passage, return_inverse=True)
    heads = np.flatnonzero(change)[kept]
    return Entries(passage, term[first], ((1 + np.log(often)) * weights[term[first]]).astype(np.float32),
                   words.begins[row[heads]] + np.maximum(step[heads], 0) * STRIDE, row[heads])


def _summed(values: np.ndarray, group: np.ndarray, size: int) -> np.ndarray:
    """Rows of ``values`` added up by group."""
    out = np.zeros((size, values.shape[1]), values.dtype)
    if len(group):
        order = np.argsort(group, kind="stable")
        heads = np.flatnonzero(np.append(True, np.diff(group[order]) != 0))
        out[group[order][heads]] = np.add.reduceat(values[order], heads, axis=0)
    return out


def _sketch(batches: Iterator[pa.RecordBatch], index, seed: np.ndarray):
    """Add up A'(A seed) for the passage-by-term matrix A of a partition."""
    terms, weights = index.value
    total = np.zeros(seed.shape)
    for batch in batches:
        for piece in slices(batch.column(0)):
            found = passage_entries(read_words(piece), terms, weights)
            projected = _summed(found.weight[:, None] * seed[found.term], found.passage, len(found.start))
            total += _summed(found.weight[:, None] * projected[found.passage], found.term, len(terms))
    used = np.flatnonzero(total.any(axis=1))
    yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(c) for c in total[used].astype(np.float32).T)],
                                     ["term", *(f"d{n}" for n in range(seed.shape[1]))])


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def build_index(texts: DataFrame, items: list[Item]) -> Index:
    """Weigh the items' terms and fit the latent space, both by all documents.

    ``texts`` has one column without nulls. Terms in over ``COMMON_SHARE`` of
    the documents tell little and are left out, but for the ``OWN_TERMS`` rarest
    of each item: a leak may itself stand in many documents.
    """
    context = texts.sparkSession.sparkContext
    terms = np.unique(np.array([w for item in items for w in item.words], np.uint64))
    counted = (texts.mapInArrow(partial(_count_documents, terms=context.broadcast(terms)), "term long, n long")
               .groupBy("term").agg(F.sum("n").alias("n")).toArrow())
    totals = np.zeros(len(terms) + 1, np.int64)
    totals[counted["term"].to_numpy() + 1] = counted["n"].to_numpy()
    documents, counts = max(int(totals[0]), 1), totals[1:]
    telling = counts <= max(COMMON_SHARE * documents, 1)
    for item in items:
        own = np.searchsorted(terms, np.unique(np.array(item.words, np.uint64)))
        telling[own[np.argsort(counts[own], kind="stable")[:OWN_TERMS]]] = True
    terms, weights = terms[telling], np.log((1 + documents) / (1 + counts[telling]))
    seed = np.random.default_rng(0).standard_normal((len(terms), RANK), np.float32)
    columns = [f"d{n}" for n in range(RANK)]
    sums = (texts.mapInArrow(partial(_sketch, index=context.broadcast((terms, weights)), seed=seed),
                              "term long, " + ", ".join(f"{c} float" for c in columns))
            .groupBy("term").agg(*(F.sum(c).alias(c) for c in columns)).toArrow())
    sketch = np.zeros((len(terms), RANK))
    sketch[sums["term"].to_numpy()] = np.stack([sums[c].to_numpy() for c in columns], axis=1)
    # The leading singular vectors span the sketch; cosines need no more than that space.
    left, strength, _ = np.linalg.svd(sketch, full_matrices=False)
    space = (left * (strength > 1e-9 * max(strength.max(initial=0), 1e-300))).astype(np.float32)
    vectors = np.zeros((len(items), space.shape[1]))
    for n, item in enumerate(items):
        own, often = np.unique(find_terms(np.array(item.words, np.uint64), terms)[1], return_counts=True)
        vectors[n] = ((1 + np.log(often)) * weights[own]) @ space[own]
    return Index(terms, weights, space, items, _unit(vectors).astype(np.float32), item_runs(items))


def common_words(wanted: list[int], text: list[int]) -> int:
    """Length of the longest common subsequence, a machine word of it at a time."""
    places: dict[int, int] = {}
    for n, word in enumerate(wanted):
        places[word] = places.get(word, 0) | 1 << n
    full = (1 << len(wanted)) - 1
    left = full
    for word in text:
        if found := left & places.get(word, 0):
            left = (left + found | left - found) & full
    return len(wanted) - left.bit_count()


def _leaks(words: Words, index: Index) -> dict[int, dict[int, tuple]]:
    """By row and item, the best confirmed match; its similarity is 0 if only a run of words led there."""
    leaks: dict[int, dict[int, tuple]] = {}

    def confirm(row: int, item: Item, low: int, high: int, near: float) -> None:
        text = words.hashes[max(low, words.begins[row]): min(high, words.begins[row + 1])].tolist()
        overlap = common_words(item.words, text) / len(item.words)
        if overlap < MIN_OVERLAP_WITH_ANSWER:
            return
        answer = common_words(item.words[-item.answer:], text) / item.answer if item.answer else 0.0
        if overlap >= MIN_OVERLAP or answer >= MIN_ANSWER:
            best = leaks.setdefault(int(row), {})
            match = (overlap, near, answer)
            best[item.item_id] = max(match, best.get(item.item_id, match))

    found = passage_entries(words, index.terms, index.weights)
    latent = _unit(_summed(found.weight[:, None] * index.space[found.term], found.passage, len(found.start)))
    for low in range(0, len(latent), 4096):
        near = latent[low: low + 4096] @ index.vectors.T
        for passage, n in zip(*np.nonzero(near >= MIN_COSINE)):
            start, item = found.start[low + passage], index.items[n]
            # A match may begin before the passage or end after it.
            reach = max(len(item.words) - STRIDE, 0)
            confirm(found.row[low + passage], item, start - reach, start + PASSAGE_WORDS + reach, float(near[passage, n]))
    for row, n, start in find_items(words, index.runs).tolist():
        item = index.items[n]
        if item.item_id not in leaks.get(row, {}):
            # Added words may have moved either end.
            spare = len(item.words) // 2
            confirm(row, item, start - spare, start + len(item.words) + spare, 0.0)
    return leaks


def _search(batches: Iterator[pa.RecordBatch], index, result: pa.DataType):
    for batch in batches:
        rows: list[list] = [[] for _ in range(len(batch))]
        for piece in slices(batch.column(1)):
            for row, leaks in _leaks(read_words(piece), index.value).items():
                rows[piece.first_row + row] = [
                    {"item_id": item, "similarity": near, "overlap": overlap, "answer": answer}
                    for item, (overlap, near, answer) in sorted(leaks.items())]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, result)], ["row", "leaks"])


def with_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """Add ``leaks``, the benchmark items found in each document, best match each.

    It replaces an input column of that name, and is empty for a document
    without any, null and empty texts included. ``benchmark`` has ``item_id``
    and ``text``; items without words or without id are passed over. The search takes at
    most ``ITEMS_A_PASS`` items to the tasks at once and repeats for more.
    """
    result = pa.list_(pa.struct([("item_id", pa.int64()), ("similarity", pa.float64()),
                                 ("overlap", pa.float64()), ("answer", pa.float64())]))
    columns = [c for c in docs.columns if c != "leaks"]
    texts = docs.select(F.coalesce(text, F.lit("")).alias("text"))
    found = docs.select(*columns, F.array().cast(LEAKS).alias("leaks"))
    chosen = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    batch: list[tuple[int, str]] = []
    rows = chosen.orderBy("item_id", "text").toLocalIterator()
    while batch := [(r["item_id"], r["text"]) for r, _ in zip(rows, range(ITEMS_A_PASS))]:
        index = docs.sparkSession.sparkContext.broadcast(build_index(texts, read_items(batch)))
        packed = found.select(F.struct(*found.columns).alias("row"), F.coalesce(text, F.lit("")).alias("text"))
        schema = packed.select("row").schema.add("leaks", found.schema["leaks"].dataType)
        found = (packed.mapInArrow(partial(_search, index=index, result=result), schema)
                 .select(*(F.col(f"row.`{c}`") for c in columns), F.concat("row.leaks", "leaks").alias("leaks")))
    return found


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pair of a document and a benchmark item that it holds."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = with_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
