"""Encode texts with a byte-level BPE vocabulary, and decode them again.

Merging byte pairs is the costly part and depends on a word alone, so every
distinct word of the corpus is encoded once. Texts are split into words and
taken in blocks. A block sends each of its distinct words to the shard that
owns the word, the shard encodes what it receives, and the ids return to the
block, where each text is put together from its words' positions. Only lists of
distinct words and positions are shuffled, compressed, and never a row a word.
"""

from __future__ import annotations

import base64
import hashlib
import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltaic.llm.units import slices
from voltaic.sources.tables import read_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# How the vocabulary's authors part texts before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A coarser split at the same white space. No merge crosses it, and the parts
# come out alike when one of its words is split by itself.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORDS = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
WHITE = re.compile(rf"[{SPACE}]")
BLOCK_BYTES = 3 << 20
SHARD_BYTES = 16 << 20


@lru_cache(1)
def read_ranks(path: str) -> dict[bytes, int]:
    """Rank, which is also the id, of every token."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(1)
def read_encoder(path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=read_ranks(path), special_tokens={})


def ranks_path(folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)


def _packed(values) -> bytes:
    """32-bit numbers, compressed with all first bytes together, then all second ones, and so on."""
    return zlib.compress(np.asarray(values, np.int32).view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), np.uint8).reshape(4, -1).T.copy().view(np.int32).ravel()


def _blocks(batch: pa.RecordBatch, column: int, shards: int):
    """For each block of texts: its first row, id, words by shard, and the words of each text."""
    for piece in slices(batch.column(column), BLOCK_BYTES):
        data = piece.data.tobytes()
        texts = [WORDS.findall(data[a:b].decode()) for a, b in zip(piece.offsets, piece.offsets[1:])]
        owned: dict[int, list[str]] = {}
        for word in dict.fromkeys(w for words in texts for w in words):
            owned.setdefault(zlib.crc32(word.encode()) % shards, []).append(word)
        name = hashlib.blake2b(data + piece.offsets.tobytes(), digest_size=8).digest()
        yield piece.first_row, int.from_bytes(name, "little", signed=True), sorted(owned.items()), texts


def _list_words(batches: Iterator[pa.RecordBatch], shards: int):
    for batch in batches:
        for _, block, owned, _ in _blocks(batch, 0, shards):
            yield pa.RecordBatch.from_arrays(
                [pa.array([block] * len(owned), pa.int64()), pa.array([s for s, _ in owned], pa.int64()),
                 pa.array([zlib.compress(json.dumps(w, ensure_ascii=False).encode(), 1) for _, w in owned], pa.binary())],
                ["block", "shard", "words"])


def _list_places(batches: Iterator[pa.RecordBatch], shards: int):
    for batch in batches:
        for first, block, owned, texts in _blocks(batch, 1, shards):
            number = {w: n for n, w in enumerate(w for _, words in owned for w in words)}
            places = [_packed(np.fromiter(map(number.__getitem__, words), np.int32, len(words))) for words in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, len(texts)), pa.array([block] * len(texts), pa.int64()),
                 pa.array(places, pa.binary())], ["row", "block", "places"])


def encode_words(encode, words: list[str]) -> dict[str, list[int]]:
    """Ids of each word; words without white space go to the encoder as lines
    of one text, which is many times faster than a call for each."""
    solid = [w for w in words if not WHITE.match(w[-1])]
    known = {w: encode(w) for w in words if WHITE.match(w[-1])}
    ids, line_end = encode("\n".join(solid)), encode("\n")[0]
    ends = np.append(np.flatnonzero(np.array(ids, np.int64) == line_end), len(ids)).tolist()
    start = 0
    for word, end in zip(solid, ends):
        known[word] = ids[start:end]
        start = end + 1
    return known


def _encode_words(requests: pa.Table, path: str) -> pa.Table:
    """Encode each distinct word of one shard and answer every block."""
    encode = read_encoder(path).encode_ordinary
    known: dict[str, list[int]] = {}
    answers = []
    for packed in requests["words"]:
        words = json.loads(zlib.decompress(packed.as_py()))
        known |= encode_words(encode, [w for w in words if w not in known])
        ids = [known[w] for w in words]
        answers.append(_packed([len(ids), *map(len, ids), *chain.from_iterable(ids)]))
    return pa.table({"block": requests["block"], "shard": requests["shard"], "ids": pa.array(answers, pa.binary())})


def _assemble(texts: pa.Table, answers: pa.Table) -> pa.Table:
    """Replace each text's word positions by the words' ids."""
    # Two blocks with the same texts have one id and equal answers.
    parts = [_unpacked(ids) for _, ids in sorted(dict(zip(answers["shard"].to_pylist(),
                                                          answers["ids"].to_pylist())).items())]
    size = np.concatenate([np.zeros(0, np.int32), *(p[1: p[0] + 1] for p in parts)]).astype(np.int64)
    ids = np.concatenate([np.zeros(0, np.int32), *(p[p[0] + 1:] for p in parts)])
    start = np.cumsum(size) - size
    encoded = []
    for packed in texts["places"]:
        places = _unpacked(packed.as_py())
        if len(places) and places.max() >= len(size):
            raise ValueError("the texts changed while they were encoded; store them first")
        each = size[places]
        shift = np.repeat(start[places] - (np.cumsum(each) - each), each)
        encoded.append(ids[shift + np.arange(len(shift))])
    ends = np.cumsum([0, *map(len, encoded)]).astype(np.int32)
    values = pa.array(np.concatenate([np.zeros(0, np.int32), *encoded]), pa.int32())
    row = texts["row"].combine_chunks()
    return pa.table([row, pa.ListArray.from_arrays(pa.array(ends), values)], names=["row", "ids"])


def encode(docs: DataFrame, text: str = "text", tokenizers: str | None = None) -> DataFrame:
    """Replace ``text`` by ``ids``, its token ids, without special tokens.

    An input column of that name goes. Null and empty texts have no ids.
    ``tokenizers`` is the folder of vocabulary files, by default the one that
    TOKENIZER_DIR names. ``docs`` is read twice and must come in the same order,
    as a stored table does.
    """
    path = ranks_path(tokenizers)
    columns = [c for c in docs.columns if c not in ("ids", text)]
    filled = F.coalesce(text, F.lit(""))
    size = docs.agg(F.sum(F.octet_length(filled))).first()[0] or 0
    shards = size // SHARD_BYTES + 1
    words = docs.select(filled.alias("text")).mapInArrow(
        partial(_list_words, shards=shards), "block long, shard long, words binary")
    answers = words.groupBy("shard").applyInArrow(
        lambda requests: _encode_words(requests, path), "block long, shard long, ids binary")
    packed = docs.select(F.struct(*columns).alias("row"), filled.alias("text"))
    schema = packed.select("row").schema
    places = packed.mapInArrow(partial(_list_places, shards=shards),
                               packed.select("row").schema.add("block", "long").add("places", "binary"))
    return (places.groupBy("block").cogroup(answers.groupBy("block"))
            .applyInArrow(_assemble, schema.add("ids", T.ArrayType(T.IntegerType())))
            .select("row.*", "ids"))


def _decode(batches: Iterator[pa.RecordBatch], path: str, keep_ids: bool = False):
    tokens = {rank: token for token, rank in read_ranks(path).items()}
    for batch in batches:
        texts = [b"".join(map(tokens.__getitem__, ids.as_py() or ())) for ids in batch.column(1)]
        ids = {"ids": batch.column(1)} if keep_ids else {}
        yield pa.RecordBatch.from_pydict({"row": batch.column(0), "decoded": pa.array(texts, pa.binary())} | ids)


def decode(encoded: DataFrame, ids: str = "ids", tokenizers: str | None = None) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for; null ids give none.

    It replaces an input column of that name. The vocabulary's token table is
    small and fixed, so each task holds it whole.
    """
    columns = [c for c in encoded.columns if c != "decoded"]
    packed = encoded.select(F.struct(*columns).alias("row"), ids)
    schema = packed.select("row").schema.add("decoded", "binary")
    return packed.mapInArrow(partial(_decode, path=ranks_path(tokenizers)), schema).select("row.*", "decoded")


def _digests(batches: Iterator[pa.RecordBatch], path: str):
    """Decode each id list, and digest it as little-endian 32-bit integers."""
    for batch in _decode(batches, path, keep_ids=True):
        digests = [hashlib.sha256(ids.values.to_numpy().astype("<u4").tobytes()).hexdigest() for ids in batch.column(2)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([len(ids) for ids in batch.column(2)], pa.int64()), batch.column(1),
             pa.array(digests, pa.string())], ["doc_id", "n_tokens", "decoded", "ids_sha256"])


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text decoded from them."""
    encoded = encode(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    decoded = encoded.select("doc_id", "ids").mapInArrow(
        partial(_digests, path=ranks_path(None)), "doc_id long, n_tokens long, decoded binary, ids_sha256 string")
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
