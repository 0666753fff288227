"""Texts of an Arrow batch as flat arrays of hashed words or bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from voltaic.llm.anchors import MAX_UNITS, mixed, prefix_sums, span_hashes

BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))


@dataclass
class Slice:
    """Neighbouring rows of a batch: their bytes, and where each row's begin."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray


def slices(texts: pa.Array, limit: int = MAX_UNITS) -> Iterator[Slice]:
    """Cut a column without nulls into slices of about ``limit`` bytes, whole rows each."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        last = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        last = min(max(last, row + 1), len(texts))
        own = offsets[row: last + 1]
        yield Slice(row, data[own[0]: own[-1]], own - own[0])
        row = last


def word_bounds(piece: Slice) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-last byte of each word; ASCII white space parts words,
    and no word reaches from one row into the next."""
    data = piece.data
    solid = (data != 32) & ((data < 9) | (data > 13))
    starts = solid.copy()
    starts[1:] &= ~solid[:-1]
    stops = solid.copy()
    stops[:-1] &= ~solid[1:]
    inner = piece.offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    starts[inner] = solid[inner]
    stops[inner - 1] = solid[inner - 1]
    return np.flatnonzero(starts), np.flatnonzero(stops) + 1


def word_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, made in pieces so that memory stays small."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(stops, starts[at] + MAX_UNITS, side="right")))
        low = starts[at]
        sums = prefix_sums(BYTE_VALUES[data[low: stops[to - 1]]])
        out[at:to] = mixed(span_hashes(sums, starts[at:to] - low, stops[at:to] - low))
        at = to
    return out
