"""Content-defined anchors over long sequences of words or bytes.

Finding every repeated window of ``width`` units by listing all windows costs
one row per word or byte. Here each window is named by its *anchor*, the
smallest hashed gram inside it, which depends on the window's content alone:
equal windows have equal anchors wherever they stand. Neighbouring windows
mostly share one anchor, so a document becomes a short list of *blocks*, each
the run of windows around one anchor, and only blocks whose anchor occurs more
than once can hold a repeated window.

All functions work on flat numpy arrays that hold many documents one after the
other; ``ends`` marks where each document stops.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xBF58476D1CE4E5B9)
POSITION_BITS = 24
MAX_UNITS = 1 << 20

_powers: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse mod 2**64."""
    if len(_powers.get("up", ())) < n:
        size = max(n, 2 * MAX_UNITS)
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"][:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that their order is random."""
    values = (values ^ (values >> np.uint64(31))) * MIX
    return values ^ (values >> np.uint64(29))


def prefix_sums(units: np.ndarray) -> np.ndarray:
    """Running polynomial sums; any span's hash follows from two of them."""
    sums = np.zeros(len(units) + 1, np.uint64)
    np.cumsum(units * powers(len(units))[0], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hashes of the spans ``starts[i]:stops[i]``, equal for equal content."""
    return (sums[stops] - sums[starts]) * powers(len(sums))[1][starts]


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` consecutive values, in time linear in their
    number: a suffix minimum of one tile meets a prefix minimum of the next."""
    n = len(values) - width + 1
    tiles = -(-len(values) // width)
    padded = np.full(tiles * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    grid = padded.reshape(tiles, width)
    before = np.minimum.accumulate(grid, axis=1).ravel()
    after = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:n], before[width - 1: width - 1 + n])


@dataclass
class Blocks:
    """Runs of window starts that share one anchor occurrence.

    ``start`` is the first window's first unit, ``count`` the number of
    windows, ``lead`` the units from ``start`` to the anchor, ``anchor`` the
    hashed gram there and ``content`` the hash of all units the run covers.
    """

    start: np.ndarray
    count: np.ndarray
    lead: np.ndarray
    anchor: np.ndarray
    content: np.ndarray


def find_blocks(sums: np.ndarray, ends: np.ndarray, width: int, gram: int) -> Blocks:
    """Split all windows of ``width`` units into blocks; none spans two documents."""
    n = len(sums) - 1
    if n < width:
        none = np.zeros(0, np.int64)
        return Blocks(none, none, none, none.astype(np.uint64), none.astype(np.uint64))
    at = np.arange(n - gram + 1)
    grams = mixed(span_hashes(sums, at, at + gram))
    low = np.uint64((1 << POSITION_BITS) - 1)
    # The position in the low bits makes the leftmost of equal grams win.
    smallest = sliding_minimum((grams & ~low) | at.astype(np.uint64), width - gram + 1) & low
    inside = np.ones(n - width + 1, bool)
    cuts = ends[ends < n]
    if len(cuts):
        change = np.zeros(n + 1, np.int64)
        np.add.at(change, np.maximum(cuts - width + 1, 0), 1)
        np.add.at(change, cuts, -1)
        inside = np.cumsum(change)[: len(inside)] == 0
    new = np.ones(len(smallest), bool)
    new[1:] = (smallest[1:] != smallest[:-1]) | (inside[1:] != inside[:-1])
    start = np.flatnonzero(new)
    count = np.diff(np.append(start, len(smallest)))
    start, count = start[inside[start]], count[inside[start]]
    anchor = smallest[start].astype(np.int64)
    return Blocks(start, count, anchor - start, grams[anchor],
                  span_hashes(sums, start, start + count + width - 1))
