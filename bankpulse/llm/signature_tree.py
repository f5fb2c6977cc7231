"""Find linked sets by signature trees.

A leaf holds the bitmap of one set; a node above holds the bitmaps of its children
combined by OR and the range of their sizes. Two trees, or one with itself, are
walked together from the top. A pair of nodes is left out if no pair of sets below
them could share enough elements, by their sizes and by the bits they have in
common; whatever remains at the leaves is compared exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

FANOUT = 8
SIMILARITY = (75, 100)
MAX_BITS = 1 << 17
_CHUNK_WORDS = 1 << 20  # of bitmaps compared at once, whatever the widest one


@dataclass
class Level:
    bits: np.ndarray  # one row of 64-bit words a node
    low: np.ndarray  # smallest and largest set below
    high: np.ndarray
    slack: np.ndarray  # most elements of a set that share a bit with another of its own


def bitmap(elements: np.ndarray) -> np.ndarray:
    """Bits of a set's elements, at least two bits an element, as 64-bit words."""
    width = max(64, min(MAX_BITS, 1 << (2 * len(elements) - 1).bit_length()))
    flags = np.zeros(width, dtype=np.uint8)
    flags[(elements % np.uint64(width)).astype(np.int64)] = 1
    return np.packbits(flags, bitorder="little").view(np.uint64)


def build_levels(bitmaps: list[np.ndarray], sizes: np.ndarray) -> list[Level]:
    """Leaves first, root last. Sets come ordered by size, which keeps the ranges narrow.

    A narrower bitmap is repeated up to the widest: an element's bit is then among
    those set, so what two sets have in common is never counted too low.
    """
    words = max(len(b) for b in bitmaps)
    slack = sizes - np.array([int(np.bitwise_count(b).sum()) for b in bitmaps])
    levels = [Level(np.stack([np.tile(b, words // len(b)) for b in bitmaps]), sizes, sizes, slack)]
    while len(levels[-1].low) > 1:
        below = levels[-1]
        starts = np.arange(0, len(below.low), FANOUT)
        levels.append(
            Level(
                np.bitwise_or.reduceat(below.bits, starts, axis=0),
                np.minimum.reduceat(below.low, starts),
                np.maximum.reduceat(below.high, starts),
                np.maximum.reduceat(below.slack, starts),
            )
        )
    return levels


def _possible(level: Level, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether some sets below nodes a and b could still be similar enough."""
    share, whole = SIMILARITY
    keep = (whole * level.high[a] >= share * level.low[b]) & (whole * level.high[b] >= share * level.low[a])
    a, b, places = a[keep], b[keep], np.flatnonzero(keep)
    chunk = max(1, _CHUNK_WORDS // level.bits.shape[1])
    common = np.concatenate(
        [np.bitwise_count(level.bits[a[i : i + chunk]] & level.bits[b[i : i + chunk]]).sum(axis=1, dtype=np.int64) for i in range(0, len(a), chunk)]
        or [np.zeros(0, np.int64)]
    )
    overlap = common + np.minimum(level.slack[a], level.slack[b])
    keep[places] = (share + whole) * overlap >= share * (level.low[a] + level.low[b])
    return keep


def candidate_pairs(levels: list[Level]) -> tuple[np.ndarray, np.ndarray]:
    """Leaf pairs (a < b) that no node pair above them rules out."""
    a = b = np.zeros(1, dtype=np.int64)
    for level, below in zip(levels[:0:-1], levels[-2::-1]):
        keep = _possible(level, a, b)
        a, b = a[keep], b[keep]
        child = np.arange(FANOUT)
        a = np.repeat(a * FANOUT, FANOUT * FANOUT) + np.tile(np.repeat(child, FANOUT), len(a))
        b = np.repeat(b * FANOUT, FANOUT * FANOUT) + np.tile(np.tile(child, FANOUT), len(b))
        real = (a <= b) & (b < len(below.low))
        a, b = a[real], b[real]
    keep = a < b
    a, b = a[keep], b[keep]
    keep = _possible(levels[0], a, b)
    return a[keep], b[keep]


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Exact Jaccard test of two sorted sets."""
    small, large = (a, b) if len(a) <= len(b) else (b, a)
    place = np.searchsorted(large, small)
    shared = int((large[np.minimum(place, len(large) - 1)] == small).sum())
    return SIMILARITY[1] * shared >= SIMILARITY[0] * (len(a) + len(b) - shared)


def spanning_links(
    bitmaps: list[np.ndarray], sizes: np.ndarray, sets: list[np.ndarray] | None = None, known: list[int] | None = None, wanted: np.ndarray | None = None
) -> list[tuple[int, int]]:
    """Links that join all linked sets, one fewer than sets in each class.

    Without ``sets``, every pair that the bitmaps allow counts as linked. Sets with
    one value of ``known`` are joined already; pairs without a ``wanted`` set are
    not looked at.
    """
    order = np.argsort(sizes, kind="stable")
    left, right = candidate_pairs(build_levels([bitmaps[i] for i in order], sizes[order]))
    left, right = order[left], order[right]
    if wanted is not None:
        keep = wanted[left] | wanted[right]
        left, right = left[keep], right[keep]
    first: dict[int, int] = {}
    parent = [first.setdefault(group, i) for i, group in enumerate(known or range(len(sizes)))]

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    links = []
    for a, b in zip(left.tolist(), right.tolist()):
        x, y = root(a), root(b)
        if x != y and (sets is None or similar(sets[a], sets[b])):
            parent[x] = y
            links.append((a, b))
    return links
