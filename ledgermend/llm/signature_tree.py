"""Signature trees: find the similar pairs in a block of sets without comparing all of them.

A set's signature is a bitmap with one bit for each token's hash. Sets are ordered so that similar
ones are neighbours; the nodes above them hold the OR of their bitmaps and the range of their
sizes. A traversal of the tree against itself drops pairs of nodes whose largest possible overlap
is too small for any two sets below them to be similar.
"""

from __future__ import annotations

import numpy as np

FANOUT = 8
MAX_BITS = 1 << 15
PAIRS_AT_ONCE = 256


def similar(overlap, sizes, percent: int):
    """Whether 100 * intersection >= percent * union, for two sets of ``sizes`` elements together."""
    return 100 * overlap >= percent * (sizes - overlap)


class Level:
    """Nodes of one height: OR-combined bitmaps, smallest and largest size, most shared bits."""

    def __init__(self, bits: np.ndarray, low: np.ndarray, high: np.ndarray, hidden: np.ndarray):
        self.bits, self.low, self.high, self.hidden = bits, low, high, hidden

    def above(self) -> Level:
        starts = np.arange(0, len(self.low), FANOUT)
        return Level(np.bitwise_or.reduceat(self.bits, starts), np.minimum.reduceat(self.low, starts),
                     np.maximum.reduceat(self.high, starts), np.maximum.reduceat(self.hidden, starts))

    def possible(self, i: np.ndarray, j: np.ndarray, percent: int) -> np.ndarray:
        """Which node pairs could hold two similar sets."""
        fits = (100 * self.high[i] >= percent * self.low[j]) & (100 * self.high[j] >= percent * self.low[i])
        i, j = i[fits], j[fits]
        shared = np.concatenate([np.bitwise_count(self.bits[i[k:k + 8192]] & self.bits[j[k:k + 8192]]).sum(axis=1)
                                 for k in range(0, len(i), 8192)] or [np.empty(0)]).astype(np.int64)
        # Tokens that share a bit with another one of their set are missing from the count.
        most = np.minimum(shared + np.minimum(self.hidden[i], self.hidden[j]), np.minimum(self.high[i], self.high[j]))
        fits[fits] = similar(most, self.low[i] + self.low[j], percent)
        return fits


def leaves(sets: list[np.ndarray]) -> Level:
    sizes = np.array([len(s) for s in sets])
    width = min(MAX_BITS, max(256, 1 << int(4 * sizes.mean()).bit_length()))
    bits = np.zeros((len(sets), width // 64), np.uint64)
    for row, tokens in zip(bits, sets):
        flags = np.zeros(width, bool)
        flags[(tokens & np.uint64(width - 1)).astype(np.int64)] = True
        row[:] = np.packbits(flags).view(np.uint64)
    return Level(bits, sizes, sizes, sizes - np.bitwise_count(bits).sum(axis=1).astype(np.int64))


def candidate_pairs(levels: list[Level], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of leaves that the traversal could not rule out, from the top level down."""
    i, j = np.triu_indices(len(levels[-1].low))
    for height in range(len(levels) - 1, -1, -1):
        kept = levels[height].possible(i, j, percent)
        i, j = i[kept], j[kept]
        if height:
            below = np.arange(FANOUT)
            i = np.repeat(i * FANOUT, FANOUT * FANOUT).reshape(-1, FANOUT, FANOUT) + below[:, None]
            j = np.repeat(j * FANOUT, FANOUT * FANOUT).reshape(-1, FANOUT, FANOUT) + below
            i, j = i.ravel(), j.ravel()
            inside = (i <= j) & (j < len(levels[height - 1].low))
            i, j = i[inside], j[inside]
    apart = i < j
    return i[apart], j[apart]


def overlap(a: np.ndarray, b: np.ndarray) -> int:
    """Elements that two ascending arrays of distinct values share."""
    if len(a) > len(b):
        a, b = b, a
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    return int(np.count_nonzero(b[at] == a))


def grouped(sets: list[np.ndarray], percent: int, groups: np.ndarray | None = None) -> np.ndarray:
    """A group number for each ascending set of hashes: equal where similar pairs connect two sets.

    ``groups`` may give numbers of sets known to be connected. Pairs inside one group are skipped.
    """
    order = np.array(sorted(range(len(sets)), key=lambda k: (int(sets[k][0]), len(sets[k]))))
    sets = [sets[k] for k in order]
    group = np.arange(len(sets)) if groups is None else np.asarray(groups)[order]
    levels = [leaves(sets)]
    while len(levels[-1].low) > FANOUT:
        levels.append(levels[-1].above())
    i, j = candidate_pairs(levels, percent)
    while len(i):
        apart = group[i] != group[j]
        i, j = i[apart], j[apart]
        for a, b in zip(i[:PAIRS_AT_ONCE].tolist(), j[:PAIRS_AT_ONCE].tolist()):
            if group[a] != group[b] and similar(overlap(sets[a], sets[b]), len(sets[a]) + len(sets[b]), percent):
                group[group == group[b]] = group[a]
        i, j = i[PAIRS_AT_ONCE:], j[PAIRS_AT_ONCE:]
    result = np.empty_like(group)
    result[order] = group
    return result
