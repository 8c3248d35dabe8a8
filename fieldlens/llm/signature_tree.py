"""Set similarity join by dual traversal of a tree of bitmap signatures."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np

FAN_OUT = 8
PAIRS_AT_ONCE = 1 << 14


@dataclass
class Level:
    """Nodes of one height: OR-combined bitmaps, size ranges and most members lost to shared bits."""

    bits: np.ndarray
    least: np.ndarray
    most: np.ndarray
    hidden: np.ndarray

    def parents(self) -> Level:
        first = np.arange(0, len(self.least), FAN_OUT)
        return Level(
            np.bitwise_or.reduceat(self.bits, first, axis=0),
            np.minimum.reduceat(self.least, first),
            np.maximum.reduceat(self.most, first),
            np.maximum.reduceat(self.hidden, first),
        )

    def may_link(self, i: np.ndarray, j: np.ndarray, threshold: Fraction) -> np.ndarray:
        """Whether sets below nodes ``i`` and ``j`` can overlap enough.

        Two sets share at most the bits common to both bitmaps, plus members
        that fell on a bit already taken.
        """
        num, den = threshold.numerator, threshold.denominator
        common = np.empty(len(i), np.int64)
        for k in range(0, len(i), PAIRS_AT_ONCE):
            part = slice(k, k + PAIRS_AT_ONCE)
            common[part] = np.bitwise_count(self.bits[i[part]] & self.bits[j[part]]).sum(axis=1, dtype=np.int64)
        common += np.minimum(self.hidden[i], self.hidden[j])
        enough = common * (num + den) >= num * (self.least[i] + self.least[j])
        return enough & (num * self.least[i] <= den * self.most[j]) & (num * self.least[j] <= den * self.most[i])


def _leaves(sets: list[np.ndarray]) -> Level:
    sizes = np.array([len(s) for s in sets], np.int64)
    width = min(1 << 14, max(256, 1 << int(4 * np.median(sizes)).bit_length()))
    flags = np.zeros((len(sets), width), bool)
    rows = np.repeat(np.arange(len(sets)), sizes)
    flags[rows, (np.concatenate(sets) % np.uint64(width)).astype(np.int64)] = True
    return Level(np.packbits(flags, axis=1).view(np.uint64), sizes, sizes, sizes - flags.sum(axis=1))


def _candidates(
    sets: list[np.ndarray], labels: np.ndarray, sides: np.ndarray | None, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sets with different labels, and on different sides, that no node bound rules out."""
    levels = [_leaves(sets)]
    while len(levels[-1].least) > FAN_OUT:
        levels.append(levels[-1].parents())
    i, j = np.triu_indices(len(levels[-1].least))
    for height in range(len(levels) - 1, -1, -1):
        if height == 0:
            apart = labels[i] != labels[j]
            if sides is not None:
                apart &= sides[i] != sides[j]
            i, j = i[apart], j[apart]
        keep = levels[height].may_link(i, j, threshold)
        i, j = i[keep], j[keep]
        if height:
            step = np.arange(FAN_OUT)
            left = np.repeat(i * FAN_OUT, FAN_OUT**2) + np.tile(np.repeat(step, FAN_OUT), len(i))
            right = np.repeat(j * FAN_OUT, FAN_OUT**2) + np.tile(step, len(j) * FAN_OUT)
            valid = (left <= right) & (right < len(levels[height - 1].least))
            i, j = left[valid], right[valid]
    return i, j


def _root(parent: np.ndarray, i: int) -> int:
    while parent[i] != i:
        parent[i] = parent[parent[i]]
        i = parent[i]
    return i


def linked_sets(
    sets: list[np.ndarray], labels: np.ndarray, threshold: Fraction, sides: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Links between sorted distinct integer sets with Jaccard similarity ``threshold`` or more.

    Returns index pairs that connect the same sets as all links do: a pair whose
    ends are connected already, or share a label from the start, is not needed.
    Every returned link was verified on the sets themselves. With ``sides``, only
    sets on different sides are compared.
    """
    none = np.zeros(0, np.int64)
    sizes = np.array([len(s) for s in sets], np.int64)
    if len(sets) < 2:
        return none, none
    order = np.lexsort((sizes, [s[0] if len(s) else 0 for s in sets]))
    i, j = _candidates([sets[k] for k in order], labels[order], None if sides is None else sides[order], threshold)
    i, j = order[i], order[j]
    _, parent = np.unique(labels, return_inverse=True)
    first = np.zeros(parent.max() + 1, np.int64)
    first[parent[::-1]] = np.arange(len(sets))[::-1]
    parent = first[parent]
    num, both = threshold.numerator, threshold.numerator + threshold.denominator
    left, right = [], []
    while len(i):
        for a, b in zip(i[:256].tolist(), j[:256].tolist(), strict=True):
            x, y = _root(parent, a), _root(parent, b)
            if x != y:
                shared = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                if shared * both >= num * (sizes[a] + sizes[b]):
                    parent[max(x, y)] = min(x, y)
                    left.append(a)
                    right.append(b)
        i, j = i[256:], j[256:]
        roots = parent
        while (up := roots[roots]).tolist() != roots.tolist():
            roots = up
        apart = roots[i] != roots[j]
        i, j = i[apart], j[apart]
    return np.array(left, np.int64), np.array(right, np.int64)
