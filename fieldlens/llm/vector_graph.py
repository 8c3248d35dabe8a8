"""A hierarchical navigable small-world graph over unit vectors, built and searched in batches."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from fieldlens.llm.word_hash import mix

#: Links that a vector keeps, and candidates looked at for them.
LINKS = 16
BUILD_WIDTH = 48
BATCH = 512
#: Vectors expanded for each query in one step.
STEP = 4


def _merge(ids: np.ndarray, near: np.ndarray, done: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``width`` best candidates of every row."""
    if ids.shape[1] > width:
        top = np.argpartition(-near, width - 1, axis=1)[:, :width]
        ids, near, done = (np.take_along_axis(x, top, axis=1) for x in (ids, near, done))
    return ids, near, done


def beam_search(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Walk the graph from ``start`` (rows of entry points), keeping the ``width`` best for each query.

    Returns vector numbers (-1 for none) and cosines, unordered.
    """
    count = len(queries)
    rows = np.arange(count)
    seen = np.zeros((count, len(vectors) + 1), bool)
    seen[:, -1] = True  # stands for a missing link
    seen[rows[:, None], start] = True
    ids = start
    near = np.where(start >= 0, np.einsum("qkd,qd->qk", vectors[start], queries), -np.inf)
    done = start < 0
    while True:
        waiting = np.where(done, -np.inf, near)
        step = min(STEP, waiting.shape[1])
        best = np.argpartition(-waiting, step - 1, axis=1)[:, :step]
        open_now = np.take_along_axis(waiting, best, axis=1) > -np.inf
        active = np.flatnonzero(open_now.any(axis=1))
        if not len(active):
            return ids, near
        best, open_now = best[active], open_now[active]
        chosen = np.where(open_now, ids[active[:, None], best], -1)
        done[active[:, None], best] = True
        found = np.where(chosen[:, :, None] >= 0, links[chosen], -1).reshape(len(active), -1)
        found = np.sort(found, axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        found[seen[active[:, None], found]] = -1
        seen[active[:, None], found] = True
        cosine = np.einsum("qkd,qd->qk", vectors[found], queries[active])
        cosine[found < 0] = -np.inf
        new = _merge(
            np.concatenate([ids[active], found], axis=1),
            np.concatenate([near[active], cosine], axis=1),
            np.concatenate([done[active], found < 0], axis=1),
            width,
        )
        if ids.shape[1] < new[0].shape[1]:
            room = ((0, 0), (0, new[0].shape[1] - ids.shape[1]))
            ids, near, done = np.pad(ids, room, constant_values=-1), np.pad(near, room, constant_values=-np.inf), np.pad(done, room, constant_values=True)
        ids[active], near[active], done[active] = new


def _spread(vectors: np.ndarray, own: np.ndarray, found: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Choose up to ``LINKS`` neighbours, nearest first, none nearer to a chosen one than to ``own``.

    Places left over go to the nearest of the others, so close groups keep links both inside and outward.
    """
    order = np.argsort(-near, axis=1)[:, :BUILD_WIDTH]
    found, near = np.take_along_axis(found, order, axis=1), np.take_along_axis(near, order, axis=1)
    valid = (found >= 0) & (found != own[:, None])
    between = np.einsum("qkd,qjd->qkj", vectors[found], vectors[found])
    chosen = np.zeros(found.shape, bool)
    for k in range(found.shape[1]):
        shaded = (chosen & (between[:, k] > near[:, k, None])).any(axis=1)
        chosen[:, k] = valid[:, k] & ~shaded & (chosen.sum(axis=1) < LINKS * 3 // 4)
    rank = np.argsort(~chosen * 2 + ~valid * 4, axis=1, kind="stable")[:, :LINKS]
    kept = np.where(np.take_along_axis(valid, rank, axis=1), np.take_along_axis(found, rank, axis=1), -1)
    return np.pad(kept, ((0, 0), (0, LINKS - kept.shape[1])), constant_values=-1)


def _connect(vectors: np.ndarray, links: np.ndarray, new: np.ndarray, start: np.ndarray, old: int) -> None:
    """Link the vectors ``new`` to the first ``old`` ones and to each other, both ways."""
    found, near = beam_search(vectors, links, vectors[new], start, BUILD_WIDTH)
    among = vectors[new] @ vectors[new].T
    found = np.concatenate([found, np.broadcast_to(new, (len(new), len(new)))], axis=1)
    near = np.concatenate([near, among], axis=1)
    links[new] = _spread(vectors, new, found, near)
    source = np.repeat(new, LINKS)
    target = links[new].ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    first = np.flatnonzero(np.concatenate([[True], target[1:] != target[:-1]]))
    count = np.diff(first, append=len(target))
    place = np.arange(len(target)) - np.repeat(first, count)
    nodes = target[first]
    back = np.full((len(nodes), int(count.max(initial=0))), -1)
    back[np.repeat(np.arange(len(nodes)), count), place] = source
    for k in range(0, len(nodes), BATCH):
        some = nodes[k : k + BATCH]
        both = np.sort(np.concatenate([links[some], back[k : k + BATCH]], axis=1), axis=1)
        both[:, 1:][both[:, 1:] == both[:, :-1]] = -1
        cosine = np.einsum("qkd,qd->qk", vectors[both], vectors[some])
        links[some] = _spread(vectors, some, both, np.where(both >= 0, cosine, -np.inf))


@dataclass
class VectorGraph:
    """Layers of links over the same vectors; each layer holds the first of them, upper ones fewer."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray) -> VectorGraph:
        """Insert vectors in batches that double up to ``BATCH``; ``vectors`` must be in random order."""
        sizes = [len(vectors)]
        while sizes[-1] > BATCH:
            sizes.append(sizes[-1] // LINKS)
        layers = [np.full((len(vectors), LINKS), -1) for _ in sizes]
        graph = cls(vectors, layers)
        for level in range(len(sizes) - 1, -1, -1):
            done = 0
            while done < sizes[level]:
                new = np.arange(done, min(sizes[level], done + min(BATCH, max(8, done))))
                above = graph.descend(vectors[new], level + 1)
                _connect(vectors, layers[level], new, np.where(above < max(done, 1), above, 0) if done else np.full((len(new), 1), -1), done)
                done = int(new[-1]) + 1
        return graph

    def descend(self, queries: np.ndarray, level: int) -> np.ndarray:
        """Entry points for the layer below ``level``, found by narrow searches from the top."""
        start = np.zeros((len(queries), 1), np.int64)
        for layer in reversed(self.layers[level:]):
            ids, near = beam_search(self.vectors, layer, queries, start, STEP)
            start = np.take_along_axis(ids, near.argmax(axis=1)[:, None], axis=1)
        return start

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """About the ``width`` nearest vectors of each query with their cosines."""
        return beam_search(self.vectors, self.layers[0], queries, self.descend(queries, 1), width)


def random_order(ids: np.ndarray) -> np.ndarray:
    """An order that depends on the ids alone and follows no pattern of theirs."""
    return np.argsort(mix(ids.astype(np.int64).view(np.uint64)), kind="stable")
