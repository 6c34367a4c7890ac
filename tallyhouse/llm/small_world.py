"""Hierarchical navigable small-world graphs over unit vectors, in numpy.

Nodes are in random order. Layer 0 holds all of them and each layer above the
first ``1 / FAN`` of the one below, so a search starts at the few nodes on top and
walks down, each layer leading it closer. Nodes are added, and queries answered,
many at a time: each keeps a beam of its nearest nodes so far and looks at the
neighbours of the nearest ones that it hasn't looked at yet.
"""

from __future__ import annotations

import numpy as np

FAN = 16
#: Neighbours of a node in each layer.
DEGREE = 16
#: Width of the beams that look for a new node's neighbours.
BUILD_BEAM = 32
#: Nodes added, or queries answered, together.
_BATCH = 512
#: Nodes of a beam whose neighbours are looked at together.
_STEP = 4
_NONE = np.float32(-2)


def layer_sizes(nodes: int) -> list[int]:
    """Number of nodes in each layer, the lowest first."""
    sizes = [nodes]
    while sizes[-1] > 4 * DEGREE:
        sizes.append(-(-sizes[-1] // FAN))
    return sizes


def _nearest(ids: np.ndarray, near: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` nearest of each row, in order."""
    order = np.argsort(-near, axis=1, kind="stable")[:, :count]
    return np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)


def _search_layer(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray,
                  ids: np.ndarray, near: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Widen (ids, near), some nodes for each query, to its ``beam`` nearest ones."""
    count = len(queries)
    rows = np.arange(count)
    seen = np.zeros((count, len(links) + 1), bool)  # the last column stands for no node
    seen[rows[:, None], ids] = True
    seen[:, -1] = True
    pad = max(0, beam - ids.shape[1])
    ids = np.pad(ids, ((0, 0), (0, pad)), constant_values=-1)
    near = np.pad(near, ((0, 0), (0, pad)), constant_values=_NONE)
    new = near > _NONE
    while len(rows):
        # Beams are in order, so the first new nodes are the nearest ones.
        pick = np.argsort(~new[rows], axis=1, kind="stable")[:, :_STEP]
        chosen = np.where(np.take_along_axis(new[rows], pick, 1),
                          np.take_along_axis(ids[rows], pick, 1), -1)
        new[rows[:, None], pick] = False
        around = np.where(chosen[:, :, None] >= 0, links[chosen], -1).reshape(len(rows), -1)
        around.sort(axis=1)
        fresh = ~seen[rows[:, None], around]
        fresh[:, 1:] &= around[:, 1:] != around[:, :-1]
        row, place = np.nonzero(fresh)
        node = around[row, place]
        seen[rows[row], node] = True
        close = np.einsum("ij,ij->i", queries[rows[row]], vectors[node])
        better = close > near[rows[row], -1]
        row, node, close = row[better], node[better], close[better]
        if len(row):
            size = np.bincount(row, minlength=len(rows))
            at = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
            more = np.full((len(rows), size.max()), -1, ids.dtype)
            more_near = np.full(more.shape, _NONE)
            more[row, at], more_near[row, at] = node, close
            every = np.concatenate([near[rows], more_near], axis=1)
            order = np.argsort(-every, axis=1, kind="stable")[:, :near.shape[1]]
            near[rows] = np.take_along_axis(every, order, 1)
            ids[rows] = np.take_along_axis(np.concatenate([ids[rows], more], axis=1), order, 1)
            new[rows] = np.take_along_axis(
                np.concatenate([new[rows], more_near > _NONE], axis=1), order, 1)
        rows = rows[new[rows].any(axis=1)]
    return ids, near


def _diverse(vectors: np.ndarray, ids: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Up to ``DEGREE`` neighbours of each node out of candidates in order of nearness.

    Those come first that are nearer to the node than to any neighbour chosen before,
    so that links lead in all directions; the nearest of the others fill up.
    """
    held = vectors[ids]
    between = held @ held.transpose(0, 2, 1)
    real = ids >= 0
    chosen = np.zeros(ids.shape, bool)
    closest = np.full(ids.shape, _NONE)
    for c in range(ids.shape[1]):
        take = real[:, c] & (closest[:, c] < near[:, c])
        chosen[:, c] = take
        closest = np.where(take[:, None], np.maximum(closest, between[:, c]), closest)
    order = np.argsort(np.where(real, ~chosen, 2), axis=1, kind="stable")[:, :DEGREE]
    links = np.full((len(ids), DEGREE), -1, np.int32)
    links[:, :order.shape[1]] = np.where(
        np.take_along_axis(real, order, 1), np.take_along_axis(ids, order, 1), -1)
    return links


class SmallWorld:
    """The graph over ``vectors`` (unit length, float32, in random order)."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors, self.layers = vectors, layers

    @classmethod
    def build(cls, vectors: np.ndarray) -> SmallWorld:
        sizes = layer_sizes(len(vectors))
        graph = cls(vectors, [np.full((n, DEGREE), -1, np.int32) for n in sizes])
        for layer in reversed(range(len(sizes))):
            for at in range(0, sizes[layer], _BATCH):
                graph._add(layer, at, min(at + _BATCH, sizes[layer]))
        return graph

    @classmethod
    def load(cls, vectors: np.ndarray, links: bytes) -> SmallWorld:
        every = np.frombuffer(links, np.int32).reshape(-1, DEGREE)
        return cls(vectors, np.split(every, np.cumsum(layer_sizes(len(vectors)))[:-1]))

    def dump(self) -> bytes:
        return np.concatenate(self.layers).tobytes()

    def _enter(self, queries: np.ndarray, layer: int, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Nodes near the queries to start with in ``layer``."""
        top = len(self.layers) - 1
        first = self.vectors[:len(self.layers[top])]
        near = queries @ first.T
        ids, near = _nearest(np.broadcast_to(np.arange(len(first)), near.shape), near, beam)
        for above in range(top - 1, layer, -1):
            ids, near = _search_layer(self.vectors, self.layers[above], queries, ids, near, beam)
        return ids, near

    def _add(self, layer: int, start: int, end: int) -> None:
        """Link the nodes from ``start`` on to those before them and to each other."""
        queries = self.vectors[start:end]
        near = queries @ queries.T
        np.fill_diagonal(near, _NONE)
        ids, near = _nearest(np.broadcast_to(np.arange(start, end), near.shape), near, BUILD_BEAM)
        ids = np.where(near > _NONE, ids, -1)
        if start:
            if layer == len(self.layers) - 1:
                far = queries @ self.vectors[:start].T
                found = _nearest(np.broadcast_to(np.arange(start), far.shape), far, BUILD_BEAM)
            else:
                found = self._enter(queries, layer, _STEP)
                inside = found[0] < start
                found = _search_layer(self.vectors, self.layers[layer][:start], queries,
                                      np.where(inside, found[0], -1),
                                      np.where(inside, found[1], _NONE), BUILD_BEAM)
            ids, near = _nearest(np.concatenate([ids, found[0]], axis=1),
                                 np.concatenate([near, found[1]], axis=1), BUILD_BEAM)
        links = self.layers[layer]
        links[start:end] = _diverse(self.vectors, ids, near)
        self._link_back(links, start, end)

    def _link_back(self, links: np.ndarray, start: int, end: int) -> None:
        """Let the neighbours of new nodes choose their neighbours anew, the new ones included."""
        node = np.repeat(np.arange(start, end), DEGREE)
        target = links[start:end].ravel()
        node, target = node[target >= 0], target[target >= 0]
        if not len(node):
            return
        near = np.einsum("ij,ij->i", self.vectors[node], self.vectors[target])
        order = np.lexsort((-near, target))
        node, target, near = node[order], target[order], near[order]
        every, first, size = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, size)
        row = np.repeat(np.arange(len(every)), size)
        kept = place < DEGREE
        new = np.full((len(every), DEGREE), -1, np.int64)
        new[row[kept], place[kept]] = node[kept]
        # Neighbours already there count once.
        new[(new[:, :, None] == links[every][:, None]).any(axis=2)] = -1
        for at in range(0, len(every), _BATCH):
            part = every[at:at + _BATCH]
            ids = np.concatenate([links[part], new[at:at + _BATCH]], axis=1)
            close = np.einsum("ij,ikj->ik", self.vectors[part], self.vectors[ids])
            close[ids < 0] = _NONE
            links[part] = _diverse(self.vectors, *_nearest(ids, close, ids.shape[1]))

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, similarity) of about the ``beam`` nearest nodes of each query; id -1: none."""
        parts = []
        for at in range(0, len(queries), _BATCH):
            part = queries[at:at + _BATCH]
            ids, near = self._enter(part, 0, _STEP if len(self.layers) > 1 else beam)
            if len(self.layers) > 1:
                ids, near = _search_layer(self.vectors, self.layers[0], part, ids, near, beam)
            parts.append((ids, near))
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
