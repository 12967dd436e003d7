"""A hierarchical navigable small-world graph over unit vectors, in numpy.

Searches run for many queries in step, so each step is a few array operations.
"""

from __future__ import annotations

import numpy as np

#: Links of a node in the lowest layer and above it, and the beam that finds them.
LINKS, UPPER_LINKS, BUILD_BEAM = 24, 12, 48
#: One node in so many also stands in the next layer; the top layer is searched whole.
THINNING, TOP = 16, 64


class SmallWorld:
    """Layers of (neighbours of each node, -1 for none), lowest first; `order` lists a layer's nodes."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray] | None = None, top: np.ndarray | None = None):
        self.vectors = vectors.astype(np.float32)
        if layers is not None:
            self.layers, self.top = layers, top
            return
        n = len(vectors)
        order = np.random.default_rng(n).permutation(n)
        sizes = [n]
        while sizes[-1] > TOP:
            sizes.append(max(1, sizes[-1] // THINNING))
        self.top = order[:sizes[-1]]
        self.layers = []
        above = 0
        for level in range(len(sizes) - 1, -1, -1):
            self.layers.insert(0, np.full((n, UPPER_LINKS if level else LINKS), -1, np.int32))
            self._fill(order[:sizes[level]], max(above, min(TOP, sizes[level])))
            above = sizes[level]

    def _fill(self, nodes: np.ndarray, start: int) -> None:
        """Link the nodes of the lowest layer so far; the first `start` all at once, the rest in growing batches."""
        done = 0
        while done < len(nodes):
            batch = nodes[done:done + (start if not done else min(512, done))]
            near = self.vectors[batch] @ self.vectors[batch].T
            np.fill_diagonal(near, -np.inf)
            width = min(BUILD_BEAM, len(batch))
            inside = np.argpartition(-near, width - 1, axis=1)[:, :width]
            found, alike = batch[inside].astype(np.int32), np.take_along_axis(near, inside, 1)
            if done:
                more, more_alike = self.search(self.vectors[batch], BUILD_BEAM)
                found, alike = np.concatenate([found, more], 1), np.concatenate([alike, more_alike], 1)
            self._link(batch, found, alike)
            done += len(batch)

    def _link(self, nodes: np.ndarray, found: np.ndarray, alike: np.ndarray) -> None:
        links = self.layers[0]
        chosen = self._diverse(found, alike, links.shape[1])
        links[nodes] = chosen
        a, b = np.repeat(nodes, chosen.shape[1]), chosen.ravel()
        a, b = a[b >= 0], b[b >= 0]
        close = np.einsum("ij,ij->i", self.vectors[a], self.vectors[b])
        by = np.lexsort((-close, b))
        a, b = a[by], b[by]
        targets, first, counts = np.unique(b, return_index=True, return_counts=True)
        place = np.arange(len(b)) - np.repeat(first, counts)
        back = np.full((len(targets), links.shape[1]), -1, np.int32)
        fits = place < links.shape[1]
        back[np.repeat(np.arange(len(targets)), counts)[fits], place[fits]] = a[fits]
        old = links[targets]
        back[(back[:, :, None] == old[:, None]).any(axis=2)] = -1
        for i in range(0, len(targets), 512):
            rows = targets[i:i + 512]
            both = np.concatenate([old[i:i + 512], back[i:i + 512]], axis=1)
            alike = np.einsum("id,ijd->ij", self.vectors[rows], self.vectors[both])
            links[rows] = self._diverse(both, np.where(both >= 0, alike, -np.inf), links.shape[1])

    def _diverse(self, found: np.ndarray, alike: np.ndarray, most: int) -> np.ndarray:
        """Of each row's candidates, near ones that are no nearer to one another than to the node; then the nearest rest."""
        alike = np.where(found >= 0, alike, -np.inf)
        by = np.argsort(-alike, axis=1, kind="stable")[:, :2 * most]
        found, alike = np.take_along_axis(found, by, 1), np.take_along_axis(alike, by, 1)
        between = self.vectors[found]
        between = between @ between.transpose(0, 2, 1)
        real, keep = alike > -np.inf, np.zeros(found.shape, bool)
        for k in range(found.shape[1]):
            hidden = (keep[:, :k] & (between[:, k, :k] > alike[:, k, None])).any(axis=1)
            keep[:, k] = real[:, k] & ~hidden & (keep[:, :k].sum(axis=1) < most)
        rank = np.where(keep, 0, np.where(real, 1, 2))
        first = np.argsort(rank, axis=1, kind="stable")[:, :most]
        out = np.where(np.take_along_axis(real, first, 1), np.take_along_axis(found, first, 1), -1)
        return np.pad(out, ((0, 0), (0, most - out.shape[1])), constant_values=-1).astype(np.int32)

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The nodes found nearest to each query, -1 for none, and their cosines."""
        queries = queries.astype(np.float32)
        at = self.top[(queries @ self.vectors[self.top].T).argmax(axis=1)][:, None].astype(np.int32)
        for links in self.layers[:0:-1]:
            at, _ = self._walk(queries, at, links, 4)
        return self._walk(queries, at, self.layers[0], beam)

    def _walk(self, queries: np.ndarray, start: np.ndarray, links: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        n, width = len(queries), max(beam, start.shape[1])
        ids = np.full((n, width), -1, np.int32)
        ids[:, :start.shape[1]] = start
        alike = np.where(ids >= 0, np.einsum("id,ijd->ij", queries, self.vectors[ids]), -np.inf).astype(np.float32)
        open_ = ids >= 0
        seen = np.zeros((n, len(self.vectors) + 1), bool)  # the last column stands for no node
        seen[np.arange(n)[:, None], ids] = True
        seen[:, -1] = True
        active = np.arange(n)
        while len(active):
            waiting = np.where(open_[active], alike[active], -np.inf)
            best = waiting.argmax(axis=1)
            going = waiting[np.arange(len(active)), best] > -np.inf
            active, best = active[going], best[going]
            if not len(active):
                break
            open_[active, best] = False
            near = links[ids[active, best]]
            fresh = ~seen[active[:, None], near]
            seen[active[:, None], near] = True
            close = np.einsum("id,ijd->ij", queries[active], self.vectors[near])
            all_alike = np.concatenate([alike[active], np.where(fresh, close, -np.inf)], axis=1)
            top = np.argpartition(-all_alike, width - 1, axis=1)[:, :width]
            alike[active] = np.take_along_axis(all_alike, top, 1)
            ids[active] = np.take_along_axis(np.concatenate([ids[active], near], axis=1), top, 1)
            open_[active] = np.take_along_axis(np.concatenate([open_[active], fresh], axis=1), top, 1)
            ids[active] = np.where(alike[active] > -np.inf, ids[active], -1)
        return ids, alike
