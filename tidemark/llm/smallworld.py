"""A hierarchical navigable small-world graph over the unit vectors of one shard.

Level 0 links all vectors, and each level above a sixteenth of the one below. A search
walks from the top level down, each time from the best vector found so far, and keeps a
beam of the best candidates. All queries of a batch take their steps together.
"""

from __future__ import annotations

import numpy as np

#: Links of a vector on each level, and how much smaller the next level is.
LINKS = 16
#: Candidates looked at to link a new vector.
BUILD_WIDTH = 32
_BATCH = 1024


def _best(ids: np.ndarray, scores: np.ndarray, n: int, *more: np.ndarray) -> list[np.ndarray]:
    """The `n` columns of each row with the highest scores, in no order."""
    if scores.shape[1] <= n:
        return [ids, scores, *more]
    top = np.argpartition(-scores, n - 1, axis=1)[:, :n]
    return [np.take_along_axis(a, top, axis=1) for a in (ids, scores, *more)]


class SmallWorld:
    """`vectors` holds unit vectors as rows, in an order that has nothing to do with what they say."""

    def __init__(self, vectors: np.ndarray, levels: list[np.ndarray] | None = None):
        self.n = len(vectors)
        # The row after the last stands for "no vector".
        self.vectors = np.vstack([vectors, np.zeros((1, vectors.shape[1]))]).astype(np.float32)
        self.levels: list[np.ndarray] = levels or []  # the top one first
        if levels is None:
            sizes = [self.n]
            while sizes[-1] > 4 * LINKS:
                sizes.append(sizes[-1] // LINKS)
            for size in reversed(sizes):
                self._build(size)

    def _build(self, size: int) -> None:
        """Add a level of the first `size` vectors below the others."""
        self.levels.append(np.full((self.n + 1, LINKS), self.n, np.int32))
        done = 0
        while done < size:
            new = np.arange(done, min(size, done + max(4 * LINKS, min(done // 4, _BATCH))))
            mates = self.vectors[new] @ self.vectors[new].T
            np.fill_diagonal(mates, -np.inf)
            ids, scores = _best(np.broadcast_to(new, mates.shape), mates, BUILD_WIDTH)[:2]
            if done:
                found = self.search(self.vectors[new], BUILD_WIDTH)
                ids, scores = np.hstack([ids, found[0]]), np.hstack([scores, found[1]])
            chosen = self._choose(ids, scores)
            self.levels[-1][new] = chosen
            self._link_back(np.repeat(new, LINKS), chosen.ravel())
            done = new[-1] + 1

    def _choose(self, ids: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Links for each row among its candidates: near ones in different directions first, then the nearest."""
        order = np.argsort(-scores, axis=1)
        ids, scores = np.take_along_axis(ids, order, axis=1), np.take_along_axis(scores, order, axis=1)
        scores = np.where(ids == self.n, -np.inf, scores)
        own = self.vectors[ids]
        between = own @ own.transpose(0, 2, 1)
        closest, kept = np.full(scores.shape, -np.inf), np.zeros(scores.shape, bool)
        for i in range(scores.shape[1]):
            kept[:, i] = (scores[:, i] > closest[:, i]) & (kept.sum(axis=1) < LINKS)
            closest = np.where(kept[:, i, None], np.maximum(closest, between[:, i]), closest)
        ids = np.where(scores == -np.inf, self.n, ids)
        ids = _best(ids, scores + 4 * kept, LINKS)[0]
        return np.pad(ids, ((0, 0), (0, LINKS - ids.shape[1])), constant_values=self.n)

    def _link_back(self, new: np.ndarray, old: np.ndarray) -> None:
        """Let the vectors `old` choose their links anew, with `new` among the candidates."""
        real = old != self.n
        new, old = new[real], old[real]
        near = np.einsum("ij,ij->i", self.vectors[new], self.vectors[old])
        order = np.lexsort((-near, old))
        new, old = new[order], old[order]
        targets, first = np.unique(old, return_index=True)
        place = np.arange(len(old)) - np.repeat(first, np.diff(np.append(first, len(old))))
        added = np.full((len(targets), LINKS), self.n)
        fits = place < LINKS
        added[np.searchsorted(targets, old[fits]), place[fits]] = new[fits]
        for i in range(0, len(targets), _BATCH):
            some = targets[i : i + _BATCH]
            ids = np.hstack([self.levels[-1][some], added[i : i + _BATCH]])
            ids = np.where((ids[:, :, None] == ids[:, None, :]).argmax(axis=2) < np.arange(ids.shape[1]), self.n, ids)
            self.levels[-1][some] = self._choose(ids, np.einsum("ijk,ik->ij", self.vectors[ids], self.vectors[some]))

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of about the `width` nearest vectors of each query; id `n` fills free places."""
        queries = queries.astype(np.float32)
        found = []
        for i in range(0, len(queries), _BATCH):
            some = queries[i : i + _BATCH]
            starts = np.zeros(len(some), np.int64)
            for level in self.levels[:-1]:
                ids, scores = self._walk(level, some, starts, 4)
                starts = ids[np.arange(len(some)), scores.argmax(axis=1)]
            found.append(self._walk(self.levels[-1], some, starts, width))
        return np.vstack([f[0] for f in found]), np.vstack([f[1] for f in found])

    def _walk(self, links: np.ndarray, queries: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        ids = np.full((len(queries), width), self.n, np.int64)
        scores = np.full(ids.shape, -np.inf, np.float32)
        ids[:, 0], scores[:, 0] = starts, np.einsum("ij,ij->i", self.vectors[starts], queries)
        open_ = np.zeros(ids.shape, bool)
        open_[:, 0] = True
        going = np.arange(len(queries))
        while len(going):
            at = np.where(open_[going], scores[going], -np.inf).argmax(axis=1)
            node = ids[going, at]
            open_[going, at] = False
            near = links[node].astype(np.int64)
            score = np.einsum("ijk,ik->ij", self.vectors[near], queries[going])
            known = (near[:, :, None] == ids[going][:, None, :]).any(axis=2) | (near == self.n)
            score[known] = -np.inf
            merged = np.hstack([ids[going], near]), np.hstack([scores[going], score]), np.hstack([open_[going], ~known])
            ids[going], scores[going], open_[going] = _best(merged[0], merged[1], width, merged[2])
            going = going[open_[going].any(axis=1)]
        return ids, scores
