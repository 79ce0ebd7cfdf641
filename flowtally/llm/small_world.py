"""A hierarchical navigable small-world graph over unit vectors, searched many queries at a time."""

from __future__ import annotations

import numpy as np

LINKS = 12
_BUILD_BEAM = 32
_STEP = 512  # queries searched together
_EXPANDED = 4  # beam entries expanded at a time


class SmallWorld:
    """Links each vector to close ones in different directions, on layers that thin out upwards.

    A layer's links are an array with a row for each vector, filled up with -1.
    """

    def __init__(self, vectors: np.ndarray, seed: int = 0):
        self.vectors = vectors
        self.layers: list[np.ndarray] = []
        order = np.random.default_rng(seed).permutation(len(vectors))
        # A layer holds every LINKS-th vector of the one below, so the top one is a short list.
        size = len(vectors)
        sizes = [size]
        while size > 4 * LINKS:
            size = -(-size // LINKS)
            sizes.append(size)
        self.top = order[: sizes[-1]]
        for size in reversed(sizes[:-1]):
            self.layers.insert(0, np.full((len(vectors), 2 * LINKS), -1, dtype=np.int32))
            self._fill(order[:size])

    def _fill(self, members: np.ndarray) -> None:
        """Inserts the members into the lowest layer so far, each batch as large as what is there."""
        done = min(len(members), 4 * LINKS)
        first = members[:done]
        self._link(first, np.tile(first, (done, 1)))
        while done < len(members):
            batch = members[done : 2 * done]
            near, _ = self.search(self.vectors[batch], _BUILD_BEAM, members[0])
            self._link(batch, near)
            done += len(batch)
        self._reach(members)

    def _reach(self, members: np.ndarray) -> None:
        """Gives members that nothing links to, as happens in dense clusters, a link from a near one."""
        links = self.layers[0]
        lost = np.setdiff1d(members, links)
        lost = lost[links[lost, 0] >= 0]
        near = links[lost, 0]
        order = np.argsort(near, kind="stable")
        lost, near = lost[order], near[order]
        place = np.arange(len(near)) - np.searchsorted(near, near)
        more = np.full((len(links), int(place.max(initial=-1)) + 1), -1, dtype=np.int32)
        more[near, place] = lost
        self.layers[0] = np.hstack([links, more])

    def _link(self, nodes: np.ndarray, near: np.ndarray) -> None:
        """Links each node to its spread-out near ones, and those back to it."""
        links = self.layers[0]
        links[nodes, :LINKS] = self._spread(nodes, near, LINKS)
        sources = np.repeat(nodes, LINKS)
        targets = links[nodes, :LINKS].ravel()
        sources, targets = sources[targets >= 0], targets[targets >= 0]
        order = np.argsort(targets, kind="stable")
        sources, targets = sources[order], targets[order]
        place = np.arange(len(targets)) - np.searchsorted(targets, targets)
        touched, row = np.unique(targets, return_inverse=True)
        offered = np.full((len(touched), min(int(place.max(initial=0)) + 1, 8 * LINKS)), -1, dtype=np.int64)
        fits = place < offered.shape[1]
        offered[row[fits], place[fits]] = sources[fits]
        links[touched] = self._spread(touched, np.hstack([links[touched], offered]), 2 * LINKS)

    def _spread(self, nodes: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
        """The nearest candidates of each node, those closer to it than to one already taken first."""
        out = np.full((len(nodes), most), -1, dtype=np.int32)
        for start in range(0, len(nodes), _STEP):
            own, ids = nodes[start : start + _STEP], near[start : start + _STEP].astype(np.int64)
            ids = np.sort(ids, axis=1)
            ids[:, 1:][ids[:, 1:] == ids[:, :-1]] = -1
            similar = np.einsum("ij,ikj->ik", self.vectors[own], self.vectors[ids])
            similar[(ids < 0) | (ids == own[:, None])] = -np.inf
            order = np.argsort(-similar, axis=1, kind="stable")[:, : 2 * most]
            ids, similar = np.take_along_axis(ids, order, axis=1), np.take_along_axis(similar, order, axis=1)
            among = np.einsum("ikj,ilj->ikl", self.vectors[ids], self.vectors[ids])
            taken = np.zeros(ids.shape, dtype=bool)
            for k in range(ids.shape[1]):
                covered = (taken[:, :k] & (among[:, k, :k] > similar[:, k, None])).any(axis=1)
                taken[:, k] = np.isfinite(similar[:, k]) & ~covered
            rank = np.where(taken, 0, 1) + np.where(np.isfinite(similar), 0, 2)
            order = np.argsort(rank, axis=1, kind="stable")[:, :most]
            chosen = np.where(np.isfinite(np.take_along_axis(similar, order, axis=1)), np.take_along_axis(ids, order, axis=1), -1)
            out[start : start + _STEP, : chosen.shape[1]] = chosen
        return out

    def search(self, queries: np.ndarray, beam: int, entry: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """(ids, similarities) of the `beam` closest vectors met, -1 where there are fewer."""
        parts = [self._search(queries[s : s + _STEP], beam, entry) for s in range(0, len(queries), _STEP)]
        return np.vstack([p[0] for p in parts]), np.vstack([p[1] for p in parts])

    def _search(self, queries: np.ndarray, beam: int, entry: int | None) -> tuple[np.ndarray, np.ndarray]:
        similar = queries @ self.vectors[self.top].T
        starts = self.top[similar.argmax(axis=1)][:, None]
        if entry is not None:  # the layer being filled may lack what the upper ones lead to
            starts = np.hstack([starts, np.full_like(starts, entry)])
        for layer in self.layers[:0:-1]:
            starts = np.hstack([self._walk(layer, queries, starts, 1)[0], starts[:, 1:]])
        if not self.layers:
            starts = np.tile(self.top, (len(queries), 1))
            similar = queries @ self.vectors[self.top].T
            order = np.argsort(-similar, axis=1)[:, :beam]
            return np.take_along_axis(starts, order, axis=1), np.take_along_axis(similar, order, axis=1)
        return self._walk(self.layers[0], queries, starts, beam)

    def _walk(self, layer: np.ndarray, queries: np.ndarray, starts: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Expands the best entries of every query's beam until none is left to expand."""
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(self.vectors) + 1), dtype=bool)  # the last column stands for -1
        seen[:, -1] = True
        ids = np.full((len(queries), beam), -1, dtype=np.int64)
        similar = np.full(ids.shape, -np.inf)
        open_ = np.zeros(ids.shape, dtype=bool)
        fresh = starts.astype(np.int64)
        while True:
            fresh = np.sort(fresh, axis=1)
            fresh[:, 1:][fresh[:, 1:] == fresh[:, :-1]] = -1
            fresh[seen[rows, fresh]] = -1
            seen[rows, fresh] = True
            close = np.einsum("ij,ikj->ik", queries, self.vectors[fresh])
            close[fresh < 0] = -np.inf
            ids, similar = np.hstack([ids, fresh]), np.hstack([similar, close])
            open_ = np.hstack([open_, fresh >= 0])
            order = np.argsort(-similar, axis=1, kind="stable")[:, :beam]
            ids, similar, open_ = (np.take_along_axis(x, order, axis=1) for x in (ids, similar, open_))
            if not open_.any():
                return ids, similar
            best = np.argsort(~open_, axis=1, kind="stable")[:, :_EXPANDED]
            chosen = np.where(np.take_along_axis(open_, best, axis=1), np.take_along_axis(ids, best, axis=1), -1)
            np.put_along_axis(open_, best, False, axis=1)
            fresh = np.where(chosen[:, :, None] >= 0, layer[chosen], -1).reshape(len(queries), -1)

    def within(self, queries: np.ndarray, least: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """(query, vector) of the pairs with at least the given similarity that the graph leads to.

        From the close vectors in the beam on, links are followed as long as they stay close.
        """
        found_rows, found_ids = [], []
        for start in range(0, len(queries), _STEP):
            part = queries[start : start + _STEP]
            ids, similar = self._search(part, beam, None)
            rows, columns = np.nonzero(similar >= least)
            near = ids[rows, columns]
            seen = np.zeros((len(part), len(self.vectors) + 1), dtype=bool)
            seen[:, -1] = True
            seen[rows, near] = True
            while len(rows):
                found_rows.append(rows + start)
                found_ids.append(near)
                if not self.layers:
                    break
                next_rows, next_ids = [], []
                for cut in range(0, len(rows), 1 << 14):
                    to = self.layers[0][near[cut : cut + (1 << 14)]].astype(np.int64)
                    of = np.broadcast_to(rows[cut : cut + (1 << 14), None], to.shape)
                    new = ~seen[of, to]
                    pairs = np.unique(of[new] * len(self.vectors) + to[new])
                    of, to = pairs // len(self.vectors), pairs % len(self.vectors)
                    seen[of, to] = True
                    for step in range(0, len(of), 1 << 17):
                        a, b = of[step : step + (1 << 17)], to[step : step + (1 << 17)]
                        close = np.einsum("ij,ij->i", part[a], self.vectors[b]) >= least
                        next_rows.append(a[close])
                        next_ids.append(b[close])
                rows, near = np.concatenate(next_rows or [rows[:0]]), np.concatenate(next_ids or [near[:0]])
        if not found_rows:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return np.concatenate(found_rows), np.concatenate(found_ids)
