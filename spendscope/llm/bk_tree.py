"""BK-trees over 64-bit fingerprints, many trees at a time in numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_QUERIES = 1 << 14


class BKForest:
    """One BK-tree for each shard of fingerprints.

    The first fingerprint of a shard is the root of its tree. Every other one
    hangs below the child whose edge equals its Hamming distance to the parent.
    All trees grow one level at a time: the fingerprints waiting at the same
    place form a run, the first of the run becomes a node, and the rest are
    dealt to its children by their distance to it.
    """

    def __init__(self, codes: np.ndarray, shards: np.ndarray) -> None:
        """``shards`` must be sorted. ``codes`` are unsigned; nodes are positions in it."""
        self.codes = codes
        n = len(codes)
        self.edge = np.zeros(n, np.int16)
        self.first_child, self.n_children = np.zeros(n, np.int64), np.zeros(n, np.int64)
        waiting = np.arange(n)
        begins = np.flatnonzero(np.r_[True, shards[1:] != shards[:-1]]) if n else np.zeros(0, np.int64)
        self.roots = np.repeat(begins, np.diff(np.r_[begins, n]))
        order: list[np.ndarray] = []  # nodes level by level, so that siblings lie side by side
        placed = 0
        while len(waiting):
            lengths = np.diff(np.r_[begins, len(waiting)])
            nodes = waiting[begins]
            order.append(nodes)
            placed += len(nodes)
            rest = np.ones(len(waiting), bool)
            rest[begins] = False
            parents, waiting = np.repeat(nodes, lengths)[rest], waiting[rest]
            distance = np.bitwise_count(codes[parents] ^ codes[waiting]).astype(np.int16)
            run = np.repeat(np.arange(len(nodes)), lengths)[rest] * 65 + distance
            by_place = np.argsort(run, kind="stable")
            waiting, run, parents, distance = waiting[by_place], run[by_place], parents[by_place], distance[by_place]
            begins = np.flatnonzero(np.r_[True, run[1:] != run[:-1]]) if len(run) else np.zeros(0, np.int64)
            self.edge[waiting[begins]] = distance[begins]
            owners, first, count = np.unique(parents[begins], return_index=True, return_counts=True)
            # Runs are sorted by parent run, so one parent's children follow each other.
            self.first_child[owners], self.n_children[owners] = placed + first, count
        self._order = np.concatenate(order) if order else np.zeros(0, np.int64)

    def neighbours(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of positions in one shard that differ in at most ``radius`` bits, each pair once."""
        for start in range(0, len(self.codes), _QUERIES):
            query = np.arange(start, min(start + _QUERIES, len(self.codes)))
            node = self.roots[query]
            while len(query):
                distance = np.bitwise_count(self.codes[query] ^ self.codes[node]).astype(np.int16)
                near = (distance <= radius) & (node < query)
                yield query[near], node[near]
                counts = self.n_children[node]
                steps = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                child = self._order[np.repeat(self.first_child[node], counts) + steps]
                query, distance = np.repeat(query, counts), np.repeat(distance, counts)
                follow = np.abs(self.edge[child] - distance) <= radius
                query, node = query[follow], child[follow]
