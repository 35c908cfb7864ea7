"""Vectorized BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973)."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from crosscurrent.llm.batches import enumerate_runs

_NUM_DISTANCES = 65
_VISITS_PER_STEP = 1 << 14


class BkForest(NamedTuple):
    """BK-trees with sorted ids (``names``) and ``roots``; node ``i`` holds ``fingerprints[i]``.

    A node has at most one child for each Hamming distance from itself. The ``edges`` are sorted by
    parent and distance, so the ``children`` within a range of distances are contiguous.
    """

    names: np.ndarray
    roots: np.ndarray
    fingerprints: np.ndarray
    edges: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, tree_ids: np.ndarray, fingerprints: np.ndarray) -> BkForest:
        """Build one tree for each distinct value of ``tree_ids``."""
        names, roots, tree_idx = np.unique(
            tree_ids, return_index=True, return_inverse=True
        )
        pending = np.arange(len(tree_ids))
        parents = roots[tree_idx]
        edges, children = [pending[:0]], [pending[:0]]
        # Insert all fingerprints level by level. The first one on each edge becomes the child node.
        while (is_unplaced := pending != parents).any():
            pending = pending[is_unplaced]
            parents = parents[is_unplaced]
            edge_keys = parents * _NUM_DISTANCES + _hamming_distance(
                fingerprints[pending], fingerprints[parents]
            )
            new_edges, first_idx, edge_idx = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            edges.append(new_edges)
            children.append(pending[first_idx])
            parents = pending[first_idx][edge_idx]
        edges = np.concatenate(edges)
        children = np.concatenate(children)
        order = np.argsort(edges)
        return cls(names, roots, fingerprints, edges[order], children[order])

    def search(
        self, tree_ids: np.ndarray, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield query and node indices for all matches within ``radius``, in bounded batches.

        Each query searches only its own tree. By the triangle inequality, only edges within
        ``radius`` of the query's distance from a node can lead to a match.
        """
        valid_idx = np.flatnonzero(np.isin(tree_ids, self.names))
        stack = [
            (valid_idx, self.roots[np.searchsorted(self.names, tree_ids[valid_idx])])
        ]
        while stack:
            query_idx, nodes = stack.pop()
            if len(query_idx) > _VISITS_PER_STEP:
                stack.append((query_idx[_VISITS_PER_STEP:], nodes[_VISITS_PER_STEP:]))
                query_idx = query_idx[:_VISITS_PER_STEP]
                nodes = nodes[:_VISITS_PER_STEP]
            distance = _hamming_distance(queries[query_idx], self.fingerprints[nodes])
            yield query_idx[distance <= radius], nodes[distance <= radius]
            min_keys = nodes * _NUM_DISTANCES + np.maximum(distance - radius, 0)
            max_keys = nodes * _NUM_DISTANCES + np.minimum(
                distance + radius, _NUM_DISTANCES - 1
            )
            starts = np.searchsorted(self.edges, min_keys)
            pair_idx, offsets = enumerate_runs(
                np.searchsorted(self.edges, max_keys, "right") - starts
            )
            if len(pair_idx):
                stack.append(
                    (query_idx[pair_idx], self.children[starts[pair_idx] + offsets])
                )


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
