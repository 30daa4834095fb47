"""In-memory connected components and spanning forests for the edges of a single task."""

import numpy as np


def spanning_forest(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowest node in each node's component, and a boolean mask of the spanning forest's edges.

    Each row of ``edges`` is a pair of node indices. The mask selects fewer edges than there are nodes.
    """
    root = np.arange(edges.max(initial=-1) + 1)
    is_forest_edge = np.zeros(len(edges), dtype=bool)
    crossing_edges = np.flatnonzero(edges[:, 0] != edges[:, 1])
    while len(crossing_edges):
        lower_root, higher_root = np.sort(root[edges[crossing_edges]], axis=1).T
        np.minimum.at(root, higher_root, lower_root)
        merge_candidates = np.flatnonzero(root[higher_root] == lower_root)
        _, first_per_tree = np.unique(higher_root[merge_candidates], return_index=True)
        is_forest_edge[crossing_edges[merge_candidates[first_per_tree]]] = True
        while (root[root] != root).any():
            root = root[root]
        crossing_edges = crossing_edges[root[lower_root] != root[higher_root]]
    return root, is_forest_edge
