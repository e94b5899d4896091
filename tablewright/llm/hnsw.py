"""Hierarchical navigable small-world (HNSW) index for one shard (Malkov and Yashunin, 2018).

Nodes are unit vectors in random order, so each layer can simply hold a prefix of the layer below.
Searches and insertions are batched and vectorized with NumPy.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

NO_NODE = -1
QUERY_BATCH_SIZE = 512
_MAX_VALUES_PER_CHUNK = 1 << 20


class Graph(NamedTuple):
    """An HNSW graph: unit vectors and per-layer adjacency lists, bottom layer first."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    def nearest(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return up to ``beam`` approximate nearest neighbours per query, most similar first."""
        seeds = np.zeros((len(queries), 1), np.int32)
        for layer in reversed(self.layers[1:]):
            seeds = _search_layer(
                self.vectors, layer, queries, seeds, max(1, beam // 8)
            )
        return _search_layer(self.vectors, self.layers[0], queries, seeds, beam)

    def spread(
        self, queries: np.ndarray, seeds: np.ndarray, min_similarity: float
    ) -> np.ndarray:
        """Run a breadth-first range search from each query's seeds and return a mask of matches.

        Only nodes with at least ``min_similarity`` to the query are matched and expanded.
        """
        rows = np.arange(len(queries))[:, None]
        matches, visited, reached = np.zeros(
            (3, len(queries), len(self.vectors) + 1), bool
        )
        visited[:, NO_NODE] = reached[rows, seeds] = True
        while (frontier := np.flatnonzero(reached > visited)).size:
            visited |= reached
            for query_idx, nodes in iter_cell_chunks(
                frontier, matches.shape[1], queries.shape[1]
            ):
                in_range = (
                    np.vecdot(queries[query_idx], self.vectors[nodes]) >= min_similarity
                )
                matches[query_idx[in_range], nodes[in_range]] = True
                reached[query_idx[in_range, None], self.layers[0][nodes[in_range]]] = (
                    True
                )
        return matches[:, :NO_NODE]


def iter_cell_chunks(
    flat_indices: np.ndarray, width: int, n_dimensions: int
) -> Iterator[tuple]:
    """Yield flat indices as (rows, columns), chunked to bound memory when gathering vectors."""
    chunk_size = max(1, _MAX_VALUES_PER_CHUNK // n_dimensions)
    for start in range(0, len(flat_indices), chunk_size):
        yield np.divmod(flat_indices[start : start + chunk_size], width)


def layer_sizes(n_nodes: int, n_neighbours: int) -> list[int]:
    """Return the node count of each layer, from the bottom up to the single entry point."""
    sizes = [n_nodes]
    while sizes[-1] > 1:
        sizes.append(max(1, sizes[-1] // max(2, n_neighbours)))
    return sizes


def build_graph(vectors: np.ndarray, n_neighbours: int, beam: int) -> Graph:
    """Build the graph top-down, copying each layer from the one above and inserting more nodes."""
    layers = [np.full((1, 2 * n_neighbours), NO_NODE, np.int32)]
    for size in reversed(layer_sizes(len(vectors), n_neighbours)[:-1]):
        n_inserted = len(layers[0])
        layer = np.pad(
            layers[0], ((0, size - n_inserted), (0, 0)), constant_values=NO_NODE
        )
        layers.insert(0, layer)
        while n_inserted < size:
            stop = min(
                size,
                n_inserted + min(QUERY_BATCH_SIZE, max(n_neighbours, n_inserted // 2)),
            )
            batch = np.arange(n_inserted, stop, dtype=np.int32)
            # Nodes in the same batch are not in the graph yet, so compare them by brute force.
            batch_neighbours = batch[
                np.argsort(-vectors[batch] @ vectors[batch].T)[:, :n_neighbours]
            ]
            candidates = np.hstack(
                [Graph(vectors, layers).nearest(vectors[batch], beam), batch_neighbours]
            )
            selected = _choose_neighbours(vectors, batch, candidates, n_neighbours)
            _add_bidirectional_links(
                vectors, layer, np.repeat(batch, selected.shape[1]), selected.ravel()
            )
            n_inserted = stop
    return Graph(vectors, layers)


def _similarities(
    vectors: np.ndarray, nodes: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    return np.where(
        nodes == NO_NODE, -np.inf, np.matvec(vectors.take(nodes, axis=0), queries)
    )


def _search_layer(
    vectors: np.ndarray,
    layer: np.ndarray,
    queries: np.ndarray,
    seeds: np.ndarray,
    beam: int,
) -> np.ndarray:
    """Run a best-first search until each query's top ``beam`` nodes have all been expanded."""
    beam = max(seeds.shape[1], min(beam, len(layer)))
    nodes = np.pad(seeds, ((0, 0), (0, beam - seeds.shape[1])), constant_values=NO_NODE)
    distances = -_similarities(vectors, nodes, queries)
    pending = nodes != NO_NODE
    visited = np.zeros((len(queries), len(layer) + 1), bool)
    visited[:, NO_NODE] = visited[np.arange(len(queries))[:, None], nodes] = True
    while (active := np.flatnonzero(pending.any(axis=1))).size:
        best = active, pending[active].argmax(axis=1)
        pending[best] = False
        neighbours = layer[nodes[best]]
        neighbours[visited[active[:, None], neighbours]] = NO_NODE
        visited[active[:, None], neighbours] = True
        all_distances = np.hstack(
            [distances[active], -_similarities(vectors, neighbours, queries[active])]
        )
        order = np.argsort(all_distances, kind="stable")[:, :beam]
        order += np.arange(len(active))[:, None] * all_distances.shape[1]
        distances[active] = all_distances.take(order)
        nodes[active] = np.hstack([nodes[active], neighbours]).take(order)
        pending[active] = np.hstack([pending[active], neighbours != NO_NODE]).take(
            order
        )
    return nodes


def _choose_neighbours(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, max_neighbours: int
) -> np.ndarray:
    """Select neighbours, preferring candidates closer to the node than to any already selected.

    This preserves edges out of dense clusters. The nearest pruned candidates fill remaining slots.
    """
    candidates = np.where(candidates == nodes[:, None], NO_NODE, candidates)
    similarities = _similarities(vectors, candidates, vectors[nodes])
    order = np.argsort(-similarities)
    candidates, similarities = (
        np.take_along_axis(arr, order, 1) for arr in (candidates, similarities)
    )
    candidate_vectors = vectors.take(candidates, axis=0)
    dominates = np.triu(
        candidate_vectors @ candidate_vectors.mT > similarities[:, None, :], 1
    )
    pruned = candidates == NO_NODE
    for rank in range(candidates.shape[1]):
        pruned |= dominates[:, rank] & ~pruned[:, [rank]]
    return np.take_along_axis(
        candidates, np.argsort(pruned, kind="stable")[:, :max_neighbours], 1
    )


def _add_bidirectional_links(
    vectors: np.ndarray, layer: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> None:
    """Add edges in both directions, pruning neighbour lists that exceed the maximum degree."""
    src = src[dst != NO_NODE]
    dst = dst[dst != NO_NODE]
    affected = np.union1d(src, dst)
    max_degree = layer.shape[1]
    sources = np.concatenate(
        [src, dst, np.repeat(affected, max_degree)], dtype=np.int64
    )
    targets = np.concatenate([dst, src, layer[affected].ravel()])
    edges = np.sort((sources << 32 | targets)[targets != NO_NODE])
    edges = edges[np.diff(edges, prepend=-1) > 0]
    starts = np.searchsorted(edges, affected.astype(np.int64) << 32)
    degrees = np.diff(starts, append=len(edges))
    targets = np.append(edges & 0xFFFFFFFF, NO_NODE)
    padded_widths = np.maximum(max_degree, -(-degrees // 8) * 8)
    for width in np.unique(padded_widths):
        bucket = np.flatnonzero(padded_widths == width)
        slots = np.arange(width)
        for rows in np.split(
            bucket, range(QUERY_BATCH_SIZE, len(bucket), QUERY_BATCH_SIZE)
        ):
            neighbours = targets[
                np.where(slots < degrees[rows, None], starts[rows, None] + slots, -1)
            ]
            if width > max_degree:
                neighbours = _choose_neighbours(
                    vectors, affected[rows], neighbours, max_degree
                )
            layer[affected[rows]] = neighbours
