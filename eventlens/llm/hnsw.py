"""A hierarchical navigable small-world (HNSW) index over the unit vectors of one shard.

Searches run in batches of hundreds, so each step takes only a few vectorized operations. Vectors must be in random
order, because each layer is simply a prefix of them, ``MAX_LINKS`` times smaller than the layer below.
"""

from collections.abc import Iterator

import numpy as np

from eventlens.llm.arrays import find_equal_runs, concat_ranges

MAX_LINKS = 16
NO_NODE = -1

_BUILD_BEAM_WIDTH = 48
_SEARCH_BATCH_SIZE = 256
_CPU_CACHE_BYTES = 1 << 18

# A beam entry: "mark" is 2 * node, plus 1 if there is nothing left to expand; "distance" is 2 - cosine.
# Positive floats sort in the same order as their bit patterns, so sorting a beam as int64 puts the nearest first.
_PLACE = np.dtype([("mark", "<i4"), ("distance", "<f4")])
_SORTABLE = np.dtype("<i8")


def build(vectors: np.ndarray) -> list[np.ndarray]:
    """Build the graph layers, top layer first. Each has one row per node with up to ``2 * MAX_LINKS`` neighbours."""
    sizes = [len(vectors)]
    while sizes[-1] > 2 * MAX_LINKS:
        sizes.append(sizes[-1] // MAX_LINKS)
    layers: list[np.ndarray] = []
    for size in reversed(sizes):
        links = np.full((size, 2 * MAX_LINKS), NO_NODE, np.int32)
        n_inserted = 1
        while n_inserted < size:
            new_nodes = np.arange(
                n_inserted,
                min(size, n_inserted + min(_SEARCH_BATCH_SIZE, 1 + n_inserted // 2)),
            )
            upper_layers = [layer for layer in layers if len(layer) <= n_inserted]
            _insert_nodes(
                vectors,
                links,
                new_nodes,
                _greedy_descend(vectors, upper_layers, vectors[new_nodes]),
            )
            n_inserted += len(new_nodes)
        layers.append(links)
    return layers


def search(
    vectors: np.ndarray,
    layers: list[np.ndarray],
    queries: np.ndarray,
    beam_width: int,
    min_cosine: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and node indices of beam search results with cosine similarity of at least ``min_cosine``."""
    query_indices = [np.empty(0, np.int64)]
    matched_nodes = [np.empty(0, np.int64)]
    for start in range(0, len(queries), _SEARCH_BATCH_SIZE):
        batch = queries[start : start + _SEARCH_BATCH_SIZE]
        nodes, cosines = _search_layer(
            vectors,
            layers[-1],
            batch,
            _greedy_descend(vectors, layers[:-1], batch),
            beam_width,
        )
        rows, ranks = np.nonzero(cosines >= min_cosine)
        query_indices.append(start + rows)
        matched_nodes.append(nodes[rows, ranks])
    return np.concatenate(query_indices), np.concatenate(matched_nodes)


def neighbour_cosines(
    vectors: np.ndarray, queries: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Return the cosine similarity of each query to its row of nodes, with ``-inf`` for ``NO_NODE`` entries."""
    cosines = np.empty((*nodes.shape, 1), vectors.dtype)
    for rows, node_vectors in _gather_vector_batches(vectors, nodes):
        np.matmul(node_vectors, queries[rows, :, None], out=cosines[rows])
    return np.where(nodes == NO_NODE, -np.inf, cosines[:, :, 0])


def _gather_vector_batches(
    vectors: np.ndarray, nodes: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield consecutive row slices of ``nodes`` with their vectors, in batches sized to fit the CPU cache."""
    batch_size = max(1, _CPU_CACHE_BYTES // (nodes.shape[1] * vectors[0].nbytes))
    for start in range(0, len(nodes), batch_size):
        rows = slice(start, start + batch_size)
        yield rows, vectors.take(nodes[rows], axis=0, mode="clip")


def _greedy_descend(
    vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray
) -> np.ndarray:
    """Return each query's entry point, found by greedy search from node 0 down through ``layers``."""
    entry_points = np.zeros(len(queries), np.int32)
    for links in layers:
        entry_points = _search_layer(vectors, links, queries, entry_points, 1)[0][:, 0]
    return entry_points


def _search_layer(
    vectors: np.ndarray,
    links: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run a beam search, expanding each query's nearest unexpanded node until its top ``beam_width`` are expanded."""
    results = np.empty((len(queries), beam_width), _SORTABLE)
    active = np.arange(len(queries))
    neighbours = np.full((len(queries), links.shape[1]), NO_NODE, np.int32)
    neighbours[:, 0] = entry_points
    beams = np.full(
        (len(queries), beam_width + links.shape[1]),
        np.array((NO_NODE, np.inf), _PLACE).view(_SORTABLE),
    )
    visited = np.zeros(len(queries) * (len(links) + 1), bool)
    while len(active):
        flat_indices = (active * (len(links) + 1) + 1)[:, None] + neighbours
        neighbours = np.where(visited.take(flat_indices), NO_NODE, neighbours)
        visited[flat_indices] = True
        beam_entries = beams.view(_PLACE)
        beam_entries["mark"][:, beam_width:] = np.maximum(2 * neighbours, NO_NODE)
        beam_entries["distance"][:, beam_width:] = 2 - neighbour_cosines(
            vectors, queries, neighbours
        )
        beams.sort(axis=1)

        best = np.arange(len(active)), (
            beam_entries["mark"][:, :beam_width] & 1
        ).argmin(axis=1)
        marks = beam_entries["mark"][best]
        beam_entries["mark"][best] = marks | 1
        if (done := marks % 2 == 1).any():
            results[active[done]] = beams[done, :beam_width]
            active, beams, queries, marks = (
                rows.compress(~done, axis=0) for rows in (active, beams, queries, marks)
            )
        neighbours = links.take(marks >> 1, axis=0)
    result_entries = results.view(_PLACE)
    return result_entries["mark"] >> 1, 2 - result_entries["distance"]


def _insert_nodes(
    vectors: np.ndarray,
    links: np.ndarray,
    new_nodes: np.ndarray,
    entry_points: np.ndarray,
) -> None:
    """Link new nodes bidirectionally to neighbours selected from the search results and the other new nodes."""
    candidates, _ = _search_layer(
        vectors, links, vectors[new_nodes], entry_points, _BUILD_BEAM_WIDTH
    )
    pairwise_cosines = vectors[new_nodes] @ vectors[new_nodes].T
    np.fill_diagonal(pairwise_cosines, -np.inf)
    batch_neighbours = new_nodes[
        np.argsort(-pairwise_cosines, axis=1)[:, : min(MAX_LINKS, len(new_nodes) - 1)]
    ]
    links[new_nodes, :MAX_LINKS] = selected = _select_diverse_neighbours(
        vectors, new_nodes, np.hstack([candidates, batch_neighbours]), MAX_LINKS
    )

    ranks, source_indices = np.nonzero(selected.T != NO_NODE)
    targets = selected[source_indices, ranks]
    sources = new_nodes[source_indices]
    one_way_edges = np.flatnonzero((links[targets] != sources[:, None]).all(axis=1))
    one_way_edges = one_way_edges[np.argsort(targets[one_way_edges], kind="stable")]
    starts, lengths = find_equal_runs(targets[one_way_edges])
    unique_targets = targets[one_way_edges][starts]
    slots = concat_ranges(0, lengths)
    incoming = np.full((len(unique_targets), MAX_LINKS), NO_NODE, np.int32)
    within_limit = slots < MAX_LINKS
    incoming[
        np.repeat(np.arange(len(unique_targets)), lengths)[within_limit],
        slots[within_limit],
    ] = sources[one_way_edges][within_limit]

    merged_links = -np.sort(-np.hstack([links[unique_targets], incoming]), axis=1)
    links[unique_targets] = merged_links[:, : 2 * MAX_LINKS]
    overflow_rows = np.flatnonzero(merged_links[:, 2 * MAX_LINKS] != NO_NODE)
    for start in range(0, len(overflow_rows), _SEARCH_BATCH_SIZE):
        rows = overflow_rows[start : start + _SEARCH_BATCH_SIZE]
        links[unique_targets[rows]] = _select_diverse_neighbours(
            vectors, unique_targets[rows], merged_links[rows], 2 * MAX_LINKS
        )


def _select_diverse_neighbours(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, count: int
) -> np.ndarray:
    """Select candidates nearest first, deprioritizing any that are closer to a selected neighbour than to the node."""
    cosines = neighbour_cosines(vectors, vectors[nodes], candidates)
    order = np.argsort(-cosines, axis=1)
    candidates, cosines = (
        np.take_along_axis(values, order, axis=1) for values in (candidates, cosines)
    )
    is_closer = np.empty((*candidates.shape, candidates.shape[1]), bool)
    for rows, candidate_vectors in _gather_vector_batches(vectors, candidates):
        np.greater(
            candidate_vectors @ np.ascontiguousarray(candidate_vectors.mT),
            cosines[rows, None, :],
            out=is_closer[rows],
        )
    is_pruned = candidates == NO_NODE
    for rank in range(candidates.shape[1] - 1):
        is_pruned[:, rank + 1 :] |= (
            is_closer[:, rank, rank + 1 :] & ~is_pruned[:, rank, None]
        )
    return np.take_along_axis(
        candidates, np.argsort(is_pruned, axis=1, kind="stable")[:, :count], axis=1
    )
