"""Link similar vectors within or across shards using recall-audited HNSW search and exact cosine verification."""

from __future__ import annotations

import io
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from eventlens.llm import hnsw
from eventlens.llm.arrays import find_equal_runs, union_find

# Graph search uses single precision, so relax the candidate threshold by this much.
_ROUNDING_TOLERANCE = 1e-4
_MAX_COSINES_IN_MEMORY = 1 << 20


@dataclass(frozen=True)
class SearchConfig:
    """Settings for linking vectors whose cosine similarity is at least ``threshold``.

    Each graph holds at most about ``shard_size`` vectors. The beam width starts at ``first_beam`` and doubles until
    ``audit_size`` sample queries reach the target ``recall``, measured against brute force. If no width up to
    ``last_beam`` does, the search falls back to brute force.
    """

    threshold: float = 0.98
    recall: float = 0.98
    shard_size: int = 16_384
    audit_size: int = 256
    first_beam: int = 16
    last_beam: int = 512

    def __post_init__(self):
        if (
            not 0 < self.threshold < 1
            or not 0 < self.recall <= 1
            or min(self.shard_size, self.first_beam) < 1
        ):
            raise ValueError(
                "threshold and recall must lie between 0 and 1, and sizes be positive"
            )


@dataclass
class Shard:
    """Distinct vectors with their node ids, occurrence counts and HNSW graph.

    ``clumps`` maps each vector to its cluster: a connected component of the graph edges that meet the threshold,
    identified by its first member's index. Matching one member retrieves the whole cluster, so large groups of
    near-duplicates are covered regardless of beam width.
    """

    nodes: np.ndarray
    copies: np.ndarray
    vectors: np.ndarray
    clumps: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(
        cls,
        nodes: np.ndarray,
        copies: np.ndarray,
        vectors: np.ndarray,
        threshold: float,
    ) -> Shard:
        normalized = _normalize_stable(vectors).astype(np.float32)
        layers = hnsw.build(normalized)
        cluster_ids = np.arange(len(nodes))
        for neighbours in layers[-1].T:
            is_similar = (
                hnsw.neighbour_cosines(normalized, normalized, neighbours[:, None])[
                    :, 0
                ]
                >= threshold - _ROUNDING_TOLERANCE
            )
            cluster_ids = union_find(
                cluster_ids, np.flatnonzero(is_similar), neighbours[is_similar]
            )
        return cls(nodes, copies, vectors, cluster_ids, layers)

    @classmethod
    def from_bytes(cls, data: bytes) -> Shard:
        nodes, copies, vectors, cluster_ids, *layers = np.load(
            io.BytesIO(data)
        ).values()
        return cls(
            nodes,
            copies,
            vectors,
            cluster_ids,
            [links.astype(np.int32) for links in layers],
        )

    def to_bytes(self) -> bytes:
        layers = (
            links.astype(np.min_scalar_type(-len(links))) for links in self.layers
        )
        np.savez(
            buffer := io.BytesIO(),
            self.nodes,
            self.copies,
            self.vectors,
            self.clumps,
            *layers,
        )
        return buffer.getvalue()

    @cached_property
    def exact(self) -> np.ndarray:
        return _normalize_stable(self.vectors)

    @cached_property
    def rounded(self) -> np.ndarray:
        return self.exact.astype(np.float32)

    @cached_property
    def members(self) -> dict[int, np.ndarray]:
        order = np.argsort(self.clumps, kind="stable")
        starts, _ = find_equal_runs(self.clumps[order])
        return dict(zip(order[starts].tolist(), np.split(order, starts[1:])))

    def hits(
        self, queries: np.ndarray, beam: int | None, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query indices and cluster ids of candidate matches. Use brute force if ``beam`` is None."""
        min_similarity = threshold - _ROUNDING_TOLERANCE
        if beam is not None:
            query_idx, match_idx = hnsw.search(
                self.rounded, self.layers, queries, beam, min_similarity
            )
            return query_idx, self.clumps[match_idx]
        query_clusters = [
            np.unique(self.clumps[self.rounded @ query >= min_similarity])
            for query in queries
        ]
        return np.repeat(
            np.arange(len(queries)), list(map(len, query_clusters))
        ), np.concatenate(query_clusters)


@dataclass
class Links:
    """The linked-vector count and component root for each of ``nodes``, plus the audited beam width and recall."""

    nodes: np.ndarray
    counts: np.ndarray
    roots: np.ndarray
    beam: int
    recall: float


def link_shards(left: Shard, right: Shard, config: SearchConfig) -> Links:
    """Search each shard with the other's vectors. A link found in either direction counts once per endpoint."""
    same_shard = left is right
    pairs, beam, recall = _find_candidate_pairs(left, right, config)
    if same_shard:
        pairs = np.vstack(
            [np.sort(pairs, axis=1), np.stack([left.clumps, left.clumps], axis=1)]
        )
    else:
        rev_pairs, rev_beam, rev_recall = _find_candidate_pairs(right, left, config)
        pairs = np.vstack([pairs, rev_pairs[:, ::-1]])
        beam = max(beam, rev_beam)
        recall = min(recall, rev_recall)

    nodes = left.nodes if same_shard else np.concatenate([left.nodes, right.nodes])
    right_offset = len(nodes) - len(right.nodes)
    counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    edges = []
    for left_cluster, right_cluster in np.unique(pairs, axis=0).tolist():
        rows = left.members[left_cluster]
        columns = right.members[right_cluster]
        same_cluster = same_shard and left_cluster == right_cluster
        block_size = max(1, _MAX_COSINES_IN_MEMORY // len(columns))
        for start in range(0, len(rows) - same_cluster, block_size):
            block = rows[start : start + block_size]
            adjacency = left.exact[block] @ right.exact[columns].T >= config.threshold
            if same_cluster:
                adjacency &= block[:, None] < columns
            counts[block] += adjacency @ right.copies[columns]
            counts[columns + right_offset] += left.copies[block] @ adjacency
            edges.append(
                _spanning_edges(
                    adjacency, np.concatenate([block, columns + right_offset])
                )
            )
    if edges:
        roots = union_find(roots, *np.concatenate(edges, axis=1))
    linked_idx = np.flatnonzero(counts)
    return Links(
        nodes[linked_idx], counts[linked_idx], nodes[roots[linked_idx]], beam, recall
    )


def _find_candidate_pairs(
    query_shard: Shard, index_shard: Shard, config: SearchConfig
) -> tuple[np.ndarray, int, float]:
    """Return candidate (query cluster, index cluster) pairs, the beam width that passed the audit, and its recall.

    Links may be too rare to appear in a sample, so the audit also uses synthetic queries: indexed vectors rotated
    to exactly the similarity threshold, which is the worst case. Both query sets must reach the target recall.
    """
    rng = np.random.default_rng(0)
    sample_idx = rng.permutation(len(query_shard.nodes))[: config.audit_size]
    sources = index_shard.exact[
        rng.integers(len(index_shard.nodes), size=config.audit_size)
    ]
    real = query_shard.rounded[sample_idx]
    synthetic = _rotate_randomly(sources, config.threshold, rng).astype(np.float32)
    ground_truths = [
        queries @ index_shard.rounded.T >= config.threshold - _ROUNDING_TOLERANCE / 2
        for queries in (real, synthetic)
    ]
    if query_shard is index_shard:
        ground_truths[0][np.arange(len(sample_idx)), sample_idx] = False

    beam, recall = config.first_beam, 0.0
    while beam <= config.last_beam:
        results = [
            index_shard.hits(queries, beam, config.threshold)
            for queries in (real, synthetic)
        ]
        recall = min(
            _compute_recall(truth, hits, index_shard.clumps)
            for truth, hits in zip(ground_truths, results)
        )
        if recall >= config.recall:
            break
        beam *= 2
    else:
        beam, recall = None, 1.0
    query_idx, cluster_ids = index_shard.hits(
        query_shard.rounded, beam, config.threshold
    )
    return (
        np.stack([query_shard.clumps[query_idx], cluster_ids], axis=1),
        beam or len(index_shard.nodes),
        recall,
    )


def _compute_recall(
    ground_truth: np.ndarray,
    hits: tuple[np.ndarray, np.ndarray],
    cluster_ids: np.ndarray,
) -> float:
    """Return the mean recall over queries with at least one true link, or 1.0 if there are none."""
    retrieved = np.zeros_like(ground_truth)
    retrieved[hits] = True
    n_relevant = ground_truth.sum(axis=1)
    recalls = (retrieved[:, cluster_ids] & ground_truth).sum(axis=1)[
        n_relevant > 0
    ] / n_relevant[n_relevant > 0]
    return float(recalls.mean()) if len(recalls) else 1.0


def _spanning_edges(adjacency: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Reduce a bipartite adjacency matrix to one edge per node, preserving its connected components.

    ``nodes`` labels the matrix's rows, followed by its columns.
    """
    rows, columns = np.nonzero(adjacency)
    return np.stack(
        [
            nodes,
            nodes[union_find(np.arange(len(nodes)), rows, len(adjacency) + columns)],
        ]
    )


def _rotate_randomly(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each unit vector in a random direction so that its similarity to the original is ``cosine``."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    return cosine * vectors + np.sqrt(1 - cosine**2) * _l2_normalize(orthogonal)


def _normalize_stable(vectors: np.ndarray) -> np.ndarray:
    """Return double-precision unit vectors, rescaling first to avoid overflow and underflow."""
    return _l2_normalize(
        vectors.astype(float) / np.abs(vectors).max(axis=1, keepdims=True)
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
