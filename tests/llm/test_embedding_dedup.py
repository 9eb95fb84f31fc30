"""Tests for near-duplicate embedding detection against a brute-force reference."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from eventlens.llm import hnsw, queries
from eventlens.llm.embedding_dedup import find_near_duplicates
from eventlens.llm.shard_search import SearchConfig, Shard, link_shards
from tests.llm.components import component_labels
from tests.support import rows


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_test_vectors() -> np.ndarray:
    """Generate singletons, pairs on both sides of the threshold, a chain, and near- and exact-duplicate clusters."""
    rng = np.random.default_rng(5)
    base = unit(rng.normal(size=(700, 32)))
    perturbed = base[:150] + rng.uniform(0.1, 0.3, (150, 1)) * unit(
        rng.normal(size=(150, 32))
    )
    chain = np.pad(
        np.stack([f(0.15 * np.arange(20)) for f in (np.cos, np.sin)], axis=1),
        [(0, 0), (0, 30)],
    )
    cluster = base[-1] + 0.14 * unit(rng.normal(size=(400, 32)))
    vectors = np.vstack(
        [base, 3 * perturbed, chain, cluster, np.tile(base[0], (300, 1))]
    ).astype(np.float32)
    return vectors[rng.permutation(len(vectors))]


def build_shard(vectors: np.ndarray, start_id: int = 0) -> Shard:
    return Shard.build(
        start_id + np.arange(len(vectors)),
        np.ones(len(vectors), np.int64),
        vectors.astype(float),
        0.98,
    )


@pytest.mark.parametrize("shard_size", [250, 16_384])
def test_links_and_components_match_brute_force(spark, shard_size):
    vectors = make_test_vectors()
    labels = (np.arange(len(vectors)) % 7 == 0).astype(np.int32)
    normalized = unit(vectors.astype(float))
    adjacency = (normalized @ normalized.T >= 0.98) & (labels[:, None] == labels)
    table = pa.table(
        {"vec_id": np.arange(len(vectors)), "embedding": list(vectors), "label": labels}
    )

    result = find_near_duplicates(
        spark.createDataFrame(table), SearchConfig(shard_size=shard_size)
    )
    assert rows(result.vectors) == list(
        zip(range(len(vectors)), adjacency.sum(axis=1) - 1, component_labels(adjacency))
    )
    audits = result.audits.collect()
    assert len(audits) == (16 if shard_size == 250 else 2) and all(
        audit.recall >= 0.98 for audit in audits
    )


def test_sample_embeddings_match_brute_force(roomy, sample_corpus):
    table = pq.read_table(sample_corpus / "embeddings.parquet").sort_by("vec_id")
    normalized = unit(np.array(table["embedding"].to_pylist()))
    labels = table["label"].to_numpy()
    adjacency = (normalized @ normalized.T >= 0.98) & (labels[:, None] == labels)
    _, n_links, components, _, recalls = zip(
        *rows(queries.embedding_components(roomy, sample_corpus))
    )
    assert (
        list(n_links) == (adjacency.sum(axis=1) - 1).tolist() and min(recalls) >= 0.98
    )
    assert (
        list(components)
        == table["vec_id"].take(component_labels(adjacency)).to_pylist()
    )


def test_degenerate_vectors_have_no_links(spark, odd_corpus):
    assert rows(
        queries.embedding_components(spark, odd_corpus).drop("audited_recall")
    ) == [
        *[(1, 2, 1, True)] * 2,
        *((vec_id, 0, vec_id, True) for vec_id in range(3, 8)),
        (None, 0, None, True),
        (None, 2, 1, False),
    ]


def test_handles_extreme_values_and_mixed_dimensions(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [
        [1e-300, 0.0],
        [1e300, -0.0],
        [nan, 1.0],
        [nan, 1.0],
        [inf, 1.0],
        [inf, 1.0],
        [1.0],
        [2.0],
        [-1.0],
    ]
    df = spark.createDataFrame(
        [(n, vector, "x") for n, vector in enumerate(vectors)],
        "vec_id long, embedding array<double>, label string",
    )
    assert [row[2] for row in rows(find_near_duplicates(df).vectors)] == [
        0,
        0,
        2,
        3,
        4,
        5,
        6,
        6,
        8,
    ]


def test_hnsw_layer_sizes_and_nearest_neighbour_recall():
    rng = np.random.default_rng(1)
    vectors, query_vectors = (
        unit(rng.normal(size=(count, 16))).astype(np.float32) for count in (3000, 200)
    )
    layers = hnsw.build(vectors)
    assert list(map(len, layers)) == [11, 187, 3000]
    matches = set(zip(*hnsw.search(vectors, layers, query_vectors, 16, -1.0)))
    assert len(matches) == 200 * 16
    assert (
        len(matches & set(enumerate((query_vectors @ vectors.T).argmax(axis=1))))
        >= 0.95 * 200
    )


@pytest.mark.parametrize("last_beam", [1, 512])
def test_beam_width_increases_until_recall_audit_passes(last_beam):
    rng = np.random.default_rng(2)
    vectors = unit(rng.normal(size=(1500, 64)))
    near_duplicates = vectors + 0.15 * unit(rng.normal(size=vectors.shape))
    result = link_shards(
        build_shard(vectors),
        build_shard(near_duplicates[::-1], 1500),
        SearchConfig(first_beam=1, last_beam=last_beam),
    )
    assert (
        result.recall >= 0.98
        and len(result.nodes) >= 0.99 * 3000
        and set(result.counts) == {1}
    )
    assert result.beam == 1500 if last_beam == 1 else 1 < result.beam < 128
