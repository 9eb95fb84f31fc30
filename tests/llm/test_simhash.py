"""Tests for SimHash near-duplicate detection against a brute-force reference."""

import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from eventlens.llm import queries, simhash
from tests.llm.components import component_labels
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import make_df, rows


def fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits))
        or "0",
        2,
    )


def build_adjacency_matrix(fingerprints: list[int], max_distance: int) -> np.ndarray:
    values = np.array(fingerprints, np.uint64)
    return np.bitwise_count(values[:, None] ^ values) <= max_distance


def test_edge_case_texts_and_tied_bits_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "one two three four",
        "a b c a b c a b",
        generate_text(1, 30_000),
        generate_text(1, 30_000) + " more",
    ]
    fingerprints = list(map(fingerprint, texts))
    actual = rows(simhash.near_duplicates(documents(spark, texts)))
    assert [(value % 2**64, component) for _, value, component in actual] == list(
        zip(fingerprints, component_labels(build_adjacency_matrix(fingerprints, 2)))
    )


def test_sample_corpus_components_match_brute_force(roomy, sample_corpus):
    texts = (
        pq.read_table(sample_corpus / "documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    fingerprints = list(map(fingerprint, texts))
    expected = zip(
        range(len(texts)),
        (f"{value:016x}" for value in fingerprints),
        component_labels(build_adjacency_matrix(fingerprints, 2)),
    )
    assert rows(queries.simhash_components(roomy, sample_corpus)) == list(expected)


@pytest.mark.parametrize(
    ("distance", "shard_size"), [(2, 2048), (2, 3), (0, 3), (3, 40), (6, 2048)]
)
def test_spanning_edges_preserve_components_for_any_shard_size(
    roomy, side_by_side, request, distance, shard_size
):
    def check(distance: int, shard_size: int) -> None:
        rng = random.Random(distance)
        centers = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(60))]
        bit_flips = (
            rng.sample(range(64), rng.randint(0, distance + 2)) for _ in range(900)
        )
        variants = {
            rng.choice(centers[:1] * 30 + centers) ^ sum(1 << bit for bit in bits)
            for bits in bit_flips
        }
        fingerprints = sorted(
            variants | {centers[2] ^ rng.getrandbits(14) << 50 for _ in range(60)}
        )
        signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()

        adjacency = np.eye(len(fingerprints), dtype=bool)
        for a, b in rows(
            simhash.find_spanning_edges(
                make_df(roomy, "fingerprint bigint", zip(signed)), distance, shard_size
            )
        ):
            adjacency[signed.index(a), signed.index(b)] = True
        assert component_labels(adjacency | adjacency.T) == component_labels(
            build_adjacency_matrix(fingerprints, distance)
        )

    side_by_side(request, check)


def test_dense_cluster_yields_sparse_spanning_edges(roomy):
    fingerprints_df = roomy.range(4096).toDF("fingerprint")
    assert (
        4095
        <= simhash.find_spanning_edges(fingerprints_df, 2, 2048).count()
        < 4096 * 28
    )


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    text = generate_text(1, 3000)
    records = [
        (9, text),
        (5, f"{text} ka"),
        (5, f"{text} ka"),
        (None, text),
        (None, "alone"),
        (7, None),
        (8, ""),
    ]
    deduplicated_df = simhash.drop_near_duplicates(
        make_df(spark, "doc_id bigint, text string", records)
    )
    assert rows(deduplicated_df) == [(5, f"{text} ka"), (7, None), (None, "alone")]


def test_rejects_max_distance_too_large_to_guarantee_a_shared_byte(spark):
    with pytest.raises(ValueError, match="max_distance"):
        simhash.find_spanning_edges(spark.range(1).toDF("fingerprint"), 8, 10)
