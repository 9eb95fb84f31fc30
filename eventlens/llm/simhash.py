"""SimHash near-duplicate detection using an inverted index keyed by (position, byte).

Fingerprints within Hamming distance d match in at least 8 - d of their eight bytes. The index keeps a posting list
for each (position, byte), counts the lists that each pair shares, and verifies the pairs that reach that minimum.

Each posting list holds about 1/256 of the corpus, so the index is sharded by intersections of lists. A shard holds
the fingerprints that match at a set of positions, and covers the pairs for which those are the first matching
positions. An oversized shard is split on the next matching position, which preserves every pair and leaves at most
256^d fingerprints in a fully split shard.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.arrays import (
    slice_by_weight,
    find_equal_runs,
    union_find,
    concat_ranges,
)
from eventlens.llm.documents import document_key
from eventlens.llm.tasks import make_text_udf
from eventlens.operators.combine import salted_join, union_all
from eventlens.operators.components import connected_components
from eventlens.scratch import materialize_summary

_SEED = 42
_FINGERPRINT_BYTES = 8
_INITIAL_SHARD_POSITIONS = 3
_MAX_SHINGLES_IN_MEMORY = 1 << 14
_MAX_PAIRS_IN_MEMORY = 1 << 20
_SHARD_KEYS = ["mask", "shared"]


def fingerprint(text: Column | str, shingle_size: int = 3) -> Column:
    """Return the 64-bit SimHash as a bigint: the bits set in over half of the word shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``shingle_size`` words
    forms a single shingle. A null text or one without words returns zero.
    """

    def fingerprint_batch(texts: list[bytes]) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(raw_text, shingle_size) for raw_text in texts],
            pa.int64(),
        )

    return make_text_udf(fingerprint_batch, "long")(text)


def near_duplicates(
    docs: DataFrame,
    shingle_size: int = 3,
    max_distance: int = 2,
    shard_size: int = 2048,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every input row.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``, and each connected
    component is identified by its minimum ``doc_id``. Texts without words are linked like any other, and duplicate
    rows are preserved. Rows with a null id still link other documents transitively, and a component containing
    only such rows has a null ``component_id``.
    """
    fingerprints, labelled = _find_components(
        docs, shingle_size, max_distance, shard_size
    )
    component_ids = _select_representatives(labelled, "component").select(
        "component", F.col("doc.doc_id").alias("component_id")
    )
    lookup = salted_join(
        labelled.drop("doc"), component_ids, ["component"], salt="fingerprint"
    )
    return salted_join(fingerprints, lookup, ["fingerprint"], salt="doc").select(
        "doc.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_size: int = 3,
    max_distance: int = 2,
    shard_size: int = 2048,
) -> DataFrame:
    """Keep exactly one row per component, with all its columns, choosing the minimum id (nulls last)."""
    _, labelled = _find_components(docs, shingle_size, max_distance, shard_size)
    keyed_docs = docs.select(
        document_key(docs), F.struct("*").alias("row")
    ).dropDuplicates(["doc"])
    return keyed_docs.join(
        _select_representatives(labelled, "component"), "doc", "left_semi"
    ).select("row.*")


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Return edges ``a, b`` between distinct fingerprints that give the same components as all matching pairs."""
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(
            "max_distance must be 0 to 7, or two linked fingerprints need share no byte"
        )
    search = partial(_search_shards, max_distance=max_distance)
    entries = _build_shard_entries(fingerprints, max_distance, shard_size)
    return (
        entries.repartition(*_SHARD_KEYS)
        .sortWithinPartitions(*_SHARD_KEYS)
        .mapInArrow(search, "a long, b long")
    )


def _compute_fingerprint(text: bytes, shingle_size: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_size, len(words)))
            )
        ),
    )
    digests = map(xxhash.xxh64_digest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.uint32)
    n_shingles = 0
    while chunk := b"".join(islice(digests, _MAX_SHINGLES_IN_MEMORY)):
        bits = np.unpackbits(np.frombuffer(chunk, np.uint8)).reshape(-1, 64)
        bit_counts = bit_counts + bits.sum(axis=0, dtype=np.uint32)
        n_shingles = n_shingles + len(bits)
    return int.from_bytes(
        np.packbits(bit_counts > n_shingles // 2).tobytes(), "big", signed=True
    )


def _find_components(
    docs: DataFrame, shingle_size: int, max_distance: int, shard_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the fingerprint of each ``doc``, and the minimum ``doc`` and ``component`` label of each fingerprint."""
    fingerprints = materialize_summary(
        docs.select(
            document_key(docs), fingerprint("text", shingle_size).alias("fingerprint")
        )
    )
    distinct = materialize_summary(_select_representatives(fingerprints, "fingerprint"))
    components = connected_components(
        find_spanning_edges(distinct, max_distance, shard_size)
    )
    labelled = distinct.join(
        components.select(F.col("node").alias("fingerprint"), "component"),
        "fingerprint",
        "left",
    )
    return fingerprints, materialize_summary(
        labelled.withColumn("component", F.coalesce("component", "fingerprint"))
    )


def _select_representatives(df: DataFrame, group_col: str) -> DataFrame:
    """Return the minimum ``doc`` in each group, ordering null ids last."""
    return df.groupBy(group_col).agg(
        F.min_by("doc", F.struct(F.col("doc.doc_id").isNull(), "doc")).alias("doc")
    )


def _build_shard_entries(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Assign each fingerprint to all its shards, keyed by byte positions (``mask``) and their values (``shared``)."""

    def explode_masks(df: DataFrame, masks: Column) -> DataFrame:
        exploded = df.select("fingerprint", F.inline(masks))
        return exploded.withColumn(
            "shared", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )

    def extend_mask(mask: Column, position: Column) -> Column:
        byte_mask = F.call_function("shiftleft", F.lit(0xFF).cast("long"), 8 * position)
        return F.struct(mask.bitwiseOR(byte_mask).alias("mask"), position.alias("last"))

    # A linked pair differs in at most d bytes, so its k-th matching position is among the first k + d.
    n_fixed = min(_INITIAL_SHARD_POSITIONS, _FINGERPRINT_BYTES - max_distance)
    initial_masks = [
        extend_mask(
            F.lit(sum(0xFF << 8 * position for position in prefix)).cast("long"),
            F.lit(last),
        )
        for *prefix, last in combinations(range(n_fixed + max_distance), n_fixed)
    ]
    entries = explode_masks(fingerprints, F.array(*initial_masks))
    final_entries = []
    for max_position in range(n_fixed + max_distance, _FINGERPRINT_BYTES):
        oversized_shards = materialize_summary(
            entries.groupBy(*_SHARD_KEYS).count().filter(F.col("count") > shard_size)
        )
        if oversized_shards.isEmpty():
            break
        final_entries.append(entries.join(oversized_shards, _SHARD_KEYS, "left_anti"))
        positions = F.sequence(F.col("last") + 1, F.lit(max_position))
        masks = F.transform(
            positions, lambda position: extend_mask(F.col("mask"), position)
        )
        entries = materialize_summary(
            explode_masks(
                entries.join(oversized_shards, _SHARD_KEYS, "left_semi"), masks
            )
        )
    return union_all([*final_entries, entries])


def _search_shards(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for table, shard_ids in _rebatch_by_shard(batches):
        fingerprints = table["fingerprint"].to_numpy()
        nodes, node_idx = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(nodes))
        for a, b in _count_filtered_pairs(
            table, shard_ids, _FINGERPRINT_BYTES - max_distance
        ):
            is_similar = (
                np.bitwise_count((fingerprints[a] ^ fingerprints[b]).view(np.uint64))
                <= max_distance
            )
            roots = union_find(roots, node_idx[a[is_similar]], node_idx[b[is_similar]])
        is_child = roots != np.arange(len(nodes))
        yield pa.record_batch({"a": nodes[roots[is_child]], "b": nodes[is_child]})


def _rebatch_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rebatch sorted entries on shard boundaries, yielding each table with a local shard id per row."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        is_boundary = (np.diff(table["mask"].to_numpy()) != 0) | (
            np.diff(table["shared"].to_numpy()) != 0
        )
        shard_ids = np.concatenate([[0], np.cumsum(is_boundary)])
        last_shard_start = np.searchsorted(shard_ids, shard_ids[-1])
        yield table[:last_shard_start], shard_ids[:last_shard_start]
        pending = table[last_shard_start:].to_batches()
    if pending:
        table = pa.Table.from_batches(pending)
        yield table, np.zeros(len(table), np.int64)


def _count_filtered_pairs(
    table: pa.Table, shard_ids: np.ndarray, min_matches: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of entry pairs that match in at least ``min_matches`` byte positions."""
    n_rows = len(table)
    fingerprints = table["fingerprint"].to_numpy()
    n_fixed = (
        np.bitwise_count(table["mask"].to_numpy().view(np.uint64)).astype(np.int64) // 8
    )
    # If the shard key already covers all required matches, index its last byte so its pairs are still generated.
    implied_matches = np.minimum(n_fixed, min_matches - 1)
    first_indexed = table["last"].to_numpy() + (n_fixed < min_matches)

    position, row_idx = np.nonzero(
        np.arange(_FINGERPRINT_BYTES)[:, None] >= first_indexed
    )
    terms = (shard_ids[row_idx] * _FINGERPRINT_BYTES + position) * 256 + (
        (fingerprints[row_idx] >> 8 * position) & 0xFF
    )
    order = np.argsort(terms, kind="stable")
    postings = row_idx[order]
    starts, lengths = find_equal_runs(terms[order])
    n_following = np.repeat(starts + lengths, lengths) - np.arange(len(postings)) - 1

    probes = np.flatnonzero(n_following)
    for block in slice_by_weight(
        np.bincount(postings, n_following, n_rows).astype(np.int64),
        _MAX_PAIRS_IN_MEMORY,
    ):
        offsets = probes[
            (postings[probes] >= block.start) & (postings[probes] < block.stop)
        ]
        pair_keys = (
            np.repeat(postings[offsets], n_following[offsets]) * n_rows
            + postings[concat_ranges(offsets + 1, n_following[offsets])]
        )
        pairs, match_counts = np.unique(pair_keys, return_counts=True)
        yield np.divmod(
            pairs[match_counts + implied_matches[pairs // n_rows] >= min_matches],
            n_rows,
        )
