"""Stupid Backoff scoring with hash-partitioned n-gram count tables that are never collected to a single node.

The plan is relational: explode documents into n-grams, aggregate them into a count table per order, join the counts
back on the n-gram, and sum per document. One row per n-gram would be many times the size of the corpus, so rows are
packed before shuffling. Documents are batched into blocks, and each block emits one row per hash partition with its
distinct n-grams and their counts. A partition therefore receives even the most frequent n-gram at most once per
block. Since that still grows with the corpus, blocks are salted and a task processes one (partition, salt) group
at a time.

N-grams are identified by 64-bit hashes of their lowercased words.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from eventlens.llm.arrays import (
    find_equal_runs,
    to_list_array,
    lengths_to_offsets,
    pack_binary_array,
    unpack_binary_array,
)
from eventlens.llm.tasks import iter_text_chunks
from eventlens.llm.words import Words
from eventlens.operators.combine import union_all
from eventlens.scratch import materialize
from eventlens.session import defaults

# Counts are mostly zero bytes, which zstd compresses far better than the default codec.
_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}
_GROUP_KEYS = ["partition", "salt"]


@dataclass(frozen=True)
class BackoffConfig:
    """Settings for an ``order``-gram model that multiplies by ``penalty`` at each backoff step.

    The three size settings bound memory usage and do not affect results.
    """

    order: int = 3
    penalty: float = 0.4
    block_bytes: int = 4 << 20
    partition_words: int = 1 << 20
    salt_blocks: int = 1 << 18

    def __post_init__(self):
        if self.order < 1 or not 0 < self.penalty <= 1:
            raise ValueError(
                "order must be positive, and penalty above 0 and at most 1"
            )


def score(
    docs: DataFrame,
    config: BackoffConfig = BackoffConfig(),
    corpus: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id, n_words, log10_score, matches, perplexity`` for each row, using n-gram counts from ``corpus``.

    A word's score is count(n-gram) / count(context) for the longest n-gram that ends at it and occurs in the corpus,
    multiplied by the penalty for each backoff step. An out-of-vocabulary word is scored with a count of 1 and one
    extra penalty. ``matches[k]`` is the number of words whose longest matching n-gram has length k.

    By default each row is scored against all other rows (leave-one-out), since including its own n-grams would
    prevent any backoff. Duplicate rows do contribute to each other's counts. A text that is null or has no words
    gets score 0 and null perplexity. Texts are never truncated, null ids are preserved, other columns are ignored,
    and empty input produces empty output.
    """
    with defaults(docs.sparkSession, _COMPRESSION_CONF):
        blocks, n_words = _build_document_blocks(docs, config.block_bytes)
        corpus_blocks, n_corpus_words = (
            (blocks, n_words)
            if corpus is None
            else _build_document_blocks(corpus, config.block_bytes)
        )
        n_partitions = math.ceil(max(n_words, n_corpus_words) / config.partition_words)
        n_salts = (
            max(df.count() for df in {blocks, corpus_blocks}) // config.salt_blocks + 1
        )

        def lookup_counts(n: int) -> DataFrame:
            ngrams = _explode_ngrams(blocks, n, n_partitions, n_salts)
            if corpus is None:
                # Prune singleton n-grams, since they cannot occur in any other row.
                return _join_ngram_counts(
                    ngrams, _build_count_table(ngrams, n_salts, at_least=2)
                )
            return _join_ngram_counts(
                ngrams,
                _build_count_table(
                    _explode_ngrams(corpus_blocks, n, n_partitions, n_salts),
                    n_salts,
                    at_least=1,
                ),
            )

        totals = union_all(
            materialize(lookup_counts(n)).withColumn("n", F.lit(n))
            for n in range(1, config.order + 1)
        )
    scores = _score_documents(
        blocks, totals, config, n_corpus_words, leave_out_own=corpus is None
    )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.try_divide("log10_score", "n_words"))
    )


def _build_document_blocks(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Materialize one row per block of documents, with texts compressed together. Also return the total word count."""

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_chunks(batch["text"], block_bytes):
                columns = {
                    "doc_ids": to_list_array([len(texts)], batch["doc_id"][rows]),
                    "sizes": [list(map(len, texts))],
                    "texts": [pa.compress(b"".join(texts), "zstd", asbytes=True)],
                    "n_words": [Words.caseless(texts).counts.sum()],
                }
                yield pa.record_batch(columns)

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    packed = rows.mapInArrow(
        pack_blocks,
        "doc_ids array<long>, sizes array<long>, texts binary, n_words long",
    )
    blocks = materialize(packed.withColumn("block", F.monotonically_increasing_id()))
    return blocks, blocks.agg(F.sum("n_words")).first()[0] or 0


def _read_block_words(block: pa.RecordBatch | pa.Table) -> Words:
    offsets = lengths_to_offsets(block["sizes"][0].values.to_numpy())
    text_buffer = pa.decompress(block["texts"][0].as_buffer(), offsets[-1], "zstd")
    return Words.caseless(
        pack_binary_array(offsets, np.frombuffer(text_buffer, np.uint8)).to_pylist()
    )


def _explode_ngrams(
    blocks: DataFrame, n: int, n_partitions: int, n_salts: int
) -> DataFrame:
    """Return ``block, partition, ngrams, counts, salt`` with each block's distinct n-grams sorted by hash."""

    def explode_block(block: pa.RecordBatch) -> pa.RecordBatch:
        ngrams, counts = np.unique(
            _read_block_words(block).shingles(n)[1], return_counts=True
        )
        partition = (
            (ngrams >> np.uint64(32)) * np.uint64(n_partitions) >> np.uint64(32)
        ).view(np.int64)
        starts, lengths = find_equal_runs(partition)
        columns = {
            "block": pa.repeat(block["block"][0], len(starts)),
            "partition": partition[starts],
            "ngrams": _to_binary_array(lengths_to_offsets(lengths), ngrams),
            "counts": _to_binary_array(
                lengths_to_offsets(lengths), counts.astype(np.uint32)
            ),
        }
        return pa.record_batch(columns)

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            explode_block(batch.slice(row, 1))
            for batch in batches
            for row in range(len(batch))
        )

    rows = blocks.mapInArrow(
        explode_batches, "block long, partition long, ngrams binary, counts binary"
    )
    return rows.withColumn(
        "salt", F.pmod(F.xxhash64("block"), F.lit(n_salts))
    ).repartition(*_GROUP_KEYS)


def _build_count_table(
    block_ngrams: DataFrame, n_salts: int, at_least: int
) -> DataFrame:
    """Return ``partition, ngrams, counts`` for n-grams with a total count >= ``at_least``, replicated per ``salt``."""
    groups = block_ngrams.groupBy(*_GROUP_KEYS)
    count_type = np.uint32
    if n_salts > 1:
        groups = _summed(groups, count_type, at_least=1).groupBy("partition")
        count_type = np.int64
    all_salts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_salts - 1)))
    return _summed(groups, count_type, at_least).withColumn("salt", all_salts)


def _summed(groups: GroupedData, count_type: type, at_least: int) -> DataFrame:
    """Return one row per group with sorted distinct n-grams and summed counts, dropping those below ``at_least``."""

    def sum_counts(rows: pa.Table) -> pa.Table:
        ngrams, ngram_indices = np.unique(
            unpack_binary_array(rows["ngrams"], np.uint64)[1], return_inverse=True
        )
        counts = np.bincount(
            ngram_indices, unpack_binary_array(rows["counts"], count_type)[1]
        ).astype(np.int64)
        is_frequent = counts >= at_least
        offsets = lengths_to_offsets([is_frequent.sum()])
        columns = {
            "ngrams": _to_binary_array(offsets, ngrams[is_frequent]),
            "counts": _to_binary_array(offsets, counts[is_frequent]),
        }
        return pa.table({"partition": rows["partition"][:1], **columns})

    return groups.applyInArrow(
        sum_counts, "partition long, ngrams binary, counts binary"
    )


def _join_ngram_counts(block_ngrams: DataFrame, count_table: DataFrame) -> DataFrame:
    """Left join the count table on the n-gram, returning ``block, partition, totals`` with 0 for unmatched n-grams."""

    def join_group(rows: pa.Table, count_rows: pa.Table) -> pa.Table:
        offsets, query_ngrams = unpack_binary_array(rows["ngrams"], np.uint64)
        ngrams = unpack_binary_array(count_rows["ngrams"], np.uint64)[1]
        counts = unpack_binary_array(count_rows["counts"], np.int64)[1]
        indices = np.searchsorted(ngrams, query_ngrams)
        totals = np.append(counts, 0)[indices] * (
            np.append(ngrams, np.uint64(0))[indices] == query_ngrams
        )
        return rows.select(["block", "partition"]).append_column(
            "totals", _to_binary_array(offsets, totals)
        )

    cogrouped = block_ngrams.groupBy(*_GROUP_KEYS).cogroup(
        count_table.groupBy(*_GROUP_KEYS)
    )
    return cogrouped.applyInArrow(
        join_group, "block long, partition long, totals binary"
    )


def _score_documents(
    blocks: DataFrame,
    totals: DataFrame,
    config: BackoffConfig,
    n_corpus_words: int,
    leave_out_own: bool,
) -> DataFrame:
    def score_block(block: pa.Table, block_totals: pa.Table) -> pa.Table:
        words = _read_block_words(block)
        n_docs = len(words.counts)
        n_match_lengths = config.order + 1
        context_counts = np.maximum(n_corpus_words - words.counts * leave_out_own, 1)[
            words.owners
        ]
        ratio = 1 / context_counts
        longest_match = np.zeros(len(context_counts), np.int64)
        for n in range(1, config.order + 1):
            _, counts = unpack_binary_array(
                block_totals.filter(pc.field("n") == n).sort_by("partition")["totals"],
                np.int64,
            )
            ngram_counts = _get_ngram_counts_per_word(words, n, counts, leave_out_own)
            is_match = (ngram_counts > 0) & (context_counts > 0)
            ratio[is_match], longest_match[is_match] = (
                ngram_counts[is_match] / context_counts[is_match],
                n,
            )
            context_counts = np.roll(ngram_counts, 1)

        max_order = np.minimum(
            np.arange(len(ratio)) - words.offsets[words.owners] + 1, config.order
        )
        word_scores = np.log10(ratio) + (max_order - longest_match) * math.log10(
            config.penalty
        )
        matches = np.bincount(
            words.owners * n_match_lengths + longest_match,
            minlength=n_docs * n_match_lengths,
        )
        columns = {
            "doc_id": block["doc_ids"][0].values,
            "n_words": words.counts,
            "log10_score": np.bincount(words.owners, word_scores, n_docs).astype(
                np.float64
            ),
            "matches": to_list_array(np.full(n_docs, n_match_lengths), matches),
        }
        return pa.table(columns)

    cogrouped = blocks.groupBy("block").cogroup(totals.groupBy("block"))
    return cogrouped.applyInArrow(
        score_block,
        "doc_id long, n_words long, log10_score double, matches array<long>",
    )


def _get_ngram_counts_per_word(
    words: Words, n: int, totals: np.ndarray, leave_out_own: bool
) -> np.ndarray:
    """Return the corpus count of the n-gram ending at each word."""
    starts, hashes = words.shingles(n)
    _, ngram_indices = np.unique(hashes, return_inverse=True)
    counts = np.zeros(len(words.hashes), np.int64)
    counts[starts + n - 1] = totals[ngram_indices]
    if leave_out_own:
        _, pair_indices, in_doc_counts = np.unique(
            words.owners[starts] * len(totals) + ngram_indices,
            return_inverse=True,
            return_counts=True,
        )
        counts[starts + n - 1] -= in_doc_counts[pair_indices]
    return counts


def _to_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    return pack_binary_array(offsets, values).cast(pa.binary())
