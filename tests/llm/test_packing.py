"""Tests that sequence packing round-trips exactly and that its BM25 retrieval matches a brute-force reference."""

import math
import tracemalloc
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations, permutations
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventlens import scratch
from eventlens.llm import bm25, neighbours, queries
from eventlens.llm.encoding import Encoder
from eventlens.llm.packing import (
    PackingConfig,
    _pack_shards,
    fill_windows,
    pack_documents,
    assemble_sequences,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import make_df, rows


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return queries.resolve_tokenizer_file("byte_bpe_50k.json")


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def validate_sequence_lengths(
    pieces: list, texts: list, tokenizer_path: str
) -> list[int]:
    """Assert that pieces cover their documents and sequences without gaps or overlaps; return the sequence lengths."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]
    spans_by_doc = defaultdict(list)
    spans_by_sequence = defaultdict(list)
    for piece in pieces:
        ids = as_bytes(expected[piece.doc_id][piece.start : piece.start + piece.length])
        assert (
            piece.ids == ids if "ids" in piece else piece.ids_crc32 == zlib.crc32(ids)
        )
        assert piece.length > 0 and piece.doc_tokens == len(expected[piece.doc_id])
        spans_by_doc[piece.doc_id].append((piece.start, piece.length))
        spans_by_sequence[piece.sequence_id].append((piece.offset, piece.length))

    def sum_contiguous_spans(spans: list[tuple]) -> int:
        starts, lengths = zip(*sorted(spans))
        assert starts == (0, *accumulate(lengths[:-1]))
        return sum(lengths)

    assert [sum_contiguous_spans(spans_by_doc[n]) for n in range(len(texts))] == list(
        map(len, expected)
    )
    return list(map(sum_contiguous_spans, spans_by_sequence.values()))


def test_sample_documents_pack_losslessly_with_minimal_padding(
    roomy, sample_corpus, vocabulary
):
    texts = (
        pq.read_table(sample_corpus / "documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    lengths = validate_sequence_lengths(
        queries.packed_pieces(roomy, sample_corpus).collect(), texts, vocabulary
    )
    assert max(lengths) == 1024 and sum(lengths) > 0.998 * 1024 * len(lengths)


def test_edge_case_texts_pack_across_shards_regardless_of_partitioning(
    spark, vocabulary
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 20_000),
        *(generate_text(n, n) for n in range(80)),
    ]
    docs = documents(spark, texts)
    config = PackingConfig(window=50, shard_bytes=20_000)
    pieces = pack_documents(docs, vocabulary, config)
    lengths = validate_sequence_lengths(pieces.collect(), texts, vocabulary)
    sequences = assemble_sequences(pieces).collect()
    shards = {row.sequence_id >> 32 for row in sequences}
    assert (
        max(lengths) == 50 and sum(length < 50 for length in lengths) <= len(shards) > 5
    )
    assert sorted(len(row.ids) // 4 for row in sequences) == sorted(lengths)
    assert rows(pack_documents(docs.repartition(5), vocabulary, config)) == rows(pieces)


def test_fills_window_with_documents_matching_seed_topic(spark, vocabulary):
    topics = [" cat dog fish", " red green blue", " one two three"]
    pieces = pack_documents(
        documents(spark, [f"the{topics[n % 3]}" for n in range(12)]),
        vocabulary,
        PackingConfig(window=20),
    )
    assert sorted(row.doc_ids for row in assemble_sequences(pieces).collect()) == [
        [n, n + 3, n + 6, n + 9] for n in range(3)
    ]
    assert all(
        (piece.relevance > 0) == (piece.offset > 0) for piece in pieces.collect()
    )


def test_splits_skewed_group_and_packs_duplicate_rows_in_chunks(spark, vocabulary):
    records = [(n, "same text", "hot") for n in range(600)] + [
        (-1, "same row", None)
    ] * 300
    docs = make_df(spark, "doc_id bigint, text string, source string", records)
    pieces = pack_documents(
        docs,
        vocabulary,
        PackingConfig(window=9, shard_bytes=10_000),
        related_by=["source"],
    ).collect()
    assert (
        len(pieces)
        == len({(piece.sequence_id, piece.offset) for piece in pieces})
        == 900
    )
    assert (
        max(
            Counter(
                piece.sequence_id >> 32 for piece in pieces if piece.doc_id >= 0
            ).values()
        )
        < 70
    )


def test_near_duplicates_share_a_sequence_with_many_shards(spark, vocabulary):
    texts = [
        " ".join(f"w{n % 60}x{k}" for k in range(12)) + f" v{n}" for n in range(120)
    ]
    sequences = assemble_sequences(
        pack_documents(
            documents(spark, texts),
            vocabulary,
            PackingConfig(window=4096, shard_bytes=4000),
        )
    ).collect()
    sequence_by_doc = {
        doc_id: row.sequence_id for row in sequences for doc_id in row.doc_ids
    }
    assert len({sequence_id >> 32 for sequence_id in sequence_by_doc.values()}) > 8
    assert [sequence_by_doc[n] for n in range(60)] == [
        sequence_by_doc[n + 60] for n in range(60)
    ]


def brute_force_bm25_scores(texts: list[str]) -> np.ndarray:
    """Return pairwise BM25 scores with query texts as rows, scored texts as columns and self-matches set to zero."""
    term_counts = [Counter(text.split()) for text in texts]
    tf = np.array(
        [
            [counts[word] for counts in term_counts]
            for word in sorted(set().union(*term_counts))
        ]
    ).T
    doc_freq = (tf > 0).sum(0)
    lengths = tf.sum(1, keepdims=True)
    idf = np.log1p((len(texts) - doc_freq + 0.5) / (doc_freq + 0.5))
    weights = idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * lengths / lengths.mean()))
    return (tf > 0) @ weights.T * (1 - np.eye(len(texts)))


def test_links_to_best_neighbour_across_all_blocks_in_group(spark):
    texts = [
        *(generate_text(n, 20 + n) for n in range(118)),
        "",
        "alone",
        generate_text(0, 20),
    ]
    statistics = bm25.compute_corpus_statistics(documents(spark, texts))
    block_specs = [
        (0, range(50)),
        (0, range(50, 118)),
        (0, [118]),
        (0, [119]),
        (1, [120]),
    ]
    blocks = [
        neighbours.block(group, {n: texts[n].encode() for n in doc_ids}, statistics)
        for group, doc_ids in block_specs
    ]
    links = neighbours.best_links(spark.createDataFrame(pa.Table.from_batches(blocks)))
    assert dict(links.collect()) == dict(
        enumerate(brute_force_bm25_scores(texts)[:118, :120].argmax(1))
    )


@pytest.mark.parametrize("cut", [1, 600, 900])
def test_single_search_finds_best_matches_for_both_blocks(spark, cut):
    texts = [generate_text(n, 5 + n % 150) for n in range(1500)]
    statistics, texts = bm25.compute_corpus_statistics(documents(spark, texts)), list(
        map(str.encode, texts)
    )
    left, right, combined = (
        bm25.Postings.of(subset, statistics)
        for subset in (texts[:cut], texts[cut:], texts)
    )
    weights = combined.matrix(np.arange(len(combined.terms))).astype(float)
    expected = (weights.T > 0) @ weights * (1 - np.eye(len(texts)))
    matches = [
        *bm25.find_best_matches(left, right),
        *bm25.find_best_matches(right, right),
    ]
    submatrices = [
        expected[:cut, cut:],
        expected[cut:, :cut],
        expected[cut:, cut:],
        expected[cut:, cut:],
    ]
    for (best_indices, scores), submatrix in zip(matches, submatrices, strict=True):
        assert scores == pytest.approx(submatrix.max(1), rel=1e-5)
        assert submatrix[np.arange(len(submatrix)), best_indices] == pytest.approx(
            submatrix.max(1)
        )


def test_small_blocks_share_search_tasks_without_losing_neighbours(
    spark, vocabulary, monkeypatch
):
    texts = [
        generate_text(n, 30 if n % 4 else 300)
        for n in range(40 * spark.sparkContext.defaultParallelism)
    ]
    captured_blocks = []
    best_links = neighbours.best_links
    monkeypatch.setattr(
        neighbours,
        "best_links",
        lambda blocks: captured_blocks.append(blocks) or best_links(blocks),
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    docs = documents(session, texts)
    pack_documents(docs, vocabulary, PackingConfig(shard_bytes=3000))
    (blocks,) = captured_blocks
    assert blocks.rdd.getNumPartitions() <= blocks.count() / 4

    group = F.lit(blocks.first().group).cast("long")
    doc_by_node = dict(
        docs.select(F.xxhash64(group, "doc_id", "text"), "doc_id").collect()
    )
    block_doc_ids = [
        [doc_by_node[node] for node in np.frombuffer(block.nodes, np.int64)]
        for block in blocks.collect()
    ]
    assert (
        sum(
            len({doc_id % 4 == 0 for doc_id in doc_ids}) > 1
            for doc_ids in block_doc_ids
        )
        <= 1
    )
    links = {
        doc_by_node[node]: doc_by_node[neighbour]
        for node, neighbour in best_links(blocks).collect()
    }
    assert links == dict(enumerate(brute_force_bm25_scores(texts).argmax(1)))


def test_hits_per_document_do_not_grow_with_block_count(spark, monkeypatch):
    sc = spark.sparkContext
    cores = sc.defaultParallelism
    hits = sc.accumulator(0)
    tasks = sc.accumulator(0)
    texts = [generate_text(n, 20 + n) for n in range(16 * cores)]
    statistics = bm25.compute_corpus_statistics(documents(spark, texts))

    def search_spy(batches, search=neighbours._search):
        tasks.add(1)
        for batch in search(batches):
            hits.add(len(batch))
            yield batch

    def count_hits(num_blocks: int) -> int:
        hits.value = tasks.value = 0
        chunks = [
            {n: texts[n].encode() for n in range(start, len(texts), num_blocks)}
            for start in range(num_blocks)
        ]
        blocks = pa.Table.from_batches(
            [neighbours.block(0, chunk, statistics) for chunk in chunks]
        )
        links = neighbours.best_links(spark.createDataFrame(blocks))
        assert dict(links.collect()) == dict(
            enumerate(brute_force_bm25_scores(texts).argmax(1))
        )
        assert tasks.value >= cores
        return hits.value

    monkeypatch.setattr(neighbours, "_search", search_spy)
    assert len(texts) <= count_hits(8 * cores) <= count_hits(4 * cores)


@pytest.mark.parametrize(("room", "count"), [(3, 3), (1, 5), (0, 6)])
def test_tie_resolves_to_smallest_neighbour_for_any_order_and_buffer_size(
    monkeypatch, room, count
):
    monkeypatch.setattr(neighbours, "_HELD_HITS", room)
    statistics = bm25.CorpusStatistics(np.ones(1 << 20, np.float32), 1)
    blocks = [
        neighbours.block(0, {node: b"same"}, statistics).to_pylist()[0]
        for node in (-3, 2, 7)
    ]
    for order in permutations(blocks):
        pairs = pa.RecordBatch.from_pylist(
            [{"a": a, "b": b} for a, b in combinations(order, 2)]
        )
        hits = pa.Table.from_batches(neighbours._search(iter([pairs]))).to_pandas()
        assert len(hits) == count and hits.groupby("node")[
            "neighbour"
        ].min().to_dict() == {-3: 2, 2: -3, 7: -3}


def test_block_pair_search_has_bounded_peak_memory(spark):
    texts = [generate_text(n, 200) for n in range(4000)]
    statistics = bm25.compute_corpus_statistics(documents(spark, texts[:100]))
    blocks = [
        bm25.Postings.of([text.encode() for text in texts[offset::2]], statistics)
        for offset in range(2)
    ]
    tracemalloc.start()
    try:
        bm25.find_best_matches(*blocks)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 16 << 20


def test_deletes_postings_from_disk_before_sharding_texts(
    spark, vocabulary, monkeypatch, tmp_path
):
    monkeypatch.setattr(scratch, "_shared_root", lambda _: str(tmp_path))
    texts = [generate_text(n, 40) for n in range(60)]
    docs = scratch.materialize(documents(spark, texts))
    with scratch.scope():
        pieces = pack_documents(docs, vocabulary, PackingConfig(shard_bytes=4000))
        columns = {
            name
            for file in tmp_path.rglob("*.parquet")
            for name in pq.read_schema(file).names
        }
        assert "shard" in columns and "terms" not in columns
        assert (
            max(validate_sequence_lengths(pieces.collect(), texts, vocabulary)) <= 1024
        )
    assert len(list(tmp_path.glob("*/*"))) == 1 and docs.count() == len(texts)


def test_encodes_full_shard_in_one_megabyte_batches(vocabulary):
    encoder = Mock(wraps=Encoder(Path(vocabulary).read_text(encoding="utf-8")))
    texts = [generate_text(n, 600) for n in range(600)]
    statistics = bm25.CorpusStatistics(np.ones(1 << 20, np.float32), 600)
    shard = pa.record_batch(
        {"shard": [0] * len(texts), "doc_id": range(len(texts)), "text": texts}
    )
    (pieces,) = _pack_shards(
        iter([shard]), PackingConfig(), lambda: encoder, lambda: statistics
    )
    batch_sizes = [
        sum(map(len, call.args[0])) for call in encoder.encode.call_args_list
    ]
    assert max(batch_sizes) <= 1 << 20 and sum(batch_sizes) == sum(map(len, texts))
    expected = {
        n: len(ids) // 4 + 1
        for n, ids in enumerate(encoder.encode(list(map(str.encode, texts))))
    }
    assert (
        dict(zip(pieces["doc_id"].to_pylist(), pieces["doc_tokens"].to_pylist()))
        == expected
    )


def test_ranks_neighbours_using_all_terms_of_long_seed(spark, vocabulary):
    texts = [generate_text(0, 400), *(generate_text(n, 60) for n in range(1, 30))]
    pieces = (
        pack_documents(
            documents(spark, texts), vocabulary, PackingConfig(window=100_000)
        )
        .orderBy("offset")
        .collect()[1:]
    )
    scores = brute_force_bm25_scores(texts)[0]
    assert [piece.doc_id for piece in pieces] == np.argsort(-scores)[:-1].tolist()
    assert [piece.relevance for piece in pieces] == pytest.approx(
        sorted(scores[1:], reverse=True), rel=1e-5
    )


def test_tree_paths_start_at_smallest_cycle_node_for_any_cycle_length(spark):
    links = make_df(
        spark,
        "node bigint, neighbour bigint",
        [(0, 1), (1, 5), (5, 3), (3, 4), (4, 5), (7, 7)],
    )
    expected = {0: [3, 1, 0], 1: [3, 1], 3: [3], 4: [3], 5: [3], 7: [7]}
    assert dict(neighbours.compute_tree_paths(links).collect()) == expected


def test_split_document_remainder_seeds_next_window():
    scores = np.array([[0, 1, 1, 5], [0, 0, 0, 0], [0, 0, 0, 0], [9, 2, 3, 0]], float)
    assert list(fill_windows([4, 2, 2, 9], scores.__getitem__, 10).items()) == [
        (0, 0),
        (3, 5),
        (2, 3),
        (1, 2),
    ]


def test_bm25_scores_use_corpus_wide_statistics(spark):
    corpus = [generate_text(n, 5 + n).split() for n in range(40)]
    statistics = bm25.compute_corpus_statistics(documents(spark, map(" ".join, corpus)))
    shard = corpus[10:25]
    index = bm25.InvertedIndex(
        [" ".join(words).encode() for words in shard], statistics
    )

    def score_term(term: str, words: list[str]) -> float:
        doc_freq = sum(term in doc for doc in corpus)
        tf = words.count(term)
        length_norm = 1.2 * (
            0.25 + 0.75 * len(words) * len(corpus) / sum(map(len, corpus))
        )
        return (
            math.log(1 + (len(corpus) - doc_freq + 0.5) / (doc_freq + 0.5))
            * tf
            * 2.2
            / (tf + length_norm)
        )

    expected = [
        sum(score_term(term, words) for term in set(shard[0])) for words in shard[1:]
    ]
    assert index.scores(0)[1:] == pytest.approx(expected, rel=1e-5)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoding_matches_reference_tokenizer(name):
    tokenizer_json = Path(queries.resolve_tokenizer_file(name)).read_text(
        encoding="utf-8"
    )
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    fragments = st.sampled_from(
        [*"   \n\xa0\x85\u1680\u180e\u2003\u3000'7.,", "'s", "the", "<|endoftext|>"]
    )

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(fragments | st.characters(codec="utf-8"), max_size=30).map(
                "".join
            ),
            max_size=4,
        )
    )
    def check(texts: list[str]) -> None:
        expected = [
            as_bytes(tokenizer.encode(text, add_special_tokens=False).ids)
            for text in texts
        ]
        assert encoder.encode([text.encode() for text in texts]) == expected

    check()
