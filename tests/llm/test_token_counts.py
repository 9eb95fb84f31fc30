"""Tests for token counting against the SentencePiece library."""

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from eventlens.llm import queries
from eventlens.llm.tasks import WordCache
from eventlens.llm.token_counts import count_tokens, load_merge_ranks, count_bpe_tokens
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import rows


@pytest.fixture(scope="module")
def model_file() -> str:
    return queries.resolve_tokenizer_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_file) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_file)


def test_edge_case_and_long_text_counts_match_sentencepiece(spark, model_file, library):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 50_000),
        generate_text(2, 20_000).replace(" ", ""),
        *(" " * n + "a" for n in range(40)),
    ]
    expected = [
        (n, len((text or "").encode()), len(library.encode(text or "")))
        for n, text in enumerate(texts)
    ]
    assert rows(count_tokens(documents(spark, texts), model_file)) == expected


def test_sample_corpus_counts_match_sentencepiece(roomy, sample_corpus, library):
    docs = pq.read_table(sample_corpus / "documents.parquet").sort_by("doc_id")
    counts = [len(ids) for ids in library.encode(docs["text"].to_pylist())]
    result = rows(queries.document_token_counts(roomy, sample_corpus))
    assert [row[2:] for row in result] == [(count, count > 4096) for count in counts]


def test_bpe_count_matches_sentencepiece_for_arbitrary_text(model_file, library):
    ranks = load_merge_ranks(model_file)

    @settings(max_examples=500, deadline=None, database=None)
    @given(
        st.text(
            st.sampled_from(" aeinrst=-.\r\né") | st.characters(codec="utf-8"),
            min_size=1,
            max_size=60,
        )
    )
    def check(text: str) -> None:
        assert count_bpe_tokens(f" {text}".replace(" ", "▁"), ranks) == len(
            library.encode(text)
        )

    check()


def test_bpe_merges_lowest_rank_first_and_leftmost_on_ties():
    char_ranks = dict.fromkeys("abc", 9)
    assert count_bpe_tokens("abcc", char_ranks | {"bc": 0, "ab": 1, "cc": 2}) == 3
    assert count_bpe_tokens("aaab", char_ranks | {"aa": 0, "ab": 1}) == 2
    assert count_bpe_tokens("aéb", char_ranks) == 4


def test_word_cache_is_bounded_and_retains_oldest_entries():
    cache = WordCache(len, capacity=10)
    assert [cache[str(n)] for n in range(1000)] == [len(str(n)) for n in range(1000)]
    assert cache["long" * 100] == 400
    assert len(cache) <= 10 and "0" in cache and "long" * 100 not in cache
