"""Tests for Stupid Backoff scoring against SQL and brute-force references."""

import math
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from eventlens.llm import lm_scoring, queries
from eventlens.llm.definitions import load_sql
from eventlens.llm.lm_scoring import BackoffConfig, score
from tests.llm.corpus import collect_by_id, documents
from tests.support import rows, fetch_sql_rows


def brute_force_log_prob(
    words: list[str], reference_docs: list[list[str]], config: BackoffConfig
) -> float:
    counts = Counter(
        tuple(doc[start : start + n])
        for doc in reference_docs
        for n in range(1, config.order + 1)
        for start in range(len(doc) - n + 1)
    )
    counts[()] = max(sum(map(len, reference_docs)), 1)

    def score_ngram(ngram: tuple) -> float:
        if not ngram:
            return 1 / counts[()]
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else config.penalty * score_ngram(ngram[1:])
        )

    ends = range(1, len(words) + 1)
    return sum(
        math.log10(score_ngram(tuple(words[max(end - config.order, 0) : end])))
        for end in ends
    )


@pytest.mark.parametrize("folder", ["sample_corpus", "odd_corpus"])
def test_query_matches_reference_sql(roomy, request, folder):
    data_dir = Path(request.getfixturevalue(folder))
    expected = fetch_sql_rows(data_dir, load_sql("backoff_scores"))
    for actual_row, expected_row in zip(
        rows(queries.backoff_scores(roomy, data_dir)), expected, strict=True
    ):
        assert actual_row == tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in expected_row
        )


def test_scores_match_hand_computed_values(spark):
    result = collect_by_id(score(documents(spark, ["A b c d x", "a b c", "c d", None])))
    a = 1 / 5
    b = 1
    c = 1
    d = 0.4 * 1 / 2
    x = 0.4**3 / 5
    assert result[0].log10_score == pytest.approx(math.log10(a * b * c * d * x))
    assert result[0].perplexity == pytest.approx((a * b * c * d * x) ** (-1 / 5))
    assert result[0].matches == [1, 1, 2, 1]
    assert tuple(result[3]) == (3, 0, 0.0, [0, 0, 0, 0], None)


@pytest.mark.parametrize(
    "model",
    [BackoffConfig(1), BackoffConfig(4, 0.3, block_bytes=400, partition_words=50)],
    ids=str,
)
def test_leave_one_out_and_reference_corpus_scores_across_blocks_and_partitions(
    spark, model
):
    rng = random.Random(1)
    docs = [
        rng.choices("abcdefg", [30, 9, 5, 3, 2, 1, 0.1], k=rng.randrange(30))
        for _ in range(70)
    ]
    df = documents(spark, map(" ".join, docs)).repartition(3)
    leave_one_out = collect_by_id(score(df, model))
    with_reference = collect_by_id(score(df, model, df.filter("doc_id < 20")))
    for n, words in enumerate(docs):
        assert leave_one_out[n].log10_score == pytest.approx(
            brute_force_log_prob(words, docs[:n] + docs[n + 1 :], model)
        )
        assert with_reference[n].log10_score == pytest.approx(
            brute_force_log_prob(words, docs[:20], model)
        )


def test_salting_splits_hot_word_across_groups(spark, monkeypatch):
    original_summed = lm_scoring._summed
    max_group_sizes = []

    def summed_spy(groups, *args, **kwargs):
        max_group_sizes.append(groups.count().agg(F.max("count")).first()[0])
        return original_summed(groups, *args, **kwargs)

    monkeypatch.setattr(lm_scoring, "_summed", summed_spy)
    docs = [["the", f"w{n // 2}", f"only{n}"] for n in range(120)]
    df = documents(spark, map(" ".join, docs))
    config = BackoffConfig(2, block_bytes=1, partition_words=200, salt_blocks=15)
    leave_one_out = collect_by_id(score(df, config))
    with_reference = collect_by_id(score(df, config, df.filter("doc_id < 3")))
    for n, words in enumerate(docs):
        assert leave_one_out[n].log10_score == pytest.approx(
            brute_force_log_prob(words, docs[:n] + docs[n + 1 :], config)
        )
        assert with_reference[n].log10_score == pytest.approx(
            brute_force_log_prob(words, docs[:3], config)
        )
    assert max(max_group_sizes) < len(docs) / 3


def test_null_and_empty_documents_score_zero(spark):
    assert (
        rows(score(documents(spark, [None, ""])), "n_words", "log10_score")
        == [(0, 0.0)] * 2
    )


def test_empty_reference_corpus_treats_all_words_as_unseen(spark):
    scores = score(documents(spark, ["a b"]), BackoffConfig(1), documents(spark, []))
    assert rows(scores, "perplexity") == [(pytest.approx(2.5),)]
