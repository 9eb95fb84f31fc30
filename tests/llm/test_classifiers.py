"""Tests for the toxicity and quality classifiers. The insults used here are made-up words."""

import random
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventlens.llm import quality, queries, rule_ensemble, toxicity
from eventlens.llm.segments import find_maximal_segments
from eventlens.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics
from tests.llm import corpus
from tests.llm.corpus import collect_by_id, documents, generate_text
from tests.support import make_df, rows

INSULTS = ["grobnik", "flarp", "zwonk", "écrub"]
HOLDOUT_CONFIGS = {
    "toxic": (queries.toxicity_scores, 4, 2),
    "quality": (queries.quality_scores, 5, 0),
}


def is_held_out(doc_id: int, label: str) -> bool:
    _, num_folds, holdout_fold = HOLDOUT_CONFIGS[label]
    return zlib.crc32(str(doc_id).encode()) % num_folds == holdout_fold


@pytest.mark.parametrize(("label", "least_f1"), [("toxic", 0.9), ("quality", 0.99)])
def test_held_out_accuracy(roomy, data_root, side_by_side, request, label, least_f1):
    def check(label: str, least_f1: float) -> None:
        scores = (
            HOLDOUT_CONFIGS[label][0](roomy, data_root / "sf0.1")
            .drop("passages")
            .toArrow()
            .to_pandas()
        )
        assert (
            scores.held_out == [is_held_out(doc_id, label) for doc_id in scores.doc_id]
        ).all()
        assert (scores.predicted == (scores.score >= 0.3)).all()
        holdout = scores[scores.held_out].merge(
            pd.read_parquet(data_root / "sf0.1/labels.parquet")
        )
        assert (
            2
            * (holdout.predicted & holdout[label]).sum()
            / (holdout.predicted + holdout[label]).sum()
            >= least_f1
        )
        assert holdout.score.mean() == pytest.approx(holdout[label].mean(), abs=0.02)

    side_by_side(request, check)


@pytest.mark.parametrize("label", HOLDOUT_CONFIGS)
def test_held_out_labels_and_metadata_do_not_affect_scores(
    roomy, sample_corpus, tmp_path, side_by_side, request, label
):
    def check(label: str) -> None:
        docs, labels = (
            pd.read_parquet(sample_corpus / f"{name}.parquet")
            for name in ("documents", "labels")
        )
        labels[label] ^= np.array(
            [is_held_out(doc_id, label) for doc_id in labels.doc_id]
        )
        tables = {
            "documents": pa.table(docs.assign(lang="xx", source="elsewhere")),
            "labels": pa.table(labels),
        }
        (tmp_path / label).mkdir()
        query = HOLDOUT_CONFIGS[label][0]
        altered_dir = corpus.write(tmp_path / label, tables)
        assert rows(query(roomy, altered_dir), "doc_id", "score") == rows(
            query(roomy, sample_corpus), "doc_id", "score"
        )

    side_by_side(request, check)


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.integers(-4, 4), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    def brute_force_segments(start: int, stop: int) -> list[tuple]:
        spans = [
            (-sum(scores[a:b]), b - a, a)
            for a in range(start, stop)
            for b in range(a + 1, stop + 1)
        ]
        neg_sum, length, offset = min(spans, default=(0, 0, 0))
        if neg_sum >= 0:
            return []
        return [
            *brute_force_segments(start, offset),
            (offset, length, -neg_sum),
            *brute_force_segments(offset + length, stop),
        ]

    assert find_maximal_segments(np.array(scores, np.int64)) == brute_force_segments(
        0, len(scores)
    )


def test_finds_all_toxic_passages_in_long_text(spark):
    rng = random.Random(0)
    texts = [
        " ".join([generate_text(n, 60), *rng.choices(INSULTS, k=3 * (n % 5 == 0))])
        for n in range(300)
    ]
    labels = make_df(
        spark, "doc_id bigint, toxic int", [(n, int(n % 5 == 0)) for n in range(300)]
    )
    model = toxicity.fit(documents(spark, texts), labels)

    clean_text = generate_text(1000, 30_000)
    result = collect_by_id(
        toxicity.score(
            documents(
                spark,
                [f"{clean_text} ÉCRUB, ka flarp zwonk! " * 2, clean_text, "", None],
            ),
            model,
        )
    )
    assert [passage[:2] for passage in result[0].passages] == [(30_000, 4), (60_004, 4)]
    assert (
        result[0].score > 0.9
        and result[1].score == result[2].score == result[3].score < 0.05
    )
    assert result[1].passages == result[2].passages == result[3].passages == []


def test_detects_unseen_insult_inflections_by_stem(spark):
    def make_inflections(n: int) -> str:
        return " ".join(f"grobnik{n}{suffix}" for suffix in ("a", "om", "ami"))

    texts = [
        f"{generate_text(n, 60)} {make_inflections(n) * (n % 5 == 0)}"
        for n in range(300)
    ]
    labels = make_df(
        spark, "doc_id bigint, toxic int", [(n, int(n % 5 == 0)) for n in range(300)]
    )
    model = toxicity.fit(documents(spark, texts), labels)

    clean_text = generate_text(1000, 500)
    result = collect_by_id(
        toxicity.score(
            documents(
                spark,
                [f"{clean_text} {make_inflections(1000)}", f"{clean_text} grob grobel"],
            ),
            model,
        )
    )
    assert [passage[:2] for passage in result[0].passages] == [(500, 3)] and result[
        0
    ].score > 0.9
    assert result[1].passages == [] and result[1].score < 0.05


@pytest.mark.parametrize(
    "records", [[], [(0, 1, 0), (1, 1, 0)]], ids=["no labels", "one kind of label"]
)
def test_scores_are_constant_with_empty_or_single_class_labels(spark, records):
    docs = documents(spark, [generate_text(1, 20), generate_text(2, 900), None])
    labels = make_df(spark, "doc_id bigint, quality int, toxic int", records)
    ((quality_score,),) = rows(
        quality.score(docs, quality.fit(docs, labels)).select("score").distinct()
    )
    ((toxicity_score,),) = rows(
        toxicity.score(docs, toxicity.fit(docs, labels)).select("score").distinct()
    )
    assert (
        quality_score == pytest.approx(5 / 6 if records else 0.5)
        and 0 < toxicity_score < 0.1
    )


def test_text_statistics_match_hand_computed_values(spark):
    docs = documents(spark, ["Go go GO go!\n\n#12 é\nGo go GO go!", None])
    result = collect_by_id(
        docs.select("doc_id", compute_text_statistics("text").alias("measures"))
    )
    assert result[0].measures.asDict() == pytest.approx(
        {
            "words": 10,
            "mean_word_bytes": 2,
            "short_word_share": 1,
            "distinct_word_share": 0.3,
            "top_word_share": 0.7,
            "echo_share": 0.6,
            "repeated_trigram_share": 0.3,
            "top_trigram_share": 0.3,
            "mean_line_bytes": 10,
            "repeated_line_share": 1 / 3,
            "finished_line_share": 2 / 3,
            "capital_share": 6 / 33,
            "digit_share": 2 / 33,
            "blank_share": 10 / 33,
            "stop_and_comma_share": 0,
            "exclamation_share": 2 / 33,
            "symbol_share": 1 / 33,
            "non_ascii_share": 2 / 33,
        }
    )
    assert result[1].measures.asDict() == dict.fromkeys(STATISTIC_NAMES, 0)


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    design = np.column_stack([np.ones(2000, bool), rng.random((2000, 30)) < 0.4])
    labels = (rng.logistic(size=2000) < 3 * design[:, 1] - 2 * design[:, 2]).astype(int)
    weights = rule_ensemble.fit_lasso_logistic(design, labels, 0.02)
    gradient = (1 / (1 + np.exp(-(design @ weights))) - labels) @ design / 2000
    assert np.flatnonzero(weights[1:]).tolist() == [0, 1]
    assert (
        gradient[:3] == pytest.approx([0, -0.02, 0.02], abs=1e-4)
        and np.abs(gradient[3:]).max() <= 0.02
    )


def test_sparse_rules_recover_conjunction_and_spark_matches_numpy(roomy, capsys):
    rng = np.random.default_rng(1)
    features = {name: rng.random(3000) for name in "abcd"}
    labels = ((features["a"] > 0.3) & (features["b"] <= 0.6)).astype(int)
    model = rule_ensemble.fit(features, labels, trees=30, depth=3, sparsity=0.2)
    assert len(model.weights) < 15
    assert any(
        {condition.statistic for condition in rule.conditions} == {"a", "b"}
        for rule in model.weights
    )

    features_col = F.struct(*features)
    scored_df = roomy.createDataFrame(pa.table(features)).select(
        model.probability(features_col), model.reasons(features_col)
    )
    scored_df.explain()
    assert "Python" not in capsys.readouterr().out
    probabilities, reasons = zip(*scored_df.collect())
    margins = model.intercept + sum(
        weight * rule.holds(features) for rule, weight in model.weights.items()
    )
    assert probabilities == pytest.approx(1 / (1 + np.exp(-margins)))
    assert (
        list(map(len, reasons))
        == sum(rule.holds(features).astype(int) for rule in model.weights).tolist()
    )
    assert ((margins > 0) == labels).mean() > 0.99
