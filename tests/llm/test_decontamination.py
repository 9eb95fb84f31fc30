"""Tests for benchmark decontamination against SQL and brute-force references."""

import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlens.llm import queries
from eventlens.llm.bloom import build_membership_test
from eventlens.llm.decontamination import (
    OverlapConfig,
    detect_contamination,
    drop_contaminated,
)
from eventlens.llm.definitions import load_sql
from tests.llm.corpus import collect_by_id, documents
from tests.support import make_df, rows, fetch_sql_rows

ITEMS_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize("folder", ["sample_corpus", "odd_corpus"])
def test_query_matches_reference_sql(roomy, request, folder):
    data_dir = Path(request.getfixturevalue(folder))
    expected = fetch_sql_rows(data_dir, load_sql("benchmark_contamination"))
    assert rows(queries.benchmark_contamination(roomy, data_dir)) == expected
    assert 0 < sum(row[-1] for row in expected) < len(expected) / 10


def test_respects_word_window_and_document_boundaries(spark):
    items = make_df(
        spark,
        ITEMS_SCHEMA,
        [(10, "a b c d e f g h i j k"), (9, "Short_item"), (8, "école"), (7, "...")],
    )
    texts = [
        "A,b;C\n\nd-e_f (g) h\x00i\x7fj",
        "b c d e f g h i j",
        "a b c d e",
        "f g h i j k",
        "x a b c d e f g h i j k short item x short",
        "École écoles l'école",
        "a b c d e f g h i jk",
    ]
    result = collect_by_id(detect_contamination(documents(spark, texts), items))
    assert [
        (result[n].n_words, result[n].spans, result[n].n_hit, result[n].item_ids)
        for n in range(len(texts))
    ] == [
        (10, [(0, 10)], 10, [10]),
        (9, [], 0, []),
        (5, [], 0, []),
        (6, [], 0, []),
        (16, [(1, 10), (2, 10), (12, 2)], 13, [9, 10]),
        (4, [(3, 1)], 1, [8]),
        (10, [], 0, []),
    ]
    assert rows(drop_contaminated(documents(spark, texts), items), "doc_id") == [
        (1,),
        (2,),
        (3,),
        (6,),
    ]
    assert drop_contaminated(documents(spark, texts), items.limit(0)).count() == len(
        texts
    )


@pytest.mark.parametrize(
    "overlap",
    [OverlapConfig(), OverlapConfig(6, 2, 0.6), OverlapConfig(None, 3, 0.8)],
    ids=str,
)
def test_matches_brute_force_on_small_vocabulary(spark, side_by_side, request, overlap):
    def check(overlap: OverlapConfig) -> None:
        rng = random.Random(3)
        docs = [rng.choices("ab", k=rng.randrange(40)) for _ in range(80)]
        items = [rng.choices("ab", k=length) for length in (4, 7, 9, 10, 11, 14, 20)]
        benchmark_df = make_df(spark, ITEMS_SCHEMA, enumerate(map(" ".join, items)))
        result = collect_by_id(
            detect_contamination(
                documents(spark, map(" ".join, docs)), benchmark_df, overlap
            )
        )

        def meets_containment_threshold(span: list, window: list) -> bool:
            width = min(overlap.shingle, len(window))
            matches = [
                span[n : n + width] == window[n : n + width]
                for n in range(len(window) - width + 1)
            ]
            return sum(matches) / len(matches) >= overlap.containment

        for doc_id, words in enumerate(docs):
            occurrences = {
                (item_id, start, size)
                for item_id, item in enumerate(items)
                for size in [min(len(item), overlap.window or len(item))]
                for item_start in range(len(item) - size + 1)
                for start in range(len(words) - size + 1)
                if meets_containment_threshold(
                    words[start : start + size], item[item_start : item_start + size]
                )
            }
            assert result[doc_id].spans == sorted(
                {(start, size) for _, start, size in occurrences}
            )
            assert result[doc_id].item_ids == sorted(
                {item_id for item_id, _, _ in occurrences}
            )
            assert result[doc_id].n_hit == len(
                {start + n for _, start, size in occurrences for n in range(size)}
            )

    side_by_side(request, check)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = spark.range(100_000).select(F.xxhash64("id").alias("hash"))
    members = hashes.toArrow()["hash"].to_numpy().view(np.uint64)
    find_candidates = build_membership_test(hashes)
    assert len(find_candidates(members)) == len(members)
    assert (
        len(
            find_candidates(
                np.random.default_rng(0).integers(0, 2**64, 100_000, np.uint64)
            )
        )
        < 100
    )
