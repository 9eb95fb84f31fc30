"""Tests for every query and pipeline stage on nulls, long texts, duplicate rows, column collisions and empty tables."""

from collections import Counter

import pytest
from eventlens.llm import queries
from tests.llm.corpus import make_edge_case_tables

EXPECTED_SCHEMAS = {
    "document_token_counts": "doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean",
    "pseudonymized_documents": "doc_id:bigint,text:string,n_replaced:bigint",
    "embedding_components": "vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean",
    "benchmark_contamination": (
        "doc_id:bigint,n_words:bigint,n_hit:bigint,n_items:bigint,items_sha256:string,contaminated:boolean"
    ),
    "toxicity_scores": "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    "quality_scores": "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    "simhash_components": "doc_id:bigint,fingerprint:string,component_id:bigint",
    "backoff_scores": "doc_id:bigint,n_words:bigint,log10_score:double,perplexity:double",
    "packed_pieces": (
        "doc_id:bigint,start:bigint,length:bigint,ids_crc32:bigint,doc_tokens:bigint,sequence_id:bigint,offset:bigint"
    ),
    "document_languages": "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
}


@pytest.mark.parametrize("name", EXPECTED_SCHEMAS)
def test_query_returns_all_edge_case_rows_and_ignores_extra_columns(
    spark, odd_corpus, cluttered_corpus, side_by_side, request, name
):
    def check(name: str) -> None:
        result = getattr(queries, name)(spark, odd_corpus).collect()
        source = make_edge_case_tables()[
            "embeddings" if name == "embedding_components" else "documents"
        ]
        one_per_source_row = [
            row for row in result if name != "packed_pieces" or row.start == 0
        ]
        assert Counter(row[0] for row in one_per_source_row) == Counter(
            source.column(0).to_pylist()
        )
        assert all(
            0 <= row.score <= 1 and row.held_out is not None
            for row in result
            if "score" in row
        )
        assert sorted(
            map(repr, getattr(queries, name)(spark, cluttered_corpus).collect())
        ) == sorted(map(repr, result))

    side_by_side(request, check)


@pytest.mark.parametrize("name", EXPECTED_SCHEMAS)
def test_query_on_empty_tables_returns_expected_schema_and_no_rows(
    spark, empty_corpus, side_by_side, request, name
):
    def check(name: str) -> None:
        result = getattr(queries, name)(spark, empty_corpus)
        assert result.schema.simpleString().startswith(
            f"struct<{EXPECTED_SCHEMAS[name]}"
        )
        assert result.collect() == []

    side_by_side(request, check)
