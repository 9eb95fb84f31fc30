"""Tests that every exact query matches its reference SQL on realistic, edge-case and empty tables."""

import pytest

from eventlens.plans import catalog
from eventlens.plans.definitions import has_sql_definition
from tests.support import assert_matches_reference_sql


def get_reference_sql_name(query: str) -> str:
    """Return the query's reference SQL name. Batch variants share the SQL of their streaming job."""
    return query.removesuffix("_batch") + "_job" if query.endswith("_batch") else query


EXACT_QUERIES = [
    name
    for name in catalog.queries()
    if has_sql_definition(get_reference_sql_name(name))
]


def checker(spark, data_dir):
    def check(name: str) -> int:
        result = catalog.queries()[name](spark, str(data_dir))
        if name not in EXACT_QUERIES:
            return result.count()
        return assert_matches_reference_sql(
            result, get_reference_sql_name(name), data_dir
        )

    return check


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_on_realistic_tables(spark, data_root, side_by_side, request, name):
    side_by_side(request, checker(spark, data_root / "sf0.001"))


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_on_edge_case_tables(spark, awkward_dir, side_by_side, request, name):
    assert side_by_side(request, checker(spark, awkward_dir)) > 0


@pytest.mark.parametrize("name", catalog.queries())
def test_query_on_empty_tables(spark, empty_dir, side_by_side, request, name):
    fixed_row_counts = {"history_quality_audit": 5, "reconciliation_wait_sweep": 5}
    assert side_by_side(request, checker(spark, empty_dir)) == fixed_row_counts.get(
        name, 0
    )
