from pathlib import Path

import pytest

from tests.llm import corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    return corpus.write(
        tmp_path_factory.mktemp("odd-corpus"), corpus.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def cluttered_corpus(tmp_path_factory) -> str:
    tables = {
        name: corpus.with_clashing_columns(table)
        for name, table in corpus.make_edge_case_tables().items()
    }
    return corpus.write(tmp_path_factory.mktemp("cluttered-corpus"), tables)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    tables = {
        name: table.slice(0, 0)
        for name, table in corpus.make_edge_case_tables().items()
    }
    return corpus.write(tmp_path_factory.mktemp("empty-corpus"), tables)


@pytest.fixture(scope="session")
def sample_corpus(data_root) -> Path:
    return data_root / "sf0.01"


@pytest.fixture(scope="session")
def roomy(spark):
    """Create a session with the default Arrow batch size, for tests on larger tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10_000)
    return session
