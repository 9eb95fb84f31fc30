import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from eventlens.session import session_builder
from tests import awkward_data

# Without Hadoop's native library, the default checkpoint file manager spawns several processes per rename.
LOCAL_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Create a session with tiny Arrow batches and a time zone that has DST and a half-hour offset.

    Neither setting should affect any result.
    """
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.streaming.checkpointFileManagerClass", LOCAL_FILE_MANAGER)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> Path:
    return awkward_data.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> Path:
    return awkward_data.write(tmp_path_factory.mktemp("empty"), rows=0)


@pytest.fixture(scope="module")
def side_by_side(spark) -> Iterator[Callable]:
    """Run the cases of a parametrized test in a thread pool, as tiny Spark jobs leave most cores idle.

    ``side_by_side(request, check)`` submits ``check(**parameters)`` for all selected cases of the calling
    test, then waits for the current case's result.
    """
    futures: dict[str, Future] = {}

    def run_concurrently(request: pytest.FixtureRequest, check: Callable):
        for item in request.session.items:
            if item.function is request.function and item.nodeid not in futures:
                futures[item.nodeid] = pool.submit(check, **item.callspec.params)
        return futures[request.node.nodeid].result()

    pool = ThreadPoolExecutor(max_workers=4)
    yield run_concurrently
    pool.shutdown(cancel_futures=True)


@pytest.fixture(params=["realistic", "awkward"])
def any_dir(request, data_root, awkward_dir) -> Path:
    return data_root / "sf0.01" if request.param == "realistic" else awkward_dir
