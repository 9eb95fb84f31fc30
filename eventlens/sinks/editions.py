"""Versioned output directories. Each run atomically publishes a complete new version and retains older ones."""

from collections.abc import Callable

from pyspark.sql import SparkSession

from eventlens.files import SharedPath
from eventlens.sinks.batches import publish_once

_VERSION_PREFIX = "edition-"


def publish_version(
    spark: SparkSession, base_dir: str, write: Callable[[str], None]
) -> str:
    """Call ``write`` with a staging path, publish its output as the next version, and return that version's path."""
    name = (
        f"{_VERSION_PREFIX}{max(_list_version_numbers(spark, base_dir), default=0) + 1}"
    )
    publish_once(
        SharedPath(spark, base_dir), name, lambda staging_path: write(str(staging_path))
    )
    return f"{base_dir}/{name}"


def list_versions(spark: SparkSession, base_dir: str) -> list[str]:
    """Return the paths of all versions, oldest first."""
    return [
        f"{base_dir}/{_VERSION_PREFIX}{version}"
        for version in _list_version_numbers(spark, base_dir)
    ]


def get_latest_version(spark: SparkSession, base_dir: str) -> str:
    if not (versions := list_versions(spark, base_dir)):
        raise FileNotFoundError(f"nothing has been published in {base_dir}")
    return versions[-1]


def _list_version_numbers(spark: SparkSession, base_dir: str) -> list[int]:
    names = SharedPath(spark, base_dir).names()
    return sorted(
        int(name.removeprefix(_VERSION_PREFIX))
        for name in names
        if name.startswith(_VERSION_PREFIX)
    )
