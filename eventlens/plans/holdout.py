"""Time-based training/holdout split, and model evaluation metrics for the day after the cutoff."""

import logging
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.times import DAY, floor_div, micros, micros_between
from eventlens.sinks.editions import publish_version

_log = logging.getLogger(__name__)

DEFAULT_CUTOFF = datetime(2024, 3, 10, tzinfo=UTC)


def days_before_cutoff(cutoff: datetime) -> Column:
    """Return the days from ``ts`` to the cutoff, rounded up: 1 in the preceding 24 hours, 0 on the holdout day."""
    return -floor_div(micros_between(F.lit(cutoff), "ts"), micros(DAY))


def filter_training_rows(events: DataFrame, cutoff: datetime) -> DataFrame:
    return events.filter(F.col("ts") < F.lit(cutoff))


def filter_holdout_day(events: DataFrame, cutoff: datetime) -> DataFrame:
    return events.filter(
        (F.col("ts") >= F.lit(cutoff)) & (F.col("ts") < F.lit(cutoff + DAY))
    )


def save_quality_metrics(metrics: DataFrame, model_dir: str) -> None:
    """Write one row of metrics as JSON to a new version of ``<model_dir>/quality``, and log it."""
    spark = metrics.sparkSession
    path = publish_version(
        spark,
        f"{model_dir}/quality",
        metrics.write.option("ignoreNullFields", False).json,
    )
    _log.info("held-out quality (%s): %s", path, spark.read.text(path).first().value)
