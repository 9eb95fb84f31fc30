"""Shopper reports that run against a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.plans.holdout import DEFAULT_CUTOFF, save_quality_metrics
from eventlens.plans.shoppers import live, propensity, reports, segments
from eventlens.scratch import materialize, new_scratch_path
from eventlens.sources.feeds import BEHAVIOR_EVENTS
from eventlens.sources.warehouse import stored
from eventlens.streaming.replay import replay


def cart_abandonment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored behaviour events as a stream and return cart items not purchased within 15 minutes."""
    return replay(spark, data_dir, live.cart_abandonment, BEHAVIOR_EVENTS).rows(
        "abandoned"
    )


def visitor_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored behaviour events as a stream and return one summary per session."""
    return replay(spark, data_dir, live.sessions, BEHAVIOR_EVENTS).rows("sessions")


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the view, save and purchase conversion funnel for each category."""
    return reports.purchase_funnel(stored(spark, data_dir, BEHAVIOR_EVENTS))


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-N retention for each daily cohort of new visitors."""
    return reports.retention(stored(spark, data_dir, BEHAVIOR_EVENTS))


def purchase_propensity(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
    labelled_days: int = propensity.LABELLED_DAYS,
) -> DataFrame:
    """Predict purchase probabilities for the 24 hours after the cutoff, and save the model and its holdout metrics."""
    model_dir = model_dir or new_scratch_path(spark, "propensity")
    behavior = stored(spark, data_dir, BEHAVIOR_EVENTS)
    activity = propensity.daily_activity(behavior, cutoff)
    propensity.fit(activity, model_dir, labelled_days)
    scores = materialize(propensity.score(activity, model_dir))
    save_quality_metrics(propensity.quality(scores, behavior, cutoff), model_dir)
    return scores


def visitor_segments(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Cluster shoppers into four segments by activity, and save the centroids for assigning new users."""
    model_dir = model_dir or new_scratch_path(spark, "segments")
    counts = materialize(
        segments.activity_counts(stored(spark, data_dir, BEHAVIOR_EVENTS))
    )
    if not segments.differ(counts):
        return counts.withColumn("segment", F.lit(0))
    segments.fit(counts, model_dir)
    return segments.assign(counts, model_dir)
