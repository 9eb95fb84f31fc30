"""Item ranking queries that run against a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from eventlens.plans.holdout import DEFAULT_CUTOFF, filter_training_rows
from eventlens.plans.items import live, recommendations, reports
from eventlens.scratch import new_scratch_path
from eventlens.sinks.partitioned import overwrite_date_partitions
from eventlens.sources.feeds import BEHAVIOR_EVENTS, BEHAVIOR_LINES
from eventlens.sources.warehouse import stored
from eventlens.streaming.replay import replay


def hot_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw behaviour log and emit the last hour's top three items by views every five minutes."""
    return replay(spark, data_dir, live.hot_items, BEHAVIOR_LINES).rows("ranking")


def hot_items_backfill(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Backfill the five-minute item ranking from historical events into a date-partitioned table."""
    behavior = stored(spark, data_dir, BEHAVIOR_EVENTS)
    output_path = output_path or new_scratch_path(spark, "hot-items")
    return overwrite_date_partitions(
        reports.hot_items(behavior),
        output_path,
        "window_end",
        behavior,
        reports.HOT_ITEM_WINDOWS.size,
    )


def hot_items_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each category's three most-viewed items for each hour."""
    return reports.hot_items_by_category(stored(spark, data_dir, BEHAVIOR_EVENTS))


def hot_items_by_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items by distinct viewers over a one-hour window that slides every five minutes."""
    return reports.hot_items_by_viewers(stored(spark, data_dir, BEHAVIOR_EVENTS))


def trending_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's top ten items by hour-over-hour increase in views."""
    return reports.trending_items(stored(spark, data_dir, BEHAVIOR_EVENTS))


def heavy_hitter_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items with at least 0.5% of a day's views, using a fixed-size sketch."""
    return reports.heavy_hitters(stored(spark, data_dir, BEHAVIOR_EVENTS))


def next_viewed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five items viewed directly after each item, ranked by distinct users."""
    return reports.next_viewed_items(stored(spark, data_dir, BEHAVIOR_EVENTS))


def item_recommendations(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train and save a preference model on events before the cutoff, then recommend ten unseen items per user."""
    model_dir = model_dir or new_scratch_path(spark, "recommendations")
    recommendations.fit(
        filter_training_rows(stored(spark, data_dir, BEHAVIOR_EVENTS), cutoff),
        model_dir,
    )
    return recommendations.recommend(spark, model_dir)
