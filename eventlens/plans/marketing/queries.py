"""Marketing queries that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.plans.marketing import live, reports
from eventlens.sources.feeds import MARKETING_EVENTS
from eventlens.sources.warehouse import stored
from eventlens.streaming.replay import replay


def channel_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream marketing events, excluding uninstalls, and emit the last hour's counts per channel every ten seconds."""
    return replay(spark, data_dir, live.channel_counts, MARKETING_EVENTS).rows("counts")


def channel_counts_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch equivalent of ``channel_counts_job``."""
    return reports.channel_counts(stored(spark, data_dir, MARKETING_EVENTS))


def channel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare channels by their daily clickers, downloaders, installers and uninstallers."""
    return reports.channel_conversion(stored(spark, data_dir, MARKETING_EVENTS))


def install_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each user's first install to the channel of their last click in the preceding hour."""
    return reports.install_attribution(stored(spark, data_dir, MARKETING_EVENTS))


def channel_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of the install rate that would remain if each channel were removed."""
    return reports.channel_removal_effect(stored(spark, data_dir, MARKETING_EVENTS))
