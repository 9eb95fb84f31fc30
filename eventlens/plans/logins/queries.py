"""Login alert queries that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators.bursts import DeadlinePolicy
from eventlens.plans.logins import live, reports
from eventlens.plans.logins.corrections import PublishedAlerts
from eventlens.scratch import materialize, new_scratch_path
from eventlens.sinks.partitioned import overwrite_date_partitions
from eventlens.sources.feeds import BEHAVIOR_EVENTS, LOGIN_EVENTS, LOGIN_LINES
from eventlens.sources.warehouse import read_decoded_feed, stored
from eventlens.streaming.replay import replay


def login_failure_bursts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw login log and alert on two or more failures within two seconds with no success."""
    return replay(spark, data_dir, live.failure_bursts, LOGIN_LINES).rows("alerts")


def login_failure_repeat_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw login log and alert on repeated failures with no success, regardless of the gap between them."""
    return replay(
        spark, data_dir, live.failure_bursts, LOGIN_LINES, arm=DeadlinePolicy.REPEAT
    ).rows("alerts")


def login_failure_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw login log and alert on two consecutive failures less than two seconds apart."""
    return replay(spark, data_dir, live.failure_pairs, LOGIN_LINES).rows("alerts")


def login_failure_pairs_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch equivalent of ``login_failure_pairs_job``."""
    return reports.failure_pairs(read_decoded_feed(spark, data_dir, LOGIN_LINES))


def login_failure_bursts_backfill(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Backfill login failure bursts from historical events into a date-partitioned table."""
    logins = stored(spark, data_dir, LOGIN_EVENTS)
    output_path = output_path or new_scratch_path(spark, "failure-bursts")
    return overwrite_date_partitions(
        reports.failure_bursts(logins), output_path, "first_ts", logins
    )


def login_alert_corrections(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Publish alerts for on-time logins, reconcile them with late events, and return the corrections."""
    logins = materialize(read_decoded_feed(spark, data_dir, LOGIN_LINES).drop("ip"))
    published = PublishedAlerts(
        spark, output_path or new_scratch_path(spark, "login-alerts")
    )
    published.publish(logins)
    published.correct(logins)
    return published.corrections()


def login_failure_repeat_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when no success follows within two seconds of a repeated failure, regardless of the first failure's age."""
    return reports.failure_bursts(
        stored(spark, data_dir, LOGIN_EVENTS), arm=DeadlinePolicy.REPEAT
    )


def login_failure_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping pairs of rapid failures into one incident per attack."""
    return reports.failure_incidents(stored(spark, data_dir, LOGIN_EVENTS))


def password_spraying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag IP addresses with failed logins on ten or more accounts within ten minutes."""
    return reports.password_spraying(stored(spark, data_dir, LOGIN_EVENTS))


def account_takeovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful logins directly after three failures and count the user's purchases in the next hour."""
    return reports.account_takeovers(
        stored(spark, data_dir, LOGIN_EVENTS), stored(spark, data_dir, BEHAVIOR_EVENTS)
    )
