"""Fraud detection queries that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.plans.risk import reports, scores
from eventlens.scratch import materialize, new_scratch_path
from eventlens.sources.feeds import AD_CLICKS, BEHAVIOR_EVENTS, LOGIN_EVENTS
from eventlens.sources.warehouse import stored


def ad_click_province_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a user's consecutive ad clicks from different provinces less than ten minutes apart."""
    return reports.province_hops(stored(spark, data_dir, AD_CLICKS))


def user_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each flagged user's login alerts, capped ad clicks and shopping activity."""
    logs = (
        stored(spark, data_dir, table)
        for table in (LOGIN_EVENTS, AD_CLICKS, BEHAVIOR_EVENTS)
    )
    return reports.risk_profile(*logs)


def shared_address_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the accounts that are connected through shared login IP addresses."""
    return reports.shared_address_clusters(stored(spark, data_dir, LOGIN_EVENTS))


def blacklist_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shared-IP hops from each account to the nearest user blacklisted for ad clicks."""
    return reports.blacklist_proximity(
        stored(spark, data_dir, AD_CLICKS), stored(spark, data_dir, LOGIN_EVENTS)
    )


def click_farm_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the groups of users who repeatedly click the same few ads."""
    return reports.click_farm_core(stored(spark, data_dir, AD_CLICKS))


def click_fraud_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Fit a baseline of normal ad click behaviour and score each user's deviation from it."""
    logs = (
        stored(spark, data_dir, table)
        for table in (AD_CLICKS, BEHAVIOR_EVENTS, LOGIN_EVENTS)
    )
    user_signals = materialize(scores.signals(*logs))
    model_dir = model_dir or new_scratch_path(spark, "fraud-scores")
    scores.fit(user_signals, model_dir)
    return scores.score(user_signals, model_dir)
