"""Entry points that run the ad click jobs on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators.caps import ResetPolicy
from eventlens.plans.ads import live, reports
from eventlens.scratch import new_scratch_path
from eventlens.sinks.partitioned import overwrite_date_partitions
from eventlens.sources.feeds import AD_CLICK_LINES, AD_CLICKS, BEHAVIOR_EVENTS
from eventlens.sources.warehouse import table_location, stored
from eventlens.streaming.replay import replay


def ad_province_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ad click lines through the rate limit and rank all provinces every five seconds."""
    return replay(spark, data_dir, live.province_ranking, AD_CLICK_LINES).rows(
        "ranking"
    )


def ad_blacklist_warnings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ad click lines and emit one warning per user, ad and 24-hour period with more than 100 clicks."""
    return replay(spark, data_dir, live.blacklist_warnings, AD_CLICK_LINES).rows(
        "warnings"
    )


def ad_click_cap_handover_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ad click lines through a rate limit whose state is bootstrapped from historical clicks."""
    job = replay(
        spark,
        data_dir,
        live.click_cap,
        AD_CLICK_LINES,
        history=table_location(data_dir, AD_CLICKS),
    )
    return job.rows("clicks").drop("province", "city")


def ad_click_cap_rolling(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Label stored clicks against a limit of 100 per 24 hours, and write the accepted clicks and warnings."""
    return _cap_historical_clicks(spark, data_dir, ResetPolicy.ROLLING, output)


def ad_click_cap_calendar_day(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Label stored clicks against a limit of 100 per UTC date, and write the accepted clicks and warnings."""
    return _cap_historical_clicks(
        spark, data_dir, ResetPolicy.CALENDAR_DAY, output
    ).drop("period_start")


def ad_blacklist_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the user-ad pairs with more than 100 lifetime clicks."""
    return reports.lifetime_blacklist(stored(spark, data_dir, AD_CLICKS))


def province_rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the five-second province ranking from historical clicks, as intervals of unchanged rank."""
    return reports.province_rank_history(
        reports.cap_clicks(stored(spark, data_dir, AD_CLICKS))
    )


def ad_billing_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each ad's billable and rejected clicks per day."""
    return reports.daily_billing(reports.cap_clicks(stored(spark, data_dir, AD_CLICKS)))


def ad_geo_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily ad clicks and reach by city, by province and in total."""
    return reports.geo_rollup(stored(spark, data_dir, AD_CLICKS))


def ad_purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the buyer's last ad click in the preceding hour, and aggregate per ad."""
    return reports.purchase_attribution(
        stored(spark, data_dir, AD_CLICKS), stored(spark, data_dir, BEHAVIOR_EVENTS)
    )


def _cap_historical_clicks(
    spark: SparkSession, data_dir: str, reset: ResetPolicy, output: str | None
) -> DataFrame:
    output = output or new_scratch_path(spark, "click-cap")
    clicks = stored(spark, data_dir, AD_CLICKS)
    labelled_clicks = reports.cap_clicks(clicks, reset=reset)
    overwrite_date_partitions(
        reports.accepted(labelled_clicks), f"{output}/accepted", "ts", clicks
    )
    overwrite_date_partitions(
        reports.warnings(labelled_clicks), f"{output}/warnings", "warned_ts", clicks
    )
    return labelled_clicks
