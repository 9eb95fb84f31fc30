"""Fraud signals over typed ad click, login and behaviour events."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.nulls import drop_null_rows
from eventlens.functions.text import is_non_empty
from eventlens.functions.times import MICROSECOND, MINUTE, utc_date
from eventlens.operators import graphs
from eventlens.operators.timeline import with_neighbours
from eventlens.plans.ads.reports import CLICK_LIMIT, USER_AD_KEY, filter_valid_clicks
from eventlens.plans.behavior import BUY, VIEW, is_behavior
from eventlens.plans.logins.reports import SUCCESS, failure_pairs, is_event_type

MIN_TRAVEL_TIME = 10 * MINUTE


def province_hops(
    clicks: DataFrame, min_travel_time: timedelta = MIN_TRAVEL_TIME
) -> DataFrame:
    """Find a user's consecutive clicks from different provinces less than ``min_travel_time`` apart."""
    geolocated_clicks = drop_null_rows(
        clicks.filter(is_non_empty("province")), "user_id", "ts"
    ).select("seq", "user_id", "province", "ts")
    with_previous = with_neighbours(
        geolocated_clicks,
        ["user_id"],
        ["seq", "province"],
        min_travel_time - MICROSECOND,
        previous=-1,
    )
    hop_columns = [
        column
        for name in ("seq", "province", "ts")
        for column in (
            F.col("previous")[name].alias(f"from_{name}"),
            F.col(name).alias(f"to_{name}"),
        )
    ]
    return with_previous.filter(F.col("previous.province") != F.col("province")).select(
        "user_id", *hop_columns
    )


def risk_profile(
    logins: DataFrame,
    clicks: DataFrame,
    behavior: DataFrame,
    click_limit: int = CLICK_LIMIT,
) -> DataFrame:
    """Return violation and shopping counts for users with rapid login failures or a day over the click limit."""
    login_alerts = (
        failure_pairs(logins)
        .groupBy("user_id")
        .agg(F.count("*").alias("failure_pairs"))
    )
    click_violations = (
        _days_over_limit(clicks, click_limit)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("capped_ad_days"),
            F.sum(F.col("count") - click_limit).alias("rejected_clicks"),
        )
    )
    shopping_counts = (
        drop_null_rows(behavior.filter(is_behavior(VIEW, BUY)), "user_id", "ts")
        .groupBy("user_id")
        .agg(
            F.count_if(is_behavior(VIEW)).alias("page_views"),
            F.count_if(is_behavior(BUY)).alias("purchases"),
        )
    )
    return (
        login_alerts.join(click_violations, "user_id", "full")
        .join(shopping_counts, "user_id", "left")
        .fillna(0)
    )


def shared_address_clusters(logins: DataFrame) -> DataFrame:
    """Return ``user_id, cluster_id, cluster_size`` for the connected components of users sharing login IPs."""
    return graphs.find_clusters(_user_address_edges(logins)).toDF(
        "user_id", "cluster_id", "cluster_size"
    )


def blacklist_proximity(
    clicks: DataFrame, logins: DataFrame, click_limit: int = CLICK_LIMIT
) -> DataFrame:
    """Return ``user_id, hops, source_user_id``: the shared-IP distance to the nearest user over the click limit."""
    blacklisted = _days_over_limit(clicks, click_limit).select(
        F.col("user_id").alias("member")
    )
    return graphs.distances(_user_address_edges(logins), blacklisted).toDF(
        "user_id", "hops", "source_user_id"
    )


def click_farm_core(
    clicks: DataFrame,
    min_clicks_per_edge: int = 2,
    min_ads_per_user: int = 3,
    min_users_per_ad: int = 3,
) -> DataFrame:
    """Return ``user_id, ad_id, click_times`` for the dense core of the user-ad graph of repeated clicks.

    Clicks are counted by distinct timestamp, so duplicate rows cannot create an edge.
    """
    click_counts = (
        filter_valid_clicks(clicks)
        .groupBy(*USER_AD_KEY)
        .agg(F.count_distinct("ts").alias("click_times"))
    )
    edges = click_counts.filter(F.col("click_times") >= min_clicks_per_edge)
    return graphs.dense_core(edges, user_id=min_ads_per_user, ad_id=min_users_per_ad)


def _days_over_limit(clicks: DataFrame, click_limit: int) -> DataFrame:
    return (
        filter_valid_clicks(clicks)
        .groupBy(*USER_AD_KEY, utc_date("ts"))
        .count()
        .filter(F.col("count") > click_limit)
    )


def _user_address_edges(logins: DataFrame) -> DataFrame:
    successful_logins = drop_null_rows(
        logins.filter(is_event_type(SUCCESS) & is_non_empty("ip")), "user_id"
    )
    return successful_logins.select(
        F.col("user_id").alias("member"), F.col("ip").alias("group")
    )
