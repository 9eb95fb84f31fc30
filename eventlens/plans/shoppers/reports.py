"""Shopper reports over typed behaviour events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.nulls import drop_null_rows
from eventlens.functions.times import utc_date
from eventlens.operators.combine import join_skewed_lookup
from eventlens.plans.behavior import BUY, CART, FAVOURITE, VIEW, is_behavior, views
from eventlens.scratch import materialize


def purchase_funnel(behavior: DataFrame) -> DataFrame:
    """Count the user-item pairs per category that were viewed, then saved (cart or favourite), then bought."""
    journey_keys = ["user_id", "item_id", "category_id"]
    events = drop_null_rows(behavior, *journey_keys, "ts")
    journeys = materialize(
        events.filter(is_behavior(VIEW, BUY))
        .groupBy(*journey_keys)
        .agg(
            F.min(F.when(is_behavior(VIEW), F.col("ts"))).alias("first_view"),
            F.max(F.when(is_behavior(BUY), F.col("ts"))).alias("last_buy"),
        )
        .filter(F.col("first_view").isNotNull())
    )
    saved_counts = (
        join_skewed_lookup(
            events.filter(is_behavior(CART, FAVOURITE)), journeys, journey_keys
        )
        .filter(F.col("ts") >= F.col("first_view"))
        .groupBy(*journey_keys)
        .agg(F.bool_or(F.col("ts") <= F.col("last_buy")).alias("was_bought"))
        .groupBy("category_id")
        .agg(F.count("*").alias("saved"), F.count_if("was_bought").alias("bought"))
    )
    viewed_counts = journeys.groupBy("category_id").agg(F.count("*").alias("viewed"))
    funnel = viewed_counts.join(saved_counts, "category_id", "left").fillna(
        0, ["saved", "bought"]
    )
    return funnel.withColumn("conversion", F.col("bought") / F.col("viewed"))


def retention(behavior: DataFrame) -> DataFrame:
    """Compute day-N retention from page views, grouping users into cohorts by the date of their first view."""
    active_days = (
        views(behavior, "user_id")
        .select("user_id", utc_date("ts").alias("active_on"))
        .distinct()
    )
    cohort_counts = (
        active_days.withColumn(
            "cohort_date", F.min("active_on").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_date", F.datediff("active_on", "cohort_date").alias("day_offset")
        )
        .agg(F.count("*").alias("active_users"))
    )
    # The whole cohort is active on day 0, so the maximum active user count is the cohort size.
    with_cohort_size = cohort_counts.withColumn(
        "cohort_users", F.max("active_users").over(Window.partitionBy("cohort_date"))
    )
    retention_rate = (F.col("active_users") / F.col("cohort_users")).alias("retention")
    return with_cohort_size.select(
        "cohort_date", "day_offset", "cohort_users", "active_users", retention_rate
    )
