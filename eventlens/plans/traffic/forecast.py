"""Next-day hourly page view forecast: each category's typical daily total times the site's hourly profile.

A single category's hourly counts are too noisy to estimate seasonality, so all share the site-wide profile. Both
factors are weighted interquartile means over all past days, which keeps one-off promotions out of the forecast. Older
days are down-weighted, as are days whose traffic is low enough to suggest missing data.
"""

from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.times import DAY, HOUR, floor_div, micros, micros_between
from eventlens.plans.behavior import views
from eventlens.plans.holdout import days_before_cutoff
from eventlens.scratch import materialize

HALF_LIFE = 14 * DAY

_BASELINE_DAYS = 6


def hourly_views(behavior: DataFrame, cutoff: datetime) -> DataFrame:
    """Return ``category_id, age, hour, pv`` through the holdout day. Days and hours are relative to the cutoff."""
    hour = F.pmod(
        floor_div(micros_between(F.lit(cutoff), "ts"), micros(HOUR)), F.lit(24)
    )
    view_events = views(behavior, "category_id").filter(
        F.col("ts") < F.lit(cutoff + DAY)
    )
    grouped = view_events.groupBy(
        "category_id", days_before_cutoff(cutoff).alias("age"), hour.alias("hour")
    )
    return materialize(grouped.agg(F.count("*").alias("pv")))


def next_day(
    hourly: DataFrame, cutoff: datetime, half_life: timedelta = HALF_LIFE
) -> DataFrame:
    """Forecast the 24 hours from the cutoff, returning ``category_id, hour, window_start, forecast_pv``.

    Uses the full history, with exponentially decaying weights that halve every ``half_life``.
    """
    history = hourly.filter(F.col("age") > 0)
    day_weights = _weighted_days(history, half_life)

    def sum_by_day(key: str) -> DataFrame:
        return (
            history.groupBy(key, "age")
            .agg(F.sum("pv").alias("pv"))
            .join(day_weights, "age")
        )

    hourly_profile = np.full(24, 1e-12)
    for hour, share in _weighted_interquartile_mean(
        sum_by_day("hour"), "hour", F.col("pv") / F.col("views")
    ).collect():
        hourly_profile[hour] += share
    shares = F.posexplode(
        F.lit((hourly_profile / hourly_profile.sum()).tolist())
    ).alias("hour", "share")
    category_hours = _weighted_interquartile_mean(
        sum_by_day("category_id"), "category_id", F.col("pv")
    ).select("*", shares)
    start = F.timestamp_micros(
        F.unix_micros(F.lit(cutoff)) + F.col("hour") * micros(HOUR)
    ).alias("window_start")
    return category_hours.select(
        "category_id",
        "hour",
        start,
        (F.col("typical") * F.col("share")).alias("forecast_pv"),
    )


def quality(forecast: DataFrame, hourly: DataFrame) -> DataFrame:
    """Return one row with the total absolute error of the forecast and of two baselines on the holdout day."""
    join_keys = ["category_id", "hour"]
    recent = hourly.filter(F.col("age") <= _BASELINE_DAYS)
    actuals = recent.groupBy(*join_keys).agg(
        F.sum(F.when(F.col("age") == 0, F.col("pv"))).alias("actual"),
        F.sum(F.when(F.col("age") == 1, F.col("pv"))).alias("day_before"),
    )
    hourly_mean = F.sum("pv") / (24 * _BASELINE_DAYS)
    category_means = (
        recent.filter(F.col("age") > 0)
        .groupBy("category_id")
        .agg(hourly_mean.alias("hourly_mean"))
    )
    joined = (
        forecast.join(actuals, join_keys, "left")
        .join(category_means, "category_id", "left")
        .fillna(0)
    )
    prediction_cols = {
        "forecast_error": "forecast_pv",
        "day_before_error": "day_before",
        "hourly_mean_error": "hourly_mean",
    }
    errors = (
        F.sum(F.abs(F.col(column) - F.col("actual"))).alias(metric)
        for metric, column in prediction_cols.items()
    )
    return joined.agg(F.sum("actual").alias("views"), *errors)


def _weighted_days(history: DataFrame, half_life: timedelta) -> DataFrame:
    """Return ``age, views, weight`` for each day with page views. Weights are normalized to sum to 1."""
    daily_totals = materialize(history.groupBy("age").agg(F.sum("pv").alias("views")))
    decay = F.pow(
        0.5,
        (F.col("age") - F.lit(daily_totals.agg(F.min("age")).first()[0]))
        / (half_life / DAY),
    )
    typical_views = daily_totals.agg(
        F.sum(decay * F.pow("views", 2)) / F.sum(decay * F.col("views"))
    ).first()[0]
    weight = decay * F.least("views", F.lit(typical_views))
    return daily_totals.withColumn(
        "weight", weight / F.lit(daily_totals.agg(F.sum(weight)).first()[0])
    )


def _weighted_interquartile_mean(
    daily_totals: DataFrame, key: str, value: Column
) -> DataFrame:
    """Compute the weighted interquartile mean of ``value`` per key. Missing days count as zero."""
    window_spec = Window.partitionBy(key).orderBy(value.desc(), "age")
    cum_weight = F.sum("weight").over(window_spec)
    iqr_weight = F.greatest(
        F.least(cum_weight, F.lit(0.75))
        - F.greatest(cum_weight - F.col("weight"), F.lit(0.25)),
        F.lit(0),
    )
    return (
        daily_totals.select(key, (2 * iqr_weight * value).alias("part"))
        .groupBy(key)
        .agg(F.sum("part").alias("typical"))
    )
