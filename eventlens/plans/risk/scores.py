"""Anomaly scores for click fraud that stays under the click limit.

Each user is described by *signals* between 0 and 1, where higher is more suspicious. The model is the
empirical distribution of each signal among baseline users, those who never exceeded the limit. A user's score
is the sum of each signal's surprisal: the negative log of the fraction of baseline users who are at least as
extreme. The method is unsupervised and non-parametric, and the largest term identifies the main signal.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.nulls import drop_null_rows
from eventlens.functions.text import null_if_empty
from eventlens.functions.times import HOUR, MINUTE, micros, micros_between, utc_date
from eventlens.operators.timeline import with_neighbours
from eventlens.plans.ads.reports import CLICK_LIMIT, USER_AD_KEY, filter_valid_clicks
from eventlens.plans.logins.reports import attempts
from eventlens.plans.risk.reports import MIN_TRAVEL_TIME
from eventlens.scratch import materialize
from eventlens.sinks.editions import get_latest_version, publish_version

SIGNALS = (
    "same_ads_again",
    "rapid_clicks",
    "clockwork_rhythm",
    "province_hops",
    "away_from_home",
    "clicks_without_shopping",
    "failed_logins",
)

_RAPID_CLICK_GAP = MINUTE
_MAX_PERIODIC_INTERVAL = 2 * HOUR
_INTERVAL_TOLERANCE = 0.1
_NUM_SIGNAL_BINS = 100

# Pseudocount of benign events added to each denominator, so users with few events do not get extreme ratios.
_SMOOTHING_COUNT = 5


def signals(
    clicks: DataFrame,
    behavior: DataFrame,
    logins: DataFrame,
    click_limit: int = CLICK_LIMIT,
) -> DataFrame:
    """Compute ``clicks``, ``over_cap`` and the ``SIGNALS`` for each user who clicked an ad, deduplicating clicks."""
    deduplicated = (
        filter_valid_clicks(clicks)
        .groupBy(*USER_AD_KEY, "ts", null_if_empty("province").alias("province"))
        .agg(F.min("seq").alias("seq"))
    )
    clicks = materialize(deduplicated)
    shopping_counts = (
        drop_null_rows(behavior, "user_id")
        .groupBy("user_id")
        .agg(F.count("*").alias("shop_events"))
    )
    login_counts = (
        attempts(logins)
        .groupBy("user_id")
        .agg(F.count("*").alias("attempts"), F.count_if("failed").alias("failures"))
    )
    user_features = _click_volume_features(clicks, click_limit).join(
        _click_pattern_features(clicks), "user_id"
    )
    user_features = (
        user_features.join(shopping_counts, "user_id", "left")
        .join(login_counts, "user_id", "left")
        .fillna(0)
    )

    def smoothed_ratio(
        numerator: Column | str, denominator: Column = F.col("clicks")
    ) -> Column:
        return F.try_divide(numerator, denominator + _SMOOTHING_COUNT)

    return user_features.select(
        "user_id",
        "clicks",
        "over_cap",
        smoothed_ratio(F.col("clicks") - F.col("ads")).alias("same_ads_again"),
        smoothed_ratio("rapid").alias("rapid_clicks"),
        smoothed_ratio("on_the_beat").alias("clockwork_rhythm"),
        smoothed_ratio("hops").alias("province_hops"),
        smoothed_ratio("away").alias("away_from_home"),
        smoothed_ratio("clicks", F.col("clicks") + F.col("shop_events")).alias(
            "clicks_without_shopping"
        ),
        smoothed_ratio("failures", F.col("attempts")).alias("failed_logins"),
    )


def fit(user_signals: DataFrame, model_dir: str) -> None:
    """Compute and save the surprisal (negative log upper-tail probability) of each signal bin among baseline users."""
    baseline_users = user_signals.filter(~F.col("over_cap"))
    bin_by_signal = F.map_from_arrays(
        F.lit(list(SIGNALS)), F.array(*map(_bin_signal, SIGNALS))
    )
    binned_signals = baseline_users.select(
        F.explode(bin_by_signal).alias("signal", "level"), F.lit(1).alias("users")
    )
    # Add a row for every bin, with a pseudocount of one in the top bin, so that surprisal is always finite.
    padding = user_signals.sparkSession.range(
        _NUM_SIGNAL_BINS + 1, numPartitions=1
    ).select(
        F.explode(F.lit(list(SIGNALS))),
        "id",
        (F.col("id") == _NUM_SIGNAL_BINS).cast("int"),
    )
    histogram = (
        binned_signals.union(padding)
        .groupBy("signal", "level")
        .agg(F.sum("users").alias("users"))
    )
    signal_window = Window.partitionBy("signal")
    surprisal = F.log(
        F.sum("users").over(signal_window)
        / F.sum("users").over(signal_window.orderBy(F.desc("level")))
    )
    model = histogram.select("signal", "level", surprisal.alias("surprise"))
    publish_version(user_signals.sparkSession, model_dir, model.write.parquet)


def score(user_signals: DataFrame, model_dir: str) -> DataFrame:
    """Add ``fraud_score`` and its top contributor, ``main_signal``. Collects the saved model (about 700 rows)."""
    spark = user_signals.sparkSession
    lookup = {name: [0.0] * (_NUM_SIGNAL_BINS + 1) for name in SIGNALS}
    for name, bin_index, surprisal in spark.read.parquet(
        get_latest_version(spark, model_dir)
    ).collect():
        lookup[name][bin_index] = surprisal
    surprisals = {
        name: F.get(F.lit(np.array(lookup[name])), _bin_signal(name))
        for name in SIGNALS
    }
    contributions = (
        F.struct(value.alias("surprise"), F.lit(name).alias("name"))
        for name, value in surprisals.items()
    )
    return user_signals.select(
        "user_id",
        sum(surprisals.values()).alias("fraud_score"),
        F.greatest(*contributions)["name"].alias("main_signal"),
        "clicks",
        "over_cap",
        *SIGNALS,
    )


def _bin_signal(signal: str) -> Column:
    return F.floor(F.col(signal) * _NUM_SIGNAL_BINS).cast("int")


def _click_volume_features(clicks: DataFrame, click_limit: int) -> DataFrame:
    daily_counts = clicks.groupBy(*USER_AD_KEY, utc_date("ts")).count()
    return daily_counts.groupBy("user_id").agg(
        F.sum("count").alias("clicks"),
        F.count_distinct("ad_id").alias("ads"),
        (F.max("count") > click_limit).alias("over_cap"),
    )


def _click_pattern_features(clicks: DataFrame) -> DataFrame:
    with_adjacent = with_neighbours(
        clicks,
        ["user_id"],
        ["province"],
        _MAX_PERIODIC_INTERVAL,
        previous=-1,
        following=1,
    )
    previous_gap = micros_between("previous.ts", "ts")
    next_gap = micros_between("ts", "following.ts")
    patterns = {
        "rapid": previous_gap < micros(_RAPID_CLICK_GAP),
        "on_the_beat": F.abs(next_gap - previous_gap)
        <= _INTERVAL_TOLERANCE * previous_gap,
        "hops": (F.col("previous.province") != F.col("province"))
        & (previous_gap < micros(MIN_TRAVEL_TIME)),
    }
    province_counts = with_adjacent.groupBy("user_id", "province").agg(
        F.count("province").alias("located"),
        *(F.count_if(condition).alias(name) for name, condition in patterns.items()),
    )
    return province_counts.groupBy("user_id").agg(
        (F.sum("located") - F.max("located")).alias("away"),
        *(F.sum(name).alias(name) for name in patterns),
    )
