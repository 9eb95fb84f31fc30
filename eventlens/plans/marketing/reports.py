"""Reports over raw app marketing events with columns ``user_id, behavior, channel, epoch_ms``."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.fields import epoch_millis_to_timestamp
from eventlens.functions.nulls import drop_null_rows
from eventlens.functions.text import is_non_empty
from eventlens.functions.times import (
    HOUR,
    SECOND,
    micros,
    micros_between,
    period_number,
    utc_date,
)
from eventlens.operators.combine import join_skewed_lookup
from eventlens.operators.markov import compute_removal_effects
from eventlens.operators.ranking import top
from eventlens.operators.running import max_before, min_after, with_running_aggregates
from eventlens.operators.sliding import SlidingWindow
from eventlens.plans.behavior import is_behavior
from eventlens.scratch import materialize
from eventlens.sources.feeds import MARKETING_EVENTS

CLICK = "click"
DOWNLOAD = "download"
INSTALL = "install"
UNINSTALL = "uninstall"

CHANNEL_WINDOWS = SlidingWindow(size=HOUR, slide=10 * SECOND)
CHANNEL_KEYS = ("behavior", "channel")


def channel_counts(
    raw_events: DataFrame,
    windows: SlidingWindow = CHANNEL_WINDOWS,
    exclude: Sequence[str] = (UNINSTALL,),
) -> DataFrame:
    """Count events per behaviour and channel in each sliding window."""
    events = MARKETING_EVENTS.events(raw_events).filter(~is_behavior(*exclude))
    return windows.totals(windows.spans(events, CHANNEL_KEYS), CHANNEL_KEYS)


def channel_conversion(raw_events: DataFrame) -> DataFrame:
    """Count distinct users per date and channel at each funnel stage, from click to uninstall."""
    stages = {
        "clickers": CLICK,
        "downloaders": DOWNLOAD,
        "installers": INSTALL,
        "uninstallers": UNINSTALL,
    }
    return (
        _valid_user_events(raw_events)
        .filter(is_non_empty("channel") & is_behavior(*stages.values()))
        .select(utc_date("ts").alias("event_date"), "channel", "behavior", "user_id")
        .distinct()
        .groupBy("event_date", "channel")
        .agg(
            *(
                F.count_if(is_behavior(behavior)).alias(name)
                for name, behavior in stages.items()
            )
        )
        .withColumn("net_installers", F.col("installers") - F.col("uninstallers"))
        .withColumn("install_rate", F.try_divide("installers", "clickers"))
    )


def install_attribution(raw_events: DataFrame, lookback: timedelta = HOUR) -> DataFrame:
    """Attribute each user's first install to their last-click channel within ``lookback``, and flag uninstalls."""
    events = _valid_user_events(raw_events)
    installs = _first_installs(events)
    clicks = join_skewed_lookup(_channel_clicks(events), installs, ["user_id"])
    eligible_clicks = clicks.filter(
        micros_between("ts", "install_ts").between(0, micros(lookback))
    )
    last_clicks = top(eligible_clicks, ["user_id"], [F.desc("ts"), "channel"], 1)
    attributed = installs.join(
        last_clicks.select("user_id", "channel", "ts"), "user_id", "left"
    )
    return attributed.select(
        "user_id", "install_ts", "channel", F.col("ts").alias("click_ts"), "uninstalled"
    )


def channel_removal_effect(raw_events: DataFrame) -> DataFrame:
    """Estimate the share of installs retained when each channel is removed, using a Markov model of click paths."""
    effects = compute_removal_effects(journey_transitions(raw_events))
    return effects.select(
        F.col("state").alias("channel"),
        F.col("base").alias("base_conversion"),
        F.col("without").alias("conversion_without"),
        F.try_divide("without", "base").alias("kept_share"),
    )


def journey_transitions(raw_events: DataFrame) -> DataFrame:
    """Return each user's weighted transitions from the start state, through clicked channels, to install or drop-off."""
    events = _valid_user_events(raw_events)
    has_installed = F.col("install_ts").isNotNull()
    touchpoints = (
        join_skewed_lookup(
            _channel_clicks(events), _first_installs(events), ["user_id"], "left"
        )
        .filter(~has_installed | (F.col("ts") <= F.col("install_ts")))
        .groupBy("user_id", "ts", "channel", has_installed.alias("installed"))
        .count()
    )
    journeys = with_running_aggregates(
        materialize(touchpoints),
        ["user_id"],
        ["ts", "channel"],
        [period_number("ts", HOUR)],
        previous=max_before(F.struct("ts", "channel")),
        following=min_after(F.col("ts")),
    )

    def build_transition(
        source: Column, target: Column, converted: Column, weight: Column
    ) -> Column:
        return F.struct(
            source.alias("source"),
            target.alias("target"),
            converted.alias("won"),
            weight.alias("weight"),
        )

    channel = F.col("channel")
    not_converted = F.lit(False)
    incoming = build_transition(
        F.col("previous.channel"), channel, not_converted, F.lit(1)
    )
    self_loop = build_transition(channel, channel, not_converted, F.col("count") - 1)
    terminal = build_transition(
        channel,
        F.lit(None),
        F.col("installed"),
        F.col("following").isNull().cast("int"),
    )
    return journeys.select(F.inline(F.array(incoming, self_loop, terminal))).filter(
        F.col("weight") > 0
    )


def _valid_user_events(raw_events: DataFrame) -> DataFrame:
    return drop_null_rows(
        raw_events.filter(is_non_empty("user_id")).withColumn(
            "ts", epoch_millis_to_timestamp(F.col("epoch_ms"))
        ),
        "ts",
    )


def _channel_clicks(events: DataFrame) -> DataFrame:
    return events.filter(is_behavior(CLICK) & is_non_empty("channel")).select(
        "user_id", "channel", "ts"
    )


def _first_installs(events: DataFrame) -> DataFrame:
    first_install = F.min(F.when(is_behavior(INSTALL), F.col("ts")))
    last_uninstall = F.max(F.when(is_behavior(UNINSTALL), F.col("ts")))
    users = (
        events.filter(is_behavior(INSTALL, UNINSTALL))
        .groupBy("user_id")
        .agg(
            first_install.alias("install_ts"),
            F.coalesce(last_uninstall >= first_install, F.lit(False)).alias(
                "uninstalled"
            ),
        )
    )
    return drop_null_rows(users, "install_ts")
