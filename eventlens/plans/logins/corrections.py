"""Reconcile published login alerts with late-arriving events that missed the watermark."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.files import SharedPath
from eventlens.functions.checksums import checksum
from eventlens.functions.times import add_duration, utc_date
from eventlens.operators.combine import join_skewed_lookup
from eventlens.operators.running import with_prior_max_event_time
from eventlens.plans.logins.reports import failure_bursts
from eventlens.plans.waits import LOGIN_WATERMARK_DELAY
from eventlens.scratch import materialize
from eventlens.sinks.partitioned import PartitionedTable, overwrite_date_partitions

_ALERT_KEY = ["user_id", "first_ts"]
_ALERTS_SCHEMA = "user_id bigint, first_ts timestamp, last_ts timestamp, failures bigint, event_date date"
_CORRECTIONS_SCHEMA = (
    "user_id bigint, first_ts timestamp, correction string, old_failures bigint, old_last_ts timestamp,"
    " new_failures bigint, new_last_ts timestamp, revision string"
)


def on_time(
    logins: DataFrame, watermark_delay: timedelta = LOGIN_WATERMARK_DELAY
) -> DataFrame:
    """Keep rows that are at most ``watermark_delay`` behind the maximum event time of earlier arrivals."""
    return (
        with_prior_max_event_time(logins)
        .filter(F.coalesce("clock", "ts") <= add_duration("ts", watermark_delay))
        .drop("clock")
    )


class PublishedAlerts:
    """The date-partitioned ``alerts`` table and its audit log, the ``corrections`` table."""

    def __init__(self, spark: SparkSession, output: str):
        self._path = SharedPath(spark, f"{output}/alerts")
        self._alerts = PartitionedTable(spark, str(self._path), "event_date")
        self._corrections = PartitionedTable(spark, f"{output}/corrections", "revision")
        self._was_corrected = SharedPath(spark, f"{output}/corrections").exists

    def publish(
        self, logins: DataFrame, watermark_delay: timedelta = LOGIN_WATERMARK_DELAY
    ) -> None:
        """Write alerts for on-time events, skipping date partitions that have already been corrected."""
        alerts = failure_bursts(materialize(on_time(logins, watermark_delay)))
        if self._was_corrected():
            corrected_dates = (
                self.corrections().select(utc_date("first_ts").alias("date")).distinct()
            )
            alerts = alerts.join(
                corrected_dates, utc_date("first_ts") == F.col("date"), "left_anti"
            )
            logins = logins.join(
                corrected_dates, utc_date("ts") == F.col("date"), "left_anti"
            )
        overwrite_date_partitions(alerts, str(self._path), "first_ts", logins)

    def correct(self, logins: DataFrame) -> None:
        """Recompute alerts for the dates in ``logins``, including late events, and overwrite only changed partitions.

        The diff is written first, keyed by its checksum, so a retry does not record duplicate corrections.
        """
        self._alerts.recover()
        dates = logins.select(utc_date("ts").alias("event_date")).distinct()
        published = join_skewed_lookup(
            self._alerts.read(_ALERTS_SCHEMA), dates, ["event_date"], "left_semi"
        )
        recomputed = materialize(
            failure_bursts(logins).withColumn("event_date", utc_date("first_ts"))
        )
        changes = materialize(_diff_alerts(published, recomputed))
        revision = changes.agg(checksum(*changes.columns)).first()[0]
        self._corrections.replace(changes.withColumn("revision", F.lit(revision)))

        changed_dates = changes.select(
            F.col("first_ts").alias("ts"), utc_date("first_ts").alias("event_date")
        )
        replacement_alerts = join_skewed_lookup(
            recomputed,
            changed_dates.select("event_date").distinct(),
            ["event_date"],
            "left_semi",
        )
        overwrite_date_partitions(
            replacement_alerts.drop("event_date"),
            str(self._path),
            "first_ts",
            changed_dates,
        )

    def alerts(self) -> DataFrame:
        return self._alerts.read(_ALERTS_SCHEMA).drop("event_date")

    def corrections(self) -> DataFrame:
        """Return every ``added``, ``retracted`` or ``revised`` alert, with its old and new values."""
        return self._corrections.read(_CORRECTIONS_SCHEMA).drop("revision")


def _diff_alerts(old_alerts: DataFrame, new_alerts: DataFrame) -> DataFrame:
    def nest_values(alerts: DataFrame, alias: str) -> DataFrame:
        return alerts.select(*_ALERT_KEY, F.struct("failures", "last_ts").alias(alias))

    correction_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "retracted")
        .otherwise("revised")
    )
    value_cols = (
        F.col(f"{side}.{field}").alias(f"{side}_{field}")
        for side in ("old", "new")
        for field in ("failures", "last_ts")
    )
    joined = nest_values(old_alerts, "old").join(
        nest_values(new_alerts, "new"), _ALERT_KEY, "full"
    )
    return joined.filter(~F.col("old").eqNullSafe(F.col("new"))).select(
        *_ALERT_KEY, correction_type.alias("correction"), *value_cols
    )
