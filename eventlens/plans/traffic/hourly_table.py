"""A persisted hourly traffic table, updated incrementally from batches of new or late events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.times import HOUR, floor_time
from eventlens.operators.combine import join_skewed_lookup
from eventlens.plans.behavior import views
from eventlens.plans.traffic.reports import traffic_totals
from eventlens.scratch import materialize
from eventlens.sinks.editions import list_versions, publish_version

_VIEWS_SCHEMA = "window_start timestamp, user_id bigint, record bigint"
_HOURLY_SCHEMA = "window_start timestamp, pv bigint, uv bigint"


class HourlyTraffic:
    """Page views and exact unique visitors per hour. Concurrent merges are not supported.

    Distinct counts are not additive, so each merge stores the hour, user and hash of each new page view along with
    recomputed totals for the affected hours. Both are committed in one atomic rename and earlier versions are never
    rewritten, so a failed merge leaves the table unchanged.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def merge(self, behavior: DataFrame, feed_name: str) -> bool:
        """Insert the page views that are not already in the table, and return whether there were any.

        A view is identified by ``feed_name``, its ``seq`` and its content, so the merge is idempotent: a batch can be
        redelivered under any name, or with additional lines.
        """
        record_hash = F.xxhash64(
            F.lit(feed_name), "seq", "ts", "user_id", "item_id"
        ).alias("record")
        incoming = materialize(
            views(behavior).select(
                floor_time("ts", HOUR).alias("window_start"), "user_id", record_hash
            )
        )
        existing = self._views_in_hours_of(incoming)
        new_views = incoming.join(
            existing, ["window_start", "record"], "left_anti"
        ).select(*incoming.columns)
        if new_views.isEmpty():
            return False

        def write_version(version_path: str) -> None:
            new_views.sortWithinPartitions("window_start").write.parquet(
                f"{version_path}/views"
            )
            inserted = self._spark.read.schema(_VIEWS_SCHEMA).parquet(
                f"{version_path}/views"
            )
            combined = inserted.unionByName(
                self._views_in_hours_of(inserted)
            ).withColumn("pv", F.lit(1))
            combined.groupBy("window_start").agg(*traffic_totals()).write.parquet(
                f"{version_path}/hours"
            )

        publish_version(self._spark, self._path, write_version)
        return True

    def read(self) -> DataFrame:
        """Return ``window_start, pv, uv``. Counts never decrease, so each hour's maximum is its latest value."""
        return (
            self._all("hours", _HOURLY_SCHEMA)
            .groupBy("window_start")
            .agg(F.max("pv").alias("pv"), F.max("uv").alias("uv"))
        )

    def _views_in_hours_of(self, incoming: DataFrame) -> DataFrame:
        if not list_versions(self._spark, self._path):
            return incoming.limit(0)
        hour = F.unix_seconds("window_start")
        min_hour, max_hour = (
            F.timestamp_seconds(F.lit(bound))
            for bound in incoming.agg(F.min(hour), F.max(hour)).first()
        )
        # The range filter is pushed down to skip row groups; the semi join then selects the exact hours.
        existing = self._all("views", _VIEWS_SCHEMA).filter(
            F.col("window_start").between(min_hour, max_hour)
        )
        return join_skewed_lookup(
            existing,
            incoming.select("window_start").distinct(),
            ["window_start"],
            "left_semi",
        )

    def _all(self, subdir: str, schema: str) -> DataFrame:
        paths = (
            f"{version_path}/{subdir}"
            for version_path in list_versions(self._spark, self._path)
        )
        return self._spark.read.schema(schema).parquet(*paths)
