"""Rate limiting of rows per key and period."""

from dataclasses import dataclass
from datetime import timedelta
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.times import DAY, floor_time, add_duration
from eventlens.operators.combine import join_skewed_lookup
from eventlens.operators.periods import with_period_start
from eventlens.operators.ranking import top
from eventlens.scratch import materialize

ACCEPTED = "accepted"
WARNED = "warned"
DROPPED = "dropped"


class ResetPolicy(StrEnum):
    """Controls when a key's quota resets."""

    ROLLING = "rolling"
    CALENDAR_DAY = "calendar_day"
    NEVER = "never"


@dataclass(frozen=True)
class RateLimit:
    """Accepts a period's first ``limit`` rows in ``(ts, seq)`` order, marking the next warned and the rest dropped."""

    keys: tuple[str, ...]
    limit: int
    reset: ResetPolicy = ResetPolicy.ROLLING
    period: timedelta = DAY

    def __post_init__(self):
        if self.limit < 0 or self.reset not in tuple(ResetPolicy):
            raise ValueError(f"no such cap: limit {self.limit}, reset {self.reset!r}")

    def mark(self, df: DataFrame) -> DataFrame:
        """Add ``period_start`` and ``status`` to a complete history."""
        return self.advance(df, None)[0]

    def advance(
        self, df: DataFrame, usage: DataFrame | None
    ) -> tuple[DataFrame, DataFrame]:
        """Apply the limit given prior ``usage``, returning the marked rows and updated usage for the keys in ``df``.

        Rows are ranked only up to the first one that exceeds the limit, and each task prunes the candidates
        before the shuffle. Every row is then compared with that cutoff row.
        """
        with_periods = self._in_periods(df, usage)
        if self.reset == ResetPolicy.ROLLING:
            with_periods = materialize(with_periods)
        period_keys = [*self.keys, "period_start"]
        sort_key = F.struct("ts", "seq")
        cutoffs = materialize(
            top(with_periods, period_keys, ["ts", "seq"], self.limit + 1)
            .filter(F.col("rank") + F.col("_used") == self.limit + 1)
            .select(*period_keys, sort_key.alias("_crossing"))
        )
        status = (
            F.when(
                (F.col("_used") > self.limit) | (sort_key > F.col("_crossing")), DROPPED
            )
            .when(sort_key == F.col("_crossing"), WARNED)
            .otherwise(ACCEPTED)
        )
        marked = join_skewed_lookup(with_periods, cutoffs, period_keys, "left").select(
            *df.columns, "period_start", status.alias("status")
        )
        return marked, self._latest(with_periods)

    def usage(self, df: DataFrame) -> DataFrame:
        """Return ``*keys, period_start, used`` for each key's latest period."""
        return self._latest(self._in_periods(df, None))

    def is_open_at(self, ts: Column) -> Column:
        """Return whether the period beginning at ``period_start`` is still open at ``ts``."""
        return (
            F.lit(True)
            if self.reset == ResetPolicy.NEVER
            else ts < add_duration("period_start", self.period)
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        period_usage = df.groupBy(*self.keys, "period_start").agg(
            (F.count("*") + F.max("_used")).alias("used")
        )
        return top(period_usage, self.keys, [F.desc("period_start")], 1).drop("rank")

    def _in_periods(self, df: DataFrame, usage: DataFrame | None) -> DataFrame:
        """Add ``period_start`` and ``_used``, the quota already consumed in that period."""
        if usage is None:
            return self._in_new_periods(df, df).withColumn("_used", F.lit(0))
        open_period = F.when(
            self.is_open_at(F.col("ts")), F.struct("period_start", "used")
        )
        joined = join_skewed_lookup(df, usage, self.keys, "left").select(
            *df.columns, open_period.alias("_open")
        )
        return self._in_new_periods(
            joined, joined.filter(F.col("_open").isNull())
        ).select(
            *df.columns,
            F.coalesce("_open.period_start", "period_start").alias("period_start"),
            F.coalesce("_open.used", F.lit(0)).alias("_used"),
        )

    def _in_new_periods(self, df: DataFrame, start_candidates: DataFrame) -> DataFrame:
        if self.reset == ResetPolicy.ROLLING:
            return with_period_start(df, start_candidates, self.keys, self.period)
        if self.reset == ResetPolicy.CALENDAR_DAY:
            return df.withColumn("period_start", floor_time("ts", self.period))
        return df.withColumn("period_start", F.timestamp_seconds(F.lit(0)))
