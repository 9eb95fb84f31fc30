"""Fixed schemas for all of the shop's inputs, and decoding rules for the raw feeds.

Decoded rows and history rows have the same columns, so each report runs on either. ``seq`` is a
record's position in its feed; it is unique within the feed and breaks ties in the event time ``ts``.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions import fields

LINE_SCHEMA = "seq bigint, line string"

# Rejection reasons. If several apply, the first is reported.
BLANK = "blank"
MISSING_FIELD = "missing_field"
BAD_ID = "bad_id"
BAD_TIME = "bad_time"


@dataclass(frozen=True)
class Table:
    """A table of typed rows that need no decoding."""

    name: str
    schema: str


class Feed(Table, ABC):
    """Raw records that are validated and decoded before use. Works on batch and streaming DataFrames."""

    def events(
        self, records: DataFrame, strict: bool = False, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Return the valid records as typed rows, plus the ``keep`` columns. With ``strict``, fail on invalid ones."""
        decoded_df, columns, reason = self._decode(records)
        if strict:
            record_json = F.to_json(F.struct(*records.columns))
            message = F.format_string(
                f"invalid record in {self.name} (%s): %s", reason, record_json
            )
            reason = F.when(reason.isNotNull(), F.raise_error(message)).cast("string")
        validated_df = _select_with_pushdown_barrier(
            decoded_df, *keep, *columns, reason.alias("reason")
        )
        return validated_df.filter(F.col("reason").isNull()).drop("reason")

    def rejects(self, records: DataFrame) -> DataFrame:
        """Return the invalid records unchanged, each with its rejection ``reason``."""
        decoded_df, _, reason = self._decode(records)
        validated_df = _select_with_pushdown_barrier(
            decoded_df, *records.columns, reason.alias("reason")
        )
        return validated_df.filter(F.col("reason").isNotNull())

    def times(self, records: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns and ``ts`` of every record. ``ts`` is null for invalid records."""
        decoded_df, _, reason = self._decode(records)
        return decoded_df.select(
            *keep, F.when(reason.isNull(), F.col("ts")).alias("ts")
        )

    @abstractmethod
    def _decode(self, records: DataFrame) -> tuple[DataFrame, list[str], Column]:
        """Return the records with typed columns added, the event column names, and the rejection reason."""


def _select_with_pushdown_barrier(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select through a generator so predicate pushdown does not copy the parsing expressions into each filter."""
    return df.select(F.inline(F.array(F.struct(*columns))))


@dataclass(frozen=True)
class Field:
    """A positional field in a line. If ``fault`` is set, a null parsed value rejects the line with that reason."""

    name: str
    read: Callable[[Column], Column] = fields.text
    fault: str | None = None


@dataclass(frozen=True)
class LineFeed(Feed):
    """Headerless, unquoted delimited text. ``None`` in the layout skips a position; extra fields are ignored."""

    separator: str
    layout: tuple[Field | None, ...]

    def _decode(self, records: DataFrame) -> tuple[DataFrame, list[str], Column]:
        fields_by_position = {
            position: field for position, field in enumerate(self.layout) if field
        }
        split_df = records.withColumn(
            "_parts", F.split("line", self.separator, len(self.layout) + 1)
        )
        typed_columns = {
            field.name: field.read(F.get("_parts", position))
            for position, field in fields_by_position.items()
        }

        has_missing_fields = F.size("_parts") < len(self.layout)
        reason = F.when(fields.is_blank(F.col("line")), BLANK).when(
            has_missing_fields, MISSING_FIELD
        )
        for reason_code in (MISSING_FIELD, BAD_ID, BAD_TIME):
            for field in fields_by_position.values():
                if field.fault == reason_code:
                    reason = reason.when(F.col(field.name).isNull(), reason_code)
        return split_df.withColumns(typed_columns), ["seq", *typed_columns], reason


class PromotionFeed(Feed):
    """App promotion events, which arrive typed but with an unvalidated timestamp in epoch milliseconds."""

    def _decode(self, records: DataFrame) -> tuple[DataFrame, list[str], Column]:
        has_missing_fields = F.col("behavior").isNull() | F.col("channel").isNull()
        reason = F.when(has_missing_fields, MISSING_FIELD).when(
            F.col("ts").isNull(), BAD_TIME
        )
        decoded_df = records.withColumn(
            "ts", fields.epoch_millis_to_timestamp(F.col("epoch_ms"))
        )
        return decoded_df, ["user_id", "behavior", "channel", "ts"], reason


def _id(name: str, parser: Callable[[Column], Column] = fields.bigint) -> Field:
    return Field(name, parser, BAD_ID)


def _comma_feed(name: str, *layout: Field) -> LineFeed:
    return LineFeed(
        name, LINE_SCHEMA, ",", (*layout, Field("ts", fields.epoch_seconds, BAD_TIME))
    )


BEHAVIOR_LINES = _comma_feed(
    "behavior_lines",
    _id("user_id"),
    _id("item_id"),
    _id("category_id", fields.integer),
    Field("behavior"),
)
AD_CLICK_LINES = _comma_feed(
    "ad_click_lines", _id("user_id"), _id("ad_id"), Field("province"), Field("city")
)
LOGIN_LINES = _comma_feed(
    "login_lines", _id("user_id"), Field("ip"), Field("event_type")
)
ORDER_LINES = _comma_feed(
    "order_lines", _id("order_id"), Field("event_type"), Field("tx_id")
)
RECEIPT_LINES = _comma_feed("receipt_lines", Field("tx_id"), Field("pay_channel"))
ACCESS_LINES = LineFeed(
    "access_lines",
    LINE_SCHEMA,
    " ",
    (
        Field("ip"),
        None,
        None,
        Field("ts", fields.log_time, BAD_TIME),
        None,
        Field("method"),
        Field("url", fault=MISSING_FIELD),
    ),
)
COMMA_FEEDS = (BEHAVIOR_LINES, AD_CLICK_LINES, LOGIN_LINES, ORDER_LINES, RECEIPT_LINES)
LINE_FEEDS = (*COMMA_FEEDS, ACCESS_LINES)

MARKETING_EVENTS = PromotionFeed(
    "marketing_events",
    "user_id string, behavior string, channel string, epoch_ms bigint",
)

BEHAVIOR_EVENTS = Table(
    "behavior_events",
    "seq bigint, user_id bigint, item_id bigint, category_id int, behavior string, ts timestamp",
)
AD_CLICKS = Table(
    "ad_clicks",
    "seq bigint, user_id bigint, ad_id bigint, province string, city string, ts timestamp",
)
LOGIN_EVENTS = Table(
    "login_events",
    "seq bigint, user_id bigint, ip string, event_type string, ts timestamp",
)
ORDER_EVENTS = Table(
    "order_events",
    "seq bigint, order_id bigint, event_type string, tx_id string, ts timestamp",
)
RECEIPTS = Table(
    "receipts", "seq bigint, tx_id string, pay_channel string, ts timestamp"
)
HISTORY_TABLES = (BEHAVIOR_EVENTS, AD_CLICKS, LOGIN_EVENTS, ORDER_EVENTS, RECEIPTS)
