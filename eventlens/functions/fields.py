"""Strict parsers for the fields of a raw line. Each returns null for invalid input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The last second of 2099. Later timestamps are assumed to be in the wrong unit.
MAX_EPOCH_SECONDS = 4_102_444_799

_PADDING_CHARS = "".join(map(chr, range(0x21)))
_PADDING_PATTERN = r"[\x00-\x20]*+"
_LOG_TIME_PATTERN = r"\d\d?/\d\d?/(?:19[7-9]\d|20\d\d):\d\d?:\d\d?:[0-5]?\d"


def is_blank(line: Column) -> Column:
    return line.isNull() | line.rlike(rf"^{_PADDING_PATTERN}\z")


def text(field: Column) -> Column:
    """Trim leading and trailing spaces and control characters. Return null if the result is empty."""
    return F.nullif(F.btrim(field, F.lit(_PADDING_CHARS)), F.lit(""))


def bigint(field: Column) -> Column:
    """Parse an optional sign followed by ASCII digits as a 64-bit integer."""
    # The cast accepts exactly this format plus padding, but it also treats the DEL character as padding.
    # Failed casts are slow, so also filter out empty fields and words, which sort outside the digit range.
    maybe_numeric = (field > "") & (field < ":") & ~field.contains("\x7f")
    return F.when(maybe_numeric, field).try_cast("bigint")


def integer(field: Column) -> Column:
    """Parse an optional sign followed by ASCII digits as a 32-bit integer."""
    return bigint(field).try_cast("int")


def epoch_seconds(field: Column) -> Column:
    seconds = bigint(field)
    return F.timestamp_seconds(F.when(seconds.between(0, MAX_EPOCH_SECONDS), seconds))


def epoch_millis_to_timestamp(millis: Column) -> Column:
    return F.timestamp_millis(
        F.when(millis.between(0, MAX_EPOCH_SECONDS * 1000 + 999), millis)
    )


def log_time(field: Column) -> Column:
    """Parse ``day/month/year:hour:minute:second`` as UTC. Values never roll over: 30 February returns null."""
    well_formed = F.when(
        field.rlike(rf"^{_PADDING_PATTERN}{_LOG_TIME_PATTERN}{_PADDING_PATTERN}\z"),
        field,
    )
    parts = F.split(F.replace(well_formed, F.lit("/"), F.lit(":")), ":")
    day, month, year, hour, minute, second = (
        F.get(parts, i).cast("int") for i in range(6)
    )
    return F.try_make_timestamp(year, month, day, hour, minute, second, F.lit("UTC"))
