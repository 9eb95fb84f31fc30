"""Shopper behaviour event types. Matching is exact: ``PV`` and ``pv_preload`` are not views."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.nulls import drop_null_rows
from eventlens.functions.times import MINUTE

VIEW = "pv"
CART = "cart"
FAVOURITE = "fav"
BUY = "buy"

# Inactivity longer than this ends a session.
VISIT_GAP = 30 * MINUTE


def is_behavior(*behaviors: str) -> Column:
    return F.col("behavior").isin(*behaviors)


def views(behavior: DataFrame, *required_columns: str) -> DataFrame:
    """Return the page views with no nulls in ``ts`` or ``required_columns``."""
    return drop_null_rows(behavior.filter(is_behavior(VIEW)), "ts", *required_columns)
