"""Ranks and exact percentiles within groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column | str], n: int | None
) -> DataFrame:
    """Return the top ``n`` rows of each group, or all rows if ``n`` is ``None``, with a 1-based ``rank``.

    Spark applies the limit in every task before the shuffle, so a group of any size shuffles at
    most ``n`` rows per task.
    """
    ranked = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    )
    if n is not None:
        ranked = ranked.filter(F.col("rank") <= n)
    return ranked.withColumn("rank", F.col("rank").cast("bigint"))


def summarize_histogram(
    df: DataFrame,
    groups: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    *extra_aggs: Column
) -> DataFrame:
    """Compute exact percentiles of a low-cardinality column, such as a wait time in whole seconds.

    Each named percentile is the smallest value with at least that percentage of the group's non-null values
    at or below it. Rows are counted per value first, so only the histogram is sorted. ``extra_aggs`` are
    additional aggregates over the histogram, whose counts are in the ``rows`` column.
    """
    histogram = df.groupBy(*groups, value_col).agg(F.count("*").alias("rows"))
    non_null_count = F.sum(F.when(F.col(value_col).isNotNull(), F.col("rows")))
    group_window = Window.partitionBy(*groups)
    cumulative = histogram.withColumns(
        {
            "_up_to": non_null_count.over(group_window.orderBy(value_col)),
            "_all": non_null_count.over(group_window),
        }
    )
    percentile_aggs = (
        F.min(
            F.when(F.col("_up_to") * 100 >= F.col("_all") * percent, F.col(value_col))
        ).alias(name)
        for name, percent in percentiles.items()
    )
    return cumulative.groupBy(*groups).agg(*extra_aggs, *percentile_aggs)
