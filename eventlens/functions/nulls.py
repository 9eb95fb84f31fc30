"""Null filtering for required columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, these filters push down to the Parquet scan."""
    for name in columns:
        df = df.filter(F.col(name).isNotNull())
    return df
