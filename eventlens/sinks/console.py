"""Console sink for results of any size."""

from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_print_lock = Lock()


def print_rows(title: str, df: DataFrame) -> None:
    """Print all rows in sorted order, fetching one partition at a time. If ``df`` is empty, omit the title too."""
    cells = (
        F.coalesce(F.col(name).cast("string"), F.lit("NULL")) for name in df.columns
    )
    line = F.replace(
        F.replace(F.concat_ws("|", *cells), F.lit("\n"), F.lit(r"\n")),
        F.lit("\r"),
        F.lit(r"\r"),
    )
    with _print_lock:
        for index, (text,) in enumerate(
            df.orderBy(*df.columns).select(line).toLocalIterator()
        ):
            if index == 0:
                print(f"{title}\n|{'|'.join(df.columns)}|")
            print(f"|{text}|")
