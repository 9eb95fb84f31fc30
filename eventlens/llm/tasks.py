"""Helpers for running Python code in Spark tasks with bounded memory."""

from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.arrays import slice_by_weight

T = TypeVar("T")

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 3 << 20
_DEFAULT_CHUNK_BYTES = 1 << 20
_ROW_BYTES = 64
_MAX_CACHED_WORD_LENGTH = 48


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    Spark's default is 64 MB. The JVM and Python both hold several off-heap copies of a batch and retain that memory.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def make_text_udf(
    kernel: Callable[[list[bytes]], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``kernel`` to UTF-8 texts in chunks of about 1 MB.

    Individual texts are never split, and nulls are treated as empty.
    """

    @F.arrow_udf(return_type)
    def apply_kernel(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([kernel(chunk) for _, chunk in iter_text_chunks(texts)])

    return apply_kernel


def iter_text_chunks(
    texts: pa.Array, max_bytes: int = _DEFAULT_CHUNK_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield (row slice, texts) chunks of up to ``max_bytes``. An oversized text gets its own chunk."""
    raw = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(raw.buffers()[1], np.int64)[
        raw.offset : raw.offset + len(raw) + 1
    ]
    for row_slice in slice_by_weight(np.diff(offsets) + _ROW_BYTES, max_bytes):
        yield row_slice, raw[row_slice].to_pylist()


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., T], *args: object
) -> Callable[[], T]:
    """Broadcast ``args`` and return a getter that lazily computes ``factory(*args)`` once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"data": args})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["data"])
        return cache["built"]

    return get_or_create


class WordCache(dict):
    """A cache of ``compute`` results for up to ``capacity`` short words.

    When full, it evicts the newest half of its entries, because frequent words tend to be seen first.
    """

    def __init__(self, compute: Callable[[str], object], capacity: int = 600_000):
        super().__init__()
        self._compute = compute
        self._capacity = capacity

    def __missing__(self, word: str) -> object:
        result = self._compute(word)
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            if len(self) >= self._capacity:
                for _ in range(self._capacity // 2):
                    self.popitem()
            self[word] = result
        return result
