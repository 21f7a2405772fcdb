"""Helpers for Python code that runs inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any, Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

T = TypeVar("T")

SLICE_BYTES = 2 * 2**20
BATCH_BYTES = 10 * 2**20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to about ``BATCH_BYTES``, unless already configured.

    The JVM and Python each buffer a batch more than once off-heap. Its size never affects results.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


class PerWorker(Generic[T]):
    """A value that is built lazily once per Python worker and reused across its tasks.

    The arguments are broadcast, so they must be plain data of bounded size.
    """

    def __init__(self, spark: SparkSession, factory: Callable[..., T], *arguments: Any):
        self._build = factory
        self._slot = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> T:
        """Return the value, which stays cached until the worker releases the broadcast."""
        cache = self._slot.value
        if "value" not in cache:
            cache["value"] = self._build(*cache["arguments"])
        return cache["value"]


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``size`` bytes of text, regardless of row count."""
    for batch in filter(len, batches):
        slice_ids = np.cumsum(pc.binary_length(batch[column]).to_numpy()) // size
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(batch)]
        ):
            yield batch.slice(start, end - start)
            # Workers are reused across tasks, and Arrow's pool would otherwise retain freed memory.
            pa.default_memory_pool().release_unused()


def iter_values(values: pa.Array) -> Iterator[Any]:
    """Lazily convert the elements of an Arrow array to Python values."""
    return (value.as_py() for value in values)


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code point of each character."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of True values."""
    padded = np.concatenate([[False], mask, [False]])
    transitions = np.flatnonzero(padded[1:] != padded[:-1])
    return transitions[::2], transitions[1::2]
