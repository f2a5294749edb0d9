"""Memory of the Python workers: sizes of the batches that Spark hands over, and memory given back."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import SparkSession

_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def rows_a_batch(spark: SparkSession, rows: int) -> Iterator[None]:
    """Let jobs that run inside the block hand over at most ``rows`` rows at a time.

    The usual 10,000 rows take much memory, on both sides, where a row holds a whole text or long arrays.
    """
    before = spark.conf.get(_ROWS)
    spark.conf.set(_ROWS, str(min(rows, int(before)) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(_ROWS, before)


def release_memory() -> None:
    """Return freed memory to the machine.

    Workers live on after a task and serve later stages; without this, each keeps about as much as its
    largest batch needed.  C libraries without such a call keep it.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
