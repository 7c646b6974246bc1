"""Utilities for limiting executor memory overhead outside the JVM heap.

Spark reuses Python workers across tasks. Arrow and the C allocator each retain freed memory for reuse, so without
an explicit release a worker would accumulate the peak allocations of all the steps it has run.
"""

import ctypes
import gc
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_BYTES = 3 << 20
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, since each running task holds several copies of a batch.

    DataFrames are evaluated lazily, so the setting persists for the session. A user-configured value is preserved.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, BATCH_BYTES)


def iter_with_memory_release(results: Iterator) -> Iterator:
    """Yield a task's `results`, releasing unused worker memory to the OS before the first item and after the last."""
    _release_unused_memory()
    yield from results
    gc.collect()
    _release_unused_memory()


def _release_unused_memory() -> None:
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
