"""Utilities for limiting Python worker memory usage during and after tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tapetalk.operators.sizes import ensure_parallelism

# Each batch has several copies, in Python and in JVM off-heap memory, and the executor retains much of
# that memory after the task. Spark closes a batch after the row that exceeds this size, and its buffers grow
# by doubling, so the default is slightly below a power of two.
BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_DEFAULT_BATCH_BYTES = 1792 << 10


def limit_arrow_batch_size(docs: DataFrame) -> DataFrame:
    """Set the session's Arrow batch size limit if unset, and ensure enough parallelism for a Python stage."""
    conf = docs.sparkSession.conf
    if conf.get(BATCH_BYTES_KEY, None) is None:
        conf.set(BATCH_BYTES_KEY, _DEFAULT_BATCH_BYTES)
    return ensure_parallelism(docs)


def group_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    """Buffer batches until they reach ``min_bytes`` or the input ends, for work that benefits from larger inputs."""
    buffer: list[pa.RecordBatch] = []
    buffered_bytes = 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= min_bytes:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer


def release_memory() -> None:
    """Release unused Arrow memory to the OS. Reused workers would otherwise retain most of their peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
