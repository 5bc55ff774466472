"""Size-based broadcast and partitioning heuristics. None of them triggers a Spark job."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame

from tapetalk.session import get_shuffle_partitions

BROADCAST_LIMIT = "spark.tapetalk.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 4 * 1024 * 1024

# Tasks read whole row groups, so a scan with fewer bytes per core than this is usually skewed.
_MAX_REPARTITION_BYTES = 16 * 1024 * 1024
_MIN_BYTES_PER_TASK = 128 * 1024

_ROWS_PER_ITERATION_TASK = 200_000
_MIN_ITERATION_TASKS = 8

_UNKNOWN_SIZE = 2**63 - 1


def _size(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the broadcast limit."""
    limit = df.sparkSession.conf.get(BROADCAST_LIMIT, str(_DEFAULT_BROADCAST_LIMIT))
    return _size(df._jdf.queryExecution().optimizedPlan()) <= int(limit)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ahead of expensive processing if the input is too small to use every core.

    Larger inputs and streaming DataFrames are returned unchanged.
    """
    if df.isStreaming:
        return df
    size_bytes = _size(df._jdf.queryExecution().analyzed().collectLeaves().head())
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    if size_bytes >= num_cores * _MAX_REPARTITION_BYTES or num_partitions <= max(
        len(df.inputFiles()), 1
    ):
        return df
    return df.repartition(num_partitions)


def estimate_task_count(df: DataFrame, bytes_per_task: int) -> int:
    """Estimate one task per ``bytes_per_task`` of the largest source table, with at least one per core.

    Only file sources have a reliable size. Other sources fall back to the session's shuffle partition count.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    tables = map(leaves.apply, range(leaves.size()))
    size_bytes = max(
        _size(table) if table.nodeName() == "LogicalRelation" else _UNKNOWN_SIZE
        for table in tables
    )
    if size_bytes >= _UNKNOWN_SIZE:
        return get_shuffle_partitions(df.sparkSession)
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        ceil(size_bytes / bytes_per_task),
    )


def repartition_and_sort(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Deterministically partition and sort a DataFrame that will be read many times.

    Small tables get fewer partitions to avoid scheduling empty tasks on every pass.
    """
    target_partitions = max(_MIN_ITERATION_TASKS, row_count // _ROWS_PER_ITERATION_TASK)
    return df.repartition(
        min(target_partitions, get_shuffle_partitions(df.sparkSession)), *keys
    ).sortWithinPartitions(*keys)
