"""Intermediate results in the shared folder named by ``spark.checkpoint.dir``.

Whatever is kept here survives the loss of any executor. Results are read lazily, so only the working
tables of :func:`stored_alone` are cleared away; give the folder an expiry rule.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tapetalk.operators.sizes import estimate_task_count
from tapetalk.session import is_local, get_shuffle_partitions, with_defaults

SETTING = "spark.checkpoint.dir"

# Clean up shuffle files as soon as the result is written instead of waiting for garbage collection.
_RELEASE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

_LEAST_BYTES_PER_WRITER = 256 * 1024

_working_folders: ContextVar[list[str]] = ContextVar("working_folders")


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster's checkpoint folder. Only local sessions may fall back to a temporary one."""
    context = spark.sparkContext
    folder = spark.conf.get(SETTING, None) or context.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {SETTING} to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="tapetalk-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/tapetalk/{purpose}-{uuid4().hex}"


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed from lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to truncate its lineage and avoid recomputing it on reuse."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame) -> DataFrame:
    """Like :func:`checkpointed`, but write Parquet so that downstream joins have accurate size statistics."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    with with_defaults(spark, _RELEASE_SHUFFLES):
        rows.write.parquet(path)
    _working_folders.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_clean_up(
    build_fn: Callable[..., DataFrame], *args: object
) -> DataFrame:
    """Materialize ``build_fn(*args)``, then delete the intermediate tables it wrote with :func:`stored`."""
    intermediate_paths: list[str] = []
    token = _working_folders.set(intermediate_paths)
    try:
        rows = build_fn(*args)
    finally:
        _working_folders.reset(token)
    result = materialize_coalesced(rows)
    spark = rows.sparkSession
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    for folder in map(spark._jvm.org.apache.hadoop.fs.Path, intermediate_paths):
        folder.getFileSystem(hadoop_conf).delete(folder, True)
    return result


def coalesce_if_small(rows: DataFrame) -> DataFrame:
    """Coalesce a small input to avoid writing many tiny files.

    Intended for DataFrames that are cheap to compute. Larger inputs are returned unchanged.
    """
    num_partitions = estimate_task_count(rows, _LEAST_BYTES_PER_WRITER)
    return (
        rows.coalesce(num_partitions)
        if num_partitions < get_shuffle_partitions(rows.sparkSession)
        else rows
    )


def materialize_coalesced(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame after applying :func:`coalesce_if_small`."""
    return stored(coalesce_if_small(rows))


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and compute aggregate metrics in the same pass."""
    return _persist_with_metrics(stored, rows, metrics)


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint a DataFrame and compute aggregate metrics in the same pass."""
    return _persist_with_metrics(checkpointed, rows, metrics)


def _persist_with_metrics(
    persist_fn: Callable[[DataFrame], DataFrame],
    rows: DataFrame,
    metrics: dict[str, Column],
) -> tuple[DataFrame, dict]:
    # Metrics are observed in the job's final stage, where retried tasks are counted only once.
    observation = Observation()
    metric_columns = (metric.alias(name) for name, metric in metrics.items())
    return persist_fn(rows.observe(observation, *metric_columns)), observation.get
