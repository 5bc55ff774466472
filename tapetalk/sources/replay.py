"""Replay an archived table to a streaming job in its original arrival order."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx

from tapetalk.functions.times import timestamp_literal
from tapetalk.operators.sizes import ensure_parallelism
from tapetalk.stores.files import Folder


def split_by_time(
    df: DataFrame, time_col: str, boundaries: Sequence[date | datetime]
) -> Iterator[DataFrame]:
    """Split ``df`` into the time ranges before, between and after the ascending ``boundaries``."""
    for start, end in pairwise([None, *boundaries, None]):
        batch_df = (
            df
            if start is None
            else df.filter(col(time_col) >= timestamp_literal(start))
        )
        yield (
            batch_df
            if end is None
            else batch_df.filter(col(time_col) < timestamp_literal(end))
        )


def compute_time_boundaries(
    df: DataFrame, time_col: str, num_batches: int
) -> list[date | datetime]:
    """Return boundaries that split ``df`` into roughly equal batches; fewer if many rows share a timestamp."""
    quantiles = [i / num_batches for i in range(1, num_batches)]
    boundaries = (
        df.agg(percentile_approx(time_col, quantiles, 50 * num_batches)).first()[0]
        if quantiles
        else None
    )
    return sorted(set(boundaries or []))


@dataclass(frozen=True)
class Replay:
    """Writes a table's rows to a directory unchanged, one time range at a time.

    Each iteration appends the next batch, so a job run inside the loop stops and resumes from
    its checkpoint between batches.
    """

    rows: DataFrame
    time: str
    folder: str
    cuts: Sequence[date | datetime]

    def stream(self) -> DataFrame:
        spark = self.rows.sparkSession
        Folder(spark, self.folder).create()
        return spark.readStream.schema(self.rows.schema).parquet(self.folder)

    def __iter__(self) -> Iterator[None]:
        for batch_df in split_by_time(self.rows, self.time, self.cuts):
            ensure_parallelism(batch_df).write.mode("append").parquet(self.folder)
            yield
