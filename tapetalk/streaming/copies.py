"""Streaming deduplication of records resent by retries and repeated crawls."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], event_time_col: str, watermark_delay: str
) -> DataFrame:
    """Keep the first row for each key.

    ``event_time_col`` is part of the key. A key is evicted from state once it falls
    ``watermark_delay`` behind the latest event time seen.

    Spark's streaming deduplication has no map-side step, so all duplicates of a hot key would be
    shuffled to one task. Each task therefore deduplicates within its own Arrow batches first.
    """
    keys = [*keys, event_time_col]

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", pa.array(np.arange(len(batch)))
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    locally_deduplicated = stream.mapInArrow(deduplicate_batches, stream.schema)
    return locally_deduplicated.withWatermark(
        event_time_col, watermark_delay
    ).dropDuplicates(keys)
