"""Sharded corpus-wide lookups for word windows, without creating a Spark row per window.

A corpus has about as many windows as words, so shuffling one row per window would move many times
the size of the text. Instead, documents are partitioned into shards of a few megabytes. Each shard
sends one request per distinct key, requests are bucketed by key, and each gets a one-byte response.
Both requests and responses are shuffled as packed arrays.

Even a hot key reaches its bucket only once per shard. Shard assignment depends only on document
ids, so a retried task sends the same requests in the same order.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from tapetalk.llm.columns import sanitize_utf8
from tapetalk.llm.memory import release_memory
from tapetalk.llm.texts import split_to_binary, flatten_to_bytes, run_starts

# A task needs about 30 times the shard size in Python memory. Larger shards produce longer packed arrays.
SHARD_BYTES_KEY = "spark.tapetalk.llm.shardBytes"
_DEFAULT_SHARD_BYTES = 4 << 20
_BYTES_PER_ROW = 32


class Shard(NamedTuple):
    """A shard's documents, sorted by id, and the responses from each previous request round."""

    ids: np.ndarray
    texts: pa.Array
    answers: list[np.ndarray]


class ShardRequests(NamedTuple):
    """Request records and their 64-bit keys, sorted ascending. A key's high bits determine its bucket."""

    keys: np.ndarray
    records: np.ndarray


class ShardedCorpus:
    """Documents hash-partitioned into shards by id.

    Rows with a null id are dropped. Rows are deduplicated by id, keeping the lexicographically greatest text.
    """

    def __init__(self, docs: DataFrame):
        spark = docs.sparkSession
        docs = docs.select(
            col("doc_id").cast("bigint"), sanitize_utf8().alias("text")
        ).dropna(subset="doc_id")
        total_bytes, num_duplicates = docs.agg(
            F.sum(octet_length("text") + _BYTES_PER_ROW),
            count("*") - count_distinct("doc_id"),
        ).first()
        if num_duplicates:
            docs = docs.groupBy("doc_id").agg(F.max("text").alias("text"))
        shard_bytes = int(spark.conf.get(SHARD_BYTES_KEY, str(_DEFAULT_SHARD_BYTES)))
        self._count = max(
            ceil((total_bytes or 0) / shard_bytes),
            spark.sparkContext.defaultParallelism,
        )
        self._docs = docs

    def ask(
        self,
        build_requests: Callable[[Shard], ShardRequests],
        record_dtype: np.dtype,
        handle_requests: Callable[[np.ndarray], np.ndarray],
        *response_dfs: DataFrame,
    ) -> DataFrame:
        """Process every shard's requests and return the responses for a later ``ask`` or ``map``.

        ``handle_requests`` receives one bucket's records from all shards and returns one byte per record.
        """
        num_buckets = np.uint64(self._count)

        def partition_requests(shard_id: int, shard: Shard) -> pa.Table:
            keys, records = build_requests(shard)
            bucket_ids = (
                (keys >> np.uint64(32)) * num_buckets >> np.uint64(32)
            ).astype(np.int64)
            starts = run_starts(bucket_ids)
            packed = split_to_binary(records, np.append(starts, len(keys)))
            return pa.table(
                {
                    "bucket": bucket_ids[starts],
                    "asker": np.full(len(starts), shard_id),
                    "packed": packed,
                }
            )

        def process_bucket(requests: pa.Table) -> pa.Table:
            data, offsets = flatten_to_bytes(requests["packed"].combine_chunks())
            responses = handle_requests(data.view(record_dtype)).astype(np.uint8)
            return requests.set_column(
                2,
                "packed",
                split_to_binary(responses, offsets // record_dtype.itemsize),
            )

        schema = "bucket bigint, asker bigint, packed binary"
        return (
            self._per_shard(partition_requests, schema, response_dfs)
            .groupBy("bucket")
            .applyInArrow(process_bucket, schema)
        )

    def map(
        self, func: Callable[[Shard], pa.Table], schema: str, *response_dfs: DataFrame
    ) -> DataFrame:
        """Apply ``func`` to each shard, with the responses to its earlier requests attached."""
        return self._per_shard(lambda _, shard: func(shard), schema, response_dfs)

    def _per_shard(
        self,
        func: Callable[[int, Shard], pa.Table],
        schema: str,
        response_dfs: tuple[DataFrame, ...],
    ) -> DataFrame:
        num_steps = len(response_dfs)

        def process_shard(docs, responses):
            docs = docs.sort_by("doc_id")
            responses_by_step = [
                _restore_request_order(responses, step) for step in range(num_steps)
            ]
            shard = Shard(
                docs["doc_id"].to_numpy(),
                docs["text"].combine_chunks(),
                responses_by_step,
            )
            result = func(docs["shard"][0].as_py(), shard)
            release_memory()
            return result

        shards = self._docs.withColumn(
            "shard", pmod(xxhash64("doc_id"), lit(self._count))
        ).groupBy("shard")
        if not response_dfs:
            return shards.applyInArrow(lambda docs: process_shard(docs, None), schema)
        step_dfs = (
            df.withColumn("step", lit(step)) for step, df in enumerate(response_dfs)
        )
        return shards.cogroup(
            reduce(DataFrame.union, step_dfs).groupBy("asker")
        ).applyInArrow(process_shard, schema)


def _restore_request_order(responses: pa.Table, step: int) -> np.ndarray:
    packed = responses.filter(pc.equal(responses["step"], step)).sort_by("bucket")[
        "packed"
    ]
    return flatten_to_bytes(packed.combine_chunks())[0]
