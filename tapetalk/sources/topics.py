"""Message topics backed by Kafka or by a directory of Parquet files.

Both implementations expose messages with the :data:`tapetalk.schemas.MESSAGES` schema.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    from_json,
    get,
    length,
    lit,
    pmod,
    when,
    xxhash64,
)

from tapetalk import schemas
from tapetalk.functions.times import to_utc_ntz
from tapetalk.operators.ordered import with_increasing_ids
from tapetalk.stores.files import Folder
from tapetalk.stores.scratch import stored

KAFKA_SCHEME = "kafka://"
FOLDER_PARTITIONS = 12

# Require acknowledgement from all in-sync replicas and retry failed sends up to five times.
KAFKA_DELIVERY = {
    "kafka.acks": "all",
    "kafka.retries": "5",
    "kafka.request.timeout.ms": "10000",
}

# Cap the micro-batch size so that transactions stay bounded when processing a large backlog.
KAFKA_BATCH = {"maxOffsetsPerTrigger": "50000000"}
FOLDER_BATCH = {"maxBytesPerTrigger": str(2 * 1024**3)}

_START_OFFSETS_FILE = "start-marks.json"

# Optional message metadata columns that determine send order, listed by sort precedence.
_HEADER_COLUMNS = ("sent_at", "source_offset", "source_partition")
_ORIGIN_SCHEMA = "source_partition int, source_offset bigint"


class Topic(Protocol):
    def publish(self, messages: DataFrame) -> DataFrame:
        """Append ``msg_key`` and ``msg_value`` rows and return the messages published by this call.

        Messages with the same key go to the same partition. Rows may include ``sent_at``, as well as
        the ``source_offset`` and ``source_partition`` from an upstream topic. When present, these
        columns determine the send order within each key.
        """

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream messages from the earliest retained offset."""

    def subscribe_at_end(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Stream messages published after the consumer with this checkpoint first subscribed."""


def open_topic(
    uri: str,
    kafka_options: Mapping[str, str] | None = None,
    num_partitions: int = FOLDER_PARTITIONS,
) -> Topic:
    """Open the Kafka topic at ``kafka://host:port[,host:port]/name``; any other URI is a directory.

    ``num_partitions`` applies only to directories. A Kafka topic keeps its existing partition count.
    """
    if not uri.startswith(KAFKA_SCHEME):
        return FolderTopic(uri, num_partitions)
    servers, _, name = uri.removeprefix(KAFKA_SCHEME).partition("/")
    if not (servers and name):
        raise ValueError(f"Expected {KAFKA_SCHEME}host:port/topic, got {uri}")
    return KafkaTopic(servers, name, kafka_options or {})


def _get_header_columns(messages: DataFrame) -> list[str]:
    return [name for name in _HEADER_COLUMNS if name in messages.columns]


def _partition_hash(messages: DataFrame) -> Column:
    """Hash the message key, falling back to the value and headers if the key is null or empty."""
    fallback_hash = xxhash64("msg_value", *_get_header_columns(messages))
    return when(length("msg_key") > 0, xxhash64("msg_key")).otherwise(fallback_hash)


def _with_send_time(messages: DataFrame) -> DataFrame:
    if "sent_at" in messages.columns:
        return messages
    return messages.withColumn("sent_at", to_utc_ntz(current_timestamp()))


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the Spark Kafka connector, to which ``options`` are passed."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def writer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **KAFKA_DELIVERY,
            **self.options,
        }

    def reader_options(self, starting_offsets: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            "includeHeaders": "true",
            **KAFKA_BATCH,
            **self.options,
        }

    def publish(self, messages: DataFrame) -> DataFrame:
        staged = stored(_with_send_time(messages))
        # Kafka preserves order only per producer, so each key that needs ordering must be sent by one task.
        sort_columns = _get_header_columns(messages)
        ordered = (
            staged.repartition(_partition_hash(staged)).sortWithinPartitions(
                *sort_columns
            )
            if sort_columns
            else staged
        )
        to_kafka_records(ordered).write.format("kafka").options(
            **self.writer_options()
        ).save()
        return staged

    def subscribe(self, spark: SparkSession) -> DataFrame:
        return self._stream(spark, "earliest")

    def subscribe_at_end(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        # The connector automatically saves its initial offsets in the query checkpoint.
        return self._stream(spark, "latest")

    def _stream(self, spark: SparkSession, starting_offsets: str) -> DataFrame:
        records = (
            spark.readStream.format("kafka")
            .options(**self.reader_options(starting_offsets))
            .load()
        )
        return from_kafka_records(records)


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, with send time and source position as text headers of the same names."""
    headers = (
        f"struct('{name}' AS key, binary(string({name})) AS value)"
        for name in _get_header_columns(messages)
    )
    return messages.selectExpr(
        "msg_key AS key",
        "msg_value AS value",
        f"array({', '.join(headers)}) AS headers",
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, preferring the ``sent_at`` header over the record timestamp."""
    sent_at_header = get(
        F.filter("headers", lambda header: header["key"] == "sent_at"), 0
    )["value"]
    sent_at = coalesce(
        sent_at_header.cast("string").try_cast("timestamp_ntz"), to_utc_ntz("timestamp")
    )
    return records.select(
        col("offset").alias("msg_offset"),
        col("partition").alias("msg_partition"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        sent_at.alias("sent_at"),
    )


@dataclass(frozen=True)
class FolderTopic:
    """A directory-backed topic that supports one producer at a time and any number of consumers."""

    path: str
    partitions: int = FOLDER_PARTITIONS

    def publish(self, messages: DataFrame) -> DataFrame:
        """Write messages to a new subdirectory, with offsets greater than all existing ones.

        Offsets are assigned globally across partitions, so a hot key can be written by many tasks.
        """
        spark = messages.sparkSession
        folder = Folder(spark, self.path)
        existing_runs = folder.names()
        max_offset = (
            self.retained(spark).agg(F.max("msg_offset")).first()[0]
            if existing_runs
            else None
        )
        header_columns = _get_header_columns(messages)
        partitioned = messages.withColumn(
            "msg_partition",
            pmod(_partition_hash(messages), lit(self.partitions)).cast("int"),
        )
        with_offsets = with_increasing_ids(
            partitioned,
            header_columns and [*header_columns, "msg_value"],
            "msg_offset",
            after=max_offset,
        )
        run_name = f"run-{len(existing_runs):08d}"
        folder.create_parquet(run_name, _with_send_time(with_offsets))
        return FolderTopic(f"{self.path}/{run_name}").retained(spark)

    def retained(self, spark: SparkSession, with_origin: bool = False) -> DataFrame:
        """Batch-read all messages, optionally with the source partition and offset of republished ones."""
        return self._load(
            spark,
            spark.read,
            (
                f"{schemas.MESSAGES}, {_ORIGIN_SCHEMA}"
                if with_origin
                else schemas.MESSAGES
            ),
        )

    def subscribe(self, spark: SparkSession) -> DataFrame:
        return self._load(spark, spark.readStream.options(**FOLDER_BATCH))

    def subscribe_at_end(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Stream messages after each partition's last offset, saved on the first call and reused afterwards."""
        checkpoint_dir = Folder(spark, checkpoint)
        if not checkpoint_dir.has(_START_OFFSETS_FILE):
            max_offsets = (
                self.retained(spark).groupBy("msg_partition").agg(F.max("msg_offset"))
            )
            checkpoint_dir.create_text(
                _START_OFFSETS_FILE, json.dumps(dict(max_offsets.collect()))
            )
        saved_offsets = from_json(
            lit(checkpoint_dir.read_text(_START_OFFSETS_FILE)), "map<string, bigint>"
        )
        saved_offset = saved_offsets[col("msg_partition").cast("string")]
        return self.subscribe(spark).filter(
            saved_offset.isNull() | (col("msg_offset") > saved_offset)
        )

    def _load(
        self, spark: SparkSession, reader, schema: str = schemas.MESSAGES
    ) -> DataFrame:
        Folder(spark, self.path).create()
        return (
            reader.schema(schema).option("recursiveFileLookup", True).parquet(self.path)
        )
