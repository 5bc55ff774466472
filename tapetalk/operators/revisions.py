"""Latest state and version history of records that are sent multiple times."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, max_by, struct, when

from tapetalk.operators.messages import SEND_ORDER
from tapetalk.operators.ordered import (
    with_preceding_max,
    assign_range_ids,
    with_running_sum,
)
from tapetalk.stores.scratch import checkpointed


def versioned_struct(value_cols: Sequence[str]) -> Column:
    """Wrap columns in a struct that sorts by send order, so that ``max`` picks the latest."""
    return struct(*SEND_ORDER, *value_cols)


def newest(
    records: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Return the latest record for each key, plus any extra aggregates over all of its records."""
    latest = records.groupBy(*keys).agg(
        F.max(versioned_struct(value_cols)).alias("_newest"), *extra_aggs
    )
    return latest.select("*", "_newest.*").drop("_newest")


def find_comment_count_decreases(sentiment: DataFrame) -> DataFrame:
    """Find the stocks and days whose latest record has a lower comment count than an earlier one."""
    record = struct("average_sentiment", "comment_count")
    return (
        sentiment.groupBy("stock", "comment_date")
        .agg(
            max_by(record, struct("comment_count", *SEND_ORDER)).alias("fullest"),
            max_by(record, struct(*SEND_ORDER)).alias("newest"),
        )
        .filter(col("newest.comment_count") < col("fullest.comment_count"))
        .select("stock", "comment_date", "fullest.*", "newest.*")
        .toDF(
            "stock",
            "comment_date",
            "fullest_sentiment",
            "fullest_count",
            "newest_sentiment",
            "newest_count",
        )
    )


def version_history(
    records: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history with one row per key and version, including its validity interval.

    Consecutive messages with the same values form one version. Keys may be heavily skewed, so
    messages are ordered within range partitions instead of a single window per key.
    """
    partitioned = assign_range_ids(
        records.select(*keys, *SEND_ORDER, *value_cols), keys, SEND_ORDER
    )
    previous_values = struct(*(col("_before")[name].alias(name) for name in value_cols))
    flagged = checkpointed(
        with_preceding_max(
            partitioned, keys, SEND_ORDER, versioned_struct(value_cols), "_before"
        )
        .withColumn("opens", ~struct(*value_cols).eqNullSafe(previous_values))
        .drop("_before")
    )
    versioned = with_running_sum(
        flagged, keys, SEND_ORDER, col("opens").cast("int"), "version_no"
    )

    # The message that starts a version also ends the previous one, so it is grouped under both.
    current_version = col("version_no")
    previous_version = col("version_no") - 1
    versions = when(
        col("opens") & (previous_version > 0), array(current_version, previous_version)
    ).otherwise(array(current_version))
    in_version = col("version") == current_version
    return (
        versioned.withColumn("version", explode(versions))
        .groupBy(*keys, col("version").cast("int").alias("version_no"))
        .agg(
            *(
                F.max(when(in_version & col("opens"), col(name))).alias(name)
                for name in value_cols
            ),
            F.min(when(in_version, col("sent_at"))).alias("valid_from"),
            F.min(when(~in_version, col("sent_at"))).alias("valid_to"),
            count_if(in_version).alias("message_count"),
        )
    )
