"""Order-dependent operations for groups that may be too large for one task.

A window function processes each group in a single task. These operators instead range-partition
rows evenly by sort order and apply the window within each range. A few aggregate rows per range
carry running totals forward to later ranges.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from tapetalk.stores.scratch import checkpointed

RANGE_ID_COLUMN = "_slice"

Order = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows per group, ranked from 1. Each task applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def assign_range_ids(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Add each row's range partition id. The sort order must have no ties within a group.

    Range boundaries are sampled, so the result is checkpointed to keep them stable.
    """
    partitioned = df.repartitionByRange(*keys, *order_by)
    return checkpointed(partitioned.withColumn(RANGE_ID_COLUMN, spark_partition_id()))


def with_preceding_range_aggregate(
    partitioned: DataFrame,
    keys: Sequence[str],
    value: Column,
    agg_func: Callable[..., Column],
) -> DataFrame:
    """Add ``_carry``: the aggregate of ``value`` over the group's rows in all preceding ranges."""
    preceding = (
        Window.partitionBy(*keys)
        .orderBy(RANGE_ID_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carries = (
        partitioned.groupBy(RANGE_ID_COLUMN, *keys)
        .agg(agg_func(value).alias("_total"))
        .select(
            RANGE_ID_COLUMN,
            agg_func("_total").over(preceding).alias("_carry"),
            struct(*keys).alias("_group"),
        )
        .filter(col("_carry").isNotNull())
    )
    # Only the first group in a range can start in an earlier one, so there is at most one row per range.
    carry = when(col("_group") == struct(*keys), col("_carry"))
    return (
        partitioned.join(broadcast(carries), RANGE_ID_COLUMN, "left")
        .withColumn("_carry", carry)
        .drop("_group")
    )


def _cumulative_window(
    keys: Sequence[str], order_by: Order, frame_end: int = Window.currentRow
):
    window = Window.partitionBy(RANGE_ID_COLUMN, *keys).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def with_running_sum(
    partitioned: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the running sum of ``value`` within each group, including the current row."""
    total = F.sum(value).over(_cumulative_window(keys, order_by)) + coalesce(
        "_carry", lit(0)
    )
    return (
        with_preceding_range_aggregate(partitioned, keys, value, F.sum)
        .withColumn(output_col, total)
        .drop("_carry")
    )


def with_preceding_max(
    partitioned: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the maximum of ``value`` over the preceding rows in each group, or null if there are none."""
    prev_max = greatest(
        F.max(value).over(_cumulative_window(keys, order_by, -1)), col("_carry")
    )
    return (
        with_preceding_range_aggregate(partitioned, keys, value, F.max)
        .withColumn(output_col, prev_max)
        .drop("_carry")
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, for groups of any size."""
    return with_running_sum(
        assign_range_ids(df, keys, order_by), keys, order_by, lit(1), output_col
    ).drop(RANGE_ID_COLUMN)


def with_increasing_ids(
    df: DataFrame, order_by: Order, output_col: str, after: int | None = None
) -> DataFrame:
    """Add unique, non-consecutive ids greater than ``after``, increasing by ``order_by`` if given."""
    start_id = 0 if after is None else after + 1
    return (df.orderBy(*order_by) if order_by else df).withColumn(
        output_col, monotonically_increasing_id() + start_id
    )


def asof_join(
    events: DataFrame,
    states: DataFrame,
    key: str,
    event_time: str,
    valid_from: str,
    *,
    spread_by: str,
) -> DataFrame:
    """Join each event to its key's latest state with ``valid_from`` at or before ``event_time``.

    ``states`` must have one row per key and ``valid_from``; unmatched events get nulls. ``spread_by``
    breaks ties between events with the same key and time. Both sides are unioned into one sorted
    timeline, so each event matches at most one state.
    """
    state_cols = [
        valid_from,
        *(name for name in states.columns if name not in (key, valid_from)),
    ]
    timeline = events.withColumns(
        {"_time": col(event_time), "_is_event": lit(True)}
    ).unionByName(
        states.select(
            key,
            col(valid_from).alias("_time"),
            lit(False).alias("_is_event"),
            struct(*state_cols).alias("_state"),
        ),
        allowMissingColumns=True,
    )
    order_by = ["_time", "_is_event", spread_by]
    matched = with_preceding_max(
        assign_range_ids(timeline, [key], order_by),
        [key],
        order_by,
        col("_state"),
        "_match",
    )
    return matched.filter("_is_event").select(*events.columns, "_match.*")
