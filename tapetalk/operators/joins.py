"""Skew-resistant joins for data with hot keys.

Both joins return the columns of ``df`` in their original order, followed by the other side's.
``how`` must be inner, left, left_semi or left_anti.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    inline,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from tapetalk.operators.sizes import is_broadcastable
from tapetalk.session import get_shuffle_partitions

_MIN_ROWS_PER_SALT = 100
_SALTS_PER_PARTITION = 8
_MAX_DICTIONARY_REPLICAS = 64


def join_dictionary(
    df: DataFrame, dictionary: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join words to a curated dictionary such as the lexicon, scanning ``df`` only once.

    A dictionary within the broadcast threshold is broadcast. A larger one is replicated and shuffled,
    and ``df`` is salted by partition id so that frequent words are spread across the replicas.
    """
    if is_broadcastable(dictionary):
        return _broadcast_join(df, dictionary, [key], how)
    num_replicas = min(
        get_shuffle_partitions(df.sparkSession), _MAX_DICTIONARY_REPLICAS
    )
    salted = df.withColumn("_salt", spark_partition_id() % num_replicas)
    replicated = dictionary.withColumn(
        "_salt", explode(sequence(lit(0), lit(num_replicas - 1)))
    )
    return _restore_column_order(
        salted.join(replicated, [key, "_salt"], how).drop("_salt"), df
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    tasks: int | None = None,
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table of any size with few rows per key.

    Uses a broadcast join where possible. Otherwise the join is shuffled and hot keys are salted:
    their rows are distributed by ``spread_by``, and their lookup rows are replicated for each salt.
    The number of salted keys equals the number of shuffle partitions, so any other key has fewer
    rows than an average partition. ``tasks`` overrides the session's shuffle partition count.

    Finding hot keys requires an extra scan of the key columns, so ``df`` should be cheap to read.
    """
    keys = list(keys)
    if is_broadcastable(lookup):
        return _broadcast_join(df, lookup, keys, how)
    if how == "inner" and is_broadcastable(df):
        return _restore_column_order(_broadcast_join(lookup, df, keys, how), df)
    return _restore_column_order(
        _salted_join(df, lookup, keys, how, spread_by, tasks), df
    )


def _restore_column_order(joined: DataFrame, df: DataFrame) -> DataFrame:
    return joined.select(*dict.fromkeys([*df.columns, *joined.columns]))


def _broadcast_join(
    df: DataFrame, small_df: DataFrame, keys: list[str], how: str
) -> DataFrame:
    # Probing a broadcast table is several times faster with a single integer key. Join on a hash,
    # and check key equality with >= and <= so that Spark does not treat the columns as equi-join keys.
    dtypes = dict(df.dtypes)
    right_keys = {key: f"_their_{key}" for key in keys}
    right_values = ", ".join(
        f"CAST({right_key} AS {dtypes[key]})" for key, right_key in right_keys.items()
    )
    hash_condition = f"xxhash64({', '.join(keys)}) = xxhash64({right_values})"
    key_conditions = (
        f"{key} >= {right_key} AND {key} <= {right_key}"
        for key, right_key in right_keys.items()
    )
    condition = expr(" AND ".join([hash_condition, *key_conditions]))
    return df.join(
        broadcast(small_df.withColumnsRenamed(right_keys)), condition, how
    ).drop(*right_keys.values())


def _salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str,
    spread_by: str,
    tasks: int | None,
) -> DataFrame:
    hot_keys = _find_hot_keys(df, keys, tasks)
    num_salts = coalesce("_ways", lit(1))
    # Including the partition id spreads even exact duplicates, and it is stable across task retries.
    salt = pmod(xxhash64(spread_by, spark_partition_id()), num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    salted = _broadcast_join(df, hot_keys, keys, "left").withColumn("_salt", salt)
    replicated = _broadcast_join(lookup, hot_keys, keys, "left").withColumn(
        "_salt", all_salts
    )
    if tasks:
        salted, replicated = (
            side.repartition(tasks, *keys, "_salt") for side in (salted, replicated)
        )
    return (
        salted.drop("_ways")
        .join(replicated.drop("_ways"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def _find_hot_keys(df: DataFrame, keys: list[str], tasks: int | None) -> DataFrame:
    """Return the most frequent keys, at most one per shuffle partition, with their salt counts as ``_ways``."""
    num_partitions = tasks or get_shuffle_partitions(df.sparkSession)
    count = col("count")
    proportional_salts = count / col("total") * num_partitions * _SALTS_PER_PARTITION
    return (
        df.groupBy(*keys)
        .count()
        .orderBy(count.desc(), *keys)
        .limit(num_partitions)
        .agg(
            collect_list(struct(*keys, count)).alias("frequent"),
            F.sum(count).alias("total"),
        )
        .select(inline("frequent"), "total")
        .select(
            *keys,
            ceil(least(proportional_salts, count / _MIN_ROWS_PER_SALT)).alias("_ways"),
        )
    )
