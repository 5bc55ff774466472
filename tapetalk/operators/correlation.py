"""Correlations between the daily returns of tracked stocks.

A self-join of returns on date would shuffle one row per pair and day. Instead, each ticker's series
is collected into a single row, tickers are hashed into blocks, and each task computes one tile of
the correlation matrix. Only the final correlations are emitted as rows.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    unix_date,
    xxhash64,
)

from tapetalk.operators.graphs import connected_components
from tapetalk.stores.scratch import stored

_PAIRS_SCHEMA = "ticker_a string, ticker_b string, common_days int, correlation double"


def return_correlations(
    returns: DataFrame,
    ticker_count: int,
    min_days: int = 20,
    block_size: int = 128,
    at_least: float | None = None,
) -> DataFrame:
    """Compute the Pearson correlation of each ticker pair over the days on which both have a return.

    Pairs with fewer than ``min_days`` common days are excluded, and a constant series yields null.
    ``ticker_count`` is only used to size the tiles, so an estimate is enough. If ``at_least`` is set, each
    tile emits only the pairs whose correlation meets that threshold.
    """
    num_blocks = max(1, math.ceil(ticker_count / block_size))
    observation = struct(unix_date("trade_date").alias("day"), "daily_return")
    block = col("block")
    other_block = col("other")
    tiles = (
        returns.groupBy("ticker")
        .agg(collect_list(observation).alias("days"))
        .filter(size("days") >= min_days)
        .withColumn("block", pmod(xxhash64("ticker"), lit(num_blocks)))
        .withColumn("other", explode(sequence(lit(0), lit(num_blocks - 1))))
        .withColumns(
            {"row": least(block, other_block), "column": greatest(block, other_block)}
        )
        .groupBy("row", "column")
    )

    def correlate(tile: pa.Table) -> pa.Table:
        pairs = _correlate_tile(tile, min_days)
        return (
            pairs
            if at_least is None
            else pairs.filter(pc.greater_equal(pairs["correlation"], at_least))
        )

    return tiles.applyInArrow(correlate, _PAIRS_SCHEMA)


def _correlate_tile(tile: pa.Table, min_days: int) -> pa.Table:
    tile = tile.sort_by("ticker").combine_chunks()
    series = tile["days"].chunk(0)
    observations = series.flatten()
    unique_days, col_indices = np.unique(
        observations.field("day").to_numpy(), return_inverse=True
    )
    row_indices = np.repeat(np.arange(len(tile)), series.value_lengths().to_numpy())
    matrix = np.full((len(tile), len(unique_days)), np.nan)
    matrix[row_indices, col_indices] = observations.field("daily_return").to_numpy()

    blocks = tile["block"].to_numpy()
    on_diagonal = tile["row"][0] == tile["column"][0]
    results = []
    for row in range(len(tile)):
        candidates = np.arange(row + 1, len(tile))
        other_rows = (
            candidates if on_diagonal else candidates[blocks[candidates] != blocks[row]]
        )
        overlap_mask = ~np.isnan(matrix[row]) & ~np.isnan(matrix[other_rows])
        has_min_days = overlap_mask.sum(axis=1) >= min_days
        other_rows = other_rows[has_min_days]
        overlap_mask = overlap_mask[has_min_days]
        correlations = _masked_pearson(matrix[row], matrix[other_rows], overlap_mask)
        results.append(
            (
                np.full(len(other_rows), row),
                other_rows,
                overlap_mask.sum(axis=1),
                correlations,
            )
        )

    indices_a, indices_b, common_days, correlations = map(np.concatenate, zip(*results))
    return pa.table(
        {
            "ticker_a": tile["ticker"].take(indices_a),
            "ticker_b": tile["ticker"].take(indices_b),
            "common_days": pa.array(common_days, pa.int32()),
            "correlation": pa.array(correlations, mask=np.isnan(correlations)),
        }
    )


def _masked_pearson(
    series: np.ndarray, other_series: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Correlate ``series`` with each row of ``other_series`` where ``mask`` is true; NaN if either is constant."""

    def demean(values: np.ndarray) -> np.ndarray:
        # Subtract the minimum first so that a constant series becomes exactly zero.
        minimum = np.where(mask, values, np.inf).min(axis=1, keepdims=True)
        shifted = np.where(mask, values - minimum, 0.0)
        mean = shifted.sum(axis=1, keepdims=True) / mask.sum(axis=1, keepdims=True)
        return np.where(mask, shifted - mean, 0.0)

    with np.errstate(invalid="ignore", divide="ignore"):
        x, y = demean(series), demean(other_series)
        norm_product = np.sqrt((x * x).sum(axis=1)) * np.sqrt((y * y).sum(axis=1))
        return np.clip((x * y).sum(axis=1) / norm_product, -1.0, 1.0)


def co_moving_groups(
    returns: DataFrame, watchlist: DataFrame, min_correlation: float = 0.6
) -> DataFrame:
    """Group tracked stocks into connected components, using strongly correlated pairs as edges."""
    correlated_pairs = return_correlations(
        returns, watchlist.count(), at_least=min_correlation
    )
    edges = stored(
        correlated_pairs.select(col("ticker_a").alias("a"), col("ticker_b").alias("b"))
    )
    degrees = (
        edges.select(explode(array("a", "b")).alias("ticker"))
        .groupBy("ticker")
        .agg(count("*").alias("link_count"))
    )
    groups = connected_components(edges).toDF("ticker", "group_ticker")
    group_sizes = groups.groupBy("group_ticker").agg(count("*").alias("group_size"))
    return (
        watchlist.select("ticker")
        .join(groups.join(group_sizes, "group_ticker"), "ticker", "left")
        .join(degrees, "ticker", "left")
        .select(
            "ticker",
            coalesce("group_ticker", "ticker").alias("group_ticker"),
            coalesce("group_size", lit(1)).cast("int").alias("group_size"),
            coalesce("link_count", lit(0)).cast("int").alias("link_count"),
        )
    )
