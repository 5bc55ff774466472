"""Prefilter a scan to the rows that may match another table's join keys, before the shuffle."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

_MAX_CELLS = 1 << 18
_MAX_RANGES = 16


@dataclass(frozen=True)
class KeyFilter:
    """A bounded-size summary of a table: a bitmap of its hashed keys, and value ranges covering one column.

    The bitmap is a single-hash Bloom filter stored as 64-bit words and capped at 2 MiB. It has no
    false negatives. The false positive rate stays under 1% until the size cap is reached and rises
    after that, so the filter must always be followed by an exact join.
    """

    cells: list[int]
    ranges: list[tuple[int, int]]

    @classmethod
    def of(cls, df: DataFrame, hash_expr: str, range_expr: str) -> KeyFilter:
        """Build a filter from two non-null SQL expressions: a 64-bit hash and an integer."""
        summary = (
            df.selectExpr(hash_expr, range_expr)
            .toDF("hashed", "ranged")
            .groupBy(expr(f"shiftright(hashed, 6) & {_MAX_CELLS - 1}"))
            .agg(
                expr("bit_or(shiftleft(1L, int(hashed & 63)))"),
                F.min("ranged"),
                F.max("ranged"),
            )
        )
        word_indices, bitmasks, lower_bounds, upper_bounds = (
            column.to_numpy() for column in summary.toArrow().columns
        )
        bitmap = np.zeros(
            min(2 << len(word_indices).bit_length(), _MAX_CELLS), np.int64
        )
        np.bitwise_or.at(bitmap, word_indices % len(bitmap), bitmasks)
        return cls(
            bitmap.tolist(), _merge_ranges(np.sort(lower_bounds), np.sort(upper_bounds))
        )

    def may_hold(self, hash_expr: str) -> str:
        """Return a SQL predicate that tests whether the Bloom filter might contain the hash."""
        word_expr = f"from_json('{self.cells}', 'array<bigint>')[int(shiftright({hash_expr}, 6) & {len(self.cells) - 1})]"
        return f"bit_get({word_expr}, int({hash_expr} & 63)) = 1"

    def in_range(self, value_expr: str) -> str:
        """Return a SQL predicate that tests whether the value falls within any of the ranges."""
        return (
            " OR ".join(
                f"{value_expr} >= {low} AND {value_expr} <= {high}"
                for low, high in self.ranges
            )
            or "false"
        )


def prefilter_by_key(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose integer ``key`` appears in ``keys_df``, allowing some false positives.

    The range predicates are pushed down to the scan to skip files and pages with no matching keys.
    """
    hash_expr = f"xxhash64(bigint({key}))"
    key_filter = KeyFilter.of(keys_df.dropna(subset=key), hash_expr, key)
    return df.filter(key_filter.in_range(key)).filter(key_filter.may_hold(hash_expr))


def _merge_ranges(
    lower_bounds: np.ndarray, upper_bounds: np.ndarray
) -> list[tuple[int, int]]:
    """Merge ranges, given as sorted bounds, into at most ``_MAX_RANGES`` ranges split at the widest gaps."""
    if not len(lower_bounds):
        return []
    gaps = lower_bounds[1:].astype(float) - upper_bounds[:-1]
    widest_indices = np.argsort(-gaps)[: _MAX_RANGES - 1]
    split_indices = np.sort(widest_indices[gaps[widest_indices] > 1])
    return list(
        zip(
            lower_bounds[np.append(0, split_indices + 1)].tolist(),
            upper_bounds[np.append(split_indices, -1)].tolist(),
        )
    )
