"""Best-fit decreasing bin packing of document pieces into training sequences (Ding et al., 2024).

Pieces of equal length are interchangeable, so the packing plan for the whole corpus depends only on
the length histogram, whose size is bounded by the capacity. The plan is computed once, and each piece
is then assigned a position from its rank among pieces of the same length. The result matches a single
sequential pass, so no capacity is wasted at partition boundaries.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from math import ceil
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tapetalk.session import get_shuffle_partitions
from tapetalk.stores.scratch import stored

_LANES_PER_PARTITION = 8
_MOST_PIECES_PER_LANE = 100_000


class Placement(NamedTuple):
    """An assignment of equal-length pieces with ranks in ``[first_rank, end_rank)`` to consecutive sequences.

    Each sequence receives ``per_sequence`` pieces, appended after its existing ``filled`` tokens.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    filled: int


class OpenSequences:
    """Open sequences indexed by remaining capacity in a max segment tree.

    Sequences that were filled identically are stored as a single range of ids.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._ranges: dict[int, list[range]] = defaultdict(list)

    def add(self, free_space: int, sequences: range) -> None:
        if free_space and sequences:
            self._ranges[free_space].append(sequences)
            self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Remove and return the best-fit sequences for ``length`` with their free space, in logarithmic time."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._largest[2 * node] >= length else 2 * node + 1
        free_space = node - self._leaves
        sequences = self._ranges[free_space].pop()
        self._refresh(free_space)
        return free_space, sequences

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._largest[node] = free_space if self._ranges[free_space] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Assign pieces, given as a count per length, to the best-fit open sequence, longest first.

    A sequence that receives a piece remains the best fit as long as another piece of that length
    fits, so each step fills a whole range of sequences.
    """
    open_sequences = OpenSequences(capacity)
    num_opened = 0
    for length in sorted(counts, reverse=True):
        num_placed = 0
        while num_remaining := counts[length] - num_placed:
            free_space, sequences = open_sequences.take_tightest(length) or (
                capacity,
                range(
                    num_opened,
                    num_opened + max(num_remaining // (capacity // length), 1),
                ),
            )
            num_opened = max(num_opened, sequences.stop)
            per_sequence = min(free_space // length, num_remaining)
            num_sequences = min(len(sequences), num_remaining // per_sequence)
            yield Placement(
                length,
                num_placed,
                num_placed + num_sequences * per_sequence,
                sequences.start,
                per_sequence,
                capacity - free_space,
            )
            num_placed += num_sequences * per_sequence
            open_sequences.add(free_space, sequences[num_sequences:])
            open_sequences.add(
                free_space - per_sequence * length, sequences[:num_sequences]
            )


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add each piece's ``sequence_id`` and its ``offset`` within that sequence, zero-based with no gaps.

    Pieces need a ``doc_id``, a ``piece`` number and a ``length`` from 1 to ``capacity``; any other
    length raises ``ValueError``. Other columns pass through. Pieces of equal length are ranked by a hash
    of id and piece number, so the result does not depend on partitioning. Null ids and duplicate rows
    are packed normally, and empty input returns no rows.
    """
    spark = pieces.sparkSession
    pieces = stored(pieces.drop("sequence_id", "offset"))
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces do not have a length from 1 to {capacity}."
        )

    # Each length splits at most three sequence ranges, and a sequence contains fewer than
    # sqrt(2 * capacity) distinct lengths, so the plan size is bounded by a function of capacity alone.
    placements = [
        placement._asdict() for placement in best_fit_decreasing(counts, capacity)
    ]
    plan = spark.createDataFrame(
        pa.Table.from_pylist(
            placements, pa.schema(dict.fromkeys(Placement._fields, pa.int64()))
        )
    )
    num_buckets = max(
        get_shuffle_partitions(spark) * _LANES_PER_PARTITION,
        ceil(max(counts.values(), default=0) / _MOST_PIECES_PER_LANE),
    )
    return (
        _rank_pieces(pieces, num_buckets)
        .join(broadcast(plan), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "filled + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def _rank_pieces(pieces: DataFrame, num_buckets: int) -> DataFrame:
    """Rank the pieces of each length from 0, using hash buckets (``lane``) to parallelize skewed lengths."""
    bucket = pmod(xxhash64("doc_id", "piece"), lit(num_buckets))
    bucketed = pieces.select(struct("*").alias("row"), "length", bucket.alias("lane"))
    cumulative_window = Window.partitionBy("length").orderBy("lane")
    preceding_count = F.sum("count").over(cumulative_window) - col("count")
    bucket_offsets = (
        bucketed.groupBy("length", "lane")
        .count()
        .select("length", "lane", preceding_count.alias("before"))
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "lane").orderBy("row.doc_id", "row.piece")
    )
    rank = col("before") + rank_in_bucket - 1
    return bucketed.join(bucket_offsets, ["length", "lane"]).select(
        "row", "length", rank.alias("rank")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, concatenating their ``ids`` in offset order.

    ``doc_ids`` and ``lengths`` let a trainer mask attention across piece boundaries.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .withColumns(
            {
                "doc_ids": col("pieces.doc_id"),
                "lengths": col("pieces.length"),
                "ids": ids,
            }
        )
        .drop("pieces")
    )
