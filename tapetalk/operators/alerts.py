"""Price alerts, triggered when a ticker's price moves by a threshold since its previous alert.

Each alert resets the anchor price, so a ticker's bars are sequentially dependent. To avoid processing
a skewed ticker in a single task, its bars are split into time ranges and processed in three steps.

1. Build a lookup table per range that gives its exit anchor for any entry anchor. Only a new
   running high or low can be the first alert, so the table is small.
2. Chain each ticker's lookup tables to resolve the actual entry anchor of every range. Ranges that
   stay within the band are skipped. A trending ticker has large tables and is chained in multiple passes.
3. Compute each range's alerts independently from its entry anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, ntile, size, struct

from tapetalk.operators.bars import usable_bars
from tapetalk.operators.joins import join_lookup
from tapetalk.stores.scratch import stored

ANCHORS = "ticker string, ts timestamp_ntz, seq bigint, anchor_price double"
ALERTS = "seq bigint, ticker string, ts timestamp_ntz, direction string, anchor_price double, close_price double"

# A range is keyed by the ticker, timestamp and sequence number of its last bar.
_BAR_ORDER = ["ticker", "ts", "seq"]
_BARS = "ticker string, ts timestamp_ntz, seq bigint"
_RANGES = (
    f"{_BARS}, opening double, low double, high double, records array<double>, exits array<double>, "
    "times array<timestamp_ntz>, seqs array<bigint>, closes array<double>"
)
_CHAINED = f"{_BARS}, entry_anchor double, anchor_price double"

_RECORDS_PER_TURN = 50_000
_MOST_TURNS = 16
_ROUNDING_MARGIN = 1 + 1e-9


def advance_anchors(
    bars: DataFrame, anchors: DataFrame, threshold: float = 0.05
) -> tuple[DataFrame, DataFrame]:
    """Process new bars starting from the given anchors, and return the alerts and updated anchors.

    An anchor row also records the last processed bar; bars up to and including it are ignored. A ticker
    without an anchor is initialised from its first close, which does not trigger an alert.
    """
    band = _AlertBand(1 + threshold, 1 - threshold)
    anchor_state = anchors.select(
        "ticker", struct("ts", "seq").alias("seen"), "anchor_price"
    )
    positive_bars = (
        usable_bars(bars)
        .filter(col("close_price") > 0)
        .select(*_BAR_ORDER, "close_price")
    )
    new_bars = (
        join_lookup(positive_bars, anchor_state, ["ticker"], "left", spread_by="seq")
        .filter(col("seen").isNull() | (struct("ts", "seq") > col("seen")))
        .select(
            *_BAR_ORDER,
            "close_price",
            coalesce("anchor_price", "close_price").alias("opening"),
        )
        .distinct()
    )
    ranges = stored(new_bars.orderBy(*_BAR_ORDER).mapInArrow(band.summarise, _RANGES))
    range_anchors = reduce(DataFrame.union, _chained_in_turns(ranges, band))

    anchored_ranges = ranges.select(
        *_BAR_ORDER, "low", "high", "times", "seqs", "closes"
    ).join(range_anchors, _BAR_ORDER)
    alerting_ranges = anchored_ranges.filter(
        band.is_left(col("entry_anchor"), col("low"), col("high"))
    )
    return alerting_ranges.mapInArrow(band.alerts, ALERTS), latest_anchors(
        range_anchors
    )


def latest_anchors(anchors: DataFrame) -> DataFrame:
    latest = F.max(struct("ts", "seq", "anchor_price")).alias("latest")
    return anchors.groupBy("ticker").agg(latest).select("ticker", "latest.*")


def _chained_in_turns(ranges: DataFrame, band: _AlertBand) -> Iterator[DataFrame]:
    """Yield each range's entry and exit anchors, processing one chunk of every ticker's ranges per pass."""
    summaries = ranges.drop("times", "seqs", "closes")
    max_records = (
        summaries.groupBy("ticker")
        .agg(F.sum(size("records")).alias("size"))
        .agg(F.max("size"))
        .first()[0]
    )
    num_passes = min(ceil((max_records or 1) / _RECORDS_PER_TURN), _MOST_TURNS)
    assigned_pass = ntile(num_passes).over(
        Window.partitionBy("ticker").orderBy("ts", "seq")
    )
    schedule = ranges.select(*_BAR_ORDER, assigned_pass.alias("turn"))

    range_anchors = None
    for pass_num in range(1, num_passes + 1):
        chunk = (
            summaries
            if num_passes == 1
            else summaries.join(
                schedule.filter(col("turn") == pass_num), _BAR_ORDER, "left_semi"
            )
        )
        if range_anchors is not None:
            previous_anchors = latest_anchors(range_anchors).select(
                "ticker", col("anchor_price").alias("opening")
            )
            chunk = chunk.drop("opening").join(previous_anchors, "ticker")
        range_anchors = stored(
            chunk.repartition("ticker")
            .sortWithinPartitions(*_BAR_ORDER)
            .mapInArrow(band.chain, _CHAINED)
        )
        yield range_anchors


@dataclass(frozen=True)
class _AlertBand:
    """Alert thresholds as multipliers of the anchor price, with the three ``mapInArrow`` steps that use them."""

    up: float
    down: float

    def is_left(self, anchor, low, high):
        """Return whether ``low`` or ``high`` breaches the anchor's band. Accepts scalars, arrays or columns."""
        return (high >= anchor * self.up) | (low <= anchor * self.down)

    def first_outside(
        self, closes: np.ndarray, anchors: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Return the index of the first band breach at or after each start, or ``len(closes)`` if there is none.

        The search is vectorised over a min/max sparse table, skipping in-band intervals of halving length.
        """
        sparse_table = [(np.append(closes, 0.0), np.append(closes, np.inf))]
        for level in range(len(closes).bit_length() - 1):
            lows, highs = sparse_table[-1]
            next_indices = np.minimum(np.arange(len(lows)) + (1 << level), len(closes))
            sparse_table.append(
                (
                    np.minimum(lows, lows[next_indices]),
                    np.maximum(highs, highs[next_indices]),
                )
            )
        for level, (lows, highs) in reversed(list(enumerate(sparse_table))):
            starts = starts + np.where(
                self.is_left(anchors, lows[starts], highs[starts]), 0, 1 << level
            )
        return starts

    def next_alerts(self, closes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """With each bar as the anchor, return the index of the next alert in its range, or its own index if none."""
        indices = np.arange(len(closes))
        next_indices = self.first_outside(closes, closes, indices + 1)
        return np.where(
            next_indices < np.repeat(offsets[1:], np.diff(offsets)),
            next_indices,
            indices,
        )

    def summarise(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Group sorted bars into ranges. ``exits[i]`` is the exit anchor if ``records[i]`` is the first alert."""
        for batch in batches:
            closes = batch["close_price"].to_numpy()
            offsets = np.append(0, pc.run_end_encode(batch["ticker"]).run_ends)
            last_alerts = self.next_alerts(closes, offsets)
            for _ in range(len(closes).bit_length()):
                last_alerts = last_alerts[last_alerts]

            lows, highs = (
                np.concatenate(
                    [
                        ufunc.accumulate(range_closes)
                        for range_closes in np.split(closes, offsets[1:-1])
                    ]
                )
                for ufunc in (np.minimum, np.maximum)
            )
            # Once the closes span more than a full band, every possible entry anchor has already triggered an alert.
            fits_in_band = highs * self.down <= lows * self.up * _ROUNDING_MARGIN
            is_candidate = np.append(
                True,
                fits_in_band[:-1]
                & ((closes[1:] < lows[:-1]) | (closes[1:] > highs[:-1])),
            )
            is_candidate[offsets[:-1]] = True
            candidates, ends = np.flatnonzero(is_candidate), offsets[1:] - 1
            yield pa.record_batch(
                {name: batch[name].take(ends) for name in _BAR_ORDER}
                | {
                    "opening": batch["opening"].take(offsets[:-1]),
                    "low": lows[ends],
                    "high": highs[ends],
                }
                | _to_list_arrays(
                    candidates.searchsorted(offsets),
                    records=closes[candidates],
                    exits=closes[last_alerts[candidates]],
                )
                | _to_list_arrays(
                    offsets, times=batch["ts"], seqs=batch["seq"], closes=closes
                )
            )

    def chain(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Propagate each ticker's anchor through its sorted ranges."""
        current_ticker = anchor = None
        for batch in batches:
            entry_anchors, exit_anchors = np.empty((2, len(batch)))
            summaries = zip(
                *(
                    batch[name].to_pylist()
                    for name in ("ticker", "opening", "low", "high")
                )
            )
            for row, (ticker, initial_anchor, low, high) in enumerate(summaries):
                entry_anchors[row] = anchor = (
                    anchor if ticker == current_ticker else initial_anchor
                )
                if self.is_left(anchor, low, high):
                    candidate_prices, exit_prices = (
                        batch[name][row].values.to_numpy()
                        for name in ("records", "exits")
                    )
                    anchor = exit_prices[
                        self.is_left(
                            anchor, candidate_prices, candidate_prices
                        ).argmax()
                    ]
                current_ticker, exit_anchors[row] = ticker, anchor
            anchors = {"entry_anchor": entry_anchors, "anchor_price": exit_anchors}
            yield pa.record_batch({name: batch[name] for name in _BAR_ORDER} | anchors)

    def alerts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the alerts of each range. Every range must have an ``entry_anchor`` and breach its band."""
        for batch in batches:
            closes = batch["closes"].flatten().to_numpy()
            entry_anchors = batch["entry_anchor"].to_numpy()
            offsets = np.append(0, np.cumsum(batch["closes"].value_lengths()))
            first_alerts = self.first_outside(closes, entry_anchors, offsets[:-1])
            jump_table = self.next_alerts(closes, offsets)
            is_alert = np.zeros(len(closes), bool)
            is_alert[first_alerts] = True
            for _ in range(len(closes).bit_length()):
                is_alert[jump_table[is_alert]] = True
                jump_table = jump_table[jump_table]

            alert_indices = np.flatnonzero(is_alert)
            anchor_prices = np.roll(closes[alert_indices], 1)
            anchor_prices[alert_indices.searchsorted(first_alerts)] = entry_anchors
            yield pa.record_batch(
                {
                    "seq": batch["seqs"].flatten().take(alert_indices),
                    "ticker": batch["ticker"].take(
                        offsets[1:].searchsorted(alert_indices, "right")
                    ),
                    "ts": batch["times"].flatten().take(alert_indices),
                    "direction": np.where(
                        closes[alert_indices] >= anchor_prices * self.up, "up", "down"
                    ),
                    "anchor_price": anchor_prices,
                    "close_price": closes[alert_indices],
                }
            )


def _to_list_arrays(offsets: np.ndarray, **columns) -> dict[str, pa.Array]:
    return {
        name: pa.ListArray.from_arrays(offsets.astype(np.int32), values)
        for name, values in columns.items()
    }
