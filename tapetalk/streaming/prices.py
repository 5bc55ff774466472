"""Live quotes and alerts computed from price streams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_from_unix_date, unix_date
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tapetalk.functions.times import month_text
from tapetalk.operators.alerts import ALERTS, ANCHORS, advance_anchors, latest_anchors
from tapetalk.operators.quotes import QUOTE_SCHEMA, closes_to_quotes, base_price
from tapetalk.stores.batches import BatchId
from tapetalk.stores.versioned import VersionedTable
from tapetalk.streaming.runner import for_each_batch, to_parquet
from tapetalk.streaming.views import LiveView


class LiveQuotes(LiveView):
    """Quotes computed from a stream of finalized daily closes, matching the batch results.

    Per-ticker state holds the last date and unrounded close. Closes on or before that date are
    dropped, so redelivery is idempotent.
    """

    SCHEMA = QUOTE_SCHEMA

    def writers(self, closes: DataFrame) -> list[DataStreamWriter]:
        with_prev_close = (
            closes.select("ticker", unix_date("trade_date").alias("day"), "close_price")
            .groupBy("ticker")
            .applyInPandasWithState(
                _pair_with_last_close,
                "ticker string, day int, close_price double, last_close double",
                "day int, close_price double",
                "append",
                GroupStateTimeout.NoTimeout,
            )
            .withColumn("trade_date", date_from_unix_date("day"))
            .withColumn("prev_close", base_price(col("last_close"), col("close_price")))
        )
        return [
            to_parquet(
                closes_to_quotes(with_prev_close), f"{self.path}/rows", self.checkpoint
            )
        ]

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.SCHEMA).parquet(f"{self.path}/rows")


def _pair_with_last_close(
    key: tuple[str], chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Pair each new close with the previous close in the same month, or with itself if there is none."""
    last_day, last_close = (
        state.get if state.exists else (np.iinfo(np.int32).min, np.nan)
    )
    days = np.array([last_day])
    closes = np.array([last_close])
    for chunk in chunks:
        # Deduplicate by day so that per-ticker memory is bounded by the number of days, despite redeliveries.
        chunk_days = chunk["day"].to_numpy()
        chunk_closes = chunk["close_price"].to_numpy()
        is_new = chunk_days > last_day
        days, first_indices = np.unique(
            np.append(days, chunk_days[is_new].astype(int)), return_index=True
        )
        closes = np.append(closes, chunk_closes[is_new])[first_indices]

    months = days.astype("datetime64[D]").astype("datetime64[M]")
    if len(days) > 1:
        state.update((int(days[-1]), float(closes[-1])))
        last_closes = np.where(months[1:] == months[:-1], closes[:-1], closes[1:])
        yield pd.DataFrame(
            {
                "ticker": key[0],
                "day": days[1:],
                "close_price": closes[1:],
                "last_close": last_closes,
            }
        )


class PriceAlerts(LiveView):
    """Alerts from a time-ordered stream of price bars, with anchor prices stored in a separate table."""

    SCHEMA = ALERTS

    def __init__(self, spark: SparkSession, path: str, move_threshold: float = 0.05):
        super().__init__(spark, path)
        self.alerts = VersionedTable(
            spark, f"{path}/rows", self.SCHEMA, month_text("ts")
        )
        self.anchors = VersionedTable(
            spark, f"{path}/anchors", ANCHORS, combine=latest_anchors
        )
        self._move = move_threshold

    def process(self, bars: DataFrame, batch_id: BatchId) -> None:
        """Write a batch's alerts. Anchors are committed last, so a retried batch starts from the same anchors."""
        if self.anchors.has(batch_id):
            return
        alerts, updated_anchors = advance_anchors(bars, self.anchors.read(), self._move)
        self.alerts.append(alerts, batch_id)
        self.anchors.append(updated_anchors, batch_id)

    def writers(self, bars: DataFrame) -> list[DataStreamWriter]:
        prices = bars.select("ticker", "ts", "seq", "close_price")
        return [for_each_batch(prices, self.process, self.checkpoint)]

    def read(self) -> DataFrame:
        return self.alerts.read()
