"""Helpers for building small test DataFrames and streams. All rows are synthetic."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.awkward_tables import to_epoch_seconds

NOON = datetime(2024, 10, 1, 12)


def _to_arrow_table(schema: str, rows: list[dict | tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(spark: SparkSession, schema: str, rows: list[dict | tuple]) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def bar(seq: int, ticker: str, day: str, close: float | None, **overrides) -> dict:
    ts = datetime.fromisoformat(day)
    return {
        "seq": seq,
        "ticker": ticker,
        "ts": ts,
        "close_price": close,
        "fetched_at": ts,
    } | overrides


def make_post(post_id: int, written: datetime = NOON, **overrides) -> dict:
    return {
        "post_id": post_id,
        "forum": "stocks",
        "created_utc": to_epoch_seconds(written),
        "fetched_at": written,
    } | overrides


def make_comment(
    comment_id: int, body: str | None = "", written: datetime = NOON, **overrides
) -> dict:
    timestamps = {"created_utc": to_epoch_seconds(written), "fetched_at": written}
    return (
        {"comment_id": comment_id, "post_id": 1, "body": body, "is_placeholder": False}
        | timestamps
        | overrides
    )


def edit(comment_id: int, days_later: int, body: str | None = None) -> dict:
    """Build a comment edit fetched ``days_later`` days after ``NOON``. A ``None`` body marks a removal."""
    fetched_at = NOON + timedelta(days=days_later)
    return {
        "comment_id": comment_id,
        "fetched_at": fetched_at,
        "is_removed": body is None,
        "body": body,
    }


def make_message(
    offset: int,
    value: dict | bytes | None,
    sent_at: datetime = NOON,
    partition: int = 0,
) -> dict:
    payload = json.dumps(value).encode() if isinstance(value, dict) else value
    return {
        "msg_offset": offset,
        "msg_partition": partition,
        "msg_value": payload,
        "sent_at": sent_at,
    }


def quote(
    ticker: str | None = "AAPL", price: float | None = 1.5, day: str = "2024-10-01"
) -> dict:
    return {
        "Ticker": ticker,
        "Current Price": price,
        "Change": 0.0,
        "Change (%)": 0.0,
        "Date": day,
    }


def sentiment(stock: str = "AAPL", mean: float = 0.25, day: str = "2024-10-01") -> dict:
    return {"stock": stock, "date": day, "average_sentiment": mean, "comment_count": 2}


class Feed:
    """A streaming file source for tests, backed by a Parquet landing directory."""

    def __init__(self, spark: SparkSession, folder: Path, schema: str):
        folder.mkdir()
        self.folder = folder
        self._schema = schema
        self._landed = 0
        self.stream = spark.readStream.schema(schema).parquet(str(folder))

    def land(self, *rows: dict | tuple) -> DataFrame:
        self._landed += 1
        staging_path = self.folder / "_landing"
        pq.write_table(_to_arrow_table(self._schema, list(rows)), staging_path)
        staging_path.rename(self.folder / f"{self._landed}.parquet")
        return self.stream


def delete_last_commit(checkpoint: str | Path) -> None:
    """Simulate a crash between writing a batch and committing it to the checkpoint, forcing a replay."""
    commits_dir = Path(checkpoint) / "commits"
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)
