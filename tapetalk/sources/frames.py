"""Reader for price frames: CSV files exported by download tools, with one row per day.

A multi-ticker file has two header rows, one for tickers and one for fields, in either order.
A single-ticker file has one header row of field names, and the ticker is supplied separately.
The first column holds the date or timestamp.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tapetalk.functions.numbers import finite_or_null
from tapetalk.functions.times import to_utc_ntz

# Maps CSV field names to price bar columns.
FIELDS = {
    "Open": "open_price",
    "High": "high_price",
    "Low": "low_price",
    "Close": "close_price",
    "Volume": "volume",
}

_TICKER_PARTITION_PREFIX = "ticker="
_CELL_COLUMNS = ("frame", "ticker", "ts", *FIELDS.values())


def read_frames(spark: SparkSession, path: str, ticker: str | None = None) -> DataFrame:
    """Read one bar per file, ticker and row with a finite close, including ``frame`` and ``fetched_at``.

    Single-ticker files use ``ticker``, falling back to the nearest ``ticker=<name>`` parent directory.
    Tickers are not normalized. Empty, unparseable and non-finite values become null, and unknown
    fields are ignored. Each file is read by a single task, so split long histories across many files.
    """

    def unpivot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, file_path, fetched_at in zip(*batch.columns):
                records = _parse_cells(text.as_py(), file_path.as_py(), ticker)
                bars = pa.RecordBatch.from_pylist(
                    list(records), pa.schema(dict.fromkeys(_CELL_COLUMNS, pa.string()))
                )
                yield bars.append_column("fetched_at", pa.repeat(fetched_at, len(bars)))

    files = spark.read.option("recursiveFileLookup", True).text(path, wholetext=True)
    modified_at = to_utc_ntz("_metadata.file_modification_time").alias("fetched_at")
    frames = files.select("value", "_metadata.file_path", modified_at)
    schema = (
        ", ".join(f"{name} string" for name in _CELL_COLUMNS)
        + ", fetched_at timestamp_ntz"
    )
    price_columns = [name for name in FIELDS.values() if name != "volume"]
    # Columns with missing values are exported as floats, so a volume may appear as 1200.0.
    volume = col("volume").try_cast("decimal(38, 0)").try_cast("bigint")
    return (
        frames.mapInArrow(unpivot, schema)
        .withColumns({name: col(name).try_cast("double") for name in price_columns})
        .withColumns({name: finite_or_null(name) for name in price_columns})
        .withColumns({"ts": col("ts").try_cast("timestamp_ntz"), "volume": volume})
        .dropna(subset=["ts", "close_price"])
    )


def _parse_cells(
    text: str, file_path: str, ticker: str | None
) -> Iterator[dict[str, str]]:
    rows = [row for row in csv.reader(io.StringIO(text, newline="")) if row]
    if len(rows) < 2:
        return
    first_row, second_row = rows[0][1:], rows[1][1:]
    if rows[1][0][:1].isdigit():
        headers = [
            (_ticker_from_path(file_path) if ticker is None else ticker, field)
            for field in first_row
        ]
        data_rows = rows[1:]
    else:
        fields_first = sum(map(FIELDS.__contains__, first_row)) > sum(
            map(FIELDS.__contains__, second_row)
        )
        headers = (
            zip(second_row, first_row) if fields_first else zip(first_row, second_row)
        )
        data_rows = rows[2:]

    indices_by_symbol: dict[str, dict[str, int]] = {}
    for index, (symbol, field) in enumerate(headers, start=1):
        if field in FIELDS:
            indices_by_symbol.setdefault(symbol, {})[FIELDS[field]] = index
    for row in data_rows:
        for symbol, indices in indices_by_symbol.items():
            values = {
                column: row[index]
                for column, index in indices.items()
                if index < len(row) and row[index]
            }
            if values:
                yield {"frame": file_path, "ticker": symbol, "ts": row[0]} | values


def _ticker_from_path(file_path: str) -> str:
    """Extract the ticker partition value, decoding twice as both it and the file URI are percent-encoded."""
    for segment in reversed(file_path.split("/")[:-1]):
        if unquote(segment).startswith(_TICKER_PARTITION_PREFIX):
            return unquote(unquote(segment).removeprefix(_TICKER_PARTITION_PREFIX))
    raise ValueError(
        f"{file_path} has plain fields, but neither an argument nor its folder names a ticker."
    )
