"""Ingest raw crawler and download output into the tables that downstream jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapetalk import schemas
from tapetalk.operators.ordered import with_increasing_ids
from tapetalk.sources.crawls import FLAT_COMMENTS, read_crawl
from tapetalk.sources.frames import read_frames
from tapetalk.stores.files import Folder
from tapetalk.stores.scratch import stored


def ingest_crawl(spark: SparkSession, source_path: str, target_path: str) -> DataFrame:
    """Flatten a nested crawl into a new comments table and return the table."""
    read_crawl(spark, source_path).write.parquet(target_path)
    return spark.read.schema(FLAT_COMMENTS).parquet(target_path)


def ingest_frames(
    spark: SparkSession, source_path: str, target_path: str, ticker: str | None = None
) -> DataFrame:
    """Append bars from downloaded frames to a price bar table and return the full table.

    Sequence numbers continue after the stored maximum, in the order the files were saved, so a
    later download of the same day supersedes the earlier one.
    """

    def read_target() -> DataFrame:
        return spark.read.schema(schemas.PRICE_BARS).parquet(target_path)

    Folder(spark, target_path).create()
    max_seq = read_target().agg(F.max("seq")).first()[0]
    bars = stored(read_frames(spark, source_path, ticker))
    sequenced_bars = with_increasing_ids(
        bars, ["fetched_at", "frame", "ticker", "ts"], "seq", after=max_seq
    )
    sequenced_bars.select(*read_target().columns).write.mode("append").parquet(
        target_path
    )
    return read_target()
