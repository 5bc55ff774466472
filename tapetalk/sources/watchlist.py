"""Reader for the manually maintained watchlist, a JSON object mapping tickers to company names."""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by, posexplode

from tapetalk import schemas
from tapetalk.functions.json_text import parse_object

log = logging.getLogger(__name__)


def load_watchlist(spark: SparkSession, path: str) -> DataFrame:
    """Read a watchlist file into ``ticker``, ``company`` and a zero-based ``list_pos``.

    A duplicate ticker keeps its first position and its last company name. If the file is
    missing or malformed, log an error and return an empty DataFrame.
    """
    empty_df = spark.createDataFrame([], schemas.WATCHLIST)
    try:
        raw_df = spark.read.text(path, wholetext=True)
    except AnalysisException as error:
        log.error("Cannot read the watchlist %s: %s", path, error.getCondition())
        return empty_df

    parsed_df = raw_df.select(
        expr(parse_object("value", "map<string, string>")).alias("entries")
    )
    if parsed_df.filter(col("entries").isNotNull()).isEmpty():
        log.error("The watchlist %s is not a JSON object.", path)
        return empty_df
    return (
        parsed_df.select(posexplode("entries").alias("place", "ticker", "company"))
        .groupBy("ticker")
        .agg(
            max_by("company", "place").alias("company"),
            F.min("place").cast("bigint").alias("list_pos"),
        )
    )
