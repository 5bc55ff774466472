"""Queries that train a model and apply it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tapetalk.models.direction import forecast_direction
from tapetalk.models.risk import cluster_by_risk
from tapetalk.models.senses import drop_false_mentions, classify_mentions
from tapetalk.models.stance import StanceModel, with_train_test_split
from tapetalk.models.themes import stock_themes
from tapetalk.models.volume import forecast_volume
from tapetalk.operators.talk import daily_mention_counts
from tapetalk.plans.prices import daily_returns
from tapetalk.plans.signals import sentiment_before_trading_day
from tapetalk.plans.workspace import Workspace
from tapetalk.sources.tables import Tables

TRAIN_BEFORE = date(2024, 10, 16)
FORECAST_DAYS = (date(2024, 11, 1), date(2024, 11, 15))


def comment_stance_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train a stance classifier on the earlier labels, save it, and apply it to all comments.

    The model captures slang that the lexicon misses. Later labels are held out with the role ``test``.
    """
    workspace = Workspace(spark, folder, "stance-model")
    tables = workspace.tables
    comments = with_train_test_split(tables.comments, tables.labels, TRAIN_BEFORE)
    StanceModel.fit(comments.filter(col("role") == "train"), tables.lexicon).save(
        workspace.path("model")
    )
    return StanceModel.load(spark, workspace.path("model")).predict(
        comments, tables.lexicon, "role"
    )


def next_day_direction_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each tracked stock rises, based on prior sentiment and returns.

    Only days after the training period are returned, each with its actual outcome.
    """
    return forecast_direction(sentiment_before_trading_day(spark, folder), TRAIN_BEFORE)


def ticker_risk_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster all tickers into three segments, from low to high risk.

    The segments come from k-means on volatility and mean price move, so no fixed thresholds are needed.
    """
    return cluster_by_risk(daily_returns(spark, folder))


def mention_volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return next-day mention volume forecasts and actuals for each tracked stock.

    Each forecast uses only earlier days. A count far above its forecast signals unusual activity.
    """
    tables = Tables(spark, folder)
    return forecast_volume(
        daily_mention_counts(tables.comments, tables.watchlist),
        tables.watchlist,
        *FORECAST_DAYS,
    )


def discussion_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three discussion themes for each stock.

    A theme is a group of words that co-occur with the same stocks. Themes capture the subject of the
    discussion, whereas sentiment captures only its polarity.
    """
    tables = Tables(spark, folder)
    return stock_themes(tables.comments, tables.watchlist)


def mention_disambiguation(spark: SparkSession, folder: str) -> DataFrame:
    """Disambiguate stock mentions and drop false positives where the term is used as an ordinary word.

    Otherwise, sentiment from unrelated comments would be attributed to companies named after common words.
    """
    tables = Tables(spark, folder)
    return drop_false_mentions(classify_mentions(tables.comments, tables.watchlist))
