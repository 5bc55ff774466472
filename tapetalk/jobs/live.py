"""Run live views over topics or streaming Parquet file sources."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tapetalk import schemas
from tapetalk.sources.topics import open_topic
from tapetalk.streaming.comments import (
    FirstHourResponse,
    LiveSentiment,
    SlidingMentions,
    ThreadBursts,
)
from tapetalk.streaming.consumers import DistinctQuotes
from tapetalk.streaming.prices import LiveQuotes, PriceAlerts
from tapetalk.streaming.upserts import (
    LatestQuotes,
    LatestSentiment,
    QuotesWithSentiment,
)
from tapetalk.streaming.views import LiveView

# Maps each view name to its class and ordered input names.
VIEWS: dict[str, tuple[type[LiveView], tuple[str, ...]]] = {
    "latest-quotes": (LatestQuotes, ("quote-topic",)),
    "distinct-quotes": (DistinctQuotes, ("quote-topic",)),
    "latest-sentiment": (LatestSentiment, ("sentiment-topic",)),
    "quotes-with-sentiment": (QuotesWithSentiment, ("quote-topic", "sentiment-topic")),
    "quotes": (LiveQuotes, ("closes",)),
    "price-alerts": (PriceAlerts, ("bars",)),
    "sentiment": (LiveSentiment, ("comments", "watchlist", "lexicon")),
    "sliding-mentions": (SlidingMentions, ("comments", "watchlist")),
    "thread-bursts": (ThreadBursts, ("comments",)),
    "first-hour": (FirstHourResponse, ("posts", "comments")),
}

_TABLE_SCHEMAS = {"watchlist": schemas.WATCHLIST, "lexicon": schemas.LEXICON}
_STREAM_SCHEMAS = {
    "bars": schemas.PRICE_BARS,
    "closes": schemas.DAILY_CLOSES,
    "posts": schemas.POSTS,
    "comments": schemas.COMMENTS,
}


def update_view(
    spark: SparkSession,
    name: str,
    path: str,
    addresses: Sequence[str],
    follow: bool = False,
    kafka_options: Mapping[str, str] | None = None,
    settings: Mapping[str, object] | None = None,
) -> LiveView:
    """Update the view at ``path``, given one address per input.

    ``settings`` are passed to the view constructor, e.g. ``max_disorder`` for distinct quotes or ``move`` for alerts.
    """
    view_cls, input_names = VIEWS[name]
    if len(addresses) != len(input_names):
        raise ValueError(
            f"The view {name} takes these inputs: {', '.join(input_names)}."
        )

    def read_input(input_name: str, address: str) -> DataFrame:
        if input_name in _TABLE_SCHEMAS:
            return spark.read.schema(_TABLE_SCHEMAS[input_name]).parquet(address)
        if input_name in _STREAM_SCHEMAS:
            return spark.readStream.schema(_STREAM_SCHEMAS[input_name]).parquet(address)
        return open_topic(address, kafka_options).subscribe(spark)

    view = view_cls(spark, path, **(settings or {}))
    view.update(*map(read_input, input_names, addresses), follow=follow)
    return view
