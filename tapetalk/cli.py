"""Command-line interface. Run with ``python -m tapetalk <command>`` or through ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import textwrap
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tapetalk.jobs import consumers, ingest, live, producers, quote_upkeep
from tapetalk.jobs.comment_upkeep import CommentStore, SentimentHistory
from tapetalk.operators import quality
from tapetalk.operators.bars import frames_to_bars
from tapetalk.operators.full_scoring import score_comments_fully
from tapetalk.operators.scoring import score_comments
from tapetalk.plans.catalog import all_queries
from tapetalk.schemas import MESSAGES
from tapetalk.session import build_session
from tapetalk.sources.lexicon import load_lexicon
from tapetalk.sources.tables import Tables
from tapetalk.sources.topics import FOLDER_PARTITIONS, Topic, open_topic
from tapetalk.sources.watchlist import load_watchlist
from tapetalk.stores import layouts
from tapetalk.stores.relational import Database
from tapetalk.stores.versioned import find_unused_folders

Arguments = argparse.Namespace


def _year_and_month(text: str) -> tuple[int, int]:
    first_day = datetime.strptime(text, "%Y-%m")
    return first_day.year, first_day.month


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _view_setting(text: str) -> tuple[str, object]:
    name, value = _setting(text)
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


_VIEW_INPUTS = "; ".join(
    f"{name}: {' '.join(inputs)}" for name, (_, inputs) in live.VIEWS.items()
)

_OPTIONS: dict[str, dict] = {
    "tables": {"required": True, "help": "folder of the landed tables"},
    "watchlist": {
        "help": "JSON file from ticker to company; default: the watchlist table"
    },
    "lexicon": {
        "help": "tab-separated file of words and valences; default: the lexicon table"
    },
    "full-rules": {
        "action": "store_const",
        "dest": "scorer",
        "const": score_comments_fully,
        "default": score_comments,
        "help": "also score emoji, emoticons, idioms and special negations",
    },
    "frames": {
        "action": "store_true",
        "help": "read frames with one column per ticker, not single bars",
    },
    "topic": {"required": True, "help": "kafka://host:port/name, or a message folder"},
    "kafka-option": {
        "action": "append",
        "default": [],
        "type": _setting,
        "metavar": "NAME=VALUE",
    },
    "month": {
        "type": _year_and_month,
        "metavar": "YYYY-MM",
        "help": "default: all months",
    },
    "months": {
        "required": True,
        "nargs": "+",
        "type": _year_and_month,
        "metavar": "YYYY-MM",
    },
    "keep-nan": {"action": "store_true", "help": "publish missing closes as NaN"},
    "forum": {"default": "stocks"},
    "as-of": {
        "type": datetime.fromisoformat,
        "help": "UTC time of the run; default: now",
    },
    "runs": {
        "required": True,
        "nargs": "+",
        "type": datetime.fromisoformat,
        "help": "UTC times",
    },
    "days": {"type": int, "default": 30, "help": "age limit of posts"},
    "threads": {
        "action": "store_true",
        "help": "read nested reply trees, not flat comments",
    },
    "checkpoint": {
        "required": True,
        "help": "folder that keeps this consumer's progress",
    },
    "lake": {"help": "Parquet dataset to append to"},
    "jdbc-url": {"help": "database to append to"},
    "jdbc-class": {"help": "JDBC class to load, if the URL alone does not find it"},
    "table": {"help": "name of the relational table"},
    "rejects": {"help": "folder for the quotes that the table refuses"},
    "from-end": {
        "action": "store_true",
        "help": "skip what the topic held at first subscription",
    },
    "follow": {"action": "store_true", "help": "keep running after catching up"},
    "dataset": {"required": True, "help": "Parquet dataset of quotes"},
    "target": {"required": True, "help": "new folder to write to"},
    "store": {"required": True, "help": "folder of the stored result, made if absent"},
    "load": {
        "required": True,
        "type": int,
        "help": "number of this load, higher than those before",
    },
    "view": {"required": True, "choices": live.VIEWS},
    "inputs": {
        "required": True,
        "nargs": "+",
        "metavar": "ADDRESS",
        "help": _VIEW_INPUTS,
    },
    "view-option": {
        "action": "append",
        "default": [],
        "type": _view_setting,
        "metavar": "NAME=VALUE",
        "help": "setting of the view, such as max_disorder='6 hours' or move=0.1",
    },
    "source": {"required": True, "help": "file or folder to read"},
    "bars": {
        "required": True,
        "help": "table of price bars to append to, made if absent",
    },
    "ticker": {
        "help": "ticker of frames with plain fields; default: that of their folder ticker=<name>"
    },
    "partitions": {
        "type": int,
        "default": FOLDER_PARTITIONS,
        "help": "partitions of a message folder",
    },
    "name": {"required": True, "help": "query to run; see the list command"},
    "output": {
        "help": "new Parquet folder for the result; default: print its first rows"
    },
}
_STORES = ("checkpoint", "lake", "jdbc-url", "jdbc-class", "table")
_SCORING = ("watchlist", "lexicon", "full-rules")
_TOPIC = ("topic", "kafka-option")
_WINDOW = ("forum", "as-of", "days")


def _resolve_watchlist(tables: Tables, args: Arguments) -> DataFrame:
    watchlist = (
        load_watchlist(tables.spark, args.watchlist)
        if args.watchlist
        else tables.watchlist
    )
    if watchlist.isEmpty():
        raise SystemExit("The watchlist has no entries, so there is nothing to do.")
    return watchlist


def _resolve_watchlist_and_lexicon(
    tables: Tables, args: Arguments
) -> tuple[DataFrame, DataFrame]:
    return _resolve_watchlist(tables, args), (
        load_lexicon(tables.spark, args.lexicon) if args.lexicon else tables.lexicon
    )


def _load_bars(tables: Tables, args: Arguments) -> DataFrame:
    return frames_to_bars(tables.wide_bars) if args.frames else tables.bars


def _topic_from_args(args: Arguments) -> Topic:
    return open_topic(args.topic, dict(args.kafka_option))


def _window(args: Arguments) -> producers.PostWindow:
    return producers.PostWindow(
        args.forum, args.as_of or datetime.now(timezone.utc), args.days
    )


def _database_from_args(args: Arguments) -> Database:
    if not (args.jdbc_url and args.table):
        raise SystemExit("--jdbc-url and --table go together.")
    return Database.at(args.jdbc_url, args.jdbc_class)


def _quote_stores_from_args(args: Arguments) -> consumers.QuoteStores:
    table = (
        layouts.quote_table(_database_from_args(args), args.table)
        if args.jdbc_url or args.table
        else None
    )
    return consumers.QuoteStores(args.checkpoint, args.lake, table, args.rejects)


def _sentiment_stores_from_args(args: Arguments) -> consumers.SentimentStores:
    table = (
        layouts.sentiment_table(_database_from_args(args), args.table)
        if args.jdbc_url or args.table
        else None
    )
    return consumers.SentimentStores(args.checkpoint, args.lake, table)


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=False)


def publish_quotes(spark: SparkSession, args: Arguments) -> None:
    """Publish daily quotes for the given months."""
    tables = Tables(spark, args.tables)
    bars = _load_bars(tables, args)
    watchlist = _resolve_watchlist(tables, args)
    for year, month in args.months:
        producers.publish_quotes(
            bars, watchlist, year, month, _topic_from_args(args), args.keep_nan
        )


def publish_sentiment(spark: SparkSession, args: Arguments) -> None:
    """Publish daily sentiment from a forum's recent posts."""
    tables = Tables(spark, args.tables)
    publish = (
        producers.publish_thread_sentiment
        if args.threads
        else producers.publish_sentiment
    )
    comments = tables.threads if args.threads else tables.comments
    publish(
        tables.posts,
        comments,
        *_resolve_watchlist_and_lexicon(tables, args),
        _window(args),
        _topic_from_args(args),
        args.scorer,
    )


def backfill_sentiment(spark: SparkSession, args: Arguments) -> None:
    """Backfill the sentiment topic for the given past run times."""
    tables = Tables(spark, args.tables)
    inputs = (
        tables.posts,
        tables.comments,
        *_resolve_watchlist_and_lexicon(tables, args),
    )
    producers.publish_past_sentiment_runs(
        *inputs, args.forum, args.runs, _topic_from_args(args), args.days, args.scorer
    )


def consume_quotes(spark: SparkSession, args: Arguments) -> None:
    """Append messages from the quote topic to a dataset, a table or both."""
    consumers.consume(
        spark,
        _topic_from_args(args),
        _quote_stores_from_args(args),
        args.from_end,
        args.follow,
    )


def consume_sentiment(spark: SparkSession, args: Arguments) -> None:
    """Append messages from the sentiment topic to a dataset, a table or both."""
    consumers.consume(
        spark,
        _topic_from_args(args),
        _sentiment_stores_from_args(args),
        args.from_end,
        args.follow,
    )


def price_chain(spark: SparkSession, args: Arguments) -> None:
    """Publish quotes for the given months and store them."""
    tables = Tables(spark, args.tables)
    consumers.run_price_chain(
        _load_bars(tables, args),
        _resolve_watchlist(tables, args),
        args.months,
        _topic_from_args(args),
        _quote_stores_from_args(args),
    )


def sentiment_chain(spark: SparkSession, args: Arguments) -> None:
    """Publish daily sentiment from reply trees and store it."""
    tables = Tables(spark, args.tables)
    inputs = (
        tables.posts,
        tables.threads,
        *_resolve_watchlist_and_lexicon(tables, args),
    )
    consumers.run_sentiment_chain(
        *inputs,
        _window(args),
        _topic_from_args(args),
        _sentiment_stores_from_args(args),
        args.scorer,
    )


def backfill_quotes(spark: SparkSession, args: Arguments) -> None:
    """Backfill quotes for all tickers, overwriting the recomputed month partitions."""
    quote_upkeep.backfill_quotes(
        Tables(spark, args.tables).bars, args.dataset, args.month
    )


def restate_quotes(spark: SparkSession, args: Arguments) -> None:
    """Correct backfilled quotes for late-arriving bars and report the corrections."""
    _write_or_show(
        quote_upkeep.restate_quotes(Tables(spark, args.tables).bars, args.dataset), args
    )


def compact_quotes(spark: SparkSession, args: Arguments) -> None:
    """Write a compacted, deduplicated copy of the streamed quote dataset."""
    _write_or_show(
        quote_upkeep.compact_quote_lake(spark, args.dataset, args.target), args
    )


def reconcile_quotes(spark: SparkSession, args: Arguments) -> None:
    """List records that differ between the streamed quote dataset and the quote table."""
    table = layouts.quote_table(_database_from_args(args), args.table)
    _write_or_show(
        quote_upkeep.reconcile_quote_stores(spark, args.dataset, table), args
    )


def inspect_quotes(spark: SparkSession, args: Arguments) -> None:
    """Print the columns, size and first rows of the streamed quote dataset."""
    quotes = layouts.inspect_quote_lake(spark, args.dataset)
    quotes = layouts.of_month(quotes, *args.month) if args.month else quotes
    quality.profile(quotes).show(truncate=False)
    quality.preview(quotes, ["Date", "Ticker"]).show(truncate=False)


def merge_comments(spark: SparkSession, args: Arguments) -> None:
    """Add a crawl's comments to the comment store, and apply its edits and removals."""
    tables = Tables(spark, args.tables)
    store = CommentStore(spark, args.store)
    store.add(tables.comments)
    store.merge_edits(tables.edits)
    _write_or_show(store.read(), args)


def refresh_sentiment(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update stored daily sentiment from one load of comments and edits."""
    tables = Tables(spark, args.tables)
    history = SentimentHistory(
        spark, args.store, _resolve_watchlist(tables, args), tables.lexicon
    )
    history.refresh(tables.comments, tables.edits, args.load)
    _write_or_show(history.read(), args)


def update_view(spark: SparkSession, args: Arguments) -> None:
    """Update a live view from its input streams."""
    options = dict(args.kafka_option), dict(args.view_option)
    _write_or_show(
        live.update_view(
            spark, args.view, args.store, args.inputs, args.follow, *options
        ).read(),
        args,
    )


def list_unused(spark: SparkSession, args: Arguments) -> None:
    """List the superseded directories of a store or view that can be deleted."""
    for folder in find_unused_folders(spark, args.store):
        print(folder)


def ingest_crawl(spark: SparkSession, args: Arguments) -> None:
    """Flatten a nested JSON crawl of any depth into a table of comments."""
    ingest.ingest_crawl(spark, args.source, args.target)


def ingest_frames(spark: SparkSession, args: Arguments) -> None:
    """Append downloaded single- or multi-ticker CSV frames to a table of price bars."""
    ingest.ingest_frames(spark, args.source, args.bars, args.ticker)


def republish(spark: SparkSession, args: Arguments) -> None:
    """Replay archived messages to a topic, partitioned by key and in their original send order."""
    topic = open_topic(args.topic, dict(args.kafka_option), args.partitions)
    producers.republish(
        spark.read.schema(MESSAGES)
        .option("recursiveFileLookup", True)
        .parquet(args.source),
        topic,
    )


def query(spark: SparkSession, args: Arguments) -> None:
    """Run one of the predefined queries."""
    queries = all_queries()
    if args.name not in queries:
        raise SystemExit(f"There is no query {args.name}; see the list command.")
    _write_or_show(queries[args.name](spark, args.tables), args)


_COMMANDS: dict[Callable[[SparkSession, Arguments], None], tuple[str, ...]] = {
    publish_quotes: ("tables", "frames", "watchlist", "months", "keep-nan", *_TOPIC),
    publish_sentiment: ("tables", *_SCORING, *_WINDOW, "threads", *_TOPIC),
    backfill_sentiment: ("tables", *_SCORING, "forum", "runs", "days", *_TOPIC),
    consume_quotes: (*_TOPIC, *_STORES, "rejects", "from-end", "follow"),
    consume_sentiment: (*_TOPIC, *_STORES, "from-end", "follow"),
    price_chain: (
        "tables",
        "frames",
        "watchlist",
        "months",
        *_TOPIC,
        *_STORES,
        "rejects",
    ),
    sentiment_chain: ("tables", *_SCORING, *_WINDOW, *_TOPIC, *_STORES),
    backfill_quotes: ("tables", "dataset", "month"),
    restate_quotes: ("tables", "dataset", "output"),
    compact_quotes: ("dataset", "target", "output"),
    reconcile_quotes: ("dataset", "jdbc-url", "jdbc-class", "table", "output"),
    inspect_quotes: ("dataset", "month"),
    merge_comments: ("tables", "store", "output"),
    refresh_sentiment: ("tables", "watchlist", "store", "load", "output"),
    update_view: (
        "view",
        "store",
        "inputs",
        "view-option",
        "kafka-option",
        "follow",
        "output",
    ),
    list_unused: ("store",),
    ingest_crawl: ("source", "target"),
    ingest_frames: ("source", "ticker", "bars"),
    republish: ("source", *_TOPIC, "partitions"),
    query: ("name", "tables", "output"),
}


def _format_query_list() -> str:
    return "\n\n".join(
        f"{name}\n{textwrap.indent(inspect.getdoc(query_fn), '    ')}"
        for name, query_fn in all_queries().items()
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tapetalk", description="Stock prices and forum talk on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        run=None
    )
    for handler, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(
        level=logging.WARNING, format="%(levelname)s %(name)s: %(message)s"
    )
    logging.getLogger("tapetalk").setLevel(logging.INFO)
    if args.run is None:
        print(_format_query_list())
    else:
        args.run(build_session(), args)
