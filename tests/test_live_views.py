"""Test live views with out-of-order data, redelivery and crash recovery. All input is synthetic."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from tapetalk.jobs.live import update_view
from tapetalk.operators.sentiment import daily_sentiment
from tapetalk.schemas import COMMENTS, MESSAGES, POSTS, PRICE_BARS
from tapetalk.streaming.comments import (
    FirstHourResponse,
    LiveSentiment,
    SlidingMentions,
    ThreadBursts,
)
from tapetalk.streaming.prices import LiveQuotes, PriceAlerts
from tapetalk.streaming.runner import LARGE_STATE_SETTINGS
from tapetalk.streaming.upserts import (
    LatestQuotes,
    LatestSentiment,
    QuotesWithSentiment,
)
from tests.builders import (
    NOON,
    Feed,
    bar,
    make_comment,
    delete_last_commit,
    frame,
    make_message,
    make_post,
    quote,
    sentiment,
)
from tests.compare import assert_rows, collect_rows
from tests.sessions import session_with


def after_noon(**offset):
    return NOON + timedelta(**offset)


def get_state_row_counts(queries) -> list[int]:
    return [
        operator.numRowsTotal for operator in queries[0].lastProgress.stateOperators
    ]


@pytest.fixture
def feed(spark, tmp_path):
    return lambda schema, name="input": Feed(spark, tmp_path / name, schema)


@pytest.fixture
def path(tmp_path) -> str:
    return f"{tmp_path}/view"


def test_live_quotes_persist_last_close_and_drop_stale_rows(spark, feed, path):
    closes = feed("ticker string, trade_date date, close_price double")
    LiveQuotes(spark, path).update(
        closes.land(("A", date(2024, 10, 3), 1.004), ("A", date(2024, 10, 2), 2.0))
    )
    stale_rows = [("A", date(2024, 10, 3), 9.0), ("A", date(2024, 10, 1), 9.0)]
    new_rows = [("A", date(2024, 10, 4), 1.006)] * 2 + [("A", date(2025, 10, 1), 5.0)]
    view = LiveQuotes(spark, path)
    view.update(closes.land(*stale_rows, *new_rows))
    quotes_df = view.read().select("current_price", "change_percent")
    assert_rows(quotes_df, [(2.0, 0.0), (1.0, -49.8), (1.01, 0.2), (5.0, 0.0)])


def test_alerts_recover_anchors_after_crash(spark, feed, path):
    bars = feed(PRICE_BARS)
    view = PriceAlerts(spark, path)
    first_batch = [
        bar(1, "A", "2024-10-01", 100.0),
        bar(2, "A", "2024-10-02", 106.0),
        bar(3, "A", "2024-10-03", 103.0),
    ]
    view.update(bars.land(*first_batch))
    delete_last_commit(view.checkpoint)
    PriceAlerts(spark, path).update(
        bars.land(*first_batch, bar(4, "A", "2024-11-01", 100.0))
    )
    assert_rows(
        view.read().select("seq", "direction", "anchor_price"),
        [(2, "up", 100.0), (4, "down", 106.0)],
    )


def test_live_sentiment_includes_late_comments_and_ignores_duplicates(
    spark, feed, path, watchlist, lexicon
):
    comments = feed(COMMENTS)
    view = LiveSentiment(spark, path)
    view.update(
        comments.land(
            make_comment(1, "AAPL good"), make_comment(2, "TSLA", after_noon(days=90))
        ),
        watchlist,
        lexicon,
    )
    assert_rows(
        view.read().drop("comment_date"), [("AAPL", 0.4588, 1, 1), ("TSLA", 0.0, 1, 1)]
    )

    delete_last_commit(view.checkpoint)
    view.update(
        comments.land(make_comment(1, "AAPL good"), make_comment(3, "apple terrible")),
        watchlist,
        lexicon,
    )
    assert_rows(
        view.read().drop("comment_date"), [("AAPL", 0.0, 2, 2), ("TSLA", 0.0, 1, 1)]
    )


def test_sliding_windows_allow_one_day_lateness_then_evict_state(
    spark, feed, path, watchlist
):
    comments = feed(COMMENTS)
    view = SlidingMentions(spark, path)
    view.update(
        comments.land(
            make_comment(1, "AAPL apple"), make_comment(2, "TSLA", after_noon(days=1))
        ),
        watchlist,
    )
    at_cutoff = make_comment(3, "AAPL", fetched_at=after_noon(days=1))
    past_cutoff = make_comment(4, "AAPL", fetched_at=after_noon(days=1, seconds=1))
    queries = view.update(
        comments.land(
            at_cutoff, past_cutoff, make_comment(5, "TSLA", after_noon(days=9))
        ),
        watchlist,
    )

    windows_df = view.read().filter("stock = 'AAPL'")
    assert_rows(
        windows_df, [("AAPL", after_noon(minutes=-15 * n), 2, 3) for n in range(4)]
    )
    assert get_state_row_counts(queries) == [1]


@pytest.mark.parametrize(
    "state_store", [{}, LARGE_STATE_SETTINGS], ids=["in memory", "on disk"]
)
def test_out_of_order_comment_merges_two_bursts(spark, tmp_path, path, state_store):
    session = session_with(spark, state_store)
    comments = Feed(session, tmp_path / "input", COMMENTS)
    view = ThreadBursts(session, path)
    view.update(
        comments.land(make_comment(1), make_comment(2, written=after_noon(hours=1)))
    )
    assert view.read().count() == 2

    late_comment = make_comment(
        3, written=after_noon(minutes=30), fetched_at=after_noon(hours=2)
    )
    after_gap = after_noon(minutes=90, seconds=1)
    next_week = after_noon(days=7)
    queries = view.update(
        comments.land(
            late_comment,
            late_comment,
            make_comment(4, "", after_gap),
            make_comment(5, "", next_week),
        )
    )

    closed_bursts = [(1, NOON, after_noon(hours=1), 3), (1, after_gap, after_gap, 1)]
    assert_rows(view.closed(), closed_bursts)
    assert_rows(view.read(), [*closed_bursts, (1, next_week, next_week, 1)])
    assert get_state_row_counts(queries) == [1, 1]


def test_first_hour_response_counts_comments_arriving_before_post(spark, feed, path):
    posts = feed(POSTS, "posts")
    comments = feed(COMMENTS)
    view = FirstHourResponse(spark, path, salts=2)
    replies = [
        make_comment(n, written=after_noon(seconds=s))
        for n, s in enumerate((-1, 40, 3599, 3600))
    ]
    view.update(posts.land(make_post(2)), comments.land(*replies, *replies))
    post_snapshots = [
        make_post(1, fetched_at=after_noon(hours=hours)) for hours in (5, 6)
    ]
    next_week = after_noon(days=7)
    queries = view.update(
        posts.land(*post_snapshots, make_post(3, next_week)),
        comments.land(make_comment(9, "", next_week)),
    )

    assert_rows(
        view.read(), [(1, NOON, 2, 40), (2, NOON, 0, None), (3, next_week, 0, None)]
    )
    assert get_state_row_counts(queries) == [3, 1, 1]


@pytest.mark.parametrize(
    ("settings", "kept", "set_aside"),
    [({}, 1, [(1,)]), ({"max_disorder": "2 hours"}, 2, [])],
)
def test_late_quote_is_accepted_or_routed_to_late_table(
    spark, feed, path, settings, kept, set_aside
):
    topic = feed(MESSAGES)
    for offset, sent_at in enumerate((NOON, after_noon(hours=-2))):
        topic.land(make_message(offset, quote(), sent_at))
        view = update_view(
            spark, "distinct-quotes", path, [str(topic.folder)], settings=settings
        )
        delete_last_commit(view.checkpoint)
    assert view.read().count() == kept
    assert_rows(view.late.read().select("msg_offset"), set_aside)


def test_counts_comments_at_and_before_unix_epoch(spark, feed, path, watchlist):
    posts = feed(POSTS, "posts")
    comments = feed(COMMENTS)
    times = [datetime(1969, 12, 31, 22), datetime(1970, 1, 1)]
    sliding = SlidingMentions(spark, f"{path}/a")
    bursts = ThreadBursts(spark, f"{path}/b")
    first_hour = FirstHourResponse(spark, f"{path}/c", salts=1)
    for record_id, time in enumerate(times):
        sliding.update(
            comments.land(make_comment(record_id, "AAPL", time, post_id=record_id)),
            watchlist,
        )
        bursts.update(comments.stream)
        first_hour.update(posts.land(make_post(record_id, time)), comments.stream)

    assert_rows(
        sliding.read(),
        [
            ("AAPL", time - timedelta(minutes=15 * n), 1, 1)
            for time in times
            for n in range(4)
        ],
    )
    assert_rows(
        bursts.read(), [(post_id, time, time, 1) for post_id, time in enumerate(times)]
    )
    assert_rows(
        first_hour.read(), [(post_id, time, 1, 0) for post_id, time in enumerate(times)]
    )


def test_streams_match_mentions_against_large_watchlist(spark, feed, path, lexicon):
    entries_df = spark.range(50_000).selectExpr(
        "'T' || id", "'The ' || id || ' Co'", "id"
    )
    watchlist_df = entries_df.toDF("ticker", "company", "list_pos")
    rows = [
        make_comment(1, "T7 and the 49999 co look good"),
        make_comment(2, "the 7 CO, not T50000"),
        make_comment(3, "the t7"),
    ]
    stream = feed(COMMENTS).land(*rows)
    daily = LiveSentiment(spark, f"{path}/a")
    sliding = SlidingMentions(spark, f"{path}/b")
    daily.update(stream, watchlist_df, lexicon)
    sliding.update(stream, watchlist_df)
    assert_rows(
        daily.read(),
        collect_rows(
            daily_sentiment(frame(spark, COMMENTS, rows), watchlist_df, lexicon)
        ),
    )
    assert_rows(
        sliding.read().drop("window_start"), [("T7", 2, 2), ("T49999", 1, 1)] * 4
    )


def test_stale_or_invalid_quote_does_not_overwrite_latest(spark, feed, path):
    topic = feed(MESSAGES)
    view = LatestQuotes(spark, path)
    view.update(
        topic.land(make_message(1, quote(price=1.0)), make_message(2, quote(price=2.0)))
    )
    delete_last_commit(view.checkpoint)
    stale = make_message(3, quote(price=3.0), after_noon(days=-1))
    invalid = make_message(4, quote(price=None), after_noon(days=1))
    view.update(topic.land(stale, invalid))
    assert_rows(
        view.read().select("current_price", "sent_at", "message_count"),
        [(2.0, NOON, 3)],
    )
    assert_rows(view.rejects().select("msg_offset", "reason"), [(4, "bad_price")])


def test_sentiment_upsert_overwrites_instead_of_accumulating(spark, feed, path):
    topic = feed(MESSAGES)
    view = LatestSentiment(spark, path)
    view.update(topic.land(make_message(1, sentiment(mean=0.5))))
    view.update(
        topic.land(
            make_message(2, sentiment(mean=-1.0)), make_message(3, sentiment(mean=1.5))
        )
    )
    assert_rows(view.read().select("average_sentiment", "comment_count"), [(-1.0, 2)])
    assert_rows(view.rejects().select("msg_offset", "reason"), [(3, "bad_sentiment")])


def test_joined_view_waits_for_both_topics_and_applies_updates(spark, feed, path):
    quote_topic = feed(MESSAGES, "quotes")
    sentiment_topic = feed(MESSAGES, "talk")
    view = QuotesWithSentiment(spark, path)
    view.update(
        quote_topic.land(make_message(0, quote(price=1.0))), sentiment_topic.stream
    )
    assert view.read().isEmpty()
    view.update(
        quote_topic.stream,
        sentiment_topic.land(make_message(0, sentiment(), after_noon(days=400))),
    )
    view.update(
        quote_topic.land(make_message(1, quote(price=2.0), after_noon(days=1))),
        sentiment_topic.stream,
    )
    assert_rows(
        view.read().select("current_price", "average_sentiment", "updated_at"),
        [(2.0, 0.25, after_noon(days=400))],
    )
