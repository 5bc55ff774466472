"""Queries over posts and comments."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tapetalk.jobs.comment_upkeep import CommentStore, SentimentHistory
from tapetalk.operators import quality, replies, scoring, sentiment, talk
from tapetalk.operators.comments import (
    flatten_threads,
    drop_comment_stubs,
    select_comment_texts,
)
from tapetalk.operators.full_scoring import score_comments_fully
from tapetalk.operators.mentions import find_mentions
from tapetalk.plans.workspace import Workspace
from tapetalk.sources.replay import split_by_time
from tapetalk.sources.tables import Tables

LOAD_CUTS = (date(2024, 10, 15), date(2024, 11, 1))


def sentiment_inputs(tables: Tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the inputs for mention scoring: comments, watchlist and lexicon."""
    return tables.comments, tables.watchlist, tables.lexicon


def thread_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each post's latest reply tree to one row per comment.

    Failed fetches do not supersede earlier ones. Stubs are dropped, but their replies are kept.
    """
    nodes = flatten_threads(Tables(spark, folder).threads)
    return nodes.select(
        "post_id", "comment_id", "parent_id", "depth", "created_utc", "body"
    )


def comment_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Count each comment's mentions of tracked stocks by ticker and by company name.

    Tickers are case-sensitive and company names are case-insensitive. Both match whole words only.
    """
    tables = Tables(spark, folder)
    return find_mentions(
        drop_comment_stubs(tables.comments), tables.watchlist, "comment_date"
    ).select(
        "comment_id",
        "stock",
        "comment_date",
        "symbol_count",
        "name_count",
        "mention_count",
    )


def comment_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each comment's sentiment score, from -1 to 1, and its number of lexicon matches.

    Word valences are adjusted for capitalisation, degree modifiers, negation, contrastive "but" and punctuation.
    """
    tables = Tables(spark, folder)
    texts = select_comment_texts(drop_comment_stubs(tables.comments))
    scored = scoring.with_score(scoring.score_comments(texts, tables.lexicon))
    return scored.select("comment_id", "score", "hit_count")


def comment_scores_full_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Score each comment with the full published rule set, including emoji and idioms.

    ``positive``, ``neutral`` and ``negative`` are the proportions of the text with each polarity.
    """
    tables = Tables(spark, folder)
    scored = score_comments_fully(
        select_comment_texts(drop_comment_stubs(tables.comments)), tables.lexicon
    )
    return scoring.with_score(scored).select(
        "comment_id", "score", "positive", "neutral", "negative"
    )


def daily_sentiment_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily sentiment for every tracked stock across all forums and dates.

    The producer covers thirty days of one forum; this computes the same metric over all ingested data.
    """
    return sentiment.daily_sentiment(*sentiment_inputs(Tables(spark, folder)))


def daily_sentiment_full_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily sentiment history using the full published rule set.

    Compare with ``daily_sentiment_history`` to measure the effect of emoji, emoticons and idioms.
    """
    return sentiment.daily_sentiment(
        *sentiment_inputs(Tables(spark, folder)), scorer=score_comments_fully
    )


def score_label_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Build a confusion matrix of lexicon scores against human labels.

    Scores of 0.05 or more are bullish, and scores of -0.05 or less are bearish. The result indicates
    how reliable the daily series is.
    """
    tables = Tables(spark, folder)
    return sentiment.label_agreement(tables.comments, tables.labels, tables.lexicon)


def crawl_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate, placeholder, empty, orphaned and late-arriving comments per fetch date.

    A comment is orphaned if its post or parent was never ingested. A spike in any count suggests a crawler issue.
    """
    tables = Tables(spark, folder)
    return quality.crawl_quality(tables.comments, tables.posts)


def comment_edit_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Load comments into the store, merge in edits and deletions, and return the stored rows.

    Only the latest change per comment applies, so an edit after a deletion restores the comment.
    """
    workspace = Workspace(spark, folder, "comment-store")
    store = CommentStore(spark, workspace.path("comments"))
    store.add(workspace.tables.comments)
    store.merge_edits(workspace.tables.edits)
    return store.read()


def sentiment_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build daily sentiment from an initial load of comments and edits, then apply two incremental refreshes.

    Each refresh scores only the texts in its batch. The result matches a full rebuild from the current comments.
    """
    workspace = Workspace(spark, folder, "sentiment-refresh")
    tables = workspace.tables
    history = SentimentHistory(
        spark, workspace.path("sentiment"), tables.watchlist, tables.lexicon
    )
    batches = zip(
        *(
            split_by_time(df, "fetched_at", LOAD_CUTS)
            for df in (tables.comments, tables.edits)
        )
    )
    for batch_id, (comments, edits) in enumerate(batches):
        history.refresh(comments, edits, batch_id)
    return history.read()


def top_mentioned_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most discussed stocks per day.

    ``talk_share`` is a stock's comment count divided by that day's total across all stocks.
    """
    tables = Tables(spark, folder)
    return talk.top_mentioned_stocks(
        talk.daily_mention_counts(tables.comments, tables.watchlist)
    )


def mention_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect days when a stock's comment volume spikes relative to the previous two weeks.

    A spike requires at least five comments and at least three times the daily mean of those weeks.
    """
    tables = Tables(spark, folder)
    return talk.detect_spikes(
        talk.daily_mention_counts(tables.comments, tables.watchlist)
    )


def rolling_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each stock's rolling seven-day sentiment alongside the previous week's value.

    A single day often has too few comments to be reliable. Mentions are pooled across the window, so
    low-volume days carry less weight.
    """
    return sentiment.rolling_sentiment(
        sentiment.daily_totals(*sentiment_inputs(Tables(spark, folder)))
    )


def sentiment_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sentiment and volume over a cube of forum, stock and month.

    Rolled-up dimensions are labelled ``ALL``. ``total_level`` is the grouping ID bitmask: 4 for forum,
    2 for stock and 1 for month.
    """
    tables = Tables(spark, folder)
    return sentiment.sentiment_cube(
        sentiment.dated_mentions(*sentiment_inputs(tables), "post_id"), tables.posts
    )


def sentiment_weightings(spark: SparkSession, folder: str) -> DataFrame:
    """Compare daily sentiment under four weightings to reveal when a few commenters dominate it.

    The schemes give equal weight to each mention, comment, vote or author, respectively.
    """
    mentions = sentiment.dated_mentions(
        *sentiment_inputs(Tables(spark, folder)), "author_id", "upvotes"
    )
    return sentiment.compare_weightings(mentions)


def sentiment_driver_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five positive and top five negative lexicon words for each stock.

    A word's weight is its frequency times its valence. The results help explain scores and identify
    words that the lexicon scores incorrectly.
    """
    return sentiment.top_sentiment_words(*sentiment_inputs(Tables(spark, folder)))


def post_discussion_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each post's comment count, author count, mean sentiment and most mentioned stock.

    Forum and votes come from the post's latest snapshot. Posts without comments are included.
    """
    tables = Tables(spark, folder)
    return sentiment.post_summaries(tables.posts, *sentiment_inputs(tables))


def stock_co_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of stocks mentioned in the same comment, with their association metrics.

    A ``lift`` above 1 means that two stocks co-occur more often than expected if they were independent.
    """
    tables = Tables(spark, folder)
    return talk.co_mentions(tables.comments, tables.watchlist)


def untracked_cashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Find cashtags (``$SYMBOL``) that appear in comments but not on the watchlist.

    These are watchlist candidates. Post and author counts distinguish broad interest from promotion
    by a single author.
    """
    tables = Tables(spark, folder)
    return talk.untracked_cashtags(tables.comments, tables.watchlist)


def lexicon_expansion(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the polarity of out-of-lexicon words from labelled comments.

    Forum slang changes faster than the lexicon. A positive ``leaning`` is bullish.
    """
    tables = Tables(spark, folder)
    return talk.estimate_term_polarity(tables.comments, tables.labels, tables.lexicon)


def reply_tree_depths(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each comment's root ancestor and depth.

    Threads are reconstructed from flat crawl data. ``is_orphaned`` flags trees whose root replies to a
    comment that was never ingested.
    """
    return replies.compute_roots_and_depths(Tables(spark, folder).comments)


def reply_subtree_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the sentiment of each comment that has replies with the mean of its descendants.

    A large difference indicates that the replies disagree with the comment.
    """
    tables = Tables(spark, folder)
    return replies.subtree_sentiment(tables.comments, tables.lexicon)


def author_influence_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank authors by the replies they receive from other influential authors.

    ``influence`` is PageRank over the author reply graph and sums to 1.
    """
    return replies.author_influence(Tables(spark, folder).comments)


def approx_distinct_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Store daily author sketches per stock and merge them into monthly and overall distinct count estimates.

    Daily distinct counts are not additive, but sketches can be merged without rescanning the comments.
    """
    workspace = Workspace(spark, folder, "author-sketches")
    sketches = talk.author_sketches(
        workspace.tables.comments, workspace.tables.watchlist
    )
    sketches.write.parquet(workspace.path("daily"))
    return talk.estimate_authors(
        spark.read.schema(sketches.schema).parquet(workspace.path("daily"))
    )


def approx_sentiment_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate sentiment quantiles for each stock.

    A mean near zero can reflect neutral or polarised opinion. The tail quantiles distinguish the two.
    """
    tables = Tables(spark, folder)
    mentions = scoring.scored_mentions(
        drop_comment_stubs(tables.comments), tables.watchlist, tables.lexicon
    )
    return sentiment.sentiment_quantiles(mentions)


def approx_frequent_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent out-of-lexicon words per month.

    All words with a frequency of at least 0.2% are reported, and none below 0.1%. New ones are worth reviewing.
    """
    tables = Tables(spark, folder)
    return talk.frequent_terms(tables.comments, tables.lexicon)
