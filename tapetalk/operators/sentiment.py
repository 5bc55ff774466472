"""Per-stock sentiment aggregations over the output of :func:`tapetalk.operators.scoring.scored_mentions`.

Any DataFrame with ``stock``, ``mention_count`` and ``score_units`` is accepted, so scores may also
come from another scorer. Means are kept as exact totals until the last step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    greatest,
    grouping,
    grouping_id,
    inline,
    isnotnull,
    lit,
    min_by,
    percentile_approx,
    posexplode_outer,
    sequence,
    struct,
    when,
)

from tapetalk.functions.numbers import mean_score
from tapetalk.functions.text import lower_tokens
from tapetalk.functions.times import month_text
from tapetalk.operators.comments import (
    drop_undated,
    join_labels,
    latest_listings,
    is_first_part,
    drop_comment_stubs,
    aggregate_comment_parts,
    select_comment_texts,
)
from tapetalk.operators.joins import join_dictionary
from tapetalk.operators.mentions import MentionMatcher, find_mentions, mentioned_stocks
from tapetalk.operators.ordered import top_n_per_group
from tapetalk.operators.scoring import (
    POLARITY_THRESHOLD_UNITS,
    Scorer,
    lexicon_entries,
    score_comments,
    scored_mentions,
)
from tapetalk.stores.scratch import checkpointed

DAY_KEY = ["stock", "comment_date"]
TOTAL_COLUMNS = ["weighted_units", "comment_count", "mention_count"]
DAILY_TOTALS_SCHEMA = "stock string, comment_date date, weighted_units bigint, comment_count bigint, mention_count bigint"
SENTIMENT_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def dated_mentions(
    comments: DataFrame,
    watchlist: DataFrame,
    lexicon: DataFrame,
    *extra_cols: str,
    scorer: Scorer = score_comments,
) -> DataFrame:
    """Return scored mentions for all non-stub comments that have a ``comment_date``."""
    return scored_mentions(
        drop_undated(drop_comment_stubs(comments)),
        watchlist,
        lexicon,
        "comment_date",
        *extra_cols,
        scorer=scorer,
    )


def mention_totals(mentions: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute additive totals per key. Scores are weighted by mention count; each comment counts once."""
    return mentions.groupBy(*keys).agg(
        F.sum(col("score_units") * col("mention_count")).alias("weighted_units"),
        count("*").alias("comment_count"),
        F.sum("mention_count").alias("mention_count"),
    )


def merge_totals(totals: DataFrame, *keys: Column | str) -> DataFrame:
    """Re-aggregate the output of :func:`mention_totals` at the same or a coarser grain."""
    return totals.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in TOTAL_COLUMNS)
    )


def with_average(totals: DataFrame) -> DataFrame:
    """Replace ``weighted_units`` with the mention-weighted ``average_sentiment``."""
    average = mean_score("weighted_units", "mention_count")
    return totals.withColumn("weighted_units", average).withColumnRenamed(
        "weighted_units", "average_sentiment"
    )


def daily_totals(
    comments: DataFrame, watchlist: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Compute totals for each stock and day with a mention."""
    return mention_totals(dated_mentions(comments, watchlist, lexicon), *DAY_KEY)


def daily_sentiment(
    comments: DataFrame,
    watchlist: DataFrame,
    lexicon: DataFrame,
    scorer: Scorer = score_comments,
) -> DataFrame:
    """Compute mean sentiment, comment count and mention count for each stock and day with a mention."""
    return with_average(
        mention_totals(
            dated_mentions(comments, watchlist, lexicon, scorer=scorer), *DAY_KEY
        )
    )


def rolling_sentiment(totals: DataFrame) -> DataFrame:
    """Compute trailing 7-day sentiment, alongside that of the preceding 7-day window.

    ``totals`` are daily totals. Windows end no later than the latest date in the input.
    """
    totals = checkpointed(totals)
    max_date = totals.agg(F.max("comment_date")).scalar()
    in_current_window = col("age") < 7

    def window_sum(name: str, in_window: Column) -> Column:
        return F.sum(when(in_window, col(name)))

    def window_mean(in_window: Column) -> Column:
        return mean_score(
            window_sum("weighted_units", in_window),
            window_sum("mention_count", in_window),
        )

    return (
        totals.withColumn("age", explode(sequence(lit(0), lit(13))))
        .withColumn("window_end", date_add("comment_date", "age"))
        .filter(col("window_end") <= max_date)
        .groupBy("stock", "window_end")
        .agg(
            window_sum("comment_count", in_current_window).alias("comment_count"),
            window_mean(in_current_window).alias("sentiment_7d"),
            window_mean(~in_current_window).alias("previous_7d"),
        )
        .filter(col("comment_count").isNotNull())
    )


def sentiment_cube(mentions: DataFrame, posts: DataFrame) -> DataFrame:
    """Aggregate by every combination of forum, stock and month, labelling rolled-up dimensions ``ALL``.

    ``mentions`` must have ``post_id`` and ``comment_date``. In totals across stocks, a comment that
    mentions several is counted once.
    """
    sum_cols = [*TOTAL_COLUMNS, "first_stocks"]
    by_post = mentions.groupBy(
        "post_id", "stock", month_text("comment_date").alias("month_text")
    ).agg(
        F.sum(col("score_units") * col("mention_count")).alias("weighted_units"),
        count("*").alias("comment_count"),
        F.sum("mention_count").alias("mention_count"),
        count_if("is_first_stock").alias("first_stocks"),
    )
    dimensions = ["forum", "stock", "month_text"]
    base_totals = (
        by_post.join(latest_listings(posts, "forum"), "post_id")
        .groupBy(*dimensions)
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
    )
    comment_count = when(grouping("stock") == 1, F.sum("first_stocks")).otherwise(
        F.sum("comment_count")
    )
    cube = base_totals.cube(*dimensions).agg(
        grouping_id().cast("int").alias("total_level"),
        comment_count.alias("comment_count"),
        F.sum("mention_count").alias("mention_count"),
        mean_score(F.sum("weighted_units"), F.sum("mention_count")).alias(
            "average_sentiment"
        ),
    )
    return cube.fillna("ALL", dimensions).select(
        "total_level",
        *dimensions,
        "comment_count",
        "mention_count",
        "average_sentiment",
    )


def compare_weightings(mentions: DataFrame) -> DataFrame:
    """Compute daily sentiment weighted by mention, comment, votes and author.

    ``mentions`` must have ``comment_date``, ``author_id`` and ``upvotes``. A comment's vote weight
    is ``upvotes + 1``, with a minimum of 1.
    """
    units = col("score_units")
    vote_weight = (greatest(col("upvotes"), lit(0)).cast("bigint") + 1).cast(
        "decimal(10, 0)"
    )
    by_author = mentions.groupBy(*DAY_KEY, "author_id").agg(
        F.sum(units * col("mention_count")).alias("mention_units"),
        F.sum("mention_count").alias("mentions"),
        F.sum(units).alias("comment_units"),
        count("*").alias("comments"),
        F.sum(units.cast("decimal(5, 0)") * vote_weight).alias("vote_units"),
        F.sum(vote_weight).alias("votes"),
    )
    author_mean = when(
        col("author_id").isNotNull(), mean_score("comment_units", "comments")
    )

    def snap_to_zero(mean: Column) -> Column:
        return when(F.abs(mean) <= 1e-12, 0.0).otherwise(mean)

    def weighted_mean(total_col: str, weight_col: str) -> Column:
        return snap_to_zero(mean_score(F.sum(total_col), F.sum(weight_col)))

    return by_author.groupBy(*DAY_KEY).agg(
        weighted_mean("mention_units", "mentions").alias("by_mention"),
        weighted_mean("comment_units", "comments").alias("by_comment"),
        weighted_mean("vote_units", "votes").alias("by_votes"),
        snap_to_zero(avg(author_mean)).alias("by_author"),
        count("author_id").alias("author_count"),
    )


def sentiment_quantiles(mentions: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate comment score quantiles per stock, with a relative rank error of at most 1/``accuracy``."""
    estimates = percentile_approx(
        "score_units", list(SENTIMENT_QUANTILES.values()), accuracy
    )
    return (
        mentions.groupBy("stock")
        .agg(count("*").alias("comment_count"), estimates.alias("estimates"))
        .select(
            "stock",
            "comment_count",
            *(
                mean_score(col("estimates")[i]).alias(name)
                for i, name in enumerate(SENTIMENT_QUANTILES)
            ),
        )
    )


def top_sentiment_words(
    comments: DataFrame, watchlist: DataFrame, lexicon: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the top positive and negative lexicon words in each stock's comments, by total valence."""
    words = lexicon_entries(lexicon, "word").select("token", "valence")
    matcher = MentionMatcher(watchlist)
    candidates = matcher.screen(select_comment_texts(drop_comment_stubs(comments)))
    all_tokens = candidates.select(
        "*", posexplode_outer(lower_tokens("body")).alias("_place", "token")
    )
    hits = join_dictionary(all_tokens, words, "token", "left").filter(
        isnotnull("valence") | is_first_part("_place")
    )
    occurrence = when(isnotnull("valence"), struct("_place", "token", "valence"))
    matched = matcher.resolve(
        aggregate_comment_parts(
            hits, ["comment_id", "candidates"], collect_set(occurrence).alias("uses")
        )
    )
    occurrences = matched.select(mentioned_stocks().alias("stocks"), inline("uses"))
    weight = col("weight")
    word_weights = (
        occurrences.select(explode("stocks").alias("stock"), "token", "valence")
        .groupBy("stock", "token", "valence")
        .agg(count("*").alias("use_count"))
        .withColumn("weight", F.round(col("use_count") * col("valence"), 6))
        .filter(weight != 0)
        .withColumn("side", when(weight > 0, "positive").otherwise("negative"))
    )
    order_by = [F.abs(weight).desc(), "token"]
    return top_n_per_group(
        word_weights, ["stock", "side"], order_by, top_n, "word_rank"
    ).select("stock", "side", "word_rank", "token", "use_count", "weight")


def post_summaries(
    posts: DataFrame, comments: DataFrame, watchlist: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Compute each listed post's comment count, author count, mean score and most mentioned stock."""
    comments = drop_comment_stubs(comments)
    scored = score_comments(
        select_comment_texts(comments, "post_id", "author_id"), lexicon
    )
    comment_stats = scored.groupBy("post_id").agg(
        count("*").alias("comment_count"),
        count_distinct("author_id").alias("author_count"),
        mean_score(F.sum("score_units"), count("*")).alias("mean_score"),
    )
    top_stocks = (
        find_mentions(comments, watchlist, "post_id")
        .groupBy("post_id", "stock")
        .count()
        .groupBy("post_id")
        .agg(min_by("stock", struct(-col("count"), "stock")).alias("top_stock"))
    )
    return (
        latest_listings(posts, "forum", "upvotes")
        .join(comment_stats, "post_id", "left")
        .join(top_stocks, "post_id", "left")
        .fillna(0, ["comment_count", "author_count"])
    )


def label_agreement(
    comments: DataFrame, labels: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Build a confusion matrix of labelled stance against the stance predicted by the lexicon score."""
    texts = join_labels(select_comment_texts(drop_comment_stubs(comments)), labels)
    units = col("score_units")
    predicted_stance = (
        when(units >= POLARITY_THRESHOLD_UNITS, "bullish")
        .when(units <= -POLARITY_THRESHOLD_UNITS, "bearish")
        .otherwise("neutral")
    )
    confusion_matrix = score_comments(texts, lexicon).groupBy(
        "stance", predicted_stance.alias("scored_as")
    )
    confusion_matrix = confusion_matrix.agg(
        count("*").alias("comment_count"), F.sum(units).alias("units")
    )
    comment_count = col("comment_count")
    return confusion_matrix.select(
        "stance",
        "scored_as",
        "comment_count",
        (comment_count / F.sum(comment_count).over(Window.partitionBy("stance"))).alias(
            "stance_share"
        ),
        mean_score("units", comment_count).alias("mean_score"),
    )
