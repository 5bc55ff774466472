"""Mention volume, author and term statistics. None of these require sentiment scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    call_function,
    coalesce,
    col,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    log,
    posexplode,
    regexp_extract,
    size,
    sort_array,
    try_divide,
    unix_date,
)

from tapetalk.functions.text import cashtags, lower_tokens
from tapetalk.functions.times import truncate_to_month, month_text
from tapetalk.operators.comments import (
    drop_undated,
    join_labels,
    drop_comment_stubs,
    select_comment_texts,
)
from tapetalk.operators.joins import join_dictionary
from tapetalk.operators.mentions import find_mentions, mentioned_stocks, with_matches
from tapetalk.operators.ordered import top_n_per_group
from tapetalk.stores.scratch import checkpointed

# 2**14 registers give a standard error of 0.8%, in at most 8 KB per sketch.
_AUTHOR_SKETCH_BITS = 14

# A frequent-items sketch with 10,000 counters has an error of at most 0.0003 of the total item count.
_TERM_COUNTERS = 10_000


def daily_mention_counts(comments: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Count comments and mentions per stock and day."""
    mentions = find_mentions(
        drop_undated(drop_comment_stubs(comments)), watchlist, "comment_date"
    )
    return mentions.groupBy("stock", "comment_date").agg(
        F.count("*").alias("comment_count"),
        F.sum("mention_count").alias("mention_count"),
    )


def top_mentioned_stocks(counts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's most discussed stocks with their share of that day's comment counts."""
    day_total = F.sum("comment_count").over(Window.partitionBy("comment_date"))
    shares = counts.withColumn("talk_share", col("comment_count") / day_total)
    order_by = [desc("comment_count"), desc("mention_count"), "stock"]
    return top_n_per_group(
        shares, ["comment_date"], order_by, top_n, "day_rank"
    ).select(
        "comment_date",
        "day_rank",
        "stock",
        "comment_count",
        "mention_count",
        "talk_share",
    )


def detect_spikes(
    counts: DataFrame,
    lookback_days: int = 14,
    min_ratio: int = 3,
    min_comments: int = 5,
) -> DataFrame:
    """Find days when a stock's comment count is at least ``min_ratio`` times its trailing mean.

    The mean covers the preceding ``lookback_days``, counting days without comments as zero. The
    first ``lookback_days`` of the dataset have no full baseline and are skipped.
    """
    counts = checkpointed(counts.select("stock", "comment_date", "comment_count"))
    min_date = counts.agg(F.min("comment_date")).scalar()
    lookback_window = (
        Window.partitionBy("stock")
        .orderBy(unix_date("comment_date"))
        .rangeBetween(-lookback_days, -1)
    )
    comment_count = col("comment_count")
    lookback_total = col("earlier")
    return (
        counts.withColumn(
            "earlier", coalesce(F.sum(comment_count).over(lookback_window), lit(0))
        )
        .filter(
            (comment_count >= min_comments)
            & (comment_count * lookback_days >= lookback_total * min_ratio)
        )
        .filter(datediff("comment_date", min_date) >= lookback_days)
        .withColumn("baseline", lookback_total / lookback_days)
        .withColumn("spike_ratio", try_divide(comment_count, col("baseline")))
        .drop("earlier")
    )


def co_mentions(comments: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return pairs of stocks mentioned in the same comment, with their Jaccard index and lift.

    Comments are first aggregated by their set of stocks, so pairs are generated once per distinct
    set instead of once per comment, and no generated pair is discarded.
    """
    matched = with_matches(
        select_comment_texts(drop_comment_stubs(comments)), watchlist
    )
    stock_sets = checkpointed(
        matched.groupBy(sort_array(mentioned_stocks()).alias("stocks")).count()
    )
    stock_counts = stock_sets.select(explode("stocks").alias("stock"), "count")
    stock_counts = stock_counts.groupBy("stock").agg(F.sum("count"))
    total_comments = stock_sets.agg(F.sum("count")).scalar()
    remaining_stocks = F.slice("stocks", col("place") + 2, size("stocks"))
    both_count = col("both_count")
    a_count = col("a")
    b_count = col("b")
    return (
        stock_sets.select("*", posexplode("stocks").alias("place", "stock_a"))
        .select("stock_a", explode(remaining_stocks).alias("stock_b"), "count")
        .groupBy("stock_a", "stock_b")
        .agg(F.sum("count").alias("both_count"))
        .join(stock_counts.toDF("stock_a", "a"), "stock_a")
        .join(stock_counts.toDF("stock_b", "b"), "stock_b")
        .select(
            "stock_a",
            "stock_b",
            "both_count",
            (both_count / (a_count + b_count - both_count)).alias("jaccard"),
            (
                both_count.cast("double")
                * total_comments
                / (a_count.cast("double") * b_count)
            ).alias("lift"),
        )
    )


def untracked_cashtags(comments: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Count cashtags that match neither a watchlist ticker nor its root symbol."""
    root_symbols = watchlist.select(
        regexp_extract("ticker", r"^[^-.]*", 0).alias("symbol")
    )
    occurrences = (
        drop_comment_stubs(comments)
        .filter(col("body").contains("$"))
        .select(
            "comment_id",
            "post_id",
            "author_id",
            posexplode(cashtags("body")).alias("place", "symbol"),
        )
    )
    return (
        join_dictionary(occurrences, root_symbols, "symbol", "left_anti")
        .distinct()
        .groupBy("symbol")
        .agg(
            F.count("*").alias("use_count"),
            count_distinct("comment_id").alias("comment_count"),
            count_distinct("post_id").alias("post_count"),
            count_distinct("author_id").alias("author_count"),
        )
    )


def author_sketches(comments: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of the authors for each stock and day."""
    authored_comments = drop_undated(drop_comment_stubs(comments)).filter(
        col("author_id").isNotNull()
    )
    return (
        find_mentions(authored_comments, watchlist, "comment_date", "author_id")
        .groupBy("stock", "comment_date")
        .agg(
            F.count("*").alias("comment_count"),
            hll_sketch_agg("author_id", _AUTHOR_SKETCH_BITS).alias("authors"),
        )
    )


def estimate_authors(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct authors per stock, by month and over ``ALL`` time."""
    periods = explode(array(month_text("comment_date"), lit("ALL")))
    return (
        sketches.withColumn("period", periods)
        .groupBy("stock", "period")
        .agg(
            F.sum("comment_count").alias("comment_count"),
            hll_sketch_estimate(hll_union_agg("authors")).alias("author_estimate"),
        )
    )


def _exclude_lexicon_terms(terms: DataFrame, lexicon: DataFrame) -> DataFrame:
    return join_dictionary(
        terms, lexicon.select(col("token").alias("term")), "term", "left_anti"
    )


def frequent_terms(
    comments: DataFrame, lexicon: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Find terms estimated to make up at least ``min_share`` of a month's non-lexicon tokens.

    Each task updates a fixed-size sketch, so the long tail of rare terms is never shuffled.
    """
    texts = drop_undated(drop_comment_stubs(comments)).filter(col("body").isNotNull())
    texts = texts.select(
        "comment_id", truncate_to_month("comment_date").alias("month_start"), "body"
    ).distinct()
    terms = texts.select("month_start", explode(lower_tokens("body")).alias("term"))
    max_terms = min(int(2 / min_share), _TERM_COUNTERS)
    top_terms = call_function(
        "approx_top_k", col("term"), lit(max_terms), lit(_TERM_COUNTERS)
    )
    return (
        _exclude_lexicon_terms(terms, lexicon)
        .groupBy("month_start")
        .agg(top_terms.alias("top"), F.count("*").alias("month_total"))
        .select(
            "month_start", inline("top").alias("term", "count_estimate"), "month_total"
        )
        .filter(col("count_estimate") >= min_share * col("month_total"))
    )


def estimate_term_polarity(
    comments: DataFrame, labels: DataFrame, lexicon: DataFrame, min_comments: int = 10
) -> DataFrame:
    """Compute the smoothed log ratio of bullish to bearish document frequency for non-lexicon terms."""
    polar_labels = labels.filter(col("stance").isin("bullish", "bearish"))
    texts = join_labels(
        drop_comment_stubs(comments).select("comment_id", "body"), polar_labels
    ).distinct()
    is_bullish = col("stance") == "bullish"
    # Append an empty sentinel term to every comment, so its counts give the total for each class.
    distinct_terms = array_distinct(lower_tokens(coalesce("body", lit(""))))
    counts = checkpointed(
        texts.select("stance", explode(array_append(distinct_terms, "")).alias("term"))
        .groupBy("term")
        .agg(
            count_if(is_bullish).alias("bullish_count"),
            count_if(~is_bullish).alias("bearish_count"),
        )
    )
    bullish_count = col("bullish_count")
    bearish_count = col("bearish_count")
    is_total = col("term") == ""
    bullish_total, bearish_total = (
        counts.filter(is_total).select(count).scalar()
        for count in (bullish_count, bearish_count)
    )
    log_ratio = log(
        ((bullish_count + 1.0) * (bearish_total + 2.0))
        / ((bearish_count + 1.0) * (bullish_total + 2.0))
    )
    common_terms = counts.filter(
        ~is_total & (bullish_count + bearish_count >= min_comments)
    )
    return _exclude_lexicon_terms(common_terms, lexicon).withColumn(
        "leaning", log_ratio
    )
