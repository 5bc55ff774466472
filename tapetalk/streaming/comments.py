"""Live views of the comment stream.

The windowed views process rows in arrival order and accept only those fetched within a day of their
creation. This bounds lateness, so a watermark can evict state without the result depending on
micro-batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    session_window,
    timestamp_seconds,
    unix_seconds,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from tapetalk.functions.times import (
    SECONDS_PER_DAY,
    from_epoch,
    hours,
    floor_epoch_seconds,
)
from tapetalk.operators.comments import drop_undated, drop_comment_stubs
from tapetalk.operators.filters import prefilter_by_key
from tapetalk.operators.mentions import MentionMatcher, explode_by_stock
from tapetalk.operators.scoring import scored_matches
from tapetalk.operators.sentiment import (
    DAILY_TOTALS_SCHEMA,
    DAY_KEY,
    merge_totals,
    mention_totals,
    with_average,
)
from tapetalk.stores.batches import BatchId
from tapetalk.stores.files import Folder
from tapetalk.stores.scratch import stored
from tapetalk.stores.versioned import VersionedTable
from tapetalk.streaming.copies import deduplicate_stream
from tapetalk.streaming.runner import for_each_batch
from tapetalk.streaming.views import LiveView, MergedView, append_stateful

ON_TIME_HOURS = 24

# A row exactly at the watermark counts as late, hence the extra second.
_WATERMARK_DELAY = f"{ON_TIME_HOURS} hours 1 second"

# The watermark starts at the Unix epoch and drops anything older. Event times are therefore shifted
# forward by 2,000 years within a stream. That is a whole number of weeks, so windows stay aligned.
_SHIFT_SECONDS = 730_485 * SECONDS_PER_DAY


def filter_on_time(df: DataFrame) -> DataFrame:
    """Keep posts or comments fetched within a day of creation, adding the shifted creation time as ``event_time``."""
    epoch_seconds = floor_epoch_seconds("created_utc")
    created_at = from_epoch(epoch_seconds)
    on_time_df = df.filter(
        col("fetched_at").between(created_at, created_at + hours(ON_TIME_HOURS))
    )
    return on_time_df.withColumn(
        "event_time", timestamp_seconds(epoch_seconds + _SHIFT_SECONDS)
    )


def _unshift_event_time(event_time: Column | str) -> Column:
    return from_epoch(unix_seconds(event_time) - _SHIFT_SECONDS)


def _deduplicate(df: DataFrame, *keys: str) -> DataFrame:
    return deduplicate_stream(df, keys, "event_time", _WATERMARK_DELAY)


class LiveSentiment(MergedView):
    """Daily sentiment per stock, updated as comments arrive, regardless of order or lateness.

    Each batch is scored in its input partitions, and its exact totals are added to the affected days.
    Duplicates can also be arbitrarily late, so processed comment IDs are kept in the ``counted`` table.
    """

    SCHEMA = DAILY_TOTALS_SCHEMA

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.counted = VersionedTable(spark, f"{path}/counted", "comment_id bigint")

    def combine(self, df: DataFrame) -> DataFrame:
        return merge_totals(df, *DAY_KEY)

    def writers(
        self, comments: DataFrame, watchlist: DataFrame, lexicon: DataFrame
    ) -> list[DataStreamWriter]:
        matcher = MentionMatcher(watchlist)

        def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
            # Comment IDs are committed last, so a retried batch treats the same comments as new.
            if self.counted.has(batch_id):
                return
            new_df = stored(scored_matches(batch_df, matcher, lexicon))
            if not self.counted.is_empty():
                new_df = new_df.join(
                    prefilter_by_key(self.counted.read(), new_df, "comment_id"),
                    "comment_id",
                    "left_anti",
                )
            self.table.append(
                mention_totals(explode_by_stock(new_df), *DAY_KEY), batch_id
            )
            self.counted.append(new_df, batch_id)

        texts = drop_undated(drop_comment_stubs(comments)).select(
            "comment_id", "comment_date", "body"
        )
        return [for_each_batch(texts, process_batch, self.checkpoint)]

    def read(self) -> DataFrame:
        return with_average(self.table.read())


class SlidingMentions(MergedView):
    """Comment and mention counts per stock in sliding windows. Open windows show partial counts.

    Each batch adds its counts to the stored windows, so the streaming state holds no window
    aggregates, only the comment IDs still needed for deduplication.
    """

    SCHEMA = "stock string, window_start timestamp_ntz, comment_count bigint, mention_count bigint"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        length: str = "1 hour",
        slide: str = "15 minutes",
    ):
        super().__init__(spark, path)
        self._window = window("event_time", length, slide)

    def combine(self, df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("comment_count", "mention_count"))
        return df.groupBy("stock", "window_start").agg(*sums)

    def writers(
        self, comments: DataFrame, watchlist: DataFrame
    ) -> list[DataStreamWriter]:
        matcher = MentionMatcher(watchlist)

        def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
            windows = explode_by_stock(matcher.resolve(batch_df)).select(
                "stock", "mention_count", self._window
            )
            counts = windows.withColumns(
                {
                    "window_start": _unshift_event_time("window.start"),
                    "comment_count": lit(1),
                }
            )
            self.merge(counts, batch_id)

        texts = filter_on_time(drop_comment_stubs(comments)).select(
            "comment_id", "event_time", "body"
        )
        return [
            for_each_batch(
                _deduplicate(matcher.screen(texts).drop("body"), "comment_id"),
                process_batch,
                self.checkpoint,
            )
        ]


class ThreadBursts(LiveView):
    """Each post's comments grouped into bursts: session windows separated by gaps longer than ``gap_duration``.

    A burst is written once, when the watermark closes it. Open bursts are read from the query's state store.
    """

    SCHEMA = "post_id bigint, first_at timestamp_ntz, last_at timestamp_ntz, comment_count bigint"

    def __init__(
        self, spark: SparkSession, path: str, gap_duration: str = "30 minutes"
    ):
        super().__init__(spark, path)
        self._closed = VersionedTable(
            spark, f"{path}/rows", f"{self.SCHEMA}, batch bigint"
        )
        self._pause = gap_duration

    def writers(self, comments: DataFrame) -> list[DataStreamWriter]:
        def write_closed_bursts(batch_df: DataFrame, batch_id: BatchId) -> None:
            append_stateful(
                self._closed,
                batch_df.withColumn("batch", lit(batch_id.number)),
                batch_id,
            )

        events = filter_on_time(drop_comment_stubs(comments)).select(
            "comment_id", "post_id", "event_time"
        )
        bursts = (
            _deduplicate(events, "comment_id")
            .groupBy("post_id", session_window("event_time", self._pause))
            .agg(
                F.min(_unshift_event_time("event_time")).alias("first_at"),
                F.max(_unshift_event_time("event_time")).alias("last_at"),
                count("*").alias("comment_count"),
            )
        )
        return [for_each_batch(bursts, write_closed_bursts, self.checkpoint)]

    def closed(self) -> DataFrame:
        """Return the finalized bursts."""
        return self._closed.read().drop("batch")

    def read(self) -> DataFrame:
        """Read closed and open bursts as of the same batch, so none are missed or duplicated while the query runs."""
        committed = [
            int(name) for name in Folder(self.spark, self.checkpoint).names("commits")
        ]
        closed = (
            self._closed.read()
            .filter(col("batch") <= max(committed, default=-1))
            .drop("batch")
        )
        if not committed:
            return closed
        state = (
            self.spark.read.format("statestore")
            .options(operatorId=0, batchId=max(committed))
            .load(self.checkpoint)
        )
        aggregate_columns = (
            state.select("value.*").drop("session_window", "post_id").columns
        )
        return closed.union(
            state.select("value.*").select("post_id", *aggregate_columns)
        )


class FirstHourResponse(MergedView):
    """Comment count and time to first reply within each post's first hour.

    Either side of the join may arrive first. The join key is salted into ``salts`` buckets so that a
    pinned post does not skew one state partition. ``salts`` must not change for an existing checkpoint.
    """

    SCHEMA = "post_id bigint, posted_at timestamp_ntz, comment_count bigint, first_reply_seconds bigint"

    def __init__(self, spark: SparkSession, path: str, salts: int = 16):
        super().__init__(spark, path)
        self._salts = salts

    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy("post_id", "posted_at").agg(
            F.sum("comment_count").alias("comment_count"),
            F.min("first_reply_seconds").alias("first_reply_seconds"),
        )

    def writers(self, posts: DataFrame, comments: DataFrame) -> list[DataStreamWriter]:
        on_time_posts = filter_on_time(posts).select("post_id", "event_time")
        salt_values = explode(sequence(lit(0), lit(self._salts - 1)))
        salted_posts = _deduplicate(on_time_posts, "post_id").select(
            "post_id", col("event_time").alias("posted"), salt_values.alias("salt")
        )
        replies = filter_on_time(drop_comment_stubs(comments)).select(
            "comment_id", "post_id", "event_time"
        )
        replies = _deduplicate(replies, "comment_id").select(
            col("post_id").alias("replied_post"),
            col("event_time").alias("replied"),
            pmod(F.hash("comment_id"), lit(self._salts)).alias("reply_salt"),
        )
        post_time = col("posted")
        reply_time = col("replied")
        first_hour_replies = salted_posts.join(
            replies,
            (col("post_id") == col("replied_post"))
            & (col("salt") == col("reply_salt"))
            & (reply_time >= post_time)
            & (reply_time < post_time + hours(1)),
        ).select(
            "post_id",
            _unshift_event_time(post_time).alias("posted_at"),
            lit(1).cast("bigint").alias("comment_count"),
            (unix_seconds(reply_time) - unix_seconds(post_time)).alias(
                "first_reply_seconds"
            ),
        )
        # Emit a zero count for every post so that it appears immediately, without waiting for replies.
        zero_counts = on_time_posts.select(
            "post_id",
            _unshift_event_time("event_time").alias("posted_at"),
            lit(0).alias("comment_count"),
        )
        return [
            self._merging(
                first_hour_replies.unionByName(zero_counts, allowMissingColumns=True)
            )
        ]
