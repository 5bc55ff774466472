"""Filter posts, flatten their comment threads and apply comment edits."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    flatten,
    lit,
    max_by,
    posexplode,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from tapetalk.functions.numbers import is_finite
from tapetalk.functions.times import to_utc, utc_date
from tapetalk.operators.filters import prefilter_by_key
from tapetalk.operators.joins import join_lookup
from tapetalk.operators.sizes import is_broadcastable, ensure_parallelism
from tapetalk.stores.scratch import stored


def forum_posts(posts: DataFrame, forum: str) -> DataFrame:
    """Return listings whose forum name exactly matches ``forum``."""
    return posts.filter(col("forum") == forum)


def recent_posts(
    posts: DataFrame, as_of: date | datetime, lookback_days: int
) -> DataFrame:
    """Return listings created at most ``lookback_days`` before ``as_of``. There is no upper bound."""
    cutoff = (to_utc(as_of) - timedelta(days=lookback_days)).timestamp()
    return posts.filter(is_finite("created_utc") & (col("created_utc") >= cutoff))


def latest_listings(posts: DataFrame, *columns: str) -> DataFrame:
    """Return one row per post, with the given columns taken from its latest crawl."""
    latest = max_by(struct(*columns), "fetched_at").alias("listing")
    return posts.groupBy("post_id").agg(latest).select("post_id", "listing.*")


def filter_by_posts(
    df: DataFrame, posts: DataFrame, spread_by: str = "comment_id"
) -> DataFrame:
    """Return the comments or threads that belong to any of the given posts.

    The post IDs are materialised so that the broadcast decision uses their actual size. Above the
    broadcast threshold, rows are prefiltered by post ID to reduce the shuffle.
    """
    post_ids = stored(posts.select("post_id").distinct())
    candidates = (
        df if is_broadcastable(post_ids) else prefilter_by_key(df, post_ids, "post_id")
    )
    return join_lookup(
        candidates, post_ids, ["post_id"], "left_semi", spread_by=spread_by
    )


def drop_comment_stubs(comments: DataFrame) -> DataFrame:
    """Drop "more comments" placeholders and add ``comment_date`` (the UTC date, or null)."""
    return comments.filter(~col("is_placeholder")).withColumn(
        "comment_date", utc_date("created_utc")
    )


def drop_undated(comments: DataFrame) -> DataFrame:
    return comments.filter(col("comment_date").isNotNull())


def join_labels(
    comments: DataFrame,
    labels: DataFrame,
    how: str = "inner",
    num_tasks: int | None = None,
) -> DataFrame:
    """Join comments to their manually assigned ``stance`` labels."""
    return join_lookup(
        comments, labels, ["comment_id"], how, spread_by="comment_id", tasks=num_tasks
    )


def select_comment_texts(comments: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``comment_id``, ``extra_cols`` and ``body``, with enough parallelism for text processing."""
    return ensure_parallelism(comments.select("comment_id", *extra_cols, "body"))


def is_first_part(position_col: str) -> Column:
    """Return a predicate matching a comment's first exploded row, even if the exploded array was empty.

    Counting these rows gives the number of copies of a comment included in its aggregates.
    """
    return expr(f"nvl({position_col}, 0) = 0")


def aggregate_comment_parts(
    exploded: DataFrame, columns: list[str], *aggregates: Column
) -> DataFrame:
    """Aggregate exploded rows, indexed by ``_place``, into one row per comment, preserving ``columns``.

    The body and any array columns are kept only on the first row and excluded from the grouping key, so
    the cost is linear rather than quadratic in comment length.
    """
    dtypes = dict(exploded.dtypes)
    large_cols = [
        name for name in columns if name == "body" or dtypes[name].startswith("array")
    ]
    return (
        exploded.withColumns(
            {name: when(is_first_part("_place"), col(name)) for name in large_cols}
        )
        .groupBy(*(name for name in columns if name not in large_cols))
        .agg(*(F.max(name).alias(name) for name in large_cols), *aggregates)
    )


def flatten_threads(threads: DataFrame) -> DataFrame:
    """Flatten each post's latest successful fetch into one row per comment, at every depth.

    Placeholders are dropped, but their replies are kept. ``node_no`` uniquely identifies rows within a
    post, since a tree may contain duplicate ``comment_id`` values.
    """
    latest_threads = (
        threads.filter(col("replies").isNotNull())
        .groupBy("post_id")
        .agg(max_by("replies", "fetched_at").alias("replies"))
    )
    root_parent_id = lit(None).cast("bigint")
    nodes = _flatten_replies(
        col("replies"), threads.schema["replies"].dataType, root_parent_id, 0
    )
    return (
        latest_threads.select("post_id", posexplode(nodes).alias("node_no", "node"))
        .select("post_id", "node_no", "node.*")
        .filter(~col("is_placeholder"))
    )


def _flatten_replies(
    replies: Column, reply_type: ArrayType, parent_id: Column, depth: int
) -> Column:
    """Recursively flatten nested replies into a single array of nodes."""
    node_type = reply_type.elementType

    def flatten_subtree(node: Column) -> Column:
        current_node = array(
            struct(
                node["comment_id"].alias("comment_id"),
                parent_id.alias("parent_id"),
                lit(depth).alias("depth"),
                node["created_utc"].alias("created_utc"),
                node["body"].alias("body"),
                coalesce(node["is_placeholder"], node.isNull()).alias("is_placeholder"),
            )
        )
        if "replies" not in node_type.names:
            return current_node
        descendants = _flatten_replies(
            node["replies"],
            node_type["replies"].dataType,
            node["comment_id"],
            depth + 1,
        )
        return when(node["replies"].isNull(), current_node).otherwise(
            concat(current_node, descendants)
        )

    return flatten(transform(replies, flatten_subtree))


def latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest edit for each comment."""
    latest_edit = F.max(struct("fetched_at", "is_removed", "body"))
    return (
        edits.groupBy("comment_id")
        .agg(latest_edit.alias("edit"))
        .select("comment_id", "edit.*")
    )


def apply_edits(comments: DataFrame, edits: DataFrame) -> DataFrame:
    """Update edited comments and drop removed ones. Expects deduplicated comments with at most one edit each."""
    changes = edits.select(
        "comment_id", struct("fetched_at", "is_removed", "body").alias("edit")
    )
    return (
        comments.join(changes, "comment_id", "left")
        .filter("edit IS NULL OR NOT edit.is_removed")
        .selectExpr(
            "comment_id",
            "post_id",
            "if(edit IS NULL, body, edit.body) AS body",
            "edit IS NOT NULL AS is_edited",
            "coalesce(edit.fetched_at, fetched_at) AS updated_at",
        )
    )
