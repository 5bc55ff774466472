"""Reconstruct reply trees and the author reply graph from flat comment records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, struct, when

from tapetalk.functions.numbers import mean_score
from tapetalk.operators.comments import drop_comment_stubs, select_comment_texts
from tapetalk.operators.graphs import find_roots, page_rank, subtree_totals
from tapetalk.operators.joins import join_lookup
from tapetalk.operators.scoring import score_comments
from tapetalk.stores.scratch import stored

_LINK_COLUMNS = ["comment_id", "post_id", "parent_id"]


def _with_parents(comments: DataFrame, *parent_cols: str) -> DataFrame:
    """Self-join deduplicated, non-stub comments to add each one's ``parent`` within the same post.

    ``parent`` is a struct of ``comment_id`` and ``parent_cols``, or null if no parent is found.
    """
    parents = comments.select(
        "post_id",
        col("comment_id").alias("parent_id"),
        struct("comment_id", *parent_cols).alias("parent"),
    )
    # Top-level comments use their own id as the join key to avoid null-key skew.
    is_reply = col("is_reply")
    children = comments.withColumn("is_reply", col("parent_id").isNotNull()).withColumn(
        "parent_id", coalesce("parent_id", "comment_id")
    )
    joined = join_lookup(
        children, parents, ["post_id", "parent_id"], "left", spread_by="comment_id"
    )
    return joined.withColumn("parent", when(is_reply, col("parent"))).drop("parent_id")


def compute_roots_and_depths(comments: DataFrame) -> DataFrame:
    """Return each comment's top-level ancestor and depth.

    A comment whose parent was never ingested becomes a root, and its tree is flagged ``is_orphaned``.
    The root, depth and flag are null if the parent chain leads to a cycle.
    """
    deduplicated = stored(
        drop_comment_stubs(comments).select(*_LINK_COLUMNS).distinct()
    )
    nodes = _with_parents(deduplicated).select(
        col("comment_id").alias("node"),
        col("parent.comment_id").alias("parent"),
        "post_id",
        col("is_reply").alias("is_orphaned"),
    )
    return find_roots(nodes, inherited=["is_orphaned"]).select(
        col("node").alias("comment_id"),
        "post_id",
        col("root").alias("root_id"),
        col("depth").cast("int"),
        "is_orphaned",
    )


def subtree_sentiment(comments: DataFrame, lexicon: DataFrame) -> DataFrame:
    """For each comment with replies, return its sentiment score and the mean score of its descendants."""
    scored = stored(
        score_comments(
            select_comment_texts(drop_comment_stubs(comments), "post_id", "parent_id"),
            lexicon,
        )
    )
    nodes = _with_parents(scored).select(
        col("comment_id").alias("node"),
        col("parent.comment_id").alias("parent"),
        col("score_units").alias("value"),
    )
    descendant_totals = subtree_totals(nodes).withColumnRenamed("node", "comment_id")
    return descendant_totals.join(scored, "comment_id").select(
        "comment_id",
        col("children").alias("reply_count"),
        col("descendants").alias("descendant_count"),
        col("height").cast("int"),
        mean_score("score_units").alias("own_score"),
        mean_score("total", "descendants").alias("descendant_score"),
    )


def author_influence(comments: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute author PageRank, treating each reply as an edge to the parent's author. Ignores self-replies."""
    authored_comments = drop_comment_stubs(comments).filter(
        col("author_id").isNotNull()
    )
    deduplicated = stored(
        authored_comments.select(*_LINK_COLUMNS, "author_id").distinct()
    )
    edges = (
        _with_parents(deduplicated, "author_id")
        .select(
            col("author_id").alias("source"), col("parent.author_id").alias("target")
        )
        .filter(col("source") != col("target"))
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )
    return page_rank(edges, iterations).toDF(
        "author_id", "influence", "replies_received"
    )
