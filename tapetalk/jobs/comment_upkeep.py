"""Incremental updates to stored comments and daily sentiment as later crawls report edits and removals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tapetalk.operators.comments import (
    apply_edits,
    drop_undated,
    latest_edits,
    drop_comment_stubs,
)
from tapetalk.operators.filters import prefilter_by_key
from tapetalk.operators.mentions import MATCH_COLUMNS, MentionMatcher, explode_by_stock
from tapetalk.operators.scoring import scored_matches
from tapetalk.operators.sentiment import (
    DAILY_TOTALS_SCHEMA,
    DAY_KEY,
    TOTAL_COLUMNS,
    merge_totals,
    mention_totals,
    with_average,
)
from tapetalk.operators.sizes import ensure_parallelism
from tapetalk.schemas import COMMENT_EDITS
from tapetalk.stores.batches import BatchId
from tapetalk.stores.versioned import VersionedTable


class CommentStore:
    """Stores each non-stub comment once, as first fetched, with its latest edit in a separate table.

    Edits can touch any part of the history, so they are merged on read instead of rewriting stored
    text. Removed comments are soft-deleted.
    """

    _COMMENTS = (
        "comment_id bigint, post_id bigint, body string, fetched_at timestamp_ntz"
    )

    def __init__(self, spark: SparkSession, path: str):
        self.comments = VersionedTable(spark, f"{path}/comments", self._COMMENTS)
        self.edits = VersionedTable(
            spark, f"{path}/edits", COMMENT_EDITS, combine=latest_edits
        )

    def add(self, comments: DataFrame) -> None:
        """Insert comments that are not yet stored, sorted by id within partitions for fast lookups."""
        incoming = drop_comment_stubs(comments).select(
            "comment_id", "post_id", "body", "fetched_at"
        )
        new_comments = incoming.distinct().join(
            _prefilter_stored_rows(self.comments, incoming), "comment_id", "left_anti"
        )
        self.comments.append(new_comments.sortWithinPartitions("comment_id"))

    def merge_edits(self, edits: DataFrame) -> None:
        """Merge edits and removals of existing comments, scanning only nearby ids and their timestamps.

        Only changes newer than the stored state are applied, so the merge is idempotent.
        """
        existing = _prefilter_stored_rows(self.comments, edits).unionByName(
            _prefilter_stored_rows(self.edits, edits), allowMissingColumns=True
        )
        last_updated = existing.groupBy("comment_id").agg(
            F.max("fetched_at").alias("updated_at")
        )
        self.edits.append(
            latest_edits(edits)
            .join(last_updated, "comment_id")
            .filter("fetched_at > updated_at")
        )

    def read(self) -> DataFrame:
        return apply_edits(self.comments.read(), self.edits.read())


def _prefilter_stored_rows(table: VersionedTable, incoming: DataFrame) -> DataFrame:
    """Return the stored rows whose ``comment_id`` may appear in ``incoming``."""
    return (
        table.read()
        if table.is_empty()
        else prefilter_by_key(table.read(), incoming, "comment_id")
    )


class SentimentHistory:
    """Daily sentiment per stock, updated incrementally on each load without a full rebuild.

    A ledger records each comment's current contribution, but not its text. Each load scores only
    its own comments, reads the ledger prefiltered by their ids, appends the changed contributions
    along with the ones they replace, and applies the deltas to the affected days.
    """

    # The maximum version struct is a comment's current version. On timestamp ties, the first fetch
    # takes precedence over an edit, and a scored version over its unscored counterpart.
    _VERSION = (
        "struct<updated_at timestamp_ntz, is_first_fetch boolean, score_units bigint, "
        "by_symbol array<string>, by_name array<string>>"
    )
    _ENTRY = f"struct<comment_date date, version {_VERSION}>"
    _WRITER = "refresh"

    def __init__(
        self, spark: SparkSession, path: str, watchlist: DataFrame, lexicon: DataFrame
    ):
        ledger_schema = f"load bigint, comment_id bigint, current {self._ENTRY}, replaced {self._ENTRY}"
        self.ledger = VersionedTable(spark, f"{path}/ledger", ledger_schema)
        self.days = VersionedTable(
            spark, f"{path}/days", DAILY_TOTALS_SCHEMA, combine=self._settled
        )
        self._matcher = MentionMatcher(watchlist)
        self._lexicon = lexicon

    def refresh(self, comments: DataFrame, edits: DataFrame, load_id: int) -> None:
        """Apply new comments and edits. ``load_id`` must increase; replaying a load is a no-op."""
        batch_id = BatchId(self._WRITER, load_id)
        if not self.ledger.has(batch_id):
            changes = self._changes(comments, edits).withColumn(
                "load", lit(load_id).cast("bigint")
            )
            self.ledger.append(changes.sortWithinPartitions("comment_id"), batch_id)

        self.days.append(
            self._difference(self.ledger.read().filter(col("load") == load_id)),
            batch_id,
        )

    def read(self) -> DataFrame:
        return with_average(self.days.read())

    def _changes(self, comments: DataFrame, edits: DataFrame) -> DataFrame:
        """Return ledger entries for comments whose current version changes in this load."""
        first_fetches = drop_undated(drop_comment_stubs(comments)).withColumn(
            "is_first_fetch", lit(True)
        )
        edited = edits.withColumns(
            {
                "body": when(~col("is_removed"), col("body")),
                "is_first_fetch": lit(False),
            }
        )
        versions = first_fetches.unionByName(edited, allowMissingColumns=True).select(
            "comment_id",
            "comment_date",
            col("fetched_at").alias("updated_at"),
            "is_first_fetch",
            "body",
        )
        scored = scored_matches(
            ensure_parallelism(versions), self._matcher, self._lexicon
        )
        incoming = scored.unionByName(
            versions.drop("body"), allowMissingColumns=True
        ).select(
            "comment_id",
            "comment_date",
            struct("updated_at", "is_first_fetch", "score_units", *MATCH_COLUMNS).alias(
                "version"
            ),
            lit(False).alias("is_stored"),
        )
        existing = _prefilter_stored_rows(self.ledger, versions).select(
            "comment_id", "current.*", lit(True).alias("is_stored")
        )

        def get_latest_entry(condition: Column) -> Column:
            fields = ("comment_date", "version")
            return struct(
                *(F.max(when(condition, col(field))).alias(field) for field in fields)
            )

        return (
            incoming.unionByName(existing)
            .groupBy("comment_id")
            .agg(
                get_latest_entry(lit(True)).alias("current"),
                get_latest_entry(col("is_stored")).alias("replaced"),
            )
            .filter(col("current") != col("replaced"))
        )

    @staticmethod
    def _settled(totals: DataFrame) -> DataFrame:
        """Merge totals with their deltas and drop rows that net to zero."""
        return merge_totals(totals, *DAY_KEY).filter(
            " OR ".join(f"{name} <> 0" for name in TOTAL_COLUMNS)
        )

    @staticmethod
    def _difference(entries: DataFrame) -> DataFrame:
        """Compute daily deltas: totals for the current versions and negated totals for the replaced ones."""
        signed = entries.selectExpr(
            "stack(2, 1, current, -1, replaced) AS (sign, entry)"
        )
        versions = drop_undated(
            signed.select("sign", "entry.comment_date", "entry.version.*")
        )
        totals = mention_totals(
            explode_by_stock(versions.filter("score_units IS NOT NULL")),
            "sign",
            *DAY_KEY,
        )
        return totals.withColumns(
            {name: col(name) * col("sign") for name in TOTAL_COLUMNS}
        )
