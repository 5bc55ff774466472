"""Readers that load the landing tables with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tapetalk import schemas


@dataclass(frozen=True)
class Tables:
    """A directory with one Parquet file or dataset per table, named ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))

    @property
    def watchlist(self) -> DataFrame:
        return self._read("watchlist", schemas.WATCHLIST)

    @property
    def lexicon(self) -> DataFrame:
        return self._read("lexicon", schemas.LEXICON)

    @property
    def bars(self) -> DataFrame:
        return self._read("price_bars", schemas.PRICE_BARS)

    @property
    def wide_bars(self) -> DataFrame:
        """Wide-format price downloads. Columns depend on the tickers, so the schema is merged from the files."""
        return self.spark.read.option("mergeSchema", True).parquet(
            self.path("wide_bars")
        )

    @property
    def posts(self) -> DataFrame:
        return self._read("forum_posts", schemas.POSTS)

    @property
    def comments(self) -> DataFrame:
        return self._read("forum_comments", schemas.COMMENTS)

    @property
    def threads(self) -> DataFrame:
        """Nested reply trees, read with a schema that covers the maximum depth across all files."""
        node_type = (
            self.spark.read.option("mergeSchema", True)
            .parquet(self.path("forum_threads"))
            .schema
        )
        depth = 0
        while isinstance(node_type, StructType) and "replies" in node_type.names:
            node_type = getattr(node_type["replies"].dataType, "elementType", None)
            depth += isinstance(node_type, StructType)
        return self._read("forum_threads", schemas.threads(depth))

    @property
    def edits(self) -> DataFrame:
        return self._read("comment_edits", schemas.COMMENT_EDITS)

    @property
    def labels(self) -> DataFrame:
        return self._read("comment_labels", schemas.COMMENT_LABELS)

    @property
    def quote_messages(self) -> DataFrame:
        return self._read("quote_messages", schemas.MESSAGES)

    @property
    def sentiment_messages(self) -> DataFrame:
        return self._read("sentiment_messages", schemas.MESSAGES)
