"""Reader for sentiment lexicons in their published tab-separated format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    lit,
    max_by,
    monotonically_increasing_id,
    split_part,
    struct,
)

from tapetalk.functions.numbers import is_finite


def load_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """Read tab-separated token and valence pairs, ignoring extra fields and malformed lines.

    Duplicate tokens keep their last occurrence. These files have no degree modifiers or negations,
    so use them with the complete rule set, which defines its own.
    """
    position = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    lines = spark.read.text(path).withColumn("pos", position)
    token, valence = (split_part("value", lit("\t"), lit(field)) for field in (1, 2))
    return (
        lines.select(
            "pos", token.alias("token"), valence.try_cast("double").alias("valence")
        )
        .filter(is_finite("valence"))
        .groupBy("token")
        .agg(lit("word").alias("kind"), max_by("valence", "pos").alias("valence"))
    )
