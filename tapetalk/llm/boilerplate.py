"""Boilerplate line removal, run before near-duplicate removal.

The lines of a heavily duplicated document also count as recurring. Removing them would destroy the original
and leave fragments that are no longer similar. A family (cluster) of near-duplicates therefore retains its
body lines, provided that it stays connected without its other recurring lines and will later be
deduplicated to one document. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    max_by,
    md5,
    struct,
    unhex,
    when,
    xxhash64,
)

from tapetalk.llm.jaccard_families import jaccard_families
from tapetalk.llm.line_dedup import recurring_lines, drop_selected_lines
from tapetalk.operators.joins import join_lookup
from tapetalk.stores.scratch import (
    stored,
    materialize_and_clean_up,
    materialize_coalesced,
)


def drop_boilerplate(
    docs: DataFrame,
    min_documents: int = 5,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Remove the lines found by :func:`recurring_lines`, except the body lines of near-duplicates.

    A family is a cluster from :func:`jaccard_families` of two or more distinct texts that contain
    recurring lines. Texts outside any family lose all recurring lines. A family retains a line if it
    holds the majority of the texts containing that line, or if there are fewer than ``min_documents``
    such texts when each family is counted once. After deduplicating to one text per family, no
    retained line occurs in ``min_documents`` or more texts.

    Adds ``n_lines`` and ``n_dropped``. Every row is returned, and identical texts get identical output
    regardless of id. Null and empty texts are unchanged, and empty input returns no rows.
    """
    return drop_selected_lines(
        docs,
        materialize_and_clean_up(
            _find_boilerplate_lines, docs, min_documents, shingle_words, threshold
        ),
    )


def _find_boilerplate_lines(
    docs: DataFrame, min_documents: int, shingle_words: int, threshold: float
) -> DataFrame:
    """Return the recurring lines that no family retains."""
    template_hash = unhex(md5("template"))
    lines = materialize_and_clean_up(
        lambda: recurring_lines(docs, min_documents).withColumn(
            "template", template_hash
        )
    )
    texts = texts_to_compare = stored(_get_distinct_texts(docs, lines))
    occurrences = lines.withColumns(
        {"doc_id": col("text_hash"), "spared": lit(True)}
    ).distinct()

    # Removing lines can split a family, so its texts are reclustered. Each iteration retains fewer lines.
    while True:
        families = materialize_and_clean_up(
            jaccard_families, texts_to_compare, shingle_words, threshold
        )
        flagged_lines = materialize_coalesced(
            _flag_retained_lines(occurrences, families, min_documents)
        )
        occurrences = flagged_lines.withColumn("spared", col("stays")).select(
            *occurrences.columns
        )
        needs_reclustering = expr("bool_or(stays) AND bool_or(spared AND NOT stays)")
        if (
            flagged_lines.groupBy("family")
            .agg(needs_reclustering.alias("is_shaken"))
            .filter("is_shaken")
            .isEmpty()
        ):
            break
        member_ids = materialize_coalesced(
            occurrences.filter("spared").select("doc_id").distinct()
        )
        texts = stored(
            join_lookup(texts, member_ids, ["doc_id"], "left_semi", spread_by="doc_id")
        )
        texts_to_compare = stored(
            drop_selected_lines(texts, occurrences.filter("NOT spared")).select(
                "doc_id", "text"
            )
        )

    retained_lines = stored(occurrences.filter("spared").select("text_hash", "line_no"))
    return join_lookup(
        lines.drop("template"),
        retained_lines,
        retained_lines.columns,
        "left_anti",
        spread_by="doc_id",
    )


def _get_distinct_texts(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the texts with recurring lines, using the text hash as ``doc_id`` to collapse exact duplicates."""
    first_keys = lines.groupBy("text_hash").agg(
        struct(F.min("doc_id").alias("doc_id"), "text_hash").alias("row_key")
    )
    first_keys = materialize_coalesced(first_keys.select("row_key"))
    keyed_docs = docs.select(
        struct("doc_id", xxhash64("text").alias("text_hash")).alias("row_key"), "text"
    )
    representative_docs = join_lookup(
        keyed_docs, first_keys, ["row_key"], "left_semi", spread_by="row_key"
    )
    return representative_docs.select(col("row_key.text_hash").alias("doc_id"), "text")


def _flag_retained_lines(
    occurrences: DataFrame, families: DataFrame, min_documents: int
) -> DataFrame:
    """Add each line's ``family`` (null if its text has no near-duplicate) and the retention flag ``stays``."""
    lines_with_family = materialize_coalesced(
        occurrences.join(families, "doc_id", "left")
    )
    template_stats = materialize_coalesced(
        lines_with_family.groupBy(
            "template", coalesce("family", "doc_id").alias("user")
        )
        .agg(count_distinct("doc_id").alias("texts"))
        .groupBy("template")
        .agg(
            count("*").alias("users"),
            when(2 * F.max("texts") > F.sum("texts"), max_by("user", "texts")).alias(
                "owner"
            ),
        )
    )
    is_body_line = (col("users") < min_documents) | col("owner").eqNullSafe(
        col("family")
    )
    is_retained = col("spared") & col("family").isNotNull() & is_body_line
    return join_lookup(
        lines_with_family, template_stats, ["template"], spread_by="doc_id"
    ).withColumn("stays", is_retained)
