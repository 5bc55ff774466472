"""Template-based line deduplication across documents, adapted from the Drain log parser (He et al., 2017).

The parse tree has a fixed depth: a line's token count and leading tokens determine its leaf. Drain
builds each leaf's templates incrementally, so they depend on input order. This implementation derives
them from counts instead: a token is a variable field if it is much rarer at its position in the leaf
than most other tokens in its line. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_except,
    array_join,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    element_at,
    get,
    inline_outer,
    least,
    length,
    lit,
    md5,
    posexplode,
    regexp_replace,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from tapetalk.llm.columns import (
    split_lines,
    unique_column_name,
    with_struct_fields,
    split_words,
)
from tapetalk.operators.joins import join_lookup
from tapetalk.operators.sizes import is_broadcastable, ensure_parallelism
from tapetalk.stores.scratch import stored, materialize_coalesced

WILDCARD = "<*>"


def drop_recurring_lines(
    docs: DataFrame,
    min_documents: int = 5,
    leading_tokens: int = 2,
    similarity: float = 0.7,
    max_lost_share: float = 1.0,
) -> DataFrame:
    """Remove the lines found by :func:`recurring_lines` from ``text``, and add ``n_lines`` and ``n_dropped``.

    By default all recurring lines are removed. If that would remove more than ``max_lost_share`` of a
    text's characters, only lines with over twice the document frequency of its median recurring line
    are removed. If that still exceeds the limit, the text is unchanged. The limit does not identify
    near-duplicate documents; to preserve those, use :func:`tapetalk.llm.boilerplate.drop_boilerplate`.

    Every row is returned, including duplicates and rows with a null id. Null text stays null and has
    zero lines, blank lines are never dropped, and empty input returns no rows.
    """
    return drop_selected_lines(
        docs,
        recurring_lines(docs, min_documents, leading_tokens, similarity),
        max_lost_share,
    )


def drop_selected_lines(
    docs: DataFrame, lines_to_drop: DataFrame, max_lost_share: float = 1.0
) -> DataFrame:
    """Drop lines as in :func:`drop_recurring_lines`, given a subset of the rows from :func:`recurring_lines`."""
    key_col, matches_col, lines_col, drop_indices_col = (
        unique_column_name(docs, name)
        for name in ("row_key", "found", "lines", "numbers")
    )
    rarest_first = sort_array(collect_set(struct("n_documents", "line_no")))
    doc_matches = lines_to_drop.groupBy(
        struct("doc_id", "text_hash").alias(key_col)
    ).agg(rarest_first.alias(matches_col))
    doc_matches = (
        broadcast(doc_matches) if is_broadcastable(lines_to_drop) else doc_matches
    )
    joined = with_struct_fields(
        docs.join(doc_matches, _row_key() == doc_matches[key_col], "left"),
        struct(split_lines("text").alias(lines_col)),
    )
    lines = col(lines_col)
    with_drop_indices = with_struct_fields(
        joined,
        struct(
            _select_lines_to_drop(col(matches_col), lines, max_lost_share).alias(
                drop_indices_col
            )
        ),
    )

    keep_indices = array_except(sequence(lit(0), size(lines) - 1), drop_indices_col)
    cleaned_text = array_join(transform(keep_indices, lambda index: lines[index]), "\n")
    has_drop_indices = col(drop_indices_col).isNotNull()
    output_columns = {
        "text": when(has_drop_indices, cleaned_text).otherwise(col("text")),
        "n_lines": when(col("text") != "", size(lines)).otherwise(0).cast("bigint"),
        "n_dropped": when(has_drop_indices, size(drop_indices_col))
        .otherwise(0)
        .cast("bigint"),
    }
    return with_drop_indices.withColumns(output_columns).drop(
        key_col, matches_col, lines_col, drop_indices_col
    )


def recurring_lines(
    docs: DataFrame,
    min_documents: int = 5,
    leading_tokens: int = 2,
    similarity: float = 0.7,
) -> DataFrame:
    """Find lines whose template occurs in at least ``min_documents`` distinct texts.

    Exact duplicate documents count once and are left to near-duplicate removal. Tokens containing a
    digit are masked as variable fields up front, unless the line has no other word with a letter.
    After masking, a template keeps at least the fraction ``similarity`` of a line's tokens unchanged.

    Returns ``doc_id``, ``text_hash``, ``line_no`` (zero-based), ``template`` and its ``n_documents``.
    """
    if min_documents < 2 or leading_tokens < 0 or not 0 < similarity <= 1:
        raise ValueError(
            "A template needs two documents or more, and a similarity in (0, 1]."
        )
    docs = docs.select("doc_id", "text")
    lines = stored(_get_candidate_lines(docs, min_documents, leading_tokens))
    templates = materialize_coalesced(
        _extract_templates(lines, min_documents, similarity)
    )
    occurrences = stored(
        join_lookup(
            lines.drop("leaf", "tokens"),
            templates.drop("template"),
            ["shape"],
            spread_by="doc_id",
        )
    )
    recurring = (
        occurrences.groupBy("template_id")
        .agg(count_distinct("text_hash").alias("n_documents"))
        .filter(col("n_documents") >= min_documents)
        .join(templates.select("template_id", "template").distinct(), "template_id")
    )
    matches = join_lookup(
        occurrences,
        materialize_coalesced(recurring),
        ["template_id"],
        spread_by="doc_id",
    )
    return matches.select("doc_id", "text_hash", "line_no", "template", "n_documents")


def _select_lines_to_drop(
    rarest_first: Column, lines: Column, max_lost_share: float
) -> Column:
    """Return the line numbers to drop within ``max_lost_share``, or null to leave the text unchanged."""

    def select_if_within_limit(candidates: Column) -> Column:
        dropped_chars = aggregate(
            candidates,
            lit(0),
            lambda acc, line: acc + length(lines[line["line_no"]]) + 1,
        )
        return when(
            least(dropped_chars, length("text")) <= length("text") * max_lost_share,
            candidates["line_no"],
        )

    median = get(rarest_first, shiftright(size(rarest_first) - 1, 1))["n_documents"]
    boilerplate = F.filter(rarest_first, lambda line: line["n_documents"] > 2 * median)
    return when(
        rarest_first.isNotNull(),
        coalesce(
            select_if_within_limit(rarest_first), select_if_within_limit(boilerplate)
        ),
    )


def _row_key() -> Column:
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def _digest(tokens: Column | str) -> Column:
    return unhex(md5(array_join(tokens, " ")))


def _tokens(line: Column) -> Column:
    """Tokenize a line, replacing words that contain a digit with a wildcard unless no letters would remain."""
    masked = regexp_replace(line, r"(?<!\S)[^\s0-9]*+[0-9]\S*+", WILDCARD)
    has_fields = line.rlike("[0-9]") & masked.rlike(r"\p{L}")
    return split_words(when(has_fields, masked).otherwise(line))


def _get_candidate_lines(
    docs: DataFrame, min_documents: int, leading_tokens: int
) -> DataFrame:
    """Return the tokenized lines of leaves that are large enough to contain a recurring template.

    Most prose lines are the only line in their leaf, so only their hash is ever shuffled.
    """
    numbered = with_struct_fields(
        ensure_parallelism(docs), struct(_row_key().alias("row_key"))
    ).select("row_key", posexplode(split_lines("text")).alias("line_no", "line"))
    tokenized = with_struct_fields(
        numbered, struct(_tokens(col("line")).alias("tokens"))
    )
    leaf = xxhash64(size("tokens"), F.slice("tokens", 1, leading_tokens))
    line_leaves = stored(
        tokenized.filter(size("tokens") > 0).select(
            "row_key.*", "line_no", leaf.alias("leaf")
        )
    )
    frequent_leaves = materialize_coalesced(
        line_leaves.groupBy("leaf")
        .count()
        .filter(col("count") >= min_documents)
        .select("leaf")
    )
    doc_positions = (
        join_lookup(
            line_leaves, frequent_leaves, ["leaf"], "left_semi", spread_by="doc_id"
        )
        .groupBy(struct("doc_id", "text_hash").alias("row_key"))
        .agg(collect_set(struct("line_no", "leaf")).alias("places"))
    )
    with_lines = with_struct_fields(
        docs.join(doc_positions, _row_key() == doc_positions["row_key"]),
        struct(split_lines("text").alias("lines")),
    )
    line_structs = transform(
        "places",
        lambda position: position.withField("line", col("lines")[position["line_no"]]),
    )
    candidates = with_lines.select("row_key.*", inline_outer(line_structs))
    candidates = with_struct_fields(
        candidates, struct(_tokens(col("line")).alias("tokens"))
    ).drop("line")
    return candidates.withColumn("shape", _digest("tokens"))


def _extract_templates(
    lines: DataFrame, min_documents: int, similarity: float
) -> DataFrame:
    """Extract a template for each distinct token sequence (``shape``) that has enough frequent tokens."""
    weights = lines.groupBy("shape").agg(count_distinct("text_hash").alias("weight"))
    shapes = (
        lines.select("shape", "leaf", "tokens")
        .dropDuplicates(["shape"])
        .join(weights, "shape")
    )
    tokens = materialize_coalesced(shapes).select(
        "shape", "weight", "leaf", posexplode("tokens").alias("place", "token")
    )
    tokens = tokens.withColumn("slot", xxhash64("leaf", "place", "token"))
    frequent_slots = (
        tokens.groupBy("slot")
        .agg(F.sum("weight").alias("support"))
        .filter(col("support") >= min_documents)
    )
    with_support = join_lookup(
        tokens,
        materialize_coalesced(frequent_slots),
        ["slot"],
        "left",
        spread_by="shape",
    )
    with_support = with_support.fillna({"support": 0})

    # A line's level is the highest support reached by at least the required fraction of its tokens.
    min_tokens = ceil(size("cells") * lit(similarity).cast("decimal(7,6)")).cast("int")
    support_level = element_at(sort_array(col("cells.support"), asc=False), min_tokens)
    template_tokens = transform(
        "cells",
        lambda entry: when(
            2 * entry["support"] > col("level"), entry["token"]
        ).otherwise(WILDCARD),
    )
    tokens_by_shape = with_support.groupBy("shape").agg(
        sort_array(collect_list(struct("place", "token", "support"))).alias("cells")
    )
    return (
        with_struct_fields(tokens_by_shape, struct(support_level.alias("level")))
        .filter("level > 0")
        .select(
            "shape",
            _digest(template_tokens).alias("template_id"),
            array_join(template_tokens, " ").alias("template"),
        )
    )
