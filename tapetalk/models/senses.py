"""Unsupervised word sense disambiguation: decide whether a matched word refers to the stock.

Cashtags such as ``$AAPL`` are unambiguous, so their context words are used to model the stock
sense against the background distribution of all text. For each spelling of a ticker or name, the
most likely stock-sense share is then estimated from the contexts of its occurrences. Spellings with
a high share are always accepted. For the rest, such as "apple", each occurrence is classified separately.

A match is always a false positive if it is only a prefix of another stock's ticker or name, such as
"BRK" in "BRK-B". Otherwise, cashtags and multi-word names are always accepted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    endswith,
    exp,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    log,
    lower,
    max_by,
    posexplode,
    regexp_extract_all,
    reverse,
    translate,
    when,
)

from tapetalk.functions.text import NO_WORD_AFTER, NO_WORD_BEFORE, WORD_CHARACTER
from tapetalk.operators.comments import drop_comment_stubs, select_comment_texts
from tapetalk.operators.joins import join_dictionary, join_lookup
from tapetalk.operators.mentions import (
    MATCH_COLUMNS,
    find_mentions,
    explode_by_stock,
    with_matches,
)
from tapetalk.stores.scratch import checkpointed, stored, materialize_with_metrics

# A word includes any leading dollar sign and inner hyphens or dots, but not a possessive suffix.
# A sentence boundary produces an empty token.
_WORD = rf"(?:(?=\$){NO_WORD_BEFORE}\$)?{WORD_CHARACTER}+(?:[-.]{WORD_CHARACTER}+)*+"
_PIECE = rf"({_WORD})(?:['’][sS]{NO_WORD_AFTER})?|[.!?\n]"
_BREAK = ""

# Token offsets that form a word's context window. A slot is a zero-based index into this tuple.
_CONTEXT_OFFSETS = (-2, -1, 1, 2)

_CANDIDATE_SHARES = (0.02, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.99)

# The threshold is below 1 because even an unambiguous name appears in some unusual contexts.
_TRUSTED_SHARE = 0.8

# Prior pseudocount of stock-sense occurrences for each spelling.
_STOCK_SENSE_BIAS = 10


def classify_mentions(comments: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return ``mention_count`` and the number of false positives for each comment and matched stock.

    ``lowest_probability`` is the minimum stock-sense probability across those matches.
    """
    comments = drop_comment_stubs(comments)
    matched = with_matches(
        select_comment_texts(comments),
        _with_url_slugs(watchlist),
        keep_text=True,
        longest_first=True,
    )
    matched = checkpointed(
        matched.withColumn("pieces", regexp_extract_all("body", lit(_PIECE), 1)).drop(
            "body"
        )
    )
    words = _explode_with_context(matched)
    occurrences, metrics = materialize_with_metrics(
        _find_stock_word_occurrences(words, watchlist), cashtags=count_if("is_cashtag")
    )
    weights = _context_weights(
        occurrences.filter("is_cashtag"), metrics["cashtags"], words
    )
    evidence = stored(
        _sum_context_weights(occurrences.filter(~col("is_cashtag")), weights)
    )

    share = col("share")
    ambiguous = stored(_estimate_stock_shares(evidence).filter(share < _TRUSTED_SHARE))
    probability = share / (share + (1 - share) * exp(-col("evidence")))
    predictions = (
        join_lookup(evidence, ambiguous, ["spelling"], spread_by="comment_id")
        .groupBy("comment_id", "stock")
        .agg(
            count_if(probability < 0.5).alias("false"),
            F.min(probability).alias("lowest"),
        )
    )
    full_matches = explode_by_stock(matched.drop("pieces")).selectExpr(
        "comment_id", "stock", "mention_count AS whole"
    )
    true_count = least(greatest(col("whole") - col("false"), lit(0)), "mention_count")
    return (
        find_mentions(comments, watchlist)
        .join(full_matches, ["comment_id", "stock"], "left")
        .join(predictions, ["comment_id", "stock"], "left")
        .fillna({"whole": 0, "false": 0, "lowest": 1.0})
        .select(
            "comment_id",
            "stock",
            "mention_count",
            (col("mention_count") - true_count).cast("int").alias("false_count"),
            expr("if(whole < mention_count, 0D, lowest)").alias("lowest_probability"),
        )
    )


def drop_false_mentions(classified: DataFrame) -> DataFrame:
    """Subtract false positives from ``mention_count`` and drop rows with no mentions left."""
    true_count = col("mention_count") - col("false_count")
    return classified.withColumn("mention_count", true_count).filter(
        col("mention_count") > 0
    )


def _with_url_slugs(watchlist: DataFrame) -> DataFrame:
    """Add a row with the hyphenated URL slug of each multi-word company name."""
    multi_word = watchlist.filter(col("company").contains(" "))
    return watchlist.union(
        multi_word.withColumn("company", translate("company", " ", "-"))
    )


def _explode_with_context(matched: DataFrame) -> DataFrame:
    """Explode comments to one row per word, with its neighbouring tokens in ``context``."""
    neighbours = [
        coalesce(get("pieces", col("place") + offset), lit(_BREAK))
        for offset in _CONTEXT_OFFSETS
    ]
    tokens = matched.select("*", posexplode("pieces").alias("place", "spelling"))
    return tokens.filter(col("spelling") != _BREAK).select(
        "comment_id",
        *MATCH_COLUMNS,
        "place",
        "spelling",
        lower("spelling").alias("word"),
        array(*map(lower, neighbours)).alias("context"),
        *(
            (neighbour == _BREAK).alias(f"break_{slot}")
            for slot, neighbour in enumerate(neighbours)
        ),
    )


def _find_stock_word_occurrences(words: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return occurrences of a matched stock's cashtag, ticker or single-word company name."""
    stack_expr = "stack(3, 'cashtag', lower('$' || ticker), 'symbol', lower(ticker), 'name', lower(company))"
    stock_words = watchlist.selectExpr(
        "ticker AS stock", f"{stack_expr} AS (kind, word)"
    )
    stock, kind = col("stock"), col("kind")
    is_match = when(kind == "name", array_contains("by_name", stock)).otherwise(
        array_contains("by_symbol", stock) & endswith("spelling", stock)
    )
    return (
        join_dictionary(words, stock_words, "word")
        .filter(is_match)
        .select(
            "comment_id",
            "stock",
            "place",
            "kind",
            "spelling",
            "context",
            (kind == "cashtag").alias("is_cashtag"),
        )
    )


def _context_weights(
    cashtags: DataFrame, cashtag_count: int, words: DataFrame
) -> DataFrame:
    """Compute the smoothed log ratio of cashtag-context frequency to background frequency per slot and neighbour."""
    slots = cashtags.select(posexplode("context").alias("slot", "neighbour"))
    observed = coalesce("count", lit(0))
    expected = col("rate") * cashtag_count
    return stored(
        _compute_background_rates(words)
        .join(slots.groupBy("slot", "neighbour").count(), ["slot", "neighbour"], "left")
        .select(
            "slot", "neighbour", log((observed + 1) / (expected + 1)).alias("weight")
        )
        .filter(F.abs("weight") > 0.1)
    )


def _compute_background_rates(words: DataFrame) -> DataFrame:
    """Compute the background ``rate`` of each ``neighbour`` in each ``slot`` across all words.

    A word fills another word's slot unless it has a sentence boundary at the opposite offset. Counting
    words and their surrounding boundaries is therefore enough, and avoids aggregating every word pair.
    """
    break_counts = array(
        *(count_if(f"break_{slot}") for slot in range(len(_CONTEXT_OFFSETS)))
    )
    word_counts = words.groupBy("word").agg(
        count("*").alias("uses"), break_counts.alias("breaks")
    )
    word_counts, metrics = materialize_with_metrics(word_counts, words=F.sum("uses"))
    opposite_breaks = word_counts.select(
        "*", posexplode(reverse("breaks")).alias("slot", "facing_break")
    )
    neighbour_counts = opposite_breaks.select(
        "slot", "word", (col("uses") - col("facing_break")).alias("times")
    )
    breaks_by_slot = word_counts.select(
        posexplode("breaks").alias("slot", "times")
    ).groupBy("slot")
    return neighbour_counts.union(
        breaks_by_slot.agg(lit(_BREAK), F.sum("times"))
    ).select(
        "slot",
        col("word").alias("neighbour"),
        (col("times") / (metrics["words"] or 1)).alias("rate"),
    )


def _sum_context_weights(occurrences: DataFrame, weights: DataFrame) -> DataFrame:
    """Sum each occurrence's context weights into ``evidence``, rounded to one decimal place."""
    key_cols = ["comment_id", "stock", "place", "kind", "spelling"]
    slots = occurrences.select(
        *key_cols, posexplode("context").alias("slot", "neighbour")
    )
    weighted_slots = join_lookup(
        slots, weights, ["slot", "neighbour"], "left", spread_by="comment_id"
    )
    return weighted_slots.groupBy(*key_cols).agg(
        F.round(coalesce(F.sum("weight"), lit(0.0)), 1).alias("evidence")
    )


def _estimate_stock_shares(evidence: DataFrame) -> DataFrame:
    """Find each spelling's maximum a posteriori stock-sense ``share`` by grid search."""
    share = col("share")
    log_likelihood = F.sum(col("count") * log(share * exp("evidence") + 1 - share))
    return (
        evidence.groupBy("spelling", "evidence")
        .count()
        .withColumn("share", explode(lit(list(_CANDIDATE_SHARES))))
        .groupBy("spelling", "share")
        .agg((log_likelihood + _STOCK_SENSE_BIAS * log(share)).alias("likelihood"))
        .groupBy("spelling")
        .agg(max_by("share", "likelihood").alias("share"))
    )
