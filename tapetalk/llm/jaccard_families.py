"""Exact clustering of near-duplicates into families, using only DataFrame functions.

Computes the same connected components as :mod:`tapetalk.llm.jaccard_join`, without starting Python workers.

1. Prune texts with too many unique shingles to have a match. A subset of the shingles is enough for most texts.
2. Apply prefix filtering to the remaining texts, with shingles ordered rarest first. Two sets can only be
   similar if their prefixes overlap, and each prefix token is assigned to one cell (a group of candidates).
3. Compare each set with two pivots, which connects most of a family at a cost linear in its size.
4. Compare the sets outside a cell's largest component with the whole cell, in tiles of bounded size.
   Bit sketches prune most pairs with no false negatives. Sets already connected within a tile are not
   compared again, so a tile emits fewer links than it has sets, however many of its pairs are similar.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_intersect,
    arrays_overlap,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    log2,
    max_by,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tapetalk.llm.columns import sanitize_utf8, with_struct_fields, split_words
from tapetalk.operators.graphs import connected_components
from tapetalk.operators.joins import join_lookup
from tapetalk.session import get_shuffle_partitions, with_defaults
from tapetalk.stores.scratch import (
    coalesce_if_small,
    materialize_coalesced,
    materialize_with_metrics,
)

# Bit width of a shingle hash. A token's frequency level is packed above these bits to form its sort key.
_HASH_BITS = 57
_TOP_LEVEL = 63

# Screening samples this multiple of the largest fraction of unique shingles that a matching text can have.
_SCREENING_MARGIN = Fraction(3, 2)

_LANES_PER_PARTITION = 4
_TOKENS_PER_TILE_SET = 1000
_SKETCH_WORDS = 16

# Sort-based aggregation holds one tile in memory at a time, whereas hash aggregation would hold over a hundred.
_TILE_BY_TILE = {"spark.sql.execution.useObjectHashAggregateExec": "false"}


def jaccard_families(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_sets: int = 256,
) -> DataFrame:
    """Return each linked document's ``doc_id`` and ``family``, the minimum id in its connected component.

    Sets and links are defined as in :func:`tapetalk.llm.jaccard_join.jaccard_components`. Rows with a null
    id are dropped, and rows that share an id must have the same text. Empty input returns no rows.
    ``tile_sets`` bounds the work per task and has no effect on the result.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need at least one word, and the threshold must lie in (0, 1]."
        )
    min_jaccard = Fraction(threshold).limit_denominator(1_000_000)
    texts = docs.select(col("doc_id").cast("bigint").alias("set_id"), "text").dropna()
    unmatchable_ids = materialize_coalesced(
        _find_unmatchable_sets(_build_shingle_sets(texts, shingle_words), min_jaccard)
    )
    texts = join_lookup(
        texts, unmatchable_ids, ["set_id"], "left_anti", spread_by="set_id"
    ).dropDuplicates(["set_id"])
    sets = materialize_coalesced(_build_shingle_sets(texts, shingle_words))
    members = materialize_coalesced(
        _assign_cells(
            materialize_coalesced(_get_prefix_tokens(sets, min_jaccard)), min_jaccard
        )
    )
    components = _find_components(_find_pivot_links(members, sets, min_jaccard))

    # In cells with many unresolved sets, compare against a single block first, which finds most connections.
    for is_deferred in (col("outer_blocks") > 1, lit(False)):
        members, metrics = materialize_with_metrics(
            coalesce_if_small(_get_unresolved_members(members, components, tile_sets)),
            sets=count("*"),
            postponed=count_if(is_deferred),
        )
        if metrics["sets"]:
            num_inner_blocks = when(is_deferred, 1).otherwise(col("blocks"))
            components = _find_components(
                components.toDF("a", "b").union(
                    _tile_links(members, sets, num_inner_blocks, min_jaccard)
                )
            )
        if not metrics["postponed"]:
            break
        members = members.filter(is_deferred)
    return components.toDF("doc_id", "family")


def _meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, min_jaccard: Fraction
) -> Column:
    return (
        overlap.cast("bigint") * (min_jaccard.numerator + min_jaccard.denominator)
        >= (size + other_size) * min_jaccard.numerator
    )


def _is_similar_pair(min_jaccard: Fraction) -> Column:
    return _meets_jaccard_threshold(
        F.size(array_intersect("tokens", "other_tokens")),
        col("size"),
        col("other_size"),
        min_jaccard,
    )


def _min_overlap(min_jaccard: Fraction) -> Column:
    return expr(
        f"(size * {min_jaccard.numerator} + {min_jaccard.denominator - 1}) DIV {min_jaccard.denominator}"
    )


def _with_other_prefix(df: DataFrame, *keys: str) -> DataFrame:
    return df.toDF(*(name if name in keys else f"other_{name}" for name in df.columns))


def _build_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return the distinct shingle hashes (``tokens``) and their count (``size``) for each text that has words."""
    lowercase_text = translate(sanitize_utf8(), ascii_uppercase, ascii_lowercase)
    tokenized = with_struct_fields(
        texts, struct(split_words(lowercase_text).alias("words"))
    ).filter(F.size("words") > 0)

    # Out-of-range indices return null, which the hash ignores, so a short text produces a single shingle.
    def hash_shingle(start: Column) -> Column:
        return shiftrightunsigned(
            xxhash64(
                *(get("words", start + offset) for offset in range(shingle_words))
            ),
            64 - _HASH_BITS,
        )

    starts = sequence(lit(0), greatest(F.size("words") - shingle_words, lit(0)))
    hashed = with_struct_fields(
        tokenized,
        struct(array_distinct(transform(starts, hash_shingle)).alias("tokens")),
    )
    return hashed.select(
        "set_id", F.size("tokens").cast("bigint").alias("size"), "tokens"
    )


def _build_postings(sets: DataFrame) -> DataFrame:
    return sets.select("set_id", "size", explode("tokens").alias("token"))


def _find_unmatchable_sets(sets: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Return the ids of sets with too many unique tokens to match any other, counting only tokens with low hashes."""
    hash_cutoff = int(min((1 - min_jaccard) * _SCREENING_MARGIN, 1) * 2**_HASH_BITS)
    return (
        _build_postings(sets)
        .filter(col("token") < hash_cutoff)
        .groupBy("token")
        .agg(
            count("*").alias("sets"),
            F.min("set_id").alias("set_id"),
            F.min("size").alias("size"),
        )
        .filter("sets = 1")
        .groupBy("set_id", "size")
        .count()
        .filter(col("size") - col("count") < _min_overlap(min_jaccard))
        .select("set_id")
    )


def _get_prefix_tokens(sets: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Return each ``token`` that could be the first a set shares with a match, and the suffix length from it (``rest``)."""
    postings = _build_postings(sets)
    frequency_level = least(ceil(2 * log2("count")), lit(_TOP_LEVEL))
    shared_tokens = (
        postings.groupBy("token")
        .count()
        .filter("count > 1")
        .select("token", frequency_level.alias("level"))
    )
    sort_key = shiftleft("level", _HASH_BITS) + col("token")
    sorted_sets = (
        join_lookup(
            postings,
            materialize_coalesced(shared_tokens),
            ["token"],
            spread_by="set_id",
        )
        .groupBy("set_id", "size")
        .agg(
            sort_array(collect_list(sort_key)).alias("ranked"),
            count("*").alias("shared"),
        )
    )
    prefix_length = greatest(
        col("shared") - _min_overlap(min_jaccard) + 1, lit(0)
    ).cast("int")
    prefixes = sorted_sets.select(
        "*", posexplode(F.slice("ranked", 1, prefix_length)).alias("place", "token")
    )
    return prefixes.selectExpr("set_id", "size", "token", "shared - place AS rest")


def _assign_cells(prefixes: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Return one row per set and cell, with the set's tokens assigned to that cell (``owned``) and two pivots.

    In a similar pair, the smaller set's suffix is long enough to match a set of its own size. A token's
    cell is keyed by the ``smallest`` such set, and contains the sets whose suffix is long enough to match
    that one. Pages that share a template but have too much unique text therefore never share a cell.
    """
    size = col("size")
    suffix_length = col("rest")
    size_key = struct("size", "set_id")
    is_pivot_candidate = _meets_jaccard_threshold(
        suffix_length, size, size, min_jaccard
    )
    hash_key = struct(xxhash64("set_id").alias("lot"), "set_id")
    pivots = prefixes.groupBy("token").agg(
        F.min(when(is_pivot_candidate, size_key)).alias("smallest"),
        F.min(when(is_pivot_candidate, hash_key)).alias("drawn"),
        count("*").alias("sets"),
    )
    pivots = materialize_coalesced(
        pivots.filter("sets > 1 AND smallest IS NOT NULL").drop("sets")
    )
    return (
        join_lookup(prefixes, pivots, ["token"], spread_by="set_id")
        .filter(
            (size_key >= col("smallest"))
            & _meets_jaccard_threshold(
                suffix_length, size, col("smallest.size"), min_jaccard
            )
        )
        .groupBy(col("smallest.set_id").alias("cell"), "set_id", "size")
        .agg(
            collect_list("token").alias("owned"),
            F.max("rest").alias("rest"),
            F.min("smallest").alias("smallest"),
            F.min("drawn").alias("drawn"),
        )
    )


def _find_pivot_links(
    members: DataFrame, sets: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Find links by comparing each set with two pivots: its smallest candidate and one chosen by hash."""
    pivots = array_distinct(
        array(F.min("smallest")["set_id"], F.min("drawn")["set_id"])
    )
    pivots_by_set = members.groupBy("set_id").agg(pivots.alias("pivots"))
    pairs = pivots_by_set.select(
        "set_id", explode("pivots").alias("other_set_id")
    ).filter("set_id <> other_set_id")

    # A whole family shares the same pivots, so salt the join key and replicate the pivots to avoid skew.
    join_keys = ["other_set_id", "lane"]
    salt = pmod(
        xxhash64("set_id"),
        lit(get_shuffle_partitions(sets.sparkSession) * _LANES_PER_PARTITION),
    )
    pairs = materialize_coalesced(pairs.withColumn("lane", salt))
    replicated_pivots = (
        pairs.select(join_keys)
        .distinct()
        .join(_with_other_prefix(sets), "other_set_id")
    )
    pairs_with_tokens = pairs.join(sets, "set_id").join(
        replicated_pivots.hint("merge"), join_keys
    )
    return pairs_with_tokens.filter(_is_similar_pair(min_jaccard)).selectExpr(
        "set_id AS a", "other_set_id AS b"
    )


def _find_components(links: DataFrame) -> DataFrame:
    return connected_components(materialize_coalesced(links)).toDF("set_id", "root")


def _get_unresolved_members(
    members: DataFrame, components: DataFrame, tile_sets: int
) -> DataFrame:
    """Return the members of cells that contain multiple components, each with its component's ``root``.

    ``blocks`` is the block count for the whole cell, and ``outer_blocks`` for the sets outside its ``largest`` component.
    """
    members_with_root = members.select("cell", "set_id", "size", "owned", "rest").join(
        components, "set_id", "left"
    )
    members_with_root = materialize_coalesced(
        members_with_root.withColumn("root", coalesce("root", "set_id"))
    )
    block_fraction = greatest("size", lit(_TOKENS_PER_TILE_SET)) / (
        tile_sets * _TOKENS_PER_TILE_SET
    )
    cell_stats = (
        members_with_root.groupBy("cell", "root")
        .agg(F.sum(least(block_fraction, lit(1))).alias("load"))
        .groupBy("cell")
        .agg(
            max_by("root", "load").alias("largest"),
            ceil(F.sum("load")).alias("blocks"),
            ceil(F.sum("load") - F.max("load")).alias("outer_blocks"),
        )
    )
    return join_lookup(
        members_with_root,
        materialize_coalesced(cell_stats.filter("outer_blocks > 0")),
        ["cell"],
        spread_by="set_id",
    )


def _build_sketches(sets: DataFrame) -> DataFrame:
    """Build a ``sketch`` per set by toggling one bit per token, so Hamming distance never exceeds the symmetric difference size."""
    token_bits = _build_postings(sets).selectExpr(
        "set_id",
        f"token DIV 64 % {_SKETCH_WORDS} AS word",
        "shiftleft(1L, int(token % 64)) AS bit",
    )
    word_exprs = ", ".join(
        f"bit_xor(if(word = {word_index}, bit, 0))"
        for word_index in range(_SKETCH_WORDS)
    )
    return token_bits.groupBy("set_id").agg(
        expr(f"array({word_exprs})").alias("sketch")
    )


def _tile_links(
    members: DataFrame, sets: DataFrame, num_inner_blocks: Column, min_jaccard: Fraction
) -> DataFrame:
    """Return enough links to connect the roots of each cell's outer sets to their matches in its first ``num_inner_blocks``."""

    def assign_block(num_blocks_col: str) -> Column:
        return pmod(xxhash64("set_id", "cell"), col(num_blocks_col))

    def explode_blocks(num_blocks: Column) -> Column:
        return explode(sequence(lit(0), num_blocks - 1))

    sketches = _build_sketches(
        sets.join(members.select("set_id"), "set_id", "left_semi")
    )
    enriched_members = materialize_coalesced(members.join(sketches, "set_id")).join(
        sets.drop("size"), "set_id"
    )
    outer_sets = enriched_members.filter("root <> largest").withColumn(
        "outer_block", assign_block("outer_blocks")
    )
    inner_sets = enriched_members.withColumn("block", assign_block("blocks")).filter(
        col("block") < num_inner_blocks
    )

    # Tiles are compute-heavy for their size, so fix the partition count to prevent coalescing into a few tasks.
    tile_keys = ["cell", "outer_block", "block"]
    num_partitions = get_shuffle_partitions(sets.sparkSession)
    fields = ["root", "largest", "size", "rest", "owned", "sketch", "tokens"]
    outer_sets = outer_sets.withColumn(
        "block", explode_blocks(num_inner_blocks)
    ).repartition(num_partitions, *tile_keys)
    inner_sets = inner_sets.withColumn(
        "outer_block", explode_blocks(col("outer_blocks"))
    ).repartition(num_partitions, *tile_keys)

    # A semi join short-circuits on a set's first match, so it is the faster way to filter out unmatched sets.
    same_tile = [col(name) == col(f"other_{name}") for name in tile_keys]
    has_link = _is_linked_in_tile(col, lambda name: col(f"other_{name}"), min_jaccard)
    outer_sets = outer_sets.join(
        _with_other_prefix(inner_sets).hint("merge"),
        [*same_tile, has_link],
        "left_semi",
    )

    member_list = collect_list(struct(*fields))
    outer_sets = outer_sets.groupBy(tile_keys).agg(member_list.alias("outer"))
    inner_sets = inner_sets.groupBy(tile_keys).agg(member_list.alias("met"))
    merges = outer_sets.join(inner_sets.hint("merge"), tile_keys).select(
        explode(_find_component_merges("outer", "met", min_jaccard)).alias("roots")
    )
    links = merges.selectExpr(
        "roots[0] AS a", "explode(array_remove(roots, roots[0])) AS b"
    )
    with with_defaults(sets.sparkSession, _TILE_BY_TILE):
        return materialize_coalesced(links.distinct())


def _is_linked_in_tile(
    outer_field: Callable[[str], Column],
    inner_field: Callable[[str], Column],
    min_jaccard: Fraction,
) -> Column:
    """Check whether an outer set links to an inner set, given their field accessors. Two outer sets match in one order only."""
    hamming_distance = sum(
        bit_count(outer_field("sketch")[i].bitwiseXOR(inner_field("sketch")[i]))
        for i in range(_SKETCH_WORDS)
    )
    sizes = outer_field("size"), inner_field("size")
    max_overlap = least(
        outer_field("rest"),
        inner_field("rest"),
        shiftright(sum(sizes) - hamming_distance, 1),
    )
    is_candidate = (
        (
            (inner_field("root") == inner_field("largest"))
            | (outer_field("root") < inner_field("root"))
        )
        & _meets_jaccard_threshold(max_overlap, *sizes, min_jaccard)
        & arrays_overlap(outer_field("owned"), inner_field("owned"))
    )
    return when(
        is_candidate,
        _meets_jaccard_threshold(
            F.size(array_intersect(outer_field("tokens"), inner_field("tokens"))),
            *sizes,
            min_jaccard,
        ),
    )


def _find_component_merges(
    outer_col: str, inner_col: str, min_jaccard: Fraction
) -> Column:
    """For each outer set in a tile, return its root followed by one root per group of inner sets that it matches.

    The matched groups are merged, so a later set needs only one link to connect to all of them.
    """

    def with_group(member: Column, group: Column) -> Column:
        return struct(member.alias("set"), group.alias("group"))

    def add_outer_set(state: Column, outer_set: Column) -> Column:
        def collect_matched_root(roots: Column, candidate: Column) -> Column:
            is_new = ~array_contains(roots, candidate["group"])
            is_matched = is_new & _is_linked_in_tile(
                outer_set.getField, candidate["set"].getField, min_jaccard
            )
            return when(is_matched, array_append(roots, candidate["group"])).otherwise(
                roots
            )

        def merge_groups(roots: Column) -> Column:
            def reassign_group(candidate: Column) -> Column:
                is_matched = array_contains(roots, candidate["group"])
                return when(
                    is_matched, with_group(candidate["set"], outer_set["root"])
                ).otherwise(candidate)

            candidates = transform(state["others"], reassign_group)
            merges = array_append(state["merges"], roots)
            return struct(candidates.alias("others"), merges.alias("merges"))

        return aggregate(
            state["others"],
            array(outer_set["root"]),
            collect_matched_root,
            merge_groups,
        )

    initial_candidates = transform(
        inner_col, lambda member: with_group(member, member["root"])
    )
    initial_state = struct(
        initial_candidates.alias("others"),
        array().cast("array<array<bigint>>").alias("merges"),
    )
    return aggregate(
        outer_col, initial_state, add_outer_set, lambda state: state["merges"]
    )
