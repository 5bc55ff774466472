"""Exact Jaccard similarity self-join on word n-grams, using prefix filtering and tries.

1. Shingles are sorted by global frequency, rarest first. Two sets can only be similar if their
   prefixes overlap, so a document whose prefix tokens occur nowhere else is pruned immediately.
2. Documents with the same size and the same shared shingles have the same matches. They form an
   equivalence class, and only one representative is compared. This covers exact duplicates and pages
   that differ only in a serial number.
3. Each prefix token is assigned to one cell (a logical partition). The tokens of a near-duplicate
   cluster mostly share a cell, so each set is shuffled about once. Large cells are split into blocks,
   and each pair of blocks forms a tile of bounded size.
4. Each tile indexes its sets in a trie and traverses it (:mod:`tapetalk.llm.set_trie`). A pair is
   counted exactly once, in the cell that owns its first common token.
5. Tiles emit a link count and one spanning edge per set, so the pairs are never materialized.

Counting a cluster's links requires all of its tiles, which is quadratic in the cluster size. Finding
only its connected component is cheaper, because sets that are already connected need not be compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from hashlib import blake2b
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from tapetalk.llm.columns import unique_column_name
from tapetalk.llm.set_trie import OrderedSets, find_similar_sets
from tapetalk.llm.shards import ShardRequests, Shard, ShardedCorpus
from tapetalk.llm.texts import (
    Words,
    lengths_to_offsets,
    run_starts,
    iter_slices,
    window_hashes,
)
from tapetalk.operators.graphs import connected_components
from tapetalk.operators.joins import join_lookup
from tapetalk.operators.ordered import top_n_per_group
from tapetalk.stores.scratch import (
    stored,
    materialize_and_clean_up,
    materialize_coalesced,
)

# A shard encodes each shingle as 28 hash bits followed by the rounded log2 of its count. The counts
# only determine the sort order, so neither rounding nor collisions in these bits affect the result.
_TALLY = np.dtype("<u4")
_COUNT_BITS = 4

# A token packs a frequency level above 57 bits of the shingle's hash. Level 0 means "in one document".
_HASH_BITS = 57
_TOP_LEVEL = 63

_TOKENS_PER_TILE_SET = 1000

# The connectivity pre-pass sends each set to three tiles, so it only helps cells with more blocks than that.
_FEW_BLOCKS = 3


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_sets: int = 256,
    count_links: bool = True,
) -> DataFrame:
    """Link documents with a Jaccard similarity of at least ``threshold`` and find their connected components.

    A document's shingle set contains its distinct n-grams of ``shingle_words`` words, after ASCII
    lowercasing. A shorter document becomes a single shingle. A document with no words or null text
    has an empty set and no links. Shingles are compared by 57-bit hashes.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its
    connected component) and ``n_links``. Rows with a null id are dropped, and rows with the same id
    are deduplicated by keeping the maximum text. Other columns are ignored, and empty input returns
    no rows. ``tile_sets`` limits the work per task and does not affect the result.

    If ``count_links`` is false, ``n_links`` is omitted. The components are the same, but the cost of
    a large near-duplicate cluster is linear in its size rather than quadratic.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need at least one word, and the threshold must lie in (0, 1]."
        )
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    sets = stored(_build_ordered_sets(docs, shingle_words, min_similarity))
    candidates = sets.filter(col("digest").isNotNull())
    classes = materialize_coalesced(
        candidates.groupBy("digest").agg(
            F.min("doc_id").alias("set_id"), count("*").alias("copies")
        )
    )
    representatives = candidates.withColumnRenamed("doc_id", "set_id").join(
        classes.drop("digest"), "set_id"
    )

    def compare_tiles(tiles: DataFrame) -> DataFrame:
        grouped = tiles.join(
            representatives.select("set_id", "copies", "tokens"), "set_id"
        ).groupBy("cell", "low", "high")
        schema = "set_id bigint, root bigint, links bigint"
        return stored(
            grouped.applyInArrow(lambda tile: _join_tile(tile, min_similarity), schema)
        )

    members = _with_block_counts(
        _assign_cells(representatives).withColumn("connected", lit(False)), tile_sets
    )
    components = (
        _merge_components(compare_tiles(_build_tiles(members)))
        if count_links
        else _find_component_links(members, compare_tiles, tile_sets)
    )
    result = _expand_to_documents(
        sets, materialize_coalesced(classes.join(components, "set_id", "left"))
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per component of :func:`jaccard_components`, preserving all columns.

    The row with the minimum id is kept, with ties broken by the maximum text.
    """
    components = materialize_and_clean_up(
        lambda: jaccard_components(docs, shingle_words, threshold, count_links=False)
    )
    representatives = components.filter("doc_id = component_id")
    temp_col = unique_column_name(docs, "place")
    deduplicated = top_n_per_group(
        docs, ["doc_id"], [col("text").desc()], 1, temp_col
    ).drop(temp_col)
    return deduplicated.join(
        representatives.select(col("doc_id").alias(temp_col)),
        col("doc_id") == col(temp_col),
        "left_semi",
    )


class _ShingleIndex:
    """The distinct shingles of each document in a shard, grouped by hash."""

    def __init__(self, shard: Shard, shingle_words: int):
        sets = [
            shingles
            for text_slice in iter_slices(shard.texts)
            for shingles in _iter_shingle_sets(shard.texts[text_slice], shingle_words)
        ]
        self.sizes = np.array([len(shingles) for shingles in sets])
        self.keys, self.groups = np.unique(np.concatenate(sets), return_inverse=True)

    def tallies(self) -> ShardRequests:
        exponents = np.minimum(
            np.rint(np.log2(np.bincount(self.groups))), 2**_COUNT_BITS - 1
        )
        return ShardRequests(
            self.keys,
            self.keys.astype(_TALLY) << _COUNT_BITS | exponents.astype(_TALLY),
        )


def _iter_shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    words = Words(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    shingle_hashes = window_hashes(word_hashes, shingle_words)
    for start, stop in zip(words.bounds, words.bounds[1:]):
        if stop - start >= shingle_words:
            sorted_hashes = np.sort(shingle_hashes[start : stop - shingle_words + 1])
            yield sorted_hashes[run_starts(sorted_hashes)]
        else:
            yield window_hashes(word_hashes[start:stop], max(stop - start, 1))


def _frequency_levels(tallies: np.ndarray) -> np.ndarray:
    _, group_ids = np.unique(tallies >> _COUNT_BITS, return_inverse=True)
    frequencies = np.bincount(group_ids, 1 << tallies % 2**_COUNT_BITS)
    return np.minimum(np.ceil(2 * np.log2(frequencies)), _TOP_LEVEL)[group_ids]


def _build_ordered_sets(
    docs: DataFrame, shingle_words: int, min_similarity: Fraction
) -> DataFrame:
    """Return each document's set size and, for join candidates, its equivalence class ``digest``.

    The first document of a class in each shard also carries the shared ``tokens`` and their ``prefix``.
    """

    def build_shard_sets(shard: Shard) -> pa.Table:
        shingles = _ShingleIndex(shard, shingle_words)
        levels = shard.answers[0].astype(np.int64)
        tokens = (
            levels << _HASH_BITS
            | (shingles.keys % np.uint64(2**_HASH_BITS)).astype(np.int64)
        )[shingles.groups]
        offsets = lengths_to_offsets(shingles.sizes)
        seen_digests = set()
        rows = []
        for doc_id, size, start in zip(
            shard.ids.tolist(), shingles.sizes.tolist(), offsets
        ):
            doc_tokens = tokens[start : start + size]
            shared_tokens = doc_tokens[doc_tokens >> _HASH_BITS > 0]
            row = {"doc_id": doc_id, "size": size}
            prefix_length = len(shared_tokens) - ceil(min_similarity * size) + 1
            if size and prefix_length > 0:
                shared_tokens.sort()
                row["digest"] = blake2b(
                    np.append(shared_tokens, size).tobytes(), digest_size=16
                ).digest()
                row["copies_link"] = len(shared_tokens) >= min_similarity * (
                    2 * size - len(shared_tokens)
                )
                if row["digest"] not in seen_digests:
                    seen_digests.add(row["digest"])
                    row |= {
                        "prefix": shared_tokens[:prefix_length],
                        "tokens": shared_tokens.tobytes(),
                    }
            rows.append(row)
        types = {
            "doc_id": pa.int64(),
            "size": pa.int64(),
            "digest": pa.binary(),
            "copies_link": pa.bool_(),
        }
        return pa.Table.from_pylist(
            rows,
            pa.schema(types | {"prefix": pa.list_(pa.int64()), "tokens": pa.binary()}),
        )

    corpus = ShardedCorpus(docs)
    levels = corpus.ask(
        lambda shard: _ShingleIndex(shard, shingle_words).tallies(),
        _TALLY,
        _frequency_levels,
    )
    schema = "doc_id bigint, size bigint, digest binary, copies_link boolean, prefix array<bigint>, tokens binary"
    return corpus.map(build_shard_sets, schema, levels)


def _assign_cells(representatives: DataFrame) -> DataFrame:
    """Return one row per set and cell, with the set's prefix tokens for that cell in ``owned``.

    A token's cell id is the minimum set id within two hops, where a hop leads to the sets that share
    a prefix token. Unlike connected components, these cells cannot grow through long transitive chains.
    """
    postings = stored(
        representatives.select("set_id", "size", explode("prefix").alias("token"))
    )
    token_stats = postings.groupBy("token").agg(
        F.min("set_id").alias("nearest"), count("*").alias("sets")
    )
    shared_tokens = materialize_coalesced(token_stats.filter("sets > 1").drop("sets"))
    shared_postings = join_lookup(
        postings, shared_tokens, ["token"], spread_by="set_id"
    )
    shared_postings = materialize_coalesced(
        shared_postings.withColumn(
            "nearest", F.min("nearest").over(Window.partitionBy("set_id"))
        )
    )
    token_cells = materialize_coalesced(
        shared_postings.groupBy("token").agg(F.min("nearest").alias("cell"))
    )
    assigned = join_lookup(shared_postings, token_cells, ["token"], spread_by="set_id")
    return materialize_coalesced(
        assigned.groupBy("cell", "set_id", "size").agg(
            collect_list("token").alias("owned")
        )
    )


def _with_block_counts(members: DataFrame, tile_sets: int) -> DataFrame:
    """Add each cell's block counts: ``closed`` for its ``connected`` sets and ``open`` for the rest."""

    def count_blocks(condition: Column) -> Column:
        weight = F.sum(
            when(condition, greatest("size", lit(_TOKENS_PER_TILE_SET))).otherwise(0)
        )
        return least(
            F.ceil(weight / (tile_sets * _TOKENS_PER_TILE_SET)), count_if(condition)
        )

    is_connected = col("connected")
    block_counts = members.groupBy("cell").agg(
        count_blocks(~is_connected).alias("open"),
        count_blocks(is_connected).alias("closed"),
    )
    return join_lookup(
        members, materialize_coalesced(block_counts), ["cell"], spread_by="set_id"
    )


def _block_id(block_count_col: str, salt: int = 0) -> Column:
    return pmod(xxhash64("set_id", "cell", lit(salt)), col(block_count_col))


def _sent(members: DataFrame, block: Column, others: Column) -> DataFrame:
    """Replicate each set to the ``(low, high)`` tiles that pair its ``block`` with each of ``others``."""
    paired = members.withColumn("block", block).withColumn("other", explode(others))
    return paired.selectExpr(
        "cell",
        "set_id",
        "size",
        "owned",
        "block",
        "least(block, other) AS low",
        "greatest(block, other) AS high",
    )


def _build_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that cover each pair of sets in a cell once, unless both are ``connected``."""
    is_connected = col("connected")
    block = when(is_connected, col("open") + _block_id("closed")).otherwise(
        _block_id("open")
    )
    return _sent(
        members.filter("open > 0"),
        block,
        expr("sequence(0, open + if(connected, 0, closed) - 1)"),
    )


def _find_component_links(
    members: DataFrame, compare_tiles: Callable[[DataFrame], DataFrame], tile_sets: int
) -> DataFrame:
    """Find enough links to compute exact connected components.

    Each large cell is hash-partitioned into blocks twice, with different salts, and each block is
    self-joined. The two partitionings overlap, which connects a near-duplicate cluster. Sets left
    outside the cell's largest component are then compared with every set in the cell.
    """
    is_large = col("open") > _FEW_BLOCKS
    large_cells = members.filter(is_large)
    self_join_tiles = _sent(
        large_cells,
        explode(array(_block_id("open"), col("open") + _block_id("open", 1))),
        array("block"),
    )
    components = _merge_components(
        compare_tiles(_build_tiles(members.filter(~is_large)).union(self_join_tiles))
    )
    if large_cells.isEmpty():
        return components

    components = materialize_coalesced(components)
    with_roots = large_cells.drop("open", "closed").join(
        components.drop("links"), "set_id", "left"
    )
    with_roots = materialize_coalesced(
        with_roots.withColumn("root", coalesce("root", "set_id"))
    )
    component_sizes = with_roots.groupBy("cell", "root").count()
    largest = materialize_coalesced(
        component_sizes.groupBy("cell").agg(
            max_by("root", struct("count", "root")).alias("largest")
        )
    )
    with_largest = join_lookup(with_roots, largest, ["cell"], spread_by="set_id")
    remaining_tiles = _build_tiles(
        _with_block_counts(
            with_largest.withColumn("connected", expr("root = largest")), tile_sets
        )
    )
    return _merge_components(components.unionByName(compare_tiles(remaining_tiles)))


def _merge_components(tile_results: DataFrame) -> DataFrame:
    """Return one row per linked set, with its total ``links`` and its component's minimum id as ``root``."""
    edges = tile_results.filter("set_id <> root").select(
        col("set_id").alias("a"), col("root").alias("b")
    )
    roots = connected_components(edges).toDF("set_id", "root")
    return (
        tile_results.groupBy("set_id")
        .agg(F.sum("links").alias("links"))
        .join(roots, "set_id")
    )


def _join_tile(tile: pa.Table, min_similarity: Fraction) -> pa.Table:
    """Return each linked set in a tile, with its linked document count and minimum reachable set id."""
    tile = tile.sort_by("block")
    ids, copies, sizes, blocks = (
        tile[name].to_numpy() for name in ("set_id", "copies", "size", "block")
    )
    tokens = [np.frombuffer(packed, np.int64) for packed in tile["tokens"].to_pylist()]
    owned_tokens = np.sort(pc.list_flatten(tile["owned"]).to_numpy())
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    split = int(np.searchsorted(blocks, high))

    if low == high:
        matches = find_similar_sets(
            OrderedSets(tokens, sizes), None, min_similarity, owned_tokens
        )
    elif 0 < split < len(ids):
        sides = OrderedSets(tokens[:split], sizes[:split]), OrderedSets(
            tokens[split:], sizes[split:]
        )
        matches = find_similar_sets(*sides, min_similarity, owned_tokens)
    else:
        matches = ()

    roots = ids.copy()
    link_counts = np.zeros(len(ids), np.int64)
    for build_row, probes in matches:
        probe_rows = probes + split
        link_counts[build_row] += copies[probe_rows].sum()
        link_counts[probe_rows] += copies[build_row]
        roots_to_merge = np.append(roots[probe_rows], roots[build_row])
        if roots_to_merge.min() < roots_to_merge.max():
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.table({"set_id": ids, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def _expand_to_documents(sets: DataFrame, classes: DataFrame) -> DataFrame:
    sets = sets.drop("prefix", "tokens")
    candidates = join_lookup(
        sets.filter(col("digest").isNotNull()), classes, ["digest"], spread_by="doc_id"
    )
    all_docs = candidates.unionByName(
        sets.filter(col("digest").isNull()), allowMissingColumns=True
    )
    link_count = coalesce("links", lit(0)) + when(
        col("copies_link"), col("copies") - 1
    ).otherwise(0)
    component_id = when(link_count > 0, coalesce("root", "set_id")).otherwise(
        col("doc_id")
    )
    return all_docs.select(
        "doc_id",
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        link_count.alias("n_links"),
    )
