"""Detect benchmark items in documents, up to a maximum character edit distance.

An item that allows k edits is split into k + 1 pieces, so any match contains at least one piece exactly.
An Aho-Corasick automaton finds all pieces in one pass over the text, and the bit-parallel algorithm of
Myers (1999) computes the exact edit distance around each hit. The benchmark is broadcast in blocks of
bounded size, so documents are never shuffled.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    explode,
    length,
    struct,
    xxhash64,
)

from tapetalk.llm.columns import split_lines, sanitize_utf8
from tapetalk.llm.memory import limit_arrow_batch_size, release_memory
from tapetalk.operators.joins import join_lookup
from tapetalk.stores.scratch import stored

BenchmarkItem = tuple[int | None, str]

# Thai, Lao, Burmese, Khmer, Japanese and Chinese have no spaces, so a word may end at any of their letters.
_SPACED_LETTER = r"[^\W฀-໿က-႟ក-៿々-ヿ㐀-鿿\U00020000-\U0003ffff]"
_INSIDE_WORD = re.compile(f"(?<={_SPACED_LETTER}){_SPACED_LETTER}")


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = 0.1,
    min_chars: int = 30,
    block_chars: int = 1_000_000,
) -> DataFrame:
    """Return the ``doc_id``, ``item_id`` and minimum edit ``distance`` for each item found in a document.

    Both ``text`` columns are compared after case folding and collapsing whitespace. An item of n
    characters matches if any substring of the document is within ``floor(error_rate * n)``
    insertions, deletions and substitutions of it. The corpus is scanned once per ``block_chars``
    characters of benchmark text.

    Items shorter than ``min_chars`` must match exactly and at word boundaries, because allowing edits
    would cause false positives. Null and blank texts never match. Null ids are reported as null,
    and each pair of ids is returned once, even if the input has duplicate rows.
    Other columns are ignored, and no rows are returned if either input is empty.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("The error rate must lie in [0, 1).")
    texts = limit_arrow_batch_size(docs.select("doc_id", "text"))
    block_matches = [
        _search_block(texts, block, error_rate, min_chars)
        for block in _iter_item_blocks(items, block_chars)
    ]
    return (
        reduce(DataFrame.union, block_matches)
        .groupBy("doc_id", "item_id")
        .agg(F.min("distance").alias("distance"))
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, error_rate: float = 0.1
) -> DataFrame:
    """Drop rows whose ``doc_id`` has a benchmark match, preserving all columns. Null ids are treated as one id."""
    join_key = struct("doc_id").alias("key")
    contaminated_keys = stored(
        find_leaks(docs, items, error_rate).select(join_key).distinct()
    )
    keyed_docs = docs.select(
        join_key, struct("*").alias("row"), xxhash64("text").alias("text_hash")
    )
    return join_lookup(
        keyed_docs, contaminated_keys, ["key"], "left_anti", spread_by="text_hash"
    ).select("row.*")


def with_long_lines(items: DataFrame, min_chars: int = 60) -> DataFrame:
    """Add each item's long lines as rows with the same id, so a question can match without its answer."""
    long_lines = F.filter(split_lines("text"), lambda line: length(line) >= min_chars)
    return items.select(
        "item_id", explode(array_union(array("text"), long_lines)).alias("text")
    )


def min_substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``.

    Each column of the distance matrix is encoded as two bit vectors: its positive and negative vertical deltas.
    """
    char_masks: dict[str, int] = {}
    for position, char in enumerate(pattern):
        char_masks[char] = char_masks.get(char, 0) | 1 << position
    all_rows_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << len(pattern) >> 1
    vert_pos, vert_neg = all_rows_mask, 0
    min_distance = distance = len(pattern)
    for char in text:
        match_mask = char_masks.get(char, 0) | vert_neg
        diag_zero = (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        if horiz_pos & last_row_mask:
            distance += 1
        elif horiz_neg & last_row_mask:
            distance -= 1
            min_distance = min(min_distance, distance)
        horiz_pos <<= 1
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos)) & all_rows_mask
        vert_neg = horiz_pos & diag_zero & all_rows_mask
    return min_distance


def _normalise_text(text: str) -> str:
    return " ".join(text.casefold().split())


def _iter_item_blocks(
    items: DataFrame, block_chars: int
) -> Iterator[list[BenchmarkItem]]:
    """Yield the normalised items in blocks. Always yields at least one block, which may be empty."""
    block: list[BenchmarkItem] = []
    char_count = 0
    for item_id, raw_text in (
        items.select(col("item_id").cast("bigint"), sanitize_utf8())
        .distinct()
        .toLocalIterator()
    ):
        text = _normalise_text(raw_text)
        if not text:
            continue
        if block and char_count + len(text) > block_chars:
            yield block
            block, char_count = [], 0
        block.append((item_id, text))
        char_count += len(text)
    yield block


def _search_block(
    docs: DataFrame, block: list[BenchmarkItem], error_rate: float, min_chars: int
) -> DataFrame:
    """Search for one block of items and materialize the matches, so the broadcast can be destroyed."""
    broadcast_block = docs.sparkSession.sparkContext.broadcast(block)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = _Matcher(broadcast_block.value, error_rate, min_chars)
        schema = pa.schema(
            {"doc_id": pa.int64(), "item_id": pa.int64(), "distance": pa.int32()}
        )
        for batch in batches:
            batch_matches = [
                {"doc_id": doc_id.as_py(), "item_id": item_id, "distance": distance}
                for doc_id, text in zip(batch["doc_id"], batch["text"])
                for item_id, distance in matcher.find(_normalise_text(text.as_py()))
            ]
            yield pa.RecordBatch.from_pylist(batch_matches, schema)
            release_memory()

    texts = docs.select(col("doc_id").cast("bigint"), sanitize_utf8().alias("text"))
    matches = stored(
        texts.mapInArrow(search_batches, "doc_id bigint, item_id bigint, distance int")
    )
    broadcast_block.destroy()
    return matches


class _Piece(NamedTuple):
    """A piece's item index and end offset in that item, plus the halves of the other pieces in its group.

    Pieces are grouped in pairs, with one group of three if needed. In any match, some group has fewer
    edits than pieces, so one of its pieces and half of another match exactly within ``reach`` characters.
    Requiring that half eliminates nearly all false positives without introducing false negatives.
    """

    item: int
    end: int
    halves: tuple[str, ...]
    reach: int


class _Matcher:
    def __init__(
        self, items: Sequence[BenchmarkItem], error_rate: float, min_chars: int
    ):
        self._items, self._min_chars = items, min_chars
        self._budgets = [
            int(round(len(text) * error_rate, 9)) if len(text) >= min_chars else 0
            for _, text in items
        ]
        pieces_by_text: dict[str, list[_Piece]] = defaultdict(list)
        for item_index, ((_, text), max_edits) in enumerate(zip(items, self._budgets)):
            for piece_text, piece in _split_into_pieces(item_index, text, max_edits):
                pieces_by_text[piece_text].append(piece)
        self._automaton = ahocorasick.Automaton()
        for piece_text, pieces in pieces_by_text.items():
            self._automaton.add_word(piece_text, pieces)
        self._automaton.make_automaton()

    def find(self, text: str) -> Iterator[tuple[int | None, int]]:
        """Yield the id and edit distance of each item that occurs in the normalised text within its edit budget."""
        candidate_starts: dict[int, set[int]] = defaultdict(set)
        for last_index, pieces in self._automaton.iter(text) if self._items else ():
            for item_index, end, halves, radius in pieces:
                context = text[max(last_index - radius, 0) : last_index + radius + 1]
                if any(map(context.__contains__, halves)):
                    candidate_starts[item_index].add(last_index + 1 - end)
        for item_index, starts in candidate_starts.items():
            (item_id, pattern), max_edits = (
                self._items[item_index],
                self._budgets[item_index],
            )
            if len(pattern) < self._min_chars:
                if any(
                    _is_whole_words(text, start, start + len(pattern))
                    for start in starts
                ):
                    yield item_id, 0
                continue
            candidates = [
                text[start:end]
                for start, end in _merge_candidate_ranges(
                    starts, len(pattern), max_edits
                )
            ]
            if any(pattern in candidate for candidate in candidates):
                yield item_id, 0
            elif (
                distance := min(
                    min_substring_edit_distance(pattern, candidate)
                    for candidate in set(candidates)
                )
            ) <= max_edits:
                yield item_id, distance


def _is_whole_words(text: str, start: int, end: int) -> bool:
    return not (_INSIDE_WORD.match(text, start) or _INSIDE_WORD.match(text, end))


def _split_into_pieces(
    item_index: int, text: str, max_edits: int
) -> Iterator[tuple[str, _Piece]]:
    num_pieces = max_edits + 1
    offsets = [len(text) * index // num_pieces for index in range(num_pieces + 1)]
    piece_texts = [text[start:end] for start, end in zip(offsets, offsets[1:])]
    group_starts = range(0, max(num_pieces - 1, 1), 2)
    for group_start, group_end in zip(group_starts, [*group_starts[1:], num_pieces]):
        radius = offsets[group_end] - offsets[group_start] + group_end - group_start
        for index in range(group_start, group_end):
            siblings = [
                piece_texts[other_index]
                for other_index in range(group_start, group_end)
                if other_index != index
            ] or [""]
            halves = tuple(
                half
                for sibling in siblings
                for half in (sibling[: len(sibling) // 2], sibling[len(sibling) // 2 :])
            )
            yield piece_texts[index], _Piece(
                item_index, offsets[index + 1], halves, radius
            )


def _merge_candidate_ranges(
    starts: set[int], pattern_length: int, max_edits: int
) -> list[list[int]]:
    """Return the candidate ranges for these start offsets, padded by ``max_edits`` and with overlaps merged."""
    ranges: list[list[int]] = []
    for start in sorted(starts):
        if ranges and start - max_edits <= ranges[-1][1]:
            ranges[-1][1] = start + pattern_length + max_edits
        else:
            ranges.append(
                [max(start - max_edits, 0), start + pattern_length + max_edits]
            )
    return ranges
