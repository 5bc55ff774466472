"""Substring deduplication using fixed-size blocks as anchors.

1. Split each document into non-overlapping reference blocks of half the minimum duplicate length,
   so that every occurrence of a duplicate contains at least one full block.
2. Probe the block index with every rolling window of the same width.
3. Extend hits in both directions. A block may have millions of hits, so pairwise comparison is
   avoided: extensions of the minimum duplicate length are grouped by fingerprint, and all but the
   earliest in each group are duplicates. Overlapping duplicates are then merged into maximal spans.

Step 3 only processes the windows around hits. Unique text costs four bytes of shuffle data
per word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tapetalk.llm.shards import ShardRequests, Shard, ShardedCorpus
from tapetalk.llm.texts import (
    Words,
    lengths_to_offsets,
    mix64,
    positions_in_runs,
    window_hashes,
)

# A probe packs 30 bits of the window hash and two flag bits. A hash collision only costs an extra extension.
_PROBE_DTYPE = np.dtype("<u4")
_IS_BLOCK, _RECURS, _FLAG_BITS = 1, 2, 2

# An extension is identified by its bucket and a 64-bit fingerprint. Bucket size does not grow with
# the corpus, so the collision probability per window stays near 1 in 10^13.
_EXTENSION_DTYPE = np.dtype([("fingerprint", "<u8"), ("doc_id", "<i8")])

_RESULT_SCHEMA = "doc_id bigint, n_words bigint, n_removed bigint, repeats array<struct<start:bigint,end:bigint>>, text string"


def remove_repeats(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """Remove every word covered by a window of ``min_words`` words that has an earlier occurrence.

    Occurrences are ordered by document id, then by position. Windows are compared on the original
    input, so the first occurrence of a passage is kept unless it overlaps another duplicate.

    Returns one row per document with ``doc_id``, ``n_words``, ``n_removed``, the maximal removed
    spans as ``repeats`` (word offsets, end exclusive), and the remaining ``text``. Words are removed
    together with their trailing whitespace; all other formatting is preserved.

    Null text is treated as empty, and texts shorter than the window are unchanged. Rows with a null
    id are dropped, and rows are deduplicated by id, keeping the lexicographically greatest text.
    Other columns are ignored, and empty input returns no rows.
    """
    if min_words < 1:
        raise ValueError("A repeat must be at least one word long.")
    corpus = ShardedCorpus(docs)
    hits = corpus.ask(
        lambda shard: _WindowIndex(shard, min_words).probes(),
        _PROBE_DTYPE,
        _probe_index,
    )
    duplicate_flags = corpus.ask(
        lambda shard: _ExtensionIndex(shard, min_words).questions(),
        _EXTENSION_DTYPE,
        _occurs_in_earlier_document,
        hits,
    )
    return corpus.map(
        lambda shard: _remove_duplicate_spans(shard, min_words),
        _RESULT_SCHEMA,
        hits,
        duplicate_flags,
    )


class _WindowIndex:
    """Index of a shard's block-width rolling windows, grouped by hash."""

    def __init__(self, shard: Shard, min_words: int):
        self.width = (min_words + 1) // 2
        self.words = Words(shard.texts)
        self.hashes = window_hashes(self.words.hashes(), self.width)
        self.starts = self.words.window_starts(self.width)
        self.keys, self.groups = np.unique(
            self.hashes[self.starts], return_inverse=True
        )

    def probes(self) -> ShardRequests:
        is_block = positions_in_runs(self.words.counts)[self.starts] % self.width == 0
        probes = self.keys.astype(_PROBE_DTYPE) << _FLAG_BITS
        probes[self.groups[is_block]] |= _IS_BLOCK
        probes[np.bincount(self.groups) > 1] |= _RECURS
        return ShardRequests(self.keys, probes)


def _probe_index(probes: np.ndarray) -> np.ndarray:
    """Flag both sides of each hit: windows that match a block at another position, and the matched blocks."""
    unique_hashes, group_ids = np.unique(probes >> _FLAG_BITS, return_inverse=True)
    in_index = np.zeros(len(unique_hashes), bool)
    in_index[group_ids[probes & _IS_BLOCK != 0]] = True
    has_duplicate = (np.bincount(group_ids) > 1)[group_ids] | (probes & _RECURS != 0)
    return in_index[group_ids] & has_duplicate


class _ExtensionIndex:
    """Index of the full-length windows around a shard's hits, grouped by hash."""

    def __init__(self, shard: Shard, min_words: int):
        windows = _WindowIndex(shard, min_words)
        self.words, self._ids = windows.words, shard.ids
        is_hit = np.zeros(len(self.words.starts), bool)
        is_hit[windows.starts] = shard.answers[0][windows.groups]
        cumulative_hits = lengths_to_offsets(is_hit)
        starts = self.words.window_starts(min_words)
        self.starts = starts[
            cumulative_hits[starts + windows.width] > cumulative_hits[starts]
        ]

        head = windows.hashes[self.starts]
        tail = windows.hashes[self.starts + min_words - windows.width]
        self._keys, self._firsts, self._groups = np.unique(
            mix64(head) + tail, return_index=True, return_inverse=True
        )
        self._fingerprints = head[self._firsts] ^ mix64(~tail[self._firsts])

    def questions(self) -> ShardRequests:
        records = np.empty(len(self._keys), _EXTENSION_DTYPE)
        records["fingerprint"] = self._fingerprints
        records["doc_id"] = self._ids[self.words.owners()[self.starts[self._firsts]]]
        return ShardRequests(self._keys, records)

    def repeated(self, in_earlier_doc: np.ndarray) -> np.ndarray:
        """Return the start offsets of all extensions except each one's first occurrence in the corpus."""
        return np.delete(self.starts, self._firsts[in_earlier_doc == 0])


def _occurs_in_earlier_document(extensions: np.ndarray) -> np.ndarray:
    unique_fingerprints, group_ids = np.unique(
        extensions["fingerprint"], return_inverse=True
    )
    min_doc_ids = np.full(len(unique_fingerprints), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, extensions["doc_id"])
    return extensions["doc_id"] > min_doc_ids[group_ids]


def _remove_duplicate_spans(shard: Shard, min_words: int) -> pa.Table:
    extensions = _ExtensionIndex(shard, min_words)
    words = extensions.words
    drop_mask = words.covered(extensions.repeated(shard.answers[1]), min_words)

    continues_span = np.zeros(len(drop_mask) + 1, bool)
    continues_span[1:-1] = drop_mask[:-1] & drop_mask[1:]
    continues_span[words.bounds] = False
    starts = np.flatnonzero(drop_mask & ~continues_span[:-1])
    ends = np.flatnonzero(drop_mask & ~continues_span[1:]) + 1
    span_offsets = np.searchsorted(starts, words.bounds)
    doc_idx = np.repeat(np.arange(len(shard.ids)), np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - words.bounds[doc_idx], ends - words.bounds[doc_idx]], ["start", "end"]
    )

    text_ends = words.byte_bounds[1:] - 1
    byte_starts = words.starts[starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends], text_ends[doc_idx]
    )
    data = words.data.tobytes()
    texts = [
        b"".join(
            data[a:b]
            for a, b in zip(
                [start, *byte_ends[low:high]], [*byte_starts[low:high], end]
            )
        )
        for start, end, low, high in zip(
            words.byte_bounds, text_ends, span_offsets, span_offsets[1:]
        )
    ]
    return pa.table(
        {
            "doc_id": shard.ids,
            "n_words": words.counts,
            "n_removed": words.sum_by_text(drop_mask),
            "repeats": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
            "text": pa.array(texts, pa.string()),
        }
    )
