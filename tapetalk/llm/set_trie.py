"""Trie index built and probed within each task of the Jaccard similarity join."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from tapetalk.llm.texts import lengths_to_offsets

_MIN_EDGE_SPLIT_LENGTH = 64


class OrderedSets(NamedTuple):
    """Sets stored as ascending token arrays. ``sizes`` includes tokens omitted because no other set has them."""

    tokens: Sequence[np.ndarray]
    sizes: np.ndarray


@dataclass
class _TrieNode:
    """A trie node with the tokens on its incoming edge and pruning bounds for its subtree."""

    edge: np.ndarray
    longest_rest: int
    least_size: int
    first_set: int
    ending: np.ndarray
    children: list[_TrieNode] = field(default_factory=list)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return int(mismatches[0]) if len(mismatches) else length


def _build_trie(sets: OrderedSets) -> _TrieNode:
    """Build a path-compressed trie, splitting long edges at doubling depths to allow early pruning."""
    order = np.array(
        sorted(
            range(len(sets.tokens)),
            key=lambda i: sets.tokens[i].astype(">u8").tobytes(),
        )
    )
    paths = [sets.tokens[i] for i in order]
    sizes = sets.sizes[order]
    lengths = np.array([len(path) for path in paths])
    prefix_lengths = np.array(
        [_common_prefix_length(*pair) for pair in zip(paths, paths[1:])], int
    )

    roots: list[_TrieNode] = []
    stack = [(roots, 0, len(paths), 0)]
    while stack:
        siblings, low, high, depth = stack.pop()
        subtree_prefix_lengths = prefix_lengths[low : high - 1]
        end = min(
            subtree_prefix_lengths.min(initial=lengths[low]),
            depth + max(depth, _MIN_EDGE_SPLIT_LENGTH),
        )
        child_low = low + int(np.count_nonzero(lengths[low:high] == end))
        node = _TrieNode(
            edge=paths[low][depth:end],
            longest_rest=lengths[low:high].max() - end,
            least_size=sizes[low:high].min(),
            first_set=order[low:high].min(),
            ending=order[low:child_low],
        )
        siblings.append(node)
        if child_low < high:
            splits = [
                child_low,
                *(
                    child_low
                    + 1
                    + np.flatnonzero(prefix_lengths[child_low : high - 1] == end)
                ),
                high,
            ]
            stack += [(node.children, a, b, end) for a, b in zip(splits, splits[1:])]
    return roots[0]


class _ProbeBatch:
    """A batch of probe sets, laid out for vectorised trie traversal."""

    def __init__(self, sets: OrderedSets):
        lengths = np.array([len(tokens) for tokens in sets.tokens])
        set_ids = np.repeat(np.arange(len(lengths)), lengths)
        self._vocabulary, codes = np.unique(
            np.concatenate(sets.tokens), return_inverse=True
        )
        self._holds = np.zeros((len(self._vocabulary), len(lengths)), bool)
        self._holds[codes, set_ids] = True
        self._sequence = set_ids * len(self._vocabulary) + codes
        self._ends = lengths_to_offsets(lengths)[1:]

    def matches(
        self, edge: np.ndarray, probe_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the edge tokens in the batch vocabulary and their membership matrix for the given probes."""
        codes = np.minimum(
            self._vocabulary.searchsorted(edge), len(self._vocabulary) - 1
        )
        in_vocabulary = self._vocabulary[codes] == edge
        return edge[in_vocabulary], self._holds[codes[in_vocabulary]].take(
            probe_ids, axis=1
        )

    def rest_after(self, token: int, probe_ids: np.ndarray) -> np.ndarray:
        """Count the tokens in each probe that follow ``token`` in the global order."""
        next_code = self._vocabulary.searchsorted(token, "right")
        return self._ends[probe_ids] - self._sequence.searchsorted(
            probe_ids * len(self._vocabulary) + next_code
        )


def find_similar_sets(
    indexed_sets: OrderedSets,
    probe_sets: OrderedSets | None,
    threshold: Fraction,
    owned_tokens: np.ndarray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(indexed set id, probe set ids)`` for pairs that meet the Jaccard similarity threshold.

    If ``probe_sets`` is None, self-join the indexed sets and emit each pair once. Only pairs whose
    first common token is in ``owned_tokens``, which must be sorted ascending, are reported.

    Overlap along an edge is computed once for the whole subtree. A probe is pruned from a subtree as
    soon as the shorter of the two remaining suffixes cannot supply the overlap the threshold requires.
    """
    sizes = (probe_sets or indexed_sets).sizes
    probes = _ProbeBatch(probe_sets or indexed_sets)
    numerator = threshold.numerator
    denominator = threshold.numerator + threshold.denominator

    stack = [
        (
            _build_trie(indexed_sets),
            np.arange(len(sizes)),
            np.zeros(len(sizes), np.int64),
        )
    ]
    while stack:
        node, active_ids, overlap = stack.pop()
        is_candidate = active_ids > (-1 if probe_sets else node.first_set)
        if len(node.edge):
            tokens, membership = probes.matches(node.edge, active_ids)
            edge_overlap = membership.sum(axis=0, dtype=np.int32)
            new_hits = np.flatnonzero((overlap == 0) & (edge_overlap > 0))
            if len(new_hits):
                first_common = tokens[membership[:, new_hits].argmax(axis=0)]
                is_candidate[new_hits] &= (
                    owned_tokens.take(
                        owned_tokens.searchsorted(first_common), mode="clip"
                    )
                    == first_common
                )
            overlap = overlap + edge_overlap
            max_overlap = overlap + np.minimum(
                probes.rest_after(node.edge[-1], active_ids), node.longest_rest
            )
            is_candidate &= (
                max_overlap * denominator
                >= (sizes[active_ids] + node.least_size) * numerator
            )
        active_ids, overlap = active_ids[is_candidate], overlap[is_candidate]
        if not len(active_ids):
            continue
        for set_id in node.ending:
            is_similar = (
                overlap * denominator
                >= (sizes[active_ids] + indexed_sets.sizes[set_id]) * numerator
            )
            matched_ids = active_ids[
                is_similar & (active_ids > (-1 if probe_sets else set_id))
            ]
            if len(matched_ids):
                yield int(set_id), matched_ids
        stack += [(child, active_ids, overlap) for child in node.children]
