"""Line, symbol and repetition statistics for a slice of texts, shared by the rules and the classifier."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tapetalk.llm.texts import Words, lengths_to_offsets, mix64, window_hashes

SYMBOLS = "#*$%&|<>"


class Lines:
    """The flattened lines of a batch of texts. Text ``t`` spans lines ``bounds[t]:bounds[t + 1]``.

    ``is_repeat`` flags non-blank lines that duplicate an earlier line of the same text.
    """

    def __init__(self, texts: pa.Array, words: Words):
        line_lists = pc.split_pattern(texts.cast(pa.string()), "\n")
        self.values = line_lists.flatten()
        self.bounds = line_lists.offsets.to_numpy()
        self._data = words.data
        byte_lengths = pc.binary_length(self.values).to_numpy()
        self._byte_bounds = lengths_to_offsets(byte_lengths + 1)

        word_offsets = np.searchsorted(words.starts, self._byte_bounds)
        self.word_counts = np.diff(word_offsets)
        whitespace_counts = byte_lengths - np.diff(
            lengths_to_offsets(words.ends - words.starts)[word_offsets]
        )
        self.word_chars = pc.utf8_length(self.values).to_numpy() - whitespace_counts

        text_indices = np.repeat(np.arange(len(texts)), np.diff(self.bounds))
        _, first_indices = np.unique(
            text_indices << 32 | self.values.dictionary_encode().indices.to_numpy(),
            return_index=True,
        )
        self.is_repeat = self.word_counts > 0
        self.is_repeat[first_indices] = False

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(values)[self.bounds])

    def count_characters(self, characters: str) -> np.ndarray:
        """Count occurrences of the given ASCII characters in each line."""
        is_target_byte = np.zeros(256, bool)
        is_target_byte[list(characters.encode("ascii"))] = True
        return np.diff(
            np.flatnonzero(is_target_byte.take(self._data)).searchsorted(
                self._byte_bounds
            )
        )

    def count_matches(self, pattern: str) -> np.ndarray:
        return pc.count_substring_regex(self.values, pattern).to_numpy()

    def matching(self, pattern: str, among: np.ndarray | None = None) -> np.ndarray:
        """Return a mask of lines containing a regex match, optionally restricted to the ``among`` mask."""
        mask = np.ones(len(self.values), bool) if among is None else among.copy()
        mask[mask] = pc.match_substring_regex(
            self.values.filter(mask), pattern
        ).to_numpy(zero_copy_only=False)
        return mask


def count_repeated_words(
    words: Words, hashes: np.ndarray, width: int = 3
) -> np.ndarray:
    """Count the words in each text covered by an n-gram that occurs more than once in that text."""
    starts = words.window_starts(width)
    keys = (
        window_hashes(hashes, width)[starts]
        ^ mix64(np.arange(len(words.counts)))[words.owners()[starts]]
    )
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return words.sum_by_text(words.covered(starts[counts[inverse] > 1], width))
