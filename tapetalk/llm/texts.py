"""Convert Arrow text batches to NumPy arrays of bytes, words and word n-grams."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tapetalk.llm.columns import sanitize_utf8
from tapetalk.llm.memory import release_memory

# Intermediate arrays are many times larger than the input text, so batches are processed in slices.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 1024

# The constants of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_STEPS = ((30, np.uint64(0xBF58476D1CE4E5B9)), (27, np.uint64(0x94D049BB133111EB)))
_MIX_LAST_SHIFT = 31


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield batch slices within the byte and row limits. An oversized text gets its own slice."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(ends):
        byte_limit_stop = int(
            np.searchsorted(
                ends, (ends[start - 1] if start else 0) + SLICE_BYTES, "right"
            )
        )
        stop = min(max(byte_limit_stop, start + 1), start + SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def map_texts(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column | str = "text",
    *extra_cols: Column,
) -> Column:
    """Apply ``func`` as a scalar Arrow UDF. It receives small slices of null-free text and of ``extra_cols``."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        values = pa.concat_arrays(
            [
                func(*(column[row_slice] for column in columns))
                for row_slice in iter_slices(columns[0])
            ]
        )
        release_memory()
        return values

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a pushed-down filter.
    return arrow_udf(apply_in_slices, return_type).asNondeterministic()(
        sanitize_utf8(text), *extra_cols
    )


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as one contiguous byte array, plus the offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def split_to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Split an array at ``bounds``, returning one Arrow binary value per segment."""
    offsets = pa.py_buffer(np.asarray(bounds, np.int64) * values.itemsize)
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, offsets, data]
    ).cast(pa.binary())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run: lengths 2 and 3 give 0, 1, 0, 1, 2."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], lengths)


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_run_start)


def is_ascii_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes."""
    return (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to each value."""
    values = values.astype(np.uint64) + _GOLDEN_RATIO_64
    for shift, multiplier in _MIX_STEPS:
        values ^= values >> np.uint64(shift)
        values *= multiplier
    return values ^ (values >> np.uint64(_MIX_LAST_SHIFT))


class Words:
    """The flattened, whitespace-delimited words of a batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` spans words
    ``bounds[t]:bounds[t + 1]``. A space is appended to each text in ``data``.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.byte_bounds = flatten_to_bytes(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        word_boundaries = np.flatnonzero(
            np.diff(is_ascii_whitespace(self.data), prepend=True)
        )
        self.starts = word_boundaries[0::2]
        self.ends = word_boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(values)[self.bounds])

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over the entire word in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=1)
        block_counts = (self.ends - self.starts + 7) >> 3
        block_offsets = positions_in_runs(block_counts) << 3
        block_starts = np.repeat(self.starts, block_counts) + block_offsets
        block_sizes = np.minimum(np.repeat(self.ends, block_counts) - block_starts, 8)
        blocks = uint64_view[block_starts] << (64 - 8 * block_sizes).view(np.uint64)
        return np.add.reduceat(
            mix64(
                blocks
                + (block_offsets + block_sizes).view(np.uint64) * _GOLDEN_RATIO_64
            ),
            lengths_to_offsets(block_counts)[:-1],
        )

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-word window that fits within a single text."""
        window_counts = np.maximum(self.counts - width + 1, 0)
        return np.repeat(self.bounds[:-1], window_counts) + positions_in_runs(
            window_counts
        )

    def covered(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return a mask of words covered by the given windows. ``starts`` must be distinct."""
        coverage_deltas = np.zeros(len(self.starts) + 1, np.int32)
        coverage_deltas[starts] += 1
        coverage_deltas[starts + width] -= 1
        return np.cumsum(coverage_deltas[:-1]) > 0


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` word hashes. Results are indexed by window start."""
    num_windows = max(len(hashes) - width + 1, 0)
    rolling_hashes = np.zeros(num_windows, np.uint64)
    for offset in range(width):
        rolling_hashes *= _GOLDEN_RATIO_64
        rolling_hashes += hashes[offset : offset + num_windows]
    return mix64(rolling_hashes)
