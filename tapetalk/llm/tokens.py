"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tapetalk.llm.columns import sanitize_utf8
from tapetalk.llm.memory import group_batches, limit_arrow_batch_size, release_memory
from tapetalk.llm.texts import (
    lengths_to_offsets,
    split_to_binary,
    flatten_to_bytes,
    is_ascii_whitespace,
    positions_in_runs,
    iter_slices,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

_MAX_DEFINITION_BYTES = 64 << 20
_WORDS_PER_CALL = 64

# Each distinct word is encoded once per this many bytes of text.
_BYTES_PER_ENCODING = 12 << 20


def get_tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, eos_id: int, max_length: int
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, and split the ids into pieces of at most ``max_length``.

    When a document is split, only its first piece may be shorter than ``max_length``. Returns ``doc_id``,
    ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids`` (packed
    little-endian uint32). ``tokenizer_file`` must be in the ``tokenizers`` library's JSON format.

    A null or empty text yields only the EOS token. Each row is a separate document, even if its id is
    null or duplicated. Other columns are ignored, and empty input returns no rows.
    """
    if max_length < 1:
        raise ValueError("A piece must hold at least one token.")
    if os.path.getsize(tokenizer_file) > _MAX_DEFINITION_BYTES:
        raise ValueError(f"{tokenizer_file} is too large to send to every executor.")
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from _tokenize_batches(
            batches, Encoder(tokenizer_json.value), eos_id, max_length
        )
        # The tokenizer and the last texts can only be freed once the generator is exhausted.
        release_memory()

    texts = limit_arrow_batch_size(
        docs.select(col("doc_id").cast("bigint"), sanitize_utf8().alias("text"))
    )
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, eos_id: int, max_length: int
) -> Iterator[pa.RecordBatch]:
    for batch_group in group_batches(batches, _BYTES_PER_ENCODING):
        slices = [
            batch[row_slice]
            for batch in batch_group
            for row_slice in iter_slices(batch["text"])
        ]
        for (ids, bounds), batch_slice in zip(
            encoder.encode([batch_slice["text"] for batch_slice in slices]), slices
        ):
            ids_with_eos = np.insert(ids, bounds[1:], eos_id)
            yield _split_into_pieces(
                batch_slice["doc_id"], ids_with_eos, np.diff(bounds) + 1, max_length
            )
        release_memory()


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_counts = (doc_lengths + max_length - 1) // max_length
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = positions_in_runs(piece_counts)
    ends = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * max_length
    )
    starts = np.maximum(ends - max_length, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": split_to_binary(ids, lengths_to_offsets(ends - starts)),
        }
    )


class Encoder:
    """A tokenizer that deduplicates a batch's words before encoding, when that cannot change the ids.

    Plain byte-level BPE never merges across the boundary between a word and the whitespace,
    period or comma that follows it. All other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _supports_per_word_encoding(json.loads(tokenizer_json))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

    def encode(
        self, slices: Sequence[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the flattened token ids and per-text offsets for each slice of a batch."""
        if not self._by_word:
            yield from map(self._encode_whole, slices)
            return
        pretokenized = [_split_after_words(texts) for texts in slices]
        words = (
            pa.chunked_array(
                [slice_words for slice_words, _ in pretokenized], pa.binary()
            )
            .dictionary_encode()
            .combine_chunks()
        )
        encoded = self._encode_words(words.dictionary)
        offset = 0
        for slice_words, word_offsets in pretokenized:
            ids, byte_bounds = flatten_to_bytes(
                encoded.take(words.indices[offset : offset + len(slice_words)])
            )
            offset += len(slice_words)
            yield ids.view(TOKEN_ID_DTYPE), byte_bounds[
                word_offsets
            ] // TOKEN_ID_DTYPE.itemsize

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        ids = [
            np.array(
                encode([text.as_py()], add_special_tokens=False)[0].ids, TOKEN_ID_DTYPE
            )
            for text in texts
        ]
        return np.concatenate([np.empty(0, TOKEN_ID_DTYPE), *ids]), lengths_to_offsets(
            np.array([len(text_ids) for text_ids in ids], int)
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as a binary value.

        Words that start with whitespace and end in a visible character tokenize independently when concatenated,
        which saves most tokenizer calls. Word boundaries are then recovered from the tokens' byte lengths.
        """
        data, bounds = flatten_to_bytes(words)
        can_concat = (
            is_ascii_whitespace(data[bounds[:-1]])
            & _ends_visible_character(data)[bounds[1:] - 1]
        )
        data, bounds = flatten_to_bytes(words.filter(can_concat))
        word_batches = split_to_binary(
            data, np.append(bounds[:-1:_WORDS_PER_CALL], len(data))
        )
        ids, _ = self._encode_whole(word_batches.cast(pa.string()))
        batched_ids = split_to_binary(
            ids, lengths_to_offsets(self._token_bytes[ids]).searchsorted(bounds)
        )
        unbatched_ids = split_to_binary(
            *self._encode_whole(words.filter(~can_concat).cast(pa.string()))
        )
        indices = (
            np.where(
                can_concat,
                np.cumsum(can_concat),
                len(batched_ids) + np.cumsum(~can_concat),
            )
            - 1
        )
        return pa.concat_arrays([batched_ids, unbatched_ids]).take(indices)


def _split_after_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, keeping leading whitespace. Also return the index of each text's first word."""
    data, text_bounds = flatten_to_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = _ends_visible_character(data)[:-1] & is_ascii_whitespace(
        data[1:]
    )
    is_letter = (data | 0x20 >= ord("a")) & (data | 0x20 <= ord("z"))
    is_boundary[1:-1] |= is_letter[:-1] & (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    is_boundary[text_bounds] = True
    word_bounds = np.flatnonzero(is_boundary)
    return split_to_binary(data, word_bounds), word_bounds.searchsorted(text_bounds)


def _supports_per_word_encoding(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "unk_token",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            )
        )
        and all(
            re.fullmatch(r"(?a)[\w<|>/\[\]]+", token["content"])
            and not (token["lstrip"] or token["rstrip"])
            for token in config.get("added_tokens", [])
        )
    )


def _ends_visible_character(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that end a known non-whitespace character: visible ASCII, or U+00C0 to U+07FF."""
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    return is_visible
