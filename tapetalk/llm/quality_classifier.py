"""Quality classifier using a factorisation machine over hashed word, structural and metadata features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tapetalk.llm.columns import with_struct_fields
from tapetalk.llm.factorisation import FactorisationMachine, SparseRows, TrainingConfig
from tapetalk.llm.memory import limit_arrow_batch_size
from tapetalk.llm.text_statistics import SYMBOLS, Lines, count_repeated_words
from tapetalk.llm.texts import (
    Words,
    lengths_to_offsets,
    split_to_binary,
    flatten_to_bytes,
    map_texts,
    run_starts,
)

# Features share one index space: structural statistics, then hashed metadata, then hashed words.
_NUM_HASH_BUCKETS = 1 << 16
_FIRST_METADATA, _FIRST_WORD = 32, 1024
_ENTRY = np.dtype([("feature", "<u2"), ("value", "<f2")])

_COUNTED_CHARACTERS = (SYMBOLS, "|", "!", ".?", ",;", ascii_uppercase, digits)
_STRUCTURE_SCALE = 3.0


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine and the SQL expressions for its categorical metadata features."""

    machine: FactorisationMachine
    metadata: tuple[str, ...]


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    sample_rows: int = 20_000,
    config: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train a classifier on ``labels.quality`` (0 or 1), joining labels to documents on ``doc_id``.

    The model is fitted on at most ``sample_rows`` documents, sampled by a hash of their id. Executors
    extract features from the full texts, using four bytes per distinct hashed word.

    Null ids, null labels and labels with no matching document are ignored. For duplicate ids, labels
    are averaged and the lexicographically greatest text is used. With no training data, every score is 0.5.
    """
    targets = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg(avg("quality").alias("target"))
    )
    matched = targets.join(docs.select("doc_id").distinct(), "doc_id")
    sampled = matched.orderBy(xxhash64("doc_id"), "doc_id").limit(sample_rows)
    inputs = docs.select(
        "doc_id",
        struct("text", _encode_categories(metadata).alias("categories")).alias("input"),
    )
    examples = (
        inputs.join(broadcast(sampled), "doc_id")
        .groupBy("doc_id", "target")
        .agg(F.max("input").alias("input"))
    )
    packed = map_texts(
        _extract_packed_features, "binary", col("input.text"), col("input.categories")
    )
    train_table = (
        examples.select("doc_id", "target", packed.alias("packed"))
        .toArrow()
        .sort_by("doc_id")
    )

    data, offsets = flatten_to_bytes(train_table["packed"].combine_chunks())
    entries = data.view(_ENTRY)
    rows = SparseRows(offsets // _ENTRY.itemsize, entries["feature"], entries["value"])
    return QualityModel(
        FactorisationMachine.fit(
            rows, train_table["target"].to_numpy(), _NUM_HASH_BUCKETS, config
        ),
        tuple(metadata),
    )


def with_quality_score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column with the predicted probability that the full ``text`` has label 1.

    Null text is treated as empty, and null metadata is a separate category. Duplicate rows are
    preserved, and empty input returns no rows. The model's size is fixed by its rank.
    """
    broadcast_params = docs.sparkSession.sparkContext.broadcast(
        (model.machine.weights, model.machine.factors)
    )

    def score_batch(texts: pa.Array, categories: pa.Array) -> pa.Array:
        return pa.array(
            FactorisationMachine(*broadcast_params.value).probabilities(
                _extract_features(texts, categories)
            )
        )

    scores = map_texts(
        score_batch, "double", "text", _encode_categories(model.metadata)
    )
    return with_struct_fields(
        limit_arrow_batch_size(docs), struct(scores.alias("score"))
    )


def _encode_categories(metadata: Sequence[str]) -> Column:
    hashes = (xxhash64(lit(expression), expr(expression)) for expression in metadata)
    buckets = (
        pmod(hashed, lit(_FIRST_WORD - _FIRST_METADATA)) + _FIRST_METADATA
        for hashed in hashes
    )
    return array(*buckets).cast("array<bigint>")


def _structural_features(
    texts: pa.Array, words: Words, hashes: np.ndarray, distinct_counts: np.ndarray
) -> np.ndarray:
    """Return one row per text: a bias term, log-scaled sizes, and repetition and character-class ratios."""
    lines = Lines(texts, words)
    word_count = np.maximum(words.counts, 1)
    char_count = np.maximum(lines.sum_by_text(lines.word_chars), 1)
    line_count = np.diff(lines.bounds)
    ratios = [
        1 - distinct_counts / word_count,
        count_repeated_words(words, hashes) / word_count,
        lines.sum_by_text(lines.is_repeat) / line_count,
        lines.sum_by_text(lines.is_repeat * lines.word_chars) / char_count,
        *(
            np.sqrt(lines.sum_by_text(lines.count_characters(chars)) / char_count)
            for chars in _COUNTED_CHARACTERS
        ),
        1 / np.sqrt(word_count),
    ]
    log_sizes = [
        np.log1p(size) / 10
        for size in (words.counts, char_count / word_count, words.counts / line_count)
    ]
    return np.column_stack(
        [
            np.ones(len(texts)),
            *log_sizes,
            *(_STRUCTURE_SCALE * ratio for ratio in ratios),
        ]
    )


def _extract_features(texts: pa.Array, categories: pa.Array) -> SparseRows:
    words = Words(texts)
    text_indices = np.arange(len(texts))
    hashes = words.hashes()
    buckets = (hashes % np.uint64(_NUM_HASH_BUCKETS - _FIRST_WORD)).astype(
        np.int64
    ) + _FIRST_WORD
    keys = np.sort((words.owners() * _NUM_HASH_BUCKETS + buckets).astype(np.int32))
    starts = run_starts(keys)
    word_rows, word_features = np.divmod(keys[starts], _NUM_HASH_BUCKETS)
    # Square roots of relative term frequencies have unit L2 norm, regardless of text length.
    word_values = np.sqrt(np.diff(starts, append=len(keys)) / words.counts[word_rows])
    structural = _structural_features(
        texts, words, hashes, np.bincount(word_rows, minlength=len(texts))
    )
    metadata = categories.flatten().to_numpy()

    feature_groups = (
        (*np.indices(structural.shape).reshape(2, -1), structural.ravel()),
        (
            np.repeat(text_indices, len(metadata) // len(texts)),
            metadata,
            np.ones(len(metadata)),
        ),
        (word_rows, word_features, word_values),
    )
    row_indices, features, values = map(np.concatenate, zip(*feature_groups))
    order = np.argsort(row_indices, kind="stable")
    return SparseRows(
        lengths_to_offsets(np.bincount(row_indices)), features[order], values[order]
    )


def _extract_packed_features(texts: pa.Array, categories: pa.Array) -> pa.Array:
    rows = _extract_features(texts, categories)
    entries = np.empty(len(rows.features), _ENTRY)
    entries["feature"], entries["value"] = rows.features, rows.values
    return split_to_binary(entries, rows.bounds)
