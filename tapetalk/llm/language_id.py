"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile ranks a text's most frequent character n-grams of length one to three. Each document is
assigned the language whose profile has the smallest out-of-place distance to its own. Letters are
lowercased, all other characters separate words, and n-grams may include a leading or trailing boundary.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tapetalk.llm.columns import sanitize_utf8, with_struct_fields
from tapetalk.llm.memory import limit_arrow_batch_size
from tapetalk.llm.texts import map_texts, positions_in_runs, run_starts, iter_slices
from tapetalk.operators.ordered import top_n_per_group

UNDETERMINED = "und"

Profiles = Mapping[str, Sequence[str]]

# Every letter's code point fits in 18 bits. Packing three characters into a 64-bit key leaves the
# top ten bits for the text's index within its slice.
_LONGEST, _LETTER_BITS = 3, 18
_NGRAM_BITS = np.uint64(_LONGEST * _LETTER_BITS)
_BOUNDARY = ord("_")


def learn_profiles(
    labelled: DataFrame, profile_size: int = 1000
) -> dict[str, list[str]]:
    """Return the top n-grams for each ``lang`` across all ``text`` values, most frequent first.

    Ties are broken by code point, and ``_`` represents a word boundary. Rows with a null language or
    no letters are ignored, and duplicate rows are counted each time. The result contains at most
    ``profile_size`` n-grams per language and is JSON-serializable.
    """
    training_docs = labelled.dropna(subset="lang").select(
        col("lang").cast("string"), sanitize_utf8().alias("text")
    )
    counts = limit_arrow_batch_size(training_docs).mapInArrow(
        _count_by_language, "lang string, gram bigint, uses bigint"
    )
    totals = counts.groupBy("lang", "gram").agg(F.sum("uses").alias("uses"))
    top_ngrams = top_n_per_group(
        totals, ["lang"], [desc("uses"), "gram"], profile_size, "rank"
    )
    profiles: dict[str, list[str]] = {}
    for lang, _, ngram in sorted(top_ngrams.select("lang", "rank", "gram").collect()):
        profiles.setdefault(lang, []).append(_decode_ngram(ngram))
    return profiles


def with_language(
    docs: DataFrame, profiles: Profiles, document_size: int = 300
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``margin`` to each row, based only on its full ``text``.

    The distance is the sum of the rank differences of the document's top ``document_size`` n-grams,
    with the maximum penalty for n-grams missing from the language profile. The score is 1 at zero
    distance and 0 at maximum distance; the margin is the gap to the second-best score. Ties are
    broken by language name, in ascending order.

    The result is ``und`` with a score of 0 if the text is null or has no letters, or if there are no
    profiles. Duplicate rows are preserved, and empty input returns no rows.
    """
    languages = sorted(profiles)
    vocabulary = np.array(
        sorted(
            {
                0,
                *(
                    _encode_ngram(ngram)
                    for ngrams in profiles.values()
                    for ngram in ngrams
                ),
            }
        ),
        np.int64,
    )
    max_distance = max([document_size, *map(len, profiles.values())])
    ranks = np.full((len(languages), len(vocabulary)), 2 * max_distance, np.int32)
    for row, language in zip(ranks, languages):
        row[
            vocabulary.searchsorted(
                [_encode_ngram(ngram) for ngram in profiles[language]]
            )
        ] = range(len(profiles[language]))

    def predict(texts: pa.Array) -> pa.Array:
        text_indices, ngrams, doc_ranks = _get_top_ngrams(texts, document_size)
        vocab_indices = np.minimum(vocabulary.searchsorted(ngrams), len(vocabulary) - 1)
        vocab_indices[vocabulary[vocab_indices] != ngrams] = 0
        ngram_counts = np.bincount(text_indices, minlength=len(texts))
        scores = np.zeros((len(languages) + 2, len(texts)))
        for lang_scores, lang_ranks in zip(scores, ranks):
            similarity = max_distance - np.minimum(
                np.abs(lang_ranks[vocab_indices] - doc_ranks), max_distance
            )
            lang_scores[:] = np.bincount(text_indices, similarity, len(texts)) / (
                np.maximum(ngram_counts, 1) * max_distance
            )
        lang_indices = np.where(ngram_counts > 0, scores.argmax(axis=0), len(languages))
        second_best, best = np.sort(scores, axis=0)[-2:]
        predictions = pa.array([*languages, UNDETERMINED]).take(lang_indices)
        return pa.StructArray.from_arrays(
            [predictions, best, best - second_best], ["lang_pred", "score", "margin"]
        )

    return with_struct_fields(
        limit_arrow_batch_size(docs),
        map_texts(predict, "lang_pred string, score double, margin double"),
    )


def _encode_ngram(ngram: str) -> int:
    return sum(
        ord(letter) << _LETTER_BITS * (_LONGEST - 1 - position)
        for position, letter in enumerate(ngram)
    )


def _decode_ngram(code: int) -> str:
    code_points = (
        (code >> _LETTER_BITS * position) % 2**_LETTER_BITS
        for position in reversed(range(_LONGEST))
    )
    return "".join(chr(code_point) for code_point in code_points if code_point)


def _to_code_points(
    texts: pa.Array, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert texts to lowercase code points and boundary markers, with the group id of each."""
    padded = [f" {text}  " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    counts = np.bincount(code_points)
    present = np.flatnonzero(counts)
    translation_table = np.zeros(len(counts), np.uint64)
    translation_table[present] = [
        ord(char.lower()[0]) if char.isalpha() else _BOUNDARY
        for char in map(chr, present)
    ]
    return translation_table[code_points], np.repeat(
        groups.astype(np.uint64), [len(text) for text in padded]
    )


def _count_ngrams(
    texts: pa.Array, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return arrays of group ids, n-grams and counts, sorted by group and n-gram.

    Only the longest n-grams are sorted for counting. Shorter ones are their prefixes, so are already contiguous.
    """
    letters, group_ids = _to_code_points(texts, groups)
    letter_bits = np.uint64(_LETTER_BITS)
    letter_mask = np.uint64(2**_LETTER_BITS - 1)
    keys = np.sort(
        ((group_ids[:-2] << letter_bits | letters[:-2]) << letter_bits | letters[1:-1])
        << letter_bits
        | letters[2:]
    )
    counts = np.ones(len(keys), np.int64)
    results = []
    for length in range(_LONGEST, 0, -1):
        unused_bits = np.uint64((_LONGEST - length) * _LETTER_BITS)
        keys = keys >> unused_bits << unused_bits
        starts = run_starts(keys)
        keys, counts = keys[starts], np.add.reduceat(counts, starts)
        first_is_letter, second_is_letter = (
            keys >> shift & letter_mask != _BOUNDARY
            for shift in (2 * letter_bits, letter_bits)
        )
        in_one_word = {
            1: first_is_letter,
            2: first_is_letter | second_is_letter,
            3: second_is_letter,
        }[length]
        results.append((keys[in_one_word], counts[in_one_word]))
    keys, counts = map(np.concatenate, zip(*results))
    order = np.argsort(keys, kind="stable")
    group_ids, ngrams = np.divmod(keys[order], np.uint64(1) << _NGRAM_BITS)
    return group_ids.astype(np.int64), ngrams.astype(np.int64), counts[order]


def _get_top_ngrams(
    texts: pa.Array, profile_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return arrays of text indices, n-grams and ranks for each text's most frequent n-grams."""
    text_indices, ngrams, counts = _count_ngrams(texts, np.arange(len(texts)))
    order = np.argsort((text_indices << 40) - counts, kind="stable")
    ranks = positions_in_runs(np.bincount(text_indices))
    in_profile = ranks < profile_size
    return text_indices[in_profile], ngrams[order[in_profile]], ranks[in_profile]


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text_slice in iter_slices(batch["text"]):
            languages = batch["lang"][text_slice].dictionary_encode()
            groups, ngrams, counts = _count_ngrams(
                batch["text"][text_slice], languages.indices.to_numpy()
            )
            yield pa.record_batch(
                {
                    "lang": languages.dictionary.take(groups),
                    "gram": ngrams,
                    "uses": counts,
                }
            )
