from __future__ import annotations

from collections import Counter
from zlib import crc32

import pytest

from tapetalk.llm.language_id import learn_profiles, with_language
from tapetalk.llm.queries import document_languages
from tests.builders import frame
from tests.compare import assert_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text

# Synthetic languages, each with its own alphabet.
ALPHABETS = {"aa": "abcdeé", "bb": "defghi", "cc": "абвгд"}


def profile(texts: list[str | None], size: int) -> list[str]:
    letters = "".join(
        char.lower()[0] if char.isalpha() else " "
        for char in " ".join(filter(None, texts))
    )
    padded = [f"_{word}_" for word in letters.split()]
    counts = Counter(
        word[i : i + n]
        for word in padded
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    return sorted(counts.keys() - {"_"}, key=lambda ngram: (-counts[ngram], ngram))[
        :size
    ]


def test_profiles_and_distances_match_reference(spark):
    labelled = [
        (lang, generate_text(seed, 60, letters).title())
        for lang, letters in ALPHABETS.items()
        for seed in range(4)
    ]
    labelled += [(None, "unlabelled"), ("aa", None), ("dd", "123")]
    profiles = learn_profiles(frame(spark, "lang string, text string", labelled), 80)
    assert profiles == {
        lang: profile([text for label, text in labelled if label == lang], 80)
        for lang in ALPHABETS
    }

    texts = [
        *EDGE_CASE_TEXTS,
        "12 + 3",
        "de_ed",
        *(generate_text(9, 12, letters) for letters in ALPHABETS.values()),
    ]
    for doc_id, row in collect_by_id(
        with_language(documents(spark, texts), profiles, 30)
    ).items():
        doc_profile = profile([texts[doc_id]], 30)
        distance, lang = min(
            (
                sum(
                    abs(ngrams.index(ngram) - rank) if ngram in ngrams else 80
                    for rank, ngram in enumerate(doc_profile)
                ),
                lang,
            )
            for lang, ngrams in profiles.items()
        )
        expected = (
            (lang, pytest.approx(1 - distance / 80 / len(doc_profile)))
            if doc_profile
            else ("und", 0)
        )
        assert (row["lang_pred"], row["score"]) == expected


def test_language_is_undetermined_without_profiles(spark):
    assert_rows(
        with_language(documents(spark, ["words"]), {}).select("lang_pred", "score"),
        [("und", 0.0)],
    )


def test_held_out_accuracy(spark, sample_folder, sample_documents):
    predictions = collect_by_id(document_languages(spark, sample_folder))
    held_out = {doc_id for doc_id, row in predictions.items() if row["held_out"]}
    assert held_out == {
        doc_id for doc_id in sample_documents if crc32(str(doc_id).encode()) % 4 == 2
    }
    n_correct = sum(
        predictions[doc_id]["lang_pred"] == sample_documents[doc_id]["lang"]
        for doc_id in held_out
    )
    assert n_correct >= 0.97 * len(held_out)
