from __future__ import annotations

from hashlib import sha256
from itertools import groupby
from random import Random

import pytest

from tapetalk.llm.queries import repeated_passages
from tapetalk.llm.substring_dedup import remove_repeats
from tests.builders import frame
from tests.compare import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    words,
)


def reference_substring_dedup(
    texts: dict[int, str | None], width: int
) -> dict[int, list[tuple[str, bool]]]:
    """Return (word, is_duplicate) pairs for each document, flagging words in previously seen n-grams."""
    seen, flagged_by_doc = set(), {}
    for doc_id, text in sorted(texts.items()):
        doc_words = words(text)
        duplicate_mask = [False] * len(doc_words)
        for i in range(len(doc_words) - width + 1):
            ngram = tuple(doc_words[i : i + width])
            if ngram in seen:
                duplicate_mask[i : i + width] = [True] * width
            seen.add(ngram)
        flagged_by_doc[doc_id] = list(zip(doc_words, duplicate_mask))
    return flagged_by_doc


@pytest.mark.parametrize("width", [1, 7, 20])
def test_detects_duplicate_substrings_at_every_alignment(sharded_spark, width):
    rng = Random(width)
    texts = EDGE_CASE_TEXTS * 2 + [" ".join(rng.choices("ab", k=400)) for _ in range(8)]
    for first_offset in range(11):
        for length in (width - 1, width, width + 3):
            passage = words(generate_text(rng.getrandbits(32), 40))[:length]
            for offset in (first_offset, rng.randrange(11)):
                filler = words(generate_text(rng.getrandbits(32), 14))
                texts.append(
                    " ".join(
                        filler[:offset] + passage + filler[11 : rng.randint(11, 14)]
                    )
                )
    texts = {3 * i - 50: text for i, text in enumerate(texts)}

    rows_by_id = collect_by_id(remove_repeats(documents(sharded_spark, texts), width))
    assert rows_by_id.keys() == texts.keys()
    for doc_id, flagged_words in reference_substring_dedup(texts, width).items():
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(flagged_words)), lambda i: flagged_words[i][1]
            )
            if is_duplicate
        ]
        row = rows_by_id[doc_id]
        assert row["repeats"] == [{"start": run[0], "end": run[-1] + 1} for run in runs]
        assert words(row["text"]) == [
            word for word, is_duplicate in flagged_words if not is_duplicate
        ]
        assert (row["n_words"], row["n_removed"]) == (
            len(flagged_words),
            sum(map(len, runs)),
        )


def test_sample_corpus_matches_reference(spark, sample_folder, sample_texts):
    expected = []
    for doc_id, flagged_words in reference_substring_dedup(sample_texts, 20).items():
        retained_words = [
            word for word, is_duplicate in flagged_words if not is_duplicate
        ]
        expected.append(
            (
                doc_id,
                len(flagged_words),
                len(flagged_words) - len(retained_words),
                sha256(" ".join(retained_words).encode()).hexdigest(),
            )
        )
    assert any(row[2] for row in expected)
    assert_rows(repeated_passages(spark, sample_folder), expected)


def test_preserves_whitespace_and_ignores_duplicate_rows(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, " é\ta  b\nc  y\n"),
        (None, "a b c"),
        (3, None),
    ]
    deduped_df = remove_repeats(frame(spark, "doc_id bigint, text string", rows), 3)
    assert_rows(
        deduped_df.select("doc_id", "text"), [(1, "a b c"), (2, " é\ty\n"), (3, "")]
    )
