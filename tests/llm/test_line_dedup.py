from __future__ import annotations

import re
from collections import Counter, defaultdict
from fractions import Fraction
from math import ceil
from random import Random

import pytest

from tapetalk.llm.line_dedup import drop_recurring_lines, recurring_lines
from tapetalk.llm.queries import texts_without_recurring_lines
from tests.builders import frame
from tests.compare import assert_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, words


def tokens(line: str) -> tuple[str, ...]:
    masked = tuple("<*>" if re.search("[0-9]", word) else word for word in words(line))
    return masked if any(map(str.isalpha, "".join(masked))) else tuple(words(line))


def reference_line_dedup(
    texts: dict[int, str | None], min_documents: int
) -> list[tuple]:
    texts_by_pattern = defaultdict(set)
    support = Counter()
    texts_by_template = defaultdict(set)
    templates = {}
    for text in filter(None, texts.values()):
        for pattern in filter(None, map(tokens, text.split("\n"))):
            texts_by_pattern[pattern].add(text)
    for pattern, matching_texts in texts_by_pattern.items():
        support.update(
            {
                (len(pattern), pattern[:2], *indexed_token): len(matching_texts)
                for indexed_token in enumerate(pattern)
            }
        )
    for pattern, matching_texts in texts_by_pattern.items():
        counts = [
            support[len(pattern), pattern[:2], *indexed_token]
            for indexed_token in enumerate(pattern)
        ]
        line_support = sorted(counts, reverse=True)[
            ceil(len(pattern) * Fraction("0.7")) - 1
        ]
        if line_support >= min_documents:
            templates[pattern] = tuple(
                word if n >= min_documents and 2 * n > line_support else "<*>"
                for word, n in zip(pattern, counts)
            )
            texts_by_template[templates[pattern]] |= matching_texts

    rows = []
    for doc_id, text in texts.items():
        lines = text.split("\n") if text else []
        retained_lines = [
            line
            for line in lines
            if len(texts_by_template[templates.get(tokens(line))]) < min_documents
        ]
        rows.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                text and "\n".join(retained_lines),
            )
        )
    return rows


def test_variable_fields_become_wildcards(spark):
    texts = [
        f"Posted on 2024-01-{day} by {name} in the  forum\n{generate_text(day, 30)}\n\n"
        f"Posted on a wall, {generate_text(day, 4)}\n{day} {day}"
        for day, name in enumerate(["Ann", "Bo", "Cy", "Di", "Ed", "Flo"], 10)
    ]
    result_df = recurring_lines(documents(spark, texts)).select(
        "doc_id", "line_no", "template", "n_documents"
    )
    assert_rows(
        result_df,
        [(doc_id, 0, "Posted on <*> by <*> in the forum", 6) for doc_id in range(6)],
    )


def test_random_lines_match_reference(sharded_spark):
    rng = Random(5)

    def generate_line() -> str:
        line_words = rng.choices(
            ["a", "b", "c", "é", "x1", "7"], [9, 5, 2, 1, 1, 1], k=rng.randrange(8)
        )
        return rng.choice(" \t").join(line_words)

    texts = dict(
        enumerate(
            EDGE_CASE_TEXTS * 2
            + ["\n".join(generate_line() for _ in range(6)) for _ in range(150)]
        )
    )
    result_df = drop_recurring_lines(documents(sharded_spark, texts), min_documents=3)
    assert_rows(
        result_df.select("doc_id", "n_lines", "n_dropped", "text"),
        reference_line_dedup(texts, 3),
    )


def test_sample_corpus_matches_reference(spark, sample_folder, sample_texts):
    expected = reference_line_dedup(sample_texts, 5)
    assert any(row[2] for row in expected)
    assert_rows(texts_without_recurring_lines(spark, sample_folder), expected)


@pytest.mark.parametrize(("max_lost_share", "left"), [(1.0, ""), (0.5, "foot")])
def test_counts_duplicates_once_and_respects_max_lost_share(
    spark, max_lost_share, left
):
    duplicates = [(doc_id, "much copied") for doc_id in range(10, 20)]
    rows = [
        (1, "first\nfoot"),
        (2, "foot\nsecond"),
        (2, "foot\nsecond"),
        (2, "third\nfoot"),
        (None, "foot"),
        *duplicates,
    ]
    result_df = drop_recurring_lines(
        frame(spark, "doc_id bigint, text string", rows),
        3,
        max_lost_share=max_lost_share,
    )
    expected = [
        (1, "first"),
        (2, "second"),
        (2, "second"),
        (2, "third"),
        (None, left),
        *duplicates,
    ]
    assert_rows(result_df.select("doc_id", "text"), expected)


def test_removes_boilerplate_and_preserves_body_of_near_duplicates(spark):
    bodies = [
        f"{generate_text(0, 72)}\n{generate_text(seed, 5)}" for seed in range(1, 6)
    ] + [generate_text(seed, 72) for seed in range(6, 12)]
    result_df = drop_recurring_lines(
        documents(spark, [f"{body}\nfoot" for body in bodies]), max_lost_share=0.5
    )
    assert_rows(result_df.select("text", "n_dropped"), [(body, 1) for body in bodies])
