from __future__ import annotations

from fractions import Fraction
from itertools import combinations, product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapetalk.llm import jaccard_join
from tapetalk.llm.jaccard_join import drop_near_duplicates, jaccard_components
from tapetalk.llm.queries import near_duplicate_components
from tapetalk.llm.set_trie import OrderedSets, find_similar_sets
from tests.builders import frame
from tests.compare import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    make_near_duplicate,
    words,
)


def is_similar(left: set, right: set, threshold: Fraction) -> bool:
    overlap = len(left & right)
    return overlap > 0 and overlap >= threshold * (len(left) + len(right) - overlap)


def brute_force_jaccard(
    texts: dict[int, str | None], width: int, threshold: str
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        tokens = [word.encode().lower() for word in words(text)]
        shingles[doc_id] = {
            b" ".join(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        }
    components, degrees, min_similarity = (
        {doc_id: doc_id for doc_id in shingles},
        dict.fromkeys(shingles, 0),
        Fraction(threshold),
    )
    for a, b in combinations(shingles, 2):
        if is_similar(shingles[a], shingles[b], min_similarity):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            low, high = sorted((components[a], components[b]))
            if low < high:
                components = {
                    doc_id: low if label == high else label
                    for doc_id, label in components.items()
                }
    return [
        (doc_id, len(shingles[doc_id]), components[doc_id], degrees[doc_id])
        for doc_id in shingles
    ]


def make_near_duplicate_clusters() -> dict[int, str | None]:
    rng = Random(1)
    texts = EDGE_CASE_TEXTS * 2 + [generate_text(seed, 40) for seed in range(20)]
    texts += [
        make_near_duplicate(generate_text(50, 120), rng.randint(0, 5), rng)
        for _ in range(90)
    ]
    texts += [f"{generate_text(51, 100)} serial{i}" for i in range(30)]
    texts += [f"{generate_text(52, 100)} {generate_text(100 + i, 9)}" for i in range(5)]
    texts += [
        f"{generate_text(53, 100)} {generate_text(200 + i, 9)}" for i in range(5)
    ] + [generate_text(53, 100)]
    source_words = words(generate_text(54, 220))
    texts += [" ".join(source_words[start : start + 100]) for start in range(0, 120, 4)]
    rng.shuffle(texts)
    return {7 * i - 300: text for i, text in enumerate(texts)}


@pytest.mark.parametrize(
    ("width", "threshold", "tile_sets"), [(3, "0.9", 8), (5, "0.8", 256)]
)
def test_components_and_link_counts_match_brute_force(
    sharded_spark, width, threshold, tile_sets
):
    texts = make_near_duplicate_clusters()
    result = jaccard_components(
        documents(sharded_spark, texts), width, float(threshold), tile_sets
    )
    assert_rows(result, brute_force_jaccard(texts, width, threshold))


@pytest.mark.parametrize(
    ("width", "threshold", "tile_sets"), [(3, "0.9", 2), (5, "0.8", 6)]
)
def test_components_match_brute_force_without_link_counts(
    sharded_spark, width, threshold, tile_sets
):
    texts = make_near_duplicate_clusters()
    result = jaccard_components(
        documents(sharded_spark, texts),
        width,
        float(threshold),
        tile_sets,
        count_links=False,
    )
    assert_rows(
        result, [row[:3] for row in brute_force_jaccard(texts, width, threshold)]
    )


def test_connects_cluster_without_comparing_all_blocks(spark, monkeypatch):
    rng = Random(2)
    original_sent = jaccard_join._sent
    row_counts = []
    cluster = [make_near_duplicate(generate_text(60, 300), 2, rng) for _ in range(2000)]
    cluster = [f"{text} pair{i // 2}" for i, text in enumerate(cluster)]

    def sent_spy(*args):
        tiles = original_sent(*args)
        row_counts.append(tiles.count())
        return tiles

    monkeypatch.setattr(jaccard_join, "_sent", sent_spy)
    result = jaccard_components(
        documents(spark, cluster), tile_sets=20, count_links=False
    )
    assert_rows(result.select("component_id").distinct(), [(0,)])
    # With at least 1,000 distinct sets, evaluating every tile would replicate each set at least 50 times.
    assert len(cluster) <= sum(row_counts) <= 4 * len(cluster)


def test_sample_corpus_matches_brute_force(spark, sample_folder, sample_texts):
    assert_rows(
        near_duplicate_components(spark, sample_folder),
        brute_force_jaccard(sample_texts, 3, "0.9"),
    )


def test_similarity_threshold_is_inclusive(spark):
    docs = documents(
        spark, ["a b c d e f g h i j", "a b c d e f g h i", "b c d e f g h i j k"]
    )
    assert_rows(
        jaccard_components(docs, 1, 0.9), [(0, 10, 0, 1), (1, 9, 0, 1), (2, 10, 2, 0)]
    )


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    rows = [
        (1, "same text"),
        (1, "same text"),
        (2, "Same  text"),
        (3, "a"),
        (3, "b"),
        (None, "c"),
        (4, None),
        (5, ""),
    ]
    deduplicated = drop_near_duplicates(
        frame(spark, "doc_id bigint, text string", rows)
    )
    assert_rows(deduplicated, [(1, "same text"), (3, "b"), (4, None), (5, "")])


SETS = st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=12)


@settings(deadline=None, max_examples=200)
@given(
    SETS,
    st.none() | SETS,
    st.sets(st.integers(0, 9), min_size=1),
    st.sampled_from([1, 30]),
)
def test_trie_finds_pairs_whose_first_shared_token_is_assigned(
    left, right, assigned_values, tokens_per_value
):
    def to_tokens(values: set[int]) -> np.ndarray:
        return np.array(
            [
                value * tokens_per_value + i
                for value in sorted(values)
                for i in range(tokens_per_value)
            ]
        )

    def to_ordered_sets(sets: list[set[int]]) -> OrderedSets:
        return OrderedSets(
            [to_tokens(values) for values in sets],
            np.array([len(values) * tokens_per_value for values in sets]),
        )

    threshold = Fraction(3, 5)
    candidates = right or left
    pairs = (
        product(range(len(left)), range(len(right)))
        if right
        else combinations(range(len(left)), 2)
    )
    similar_pairs = [
        (a, b) for a, b in pairs if is_similar(left[a], candidates[b], threshold)
    ]
    expected = [
        (a, b)
        for a, b in similar_pairs
        if min(left[a] & candidates[b]) in assigned_values
    ]
    result = find_similar_sets(
        to_ordered_sets(left),
        right and to_ordered_sets(right),
        threshold,
        to_tokens(assigned_values),
    )
    assert sorted((a, b) for a, matches in result for b in matches) == expected
