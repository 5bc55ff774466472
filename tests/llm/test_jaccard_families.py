from __future__ import annotations

from random import Random

import pytest
from pyspark.sql.functions import xxhash64

from tapetalk.llm import jaccard_families as module
from tapetalk.llm.jaccard_families import jaccard_families
from tapetalk.operators.graphs import connected_components
from tests.builders import frame
from tests.compare import assert_rows
from tests.llm.corpora import documents, generate_text, make_near_duplicate
from tests.llm.test_jaccard_join import (
    brute_force_jaccard,
    make_near_duplicate_clusters,
)


def reference_components(
    texts: dict[int, str | None], width: int, threshold: str
) -> list[tuple]:
    return [
        (doc_id, component)
        for doc_id, _, component, degree in brute_force_jaccard(texts, width, threshold)
        if degree
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "tile_sets"), [(3, "0.9", 2), (5, "0.8", 256)]
)
def test_clusters_match_brute_force(sharded_spark, width, threshold, tile_sets):
    texts = make_near_duplicate_clusters()
    result = jaccard_families(
        documents(sharded_spark, texts), width, float(threshold), tile_sets
    )
    assert_rows(result, reference_components(texts, width, threshold))


def test_finds_sparse_matches_among_frequent_tokens(spark):
    rng = Random(3)
    texts = {
        doc_id: " ".join(rng.sample("abcdefghijklmnopqrst", rng.randint(5, 11)))
        for doc_id in range(300)
    }
    expected = reference_components(texts, 1, "0.75")
    assert len({cluster_id for _, cluster_id in expected}) > 10
    assert_rows(
        jaccard_families(documents(spark, texts), 1, 0.75, tile_sets=4), expected
    )


def test_threshold_is_inclusive_and_edge_case_rows_are_handled(spark):
    rows = [
        (0, "a b c d e f g h i j"),
        (1, "A b c d e f g h I"),
        (2, "b c d e f g h i j k"),
    ]
    rows += [(3, "É"), (4, "é"), (None, "é"), (5, None), (6, ""), (7, "")]
    assert_rows(
        jaccard_families(frame(spark, "doc_id bigint, text string", rows * 2), 1, 0.9),
        [(0, 0), (1, 0)],
    )


def test_skips_all_pairs_comparison_for_large_cluster_and_shared_template(
    spark, monkeypatch
):
    rng = Random(2)
    cluster = [make_near_duplicate(generate_text(60, 300), 2, rng) for _ in range(500)]
    templated = [
        f"{generate_text(61, 170)} {generate_text(seed, 30)}"
        for seed in range(100, 600)
    ]
    monkeypatch.setattr(
        module,
        "_tile_links",
        lambda *_: pytest.fail("The pivots should have settled every set."),
    )
    assert_rows(
        jaccard_families(documents(spark, cluster + templated)),
        [(doc_id, 0) for doc_id in range(500)],
    )


def test_cluster_missed_by_pivots_is_connected_with_few_edges(spark, monkeypatch):
    num_copies = 200
    shared_words = [f"w{i}" for i in range(100)]
    texts = {
        doc_id: " ".join([*shared_words, f"own{doc_id}"])
        for doc_id in range(num_copies + 1)
    }
    # The excerpt becomes the pivot (smallest set, lowest ID hash) but is too short to meet the threshold.
    excerpt_id = spark.range(len(texts)).orderBy(xxhash64("id")).first()["id"]
    texts[excerpt_id] = " ".join(shared_words[:75])
    edge_counts = []

    def connected_components_spy(edges):
        edge_counts.append(edges.count())
        return connected_components(edges)

    monkeypatch.setattr(module, "connected_components", connected_components_spy)
    assert_rows(
        jaccard_families(documents(spark, texts), 1, 0.8),
        reference_components(texts, 1, "0.8"),
    )
    assert edge_counts[0] == 0
    assert max(edge_counts) < 4 * num_copies


def test_preserves_transitive_matches_within_one_tile(spark):
    rng = Random(4)
    texts = {
        doc_id: " ".join(rng.sample("abcdefghijklmnopqr", 9)) for doc_id in range(600)
    }
    expected = reference_components(texts, 1, "0.8")
    assert 10 < len({cluster_id for _, cluster_id in expected}) < len(expected) / 3
    assert_rows(
        jaccard_families(documents(spark, texts), 1, 0.8, tile_sets=1000), expected
    )
