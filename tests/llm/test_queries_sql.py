"""Test the deduplication queries against their DuckDB SQL equivalents."""

from __future__ import annotations

import pytest

from tapetalk.llm import queries, queries_sql
from tests.compare import assert_matches_sql
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text


@pytest.fixture(scope="module")
def mixed_folder(spark, sample_texts, tmp_path_factory) -> str:
    """Return a directory containing the sample documents, edge-case texts and a near-duplicate cluster."""
    near_duplicate_texts = [
        f"{generate_text(1, 200)}\nPosted on day {len(name)} by {name} in the forum"
        for name in "a bb c dd e f".split()
    ]
    data_dir = tmp_path_factory.mktemp("mixed")
    documents(
        spark, [*sample_texts.values(), *EDGE_CASE_TEXTS * 2, *near_duplicate_texts]
    ).write.parquet(str(data_dir / "documents.parquet"))
    return str(data_dir)


@pytest.mark.parametrize(
    "name",
    ["near_duplicate_components", "repeated_passages", "texts_without_recurring_lines"],
)
def test_query_matches_reference_sql(spark, duck, mixed_folder, name):
    result_df = getattr(queries, name)(spark, mixed_folder)
    assert_matches_sql(
        result_df, duck(mixed_folder), getattr(queries_sql, name.upper())
    )
