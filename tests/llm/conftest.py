from __future__ import annotations

import pytest

from tapetalk.llm.queries import read_table
from tapetalk.llm.shards import SHARD_BYTES_KEY
from tests.llm.corpora import collect_by_id
from tests.sessions import LARGE_INPUT_SETTINGS, session_with


@pytest.fixture(scope="session")
def sharded_spark(spark):
    """Return a session that splits even a small corpus into many shards and disables automatic broadcasts."""
    return session_with(spark, LARGE_INPUT_SETTINGS | {SHARD_BYTES_KEY: "4000"})


@pytest.fixture(scope="session")
def sample_documents(spark, sample_folder) -> dict[int, dict]:
    return collect_by_id(read_table(spark, sample_folder))


@pytest.fixture(scope="session")
def sample_texts(sample_documents) -> dict[int, str]:
    return {doc_id: row["text"] for doc_id, row in sorted(sample_documents.items())}


@pytest.fixture(scope="session")
def sample_labels(spark, sample_folder) -> dict[int, int]:
    return {
        doc_id: row["quality"]
        for doc_id, row in collect_by_id(
            read_table(spark, sample_folder, "labels")
        ).items()
    }
