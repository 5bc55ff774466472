"""Test that operators return the same rows when part of their shuffle output is lost and recomputed."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tapetalk.llm import jaccard_join, packing
from tapetalk.llm.shards import SHARD_BYTES_KEY
from tapetalk.llm.substring_dedup import remove_repeats
from tapetalk.stores.scratch import stored
from tests.compare import assert_rows, collect_rows
from tests.llm.corpora import documents, generate_text
from tests.sessions import session_with

# Twelve near-duplicate clusters whose members differ in size, which forces them to be compared.
TEXTS = [
    f"{generate_text(seed % 12, 80)} {generate_text(seed, 1 + seed % 5)}"
    for seed in range(60)
]

# These operators rely on row order within a task to align rows.
OPERATORS = {
    "jaccard_join": jaccard_join.jaccard_components,
    "substring_dedup": remove_repeats,
    "pack": lambda docs: packing.pack(
        docs.withColumns({"piece": lit(0), "length": col("doc_id") % 7 + 1}), 8
    ),
}


class ExecutorLossSimulator:
    """Simulate the loss of an executor that held the first map output of every shuffle."""

    def __init__(self, spark: SparkSession):
        spark_env = spark.sparkContext._jsc.sc().env()
        self._tracker = spark_env.mapOutputTracker()
        self._holder = spark_env.blockManager().shuffleServerId()
        self._spark = spark
        self.recovered = 0

    def survive(self, df: DataFrame) -> DataFrame:
        """Rerun the query after dropping map outputs, returning rows from both original and recomputed shuffle data."""
        next_shuffle_id = self._spark.sparkContext._jsc.sc().newShuffleId
        first_shuffle_id = next_shuffle_id()
        df.collect()
        shuffle_ids = list(
            filter(
                self._tracker.containsShuffle,
                range(first_shuffle_id, next_shuffle_id()),
            )
        )
        for shuffle_id in shuffle_ids:
            self._tracker.unregisterMapOutput(shuffle_id, 0, self._holder)
        n_remaining_outputs = sum(
            map(self._tracker.getNumAvailableOutputs, shuffle_ids)
        )
        recomputed_rows = df.collect()
        self.recovered += (
            sum(map(self._tracker.getNumAvailableOutputs, shuffle_ids))
            - n_remaining_outputs
        )
        return self._spark.createDataFrame(recomputed_rows, df.schema)


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_results_are_unchanged_after_shuffle_output_loss(spark, monkeypatch, operator):
    session = session_with(
        spark,
        {
            SHARD_BYTES_KEY: "4000",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    )
    docs = stored(documents(session, TEXTS))
    simulator = ExecutorLossSimulator(session)
    expected = collect_rows(operator(docs))

    for module in (jaccard_join, packing):
        monkeypatch.setattr(module, "stored", lambda df: stored(simulator.survive(df)))
    assert_rows(simulator.survive(operator(docs)), expected)
    assert simulator.recovered > 0
