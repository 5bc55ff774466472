from __future__ import annotations

import pyarrow as pa
import pytest

from tapetalk.llm.memory import BATCH_BYTES_KEY, group_batches, limit_arrow_batch_size
from tests.compare import collect_rows
from tests.sessions import session_with


@pytest.mark.parametrize(
    ("settings", "most"), [({}, 16 << 20), ({BATCH_BYTES_KEY: "1m"}, 2 << 20)]
)
def test_arrow_batch_size_is_bounded_for_long_texts(spark, settings, most):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    texts_df = (
        session_with(spark, settings)
        .range(400, numPartitions=1)
        .selectExpr("rpad(string(id), 100000) AS text")
    )
    batch_sizes = [
        size
        for (size,) in collect_rows(
            limit_arrow_batch_size(texts_df).mapInArrow(get_batch_sizes, "size bigint")
        )
    ]
    assert max(batch_sizes) < most and sum(batch_sizes) >= 40_000_000


def test_small_arrow_batches_can_be_grouped_in_python_worker(spark):
    def get_grouped_sizes(batches):
        return (
            pa.record_batch({"sizes": [[batch.nbytes for batch in group]]})
            for group in group_batches(batches, 8 << 20)
        )

    texts_df = (
        spark.newSession()
        .range(200, numPartitions=1)
        .selectExpr("rpad(string(id), 100000) AS text")
    )
    groups = [
        sizes
        for (sizes,) in collect_rows(
            limit_arrow_batch_size(texts_df).mapInArrow(
                get_grouped_sizes, "sizes array<bigint>"
            )
        )
    ]
    assert max(map(max, groups)) < 2 << 20 and sum(map(sum, groups)) >= 20_000_000
    assert [8 << 20 <= sum(sizes) < 10 << 20 for sizes in groups] == [True, True, False]
