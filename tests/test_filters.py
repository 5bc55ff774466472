"""Test that the join prefilter has no false negatives and few false positives."""

from __future__ import annotations

import random

import pytest

from tapetalk.operators.filters import prefilter_by_key
from tests.builders import frame
from tests.compare import collect_rows

BIGINT_EDGE_VALUES = [-(2**63), -1, 0, 2**63 - 2, 2**63 - 1]


@pytest.mark.parametrize(
    "wanted",
    [[], BIGINT_EDGE_VALUES, random.Random(1).sample(range(50_000), 5_000)],
    ids=len,
)
def test_prefilter_has_no_false_negatives_and_few_false_positives(spark, wanted):
    df = frame(
        spark, "id bigint", [(key,) for key in (None, *BIGINT_EDGE_VALUES)]
    ).union(spark.range(50_000))
    keys_df = frame(spark, "id bigint", [(key,) for key in (None, *wanted)])
    retained_keys = {
        key for (key,) in collect_rows(prefilter_by_key(df, keys_df, "id"))
    }
    assert retained_keys >= set(wanted) and len(retained_keys) <= 1.1 * len(wanted)
