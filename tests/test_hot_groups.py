"""Test that skew-handling operators match reference implementations and distribute hot keys across partitions."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from tapetalk.operators import alerts
from tapetalk.operators.alerts import ANCHORS, advance_anchors
from tapetalk.operators.joins import join_dictionary, join_lookup
from tapetalk.operators.ordered import asof_join, assign_range_ids, with_row_number
from tests.builders import NOON, frame
from tests.compare import assert_rows, collect_rows

ROWS = [
    ("hot" if n % 10 else [None, "cold", "unknown"][n % 3], n) for n in range(1_500)
]
KEYED_SCHEMA = "key string, id bigint"


def largest_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [size for _, size in collect_rows(df.groupBy(spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_lookup_joins_match_standard_join(request, session, how):
    spark = request.getfixturevalue(session)
    df = frame(spark, KEYED_SCHEMA, ROWS)
    lookup_df = frame(
        spark, "key string, value int", [("hot", 1), ("hot", 2), ("cold", 3), (None, 4)]
    )
    expected = collect_rows(df.join(lookup_df, "key", how))
    assert_rows(join_lookup(df, lookup_df, ["key"], how, spread_by="id"), expected)
    assert_rows(join_dictionary(df, lookup_df, "key", how), expected)


def test_lookup_join_and_range_partitioning_distribute_hot_key(large_spark):
    df = frame(large_spark, KEYED_SCHEMA, ROWS)
    lookup_df = frame(large_spark, "key string", [("hot",)])
    assert (
        largest_partition_fraction(join_lookup(df, lookup_df, ["key"], spread_by="id"))
        < 0.7
    )
    assert largest_partition_fraction(assign_range_ids(df, ["key"], ["id"])) < 0.5


def test_row_numbers_are_consecutive_across_range_partitions(large_spark):
    counts_by_key, expected = {}, []
    for key, row_id in reversed(ROWS):
        counts_by_key[key] = counts_by_key.get(key, 0) + 1
        expected.append((key, row_id, counts_by_key[key]))
    numbered_df = with_row_number(
        frame(large_spark, KEYED_SCHEMA, ROWS), ["key"], [desc("id")], "place"
    )
    assert_rows(numbered_df.select("key", "id", "place"), expected)


def test_asof_join_forward_fills_across_range_partitions(large_spark):
    events = [(key, row_id, row_id // 7) for key, row_id in ROWS if key]
    states = [
        ("hot", 3, "first"),
        ("hot", 200, None),
        ("hot", 210, "last"),
        ("cold", 100, "only"),
    ]

    def get_state_as_of(key, time):
        return max(
            (state[1:] for state in states if state[0] == key and state[1] <= time),
            default=(None, None),
        )

    joined_df = asof_join(
        frame(large_spark, f"{KEYED_SCHEMA}, at int", events),
        frame(large_spark, "key string, since int, value string", states),
        "key",
        "at",
        "since",
        spread_by="id",
    )
    assert_rows(
        joined_df,
        [
            (key, row_id, time, *get_state_as_of(key, time))
            for key, row_id, time in events
        ],
    )


@pytest.mark.parametrize(
    ("drift", "volatility"), [(0, 0.002), (0, 0.02), (0, 0.1), (0.0004, 0)]
)
def test_range_partitioned_alerts_match_sequential_scan(
    large_spark, monkeypatch, drift, volatility
):
    batches = []
    original_chain = alerts._chained_in_turns
    monkeypatch.setattr(alerts, "_RECORDS_PER_TURN", 1_000)
    monkeypatch.setattr(
        alerts,
        "_chained_in_turns",
        lambda *args: batches.extend(original_chain(*args)) or batches,
    )
    rng, bars, expected = random.Random(3), [], []
    for ticker, num_bars in (("HOT", 3_000), ("", 1), ("COLD", 100)):
        close = anchor = 100.0
        for step in range(num_bars):
            bars.append((ticker, NOON + timedelta(minutes=step // 2), len(bars), close))
            if not anchor * 0.95 < close < anchor * 1.05:
                expected.append(
                    (len(bars) - 1, "up" if close > anchor else "down", anchor)
                )
                anchor = close
            close *= rng.lognormvariate(drift, volatility)

    schema = "ticker string, ts timestamp_ntz, seq bigint, close_price double"
    alerts_df, _ = advance_anchors(
        frame(large_spark, schema, bars * 2), frame(large_spark, ANCHORS, [])
    )
    assert expected
    assert_rows(
        alerts_df.select("seq", "direction", "anchor_price"), expected, tolerance=0
    )
    if drift:
        range_counts = [batch.count() for batch in batches]
        assert max(range_counts) < 0.4 * sum(range_counts)
