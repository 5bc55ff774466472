"""Test the iterative graph operators against reference implementations on deep chains, hubs and cycles."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tapetalk.operators.correlation import return_correlations
from tapetalk.operators.graphs import (
    connected_components,
    find_roots,
    page_rank,
    subtree_totals,
)
from tests.builders import frame
from tests.compare import assert_rows

CHAIN = {node: node + 1 for node in range(150)} | {150: None}
HUB = dict.fromkeys(range(200, 500), 75)
CYCLES = {600: 600, 601: 602, 602: 603, 603: 601, 604: 601, 605: 604}
PARENTS = CHAIN | HUB | CYCLES | {700: None}


@pytest.fixture(params=["spark", "large_spark"])
def session(request):
    return request.getfixturevalue(request.param)


def get_ancestors(node: int) -> list[int] | None:
    """Return the node's ancestors from parent to root, or None if the path enters a cycle."""
    ancestors = []
    while (node := PARENTS[node]) is not None:
        if node in ancestors:
            return None
        ancestors.append(node)
    return ancestors


def forest(spark):
    return frame(
        spark,
        "node bigint, parent bigint, value bigint",
        [(n, p, n % 7 - 3) for n, p in PARENTS.items()],
    )


def test_roots_and_depths(session):
    expected = []
    for node in PARENTS:
        ancestors = get_ancestors(node)
        root = None if ancestors is None else [node, *ancestors][-1]
        expected.append(
            (node, None, None, None)
            if root is None
            else (node, root, len(ancestors), root % 7 - 3)
        )
    assert_rows(
        find_roots(forest(session), ["value"]).select("node", "root", "depth", "value"),
        expected,
    )


def test_subtree_totals(session):
    descendants_by_node = {}
    for node in PARENTS:
        for distance, ancestor in enumerate(get_ancestors(node) or [], start=1):
            descendants_by_node.setdefault(ancestor, []).append(
                (distance, node % 7 - 3)
            )
    expected = []
    for node, descendants in descendants_by_node.items():
        distances, values = zip(*descendants)
        expected.append(
            (node, distances.count(1), len(distances), sum(values), max(distances))
        )
    assert_rows(subtree_totals(forest(session)), expected)


def test_connected_components_of_shuffled_chains(spark):
    nodes = random.Random(1).sample(range(60), 60)
    chains = [nodes[:40], nodes[40:58], nodes[58:]]
    edges_df = frame(
        spark,
        "a int, b int",
        [edge for chain in chains for edge in zip(chain, chain[1:])],
    )
    assert_rows(
        connected_components(edges_df),
        [(node, min(chain)) for chain in chains for node in chain],
    )


def test_page_rank_with_high_degree_source_and_dangling_nodes(session):
    num_nodes, iterations = 2_500, 7
    weights = np.zeros((num_nodes, num_nodes))
    weights[0, 1:], weights[1:900, 0], weights[5, 6] = 1, 2, 7
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / num_nodes
    )
    ranks = np.full(num_nodes, 1 / num_nodes)
    for _ in range(iterations):
        ranks = 0.15 / num_nodes + 0.85 * ranks @ transition_matrix

    edges = [
        (source, target, int(weights[source, target]))
        for source, target in np.argwhere(weights).tolist()
    ]
    edges_df = frame(session, "source bigint, target bigint, weight bigint", edges)
    ranks_df = page_rank(edges_df, iterations, links_per_part=500)
    assert_rows(
        ranks_df,
        list(
            zip(
                range(num_nodes),
                ranks.tolist(),
                weights.sum(axis=0).astype(int).tolist(),
            )
        ),
    )


def test_correlations_are_independent_of_block_size(spark):
    rng = np.random.default_rng(5)
    returns = np.where(rng.random((9, 40)) < 0.75, rng.normal(size=(9, 40)), np.nan)
    returns[0] = 0.1
    expected = []
    for a, b in zip(*np.triu_indices(len(returns), 1)):
        overlap_mask = ~np.isnan(returns[a] + returns[b])
        if overlap_mask.sum() >= 20:
            correlation = (
                float(
                    np.corrcoef(returns[a, overlap_mask], returns[b, overlap_mask])[
                        0, 1
                    ]
                )
                if a
                else None
            )
            expected.append((f"T{a}", f"T{b}", int(overlap_mask.sum()), correlation))

    rows = [
        (f"T{n}", day, returns[n, day])
        for n, day in np.argwhere(~np.isnan(returns)).tolist()
    ]
    returns_df = frame(
        spark, "ticker string, trade_date date, daily_return double", rows
    )
    for block_size in (2, 100):
        assert_rows(
            return_correlations(returns_df, len(returns), block_size=block_size),
            expected,
        )
