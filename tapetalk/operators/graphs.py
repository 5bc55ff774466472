"""Iterative graph algorithms: root finding, subtree aggregation, connected components and PageRank.

The tree algorithms use pointer jumping, doubling the distance an edge spans in each iteration, so
the number of joins is logarithmic in the tree depth. Each iteration is materialized to shared
storage and contains only the nodes that are still unresolved.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tapetalk.operators.joins import join_lookup
from tapetalk.operators.sizes import repartition_and_sort
from tapetalk.stores.scratch import (
    checkpoint_with_metrics,
    coalesce_if_small,
    stored,
    materialize_with_metrics,
)


def _union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def find_roots(nodes: DataFrame, inherited: Sequence[str] = ()) -> DataFrame:
    """Add the ``root`` and ``depth`` of each ``node`` by following ``parent`` pointers.

    Roots have a null parent; every other parent must exist as a node. The ``inherited`` columns
    take the root's values, and other columns are unchanged. If a parent chain leads to a cycle,
    the root, depth and inherited columns are null.
    """
    is_root = col("parent").isNull()
    initial = nodes.withColumns(
        {
            "root": coalesce("parent", "node"),
            "depth": (~is_root).cast("bigint"),
            "done": is_root,
        }
    ).drop("parent")
    propagated_cols = ["root", "done", *inherited]
    metric_exprs = {"done": count_if("done"), "open": count_if(~col("done"))}

    current, metrics = materialize_with_metrics(
        coalesce_if_small(initial), **metric_exprs
    )
    resolved = [current.filter("done")]
    # Each iteration resolves at least the shallowest unresolved node of every rooted chain. If an
    # iteration resolves nothing, all remaining nodes lead to cycles.
    while metrics["open"] and metrics["done"]:
        ancestors = _union_by_name([*resolved[:-1], current]).select(
            col("node").alias("root"), struct("depth", *propagated_cols).alias("next")
        )
        advanced = join_lookup(
            current.filter(~col("done")), ancestors, ["root"], spread_by="node"
        )
        advanced = advanced.withColumns(
            {"depth": col("depth") + col("next.depth")}
            | {name: col("next")[name] for name in propagated_cols}
        )
        current, metrics = materialize_with_metrics(
            advanced.drop("next"), **metric_exprs
        )
        resolved.append(current.filter("done"))

    null_cols = {
        name: when(lit(False), col(name)) for name in ("root", "depth", *inherited)
    }
    return _union_by_name(
        [*resolved, current.filter(~col("done")).withColumns(null_cols)]
    ).drop("done")


def subtree_totals(nodes: DataFrame) -> DataFrame:
    """Sum ``value`` over the descendants of each non-leaf ``node``.

    Returns ``children``, ``descendants``, ``total`` and ``height``. Nodes whose ``parent`` chain
    leads to a cycle are excluded.

    At step size n, each node holds the totals for n levels of its subtree, including itself, and
    propagates them to its n-th ancestor. No ancestor or descendant lists are built.
    """
    initial = nodes.filter(col("parent").isNotNull()).select(
        "node",
        col("parent").alias("ancestor"),
        lit(1).cast("bigint").alias("size"),
        col("value").alias("total"),
        lit(0).cast("bigint").alias("height"),
    )
    current, metrics = materialize_with_metrics(initial, open=count("*"))
    partial_totals, step = [], 1
    while True:
        contributions = current.select(
            col("ancestor").alias("node"),
            "size",
            "total",
            (col("height") + step).alias("height"),
        )
        partial_totals.append(contributions.withColumn("children", lit(int(step == 1))))
        if not metrics["open"]:
            break
        next_ancestors = current.select(
            col("node").alias("ancestor"), col("ancestor").alias("next")
        )
        advanced = join_lookup(current, next_ancestors, ["ancestor"], spread_by="node")
        advanced = advanced.drop("ancestor").withColumnRenamed("next", "ancestor")
        merged = (
            advanced.unionByName(contributions, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                F.max("ancestor").alias("ancestor"),
                F.sum("size").alias("size"),
                F.sum("total").alias("total"),
                F.max("height").alias("height"),
            )
            .filter(col("ancestor").isNotNull())
        )
        prev_open_count = metrics["open"]
        current, metrics = materialize_with_metrics(merged, open=count("*"))
        step *= 2
        if metrics["open"] == prev_open_count:
            break

    totals = (
        _union_by_name(partial_totals)
        .groupBy("node")
        .agg(
            F.sum("children").alias("children"),
            F.sum("size").alias("descendants"),
            F.sum("total").alias("total"),
            F.max("height").alias("height"),
        )
    )
    return totals.join(current, "node", "left_anti") if metrics["open"] else totals


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``a``-``b`` with the minimum node in its ``component``.

    Each iteration attaches nodes to their minimum neighbour and contracts the resulting trees,
    which at least halves the node count every two iterations.
    """
    labels = None
    while True:
        directed_edges = array(
            struct(col("a").alias("node"), col("b").alias("neighbour")),
            struct(col("b").alias("node"), col("a").alias("neighbour")),
        )
        min_neighbour = F.min("neighbour")
        edges_by_node = edges.select(inline(directed_edges)).groupBy("node")
        roots = find_roots(
            edges_by_node.agg(
                when(min_neighbour < col("node"), min_neighbour).alias("parent")
            )
        )
        roots = roots.select("node", "root")

        if labels is None:
            labels = roots.toDF("node", "component")
        else:
            labels = stored(_relabel(labels, "component", roots, "node"))
        contracted = _relabel(_relabel(edges, "a", roots, "b"), "b", roots, "a")
        contracted = contracted.filter(col("a") != col("b")).distinct()
        edges, metrics = materialize_with_metrics(
            coalesce_if_small(contracted), left=count("*")
        )
        if not metrics["left"]:
            return labels.select("node", "component")


def _relabel(df: DataFrame, column: str, roots: DataFrame, spread_by: str) -> DataFrame:
    joined = join_lookup(
        df, roots.toDF(column, "_root"), [column], "left", spread_by=spread_by
    )
    return joined.withColumn(column, coalesce("_root", column)).drop("_root")


def page_rank(
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    links_per_part: int = 20_000,
) -> DataFrame:
    """Compute weighted PageRank over distinct ``source``-``target`` edges with a ``weight``.

    Returns the ``rank`` and ``weight_in`` of each ``node`` that has an edge. The rank of dangling
    nodes is redistributed evenly across all nodes, so the ranks sum to 1.

    Edges are partitioned once and cached, so each iteration shuffles only per-node values.
    Edges from a high-degree source are salted, and its rank is replicated for each salt.
    """
    edges, edge_metrics = materialize_with_metrics(edges, count=count("*"))
    nodes, node_metrics = materialize_with_metrics(
        _link_totals(edges, links_per_part), count=count("*")
    )
    num_nodes = max(node_metrics["count"], 1)
    transitions = join_lookup(
        edges, nodes.withColumnRenamed("node", "source"), ["source"], spread_by="target"
    ).select(
        xxhash64("source", pmod(xxhash64("target"), col("parts"))).alias("address"),
        "source",
        "target",
        (damping * col("weight") / col("weight_out")).alias("share"),
    )
    transitions = repartition_and_sort(
        transitions, edge_metrics["count"], "address"
    ).persist()

    # A node's rank is the sum of its incoming contributions plus an equal share of the remaining rank mass.
    zero_flows = nodes.select("node", lit(0.0).alias("flow"), "parts")
    flow, node = col("flow"), col("node")
    all_salts = explode(sequence(lit(0), col("parts") - 1))
    node_aggs = [F.sum(flow).alias("flow"), F.max("parts").alias("parts")]
    flows, base_rank = zero_flows, 1 / num_nodes
    try:
        for _ in range(iterations):
            ranks = flows.select(
                node, (flow + base_rank).alias("rank"), all_salts.alias("part")
            )
            joined = transitions.join(
                ranks.withColumn("address", xxhash64(node, "part")), "address"
            )
            contribution = when(col("source") == node, col("share") * col("rank"))
            inflows = zero_flows.union(joined.select("target", contribution, lit(1)))
            flows, metrics = checkpoint_with_metrics(
                inflows.groupBy(node).agg(*node_aggs), flow=F.sum(flow)
            )
            base_rank = (1 - (metrics["flow"] or 0.0)) / num_nodes
    finally:
        transitions.unpersist()
    return nodes.join(flows, "node").select(
        node, (flow + base_rank).alias("rank"), "weight_in"
    )


def _link_totals(edges: DataFrame, links_per_part: int) -> DataFrame:
    """Return each node's outgoing and incoming weight, and the salt count (``parts``) for its outgoing edges."""
    return (
        edges.selectExpr(
            "stack(2, source, true, target, false) AS (node, is_out)", "weight"
        )
        .groupBy("node")
        .agg(
            F.sum(when(col("is_out"), col("weight"))).alias("weight_out"),
            F.sum(when(col("is_out"), 0).otherwise(col("weight"))).alias("weight_in"),
            (floor(count_if("is_out") / links_per_part) + 1).alias("parts"),
        )
    )
