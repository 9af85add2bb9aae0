"""Connected components by graph contraction.

Each node is merged into the minimum node in its neighbourhood until no edges remain. Iterations alternate between
ordering by node id, which collapses stars and cliques immediately, and by a reseeded hash, which shrinks any graph,
including long chains, by a constant factor on average. See Boegeholz, Brand and Todor, "In-database Connected
Component Analysis" (ICDE 2020).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from ticketlake.partitioning import skew_join
from ticketlake.session import materialize, materialize_with_metrics


def component_labels(edges: DataFrame) -> DataFrame:
    """Return ``(node, label)`` for each node in a two-column edge list; the label is a node in its component.

    Nodes with only self-loops are excluded.
    """
    edges = materialize(_normalize_edges(edges))
    contractions = []
    while True:
        leaders = materialize(_select_leaders(edges, step=len(contractions)))
        for endpoint in ("a", "b"):
            edges = skew_join(
                edges, leaders.toDF(endpoint, f"new_{endpoint}"), endpoint
            )
        edges, metrics = materialize_with_metrics(
            _normalize_edges(edges.select("new_a", "new_b")).distinct(),
            edges=count("*"),
        )
        if not metrics["edges"]:
            break
        contractions.append(leaders)

    labels = leaders.toDF("node", "label")
    for leaders in reversed(contractions):
        labelled = skew_join(leaders, labels.toDF("leader", "label"), "leader", "left")
        labels = materialize(
            labelled.selectExpr("node", "coalesce(label, leader) AS label")
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.toDF("a", "b")
        .where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
    )


def _select_leaders(edges: DataFrame, step: int) -> DataFrame:
    hash_keys = [
        f"named_struct('hash', xxhash64({step}, {endpoint}), 'node', {endpoint})"
        for endpoint in ("a", "b")
    ]
    leader_sql = f"min(least({', '.join(hash_keys)})).node" if step % 2 else "min(a)"
    return (
        edges.selectExpr("explode(array(a, b)) AS node", "a", "b")
        .groupBy("node")
        .agg(expr(f"{leader_sql} AS leader"))
    )
