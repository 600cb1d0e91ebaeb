"""Connected components by randomised contraction.

Follows Boegeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with a representative node of its ``component``.

    ``edges`` has two columns of non-null node ids. Each iteration merges every node into the
    neighbour with the lowest hash. That shrinks the graph by a constant factor, so even a long
    chain needs only O(log n) iterations. A high-degree node's neighbours are aggregated, never collected.
    """
    edges = _normalize_edges(edges.toDF("a", "b"))
    contractions = []
    while not edges.isEmpty():
        # Reusing the seed for a few iterations lets a star graph contract to its lowest-hash node in two.
        leaders = materialize(_choose_leaders(edges, seed=len(contractions) // 3))
        contractions.append(leaders)
        relabelled_edges = edges.join(leaders.toDF("a", "leader_a"), "a").join(
            leaders.toDF("b", "leader_b"), "b"
        )
        edges = _normalize_edges(
            relabelled_edges.selectExpr("leader_a AS a", "leader_b AS b")
        )

    labels = edges.toDF("node", "component").limit(0)
    for leaders in reversed(contractions):
        joined_df = leaders.join(labels.toDF("leader", "component"), "leader", "left")
        labels = joined_df.selectExpr(
            "node", "coalesce(component, leader) AS component"
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    endpoint_exprs = [
        f"named_struct('priority', xxhash64({seed}, {endpoint}), 'node', {endpoint})"
        for endpoint in "ab"
    ]
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"least({', '.join(endpoint_exprs)}) AS offer"
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("leader"))
