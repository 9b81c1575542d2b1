"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fogtrail.scaling.scratch import materialize, materialize_with_aggregates

MAX_EDGES_PER_TASK = 1_000_000


def connected_components(
    links: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK, seed: int = 0
) -> DataFrame:
    """Return ``node, component`` for every endpoint of the edges ``a, b``. A component's ID is one of its nodes.

    Each round merges every node into the node with the lowest hash among itself and its neighbours, shrinking the
    graph by a constant factor. High-degree nodes only require a partial aggregation. Once at most
    ``max_edges_per_task`` edges remain, they are processed in a single task.
    """
    links, stats = materialize_with_aggregates(
        links.select("a", "b"), n_links="count(*)"
    )
    if stats.n_links <= max_edges_per_task:
        return materialize(
            links.groupBy().applyInArrow(
                _compute_local_components, "node bigint, component bigint"
            )
        )
    neighbours = links.selectExpr("stack(4, a, b, b, a, a, a, b, b) AS (node, other)")
    node_mapping = materialize(
        neighbours.groupBy("node").agg(
            F.expr(f"min_by(other, xxhash64(other, {seed})) AS target")
        )
    )
    contracted = (
        links.join(node_mapping.toDF("a", "new_a"), "a")
        .join(node_mapping.toDF("b", "new_b"), "b")
        .where("new_a != new_b")
    )
    contracted = contracted.selectExpr(
        "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    ).distinct()
    assignments = node_mapping.join(
        connected_components(contracted, max_edges_per_task, seed + 1).toDF(
            "target", "component"
        ),
        "target",
        "left",
    )
    return materialize(
        assignments.selectExpr("node", "coalesce(component, target) AS component")
    )


def _compute_local_components(links: pa.Table) -> pa.Table:
    nodes, edges = np.unique(
        np.stack([links["a"].to_numpy(), links["b"].to_numpy()]), return_inverse=True
    )
    root = np.arange(len(nodes))
    while (edges := root[edges][:, root[edges[0]] != root[edges[1]]]).size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    return pa.table({"node": nodes, "component": nodes[root]})
