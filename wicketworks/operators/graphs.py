"""Graph algorithms built from joins and aggregations. Nodes and edges stay distributed throughout."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from wicketworks.functions.expressions import aliased_columns
from wicketworks.operators.keys import assign_ids
from wicketworks.operators.lookups import (
    attach,
    fits_broadcast,
    allow_skew_join,
    too_large,
)
from wicketworks.session import materialize, materialize_as_table, temporary_table

ITERATIONS_PER_CHECKPOINT = 10
# ID of the virtual node that distributes PageRank's dangling and teleport mass uniformly across all nodes.
_DANGLING_POOL_ID = 0


def iterate_graph(
    edges: DataFrame,
    state: DataFrame,
    join_key: str,
    update_state: Callable[[DataFrame], DataFrame],
    times: int,
) -> DataFrame:
    """Join materialized `edges` to `state` (one row per `join_key`) and apply `update_state`, for `times` iterations.

    The state's keys never change, so its size is measured once. A small state is broadcast to avoid shuffling the
    edges; a large one uses a skew join that splits hot keys. No task receives all edges of a high-degree node.
    """
    apply_join_hint = broadcast if fits_broadcast(state) else too_large
    for iteration in range(1, times + 1):
        state = update_state(edges.join(apply_join_hint(state), join_key))
        if iteration % ITERATIONS_PER_CHECKPOINT == 0 or iteration == times:
            state = materialize(state)
    return state


def pagerank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute weighted PageRank over distinct edges (`source`, `target`, `weight`).

    Returns `node`, `incoming`, `outgoing` and `score`.

    A dangling node (one with no outgoing edges) distributes its score across all nodes. The dangling and teleport
    mass are uniform across nodes and linear in the scores, so both are routed through a virtual pool node.
    Each iteration is then one sparse matrix product, with no global aggregation in between.
    """
    edges = materialize(edges)
    endpoints = edges.selectExpr(
        "stack(2, source, 0L, weight, target, weight, 0L) AS (node, incoming, outgoing)"
    )
    degrees = endpoints.groupBy("node").agg(
        *aliased_columns(incoming="sum(incoming)", outgoing="sum(outgoing)")
    )
    nodes = materialize(assign_ids(degrees, "id", ["node"], after=_DANGLING_POOL_ID))
    num_nodes = max(nodes.count(), 1)
    # `levy` is a node's contribution to the pool per unit of score.
    nodes = nodes.selectExpr(
        "*", f"IF(outgoing = 0, 1D, {1 - damping}D) / {num_nodes} AS levy"
    )

    indexed_edges = attach(
        edges, nodes, {"source": "node"}, {"id": "id", "outgoing": "outgoing"}, "inner"
    )
    indexed_edges = attach(
        indexed_edges,
        nodes,
        {"target": "node"},
        {"to_id": "id", "levy": "levy"},
        "inner",
    )
    transitions = indexed_edges.selectExpr(
        "id", "to_id", f"{damping}D * weight / outgoing AS share", "levy"
    ).union(nodes.selectExpr(f"{_DANGLING_POOL_ID}L", "id", "1D", "levy"))
    with_pool = transitions.selectExpr(
        "id",
        f"stack(2, to_id, share, {_DANGLING_POOL_ID}L, share * levy) AS (to_id, share)",
    )
    transition_matrix = materialize(
        with_pool.groupBy("id", "to_id").agg(*aliased_columns(share="sum(share)"))
    )

    def update_scores(scored_edges: DataFrame) -> DataFrame:
        return scored_edges.groupBy(*aliased_columns(id="to_id")).agg(
            *aliased_columns(score="sum(share * score)")
        )

    initial_scores = nodes.selectExpr("id", f"1D / {num_nodes} AS score").union(
        nodes.selectExpr(f"{_DANGLING_POOL_ID}L", f"sum(levy) / {num_nodes}")
    )
    scores = iterate_graph(
        transition_matrix, materialize(initial_scores), "id", update_scores, iterations
    )
    return nodes.join(scores, "id").select("node", "incoming", "outgoing", "score")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the minimum node in its connected component.

    `edges` has two columns of any orderable type. Alternating large-star and small-star steps (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014) flatten even a long chain in a few iterations. Each
    iteration drops the temporary tables it no longer needs, so only the result remains in the shared directory.
    """
    with ExitStack() as cleanup_stack:
        forest = cleanup_stack.enter_context(
            temporary_table(_orient_edges(edges.toDF("node", "root")))
        )
        while not _is_star_forest(forest):
            with cleanup_stack.pop_all(), temporary_table(
                _large_star(forest)
            ) as large_star_edges:
                forest = cleanup_stack.enter_context(
                    temporary_table(_small_star(large_star_edges))
                )
        return materialize_as_table(forest)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.selectExpr(
        "stack(2, node, root, root, node) AS (node, root)"
    )
    return (
        _with_min_neighbour(symmetric_edges)
        .filter("root > node")
        .selectExpr("root AS node", "least AS root")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    return _orient_edges(
        _with_min_neighbour(edges).selectExpr(
            "explode(array(node, root)) AS node", "least AS root"
        )
    )


def _orient_edges(edges: DataFrame) -> DataFrame:
    oriented_edges = edges.select(
        *aliased_columns(node="greatest(node, root)", root="least(node, root)")
    )
    return oriented_edges.filter("node <> root").distinct()


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add a `least` column with the minimum of each edge's `node` and that node's out-neighbours."""
    min_neighbours = edges.groupBy("node").agg(
        *aliased_columns(least="least(node, min(root))")
    )
    return edges.join(allow_skew_join(min_neighbours), "node")


def _is_star_forest(forest: DataFrame) -> bool:
    """Return whether every node points to a single root and no root has an outgoing edge."""
    endpoints = forest.selectExpr("stack(2, node, 1, root, 0) AS (node, points)")
    degrees = endpoints.groupBy("node").agg(
        *aliased_columns(points="sum(points)", mentions="count(*)")
    )
    return degrees.filter("points > 0 AND mentions > 1").isEmpty()
