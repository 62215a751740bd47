"""Distributed ridge regression with one effect per node, for node sets too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from wicketworks.functions.expressions import aliased_columns
from wicketworks.functions.measures import sums
from wicketworks.operators.keys import assign_ids
from wicketworks.operators.lookups import attach, too_large
from wicketworks.operators.portions import estimate_task_count
from wicketworks.session import materialize, materialize_as_table

MAX_ITERATIONS = 2000
COUPLINGS_PER_TASK = 4_000_000
COUPLINGS_PER_PIECE = 10_000
_INNER_PRODUCTS = (
    "sum(residual * residual / diagonal)",
    "sum(direction * image)",
    "sum(residual * image / diagonal)",
    "sum(image * image / diagonal)",
)


def fit_pair_effects(
    pairs: DataFrame, penalty: float, tolerance: str, contrast: bool = False
) -> DataFrame:
    """Fit `outcome = effect(one) + effect(other)`, or their difference if `contrast` is set.

    `pairs` has the nodes `one` and `other`, their number of `observations` and the summed `outcome`. The
    result has each `node`, its `observations` and the `effect` that minimises the squared errors plus
    `penalty` times the squared effects, to within `tolerance`, a SQL expression that may reference `effect`.

    The normal equations are solved by conjugate gradients with a diagonal preconditioner. Their matrix is diagonally
    dominant by `penalty`, so each effect's error is bounded by the largest absolute residual divided by `penalty`.
    """
    sign = -1 if contrast else 1
    endpoints = pairs.selectExpr(
        f"stack(2, one, outcome, other, {sign} * outcome) AS (node, outcome)",
        "observations",
    )
    measures = aliased_columns(
        **sums(("observations", "outcome")),
        pieces=f"ceil(count(*) / {COUPLINGS_PER_PIECE})",
    )
    nodes = materialize_as_table(
        assign_ids(endpoints.groupBy("node").agg(*measures), "id", ["node"])
    )
    equations = nodes.selectExpr(
        "id",
        "pieces",
        f"observations + {float(penalty)!r}D AS diagonal",
        "double(outcome) AS residual",
    )
    with _cache_salted_edges(pairs, nodes, sign) as edges:
        effects = _solve_conjugate_gradient(
            equations, edges, f"{penalty} * min({tolerance})"
        )
    return nodes.join(too_large(effects), "id").select("node", "observations", "effect")


@contextmanager
def _cache_salted_edges(
    pairs: DataFrame, nodes: DataFrame, sign: int
) -> Iterator[DataFrame]:
    """Yield both directed edges (`id` to `to_id`) of each pair, cached until the context exits.

    Edges are partitioned by `id` and the salt `piece`. A high-degree node's edges are spread over `pieces`
    salt buckets to avoid skew.
    """
    for endpoint in ("one", "other"):
        pairs = attach(
            pairs,
            too_large(nodes),
            {endpoint: "node"},
            {f"{endpoint}_id": "id", f"{endpoint}_pieces": "pieces"},
        )
    stack_expr = "stack(2, one_id, one_pieces, other_id, other_id, other_pieces, one_id) AS (id, pieces, to_id)"
    edges = pairs.selectExpr(stack_expr, f"{sign} * observations AS weight")
    salted = materialize_as_table(
        edges.selectExpr(
            "id", "pmod(xxhash64(to_id), pieces) AS piece", "to_id", "weight"
        )
    )
    num_partitions = estimate_task_count(
        salted.sparkSession, salted.count(), COUPLINGS_PER_TASK
    )
    cached_edges = salted.repartition(num_partitions, "id", "piece").persist()
    try:
        # Joins can only reuse a cache's partitioning once it is materialized.
        cached_edges.count()
        yield cached_edges
    finally:
        cached_edges.unpersist()


def _solve_conjugate_gradient(
    equations: DataFrame, edges: DataFrame, max_residual: str
) -> DataFrame:
    """Solve a symmetric system from its diagonal and right-hand side (`equations`) and off-diagonal entries (`edges`).

    Each iteration runs one matrix-vector product and one aggregation, and collects only five values to the driver.
    Search directions are shuffle-joined to the edges, since a broadcast would collect them all in every iteration.
    """
    state = equations.selectExpr(
        "*", "0D AS effect", "residual / diagonal AS direction"
    )
    state_aggs = aliased_columns(
        **sums(("pieces", "diagonal", "residual", "effect", "direction", "image"))
    )
    exceeds_tolerance = f"max(abs(residual)) > {max_residual}"
    for _ in range(MAX_ITERATIONS):
        directions = state.selectExpr(
            "id", "explode(sequence(0L, pieces - 1)) AS piece", "direction"
        )
        edge_directions = edges.join(directions.hint("shuffle_hash"), ["id", "piece"])
        terms = state.selectExpr("*", "diagonal * direction AS image").unionByName(
            edge_directions.selectExpr("to_id AS id", "weight * direction AS image"),
            allowMissingColumns=True,
        )
        state = materialize(terms.groupBy("id").agg(*state_aggs))
        should_continue, residual_norm_sq, curvature, cross_term, image_norm_sq = (
            state.selectExpr(exceeds_tolerance, *_INNER_PRODUCTS).collect()[0]
        )
        if not should_continue:
            return state.select("id", "effect")
        alpha = residual_norm_sq / curvature
        beta = max(
            0.0,
            (residual_norm_sq - 2 * alpha * cross_term + alpha * alpha * image_norm_sq)
            / residual_norm_sq,
        )
        residual = f"(residual - {alpha!r}D * image)"
        state = state.selectExpr(
            "id",
            "pieces",
            "diagonal",
            f"{residual} AS residual",
            f"effect + {alpha!r}D * direction AS effect",
            f"{residual} / diagonal + {beta!r}D * direction AS direction",
        )
    raise ArithmeticError(
        f"the effects did not settle within {MAX_ITERATIONS} iterations"
    )
