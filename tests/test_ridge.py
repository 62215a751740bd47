"""Test that the ridge solver keeps its vectors on the executors and splits the couplings of high-degree nodes."""

from __future__ import annotations

import numpy as np
import pytest

from tests.support import get_physical_plan, rows
from wicketworks.operators import portions, ridge
from wicketworks.session import materialize


def star(spark, num_leaves: int):
    """Build a star graph that pairs node 0 with each leaf once, using the leaf ID as the outcome."""
    return spark.range(1, num_leaves + 1).selectExpr(
        "0L AS one", "id AS other", "1L AS observations", "id AS outcome"
    )


def test_iterations_do_not_broadcast_directions_or_shuffle_couplings(
    spark, monkeypatch
):
    plans = []

    def materialize_and_record_plan(state_df):
        materialized_df = materialize(state_df)
        plans.append(get_physical_plan(state_df))
        return materialized_df

    monkeypatch.setattr(ridge, "materialize", materialize_and_record_plan)
    ridge.fit_pair_effects(star(spark, 20), penalty=2, tolerance="1e-6")
    assert len(plans) > 1
    for plan in plans:
        assert "Broadcast" not in plan
        assert (
            "Exchange"
            not in plan[
                plan.index("ShuffledHashJoin") : plan.index("InMemoryTableScan")
            ]
        )


def test_effects_match_exact_solution_when_high_degree_node_is_split(
    spark, monkeypatch
):
    monkeypatch.setattr(ridge, "COUPLINGS_PER_PIECE", 3)
    design_matrix = np.hstack([np.ones((20, 1)), np.eye(20)])
    exact = np.linalg.solve(
        design_matrix.T @ design_matrix + 2 * np.eye(21),
        design_matrix.T @ np.arange(1, 21),
    )
    effects = rows(
        ridge.fit_pair_effects(star(spark, 20), penalty=2, tolerance="1e-6"),
        "node",
        "effect",
    )
    assert [effect for _, effect in effects] == pytest.approx(exact, abs=1e-6)


@pytest.mark.parametrize("load", [0, 1, 1_500, 5_000, 10**9])
def test_load_per_task_is_bounded_for_any_input_size(spark, load):
    assert (
        load / portions.estimate_task_count(spark, load, portion=10)
        <= 10 * portions.MAX_LOAD_MULTIPLIER
    )
