"""Duckworth-Lewis style resource curves and par scores, for revising targets in shortened matches."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from wicketworks.functions.cricket import STANDARD_BALLS_PER_OVER, WICKETS_PER_INNINGS
from wicketworks.functions.expressions import columns, aliased_columns, over
from wicketworks.functions.measures import ratio
from wicketworks.layers.history import History
from wicketworks.operators.lookups import allow_skew_join
from wicketworks.reports.innings import over_states
from wicketworks.schema import MATCH_LOAD_KEY
from wicketworks.session import materialize

# Pickle this module by value so executors can fit the curves without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STATE_COLUMNS = ["overs", "overs_left", "wickets_left"]
_CURVE_SCHEMA = (
    "overs bigint, overs_left bigint, wickets_left bigint, overs_observed bigint, "
    "observed_runs double, expected_runs double, resource_share double, rate double, ceiling double"
)


def fit_resource_curves(history: History) -> DataFrame:
    """Estimate the remaining `expected_runs` and resource share by match length, overs left and wickets left.

    Every completed over of both innings is a state transition, so chases and truncated innings contribute
    just as full ones do. Spark aggregates all overs to transition counts, at most 65 for each over of a
    format, and the curves are fitted to those. The output covers each observed number of overs left;
    for any other, the expected runs are `ceiling * (1 - exp(-rate * overs_left / ceiling))`.
    """
    return _fit_curves_by_format(_build_over_states(history))


def compute_par_scores(history: History) -> DataFrame:
    """Compute the par score after each over of a chase: the score that would tie the match if play ended there.

    Par is the first innings' score scaled by the ratio of resources used by the two sides. It is null
    if the first innings is missing or the format has no completed overs.
    """
    states = materialize(_build_over_states(history))
    curves_at_start = _fit_curves_by_format(states).where("overs_left = overs")
    all_runs_expr = f"max(expected_runs) {over(['overs'])} AS all_runs"
    curve_params = curves_at_start.selectExpr(
        "overs", "wickets_left", "rate", "ceiling", all_runs_expr
    )
    first_innings_columns = {
        name: f"max_by({column}, IF(innings_no = 1, over_no, NULL)) {over(['match_id'])}"
        for name, column in {
            "first_score": "score",
            "first_used": "resources_used",
        }.items()
    }
    return (
        states.join(allow_skew_join(curve_params), ["overs", "wickets_left"], "left")
        .withColumns(
            columns(
                resources_used="1 + ceiling * expm1(-rate * overs_left / ceiling) / all_runs"
            )
        )
        .withColumns(columns(**first_innings_columns))
        .where("innings_no = 2")
        .withColumns(
            columns(
                par_score=f"floor(first_score * {ratio('resources_used', 'first_used')})"
            )
        )
        .selectExpr(
            "match_id",
            "over_no",
            "score",
            "wickets",
            "resources_used",
            "par_score",
            "score > par_score AS is_ahead",
        )
    )


def _build_over_states(history: History) -> DataFrame:
    """Return the state after each over of the two main innings of limited-overs matches.

    If a match ran longer than the `overs` in its header, the number of overs actually played is used instead.
    """
    match_length = columns(
        overs=f"greatest(overs, max(over_no) {over(MATCH_LOAD_KEY)}, 1)"
    )
    state_columns = aliased_columns(
        overs_left="overs - over_no",
        wickets_left=f"greatest({WICKETS_PER_INNINGS} - wickets, 0)",
        wickets_before=f"{WICKETS_PER_INNINGS} - wickets + over_wickets",
        is_full_over=f"over_balls >= coalesce(balls_per_over, {STANDARD_BALLS_PER_OVER})",
    )
    return (
        over_states(history, "innings_no IN (1, 2)", ["overs", "balls_per_over"])
        .where("overs IS NOT NULL")
        .withColumns(match_length)
        .select(
            "match_id",
            "innings_no",
            "over_no",
            "overs",
            "over_runs",
            "score",
            "wickets",
            *state_columns,
        )
    )


def _fit_curves_by_format(states: DataFrame) -> DataFrame:
    transitions = (
        states.where("wickets_before > 0 AND (is_full_over OR wickets_left = 0)")
        .groupBy(*_STATE_COLUMNS, "wickets_before")
        .agg(*aliased_columns(times="count(*)", runs="sum(over_runs)"))
    )
    return transitions.groupBy("overs").applyInPandas(_fit_format_curves, _CURVE_SCHEMA)


def _fit_format_curves(steps: pd.DataFrame) -> pd.DataFrame:
    """Fit one format's resource table from its transitions, imputing unobserved states from the previous fit."""
    overs = int(steps["overs"].iloc[0])
    levels = np.unique([0, overs, *steps["overs_left"], *(steps["overs_left"] + 1)])
    steps = steps.assign(
        level=np.searchsorted(levels, steps["overs_left"])
    ).sort_values("level")
    state_counts = np.zeros((len(levels), WICKETS_PER_INNINGS + 1), dtype=np.int64)
    np.add.at(
        state_counts, (steps["level"] + 1, steps["wickets_before"]), steps["times"]
    )
    expected = np.zeros(state_counts.shape)
    for _ in range(3):
        observed = np.where(state_counts > 0, 0.0, expected)
        for step in steps.itertuples():
            start = (step.level + 1, step.wickets_before)
            observed[start] += (
                step.runs + step.times * observed[step.level, step.wickets_left]
            ) / state_counts[start]
        rate, ceilings = _fit_saturation_curves(levels, observed, state_counts)
        expected = _evaluate_saturation_curves(levels, rate, ceilings) * (
            np.arange(len(ceilings)) > 0
        )
    level, wickets_left = np.indices(state_counts.shape)
    table = {
        "overs_left": levels[level],
        "wickets_left": wickets_left,
        "overs_observed": state_counts,
        "observed_runs": np.where(state_counts > 0, observed, np.nan),
        "expected_runs": expected,
        "resource_share": expected / expected[levels == overs, -1],
        "rate": rate * (wickets_left > 0),
        "ceiling": ceilings[wickets_left],
    }
    return pd.DataFrame(
        {"overs": overs, **{name: values.ravel() for name, values in table.items()}}
    )


def _evaluate_saturation_curves(
    overs_left: np.ndarray, rate: float, ceilings: np.ndarray
) -> np.ndarray:
    return -ceilings * np.expm1(-rate * overs_left[:, None] / ceilings)


def _fit_saturation_curves(
    overs_left: np.ndarray, runs: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Grid-search the weighted least-squares rate and a ceiling per wicket count (Duckworth and Lewis, 1998).

    The rate is shared and the ceilings are non-decreasing in wickets left, so the curves cannot cross.
    """
    ceiling_grid = np.geomspace(1, 20_000, 300)
    fits = []
    for rate in np.geomspace(1, 40, 150):
        candidates = _evaluate_saturation_curves(overs_left, rate, ceiling_grid)
        loss = weights.T @ candidates**2 - 2 * (weights * runs).T @ candidates
        fits.append((rate, ceiling_grid[np.maximum.accumulate(loss.argmin(axis=1))]))
    return min(
        fits,
        key=lambda fit: (
            weights * (_evaluate_saturation_curves(overs_left, *fit) - runs) ** 2
        ).sum(),
    )
