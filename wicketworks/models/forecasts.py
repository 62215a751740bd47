"""Forecast models trained on matches before a cutoff date and applied to matches on or after it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wicketworks.functions.cricket import (
    HAS_TWO_SIDES,
    IS_BALL,
    IS_WICKET,
    WICKETS_PER_INNINGS,
    is_match_team,
)
from wicketworks.functions.expressions import array, columns, aliased_columns, over
from wicketworks.functions.measures import count, or_zero, total
from wicketworks.layers.history import History
from wicketworks.operators.lookups import attach
from wicketworks.operators.ridge import fit_pair_effects
from wicketworks.reports.innings import over_states
from wicketworks.schema import MATCH_LOAD_KEY, MATCH_NUMBER, SIDES
from wicketworks.session import materialize

# Required run rate and wickets in hand, their interactions with the stage of the chase, and the format's length.
_CHASE_FEATURES = (
    "ln(runs_needed / overs_left)",
    "ln(runs_needed / overs_left) * ln(overs_left)",
    "ln(overs_left)",
    "ln(1 + wickets_left)",
    "ln(1 + wickets_left) * ln(runs_needed)",
    "ln(overs)",
    "int(wickets_left = 0)",
)
# Features for predicting runs per over in the second half of an innings.
_HALFWAY_FEATURES = (
    "half_runs / overs",
    "half_wickets",
    "half_wickets * half_wickets / 10",
    "ln(overs)",
)
# Ridge penalty: shrinks a team's rating as if it had won half of this many extra matches against an average side.
TEAM_RATING_PENALTY = 20


def chase_win_probability(history: History, forecast_from: date) -> DataFrame:
    """Predict the win probability after each over of an unfinished chase, using logistic regression."""
    match_window = over(MATCH_LOAD_KEY)
    state_columns = columns(
        runs_needed="first_score + 1 - score",
        wickets_lost="wickets",
        wickets_left=f"greatest({WICKETS_PER_INNINGS} - wickets, 0)",
        overs_left="overs - over_no",
        chase_won="second_score > first_score",
    )
    states = (
        over_states(history, "innings_no IN (1, 2)", ["overs", "event_date"])
        .withColumns(
            columns(
                first_score=f"sum(IF(innings_no = 1, over_runs, NULL)) {match_window}",
                second_score=f"sum(IF(innings_no = 2, over_runs, NULL)) {match_window}",
            )
        )
        .withColumns(state_columns)
        .filter("innings_no = 2 AND overs > 0 AND overs_left > 0 AND runs_needed > 0")
    )
    output_columns = ["match_id", "over_no", "runs_needed", "wickets_lost", "chase_won"]
    scored = _fit_and_predict(
        states,
        output_columns,
        _CHASE_FEATURES,
        "chase_won",
        "binomial",
        forecast_from,
        untrained="0.5D",
    )
    return scored.withColumnRenamed("prediction", "win_probability")


def innings_score(history: History, forecast_from: date) -> DataFrame:
    """Predict a first innings' final score from its runs and wickets at halfway, using linear regression."""
    measures = {"runs": total("total", IS_BALL), "wickets": count(IS_WICKET)}
    is_first_half = "over_no <= overs / 2"
    innings_measures = {
        "half_runs": total("runs", is_first_half),
        "half_wickets": total("wickets", is_first_half),
        "final_runs": total("runs"),
    }
    innings = (
        history.tally(["over_no"], measures, "innings_no = 1", ["overs", "event_date"])
        .groupBy(*MATCH_LOAD_KEY, "match_id", "overs", "event_date")
        .agg(*aliased_columns(**innings_measures, last_over="max(over_no)"))
        .filter("overs > 0 AND last_over > overs / 2")
    )
    output_columns = ["match_id", "overs", *innings_measures]
    label = "(final_runs - half_runs) / overs"
    scored = _fit_and_predict(
        innings,
        output_columns,
        _HALFWAY_FEATURES,
        label,
        "gaussian",
        forecast_from,
        untrained="half_runs / overs",
    )
    return scored.selectExpr(
        *output_columns, "half_runs + greatest(prediction, 0) * overs AS predicted_runs"
    )


def match_winner(history: History, forecast_from: date) -> DataFrame:
    """Predict the first team's win probability from the difference between the two teams' ratings.

    Ratings come from a ridge regression of wins on the teams that played, so an unseen team is treated as average.
    """
    decided_matches = history.matches.filter(
        f"{HAS_TWO_SIDES} AND {is_match_team('winner')}"
    ).selectExpr(
        f"{MATCH_NUMBER} AS match_id",
        *SIDES.values(),
        "winner = first_team AS first_team_won",
        "event_date",
    )
    training_pairs = (
        decided_matches.filter(_is_before(forecast_from))
        .groupBy(*aliased_columns(one="first_team", other="second_team"))
        .agg(
            *aliased_columns(
                observations="count(*)", outcome="sum(int(first_team_won) - 0.5D)"
            )
        )
    )
    ratings = fit_pair_effects(
        training_pairs, TEAM_RATING_PENALTY, tolerance="0.005", contrast=True
    )
    forecast_matches = decided_matches.filter(f"NOT {_is_before(forecast_from)}").drop(
        "event_date"
    )
    rated_matches = forecast_matches
    for side in SIDES.values():
        rated_matches = attach(
            rated_matches, ratings, {side: "node"}, {f"{side}_rating": "effect"}
        )
    rating_diff = f"{or_zero('first_team_rating')} - {or_zero('second_team_rating')}"
    # A logistic curve with slope 1 at even odds matches the linear fit there and bounds the result to [0, 1].
    return rated_matches.selectExpr(
        *forecast_matches.columns,
        f"1 / (1 + exp(-4 * ({rating_diff}))) AS win_probability",
    )


def _is_before(cutoff_date: date) -> str:
    return f"(event_date < DATE '{cutoff_date.isoformat()}')"


def _fit_and_predict(
    df: DataFrame,
    output_columns: Sequence[str],
    features: Sequence[str],
    label: str,
    family: str,
    forecast_from: date,
    untrained: str,
) -> DataFrame:
    """Fit a GLM on rows before `forecast_from` and return `output_columns` and a `prediction` for the rest.

    If there are no training rows, the prediction falls back to the SQL expression `untrained`.
    """
    examples = materialize(
        df.select(
            *output_columns,
            *aliased_columns(
                features=array(features),
                label=f"double({label})",
                is_earlier=_is_before(forecast_from),
            ),
        )
    ).withColumn("features", array_to_vector(col("features")))
    train_df = examples.filter("is_earlier")
    forecast_df = examples.filter("NOT is_earlier")
    train_count = train_df.count()
    if train_count == 0:
        return forecast_df.selectExpr(*output_columns, f"{untrained} AS prediction")
    model = GeneralizedLinearRegression(
        family=family, regParam=1 / train_count, tol=0.01
    ).fit(train_df)
    return model.transform(forecast_df).select(*output_columns, "prediction")
