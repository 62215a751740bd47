"""Plausibility checks for rows that are well formed but likely incorrect."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wicketworks.functions.cricket import (
    HAS_TWO_SIDES,
    STANDARD_BALLS_PER_OVER,
    choose_by_side,
    folded,
)
from wicketworks.functions.expressions import columns, aliased_columns, over, struct
from wicketworks.functions.measures import or_zero
from wicketworks.layers.dimensions import extract_team_names
from wicketworks.layers.facts import join_side_totals, aggregate_side_totals
from wicketworks.layers.history import History
from wicketworks.reports.innings import over_states
from wicketworks.schema import MATCH_LOAD_KEY, MATCH_NUMBER, SIDES


def find_outscored_winners(history: History) -> DataFrame:
    """Return matches where the winner didn't outscore the loser, indicating a rain-rule result or missing balls."""
    side_totals_df = aggregate_side_totals(history.deliveries)
    matches_df = history.matches.filter(HAS_TWO_SIDES)
    for team_column in SIDES.values():
        matches_df = join_side_totals(
            matches_df,
            side_totals_df,
            team_column,
            {f"{team_column}_score": "total_score"},
        )
    score_columns = aliased_columns(
        match_id=MATCH_NUMBER,
        winner="winner",
        winner_score=or_zero(
            choose_by_side("winner", "first_team_score", "second_team_score")
        ),
        loser_score=choose_by_side("winner", "second_team_score", "first_team_score"),
    )
    return matches_df.select(*score_columns).filter("winner_score <= loser_score")


def find_miscounted_overs(history: History) -> DataFrame:
    """Return overs with too many or too few legal balls. The last over of an innings may be short."""
    check_columns = columns(
        expected_balls=f"coalesce(balls_per_over, {STANDARD_BALLS_PER_OVER})",
        is_last=f"lead(over_no) {over([*MATCH_LOAD_KEY, 'innings_no'], ['over_no'])} IS NULL",
    )
    return (
        over_states(history, header=["balls_per_over"])
        .withColumns(check_columns)
        .filter(
            "over_balls > expected_balls OR over_balls < expected_balls AND NOT is_last"
        )
        .selectExpr(
            "match_id",
            "innings_no",
            "over_no",
            "over_balls AS legal_balls",
            "expected_balls",
        )
    )


def find_misspelt_teams(headers_df: DataFrame) -> DataFrame:
    """Return team names that differ from the most frequent spelling only in case and spaces.

    On a frequency tie, the spelling that sorts first is treated as canonical.
    """
    spellings_df = (
        extract_team_names(headers_df)
        .dropna()
        .groupBy("team_name")
        .agg(*aliased_columns(headers="count(*)"))
    )
    spellings_df = spellings_df.withColumns(columns(folded=folded("team_name")))
    canonical_names_df = spellings_df.groupBy("folded").agg(
        *aliased_columns(
            usual_name=f"min_by(team_name, {struct(rarity='-headers', name='team_name')})"
        )
    )
    return (
        spellings_df.join(canonical_names_df, "folded")
        .filter("team_name <> usual_name")
        .drop("folded")
    )
