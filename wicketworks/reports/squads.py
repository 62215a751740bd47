"""Roster reports: player team history and teammate pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wicketworks.functions.expressions import aliased_columns
from wicketworks.functions.measures import count, sums
from wicketworks.layers.history import History
from wicketworks.operators.sequences import collapse_runs
from wicketworks.schema import MATCH_LOAD_KEY


def team_spells(history: History) -> DataFrame:
    """Build an SCD Type 2 team history per player name, tracking club and national teams separately."""
    player_key = ["player_name", "team_type"]
    order_cols = ["event_date", "match_id", "country"]
    appearances_df = history.counted(history.rosters, "event_date", "team_type").select(
        *player_key, *order_cols
    )
    # Repartition by player and date so that deduplication and the sequence scan share one shuffle.
    deduped_df = (
        appearances_df.dropna()
        .repartition(*player_key, "event_date")
        .distinct()
        .selectExpr("*", "country AS team")
    )
    spell_cols = aliased_columns(
        spell_no="run_no",
        team="team",
        matches="length",
        valid_from="opening.event_date",
        valid_to="successor.event_date",
    )
    return collapse_runs(deduped_df, player_key, order_cols, "team").select(
        *player_key, *spell_cols
    )


def teammate_pairs(history: History) -> DataFrame:
    """Count the matches played and won together by each pair of teammates.

    Pairs are generated per lineup rather than across all of a team's players, so the row count grows
    linearly with the number of matches. Identical lineups are aggregated first and exploded only once.
    """
    lineups_df = history.rosters.groupBy(
        *MATCH_LOAD_KEY, *aliased_columns(team="country")
    ).agg(*aliased_columns(line_up="sort_array(collect_set(player_name))"))
    agg_cols = aliased_columns(
        matches="count(*)",
        wins=count("winner = team"),
        first_date="min(event_date)",
        last_date="max(event_date)",
    )
    return (
        history.counted(lineups_df, "event_date", "winner")
        .groupBy("team", "line_up")
        .agg(*agg_cols)
        .selectExpr("*", "posexplode(line_up) AS (place, player_1)")
        .selectExpr(
            "*", "explode(slice(line_up, place + 2, array_size(line_up))) AS player_2"
        )
        .groupBy("team", "player_1", "player_2")
        .agg(
            *aliased_columns(
                **sums(("matches", "wins")),
                first_date="min(first_date)",
                last_date="max(last_date)",
            )
        )
    )
