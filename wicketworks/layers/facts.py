"""Build the match and delivery facts. No match or ball is dropped or double-counted; unresolved keys are null.

The builders read dimensions through the `members` callable, which must return one row per natural key.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache

from pyspark.sql import DataFrame

from wicketworks import schema
from wicketworks.functions import cricket
from wicketworks.functions.cricket import IS_BALL, choose_by_side
from wicketworks.functions.expressions import array, columns, aliased_columns
from wicketworks.functions.measures import (
    count,
    only_if,
    or_na,
    or_none_label,
    or_zero,
    sums,
    total,
)
from wicketworks.operators.lookups import (
    Lookup,
    attach,
    join_lookups,
    broadcast_if_small,
)
from wicketworks.schema import (
    MATCH_LOAD_KEY,
    MATCH_NUMBER,
    SIDE_LIMITS,
    SIDE_MEASURES,
    SIDES,
    Table,
    side_column,
)
from wicketworks.sources.warehouse import ReadTable

# Maps each foreign key of the match fact to its dimension and the header columns that hold the natural key.
MATCH_KEYS = {
    "date_id": (schema.DATE_DIM, ("event_date",)),
    "referee_id": (schema.REFEREE_DIM, ("match_referee", "referee_type")),
    "team_a_id": (schema.TEAM_DIM, ("first_team",)),
    "team_b_id": (schema.TEAM_DIM, ("second_team",)),
    "match_type_id": (schema.MATCH_TYPE_DIM, ("match_type",)),
    "venue_id": (schema.VENUE_DIM, ("venue", "city")),
}


def with_surrogate_keys(
    headers: DataFrame,
    members: ReadTable,
    key_specs: Mapping[str, tuple[Table, tuple[str, ...]]],
    how: str = "left",
) -> DataFrame:
    """Look up the surrogate keys defined in `key_specs`, which has the same structure as `MATCH_KEYS`."""
    read_dimension = cache(members)
    for key, (table, source_cols) in key_specs.items():
        join_keys = dict(zip(source_cols, table.natural_key))
        headers = attach(
            headers, read_dimension(table), join_keys, {key: table.primary_key}, how
        )
    return headers


def aggregate_side_totals(deliveries: DataFrame) -> DataFrame:
    """Aggregate the match fact's measures per load and batting team, summed across the team's innings."""
    measures = aliased_columns(
        overs_played="max(over_no)",
        bowls_played=count(cricket.IS_LEGAL_BALL),
        extra_bowls_played=count(f"{IS_BALL} AND NOT is_legal"),
        extra_runs_scored=total("extras", IS_BALL),
        fours=count(cricket.IS_FOUR),
        sixes=count(cricket.IS_SIX),
        total_score=total("total", IS_BALL),
        wicket_lost=count(cricket.IS_WICKET),
    )
    innings_totals = deliveries.groupBy(*MATCH_LOAD_KEY, "country", "innings_no").agg(
        *measures
    )
    return innings_totals.groupBy(*MATCH_LOAD_KEY, "country").agg(
        *aliased_columns(**sums(SIDE_MEASURES))
    )


def join_side_totals(
    headers: DataFrame, totals: DataFrame, team_col: str, output_cols: Mapping[str, str]
) -> DataFrame:
    """Join `totals` to each header on the match load key and the batting team in `team_col`."""
    return attach(
        headers,
        totals,
        {**dict(zip(MATCH_LOAD_KEY, MATCH_LOAD_KEY)), team_col: "country"},
        output_cols,
    )


def match_fact(
    matches: DataFrame, deliveries: DataFrame, members: ReadTable
) -> DataFrame:
    """Build the match fact with one row per header in `matches`, which must be unique by match number.

    Deliveries are pre-aggregated to one row per side, so no join runs at delivery grain.
    """
    totals = aggregate_side_totals(deliveries)
    headers = matches.withColumns(
        columns(city=or_na("city"), referee_type="'match_referee'")
    )
    for side, team_col in SIDES.items():
        headers = join_side_totals(
            headers,
            totals,
            team_col,
            {side_column(name, side): name for name in SIDE_MEASURES},
        )
    fact_cols = columns(
        match_id=MATCH_NUMBER,
        total_overs="overs",
        **{column: or_zero(column) for column in SIDE_LIMITS},
        toss_winner_team_id=choose_by_side("toss_winner", "team_a_id", "team_b_id"),
        winner_team_id=choose_by_side("winner", "team_a_id", "team_b_id"),
    )
    return with_surrogate_keys(headers, members, MATCH_KEYS).withColumns(fact_cols)


def delivery_fact(
    matches: DataFrame, deliveries: DataFrame, members: ReadTable
) -> DataFrame:
    """Build the delivery fact with one row per delivery row that belongs to a header in `matches`.

    Players are looked up by team and name. A ball's runs, each extras entry and each dismissal appear on
    exactly one row, so the measures can be summed without double counting.
    """
    team_keys = {key: MATCH_KEYS[key] for key in ("team_a_id", "team_b_id")}
    match_teams = with_surrogate_keys(
        matches.select(*MATCH_LOAD_KEY, *SIDES.values()), members, team_keys
    )
    team_id_cols = columns(
        team_id=choose_by_side("country", "team_a_id", "team_b_id"),
        fielding_team_id=choose_by_side("country", "team_b_id", "team_a_id"),
    )
    player_names = deliveries.selectExpr(
        *MATCH_LOAD_KEY, f"explode({array(schema.PLAYER_ROLES)}) AS player_name"
    ).distinct()
    player_lookup = Lookup(
        members(schema.PLAYER_DIM),
        key=schema.PLAYER_DIM.natural_key,
        values=["player_id"],
        roles={
            ("fielding_team_id", "bowler"): ("bowler_id",),
            ("team_id", "batter"): ("batter_id",),
            ("team_id", "non_striker"): ("non_striker_id",),
        },
        mentions=player_names.join(match_teams, list(MATCH_LOAD_KEY)).selectExpr(
            *MATCH_LOAD_KEY, f"explode({array(team_keys)}) AS team_id", "player_name"
        ),
    )
    with_team_ids = deliveries.join(
        broadcast_if_small(match_teams), list(MATCH_LOAD_KEY)
    ).withColumns(team_id_cols)
    with_player_ids = join_lookups(with_team_ids, [player_lookup], unit=MATCH_LOAD_KEY)
    fact_cols = columns(
        match_id=MATCH_NUMBER,
        runs=or_zero(only_if(IS_BALL, "runs")),
        extra_runs=or_zero(only_if("wicket_pos = 0", "extra_runs")),
        extra_type=or_none_label(only_if("wicket_pos = 0", "extra_type")),
        player_out=or_none_label(only_if("extra_pos = 0", "player_out")),
        player_out_kind=or_none_label(only_if("extra_pos = 0", "player_out_kind")),
        is_wicket=cricket.IS_WICKET,
    )
    return with_player_ids.withColumns(fact_cols)


def get_loaded_match_ids(fact_table: Table, ledger: DataFrame) -> DataFrame:
    """Return each `match_id` recorded for `fact_table` in a load ledger such as `schema.LOADED_MATCHES`."""
    return ledger.filter(f"fact_name = '{fact_table.name}'").select("match_id")


def filter_unloaded_matches(matches: DataFrame, loaded_ids: DataFrame) -> DataFrame:
    """Return the headers whose match number does not appear as a `match_id` in `loaded_ids`."""
    return matches.join(
        loaded_ids.selectExpr(f"match_id AS {MATCH_NUMBER}").distinct(),
        MATCH_NUMBER,
        "left_anti",
    )
