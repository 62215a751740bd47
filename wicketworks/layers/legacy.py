"""Legacy fact definitions, kept so that reports built on them can be reproduced.

They have known defects, which `wicketworks.audits` measures: inner joins drop ties, washouts and matches
without a city; a ball is counted once per extras entry and wicket; re-sent matches are not deduplicated; and
players are looked up by name alone. Use `wicketworks.layers.facts` for anything new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wicketworks import schema
from wicketworks.functions.expressions import columns, aliased_columns
from wicketworks.functions.measures import or_none_label, or_zero, sums
from wicketworks.layers.facts import MATCH_KEYS, with_surrogate_keys
from wicketworks.operators.lookups import Lookup, attach, join_lookups, allow_skew_join
from wicketworks.schema import MATCH_NUMBER, PLAYER_ROLES, SIDES, side_column
from wicketworks.session import materialize
from wicketworks.sources.warehouse import ReadTable

# Values the legacy match fact hard-codes for every match, regardless of referee and format.
FIXED_VALUES = {"referee_id": "0L", "total_overs": "50L", "balls_per_over": "6L"}
# Defaults the legacy delivery fact uses for a ball without extras or without a dismissal.
PLACEHOLDERS = {
    "extra_runs": or_zero("extra_runs"),
    **{
        name: or_none_label(name)
        for name in ("extra_type", "player_out", "player_out_kind")
    },
}
# Aggregates over delivery rows rather than balls. A sum is null if all its inputs are null.
ROW_TOTALS = {
    "row_count": "count(*)",
    "last_over": "max(over_no)",
    "wickets": "count(player_out)",
    **sums(("runs", "extras", "extra_runs")),
}

LEGACY_MATCH_KEYS = {
    **{key: spec for key, spec in MATCH_KEYS.items() if key not in FIXED_VALUES},
    "toss_winner_team_id": (schema.TEAM_DIM, ("toss_winner",)),
    "winner_team_id": (schema.TEAM_DIM, ("winner",)),
}
# Header columns that, together with the match number, define the grain of the legacy match fact.
HEADER_COLUMNS = (
    *(
        column
        for _, source_cols in LEGACY_MATCH_KEYS.values()
        for column in source_cols
    ),
    "toss_decision",
    "match_result",
)


def with_side_measures(headers: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compute both sides' measures per distinct header, as if headers were joined to deliveries on match number.

    To avoid the many-to-many join, deliveries are aggregated per team and multiplied by the number of identical
    headers, so the cost does not grow quadratically when a match is re-sent. A match without
    deliveries has null `match_rows`, and 0 for every measure.
    """
    header_counts = headers.groupBy(*headers.columns).agg(
        *aliased_columns(copies="count(*)")
    )
    team_totals = materialize(
        deliveries.groupBy(MATCH_NUMBER, "country").agg(*aliased_columns(**ROW_TOTALS))
    )
    match_totals = team_totals.groupBy(MATCH_NUMBER).agg(
        *aliased_columns(match_rows="sum(row_count)")
    )
    joined = header_counts.join(allow_skew_join(match_totals), MATCH_NUMBER, "left")
    for side, team_col in SIDES.items():
        join_keys = {MATCH_NUMBER: MATCH_NUMBER, team_col: "country"}
        joined = attach(
            joined,
            allow_skew_join(team_totals),
            join_keys,
            dict(zip(ROW_TOTALS, ROW_TOTALS)),
        )
        joined = joined.withColumns(columns(**_side_measures(side))).drop(*ROW_TOTALS)
    return joined.withColumnRenamed(MATCH_NUMBER, "match_id")


def _side_measures(side: str) -> dict[str, str]:
    """Build one side's measure expressions. Rows of other teams contribute 0, which turns a null sum into 0."""
    zero_if_other_teams = "IF(match_rows = row_count, NULL, 0)"

    def scale_by_copies(name: str) -> str:
        return f"copies * coalesce({name}, {zero_if_other_teams})"

    measures = {
        "overs_played": f"greatest(last_over, {zero_if_other_teams})",
        "bowls_played": scale_by_copies("row_count"),
        "extra_bowls_played": scale_by_copies("extras"),
        "extra_runs_scored": scale_by_copies("extra_runs"),
        "fours": "0L",
        "sixes": "0L",
        "total_score": f"{scale_by_copies('runs')} + {scale_by_copies('extra_runs')}",
        "wicket_lost": scale_by_copies("wickets"),
    }
    return {side_column(name, side): expr for name, expr in measures.items()}


def match_fact(
    headers: DataFrame, deliveries: DataFrame, read_table: ReadTable
) -> DataFrame:
    """Build the legacy match fact: one row per distinct header that has deliveries and no unresolved keys."""
    with_measures = with_side_measures(
        headers.select(MATCH_NUMBER, *HEADER_COLUMNS), deliveries
    )
    with_keys = with_surrogate_keys(
        with_measures.filter("match_rows > 0"), read_table, LEGACY_MATCH_KEYS, "inner"
    )
    return with_keys.withColumns(columns(**FIXED_VALUES))


def delivery_fact(deliveries: DataFrame, read_table: ReadTable) -> DataFrame:
    """Build the legacy delivery fact. Players join on name alone: shared names fan out, unknown names drop rows."""
    team_lookup = Lookup(
        read_table(schema.TEAM_DIM),
        ["team_name"],
        ["team_id"],
        {("country",): ("team_id",)},
    )
    roles = {(role,): (f"{role}_id",) for role in PLAYER_ROLES}
    player_lookup = Lookup(
        read_table(schema.PLAYER_DIM), ["player_name"], ["player_id"], roles
    )
    with_keys = join_lookups(
        deliveries, [team_lookup, player_lookup], schema.LOAD_KEY, "inner"
    )
    return with_keys.withColumns(columns(match_id=MATCH_NUMBER, **PLACEHOLDERS))


def preview_keys(headers: DataFrame, read_table: ReadTable) -> DataFrame:
    """Preview each header's dimension keys. Venues join on name alone, fanning out to one row per matching city."""
    key_specs = {key: MATCH_KEYS[key] for key in ("date_id", "team_a_id", "team_b_id")}
    with_keys = with_surrogate_keys(
        headers.filter("match_type IS NOT NULL"), read_table, key_specs, "inner"
    )
    with_venue_city = attach(
        with_keys,
        read_table(schema.VENUE_DIM),
        {"venue": "venue_name"},
        {"venue_city": "city"},
        "inner",
    )
    return with_venue_city.withColumns(
        columns(match_id=MATCH_NUMBER, **FIXED_VALUES)
    ).selectExpr(
        "match_id",
        "date_id",
        "referee_id",
        "team_a_id",
        "team_b_id",
        "match_type",
        "venue",
        "venue_city",
    )
