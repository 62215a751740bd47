"""Denormalized views of the fact tables, with surrogate keys resolved to dates and names."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame

from wicketworks import schema
from wicketworks.functions.expressions import array, literal, aliased_columns, struct
from wicketworks.functions.measures import or_zero
from wicketworks.layers.dimensions import with_team_names
from wicketworks.operators.lookups import Lookup, attach, join_lookups
from wicketworks.operators.sets import with_labels, union_all
from wicketworks.schema import PLAYER_ROLES, SIDE_LIMITS, SIDES, side_column
from wicketworks.sources.warehouse import ReadTable

# Maps each foreign key of the match fact to its dimension and the attributes to select, keyed by output name.
_MATCH_ATTRIBUTES = {
    "date_id": (schema.DATE_DIM, {"event_date": "full_dt"}),
    "referee_id": (schema.REFEREE_DIM, {"match_referee": "referee_name"}),
    "team_a_id": (schema.TEAM_DIM, {"team_a": "team_name"}),
    "team_b_id": (schema.TEAM_DIM, {"team_b": "team_name"}),
    "match_type_id": (schema.MATCH_TYPE_DIM, {"match_type": "match_type"}),
    "venue_id": (schema.VENUE_DIM, {"venue": "venue_name", "city": "city"}),
    "toss_winner_team_id": (schema.TEAM_DIM, {"toss_winner": "team_name"}),
    "winner_team_id": (schema.TEAM_DIM, {"winner": "team_name"}),
}
_SETTING_COLUMNS = (
    "team_a",
    "team_b",
    "match_type",
    "venue",
    "city",
    "total_overs",
    "balls_per_over",
)
_OUTCOME_COLUMNS = ("toss_winner", "toss_decision", "match_result", "winner")
MATCH_COLUMNS = (
    "match_id",
    "event_date",
    "match_referee",
    *_SETTING_COLUMNS,
    *SIDE_LIMITS,
    *_OUTCOME_COLUMNS,
)
LEGACY_MATCH_COLUMNS = (
    "match_id",
    "event_date",
    "referee_id",
    *_SETTING_COLUMNS,
    *SIDE_LIMITS,
    *_OUTCOME_COLUMNS,
)
_DELIVERY_OUTCOME_COLUMNS = (
    "runs",
    "extra_runs",
    "extra_type",
    "player_out",
    "player_out_kind",
)


def matches(
    fact: DataFrame, read_table: ReadTable, columns: tuple[str, ...] = MATCH_COLUMNS
) -> DataFrame:
    """Select `columns` from a denormalized match fact, joining only the dimensions they require."""
    for key, (table, attributes) in _MATCH_ATTRIBUTES.items():
        if not attributes.keys().isdisjoint(columns):
            fact = attach(fact, read_table(table), {key: table.primary_key}, attributes)
    return fact.selectExpr(*columns)


def deliveries(fact: DataFrame, read_table: ReadTable) -> DataFrame:
    """Return the delivery fact with team and player IDs resolved to names."""
    roles = {(f"{role}_id",): (role,) for role in PLAYER_ROLES}
    player_lookup = Lookup(
        read_table(schema.PLAYER_DIM), ["player_id"], ["player_name"], roles
    )
    position_cols = (
        "match_id",
        "innings_no",
        "over_no",
        "ball_no",
        "extra_pos",
        "wicket_pos",
        "is_legal",
    )
    return _with_names(fact, read_table, player_lookup).selectExpr(
        *position_cols, "team", *PLAYER_ROLES, *_DELIVERY_OUTCOME_COLUMNS
    )


def legacy_deliveries(fact: DataFrame, read_table: ReadTable) -> DataFrame:
    """Return the legacy delivery fact with each player's name and team, exposing mismatches from name-only joins."""
    roles = {(f"{role}_id",): (role, f"{role}_team") for role in PLAYER_ROLES}
    players = with_team_names(
        read_table(schema.PLAYER_DIM), read_table(schema.TEAM_DIM)
    )
    resolved = _with_names(
        fact,
        read_table,
        Lookup(players, ["player_id"], ["player_name", "team_name"], roles),
    )
    return resolved.selectExpr(
        "match_id",
        "team",
        *chain.from_iterable(roles.values()),
        "over_no",
        *_DELIVERY_OUTCOME_COLUMNS,
    )


def scoreboard(read_table: ReadTable) -> DataFrame:
    """Combine both facts into one row per match, with teams, venue, scores, winner and delivery row count."""
    score_cols = {f"score_{side}": side_column("total_score", side) for side in SIDES}
    wicket_cols = {
        f"wickets_{side}": side_column("wicket_lost", side) for side in SIDES
    }
    header_cols = (
        "match_id",
        "event_date",
        "match_type",
        "venue",
        "team_a",
        "team_b",
        "winner",
    )
    match_scores = matches(
        read_table(schema.MATCH_FACT),
        read_table,
        (*header_cols, *score_cols.values(), *wicket_cols.values()),
    )
    delivery_counts = read_table(schema.DELIVERY_FACT).groupBy("match_id").count()
    return match_scores.join(delivery_counts, "match_id", "left").select(
        *header_cols,
        *aliased_columns(**score_cols, **wicket_cols, delivery_rows=or_zero("count")),
    )


def document_outcomes(loads: DataFrame, read_table: ReadTable) -> DataFrame:
    """Report per `run_no`, match number and load whether that version is `in_facts`, and if so its fact values."""
    header_cols = ("team_a", "team_b", "venue")
    totals = (
        read_table(schema.DELIVERY_FACT)
        .groupBy("match_id")
        .agg(*aliased_columns(bat_runs="sum(runs)", delivery_rows="count(*)"))
    )
    facts = matches(
        read_table(schema.MATCH_FACT), read_table, ("match_id", *header_cols)
    ).join(totals, "match_id", "left")
    clean_loads = read_table(schema.MATCH_CLEAN).selectExpr(
        *schema.LOAD_KEY, f"{schema.MATCH_NUMBER} AS match_id"
    )
    outcomes = clean_loads.join(
        facts.fillna(0, ["bat_runs", "delivery_rows"]), "match_id"
    ).drop("match_id")
    document_cols = aliased_columns(
        **{
            name.removeprefix("stg_"): name
            for name in ("stg_file_name", "stg_modified_ts", "stg_file_row_number")
        },
        match_id=schema.MATCH_NUMBER,
        in_facts="delivery_rows IS NOT NULL",
    )
    joined = loads.join(outcomes, list(schema.LOAD_KEY), "left")
    return joined.select(
        "run_no", *document_cols, *header_cols, "bat_runs", "delivery_rows"
    )


def count_dimension_references(
    read_table: ReadTable, read_previous: ReadTable
) -> DataFrame:
    """Count the fact rows that reference each team, venue and player, by match and role.

    `stored_id` is the member's ID if it already existed in the dimensions returned by `read_previous`.
    """
    team_dim = schema.TEAM_DIM
    player_dim = schema.PLAYER_DIM
    venue_dim = schema.VENUE_DIM
    roles_by_fact = {
        schema.MATCH_FACT: {
            "first_team": "team_a_id",
            "second_team": "team_b_id",
            "venue": "venue_id",
        },
        schema.DELIVERY_FACT: {
            "country": "team_id",
            **{role: f"{role}_id" for role in PLAYER_ROLES},
        },
    }
    members_by_dim = {
        team_dim: read_table(team_dim).selectExpr(
            "team_id", "team_name", "string(NULL)"
        ),
        player_dim: with_team_names(
            read_table(player_dim), read_table(team_dim)
        ).select("player_id", "player_name", "team_name"),
        venue_dim: read_table(venue_dim).select("venue_id", "venue_name", "city"),
    }

    def unpivot_foreign_keys(fact_table: schema.Table) -> DataFrame:
        dim_names = {
            key.column: literal(key.parent.name) for key in fact_table.foreign_keys
        }
        key_structs = (
            struct(role=literal(role), dimension=dim_names[key], id=key)
            for role, key in roles_by_fact[fact_table].items()
        )
        return read_table(fact_table).selectExpr(
            "match_id", f"inline({array(key_structs)})"
        )

    def get_dimension_members(table: schema.Table) -> DataFrame:
        members = with_labels(
            members_by_dim[table].toDF("id", "member_name", "member_of"),
            dimension=table.name,
        )
        return attach(
            members,
            read_previous(table),
            {"id": table.primary_key},
            {"stored_id": table.primary_key},
        )

    reference_counts = (
        union_all(map(unpivot_foreign_keys, roles_by_fact))
        .groupBy("match_id", "role", "dimension", "id")
        .count()
    )
    resolved = reference_counts.join(
        union_all(map(get_dimension_members, members_by_dim)),
        ["dimension", "id"],
        "left",
    )
    return resolved.selectExpr(
        "match_id",
        "role",
        "member_name",
        "member_of",
        "stored_id",
        "count AS fact_rows",
    )


def _with_names(
    fact: DataFrame, read_table: ReadTable, player_lookup: Lookup
) -> DataFrame:
    team_lookup = Lookup(
        read_table(schema.TEAM_DIM),
        ["team_id"],
        ["team_name"],
        {("team_id",): ("team",)},
    )
    return join_lookups(fact, [team_lookup, player_lookup], unit=["match_id"])
