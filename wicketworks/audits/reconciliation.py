"""Reconciliation checks across layers and clean tables, and the impact of mismatches on the legacy fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wicketworks import schema
from wicketworks.functions.cricket import IS_BALL, folded
from wicketworks.functions.expressions import (
    array,
    columns,
    first_matching_label,
    aliased_columns,
)
from wicketworks.functions.measures import count, only_if, or_zero, total
from wicketworks.layers.dimensions import teams
from wicketworks.layers.documents import with_info
from wicketworks.layers.facts import get_loaded_match_ids
from wicketworks.layers.history import History
from wicketworks.layers.raw import split_documents
from wicketworks.operators.lookups import attach, allow_skew_join
from wicketworks.operators.sets import with_labels, union_all
from wicketworks.schema import DOCUMENT_KEY, MATCH_NUMBER, PLAYER_ROLES
from wicketworks.sources.warehouse import ReadTable

# Reasons the legacy match fact drops a header, in order of precedence.
DROP_REASONS = {
    "no_number": f"{MATCH_NUMBER} IS NULL",
    "no_date": "event_date IS NULL",
    "no_team": "first_team IS NULL OR second_team IS NULL",
    "no_format": "match_type IS NULL",
    "no_venue": "venue IS NULL",
    "no_city": "city IS NULL",
    "no_deliveries": "has_deliveries IS NULL",
    "unknown_toss_winner": "toss_winner_is_team IS NULL",
    "unknown_winner": "winner_is_team IS NULL",
}
# Load statuses of a match, in order of precedence. The default is `landed`.
LOAD_STATUS_CONDITIONS = {
    "no_header": "(in_match_fact OR in_delivery_fact) AND clean_headers = 0",
    "loaded": "in_match_fact AND in_delivery_fact",
    "half_loaded": "in_match_fact OR in_delivery_fact",
    "clean": "clean_headers > 0",
    "raw": "raw_documents > 0",
}


def trace_match_status(files: DataFrame, read_table: ReadTable) -> DataFrame:
    """Return each match's version count per layer, its load `status`, and whether a newer version is pending.

    A version is pending if it is newer than all of the match's clean headers. The layers are unioned and counted
    in one aggregation to avoid join fan-out for matches that were sent many times.
    """
    versions_by_layer = {
        "landed_documents": with_info(split_documents(files).filter("reason IS NULL")),
        "raw_documents": with_info(read_table(schema.MATCH_RAW)),
        "clean_headers": read_table(schema.MATCH_CLEAN),
    }
    loaded_matches = read_table(schema.LOADED_MATCHES)
    fact_columns = aliased_columns(**{MATCH_NUMBER: "match_id"}, stg_modified_ts="NULL")
    facts = {
        f"in_{fact.name}": get_loaded_match_ids(fact, loaded_matches).select(
            *fact_columns
        )
        for fact in (schema.MATCH_FACT, schema.DELIVERY_FACT)
    }
    layer_records = union_all(
        with_labels(
            df.selectExpr(f"{MATCH_NUMBER} AS match_id", "stg_modified_ts"), layer=layer
        )
        for layer, df in (versions_by_layer | facts).items()
    )
    upstream_ts, clean_ts = (
        only_if(f"layer {operator} 'clean_headers'", "stg_modified_ts")
        for operator in ("<>", "=")
    )
    measures = aliased_columns(
        **{layer: count(f"layer = '{layer}'") for layer in versions_by_layer},
        **{layer: f"bool_or(layer = '{layer}')" for layer in facts},
        newer_waiting=f"(max({upstream_ts}) > max({clean_ts})) IS TRUE",
    )
    matches = (
        layer_records.filter("match_id IS NOT NULL").groupBy("match_id").agg(*measures)
    )
    status = aliased_columns(
        status=first_matching_label(LOAD_STATUS_CONDITIONS, otherwise="'landed'")
    )
    return matches.select(
        "match_id", *versions_by_layer, *facts, *status, "newer_waiting"
    )


def find_dropped_matches(history: History) -> DataFrame:
    """Return the headers that the legacy match fact drops, each with the first applicable `reason`."""
    matches_with_deliveries = allow_skew_join(
        history.deliveries.select(MATCH_NUMBER).distinct()
    )
    known_teams = allow_skew_join(teams(history.headers))
    headers = attach(
        history.headers,
        matches_with_deliveries,
        {MATCH_NUMBER: MATCH_NUMBER},
        {"has_deliveries": "true"},
    )
    for column in ("toss_winner", "winner"):
        headers = attach(
            headers, known_teams, {column: "team_name"}, {f"{column}_is_team": "true"}
        )
    labeled_headers = headers.select(
        *DOCUMENT_KEY,
        MATCH_NUMBER,
        *aliased_columns(reason=first_matching_label(DROP_REASONS)),
    )
    return labeled_headers.filter("reason IS NOT NULL")


def find_score_mismatches(deliveries: DataFrame) -> DataFrame:
    """Return the team scores, per load, that differ across three calculations or include an inconsistent ball.

    `row_score` is the legacy sum over rows, `recorded_score` sums the balls' totals, and `component_score`
    sums their runs and extras.
    """
    scores = aliased_columns(
        row_score=f"{total('runs')} + {total('extra_runs')}",
        recorded_score=total("total", IS_BALL),
        component_score=f"{total('runs', IS_BALL)} + {total('extras', IS_BALL)}",
        bad_balls=count(f"{IS_BALL} AND (total = runs + extras) IS NOT TRUE"),
    )
    return (
        deliveries.groupBy(MATCH_NUMBER, "country", *DOCUMENT_KEY)
        .agg(*scores)
        .filter(
            "row_score <> recorded_score OR recorded_score <> component_score OR bad_balls > 0"
        )
    )


def find_unlisted_players(history: History) -> DataFrame:
    """Return player names that appear in a match's deliveries but on none of its rosters.

    `suggestion` is a roster name that differs only in case and spaces.
    """
    roster_players = history.rosters.select(MATCH_NUMBER, "player_name").distinct()
    suggestions = roster_players.groupBy(
        MATCH_NUMBER, *aliased_columns(folded=folded("player_name"))
    ).agg(*aliased_columns(suggestion="min(player_name)"))
    return (
        history.deliveries.selectExpr(
            MATCH_NUMBER, f"explode({array(PLAYER_ROLES)}) AS player_name"
        )
        .groupBy(MATCH_NUMBER, "player_name")
        .agg(*aliased_columns(mentions="count(*)"))
        .join(roster_players, [MATCH_NUMBER, "player_name"], "left_anti")
        .withColumns(columns(folded=folded("player_name")))
        .join(suggestions, [MATCH_NUMBER, "folded"], "left")
        .drop("folded")
    )


def find_shared_player_names(history: History) -> DataFrame:
    """Return player names listed for multiple teams, with the number of delivery rows that reference each."""
    team_aggregates = aliased_columns(
        team_count="count(*)",
        teams="array_join(sort_array(collect_list(country)), '|')",
    )
    player_teams = (
        history.rosters.select("player_name", "country")
        .distinct()
        .groupBy("player_name")
        .agg(*team_aggregates)
    )
    match_counts = history.rosters.groupBy("player_name").agg(
        *aliased_columns(match_count=f"count(DISTINCT {MATCH_NUMBER})")
    )
    delivery_players = history.deliveries.selectExpr(
        f"explode(array_distinct({array(PLAYER_ROLES)})) AS player_name"
    )
    return (
        player_teams.filter("team_count > 1")
        .join(match_counts, "player_name")
        .join(delivery_players.groupBy("player_name").count(), "player_name", "left")
        .select(
            "player_name",
            "team_count",
            "teams",
            "match_count",
            *aliased_columns(delivery_rows=or_zero("count")),
        )
    )
