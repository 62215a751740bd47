"""Dry runs of the star schema load steps against the existing dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wicketworks import schema
from wicketworks.functions.expressions import aliased_columns
from wicketworks.layers import dimensions, facts, legacy
from wicketworks.layers.history import History
from wicketworks.operators.keys import assign_ids, get_max_id
from wicketworks.operators.lookups import allow_skew_join
from wicketworks.operators.sets import with_labels, union_all
from wicketworks.plans import star
from wicketworks.schema import (
    DOCUMENT_KEY,
    MATCH_LOAD_KEY,
    MATCH_NUMBER,
    SIDES,
    side_column,
)


def find_new_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the venues that are not yet in the venue dimension."""
    history = History.at(spark, data_dir)
    return dimensions.extract_venues(history.headers).subtract(
        history.read(schema.VENUE_DIM).select("venue_name", "city")
    )


def next_team_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the surrogate keys that would be assigned to teams not yet in the team dimension."""
    history = History.at(spark, data_dir)
    new_teams = dimensions.teams(history.headers).subtract(
        history.read(schema.TEAM_DIM).select("team_name")
    )
    used_ids = union_all(
        history.read(table).select("team_id")
        for table in star.get_tables_using_ids(schema.TEAM_DIM)
    )
    return assign_ids(
        new_teams, "team_id", ["team_name"], after=get_max_id(used_ids, "team_id")
    )


def lookup_roster_team_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the players whose team exists in the team dimension, with their team ID."""
    history = History.at(spark, data_dir)
    return dimensions.players(
        history.rosters,
        dimensions.get_canonical_ids(schema.TEAM_DIM, history.read(schema.TEAM_DIM)),
    )


def lookup_match_team_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the surrogate keys of both teams, the toss winner and the winner for each match header."""
    return _lookup_dimension_keys(spark, data_dir, schema.TEAM_DIM)


def lookup_match_venue_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each match header's venue key by venue and city. A null city never matches."""
    return _lookup_dimension_keys(spark, data_dir, schema.VENUE_DIM)


def find_matches_to_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches not yet loaded into each fact table."""
    history = History.at(spark, data_dir)
    matches = history.matches.select(MATCH_NUMBER, "event_date")
    loaded_matches = history.read(schema.LOADED_MATCHES)
    return union_all(
        with_labels(
            facts.filter_unloaded_matches(
                matches, facts.get_loaded_match_ids(fact, loaded_matches)
            ),
            fact_name=fact.name,
        )
        for fact in (schema.MATCH_FACT, schema.DELIVERY_FACT)
    )


def count_deliveries_per_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the delivery rows that join to each header on match number alone, and those from the same load."""
    history = History.at(spark, data_dir)
    load_counts = history.per_load([], {"own_rows": "count(*)"})
    match_counts = load_counts.groupBy(MATCH_NUMBER).agg(
        *aliased_columns(joined_rows="sum(own_rows)")
    )
    joined = history.headers.join(load_counts, list(MATCH_LOAD_KEY), "left").join(
        allow_skew_join(match_counts), MATCH_NUMBER, "left"
    )
    return joined.select(*DOCUMENT_KEY, MATCH_NUMBER, "joined_rows", "own_rows").fillna(
        0, ["joined_rows", "own_rows"]
    )


def misstated_match_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headers whose overs or balls per over differ from the legacy match fact's hardcoded values."""
    headers = History.at(spark, data_dir).headers.select(
        *DOCUMENT_KEY, "overs", "balls_per_over"
    )
    legacy_cols = aliased_columns(
        **{
            f"stated_{name}": legacy.FIXED_VALUES[name]
            for name in ("total_overs", "balls_per_over")
        }
    )
    is_mismatch = "overs IS DISTINCT FROM stated_total_overs OR balls_per_over IS DISTINCT FROM stated_balls_per_over"
    return headers.select("*", *legacy_cols).filter(is_mismatch)


def legacy_overs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's highest over number using the legacy formula, including dropped matches."""
    return _compute_legacy_measures(spark, data_dir, "overs_played")


def legacy_balls_and_wickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each team's balls and wickets using the legacy formulas, including dropped matches."""
    return _compute_legacy_measures(spark, data_dir, "bowls_played", "wicket_lost")


def legacy_extras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each team's extras using both legacy formulas, including dropped matches."""
    return _compute_legacy_measures(
        spark, data_dir, "extra_bowls_played", "extra_runs_scored"
    )


def legacy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's score using the legacy formula, including dropped matches."""
    return _compute_legacy_measures(spark, data_dir, "total_score")


def _lookup_dimension_keys(
    spark: SparkSession, data_dir: str, dimension: schema.Table
) -> DataFrame:
    history = History.at(spark, data_dir)
    key_lookups = {
        key: lookup
        for key, lookup in legacy.LEGACY_MATCH_KEYS.items()
        if lookup[0] is dimension
    }
    keyed_headers = facts.with_surrogate_keys(
        history.headers,
        lambda table: dimensions.get_canonical_ids(table, history.read(table)),
        key_lookups,
    )
    return keyed_headers.select(*DOCUMENT_KEY, *key_lookups)


def _compute_legacy_measures(
    spark: SparkSession, data_dir: str, *measure_names: str
) -> DataFrame:
    history = History.at(spark, data_dir)
    match_stats = legacy.with_side_measures(
        history.headers.select(MATCH_NUMBER, *legacy.HEADER_COLUMNS), history.deliveries
    )
    return match_stats.select(
        "match_id",
        *legacy.HEADER_COLUMNS,
        *(side_column(name, side) for side in SIDES for name in measure_names),
    )
