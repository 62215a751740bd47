"""Audit queries that run against a warehouse or an extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wicketworks import schema
from wicketworks.audits import arrivals, constraints, plausibility, reconciliation
from wicketworks.layers.history import History
from wicketworks.operators.sets import with_labels, union_all
from wicketworks.sources.extract import EXPORT_NAMES, Extract, open_tables
from wicketworks.sources.landing import filter_match_files


def audit_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each required column of the rows flattened from raw documents."""
    return constraints.count_missing_values(
        open_tables(spark, data_dir).read(schema.MATCH_RAW)
    )


def audit_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate or null keys in the clean match table and the stored dimensions."""
    read_table = open_tables(spark, data_dir).read
    return union_all(
        with_labels(
            constraints.find_key_violations(table, read_table(table)),
            table_name=EXPORT_NAMES[table],
        )
        for table in (
            schema.MATCH_CLEAN,
            schema.TEAM_DIM,
            schema.PLAYER_DIM,
            schema.VENUE_DIM,
        )
    )


def audit_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that reference a match or a team that doesn't exist."""
    read_table = open_tables(spark, data_dir).read
    tables = (schema.PLAYER_CLEAN, schema.DELIVERY_CLEAN, schema.PLAYER_DIM)
    fact_orphans_df = constraints.find_orphan_ledger_entries(
        read_table(schema.LOADED_MATCHES)
    )
    return constraints.find_orphan_keys(read_table, tables).unionByName(fact_orphans_df)


def audit_column_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find measures and strings that would overflow the declared widths of the fact columns."""
    return constraints.count_column_overflows(
        open_tables(spark, data_dir).read(schema.DELIVERY_CLEAN)
    )


def audit_dropped_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which matches the legacy match fact silently drops, and why."""
    return reconciliation.find_dropped_matches(History.at(spark, data_dir))


def audit_score_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find team score mismatches between the legacy formula, the ball totals and their components."""
    return reconciliation.find_score_mismatches(
        open_tables(spark, data_dir).read(schema.DELIVERY_CLEAN)
    )


def audit_unlisted_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find player names in deliveries that are missing from the match rosters, and suggest a spelling."""
    return reconciliation.find_unlisted_players(History.at(spark, data_dir))


def audit_shared_player_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find player names listed for several teams, and the delivery rows that would fan out in a join on name."""
    return reconciliation.find_shared_player_names(History.at(spark, data_dir))


def audit_outscored_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches whose declared winner didn't score more runs than the loser."""
    return plausibility.find_outscored_winners(History.at(spark, data_dir))


def audit_over_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overs with more or fewer legal balls than the match's rules allow."""
    return plausibility.find_miscounted_overs(History.at(spark, data_dir))


def audit_team_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rare spellings of team names, each of which would be loaded as a separate team."""
    return plausibility.find_misspelt_teams(History.at(spark, data_dir).headers)


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every match from the landing zone to the fact tables to find stalled loads and pending revisions."""
    read_table = Extract(spark, data_dir).read
    return reconciliation.trace_match_status(
        filter_match_files(read_table(schema.LANDED_FILES)), read_table
    )


def document_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by counting the fields present in raw documents."""
    return arrivals.profile_fields(open_tables(spark, data_dir).read(schema.MATCH_RAW))


def revision_ball_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which balls changed between the first and the latest load of each re-sent match."""
    return arrivals.diff_ball_revisions(
        open_tables(spark, data_dir).read(schema.DELIVERY_CLEAN)
    )


def arrival_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag between match date and document arrival, by arrival month."""
    return arrivals.summarise_lag_by_month(
        open_tables(spark, data_dir).read(schema.MATCH_CLEAN)
    )
