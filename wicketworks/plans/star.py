"""Star schema load steps, shared by full and incremental loads."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from wicketworks import schema
from wicketworks.layers import dimensions, facts, legacy
from wicketworks.layers.history import History, filter_by_loads
from wicketworks.operators.keys import assign_ids, get_max_id
from wicketworks.operators.lookups import prefilter_by_keys
from wicketworks.operators.sets import union_all
from wicketworks.plans.violations import backfill_violations, update_violations
from wicketworks.schema import (
    DATE_DIM,
    DELIVERY_FACT,
    MATCH_FACT,
    MATCH_NUMBER,
    MATCH_TYPE_DIM,
    PLAYER_DIM,
    REFEREE_DIM,
    TEAM_DIM,
    VENUE_DIM,
    Table,
)
from wicketworks.session import run_concurrently, materialize
from wicketworks.sources.warehouse import Load, Warehouse


def load_dimension_members(load: Load, table: Table, members: DataFrame) -> None:
    """Insert new dimension members, assigning surrogate keys in natural key order. Existing keys never change."""
    if load.has_written(table):
        return
    if not load.starts_empty(table):
        members = members.join(
            stored_members(load, table), list(table.natural_key), "left_anti"
        )
    load.write(
        table,
        assign_ids(
            members, table.primary_key, table.natural_key, _get_max_used_id(load, table)
        ),
    )


def stored_members(load: Load, table: Table) -> DataFrame:
    """Read a dimension with one ID per natural key. Only rows that predate this load can contain duplicates."""
    dimension = load.warehouse.read(table)
    if load.starts_empty(table):
        return dimension
    if table is PLAYER_DIM:
        dimension = dimensions.with_canonical_team_ids(
            dimension, load.warehouse.read(TEAM_DIM)
        )
    return dimensions.get_canonical_ids(table, dimension)


def get_tables_using_ids(table: Table) -> tuple[Table, ...]:
    """Return the tables to check for a dimension's used IDs.

    An orphaned player's team ID counts as used; otherwise a new team could reuse it and inherit that player.
    """
    return (TEAM_DIM, PLAYER_DIM) if table is TEAM_DIM else (table,)


def _get_max_used_id(load: Load, table: Table) -> int:
    used_ids = [
        load.before(source).select(table.primary_key)
        for source in get_tables_using_ids(table)
        if not load.starts_empty(source)
    ]
    return get_max_id(union_all(used_ids), table.primary_key) if used_ids else 0


def load_teams(load: Load, matches: DataFrame) -> None:
    load_dimension_members(load, TEAM_DIM, dimensions.teams(matches))


def load_teams_and_players(load: Load, matches: DataFrame, rosters: DataFrame) -> None:
    """Load teams before players, because players have a foreign key to the team dimension."""
    load_teams(load, matches)
    load_dimension_members(
        load, PLAYER_DIM, dimensions.players(rosters, stored_members(load, TEAM_DIM))
    )


def load_venues(load: Load, matches: DataFrame) -> None:
    load_dimension_members(load, VENUE_DIM, dimensions.extract_venues(matches))


def load_match_types(load: Load, matches: DataFrame) -> None:
    load_dimension_members(
        load, MATCH_TYPE_DIM, dimensions.extract_match_types(matches)
    )


def load_referees(load: Load, officials: DataFrame) -> None:
    load_dimension_members(load, REFEREE_DIM, dimensions.extract_referees(officials))


def load_calendar(load: Load, matches: DataFrame) -> None:
    """Extend the date dimension to cover the match dates, keeping its date range contiguous."""
    dates = matches.select("event_date").union(load.before(DATE_DIM).select("full_dt"))
    load_dimension_members(
        load, DATE_DIM, dimensions.build_calendar(dimensions.date_bounds(dates))
    )


def load_dimensions(
    load: Load,
    matches: DataFrame,
    rosters: DataFrame | None = None,
    officials: DataFrame | None = None,
) -> None:
    """Load the dimensions concurrently, skipping players if `rosters` is None and referees if `officials` is None."""
    jobs = [
        partial(job, load, matches)
        for job in (load_calendar, load_venues, load_match_types)
    ]
    if rosters is None:
        jobs.append(partial(load_teams, load, matches))
    else:
        jobs.append(partial(load_teams_and_players, load, matches, rosters))
    if officials is not None:
        jobs.append(partial(load_referees, load, officials))
    run_concurrently(load.spark, *jobs)


def load_star(
    load: Load,
    history: History,
    officials: DataFrame | None = None,
    fact_load: Load | None = None,
) -> None:
    """Load all six dimensions, then both facts, from each match's first load in `history`, and report violations.

    Without `officials`, the referee dimension gets only the match referees named in the headers. A separate
    `fact_load` lets the facts be overwritten while the dimensions are only appended to.
    """
    matches = materialize(history.matches)
    load_dimensions(
        load,
        matches,
        filter_by_loads(history.rosters, matches),
        matches if officials is None else officials,
    )
    deliveries = history.deliveries
    read_dimension = partial(stored_members, load)
    write = (fact_load or load).write
    run_concurrently(
        load.spark,
        lambda: write(
            MATCH_FACT, facts.match_fact(matches, deliveries, read_dimension)
        ),
        lambda: write(
            DELIVERY_FACT, facts.delivery_fact(matches, deliveries, read_dimension)
        ),
    )
    update_violations(load)
    if fact_load:
        update_violations(fact_load)


def extend_star(
    warehouse: Warehouse, history: History, ledger: DataFrame | None = None
) -> None:
    """Incrementally load the dimensions, append missing matches to each fact, and report constraint violations.

    Every step is idempotent: a rerun completes an interrupted load and adds nothing to a completed one.
    """
    backfill_violations(warehouse, ledger)
    load = warehouse.increment()
    matches = materialize(history.matches)
    load_dimensions(load, matches, filter_by_loads(history.rosters, matches), matches)
    for fact, build_fact in (
        (MATCH_FACT, facts.match_fact),
        (DELIVERY_FACT, facts.delivery_fact),
    ):
        pending_matches = materialize(find_pending_matches(load, fact, matches, ledger))
        load.write(
            fact,
            build_fact(
                pending_matches,
                _prefilter_deliveries(load, history, pending_matches),
                partial(stored_members, load),
            ),
        )
    update_violations(load, ledger)


def find_pending_matches(
    load: Load, fact: Table, matches: DataFrame, ledger: DataFrame | None = None
) -> DataFrame:
    """Return matches that are neither in the fact nor listed for it in `ledger` (see `schema.LOADED_MATCHES`)."""
    loaded_ids = load.before(fact).select("match_id")
    return facts.filter_unloaded_matches(
        matches,
        (
            loaded_ids
            if ledger is None
            else loaded_ids.union(facts.get_loaded_match_ids(fact, ledger))
        ),
    )


def load_match_fact(
    load: Load, history: History, ledger: DataFrame | None = None
) -> None:
    """Insert new matches into the match fact and load their dimension members. Existing rows are not updated."""
    matches = materialize(
        find_pending_matches(load, MATCH_FACT, history.matches, ledger)
    )
    load_dimensions(load, matches, officials=matches)
    deliveries = _prefilter_deliveries(load, history, matches)
    load.write(
        MATCH_FACT, facts.match_fact(matches, deliveries, partial(stored_members, load))
    )


def load_delivery_fact(
    load: Load, history: History, ledger: DataFrame | None = None
) -> None:
    """Insert deliveries for matches missing from the delivery fact. Each match is loaded in full or not at all.

    This is independent of the match fact, so it completes a run interrupted between the two facts. Players from
    previously loaded matches are already in the dimension, so only the remaining rosters are read.
    """
    matches = materialize(find_pending_matches(load, DELIVERY_FACT, history.matches))
    is_initial_load = load.starts_empty(DELIVERY_FACT)
    rosters = (
        history.rosters
        if is_initial_load
        else prefilter_by_keys(history.rosters, matches, MATCH_NUMBER)
    )
    load_teams_and_players(load, matches, filter_by_loads(rosters, matches))
    if ledger is not None:
        matches = materialize(
            facts.filter_unloaded_matches(
                matches, facts.get_loaded_match_ids(DELIVERY_FACT, ledger)
            )
        )
    deliveries = _prefilter_deliveries(load, history, matches)
    load.write(
        DELIVERY_FACT,
        facts.delivery_fact(matches, deliveries, partial(stored_members, load)),
    )


def _prefilter_deliveries(
    load: Load, history: History, matches: DataFrame
) -> DataFrame:
    return (
        prefilter_by_keys(history.deliveries, matches, MATCH_NUMBER)
        if load.adds
        else history.deliveries
    )


def load_legacy_match_fact(load: Load, history: History) -> None:
    """Write the legacy match fact and its dimensions from all loads, including re-sent matches."""
    load_dimensions(load, history.headers)
    fact = legacy.match_fact(history.headers, history.deliveries, load.warehouse.read)
    load.write(schema.LEGACY_MATCH_FACT, fact)


def load_legacy_delivery_fact(load: Load, history: History) -> None:
    """Write the legacy delivery fact and its dimensions from all loads, including re-sent matches."""
    load_teams_and_players(load, history.headers, history.rosters)
    load.write(
        schema.LEGACY_DELIVERY_FACT,
        legacy.delivery_fact(history.deliveries, load.warehouse.read),
    )
