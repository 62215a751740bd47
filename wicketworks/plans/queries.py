"""Batch loads that run on an extract. Each writes a new warehouse in the shared directory and reads it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wicketworks import schema
from wicketworks.audits.constraints import summarise_load
from wicketworks.functions.cricket import IS_BALL
from wicketworks.functions.expressions import aliased_columns
from wicketworks.functions.measures import count, or_zero, sums
from wicketworks.layers import clean, dimensions, documents, views
from wicketworks.layers.history import History
from wicketworks.operators.sets import with_labels, count_table_rows, union_all
from wicketworks.plans import build, ingest, star, violations
from wicketworks.schema import DOCUMENT_KEY, MATCH_NUMBER, SIDES, Table, side_column
from wicketworks.sources.extract import Extract, open_tables
from wicketworks.sources.landing import filter_match_files
from wicketworks.sources.warehouse import Load, Warehouse


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every table from the landed files, and return one scoreboard row per match."""
    warehouse = Warehouse.scratch(spark)
    with Extract(spark, data_dir).landing() as landing:
        build.build_warehouse(landing, warehouse)
    return views.scoreboard(warehouse.read)


def top_up_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the earlier and current landing zone snapshots, and return each loaded document's outcome."""
    warehouse, runs = Warehouse.scratch(spark), []
    for run_no, archive in enumerate(
        (schema.EARLIER_FILES, schema.LANDED_FILES), start=1
    ):
        previous_part_count = len(warehouse.parts(schema.MATCH_RAW))
        with Extract(spark, data_dir).landing(archive) as landing:
            build.load_warehouse_incrementally(landing, warehouse)
        loaded = warehouse.read_parts(
            schema.MATCH_RAW, warehouse.parts(schema.MATCH_RAW)[previous_part_count:]
        )
        runs.append(
            documents.with_info(loaded).selectExpr(
                f"{run_no}L AS run_no", *schema.MATCH_LOAD_KEY
            )
        )
    return views.document_outcomes(union_all(runs), warehouse.read)


def build_clean_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three clean tables from the raw documents, and summarise the written and quarantined rows."""
    warehouse = Warehouse.scratch(spark)
    build.build_clean_layer(_read_raw_documents(spark, data_dir), warehouse)
    rejected = {
        table: warehouse.read(quarantine)
        for table, quarantine in ingest.QUARANTINE_TABLES.items()
    }
    return union_all(
        with_labels(
            summarise_load(warehouse.read(table), rejected.get(table)),
            table_name=table.name,
        )
        for table in schema.CLEAN_TABLES
    )


def clean_match_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a typed header for each raw document: event, date, format, venue, teams, result and toss."""
    return _build_clean_table(spark, data_dir, schema.MATCH_CLEAN)


def clean_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both rosters of each raw document as player rows."""
    return _build_clean_table(spark, data_dir, schema.PLAYER_CLEAN)


def clean_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the balls of each raw document as delivery rows, with runs, extras and dismissals."""
    return clean.with_fielders_as_text(
        _build_clean_table(spark, data_dir, schema.DELIVERY_CLEAN)
    )


def append_match_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the raw documents' headers to the existing clean match table, and return the whole table."""
    load = _start_incremental_load(spark, data_dir, schema.MATCH_CLEAN)
    ingest.load_clean(load, _read_raw_documents(spark, data_dir), [schema.MATCH_CLEAN])
    return load.warehouse.read(schema.MATCH_CLEAN)


def drop_resent_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the clean match table on its primary key, keeping the first loaded row for each match."""
    warehouse = _start_incremental_load(spark, data_dir, schema.MATCH_CLEAN).warehouse
    warehouse.rebuild().write(schema.MATCH_CLEAN, History(warehouse.read).matches)
    return warehouse.read(schema.MATCH_CLEAN)


def dedup_resent_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify raw documents as first arrivals, duplicates, revisions or match number collisions."""
    load = Warehouse.scratch(spark).rebuild()
    ingest.route_documents(load, _read_raw_documents(spark, data_dir))
    classified = load.written(schema.FIRST_DOCUMENTS).union(
        load.written(schema.DUPLICATE_DOCUMENTS)
    )
    return classified.select(*DOCUMENT_KEY, MATCH_NUMBER, "status", "first_file_name")


def upsert_revised_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and revised documents into the clean match and delivery tables, and return a change summary."""
    load = Warehouse.scratch(spark).rebuild()
    existing = History.at(spark, data_dir)
    tables = (schema.MATCH_CLEAN, schema.DELIVERY_CLEAN)
    changes = ingest.merge_revisions(
        load, existing, _read_raw_documents(spark, data_dir), tables
    )
    balls = load.written(schema.DELIVERY_CLEAN).filter(IS_BALL)
    scores = balls.groupBy(MATCH_NUMBER).agg(
        *aliased_columns(balls="count(*)", runs="sum(total)")
    )
    merged = load.written(schema.MATCH_CLEAN).join(scores, MATCH_NUMBER, "left")
    totals = aliased_columns(balls=or_zero("balls"), total_runs=or_zero("runs"))
    return changes.join(
        merged.withColumnRenamed(MATCH_NUMBER, "match_id"), "match_id"
    ).select("match_id", "change", "stg_file_name", "city", "winner", *totals)


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the six dimensions and both facts from the clean tables, and return their row counts."""
    warehouse = Warehouse.scratch(spark)
    build.build_star_schema(History.at(spark, data_dir), warehouse)
    return count_table_rows(
        {table.name: warehouse.read(table) for table in schema.STAR_TABLES}
    )


def star_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema, and return the number of rows that violate each declared constraint."""
    warehouse = Warehouse.scratch(spark)
    build.build_star_schema(History.at(spark, data_dir), warehouse)
    return warehouse.read(schema.CONSTRAINT_VIOLATIONS)


def dim_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the team dimension from both teams in every match, with ids assigned and rows sorted by name."""
    load = Warehouse.scratch(spark).rebuild()
    star.load_teams(load, _headers(spark, data_dir))
    return load.written(schema.TEAM_DIM).orderBy("team_name")


def dim_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the player dimension: one member per team and player name."""
    load = Warehouse.scratch(spark).rebuild()
    history = History.at(spark, data_dir)
    star.load_teams_and_players(load, history.headers, history.rosters)
    players = dimensions.with_team_names(
        load.written(schema.PLAYER_DIM), load.written(schema.TEAM_DIM)
    )
    return players.select("player_id", "team_id", "team_name", "player_name")


def dim_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the venue dimension, leaving its descriptive attributes to be populated manually."""
    load = Warehouse.scratch(spark).rebuild()
    star.load_venues(load, _headers(spark, data_dir))
    return load.written(schema.VENUE_DIM).select("venue_id", "venue_name", "city")


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a contiguous date dimension that spans all match dates."""
    load = Warehouse.scratch(spark).rebuild()
    star.load_calendar(load, _headers(spark, data_dir))
    return load.written(schema.DATE_DIM)


def dim_match_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the match type dimension."""
    load = Warehouse.scratch(spark).rebuild()
    star.load_match_types(load, _headers(spark, data_dir))
    return load.written(schema.MATCH_TYPE_DIM)


def dim_referee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension of officials and their roles from the raw documents."""
    load = Warehouse.scratch(spark).rebuild()
    star.load_referees(load, documents.officials(_read_raw_documents(spark, data_dir)))
    return load.written(schema.REFEREE_DIM)


def match_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the match fact with correct per-team measures, keeping ties, no-results and matches without a location."""
    load = Warehouse.scratch(spark).rebuild()
    star.load_match_fact(load, History.at(spark, data_dir))
    return views.matches(load.written(schema.MATCH_FACT), load.written)


def delivery_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the delivery fact with additive measures, looking up players by team and name."""
    load = Warehouse.scratch(spark).rebuild()
    star.load_delivery_fact(load, History.at(spark, data_dir))
    return views.deliveries(load.written(schema.DELIVERY_FACT), load.written)


def legacy_match_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the match fact using the legacy formulas, including their defects, to reproduce existing reports."""
    load = Warehouse.scratch(spark).rebuild()
    star.load_legacy_match_fact(load, History.at(spark, data_dir))
    return views.matches(
        load.written(schema.LEGACY_MATCH_FACT), load.written, views.LEGACY_MATCH_COLUMNS
    )


def legacy_delivery_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the delivery fact using the legacy lookups on player name alone, to reproduce existing reports."""
    load = Warehouse.scratch(spark).rebuild()
    star.load_legacy_delivery_fact(load, History.at(spark, data_dir))
    return views.legacy_deliveries(
        load.written(schema.LEGACY_DELIVERY_FACT), load.written
    )


def extend_team_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new teams to the existing team dimension."""
    load = _start_incremental_load(
        spark, data_dir, *star.get_tables_using_ids(schema.TEAM_DIM)
    )
    star.load_teams(load, _headers(spark, data_dir))
    return _with_stored_id(load, schema.TEAM_DIM).select(
        "team_id", "stored_id", "team_name"
    )


def extend_player_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new teams, and then new players, to the existing dimensions."""
    load = _start_incremental_load(spark, data_dir, schema.TEAM_DIM, schema.PLAYER_DIM)
    history = History.at(spark, data_dir)
    star.load_teams_and_players(load, history.headers, history.rosters)
    players = _with_stored_id(load, schema.PLAYER_DIM)
    players_with_teams = dimensions.with_team_names(
        players, load.warehouse.read(schema.TEAM_DIM)
    )
    return players_with_teams.select(
        "player_id", "stored_id", "team_name", "player_name"
    )


def extend_venue_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new venues to the existing venue dimension, preserving manually populated attributes."""
    load = _start_incremental_load(spark, data_dir, schema.VENUE_DIM)
    star.load_venues(load, _headers(spark, data_dir))
    venues = _with_stored_id(load, schema.VENUE_DIM)
    return venues.select(
        "venue_id", "stored_id", "venue_name", "city", "country", "capacity", "latitude"
    )


def extend_date_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the initial 30-day date dimension to cover earlier and later match dates, preserving existing ids."""
    warehouse = Warehouse.scratch(spark)
    initial_dates = dimensions.build_calendar_between(
        spark, *dimensions.INITIAL_CALENDAR_RANGE
    )
    star.load_dimension_members(warehouse.rebuild(), schema.DATE_DIM, initial_dates)
    load = warehouse.increment()
    star.load_calendar(load, _headers(spark, data_dir))
    dates = _with_stored_id(load, schema.DATE_DIM)
    return dates.selectExpr(
        "date_id", "full_dt", "dayofweek", "isweekend", "stored_id IS NULL AS is_new"
    )


def extend_match_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new matches to the match fact, and return them."""
    load = Warehouse.scratch(spark).increment()
    history = History.at(spark, data_dir)
    star.load_match_fact(load, history, history.read(schema.LOADED_MATCHES))
    header_cols = (
        "match_id",
        "event_date",
        "team_a",
        "team_b",
        "match_type",
        "venue",
        "winner",
    )
    measures = [
        side_column(name, side)
        for side in SIDES
        for name in ("bowls_played", "total_score", "wicket_lost")
    ]
    return views.matches(
        load.written(schema.MATCH_FACT), load.warehouse.read, (*header_cols, *measures)
    )


def extend_delivery_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the deliveries of new matches to the delivery fact, and return their totals per match."""
    load = Warehouse.scratch(spark).increment()
    history = History.at(spark, data_dir)
    star.load_delivery_fact(load, history, history.read(schema.LOADED_MATCHES))
    totals = aliased_columns(
        fact_rows="count(*)",
        **sums(("runs", "extra_runs")),
        dismissals=count("is_wicket"),
        rows_without_batter=count("batter_id IS NULL"),
    )
    return load.written(schema.DELIVERY_FACT).groupBy("match_id").agg(*totals)


def extend_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the dimensions, append to both facts using their ids, and report the members the new rows reference."""
    existing_dims = (schema.TEAM_DIM, schema.PLAYER_DIM, schema.VENUE_DIM)
    history = History.at(spark, data_dir)
    warehouse = _start_incremental_load(spark, data_dir, *existing_dims).warehouse
    violations.record_violations(warehouse, existing_dims)
    star.extend_star(warehouse, history, history.read(schema.LOADED_MATCHES))
    return views.count_dimension_references(warehouse.read, history.read)


def _read_raw_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_tables(spark, data_dir).read(schema.MATCH_RAW)


def _headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_tables(spark, data_dir).read(schema.MATCH_CLEAN)


def _build_clean_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    load = Warehouse.scratch(spark).rebuild()
    ingest.load_clean(load, _read_raw_documents(spark, data_dir), [table])
    return load.written(table)


def _start_incremental_load(spark: SparkSession, data_dir: str, *tables: Table) -> Load:
    """Copy the given extract tables to a scratch warehouse, and start an incremental load on it."""
    warehouse = Warehouse.scratch(spark)
    for table in tables:
        warehouse.rebuild().write(table, open_tables(spark, data_dir).read(table))
    return warehouse.increment()


def _with_stored_id(load: Load, table: Table) -> DataFrame:
    """Return the dimension after the load, with `stored_id` set to the id for existing rows and null for new ones."""
    existing = load.before(table).selectExpr("*", f"{table.primary_key} AS stored_id")
    return existing.unionByName(load.written(table), allowMissingColumns=True)
