"""Streaming jobs that process all available data in an extract and return the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wicketworks import schema
from wicketworks.functions.expressions import aliased_columns
from wicketworks.layers import clean, views
from wicketworks.operators.sets import with_labels, union_all
from wicketworks.schema import Table
from wicketworks.sources.extract import Extract, open_tables
from wicketworks.sources.landing import filter_match_files
from wicketworks.sources.warehouse import Warehouse
from wicketworks.streaming import monitors, refresh, totals
from wicketworks.streaming.runner import await_queries

CONSUMERS = ("match", "player", "delivery")


def stream_refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the warehouse as files arrive, and return the scoreboard row for each match."""
    warehouse = Warehouse.scratch(spark)
    with Extract(spark, data_dir).landing() as landing:
        await_queries(refresh.refresh_warehouse(landing, warehouse))
    return views.scoreboard(warehouse.read)


def stream_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw rows to three consumers with separate checkpoints, and count what each received."""
    warehouse = Warehouse.scratch(spark)
    raw_stream = open_tables(spark, data_dir).stream(schema.MATCH_RAW)
    await_queries(
        *(
            refresh.record_receipts(raw_stream, warehouse, consumer)
            for consumer in CONSUMERS
        )
    )
    receipts = union_all(
        with_labels(warehouse.read(refresh.get_receipts_table(name)), consumer=name)
        for name in CONSUMERS
    )
    return receipts.groupBy(*receipts.columns).agg(
        *aliased_columns(times_received="count(*)")
    )


def stream_clean_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a typed header for each raw document as it arrives."""
    return _run_clean_table_stream(spark, data_dir, schema.MATCH_CLEAN)


def stream_clean_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the roster rows of each raw document as it arrives."""
    return _run_clean_table_stream(spark, data_dir, schema.PLAYER_CLEAN)


def stream_clean_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the delivery rows of each raw document as it arrives."""
    return clean.with_fielders_as_text(
        _run_clean_table_stream(spark, data_dir, schema.DELIVERY_CLEAN)
    )


def stream_idle_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all raw rows into the clean match table, restart the query, and count the rows each run wrote."""
    warehouse = Warehouse.scratch(spark)
    table = schema.MATCH_CLEAN
    run_counts = []
    for run in ("first", "restart"):
        prior_commit_count = len(warehouse.parts(table))
        await_queries(
            refresh.start_clean_table_stream(
                open_tables(spark, data_dir).stream(schema.MATCH_RAW), warehouse, table
            )
        )
        new_rows = warehouse.read_parts(
            table, warehouse.parts(table)[prior_commit_count:]
        )
        run_counts.append(
            with_labels(new_rows.selectExpr("count(*) AS rows_written"), run=run)
        )
    return union_all(run_counts)


def stream_arrival_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate landing zone file counts, sizes and invalid JSON counts over five-minute windows."""
    warehouse = Warehouse.scratch(spark)
    await_queries(
        monitors.arrival_windows(
            filter_match_files(Extract(spark, data_dir).stream(schema.LANDED_FILES)),
            warehouse,
        )
    )
    return warehouse.read(monitors.ARRIVAL_WINDOWS)


def stream_load_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track which documents have appeared in all of the header, roster and delivery streams."""
    warehouse = Warehouse.scratch(spark)
    await_queries(monitors.load_status(open_tables(spark, data_dir).stream, warehouse))
    return warehouse.read(monitors.LOAD_STATUS)


def stream_batting_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running batting totals, deduplicating balls when a match is resent."""
    return _run_totals_stream(spark, data_dir, totals.BATTING_TOTALS)


def stream_team_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain season standings, retracting a result when a newer version of the match arrives."""
    return _run_totals_stream(spark, data_dir, totals.TEAM_STANDINGS)


def _run_clean_table_stream(
    spark: SparkSession, data_dir: str, table: Table
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    await_queries(
        refresh.start_clean_table_stream(
            open_tables(spark, data_dir).stream(schema.MATCH_RAW), warehouse, table
        )
    )
    return warehouse.read(table)


def _run_totals_stream(
    spark: SparkSession, data_dir: str, job: totals.RunningTotals
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    await_queries(job.start(open_tables(spark, data_dir).stream(job.source), warehouse))
    return warehouse.read(job.table)
