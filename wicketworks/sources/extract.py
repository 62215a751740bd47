"""Extracts: read-only warehouse exports with one Parquet file or directory per table."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wicketworks import schema
from wicketworks.operators.sets import with_labels, union_all
from wicketworks.schema import Table
from wicketworks.session import configure, get_checkpoint_dir
from wicketworks.sources.folders import HadoopFileSystem
from wicketworks.sources.landing import LandingZone
from wicketworks.sources.warehouse import Warehouse, conform_to_schema, create_writer

EXPORT_NAMES = {
    schema.LANDED_FILES: "landed_files",
    schema.EARLIER_FILES: "earlier_files",
    schema.MATCH_RAW: "raw_matches",
    schema.MATCH_CLEAN: "match_history",
    schema.PLAYER_CLEAN: "roster_history",
    schema.DELIVERY_CLEAN: "delivery_history",
    schema.LOADED_MATCHES: "loaded_matches",
    schema.TEAM_DIM: "known_teams",
    schema.PLAYER_DIM: "known_players",
    schema.VENUE_DIM: "known_venues",
}


class Extract:
    """Reader for tables stored at `<folder>/<name>.parquet`, with names taken from `EXPORT_NAMES`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = str(folder).rstrip("/")

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.ddl).parquet(
            f"{self.folder}/{EXPORT_NAMES[table]}.parquet"
        )

    def stream(self, table: Table) -> DataFrame:
        """Read the table as an append-only stream. The braces make the path a glob, so it can match a single file."""
        glob_pattern = f"{self.folder}/{{{EXPORT_NAMES[table]}.parquet}}"
        return self.spark.readStream.schema(table.ddl).parquet(glob_pattern)

    @contextmanager
    def landing(
        self, archive_table: Table = schema.LANDED_FILES
    ) -> Iterator[LandingZone]:
        """Restore archived files to a temporary landing zone under the checkpoint directory, deleted on exit."""
        with HadoopFileSystem(self.spark, get_checkpoint_dir(self.spark)).temporary(
            "landing"
        ) as temp_dir:
            landing = LandingZone(self.spark, temp_dir)
            landing.restore(self.read(archive_table))
            yield landing


def export(landing: LandingZone, warehouse: Warehouse, output_dir: str) -> None:
    """Write an extract of a warehouse and its landing zone. The tables must not already exist in `output_dir`."""
    loaded_matches_df = union_all(
        with_labels(
            warehouse.read(fact).select("match_id").distinct(), fact_name=fact.name
        )
        for fact in (schema.MATCH_FACT, schema.DELIVERY_FACT)
    )
    listing_df = landing.listing()
    seen_files_df = listing_df.join(
        warehouse.read(schema.SEEN_FILES), ["file_name", "modified_ts"], "left_semi"
    )
    derived_dfs = {
        schema.LANDED_FILES: landing.read(listing_df),
        schema.EARLIER_FILES: landing.read(seen_files_df),
        schema.LOADED_MATCHES: loaded_matches_df,
    }
    for table, name in EXPORT_NAMES.items():
        df = derived_dfs[table] if table in derived_dfs else warehouse.read(table)
        create_writer(conform_to_schema(df, table), table).parquet(
            f"{output_dir}/{name}.parquet"
        )


def open_tables(spark: SparkSession, path: str) -> Warehouse | Extract:
    """Open `path` as a `Warehouse` or an `Extract`, based on its layout. Both support `read` and `stream`."""
    fs = HadoopFileSystem(spark, str(path))
    warehouse_paths = (
        f"{fs.root}/{table.layer}/{table.name}"
        for table in (schema.MATCH_RAW, schema.MATCH_CLEAN)
    )
    return (
        Warehouse(spark, fs.root)
        if any(map(fs.exists, warehouse_paths))
        else Extract(spark, path)
    )
