"""Read-only queries over an extract's landing area, raw documents and clean tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wicketworks import schema
from wicketworks.layers import clean, dimensions, documents, legacy
from wicketworks.operators.keys import assign_ids
from wicketworks.session import materialize
from wicketworks.sources.extract import Extract, open_tables


def list_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the match files in the landing area, with size and modification time."""
    with Extract(spark, data_dir).landing() as landing:
        return landing.listing()


def match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary fields of every raw document, reading null tokens as null."""
    return documents.summarise(open_tables(spark, data_dir).read(schema.MATCH_RAW))


def match_officials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw document's referee and umpires, with one column per role."""
    return documents.officials(open_tables(spark, data_dir).read(schema.MATCH_RAW))


def match_innings_lookup(
    spark: SparkSession, data_dir: str, match_number: int = 4667
) -> DataFrame:
    """Look up one match in the raw documents and return its innings."""
    return documents.get_match_innings(
        open_tables(spark, data_dir).read(schema.MATCH_RAW), match_number
    )


def match_preview(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """Preview a limited number of arbitrary rows from the clean match table."""
    return open_tables(spark, data_dir).read(schema.MATCH_CLEAN).limit(rows)


def export_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the whole clean delivery table as flat rows, for tools that don't support nested arrays."""
    return clean.with_fielders_as_text(
        open_tables(spark, data_dir).read(schema.DELIVERY_CLEAN)
    )


def star_key_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each match's dimension keys, showing where a venue looked up by name alone fans out."""
    headers = open_tables(spark, data_dir).read(schema.MATCH_CLEAN)
    dates = dimensions.build_calendar(
        dimensions.date_bounds(headers.select("event_date"))
    ).select("full_dt")
    preview_dims = {
        schema.DATE_DIM: assign_ids(dates, "date_id", ["full_dt"]),
        schema.TEAM_DIM: assign_ids(
            dimensions.teams(headers), "team_id", ["team_name"]
        ),
        schema.VENUE_DIM: dimensions.extract_venues(headers),
    }
    return legacy.preview_keys(headers, preview_dims.get)
