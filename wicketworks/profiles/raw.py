"""Profiling queries for the raw documents, including fields omitted from the clean tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wicketworks import schema
from wicketworks.functions import variants
from wicketworks.functions.dates import parse_iso_date
from wicketworks.functions.expressions import aliased_columns, is_in
from wicketworks.functions.json_text import INTEGER, TEXT, data_type
from wicketworks.functions.measures import total
from wicketworks.layers import clean, documents
from wicketworks.layers.documents import integers, text_fields, with_info
from wicketworks.operators.parsing import with_column_computed_once, decode
from wicketworks.schema import DOCUMENT_KEY, MATCH_NUMBER
from wicketworks.sources.extract import open_tables

_POSITION_COLUMNS = (*DOCUMENT_KEY, "innings_no", "over_no", "ball_no")


def null_token_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each null token per summary field."""
    raw_info_expr = variants.parse(
        "info", data_type(text_fields(*documents.SUMMARY_FIELDS))
    )
    values = with_column_computed_once(
        _read_raw_documents(spark, data_dir), "info", raw_info_expr
    ).select("info.*")
    tokens = values.unpivot([], None, "field_name", "token").filter(
        is_in("token", variants.NULL_TOKENS)
    )
    return tokens.groupBy("field_name", "token").agg(
        *aliased_columns(documents="count(*)")
    )


def document_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's format version, creation date and revision as typed values."""
    decoded = decode(
        _read_raw_documents(spark, data_dir),
        "meta",
        {**text_fields("data_version", "created"), "revision": INTEGER},
    )
    return decoded.select(
        *DOCUMENT_KEY,
        "meta.data_version",
        *aliased_columns(created=parse_iso_date("meta.created")),
        "meta.revision",
    )


def victory_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's winner, result method and victory margin in runs, wickets or innings."""
    outcome_schema = {
        **text_fields("winner", "method"),
        "by": integers("runs", "wickets", "innings"),
    }
    margin_columns = aliased_columns(
        **{f"by_{unit}": f"info.outcome.`by`.{unit}" for unit in outcome_schema["by"]}
    )
    return with_info(
        _read_raw_documents(spark, data_dir), outcome=outcome_schema
    ).select(
        *DOCUMENT_KEY,
        MATCH_NUMBER,
        "info.outcome.winner",
        "info.outcome.method",
        *margin_columns,
    )


def match_days_and_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's first and last day of play, and its player of the match."""
    output_columns = aliased_columns(
        first_day=parse_iso_date("get(info.dates, 0)"),
        last_day=parse_iso_date("try_element_at(info.dates, -1)"),
        player_of_match="get(info.player_of_match, 0)",
    )
    return with_info(
        _read_raw_documents(spark, data_dir), dates=[TEXT], player_of_match=[TEXT]
    ).select(*DOCUMENT_KEY, *output_columns)


def stages_per_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents per event and stage, as normalized by the clean layer."""
    return _count_headers_by(spark, data_dir, "event_name", "match_stage")


def results_per_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents per match type and result, as normalized by the clean layer."""
    return _count_headers_by(spark, data_dir, "match_type", "match_result")


def toss_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents per toss winner and decision, as normalized by the clean layer."""
    return _count_headers_by(spark, data_dir, "toss_winner", "toss_decision")


def roster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entries and distinct names per roster, to help identify incomplete rosters and duplicate names."""
    size_columns = aliased_columns(
        entries="bigint(array_size(names))",
        names="bigint(array_size(array_distinct(array_compact(names))))",
    )
    return (
        documents.unnest_teams(_read_raw_documents(spark, data_dir))
        .select(*DOCUMENT_KEY, "country", *size_columns)
        .fillna(0)
    )


def ball_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per ball, with its position in the document and its total runs."""
    return _read_balls(spark, data_dir, "runs").select(
        *_POSITION_COLUMNS, "country", "ball.runs.total"
    )


def ball_extras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each ball's extras into rows, keeping balls with no extras."""
    return documents.unnest_extras(_read_balls(spark, data_dir, "extras")).select(
        *_POSITION_COLUMNS, "extra_type", "extra_runs"
    )


def ball_wickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each ball's wickets into rows, keeping balls with no wickets."""
    wickets = documents.unnest_wickets(_read_balls(spark, data_dir, "wickets"))
    return wickets.select(*_POSITION_COLUMNS, "player_out", "player_out_kind")


def runs_per_over_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the balls and sum batter runs plus extras per over number (1-based)."""
    runs_expr = f"{total('ball.runs.batter')} + {total('ball.runs.extras')}"
    return (
        _read_balls(spark, data_dir, "runs")
        .groupBy("over_no")
        .agg(*aliased_columns(balls="count(*)", runs=runs_expr))
    )


def _read_raw_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_tables(spark, data_dir).read(schema.MATCH_RAW)


def _count_headers_by(
    spark: SparkSession, data_dir: str, *group_columns: str
) -> DataFrame:
    return (
        clean.match_rows(_read_raw_documents(spark, data_dir))
        .groupBy(*group_columns)
        .agg(*aliased_columns(documents="count(*)"))
    )


def _read_balls(spark: SparkSession, data_dir: str, field: str) -> DataFrame:
    return documents.unnest_balls(
        documents.unnest_innings(
            _read_raw_documents(spark, data_dir), {field: clean.BALL_SHAPE[field]}
        )
    )
