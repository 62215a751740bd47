"""Audits of incoming documents: schema drift, changes between revisions and arrival lag."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wicketworks.functions import variants
from wicketworks.functions.cricket import IS_BALL
from wicketworks.functions.expressions import (
    array,
    first_matching_label,
    literal,
    aliased_columns,
    struct,
)
from wicketworks.functions.measures import count
from wicketworks.layers.documents import flatten_lists
from wicketworks.operators.lookups import broadcast_if_small
from wicketworks.operators.parsing import with_column_computed_once
from wicketworks.schema import LOAD_KEY, MATCH_LOAD_KEY, MATCH_NUMBER
from wicketworks.session import materialize

LATE_AFTER_DAYS = 7


def profile_fields(raw_df: DataFrame) -> DataFrame:
    """Count occurrences of each field by JSON type in the `meta`, `info`, innings and delivery objects."""
    map_type = "map<string,variant>"
    parsed_df = raw_df
    for column, data_type in {
        "meta": map_type,
        "info": map_type,
        "innings": f"array<{map_type}>",
    }.items():
        parsed_df = with_column_computed_once(
            parsed_df, column, variants.parse(column, data_type)
        )
    overs = flatten_lists(
        f"transform(innings, each -> try_cast(each['overs'] AS array<struct<deliveries:array<{map_type}>>>))"
    )
    section_exprs = {
        "meta": "array(meta)",
        "info": "array(info)",
        "innings": "innings",
        "delivery": flatten_lists(f"{overs}.deliveries"),
    }
    sections_array = array(
        struct(place=literal(section), objects=expr)
        for section, expr in section_exprs.items()
    )
    per_document_df = (
        parsed_df.selectExpr(*LOAD_KEY, f"inline_outer({sections_array})")
        .selectExpr(*LOAD_KEY, "place", "explode(objects) AS fields")
        .selectExpr(*LOAD_KEY, "place", "explode(fields) AS (field_name, value)")
        .groupBy(
            *LOAD_KEY,
            "place",
            "field_name",
            *aliased_columns(kind=variants.kind("value")),
        )
        .count()
    )
    return per_document_df.groupBy("place", "field_name", "kind").agg(
        *aliased_columns(
            occurrences="sum(count)",
            documents="count(*)",
            first_seen="min(stg_modified_ts)",
        )
    )


def diff_ball_revisions(deliveries_df: DataFrame) -> DataFrame:
    """Return the balls that were added, removed or changed between a match's first and latest load."""
    first_and_latest_loads_df = (
        deliveries_df.select(*MATCH_LOAD_KEY)
        .distinct()
        .groupBy(MATCH_NUMBER)
        .agg(
            *aliased_columns(
                loads="count(*)",
                old=f"min({struct(*LOAD_KEY)})",
                new=f"max({struct(*LOAD_KEY)})",
            )
        )
        .filter("loads > 1")
        .unpivot(MATCH_NUMBER, ["old", "new"], "version", "lineage")
        .select(MATCH_NUMBER, "version", "lineage.*")
    )
    ball_key = [MATCH_NUMBER, "innings_no", "over_no", "ball_no"]
    ball = struct("batter", "bowler", "runs", "extras", "total")
    diff_columns = aliased_columns(
        change=first_matching_label(
            {"added": "old IS NULL", "removed": "new IS NULL"}, otherwise="'changed'"
        ),
        **{
            f"{version}_{name}": f"{version}.{name}"
            for version in ("old", "new")
            for name in ("runs", "total")
        },
    )
    return (
        deliveries_df.filter(IS_BALL)
        .join(
            broadcast_if_small(materialize(first_and_latest_loads_df)),
            list(MATCH_LOAD_KEY),
        )
        .groupBy(*ball_key)
        .agg(
            *aliased_columns(
                **{
                    version: f"max({ball}) FILTER (WHERE version = '{version}')"
                    for version in ("old", "new")
                }
            )
        )
        .filter("old IS DISTINCT FROM new")
        .select(*ball_key, *diff_columns)
    )


def summarise_lag_by_month(headers_df: DataFrame) -> DataFrame:
    """Summarise the lag in days between match date and document arrival, by arrival month.

    Spark's exact median keeps a count per distinct lag, so memory use depends on cardinality rather than row count.
    """
    lag_days = "bigint(datediff(date(stg_modified_ts), event_date))"
    lag_aggs = {
        "late_documents": count(f"{lag_days} > {LATE_AFTER_DAYS}"),
        "median_lag_days": f"median({lag_days})",
        "max_lag_days": f"max({lag_days})",
    }
    by_month = headers_df.groupBy(
        *aliased_columns(load_month="trunc(date(stg_modified_ts), 'month')")
    )
    file_counts_df = by_month.agg(
        *aliased_columns(files="count(DISTINCT stg_file_name, stg_modified_ts)")
    )
    summary_df = by_month.agg(*aliased_columns(documents="count(*)", **lag_aggs)).join(
        file_counts_df, "load_month"
    )
    return summary_df.select("load_month", "documents", "files", *lag_aggs)
