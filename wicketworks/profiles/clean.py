"""Profiling queries for the clean tables, across all loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wicketworks.functions.cricket import IS_WICKET
from wicketworks.functions.dates import calendar_attributes, is_weekend
from wicketworks.functions.expressions import columns, aliased_columns
from wicketworks.functions.measures import count, or_zero
from wicketworks.layers import dimensions, legacy
from wicketworks.layers.history import History
from wicketworks.operators.keys import assign_ids
from wicketworks.operators.sets import union_all
from wicketworks.schema import DOCUMENT_KEY, MATCH_NUMBER, SIDES

_WICKET_COLUMNS = (
    *DOCUMENT_KEY,
    "innings_no",
    "over_no",
    "ball_no",
    "player_out",
    "player_out_kind",
)


def team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct team names on either side of a match."""
    return dimensions.teams(_headers(spark, data_dir))


def team_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each match header into one row per team, keeping duplicates."""
    headers = _headers(spark, data_dir)
    return union_all(
        headers.select(MATCH_NUMBER, *aliased_columns(side=f"'{side}'", team_name=team))
        for side, team in SIDES.items()
    )


def team_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the headers per team name, sorted by name, to help identify rare spellings."""
    names = dimensions.extract_team_names(_headers(spark, data_dir)).dropna()
    return (
        names.groupBy("team_name")
        .agg(*aliased_columns(headers="count(*)"))
        .orderBy("team_name")
    )


def formats_per_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct combinations of venue, city and match type."""
    return _headers(spark, data_dir).select("venue", "city", "match_type").distinct()


def season_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's start year, whether it spans two years, and the highest match number among its stages."""
    agg_exprs = aliased_columns(
        start_year="try_cast(regexp_extract(season, '^[0-9]{4}', 0) AS bigint)",
        spans_new_year="boolean(instr(season, '/'))",
        highest_match_number="max(try_cast(regexp_extract(match_stage, '^[0-9]+$', 0) AS bigint))",
    )
    return _headers(spark, data_dir).groupBy("season").agg(*agg_exprs)


def match_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest match dates, which the date dimension must cover."""
    return dimensions.date_bounds(_headers(spark, data_dir))


def playing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the headers per match start date, and number the dates chronologically from 1."""
    daily_counts = (
        _read_dated_headers(spark, data_dir)
        .groupBy("event_date")
        .agg(*aliased_columns(headers="count(*)"))
    )
    return assign_ids(daily_counts, "day_no", ["event_date"])


def first_calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the headers per day of the initial 30-day calendar, grouping unmatched headers under a null date."""
    calendar = dimensions.build_calendar_between(
        spark, *dimensions.INITIAL_CALENDAR_RANGE
    ).selectExpr("full_dt", "full_dt AS event_date")
    daily_counts = _headers(spark, data_dir).groupBy("event_date").count()
    return (
        calendar.join(daily_counts, "event_date", "full")
        .groupBy("full_dt")
        .agg(*aliased_columns(headers=or_zero("sum(count)")))
    )


def headers_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the headers per month, and those whose stored date parts do not match `event_date`."""
    mismatch_condition = (
        "NOT (event_year <=> year AND event_month <=> month AND event_day <=> day)"
    )
    by_month = _read_dated_headers(spark, data_dir).groupBy("year", "quarter", "month")
    return by_month.agg(
        *aliased_columns(headers="count(*)", wrong_date_parts=count(mismatch_condition))
    )


def headers_per_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the headers per match type and ISO weekday (Monday = 1, Sunday = 7)."""
    return (
        _read_dated_headers(spark, data_dir)
        .groupBy("match_type", "dayofweek")
        .agg(*aliased_columns(headers="count(*)"))
    )


def playing_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last day of the year on which a match started, per city and year."""
    agg_exprs = aliased_columns(
        first_dayofyear="min(dayofyear)", last_dayofyear="max(dayofyear)"
    )
    return _read_dated_headers(spark, data_dir).groupBy("city", "year").agg(*agg_exprs)


def event_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the headers per event and weekday name, with a weekend flag."""
    return (
        _read_dated_headers(spark, data_dir)
        .groupBy("event_name", "dayofweekname", "isweekend")
        .agg(*aliased_columns(headers="count(*)"))
    )


def weekend_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the headers of matches that began on a Saturday or Sunday."""
    return (
        _headers(spark, data_dir)
        .filter(is_weekend("event_date"))
        .select(*DOCUMENT_KEY, MATCH_NUMBER, "event_date")
    )


def delivery_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivery rows and sum extra runs per extra type and dismissal kind, using the facts' null placeholders."""
    deliveries = History.at(spark, data_dir).deliveries.withColumns(
        columns(**legacy.PLACEHOLDERS)
    )
    agg_exprs = aliased_columns(delivery_rows="count(*)", extra_runs="sum(extra_runs)")
    return deliveries.groupBy("extra_type", "player_out_kind").agg(*agg_exprs)


def dismissals_off_strike(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the wickets where the dismissed player is not the striker or the dismissal kind is null."""
    wickets = History.at(spark, data_dir).deliveries.filter(IS_WICKET)
    return wickets.filter(
        "NOT (player_out = batter AND player_out_kind IS NOT NULL)"
    ).select(*_WICKET_COLUMNS)


def wicket_fielders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every wicket with its fielders array serialized as JSON."""
    wickets = History.at(spark, data_dir).deliveries.filter(IS_WICKET)
    return wickets.select(
        *_WICKET_COLUMNS,
        *aliased_columns(
            fielders="to_json(player_out_fielders, map('ignoreNullFields', 'false'))"
        ),
    )


def _headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return History.at(spark, data_dir).headers


def _read_dated_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    dated_headers = _headers(spark, data_dir).filter("event_date IS NOT NULL")
    return dated_headers.withColumns(columns(**calendar_attributes("event_date")))
