"""Extract dimension members by natural key, and build lookups from natural to surrogate keys."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wicketworks.functions.dates import calendar_attributes
from wicketworks.functions.expressions import columns, aliased_columns
from wicketworks.functions.measures import or_na
from wicketworks.layers.documents import OFFICIAL_ROLES
from wicketworks.operators.lookups import attach, allow_skew_join
from wicketworks.schema import TEAM_DIM, Table

# The 30-day range originally used to seed the date dimension.
INITIAL_CALENDAR_RANGE = (date(2023, 10, 12), date(2023, 11, 10))


def extract_team_names(matches: DataFrame) -> DataFrame:
    """Return one `team_name` row for each side of each match, in a single scan."""
    return matches.selectExpr("explode(array(first_team, second_team)) AS team_name")


def teams(matches: DataFrame) -> DataFrame:
    """Return the distinct non-null team names across all matches."""
    return extract_team_names(matches).dropna().distinct()


def players(rosters: DataFrame, team_keys: DataFrame) -> DataFrame:
    """Return one row per team and player name, excluding unknown teams. A name in two teams counts as two players."""
    roster_players = rosters.selectExpr(
        "country AS team_name", "player_name"
    ).distinct()
    return roster_players.join(team_keys, "team_name").select("team_id", "player_name")


def extract_venues(matches: DataFrame) -> DataFrame:
    """Return the distinct venue and city pairs, defaulting a missing city to `NA`."""
    return (
        matches.select(*aliased_columns(venue_name="venue", city=or_na("city")))
        .dropna()
        .distinct()
    )


def extract_match_types(matches: DataFrame) -> DataFrame:
    """Return the distinct non-null match types."""
    return matches.select("match_type").dropna().distinct()


def extract_referees(officials: DataFrame) -> DataFrame:
    """Unpivot the role columns present in `officials` into distinct role and name pairs."""
    roles = [role for role in OFFICIAL_ROLES if role in officials.columns]
    return (
        officials.unpivot([], roles, "referee_type", "referee_name").dropna().distinct()
    )


def date_bounds(matches: DataFrame) -> DataFrame:
    """Return one row with the earliest and latest match start dates, as `first_date` and `last_date`."""
    return matches.selectExpr(
        "min(event_date) AS first_date", "max(event_date) AS last_date"
    )


def build_calendar(bounds: DataFrame) -> DataFrame:
    """Generate one row per day in the `date_bounds` range, with its calendar attributes."""
    calendar = bounds.selectExpr("explode(sequence(first_date, last_date)) AS full_dt")
    return calendar.withColumns(columns(**calendar_attributes("full_dt")))


def build_calendar_between(
    spark: SparkSession, first_date: date, last_date: date
) -> DataFrame:
    """Generate a calendar for an inclusive date range, to seed the date dimension before any match is loaded."""
    if last_date < first_date:
        raise ValueError(
            f"the period ends on {last_date}, before it starts on {first_date}"
        )
    return build_calendar(
        spark.sql(
            "VALUES (?, ?) AS period(first_date, last_date)", [first_date, last_date]
        )
    )


def get_canonical_ids(table: Table, dimension: DataFrame) -> DataFrame:
    """Return one surrogate key per natural key, resolving duplicates to the lowest id."""
    key = table.primary_key
    return allow_skew_join(
        dimension.groupBy(*table.natural_key).agg(
            *aliased_columns(**{key: f"min({key})"})
        )
    )


def with_team_names(player_dim: DataFrame, team_dim: DataFrame) -> DataFrame:
    """Add `team_name` to the player dimension, with null for unknown teams."""
    return attach(
        player_dim, team_dim, {"team_id": "team_id"}, {"team_name": "team_name"}
    )


def with_canonical_team_ids(player_dim: DataFrame, team_dim: DataFrame) -> DataFrame:
    """Replace each player's `team_id` with the team's canonical id, dropping players of unknown teams."""
    return (
        with_team_names(player_dim, team_dim)
        .drop("team_id")
        .join(get_canonical_ids(TEAM_DIM, team_dim), "team_name")
    )
