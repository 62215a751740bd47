"""Flatten raw documents into match, player and delivery rows, without shuffling or dropping rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wicketworks.functions.cricket import BOWLER_EXTRAS
from wicketworks.functions.dates import parse_iso_date
from wicketworks.functions.expressions import (
    array,
    columns,
    first_matching_label,
    literal,
)
from wicketworks.functions.json_text import ANY_KEY, INTEGER, TEXT
from wicketworks.functions.measures import or_na
from wicketworks.layers import documents
from wicketworks.layers.documents import integers, text_fields
from wicketworks.schema import DELIVERY_CLEAN, MATCH_CLEAN, PLAYER_CLEAN, PLAYER_ROLES
from wicketworks.sources.warehouse import conform_to_schema

# Labels for `match_result`. Any other result, such as a draw, is passed through unchanged.
RESULT_DECLARED = "Result Declared"
RESULT_LABELS = {
    RESULT_DECLARED: "info.outcome.winner IS NOT NULL",
    "Tie": "info.outcome.result = 'tie'",
    "No Result": "info.outcome.result = 'no result'",
}
BALL_SHAPE = {
    **text_fields(*PLAYER_ROLES),
    "runs": integers("batter", "extras", "total"),
    "extras": {ANY_KEY: INTEGER},
    "wickets": [
        {**text_fields("player_out", "kind"), "fielders": [text_fields("name")]}
    ],
}


def match_rows(raw: DataFrame) -> DataFrame:
    """Return one typed match header per document."""
    passthrough_fields = text_fields(
        "match_type", "season", "team_type", "city", "venue", "gender"
    ) | integers("overs", "balls_per_over")
    info_df = documents.with_info(
        raw,
        **passthrough_fields,
        dates=[TEXT],
        teams=[TEXT],
        event=text_fields("name", "match_number", "stage"),
        outcome=text_fields("winner", "result"),
        toss=text_fields("winner", "decision"),
        officials={"match_referees": [TEXT]},
    )
    header_columns = columns(
        **{name: f"info.{name}" for name in passthrough_fields},
        event_name="info.event.name",
        match_stage=or_na("coalesce(info.event.match_number, info.event.stage)"),
        event_year="year(event_date)",
        event_month="month(event_date)",
        event_day="day(event_date)",
        first_team="get(info.teams, 0)",
        second_team="get(info.teams, 1)",
        match_result=first_matching_label(
            RESULT_LABELS, otherwise="info.outcome.result"
        ),
        winner=or_na("info.outcome.winner"),
        toss_winner="info.toss.winner",
        toss_decision="initcap(info.toss.decision)",
        match_referee="get(info.officials.match_referees, 0)",
    )
    matches = info_df.withColumns(
        columns(event_date=parse_iso_date("get(info.dates, 0)"))
    )
    return conform_to_schema(matches.withColumns(header_columns), MATCH_CLEAN)


def player_rows(raw: DataFrame) -> DataFrame:
    """Return one row per player name on either team's roster."""
    return conform_to_schema(documents.unnest_rosters(raw), PLAYER_CLEAN)


def delivery_rows(raw: DataFrame) -> DataFrame:
    """Return one row per ball, extras entry and wicket. Extras and wicket columns are null if the ball has none."""
    balls = documents.unnest_balls(
        documents.unnest_innings(documents.with_info(raw), BALL_SHAPE)
    )
    delivery_columns = columns(
        **{role: f"ball.{role}" for role in PLAYER_ROLES},
        runs="ball.runs.batter",
        extras="ball.runs.extras",
        total="ball.runs.total",
        player_out_fielders="wicket.fielders",
        is_legal=f"arrays_overlap(map_keys(ball.extras), {array(map(literal, BOWLER_EXTRAS))}) IS NOT TRUE",
    )
    deliveries = documents.unnest_wickets(documents.unnest_extras(balls))
    return conform_to_schema(deliveries.withColumns(delivery_columns), DELIVERY_CLEAN)


# Maps each clean table to the function that builds its rows from raw documents.
FLATTENERS = {
    MATCH_CLEAN: match_rows,
    PLAYER_CLEAN: player_rows,
    DELIVERY_CLEAN: delivery_rows,
}


def with_fielders_as_text(deliveries: DataFrame) -> DataFrame:
    """Replace the nested fielder array with a pipe-delimited `fielders` column of names, for flat exports."""
    fielder_names = columns(
        player_out_fielders="nullif(array_join(player_out_fielders.name, '|'), '')"
    )
    return deliveries.withColumns(fielder_names).withColumnRenamed(
        "player_out_fielders", "fielders"
    )
