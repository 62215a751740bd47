"""Parse raw match documents and explode their nested arrays into rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wicketworks.functions.expressions import columns, aliased_columns
from wicketworks.functions.json_text import ANY_KEY, INTEGER, TEXT, Shape
from wicketworks.functions.variants import nullify_tokens
from wicketworks.operators.parsing import decode
from wicketworks.options import ReadOptions
from wicketworks.schema import DOCUMENT_KEY, MATCH_NUMBER

SUMMARY_FIELDS = ("match_type", "season", "team_type", "overs", "city", "venue")
# Maps each official's role to its array under `info.officials` and its index in that array.
OFFICIAL_ROLES = {
    "match_referee": ("match_referees", 0),
    "reserve_umpire": ("reserve_umpires", 0),
    "tv_umpire": ("tv_umpires", 0),
    "first_umpire": ("umpires", 0),
    "second_umpire": ("umpires", 1),
}
# Minimal schema for parsing a ball.
BALL_TOTAL_SHAPE = {"runs": {"total": INTEGER}}


def text_fields(*names: str) -> dict[str, Shape]:
    return dict.fromkeys(names, TEXT)


def integers(*names: str) -> dict[str, Shape]:
    return dict.fromkeys(names, INTEGER)


def flatten_lists(array_expr: str) -> str:
    """Build a SQL expression that flattens an array of arrays, skipping null inner arrays."""
    return f"flatten(array_compact({array_expr}))"


def with_info(raw: DataFrame, **fields: Shape) -> DataFrame:
    """Decode the given fields of `info`, and add the match number as a column."""
    if match_id_expr := ReadOptions.of(raw).match_id:
        decoded = decode(
            raw, "info", {MATCH_NUMBER: INTEGER, "match_type": TEXT, **fields}
        )
        return decoded.selectExpr("*", f"bigint({match_id_expr}) AS {MATCH_NUMBER}")
    return decode(raw, "info", {MATCH_NUMBER: INTEGER, **fields}).selectExpr(
        "*", f"info.{MATCH_NUMBER}"
    )


def unnest_innings(raw: DataFrame, ball_shape: Shape, **fields: Shape) -> DataFrame:
    """Explode to one row per innings, with the `inning` struct, `innings_no` and the batting team as `country`.

    The struct contains the overs, with balls parsed using `ball_shape`, and any additional `fields`.
    """
    return (
        decode(
            raw,
            "innings",
            [
                {
                    "team": TEXT,
                    "overs": [{"over": INTEGER, "deliveries": [ball_shape]}],
                    **fields,
                }
            ],
        )
        .selectExpr("*", "posexplode(innings) AS (innings_no, inning)")
        .withColumns(columns(innings_no="innings_no + 1L", country="inning.team"))
        .drop("innings")
    )


def unnest_balls(innings: DataFrame) -> DataFrame:
    """Explode innings to one row per ball, with the `ball` struct and 1-based `over_no` and `ball_no`."""
    return (
        innings.selectExpr("*", "inline(inning.overs) AS (over_no, balls)")
        .selectExpr("*", "posexplode(balls) AS (ball_no, ball)")
        .withColumns(columns(over_no="try_add(over_no, 1L)", ball_no="ball_no + 1L"))
        .drop("inning", "balls")
    )


def unnest_extras(balls: DataFrame) -> DataFrame:
    """Explode `ball.extras` to one row per entry, in key order. A ball without extras keeps one row, with nulls."""
    extra_type = nullify_tokens("extra.key", ReadOptions.of(balls).null_tokens)
    extras_cols = columns(
        extra_pos="coalesce(extra_pos, 0L)",
        extra_type=extra_type,
        extra_runs="extra.value",
    )
    explode_expr = (
        "posexplode_outer(sort_array(map_entries(ball.extras))) AS (extra_pos, extra)"
    )
    return balls.selectExpr("*", explode_expr).withColumns(extras_cols)


def unnest_wickets(balls: DataFrame) -> DataFrame:
    """Explode `ball.wickets` to one row per `wicket`. A ball without wickets keeps one row, with nulls."""
    wicket_cols = columns(
        wicket_pos="coalesce(wicket_pos, 0L)",
        player_out="wicket.player_out",
        player_out_kind="wicket.kind",
    )
    return balls.selectExpr(
        "*", "posexplode_outer(ball.wickets) AS (wicket_pos, wicket)"
    ).withColumns(wicket_cols)


def unnest_teams(raw: DataFrame, **fields: Shape) -> DataFrame:
    """Explode to one row per roster, with the team as `country`, the `names` array and any given `info` fields."""
    decoded = with_info(raw, players={ANY_KEY: [TEXT]}, **fields)
    teams = decoded.selectExpr("*", "explode(info.players) AS (country, names)")
    return teams.withColumns(
        columns(country=nullify_tokens("country", ReadOptions.of(raw).null_tokens))
    )


def unnest_rosters(raw: DataFrame, **fields: Shape) -> DataFrame:
    """Explode each roster to one row per `player_name`."""
    return (
        unnest_teams(raw, **fields)
        .selectExpr("*", "explode(names) AS player_name")
        .drop("names")
    )


def summarise(raw: DataFrame) -> DataFrame:
    """Return each document's match number, along with its `SUMMARY_FIELDS` as strings."""
    return with_info(raw, **text_fields(*SUMMARY_FIELDS)).select("info.*")


def officials(raw: DataFrame) -> DataFrame:
    """Return each document's referee and umpires, with one column per role."""
    officials_shape = {name: [TEXT] for name, _ in OFFICIAL_ROLES.values()}
    role_exprs = {
        role: f"get(info.officials.{name}, {index})"
        for role, (name, index) in OFFICIAL_ROLES.items()
    }
    return with_info(raw, officials=officials_shape).select(
        *DOCUMENT_KEY, MATCH_NUMBER, *aliased_columns(**role_exprs)
    )


def get_match_innings(raw: DataFrame, match_number: int) -> DataFrame:
    """Return the innings JSON and counts for each document of a match. Other matches' innings are not parsed."""
    match_docs = (
        with_info(raw)
        .filter(f"{MATCH_NUMBER} = {match_number:d}")
        .selectExpr("*", "innings AS lists")
    )
    count_cols = aliased_columns(
        innings_count="coalesce(array_size(lists), 0L)",
        ball_count=f"coalesce(array_size({flatten_lists(flatten_lists('lists.overs') + '.deliveries')}), 0L)",
    )
    decoded = decode(
        match_docs, "lists", [{"overs": [{"deliveries": [BALL_TOTAL_SHAPE]}]}]
    )
    return decoded.select(MATCH_NUMBER, *DOCUMENT_KEY, "innings", *count_cols)
