"""Powerplay and run chase reports. These read raw documents because the clean tables omit the required fields.

Innings and headers are scanned separately and joined on the load key, so each JSON column is read and parsed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wicketworks.functions.expressions import columns, aliased_columns
from wicketworks.functions.json_text import NUMBER, TEXT
from wicketworks.functions.measures import count, or_na, or_zero, ratio, sums, total
from wicketworks.layers.documents import (
    BALL_TOTAL_SHAPE,
    flatten_lists,
    text_fields,
    unnest_balls,
    unnest_innings,
    with_info,
)
from wicketworks.layers.history import get_first_loads
from wicketworks.schema import LOAD_KEY, MATCH_LOAD_KEY

# Outcome method for matches decided with a rain-adjusted (Duckworth-Lewis) target.
RAIN_RULE = "D/L"


def powerplay_scoring(raw: DataFrame) -> DataFrame:
    """Compare each team's scoring inside and outside powerplays, for innings with at least one powerplay."""
    ball_schema = {**BALL_TOTAL_SHAPE, "wickets": [text_fields("player_out")]}
    innings = (
        unnest_innings(raw, ball_schema, powerplays=[{"from": NUMBER, "to": NUMBER}])
        .selectExpr("*", "inning.powerplays")
        .filter("country IS NOT NULL AND array_size(powerplays) > 0")
    )
    # Powerplay bounds use over.ball notation with zero-based overs.
    is_in_range = "over_no - 1 BETWEEN try_cast(span.`from` AS bigint) AND try_cast(span.`to` AS bigint)"
    group_cols = aliased_columns(
        team="country",
        in_powerplay=f"exists(powerplays, span -> {is_in_range}) IS TRUE",
    )
    measures = {
        "balls": "count(*)",
        "total_runs": total("ball.runs.total"),
        "wickets": total("array_size(array_compact(ball.wickets.player_out))"),
    }
    per_load = (
        unnest_balls(innings)
        .groupBy(*LOAD_KEY, *group_cols)
        .agg(*aliased_columns(**measures))
    )
    return (
        per_load.join(
            get_first_loads(with_info(raw)).select(*LOAD_KEY),
            list(LOAD_KEY),
            "left_semi",
        )
        .groupBy("team", "in_powerplay")
        .agg(*aliased_columns(**sums(measures)))
        .withColumns(columns(runs_per_ball=ratio("total_runs", "balls")))
    )


def chase_outcomes(raw: DataFrame) -> DataFrame:
    """Return the chase success rate by format and required run rate, rounded down to whole runs per over."""
    header_cols = aliased_columns(
        match_type=or_na("info.match_type"), method="info.outcome.method"
    )
    matches = get_first_loads(
        with_info(raw, match_type=TEXT, outcome=text_fields("method")).select(
            *MATCH_LOAD_KEY, *header_cols
        )
    )
    innings = unnest_innings(
        raw, BALL_TOTAL_SHAPE, target={"runs": NUMBER, "overs": NUMBER}
    )
    add_ball_runs = f"(runs, ball) -> runs + {or_zero('ball.runs.total')}"
    chase_cols = aliased_columns(
        target_runs="try_cast(inning.target.runs AS decimal(30,10))",
        target_overs="try_cast(inning.target.overs AS decimal(30,10))",
        score=or_zero(
            f"aggregate({flatten_lists('inning.overs.deliveries')}, 0L, {add_ball_runs})"
        ),
    )
    chases = innings.select(*LOAD_KEY, *chase_cols).filter(
        "target_runs > 0 AND target_overs > 0"
    )
    outcome_aggs = aliased_columns(
        chases="count(*)",
        reached=count("score >= target_runs"),
        rain_adjusted=count(f"method = '{RAIN_RULE}'"),
    )
    return (
        chases.join(matches, list(LOAD_KEY))
        .groupBy(
            "match_type", *aliased_columns(required_rate="target_runs div target_overs")
        )
        .agg(*outcome_aggs)
        .withColumns(columns(success_rate=ratio("reached", "chases")))
    )
