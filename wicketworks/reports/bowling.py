"""Bowling and fielding statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wicketworks.functions import cricket
from wicketworks.functions.cricket import (
    IS_BALL,
    IS_BOWLER_WICKET,
    STANDARD_BALLS_PER_OVER,
)
from wicketworks.functions.expressions import columns, aliased_columns, is_in
from wicketworks.functions.measures import count, or_na, ratio, sums, total
from wicketworks.layers.history import History

# Maps each fielding measure to the dismissal types it counts.
FIELDING_CREDITS = {
    "catches": ("caught", "caught and bowled"),
    "stumpings": ("stumped",),
    "run_outs": ("run out",),
}


def _aggregate_bowling_figures(history: History, *group_cols: str) -> DataFrame:
    """Aggregate bowling statistics per over to identify maidens, then roll them up by `group_cols`."""
    measures = {
        "legal_balls": count(cricket.IS_LEGAL_BALL),
        "conceded": total(cricket.RUNS_CONCEDED),
        "wickets": count(IS_BOWLER_WICKET),
    }
    header_cols = [f"{or_na('match_type')} AS match_type", "balls_per_over"]
    is_maiden = f"legal_balls >= coalesce(balls_per_over, {STANDARD_BALLS_PER_OVER}) AND conceded = 0"
    return (
        history.tally_fielding(
            ["innings_no", "over_no", "bowler"], measures, header=header_cols
        )
        .groupBy(*group_cols)
        .agg(*aliased_columns(**sums(measures), maidens=count(is_maiden)))
        .withColumns(
            columns(economy=ratio("conceded", "legal_balls", STANDARD_BALLS_PER_OVER))
        )
    )


def scorecard(history: History) -> DataFrame:
    """Return bowling statistics per bowler and innings."""
    return _aggregate_bowling_figures(
        history, "match_id", "innings_no", "team", "bowler"
    )


def career(history: History) -> DataFrame:
    """Return career bowling statistics per bowler, team and format."""
    return _aggregate_bowling_figures(history, "team", "bowler", "match_type")


def fielding_career(history: History) -> DataFrame:
    """Catches, stumpings and run-outs per fielder and team. A caught and bowled is the bowler's catch."""
    credit_conditions = {
        name: is_in("player_out_kind", kinds)
        for name, kinds in FIELDING_CREDITS.items()
    }
    credited_fielders = "IF(player_out_kind = 'caught and bowled', array(bowler), array_distinct(player_out_fielders.name))"
    wickets = history.tally_fielding(
        [f"{credited_fielders} AS credited"],
        {name: count(condition) for name, condition in credit_conditions.items()},
        where=f"{cricket.IS_WICKET} AND ({' OR '.join(credit_conditions.values())})",
    )
    return (
        wickets.selectExpr("*", "explode(credited) AS fielder")
        .filter("fielder IS NOT NULL")
        .groupBy("team", "fielder")
        .agg(
            *aliased_columns(
                **sums(credit_conditions), matches="count(DISTINCT match_id)"
            )
        )
    )


def matchups(history: History) -> DataFrame:
    """Return head-to-head statistics for each batter-bowler pair, grouped by name across all formats."""
    measures = {
        "balls": count(IS_BALL),
        "runs": total("runs", IS_BALL),
        "dots": count(f"{IS_BALL} AND total = 0"),
        "boundaries": count(f"{cricket.IS_FOUR} OR {cricket.IS_SIX}"),
        "dismissals": count(f"{IS_BOWLER_WICKET} AND player_out = batter"),
    }
    return (
        history.tally(["batter", "bowler"], measures)
        .groupBy("batter", "bowler")
        .agg(*aliased_columns(matches=count("balls > 0"), **sums(measures)))
        .filter("matches > 0")
    )
