"""Match results aggregated by team, team pair, competition and calendar period."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wicketworks.functions import cricket
from wicketworks.functions.cricket import (
    HAS_TWO_SIDES,
    IS_BALL,
    IS_EXTRAS_ENTRY,
    is_match_team,
)
from wicketworks.functions.dates import is_weekend
from wicketworks.functions.expressions import columns, aliased_columns, is_in, struct
from wicketworks.functions.measures import count, or_na, ratio, sums, total
from wicketworks.layers.facts import join_side_totals
from wicketworks.layers.history import History
from wicketworks.operators.ranks import with_rank
from wicketworks.operators.sequences import collapse_runs
from wicketworks.schema import MATCH_LOAD_KEY, MATCH_NUMBER

# Points per `explode_by_team` row: two for a win, zero for a loss, and one if neither team won.
POINTS_EXPR = "CASE WHEN won THEN 2 WHEN lost THEN 0 ELSE 1 END"
COMPETITION_KEY = ("event_name", "season", "match_type", "gender")
EXTRA_TYPES = ("wides", "noballs", "byes", "legbyes", "penalty")


def explode_by_team(matches_df: DataFrame) -> DataFrame:
    """Return one row per team for each match between two known teams, adding `team`, `opponent`, `won` and `lost`."""
    return (
        matches_df.filter(HAS_TWO_SIDES)
        .selectExpr(
            "*",
            "stack(2, first_team, second_team, second_team, first_team) AS (team, opponent)",
        )
        .withColumns(columns(won="winner <=> team", lost="winner <=> opponent"))
    )


def results(history: History) -> DataFrame:
    """Aggregate wins, losses, ties and tosses won by team and match type."""
    agg_cols = aliased_columns(
        played="count(*)",
        won=count("won"),
        lost=count("lost"),
        tied=count("NOT won AND NOT lost AND match_result = 'Tie'"),
        undecided=count("NOT won AND NOT lost AND match_result IS DISTINCT FROM 'Tie'"),
        tosses_won=count("toss_winner = team"),
    )
    results_df = (
        explode_by_team(history.matches)
        .groupBy("team", *aliased_columns(match_type=or_na("match_type")))
        .agg(*agg_cols)
    )
    return results_df.withColumns(columns(win_rate=ratio("won", "won + lost")))


def head_to_head(history: History) -> DataFrame:
    """Return the head-to-head record and latest match for each pair of teams that have played each other."""
    pair_cols = columns(
        team_1="least(first_team, second_team)",
        team_2="greatest(first_team, second_team)",
    )
    measures = {
        "matches": "count(*)",
        "wins_1": count("winner = team_1"),
        "wins_2": count("winner = team_2"),
    }
    match_struct = struct(
        last_date="event_date", last_match_id=MATCH_NUMBER, last_winner="winner"
    )
    return (
        history.matches.filter(HAS_TWO_SIDES)
        .withColumns(pair_cols)
        .groupBy(*pair_cols)
        .agg(*aliased_columns(**measures, latest=f"max({match_struct})"))
        .selectExpr(
            *pair_cols,
            *measures,
            "latest.last_match_id",
            "latest.last_date",
            "latest.last_winner",
        )
    )


def points_table(history: History) -> DataFrame:
    """Compute each team's points, net run rate (first two innings only) and rank per competition."""
    batting_measures = {"runs": total("total"), "balls": count("is_legal")}
    batting_df = history.per_load(
        ["country"], batting_measures, f"{IS_BALL} AND innings_no IN (1, 2)"
    )
    sides_df = explode_by_team(history.matches.dropna(subset=COMPETITION_KEY))
    for side in ("team", "opponent"):
        sides_df = join_side_totals(
            sides_df,
            batting_df,
            side,
            {f"{side}_{name}": name for name in batting_measures},
        )
    scored_rate, conceded_rate = (
        ratio(f"sum({side}_runs)", f"sum({side}_balls)")
        for side in ("team", "opponent")
    )
    agg_cols = aliased_columns(
        played="count(*)",
        won=count("won"),
        points=f"sum({POINTS_EXPR})",
        net_run_rate=f"{cricket.STANDARD_BALLS_PER_OVER} * ({scored_rate} - {conceded_rate})",
    )
    return with_rank(
        sides_df.groupBy(*COMPETITION_KEY, "team").agg(*agg_cols),
        COMPETITION_KEY,
        ["points", "won"],
    )


def toss_impact(history: History) -> DataFrame:
    """Compute the toss winner's win rate by match type and toss decision, with all subtotals."""
    group_cols = ("match_type", "toss_decision")
    measures = {"matches": "count(*)", "toss_winner_won": count("winner = toss_winner")}
    return (
        history.matches.filter(
            f"{is_match_team('toss_winner')} AND {is_match_team('winner')}"
        )
        .withColumns(columns(**{name: or_na(name) for name in group_cols}))
        .cube(*group_cols)
        .agg(
            *aliased_columns(
                grain="elt(int(grouping_id()) + 1, 'both', 'format', 'decision', 'total')",
                **measures,
            )
        )
        .select(
            "grain",
            *aliased_columns(
                **{name: f"coalesce({name}, 'ALL')" for name in group_cols}
            ),
            *measures,
        )
        .withColumns(columns(win_rate=ratio("toss_winner_won", "matches")))
    )


def win_streaks(history: History, min_wins: int = 2) -> DataFrame:
    """Return each team's streaks of at least `min_wins` consecutive wins, across all match types."""
    sides_df = explode_by_team(history.matches.filter("event_date IS NOT NULL"))
    streak_cols = aliased_columns(
        first_match_id=f"opening.{MATCH_NUMBER}",
        last_match_id=f"closing.{MATCH_NUMBER}",
        first_date="opening.event_date",
        last_date="closing.event_date",
        wins="length",
        is_current="successor IS NULL",
    )
    streaks_df = collapse_runs(sides_df, ["team"], ["event_date", MATCH_NUMBER], "won")
    return streaks_df.filter(f"won AND length >= {min_wins:d}").select(
        "team", *streak_cols
    )


def extras_breakdown(history: History) -> DataFrame:
    """Sum the extras conceded by team and match type, with one column per extra type."""
    measures = {
        "balls": count(IS_BALL),
        **{
            name: total("extra_runs", f"{IS_EXTRAS_ENTRY} AND extra_type = '{name}'")
            for name in EXTRA_TYPES
        },
        "other_extras": total(
            "extra_runs",
            f"{IS_EXTRAS_ENTRY} AND NOT {is_in('extra_type', EXTRA_TYPES)}",
        ),
    }
    per_match_df = history.tally_fielding([], measures, header=["match_type"])
    return per_match_df.groupBy(
        "team", *aliased_columns(match_type=or_na("match_type"))
    ).agg(*aliased_columns(**sums(measures)))


def calendar_rollup(history: History) -> DataFrame:
    """Roll up matches, weekend matches, runs and sixes by month, quarter, year and overall; 0 marks a subtotal."""
    periods = ("year", "quarter", "month")
    scoring_df = history.per_load(
        [], {"runs": total("total"), "sixes": count(cricket.IS_SIX)}, IS_BALL
    )
    measures = {
        "matches": "count(*)",
        "weekend_matches": count(is_weekend("event_date")),
        "total_runs": total("runs"),
        "sixes": total("sixes"),
    }
    return (
        history.matches.filter("event_date IS NOT NULL")
        .join(scoring_df, list(MATCH_LOAD_KEY), "left")
        .withColumns(columns(**{period: f"{period}(event_date)" for period in periods}))
        .rollup(*periods)
        .agg(*aliased_columns(**measures))
        .select(
            *aliased_columns(
                **{period: f"coalesce({period}, 0L)" for period in periods}
            ),
            *measures,
        )
    )
