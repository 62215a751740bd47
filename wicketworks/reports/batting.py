"""Batting statistics at innings, season and career level."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wicketworks.functions.cricket import (
    IS_BALL,
    IS_FOUR,
    IS_LEGAL_BALL,
    IS_SIX,
    IS_WICKET,
)
from wicketworks.functions.expressions import columns, aliased_columns, over, struct
from wicketworks.functions.measures import count, only_if, or_na, ratio, sums, total
from wicketworks.layers.history import History
from wicketworks.operators.sequences import with_running_history


def _aggregate_batter_innings(
    history: History, group_cols: Sequence[str] = (), header_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per innings for each player who was the striker, was the non-striker or was dismissed."""
    measures = {
        "balls": count(IS_BALL),
        "runs": total("runs", IS_BALL),
        "legal_balls": count(IS_LEGAL_BALL),
        "fours": count(IS_FOUR),
        "sixes": count(IS_SIX),
    }
    dismissal = only_if(
        IS_WICKET,
        struct("over_no", "ball_no", "wicket_pos", "player_out", "player_out_kind"),
    )
    pair_stats = history.tally(
        ["innings_no", *group_cols, "batter", "non_striker", f"{dismissal} AS fall"],
        measures,
        header=header_cols,
    )
    is_out = "player_name = fall.player_out"
    player_aggs = aliased_columns(
        **{name: total(name, "player_name = batter") for name in measures},
        outs=count(is_out),
        last_fall=f"max({only_if(is_out, 'fall')})",
    )
    return (
        pair_stats.selectExpr(
            "*",
            "explode(array_distinct(array(batter, non_striker, fall.player_out))) AS player_name",
        )
        .filter("player_name IS NOT NULL")
        .groupBy("match_id", "innings_no", *group_cols, *header_cols, "player_name")
        .agg(*player_aggs)
    )


def scorecard(history: History) -> DataFrame:
    """Return runs, balls, boundaries and dismissal details per batter and innings."""
    dismissal_cols = aliased_columns(
        dismissal="IF(last_fall IS NULL, 'not out', last_fall.player_out_kind)",
        out_over="last_fall.over_no",
    )
    return _aggregate_batter_innings(history).select(
        "match_id",
        "innings_no",
        "player_name",
        "runs",
        "legal_balls",
        "fours",
        "sixes",
        *dismissal_cols,
    )


def career(history: History) -> DataFrame:
    """Return career batting statistics per player, team and format."""
    score = only_if("balls > 0", "runs")
    career_aggs = aliased_columns(
        innings=f"count({score})",
        runs=total(score),
        highest=f"max({score})",
        fifties=count("runs BETWEEN 50 AND 99"),
        hundreds=count("runs >= 100"),
        **sums(("legal_balls", "outs")),
    )
    return (
        _aggregate_batter_innings(history, ["country"], ["match_type"])
        .groupBy(
            *aliased_columns(
                team="country",
                player_name="player_name",
                match_type=or_na("match_type"),
            )
        )
        .agg(*career_aggs)
        .filter("innings > 0")
        .withColumns(
            columns(
                average=ratio("runs", "outs"),
                strike_rate=ratio("runs", "legal_balls", 100),
            )
        )
    )


def season_top_scorers(history: History, top_n: int = 10) -> DataFrame:
    """Return the top run scorers per season and format. Tied totals share a rank."""
    partition_cols = ["season", "match_type"]
    return (
        history.tally(
            ["country AS team", "batter"],
            {"runs": total("runs")},
            IS_BALL,
            partition_cols,
        )
        .dropna(subset=partition_cols)
        .groupBy(*partition_cols, "team", "batter")
        .agg(*aliased_columns(runs="sum(runs)", matches="count(*)"))
        .withColumns(columns(standing=f"rank() {over(partition_cols, ['runs DESC'])}"))
        .filter(f"standing <= {top_n:d}")
        .withColumns(columns(standing="bigint(standing)"))
    )


def rolling_form(history: History, window_size: int = 5) -> DataFrame:
    """Return the rolling mean score, cumulative runs and days since the previous innings, per batter and innings."""
    partition_cols = ["team", "batter"]
    order_cols = ["event_date", "match_id", "innings_no"]
    scores = (
        history.tally(
            ["country AS team", "batter", "innings_no"],
            {"runs": total("runs")},
            IS_BALL,
            ["event_date"],
        )
        .filter("event_date IS NOT NULL")
        .selectExpr(*partition_cols, "match_id", "innings_no", "event_date", "runs")
    )
    form_cols = aliased_columns(
        form="aggregate(recent, 0L, (so_far, score) -> so_far + score) / array_size(recent)",
        career_runs="running_total",
        days_since_last="bigint(datediff(event_date, previous))",
    )
    return with_running_history(
        scores, partition_cols, order_cols, "runs", window_size
    ).select(*scores.columns, *form_cols)


def dismissal_mix(history: History) -> DataFrame:
    """Return each dismissal type's share of wickets per format and year."""
    measures = {
        "wickets": "count(*)",
        "non_striker_wickets": count("player_out = non_striker"),
    }
    group_cols = aliased_columns(
        match_type=or_na("match_type"),
        year="bigint(year(event_date))",
        kind=or_na("player_out_kind"),
    )
    return (
        history.tally(
            ["player_out_kind"], measures, IS_WICKET, ["match_type", "event_date"]
        )
        .filter("event_date IS NOT NULL")
        .groupBy(*group_cols)
        .agg(*aliased_columns(**sums(measures)))
        .withColumns(
            columns(share=f"wickets / sum(wickets) {over(['match_type', 'year'])}")
        )
    )
