"""Innings statistics. Each window partition is one innings of one document, so its size stays bounded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wicketworks.functions.cricket import (
    IS_BALL,
    IS_FOUR,
    IS_LEGAL_BALL,
    IS_SIX,
    IS_WICKET,
    STANDARD_BALLS_PER_OVER,
)
from wicketworks.functions.expressions import (
    array,
    columns,
    aliased_columns,
    over,
    struct,
)
from wicketworks.functions.measures import count, or_na, ratio, sums, total
from wicketworks.layers.history import History
from wicketworks.operators.portions import estimate_task_count
from wicketworks.schema import MATCH_LOAD_KEY

SCORE_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
# The quantile sketch's rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
BALLS_PER_TASK = 500_000

# Including the join key lets a window reuse the partitioning of the join with the headers.
_INNINGS_KEY = (*MATCH_LOAD_KEY, "innings_no")
_IS_FIRST_INNINGS_BALL = f"{IS_BALL} AND innings_no = 1"


def scorecard(history: History) -> DataFrame:
    """Return runs, wickets, balls, extras, boundaries and run rate per innings."""
    measures = {
        "total_runs": total("total", IS_BALL),
        "wickets": count(IS_WICKET),
        "legal_balls": count(IS_LEGAL_BALL),
        "extras": total("extras", IS_BALL),
        "fours": count(IS_FOUR),
        "sixes": count(IS_SIX),
    }
    run_rate = ratio("total_runs", "legal_balls", STANDARD_BALLS_PER_OVER)
    innings_stats = history.tally(["innings_no", "country AS team"], measures)
    return innings_stats.selectExpr(
        "match_id", "innings_no", "team", *measures, f"{run_rate} AS run_rate"
    )


def over_states(
    history: History, condition: str = "true", header: Sequence[str] = ()
) -> DataFrame:
    """Return per-over totals with the cumulative `score`, `wickets` and `legal_balls` of the innings."""
    measures = {
        "over_runs": total("total", IS_BALL),
        "over_wickets": count(IS_WICKET),
        "over_balls": count(IS_LEGAL_BALL),
    }
    cumulative_window = over(_INNINGS_KEY, ["over_no"])
    running_totals = {
        name: f"sum({measure}) {cumulative_window}"
        for name, measure in zip(("score", "wickets", "legal_balls"), measures)
    }
    over_stats = history.tally(["innings_no", "over_no"], measures, condition, header)
    # Partitioning by match lets callers add windows over both innings without another shuffle.
    return over_stats.repartition(*MATCH_LOAD_KEY).withColumns(
        columns(**running_totals)
    )


def over_progression(history: History) -> DataFrame:
    """Return the cumulative score, wickets and run rate after each over of every innings."""
    run_rate = f"{ratio('score', 'legal_balls', STANDARD_BALLS_PER_OVER)} AS run_rate"
    return over_states(history).selectExpr(
        "match_id",
        "innings_no",
        "over_no",
        "over_runs",
        "over_wickets",
        "score",
        "wickets",
        run_rate,
    )


def score_quantiles(history: History) -> DataFrame:
    """Estimate the p10, p50 and p90 first-innings scores after each over, per format, using a mergeable sketch."""
    quantiles_expr = f"percentile_approx(score, {array(map(str, SCORE_QUANTILES.values()))}, {QUANTILE_ACCURACY})"
    return (
        over_states(history, _IS_FIRST_INNINGS_BALL, ["match_type"])
        .groupBy(*aliased_columns(match_type=or_na("match_type")), "over_no")
        .agg(*aliased_columns(innings="count(*)", quantiles=quantiles_expr))
        .withColumns(
            columns(
                **{
                    name: f"quantiles[{index}]"
                    for index, name in enumerate(SCORE_QUANTILES)
                }
            )
        )
        .drop("quantiles")
    )


def partnerships(history: History) -> DataFrame:
    """Split each innings into batting partnerships, with the score at each fall of wicket.

    Every ball has to be sorted, so the partition count scales with the number of deliveries. Match headers are
    joined only after the partnerships are aggregated.
    """
    preceding_window = over(
        _INNINGS_KEY,
        ["over_no", "ball_no"],
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING",
    )
    pair_exprs = {
        "player_1": "least(batter, non_striker)",
        "player_2": "greatest(batter, non_striker)",
    }
    partnership_key = [*_INNINGS_KEY, "partnership_no"]
    # Finding the opening pair needs a sort aggregate, so first reduce balls to overs with a hash aggregate.
    over_aggs = aliased_columns(
        first_ball="min(ball_no)",
        balls="count(*)",
        runs=total("total"),
        falls="count(player_out)",
    )
    partnership_aggs = aliased_columns(
        opening=f"min({struct('over_no', 'first_ball', *pair_exprs)})",
        **sums(("balls", "runs")),
        end_over="max(over_no)",
        unbroken="sum(falls) = 0",
    )
    end_score = f"sum(runs) {over(_INNINGS_KEY, ['partnership_no'])} AS end_score"
    player_cols = [f"opening.{name}" for name in pair_exprs]
    deliveries = history.deliveries
    partnership_stats = (
        deliveries.filter(IS_BALL)
        .repartition(
            estimate_task_count(
                deliveries.sparkSession, deliveries.count(), BALLS_PER_TASK
            ),
            *MATCH_LOAD_KEY,
        )
        .withColumns(
            columns(partnership_no=f"1 + count(player_out) {preceding_window}")
        )
        .groupBy(*partnership_key, "over_no", *aliased_columns(**pair_exprs))
        .agg(*over_aggs)
        .groupBy(*partnership_key)
        .agg(*partnership_aggs)
    )
    return history.counted(partnership_stats).selectExpr(
        "match_id",
        "innings_no",
        "partnership_no",
        *player_cols,
        "balls",
        "runs",
        end_score,
        "end_over",
        "unbroken",
    )


def venue_profile(history: History, venue_dim: DataFrame) -> DataFrame:
    """Summarise first-innings scores per venue and format, with the pitch description from the venue dimension.

    Spark's exact median keeps one count per distinct score, so venues with many matches need no extra memory.
    """
    scores = history.tally(
        [],
        {"score": total("total")},
        _IS_FIRST_INNINGS_BALL,
        ["venue", "city", "match_type"],
    )
    measures = {
        "matches": "count(*)",
        "mean_score": "avg(score)",
        "median_score": "median(score)",
        "highest_score": "max(score)",
    }
    pitches = venue_dim.groupBy(*aliased_columns(venue="venue_name"), "city").agg(
        *aliased_columns(pitch="min_by(pitch, venue_id)")
    )
    return (
        scores.filter("venue IS NOT NULL")
        .groupBy(
            "venue",
            *aliased_columns(city=or_na("city"), match_type=or_na("match_type")),
        )
        .agg(*aliased_columns(**measures))
        .join(pitches, ["venue", "city"], "left")
        .selectExpr("venue", "city", "match_type", "pitch", *measures)
    )
