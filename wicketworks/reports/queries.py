"""Entry points for running the reports against a warehouse or an extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wicketworks import schema
from wicketworks.layers.history import History
from wicketworks.reports import (
    batting,
    bowling,
    cardinality,
    innings,
    phases,
    squads,
    teams,
)
from wicketworks.sources.extract import open_tables


def team_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wins, losses, ties and toss results per team and format."""
    return teams.results(History.at(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the head-to-head record and latest match for each pair of teams that have played each other."""
    return teams.head_to_head(History.at(spark, data_dir))


def points_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the points table for each competition and season, with net run rate and rank."""
    return teams.points_table(History.at(spark, data_dir))


def toss_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the toss winner's win rate by format and toss decision."""
    return teams.toss_impact(History.at(spark, data_dir))


def team_win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each team's streaks of two or more consecutive wins."""
    return teams.win_streaks(History.at(spark, data_dir))


def extras_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return extras conceded per team, format and extra type."""
    return teams.extras_breakdown(History.at(spark, data_dir))


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up matches, runs and sixes by month, quarter and year, with a grand total."""
    return teams.calendar_rollup(History.at(spark, data_dir))


def innings_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise every innings: runs, wickets, balls, extras, boundaries and run rate."""
    return innings.scorecard(History.at(spark, data_dir))


def over_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative score, wickets and run rate after each over of every innings."""
    return innings.over_progression(History.at(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p10, p50 and p90 first-innings scores after each over, per format."""
    return innings.score_quantiles(History.at(spark, data_dir))


def partnerships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every innings into batting partnerships."""
    return innings.partnerships(History.at(spark, data_dir))


def venue_scoring_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise first-innings scores per venue and format, with the pitch description."""
    history = History.at(spark, data_dir)
    return innings.venue_profile(history, history.read(schema.VENUE_DIM))


def powerplay_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's scoring inside and outside powerplays."""
    return phases.powerplay_scoring(open_tables(spark, data_dir).read(schema.MATCH_RAW))


def chase_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chase success rate by format and required run rate."""
    return phases.chase_outcomes(open_tables(spark, data_dir).read(schema.MATCH_RAW))


def batting_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return batting statistics per batter and innings."""
    return batting.scorecard(History.at(spark, data_dir))


def batting_career(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return career batting statistics per player, team and format."""
    return batting.career(History.at(spark, data_dir))


def season_top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten run scorers per season and format, including ties."""
    return batting.season_top_scorers(History.at(spark, data_dir))


def batter_rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batter's rolling mean score over a five-innings window."""
    return batting.rolling_form(History.at(spark, data_dir))


def dismissal_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of dismissal types per format and year."""
    return batting.dismissal_mix(History.at(spark, data_dir))


def bowling_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bowling statistics per bowler and innings."""
    return bowling.scorecard(History.at(spark, data_dir))


def bowling_career(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return career bowling statistics per player, team and format, including maidens and economy rate."""
    return bowling.career(History.at(spark, data_dir))


def fielding_career(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catches, stumpings and run-outs per fielder and team."""
    return bowling.fielding_career(History.at(spark, data_dir))


def batter_bowler_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return head-to-head statistics for each batter-bowler pair."""
    return bowling.matchups(History.at(spark, data_dir))


def player_team_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dated team membership history for each player name."""
    return squads.team_spells(History.at(spark, data_dir))


def teammate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shared appearances and wins for each pair of teammates."""
    return squads.teammate_pairs(History.at(spark, data_dir))


def approx_distinct_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct batters, bowlers and batter-bowler pairs, per batting team and overall."""
    return cardinality.distinct_matchups(
        open_tables(spark, data_dir).read(schema.DELIVERY_CLEAN)
    )


def approx_frequent_batters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the batter names with the most balls faced, which are the hot keys in player lookups."""
    return cardinality.frequent_batters(
        open_tables(spark, data_dir).read(schema.DELIVERY_CLEAN)
    )
