"""Query entry points that train and apply the models on a warehouse or an extract."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wicketworks import schema
from wicketworks.layers.history import History
from wicketworks.models import forecasts, identity, ratings, resources, styles
from wicketworks.sources.extract import open_tables

# Forecast models are trained on matches before this date and applied to matches on or after it.
FORECAST_FROM = date(2022, 1, 1)


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate every team from its results, adjusted for opponent strength."""
    return ratings.fit_team_strengths(History.at(spark, data_dir))


def player_duel_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank players by PageRank, so that dismissing a highly ranked player counts for more."""
    return ratings.compute_dismissal_pagerank(History.at(spark, data_dir))


def player_impact_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each batter's and bowler's runs per ball, adjusted for opponent strength."""
    return ratings.fit_player_impact(History.at(spark, data_dir))


def player_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve roster names across teams and spellings to canonical identities using registry codes."""
    return identity.resolve_player_identities(
        open_tables(spark, data_dir).read(schema.MATCH_RAW)
    )


def batter_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster batters into four styles by their shares of dots, singles, fours and sixes."""
    return styles.cluster_batter_styles(History.at(spark, data_dir))


def chase_win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the chasing side's win probability after each over, using a model trained on earlier matches."""
    return forecasts.chase_win_probability(History.at(spark, data_dir), FORECAST_FROM)


def innings_score_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast a first innings' final score from its state at halfway."""
    return forecasts.innings_score(History.at(spark, data_dir), FORECAST_FROM)


def match_winner_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the match winner from pre-match information."""
    return forecasts.match_winner(History.at(spark, data_dir), FORECAST_FROM)


def scoring_resource_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of a side's scoring resources remaining, by overs and wickets left."""
    return resources.fit_resource_curves(History.at(spark, data_dir))


def chase_par_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the par score after each over of a chase: the score needed to tie if rain ended the match there."""
    return resources.compute_par_scores(History.at(spark, data_dir))
