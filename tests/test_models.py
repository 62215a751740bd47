"""Validate estimates against exact results and forecasts against held-out matches."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest

from tests.samples import delivery_row, header_row, create_history
from tests.support import assert_results_equal, rows, run_sql
from wicketworks import schema
from wicketworks.functions.expressions import columns
from wicketworks.layers.history import History
from wicketworks.models import forecasts, queries, resources, sql, styles
from wicketworks.reports import queries as reports
from wicketworks.reports import sql as reports_sql


@pytest.fixture(scope="module")
def large(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(params=["large", "messy_extract"])
def extract(request) -> str:
    return str(request.getfixturevalue(request.param))


def table(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def test_distinct_counts_are_within_five_percent(spark, extract):
    key_cols = ["team", "is_total", "delivery_rows"]
    estimated = (
        table(reports.approx_distinct_matchups(spark, extract))
        .set_index(key_cols)
        .sort_index()
    )
    exact = (
        run_sql(reports_sql.DISTINCT_MATCHUPS, extract)
        .to_pandas()
        .set_index(key_cols)
        .sort_index()
    )
    pd.testing.assert_frame_equal(
        estimated.astype(float), exact.astype(float), rtol=0.05
    )


def test_score_quantile_rank_error_is_within_one_percent(spark, extract):
    scores = (
        run_sql(reports_sql.FIRST_INNINGS_SCORES, extract)
        .to_pandas()
        .groupby(["match_type", "over_no"])["score"]
    )
    estimates = rows(reports.approx_score_quantiles(spark, extract))
    assert len(estimates) == scores.ngroups
    for match_type, over_no, innings_count, *quantiles in estimates:
        exact = scores.get_group((match_type, over_no))
        assert innings_count == len(exact)
        for level, value in zip((0.1, 0.5, 0.9), quantiles):
            assert (exact < value).mean() <= level + 0.01 and (
                exact <= value
            ).mean() >= level - 0.01


def test_player_impact_is_within_one_percent_of_dense_solution(spark, extract):
    balls = run_sql(sql.LEGAL_BALLS, extract).to_pandas()
    ratings = table(queries.player_impact_ratings(spark, extract))
    player_index = {
        key: i for i, key in enumerate(zip(ratings["role"], ratings["player_name"]))
    }
    role_indices = [
        np.array([player_index[role, name] for name in balls[role]])
        for role in ("batter", "bowler")
    ]
    mean = balls["runs"].mean()
    gram_matrix = 100 * np.eye(len(player_index))
    rhs = np.zeros(len(player_index))
    for row_indices in role_indices:
        np.add.at(rhs, row_indices, balls["runs"] - mean)
        for col_indices in role_indices:
            np.add.at(gram_matrix, (row_indices, col_indices), 1)
    assert list(ratings["balls"]) == list(gram_matrix.diagonal() - 100)
    np.testing.assert_allclose(
        ratings["adjusted_runs"], mean + np.linalg.solve(gram_matrix, rhs), rtol=0.01
    )


def test_batter_styles_have_low_within_cluster_variance(spark, large):
    result_df = queries.batter_style_clusters(spark, large)
    assert_results_equal(result_df.drop("style"), run_sql(sql.BATTER_SHARES, large))
    batters = table(result_df)
    features = batters[list(styles.RUNS_BY_SHARE_COLUMN)]
    centroids = features.groupby(batters["style"]).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == batters["style"]).mean() >= 0.9
    inertia = squared_distances[np.arange(len(features)), batters["style"]].sum()
    assert inertia <= 0.45 * ((features - features.mean()) ** 2).sum().sum()


def test_clustering_handles_fewer_batters_than_clusters(spark):
    balls = [delivery_row(1, ball_no=i, runs=None) for i in range(60)]
    assert rows(
        styles.cluster_batter_styles(create_history(spark, [header_row(1)], [], balls)),
        "dot_share",
        "style",
    ) == [(1.0, 0)]


@pytest.mark.parametrize(("scale", "factor"), [("sf0.01", 1.0), ("sf0.1", 0.75)])
def test_chase_forecasts_beat_best_constant_baseline(spark, data_root, scale, factor):
    result_df = queries.chase_win_probability(spark, str(data_root / scale))
    assert_results_equal(
        result_df.drop("win_probability"),
        run_sql(sql.LATER_CHASE_STATES, data_root / scale),
    )
    states = table(result_df)
    assert states["win_probability"].between(0, 1).all()
    assert (
        (states["win_probability"] - states["chase_won"]) ** 2
    ).mean() < factor * states["chase_won"].var(ddof=0)


@pytest.mark.parametrize(("scale", "factor"), [("sf0.01", 1.0), ("sf0.1", 0.75)])
def test_score_forecasts_beat_per_format_mean_baseline(spark, data_root, scale, factor):
    result_df = queries.innings_score_forecast(spark, str(data_root / scale))
    assert_results_equal(
        result_df.drop("predicted_runs"),
        run_sql(sql.LATER_HALFWAY_STATES, data_root / scale),
    )
    innings = table(result_df)
    baseline_mae = (
        (
            innings.groupby("overs")["final_runs"].transform("mean")
            - innings["final_runs"]
        )
        .abs()
        .mean()
    )
    assert (
        innings["predicted_runs"] - innings["final_runs"]
    ).abs().mean() < factor * baseline_mae


def test_winner_forecasts_beat_chance_baseline(spark, large):
    result_df = queries.match_winner_forecast(spark, large)
    assert_results_equal(
        result_df.drop("win_probability"), run_sql(sql.LATER_RESULTS, large)
    )
    matches = table(result_df)
    assert (
        (matches["win_probability"] - matches["first_team_won"]) ** 2
    ).mean() < 0.245


def test_winner_forecasts_ignore_holdout_results_and_treat_unseen_teams_as_average(
    spark,
):
    training = [
        header_row(match_id, event_date=date(2020, 1, 1)) for match_id in range(10)
    ]
    holdout = [header_row(match_id, winner="Wrens") for match_id in range(10, 40)]
    cold_start_match = header_row(
        40, first_team="Adders", second_team="Newts", winner="Newts"
    )
    forecast = forecasts.match_winner(
        create_history(spark, [*training, *holdout, cold_start_match]), date(2022, 1, 1)
    )
    (_, cold_start_prob), (_, favourite_prob) = sorted(
        set(rows(forecast, "first_team", "win_probability"))
    )
    assert cold_start_prob == 0.5 and favourite_prob > 0.7


@pytest.mark.parametrize(
    ("forecast", "future", "shown", "known"),
    [
        (
            forecasts.chase_win_probability,
            "innings_no = 2 AND over_no > 5",
            "win_probability",
            "over_no = 5",
        ),
        (forecasts.innings_score, "over_no > 25", "predicted_runs", "overs = 50"),
    ],
)
def test_future_deliveries_do_not_leak_into_forecasts(
    spark, data_root, forecast, future, shown, known
):
    original = History.at(spark, str(data_root / "sf0.01"))
    dated_df = original.counted(original.deliveries, "event_date")
    masked_df = dated_df.withColumns(
        columns(total=f"IF(event_date >= '2022-01-01' AND {future}, 0, total)")
    )
    tables = {
        schema.MATCH_CLEAN: original.headers,
        schema.DELIVERY_CLEAN: masked_df.drop("match_id", "event_date"),
    }
    before, after = (
        dict(rows(forecast(history, date(2022, 1, 1)).where(known), "match_id", shown))
        for history in (original, History(tables.get))
    )
    assert before and after == pytest.approx(before, rel=1e-6)


def test_forecasts_handle_zero_or_one_training_match(spark):
    balls = [
        delivery_row(
            match_id, innings_no=innings_no, over_no=over_no, runs=8 - 2 * innings_no
        )
        for match_id in (1, 2)
        for innings_no in (1, 2)
        for over_no in (1, 20)
    ]
    history = create_history(
        spark, [header_row(1, event_date=date(2020, 1, 1)), header_row(2)], [], balls
    )
    for cutoff in (date(2019, 1, 1), date(2022, 1, 1)):
        assert (
            table(forecasts.chase_win_probability(history, cutoff))["win_probability"]
            .between(0, 0.5)
            .all()
        )
        assert table(forecasts.innings_score(history, cutoff))[
            "predicted_runs"
        ].to_numpy() == pytest.approx(12)


def test_resource_curves_are_monotonic_and_beat_baseline_on_holdout(spark, large):
    history = History.at(spark, large)
    training_headers = history.headers.where("event_year < 2022")
    tables = {
        schema.MATCH_CLEAN: training_headers,
        schema.DELIVERY_CLEAN: history.deliveries,
    }
    curves = table(resources.fit_resource_curves(History(tables.get)))
    for _, curve in curves.groupby("overs"):
        shares = curve.pivot(
            index="overs_left", columns="wickets_left", values="resource_share"
        ).to_numpy()
        assert shares[-1, -1] == 1 and not shares[0].any() and not shares[:, 0].any()
        assert (np.diff(shares, axis=0) >= 0).all() and (
            np.diff(shares, axis=1) >= 0
        ).all()

    holdout = run_sql(sql.LATER_HALFWAY_STATES, large).to_pandas()
    holdout = holdout.assign(
        overs_left=holdout["overs"] // 2, wickets_left=10 - holdout["half_wickets"]
    ).merge(curves)
    remaining_runs = holdout["final_runs"] - holdout["half_runs"]
    baseline_mse = (
        (remaining_runs.groupby(holdout["overs"]).transform("mean") - remaining_runs)
        ** 2
    ).mean()
    assert ((holdout["expected_runs"] - remaining_runs) ** 2).mean() < baseline_mse


def test_par_score_rises_to_first_innings_score(spark):
    balls = [
        delivery_row(1, innings_no=innings_no, over_no=over_no, runs=runs)
        for innings_no, runs in ((1, 10), (2, 4))
        for over_no in range(1, 5)
    ]
    chase = table(
        resources.compute_par_scores(
            create_history(spark, [header_row(1, overs=4, balls_per_over=1)], [], balls)
        )
    )
    assert list(chase.sort_values("over_no")["par_score"]) == pytest.approx(
        [10, 20, 30, 40], abs=1
    )
    assert chase["par_score"].max() == 40 and not chase["is_ahead"].any()


def test_par_scores_include_every_chase_over(spark):
    """Match 1 is very long, 2 exceeds its scheduled overs, 3 has no full over (so no curve), 4 has no first innings."""
    headers = [
        header_row(match_id, overs=overs, balls_per_over=1)
        for match_id, overs in ((1, 1000), (2, 2), (4, 10**12))
    ]
    overs_by_innings = {
        (1, 1): 1000,
        (1, 2): 1000,
        (2, 1): 3,
        (2, 2): 3,
        (3, 1): 2,
        (3, 2): 2,
        (4, 2): 1,
    }
    balls = [
        delivery_row(match_id, innings_no=innings_no, over_no=over_no + 1, runs=5)
        for (match_id, innings_no), overs in overs_by_innings.items()
        for over_no in range(overs)
    ]
    chases = table(
        resources.compute_par_scores(
            create_history(spark, [*headers, header_row(3)], [], balls)
        )
    )
    par_scores = (
        chases.sort_values("over_no").groupby("match_id")["par_score"].agg(list)
    )
    assert par_scores.map(len).to_dict() == {1: 1000, 2: 3, 3: 2, 4: 1}
    assert (par_scores[1][-1], par_scores[2][-1]) == (5000, 15) and par_scores[1][
        499
    ] == pytest.approx(2500, rel=0.1)
    assert np.isnan(par_scores[3] + par_scores[4]).all()
