"""Team and player ratings adjusted for opponent strength."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wicketworks.functions.cricket import IS_BOWLER_WICKET, IS_LEGAL_BALL
from wicketworks.functions.expressions import aliased_columns, struct
from wicketworks.functions.measures import count, or_zero, sums
from wicketworks.layers.history import History
from wicketworks.operators.graphs import iterate_graph, pagerank
from wicketworks.operators.ridge import fit_pair_effects
from wicketworks.reports.teams import explode_by_team
from wicketworks.session import materialize

ITERATIONS = 20
DAMPING = 0.85
# Ridge penalty: shrinks a player's effect as if they had also played this many average balls.
IMPACT_PENALTY = 100
# Maximum relative error of a player's adjusted runs.
IMPACT_PRECISION = 0.005


def fit_team_strengths(history: History, iterations: int = ITERATIONS) -> DataFrame:
    """Fit Bradley-Terry strengths: a team of strength s beats one of strength t with probability s / (s + t).

    Uses minorise-maximise (MM) updates (Hunter, 2004). As a prior, every team gets one win and one loss
    against a dummy opponent of strength 1, which keeps estimates for unbeaten and winless teams finite.
    """
    decided_matches = explode_by_team(history.matches).filter("won OR lost")
    head_to_head = materialize(
        decided_matches.groupBy("team", "opponent").agg(
            *aliased_columns(matches="count(*)", wins=count("won"))
        )
    )
    # Send each team's strength to both directions of a pairing, so only one join with the strengths is needed.
    message_expr = (
        "stack(2, team, opponent, wins, strength, 0D, opponent, team, matches - wins, 0D, strength) "
        "AS (team, opponent, wins, own, theirs)"
    )
    pair_aggs = aliased_columns(**sums(("own", "theirs")))
    mm_update = aliased_columns(
        strength="(sum(wins) + 1) / (2 / (max(own) + 1) + sum(matches / (own + theirs)))"
    )

    def update_strengths(rated_pairs: DataFrame) -> DataFrame:
        # Shuffle by pairing, then partially aggregate by team, so no single task receives all of a team's opponents.
        messages = rated_pairs.selectExpr("matches", message_expr)
        return (
            messages.groupBy("team", "opponent", "matches", "wins")
            .agg(*pair_aggs)
            .groupBy("team")
            .agg(*mm_update)
        )

    totals = materialize(
        head_to_head.groupBy("team").agg(*aliased_columns(**sums(("matches", "wins"))))
    )
    return totals.join(
        iterate_graph(
            head_to_head,
            totals.selectExpr("team", "1D AS strength"),
            "team",
            update_strengths,
            iterations,
        ),
        "team",
    )


def compute_dismissal_pagerank(
    history: History, iterations: int = ITERATIONS
) -> DataFrame:
    """Compute PageRank on a graph where each dismissal is an edge from the dismissed player to the bowler."""
    wickets = history.counted(history.deliveries.filter(IS_BOWLER_WICKET))
    edges = wickets.groupBy(*aliased_columns(source="player_out", target="bowler")).agg(
        *aliased_columns(weight="count(*)")
    )
    return pagerank(edges, iterations, DAMPING).toDF(
        "player_name", "wickets_taken", "times_out", "score"
    )


def fit_player_impact(history: History) -> DataFrame:
    """Estimate each batter's and bowler's runs per legal ball against an average opponent, using ridge regression."""
    measures = {"observations": "count(*)", "runs": "sum(runs)"}
    per_match = history.tally(
        ["batter", "bowler"], measures, f"{IS_LEGAL_BALL} AND runs IS NOT NULL"
    )
    matchups = materialize(
        per_match.groupBy("batter", "bowler").agg(*aliased_columns(**sums(measures)))
    )
    mean_runs = matchups.selectExpr(or_zero("sum(runs) / sum(observations)")).collect()[
        0
    ][0]
    pair_columns = aliased_columns(
        one=struct(role="'batter'", player_name="batter"),
        other=struct(role="'bowler'", player_name="bowler"),
        observations="observations",
        outcome=f"runs - observations * {mean_runs!r}D",
    )
    adjusted_runs = f"({mean_runs!r}D + effect)"
    effects = fit_pair_effects(
        matchups.select(*pair_columns),
        IMPACT_PENALTY,
        f"{IMPACT_PRECISION} * abs({adjusted_runs}) + 1e-12",
    )
    return effects.selectExpr(
        "node.*", "observations AS balls", f"{adjusted_runs} AS adjusted_runs"
    )
