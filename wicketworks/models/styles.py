"""K-means clustering of batters by scoring style."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame

from wicketworks.functions.cricket import IS_LEGAL_BALL
from wicketworks.functions.expressions import array, columns, aliased_columns
from wicketworks.functions.measures import count, or_zero
from wicketworks.layers.history import History
from wicketworks.session import materialize

# Each feature is the share of a batter's legal balls from which they scored this many runs.
RUNS_BY_SHARE_COLUMN = {
    "dot_share": 0,
    "single_share": 1,
    "four_share": 4,
    "six_share": 6,
}


def cluster_batter_styles(
    history: History, num_clusters: int = 4, min_balls: int = 60, seed: int = 0
) -> DataFrame:
    """Return the scoring shares and k-means cluster (`style`) of each batter with at least `min_balls` legal balls."""
    count_exprs = {
        name: count(f"{or_zero('runs')} = {runs}")
        for name, runs in RUNS_BY_SHARE_COLUMN.items()
    }
    share_exprs = {
        name: f"sum({name}) / sum(legal_balls)" for name in RUNS_BY_SHARE_COLUMN
    }
    batters = materialize(
        history.tally(
            ["country AS team", "batter"],
            {"legal_balls": "count(*)", **count_exprs},
            IS_LEGAL_BALL,
        )
        .groupBy("team", "batter")
        .agg(*aliased_columns(legal_balls="sum(legal_balls)", **share_exprs))
        .filter(f"legal_balls >= {min_balls:d}")
    )
    if batters.isEmpty():
        return batters.withColumns(columns(style="0L"))
    features_df = batters.withColumns(
        columns(features=array(map(or_zero, RUNS_BY_SHARE_COLUMN)))
    )
    # Unlike the block solver, the row solver handles fewer distinct batters than clusters.
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=50, solver="row", predictionCol="style"
    ).fit(features_df)
    return model.transform(features_df).selectExpr(
        *batters.columns, "bigint(style) AS style"
    )
