"""Key cardinality and skew in the delivery table across all loads, for join planning."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wicketworks.functions.cricket import IS_BALL
from wicketworks.functions.expressions import aliased_columns
from wicketworks.functions.measures import total

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14
SKETCH_COLUMNS = {
    "batters": "batter",
    "bowlers": "bowler",
    "matchups": "batter, bowler",
}


def distinct_matchups(deliveries: DataFrame) -> DataFrame:
    """Estimate distinct batters, bowlers and batter-bowler pairs per batting team, and overall as team `ALL`.

    Only fixed-size HyperLogLog sketches are shuffled. The overall estimates come from merging the per-team sketches.
    """
    sketches = {
        name: f"hll_sketch_agg(xxhash64({key}), {SKETCH_BITS})"
        for name, key in SKETCH_COLUMNS.items()
    }
    merged_sketches = {name: f"hll_union_agg({name})" for name in SKETCH_COLUMNS}
    estimates = {name: f"hll_sketch_estimate({name})" for name in SKETCH_COLUMNS}
    per_team = deliveries.groupBy(*aliased_columns(team="country")).agg(
        *aliased_columns(is_total="false", delivery_rows="count(*)", **sketches)
    )
    overall = per_team.agg(
        *aliased_columns(
            team="'ALL'",
            is_total="true",
            delivery_rows=total("delivery_rows"),
            **merged_sketches,
        )
    )
    return per_team.unionByName(overall).select(
        "team", "is_total", "delivery_rows", *aliased_columns(**estimates)
    )


def frequent_batters(deliveries: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the batter names that account for at least `min_share` of all balls faced.

    Partial aggregation before the shuffle makes exact counts as cheap as a sketch.
    """
    counts = (
        deliveries.filter(IS_BALL)
        .groupBy("batter")
        .agg(*aliased_columns(estimated_balls="count(*)"))
    )
    counts_with_total = counts.withColumn(
        "total_balls", counts.selectExpr("sum(estimated_balls)").scalar()
    )
    return counts_with_total.filter(f"estimated_balls / total_balls >= {min_share}")
