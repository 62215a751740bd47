"""Test the generic operators against brute-force implementations on skewed inputs."""

from __future__ import annotations

from itertools import groupby
from pathlib import Path
from random import Random

import numpy as np
import pytest

from tests.support import get_physical_plan, rows, rows_read, settings
from wicketworks.operators import lookups
from wicketworks.operators.graphs import connected_components, iterate_graph, pagerank
from wicketworks.operators.keys import assign_ids
from wicketworks.operators.ridge import fit_pair_effects
from wicketworks.operators.sequences import collapse_runs, with_running_history
from wicketworks.operators.sieve import KeyFilter
from wicketworks.operators.versions import first_per_key
from wicketworks.session import get_checkpoint_dir


@pytest.mark.parametrize("rows_per_range", [7, 1000])
def test_ids_are_dense_and_ordered_regardless_of_partitioning(spark, rows_per_range):
    names = [f"team {index}" for index in range(100)] + ["", "Z", "é", "𝒵", "Ｚ"]
    members_df = spark.createDataFrame(
        [(name,) for name in names], "name string"
    ).repartition(5)
    result_df = assign_ids(
        members_df, "id", ["name"], after=40, rows_per_range=rows_per_range
    )
    assert rows(result_df) == list(enumerate(sorted(names), start=41))


def test_first_per_key_partially_deduplicates_before_shuffle(spark):
    versions_df = spark.range(100).selectExpr("id % 3 AS key", "id AS version")
    deduplicated_df = first_per_key(versions_df, ["key"], ["version"])
    assert "Partial" in get_physical_plan(deduplicated_df).partition("Exchange")[2]
    assert rows(deduplicated_df) == [(0, 0), (1, 1), (2, 2)]


def test_fits_broadcast_uses_actual_data_size(spark):
    small_df, large_df = (
        spark.range(10).selectExpr("id", f"repeat('x', {size}) AS text")
        for size in (1, 1000)
    )
    with settings(spark, {lookups.BROADCAST_LIMIT_SETTING: "5000"}):
        assert lookups.fits_broadcast(small_df)
        assert not lookups.fits_broadcast(large_df)


def test_large_lookup_is_not_broadcast_when_spark_underestimates_size(spark):
    lookup_df = spark.range(1).selectExpr("explode(sequence(1, 1000)) AS id")
    with settings(spark, {lookups.BROADCAST_LIMIT_SETTING: "5000"}):
        assert "Broadcast" not in get_physical_plan(
            spark.range(10**9).join(lookups.broadcast_if_small(lookup_df), "id")
        )


def test_large_lookup_join_splits_skewed_partition(spark, nothing_is_small):
    facts_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "sha2(string(id), 256) AS text"
    )
    lookup_df = spark.range(60_000).groupBy("id").count().withColumnRenamed("id", "key")
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, skew_join_conf):
        joined_df = facts_df.join(lookups.broadcast_if_small(lookup_df), "key", "left")
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize("is_large", [False, True])
def test_join_lookups_resolves_roles_with_and_without_broadcast(
    spark, request, is_large
):
    if is_large:
        request.getfixturevalue("nothing_is_small")
    lookup_df = spark.sql(
        "VALUES (1, 'a', 10), (1, 'b', 11), (2, 'a', 20) AS side(team, name, id)"
    )
    facts_df = spark.sql(
        "VALUES (1, 1, 'a', 'b'), (1, 2, 'a', 'b'), (1, NULL, 'a', 'a'), (2, 3, 'z', 'z')"
    )
    facts_df = facts_df.toDF("u", "t", "x", "y")
    lookup = lookups.Lookup(
        lookup_df,
        ["team", "name"],
        ["id"],
        {("t", "x"): ("x_id",), ("t", "y"): ("y_id",)},
    )
    resolved_df = lookups.join_lookups(facts_df, [lookup], ["u"])
    assert rows(resolved_df, "t", "x_id", "y_id") == [
        (None, None, None),
        (1, 10, 11),
        (2, 20, None),
        (3, None, None),
    ]
    assert ("Broadcast" in get_physical_plan(resolved_df)) != is_large


@pytest.mark.parametrize("is_large", [False, True])
def test_key_filter_is_exact_and_prefilter_has_few_false_positives(
    spark, request, is_large
):
    if is_large:
        request.getfixturevalue("nothing_is_small")
    df = spark.range(5000).selectExpr("nullif(id, 0) AS key", "id AS payload")
    key_filter = KeyFilter(df.filter("payload % 25 = 0").select("key"))
    assert rows(key_filter.inside(df), "payload") == [(i,) for i in range(0, 5000, 25)]
    assert rows(key_filter.outside(df), "payload") == [
        (i,) for i in range(5000) if i % 25
    ]
    assert 200 <= key_filter.candidates(df).count() < 400
    assert "Exchange hashpartitioning" not in get_physical_plan(key_filter.outside(df))


def test_outlier_key_does_not_defeat_scan_pruning(spark, tmp_path):
    spark.range(0, 10_000, 1, 10).write.parquet(str(tmp_path / "long"))
    keys_df = spark.range(9900, 10_000).union(spark.range(5, 6))
    filtered_df = lookups.prefilter_by_keys(
        spark.read.parquet(str(tmp_path / "long")), keys_df, "id"
    )
    with rows_read(spark) as rows_scanned:
        assert len(filtered_df.collect()) == 101
    assert rows_scanned() < 2500


def generate_skewed_events(seed: int) -> list[tuple]:
    """Return sorted (group, day, serial, value) tuples, skewed on both group and day."""
    rng = Random(seed)
    return sorted(
        (
            rng.choice("hhhhab"),
            rng.choice([3, 3, 3, *range(40)]),
            serial,
            rng.choice([0, 0, 0, 1, 9]),
        )
        for serial in range(300)
    ) + [("single", 1, 0, 5)]


def test_collapse_runs_merges_across_chunk_boundaries(spark):
    expected = []
    for group, events in groupby(generate_skewed_events(1), lambda event: event[0]):
        runs = [list(run) for _, run in groupby(events, lambda event: event[3])]
        for run_no, (run, next_run) in enumerate(zip(runs, [*runs[1:], None]), start=1):
            expected.append(
                (
                    group,
                    run_no,
                    run[0][3],
                    len(run),
                    run[0][2],
                    run[-1][2],
                    next_run and next_run[0][2],
                )
            )
    df = spark.createDataFrame(
        generate_skewed_events(1), "grp string, day int, serial int, value int"
    )
    runs = collapse_runs(df, ["grp"], ["day", "serial"], "value")
    boundary_exprs = (
        "opening.serial AS a",
        "closing.serial AS b",
        "successor.serial AS c",
    )
    assert rows(runs, "grp", "run_no", "value", "length", *boundary_exprs) == expected


@pytest.mark.parametrize("depth", [1, 5])
def test_running_history_spans_chunk_boundaries(spark, depth):
    expected = []
    for _, events in groupby(generate_skewed_events(2), lambda event: event[0]):
        values, previous_day = [], None
        for event in events:
            values.insert(0, event[3])
            expected.append((*event, sum(values), values[:depth], previous_day))
            previous_day = event[1]
    df = spark.createDataFrame(
        generate_skewed_events(2), "grp string, day int, serial int, value int"
    )
    assert (
        rows(with_running_history(df, ["grp"], ["day", "serial"], "value", depth))
        == expected
    )


def test_pagerank_matches_dense_power_iteration(spark):
    rng = np.random.default_rng(3)
    weights = rng.integers(1, 4, (12, 12)) * (rng.random((12, 12)) < 0.2)
    weights[:, 0], weights[0] = 5, 1
    weights[9:] = 0
    out_weights = weights.sum(axis=1, keepdims=True)
    transition = np.where(out_weights > 0, weights / np.maximum(out_weights, 1), 1 / 12)
    scores = np.full(12, 1 / 12)
    for _ in range(3):
        scores = 0.3 / 12 + 0.7 * scores @ transition
    edges = [
        (int(source), int(target), int(weights[source, target]))
        for source, target in np.argwhere(weights)
    ]
    ranks_df = pagerank(
        spark.createDataFrame(edges, "source int, target int, weight long"),
        iterations=3,
        damping=0.7,
    )
    assert [score for _, score in rows(ranks_df, "node", "score")] == pytest.approx(
        scores, rel=1e-12
    )


def test_high_degree_node_edges_stay_spread_across_partitions(spark):
    def get_max_partition_size(joined_df):
        partition_counts = (
            joined_df.selectExpr("id", "spark_partition_id() AS task")
            .groupBy("id", "task")
            .count()
        )
        return partition_counts.groupBy("id").max("count")

    edges_df = spark.range(0, 8000, 1, 8).selectExpr("id DIV 8000 AS id")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert rows(
            iterate_graph(
                edges_df, spark.range(3), "id", get_max_partition_size, times=1
            )
        ) == [(0, 1000)]


def test_connected_components_removes_intermediate_checkpoints(spark):
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    before = set(checkpoint_dir.glob("table-*"))
    components_df = connected_components(spark.range(5).selectExpr("id", "id + 1"))
    assert (
        before < (after := set(checkpoint_dir.glob("table-*")))
        and len(after - before) == 1
    )
    assert rows(components_df) == [(node, 0) for node in range(1, 6)]


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = Random(4).sample(range(100, 200), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((50, leaf) for leaf in range(50)),
        (300, 300),
        (7, 50),
    ]
    components_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    assert rows(components_df) == [(node, 0) for node in range(1, 51)] + [
        (node, 100) for node in range(101, 200)
    ]


@pytest.mark.parametrize(
    "contrast, is_large", [(False, False), (True, False), (False, True)]
)
def test_ridge_effects_match_dense_solution(spark, request, contrast, is_large):
    if is_large:
        request.getfixturevalue("nothing_is_small")
    rng = Random(5)
    pairs = [
        (*rng.sample(range(8), 2), rng.choice([1, 3, 5000]), rng.uniform(-9, 9))
        for _ in range(20)
    ]
    gram_matrix, rhs = 2.0 * np.eye(8), np.zeros(8)
    for node_a, node_b, observations, outcome in pairs:
        design_row = np.eye(8)[node_a] + (-1 if contrast else 1) * np.eye(8)[node_b]
        gram_matrix += observations * np.outer(design_row, design_row)
        rhs += outcome * design_row
    pairs_df = spark.createDataFrame(
        pairs, "one int, other int, observations long, outcome double"
    )
    effects = rows(
        fit_pair_effects(pairs_df, penalty=2, tolerance="1e-6", contrast=contrast),
        "node",
        "effect",
    )
    assert [effect for _, effect in effects] == pytest.approx(
        np.linalg.solve(gram_matrix, rhs), abs=1e-6
    )
