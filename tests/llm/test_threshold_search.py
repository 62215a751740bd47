"""Tests for the threshold algorithm against a brute-force top-k search."""

from __future__ import annotations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import read_table, write_tables
from tests.support import assert_results_equal, rows, run_sql
from wicketworks.llm import queries, sql
from wicketworks.llm.threshold_search import (
    HIGHEST_SCORE,
    LOWEST_SCORE,
    SortedLists,
    quantise,
    top_inner_products,
)


def inner_product(query: list[int], vector: list[int]) -> int:
    return max(
        LOWEST_SCORE, min(sum(a * b for a, b in zip(query, vector)), HIGHEST_SCORE)
    )


def brute_force_top_k(vectors: dict[int, list[int]], k: int) -> list[tuple]:
    results = []
    for query_id, query in sorted(vectors.items()):
        scored = [
            (-inner_product(query, vector), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scored)[:k], start=1)
        ]
    return results


@given(
    st.integers(0, 10**6),
    st.integers(4, 60),
    st.integers(1, 4),
    st.sampled_from([1, 3, 1000, 2**29, 2**32, 2**62]),
)
def test_sorted_lists_return_top_k_and_break_ties_by_id(
    seed, num_vectors, dim, max_value
):
    matrix = np.random.default_rng(seed).integers(
        -max_value, max_value + 1, (num_vectors, dim)
    )
    ids = np.arange(num_vectors)
    top_ids, scores, _ = SortedLists(ids, matrix).search(ids, matrix, 3)
    expected = brute_force_top_k(dict(enumerate(matrix.tolist())), 3)
    assert list(zip(top_ids.ravel().tolist(), scores.ravel().tolist())) == [
        row[2:] for row in expected
    ]


def test_search_terminates_early_at_threshold():
    matrix = np.random.default_rng(0).normal(0, 1000, (20_000, 3)).astype(np.int64)
    *_, num_scored = SortedLists(np.arange(20_000), matrix).search(
        np.array([-1]), np.array([[5, -3, 2]]), 5
    )
    assert num_scored < 4000


def test_top_k_handles_edge_case_vectors_across_shards_and_blocks(spark):
    valid_vectors = {i: [i % 7 - 3, i % 5 - 2, 1] for i in range(40)} | {
        i: [3, 3, 3] for i in range(40, 60)
    }
    valid_vectors |= {60: [], 61: [9], 62: [1, 1, 1, 8], -50: [-(2**30), 0, 0]}
    invalid_rows = [
        (70, None),
        (71, [1.0, None]),
        (72, [np.nan]),
        (73, [-np.inf]),
        (None, [9.0]),
    ]
    input_rows = [
        (vec_id, [x + 0.5 for x in vector]) for vec_id, vector in valid_vectors.items()
    ] * 2 + invalid_rows
    vectors_df = quantise(
        spark.createDataFrame(input_rows, "vec_id long, embedding array<double>"),
        scale=1,
    )
    assert rows(
        top_inner_products(vectors_df, vectors_df, 4, shard_rows=5, block_rows=20)
    ) == brute_force_top_k(valid_vectors, 4)
    subset_df = vectors_df.filter("vec_id IN (1, 2)")
    assert rows(top_inner_products(subset_df, subset_df, 4, 1, 1)) == brute_force_top_k(
        {i: valid_vectors[i] for i in (1, 2)}, 4
    )


def test_top_k_includes_large_magnitude_vectors(spark):
    input_rows = [
        (0, [1.0, 3.0]),
        (1, [2.0**50, 1.0]),
        (2, [1e308, 0.0]),
        (3, [-1e30, 0.0]),
        (4, [1.0, -(2.0**50)]),
    ]
    expected = {
        0: [2, 6],
        1: [2**51, 2],
        2: [2**63 - 1, 0],
        3: [-(2**63), 0],
        4: [2, -(2**51)],
    }
    vectors_df = quantise(
        spark.createDataFrame(input_rows, "vec_id long, embedding array<double>"),
        scale=2,
    )
    assert rows(top_inner_products(vectors_df, vectors_df, 4)) == brute_force_top_k(
        expected, 4
    )


def test_nearest_vectors_matches_reference_sql(spark, sample, tmp_path):
    embeddings = read_table(sample, "embeddings")
    embeddings += [(1000 + i, embeddings[0][1]) for i in range(120)] + [
        (2000, None),
        (2050, [np.nan] * 64),
    ]
    folder = write_tables(tmp_path, embeddings=embeddings)
    assert_results_equal(
        queries.nearest_vectors(spark, folder), run_sql(sql.NEAREST_VECTORS, tmp_path)
    )


def test_nearest_vectors_handles_empty_input(spark, tmp_path):
    assert (
        rows(queries.nearest_vectors(spark, write_tables(tmp_path, embeddings=[])))
        == []
    )
