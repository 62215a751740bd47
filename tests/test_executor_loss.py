"""Tests that results are unchanged when shuffle outputs are repeatedly lost, simulating executor loss."""

from __future__ import annotations

import pytest

from tests.support import assert_results_equal, run_sql
from wicketworks.catalog import all_queries


@pytest.mark.parametrize(
    "name", ["build_warehouse", "stream_batting_totals", "player_identity_clusters"]
)
def test_results_are_correct_after_shuffle_output_loss(
    spark, messy_extract, vanishing_shuffles, name
):
    query = all_queries()[name]
    assert_results_equal(
        query.run(spark, str(messy_extract)), run_sql(query.sql, messy_extract)
    )
