"""Test that operators that write files or reuse a shuffle return the same results when tasks are retried."""

from __future__ import annotations

import pytest

from tests.support import assert_results_equal
from wicketworks.llm.queries import (
    backoff_perplexities,
    deduplicated_archives,
    huffman_token_files,
)


@pytest.mark.parametrize(
    "query", [huffman_token_files, deduplicated_archives, backoff_perplexities]
)
def test_results_are_unchanged_after_executor_loss(request, spark, data_root, query):
    expected = query(spark, str(data_root / "sf0.001")).toArrow()
    request.getfixturevalue("vanishing_shuffles")
    assert_results_equal(query(spark, str(data_root / "sf0.001")), expected)
