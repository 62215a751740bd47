"""Test bin completion against exhaustive search, and packed sequences against tokenizer output."""

from __future__ import annotations

import math
import random
import zlib
from collections import defaultdict
from itertools import accumulate, chain

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import sort_rows, edge_case_rows, read_table, write_tables
from tests.support import rows
from wicketworks.llm import queries
from wicketworks.llm.bin_completion import (
    best_fit_decreasing,
    complete_bins,
    bin_count_lower_bound,
)
from wicketworks.llm.packing import pack
from wicketworks.llm.tokens import vocabulary_file


def optimal_bin_count(sizes: list[int], capacity: int) -> int:
    """Return the minimum bin count using dynamic programming over subsets, breaking ties by lowest last-bin load."""
    best = [(1, 0)]
    for subset in range(1, 1 << len(sizes)):
        transitions = (
            (*best[subset ^ 1 << i], size)
            for i, size in enumerate(sizes)
            if subset >> i & 1
        )
        best.append(
            min(
                (n, load + size) if load + size <= capacity else (n + 1, size)
                for n, load, size in transitions
            )
        )
    return best[-1][0]


def validate_and_count_sequences(
    placements: list[tuple[int, int, int]], capacity: int
) -> int:
    """Assert that (sequence_id, offset, length) chunks are contiguous and fit `capacity`; return the sequence count."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        sequences[sequence_id].append((offset, length))
    for chunks in sequences.values():
        *offsets, total = accumulate((length for _, length in chunks), initial=0)
        assert [offset for offset, _ in chunks] == offsets and total <= capacity
    return len(sequences)


@pytest.mark.parametrize("smallest, largest", [(1, 60), (12, 35), (15, 28)])
def test_bin_completion_is_optimal_with_large_step_budget(smallest, largest):
    rng = random.Random(smallest)
    for _ in range(150):
        sizes = [rng.randint(smallest, largest) for _ in range(10)]
        assert (
            bin_count_lower_bound(sizes, 60)
            <= len(complete_bins(sizes, 60, 10**7))
            == optimal_bin_count(sizes, 60)
        ), sizes


@settings(max_examples=300)
@given(st.lists(st.integers(1, 50), max_size=80), st.sampled_from([0, 1, 30, 3000]))
def test_bin_completion_packs_all_items_no_worse_than_best_fit(sizes, max_steps):
    bins = complete_bins(sizes, 50, max_steps)
    assert sorted(chain.from_iterable(bins)) == sorted(sizes)
    assert all(0 < sum(bin_items) <= 50 for bin_items in bins) and len(bins) <= len(
        best_fit_decreasing(sizes, 50)
    )


def test_bin_completion_beats_best_fit_on_large_input():
    sizes = np.random.default_rng(0).integers(300, 2000, 5000).tolist()
    assert len(complete_bins(sizes, 4096, 40 * len(sizes))) < len(
        best_fit_decreasing(sizes, 4096)
    )


def test_sorted_and_repeated_lengths_are_distributed_across_pools(spark):
    chunks_df = spark.range(0, 900, 1, 3).selectExpr(
        "IF(id < 300, 70, IF(id < 600, 20, 10)) AS length", "'x' AS offset"
    )
    placements = rows(
        pack(chunks_df, 100, pool_pieces=200), "sequence_id", "offset", "length"
    )
    assert (
        len(placements) == 900 and validate_and_count_sequences(placements, 100) <= 305
    )


def test_rejects_chunk_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="1 pieces"):
        pack(spark.range(99, 102).selectExpr("id AS length"), 100)


def test_query_packs_every_token_exactly_once(spark, sample, tmp_path):
    documents = (
        read_table(sample, "documents")
        + edge_case_rows()
        + [(-1, "a " * 4095), (-2, "a " * 4096)]
    )
    tokenizer = Tokenizer.from_file(vocabulary_file("word_bpe_49k.json"))
    expected = []
    for doc_id, text in documents:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), 4096)):
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    len(token_ids[start:][:4096]),
                    zlib.crc32(token_ids[start:][:4096]),
                )
            )

    actual = rows(
        queries.packed_sequences(spark, write_tables(tmp_path, documents=documents))
    )
    assert [row[:5] for row in actual] == sort_rows(expected)
    n_sequences = validate_and_count_sequences(
        [(*row[5:], row[3]) for row in actual], 4096
    )
    assert n_sequences == math.ceil(sum(row[3] for row in actual) / 4096)


def test_empty_input(spark, tmp_path):
    assert (
        rows(queries.packed_sequences(spark, write_tables(tmp_path, documents=[])))
        == []
    )
