"""Test the Hamming join and near-duplicate grouping against brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    Rows,
    create_documents_df,
    sort_rows,
    edge_case_rows,
    generate_text,
    read_table,
    write_tables,
)
from tests.support import rows
from wicketworks.llm import hamming, minhash, queries
from wicketworks.llm.hamming import HammingIndex, SignatureLayout


def brute_force_near_duplicates(documents: Rows, shingle_size: int) -> list[tuple]:
    shingle_sets = []
    for doc_id, text in documents:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            (
                doc_id,
                {
                    tuple(words[i : i + shingle_size])
                    for i in range(max(len(words) - shingle_size + 1, bool(words)))
                },
            )
        )
    roots = {doc_id: doc_id for doc_id, _ in documents}
    for (left_id, left_set), (right_id, right_set) in combinations(
        [row for row in shingle_sets if row[0] is not None and row[1]], 2
    ):
        passes_size_filter = 5 * min(len(left_set), len(right_set)) >= 4 * max(
            len(left_set), len(right_set)
        )
        if passes_size_filter and 180 * len(left_set & right_set) >= 80 * (
            len(left_set) + len(right_set)
        ):
            min_root, max_root = sorted((roots[left_id], roots[right_id]))
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    return sort_rows(
        (doc_id, len(shingles), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


@pytest.mark.parametrize(
    "layout",
    [
        SignatureLayout(4, 4, 2, 0),
        SignatureLayout(3, 5, 3, 1),
        SignatureLayout(2, 12, 1, 2),
    ],
)
def test_index_finds_exactly_the_pairs_within_hamming_radius(
    spark, monkeypatch, layout
):
    monkeypatch.setattr(hamming, "MEMBERS_PER_TILE", 4)
    rng = np.random.default_rng(0)
    symbols = rng.integers(1 << layout.bits, size=(120, layout.symbols))
    symbols *= rng.random(symbols.shape) < 0.3
    chunks = (
        symbols.reshape(120, layout.chunks, -1)
        << layout.bits * np.arange(layout.chunk_symbols)
    ).sum(axis=2)
    index = HammingIndex(
        spark.createDataFrame(
            enumerate(chunks.tolist()), "id long, signature array<long>"
        ),
        layout,
    )
    pairs_in_radius = {
        (a, b)
        for a, b in combinations(range(120), 2)
        if (symbols[a] != symbols[b]).sum() <= layout.radius
    }

    components_df = spark.range(1, 40).selectExpr("id AS node", "0L AS root")
    actual = rows(
        index.pairs_across(components_df), "least(one, other)", "greatest(one, other)"
    )
    assert actual and actual == sorted(
        pair for pair in pairs_in_radius if pair[1] >= 40
    )


def test_query_matches_brute_force(spark, sample, tmp_path, monkeypatch):
    monkeypatch.setattr(minhash, "LINKS_PER_TASK", 100)
    original = generate_text(1, 150)
    variants = [
        (2000 + seed, apply_random_edits(original, seed, seed % 16))
        for seed in range(60)
    ]
    chained_docs = [
        (3000 + step, " ".join(f"w{i}" for i in range(4 * step, 4 * step + 50)))
        for step in range(40)
    ]
    threshold_docs = [
        (4000, "a b c d e f"),
        (4001, "A B\tC d  e"),
        (4002, "p q r s t"),
        (4003, "p q r s"),
    ]
    short_docs = [
        (5000, "ONE"),
        (5001, "one one"),
        (5002, "one one one"),
        (5003, ""),
        (None, original),
    ]
    documents = (
        read_table(sample, "documents")
        + edge_case_rows()
        + variants
        + chained_docs
        + threshold_docs
        + short_docs
    )
    documents += [
        (6000 + seed, f"{generate_text(3, 40)} {generate_text(100 + seed, seed % 12)}")
        for seed in range(100)
    ]
    result_df = queries.near_duplicate_groups(
        spark, write_tables(tmp_path, documents=documents)
    )
    assert rows(result_df) == brute_force_near_duplicates(documents, 2)


def test_large_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    candidate_counts = []
    verify_pairs = minhash._confirmed

    def count_and_verify_pairs(*args):
        candidate_counts.append(args[-1].count())
        return verify_pairs(*args)

    monkeypatch.setattr(minhash, "_confirmed", count_and_verify_pairs)
    # Each variant is a near-duplicate of the original, which has the highest ID, but rarely of another variant.
    original = generate_text(2, 200)
    cluster = [(seed, apply_random_edits(original, seed, 8)) for seed in range(400)] + [
        (doc_id, original) for doc_id in range(400, 900)
    ]
    assert set(
        rows(
            minhash.near_duplicates(create_documents_df(spark, cluster), 2),
            "component_id",
        )
    ) == {(0,)}
    assert sum(candidate_counts) == 400


def test_deduplication_keeps_one_row_per_group(spark, nothing_is_small):
    documents = edge_case_rows() + [
        (seed, apply_random_edits(generate_text(seed % 3, 300), seed, 2))
        for seed in range(12)
    ]
    input_df = create_documents_df(spark, documents)
    result_df = minhash.drop_near_duplicates(input_df)
    assert result_df.dtypes == input_df.dtypes
    assert rows(result_df, "doc_id") == sort_rows(
        {(row[0],) for row in brute_force_near_duplicates(documents, 5) if row[3]}
    )


def test_empty_input(spark):
    assert rows(minhash.drop_near_duplicates(create_documents_df(spark, []))) == []
