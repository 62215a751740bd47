"""Test Stupid Backoff scores against a reference implementation of the recursive definition."""

from __future__ import annotations

import math
import re
from collections import Counter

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
from tests.llm.test_decontamination import split_words
from tests.support import get_physical_plan, rows
from wicketworks.llm import backoff, queries
from wicketworks.llm.backoff import backoff_scores


def ngram_counts(text: str | None, order: int) -> Counter:
    """Count all n-grams up to length `order`. The empty n-gram is counted once per word."""
    words = split_words(text)
    return Counter(
        words[i : i + n]
        for i in range(len(words))
        for n in range(order + 1)
        if i + n <= len(words)
    )


def assert_scores(
    actual: list[tuple], documents: Rows, corpus: Rows | None, order: int
) -> None:
    """Assert that the (doc_id, n_words, matched, log10_score) rows in `actual` match the reference scores."""
    counts, expected = Counter(), []
    for _, text in documents if corpus is None else corpus:
        counts.update(ngram_counts(text, order))
    for doc_id, text in documents:
        excluded_counts = ngram_counts(text if corpus is None else "", order)
        words = split_words(text)
        matched = [0] * (order + 1)
        log10_score = 0.0
        for i in range(len(words)):
            ngram = words[max(i + 1 - order, 0) : i + 1]
            while ngram and counts[ngram] == excluded_counts[ngram]:
                ngram = ngram[1:]
                log10_score = log10_score + math.log10(0.4)
            frequency = counts[ngram] - excluded_counts[ngram] if ngram else 1
            log10_score += math.log10(
                frequency / max(counts[ngram[:-1]] - excluded_counts[ngram[:-1]], 1)
            )
            matched[len(ngram)] += 1
        expected.append((doc_id, len(words), matched, log10_score))
    expected = sort_rows(expected)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx([row[3] for row in expected])


def test_scores_match_hand_computed_values(spark):
    scores_df = backoff_scores(
        create_documents_df(spark, [(1, "A b c, a x"), (2, None)]),
        create_documents_df(spark, [(7, "a b c"), (8, "a b d")]),
    )
    expected_score = (2 / 6) * (2 / 2) * (1 / 2) * (0.4**2 * 2 / 6) * (0.4**3 / 6)
    assert rows(scores_df, "doc_id", "log10_score", "perplexity") == [
        (
            1,
            pytest.approx(math.log10(expected_score)),
            pytest.approx(expected_score ** (-1 / 5)),
        ),
        (2, 0.0, None),
    ]


def test_query_uses_leave_one_out_counts(spark, sample, tmp_path):
    documents = read_table(sample, "documents") + edge_case_rows()
    scores_df = queries.backoff_perplexities(
        spark, write_tables(tmp_path, documents=documents)
    )
    matched_expr = "array(n_unknown, n_unigram, n_bigram, n_trigram)"
    assert_scores(
        rows(scores_df, "doc_id", "n_words", matched_expr, "log10_score"),
        documents,
        None,
        3,
    )


@pytest.mark.parametrize(
    "order, corpus",
    [(1, None), (4, None), (2, []), (3, [(1, generate_text(3, 500)), (2, "")])],
)
def test_scores_match_reference_across_blocks_and_buckets(
    spark, monkeypatch, order, corpus
):
    monkeypatch.setattr(backoff, "BLOCK_BYTES", 500)
    documents = [(i, generate_text(i % 20, i) + " of the" * 9) for i in range(50)] + [
        (50, None),
        (51, "." * 2000),
    ]
    scores_df = backoff_scores(
        create_documents_df(spark, documents),
        None if corpus is None else create_documents_df(spark, corpus),
        order,
        100,
    )
    assert_scores(
        rows(scores_df, "doc_id", "n_words", "matched", "log10_score"),
        documents,
        corpus,
        order,
    )


def test_ngrams_are_shuffled_once(spark):
    scores_df = backoff_scores(
        create_documents_df(
            spark, [(1, generate_text(1, 50)), (2, generate_text(1, 60))]
        )
    )
    scores_df.collect()
    assert "ReusedExchange" in get_physical_plan(scores_df) and not re.search(
        r"hashpartitioning\(\w*bucket", get_physical_plan(scores_df)
    )


def test_empty_input(spark):
    assert rows(backoff_scores(create_documents_df(spark, []))) == []
