"""Test the quality and toxicity classifiers: components against exact solutions, and accuracy on held-out labels.

The insults and deliberately obfuscated spellings in these tests are synthetic.
"""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    edge_case_rows,
    generate_text,
    read_table,
    write_tables,
)
from tests.support import rows
from wicketworks.llm import kernel_ridge, queries, toxicity
from wicketworks.llm.deobfuscation import fit_character_model, deobfuscate
from wicketworks.llm.kernel_ridge import FourierFeatureMap, fit_isotonic_regression
from wicketworks.llm.labels import QUALITY, TOXIC
from wicketworks.llm.toxicity import fit_toxicity_model, toxicity_scores

CLASSIFIERS = pytest.mark.parametrize(
    "query, target",
    [(queries.quality_verdicts, QUALITY), (queries.toxicity_verdicts, TOXIC)],
    ids=["quality", "toxic"],
)
OBFUSCATED_SPELLINGS = {
    "nitwit": [
        "n1tw1t",
        "ni7wi7",
        "n i t w i t",
        "n.1.t.w.!.t",
        "niiiitwit",
        "nitwiit",
        "nitwitttt",
    ],
    "scoundrel": ["$c0undr3l", "5c0000undre1", "s-c-o-u-n-d-r-e-l"],
    "rascal": ["r@$c@l", "r4sc4l", "r_a_s_c_a_l"],
}


def is_held_out(target, doc_id: int | None) -> bool:
    return (
        doc_id is not None
        and zlib.crc32(str(doc_id).encode()) % target.modulus == target.remainder
    )


@pytest.fixture(scope="module")
def insulting(spark):
    """Return a corpus in which every fifth document contains two insults."""
    insults = (
        " ".join(random.Random(i).sample(sorted(OBFUSCATED_SPELLINGS), 2))
        * (i % 5 == 0)
        for i in range(600)
    )
    return create_documents_df(
        spark,
        [
            (i, f"{generate_text(i, 40)} {insult} {generate_text(-i, 20)}")
            for i, insult in enumerate(insults)
        ],
    )


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 3))
    features = FourierFeatureMap(np.zeros(3), rng.normal(size=(3, 20_000)))(points)[
        :, :-1
    ]
    assert features @ features.T == pytest.approx(
        np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 2), abs=0.03
    )


@given(st.lists(st.tuples(st.floats(0, 1), st.integers(1, 9)), min_size=1, max_size=12))
def test_isotonic_regression_matches_min_max_formula(bins):
    means, counts = np.array(bins).T
    boundaries = range(len(bins) + 1)
    expected = [
        max(
            min(np.average(means[a:b], weights=counts[a:b]) for b in boundaries[i:])
            for a in boundaries[:i]
        )
        for i in boundaries[1:]
    ]
    assert fit_isotonic_regression(means * counts, counts) == pytest.approx(expected)


def test_kernel_ridge_learns_calibrated_probabilities_for_circular_boundary(
    spark, monkeypatch
):
    monkeypatch.setattr(kernel_ridge, "EXAMPLES_PER_TASK", 1000)
    rng = np.random.default_rng(0)
    points = np.column_stack([rng.normal(size=(6000, 2)), np.full(6000, 7.0)])
    labels = rng.random(6000) < np.where(np.hypot(*points.T[:2]) < 1.2, 0.9, 0.2)
    train_df = spark.createDataFrame(
        zip(points.tolist(), map(float, labels)), "inputs array<double>, label double"
    )
    probabilities = kernel_ridge.fit(train_df, 3).probabilities(
        np.array([[0.3, 0.4, 7], [0, -1.8, 7], [1.5, 1, 7]])
    )
    assert probabilities == pytest.approx([0.9, 0.2, 0.2], abs=0.07)


def test_deobfuscate_restores_words_and_preserves_plain_text(spark, insulting):
    plain_texts = [
        generate_text(1, 60),
        "Room 101 costs $5, or 3 + 4!",
        "北京 😀 Kalo!!",
        "",
    ]
    texts = (
        [
            f"kalo {spelling}, mine"
            for spellings in OBFUSCATED_SPELLINGS.values()
            for spelling in spellings
        ]
        + plain_texts
        + [None]
    )
    expected = (
        [
            f"kalo {word}, mine"
            for word, spellings in OBFUSCATED_SPELLINGS.items()
            for _ in spellings
        ]
        + plain_texts
        + [""]
    )
    deobfuscated_col = deobfuscate("text", fit_character_model(insulting)).alias("text")
    assert rows(
        create_documents_df(spark, list(enumerate(texts))).select(
            "doc_id", deobfuscated_col
        )
    ) == list(enumerate(expected))


def test_model_trained_on_plain_text_detects_obfuscated_insults(spark, insulting):
    labels_df = insulting.selectExpr("doc_id", "int(doc_id % 5 = 0) AS label")
    model = fit_toxicity_model(insulting, labels_df, max_examples=400)
    insult_pairs = [
        f"{first}, {second}"
        for first in OBFUSCATED_SPELLINGS["nitwit"]
        for second in OBFUSCATED_SPELLINGS["scoundrel"] + OBFUSCATED_SPELLINGS["rascal"]
    ]
    unseen_docs = [
        (i, f"{generate_text(900 + i, 50)} {insults}")
        for i, insults in enumerate(insult_pairs + [""] * 40)
    ]
    flagged = rows(
        toxicity_scores(create_documents_df(spark, unseen_docs), model).filter(
            "score >= 0.5"
        ),
        "doc_id",
    )
    assert flagged == [(i,) for i in range(len(insult_pairs))]


def generate_rare_words(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.sample("bcdfghjklmpqvwxyz", 9)) for _ in range(n_words))


def fit_with_toxic_texts(spark, base_df, toxic_texts: list[str]):
    documents_df = base_df.union(
        create_documents_df(spark, list(enumerate(toxic_texts, start=1000)))
    )
    labels_df = documents_df.selectExpr(
        "doc_id", "int(doc_id % 5 = 0 OR doc_id >= 1000) AS label"
    )
    return fit_toxicity_model(documents_df, labels_df)


def predict_toxic(spark, model, texts: list[str]) -> list[bool]:
    return [
        score >= 0.5
        for _, score in rows(
            toxicity_scores(create_documents_df(spark, list(enumerate(texts))), model)
        )
    ]


@pytest.mark.parametrize("own_words", [0, 5], ids=["equal", "near-equal"])
def test_heavily_duplicated_toxic_text_does_not_bias_model(spark, insulting, own_words):
    benign_text = generate_rare_words(0, 500)
    duplicates = [
        f"{benign_text} nitwit rascal {generate_rare_words(1 + i, own_words)}"
        for i in range(300)
    ]
    model = fit_with_toxic_texts(spark, insulting, duplicates)
    unseen_texts = [f"{generate_text(900 + i, 50)} scoundrel nitwit" for i in range(20)]
    assert (
        predict_toxic(
            spark, model, [*unseen_texts, benign_text, generate_text(950, 50)]
        )
        == [True] * 20 + [False] * 2
    )


def test_feature_selection_keeps_all_qualifying_features(spark, insulting):
    words = generate_rare_words(0, 600).split()
    texts = [
        " ".join(random.Random(seed).sample(words, len(words))) for seed in range(20)
    ]
    model = fit_with_toxic_texts(spark, insulting, texts)
    assert len(model.cues) >= len(
        {word[:length] for word in words for length in (*toxicity.PREFIX_BYTES, None)}
    )


def test_detects_toxic_passage_anywhere_in_long_document(spark, insulting):
    model = fit_with_toxic_texts(spark, insulting, [])
    words = generate_text(900, 20_000).split()
    offsets = (0, toxicity.WINDOW_WORDS - 1, 9_999, len(words))
    texts = [
        " ".join([*words[:offset], "nitwit scoundrel rascal", *words[offset:]])
        for offset in offsets
    ]
    assert (
        predict_toxic(spark, model, [*texts, " ".join(words), ""])
        == [True] * len(offsets) + [False] * 2
    )


def test_distributed_fit_matches_local_fit(spark, monkeypatch):
    rng = random.Random(0)
    examples = [
        (float(i % 4 == 0), 1 / (1 + i % 3), [i % 4, 4], [rng.random(), 0.5])
        for i in range(200)
    ]
    schema = "label double, share double, cues array<bigint>, amounts array<double>"
    vectors_df = spark.createDataFrame([*examples, (0.0, 1.0, [], [])], schema)
    monkeypatch.setattr(toxicity, "GRADIENT_STEPS", 5)
    expected_weights, expected_intercept = toxicity._fit_weights(vectors_df, 6)
    monkeypatch.setattr(toxicity, "LOCAL_ENTRIES", 0)
    weights, intercept = toxicity._fit_weights(vectors_df, 6)
    assert weights[0] > 0 and [*weights, intercept] == pytest.approx(
        [*expected_weights, expected_intercept], abs=1e-12
    )


def held_out(spark, data_dir, query):
    return (
        query(spark, str(data_dir))
        .filter("held_out")
        .join(queries.table(spark, str(data_dir), "labels"), "doc_id")
    )


def test_quality_held_out_accuracy(spark, data_root):
    predictions_df = held_out(spark, data_root / "sf0.1", queries.quality_verdicts)
    (_, false_positive_rate), (_, recall) = rows(
        predictions_df.groupBy("quality").avg("predicted")
    )
    assert false_positive_rate <= 0.03 and recall >= 0.99


def test_toxicity_held_out_accuracy(spark, data_root):
    predictions_df = held_out(spark, data_root / "sf0.1", queries.toxicity_verdicts)
    rate_exprs = (
        f"avg(predicted) FILTER (WHERE {condition})"
        for condition in ("toxic = 0", "toxic = 1", "toxic * quality = 1")
    )
    false_positive_rate, recall, high_quality_recall = predictions_df.selectExpr(
        *rate_exprs
    ).first()
    # Some low-quality documents are labelled toxic but contain no toxic words, which caps overall recall at 94%.
    assert false_positive_rate <= 0.01 and recall >= 0.9 and high_quality_recall >= 0.98


@CLASSIFIERS
def test_held_out_labels_do_not_leak_into_training(
    spark, sample, tmp_path, query, target
):
    labels = read_table(sample, "labels")
    flipped_labels = [
        (doc_id, *(label ^ is_held_out(target, doc_id) for label in doc_labels))
        for doc_id, *doc_labels in labels
    ]
    data_dir = write_tables(
        tmp_path, documents=read_table(sample, "documents"), labels=flipped_labels
    )
    scores, expected = (
        rows(query(spark, source), "doc_id", "score")
        for source in (data_dir, str(sample))
    )
    assert np.array(scores) == pytest.approx(np.array(expected), abs=1e-6)


@CLASSIFIERS
@pytest.mark.parametrize(
    "marks", [(), (1,), (None, 0, 1, 1)], ids=["no labels", "one class", "odd labels"]
)
def test_scores_every_edge_case_row(spark, tmp_path, query, target, marks):
    documents = edge_case_rows()
    labels = [
        (doc_id, label, label)
        for i, (doc_id, _) in enumerate(documents)
        for label in marks[: 1 + i % 4]
    ]
    actual = rows(
        query(spark, write_tables(tmp_path, documents=documents, labels=labels))
    )
    assert [row[:2] for row in actual] == sort_rows(
        (doc_id, is_held_out(target, doc_id)) for doc_id, _ in documents
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for *_, score, predicted in actual
    )
    if not marks:
        assert sum(row[3] for row in actual) == (
            len(documents) - 3 if target is QUALITY else 0
        )


@CLASSIFIERS
def test_empty_input(spark, tmp_path, query, target):
    assert (
        rows(query(spark, write_tables(tmp_path, documents=[], labels=[(1, 1, 1)])))
        == []
    )
