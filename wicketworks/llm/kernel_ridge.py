"""A Gaussian-kernel classifier: random Fourier features (Rahimi and Recht, 2007), ridge, and isotonic calibration."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, expr, stddev_pop

from wicketworks.llm.batches import Batches, as_matrix, matrix_to_list_array
from wicketworks.session import materialize_as_table

FOLDS = 5
PENALTIES = (1e-3, 1e-2, 1e-1, 1.0, 10.0)
EXAMPLES_PER_TASK = 50_000
# Ridge scores are calibrated on a grid with this many steps between 0 and 1.
CALIBRATION_STEPS = 512


@dataclass(frozen=True)
class FourierFeatureMap:
    """Feature map whose inner products approximate a Gaussian kernel. Appends a constant intercept feature."""

    centre: np.ndarray
    frequencies: np.ndarray

    def __call__(self, inputs: np.ndarray) -> np.ndarray:
        angles = (inputs - self.centre) @ self.frequencies
        fourier_features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.hstack([fourier_features, np.ones((len(inputs), 1))])


@dataclass(frozen=True)
class KernelClassifier:
    """Kernel ridge classifier, calibrated by linear interpolation over (`knots`, `levels`), clamped at both ends."""

    features: FourierFeatureMap
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        return np.interp(self.features(inputs) @ self.weights, self.knots, self.levels)


def fit(
    examples: DataFrame, input_dim: int, num_frequencies: int = 128, seed: int = 0
) -> KernelClassifier:
    """Fit a classifier on all rows of `inputs` (an array of `input_dim` finite doubles) and `label` (0 to 1).

    Tasks accumulate the normal equations per fold, and only the totals are collected. These yield each
    leave-one-fold-out model without another pass, so the penalty is cross-validated and the calibration is fitted
    on out-of-fold scores. Identical inputs share a fold. If there are no examples, the model always predicts 0.5.
    """
    examples = materialize_as_table(
        examples.selectExpr(
            "inputs", "label", f"pmod(xxhash64(inputs), {FOLDS}) AS fold"
        )
    )
    moments = (
        array(*(moment(col("inputs")[i]) for i in range(input_dim)))
        for moment in (avg, stddev_pop)
    )
    num_rows, means, stddevs = examples.select(F.count("*"), *moments).first()
    if not num_rows:
        constant_features = FourierFeatureMap(
            np.zeros(input_dim), np.zeros((input_dim, 1))
        )
        return KernelClassifier(
            constant_features, np.zeros(3), np.zeros(1), np.full(1, 0.5)
        )

    # Set the kernel bandwidth to the typical distance of standardised inputs from their mean.
    scales = np.sqrt(input_dim) * np.where(np.array(stddevs) > 1e-9, stddevs, 1.0)
    directions = np.random.default_rng(seed).normal(size=(input_dim, num_frequencies))
    features = FourierFeatureMap(np.array(means), directions / scales[:, None])
    examples = examples.coalesce(num_rows // EXAMPLES_PER_TASK + 1)
    weights, held_out_weights = _solve_ridge_cv(
        _normal_equations(examples, features, 2 * num_frequencies + 2)
    )

    scores = examples.mapInArrow(
        partial(_held_out_scores, features, held_out_weights),
        "score double, label double",
    )
    score_bins = scores.groupBy(
        expr(f"round(least(greatest(score, -1), 2) * {CALIBRATION_STEPS})").alias(
            "step"
        )
    )
    grid = np.array(sorted(score_bins.agg(F.count("*"), F.sum("label")).collect()))
    return KernelClassifier(
        features,
        weights,
        grid[:, 0] / CALIBRATION_STEPS,
        fit_isotonic_regression(grid[:, 2], grid[:, 1]),
    )


def fit_isotonic_regression(totals: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit a non-decreasing sequence to `totals / counts`, weighted by `counts`, using pool adjacent violators."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([totals, counts, np.ones(len(counts))]):
        while pools and pools[-1][0] * pool[1] > pool[0] * pools[-1][1]:
            pool = pool + pools.pop()
        pools.append(pool)
    return np.concatenate(
        [np.full(int(num_bins), total / count) for total, count, num_bins in pools]
    )


def _normal_equations(
    examples: DataFrame, features: FourierFeatureMap, size: int
) -> np.ndarray:
    """Compute each fold's Gram matrix of the features with the label appended. Spark merges partial sums by row."""

    def compute_partial_sums(batches: Batches) -> Batches:
        grams = np.zeros((FOLDS, size, size))
        for batch in batches:
            rows = np.column_stack(
                [features(as_matrix(batch["inputs"])), batch["label"].to_numpy()]
            )
            for fold, gram in enumerate(grams):
                fold_rows = rows[batch["fold"].to_numpy() == fold]
                gram += fold_rows.T @ fold_rows
        yield pa.record_batch(
            {
                "line": np.arange(size),
                "sums": matrix_to_list_array(grams.reshape(size, -1)),
            }
        )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((1, FOLDS * size))
        for batch in batches:
            sums = sums + as_matrix(batch["sums"]).sum(axis=0)
            row_index = batch["line"][:1]
        yield pa.record_batch({"line": row_index, "sums": matrix_to_list_array(sums)})

    schema = "line bigint, sums array<double>"
    totals = (
        examples.mapInArrow(compute_partial_sums, schema)
        .groupBy("line")
        .applyInArrow(merge_partial_sums, schema)
        .toArrow()
    )
    return as_matrix(totals.sort_by("line")["sums"].combine_chunks()).reshape(
        FOLDS, size, size
    )


def _solve_ridge_cv(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the full-data and leave-one-fold-out weights for the penalty with the lowest cross-validation error."""
    total = grams.sum(axis=0)

    def solve_ridge(gram: np.ndarray, penalty: float) -> np.ndarray:
        return np.linalg.solve(
            gram[:-1, :-1] + penalty * np.eye(len(gram) - 1), gram[:-1, -1]
        )

    def compute_cv_error(penalty: float) -> float:
        residual_coefs = (
            np.append(solve_ridge(total - gram, penalty), -1) for gram in grams
        )
        return sum(coefs @ gram @ coefs for coefs, gram in zip(residual_coefs, grams))

    best_penalty = min(PENALTIES, key=compute_cv_error)
    return solve_ridge(total, best_penalty), np.array(
        [solve_ridge(total - gram, best_penalty) for gram in grams]
    )


def _held_out_scores(
    features: FourierFeatureMap, weights: np.ndarray, batches: Batches
) -> Batches:
    for batch in batches:
        scores = (
            features(as_matrix(batch["inputs"])) * weights[batch["fold"].to_numpy()]
        ).sum(axis=1)
        yield pa.record_batch({"score": scores, "label": batch["label"]})
