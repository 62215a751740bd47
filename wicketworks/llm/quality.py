"""Document quality scoring from text statistics, for any language with whitespace-delimited words."""

from __future__ import annotations

import math
import operator
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from wicketworks.llm import kernel_ridge
from wicketworks.llm.batches import as_list, map_texts, matrix_to_list_array
from wicketworks.llm.kernel_ridge import KernelClassifier
from wicketworks.operators.lookups import allow_skew_join
from wicketworks.operators.sieve import KeyFilter
from wicketworks.session import materialize_as_table

FEATURE_NAMES = (
    "log_words",
    "log_word_length",
    "log_line_words",
    "capital_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "short_word_share",
    "letterless_word_share",
    "vocabulary_growth",
    "top_word_share",
    "stutter_share",
    "repeated_line_share",
    "sentence_line_share",
)


def _classify_byte(code: int) -> str:
    """Classify a byte as lowercase (including non-ASCII), uppercase, digit, whitespace, punctuation or other symbol."""
    character = chr(code)
    if code > 127 or character.isalnum():
        return (
            "a"
            if code > 127 or character.islower()
            else "0" if character.isdigit() else "A"
        )
    return (
        " "
        if character in " \t\n\v\f\r"
        else "." if character in ".,;:'\"-()?" else "#"
    )


_BYTE_CLASSES = "".join(map(_classify_byte, range(256))).encode()


def fit_quality_model(documents: DataFrame, labels: DataFrame) -> KernelClassifier:
    """Fit a classifier on all non-blank rows whose `doc_id` has a `label`. Only features are shuffled, never text."""
    labels = materialize_as_table(
        labels.selectExpr("bigint(doc_id) AS doc_id", "double(label) AS label")
    )
    texts = KeyFilter(labels.select("doc_id")).candidates(
        documents.selectExpr("bigint(doc_id) AS doc_id", "text")
    )
    features = texts.select(
        "doc_id",
        map_texts("text", _compute_features_batch, "array<double>").alias("inputs"),
    )
    examples = (
        materialize_as_table(features)
        .filter("inputs[0] > 0")
        .join(allow_skew_join(labels), "doc_id")
    )
    return kernel_ridge.fit(examples, len(FEATURE_NAMES))


def quality_score(text: Column | str, model: KernelClassifier) -> Column:
    """Return the calibrated probability that the full text is high quality. Blank or null text scores 0."""
    return map_texts(text, partial(_score_batch, model), "double")


def compute_text_features(text: bytes) -> list[float]:
    """Return the feature values in `FEATURE_NAMES` order, or all zeros if the text has no words."""
    if not (words := text.lower().split()):
        return [0.0] * len(FEATURE_NAMES)
    byte_classes = text.translate(_BYTE_CLASSES)
    word_counts = Counter(words)
    shape_counts = Counter(byte_classes.split())
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    num_non_whitespace = len(byte_classes) - byte_classes.count(b" ")
    return [
        math.log1p(len(words)),
        math.log(num_non_whitespace / len(words)),
        math.log(len(words) / len(lines)),
        *(
            byte_classes.count(byte_class) / num_non_whitespace
            for byte_class in (b"A", b"0", b".", b"#")
        ),
        sum(count for shape, count in shape_counts.items() if len(shape) <= 3)
        / len(words),
        sum(count for shape, count in shape_counts.items() if not shape.strip(b"0.#"))
        / len(words),
        math.log1p(len(word_counts)) / math.log1p(len(words)),
        (max(word_counts.values()) - 1) / len(words),
        sum(map(operator.eq, words, words[1:])) / len(words),
        1 - len(set(lines)) / len(lines),
        sum(line.endswith((b".", b"?", b"!", b'"')) for line in lines) / len(lines),
    ]


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.array(
        [compute_text_features(text) for text in as_list(texts.cast(pa.large_binary()))]
    )


def _compute_features_batch(texts: pa.Array) -> pa.Array:
    return matrix_to_list_array(_build_feature_matrix(texts))


def _score_batch(model: KernelClassifier, texts: pa.Array) -> pa.Array:
    inputs = _build_feature_matrix(texts)
    return pa.array(model.probabilities(inputs) * (inputs[:, 0] > 0))
