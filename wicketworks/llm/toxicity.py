"""Toxicity scoring with a sparse logistic regression model over deobfuscated text.

The features ("cues") are words or word prefixes that are significantly more frequent in documents labelled toxic.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, log, pmod, xxhash64

from wicketworks.functions.expressions import aliased_columns
from wicketworks.llm.batches import (
    Batches,
    select_id_and_text,
    lengths_to_offsets,
    positions_within_runs,
    slice_batches,
)
from wicketworks.llm.deobfuscation import Deobfuscator, fit_character_model
from wicketworks.llm.minhash import near_duplicates
from wicketworks.llm.words import ALPHANUMERIC, TokenizedTexts
from wicketworks.operators.lookups import broadcast_if_small, allow_skew_join
from wicketworks.session import materialize_as_table, temporary_table

PREFIX_BYTES = (4, 5, 6, 7, 8)
# Feature selection thresholds: the minimum toxicity odds ratio and the minimum G-statistic (p = 0.0001).
LEAST_ODDS_RATIO = 4
LEAST_EVIDENCE = 15.1
# Length normalisation: cue counts are scaled by sqrt(PIVOT_WORDS / (PIVOT_WORDS + number of distinct words)).
PIVOT_WORDS = 20
# Longer texts are also scored in sliding windows of this many words, with 50% overlap.
WINDOW_WORDS = 256
# Term frequency saturation: a word's effective count stays below this value however often it repeats.
SATURATION = 3
L1_PENALTY, L2_PENALTY = 0.03, 0.005
GRADIENT_STEPS = 600
# Shingle size, in words, for near-duplicate detection.
COPY_SHINGLE_WORDS = 2
# Maximum number of examples plus non-zero feature values to collect and fit on the driver. More stay on the executors.
LOCAL_ENTRIES = 5_000_000
# Gradient terms are rounded to multiples of this, so that their sum is independent of row order.
_GRAIN = 2.0**-30


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted toxicity classifier. `cues` holds the sorted feature hashes, each with a non-negative weight.

    Non-toxic words dilute the cues in their own window, but can't lower the score of another window.
    """

    characters: Broadcast
    cues: np.ndarray
    weights: np.ndarray
    intercept: float


def fit_toxicity_model(
    documents: DataFrame, labels: DataFrame, max_examples: int | None = None
) -> ToxicityModel:
    """Fit the character model on all documents, and the classifier on those whose `doc_id` has a `label`.

    Every cue that passes feature selection is kept. Exact duplicates, near-duplicates and rows that share a doc_id
    are weighted as a single example. All labelled documents are used unless `max_examples` is set, in which case
    they are sampled by a hash of their id. With no examples, the model has no cues and scores nothing as toxic.
    """
    characters = fit_character_model(documents)
    labels = materialize_as_table(
        labels.groupBy("doc_id").agg(*aliased_columns(label="max(double(label))"))
    )
    if max_examples is not None:
        bucket = pmod(xxhash64("doc_id"), lit(max(labels.count(), 1)))
        labels = materialize_as_table(
            labels.filter(bucket < max_examples)
            .orderBy(bucket, "doc_id")
            .limit(max_examples)
        )
    examples = _build_training_examples(select_id_and_text(documents), labels)
    cues = _select_features(examples, characters)
    schema = "label double, share double, cues array<bigint>, amounts array<double>"
    with temporary_table(
        examples.mapInArrow(partial(_vectorise, characters, cues), schema)
    ) as vectors:
        return ToxicityModel(characters, cues, *_fit_weights(vectors, len(cues)))


def toxicity_scores(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and `score` per row, taking the maximum over the full deobfuscated text and its windows.

    Any passage of up to half a window fits entirely in one window. Null and empty texts score as texts without cues.
    """
    return select_id_and_text(documents).mapInArrow(
        partial(_score, model), "doc_id bigint, score double"
    )


def _build_training_examples(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the labelled rows with their `label` and `share`, a sample weight that sums to 1 per duplicate cluster."""
    labelled_df = texts.join(
        broadcast_if_small(labels.select("doc_id")), "doc_id", "left_semi"
    )
    clusters = near_duplicates(labelled_df, COPY_SHINGLE_WORDS).select(
        "doc_id", "component_id"
    )
    cluster_weights = clusters.groupBy("component_id").agg(
        *aliased_columns(share="1 / count(*)")
    )
    sample_weights = (
        clusters.distinct()
        .join(allow_skew_join(cluster_weights), "component_id")
        .select("doc_id", "share")
    )
    return texts.join(
        broadcast_if_small(materialize_as_table(sample_weights.join(labels, "doc_id"))),
        "doc_id",
    )


def _select_features(examples: DataFrame, characters: Broadcast) -> np.ndarray:
    partial_counts = examples.mapInArrow(
        partial(_count_features, characters),
        "feature bigint, toxic double, uses double",
    )
    with temporary_table(
        partial_counts.groupBy("feature").agg(
            *aliased_columns(toxic="sum(toxic)", uses="sum(uses)")
        )
    ) as counts:
        base_rate = counts.selectExpr(
            "(nvl(sum(toxic), 0) + 1) / (nvl(sum(uses), 0) + 2)"
        ).first()[0]
        toxic = col("toxic")
        clean = col("uses") - col("toxic")
        g_stat = 2 * sum(
            coalesce(observed * log(observed / (col("uses") * rate)), lit(0.0))
            for observed, rate in ((toxic, base_rate), (clean, 1 - base_rate))
        )
        selected_df = counts.filter(
            (toxic * (1 - base_rate) >= LEAST_ODDS_RATIO * clean * base_rate)
            & (g_stat >= LEAST_EVIDENCE)
        )
        return np.sort(selected_df.select("feature").toArrow()["feature"].to_numpy())


class _BagsOfWords:
    """Sparse bag-of-words matrix: distinct word `word[i]` occurs in bag `row[i]` and has hashes `features[word[i]]`.

    There is one bag per text, followed by one per window if `windowed`. `owner[b]` is the source text of bag `b`.
    A word's features are the word itself and its prefixes; 0 marks a prefix longer than the word.
    """

    def __init__(self, texts: pa.Array, windowed: bool = False):
        words = TokenizedTexts(texts, ALPHANUMERIC)
        encoded = pa.array(words.hashes()).dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        vocab_size = len(encoded.dictionary)
        self.owner = np.arange(len(texts))
        pairs = np.repeat(self.owner, words.counts) << 32 | word_ids
        if windowed:
            text_indices, word_positions = _build_windows(words)
            pairs = np.append(
                pairs,
                (len(texts) + np.arange(len(text_indices)))[:, None] << 32
                | word_ids[word_positions],
            )
            self.owner = np.append(self.owner, text_indices)
        pairs, term_counts = np.unique(pairs, return_counts=True)
        self.emphasis = SATURATION * term_counts / (term_counts + SATURATION - 1)
        self.row = pairs >> 32
        self.word = pairs & 0xFFFFFFFF

        occurrence_idx = np.zeros(vocab_size, np.int64)
        occurrence_idx[word_ids] = np.arange(len(word_ids))
        starts = words.starts[occurrence_idx]
        lengths = (words.ends - words.starts)[occurrence_idx]
        prefixes = [
            ~words.hash_spans(starts, np.full(vocab_size, length)) * (lengths >= length)
            for length in PREFIX_BYTES
        ]
        self.features = np.column_stack(
            [encoded.dictionary.to_numpy(), *prefixes]
        ).view(np.int64)

    def amounts(self, cues: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse feature matrix in COO format, sorted by row: bag index, cue index and normalised count."""
        cue_indices = np.searchsorted(cues, self.features)
        is_cue = (np.append(cues, 0)[cue_indices] == self.features) & (
            self.features != 0
        )
        matches = np.flatnonzero(is_cue.any(axis=1)[self.word])
        match_idx, feature_idx = np.nonzero(is_cue[self.word[matches]])
        pairs = (
            self.row[matches[match_idx]] << 32
            | cue_indices[self.word[matches[match_idx]], feature_idx]
        )
        pairs, pair_idx = np.unique(pairs, return_inverse=True)
        counts = np.bincount(pair_idx, self.emphasis[matches[match_idx]])
        scales = np.sqrt(
            PIVOT_WORDS
            / (PIVOT_WORDS + np.bincount(self.row, minlength=len(self.owner)))
        )
        return pairs >> 32, pairs & 0xFFFFFFFF, counts * scales[pairs >> 32]


def _build_windows(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return each sliding window's text index and word positions. The last window is aligned to the end of its text."""
    stride = WINDOW_WORDS // 2
    last_start = words.counts - WINDOW_WORDS
    counts = np.where(last_start > 0, (last_start + stride - 1) // stride + 1, 0)
    text_indices = np.repeat(np.arange(len(counts)), counts)
    starts = words.offsets[text_indices] + np.minimum(
        positions_within_runs(counts) * stride, last_start[text_indices]
    )
    return text_indices, starts[:, None] + np.arange(WINDOW_WORDS)


def _count_features(characters: Broadcast, batches: Batches) -> Batches:
    deobfuscator = Deobfuscator(characters.value)
    for batch in slice_batches(batches):
        bags = _BagsOfWords(deobfuscator.restore(batch["text"]))
        word_idx, feature_idx = np.nonzero(bags.features)
        sample_weights = batch["share"].to_numpy()[bags.row]
        toxic = np.bincount(
            bags.word, sample_weights * batch["label"].to_numpy()[bags.row]
        ).astype(np.float64)
        totals = np.bincount(bags.word, sample_weights).astype(np.float64)
        yield pa.record_batch(
            {
                "feature": bags.features[word_idx, feature_idx],
                "toxic": toxic[word_idx],
                "uses": totals[word_idx],
            }
        )


def _vectorise(characters: Broadcast, cues: np.ndarray, batches: Batches) -> Batches:
    deobfuscator = Deobfuscator(characters.value)
    for batch in slice_batches(batches):
        rows, cue_indices, values = _BagsOfWords(
            deobfuscator.restore(batch["text"])
        ).amounts(cues)
        offsets = lengths_to_offsets(np.bincount(rows, minlength=len(batch)))
        vectors = batch.select(["label", "share"]).append_column(
            "cues", pa.ListArray.from_arrays(offsets, cue_indices)
        )
        yield vectors.append_column(
            "amounts", pa.ListArray.from_arrays(offsets, values)
        )


def _fit_weights(vectors: DataFrame, size: int) -> tuple[np.ndarray, float]:
    """Fit elastic-net logistic regression with non-negative weights, using adaptive projected gradient descent.

    A non-toxic pseudo-example with no cues keeps the intercept finite and negative when there are no other examples.
    """
    sum_exprs = (
        f"nvl(sum({term}), 0)"
        for term in ("share * label", "share * (1 - label)", "size(cues) + 1")
    )
    toxic, clean, num_entries = vectors.selectExpr(*sum_exprs).first()
    if num_entries <= LOCAL_ENTRIES:
        compute_gradient = _make_local_gradient_fn(vectors.toArrow())
    else:
        compute_gradient = partial(_compute_distributed_gradient, vectors)
    parameters = np.zeros(size + 1)
    squared_gradients = np.full(size + 1, 1e-9)
    parameters[-1] = np.log(
        (_round_to_precision(toxic) + 0.5) / (_round_to_precision(clean) + 1.5)
    )
    weights = parameters[:-1]
    for _ in range(GRADIENT_STEPS):
        gradient = compute_gradient(parameters) + np.append(
            L1_PENALTY + L2_PENALTY * weights, _sigmoid(parameters[-1])
        )
        squared_gradients = 0.98 * squared_gradients + gradient**2
        parameters -= 0.5 * gradient / np.sqrt(squared_gradients)
        np.maximum(weights, 0, out=weights)
    return weights, float(parameters[-1])


def _make_local_gradient_fn(vectors: pa.Table) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function mapping the parameters (weights, then intercept) to the loss gradient on these examples."""
    labels = vectors["label"].to_numpy()
    sample_weights = vectors["share"].to_numpy()
    cue_lists = vectors["cues"].combine_chunks()
    rows = cue_lists.value_parent_indices().to_numpy()
    cue_indices = cue_lists.flatten().to_numpy()
    values = vectors["amounts"].combine_chunks().flatten().to_numpy()

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        logits = parameters[-1] + np.bincount(
            rows, values * parameters[cue_indices], len(labels)
        )
        errors = sample_weights * (_sigmoid(logits) - labels)
        gradient = np.bincount(
            cue_indices, _round_to_precision(values * errors[rows]), len(parameters) - 1
        )
        return np.append(gradient, _round_to_precision(errors).sum())

    return compute_gradient


def _compute_distributed_gradient(
    vectors: DataFrame, parameters: np.ndarray
) -> np.ndarray:
    """Compute the loss gradient on the executors, collecting only one value per parameter to the driver."""
    broadcast_parameters = vectors.sparkSession.sparkContext.broadcast(parameters)
    partial_gradients = vectors.mapInArrow(
        partial(_sum_gradients, broadcast_parameters), "place bigint, slope double"
    )
    totals = (
        partial_gradients.groupBy("place")
        .agg(*aliased_columns(slope="sum(slope)"))
        .toArrow()
    )
    broadcast_parameters.destroy()
    return np.bincount(
        totals["place"].to_numpy(), totals["slope"].to_numpy(), len(parameters)
    )


def _sum_gradients(parameters: Broadcast, batches: Batches) -> Batches:
    gradient = np.zeros(len(parameters.value))
    for batch in batches:
        gradient += _make_local_gradient_fn(pa.table(batch))(parameters.value)
    nonzero_indices = np.flatnonzero(gradient)
    yield pa.record_batch(
        {"place": nonzero_indices, "slope": gradient[nonzero_indices]}
    )


def _round_to_precision(values: np.ndarray | float) -> np.ndarray:
    return np.rint(values / _GRAIN) * _GRAIN


def _score(model: ToxicityModel, batches: Batches) -> Batches:
    deobfuscator = Deobfuscator(model.characters.value)
    for batch in slice_batches(batches):
        bags = _BagsOfWords(deobfuscator.restore(batch["text"]), windowed=True)
        rows, cue_indices, values = bags.amounts(model.cues)
        max_logits = np.zeros(len(batch))
        np.maximum.at(
            max_logits,
            bags.owner,
            np.bincount(rows, values * model.weights[cue_indices], len(bags.owner)),
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "score": _sigmoid(model.intercept + max_logits)}
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
