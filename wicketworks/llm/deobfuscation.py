"""Deobfuscation of leetspeak, spaced-out letters and repeated characters with a noisy-channel model.

Each candidate word becomes a lattice in which a character may be kept, replaced by a letter or deleted. The
Viterbi algorithm finds the most likely decoding under the channel model and a character model of the corpus.
"""

from __future__ import annotations

import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wicketworks.llm.batches import (
    Batches,
    as_list,
    map_texts,
    lengths_to_offsets,
    slice_batches,
    sanitise_text,
)

# The letters that digits and symbols commonly stand for.
LEET = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
}
# Leet symbols that are treated as punctuation at the end of a word.
TRAILING_PUNCTUATION = "!|+"
# Characters used to space out the letters of a word.
SEPARATORS = " .-_*"

# Channel model costs, as negative natural logarithms.
SUBSTITUTION_COST = 2.0
LITERAL_COST = 3.0
SEPARATOR_COST = 0.3
DOUBLING_COST = 9.0
ELONGATION_COST = 0.3
# A doubled letter is flagged if its cost under the character model exceeds this threshold.
UNUSUAL_COST = 6.0
# Probability mass reserved for uniform smoothing, so that a word isn't changed just for being out of vocabulary.
FOREIGN_SHARE = 0.01

# The model uses 32 character classes: word boundary, a to z, any digit, and four for all other letters.
ORDER = 4
_BITS, _CLASSES = 5, 32
_BOUNDARY, _DIGIT, _OTHER_LETTERS = 0, 27, 28
# Code points beyond the alphabetic scripts are treated as word boundaries.
_MAX_CODE_POINT = 0x2000


def _classify_character(character: str) -> int:
    if character in string.ascii_letters:
        return ord(character.lower()) - ord("a") + 1
    if character.isalpha() and ord(character) < _MAX_CODE_POINT:
        return _OTHER_LETTERS + ord(character.lower()[0]) % (_CLASSES - _OTHER_LETTERS)
    return _DIGIT if character in string.digits else _BOUNDARY


_CLASS_BY_CODE_POINT = np.array(
    [_classify_character(chr(code)) for code in range(_MAX_CODE_POINT + 1)], np.uint8
)


def fit_character_model(documents: DataFrame) -> Broadcast:
    """Fit a model on `text` and broadcast the cost of each character class given the previous three in its word.

    The cost table has a fixed size of 4 MiB. Shorter contexts are blended in by Witten-Bell interpolation.
    """
    partial_counts = documents.select(sanitise_text("text").alias("text")).mapInArrow(
        _count_ngrams, "gram bigint, count bigint"
    )
    totals = partial_counts.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(_CLASSES**ORDER)
    counts[totals["gram"].to_numpy()] = totals["count"].to_numpy()
    probabilities = np.full(_CLASSES, 1 / _CLASSES)
    for order in range(1, ORDER + 1):
        ngram_counts = counts.reshape(-1, *[_CLASSES] * order).sum(axis=0)
        n_continuations = np.maximum((ngram_counts > 0).sum(axis=-1, keepdims=True), 1)
        probabilities = (ngram_counts + n_continuations * probabilities) / (
            ngram_counts.sum(axis=-1, keepdims=True) + n_continuations
        )
    probabilities = (1 - FOREIGN_SHARE) * probabilities + FOREIGN_SHARE / _CLASSES
    return documents.sparkSession.sparkContext.broadcast(
        -np.log(probabilities).astype(np.float32).ravel()
    )


def deobfuscate(text: Column | str, character_model: Broadcast) -> Column:
    """Return the most likely original text. Unflagged words are unchanged, and null becomes an empty string."""
    return map_texts(
        text, lambda texts: Deobfuscator(character_model.value).restore(texts), "string"
    )


def _count_ngrams(batches: Batches) -> Batches:
    counts = np.zeros(_CLASSES**ORDER, np.int64)
    for batch in slice_batches(batches):
        counts += np.bincount(
            _encode_ngrams(
                _CLASS_BY_CODE_POINT.take(_to_code_points(as_list(batch["text"])))
            ),
            minlength=len(counts),
        )
    # Skip n-gram 0: consecutive boundaries contain no word to train on.
    ngrams = np.flatnonzero(counts[1:]) + 1
    yield pa.record_batch({"gram": ngrams, "count": counts[ngrams]})


def _to_code_points(texts: list[str]) -> np.ndarray:
    """Return the code points of all texts, capped at `_MAX_CODE_POINT`, with a newline after each text."""
    return np.minimum(
        np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), "<i4"),
        _MAX_CODE_POINT,
        dtype=np.intp,
    )


def _encode_ngrams(classes: np.ndarray) -> np.ndarray:
    """Bit-pack each character's class and its preceding context within the word into one integer."""
    ngrams = classes.astype(np.int32)
    previous_classes = np.roll(classes, 1)
    continues_word = previous_classes != _BOUNDARY
    for lag in range(1, ORDER):
        ngrams |= previous_classes.astype(np.int32) << (_BITS * lag)
        previous_classes = np.roll(previous_classes, 1) * continues_word
    return ngrams


def _is_any(code_points: np.ndarray, characters: str) -> np.ndarray:
    lookup = np.zeros(_MAX_CODE_POINT + 1, bool)
    lookup[list(map(ord, characters))] = True
    return lookup.take(code_points)


class Deobfuscator:
    """Decodes obfuscated texts using the cost table from `fit_character_model`."""

    def __init__(self, costs: np.ndarray):
        self.costs = costs
        self.decode = lru_cache(maxsize=1 << 16)(self._viterbi)

    def restore(self, texts: pa.Array) -> pa.Array:
        raw_texts = as_list(texts)
        offsets = lengths_to_offsets([len(text) + 1 for text in raw_texts])
        starts, ends = self._suspects(_to_code_points(raw_texts))
        rows = np.searchsorted(offsets, starts, side="right") - 1
        parts = [[] for _ in raw_texts]
        cursors = [0] * len(raw_texts)
        for row, start, end in zip(
            rows.tolist(),
            (starts - offsets[rows]).tolist(),
            (ends - offsets[rows]).tolist(),
        ):
            decode = self.decode if end - start < 100 else self._viterbi
            parts[row] += [
                raw_texts[row][cursors[row] : start],
                decode(raw_texts[row][start:end]),
            ]
            cursors[row] = end
        return pa.array(
            [
                "".join(row_parts) + text[cursor:]
                for row_parts, text, cursor in zip(parts, raw_texts, cursors)
            ],
            pa.string(),
        )

    def _suspects(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of words with leetspeak, unusual repetition or spaced-out letters."""
        classes = _CLASS_BY_CODE_POINT.take(code_points)
        is_letter = (classes != _BOUNDARY) & (classes != _DIGIT)
        is_leet = _is_any(code_points, "".join(LEET))
        in_word = is_letter | is_leet
        is_isolated = in_word & ~np.roll(in_word, 1) & ~np.roll(in_word, -1)
        # The last letter of a spaced-out word may be followed by punctuation that is also a leet symbol.
        is_punctuation = _is_any(code_points, TRAILING_PUNCTUATION)
        is_isolated |= (
            is_letter
            & ~np.roll(in_word, 1)
            & np.roll(is_punctuation, -1)
            & ~np.roll(is_letter, -2)
        )
        is_separator = (
            _is_any(code_points, SEPARATORS)
            & np.roll(is_isolated, 1)
            & np.roll(is_isolated, -1)
        )
        is_separator &= np.roll(is_separator, 2) | np.roll(is_separator, -2)

        is_flagged = (is_leet | is_separator) & (
            np.roll(is_letter, -1) | (np.roll(is_letter, 1) & ~is_punctuation)
        )
        is_repeat = (
            is_letter
            & (classes == np.roll(classes, 1))
            & ((classes < _DIGIT) | (code_points == np.roll(code_points, 1)))
        )
        is_flagged |= is_repeat & np.roll(is_repeat, 1)
        is_flagged[is_repeat] |= (
            self.costs[_encode_ngrams(classes)[is_repeat]] > UNUSUAL_COST
        )

        boundaries = np.flatnonzero(np.diff(in_word | is_separator, prepend=False))
        start_indices = np.unique(
            np.searchsorted(boundaries, np.flatnonzero(is_flagged), side="right") - 1
        )
        return boundaries[start_indices], boundaries[start_indices + 1]

    def _viterbi(self, word: str) -> str:
        """Decode a word. Each state (the last three classes) keeps its best path as a (path, output) linked list."""
        costs = memoryview(self.costs)
        n_contexts = _CLASSES ** (ORDER - 1)
        paths: dict[int, tuple[float, tuple | None]] = {_BOUNDARY: (0.0, None)}
        for position in range(len(word) + 1):
            next_paths: dict[int, tuple[float, tuple | None]] = {}
            for output, char_class, channel_cost in _lattice_edges(word, position):
                for state, (cost, path) in paths.items():
                    if char_class is None:
                        if state % _CLASSES in (_BOUNDARY, _DIGIT):
                            continue
                    elif ngram := state << _BITS | char_class:
                        cost = cost + costs[ngram]
                        state = char_class and ngram % n_contexts
                    if (
                        state not in next_paths
                        or cost + channel_cost < next_paths[state][0]
                    ):
                        next_paths[state] = (cost + channel_cost, (path, output))
            paths = next_paths
        outputs, path = [], paths[_BOUNDARY][1]
        while path:
            path, output = path
            outputs.append(output)
        return "".join(reversed(outputs))


def _lattice_edges(word: str, position: int) -> list[tuple[str, int | None, float]]:
    """Return the (output, class, cost) edges at `position`. Deletions have no class and may only follow a letter."""
    if position == len(word):
        return [("", _BOUNDARY, 0.0)]
    character = word[position]
    if character in SEPARATORS:
        return [(character, _BOUNDARY, 0.0), ("", None, SEPARATOR_COST)]
    is_repeat = position > 0 and word[position - 1].lower() == character.lower()
    literal_cost = (
        0.0 if character not in LEET else ELONGATION_COST if is_repeat else LITERAL_COST
    )
    edges = [(character, _classify_character(character), literal_cost)]
    edges += [
        (letter, _classify_character(letter), SUBSTITUTION_COST)
        for letter in LEET.get(character, "")
    ]
    if is_repeat:
        is_elongated = (
            character.lower() * 3 in word[max(position - 2, 0) : position + 2].lower()
        )
        edges.append(("", None, ELONGATION_COST if is_elongated else DOUBLING_COST))
    return edges
