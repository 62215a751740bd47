"""Vectorized word tokenization and shingle hashing for batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from wicketworks.llm.batches import as_list, byte_view, positions_within_runs

_SPACE = ord(" ")
# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 finaliser.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB


def _build_translation_table(separators: bytes) -> bytes:
    """Build a `bytes.translate` table that lowercases ASCII letters and maps each separator to a space."""
    return bytes.maketrans(separators, b" " * len(separators)).lower()


# NON_BLANK splits on ASCII whitespace; ALPHANUMERIC splits on any non-alphanumeric ASCII character.
NON_BLANK = _build_translation_table(b" \t\n\v\f\r")
ALPHANUMERIC = _build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


class TokenizedTexts:
    """A batch of tokenized texts. Word `i` is `text[starts[i]:ends[i]]`, and text `t` starts at word `offsets[t]`."""

    def __init__(self, texts: pa.Array, translation_table: bytes):
        self.text = b" ".join(
            [b"", *as_list(texts.cast(pa.large_binary())), b" " * 8]
        ).translate(translation_table)
        is_word_byte = np.frombuffer(self.text, np.uint8) != _SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self.starts = boundaries[0::2] + 1
        self.ends = boundaries[1::2] + 1
        self.offsets = np.searchsorted(
            self.starts, byte_view(texts)[1] + np.arange(len(texts) + 1)
        )
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self.hash_spans(self.starts, self.ends - self.starts)

    def hash_spans(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each non-empty span, reading the text in 8-byte chunks."""
        hashes = mix64(self._load(starts, lengths)) + lengths.view(
            np.uint64
        ) * np.uint64(_GOLDEN)
        long_spans = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_spans] - 1) // 8
        span_indices = np.repeat(long_spans, extra_chunks)
        byte_offsets = 8 * (positions_within_runs(extra_chunks) + 1)
        chunks = self._load(
            starts[span_indices] + byte_offsets, lengths[span_indices] - byte_offsets
        )
        np.add.at(
            hashes,
            span_indices,
            mix64(chunks + byte_offsets.view(np.uint64) * np.uint64(_GOLDEN)),
        )
        return mix64(hashes)

    def passages(self, start_indices: np.ndarray, stop_indices: np.ndarray) -> pa.Array:
        """Return the text of each word range [start, stop), with words separated by one or more spaces."""
        bounds = zip(
            self.starts[start_indices].tolist(), self.ends[stop_indices - 1].tolist()
        )
        return pa.array([self.text[start:end] for start, end in bounds], pa.string())

    def _load(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        sliding_windows = np.ndarray(len(self.text) - 7, "<u8", self.text, strides=(1,))
        return sliding_windows[starts] << (64 - 8 * np.minimum(lengths, 8)).view(
            np.uint64
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(_FIRST_MIX)
    values = (values ^ (values >> 27)) * np.uint64(_SECOND_MIX)
    return values ^ (values >> 31)


def count_remaining_words(word_counts: np.ndarray) -> np.ndarray:
    """Given per-text word counts, return the number of words from each word (inclusive) to the end of its text."""
    return np.repeat(np.cumsum(word_counts), word_counts) - np.arange(word_counts.sum())


def shingle_hashes(
    hashes: np.ndarray, remaining_words: np.ndarray, size: int
) -> np.ndarray:
    """Hash the `size`-word shingle starting at each word, truncated to `remaining_words` at the end of a text."""
    shingles = hashes.copy()
    for step in range(1, size):
        shingles[:-step] += (
            hashes[step:]
            * np.uint64(pow(_GOLDEN, step, 1 << 64))
            * (remaining_words[:-step] > step)
        )
    return mix64(shingles)
