"""Text tokenization using a vocabulary file from the `tokenizers` library."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import partial
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from wicketworks.llm.batches import (
    Batches,
    as_list,
    binary_array,
    byte_view,
    select_id_and_text,
    slice_batches,
)

# Token ids are packed into one binary per document, so Spark can slice, checksum and store them without per-id work.
ID_TYPE = np.dtype("<u4")

CACHED_FRAGMENTS = 800_000
LONGEST_CACHED_FRAGMENT = 48
_SLICE_BYTES = 3 << 20
_FRAGMENTS_PER_CALL = 100
_LATIN_LETTERS = "".join(
    letter
    for letter in map(chr, [*range(0x80), *range(0xC0, 0x100)])
    if letter.isalpha()
)
_PLAIN_WORD = re.compile(f" [{_LATIN_LETTERS}]+")
# Covers every kind of split point, next to characters that tokenizers tend to merge with their neighbours.
_PROBE = (
    "It's one, two.\nThree  four.\n\n\tFive,six... 7.5 (é) É. camelCase!\n x,\n'll e.g. \" z ,.end\n"
    f'a!b"c#d$e%f&g(h)i*j+k-l/m:n;o {_LATIN_LETTERS}'
)


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize(documents: DataFrame, vocabulary_path: str, end_id: int) -> DataFrame:
    """Return `doc_id` and `ids` per row: the full text's token ids followed by `end_id`, as little-endian uint32.

    No other special tokens are added. Null or empty text yields only `end_id`. The file at `vocabulary_path` is
    read only on the driver.
    """
    shared = documents.sparkSession.sparkContext.broadcast(
        {"definition": Path(vocabulary_path).read_text("utf-8")}
    )
    return select_id_and_text(documents).mapInArrow(
        partial(_encode, shared, end_id), "doc_id bigint, ids binary"
    )


def _encode(shared: Broadcast, end_id: int, batches: Batches) -> Batches:
    # Workers reuse broadcast values across tasks, so storing the encoder there preserves its cache.
    if "encoder" not in shared.value:
        shared.value["encoder"] = Encoder(shared.value["definition"])
    for batch in slice_batches(batches, size=_SLICE_BYTES):
        ids, offsets = shared.value["encoder"].encode(batch["text"])
        terminated_ids = binary_array(
            np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": terminated_ids})


class Encoder:
    """Caching tokenizer wrapper that produces the same token ids but only tokenizes uncached text fragments.

    Texts are split where a word-splitting tokenizer would split them anyway: at the start of a whitespace run, and
    between a letter and punctuation. A plain word is a single pre-token, so it is passed directly to the tokenizer's
    model. If this changes the token ids of a probe text, splitting is disabled and texts are tokenized whole.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.spelling = {ord(letter): self._spelt(letter) for letter in _LATIN_LETTERS}
        self.spelling[ord(" ")] = self._spelt(" a").removesuffix(self._spelt("a"))
        self.cache: dict[bytes, bytes] = {}
        self.may_cut = True
        probe = " ".join(
            [_PROBE, *map(str, self.tokenizer.get_added_tokens_decoder().values())]
        )
        expected_ids = self.tokenizer.encode(probe, add_special_tokens=False).ids
        self.may_cut = self.encode(pa.array([probe]))[0].tolist() == expected_ids
        self.cache.clear()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, offsets = byte_view(texts)
        is_split = np.zeros(len(data) + 1, bool)
        if self.may_cut:
            is_split[2:-1] = _is_safe_split(data[:-2], data[1:-1], data[2:])
        is_split[offsets] = True
        split_points = np.flatnonzero(is_split)
        fragments = binary_array(data, split_points).dictionary_encode()
        encoded = pa.array(
            self._look_up(as_list(fragments.dictionary)), pa.large_binary()
        )
        ids, byte_offsets = byte_view(encoded.take(fragments.indices))
        return (
            ids.view(ID_TYPE),
            byte_offsets[np.searchsorted(split_points, offsets)] // ID_TYPE.itemsize,
        )

    def _look_up(self, fragments: list[bytes]) -> list[bytes]:
        encoded = list(map(self.cache.get, fragments))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        for i, ids in self._ask({i: fragments[i].decode() for i in cache_misses}):
            encoded[i] = ids
            if len(fragments[i]) <= LONGEST_CACHED_FRAGMENT:
                self.cache[fragments[i]] = ids
        # Evict the newest entries first, since frequent fragments tend to be cached early.
        if len(self.cache) > CACHED_FRAGMENTS:
            for _ in range(len(self.cache) - CACHED_FRAGMENTS * 3 // 4):
                self.cache.popitem()
        return encoded

    def _ask(self, texts: dict[int, str]) -> Iterator[tuple[int, bytes]]:
        fallback_indices = []
        tokenize_word = self.tokenizer.model.tokenize
        for i, text in texts.items():
            if self.may_cut and _PLAIN_WORD.fullmatch(text):
                ids = [
                    token.id for token in tokenize_word(text.translate(self.spelling))
                ]
                yield i, struct.pack(f"<{len(ids)}I", *ids)
            else:
                fallback_indices.append(i)
        for chunk in batched(fallback_indices, _FRAGMENTS_PER_CALL):
            encoding = self.tokenizer.encode(
                [texts[i] for i in chunk],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            packed = np.array(encoding.ids, ID_TYPE).tobytes()
            byte_offsets = (
                np.searchsorted(encoding.word_ids, np.arange(len(chunk) + 1))
                * ID_TYPE.itemsize
            )
            yield from zip(
                chunk,
                (packed[start:end] for start, end in pairwise(byte_offsets.tolist())),
            )

    def _spelt(self, text: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer, returning the text as its model receives it."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(text))
            if pre_tokenizer
            else text
        )


def _is_safe_split(
    second_last: np.ndarray, last: np.ndarray, following: np.ndarray
) -> np.ndarray:
    """Check whether text can be split between bytes `last` and `following`. U+00C0 to U+07FF contain no whitespace."""
    after_visible = ((last > 0x20) & (last < 0x7F)) | (
        (second_last >= 0xC3) & (second_last <= 0xDF)
    )
    after_letter = ((last | 0x20) >= ord("a")) & ((last | 0x20) <= ord("z"))
    after_letter |= (second_last == 0xC3) & ((last | 0x20) != "÷".encode()[1])
    before_whitespace = (following == ord(" ")) | (following == ord("\n"))
    before_punctuation = (
        (following >= ord("!")) & (following <= ord("/")) & (following != ord("'"))
    )
    before_punctuation |= (following == ord(":")) | (following == ord(";"))
    return (after_visible & before_whitespace) | (after_letter & before_punctuation)
