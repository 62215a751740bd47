"""Stupid-backoff language-model scores (Brants et al., 2007) as an aggregation, a join and a sum.

    documents -> blocks -> n-grams by bucket -> count table -> joined to the n-grams -> summed per document

A corpus has several n-grams per word, and a Spark row for each would be many times the size of the text. The
data is therefore stored in columnar form: one row holds, as compressed arrays, the distinct n-grams of one block
of documents in one hash bucket. A frequent n-gram has only one entry per block, so it doesn't become a hot key.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from wicketworks.llm.batches import (
    Batches,
    as_list,
    select_id_and_text,
    matrix_to_list_array,
    positions_within_runs,
    slice_batches,
)
from wicketworks.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    shingle_hashes,
    count_remaining_words,
)
from wicketworks.session import materialize_as_table

BACKOFF = 0.4
BLOCK_BYTES = 6 << 20
# An n-gram is identified by its bucket plus this many additional bits of a 64-bit hash.
FINGERPRINT_BITS = 48

_TEXT_COMPRESSION_LEVEL = 7
_BLOCKS = "doc_ids array<bigint>, n_words bigint, lengths binary, words binary"
_NGRAMS = "bucket int, source bigint, keys binary, counts binary"
_FOUND = "asker bigint, part int, found binary"
_SCORES = "doc_id bigint, n_words bigint, log10_score double, matched array<bigint>"


@dataclass(frozen=True)
class _NgramKeyScheme:
    order: int
    bucket_bits: int

    @property
    def key_bits(self) -> int:
        return min(64, self.bucket_bits + FINGERPRINT_BITS)

    def by_bucket(self, rows: DataFrame) -> DataFrame:
        """Repartition to one partition per bucket, so that no task processes multiple buckets."""
        return rows.repartitionById(1 << self.bucket_bits, "bucket")


def backoff_scores(
    documents: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    ngrams_per_bucket: int = 4_000_000,
) -> DataFrame:
    """Score each row against `corpus`, returning `doc_id`, `n_words`, `log10_score`, `matched` and `perplexity`.

    Without a corpus, scoring is leave-one-out over `documents`, since a row's own counts would match every word.
    Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. A word's score is the count
    of its longest known n-gram divided by the count of that n-gram's context, times 0.4 per backoff step. An
    out-of-vocabulary word scores as a word seen once, times another 0.4. `matched[n]` counts the words whose
    longest known n-gram has n words. A text that is null or has no words gets a score of 0 and a null perplexity.

    Buckets are sized for about `ngrams_per_bucket` n-grams, so task memory doesn't grow with the corpus.
    """
    is_self_scored = corpus is None
    blocks = _build_blocks(documents)
    corpus_blocks = blocks if is_self_scored else _build_blocks(corpus)
    doc_words, corpus_words = (
        df.selectExpr("coalesce(sum(n_words), 0)").first()[0]
        for df in (blocks, corpus_blocks)
    )
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    keying = _NgramKeyScheme(
        order,
        max(
            max(doc_words, corpus_words) * order // ngrams_per_bucket, parallelism
        ).bit_length(),
    )

    ngrams = _shuffle_ngrams(blocks, keying)
    # With leave-one-out scoring, an n-gram that occurs only once can never match, so it is pruned.
    count_table = (
        _build_count_table(ngrams, 2)
        if is_self_scored
        else _build_count_table(_shuffle_ngrams(corpus_blocks, keying), 1)
    )
    queries = ngrams.toDF("wanted_bucket", "asker", "wanted", "own_counts").groupBy(
        "wanted_bucket"
    )
    joined_counts = queries.cogroup(
        keying.by_bucket(count_table).groupBy("bucket")
    ).applyInArrow(_join_counts, _FOUND)

    def score_documents(block: pa.Table, counts: pa.Table) -> pa.Table:
        return _score_block(block, counts, keying, corpus_words, is_self_scored)

    scores = (
        blocks.groupBy("block")
        .cogroup(joined_counts.groupBy("asker"))
        .applyInArrow(score_documents, _SCORES)
    )
    return scores.withColumn(
        "perplexity", expr("pow(10, try_divide(-log10_score, n_words))")
    )


def _build_blocks(documents: DataFrame) -> DataFrame:
    """Tokenize and compress documents into rows of a few megabytes, materialized to keep block ids stable."""
    blocks = select_id_and_text(documents).mapInArrow(_compress_words, _BLOCKS)
    return materialize_as_table(
        blocks.withColumn("block", monotonically_increasing_id())
    )


def _shuffle_ngrams(blocks: DataFrame, keying: _NgramKeyScheme) -> DataFrame:
    """Extract n-grams and shuffle them by bucket. The count table and the join reuse this shuffle."""
    return keying.by_bucket(
        blocks.mapInArrow(partial(_explode_ngrams, keying), _NGRAMS)
    )


def _build_count_table(ngrams: DataFrame, least: int) -> DataFrame:
    """Return, per `bucket`, the sorted `keys` and the `counts` of n-grams that occur at least `least` times."""

    def sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = np.zeros(0, np.uint64)
        counts = np.zeros(0, np.uint64)
        for batch in batches:
            keys = np.concatenate(
                [keys, *map(_delta_decode_keys, as_list(batch["keys"]))]
            )
            counts = np.concatenate(
                [counts, *map(_decompress_uint64, as_list(batch["counts"]))]
            )
            sort_order = np.argsort(keys)
            run_starts = _run_starts(keys[sort_order])
            keys = keys[sort_order[run_starts]]
            counts = np.add.reduceat(counts[sort_order], run_starts)
            bucket = batch["bucket"][:1]
        is_frequent = counts >= least
        yield pa.record_batch(
            {
                "bucket": bucket,
                "keys": [_delta_encode_keys(keys[is_frequent])],
                "counts": [_compress_uint64(counts[is_frequent])],
            }
        )

    return ngrams.groupBy("bucket").applyInArrow(
        sum_counts, "bucket int, keys binary, counts binary"
    )


def _compress_words(batches: Batches) -> Batches:
    for batch in slice_batches(batches, size=BLOCK_BYTES):
        words = TokenizedTexts(batch["text"], ALPHANUMERIC)
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                "n_words": [len(words.starts)],
                "lengths": [_compress_uint64(words.counts)],
                "words": [
                    zstandard.compress(
                        b" ".join(words.text.split()), _TEXT_COMPRESSION_LEVEL
                    )
                ],
            }
        )


def _iter_ngrams(
    block: pa.Table | pa.RecordBatch, keying: _NgramKeyScheme
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the last-word positions and keys of a block's n-grams, for each n from 1 to the model order."""
    hashes = TokenizedTexts(
        pa.array([zstandard.decompress(block["words"][0].as_py())]), ALPHANUMERIC
    ).hashes()
    remaining_words = count_remaining_words(
        _decompress_uint64(block["lengths"][0].as_py()).view(np.int64)
    )
    for size in range(1, keying.order + 1):
        starts = np.flatnonzero(remaining_words >= size)
        yield starts + size - 1, shingle_hashes(hashes, remaining_words, size)[
            starts
        ] >> (64 - keying.key_bits)


def _explode_ngrams(keying: _NgramKeyScheme, batches: Batches) -> Batches:
    for block in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        keys, counts = np.unique(
            np.concatenate([keys for _, keys in _iter_ngrams(block, keying)]),
            return_counts=True,
        )
        if len(keys):
            buckets = (keys >> (keying.key_bits - keying.bucket_bits)).astype(np.int32)
            bucket_starts = _run_starts(buckets)
            yield pa.record_batch(
                {
                    "bucket": buckets[bucket_starts],
                    "source": pa.repeat(block["block"][0], len(bucket_starts)),
                    "keys": list(
                        map(_delta_encode_keys, np.split(keys, bucket_starts[1:]))
                    ),
                    "counts": list(
                        map(_compress_uint64, np.split(counts, bucket_starts[1:]))
                    ),
                }
            )


def _join_counts(wanted: pa.Table, table: pa.Table) -> pa.Table:
    """Left merge join one bucket to its counts. Results preserve key order, so the keys needn't be shuffled back."""
    # Append a sentinel for lookups past the largest key.
    keys = np.concatenate(
        [*map(_delta_decode_keys, table["keys"].to_pylist()), np.zeros(1, np.uint64)]
    )
    counts = np.concatenate(
        [*map(_decompress_uint64, table["counts"].to_pylist()), np.zeros(1, np.uint64)]
    )
    joined_counts = []
    for encoded_keys in wanted["wanted"]:
        query_keys = _delta_decode_keys(encoded_keys.as_py())
        indices = np.searchsorted(keys[:-1], query_keys)
        joined_counts.append(
            _compress_uint64(counts[indices] * (keys[indices] == query_keys))
        )
    return pa.table(
        {
            "asker": wanted["asker"],
            "part": wanted["wanted_bucket"],
            "found": pa.array(joined_counts, pa.binary()),
        }
    )


def _score_block(
    block: pa.Table,
    found: pa.Table,
    keying: _NgramKeyScheme,
    corpus_words: int,
    leave_one_out: bool,
) -> pa.Table:
    lengths = _decompress_uint64(block["lengths"][0].as_py()).view(np.int64)
    doc_indices = np.repeat(np.arange(len(lengths)), lengths)
    # Row n holds the count of the n-gram ending at each word. Row 0 holds the corpus size.
    counts = np.zeros((keying.order + 1, len(doc_indices)))
    counts[0] = np.maximum(corpus_words - leave_one_out * lengths[doc_indices], 1)
    corpus_counts = np.concatenate(
        [
            np.zeros(0, np.uint64),
            *map(_decompress_uint64, found.sort_by("part")["found"].to_pylist()),
        ]
    )
    ngrams = list(_iter_ngrams(block, keying))
    query_keys = np.sort(np.concatenate([keys for _, keys in ngrams]))
    query_keys = query_keys[_run_starts(query_keys)]
    for size, (end_positions, keys) in enumerate(ngrams, start=1):
        sort_order = np.argsort(keys)
        # Sort by n-gram, then position, so that occurrences within a document are adjacent.
        occurrences = np.sort(
            np.searchsorted(query_keys, keys[sort_order]) << 32
            | end_positions[sort_order]
        )
        ngram_indices = occurrences >> 32
        end_positions = occurrences & 0xFFFFFFFF
        in_doc_counts = np.diff(
            _run_starts(ngram_indices << 32 | doc_indices[end_positions]),
            append=len(end_positions),
        )
        counts[size, end_positions] = corpus_counts[ngram_indices].view(
            np.int64
        ) - leave_one_out * np.repeat(in_doc_counts, in_doc_counts)

    positions = np.arange(len(doc_indices))
    matched_order = np.logical_and.accumulate(counts[1:] > 0).sum(axis=0)
    context_counts = np.where(
        matched_order > 1, counts[matched_order - 1, positions - 1], counts[0]
    )
    backoff_steps = (
        np.minimum(positions_within_runs(lengths) + 1, keying.order) - matched_order
    )
    scores = np.log10(
        np.where(matched_order > 0, counts[matched_order, positions], 1)
        / context_counts
    ) + backoff_steps * math.log10(BACKOFF)
    order_histogram = np.bincount(
        doc_indices * len(counts) + matched_order, minlength=len(lengths) * len(counts)
    )
    return pa.table(
        {
            "doc_id": block["doc_ids"][0].values,
            "n_words": lengths,
            "log10_score": np.bincount(doc_indices, scores, len(lengths)).astype(
                np.float64
            ),
            "matched": matrix_to_list_array(order_histogram.reshape(len(lengths), -1)),
        }
    )


def _run_starts(values: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def _compress_uint64(numbers: np.ndarray) -> bytes:
    """Compress 64-bit integers one byte plane at a time, so that leading zeros take almost no space."""
    compressor = zstandard.ZstdCompressor(level=1).compressobj(8 * len(numbers))
    planes = numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T
    chunks = [
        compressor.compress(plane.tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([*chunks, compressor.flush()])


def _decompress_uint64(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8)
    return planes.reshape(8, -1).T.ravel().view("<u8")


def _delta_encode_keys(keys: np.ndarray) -> bytes:
    """Delta-encode and compress sorted keys."""
    return _compress_uint64(np.diff(keys, prepend=np.uint64(0)))


def _delta_decode_keys(packed: bytes) -> np.ndarray:
    return np.cumsum(_decompress_uint64(packed))
