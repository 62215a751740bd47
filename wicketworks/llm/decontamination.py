"""Benchmark contamination detection with a prefix-filtered set join (Chaudhuri et al., 2006; Xiao et al., 2008).

A window of a benchmark item is a set of n shingles, each at its offset. A document span that contains t of them
must contain at least one of any n - t + 1. Only that many shingles, the window's prefix, are therefore joined,
chosen in ascending order of corpus frequency.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, posexplode, struct, xxhash64

from wicketworks.functions.expressions import columns, aliased_columns
from wicketworks.llm.batches import (
    Batches,
    select_id_and_text,
    lengths_to_offsets,
    positions_within_runs,
    slice_batches,
    sanitise_text,
)
from wicketworks.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    shingle_hashes,
    count_remaining_words,
)
from wicketworks.operators.lookups import allow_skew_join
from wicketworks.operators.sieve import KeyFilter
from wicketworks.session import materialize_as_table

# Bloom filters drop irrelevant shingles before the shuffle. Each is capped at 16 MiB regardless of benchmark size.
MAX_FILTER_WORDS = 1 << 21

_PROBES = "doc_id bigint, text_hash bigint, n_words bigint, shingle bigint, position bigint, context string"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    percent: int = 100,
) -> DataFrame:
    """Return each row's `doc_id`, `text_hash`, `n_words`, matched word positions (`hit_words`) and matched `item_ids`.

    Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. A window is `window_words`
    consecutive words of an item, or all of a shorter item. It matches a document span of equal length that has at
    least `percent` of its shingles at the same offsets; 100 is an exact match. Every word in that span is a hit.

    Null texts have no words, and items without words never match. An item with a null id adds to `hit_words` but
    not to `item_ids`. Duplicate items count once, and duplicate documents each get the same result.
    """
    texts = select_id_and_text(documents).withColumn("text_hash", xxhash64("text"))
    windows = _build_benchmark_windows(benchmark, window_words, shingle_words, percent)
    sizes = [size for (size,) in windows.select("shingle_words").distinct().collect()]
    prefixes = _select_window_prefixes(windows, texts, sizes)
    probes = materialize_as_table(
        texts.mapInArrow(
            partial(_probe, _filter(prefixes), sizes, window_words), _PROBES
        )
    )

    # The position and length filters require the window to start and end within the document.
    candidates = probes.join(allow_skew_join(prefixes), "shingle").withColumns(
        columns(start="position - offset")
    )
    candidates = candidates.filter("start >= 0 AND start + size(words) <= n_words")
    context_start_sql = f"greatest(position - {window_words - 1}, 0)"
    span_sql = f"slice(split(context, ' +'), int(start - {context_start_sql} + 1), size(words))"
    comparisons = candidates.withColumns(
        columns(same=f"zip_with({span_sql}, words, (found, word) -> found = word)")
    )
    overlap_sql = "size(filter(sequence(1, n_shingles), at -> array_min(slice(same, at, shingle_words))))"
    matches = (
        comparisons.filter(f"{overlap_sql} >= needed")
        .groupBy(*aliased_columns(hit_id="doc_id", hit_hash="text_hash"))
        .agg(
            *aliased_columns(
                spans="collect_set(struct(start, size(words) AS words))",
                item_ids="collect_set(item_id)",
            )
        )
    )
    hit_positions_sql = "flatten(transform(spans, span -> sequence(span.start, span.start + span.words - 1)))"
    join_condition = expr("doc_id <=> hit_id AND text_hash = hit_hash")
    joined = probes.filter("shingle IS NULL").join(
        allow_skew_join(matches), join_condition, "left"
    )
    return joined.select(
        "doc_id",
        "text_hash",
        "n_words",
        *aliased_columns(
            hit_words=f"coalesce(sort_array(array_distinct({hit_positions_sql})), array())",
            item_ids="coalesce(sort_array(item_ids), array())",
        ),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop rows whose own text contains a benchmark window, preserving all columns."""
    matches = find_contamination(documents, benchmark, window_words).filter(
        "size(hit_words) > 0"
    )
    contaminated_keys = KeyFilter(
        materialize_as_table(matches.select("doc_id", "text_hash"))
    )
    keyed_documents = documents.select(
        col("doc_id").cast("bigint"),
        xxhash64(sanitise_text("text")).alias("text_hash"),
        struct("*").alias("row"),
    )
    return contaminated_keys.outside(keyed_documents).select("row.*")


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, shingle_words: int, percent: int
) -> DataFrame:
    """Explode each item's distinct windows into one row per `shingle` and `offset`."""
    items = benchmark.select("item_id", sanitise_text("text").alias("text"))
    schema = f"item_id {items.dtypes[0][1]}, passage string, shingles array<bigint>"
    windows = items.mapInArrow(
        partial(_extract_windows, window_words, shingle_words), schema
    )
    distinct_windows = windows.selectExpr(
        "item_id", "split(passage, ' +') AS words", "shingles"
    ).distinct()
    window_stats = aliased_columns(
        shingle_words="size(words) - size(shingles) + 1",
        n_shingles="size(shingles)",
        needed=f"(size(shingles) * {percent} + 99) DIV 100",
    )
    shingles = posexplode("shingles").alias("offset", "shingle")
    return materialize_as_table(
        distinct_windows.select("item_id", "words", *window_stats, shingles)
    )


def _select_window_prefixes(
    windows: DataFrame, texts: DataFrame, sizes: list[int]
) -> DataFrame:
    """Select each window's least frequent shingles as its prefix, omitting those absent from the corpus."""
    partial_counts = texts.select("text").mapInArrow(
        partial(_count_shingles, _filter(windows), sizes),
        "shingle bigint, count bigint",
    )
    frequencies = partial_counts.groupBy("shingle").agg(
        *aliased_columns(frequency="sum(count)")
    )
    rank_sql = "row_number() OVER (PARTITION BY item_id, words ORDER BY frequency NULLS FIRST, shingle, offset)"
    ranked = windows.join(allow_skew_join(frequencies), "shingle", "left").withColumns(
        columns(rarity=rank_sql)
    )
    return materialize_as_table(
        ranked.filter("rarity <= n_shingles - needed + 1 AND frequency > 0")
    )


def _filter(rows: DataFrame) -> Broadcast:
    """Build and broadcast a Bloom filter on `shingle`, setting two bits per shingle in a single 64-bit word."""
    size = min(1 << rows.count().bit_length() << 2, MAX_FILTER_WORDS)
    bits_sql = "bit_or(shiftleft(1L, int(shingle & 63)) | shiftleft(1L, int(shiftright(shingle, 6) & 63)))"
    nonzero_words = (
        rows.groupBy(*aliased_columns(word=f"shiftright(shingle, 12) & {size - 1}"))
        .agg(*aliased_columns(bits=bits_sql))
        .toArrow()
    )
    bloom = np.zeros(size, np.int64)
    bloom[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return rows.sparkSession.sparkContext.broadcast(bloom)


def _bloom_filter_shingles(
    words: TokenizedTexts, bloom: np.ndarray, sizes: list[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each shingle size, yield the start positions and hashes of the shingles that pass the Bloom filter."""
    hashes = words.hashes()
    remaining_words = count_remaining_words(words.counts)
    for size in sizes:
        shingles = shingle_hashes(hashes, remaining_words, size).view(np.int64)
        bits = bloom[(shingles >> 12) & (len(bloom) - 1)]
        positions = np.flatnonzero(
            ((bits >> (shingles & 63)) & (bits >> (shingles >> 6 & 63)) & 1 == 1)
            & (remaining_words >= size)
        )
        yield positions, shingles[positions]


def _extract_windows(
    window_words: int, shingle_words: int, batches: Batches
) -> Batches:
    for batch in slice_batches(batches, size=1 << 17):
        words = TokenizedTexts(batch["text"], ALPHANUMERIC)
        hashes = shingle_hashes(
            words.hashes(), count_remaining_words(words.counts), shingle_words
        ).view(np.int64)
        window_counts = np.maximum(words.counts - window_words + 1, words.counts > 0)
        item_indices = np.repeat(np.arange(len(batch)), window_counts)
        starts = words.offsets[item_indices] + positions_within_runs(window_counts)
        lengths = np.minimum(words.counts[item_indices], window_words)
        shingle_counts = np.maximum(lengths - shingle_words + 1, 1)
        shingles = pa.ListArray.from_arrays(
            lengths_to_offsets(shingle_counts),
            hashes[
                np.repeat(starts, shingle_counts)
                + positions_within_runs(shingle_counts)
            ],
        )
        passages = words.passages(starts, starts + lengths)
        yield pa.record_batch(
            {
                "item_id": batch["item_id"].take(item_indices),
                "passage": passages,
                "shingles": shingles,
            }
        )


def _count_shingles(bloom: Broadcast, sizes: list[int], batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        for _, shingles in _bloom_filter_shingles(
            TokenizedTexts(batch["text"], ALPHANUMERIC), bloom.value, sizes
        ):
            yield pa.record_batch(
                list(np.unique(shingles, return_counts=True)), ["shingle", "count"]
            )


def _probe(
    bloom: Broadcast, sizes: list[int], window_words: int, batches: Batches
) -> Batches:
    """Emit one null-shingle row per document, plus one row with context for each shingle that passes the Bloom filter."""
    column_names = ["doc_id", "text_hash", "n_words", "shingle", "position", "context"]
    for batch in slice_batches(batches):
        words = TokenizedTexts(batch["text"], ALPHANUMERIC)
        doc_columns = [batch["doc_id"], batch["text_hash"], pa.array(words.counts)]
        null_columns = [
            pa.nulls(len(batch), dtype)
            for dtype in (pa.int64(), pa.int64(), pa.string())
        ]
        yield pa.record_batch(doc_columns + null_columns, column_names)
        for positions, shingles in _bloom_filter_shingles(words, bloom.value, sizes):
            doc_indices = np.searchsorted(words.offsets, positions, side="right") - 1
            doc_starts = words.offsets[doc_indices]
            doc_stops = words.offsets[doc_indices + 1]
            context = words.passages(
                np.maximum(positions - window_words + 1, doc_starts),
                np.minimum(positions + window_words, doc_stops),
            )
            yield pa.record_batch(
                [
                    *(column.take(doc_indices) for column in doc_columns),
                    shingles,
                    positions - doc_starts,
                    context,
                ],
                column_names,
            )
