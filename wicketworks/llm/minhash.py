"""Near-duplicate detection: b-bit MinHash signatures, a Hamming join, and exact checks on the full shingle sets."""

from __future__ import annotations

import hashlib
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, struct

from wicketworks.functions.expressions import aliased_columns
from wicketworks.llm.batches import (
    Batches,
    as_list,
    select_id_and_text,
    matrix_to_list_array,
    slice_batches,
)
from wicketworks.llm.hamming import HammingIndex, SignatureLayout
from wicketworks.llm.words import (
    NON_BLANK,
    TokenizedTexts,
    mix64,
    shingle_hashes,
    count_remaining_words,
)
from wicketworks.operators.graphs import connected_components
from wicketworks.operators.lookups import attach, allow_skew_join
from wicketworks.operators.sieve import KeyFilter
from wicketworks.session import materialize_as_table

LINKS_PER_TASK = 1_000_000

_SKETCH = "doc_id bigint, n_shingles bigint, digest binary, signature array<bigint>, parity array<bigint>"
_PARITY_WORDS = 16
_SHINGLES_PER_STEP = 512


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    layout: SignatureLayout = SignatureLayout(),
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (its component's minimum doc_id) and `kept` flag.

    Text is split on ASCII whitespace, with A to Z lowercased. A text shorter than a shingle counts as one shingle.
    Two documents share an edge if their shingle sets have a Jaccard similarity of at least `percent`. Rows with no
    words or a null doc_id have no edges and are kept; rows with the same doc_id belong to the same component.

    Every pair whose signatures are within the layout's Hamming radius is a candidate. With the default layout, the
    false negative rate is about 1 in 100,000 at exactly 80% similarity and below 1 in a billion at 85%; a lower
    `percent` needs shorter chunks. Identical sets are indexed once. Each document is first verified against one hub,
    then only pairs in different components are verified, so duplicate clusters are never expanded into all pairs.
    """
    texts = select_id_and_text(documents)
    sketches = materialize_as_table(
        texts.mapInArrow(partial(_compute_signatures, shingle_words, layout), _SKETCH)
    )
    eligible = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    sketch_aggs = {
        name: f"first({name})" for name in ("n_shingles", "signature", "parity")
    }
    unique_sets = materialize_as_table(
        eligible.groupBy("digest").agg(
            *aliased_columns(id="min(doc_id)", **sketch_aggs)
        )
    )
    doc_to_set = eligible.select("doc_id", "digest").join(
        allow_skew_join(unique_sets.select("digest", "id")), "digest"
    )

    index = HammingIndex(
        unique_sets.drop("digest"), layout, _similarity_prefilter(percent)
    )
    verify_pairs = partial(_confirmed, texts, shingle_words, percent)
    roots = _find_connected_components(
        doc_to_set.select("doc_id", "id")
        .filter("doc_id <> id")
        .union(verify_pairs(index.pairs_with_hubs()))
    )
    roots = _find_connected_components(
        roots.union(verify_pairs(index.pairs_across(roots)))
    )
    return attach(
        sketches, allow_skew_join(roots), {"doc_id": "node"}, {"root": "root"}
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, doc_id) AS component_id",
        "root IS NULL AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the lowest doc_id in each near-duplicate cluster, breaking ties by ascending text."""
    clusters = near_duplicates(documents, shingle_words, percent).filter(
        "doc_id IS NOT NULL"
    )
    counts_by_id = clusters.groupBy(
        col("doc_id").cast(documents.schema["doc_id"].dataType), "kept"
    ).count()
    affected = materialize_as_table(counts_by_id.filter("NOT kept OR count > 1"))
    unaffected = KeyFilter(affected.select("doc_id")).outside(documents)
    duplicate_ids = affected.filter("kept").select("doc_id")
    if duplicate_ids.isEmpty():
        return unaffected
    first_row = min_by(struct("*"), coalesce("text", lit(""))).alias("row")
    return unaffected.union(
        KeyFilter(duplicate_ids)
        .inside(documents)
        .groupBy("doc_id")
        .agg(first_row)
        .select("row.*")
    )


def _compute_signatures(
    shingle_words: int, layout: SignatureLayout, batches: Batches
) -> Batches:
    # Shingle hashes are already well mixed, so multiplying by an odd number is a sufficient permutation.
    multipliers = (
        mix64(np.arange(1, layout.symbols + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    shifts = np.arange(layout.chunk_symbols) * layout.bits
    for batch in slice_batches(batches):
        words = TokenizedTexts(batch["text"], NON_BLANK)
        shingles = shingle_hashes(
            words.hashes(), count_remaining_words(words.counts), shingle_words
        )
        counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
        minhashes = np.full(
            (len(batch), layout.symbols), np.iinfo(np.uint32).max, np.uint32
        )
        sizes, digests, parities = [], [], []
        for doc_minhashes, offset, count in zip(
            minhashes, words.offsets.tolist(), counts.tolist()
        ):
            ordered = np.sort(shingles[offset : offset + count])
            distinct = np.append(ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]])
            sizes.append(len(distinct))
            digests.append(hashlib.blake2b(distinct, digest_size=16).digest())
            buckets = np.bincount(
                (distinct >> 32).view(np.int64) % (64 * _PARITY_WORDS),
                minlength=64 * _PARITY_WORDS,
            )
            parities.append(np.packbits(buckets & 1))
            for start in range(0, len(distinct), _SHINGLES_PER_STEP):
                hash_slice = distinct[start : start + _SHINGLES_PER_STEP].astype(
                    np.uint32
                )
                np.minimum(
                    doc_minhashes,
                    (multipliers[:, None] * hash_slice).min(axis=1),
                    out=doc_minhashes,
                )
        symbols = (mix64(minhashes.astype(np.uint64)) >> (64 - layout.bits)).view(
            np.int64
        )
        chunks = (symbols.reshape(len(batch), layout.chunks, -1) << shifts).sum(axis=2)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "digest": digests,
                "signature": matrix_to_list_array(chunks),
                "parity": matrix_to_list_array(np.array(parities).view(np.int64)),
            }
        )


def _similarity_prefilter(percent: int) -> str:
    """Build a SQL predicate that keeps all similar pairs but prunes most short texts sharing only a header or passage.

    Each shingle flips one bit of its set's parity bitmap, so the Hamming distance between two bitmaps is a lower
    bound on the size of the symmetric difference (Sandes, Teodoro and Melo, 2020), as is the difference in set sizes.
    """
    parity_distance = " + ".join(
        f"bit_count(one_parity[{i}] ^ other_parity[{i}])" for i in range(_PARITY_WORDS)
    )
    min_difference = (
        f"greatest({parity_distance}, abs(one_n_shingles - other_n_shingles))"
    )
    return f"{min_difference} * {100 + percent} <= (one_n_shingles + other_n_shingles) * {100 - percent}"


def _confirmed(
    texts: DataFrame, shingle_words: int, percent: int, pairs: DataFrame
) -> DataFrame:
    """Return the candidate pairs that meet the Jaccard threshold. Only the candidates' texts are shuffled."""
    pairs = materialize_as_table(pairs)
    candidate_ids = materialize_as_table(
        pairs.selectExpr("explode(array(one, other)) AS doc_id").distinct()
    )
    candidate_texts = materialize_as_table(
        KeyFilter(candidate_ids).inside(texts).distinct()
    )
    for side in ("one", "other"):
        pairs = attach(
            pairs,
            allow_skew_join(candidate_texts),
            {side: "doc_id"},
            {f"{side}_text": "binary(text)"},
            "inner",
        )
    return pairs.mapInArrow(
        partial(_verify_candidate_pairs, shingle_words, percent),
        "one bigint, other bigint",
    )


def _verify_candidate_pairs(
    shingle_words: int, percent: int, batches: Batches
) -> Batches:
    @lru_cache(maxsize=4)
    def get_shingles(text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(zip(*(words[offset:] for offset in range(shingle_words)))) or {
            tuple(words)
        } - {()}

    def is_similar(left_text: bytes, right_text: bytes) -> bool:
        left_shingles = get_shingles(left_text)
        right_shingles = get_shingles(right_text)
        overlap = len(left_shingles & right_shingles)
        return overlap > 0 and 100 * overlap >= percent * (
            len(left_shingles) + len(right_shingles) - overlap
        )

    for batch in slice_batches(batches, "one_text"):
        mask = map(is_similar, as_list(batch["one_text"]), as_list(batch["other_text"]))
        yield batch.select(["one", "other"]).filter(pa.array(mask, pa.bool_()))


def _find_connected_components(edges: DataFrame) -> DataFrame:
    """Find connected components, first contracting edges in bounded partitions to reduce star algorithm iterations."""
    edges = materialize_as_table(edges.toDF("node", "root"))
    partitioned_edges = edges.repartition(edges.count() // LINKS_PER_TASK + 1)
    return connected_components(
        partitioned_edges.mapInArrow(_contract_edges, "node bigint, root bigint")
    )


def _contract_edges(batches: Batches) -> Batches:
    """Run union-find on a partition: attach each edge's larger root to the smaller and compress paths until stable."""
    edges = np.hstack(
        [np.zeros((2, 0), np.int64), *(np.array(batch.columns) for batch in batches)]
    )
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while (
        (min_roots := roots[endpoints].min(axis=0))
        != (max_roots := roots[endpoints].max(axis=0))
    ).any():
        np.minimum.at(roots, max_roots, min_roots)
        while (roots[roots] != roots).any():
            roots = roots[roots]
    yield pa.record_batch({"node": nodes, "root": nodes[roots]})
