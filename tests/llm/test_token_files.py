"""Tests for tokenization, Huffman coding and token file round trips."""

from __future__ import annotations

import heapq
import zlib
from functools import cache
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    edge_case_rows,
    generate_text,
    read_table,
    write_tables,
)
from tests.support import rows
from wicketworks.llm import queries, tokens
from wicketworks.llm.batches import lengths_to_offsets
from wicketworks.llm.huffman import (
    BLOCK_SYMBOLS,
    CanonicalHuffmanCode,
    block_counts,
    code_lengths,
)
from wicketworks.llm.token_files import read_token_files, write_token_files
from wicketworks.llm.tokens import Encoder, tokenize, vocabulary_file

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
FRAGMENTS = [
    *" \n\t\r,.#-:'aAsZ19éÉß×÷Σ\u0301\u00a0\u0085\u3000北😀\x1c",
    "'ll",
    "the",
    "  ",
    "<|endoftext|>",
]


@cache
def encoder(name: str) -> Encoder:
    return Encoder(Path(vocabulary_file(name)).read_text())


def reference_token_bytes(text: str | None) -> bytes:
    return np.array(
        [*encoder(BYTE_LEVEL).tokenizer.encode(text or "").ids, 0], "<u4"
    ).tobytes()


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
@settings(max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_splitting_text_preserves_token_ids(name, texts):
    ids, offsets = encoder(name).encode(pa.array(texts))
    assert encoder(name).may_cut
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == [
        encoder(name).tokenizer.encode(text, add_special_tokens=False).ids
        for text in texts
    ]


def test_split_sensitive_tokenizer_receives_unsplit_text():
    tokenizer = Tokenizer.from_file(vocabulary_file(BYTE_LEVEL))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    text = generate_text(1, 50)
    assert (
        Encoder(tokenizer.to_str()).encode(pa.array([text]))[0].tolist()
        == tokenizer.encode(text).ids
    )


def test_encoder_cache_is_bounded(monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_FRAGMENTS", 100)
    text = generate_text(2, 2000)
    assert (
        encoder(BYTE_LEVEL).encode(pa.array([text]))[0].tobytes()
        == reference_token_bytes(text)[:-4]
    )
    assert len(encoder(BYTE_LEVEL).cache) <= 100


@given(st.lists(st.integers(1, 1000), min_size=2, max_size=6), st.integers(3, 4))
def test_length_limited_codes_are_optimal(counts, max_length):
    feasible = (
        lengths
        for lengths in product(range(1, max_length + 1), repeat=len(counts))
        if sum(2.0**-length for length in lengths) <= 1
    )
    actual = code_lengths(np.array(counts), max_length).astype(int)
    assert actual.max() <= max_length and (2.0**-actual).sum() <= 1
    assert actual @ counts == min(np.dot(lengths, counts) for lengths in feasible)


@given(st.lists(st.integers(1, 1000), min_size=2, max_size=60))
def test_large_length_limit_matches_unconstrained_huffman_cost(counts):
    heap, expected_bits = sorted(counts), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        heapq.heappush(heap, merged)
        expected_bits += merged
    assert code_lengths(np.array(counts), 24).astype(int) @ counts == expected_bits


def test_codes_are_canonical():
    code = CanonicalHuffmanCode(np.array([3, 0, 1, 3, 2], np.uint8))
    codewords = [
        f"{bits:064b}"[:length] for bits, length in zip(code.left_aligned, code.lengths)
    ]
    assert codewords == ["110", "", "0", "111", "10"]


@given(
    st.lists(st.integers(1, 3 * BLOCK_SYMBOLS), min_size=1, max_size=6),
    st.integers(1, 40),
    st.integers(1, 24),
)
def test_encode_decode_round_trip(sizes, alphabet_size, max_length):
    sizes = np.array(sizes)
    symbols = np.random.default_rng(sizes).integers(alphabet_size, size=sizes.sum())
    code = CanonicalHuffmanCode(code_lengths(2 ** np.arange(alphabet_size), max_length))
    data, byte_offsets, checkpoints = code.encode(symbols, lengths_to_offsets(sizes))
    checkpoints += np.repeat(8 * byte_offsets[:-1], block_counts(sizes))
    assert code.decode(data.tobytes(), checkpoints, sizes).tolist() == symbols.tolist()
    last_block_size = (sizes[-1:] - 1) % BLOCK_SYMBOLS + 1
    assert (
        code.decode(data.tobytes(), checkpoints[-1:], last_block_size).tolist()
        == symbols[-last_block_size[0] :].tolist()
    )


def test_edge_case_rows_round_trip_in_order_across_files(spark, tmp_path):
    documents = edge_case_rows(100) + [
        (i * 7 % 300 - 50, generate_text(i, 200)) for i in range(300)
    ]
    tokenized_df = tokenize(
        create_documents_df(spark, documents), vocabulary_file(BYTE_LEVEL), end_id=0
    )
    write_token_files(
        tokenized_df, str(tmp_path / "new folder"), tokens_per_file=20_000
    )

    actual = rows(
        read_token_files(spark, str(tmp_path / "new folder")),
        "start",
        "n_tokens",
        "doc_id",
        "ids",
    )
    expected = sort_rows(
        (doc_id, reference_token_bytes(text)) for doc_id, text in documents
    )
    assert sort_rows(row[2:] for row in actual) == expected
    assert [row[2] for row in actual] == [doc_id for doc_id, _ in expected]
    assert [row[0] for row in actual] == [0, *accumulate(row[1] for row in actual[:-1])]
    assert len(list((tmp_path / "new folder").glob("*.huff"))) > 3


def test_write_rejects_non_empty_directory(spark, tmp_path):
    (tmp_path / "precious").touch()
    with pytest.raises(FileExistsError):
        write_token_files(
            tokenize(create_documents_df(spark, []), vocabulary_file(BYTE_LEVEL), 0),
            str(tmp_path),
        )


def test_huffman_token_files_matches_reference_tokenizer(spark, sample):
    expected, start = [], 0
    for doc_id, text in sorted(read_table(sample, "documents")):
        token_bytes = reference_token_bytes(text)
        expected.append((doc_id, start, len(token_bytes) // 4, zlib.crc32(token_bytes)))
        start += len(token_bytes) // 4
    assert rows(queries.huffman_token_files(spark, str(sample))) == expected


def test_huffman_token_files_handles_empty_input(spark, tmp_path):
    assert (
        rows(queries.huffman_token_files(spark, write_tables(tmp_path, documents=[])))
        == []
    )


def create_skewed_df(spark, doc_id_expr: str):
    """Create 6,000 single-token rows. Two thirds use `doc_id_expr` as doc_id, and most have the same token."""
    ids_expr = "IF(id % 10 = 1, X'07000000', X'05000000') AS ids"
    return spark.range(6000).selectExpr(
        f"IF(id % 3 = 0, id, {doc_id_expr}) AS doc_id", ids_expr
    )


def documents_per_file(spark, folder) -> list[int]:
    return [
        doc_count
        for (doc_count,) in rows(
            spark.read.parquet(f"{folder}/_manifest/files"), "documents"
        )
    ]


@pytest.mark.parametrize("doc_id", ["NULL", "3001"])
def test_hot_key_rows_are_distributed_across_files(spark, tmp_path, doc_id):
    write_token_files(
        create_skewed_df(spark, doc_id), str(tmp_path), tokens_per_file=500
    )
    assert max(documents_per_file(spark, tmp_path)) < 1500
    actual = rows(
        read_token_files(spark, str(tmp_path)), "start", "doc_id", "crc32(ids)"
    )
    assert actual == [
        (start, *row)
        for start, row in enumerate(
            rows(create_skewed_df(spark, doc_id), "doc_id", "crc32(ids)")
        )
    ]


def test_file_size_increases_to_limit_file_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("wicketworks.llm.token_files.MAX_FILES", 4)
    write_token_files(create_skewed_df(spark, "id"), str(tmp_path), tokens_per_file=50)
    doc_counts = documents_per_file(spark, tmp_path)
    assert len(doc_counts) <= 6 and sum(doc_counts) == 6000
