"""Huffman-coded token files, with a single corpus-wide code and documents in ascending `doc_id` order.

A folder contains one file per `doc_id` range and a Parquet `_manifest`, which is written last. File layout:

    magic | vocabulary size, uint64 | code length of each token id, uint8
    the codes of each document, most significant bit first, padded to a byte boundary
    index, an Arrow IPC stream: doc_id, n_tokens, n_bytes, checkpoints | offset of the index, uint64

Integers are little-endian. Checkpoints are the bit offsets of a document's 256-token blocks, so that each
block can be decoded independently.
"""

from __future__ import annotations

from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import length, rand

from wicketworks.llm.batches import (
    Batches,
    binary_array,
    byte_view,
    lengths_to_offsets,
    runs,
    slice_batches,
)
from wicketworks.llm.files import create_empty_folder, open_file, publishing
from wicketworks.llm.huffman import (
    MAX_CODE_BITS,
    CanonicalHuffmanCode,
    block_counts,
    code_lengths,
)
from wicketworks.llm.tokens import ID_TYPE
from wicketworks.session import materialize_as_table
from wicketworks.sources.folders import HadoopFileSystem

MAGIC = b"HUFFIDS1"
MANIFEST_SCHEMA = "file_name string, documents bigint, n_tokens bigint, start bigint"
# Approximate cap, beyond which files get larger instead. Bounds the size of the manifest and the range boundary sample.
MAX_FILES = 100_000

_UINT64_BYTES = 8
_INDEX_COLUMNS = ["doc_id", "n_tokens", "n_bytes", "checkpoints"]
_ENCODED_SCHEMA = "part int, doc_id bigint, tie bigint, n_tokens bigint, n_bytes bigint, checkpoints array<bigint>, codes binary"
# Orders rows with the same doc_id by checksum and disambiguates duplicates. The sign separates null from the minimum id.
_TIEBREAKER_EXPR = (
    "shiftleft(bigint(doc_id IS NULL), 63) | shiftleft(crc32(ids), 31)"
    " | shiftrightunsigned(xxhash64(monotonically_increasing_id()), 33)"
)
_SAMPLES_PER_FILE = 16
_TOKENS_PER_READ = 1 << 20


def write_token_files(
    tokens: DataFrame, folder: str, max_bits: int = 18, tokens_per_file: int = 1 << 24
) -> None:
    """Write the output of `tokenize` (`doc_id` and non-empty `ids`) to token files in a new folder.

    Token frequencies are aggregated in Spark, so only one count per vocabulary entry is collected. Documents are
    encoded before sorting to reduce the shuffle size. Null doc_ids sort first. Rows with a duplicate doc_id are all
    written, ordered by the CRC-32 of their ids, and may span multiple files.
    Empty input produces only an empty manifest.
    """
    folder = create_empty_folder(tokens.sparkSession, folder)
    tokens = materialize_as_table(
        tokens.selectExpr("doc_id", "ids", f"{_TIEBREAKER_EXPR} AS tie"),
        compression="zstd",
    )
    counts = _collect_token_counts(tokens)
    lengths = code_lengths(counts, max_bits)
    boundaries = _sample_range_boundaries(
        tokens, max(tokens_per_file, int(counts.sum()) // MAX_FILES)
    )
    encoded_df = tokens.mapInArrow(
        partial(_encode, lengths, boundaries), _ENCODED_SCHEMA
    )
    sorted_df = encoded_df.repartitionById(
        len(boundaries) + 1, "part"
    ).sortWithinPartitions("doc_id", "tie")
    file_stats = sorted_df.mapInArrow(
        partial(_write_file, folder, lengths), MANIFEST_SCHEMA.rpartition(",")[0]
    )
    manifest = file_stats.selectExpr(
        "*", "sum(n_tokens) OVER (ORDER BY file_name) - n_tokens AS start"
    )
    manifest.write.parquet(f"{folder}/_manifest/files")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (its token offset in the corpus), `n_tokens` and decoded `ids`."""
    folder = HadoopFileSystem(spark, folder).root
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/_manifest/files")
    repartitioned_df = manifest.repartition(max(manifest.count(), 1))
    return repartitioned_df.mapInArrow(
        partial(_read_files, folder),
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _collect_token_counts(tokens: DataFrame) -> np.ndarray:
    partial_counts = tokens.select("ids").mapInArrow(
        _count_token_ids, "id bigint, count bigint"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    ids = totals["id"].to_numpy()
    counts = np.zeros(ids.max(initial=0) + 1, np.int64)
    counts[ids] = totals["count"].to_numpy()
    return counts


def _count_token_ids(batches: Batches) -> Batches:
    counts = np.zeros(0, np.int64)
    for batch in slice_batches(batches, "ids"):
        data, offsets = byte_view(batch["ids"])
        ids = data.view(ID_TYPE)
        if not np.diff(offsets).all() or ids.max() >> MAX_CODE_BITS:
            raise ValueError(
                f"every document needs at least one id, and ids must be below 2**{MAX_CODE_BITS}"
            )
        updated_counts = np.bincount(ids, minlength=len(counts))
        updated_counts[: len(counts)] += counts
        counts = updated_counts
    seen_ids = np.flatnonzero(counts)
    yield pa.record_batch({"id": seen_ids, "count": counts[seen_ids]})


def _sample_range_boundaries(tokens: DataFrame, tokens_per_file: int) -> np.ndarray:
    """Return the starting sort key of each file after the first, from a small sample weighted by token count.

    `repartitionByRange` would balance rows rather than tokens, and its sampling would encode every document twice.
    """
    probability = length("ids") / ID_TYPE.itemsize * _SAMPLES_PER_FILE / tokens_per_file
    sample = tokens.filter(rand(0) < probability).select("doc_id", "tie").toArrow()
    return np.unique(_sort_keys(sample))[_SAMPLES_PER_FILE::_SAMPLES_PER_FILE]


def _sort_keys(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    keys = np.empty(len(rows), [("doc_id", np.int64), ("tie", np.int64)])
    keys["doc_id"], keys["tie"] = (
        rows["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy(),
        rows["tie"].to_numpy(),
    )
    return keys


def _encode(lengths: np.ndarray, cuts: np.ndarray, batches: Batches) -> Batches:
    codec = CanonicalHuffmanCode(lengths)
    for batch in slice_batches(batches, "ids", size=1 << 18):
        data, offsets = byte_view(batch["ids"])
        offsets = offsets // ID_TYPE.itemsize
        codes, byte_offsets, checkpoints = codec.encode(data.view(ID_TYPE), offsets)
        yield pa.record_batch(
            {
                "part": np.searchsorted(cuts, _sort_keys(batch), side="right").astype(
                    np.int32
                ),
                "doc_id": batch["doc_id"],
                "tie": batch["tie"],
                "n_tokens": np.diff(offsets),
                "n_bytes": np.diff(byte_offsets),
                "checkpoints": pa.ListArray.from_arrays(
                    lengths_to_offsets(block_counts(np.diff(offsets))), checkpoints
                ),
                "codes": binary_array(codes, byte_offsets),
            }
        )


def _write_file(folder: str, lengths: np.ndarray, batches: Batches) -> Batches:
    if (first_batch := next(batches, None)) is None:
        return
    file_name = f"tokens-{first_batch['part'][0].as_py():010d}.huff"
    index_batches = []
    with publishing(folder, file_name) as file:
        file.write(
            MAGIC + len(lengths).to_bytes(_UINT64_BYTES, "little") + lengths.tobytes()
        )
        for batch in chain([first_batch], batches):
            file.write(byte_view(batch["codes"])[0])
            # Copy the index columns so they don't keep the batch's encoded data in memory.
            index_batches.append(
                batch.select(_INDEX_COLUMNS).take(np.arange(len(batch)))
            )
        index = pa.Table.from_batches(index_batches)
        index_offset = file.tell()
        with pa.ipc.new_stream(
            file, index.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
        ) as writer:
            writer.write_table(index)
        file.write(index_offset.to_bytes(_UINT64_BYTES, "little"))
    n_tokens = index["n_tokens"].to_numpy().sum()
    yield pa.record_batch(
        {"file_name": [file_name], "documents": [len(index)], "n_tokens": [n_tokens]}
    )


def _read_files(folder: str, batches: Batches) -> Batches:
    for batch in batches:
        for entry in batch.to_pylist():
            with open_file(f"{folder}/{entry['file_name']}") as file:
                yield from _read_file(file, entry["start"])


def _read_file(file: pa.NativeFile, start: int) -> Batches:
    if (magic := file.read(len(MAGIC))) != MAGIC:
        raise ValueError(f"not a token file: it starts with {magic!r}")
    vocab_size = int.from_bytes(file.read(_UINT64_BYTES), "little")
    codec = CanonicalHuffmanCode(np.frombuffer(file.read(vocab_size), np.uint8))
    position = file.tell()
    index_end = file.size() - _UINT64_BYTES
    index_offset = int.from_bytes(file.read_at(_UINT64_BYTES, index_end), "little")
    for index in pa.ipc.open_stream(
        file.read_at(index_end - index_offset, index_offset)
    ):
        for start_row, end_row in runs(
            lengths_to_offsets(index["n_tokens"].to_numpy()), _TOKENS_PER_READ
        ):
            doc_ids, n_tokens, n_bytes, checkpoints = index[start_row:end_row].columns
            sizes = n_tokens.to_numpy()
            byte_offsets = lengths_to_offsets(n_bytes.to_numpy())
            bit_offsets = checkpoints.flatten().to_numpy() + np.repeat(
                8 * byte_offsets[:-1], block_counts(sizes)
            )
            offsets = lengths_to_offsets(sizes)
            ids = binary_array(
                codec.decode(
                    file.read_at(byte_offsets[-1], position), bit_offsets, sizes
                ).astype(ID_TYPE),
                offsets,
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": start + offsets[:-1],
                    "n_tokens": n_tokens,
                    "ids": ids,
                }
            )
            start = start + offsets[-1]
            position = position + byte_offsets[-1]
