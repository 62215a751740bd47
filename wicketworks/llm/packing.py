"""Pack tokenised documents into training sequences, splitting only documents that exceed the sequence length."""

from __future__ import annotations

import math
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wicketworks.llm.batches import Batches, lengths_to_offsets, runs
from wicketworks.llm.bin_completion import complete_bins
from wicketworks.llm.tokens import ID_TYPE
from wicketworks.session import materialize_as_table

POOL_PIECES = 50_000
POOL_TOKENS = 24_000_000
_TOKENS_PER_BATCH = 1 << 20


def split_into_pieces(tokens: DataFrame, capacity: int) -> DataFrame:
    """Split each row's `ids` into pieces of `capacity` tokens. Only the last piece may be shorter.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset within the document), `length` and `ids`.
    """
    id_bytes = ID_TYPE.itemsize
    starts_expr = f"posexplode(sequence(0L, length(ids) DIV {id_bytes} - 1, {capacity}L)) AS (piece, start)"
    return tokens.selectExpr("doc_id", "ids", starts_expr).selectExpr(
        "doc_id",
        "piece",
        "start",
        f"least(length(ids) DIV {id_bytes} - start, {capacity}) AS length",
        f"substring(ids, int(start * {id_bytes} + 1), {capacity * id_bytes}) AS ids",
    )


def pack(
    pieces: DataFrame,
    capacity: int,
    steps_per_piece: int = 40,
    pool_pieces: int = POOL_PIECES,
) -> DataFrame:
    """Assign each row a `sequence_id` and `offset`, packing rows contiguously into sequences of at most `capacity`.

    Each row needs a `length` from 1 to `capacity`. Existing `sequence_id` and `offset` columns are replaced, other
    columns are preserved, and rows are not deduplicated. Rows are repartitioned round-robin into pools of bounded
    size, so each pool reflects the corpus's length distribution even for skewed or sorted input. Each task packs one
    pool by bin completion, with a search budget of `steps_per_piece`, and emits its rows in sequence order.
    """
    pieces = materialize_as_table(
        pieces.drop("sequence_id", "offset"), compression="zstd"
    )
    invalid_expr = f"count_if(length IS NULL OR length NOT BETWEEN 1 AND {capacity})"
    num_rows, num_tokens, num_invalid = pieces.selectExpr(
        "count(*)", "coalesce(sum(length), 0)", invalid_expr
    ).first()
    if num_invalid:
        raise ValueError(f"{num_invalid} pieces have no length from 1 to {capacity}")
    num_partitions = max(
        1, math.ceil(num_rows / pool_pieces), math.ceil(num_tokens / POOL_TOKENS)
    )
    output_schema = (
        StructType(pieces.schema.fields.copy())
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return pieces.repartition(num_partitions).mapInArrow(
        partial(_pack_pool, capacity, steps_per_piece), output_schema
    )


def _pack_pool(capacity: int, steps_per_piece: int, batches: Batches) -> Batches:
    if (first_batch := next(batches, None)) is None:
        return
    pool = pa.concat_batches([first_batch, *batches])
    lengths = pool["length"].to_numpy()
    bins = complete_bins(lengths.tolist(), capacity, steps_per_piece * len(pool))

    slot_lengths = np.fromiter(chain.from_iterable(bins), np.int64)
    slot_to_row = np.empty(len(pool), np.int64)
    slot_to_row[np.argsort(slot_lengths, kind="stable")] = np.argsort(
        lengths, kind="stable"
    )
    slots_per_bin = np.array(list(map(len, bins)))
    slot_offsets = lengths_to_offsets(slot_lengths)
    offsets = slot_offsets[:-1] - np.repeat(
        slot_offsets[lengths_to_offsets(slots_per_bin)[:-1]], slots_per_bin
    )
    sequence_ids = (TaskContext.get().partitionId() << 32) + np.repeat(
        np.arange(len(bins)), slots_per_bin
    )
    for start, stop in runs(slot_offsets, _TOKENS_PER_BATCH):
        rows = pool.take(slot_to_row[start:stop]).append_column(
            "sequence_id", pa.array(sequence_ids[start:stop])
        )
        yield rows.append_column("offset", pa.array(offsets[start:stop]))
