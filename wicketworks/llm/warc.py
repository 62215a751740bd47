"""Deduplicated web archives: each payload is stored once, and duplicates become revisit records that reference it."""

from __future__ import annotations

import io
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wicketworks.functions.expressions import columns, literal, aliased_columns
from wicketworks.llm.batches import Batches, slice_batches
from wicketworks.llm.files import create_empty_folder, open_file, publishing
from wicketworks.llm.warc_format import FIELDS, PLACEHOLDER_URL, parse, serialise
from wicketworks.operators.lookups import allow_skew_join
from wicketworks.operators.sieve import KeyFilter
from wicketworks.session import materialize_as_table

_NEW_RECORD_ID_EXPR = "concat('<urn:uuid:', uuid(), '>')"
# Among records with the same payload, the original is the one with the smallest page_id (nulls last).
_ORIGINAL_RECORD_EXPR = "min(struct(page_id IS NULL AS is_unnumbered, page_id, date, url, record_id, payload_bytes))"
_BYTES_PER_BATCH = 4 << 20


def deduplicate(captures: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Convert each row of `page_id`, `url`, `date` (ISO 8601 string) and `payload` to a record with a new `record_id`.

    Among rows with identical payloads of at least `min_bytes`, exactly one becomes a response, even if entire rows
    are duplicated: the one with the smallest page_id. The rest become revisits that reference its record id, url
    and date. A null payload is treated as empty, and a null date defaults to the time of the call.

    Only headers are shuffled by digest, with map-side aggregation, so a very common payload does not cause skew.
    Unique payloads are never shuffled; a duplicated payload is shuffled once per task that reads it.
    """
    now = literal(datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    captures = captures.select(
        "page_id",
        "url",
        *aliased_columns(date=f"coalesce(date, {now})", payload="nvl(payload, X'')"),
    )
    captures = captures.withColumns(
        columns(payload_digest="sha2(payload, 256)", payload_bytes="length(payload)")
    )
    headers = captures.filter(col("payload_bytes") >= min_bytes).drop("payload")
    headers = materialize_as_table(
        headers.withColumns(columns(record_id=_NEW_RECORD_ID_EXPR))
    )
    by_digest = headers.groupBy("payload_digest").agg(
        *aliased_columns(original=_ORIGINAL_RECORD_EXPR, captures="count(*)")
    )
    originals = materialize_as_table(by_digest.filter("captures > 1").drop("captures"))

    duplicate_filter = KeyFilter(originals.select("payload_digest"))
    unique_records = duplicate_filter.outside(captures).withColumns(
        columns(record_id=_NEW_RECORD_ID_EXPR)
    )
    payloads = (
        duplicate_filter.inside(captures).select("payload_digest", "payload").distinct()
    )
    original_records = payloads.join(originals, "payload_digest").select(
        "payload_digest", "payload", "original.*"
    )
    responses = unique_records.unionByName(
        original_records.drop("is_unnumbered")
    ).withColumn("record_type", lit("response"))

    duplicates = headers.join(allow_skew_join(originals), "payload_digest").filter(
        "record_id <> original.record_id"
    )
    references = {
        f"original_{name}": f"original.{name}" for name in ("record_id", "url", "date")
    }
    revisits = duplicates.withColumns(
        columns(record_type="'revisit'", payload="X''", **references)
    ).drop("original")
    return responses.unionByName(revisits, allowMissingColumns=True)


def write_archives(records: DataFrame, folder: str) -> int:
    """Write the output of `deduplicate` to a new folder, one `.warc.gz` per partition, and return the record count."""
    folder = create_empty_folder(records.sparkSession, folder)
    records = records.withColumns(
        columns(labelled_digest="concat('sha256:', payload_digest)")
    )
    record_counts = records.mapInArrow(partial(_write_file, folder), "records bigint")
    return record_counts.selectExpr("coalesce(sum(records), 0)").collect()[0][0]


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read responses and revisits from a folder's `.warc.gz` files, streaming each file rather than loading it whole.

    Returns the header columns defined in `warc_format.FIELDS`, plus the `payload` of responses.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(folder)
        .select("path")
    )
    records = files.mapInArrow(
        _read_files,
        ", ".join([*(f"{name} string" for name in FIELDS), "payload binary"]),
    )
    return records.withColumns(
        columns(
            page_id="try_cast(page_id AS bigint)",
            url=f"nullif(url, {literal(PLACEHOLDER_URL)})",
        )
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return the headers from the output of `read_archives`, joining each revisit to its response by digest.

    Adds `payload_bytes` and `payload_digest`, the size and hex SHA-256 of the payload as read. Revisits also get
    `refers_to`, the response's page_id. All three are null for a revisit with no matching response.
    """
    payload_stats = columns(
        payload_bytes="bigint(length(payload))", payload_digest="sha2(payload, 256)"
    )
    headers = materialize_as_table(records.withColumns(payload_stats).drop("payload"))
    responses = headers.filter("record_type = 'response'")
    originals = responses.groupBy("labelled_digest").agg(
        *aliased_columns(original=_ORIGINAL_RECORD_EXPR, digest="min(payload_digest)")
    )
    revisits = headers.filter("record_type = 'revisit'").join(
        allow_skew_join(originals), "labelled_digest", "left"
    )
    resolved_cols = columns(
        payload_bytes="original.payload_bytes",
        payload_digest="digest",
        refers_to="original.page_id",
    )
    return responses.unionByName(
        revisits.withColumns(resolved_cols).drop("original", "digest"),
        allowMissingColumns=True,
    )


def _write_file(folder: str, batches: Batches) -> Batches:
    if (first_batch := next(batches, None)) is None:
        return
    num_records = 0
    with publishing(
        folder, f"archive-{TaskContext.get().partitionId():06d}.warc.gz"
    ) as file:
        for batch in slice_batches(chain([first_batch], batches), "payload"):
            file.write(b"".join(map(serialise, batch.to_pylist())))
            num_records += len(batch)
    yield pa.record_batch({"records": [num_records]})


def _read_files(batches: Batches) -> Batches:
    schema = pa.schema(dict.fromkeys(FIELDS, pa.string()) | {"payload": pa.binary()})
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        with io.BufferedReader(
            pa.CompressedInputStream(open_file(path), "gzip"), 1 << 20
        ) as stream:
            records, batch_bytes = [], 0
            for record in parse(stream):
                records.append(record)
                batch_bytes += sum(len(value) for value in record.values() if value)
                if batch_bytes >= _BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, batch_bytes = [], 0
            yield pa.RecordBatch.from_pylist(records, schema)
