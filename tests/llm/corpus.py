"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

Rows = list[tuple[int | None, str | None]]

# Column names that the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = (
    "score",
    "ids",
    "n_words",
    "component_id",
    "kept",
    "count",
    "row",
    "text_hash",
    "length",
    "offset",
    "label",
)

SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
}
_SYLLABLES = "ka lo mi ne ru sa ti vo be da fé gü ha jo pe".split()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(
        word + rng.choices(["", ",", ".", ".\n"], [40, 3, 3, 1])[0] for word in words
    )


def edge_case_rows(first_id: int = 9000) -> Rows:
    """Return null, empty, blank, short, non-ASCII and very long texts, plus a duplicate row, duplicate ID and null ID."""
    texts = [
        None,
        "",
        " \t\n ",
        "One",
        "ÉCOLE İ ß 北京\u00a0😀\x00x",
        generate_text(-1, 60_000),
        "y" * 20_000,
        generate_text(-2, 40),
    ]
    rows: Rows = list(enumerate(texts, start=first_id))
    return [
        *rows,
        rows[-1],
        (first_id + 3, generate_text(-3, 30)),
        (None, generate_text(-4, 30)),
    ]


def create_documents_df(spark: SparkSession, rows: Rows) -> DataFrame:
    """Create a documents DataFrame from `rows`, with `CONFLICTING_COLUMNS` appended."""
    documents_df = spark.createDataFrame(
        _to_arrow_table("documents", rows)
    ).repartition(3)
    return documents_df.selectExpr(
        "*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS)
    )


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write each table as Parquet with `CONFLICTING_COLUMNS` appended, and return the directory path."""
    for name, rows in tables.items():
        table = _to_arrow_table(name, rows)
        for column in CONFLICTING_COLUMNS:
            table = table.append_column(column, pa.repeat("extra", len(rows)))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_table(data_dir: Path, name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(data_dir / f"{name}.parquet")
        .select(SCHEMAS[name])
        .to_pylist()
    ]


def sort_rows(rows) -> list[tuple]:
    """Sorted as `tests.support.rows` sorts."""
    return sorted(
        rows,
        key=lambda row: [
            (v is not None, repr(v) if isinstance(v, list) else v) for v in row
        ],
    )


def _to_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name], row)) for row in rows], pa.schema(SCHEMAS[name])
    )
