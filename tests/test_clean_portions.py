"""Tests for batching when a file split has too much innings JSON for one task. The padded documents are synthetic."""

from __future__ import annotations

import pytest

from tests.samples import append_file, ball, document, innings, raw_row
from tests.support import rows
from wicketworks import schema
from wicketworks.options import ReadOptions
from wicketworks.plans import build, ingest, queries
from wicketworks.sources.extract import Extract
from wicketworks.streaming import refresh
from wicketworks.streaming.runner import await_queries

MATCHES = range(1, 81)


@pytest.fixture(scope="module")
def extract(spark, tmp_path_factory) -> Extract:
    """Write one small file of 80 one-megabyte documents, each with one valid delivery and one missing its bowler."""
    folder = tmp_path_factory.mktemp("padded")
    padded_innings = [
        innings("Otters", [ball(runs=4), ball(bowler=None)], commentary="x" * 2**20)
    ]
    raw_rows = [
        raw_row(document(match_number, played=padded_innings), match_number)
        for match_number in MATCHES
    ]
    append_file(folder / "raw_matches.parquet", schema.MATCH_RAW, raw_rows)
    return Extract(spark, str(folder))


def assert_complete_and_written_in_batches(deliveries_df) -> None:
    assert rows(deliveries_df, "match_type_number", "runs") == [
        (match_number, 4) for match_number in MATCHES
    ]
    assert len(deliveries_df.inputFiles()) > 1


def test_clean_layer_is_built_in_batches(extract, warehouse):
    build.build_clean_layer(extract.read(schema.MATCH_RAW), warehouse)
    assert_complete_and_written_in_batches(warehouse.read(schema.DELIVERY_CLEAN))
    assert warehouse.read(schema.REJECTED_DELIVERIES).count() == len(MATCHES)


def test_read_options_apply_to_every_batch(extract, warehouse):
    options = ReadOptions(match_id="info.match_type_number + 1000")
    ingest.load_clean(
        warehouse.rebuild(),
        options.attach(extract.read(schema.MATCH_RAW)),
        [schema.DELIVERY_CLEAN],
    )
    deliveries_df = warehouse.read(schema.DELIVERY_CLEAN)
    assert_complete_and_written_in_batches(
        deliveries_df.selectExpr(
            "match_type_number - 1000 AS match_type_number", "runs"
        )
    )


def test_clean_deliveries_query_runs_in_batches(spark, extract):
    assert_complete_and_written_in_batches(
        queries.clean_deliveries(spark, extract.folder)
    )


def test_large_micro_batch_is_split_and_processed_exactly_once(extract, warehouse):
    for _ in range(2):
        await_queries(
            refresh.start_clean_table_stream(
                extract.stream(schema.MATCH_RAW), warehouse, schema.DELIVERY_CLEAN
            )
        )
    assert_complete_and_written_in_batches(warehouse.read(schema.DELIVERY_CLEAN))
    assert warehouse.read(schema.REJECTED_DELIVERIES).count() == len(MATCHES)
