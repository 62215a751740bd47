"""Tests for ingesting files on disk into the raw and clean tables. The malformed files are synthetic."""

from __future__ import annotations

import json
import os
from datetime import timedelta
from unittest.mock import Mock

import pyarrow as pa
import pytest
from hypothesis import strategies as st

from tests.samples import (
    START,
    ball,
    delivery_row,
    document,
    create_df,
    header_row,
    create_history,
    innings,
    land,
    create_raw_df,
)
from tests.support import counts, rows
from wicketworks import schema
from wicketworks.layers import clean
from wicketworks.layers.history import History
from wicketworks.options import ReadOptions
from wicketworks.plans import build, ingest
from wicketworks.sources import file_tasks
from wicketworks.sources.landing import LandingZone


def test_listing_includes_empty_hidden_and_nested_files_but_not_sibling_directories(
    landing, landing_root
):
    names = [".hidden", "_old/1.json", "a b/c/d/e/é 100%.json", "empty.json"]
    for minute, name in enumerate(names):
        land(landing_root, name, "" if name == "empty.json" else "é", minute)
    land(landing_root, "../json2/other.json", "{}")
    assert rows(landing.listing(), "file_name", "size_bytes", "modified_ts") == [
        (
            f"cricket/json/{name}",
            0 if name == "empty.json" else 2,
            START + timedelta(minutes=minute),
        )
        for minute, name in enumerate(names)
    ]


def test_flat_directory_is_listed_lazily_in_batches(tmp_path, monkeypatch):
    for i in range(5):
        (tmp_path / str(i)).touch()
    entries = os.scandir(tmp_path)
    monkeypatch.setattr(file_tasks, "ENTRIES_PER_BATCH", 2)
    monkeypatch.setattr(file_tasks, "os", Mock(scandir=lambda path: entries))
    root_batch = pa.RecordBatch.from_pylist(
        [{"file_name": "", "is_folder": True}], file_tasks.ENTRY
    )
    batches = filter(
        len, file_tasks.list_folders(f"file:{tmp_path}", False, iter([root_batch]))
    )
    assert (len(next(batches)), len(list(entries))) == (2, 3)


def test_reads_single_file_and_treats_missing_directory_as_empty(spark, landing_root):
    land(landing_root, "1.json", "one")
    land(landing_root, "2.json", "two")
    assert rows(
        LandingZone(spark, str(landing_root), "cricket/json/2.json").read(), "file_text"
    ) == [("two",)]
    assert LandingZone(spark, str(landing_root), "nowhere").read().isEmpty()


@pytest.mark.parametrize("is_mounted", [True, False])
def test_restore_preserves_file_names_timestamps_and_content(
    spark, landing, is_mounted
):
    files = [
        ("cricket/json/a b/1.gz", START.replace(microsecond=123456), "é\r\n"),
        ("cricket/json/b", START, ""),
    ]
    landing.folders.is_mounted = is_mounted
    landing.restore(
        create_df(
            spark,
            schema.LANDED_FILES,
            [dict(zip(schema.LANDED_FILES.columns, row)) for row in files],
        )
    )
    assert rows(landing.read()) == files


def test_restore_rejects_path_traversal(spark, landing, tmp_path):
    archive_df = create_df(
        spark,
        schema.LANDED_FILES,
        [{"file_name": "../out", "modified_ts": START, "file_text": "x"}],
    )
    with pytest.raises(Exception, match="not a plain path"):
        landing.restore(archive_df)
    assert not (tmp_path / "out").exists()


def test_quarantines_invalid_records_with_their_text_and_loads_valid_records(
    landing, landing_root, warehouse
):
    valid = document()
    records = [
        valid,
        "x",
        {**valid, "meta": []},
        {**valid, "info": None},
        {**valid, "innings": "[]"},
        {**valid, "info": "7"},
    ]
    land(landing_root, "bulk.json", records)
    land(landing_root, "glued.json", "{}{}")
    land(landing_root, "latin.json", '"é"'.encode("latin-1"))
    land(landing_root, "none.json", "[]")
    ingest.load_raw(warehouse.increment(), landing.read())

    loaded = rows(warehouse.read(schema.MATCH_RAW), "stg_file_row_number", "info")
    assert [(row_number, json.loads(info)) for row_number, info in loaded] == [
        (1, valid["info"]),
        (6, "7"),
    ]
    rejects = rows(
        warehouse.read(schema.REJECTED_DOCUMENTS),
        "stg_file_row_number",
        "reason",
        "offending_text",
    )
    assert rejects[:2] == [(0, "invalid_json", '"�"'), (0, "invalid_json", "{}{}")]
    assert [(reason, json.loads(text)) for _, reason, text in rejects[2:]] == list(
        zip(["not_object", "bad_meta", "bad_info", "bad_innings"], records[1:])
    )


def test_rejects_json_encoded_string_in_place_of_object_or_array(
    landing, landing_root, warehouse
):
    land(landing_root, "1.json", '{"meta": "{}", "info": {}, "innings": []}')
    land(landing_root, "2.json", r'{"meta": {}, "info": {}, "innings": "[]"}')
    ingest.load_raw(warehouse.increment(), landing.read())
    assert rows(warehouse.read(schema.REJECTED_DOCUMENTS), "reason") == [
        ("bad_innings",),
        ("bad_meta",),
    ]


JSON_LEAVES = st.sampled_from(
    [
        "2.0",
        "1e2",
        "-0",
        "1" * 25,
        "true",
        "null",
        '"{}"',
        '" é"',
        r'"\"\u005d"',
        '"😀"',
        "[ ]",
    ]
)
JSON_OBJECTS = st.recursive(
    JSON_LEAVES,
    lambda values: st.lists(
        st.tuples(st.sampled_from(['"z"', '"a"']), values).map(": ".join), max_size=3
    ).map(lambda fields: f"{{{', '.join(fields)}}}"),
).map(lambda value: f'{{"x": {value}}}')


def test_null_tokens_and_match_id_are_configurable(spark, landing_root, warehouse):
    match_innings = [innings("Otters", [ball(extras={"N/A": 1}), ball(bowler="N/A")])]
    land(
        landing_root,
        "1.json",
        [
            document(1, played=match_innings, city="N/A"),
            document(1, match_type="ODI", city="null"),
        ],
    )
    options = ReadOptions(
        ["N/A"], "info.match_type_number + IF(info.match_type = 'ODI', 1000, 0)"
    )
    build.load_warehouse_incrementally(
        LandingZone(spark, str(landing_root), options=options), warehouse
    )
    assert rows(warehouse.read(schema.MATCH_CLEAN), "match_type_number", "city") == [
        (1, None),
        (1001, "null"),
    ]
    assert rows(
        warehouse.read(schema.DELIVERY_FACT).filter("match_id = 1"),
        "extra_type",
        "extra_runs",
    ) == [("None", 1)]


def test_load_raw_preserves_unknown_fields_and_hashes_file_content(
    landing, landing_root, warehouse
):
    content = document(weather={"celsius": 30.9, "notes": ["dry", None]})
    for name, text in {
        "a": json.dumps(content),
        "b": json.dumps(content),
        "c": json.dumps(content, indent=4),
    }.items():
        land(landing_root, name, text)
    ingest.load_raw(warehouse.increment(), landing.read())
    loaded = rows(
        warehouse.read(schema.MATCH_RAW),
        "stg_file_name",
        "stg_file_hashkey",
        *schema.ROOT_FIELDS,
    )
    assert all(
        dict(zip(schema.ROOT_FIELDS, map(json.loads, row[2:]))) == content
        for row in loaded
    )
    assert loaded[0][1] == loaded[1][1] != loaded[2][1]


def test_delivery_explodes_to_one_row_per_extra_and_wicket_pair(spark):
    wickets = [
        {"player_out": "Ann", "kind": "run out"},
        {"player_out": "Bea", "kind": "retired hurt"},
    ]
    over = [ball(), ball(extras={"noballs": 1, "byes": 4}, wickets=wickets)]
    deliveries_df = clean.delivery_rows(
        create_raw_df(spark, document(played=[innings("Otters", [], over)]))
    )
    assert rows(
        deliveries_df,
        "over_no",
        "ball_no",
        "extra_pos",
        "wicket_pos",
        "extra_type",
        "player_out",
        "is_legal",
    ) == [
        (2, 1, 0, 0, None, None, True),
        (2, 2, 0, 0, "byes", "Ann", False),
        (2, 2, 0, 1, "byes", "Bea", False),
        (2, 2, 1, 0, "noballs", "Ann", False),
        (2, 2, 1, 1, "noballs", "Bea", False),
    ]


def test_headers_label_results_and_fall_back_to_placeholders(spark):
    documents = [
        document(1, event={"match_number": 12, "stage": "Final"}),
        document(2, event={"stage": "Final"}, outcome={"result": "tie"}, city="null"),
        document(3, outcome={"result": "no result", "winner": ""}),
        document(4, outcome={"result": "draw"}),
    ]
    headers_df = clean.match_rows(create_raw_df(spark, *documents))
    assert rows(
        headers_df, "match_type_number", "match_stage", "match_result", "winner", "city"
    ) == [
        (1, "12", "Result Declared", "Otters", "Fenwold"),
        (2, "Final", "Tie", "NA", None),
        (3, "NA", "No Result", "NA", "Fenwold"),
        (4, "NA", "draw", "NA", "Fenwold"),
    ]


def test_clean_layer_quarantines_incomplete_rows_and_reports_duplicate_keys(
    spark, warehouse
):
    incomplete = document(
        1,
        played=[innings("Otters", [ball(), ball(bowler="")])],
        players={"Otters": ["Ann", None]},
    )
    build.build_clean_layer(create_raw_df(spark, document(9)), warehouse)
    build.build_clean_layer(create_raw_df(spark, incomplete, incomplete), warehouse)
    assert set(
        counts(
            warehouse, [*schema.CLEAN_TABLES, *ingest.QUARANTINE_TABLES.values()]
        ).values()
    ) == {2}
    assert rows(warehouse.read(schema.CONSTRAINT_VIOLATIONS)) == [
        ("match_detail_clean", "primary_key", "match_type_number", 2)
    ]


def test_routes_whole_documents_to_first_and_duplicate_tables(spark, warehouse):
    documents = [
        document(),
        document(),
        document(revision=2),
        document(match_type="ODI"),
        document(None),
    ]
    ingest.route_documents(warehouse.rebuild(), create_raw_df(spark, *documents))
    assert rows(warehouse.read(schema.FIRST_DOCUMENTS), "innings") == [
        (json.dumps(documents[0]["innings"]),)
    ]
    assert rows(
        warehouse.read(schema.DUPLICATE_DOCUMENTS), "stg_file_name", "status"
    ) == [
        ("1.json", "copy"),
        ("2.json", "revision"),
        ("3.json", "collision"),
        ("4.json", "no_number"),
    ]


def test_merge_revisions_upserts_latest_revision_and_is_idempotent(spark, warehouse):
    deliveries = [
        delivery_row(match_number, ball_no=ball_no, runs=2)
        for match_number in (1, 2)
        for ball_no in (1, 2, 3)
    ]
    history = create_history(spark, [header_row(1), header_row(2)], [], deliveries)
    latest = document(1, played=[innings("Otters", [ball(runs=6)])], revision=3)
    stale = document(1, revision=2)
    updates_df = create_raw_df(spark, latest, stale, document(3, played=[]))

    changes_df = ingest.merge_revisions(warehouse.rebuild(), history, updates_df)
    assert rows(changes_df) == [(1, "updated"), (2, "kept"), (3, "inserted")]
    assert (
        rows(warehouse.read(schema.DELIVERY_CLEAN), "match_type_number", "runs")
        == [(1, 6)] + [(2, 2)] * 3
    )

    merged_rows = [rows(warehouse.read(table)) for table in schema.CLEAN_TABLES]
    ingest.merge_revisions(warehouse.rebuild(), History(warehouse.read), updates_df)
    assert [rows(warehouse.read(table)) for table in schema.CLEAN_TABLES] == merged_rows
