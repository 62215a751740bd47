"""Tests for full and incremental loads of the dimension and fact tables."""

from __future__ import annotations

from datetime import date

import pytest

from tests.samples import (
    ball,
    delivery_row,
    document,
    create_df,
    header_row,
    create_history,
    innings,
    land,
    roster_row,
)
from tests.support import (
    assert_results_equal,
    counts,
    failing_at,
    list_published_parts,
    rows,
    rows_read,
    run_sql,
)
from wicketworks import schema
from wicketworks.audits.constraints import count_constraint_violations
from wicketworks.catalog import all_queries
from wicketworks.layers import dimensions, views
from wicketworks.plans import build, star
from wicketworks.schema import (
    DATE_DIM,
    DELIVERY_FACT,
    MATCH_FACT,
    PLAYER_DIM,
    TEAM_DIM,
    VENUE_DIM,
)


@pytest.fixture
def awkward(spark):
    """Match 1 is loaded twice and has a ball with two extras; 2 is a tie, 3 has no city and 4 has no deliveries."""
    headers = [
        header_row(1),
        header_row(1, load=9),
        header_row(2, winner="NA", match_result="Tie"),
        header_row(3, city=None),
        header_row(4),
    ]
    squads = {"Otters": ["Ann", "Bea"], "Wrens": ["Xia", "Ann"]}
    no_ball = {"runs": 4, "extras": 6, "total": 10, "is_legal": False}
    deliveries = [
        delivery_row(
            1,
            load_id,
            **no_ball,
            extra_pos=extra_pos,
            extra_type=extra_type,
            extra_runs=runs,
        )
        for load_id in (1, 9)
        for extra_pos, (extra_type, runs) in enumerate([("noballs", 1), ("penalty", 5)])
    ]
    rosters = [
        roster_row(1, team, name) for team, names in squads.items() for name in names
    ]
    return create_history(
        spark,
        headers,
        rosters,
        [*deliveries, delivery_row(2, runs=6), delivery_row(3, batter="Sub")],
    )


def test_facts_include_every_match_and_count_each_ball_once(awkward, warehouse):
    build.build_star_schema(awkward, warehouse)
    matches_df = views.matches(warehouse.read(MATCH_FACT), warehouse.read)
    measures = [
        f"{name}_by_team_a"
        for name in ("total_score", "bowls_played", "fours", "sixes")
    ]
    assert rows(matches_df, "match_id", "city", "winner", "total_overs", *measures) == [
        (1, "Fenwold", "Otters", 20, 10, 0, 1, 0),
        (2, "Fenwold", None, 20, 6, 1, 0, 1),
        (3, "NA", "Otters", 20, 0, 1, 0, 0),
        (4, "Fenwold", "Otters", 20, 0, 0, 0, 0),
    ]
    deliveries_df = views.deliveries(warehouse.read(DELIVERY_FACT), warehouse.read)
    assert rows(deliveries_df, "match_id", "batter", "runs + extra_runs") == [
        (1, "Ann", 5),
        (1, "Ann", 5),
        (2, "Ann", 6),
        (3, None, 0),
    ]
    assert warehouse.read(schema.CONSTRAINT_VIOLATIONS).isEmpty()


def test_legacy_facts_preserve_known_defects(awkward, warehouse):
    load = warehouse.rebuild()
    star.load_legacy_match_fact(load, awkward)
    star.load_legacy_delivery_fact(load, awkward)
    # Duplicates inflate the score: 2 headers * 2 loads * (a four repeated on 2 rows + 6 extras).
    assert rows(
        warehouse.read(schema.LEGACY_MATCH_FACT),
        "match_id",
        "total_overs",
        "total_score_by_team_a",
    ) == [(1, 50, 2 * 2 * (2 * 4 + 6))]
    assert (
        rows(warehouse.read(schema.LEGACY_DELIVERY_FACT), "match_id")
        == [(1,)] * 8 + [(2,)] * 2
    )


def test_rebuild_overwrites_every_table(spark, awkward, warehouse):
    build.build_star_schema(awkward, warehouse)
    build.build_star_schema(create_history(spark), warehouse)
    assert set(counts(warehouse, schema.STAR_TABLES).values()) == {0}


@pytest.mark.parametrize(
    "name",
    [
        "build_warehouse",
        "delivery_fact",
        "legacy_delivery_fact",
        "match_fact",
        "extend_star_schema",
        "dedup_resent_documents",
        "upsert_revised_matches",
        "stream_batting_totals",
        "player_duel_rank",
    ],
)
def test_results_match_sql_with_broadcast_disabled(
    spark, messy_extract, nothing_is_small, name
):
    query = all_queries()[name]
    assert_results_equal(
        query.run(spark, str(messy_extract)), run_sql(query.sql, messy_extract)
    )


def test_teams_are_sorted_by_name(spark, messy_extract):
    names = [
        row.team_name
        for row in all_queries()["dim_team"].run(spark, str(messy_extract)).collect()
    ]
    assert len(names) > 1 and names == sorted(names)


def test_preview_returns_ten_distinct_source_rows(spark, messy_extract):
    preview_rows = set(
        rows(all_queries()["match_preview"].run(spark, str(messy_extract)))
    )
    assert len(preview_rows) == 10 and preview_rows <= set(
        rows(run_sql("SELECT * FROM match_history", messy_extract))
    )


def test_dimension_load_is_idempotent_and_preserves_existing_members(
    spark, awkward, warehouse
):
    existing_records = {
        TEAM_DIM: [
            {"team_id": 3, "team_name": "Wrens"},
            {"team_id": 5, "team_name": "Wrens"},
        ],
        PLAYER_DIM: [
            {"player_id": 1, "team_id": 5, "player_name": "Xia"},
            {"player_id": 8, "team_id": 6, "player_name": "Ann"},
        ],
        VENUE_DIM: [
            {
                "venue_id": 2,
                "venue_name": "Mill Lane",
                "city": "Fenwold",
                "capacity": 900,
            }
        ],
    }
    for table, records in existing_records.items():
        warehouse.rebuild().write(table, create_df(spark, table, records))
    star.load_dimensions(
        warehouse.increment(), awkward.headers, awkward.rosters, awkward.headers
    )

    # Team ID 6 is skipped because an orphaned player row already references it.
    assert rows(warehouse.read(TEAM_DIM)) == [(3, "Wrens"), (5, "Wrens"), (7, "Otters")]
    assert rows(warehouse.read(PLAYER_DIM))[2:] == [
        (9, 3, "Ann"),
        (10, 7, "Ann"),
        (11, 7, "Bea"),
    ]
    assert rows(warehouse.read(VENUE_DIM), "venue_id", "city", "capacity") == [
        (2, "Fenwold", 900),
        (3, "NA", None),
    ]

    parts_before = list_published_parts(warehouse)
    star.load_dimensions(
        warehouse.increment(), awkward.headers, awkward.rosters, awkward.headers
    )
    assert list_published_parts(warehouse) == parts_before


def test_date_dimension_extends_in_both_directions_without_gaps(spark, warehouse):
    leap_day = date(2024, 2, 29)
    star.load_dimension_members(
        warehouse.rebuild(),
        DATE_DIM,
        dimensions.build_calendar_between(spark, leap_day, leap_day),
    )
    headers = [
        header_row(i, event_date=day)
        for i, day in enumerate([date(2024, 2, 28), date(2024, 3, 3), None])
    ]
    star.load_calendar(warehouse.increment(), create_history(spark, headers).headers)
    assert rows(
        warehouse.read(DATE_DIM),
        "dayofyear",
        "date_id",
        "dayofweek",
        "dayofweekname",
        "isweekend",
    ) == [
        (59, 2, 3, "Wed", False),
        (60, 1, 4, "Thu", False),
        (61, 3, 5, "Fri", False),
        (62, 4, 6, "Sat", True),
        (63, 5, 7, "Sun", True),
    ]
    with pytest.raises(ValueError, match="before it starts"):
        dimensions.build_calendar_between(spark, leap_day, date(2024, 1, 1))


def test_fact_load_recovers_from_partial_failure_and_is_idempotent(awkward, warehouse):
    def load_facts() -> None:
        star.load_match_fact(warehouse.increment(), awkward)
        star.load_delivery_fact(warehouse.increment(), awkward)

    with failing_at(DELIVERY_FACT):
        load_facts()
    assert counts(warehouse, [MATCH_FACT, DELIVERY_FACT]) == {
        "match_fact": 4,
        "delivery_fact": 0,
    }
    load_facts()
    parts_before = list_published_parts(warehouse)
    load_facts()
    assert list_published_parts(warehouse) == parts_before
    assert counts(warehouse, [MATCH_FACT, DELIVERY_FACT]) == {
        "match_fact": 4,
        "delivery_fact": 4,
    }


def test_revisions_update_facts_and_preserve_surrogate_keys(
    landing, landing_root, warehouse
):
    revised_doc = document(
        1, ("Adders", "Wrens"), [innings("Adders", [ball(runs=6)])], revision=2
    )
    land(landing_root, "all.json", [document(1), document(2), revised_doc, document(1)])
    build.build_warehouse(landing, warehouse)
    assert rows(build.apply_revisions(warehouse)) == [(1, "updated"), (2, "kept")]
    assert rows(warehouse.read(TEAM_DIM)) == [
        (1, "Otters"),
        (2, "Wrens"),
        (3, "Adders"),
    ]
    scoreboard = rows(
        views.scoreboard(warehouse.read),
        "match_id",
        "winner",
        "score_a",
        "delivery_rows",
    )
    assert scoreboard == [(1, "Adders", 6, 1), (2, "Otters", 4, 2)]
    build.build_warehouse(landing, warehouse)
    assert warehouse.read(schema.PROCESSED_DOCUMENTS).isEmpty()


def assert_report_is_current(warehouse) -> None:
    report = rows(warehouse.read(schema.CONSTRAINT_VIOLATIONS))
    assert report and report == rows(
        count_constraint_violations(warehouse.read, schema.STAR_TABLES)
    )


def test_revisions_rewrite_only_affected_partitions_and_maintain_quarantine(
    spark, landing, landing_root, warehouse
):
    invalid_innings = [innings("Otters", [ball(), ball(bowler="")])]
    unaffected_docs = [document(100_000 + i, city=None, toss=None) for i in range(3000)]
    land(landing_root, "far.json", unaffected_docs, minute=-10)
    build.build_warehouse(landing, warehouse)
    land(
        landing_root,
        "near.json",
        [
            document(1, played=invalid_innings, venue=None),
            document(2, played=invalid_innings),
        ],
    )
    land(
        landing_root,
        "again.json",
        [document(1, revision=2), document(2, revision=9, match_type="ODI")],
        minute=1,
    )
    build.load_warehouse_incrementally(landing, warehouse)
    assert_report_is_current(warehouse)
    unaffected_files = {
        path
        for path in warehouse.read(DELIVERY_FACT).inputFiles()
        if "match_range=1" in path
    }

    with failing_at(DELIVERY_FACT):
        build.apply_revisions(warehouse)
    with rows_read(spark) as rows_scanned:
        build.apply_revisions(warehouse)
    assert rows_scanned() < len(unaffected_docs)
    assert unaffected_files and unaffected_files < set(
        warehouse.read(DELIVERY_FACT).inputFiles()
    )
    scoreboard = rows(
        views.scoreboard(warehouse.read), "match_id", "match_type", "score_a"
    )
    assert scoreboard[:2] == [(1, "T20", 4), (2, "T20", 0)] and len(
        scoreboard
    ) == 2 + len(unaffected_docs)
    assert rows(warehouse.read(schema.REJECTED_DELIVERIES), "match_type_number") == [
        (2,)
    ]
    assert_report_is_current(warehouse)

    parts_before = list_published_parts(warehouse)
    assert (
        build.apply_revisions(warehouse).isEmpty()
        and list_published_parts(warehouse) == parts_before
    )


def test_extend_star_recovers_from_failures_and_updates_violation_report(
    awkward, warehouse
):
    awkward.headers = awkward.headers.replace("Rae", None)
    for table in (DELIVERY_FACT, schema.CONSTRAINT_VIOLATIONS):
        with failing_at(table):
            star.extend_star(warehouse, awkward)
    star.extend_star(warehouse, awkward)
    assert counts(warehouse, [MATCH_FACT, DELIVERY_FACT]) == {
        "match_fact": 4,
        "delivery_fact": 4,
    }
    assert_report_is_current(warehouse)
    parts_before = list_published_parts(warehouse)
    star.extend_star(warehouse, awkward)
    assert list_published_parts(warehouse) == parts_before


def test_counts_each_constraint_violation_type(spark):
    player = {"player_id": 1, "team_id": 1, "player_name": "Ann"}
    delivery = {"match_id": 5, "batter_id": 2, "bowler_id": 0}
    tables = {
        TEAM_DIM: [
            {"team_id": 1, "team_name": "Otters"},
            {"team_id": 1},
            {"team_name": "Wrens"},
        ],
        PLAYER_DIM: [player, {**player, "player_id": 2, "team_id": 2}],
        DELIVERY_FACT: [{**delivery, "player_out": "x" * size} for size in (255, 256)],
    }
    assert rows(
        count_constraint_violations(
            lambda table: create_df(spark, table, tables[table]), list(tables)
        )
    ) == [
        ("delivery_fact", "foreign_key", "bowler_id", 2),
        ("delivery_fact", "width", "player_out", 1),
        ("player_dim", "foreign_key", "team_id", 1),
        ("team_dim", "not_null", "team_id", 1),
        ("team_dim", "not_null", "team_name", 1),
        ("team_dim", "primary_key", "team_id", 2),
    ]
