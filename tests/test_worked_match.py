"""Test reports, audits and profiles against hand-calculated results for one small synthetic match.

Otters, first over (Xia):  Ann 4 | wide | Ann 6 off a no-ball | Ann caught by Yul
        second over (Yul): Bea 1 | no-ball and 2 byes to Cal | Cal 1, with Bea run out by Xia and Yul   17 for 2
Wrens,  first over (Ann):  Xia 0 | a leg bye, completing a two-ball maiden over
        second over (Bea): Yul 6 | Yul bowled                                                            7 for 1
"""

from __future__ import annotations

from datetime import date

import pytest
from pytest import approx

from tests.samples import (
    START,
    append_file,
    ball,
    delivery_row,
    document,
    header_row,
    innings,
    land,
)
from tests.support import rows
from wicketworks import schema
from wicketworks.catalog import all_queries
from wicketworks.plans import build
from wicketworks.sources.extract import EXPORT_NAMES
from wicketworks.sources.landing import LandingZone
from wicketworks.sources.warehouse import Warehouse

QUERIES = all_queries()

EXPECTED = {
    "innings_scorecard": [
        (1, 1, "Otters", 17, 2, 4, 5, 1, 1, 25.5),
        (1, 2, "Wrens", 7, 1, 4, 1, 0, 1, 10.5),
    ],
    "batting_scorecard": [
        (1, 1, "Ann", 10, 2, 1, 1, "caught", 1),
        (1, 1, "Bea", 1, 1, 0, 0, "run out", 2),
        (1, 1, "Cal", 1, 1, 0, 0, "not out", None),
        (1, 2, "Xia", 0, 2, 0, 0, "not out", None),
        (1, 2, "Yul", 6, 2, 0, 1, "bowled", 2),
    ],
    "batting_career": [
        ("Otters", "Ann", "T20", 1, 10, 10, 0, 0, 2, 1, 10.0, 500.0),
        ("Otters", "Bea", "T20", 1, 1, 1, 0, 0, 1, 1, 1.0, 100.0),
        ("Otters", "Cal", "T20", 1, 1, 1, 0, 0, 1, 0, None, 100.0),
        ("Wrens", "Xia", "T20", 1, 0, 0, 0, 0, 2, 0, None, 0.0),
        ("Wrens", "Yul", "T20", 1, 6, 6, 0, 0, 2, 1, 6.0, 300.0),
    ],
    "bowling_career": [
        ("Otters", "Ann", "T20", 2, 0, 0, 1, 0.0),
        ("Otters", "Bea", "T20", 2, 6, 1, 0, 18.0),
        ("Wrens", "Xia", "T20", 2, 12, 1, 0, 36.0),
        ("Wrens", "Yul", "T20", 2, 3, 0, 0, 9.0),
    ],
    "fielding_career": [("Wrens", "Xia", 0, 0, 1, 1), ("Wrens", "Yul", 1, 0, 1, 1)],
    "partnerships": [
        (1, 1, 1, "Ann", "Bea", 4, 12, 12, 1, False),
        (1, 1, 2, "Bea", "Cal", 3, 5, 17, 2, False),
        (1, 2, 1, "Xia", "Yul", 4, 7, 7, 2, False),
    ],
    "points_table": [
        ("Cup", "2023/24", "T20", "female", "Otters", 1, 1, 2, approx(15), 1),
        ("Cup", "2023/24", "T20", "female", "Wrens", 1, 0, 0, approx(-15), 2),
    ],
    "powerplay_scoring": [
        ("Otters", False, 3, 5, 1, approx(5 / 3)),
        ("Otters", True, 4, 12, 1, 3.0),
    ],
    "chase_outcomes": [("T20", 9, 1, 0, 0, 0.0)],
    # Three balls, one of which produces two rows.
    "audit_unlisted_players": [(1, "Cal", 4, None)],
    "audit_score_reconciliation": [],
    "audit_over_lengths": [],
    "audit_dropped_matches": [],
}


def out(player: str, kind: str, *fielders: str) -> list[dict]:
    return [
        {
            "player_out": player,
            "kind": kind,
            "fielders": [{"name": name} for name in fielders],
        }
    ]


@pytest.fixture(scope="module")
def worked_match(spark, tmp_path_factory) -> str:
    first_innings = innings(
        "Otters",
        [
            ball(runs=4),
            ball(extras={"wides": 1}),
            ball(runs=6, extras={"noballs": 1}),
            ball(wickets=out("Ann", "caught", "Yul")),
        ],
        [
            ball("Bea", "Yul", "Cal", runs=1),
            ball("Cal", "Yul", "Bea", extras={"noballs": 1, "byes": 2}),
            ball(
                "Cal", "Yul", "Bea", runs=1, wickets=out("Bea", "run out", "Xia", "Yul")
            ),
        ],
        powerplays=[{"from": 0.1, "to": 0.4}],
    )
    second_innings = innings(
        "Wrens",
        [ball("Xia", "Ann", "Yul"), ball("Xia", "Ann", "Yul", extras={"legbyes": 1})],
        [
            ball("Yul", "Bea", "Xia", runs=6),
            ball("Yul", "Bea", "Xia", wickets=out("Yul", "bowled")),
        ],
        target={"runs": 18, "overs": 2},
    )
    root = tmp_path_factory.mktemp("worked")
    warehouse = Warehouse.scratch(spark)
    info = {
        "overs": 2,
        "balls_per_over": 2,
        "event": {"name": "Cup"},
        "gender": "female",
    }
    land(root, "1.json", [document(played=[first_innings, second_innings], **info)] * 2)
    build.build_warehouse(LandingZone(spark, str(root)), warehouse)
    return warehouse.folders.root


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_hand_calculated_results(spark, worked_match, name):
    assert rows(QUERIES[name].run(spark, worked_match)) == EXPECTED[name]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Return a query runner for an extract where match 1 was re-sent with a new date and match 2 has no deliveries."""
    files = {
        "none": "[]",
        "two": '[{"meta": {}, "info": {}, "innings": []}, 5]',
        "cut off": "[",
    }
    records_by_table = {
        schema.LANDED_FILES: [
            {
                "file_name": f"cricket/json/{name}",
                "modified_ts": START,
                "file_text": text,
            }
            for name, text in files.items()
        ],
        schema.MATCH_CLEAN: [
            header_row(1, overs=50, balls_per_over=6),
            header_row(
                1, load=5, overs=None, balls_per_over=6, event_date=date(2024, 2, 29)
            ),
            header_row(
                2, overs=20, balls_per_over=6, first_team="Zebras", second_team="Adders"
            ),
        ],
        schema.DELIVERY_CLEAN: [
            delivery_row(1, runs=4),
            delivery_row(1, runs=1, country="Wrens", innings_no=2),
        ],
        schema.TEAM_DIM: [
            {"team_id": i, "team_name": name}
            for i, name in enumerate(["Otters", "Wrens", "Adders"])
        ],
        schema.PLAYER_DIM: [{"player_id": 1, "team_id": 6, "player_name": "Ann"}],
    }
    extract_dir = tmp_path_factory.mktemp("extract")
    for table, records in records_by_table.items():
        append_file(extract_dir / f"{EXPORT_NAMES[table]}.parquet", table, records)
    return lambda query_name: QUERIES[query_name].run(spark, str(extract_dir))


def test_legacy_scores_include_each_header_revision_and_matches_without_deliveries(run):
    score_columns = ("match_id", "total_score_by_team_a", "total_score_by_team_b")
    assert rows(run("legacy_scores"), *score_columns) == [
        (1, 4, 1),
        (1, 4, 1),
        (2, 0, 0),
    ]


def test_legacy_measures_match_every_legacy_fact_row(spark, data_root):
    fact_df = QUERIES["legacy_match_fact"].run(spark, str(data_root / "sf0.01"))
    for query_name in (
        "legacy_overs",
        "legacy_balls_and_wickets",
        "legacy_extras",
        "legacy_scores",
    ):
        measures_df = (
            QUERIES[query_name]
            .run(spark, str(data_root / "sf0.01"))
            .drop(*schema.SIDES.values())
        )
        assert fact_df.select(*measures_df.columns).exceptAll(measures_df).isEmpty()


def test_file_with_empty_json_array_is_readable(run):
    assert rows(run("documents_per_file")) == [
        ("cricket/json/none", 0, 0),
        ("cricket/json/two", 2, 1),
    ]


def test_misstated_match_lengths_include_null_overs(run):
    assert rows(run("misstated_match_lengths"), "overs") == [(None,), (20,)]


def test_next_team_ids_match_ids_assigned_by_load(run):
    new_teams = rows(
        run("extend_team_dim").filter("stored_id IS NULL"), "team_id", "team_name"
    )
    assert rows(run("next_team_ids")) == new_teams == [(7, "Zebras")]


def test_team_directory_is_sorted_by_name(run):
    assert [row.team_name for row in run("team_directory").collect()] == [
        "Adders",
        "Otters",
        "Wrens",
        "Zebras",
    ]
