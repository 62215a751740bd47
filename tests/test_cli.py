"""End-to-end tests for the command-line interface."""

from __future__ import annotations

import pyarrow.parquet as pq

from tests.samples import document, land
from tests.support import rows
from wicketworks import cli
from wicketworks.layers import views
from wicketworks.plans import queries
from wicketworks.sources.warehouse import Warehouse


def test_build_refresh_compact_query_and_export(
    spark, landing_root, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(cli, "create_session", lambda: spark)
    landing_path = str(landing_root)
    warehouse_path = str(tmp_path / "warehouse")

    def run_cli(*args: str) -> str:
        cli.main(args)
        return capsys.readouterr().out

    land(landing_root, "1.json", document(1))
    run_cli("build", landing_path, warehouse_path)
    land(landing_root, "2.json", document(2, venue=None))
    run_cli("refresh", landing_path, warehouse_path, "--until-drained")

    assert "match_fact/000000002-added" in run_cli("compact", warehouse_path)
    assert "venue_id" in run_cli("audit", warehouse_path)
    assert "10 runs" in run_cli(
        "sql", warehouse_path, "SELECT sum(runs) || ' runs' FROM delivery_fact"
    )
    run_cli(
        "run", "team_results", warehouse_path, "--output", str(tmp_path / "results")
    )
    results = pq.read_table(tmp_path / "results").to_pylist()
    assert {row["team"]: row["won"] for row in results} == {"Otters": 2, "Wrens": 0}

    extract_path = str(tmp_path / "extract")
    run_cli("export", landing_path, warehouse_path, extract_path)
    assert rows(queries.build_warehouse(spark, extract_path)) == rows(
        views.scoreboard(Warehouse(spark, warehouse_path).read)
    )
    assert queries.extend_match_fact(spark, extract_path).isEmpty()


def test_list_prints_every_query_with_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(cli.all_queries()) and all(
        line.endswith(".") for line in lines
    )
