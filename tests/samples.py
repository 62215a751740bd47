"""Builders for small test inputs. All teams, people, places and corrupted text are synthetic."""

from __future__ import annotations

import json
import os
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wicketworks import schema
from wicketworks.layers.history import History
from wicketworks.schema import Table

START = datetime(2024, 3, 1, 12)


def ball(
    batter="Ann", bowler="Xia", non_striker="Bea", runs=0, extras=None, wickets=None
) -> dict:
    extra_runs = sum((extras or {}).values())
    run_breakdown = {"batter": runs, "extras": extra_runs, "total": runs + extra_runs}
    optional_fields = {
        name: value
        for name, value in {"extras": extras, "wickets": wickets}.items()
        if value
    }
    return {
        "batter": batter,
        "bowler": bowler,
        "non_striker": non_striker,
        "runs": run_breakdown,
        **optional_fields,
    }


def innings(team: str, *overs: list, **fields) -> dict:
    return {
        "team": team,
        "overs": [{"over": i, "deliveries": balls} for i, balls in enumerate(overs)],
        **fields,
    }


def document(
    match_number=1, teams=("Otters", "Wrens"), played=None, revision=1, **info
) -> dict:
    """Build a match document. By default the first team wins 4-1; `played` overrides the innings."""
    first_team, second_team = teams
    header = {
        "match_type_number": match_number,
        "match_type": "T20",
        "dates": ["2024-02-28"],
        "season": "2023/24",
        "overs": 20,
        "balls_per_over": 6,
        "city": "Fenwold",
        "venue": "Mill Lane",
        "teams": [first_team, second_team],
        "toss": {"winner": second_team, "decision": "field"},
        "outcome": {"winner": first_team},
        "officials": {"match_referees": ["Rae"], "umpires": ["Uma", "Udo"]},
        "players": {first_team: ["Ann", "Bea"], second_team: ["Xia", "Yul"]},
    }
    if played is None:
        played = [
            innings(first_team, [ball(runs=4)]),
            innings(second_team, [ball("Xia", "Ann", "Yul", runs=1)]),
        ]
    return {
        "meta": {"revision": revision},
        "info": {**header, **info},
        "innings": played,
    }


def land(root: Path, name: str, content, minute: float = 0) -> None:
    """Write a match file to the landing zone, as indented JSON unless `content` is text or bytes."""
    path = Path(root) / "cricket" / "json" / name
    path.parent.mkdir(parents=True, exist_ok=True)
    payload = (
        content if isinstance(content, (str, bytes)) else json.dumps(content, indent=1)
    )
    path.write_bytes(payload if isinstance(payload, bytes) else payload.encode())
    mtime = (START + timedelta(minutes=minute)).replace(tzinfo=UTC).timestamp()
    os.utime(path, (mtime, mtime))


def lineage(load: int) -> dict:
    return {
        "stg_file_name": f"{load}.json",
        "stg_file_row_number": 1,
        "stg_file_hashkey": f"key{load}",
        "stg_modified_ts": START + timedelta(minutes=load),
    }


def raw_row(content: dict, load: int) -> dict:
    """Build a raw table row. Root fields passed as strings are treated as already serialized JSON."""
    root_fields = {
        name: value if isinstance(value, str) else json.dumps(value)
        for name, value in content.items()
    }
    return {**root_fields, **lineage(load)}


def header_row(match_number, load=None, **fields) -> dict:
    defaults = {
        "match_stage": "NA",
        "event_date": date(2024, 2, 28),
        "match_type": "T20",
        "season": "2024",
        "team_type": "club",
        "overs": 20,
        "city": "Fenwold",
        "venue": "Mill Lane",
        "first_team": "Otters",
        "second_team": "Wrens",
        "match_result": "Result Declared",
        "winner": "Otters",
        "toss_winner": "Wrens",
        "toss_decision": "Field",
        "match_referee": "Rae",
    }
    return {
        "match_type_number": match_number,
        **defaults,
        **lineage(match_number if load is None else load),
        **fields,
    }


def roster_row(match_number, country, player_name, load=None) -> dict:
    record = {
        "match_type_number": match_number,
        "country": country,
        "player_name": player_name,
    }
    return {**record, **lineage(match_number if load is None else load)}


def delivery_row(match_number, load=None, runs=0, **fields) -> dict:
    defaults = {
        **{"country": "Otters", "bowler": "Xia", "batter": "Ann", "non_striker": "Bea"},
        **{
            "innings_no": 1,
            "over_no": 1,
            "ball_no": 1,
            "extra_pos": 0,
            "wicket_pos": 0,
        },
        **{"runs": runs, "extras": 0, "total": runs, "is_legal": True},
    }
    return {
        "match_type_number": match_number,
        **defaults,
        **lineage(match_number if load is None else load),
        **fields,
    }


def create_arrow_table(table: Table, records: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(records, to_arrow_schema(StructType.fromDDL(table.ddl)))


def create_df(spark: SparkSession, table: Table, records: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(table, records), StructType.fromDDL(table.ddl)
    )


def create_raw_df(spark: SparkSession, *documents: dict) -> DataFrame:
    return create_df(
        spark,
        schema.MATCH_RAW,
        [raw_row(doc, load) for load, doc in enumerate(documents)],
    )


def create_history(
    spark: SparkSession, headers=(), rosters=(), deliveries=()
) -> History:
    records_by_table = dict(zip(schema.CLEAN_TABLES, (headers, rosters, deliveries)))
    return History(lambda table: create_df(spark, table, list(records_by_table[table])))


def append_file(folder: Path, table: Table, records: list[dict]) -> None:
    """Add one Parquet file to a directory, simulating the upstream writer of a streaming file source."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(table, records),
        folder / f"part-{len(list(folder.iterdir()))}.parquet",
    )
