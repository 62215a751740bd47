"""Generate a small synthetic extract with frequent data quality problems.

Names and dates are sampled from small pools so that ties, duplicates and key collisions are common.
"""

from __future__ import annotations

import json
from datetime import date, timedelta
from itertools import product
from pathlib import Path
from random import Random

from tests import samples
from wicketworks import schema
from wicketworks.sources.extract import EXPORT_NAMES

TEAMS = ["Otters", "Wrens", "wrens", "Red Kites ", "Élan", "NA", "𝒵ebras", "Ｚebras"]
PERSON_NAMES = [
    "Ann",
    "ann",
    "A nn",
    "Bea",
    "O'Cy",
    'Di "D"',
    "Zoë",
    "Zoë",
    "a/b~c",
    "L" * 256,
]
DISMISSAL_KINDS = [
    "caught",
    "bowled",
    "run out",
    "stumped",
    "caught and bowled",
    "retired hurt",
    None,
]
EXTRAS = ["wides", "noballs", "byes", "legbyes", "penalty", "overthrow"]
DAYS = [
    date(2021, 12, 31),
    date(2022, 1, 1),
    date(2022, 1, 2),
    date(2023, 10, 20),
    date(2024, 2, 29),
]
INVALID_VALUES = [
    None,
    "",
    "null",
    "\\n",
    "007",
    " 7",
    "-7",
    7,
    -1,
    2.5,
    True,
    "true",
    [],
    [7],
    {},
    {"name": "x"},
]
MALFORMED_JSON_TEXTS = [
    "",
    " \n",
    "<html>",
    '{"meta": {',
    "{} {}",
    "{},{}",
    "[]]",
    "{}] trailing",
    "{'meta': {}}",
]
EDGE_CASE_JSON_TEXTS = [
    "[]",
    " null ",
    "7",
    '"{}"',
    "[[]]",
    '[7, null, "{}", {"Meta": {}}]',
]


def write_extract(folder: Path, seed: int | None) -> Path:
    """Write all extract tables. The tables are empty if `seed` is None."""
    records_by_table = {} if seed is None else _generate_tables(Random(seed))
    for table, name in EXPORT_NAMES.items():
        samples.append_file(
            folder / f"{name}.parquet", table, records_by_table.get(table, [])
        )
    return folder


def _generate_tables(rng: Random) -> dict:
    loads = [
        (rng.randint(4650, 4690), _generate_lineage(rng, index)) for index in range(90)
    ]
    headers, rosters, deliveries = [], [], []
    for match_number, lineage in loads:
        header, teams = _generate_header(rng, match_number, lineage)
        headers += [header] * (rng.random() < 0.95)
        if rng.random() < 0.9:
            team_players = [
                (team, name)
                for team in teams
                for name in rng.choices(PERSON_NAMES, k=3)
            ]
            rosters += [
                {**samples.roster_row(match_number, *team_player), **lineage}
                for team_player in team_players
            ]
        deliveries += _generate_deliveries(rng, match_number, lineage, teams)
    rosters.append(samples.roster_row(1, "Strays", "Ann"))
    deliveries.append(samples.delivery_row(2, runs=-1200, over_no=120))
    venue = {"venue_name": "Mill Lane", "city": "NA"}
    files = _generate_landed_files(rng)
    # The earlier snapshot omits some files and gives others different content, with the same or a shifted timestamp.
    modified_files = [
        {
            **file,
            "file_text": other["file_text"],
            "modified_ts": file["modified_ts"] + timedelta(seconds=index % 3 - 1),
        }
        for index, (file, other) in enumerate(zip(files[1::3], files[2::3]))
    ]
    return {
        schema.LANDED_FILES: files,
        schema.EARLIER_FILES: files[::3] + modified_files,
        schema.MATCH_RAW: _generate_raw_rows(rng),
        schema.MATCH_CLEAN: headers,
        schema.PLAYER_CLEAN: rosters,
        schema.DELIVERY_CLEAN: deliveries,
        schema.LOADED_MATCHES: [
            {
                "match_id": match_number,
                "fact_name": rng.choice(["match_fact", "delivery_fact", "Match_Fact"]),
            }
            for match_number, _ in loads[:40]
        ],
        schema.TEAM_DIM: [
            {"team_id": team_id, "team_name": name}
            for team_id, name in {2: "Wrens", 5: "Gone", 7: "Wrens"}.items()
        ],
        schema.PLAYER_DIM: [
            {"player_id": 3 * index + 1, "team_id": team_id, "player_name": name}
            for index, (team_id, name) in enumerate(
                [(2, "Ann"), (2, "Ann"), (7, "Bea"), (8, "Ann"), (9, "Bea")]
            )
        ],
        schema.VENUE_DIM: [
            {**venue, "venue_id": 4, "capacity": 900},
            {**venue, "venue_id": 6, "pitch": "dry"},
        ],
    }


def _generate_lineage(rng: Random, index: int) -> dict:
    return {
        "stg_file_name": f"{rng.choice('aAb')}.json",
        "stg_file_row_number": index + 1,
        "stg_file_hashkey": str(index),
        "stg_modified_ts": samples.START + timedelta(days=rng.choice([-800, 0, 0, 5])),
    }


def _generate_header(
    rng: Random, match_number: int, lineage: dict
) -> tuple[dict, list[str]]:
    teams = rng.choices(TEAMS, [8, 5, 1, 1, 1, 1, 1, 1], k=2)
    fields = {
        "match_type_number": match_number,
        "event_name": "Cup",
        "gender": "female",
        "event_date": rng.choice(DAYS),
        "match_type": rng.choice(["T20", "ODI", "NA"]),
        "season": rng.choice(["2023", "2023/24"]),
        "team_type": rng.choice(["club", "international"]),
        "overs": rng.choice([0, 3, 4, 4]),
        "balls_per_over": rng.choice([1, 2]),
        "city": rng.choice(["Fenwold", "NA"]),
        "venue": rng.choice(["Mill Lane", "The Rec"]),
        "first_team": teams[0],
        "second_team": teams[1],
        "match_result": rng.choice(["Result Declared", "Tie", "draw"]),
        "toss_winner": rng.choice([*teams, "Élan", "Nobody"]),
        "toss_decision": rng.choice(["Bat", "Field"]),
        "match_referee": rng.choice(PERSON_NAMES),
    }
    fields = {
        name: None if rng.random() < 0.07 else value for name, value in fields.items()
    }
    winner = rng.choice([*teams, *teams, "Otters", "NA", "Nobody"])
    return samples.header_row(match_number, **fields, **lineage, winner=winner), teams


def _generate_deliveries(
    rng: Random, match_number: int, lineage: dict, teams: list[str]
) -> list[dict]:
    rows = []
    for innings_no, over_no in product(
        range(1, rng.choice([1, 2, 3, 3, 3, 5])), range(1, 5)
    ):
        for ball_no in range(1, rng.randint(1, 4)):
            ball = {
                **{
                    "innings_no": innings_no,
                    "over_no": over_no,
                    "ball_no": ball_no,
                    **lineage,
                },
                **{role: rng.choice(PERSON_NAMES) for role in schema.PLAYER_ROLES},
                **{
                    name: rng.choice([0, 0, 0, 1, 4, 6, 55, None])
                    for name in ("runs", "extras", "total")
                },
                "country": teams[innings_no % 2] if rng.random() < 0.95 else "Strays",
                "is_legal": rng.random() < 0.8,
            }
            extras = rng.sample(EXTRAS, rng.choice([0, 0, 1, 2])) or [None]
            dismissed = rng.choices(
                [*PERSON_NAMES, ball["batter"], None], k=rng.choice([0, 0, 1, 2])
            ) or [None]
            for (extra_pos, extra_type), (wicket_pos, player_out) in product(
                enumerate(extras), enumerate(dismissed)
            ):
                fielders = [
                    {"name": name}
                    for name in rng.choices(["Ann", "Bea", None], k=rng.randint(0, 3))
                ]
                entry = {
                    **{
                        "extra_pos": extra_pos,
                        "extra_type": extra_type,
                        "wicket_pos": wicket_pos,
                    },
                    "extra_runs": extra_type and rng.choice([1, 5, None]),
                    "player_out": player_out,
                    "player_out_kind": rng.choice(DISMISSAL_KINDS),
                    "player_out_fielders": rng.choice([fielders, fielders, None]),
                }
                rows += [samples.delivery_row(match_number, **ball, **entry)] * (
                    rng.random() < 0.97
                )
    return rows


def _generate_document(rng: Random) -> dict:
    def generate_ball() -> dict:
        wicket = {
            "player_out": rng.choice(PERSON_NAMES),
            "kind": rng.choice(DISMISSAL_KINDS),
        }
        wickets = [
            {
                **wicket,
                "fielders": [{"name": name} for name in rng.sample(PERSON_NAMES, 2)],
            }
        ]
        extras = dict.fromkeys(
            rng.sample([*EXTRAS, "null"], rng.choice([0, 0, 1, 2])), 1
        )
        return samples.ball(
            *rng.sample(PERSON_NAMES, 3),
            rng.randint(0, 6),
            extras,
            wickets * rng.randint(0, 2),
        )

    teams = rng.sample([*TEAMS, "null"], 2)
    match_innings = [
        samples.innings(
            team,
            *([generate_ball() for _ in range(rng.randint(0, 3))] for _ in range(3)),
            powerplays=[{"from": 0.1, "to": 0.6}, {"from": 0.1, "to": 1.6}][
                : rng.randint(0, 2)
            ],
            target={
                "runs": rng.choice([3, 12, 21]),
                "overs": rng.choice([0, 0.1, 0.7, 3]),
            },
        )
        for team in teams
    ]
    players = {team: rng.choices(PERSON_NAMES, k=3) for team in teams}
    document = samples.document(
        rng.choice([4667, "4667", *range(4680, 4700)]),
        teams,
        match_innings,
        rng.randint(1, 2),
        match_type=rng.choice(["T20", "ODI"]),
        dates=[
            rng.choice(
                ["2024-02-29", "2023-02-29", "2023-1-5", "2023-01-05T10", "2023-01-05"]
            )
        ],
        event={"name": "Cup", "stage": "Final", "match_number": rng.choice([3, None])},
        toss={
            "winner": teams[0],
            "decision": rng.choice(["bat", "FIELD first", "re-toss"]),
        },
        outcome=rng.choice(
            [
                {"winner": teams[1], "method": "D/L"},
                {"result": "tie"},
                {"result": "no result"},
            ]
        ),
        players=players,
        registry={"people": {name: rng.randint(1, 400) for name in PERSON_NAMES[:7]}},
    )
    return _corrupt_value(rng, document, chance=0)


def _corrupt_value(rng: Random, value, chance: float = 0.04):
    """Recursively corrupt a value by randomly dropping fields and substituting invalid values."""
    if rng.random() < chance:
        return rng.choice(INVALID_VALUES)
    if isinstance(value, dict):
        return {
            key: _corrupt_value(rng, child)
            for key, child in value.items()
            if rng.random() > 0.02
        }
    return (
        [_corrupt_value(rng, child) for child in value]
        if isinstance(value, list)
        else value
    )


def _generate_raw_rows(rng: Random) -> list[dict]:
    documents = [_generate_document(rng) for _ in range(45)]
    records = [
        {field: json.dumps(doc.get(field)) for field in schema.ROOT_FIELDS}
        for doc in documents + documents[:5]
    ]
    for record, field in zip(records[10:], schema.ROOT_FIELDS * 2):
        record[field] += rng.choice([" trailing", "]", ", 1"])
    return [
        {**record, **_generate_lineage(rng, index)}
        for index, record in enumerate(records)
    ]


def _generate_landed_files(rng: Random) -> list[dict]:
    texts = [
        json.dumps(
            _generate_document(rng), indent=rng.choice([None, 1]), ensure_ascii=False
        )
        for _ in range(25)
    ]
    texts += [
        json.dumps([_generate_document(rng), 7, _generate_document(rng)])
        for _ in range(5)
    ]
    texts += [
        *texts[:3],
        f"\n {texts[3]}\t\r\n",
        texts[4] * 2,
        *MALFORMED_JSON_TEXTS,
        *EDGE_CASE_JSON_TEXTS,
    ]
    folders = ["cricket/json"] * 4 + [
        "cricket/json/a b/k=v/c/d",
        "cricket/json/_old",
        "cricket/jsonl",
        "Cricket/json",
    ]
    names = ["m", "m", "m", "é %20+#", "[x]{y}*", "_m", ".m"]
    return [
        {
            "file_name": f"{rng.choice(folders)}/{rng.choice(names)}{index}.json",
            "modified_ts": samples.START
            + timedelta(seconds=rng.choice([-(10**8), 0, 0, 299, 300])),
            "file_text": text,
        }
        for index, text in enumerate(texts)
    ]
