"""Warehouse table definitions: columns, keys and constraints.

Parquet does not enforce constraints. Loads quarantine clean-layer rows that are missing a required value, and
`wicketworks.audits.constraints` reports all other violations.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key constraint: `column` references the primary key of `parent`."""

    name: str
    column: str
    parent: Table


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema, keys and constraints.

    `limits` maps a column to the maximum absolute value (numbers) or maximum length (strings) that downstream
    consumers support. If `upsert_key` is set, a new row replaces the existing row with the same key, and the
    `live_if` predicate distinguishes active rows from tombstones. `ranged_by` names the match number column
    used for range partitioning.
    """

    layer: str
    name: str
    columns: Mapping[str, str]
    primary_key: str | None = None
    natural_key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    limits: Mapping[str, int] = field(default_factory=dict)
    upsert_key: tuple[str, ...] = ()
    live_if: str | None = None
    holds_documents: bool = False
    ranged_by: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )


def bigint_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "bigint")


def string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


MATCH_NUMBER = "match_type_number"
# A load is one ingestion of one document. These columns identify it and, in this order, sort loads chronologically.
LOAD_KEY = ("stg_modified_ts", "stg_file_name", "stg_file_row_number")
MATCH_LOAD_KEY = (MATCH_NUMBER, *LOAD_KEY)
# The `LOAD_KEY` columns in output order.
DOCUMENT_KEY = ("stg_file_name", "stg_file_row_number", "stg_modified_ts")
LINEAGE_COLUMNS = {
    "stg_file_name": "string",
    "stg_file_row_number": "bigint",
    "stg_file_hashkey": "string",
    "stg_modified_ts": "timestamp_ntz",
}
ROOT_FIELDS = ("meta", "info", "innings")
PLAYER_ROLES = ("bowler", "batter", "non_striker")

# Landing and raw layers

LANDED_FILES = Table(
    "land",
    "landed_files",
    {"file_name": "string", "modified_ts": "timestamp_ntz", "file_text": "string"},
    holds_documents=True,
)
# Snapshot of the landing zone as of a previous load.
EARLIER_FILES = Table(
    "land", "earlier_files", LANDED_FILES.columns, holds_documents=True
)
# Ingestion tracking: the files already ingested, and a digest of file names and timestamps per fully ingested day.
SEEN_FILES = Table(
    "land",
    "seen_files",
    {
        "file_name": "string",
        "modified_ts": "timestamp_ntz",
        "day": "date",
        "size_bytes": "bigint",
    },
)
DAY_DIGESTS = Table("land", "settled_days", {"day": "date", "digest": "bigint"})
# The three root fields are stored as JSON strings to preserve nested fields that are not used yet.
MATCH_RAW = Table(
    "raw",
    "match_raw_tbl",
    {**string_columns(*ROOT_FIELDS), **LINEAGE_COLUMNS},
    required=(*ROOT_FIELDS, *LINEAGE_COLUMNS),
    holds_documents=True,
)
_CLASSIFIED_DOCUMENT_COLUMNS = {
    **MATCH_RAW.columns,
    MATCH_NUMBER: "bigint",
    **string_columns("status", "first_file_name"),
}
FIRST_DOCUMENTS = Table(
    "raw",
    "first_documents",
    _CLASSIFIED_DOCUMENT_COLUMNS,
    primary_key=MATCH_NUMBER,
    holds_documents=True,
)
DUPLICATE_DOCUMENTS = Table(
    "raw", "duplicate_documents", _CLASSIFIED_DOCUMENT_COLUMNS, holds_documents=True
)

# Clean layer. `country` holds the team name for both national and club teams.

MATCH_CLEAN = Table(
    "clean",
    "match_detail_clean",
    {
        MATCH_NUMBER: "bigint",
        **string_columns("event_name", "match_stage"),
        "event_date": "date",
        **bigint_columns("event_year", "event_month", "event_day"),
        **string_columns("match_type", "season", "team_type"),
        "overs": "bigint",
        **string_columns("city", "venue", "gender", "first_team", "second_team"),
        **string_columns("match_result", "winner", "toss_winner", "toss_decision"),
        **LINEAGE_COLUMNS,
        "balls_per_over": "bigint",
        "match_referee": "string",
    },
    primary_key=MATCH_NUMBER,
    ranged_by=MATCH_NUMBER,
)
PLAYER_CLEAN = Table(
    "clean",
    "player_clean_tbl",
    {
        MATCH_NUMBER: "bigint",
        **string_columns("country", "player_name"),
        **LINEAGE_COLUMNS,
    },
    required=(MATCH_NUMBER, "country", "player_name"),
    foreign_keys=(ForeignKey("fk_match_id", MATCH_NUMBER, MATCH_CLEAN),),
    ranged_by=MATCH_NUMBER,
)
DELIVERY_CLEAN = Table(
    "clean",
    "delivery_clean_tbl",
    {
        MATCH_NUMBER: "bigint",
        "country": "string",
        "over_no": "bigint",
        **string_columns(*PLAYER_ROLES),
        **bigint_columns("runs", "extras", "total"),
        "extra_type": "string",
        "extra_runs": "bigint",
        **string_columns("player_out", "player_out_kind"),
        "player_out_fielders": "array<struct<name:string>>",
        **LINEAGE_COLUMNS,
        **bigint_columns("innings_no", "ball_no", "extra_pos", "wicket_pos"),
        "is_legal": "boolean",
    },
    required=(MATCH_NUMBER, "country", "over_no", *PLAYER_ROLES),
    foreign_keys=(ForeignKey("fk_delivery_match_id", MATCH_NUMBER, MATCH_CLEAN),),
    ranged_by=MATCH_NUMBER,
)

# Consumption layer: dimensions

DATE_DIM = Table(
    "consumption",
    "date_dim",
    {
        "date_id": "bigint",
        "full_dt": "date",
        **bigint_columns(
            "day", "month", "year", "quarter", "dayofweek", "dayofmonth", "dayofyear"
        ),
        "dayofweekname": "string",
        "isweekend": "boolean",
    },
    primary_key="date_id",
    natural_key=("full_dt",),
    limits={"dayofweekname": 3},
)
REFEREE_DIM = Table(
    "consumption",
    "referee_dim",
    {"referee_id": "bigint", **string_columns("referee_name", "referee_type")},
    primary_key="referee_id",
    natural_key=("referee_name", "referee_type"),
    required=("referee_name", "referee_type"),
)
TEAM_DIM = Table(
    "consumption",
    "team_dim",
    {"team_id": "bigint", "team_name": "string"},
    primary_key="team_id",
    natural_key=("team_name",),
    required=("team_name",),
)
PLAYER_DIM = Table(
    "consumption",
    "player_dim",
    {**bigint_columns("player_id", "team_id"), "player_name": "string"},
    primary_key="player_id",
    natural_key=("team_id", "player_name"),
    required=("team_id", "player_name"),
    foreign_keys=(ForeignKey("fk_team_player_id", "team_id", TEAM_DIM),),
)
VENUE_DIM = Table(
    "consumption",
    "venue_dim",
    {
        "venue_id": "bigint",
        **string_columns(
            "venue_name", "city", "state", "country", "continent", "end_names"
        ),
        "capacity": "bigint",
        "pitch": "string",
        "flood_light": "boolean",
        "established_dt": "date",
        **string_columns("playing_area", "other_sports", "curator"),
        "latitude": "decimal(10,6)",
        "longitude": "decimal(10,6)",
    },
    primary_key="venue_id",
    natural_key=("venue_name", "city"),
    required=("venue_name", "city"),
)
MATCH_TYPE_DIM = Table(
    "consumption",
    "match_type_dim",
    {"match_type_id": "bigint", "match_type": "string"},
    primary_key="match_type_id",
    natural_key=("match_type",),
    required=("match_type",),
)

# Consumption layer: facts

# Maps each side to the match header column that holds its team name.
SIDES = {"a": "first_team", "b": "second_team"}
# Per-side measures of the match fact, each mapped to the maximum value its declared precision allows.
SIDE_MEASURES = {
    "overs_played": 99,
    "bowls_played": 999,
    "extra_bowls_played": 999,
    "extra_runs_scored": 999,
    "fours": 999,
    "sixes": 999,
    "total_score": 999,
    "wicket_lost": 99,
}


def side_column(measure: str, side: str) -> str:
    return f"{measure}_by_team_{side}"


SIDE_LIMITS = {
    side_column(name, side): limit
    for side in SIDES
    for name, limit in SIDE_MEASURES.items()
}
_MATCH_KEYS = (
    "date_id",
    "referee_id",
    "team_a_id",
    "team_b_id",
    "match_type_id",
    "venue_id",
)

MATCH_FACT = Table(
    "consumption",
    "match_fact",
    {
        **bigint_columns(
            "match_id", *_MATCH_KEYS, "total_overs", "balls_per_over", *SIDE_LIMITS
        ),
        "toss_winner_team_id": "bigint",
        **string_columns("toss_decision", "match_result"),
        "winner_team_id": "bigint",
    },
    primary_key="match_id",
    required=(*_MATCH_KEYS, "toss_winner_team_id", "toss_decision", "match_result"),
    foreign_keys=(
        ForeignKey("fk_date", "date_id", DATE_DIM),
        ForeignKey("fk_referee", "referee_id", REFEREE_DIM),
        ForeignKey("fk_team_a", "team_a_id", TEAM_DIM),
        ForeignKey("fk_team_b", "team_b_id", TEAM_DIM),
        ForeignKey("fk_match_type", "match_type_id", MATCH_TYPE_DIM),
        ForeignKey("fk_venue", "venue_id", VENUE_DIM),
        ForeignKey("fk_toss_winner_team", "toss_winner_team_id", TEAM_DIM),
        ForeignKey("fk_winner_team", "winner_team_id", TEAM_DIM),
    ),
    limits={"total_overs": 999, "balls_per_over": 9, **SIDE_LIMITS},
    ranged_by="match_id",
)
_DELIVERY_STRING_COLUMNS = ("extra_type", "player_out", "player_out_kind")
_DELIVERY_COLUMNS = {
    **bigint_columns("match_id", "team_id", "bowler_id", "batter_id", "non_striker_id"),
    **bigint_columns("over_no", "runs", "extra_runs"),
    **string_columns(*_DELIVERY_STRING_COLUMNS),
}
DELIVERY_FACT = Table(
    "consumption",
    "delivery_fact",
    {
        **_DELIVERY_COLUMNS,
        **bigint_columns("innings_no", "ball_no", "extra_pos", "wicket_pos"),
        "is_legal": "boolean",
        "is_wicket": "boolean",
    },
    foreign_keys=(
        ForeignKey("fk_del_match_id", "match_id", MATCH_FACT),
        ForeignKey("fk_del_team", "team_id", TEAM_DIM),
        *(ForeignKey(f"fk_{role}", f"{role}_id", PLAYER_DIM) for role in PLAYER_ROLES),
    ),
    limits=dict.fromkeys(_DELIVERY_STRING_COLUMNS, 255),
    ranged_by="match_id",
)
LEGACY_MATCH_FACT = Table("consumption", "legacy_match_fact", MATCH_FACT.columns)
LEGACY_DELIVERY_FACT = Table("consumption", "legacy_delivery_fact", _DELIVERY_COLUMNS)
# Tracks the matches loaded into each fact table, for facts whose historical rows are stored elsewhere.
LOADED_MATCHES = Table(
    "consumption", "loaded_matches", {"match_id": "bigint", "fact_name": "string"}
)

# Quarantine and audit tables

REJECTED_DOCUMENTS = Table(
    "quarantine",
    "rejected_documents",
    {**LINEAGE_COLUMNS, **string_columns("reason", "offending_text")},
    holds_documents=True,
)
SKIPPED_DOCUMENTS = Table(
    "quarantine",
    "skipped_documents",
    {**LINEAGE_COLUMNS, MATCH_NUMBER: "bigint", "reason": "string"},
)
REJECTED_PLAYERS = Table(
    "quarantine", "rejected_players", PLAYER_CLEAN.columns, ranged_by=MATCH_NUMBER
)
REJECTED_DELIVERIES = Table(
    "quarantine", "rejected_deliveries", DELIVERY_CLEAN.columns, ranged_by=MATCH_NUMBER
)
# Skipped documents that have already been evaluated as candidate revisions.
PROCESSED_DOCUMENTS = Table(
    "audit", "weighed_documents", {name: LINEAGE_COLUMNS[name] for name in LOAD_KEY}
)
CONSTRAINT_VIOLATIONS = Table(
    "audit",
    "constraint_violations",
    {
        **string_columns("table_name", "constraint_kind", "column_name"),
        "violations": "bigint",
    },
)

CLEAN_TABLES = (MATCH_CLEAN, PLAYER_CLEAN, DELIVERY_CLEAN)
DIMENSIONS = (DATE_DIM, REFEREE_DIM, TEAM_DIM, PLAYER_DIM, VENUE_DIM, MATCH_TYPE_DIM)
STAR_TABLES = (*DIMENSIONS, MATCH_FACT, DELIVERY_FACT)
QUARANTINE_TABLES = (
    REJECTED_DOCUMENTS,
    SKIPPED_DOCUMENTS,
    REJECTED_PLAYERS,
    REJECTED_DELIVERIES,
)
TRACKING_TABLES = (SEEN_FILES, DAY_DIGESTS, PROCESSED_DOCUMENTS)
WAREHOUSE_TABLES = (
    MATCH_RAW,
    *CLEAN_TABLES,
    *STAR_TABLES,
    *QUARANTINE_TABLES,
    *TRACKING_TABLES,
    CONSTRAINT_VIOLATIONS,
)
