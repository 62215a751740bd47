"""DuckDB SQL equivalents of the profiling queries, run against an extract's tables."""

from __future__ import annotations

from wicketworks.layers.sql import (
    DOCUMENT,
    HISTORY,
    LANDING,
    LOAD,
    RAW,
    date,
    integer,
    items,
    keys,
    kind,
    text,
    total,
)
from wicketworks.plans.sql import (
    EXTEND_TEAM_DIM,
    LEGACY_SIDE_MEASURES,
    LOAD_REJECTS,
    per_side,
)

# Landing zone

_LINEAGE_COLUMNS = "file_name AS stg_file_name, file_row_number AS stg_file_row_number, modified_ts AS stg_modified_ts"

LANDING_FOLDERS = f"""
SELECT regexp_replace(file_name, '/?[^/]*$', '') AS folder, count(*) AS files,
    {total("strlen(file_text)")} AS total_bytes, max(modified_ts) AS newest
FROM landed_files GROUP BY ALL"""

DOCUMENTS_PER_FILE = f"""
WITH {LANDING}
SELECT file_name AS stg_file_name, count(file_row_number) AS documents,
    count(file_row_number) FILTER (reason IS NULL) AS loadable
FROM elements LEFT JOIN checked USING (file_name) GROUP BY ALL"""

BULK_FILE_CONTENTS = f"""
WITH {LANDING}
SELECT {_LINEAGE_COLUMNS}, {integer("document", "$.info.match_type_number")} AS match_type_number
FROM documents WHERE file_name IN (SELECT file_name FROM files WHERE json_type(content) = 'ARRAY')"""

DOCUMENTS_BY_CONTENT = f"""
WITH {LANDING}
SELECT file_name AS stg_file_name, file_row_number AS stg_file_row_number, hashkey AS stg_file_hashkey,
    modified_ts AS stg_modified_ts,
    first(file_name) OVER (PARTITION BY hashkey ORDER BY modified_ts, file_name) AS original_file_name
FROM documents"""

ROOT_SIZES = f"""
WITH {LANDING}
SELECT {_LINEAGE_COLUMNS}, IF({kind("document", "$.meta")} = 'object', len({keys("document", "$.meta")}), NULL) AS meta_fields,
    IF({kind("document", "$.info")} = 'object', len({keys("document", "$.info")}), NULL) AS info_fields,
    IF({kind("document", "$.innings")} = 'array', len({items("document", "$.innings")}), NULL) AS innings_count
FROM documents"""

LOAD_OUTCOMES = f"""
SELECT outcome, count(*) AS records
FROM ((WITH {LANDING} SELECT 'loaded' AS outcome FROM loadable) UNION ALL SELECT reason FROM ({LOAD_REJECTS}))
GROUP BY ALL"""

# Raw documents

_POSITION_COLUMNS = f"{DOCUMENT}, innings_no, over_no, ball_no"

NULL_TOKEN_USAGE = rf"""
WITH {RAW}
SELECT field_name, json_extract_string(info, '$.' || field_name) AS token, count(*) AS documents
FROM (SELECT info, unnest(['match_type', 'season', 'team_type', 'overs', 'city', 'venue']) AS field_name FROM raw)
WHERE token IN ('', 'null', '\n') GROUP BY ALL"""

DOCUMENT_VERSIONS = f"""
WITH {RAW}
SELECT {DOCUMENT}, {text("meta", "$.data_version")} AS data_version, {date("meta", "$.created")} AS created,
    {integer("meta", "$.revision")} AS revision
FROM raw"""

VICTORY_MARGINS = f"""
WITH {RAW}
SELECT {DOCUMENT}, match_type_number, {text("info", "$.outcome.winner")} AS winner,
    {text("info", "$.outcome.method")} AS method, {integer("info", "$.outcome.by.runs")} AS by_runs,
    {integer("info", "$.outcome.by.wickets")} AS by_wickets, {integer("info", "$.outcome.by.innings")} AS by_innings
FROM raw"""

MATCH_DAYS_AND_AWARDS = f"""
WITH {RAW}
SELECT {DOCUMENT}, {date("info", "$.dates[0]")} AS first_day, {date("info", "$.dates[#-1]")} AS last_day,
    {text("info", "$.player_of_match[0]")} AS player_of_match
FROM raw"""

STAGES_PER_EVENT = f"WITH {RAW} SELECT event_name, match_stage, count(*) AS documents FROM match_rows GROUP BY ALL"
RESULTS_PER_FORMAT = f"WITH {RAW} SELECT match_type, match_result, count(*) AS documents FROM match_rows GROUP BY ALL"
TOSS_DECISIONS = f"WITH {RAW} SELECT toss_winner, toss_decision, count(*) AS documents FROM match_rows GROUP BY ALL"

ROSTER_SIZES = f"""
WITH {RAW}
SELECT {DOCUMENT}, country, len(listed) AS entries, len(list_distinct([{text("one")} FOR one IN listed])) AS names
FROM sheets"""

BALL_SEQUENCE = f"WITH {RAW} SELECT {_POSITION_COLUMNS}, country, {integer('ball', '$.runs.total')} AS total FROM balls"
BALL_EXTRAS = f"WITH {RAW} SELECT {_POSITION_COLUMNS}, extra_type, extra_runs FROM delivery_rows WHERE wicket_pos = 0"
BALL_WICKETS = f"WITH {RAW} SELECT {_POSITION_COLUMNS}, player_out, player_out_kind FROM delivery_rows WHERE extra_pos = 0"

RUNS_PER_OVER_NUMBER = f"""
WITH {RAW}
SELECT over_no, count(*) AS balls, {total("ifnull(runs, 0) + ifnull(extras, 0)")} AS runs
FROM delivery_rows WHERE extra_pos = 0 AND wicket_pos = 0 GROUP BY ALL"""

# Clean tables

_DATED_HEADERS_CLAUSE = "match_history WHERE event_date IS NOT NULL GROUP BY ALL"
_WICKET_COLUMNS = (
    f"{DOCUMENT}, innings_no, over_no, ball_no, player_out, player_out_kind"
)

TEAM_NAMES = f"WITH {HISTORY} SELECT team_name FROM teams"

TEAM_APPEARANCES = """
SELECT match_type_number, unnest(['a', 'b']) AS side, unnest([first_team, second_team]) AS team_name
FROM match_history"""

TEAM_DIRECTORY = f"""
SELECT team_name, count(*) AS headers FROM ({TEAM_APPEARANCES}) WHERE team_name IS NOT NULL GROUP BY 1 ORDER BY 1"""

FORMATS_PER_VENUE = "SELECT DISTINCT venue, city, match_type FROM match_history"

SEASON_YEARS = """
SELECT season, IF(season ~ '[0-9]{4}.*', TRY_CAST(season[:4] AS BIGINT), NULL) AS start_year,
    season LIKE '%/%' AS spans_new_year,
    max(TRY_CAST(match_stage AS BIGINT)) FILTER (match_stage ~ '[0-9]+') AS highest_match_number
FROM match_history GROUP BY ALL"""

MATCH_DATE_BOUNDS = "SELECT min(event_date) AS first_date, max(event_date) AS last_date FROM match_history"

PLAYING_DAYS = f"""
SELECT rank() OVER (ORDER BY event_date) AS day_no, * FROM (SELECT event_date, count(*) AS headers FROM {_DATED_HEADERS_CLAUSE})"""

FIRST_CALENDAR_COVERAGE = """
SELECT full_dt, count(stg_file_name) AS headers
FROM (SELECT DATE '2023-10-12' + range::INT AS full_dt FROM range(30)) FULL JOIN match_history ON event_date = full_dt
GROUP BY ALL"""

HEADERS_PER_MONTH = f"""
SELECT year(event_date) AS year, quarter(event_date) AS quarter, month(event_date) AS month, count(*) AS headers,
    count(*) FILTER (TRY(make_date(event_year, event_month, event_day)) IS DISTINCT FROM event_date)
        AS wrong_date_parts
FROM {_DATED_HEADERS_CLAUSE}"""

HEADERS_PER_WEEKDAY = f"SELECT match_type, isodow(event_date) AS dayofweek, count(*) AS headers FROM {_DATED_HEADERS_CLAUSE}"

PLAYING_SEASON = f"""
SELECT city, year(event_date) AS year, dayofyear(min(event_date)) AS first_dayofyear,
    dayofyear(max(event_date)) AS last_dayofyear
FROM {_DATED_HEADERS_CLAUSE}"""

EVENT_DAYS = f"""
SELECT event_name, strftime(event_date, '%a') AS dayofweekname, isodow(event_date) > 5 AS isweekend,
    count(*) AS headers
FROM {_DATED_HEADERS_CLAUSE}"""

WEEKEND_MATCHES = f"SELECT {DOCUMENT}, match_type_number, event_date FROM match_history WHERE isodow(event_date) > 5"

DELIVERY_OUTCOMES = f"""
SELECT ifnull(extra_type, 'None') AS extra_type, ifnull(player_out_kind, 'None') AS player_out_kind,
    count(*) AS delivery_rows, {total("extra_runs")} AS extra_runs
FROM delivery_history GROUP BY ALL"""

DISMISSALS_OFF_STRIKE = f"""
WITH {HISTORY}
SELECT {_WICKET_COLUMNS} FROM all_deliveries WHERE is_wicket AND (player_out <> batter OR player_out_kind IS NULL)"""

WICKET_FIELDERS = f"""
WITH {HISTORY}
SELECT {_WICKET_COLUMNS}, to_json(player_out_fielders)::VARCHAR AS fielders FROM all_deliveries WHERE is_wicket"""

# Star schema load steps

_TEAM_IDS_CTE = "team_ids AS (SELECT team_name, min(team_id) AS team_id FROM known_teams GROUP BY ALL)"

UNSEEN_VENUES = f"WITH {HISTORY} SELECT * FROM venues ANTI JOIN known_venues USING (venue_name, city)"
NEXT_TEAM_IDS = (
    f"SELECT team_id, team_name FROM ({EXTEND_TEAM_DIM}) WHERE stored_id IS NULL"
)

ROSTER_TEAM_KEYS = f"""
WITH {_TEAM_IDS_CTE} SELECT DISTINCT team_id, player_name FROM roster_history JOIN team_ids ON country = team_name"""

MATCH_TEAM_KEYS = f"""
WITH {_TEAM_IDS_CTE}
SELECT {DOCUMENT}, (SELECT team_id FROM team_ids WHERE team_name = first_team) AS team_a_id,
    (SELECT team_id FROM team_ids WHERE team_name = second_team) AS team_b_id,
    (SELECT team_id FROM team_ids WHERE team_name = toss_winner) AS toss_winner_team_id,
    (SELECT team_id FROM team_ids WHERE team_name = winner) AS winner_team_id
FROM match_history"""

MATCH_VENUE_KEYS = f"""
SELECT {DOCUMENT},
    (SELECT min(venue_id) FROM known_venues WHERE venue_name = venue AND city = match_history.city) AS venue_id
FROM match_history"""

MATCHES_TO_LOAD = f"""
WITH {HISTORY}
SELECT fact_name, match_type_number, event_date
FROM (SELECT *, unnest(['match_fact', 'delivery_fact']) AS fact_name FROM matches)
    ANTI JOIN loaded_matches USING (match_id, fact_name)"""

DELIVERIES_PER_HEADER = f"""
SELECT {DOCUMENT}, match_type_number, count(origin) AS joined_rows, count(*) FILTER (origin = ({LOAD})) AS own_rows
FROM match_history
    LEFT JOIN (SELECT match_type_number, ({LOAD}) AS origin FROM delivery_history) USING (match_type_number)
GROUP BY ALL"""

MISSTATED_MATCH_LENGTHS = f"""
SELECT {DOCUMENT}, overs, balls_per_over, 50::BIGINT AS stated_total_overs, 6::BIGINT AS stated_balls_per_over
FROM match_history WHERE overs IS DISTINCT FROM 50 OR balls_per_over IS DISTINCT FROM 6"""


def _build_legacy_measures_sql(*measure_names: str) -> str:
    measures = per_side(**{name: LEGACY_SIDE_MEASURES[name] for name in measure_names})
    return f"""
SELECT match_type_number AS match_id, event_date, first_team, second_team, match_type, venue, city, toss_winner,
    winner, toss_decision, match_result, {measures}
FROM match_history LEFT JOIN delivery_history USING (match_type_number) GROUP BY ALL"""


LEGACY_OVERS = _build_legacy_measures_sql("overs_played")
LEGACY_BALLS_AND_WICKETS = _build_legacy_measures_sql("bowls_played", "wicket_lost")
LEGACY_EXTRAS = _build_legacy_measures_sql("extra_bowls_played", "extra_runs_scored")
LEGACY_SCORES = _build_legacy_measures_sql("total_score")
