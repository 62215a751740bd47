"""DuckDB reference implementations of this package's queries, and SQL helpers shared with other packages.

The SQL reads an extract's tables by name. It is written for clarity, not speed, and shares no code with the
Spark jobs, so that tests can compare the results of two independent implementations.
"""

from __future__ import annotations


def text(json_expr: str, path: str = "$") -> str:
    """Build SQL that extracts the string or integer at a JSON path as text."""
    string_expr = f"json_extract_string({json_expr}, '{path}')"
    is_text = f"json_type({json_expr}, '{path}') IN ('VARCHAR', 'BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_text} THEN {nullify_tokens(string_expr)} END"


def nullify_tokens(string_expr: str) -> str:
    return rf"CASE WHEN {string_expr} NOT IN ('', 'null', '\n') THEN {string_expr} END"


def integer(json_expr: str, path: str = "$") -> str:
    """Build SQL that extracts the integer or digit string at a JSON path as a BIGINT."""
    string_expr = f"json_extract_string({json_expr}, '{path}')"
    json_type = f"json_type({json_expr}, '{path}')"
    is_digits = (
        f"{json_type} = 'VARCHAR' AND regexp_full_match({string_expr}, '[0-9]+')"
    )
    return f"CASE WHEN {json_type} IN ('BIGINT', 'UBIGINT') OR {is_digits} THEN TRY_CAST({string_expr} AS BIGINT) END"


def number(json_expr: str, path: str) -> str:
    decimal_expr = (
        f"TRY_CAST(json_extract_string({json_expr}, '{path}') AS DECIMAL(30, 10))"
    )
    return f"CASE WHEN json_type({json_expr}, '{path}') = 'DOUBLE' THEN {decimal_expr} ELSE {integer(json_expr, path)} END"


def date(json_expr: str, path: str) -> str:
    return f"TRY_CAST(regexp_extract({text(json_expr, path)}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') AS DATE)"


def items(json_expr: str, path: str = "$") -> str:
    """Build SQL that lists the array elements at a JSON path. The list is empty if the value isn't an array."""
    return f"coalesce(json_extract({json_expr}, '{path}[*]'), [])"


def keys(json_expr: str, path: str = "$") -> str:
    """Build SQL that lists the sorted object keys at a JSON path. The list is empty if the value isn't an object."""
    return f"list_sort(coalesce(json_keys({json_expr}, '{path}'), []))"


def value_at_key(json_expr: str, pointer: str, key_expr: str) -> str:
    """Build SQL that extracts the value under a dynamic key, escaping the key for use in a JSON Pointer."""
    return f"json_extract({json_expr}, '{pointer}/' || replace(replace({key_expr}, '~', '~0'), '/', '~1'))"


def kind(json_expr: str, path: str = "$") -> str:
    return f"""CASE coalesce(json_type({json_expr}, '{path}'), 'ABSENT') WHEN 'ABSENT' THEN 'absent'
        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END"""


def total(expr: str, where: str = "true") -> str:
    return f"coalesce(sum({expr}) FILTER ({where}), 0)::BIGINT"


LOAD = "stg_modified_ts, stg_file_name, stg_file_row_number"
LATEST_LOAD = "stg_modified_ts DESC, stg_file_name DESC, stg_file_row_number DESC"
DOCUMENT = "stg_file_name, stg_file_row_number, stg_modified_ts"
LINEAGE = "stg_file_name, stg_file_row_number, stg_file_hashkey, stg_modified_ts"

# CTEs for the landed `files`, their `documents`, and the `loadable` documents that pass validation.
LANDING = f"""
files AS (
    SELECT *, CASE WHEN json_valid(file_text) THEN file_text::JSON END AS content
    FROM landed_files WHERE starts_with(file_name, 'cricket/json/')
), elements AS (
    SELECT *, CASE WHEN json_type(content) = 'ARRAY' THEN {items("content")} ELSE [content] END AS found
    FROM files WHERE content IS NOT NULL
), documents AS (
    SELECT file_name, generate_subscripts(found, 1) AS file_row_number, modified_ts,
        sha256(file_text) AS hashkey, unnest(found) AS document
    FROM elements
), checked AS (
    SELECT *, CASE WHEN {kind("document")} <> 'object' THEN 'not_object'
        WHEN {kind("document", "$.meta")} <> 'object' THEN 'bad_meta'
        WHEN {kind("document", "$.info")} IN ('absent', 'null') THEN 'bad_info'
        WHEN {kind("document", "$.innings")} <> 'array' THEN 'bad_innings' END AS reason
    FROM documents
), loadable AS (
    SELECT file_name AS stg_file_name, file_row_number AS stg_file_row_number, hashkey AS stg_file_hashkey,
        modified_ts AS stg_modified_ts, json_extract(document, '$.meta') AS meta,
        json_extract(document, '$.info') AS info, json_extract(document, '$.innings') AS innings
    FROM checked WHERE reason IS NULL
)"""


def build_flatten_ctes(source: str) -> str:
    """Build CTEs for `raw`, `innings`, `balls`, and the unfiltered `match_rows`, `player_rows` and `delivery_rows`."""
    return f"""
parsed AS (
    SELECT {LINEAGE}, CASE WHEN json_valid(meta) THEN meta::JSON END AS meta,
        CASE WHEN json_valid(info) THEN info::JSON END AS info,
        CASE WHEN json_valid(innings) THEN innings::JSON END AS innings
    FROM {source}
), raw AS (
    SELECT *, {integer("info", "$.match_type_number")} AS match_type_number FROM parsed
), first_raw AS (
    SELECT * FROM raw WHERE match_type_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_type_number ORDER BY {LOAD}) = 1
), dated AS (
    SELECT *, {text("info", "$.outcome.winner")} AS declared, {text("info", "$.outcome.result")} AS result,
        {date("info", "$.dates[0]")} AS event_date
    FROM raw
), match_rows AS (
    SELECT match_type_number, {text("info", "$.event.name")} AS event_name,
        coalesce({text("info", "$.event.match_number")}, {text("info", "$.event.stage")}, 'NA') AS match_stage,
        event_date, year(event_date) AS event_year, month(event_date) AS event_month,
        day(event_date) AS event_day, {text("info", "$.match_type")} AS match_type,
        {text("info", "$.season")} AS season, {text("info", "$.team_type")} AS team_type,
        {integer("info", "$.overs")} AS overs, {text("info", "$.city")} AS city,
        {text("info", "$.venue")} AS venue, {text("info", "$.gender")} AS gender,
        {text("info", "$.teams[0]")} AS first_team, {text("info", "$.teams[1]")} AS second_team,
        CASE WHEN declared IS NULL
            THEN coalesce(MAP {{'tie': 'Tie', 'no result': 'No Result'}}[result], result)
            ELSE 'Result Declared' END AS match_result,
        coalesce(declared, 'NA') AS winner, {text("info", "$.toss.winner")} AS toss_winner,
        array_to_string(
            [upper(word[1]) || lower(word[2:]) FOR word IN string_split({text("info", "$.toss.decision")}, ' ')],
            ' ') AS toss_decision,
        {LINEAGE}, {integer("info", "$.balls_per_over")} AS balls_per_over,
        {text("info", "$.officials.match_referees[0]")} AS match_referee
    FROM dated
), officials AS (
    SELECT {DOCUMENT}, match_type_number, {text("info", "$.officials.match_referees[0]")} AS match_referee,
        {text("info", "$.officials.reserve_umpires[0]")} AS reserve_umpire,
        {text("info", "$.officials.tv_umpires[0]")} AS tv_umpire,
        {text("info", "$.officials.umpires[0]")} AS first_umpire,
        {text("info", "$.officials.umpires[1]")} AS second_umpire
    FROM raw
), sheets AS (
    SELECT *, {nullify_tokens("team_key")} AS country, {items(value_at_key("info", "/players", "team_key"))} AS listed
    FROM (SELECT match_type_number, {LINEAGE}, info, unnest({keys("info", "$.players")}) AS team_key FROM raw)
), picks AS (
    SELECT *, {text("pick")} AS player_name FROM (SELECT *, unnest(listed) AS pick FROM sheets)
), player_rows AS (
    SELECT match_type_number, country, player_name, {LINEAGE} FROM picks
), innings AS (
    SELECT *, {text("inning", "$.team")} AS country FROM (
        SELECT match_type_number, {LINEAGE}, unnest({items("innings")}) AS inning,
            generate_subscripts({items("innings")}, 1) AS innings_no
        FROM raw)
), balls AS (
    SELECT * EXCLUDE (one_over), {integer("one_over", "$.over")} + 1 AS over_no,
        unnest({items("one_over", "$.deliveries")}) AS ball,
        generate_subscripts({items("one_over", "$.deliveries")}, 1) AS ball_no
    FROM (SELECT * EXCLUDE (inning), unnest({items("inning", "$.overs")}) AS one_over FROM innings)
), entries AS (
    SELECT *, {keys("ball", "$.extras")}[extra_pos + 1] AS extra_key,
        {items("ball", "$.wickets")}[wicket_pos + 1] AS wicket
    FROM (SELECT *, unnest(range(greatest(1, len({items("ball", "$.wickets")})))) AS wicket_pos
        FROM (SELECT *, unnest(range(greatest(1, len({keys("ball", "$.extras")})))) AS extra_pos FROM balls))
), delivery_rows AS (
    SELECT match_type_number, country, over_no, {text("ball", "$.bowler")} AS bowler,
        {text("ball", "$.batter")} AS batter, {text("ball", "$.non_striker")} AS non_striker,
        {integer("ball", "$.runs.batter")} AS runs, {integer("ball", "$.runs.extras")} AS extras,
        {integer("ball", "$.runs.total")} AS total, {nullify_tokens("extra_key")} AS extra_type,
        {integer(value_at_key("ball", "/extras", "extra_key"))} AS extra_runs,
        {text("wicket", "$.player_out")} AS player_out, {text("wicket", "$.kind")} AS player_out_kind,
        nullif(array_to_string([{text("one", "$.name")} FOR one IN {items("wicket", "$.fielders")}], '|'), '')
            AS fielders,
        {LINEAGE}, innings_no, ball_no, extra_pos, wicket_pos,
        NOT list_has_any({keys("ball", "$.extras")}, ['wides', 'noballs']) AS is_legal
    FROM entries
), kept_players AS (
    SELECT * FROM player_rows
    WHERE COLUMNS(['match_type_number', 'country', 'player_name']) IS NOT NULL
), kept_deliveries AS (
    SELECT * FROM delivery_rows
    WHERE COLUMNS(['match_type_number', 'country', 'over_no', 'bowler', 'batter', 'non_striker']) IS NOT NULL
)"""


RAW = build_flatten_ctes("raw_matches")

# CTEs for `matches`, `rosters` and `deliveries` from first loads, and `teams` and `players` from all loads.
HISTORY = f"""
matches AS (
    SELECT *, match_type_number AS match_id FROM match_history WHERE match_type_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_type_number ORDER BY {LOAD}) = 1
), rosters AS (
    SELECT matches.*, country, player_name FROM roster_history JOIN matches USING (match_type_number, {LOAD})
), all_deliveries AS (
    SELECT *, extra_pos = 0 AND wicket_pos = 0 AS is_ball, extra_pos = 0 AND player_out IS NOT NULL AS is_wicket,
        is_wicket AND player_out_kind IN
            ('bowled', 'caught', 'caught and bowled', 'lbw', 'stumped', 'hit wicket') AS is_bowler_wicket
    FROM delivery_history
), deliveries AS (
    SELECT *, CASE country WHEN first_team THEN second_team WHEN second_team THEN first_team END AS fielding
    FROM (SELECT * EXCLUDE (stg_file_hashkey) FROM all_deliveries) JOIN matches USING (match_type_number, {LOAD})
), teams AS (
    SELECT row_number() OVER (ORDER BY team_name) AS team_id, team_name
    FROM (SELECT DISTINCT unnest([first_team, second_team]) AS team_name FROM match_history)
    WHERE team_name IS NOT NULL
), players AS (
    SELECT DISTINCT team_id, team_name, player_name FROM roster_history JOIN teams ON country = team_name
), venues AS (
    SELECT DISTINCT venue AS venue_name, coalesce(city, 'NA') AS city FROM match_history WHERE venue IS NOT NULL
)"""

LIST_LANDED_FILES = f"""
WITH {LANDING}
SELECT file_name, regexp_replace(file_name, '/[^/]*$', '') AS folder, strlen(file_text) AS size_bytes, modified_ts
FROM files"""

QUERY_LANDED_DOCUMENTS = f"""
WITH {LANDING}
SELECT file_name, file_row_number, modified_ts, {kind("document", "$.meta")} AS meta_kind,
    {kind("document", "$.info")} AS info_kind, {kind("document", "$.innings")} AS innings_kind,
    CASE WHEN innings_kind = 'array' THEN len({items("document", "$.innings")}) END AS innings_count
FROM documents"""

MATCH_SUMMARY = f"""
WITH {RAW}
SELECT match_type_number, {text("info", "$.match_type")} AS match_type, {text("info", "$.season")} AS season,
    {text("info", "$.team_type")} AS team_type, {text("info", "$.overs")} AS overs,
    {text("info", "$.city")} AS city, {text("info", "$.venue")} AS venue
FROM raw"""

MATCH_OFFICIALS = f"WITH {RAW} SELECT * FROM officials"

MATCH_INNINGS_LOOKUP = f"""
WITH {RAW}
SELECT match_type_number, {DOCUMENT}, raw_matches.innings, len({items("raw.innings")}) AS innings_count,
    len({items("raw.innings", "$[*].overs[*].deliveries")}) AS ball_count
FROM raw JOIN raw_matches USING ({LOAD}) WHERE match_type_number = 4667"""

EXPORT_DELIVERIES = """
SELECT * RENAME (player_out_fielders AS fielders) FROM (
    SELECT * REPLACE (
        nullif(array_to_string([one.name FOR one IN player_out_fielders], '|'), '') AS player_out_fielders)
    FROM delivery_history)"""

STAR_KEY_PREVIEW = f"""
WITH {HISTORY}
SELECT match_type_number AS match_id, event_date - (SELECT min(event_date) FROM match_history) + 1 AS date_id,
    0::BIGINT AS referee_id, (SELECT team_id FROM teams WHERE team_name = first_team) AS team_a_id,
    (SELECT team_id FROM teams WHERE team_name = second_team) AS team_b_id, match_type, venue,
    venues.city AS venue_city
FROM match_history JOIN venues ON venue = venue_name
WHERE COLUMNS(['event_date', 'first_team', 'second_team', 'match_type']) IS NOT NULL"""
