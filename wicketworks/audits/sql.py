"""DuckDB SQL equivalents of the audits, run against an extract's tables."""

from __future__ import annotations

from wicketworks.layers.sql import (
    DOCUMENT,
    HISTORY,
    LANDING,
    LATEST_LOAD,
    LOAD,
    RAW,
    value_at_key,
    integer,
    keys,
    kind,
    total,
)

AUDIT_NOT_NULL = f"WITH {RAW} " + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows_checked,
        count(*) FILTER ({column} IS NULL) AS violations FROM {source}"""
    for table, source, columns in (
        (
            "match_detail_clean",
            "match_rows",
            "event_date first_team second_team match_type venue toss_winner toss_decision",
        ),
        ("player_clean_tbl", "player_rows", "country player_name"),
        (
            "delivery_clean_tbl",
            "delivery_rows",
            "country over_no bowler batter non_striker",
        ),
    )
    for column in ("match_type_number", *columns.split())
)

AUDIT_PRIMARY_KEY = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{key_kind}' AS key_kind, {first_key}::VARCHAR AS key_1,
        {second_key}::VARCHAR AS key_2, count(*) AS row_count
    FROM {table} GROUP BY ALL HAVING count(*) > 1 OR key_1 IS NULL"""
    for table, key_kind, first_key, second_key in (
        ("match_history", "primary", "match_type_number", "NULL"),
        ("known_teams", "primary", "team_id", "NULL"),
        ("known_players", "primary", "player_id", "NULL"),
        ("known_venues", "primary", "venue_id", "NULL"),
        ("known_teams", "natural", "team_name", "NULL"),
        ("known_players", "natural", "team_id", "player_name"),
        ("known_venues", "natural", "venue_name", "city"),
    )
)

AUDIT_FOREIGN_KEY = " UNION ALL ".join(
    f"""SELECT '{name}' AS constraint_name, {column} AS missing_id, count(*) AS orphan_rows
    FROM {child} ANTI JOIN {parent} USING ({column}) GROUP BY ALL"""
    for name, child, parent, column in (
        ("fk_match_id", "roster_history", "match_history", "match_type_number"),
        (
            "fk_delivery_match_id",
            "delivery_history",
            "match_history",
            "match_type_number",
        ),
        ("fk_team_player_id", "known_players", "known_teams", "team_id"),
        (
            "fk_del_match_id",
            "(FROM loaded_matches WHERE fact_name = 'delivery_fact')",
            "(FROM loaded_matches WHERE fact_name = 'match_fact')",
            "match_id",
        ),
    )
)

AUDIT_COLUMN_WIDTH = f"""
WITH sides AS (
    SELECT max(over_no) AS overs_played, count(*) AS bowls_played, {total("extras")} AS extra_bowls_played,
        {total("extra_runs")} AS extra_runs_scored, {total("runs")} + extra_runs_scored AS total_score,
        count(player_out) AS wicket_lost
    FROM delivery_history GROUP BY match_type_number, country, {LOAD}
)
""" + " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, {limit}::BIGINT AS allowed,
        count(*) FILTER ({size_fn}({column}) > {limit}) AS violations, max({size_fn}({column})) AS largest FROM {source}"""
    for source, size_fn, limit, columns in (
        ("sides", "abs", 99, "overs_played wicket_lost"),
        (
            "sides",
            "abs",
            999,
            "bowls_played extra_bowls_played extra_runs_scored total_score",
        ),
        ("delivery_history", "length", 255, "extra_type player_out player_out_kind"),
    )
    for column in columns.split()
)

AUDIT_DROPPED_MATCHES = f"""
WITH {HISTORY}, checked AS (SELECT {DOCUMENT}, match_type_number,
    CASE WHEN match_type_number IS NULL THEN 'no_number' WHEN event_date IS NULL THEN 'no_date'
        WHEN first_team || second_team IS NULL THEN 'no_team' WHEN match_type IS NULL THEN 'no_format'
        WHEN venue IS NULL THEN 'no_venue' WHEN city IS NULL THEN 'no_city'
        WHEN match_type_number NOT IN (SELECT match_type_number FROM delivery_history) THEN 'no_deliveries'
        WHEN (toss_winner IN (SELECT team_name FROM teams)) IS NOT TRUE THEN 'unknown_toss_winner'
        WHEN winner NOT IN (SELECT team_name FROM teams) THEN 'unknown_winner' END AS reason
FROM match_history)
SELECT * FROM checked WHERE reason IS NOT NULL"""

AUDIT_SCORE_RECONCILIATION = f"""
WITH {HISTORY}
SELECT match_type_number, country, {DOCUMENT}, {total("runs")} + {total("extra_runs")} AS row_score,
    {total("total", "is_ball")} AS recorded_score,
    {total("runs", "is_ball")} + {total("extras", "is_ball")} AS component_score,
    count(*) FILTER (is_ball AND coalesce(total <> runs + extras, true)) AS bad_balls
FROM all_deliveries GROUP BY ALL
HAVING NOT (row_score = recorded_score AND row_score = component_score AND bad_balls = 0)"""

AUDIT_UNLISTED_PLAYERS = """
WITH unlisted AS (
    SELECT match_type_number, player_name, count(*) AS mentions
    FROM (SELECT match_type_number, unnest([bowler, batter, non_striker]) AS player_name FROM delivery_history)
        ANTI JOIN roster_history USING (match_type_number, player_name)
    GROUP BY ALL
)
SELECT *, (SELECT min(player_name) FROM roster_history AS listed
    WHERE listed.match_type_number = unlisted.match_type_number
        AND replace(lower(listed.player_name), ' ', '') = replace(lower(unlisted.player_name), ' ', '')) AS suggestion
FROM unlisted"""

AUDIT_SHARED_PLAYER_NAMES = """
WITH shared AS (
    SELECT player_name, count(DISTINCT country) AS team_count,
        string_agg(DISTINCT country, '|' ORDER BY country) AS teams,
        count(DISTINCT match_type_number) AS match_count
    FROM roster_history GROUP BY ALL HAVING team_count > 1
)
SELECT *, (SELECT count(*) FROM delivery_history WHERE player_name IN (bowler, batter, non_striker)) AS delivery_rows
FROM shared"""

AUDIT_OUTSCORED_WINNERS = f"""
WITH {HISTORY}
SELECT match_id, winner, {total("total", "is_ball AND country = winner")} AS winner_score,
    {total("total", "is_ball AND fielding = winner")} AS loser_score
FROM deliveries WHERE first_team <> second_team
GROUP BY ALL HAVING winner_score <= loser_score AND bool_or(fielding = winner)"""

AUDIT_OVER_LENGTHS = f"""
WITH {HISTORY}
SELECT match_id, innings_no, over_no, count(*) FILTER (is_ball AND is_legal) AS legal_balls,
    ifnull(balls_per_over, 6) AS expected_balls
FROM deliveries GROUP BY match_id, innings_no, over_no, balls_per_over
QUALIFY legal_balls <> expected_balls
    AND (legal_balls > expected_balls OR over_no < max(over_no) OVER (PARTITION BY match_id, innings_no))"""

AUDIT_TEAM_SPELLINGS = """
SELECT team_name, count(*) AS headers,
    first(team_name) OVER (PARTITION BY replace(lower(team_name), ' ', '') ORDER BY headers DESC, team_name)
        AS usual_name
FROM (SELECT unnest([first_team, second_team]) AS team_name FROM match_history)
GROUP BY team_name QUALIFY team_name <> usual_name"""

DOCUMENT_FIELD_CENSUS = f"""
WITH {RAW}, objects AS (
    SELECT {LOAD}, 'meta' AS place, meta AS object FROM raw
    UNION ALL SELECT {LOAD}, 'info', info FROM raw
    UNION ALL SELECT {LOAD}, 'innings', inning FROM innings
    UNION ALL SELECT {LOAD}, 'delivery', ball FROM balls
)
SELECT place, field_name, {kind(value_at_key("object", "", "field_name"))} AS kind, count(*) AS occurrences,
    count(DISTINCT ({LOAD})) AS documents, min(stg_modified_ts) AS first_seen
FROM (SELECT *, unnest({keys("object")}) AS field_name FROM objects) GROUP BY ALL"""

REVISION_BALL_DIFF = f"""
WITH ranked AS (
    SELECT *, dense_rank() OVER (PARTITION BY match_type_number ORDER BY {LOAD}) AS from_first,
        dense_rank() OVER (PARTITION BY match_type_number ORDER BY {LATEST_LOAD}) AS from_latest
    FROM delivery_history
), balls AS (FROM ranked WHERE extra_pos = 0 AND wicket_pos = 0 AND from_first + from_latest > 2)
SELECT match_type_number, innings_no, over_no, ball_no,
    CASE WHEN was.batter IS NULL THEN 'added' WHEN now.batter IS NULL THEN 'removed' ELSE 'changed' END AS change,
    was.runs AS old_runs, was.total AS old_total, now.runs AS new_runs, now.total AS new_total
FROM (FROM balls WHERE from_first = 1) AS was
    FULL JOIN (FROM balls WHERE from_latest = 1) AS now USING (match_type_number, innings_no, over_no, ball_no)
WHERE (was.batter, was.bowler, was.runs, was.extras, was.total)
    IS DISTINCT FROM (now.batter, now.bowler, now.runs, now.extras, now.total)"""

ARRIVAL_LAG_REPORT = """
SELECT date_trunc('month', stg_modified_ts)::DATE AS load_month, count(*) AS documents,
    count(DISTINCT (stg_file_name, stg_modified_ts)) AS files, count(*) FILTER (days > 7) AS late_documents,
    median(days)::DOUBLE AS median_lag_days, max(days) AS max_lag_days
FROM (SELECT *, stg_modified_ts::DATE - event_date AS days FROM match_history) GROUP BY ALL"""

RECONCILE_LAYERS = f"""
WITH {LANDING}, {RAW}, landed AS (
    SELECT {integer("info", "$.match_type_number")} AS match_id, count(*) AS n, max(stg_modified_ts) AS newest
    FROM loadable GROUP BY 1
), loaded AS (
    SELECT match_type_number AS match_id, count(*) AS n, max(stg_modified_ts) AS newest FROM raw GROUP BY 1
), cleaned AS (
    SELECT match_type_number AS match_id, count(*) AS n, max(stg_modified_ts) AS newest FROM match_history GROUP BY 1
), listed AS (
    SELECT match_id, list(fact_name) AS facts FROM loaded_matches
    WHERE fact_name IN ('match_fact', 'delivery_fact') GROUP BY 1
)
SELECT match_id, ifnull(landed.n, 0) AS landed_documents, ifnull(loaded.n, 0) AS raw_documents,
    ifnull(cleaned.n, 0) AS clean_headers, ifnull('match_fact' IN facts, false) AS in_match_fact,
    ifnull('delivery_fact' IN facts, false) AS in_delivery_fact,
    CASE WHEN facts IS NULL THEN IF(clean_headers > 0, 'clean', IF(raw_documents > 0, 'raw', 'landed'))
        WHEN clean_headers = 0 THEN 'no_header'
        ELSE IF(in_match_fact AND in_delivery_fact, 'loaded', 'half_loaded') END AS status,
    ifnull(greatest(landed.newest, loaded.newest) > cleaned.newest, false) AS newer_waiting
FROM landed FULL JOIN loaded USING (match_id) FULL JOIN cleaned USING (match_id) FULL JOIN listed USING (match_id)
WHERE match_id IS NOT NULL"""
