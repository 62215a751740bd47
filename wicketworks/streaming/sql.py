"""DuckDB reference queries that compute the final output of each streaming job from an extract's tables."""

from __future__ import annotations

from wicketworks.layers.sql import DOCUMENT, LANDING, LATEST_LOAD, LINEAGE, LOAD, total
from wicketworks.plans import sql as batch

# After processing all input, these streams must produce the same output as their batch equivalents.
STREAM_REFRESH_WAREHOUSE = batch.BUILD_WAREHOUSE
STREAM_INGEST_RAW = batch.LOAD_RAW
STREAM_CLEAN_MATCH = batch.CLEAN_MATCH_DETAIL
STREAM_CLEAN_PLAYERS = batch.CLEAN_PLAYERS
STREAM_CLEAN_DELIVERIES = batch.CLEAN_DELIVERIES

STREAM_CHANGE_FEED = f"""
SELECT unnest(['match', 'player', 'delivery']) AS consumer, {LINEAGE}, 1::BIGINT AS times_received
FROM raw_matches"""

STREAM_IDLE_RESTART = """
SELECT 'first' AS run, count(*) AS rows_written FROM raw_matches UNION ALL SELECT 'restart', 0"""

STREAM_ARRIVAL_WINDOWS = f"""
WITH {LANDING}
SELECT time_bucket(INTERVAL 5 MINUTE, modified_ts) AS window_start, count(*) AS files,
    {total("strlen(file_text)")} AS total_bytes, max(strlen(file_text)) AS largest_bytes,
    count(*) - count(content) AS invalid_files
FROM files GROUP BY ALL"""

STREAM_LOAD_COMPLETENESS = f"""
WITH arrivals AS (
    SELECT match_type_number, {DOCUMENT}, 1 AS header FROM match_history
    UNION ALL BY NAME SELECT match_type_number, {DOCUMENT}, 1 AS roster FROM roster_history
    UNION ALL BY NAME SELECT match_type_number, {DOCUMENT}, 1 AS delivery FROM delivery_history
)
SELECT match_type_number, {DOCUMENT}, count(header) AS headers, count(roster) AS roster_rows,
    count(delivery) AS delivery_rows, count(header) * count(roster) * count(delivery) > 0 AS is_complete
FROM arrivals WHERE match_type_number IS NOT NULL GROUP BY ALL"""

STREAM_BATTING_TOTALS = f"""
WITH counted AS (
    SELECT * FROM delivery_history WHERE extra_pos = 0 AND wicket_pos = 0
    QUALIFY row_number() OVER (PARTITION BY match_type_number, innings_no, over_no, ball_no ORDER BY {LOAD}) = 1
)
SELECT country AS team, batter, count(*) AS balls, {total("runs")} AS runs,
    count(*) FILTER (counted.runs = 4) AS fours, count(*) FILTER (counted.runs = 6) AS sixes
FROM counted GROUP BY ALL"""

STREAM_TEAM_STANDINGS = f"""
WITH latest AS (
    SELECT * FROM match_history WHERE match_type_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_type_number ORDER BY {LATEST_LOAD}) = 1
), sides AS (
    SELECT *, unnest([first_team, second_team]) AS team, unnest([second_team, first_team]) AS opponent
    FROM latest WHERE first_team <> second_team
)
SELECT coalesce(season, 'NA') AS season, team, count(*) AS played, count(*) FILTER (winner = team) AS won,
    count(*) FILTER (winner = opponent) AS lost, played + won - lost AS points
FROM sides GROUP BY 1, 2"""
