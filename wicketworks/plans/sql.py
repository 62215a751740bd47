"""DuckDB SQL equivalents of the batch load results, computed over an extract's tables."""

from __future__ import annotations

from wicketworks.layers.sql import (
    DOCUMENT,
    HISTORY,
    LANDING,
    LATEST_LOAD,
    LINEAGE,
    LOAD,
    RAW,
    build_flatten_ctes,
    integer,
    items,
    total,
)


def per_side(**measures: str) -> str:
    """Build a SELECT list of the measures for team A, then team B, replacing `BATS` with a batting team predicate."""
    return ", ".join(
        f"({sql.replace('BATS', f'country = {team}')})::BIGINT AS {name}_by_team_{side}"
        for side, team in (("a", "first_team"), ("b", "second_team"))
        for name, sql in measures.items()
    )


def _next_ids_sql(table_name: str, id_column: str, order_by: str) -> str:
    return f"(SELECT greatest(max({id_column}), 0) FROM {table_name}) + row_number() OVER (ORDER BY {order_by})"


def _date_spine_sql(table_name: str) -> str:
    bounds = "min(event_date), max(event_date)"
    return f"SELECT unnest(generate_series({bounds}, INTERVAL 1 DAY))::DATE AS full_dt FROM {table_name}"


BUILD_WAREHOUSE = f"""
WITH {LANDING}, {build_flatten_ctes("loadable")}
SELECT match_type_number AS match_id, event_date, match_type, venue, first_team AS team_a, second_team AS team_b,
    CASE WHEN match_result = 'Result Declared' AND winner IN (first_team, second_team) THEN winner END AS winner,
    {total("total", "country = first_team AND extra_pos = 0 AND wicket_pos = 0")} AS score_a,
    {total("total", "country = second_team AND extra_pos = 0 AND wicket_pos = 0")} AS score_b,
    count(player_out) FILTER (country = first_team AND extra_pos = 0) AS wickets_a,
    count(player_out) FILTER (country = second_team AND extra_pos = 0) AS wickets_b,
    count(country) AS delivery_rows
FROM match_rows SEMI JOIN first_raw USING ({LOAD}) LEFT JOIN kept_deliveries USING (match_type_number, {LOAD})
GROUP BY ALL"""

TOP_UP_WAREHOUSE = f"""
WITH taken AS (
    SELECT 1::BIGINT AS run_no, * FROM earlier_files
    UNION ALL SELECT 2, * FROM landed_files ANTI JOIN earlier_files USING (file_name, modified_ts)
), {LANDING.replace("FROM landed_files", "FROM taken")}, {build_flatten_ctes("loadable")}, ranked AS (
    SELECT *, match_type_number IS NOT NULL
        AND row_number() OVER (PARTITION BY match_type_number ORDER BY run_no, {LOAD}) = 1 AS in_facts
    FROM match_rows JOIN taken ON file_name = stg_file_name AND modified_ts = stg_modified_ts
), totals AS (
    SELECT {LOAD}, {total("runs", "extra_pos = 0 AND wicket_pos = 0")} AS runs, count(*) AS kept
    FROM kept_deliveries GROUP BY ALL
)
SELECT run_no, file_name, modified_ts, stg_file_row_number AS file_row_number, match_type_number AS match_id, in_facts,
    IF(in_facts, first_team, NULL) AS team_a, IF(in_facts, second_team, NULL) AS team_b,
    IF(in_facts, venue, NULL) AS venue, IF(in_facts, ifnull(runs, 0), NULL) AS bat_runs,
    IF(in_facts, ifnull(kept, 0), NULL) AS delivery_rows
FROM ranked LEFT JOIN totals USING ({LOAD})"""

LOAD_RAW = f"""
WITH {LANDING}
SELECT {LINEAGE}, {integer("meta", "$.revision")} AS revision,
    {integer("info", "$.match_type_number")} AS match_type_number, len({items("innings")}) AS innings_count
FROM loadable"""

LOAD_REJECTS = f"""
WITH {LANDING}
SELECT file_name, file_row_number, modified_ts, reason FROM checked WHERE reason IS NOT NULL
UNION ALL SELECT file_name, 0, modified_ts, 'invalid_json' FROM files WHERE content IS NULL"""

BUILD_CLEAN_LAYER = f"WITH {RAW} " + " UNION ALL ".join(
    f"""
    SELECT '{table_name}' AS table_name, {total("n")} AS row_count,
        (SELECT count(*) FROM {source_cte}) - row_count AS rejected_rows, count(match_type_number) AS match_count,
        count(match_type_number) FILTER (loads > 1) AS repeated_matches
    FROM (SELECT match_type_number, count(*) AS n, count(DISTINCT ({LOAD})) AS loads FROM {valid_cte} GROUP BY 1)"""
    for table_name, source_cte, valid_cte in (
        ("match_detail_clean", "match_rows", "match_rows"),
        ("player_clean_tbl", "player_rows", "kept_players"),
        ("delivery_clean_tbl", "delivery_rows", "kept_deliveries"),
    )
)

CLEAN_MATCH_DETAIL = f"WITH {RAW} SELECT * FROM match_rows"
CLEAN_PLAYERS = f"WITH {RAW} SELECT * FROM kept_players"
CLEAN_DELIVERIES = f"WITH {RAW} SELECT * FROM kept_deliveries"
APPEND_MATCH_HEADERS = (
    f"WITH {RAW} SELECT * FROM match_history UNION ALL SELECT * FROM match_rows"
)
DROP_RESENT_HEADERS = f"WITH {HISTORY} SELECT * EXCLUDE (match_id) FROM matches"

DEDUP_RESENT_DOCUMENTS = f"""
WITH {RAW}
SELECT {DOCUMENT}, match_type_number,
    CASE WHEN match_type_number IS NULL THEN 'no_number'
        WHEN row_number() OVER arrivals = 1 THEN 'first'
        WHEN [meta, info, innings] = first([meta, info, innings]) OVER arrivals THEN 'copy'
        WHEN match_type IS DISTINCT FROM first(match_type) OVER arrivals THEN 'collision'
        ELSE 'revision' END AS status,
    CASE WHEN match_type_number IS NOT NULL THEN first(stg_file_name) OVER arrivals END AS first_file_name
FROM match_rows JOIN raw_matches USING ({LOAD})
WINDOW arrivals AS (PARTITION BY match_type_number ORDER BY {LOAD})"""

UPSERT_REVISED_MATCHES = f"""
WITH {RAW}, {HISTORY}, incoming AS (
    SELECT match_type_number, {LOAD} FROM raw WHERE match_type_number IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY match_type_number ORDER BY {integer("meta", "$.revision")} DESC NULLS LAST, {LATEST_LOAD}) = 1
), merged AS (
    SELECT match_type_number, IF(match_type_number IN (SELECT match_id FROM matches), 'updated', 'inserted') AS change,
        stg_file_name, city, winner, extra_pos, wicket_pos, total
    FROM incoming JOIN match_rows USING (match_type_number, {LOAD})
        LEFT JOIN kept_deliveries USING (match_type_number, {LOAD})
    UNION ALL
    SELECT match_type_number, 'kept', stg_file_name, city, winner, extra_pos, wicket_pos, total
    FROM matches ANTI JOIN incoming USING (match_type_number)
        LEFT JOIN delivery_history USING (match_type_number, {LOAD})
)
SELECT match_type_number AS match_id, change, stg_file_name, city, winner,
    count(*) FILTER (extra_pos = 0 AND wicket_pos = 0) AS balls,
    {total("total", "extra_pos = 0 AND wicket_pos = 0")} AS total_runs
FROM merged GROUP BY ALL"""

BUILD_STAR_SCHEMA = f"""
WITH {HISTORY}, sides AS (SELECT unnest([first_team, second_team]) AS side FROM matches)
SELECT 'team_dim' AS table_name, count(DISTINCT side) AS row_count FROM sides
UNION ALL SELECT 'player_dim', count(DISTINCT (country, player_name)) FROM rosters
    WHERE country IN (SELECT side FROM sides)
UNION ALL SELECT 'venue_dim', count(DISTINCT (venue, coalesce(city, 'NA'))) FROM matches WHERE venue IS NOT NULL
UNION ALL SELECT 'match_type_dim', count(DISTINCT match_type) FROM matches
UNION ALL SELECT 'referee_dim', count(DISTINCT match_referee) FROM matches
UNION ALL SELECT 'date_dim', coalesce(max(event_date) - min(event_date) + 1, 0) FROM matches
UNION ALL SELECT 'match_fact', count(*) FROM matches
UNION ALL SELECT 'delivery_fact', count(*) FROM deliveries"""

DIM_TEAM = f"WITH {HISTORY} SELECT * FROM teams ORDER BY team_name"

DIM_PLAYER = f"""
WITH {HISTORY} SELECT row_number() OVER (ORDER BY team_id, player_name) AS player_id, * FROM players"""

DIM_VENUE = f"WITH {HISTORY} SELECT row_number() OVER (ORDER BY venue_name, city) AS venue_id, * FROM venues"

DIM_DATE = f"""
SELECT full_dt - min(full_dt) OVER () + 1 AS date_id, full_dt, day(full_dt) AS day, month(full_dt) AS month,
    year(full_dt) AS year, quarter(full_dt) AS quarter, isodow(full_dt) AS dayofweek, day(full_dt) AS dayofmonth,
    dayofyear(full_dt) AS dayofyear, strftime(full_dt, '%a') AS dayofweekname, isodow(full_dt) > 5 AS isweekend
FROM ({_date_spine_sql("match_history")})"""

DIM_MATCH_TYPE = """
SELECT DISTINCT dense_rank() OVER (ORDER BY match_type) AS match_type_id, match_type
FROM match_history WHERE match_type IS NOT NULL"""

DIM_REFEREE = f"""
WITH {RAW}
SELECT DISTINCT dense_rank() OVER (ORDER BY referee_name, referee_type) AS referee_id, referee_name, referee_type
FROM officials UNPIVOT (
    referee_name FOR referee_type IN (match_referee, reserve_umpire, tv_umpire, first_umpire, second_umpire))"""

_SIDE_MEASURES = per_side(
    overs_played=total("over_no", "BATS AND closes_innings"),
    bowls_played=total("1", "BATS AND is_ball AND is_legal"),
    extra_bowls_played=total("1", "BATS AND is_ball AND NOT is_legal"),
    extra_runs_scored=total("extras", "BATS AND is_ball"),
    fours=total("1", "BATS AND is_ball AND runs = 4"),
    sixes=total("1", "BATS AND is_ball AND runs = 6"),
    total_score=total("total", "BATS AND is_ball"),
    wicket_lost=total("1", "BATS AND is_wicket"),
)

MATCH_FACT = f"""
WITH {HISTORY}, marked AS (
    SELECT *, row_number() OVER (
        PARTITION BY match_type_number, {LOAD}, country, innings_no ORDER BY over_no DESC) = 1 AS closes_innings
    FROM all_deliveries
)
SELECT match_id, event_date, match_referee, first_team AS team_a, second_team AS team_b, match_type, venue,
    CASE WHEN venue IS NOT NULL THEN coalesce(city, 'NA') END AS city, overs AS total_overs, balls_per_over,
    {_SIDE_MEASURES},
    CASE WHEN toss_winner IN (first_team, second_team) THEN toss_winner END AS toss_winner, toss_decision,
    match_result, CASE WHEN winner IN (first_team, second_team) THEN winner END AS winner
FROM matches LEFT JOIN marked USING (match_type_number, {LOAD})
GROUP BY ALL"""

DELIVERY_FACT = f"""
WITH {HISTORY}, listed AS (SELECT DISTINCT country AS side, player_name FROM rosters), sided AS (
    SELECT *, CASE WHEN country IN (first_team, second_team) THEN country END AS team FROM deliveries
)
SELECT match_id, innings_no, over_no, ball_no, extra_pos, wicket_pos, is_legal, team,
    (SELECT player_name FROM listed WHERE side = fielding AND player_name = sided.bowler) AS bowler,
    (SELECT player_name FROM listed WHERE side = team AND player_name = sided.batter) AS batter,
    (SELECT player_name FROM listed WHERE side = team AND player_name = sided.non_striker) AS non_striker,
    IF(is_ball, ifnull(runs, 0), 0) AS runs, IF(wicket_pos = 0, ifnull(extra_runs, 0), 0) AS extra_runs,
    IF(wicket_pos = 0, ifnull(extra_type, 'None'), 'None') AS extra_type,
    IF(extra_pos = 0, ifnull(player_out, 'None'), 'None') AS player_out,
    IF(extra_pos = 0, ifnull(player_out_kind, 'None'), 'None') AS player_out_kind
FROM sided"""

LEGACY_SIDE_MEASURES = {
    "overs_played": "max(IF(BATS, over_no, 0))",
    "bowls_played": "sum(IF(BATS, 1, 0))",
    "extra_bowls_played": "sum(IF(BATS, extras, 0))",
    "extra_runs_scored": "sum(IF(BATS, extra_runs, 0))",
    "fours": "min(0)",
    "sixes": "min(0)",
    "total_score": "sum(IF(BATS, runs, 0)) + sum(IF(BATS, extra_runs, 0))",
    "wicket_lost": "count(player_out) FILTER (BATS)",
}

LEGACY_MATCH_FACT = f"""
WITH {HISTORY}
SELECT match_type_number AS match_id, event_date, 0::BIGINT AS referee_id, first_team AS team_a,
    second_team AS team_b, match_type, venue, city, 50::BIGINT AS total_overs, 6::BIGINT AS balls_per_over,
    {per_side(**LEGACY_SIDE_MEASURES)}, toss_winner, toss_decision, match_result, winner
FROM match_history JOIN delivery_history USING (match_type_number)
WHERE COLUMNS(['event_date', 'first_team', 'second_team', 'match_type', 'venue', 'city']) IS NOT NULL
    AND toss_winner IN (SELECT team_name FROM teams) AND winner IN (SELECT team_name FROM teams)
GROUP BY ALL"""

LEGACY_DELIVERY_FACT = f"""
WITH {HISTORY}
SELECT match_type_number AS match_id, country AS team, bowler, bowler_team, batter, batter_team, non_striker,
    non_striker_team, over_no, runs, ifnull(extra_runs, 0) AS extra_runs, ifnull(extra_type, 'None') AS extra_type,
    ifnull(player_out, 'None') AS player_out, ifnull(player_out_kind, 'None') AS player_out_kind
FROM delivery_history
    JOIN (SELECT player_name AS bowler, team_name AS bowler_team FROM players) USING (bowler)
    JOIN (SELECT player_name AS batter, team_name AS batter_team FROM players) USING (batter)
    JOIN (SELECT player_name AS non_striker, team_name AS non_striker_team FROM players) USING (non_striker)
WHERE country IN (SELECT team_name FROM teams)"""

EXTEND_TEAM_DIM = f"""
WITH {HISTORY}, used AS (SELECT team_id FROM known_teams UNION SELECT team_id FROM known_players)
SELECT team_id, team_id AS stored_id, team_name FROM known_teams
UNION ALL SELECT {_next_ids_sql("used", "team_id", "team_name")}, NULL, team_name
FROM teams ANTI JOIN known_teams USING (team_name)"""

EXTEND_PLAYER_DIM = f"""
WITH team_ids AS (SELECT team_name, min(team_id) AS team_id FROM ({EXTEND_TEAM_DIM}) GROUP BY 1),
stored AS (SELECT player_id, team_name, player_name FROM known_players LEFT JOIN known_teams USING (team_id))
SELECT player_id, player_id AS stored_id, team_name, player_name FROM stored
UNION ALL SELECT {_next_ids_sql("stored", "player_id", "team_id, player_name")}, NULL, team_name, player_name
FROM (SELECT DISTINCT country AS team_name, player_name FROM roster_history)
    JOIN team_ids USING (team_name) ANTI JOIN stored USING (team_name, player_name)"""

EXTEND_VENUE_DIM = f"""
WITH {HISTORY}
SELECT venue_id, venue_id AS stored_id, venue_name, city, country, capacity, latitude FROM known_venues
UNION ALL BY NAME SELECT {_next_ids_sql("known_venues", "venue_id", "venue_name, city")} AS venue_id, venue_name, city
FROM venues ANTI JOIN known_venues USING (venue_name, city)"""

EXTEND_DATE_DIM = f"""
WITH dates AS (SELECT event_date FROM match_history UNION ALL VALUES (DATE '2023-10-12'), (DATE '2023-11-10')),
calendar AS (SELECT full_dt, full_dt NOT BETWEEN '2023-10-12' AND '2023-11-10' AS is_new FROM ({_date_spine_sql("dates")}))
SELECT row_number() OVER (ORDER BY is_new, full_dt) AS date_id, full_dt, isodow(full_dt) AS dayofweek,
    isodow(full_dt) > 5 AS isweekend, is_new
FROM calendar"""

EXTEND_MATCH_FACT = f"""
SELECT match_id, event_date, team_a, team_b, match_type, venue, winner,
    COLUMNS('^(bowls_played|total_score|wicket_lost)_by')
FROM ({MATCH_FACT}) WHERE match_id NOT IN (SELECT match_id FROM loaded_matches WHERE fact_name = 'match_fact')"""

EXTEND_DELIVERY_FACT = f"""
SELECT match_id, count(*) AS fact_rows, {total("runs")} AS runs, {total("extra_runs")} AS extra_runs,
    count(*) FILTER (player_out <> 'None') AS dismissals, count(*) - count(batter) AS rows_without_batter
FROM ({DELIVERY_FACT}) WHERE match_id NOT IN (SELECT match_id FROM loaded_matches WHERE fact_name = 'delivery_fact')
GROUP BY match_id"""

EXTEND_STAR_SCHEMA = f"""
WITH {HISTORY}, new_matches AS (
    FROM matches WHERE match_id NOT IN (SELECT match_id FROM loaded_matches WHERE fact_name = 'match_fact')
), new_rows AS (
    SELECT *, CASE WHEN country IN (first_team, second_team) THEN country END AS team FROM deliveries
    WHERE match_id NOT IN (SELECT match_id FROM loaded_matches WHERE fact_name = 'delivery_fact')
), sides(match_id, role, name) AS (
    SELECT match_id, unnest(['first_team', 'second_team']), unnest([first_team, second_team]) FROM new_matches
    UNION ALL SELECT match_id, 'country', team FROM new_rows
), people(match_id, role, name, side) AS (
    SELECT match_id, unnest(['batter', 'non_striker', 'bowler']), unnest([batter, non_striker, bowler]),
        unnest([team, team, fielding])
    FROM new_rows
), listed AS (
    SELECT team_name, player_name, min(player_id) AS stored_id FROM (
        SELECT team_name, player_name, player_id FROM known_players JOIN known_teams USING (team_id)
        UNION ALL SELECT country, player_name, NULL FROM rosters)
    GROUP BY ALL
), used(match_id, role, member_name, member_of, stored_id) AS (
    SELECT match_id, role, player_name, team_name, stored_id
    FROM people LEFT JOIN listed ON team_name = side AND player_name = name
    UNION ALL SELECT *, NULL, (SELECT min(team_id) FROM known_teams WHERE team_name = name) FROM sides
    UNION ALL SELECT match_id, 'venue', venue, IF(venue IS NULL, NULL, ifnull(city, 'NA')),
        (SELECT min(venue_id) FROM known_venues WHERE venue_name = venue AND city = ifnull(new_matches.city, 'NA'))
    FROM new_matches
)
SELECT *, count(*) AS fact_rows FROM used GROUP BY ALL"""

# Keys are valid after a fresh build, so only not-null and column width constraints need checking.
STAR_CONSTRAINT_REPORT = f"""
WITH fact AS ({MATCH_FACT}), missing AS (
    SELECT event_date IS NULL AS date_id, match_referee IS NULL AS referee_id, team_a IS NULL AS team_a_id,
        team_b IS NULL AS team_b_id, match_type IS NULL AS match_type_id, venue IS NULL AS venue_id,
        toss_winner IS NULL AS toss_winner_team_id, toss_decision IS NULL AS toss_decision,
        match_result IS NULL AS match_result
    FROM fact
), faults AS (
    SELECT 'match_fact' AS table_name, 'not_null' AS constraint_kind, name AS column_name
    FROM (UNPIVOT missing ON COLUMNS(*)) WHERE value
    UNION ALL SELECT 'match_fact', 'width', name FROM (UNPIVOT fact ON COLUMNS('_by_team_|^total_overs|^balls_per'))
    WHERE abs(value) > CASE WHEN name = 'balls_per_over' THEN 9 WHEN name ~ '(overs|wicket).*' THEN 99 ELSE 999 END
    UNION ALL SELECT 'delivery_fact', 'width', name
    FROM (UNPIVOT ({DELIVERY_FACT}) ON extra_type, player_out, player_out_kind) WHERE length(value) > 255
)
SELECT *, count(*) AS violations FROM faults GROUP BY ALL"""
