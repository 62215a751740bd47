"""DuckDB reference queries for the models with exact results, and for the input datasets of the other models."""

from __future__ import annotations

from wicketworks.layers.sql import HISTORY, RAW, value_at_key, text, total
from wicketworks.reports.sql import OVER_PROGRESSION, SIDES_CTE

TEAM_STRENGTH_RATINGS = f"""
WITH RECURSIVE {SIDES_CTE}, decided AS (FROM sides WHERE winner IN (team, opponent)), records AS (
    SELECT team, count(*) AS matches, count(*) FILTER (winner = team) AS wins FROM decided GROUP BY team
), strengths AS (
    SELECT 0 AS step, team, 1::DOUBLE AS strength FROM records
    UNION ALL
    SELECT own.step + 1, own.team, (count(*) FILTER (winner = own.team) + 1)
        / (2 / (own.strength + 1) + sum(1 / (own.strength + theirs.strength)))
    FROM decided JOIN strengths AS own USING (team) JOIN strengths AS theirs ON theirs.team = opponent
    WHERE own.step < 20 GROUP BY own.step, own.team, own.strength
)
SELECT records.*, strength FROM records JOIN strengths USING (team) WHERE step = 20"""

PLAYER_DUEL_RANK = f"""
WITH RECURSIVE {HISTORY}, links AS (SELECT player_out, bowler FROM deliveries WHERE is_bowler_wicket), nodes AS (
    SELECT player_name, sum(taken)::BIGINT AS wickets_taken, sum(1 - taken)::BIGINT AS times_out,
        count(*) OVER () AS n
    FROM (SELECT unnest([player_out, bowler]) AS player_name, unnest([0, 1]) AS taken FROM links) GROUP BY 1
), scores AS (
    SELECT 0 AS step, *, 1 / n AS score FROM nodes
    UNION ALL
    SELECT step + 1, player_name, wickets_taken, times_out, n,
        0.15 / n + 0.85 * (ifnull(inflow, 0) + sum(IF(times_out = 0, score, 0)) OVER () / n)
    FROM scores LEFT JOIN (
        SELECT bowler, sum(score / times_out) AS inflow FROM links JOIN scores ON player_out = player_name GROUP BY 1
    ) ON bowler = player_name
    WHERE step < 20
)
SELECT player_name, wickets_taken, times_out, score FROM scores WHERE step = 20"""

PLAYER_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE {RAW}, codes AS (
    SELECT DISTINCT [country, player_name] AS who, {text(value_at_key("info", "/registry/people", "player_name"))} AS code
    FROM picks WHERE country IS NOT NULL AND player_name IS NOT NULL
), reached AS (
    SELECT who, who AS other FROM codes
    UNION
    SELECT reached.who, onward.who FROM reached JOIN codes ON codes.who = other JOIN codes AS onward USING (code)
)
SELECT who[1] AS team, who[2] AS player_name, min(other)[1] AS person_team, min(other)[2] AS person_name,
    count(DISTINCT other) AS members
FROM reached GROUP BY who"""

LEGAL_BALLS = f"""
WITH {HISTORY} SELECT batter, bowler, runs FROM deliveries WHERE is_ball AND is_legal AND runs IS NOT NULL"""

BATTER_SHARES = f"""
WITH {HISTORY}
SELECT country AS team, batter, count(*) AS legal_balls, avg(IF(runs <> 0, 0, 1)) AS dot_share,
    avg(IF(runs = 1, 1, 0)) AS single_share, avg(IF(runs = 4, 1, 0)) AS four_share,
    avg(IF(runs = 6, 1, 0)) AS six_share
FROM deliveries WHERE is_ball AND is_legal GROUP BY ALL HAVING count(*) >= 60"""

LATER_CHASE_STATES = f"""
WITH {HISTORY}, progress AS ({OVER_PROGRESSION}), finals AS (
    SELECT match_id, sum(over_runs) FILTER (innings_no = 1) AS set_score,
        sum(over_runs) FILTER (innings_no = 2) AS reply
    FROM progress GROUP BY 1
)
SELECT match_id, over_no, (set_score + 1 - score)::BIGINT AS runs_needed, wickets AS wickets_lost,
    reply > set_score AS chase_won
FROM progress JOIN finals USING (match_id) JOIN matches USING (match_id)
WHERE innings_no = 2 AND overs > 0 AND over_no < overs AND runs_needed > 0 AND event_date >= '2022-01-01'"""

LATER_HALFWAY_STATES = f"""
WITH {HISTORY}
SELECT match_id, overs, {total("total", "is_ball AND 2 * over_no <= overs")} AS half_runs,
    count(*) FILTER (is_wicket AND 2 * over_no <= overs) AS half_wickets, {total("total", "is_ball")} AS final_runs
FROM deliveries WHERE innings_no = 1 AND overs > 0 AND event_date >= '2022-01-01'
GROUP BY ALL HAVING 2 * max(over_no) > overs"""

LATER_RESULTS = f"""
WITH {HISTORY}
SELECT match_id, first_team, second_team, winner = first_team AS first_team_won FROM matches
WHERE first_team <> second_team AND winner IN (first_team, second_team) AND event_date >= '2022-01-01'"""
