"""DuckDB SQL equivalents of the reports, run against the tables of an extract."""

from __future__ import annotations

from wicketworks.layers.sql import (
    HISTORY,
    LOAD,
    RAW,
    integer,
    items,
    number,
    text,
    total,
)

# One row per team for the first load of each match between two known teams.
SIDES_CTE = f"""{HISTORY}, sides AS (
    SELECT *, unnest([first_team, second_team]) AS team, unnest([second_team, first_team]) AS opponent
    FROM matches WHERE first_team <> second_team
)"""
_MATCH_TYPE_EXPR = "coalesce(match_type, 'NA') AS match_type"

TEAM_RESULTS = f"""
WITH {SIDES_CTE}
SELECT team, {_MATCH_TYPE_EXPR}, count(*) AS played, count(*) FILTER (winner = team) AS won,
    count(*) FILTER (winner = opponent) AS lost,
    count(*) FILTER (winner NOT IN (team, opponent) AND match_result = 'Tie') AS tied,
    played - won - lost - tied AS undecided, count(*) FILTER (toss_winner = team) AS tosses_won,
    won / nullif(won + lost, 0) AS win_rate
FROM sides GROUP BY 1, 2"""

HEAD_TO_HEAD = f"""
WITH {SIDES_CTE}
SELECT team AS team_1, opponent AS team_2, count(*) AS matches, count(*) FILTER (winner = team) AS wins_1,
    count(*) FILTER (winner = opponent) AS wins_2,
    last(match_id ORDER BY event_date NULLS FIRST, match_id) AS last_match_id, max(event_date) AS last_date,
    last(winner ORDER BY event_date NULLS FIRST, match_id) AS last_winner
FROM sides WHERE team < opponent GROUP BY ALL"""

POINTS_TABLE = f"""
WITH {SIDES_CTE}, batting AS (
    SELECT match_id, country, {total("total")} AS runs, count(*) FILTER (is_legal) AS balls
    FROM deliveries WHERE is_ball AND innings_no IN (1, 2) GROUP BY ALL
)
SELECT event_name, season, match_type, gender, team, count(*) AS played, count(*) FILTER (winner = team) AS won,
    2 * won + count(*) FILTER (winner NOT IN (team, opponent)) AS points,
    6 * (sum(own.runs) / nullif(sum(own.balls), 0) - sum(theirs.runs) / nullif(sum(theirs.balls), 0)) AS net_run_rate,
    rank() OVER (PARTITION BY event_name, season, match_type, gender ORDER BY points DESC, won DESC) AS standing
FROM sides
    LEFT JOIN batting AS own ON own.match_id = sides.match_id AND own.country = team
    LEFT JOIN batting AS theirs ON theirs.match_id = sides.match_id AND theirs.country = opponent
WHERE event_name || season || match_type || gender IS NOT NULL GROUP BY 1, 2, 3, 4, 5"""

TOSS_IMPACT = f"""
WITH {HISTORY}, grains AS (
    SELECT unnest(['both', 'format', 'decision', 'total']) AS grain, * FROM matches
    WHERE toss_winner IN (first_team, second_team) AND winner IN (first_team, second_team)
)
SELECT grain, IF(grain IN ('both', 'format'), coalesce(match_type, 'NA'), 'ALL') AS match_type,
    IF(grain IN ('both', 'decision'), coalesce(toss_decision, 'NA'), 'ALL') AS toss_decision, count(*) AS matches,
    count(*) FILTER (winner = toss_winner) AS toss_winner_won, toss_winner_won / count(*) AS win_rate
FROM grains GROUP BY 1, 2, 3"""

TEAM_WIN_STREAKS = f"""
WITH {SIDES_CTE}, ordered AS (
    SELECT *, count(*) FILTER (winner <> team) OVER so_far AS setbacks, row_number() OVER so_far AS place,
        lead(match_id) OVER so_far IS NULL AS is_last
    FROM sides WHERE event_date IS NOT NULL WINDOW so_far AS (PARTITION BY team ORDER BY event_date, match_id)
)
SELECT team, arg_min(match_id, place) AS first_match_id, arg_max(match_id, place) AS last_match_id,
    min(event_date) AS first_date, max(event_date) AS last_date, count(*) AS wins, bool_or(is_last) AS is_current
FROM ordered WHERE winner = team GROUP BY team, setbacks HAVING wins >= 2"""

_EXTRA_TYPES = ("wides", "noballs", "byes", "legbyes", "penalty")
_EXTRAS_BY_TYPE_EXPRS = ", ".join(
    total("extra_runs", f"wicket_pos = 0 AND extra_type = '{name}'") + f" AS {name}"
    for name in _EXTRA_TYPES
)

EXTRAS_BREAKDOWN = f"""
WITH {HISTORY}
SELECT fielding AS team, {_MATCH_TYPE_EXPR}, count(*) FILTER (is_ball) AS balls, {_EXTRAS_BY_TYPE_EXPRS},
    {total("extra_runs", f"wicket_pos = 0 AND extra_type NOT IN {_EXTRA_TYPES}")} AS other_extras
FROM deliveries WHERE fielding IS NOT NULL GROUP BY ALL"""

CALENDAR_ROLLUP = f"""
WITH {HISTORY}, scoring AS (
    SELECT match_id, sum(total) AS scored, count(*) FILTER (runs = 6) AS hit FROM deliveries WHERE is_ball GROUP BY 1
), levels AS (
    SELECT *, unnest([0, 1, 2, 3]) AS depth FROM matches LEFT JOIN scoring USING (match_id) WHERE event_date IS NOT NULL
)
SELECT IF(depth > 0, year(event_date), 0) AS year, IF(depth > 1, quarter(event_date), 0) AS quarter,
    IF(depth > 2, month(event_date), 0) AS month, count(*) AS matches,
    count(*) FILTER (isodow(event_date) > 5) AS weekend_matches, {total("scored")} AS total_runs,
    {total("hit")} AS sixes
FROM levels GROUP BY ALL"""

INNINGS_SCORECARD = f"""
WITH {HISTORY}
SELECT match_id, innings_no, country AS team, {total("total", "is_ball")} AS total_runs,
    count(*) FILTER (is_wicket) AS wickets, count(*) FILTER (is_ball AND is_legal) AS legal_balls,
    {total("extras", "is_ball")} AS extras, count(*) FILTER (is_ball AND runs = 4) AS fours,
    count(*) FILTER (is_ball AND runs = 6) AS sixes, 6 * total_runs / nullif(legal_balls, 0) AS run_rate
FROM deliveries GROUP BY 1, 2, 3"""

OVER_PROGRESSION = f"""
WITH {HISTORY}
SELECT match_id, innings_no, over_no, {total("total", "is_ball")} AS over_runs,
    count(*) FILTER (is_wicket) AS over_wickets, (sum(over_runs) OVER so_far)::BIGINT AS score,
    (sum(over_wickets) OVER so_far)::BIGINT AS wickets,
    6 * score / nullif(sum(count(*) FILTER (is_ball AND is_legal)) OVER so_far, 0) AS run_rate
FROM deliveries GROUP BY 1, 2, 3 WINDOW so_far AS (PARTITION BY match_id, innings_no ORDER BY over_no)"""

# Exact scores underlying the approximate quantiles.
FIRST_INNINGS_SCORES = f"""
WITH {HISTORY}
SELECT {_MATCH_TYPE_EXPR}, over_no, (sum({total("total")}) OVER (PARTITION BY match_id ORDER BY over_no))::BIGINT AS score
FROM deliveries WHERE is_ball AND innings_no = 1 GROUP BY match_id, 1, 2"""

PARTNERSHIPS = f"""
WITH {HISTORY}, ordered AS (
    SELECT *, count(player_out) OVER so_far + (player_out IS NULL)::INT AS partnership_no,
        row_number() OVER so_far AS place, (sum(ifnull(total, 0)) OVER so_far)::BIGINT AS score
    FROM deliveries WHERE is_ball WINDOW so_far AS (PARTITION BY match_id, innings_no ORDER BY over_no, ball_no)
)
SELECT match_id, innings_no, partnership_no, arg_min(least(batter, non_striker), place) AS player_1,
    arg_min(greatest(batter, non_striker), place) AS player_2, count(*) AS balls, {total("total")} AS runs,
    arg_max(score, place) AS end_score, arg_max(over_no, place) AS end_over,
    arg_max(player_out IS NULL, place) AS unbroken
FROM ordered GROUP BY ALL"""

VENUE_SCORING_PROFILE = f"""
WITH {HISTORY}, scores AS (
    SELECT match_id, venue, coalesce(city, 'NA') AS city, {_MATCH_TYPE_EXPR}, {total("total")} AS score
    FROM deliveries WHERE is_ball AND innings_no = 1 AND venue IS NOT NULL GROUP BY ALL
), pitches AS (
    SELECT venue_name AS venue, city, first(pitch ORDER BY venue_id) AS pitch FROM known_venues GROUP BY ALL
)
SELECT venue, city, match_type, pitch, count(*) AS matches, avg(score) AS mean_score,
    median(score)::DOUBLE AS median_score, max(score) AS highest_score
FROM scores LEFT JOIN pitches USING (venue, city) GROUP BY ALL"""

POWERPLAY_SCORING = f"""
WITH {RAW}, listed AS (
    SELECT {LOAD}, innings_no, {items("inning", "$.powerplays")} AS spans
    FROM innings SEMI JOIN first_raw USING ({LOAD}) WHERE country IS NOT NULL AND len(spans) > 0
)
SELECT country AS team,
    len([1 FOR span IN spans
        IF over_no - 1 BETWEEN trunc({number("span", "$.from")}) AND trunc({number("span", "$.to")})]) > 0
        AS in_powerplay,
    count(*) AS balls, {total(integer("ball", "$.runs.total"))} AS total_runs,
    sum(list_count([{text("one", "$.player_out")} FOR one IN {items("ball", "$.wickets")}]))::BIGINT AS wickets,
    total_runs / count(*) AS runs_per_ball
FROM balls JOIN listed USING ({LOAD}, innings_no) GROUP BY 1, 2"""

CHASE_OUTCOMES = f"""
WITH {RAW}, scores AS (
    SELECT {LOAD}, innings_no, sum({integer("ball", "$.runs.total")}) AS score FROM balls GROUP BY ALL
), targets AS (
    SELECT {text("info", "$.match_type")} AS match_type, {text("info", "$.outcome.method")} AS method, score,
        {number("inning", "$.target.runs")} AS runs, {number("inning", "$.target.overs")} AS overs
    FROM innings JOIN first_raw USING ({LOAD}) LEFT JOIN scores USING ({LOAD}, innings_no)
)
SELECT {_MATCH_TYPE_EXPR}, ((runs - runs % overs) / overs)::BIGINT AS required_rate, count(*) AS chases,
    count(*) FILTER (ifnull(score, 0) >= runs) AS reached, count(*) FILTER (method = 'D/L') AS rain_adjusted,
    reached / chases AS success_rate
FROM targets WHERE runs > 0 AND overs > 0 GROUP BY 1, 2"""

BATTING_SCORECARD = f"""
WITH {HISTORY}, names AS (
    SELECT DISTINCT match_id, innings_no,
        unnest([batter, non_striker, IF(is_wicket, player_out, batter)]) AS player_name
    FROM deliveries
), faced AS (
    SELECT match_id, innings_no, batter AS player_name, runs AS hit, is_legal FROM deliveries WHERE is_ball
), falls AS (
    SELECT match_id, innings_no, player_out AS player_name, max(over_no) AS out_over,
        last(player_out_kind ORDER BY over_no, ball_no, wicket_pos) AS kind
    FROM deliveries WHERE is_wicket GROUP BY ALL
)
SELECT match_id, innings_no, player_name, {total("hit")} AS runs, count(*) FILTER (is_legal) AS legal_balls,
    count(*) FILTER (hit = 4) AS fours, count(*) FILTER (hit = 6) AS sixes,
    IF(out_over IS NULL, 'not out', kind) AS dismissal, out_over
FROM names LEFT JOIN faced USING (match_id, innings_no, player_name)
    LEFT JOIN falls USING (match_id, innings_no, player_name)
GROUP BY ALL"""

BATTING_CAREER = f"""
WITH {HISTORY}, scores AS (
    SELECT country AS team, batter AS player_name, {_MATCH_TYPE_EXPR}, match_id, innings_no, {total("runs")} AS score,
        count(*) FILTER (is_legal) AS faced
    FROM deliveries WHERE is_ball GROUP BY ALL
), falls AS (
    SELECT country AS team, player_out AS player_name, {_MATCH_TYPE_EXPR}, count(*) AS times
    FROM deliveries WHERE is_wicket GROUP BY ALL
)
SELECT team, player_name, match_type, count(*) AS innings, {total("score")} AS runs, max(score) AS highest,
    count(*) FILTER (score >= 50 AND score < 100) AS fifties, count(*) FILTER (score >= 100) AS hundreds,
    {total("faced")} AS legal_balls, ifnull(max(times), 0) AS outs, runs / nullif(outs, 0) AS average,
    100 * runs / nullif(legal_balls, 0) AS strike_rate
FROM scores LEFT JOIN falls USING (team, player_name, match_type) GROUP BY 1, 2, 3"""

SEASON_TOP_SCORERS = f"""
WITH {HISTORY}, totals AS (
    SELECT season, match_type, country AS team, batter, {total("runs")} AS runs, count(DISTINCT match_id) AS matches
    FROM deliveries WHERE is_ball AND season IS NOT NULL AND match_type IS NOT NULL GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY season, match_type ORDER BY runs DESC) AS standing
FROM totals QUALIFY standing <= 10"""

BATTER_ROLLING_FORM = f"""
WITH {HISTORY}, scores AS (
    SELECT country AS team, batter, match_id, innings_no, event_date, {total("runs")} AS runs
    FROM deliveries WHERE is_ball AND event_date IS NOT NULL GROUP BY ALL
)
SELECT *, avg(runs) OVER (career ROWS 4 PRECEDING) AS form, (sum(runs) OVER career)::BIGINT AS career_runs,
    event_date - lag(event_date) OVER career AS days_since_last
FROM scores WINDOW career AS (PARTITION BY team, batter ORDER BY event_date, match_id, innings_no)"""

DISMISSAL_MIX = f"""
WITH {HISTORY}, kinds AS (
    SELECT {_MATCH_TYPE_EXPR}, year(event_date) AS year, coalesce(player_out_kind, 'NA') AS kind, count(*) AS wickets,
        count(*) FILTER (player_out = non_striker) AS non_striker_wickets
    FROM deliveries WHERE is_wicket AND event_date IS NOT NULL GROUP BY ALL
)
SELECT *, wickets / sum(wickets) OVER (PARTITION BY match_type, year) AS share FROM kinds"""


def _build_bowling_figures_sql(group_by: str) -> str:
    return f"""
WITH {HISTORY}, overs AS (
    SELECT match_id, innings_no, over_no, fielding AS team, bowler, {_MATCH_TYPE_EXPR}, balls_per_over,
        count(*) FILTER (is_ball AND is_legal) AS bowled, count(*) FILTER (is_bowler_wicket) AS taken,
        {total("runs", "is_ball")}
            + {total("extra_runs", "wicket_pos = 0 AND extra_type IN ('wides', 'noballs')")} AS given
    FROM deliveries WHERE fielding IS NOT NULL GROUP BY ALL
)
SELECT {group_by}, {total("bowled")} AS legal_balls, {total("given")} AS conceded, {total("taken")} AS wickets,
    count(*) FILTER (given = 0 AND bowled >= ifnull(balls_per_over, 6)) AS maidens,
    6 * conceded / nullif(legal_balls, 0) AS economy
FROM overs GROUP BY {group_by}"""


BOWLING_SCORECARD = _build_bowling_figures_sql("match_id, innings_no, team, bowler")
BOWLING_CAREER = _build_bowling_figures_sql("team, bowler, match_type")

FIELDING_CAREER = f"""
WITH {HISTORY}, credits AS (
    SELECT match_id, fielding, player_out_kind AS kind,
        unnest(list_distinct([one.name FOR one IN player_out_fielders])) AS fielder
    FROM deliveries WHERE is_wicket AND player_out_kind IN ('caught', 'stumped', 'run out')
    UNION ALL SELECT match_id, fielding, 'caught', bowler
    FROM deliveries WHERE is_wicket AND player_out_kind = 'caught and bowled'
)
SELECT fielding AS team, fielder, count(*) FILTER (kind = 'caught') AS catches,
    count(*) FILTER (kind = 'stumped') AS stumpings, count(*) FILTER (kind = 'run out') AS run_outs,
    count(DISTINCT match_id) AS matches
FROM credits WHERE fielding IS NOT NULL AND fielder IS NOT NULL GROUP BY ALL"""

BATTER_BOWLER_MATCHUPS = f"""
WITH {HISTORY}
SELECT batter, bowler, count(DISTINCT match_id) FILTER (is_ball) AS matches, count(*) FILTER (is_ball) AS balls,
    {total("runs", "is_ball")} AS runs, count(*) FILTER (is_ball AND total = 0) AS dots,
    count(*) FILTER (is_ball AND deliveries.runs IN (4, 6)) AS boundaries,
    count(*) FILTER (is_bowler_wicket AND player_out = batter) AS dismissals
FROM deliveries GROUP BY ALL HAVING bool_or(is_ball)"""

PLAYER_TEAM_SPELLS = f"""
WITH {HISTORY}, appearances AS (
    SELECT DISTINCT player_name, team_type, event_date, match_id, country FROM rosters
    WHERE event_date IS NOT NULL AND team_type IS NOT NULL
), moves AS (
    SELECT *, row_number() OVER career AS place, count(*) OVER (PARTITION BY player_name, team_type) AS places
    FROM appearances WINDOW career AS (PARTITION BY player_name, team_type ORDER BY event_date, match_id, country)
    QUALIFY country IS DISTINCT FROM lag(country) OVER career
)
SELECT player_name, team_type, row_number() OVER spells AS spell_no, country AS team,
    ifnull(lead(place) OVER spells, places + 1) - place AS matches, event_date AS valid_from,
    lead(event_date) OVER spells AS valid_to
FROM moves WINDOW spells AS (PARTITION BY player_name, team_type ORDER BY place)"""

TEAMMATE_PAIRS = f"""
WITH {HISTORY}
SELECT country AS team, one.player_name AS player_1, other.player_name AS player_2,
    count(DISTINCT match_id) AS matches, count(DISTINCT match_id) FILTER (one.winner = country) AS wins,
    min(one.event_date) AS first_date, max(one.event_date) AS last_date
FROM rosters AS one JOIN rosters AS other USING (match_id, country)
WHERE one.player_name < other.player_name GROUP BY ALL"""

# Exact counts corresponding to the sketch-based estimates.
DISTINCT_MATCHUPS = """
SELECT IF(grouping(country) = 1, 'ALL', country) AS team, grouping(country) = 1 AS is_total,
    count(*) AS delivery_rows, count(DISTINCT batter) AS batters, count(DISTINCT bowler) AS bowlers,
    count(DISTINCT (batter, bowler)) AS matchups
FROM delivery_history GROUP BY ROLLUP (country)"""

APPROX_FREQUENT_BATTERS = """
SELECT batter, count(*) AS estimated_balls, (sum(count(*)) OVER ())::BIGINT AS total_balls
FROM delivery_history WHERE extra_pos = 0 AND wicket_pos = 0
GROUP BY batter QUALIFY 500 * estimated_balls >= total_balls"""
