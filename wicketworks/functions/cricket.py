"""Cricket constants, predicates and expressions for the clean tables.

The delivery table has one row per ball, extras entry and wicket, and repeats the ball's runs on each. To avoid
double counting, filter each measure to the matching row type.
"""

from __future__ import annotations

from wicketworks.functions.expressions import is_in
from wicketworks.functions.measures import only_if, or_zero

STANDARD_BALLS_PER_OVER = 6
WICKETS_PER_INNINGS = 10
# Extras that are charged to the bowler and require the ball to be bowled again.
BOWLER_EXTRAS = ("wides", "noballs")
# Kinds of dismissal that are credited to the bowler.
BOWLER_DISMISSALS = (
    "bowled",
    "caught",
    "caught and bowled",
    "lbw",
    "stumped",
    "hit wicket",
)

IS_BALL = "(extra_pos = 0 AND wicket_pos = 0)"
IS_LEGAL_BALL = f"({IS_BALL} AND is_legal)"
IS_FOUR = f"({IS_BALL} AND runs = 4)"
IS_SIX = f"({IS_BALL} AND runs = 6)"
IS_EXTRAS_ENTRY = "(wicket_pos = 0 AND extra_type IS NOT NULL)"
IS_BOWLER_EXTRA = f"({IS_EXTRAS_ENTRY} AND {is_in('extra_type', BOWLER_EXTRAS)})"
IS_WICKET = "(extra_pos = 0 AND player_out IS NOT NULL)"
IS_BOWLER_WICKET = f"({IS_WICKET} AND {is_in('player_out_kind', BOWLER_DISMISSALS)})"
# Runs charged to the bowler for a delivery row.
RUNS_CONCEDED = f"({or_zero(only_if(IS_BALL, 'runs'))} + {or_zero(only_if(IS_BOWLER_EXTRA, 'extra_runs'))})"

# Both teams in a header are non-null and distinct.
HAS_TWO_SIDES = "first_team <> second_team"


def folded(name: str) -> str:
    """Normalize a team or player name by lowercasing it and removing spaces, so common spelling variants match."""
    return f"replace(lower({name}), ' ')"


def is_match_team(team: str) -> str:
    return f"{team} IN (first_team, second_team)"


def choose_by_side(team: str, if_first: str, if_second: str) -> str:
    """Return `if_first` if `team` is the match's first team, `if_second` if it is the second, otherwise null."""
    return f"CASE {team} WHEN first_team THEN {if_first} WHEN second_team THEN {if_second} END"


FIELDING_SIDE = choose_by_side("country", "second_team", "first_team")
