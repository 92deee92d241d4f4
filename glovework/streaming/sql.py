"""DuckDB reference queries over the input tables, used to independently verify the streaming jobs' final output."""

from glovework.plans.football.sql import STANDINGS_SQL, TEAM_SCORES_SQL
from glovework.plans.hockey.sql import IS_GOALIE, SNAPSHOT_ROWS
from glovework.plans.sql_terms import (
    parse_integer,
    extract_link_id,
    parse_double,
    parse_duration_seconds,
)
from glovework.plans.youth.sql import TYPED_ATTENDANCE

GOALIE_HISTORY_SQL = f"""
SELECT DISTINCT league_id, player, {parse_integer("age")} AS age, team, {parse_integer("gp")} AS games_played,
       {parse_integer("gs")} AS games_started, {parse_integer("w")} AS wins, {parse_integer("l")} AS losses, {parse_integer("t_o")} AS ties,
       {parse_integer("ga")} AS goals_against, {parse_integer("shots")} AS shots, {parse_integer("sv")} AS saves,
       {parse_integer("so")} AS shutouts, {parse_duration_seconds("min_text")} / 60 AS minutes_played, created_date
FROM {SNAPSHOT_ROWS} WHERE {IS_GOALIE}
"""

FIRST_SEEN_SCORES_SQL = f"""
SELECT extract_id, "index", venue, match_id, competition, season, team_id, opponent, score, score_opp,
       inserted_timestamp
FROM ({TEAM_SCORES_SQL})
"""

CURRENT_STANDINGS_SQL = f"""
SELECT competition, season, team_id, played, goals_for, goals_against, points FROM ({STANDINGS_SQL})
"""

WEEKLY_ATTENDANCE_SQL = f"""
SELECT academy_id, training_team, CAST(date_trunc('week', started_at) AS DATE) AS week_start, count(*) AS listed,
       count(*) FILTER (flag = 1) AS present, count(*) FILTER (flag = 0) AS absent
FROM (SELECT DISTINCT * FROM {TYPED_ATTENDANCE} WHERE started_at IS NOT NULL) GROUP BY ALL
"""

SHOTS_FACED_SQL = f"""
SELECT match_id, fetched_at, s.row_pos, {extract_link_id("squad.href", "squads")} AS team_id, outcome,
       {parse_double("s.psxg")} AS psxg, k.player.text AS goalkeeper
FROM shot_rows s JOIN keeper_rows k USING (match_id, fetched_at)
JOIN (SELECT match_id, first(home_id ORDER BY inserted_timestamp, extract_id, row_pos) AS home_id
      FROM fixture_extracts GROUP BY match_id) USING (match_id)
WHERE s.player.text <> '' AND outcome IN ('Goal', 'Saved') AND k.row_pos = 0
  AND side = if(team_id = home_id, 'away', 'home')
"""
