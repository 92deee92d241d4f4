"""DuckDB reference SQL over the input tables, used to independently verify the ice hockey queries."""

from glovework.plans.sql_terms import (
    parse_file_date,
    parse_integer,
    parse_duration_seconds,
)

SNAPSHOT_ROWS = f"""(
    SELECT * REPLACE (coalesce(team, tm) AS team, coalesce(shots, sa) AS shots)
    FROM (SELECT DISTINCT *, {parse_file_date("file_name")} AS created_date FROM goalie_rows)
    WHERE created_date IS NOT NULL
    QUALIFY uploaded_at = max(uploaded_at) OVER (PARTITION BY league_id, created_date))"""
IS_GOALIE = "player NOT IN ('Player', 'League Average')"

_DAILY_TOTALS = f"""(
    SELECT league_id, player, team, created_date, max({parse_integer("gp")}) AS gp, max({parse_integer("w")}) AS w,
           max({parse_integer("ga")}) AS ga, max({parse_integer("sv")}) AS sv, max({parse_duration_seconds("min_text")}) AS ice
    FROM {SNAPSHOT_ROWS} WHERE {IS_GOALIE} GROUP BY ALL)"""
_GOALIE_WINDOW = "PARTITION BY league_id, player, team ORDER BY created_date"

SNAPSHOT_DUPLICATES_SQL = """
WITH spelt AS (SELECT DISTINCT * EXCLUDE (file_name, uploaded_at) FROM goalie_rows),
unified AS (
    SELECT DISTINCT * EXCLUDE (tm, sa) REPLACE (coalesce(team, tm) AS team, coalesce(shots, sa) AS shots) FROM spelt
)
SELECT * FROM (SELECT league_id, count(*) AS rows_before FROM goalie_rows GROUP BY ALL)
JOIN (SELECT league_id, count(*) AS rows_after FROM spelt GROUP BY ALL) USING (league_id)
JOIN (SELECT league_id, count(*) AS rows_unified FROM unified GROUP BY ALL) USING (league_id)
"""

TOTALS_ON_DATE_SQL = f"""
SELECT DISTINCT league_id, created_date, player, team, {parse_integer("gp")} AS games_played, {parse_integer("w")} AS wins,
       {parse_integer("ga")} AS goals_against, {parse_integer("sv")} AS saves
FROM (SELECT * FROM {SNAPSHOT_ROWS} WHERE created_date <= DATE '2024-11-10'
      QUALIFY created_date = max(created_date) OVER (PARTITION BY league_id))
WHERE {IS_GOALIE} AND games_played >= 3
"""

SNAPSHOT_GAPS_SQL = f"""
SELECT league_id, have + 1 AS gap_start, resumes - 1 AS gap_end, CAST(resumes - have - 1 AS INTEGER) AS days_missing
FROM (SELECT *, lead(have) OVER (PARTITION BY league_id ORDER BY have NULLS LAST) AS resumes
      FROM (SELECT DISTINCT league_id, {parse_file_date("file_name")} AS have FROM goalie_rows))
WHERE resumes > have + 1
"""

DAILY_CHANGES_SQL = f"""
SELECT league_id, player, team, created_date, lag(created_date) OVER by_day AS previous_date,
       CAST(gp - lag(gp) OVER by_day AS BIGINT) AS games, CAST(w - lag(w) OVER by_day AS BIGINT) AS wins,
       CAST(ga - lag(ga) OVER by_day AS BIGINT) AS goals_against, CAST(sv - lag(sv) OVER by_day AS BIGINT) AS saves,
       ice - lag(ice) OVER by_day AS seconds
FROM {_DAILY_TOTALS} WINDOW by_day AS ({_GOALIE_WINDOW})
QUALIFY games <> 0 OR wins <> 0 OR goals_against <> 0 OR saves <> 0 OR seconds <> 0
"""

GOALIE_LEADERBOARD_SQL = f"""
WITH lines AS (
    SELECT league_id, player, created_date, {parse_integer("gp")} AS gp, {parse_integer("ga")} AS ga, {parse_integer("sv")} AS sv,
           {parse_integer("shots")} AS faced, {parse_duration_seconds("min_text")} AS ice
    FROM {SNAPSHOT_ROWS} QUALIFY created_date = max(created_date) OVER (PARTITION BY league_id) AND {IS_GOALIE}
)
SELECT league_id, player, created_date, CAST(sum(gp) AS BIGINT) AS games, CAST(sum(ga) AS BIGINT) AS goals_against,
       CAST(sum(sv) AS BIGINT) AS saves, CAST(sum(faced) AS BIGINT) AS shots, sum(sv) / sum(faced) AS save_rate,
       sum(ga) * 3600 / nullif(sum(ice), 0) AS goals_per_60,
       CAST(rank() OVER (PARTITION BY league_id ORDER BY sum(sv) / sum(faced) DESC) AS INTEGER) AS rank
FROM lines WHERE ice + gp + ga + sv + faced IS NOT NULL
GROUP BY league_id, player, created_date HAVING sum(gp) >= 3 AND sum(faced) > 0
"""

UNCHANGED_PERIODS_SQL = f"""
WITH marked AS (SELECT *, [gp, ga, sv] IS DISTINCT FROM lag([gp, ga, sv]) OVER ({_GOALIE_WINDOW}) AS opens FROM {_DAILY_TOTALS}),
numbered AS (SELECT *, sum(CAST(opens AS INTEGER)) OVER ({_GOALIE_WINDOW}) AS run FROM marked)
SELECT league_id, player, team, min(created_date) AS valid_from,
       lead(min(created_date)) OVER (PARTITION BY league_id, player, team ORDER BY run) AS valid_to,
       gp AS games_played, ga AS goals_against, sv AS saves, count(*) AS snapshots
FROM numbered GROUP BY league_id, player, team, run, gp, ga, sv
"""
