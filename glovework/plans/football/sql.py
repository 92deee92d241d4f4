"""DuckDB reference SQL over the input tables, used to independently verify the football queries."""

from glovework.plans.sql_terms import day, parse_integer, extract_link_id, parse_double
from glovework.sources.tables import KEEPER_STAT_TYPES

_FIRST_EXTRACT_WINDOW = "PARTITION BY match_id ORDER BY inserted_timestamp, extract_id"
_FIRST_FIXTURES = f"(SELECT * FROM fixture_extracts QUALIFY row_number() OVER ({_FIRST_EXTRACT_WINDOW}, row_pos) = 1)"
_LATEST_FIXTURES = """(
    SELECT * FROM fixture_extracts QUALIFY row_number() OVER (
        PARTITION BY match_id ORDER BY inserted_timestamp DESC, extract_id DESC, row_pos DESC) = 1)"""
_MINUTE = parse_integer("split_part(minute_text, '+', 1)")
_LATEST_FETCH = "QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY match_id)"
_LATEST_KEEPERS = f"(SELECT *, {extract_link_id('player.href', 'players')} AS player_id FROM keeper_rows {_LATEST_FETCH})"
_LATEST_SHOTS = f"""(
    SELECT *, {extract_link_id("player.href", "players")} AS player_id, {extract_link_id("squad.href", "squads")} AS team_id
    FROM shot_rows {_LATEST_FETCH} AND player.text <> '')"""


def _with_goals(fixtures_sql: str) -> str:
    return f"""(
    SELECT * EXCLUDE (left_token, right_token), CAST(left_token AS INTEGER) AS home_goals,
           CAST(right_token AS INTEGER) AS away_goals
    FROM (SELECT *, split_part(split_part(score, '–', 1), ' ', -1) AS left_token,
                 split_part(substr(score, instr(score, '–') + 1), ' ', 1) AS right_token
          FROM {fixtures_sql} WHERE contains(score, '–'))
    WHERE regexp_full_match(left_token, '[0-9]{{1,3}}') AND regexp_full_match(right_token, '[0-9]{{1,3}}'))"""


def _team_scores_sql(fixtures_sql: str) -> str:
    return f"""
    SELECT extract_id, row_pos AS "index", url, match_id, competition, season, round_text AS "round",
           {parse_integer("wk")} AS wk, day_text AS "day", {day("date_text")} AS "date", time_text AS "time",
           if(at_home, home_id, away_id) AS team_id, if(at_home, away_id, home_id) AS opponent,
           if(at_home, home_goals, away_goals) AS score, if(at_home, away_goals, home_goals) AS score_opp,
           {parse_double("if(at_home, xg, xg_1)")} AS xg, {parse_double("if(at_home, xg_1, xg)")} AS xg_opp,
           if(contains(notes, 'penalty'), 'Penalty Shootout', notes) AS notes, inserted_timestamp,
           if(at_home, 'home', 'away') AS venue
    FROM (SELECT *, unnest([true, false]) AS at_home FROM {fixtures_sql})"""


_RESULTS = _with_goals(_LATEST_FIXTURES)
_APPEARANCES = f"""(
    SELECT *, CASE WHEN score > score_opp THEN 3 WHEN score = score_opp THEN 1 ELSE 0 END AS earned
    FROM ({_team_scores_sql(_RESULTS)}))"""

FIXTURES_SQL = f"""
SELECT extract_id, row_pos, round_text AS "round", {parse_integer("wk")} AS wk, day_text AS "day",
       {day("date_text")} AS "date", time_text AS "time", home, {parse_double("xg")} AS xg, score,
       {parse_double("xg_1")} AS xg_1, away, attendance, venue, referee, match_report, notes, url, match_id, home_id,
       away_id, competition, season, inserted_timestamp
FROM fixture_extracts QUALIFY rank() OVER ({_FIRST_EXTRACT_WINDOW}) = 1
"""

TEAMS_SQL = """
SELECT team_id,
       if(starts_with(competition, 'Continental '), regexp_replace(name, ' [^ ]*$', ''), name) AS team_name,
       inserted_timestamp
FROM (SELECT *, 0 AS side, home_id AS team_id, home AS name FROM fixture_extracts
      UNION ALL SELECT *, 1, away_id, away FROM fixture_extracts)
QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY inserted_timestamp, extract_id, side, row_pos) = 1
"""

TEAM_SCORES_SQL = _team_scores_sql(
    f"(SELECT * FROM {_with_goals('fixture_extracts')} QUALIFY rank() OVER ({_FIRST_EXTRACT_WINDOW}) = 1)"
)

_LATEST_INTERNATIONAL_EXTRACTS = """(
    SELECT * FROM fixture_extracts WHERE starts_with(competition, 'Continental ')
    QUALIFY rank() OVER (PARTITION BY competition ORDER BY inserted_timestamp DESC, extract_id DESC) = 1)"""

RESTATED_SCORES_SQL = f"""
SELECT * FROM ({TEAM_SCORES_SQL}) WHERE NOT starts_with(competition, 'Continental ')
UNION ALL {_team_scores_sql(_with_goals(_LATEST_INTERNATIONAL_EXTRACTS))}
"""

RESTATED_SEASON_TOTALS_SQL = f"""
SELECT competition, season, starts_with(competition, 'Continental ') AS restated,
       count(*) FILTER (NOT is_after) AS rows_before, count(*) FILTER (is_after) AS rows_after,
       coalesce(sum(score) FILTER (NOT is_after), 0)::BIGINT AS goals_before,
       coalesce(sum(score) FILTER (is_after), 0)::BIGINT AS goals_after,
       coalesce(sum(xg) FILTER (NOT is_after), 0) AS xg_before, coalesce(sum(xg) FILTER (is_after), 0) AS xg_after
FROM (SELECT *, false AS is_after FROM ({TEAM_SCORES_SQL}) UNION ALL SELECT *, true FROM ({RESTATED_SCORES_SQL}))
GROUP BY competition, season
"""

PENDING_MATCHES_SQL = f"""
SELECT competition,
       CAST(row_number() OVER (PARTITION BY competition ORDER BY inserted_timestamp, extract_id, row_pos)
            AS INTEGER) AS queue_pos,
       match_id, url, home_id, away_id, lacks_keepers, lacks_shots
FROM (SELECT *, match_id NOT IN (SELECT match_id FROM keeper_rows) AS lacks_keepers,
             match_id NOT IN (SELECT match_id FROM shot_rows WHERE player.text <> '') AS lacks_shots
      FROM {_LATEST_FIXTURES})
WHERE lacks_keepers OR lacks_shots QUALIFY queue_pos <= 6
"""

_TYPED_KEEPER_NUMBERS = ", ".join(
    f'{parse_integer(name) if dtype == "int" else parse_double(name)} AS "{name.removesuffix("_text")}"'
    for name, dtype in KEEPER_STAT_TYPES.items()
)

KEEPER_STATS_SQL = f"""
SELECT player.text AS player, age, {_TYPED_KEEPER_NUMBERS}, match_id, k.competition, k.season,
       if(side = 'home', home_id, away_id) AS team_id, side, k.row_pos
FROM keeper_rows k JOIN {_FIRST_FIXTURES} USING (match_id)
QUALIFY fetched_at = min(fetched_at) OVER (PARTITION BY match_id)
"""

SHOTS_SQL = f"""
WITH taken AS (
    SELECT *, {extract_link_id("squad.href", "squads")} AS team_id FROM shot_rows WHERE player.text <> ''
    QUALIFY fetched_at = min(fetched_at) OVER (PARTITION BY match_id)
), starters AS (
    SELECT match_id, side, player.text AS goalkeeper FROM keeper_rows
    QUALIFY fetched_at = min(fetched_at) OVER (PARTITION BY match_id)
        AND row_pos = min(row_pos) OVER (PARTITION BY match_id, fetched_at, side)
)
SELECT {_MINUTE} AS "minute", rtrim(split_part(player.text, '(', 1), ' ') AS player, squad.text AS squad,
       {parse_double("s.xg")} AS xg, {parse_double("psxg")} AS psxg, outcome, {parse_integer("distance")} AS distance, bodypart,
       if(ends_with(s.player.text, '(pen)'), 'Penalty', s.notes) AS notes,
       nullif(assist_player1.text, '') AS assist_player1, assist1,
       nullif(assist_player2.text, '') AS assist_player2, assist2,
       team_id, s.match_id, goalkeeper, s.competition, s.season, s.row_pos
FROM taken s JOIN {_FIRST_FIXTURES} f ON f.match_id = s.match_id
LEFT JOIN starters k ON k.match_id = s.match_id AND k.side = if(team_id = home_id, 'away', 'home')
"""

DETAILS_BACKFILL_SQL = """
WITH keepers AS (
    SELECT match_id, fetched_at < '2023-07-01' AS stored, count(*) AS n FROM keeper_rows
    GROUP BY match_id, fetched_at QUALIFY fetched_at = min(fetched_at) OVER (PARTITION BY match_id)
), taken AS (
    SELECT match_id, fetched_at < '2023-07-01' AS stored, count(*) AS n FROM shot_rows WHERE player.text <> ''
    GROUP BY match_id, fetched_at QUALIFY fetched_at = min(fetched_at) OVER (PARTITION BY match_id)
)
SELECT match_id, if(NOT k.stored, k.n, 0) AS keepers_added, if(NOT s.stored, s.n, 0) AS shots_added,
       k.n IS NULL OR s.n IS NULL AS still_pending
FROM (SELECT DISTINCT match_id FROM fixture_extracts)
LEFT JOIN keepers k USING (match_id) LEFT JOIN taken s USING (match_id)
WHERE (k.stored AND s.stored) IS NOT TRUE
"""

SHOT_LINK_LAYERS_SQL = """
SELECT match_id, fetched_at, row_pos, 0 AS layer, player.text AS player, squad.text AS squad,
       assist_player1.text AS assist_player1, assist_player2.text AS assist_player2 FROM shot_rows
UNION ALL
SELECT match_id, fetched_at, row_pos, 1, player.href, squad.href, assist_player1.href, assist_player2.href
FROM shot_rows
"""

_FIRST_LAST_AGGREGATES = ", ".join(
    f"{agg_func}({field} ORDER BY inserted_timestamp, extract_id, row_pos) FILTER ({field} IS NOT NULL) AS {agg_func}_{field}"
    for field in ("score", "xg", "xg_1", "notes")
    for agg_func in ("first", "last")
)

FIXTURE_CORRECTIONS_SQL = f"""
SELECT *, [first_score, first_xg, first_xg_1, first_notes]
          IS DISTINCT FROM [last_score, last_xg, last_xg_1, last_notes] AS corrected
FROM (SELECT match_id, count(*) AS listings, {_FIRST_LAST_AGGREGATES} FROM fixture_extracts GROUP BY match_id)
"""

SHOT_REFETCH_CHANGES_SQL = """
WITH fetches AS (
    SELECT match_id, row_pos, player.text AS player, xg, outcome, fetched_at,
           min(fetched_at) OVER (PARTITION BY match_id) AS earliest,
           max(fetched_at) OVER (PARTITION BY match_id) AS latest
    FROM shot_rows QUALIFY earliest < latest
)
SELECT match_id, row_pos,
       CASE WHEN o.latest IS NULL THEN 'added' WHEN n.latest IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.player AS old_player, n.player AS new_player, o.xg AS old_xg, n.xg AS new_xg,
       o.outcome AS old_outcome, n.outcome AS new_outcome
FROM (FROM fetches WHERE fetched_at = earliest) o
FULL JOIN (FROM fetches WHERE fetched_at = latest) n USING (match_id, row_pos)
WHERE change <> 'changed' OR [o.player, o.xg, o.outcome] IS DISTINCT FROM [n.player, n.xg, n.outcome]
"""

EXTRACT_LOAD_HISTORY_SQL = f"""
SELECT inserted_timestamp, extract_id, count(*) AS batch_rows, count(*) FILTER (is_new) AS inserted_rows,
       CAST(sum(count(*) FILTER (is_new)) OVER (ORDER BY inserted_timestamp, extract_id) AS BIGINT) AS total_rows,
       count(wk) FILTER (is_new) AS wk_filled, count(date_text) FILTER (is_new) AS date_filled,
       count(time_text) FILTER (is_new) AS time_filled, count(xg) FILTER (is_new) AS xg_filled,
       count(notes) FILTER (is_new) AS notes_filled
FROM (SELECT *, rank() OVER ({_FIRST_EXTRACT_WINDOW}) = 1 AS is_new FROM fixture_extracts)
GROUP BY inserted_timestamp, extract_id
"""

CAST_FAILURES_SQL = f"""
SELECT * FROM (
    SELECT 'keeper_rows' AS source, match_id, fetched_at, side, row_pos, column_name, raw_value
    FROM keeper_rows UNPIVOT (raw_value FOR column_name IN ({", ".join(KEEPER_STAT_TYPES)}))
    UNION ALL
    SELECT 'shot_rows', match_id, fetched_at, 'both', row_pos, column_name, raw_value
    FROM shot_rows UNPIVOT (raw_value FOR column_name IN (minute_text, xg, psxg, distance))
)
WHERE raw_value <> ''
  AND {parse_double("if(column_name = 'minute_text', split_part(raw_value, '+', 1), raw_value)")} IS NULL
"""

GOAL_RECONCILIATION_SQL = f"""
SELECT *, CASE WHEN shot_goals IS NULL OR keeper_goals IS NULL THEN 'incomplete'
               WHEN shot_goals = score_goals AND keeper_goals = score_goals THEN 'equal' ELSE 'differs' END AS status
FROM (
    SELECT match_id, venue, team_id, score AS score_goals,
           (SELECT CAST(sum(if(s.outcome = 'Goal' AND s.team_id = a.team_id, 1, 0)) AS BIGINT)
            FROM {_LATEST_SHOTS} s WHERE s.match_id = a.match_id) AS shot_goals,
           (SELECT CAST(sum({parse_integer("goals")}) AS BIGINT) FROM {_LATEST_KEEPERS} k
            WHERE k.match_id = a.match_id AND k.side = if(a.venue = 'home', 'away', 'home')) AS keeper_goals
    FROM {_APPEARANCES} a
)
"""

STANDINGS_SQL = f"""
SELECT *, CAST(rank() OVER (PARTITION BY competition, season
                            ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC) AS INTEGER) AS rank
FROM (
    SELECT competition, season, team_id, count(*) AS played, count(*) FILTER (earned = 3) AS wins,
           count(*) FILTER (earned = 1) AS draws, count(*) FILTER (earned = 0) AS losses,
           CAST(sum(score) AS BIGINT) AS goals_for, CAST(sum(score_opp) AS BIGINT) AS goals_against,
           CAST(sum(earned) AS BIGINT) AS points, sum(xg) AS xg_for, sum(xg_opp) AS xg_against
    FROM {_APPEARANCES} GROUP BY ALL
)
"""

TEAM_FORM_SQL = f"""
SELECT match_id, venue, team_id, date, count(*) OVER recent AS prior_matches,
       CAST(coalesce(sum(earned) OVER recent, 0) AS BIGINT) AS prior_points,
       CAST(coalesce(sum(score) OVER recent, 0) AS BIGINT) AS prior_goals_for,
       CAST(coalesce(sum(score_opp) OVER recent, 0) AS BIGINT) AS prior_goals_against,
       CAST(date - max(date) OVER recent AS INTEGER) AS rest_days
FROM {_APPEARANCES} WHERE date IS NOT NULL
WINDOW recent AS (PARTITION BY team_id ORDER BY date, match_id, venue ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
"""

HEAD_TO_HEAD_SQL = f"""
SELECT least(home_id, away_id) AS team_a, greatest(home_id, away_id) AS team_b, count(*) AS meetings,
       count(*) FILTER (a > b) AS a_wins, count(*) FILTER (a = b) AS draws, count(*) FILTER (a < b) AS b_wins,
       CAST(sum(a) AS BIGINT) AS a_goals, CAST(sum(b) AS BIGINT) AS b_goals, max({day("date_text")}) AS last_date
FROM (SELECT *, if(home_id < away_id, home_goals, away_goals) AS a,
             if(home_id < away_id, away_goals, home_goals) AS b FROM {_RESULTS} WHERE home_id <> away_id)
GROUP BY ALL
"""

KEEPER_SEASONS_SQL = f"""
SELECT competition, season, player_id, min(name) AS player, count(DISTINCT match_id) AS matches,
       CAST(sum(m) AS BIGINT) AS minutes, CAST(sum(faced) AS BIGINT) AS shots, CAST(sum(conceded) AS BIGINT) AS goals,
       CAST(sum(saved) AS BIGINT) AS saves, count(*) FILTER (conceded = 0 AND m >= 90) AS clean_sheets,
       sum(saved) FILTER (faced IS NOT NULL) / nullif(sum(faced) FILTER (saved IS NOT NULL), 0) AS save_rate,
       round(sum(expected - conceded), 4) + 0 AS goals_prevented
FROM (SELECT competition, season, player_id, player.text AS name, match_id, {parse_integer("min_text")} AS m,
             {parse_integer("shots")} AS faced, {parse_integer("goals")} AS conceded, {parse_integer("saves")} AS saved,
             {parse_double("psxg")} AS expected
      FROM {_LATEST_KEEPERS} WHERE player_id IS NOT NULL)
GROUP BY competition, season, player_id
"""

STOPS_BY_DISTANCE_SQL = f"""
SELECT competition, goalkeeper,
       CASE WHEN notes = 'Penalty' THEN 'penalty' WHEN distance <= 6 THEN 'close' WHEN distance <= 18 THEN 'box'
            WHEN distance >= 19 THEN 'long' ELSE 'unknown' END AS band,
       count(*) AS on_target, count(*) FILTER (outcome = 'Goal') AS goals,
       avg(if(outcome = 'Saved', 1, 0)) AS save_rate, sum(psxg) AS psxg
FROM ({SHOTS_SQL}) WHERE goalkeeper IS NOT NULL AND outcome IN ('Goal', 'Saved') GROUP BY ALL
"""

SHOTS_AT_SUBSTITUTES_SQL = f"""
WITH spells AS (
    SELECT match_id, side, player.text AS substitute, first_value(player.text) OVER lineup AS starter,
           sum(m) OVER lineup - m AS came_on, sum(m) OVER lineup AS went_off
    FROM (SELECT *, {parse_integer("min_text")} AS m FROM {_LATEST_KEEPERS})
    WINDOW lineup AS (PARTITION BY match_id, side ORDER BY row_pos)
    QUALIFY row_number() OVER lineup > 1 AND min(coalesce(m, -1)) OVER (PARTITION BY match_id, side) >= 0
)
SELECT s.match_id, s.row_pos, {_MINUTE} AS "minute", outcome, starter, substitute
FROM {_LATEST_SHOTS} s JOIN {_LATEST_FIXTURES} f ON f.match_id = s.match_id
JOIN spells k ON k.match_id = s.match_id
             AND k.side = CASE team_id WHEN home_id THEN 'away' WHEN away_id THEN 'home' END
WHERE "minute" > came_on AND "minute" <= went_off
"""

TOP_SCORERS_SQL = f"""
SELECT competition, season,
       CAST(row_number() OVER (PARTITION BY competition, season ORDER BY goals DESC, shots, player_id)
            AS INTEGER) AS place,
       player_id, name AS player, shots, goals, penalty_goals, expected AS xg
FROM (SELECT competition, season, player_id, min(rtrim(split_part(player.text, '(', 1), ' ')) AS name,
             count(*) AS shots, count(*) FILTER (outcome = 'Goal') AS goals,
             count(*) FILTER (outcome = 'Goal' AND ends_with(player.text, '(pen)')) AS penalty_goals,
             sum({parse_double("xg")}) AS expected
      FROM {_LATEST_SHOTS} WHERE player_id IS NOT NULL GROUP BY ALL)
WHERE goals > 0 QUALIFY place <= 10
"""

SHOTS_BY_GAME_STATE_SQL = f"""
SELECT competition, season, team_id,
       CASE WHEN own > total - own THEN 'leading' WHEN own = total - own THEN 'level' ELSE 'trailing' END AS state,
       count(*) AS shots, count(goal) AS goals, sum({parse_double("xg")}) AS xg,
       avg({parse_integer("distance")}) AS mean_distance
FROM (
    SELECT *, count(goal) OVER (PARTITION BY match_id, team_id ORDER BY row_pos) - coalesce(goal, 0) AS own,
           count(goal) OVER (PARTITION BY match_id ORDER BY row_pos) - coalesce(goal, 0) AS total
    FROM (SELECT *, if(outcome = 'Goal', 1, NULL) AS goal FROM {_LATEST_SHOTS} WHERE team_id IS NOT NULL)
)
GROUP BY ALL
"""

SHOT_PERCENTILES_SQL = f"""
SELECT *, cume_dist() OVER (PARTITION BY competition ORDER BY xg) AS percentile
FROM (SELECT match_id, row_pos, competition, {parse_double("xg")} AS xg FROM {_LATEST_SHOTS}) WHERE xg IS NOT NULL
"""

TEAM_LINK_GROUPS_SQL = """
WITH RECURSIVE links AS (
    SELECT home_id AS team_id, away_id AS other FROM fixture_extracts
    UNION SELECT away_id, home_id FROM fixture_extracts
), reachable AS (
    SELECT DISTINCT team_id, team_id AS other FROM links
    UNION SELECT r.team_id, l.other FROM reachable r JOIN links l ON l.team_id = r.other
)
SELECT team_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY team_id
"""


def _strength_cte(cte_name: str, goals_column: str, opponent_cte: str) -> str:
    return f"""{cte_name} AS MATERIALIZED (
    SELECT competition, season, a.team_id, count(*) AS played, (1 + sum({goals_column})) / (1 + sum(o.rating)) AS rating
    FROM appearances a JOIN {opponent_cte} o USING (competition, season) WHERE o.team_id = a.opponent GROUP BY ALL)"""


_STRENGTH_ITERATION_CTES = ",\n".join(
    _strength_cte(f"attack_{n}", "score", f"defence_{n - 1}")
    + ",\n"
    + _strength_cte(f"defence_{n}", "score_opp", f"attack_{n}")
    for n in range(1, 11)
)

TEAM_STRENGTH_SQL = f"""
WITH appearances AS MATERIALIZED {_APPEARANCES},
defence_0 AS (SELECT DISTINCT competition, season, team_id, CAST(1 AS DOUBLE) AS rating FROM appearances),
{_STRENGTH_ITERATION_CTES}
SELECT competition, season, team_id, a.played, a.rating AS attack, d.rating AS defence
FROM attack_10 a JOIN defence_10 d USING (competition, season, team_id)
"""

_PAGERANK_ITERATION_CTES = ",\n".join(f"""scores_{n} AS MATERIALIZED (
    SELECT p.competition, p.season, p.player_id, count(e.giver) AS assists,
           0.15 + 0.85 * coalesce(sum(s.score / e.outgoing), 0) AS score
    FROM scores_0 p
    LEFT JOIN edges e ON e.competition = p.competition AND e.season = p.season AND e.taker = p.player_id
    LEFT JOIN scores_{n - 1} s ON s.competition = e.competition AND s.season = e.season AND s.player_id = e.giver
    GROUP BY ALL)""" for n in range(1, 11))

PLAYMAKER_RANK_SQL = f"""
WITH chains AS (
    SELECT competition, season, player_id, {extract_link_id("assist_player1.href", "players")} AS first_assist,
           {extract_link_id("assist_player2.href", "players")} AS second_assist
    FROM {_LATEST_SHOTS}
), edges AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY competition, season, giver) AS outgoing
    FROM (SELECT competition, season, player_id AS giver, first_assist AS taker FROM chains
          UNION ALL SELECT competition, season, first_assist, second_assist FROM chains)
    WHERE giver <> taker
), scores_0 AS MATERIALIZED (
    SELECT DISTINCT competition, season, unnest([giver, taker]) AS player_id, CAST(1 AS DOUBLE) AS score FROM edges
), {_PAGERANK_ITERATION_CTES}
SELECT * FROM scores_10
"""
