"""DuckDB SQL reference queries over the input tables, used to independently verify the youth query results."""

from glovework.plans.sql_terms import (
    parse_birth_date,
    day,
    parse_english_timestamp,
    parse_integer,
    parse_double,
    parse_start_time,
)

_SKILL_START = parse_start_time("training_start_datetime", day_first=True)
_ENTRIES = """(
    UNPIVOT skill_rows ON COLUMNS(* EXCLUDE (
        academy_id, row_pos, player, team, training_start_datetime, training_team_name, training_text,
        training_unit_short_text, training_unit_description, training_unit_intensity_text))
    INTO NAME kategorie VALUE minuten)"""
_IS_WORK = "(starts_with(kategorie, 'def_') OR starts_with(kategorie, 'off_'))"
_HEIGHTS = f"""(
    SELECT * FROM (SELECT * REPLACE ({day("measured")} AS measured, {parse_double("height")} AS height)
                   FROM measurement_rows)
    WHERE row_pos > 0 AND measured IS NOT NULL AND height > 0)"""

TYPED_ATTENDANCE = f"""(
    SELECT *, {parse_start_time("training_start_datetime", day_first=False)} AS started_at, {parse_integer("unnamed_7")} AS flag
    FROM attendance_rows)"""

ATHLETE_MEASUREMENTS_SQL = f"""
SELECT workbook_id, row_pos, variable, academy_id, athlete_id, first_name, last_name, {day("birthday")} AS birthday,
       position_text AS "position", {day("measured")} AS measured, {parse_double("cell")} AS value
FROM measurement_rows UNPIVOT (cell FOR variable IN (height, weight, sitting_height, arm_span, body_fat))
WHERE row_pos > 0 AND value <> 0
"""

TRAINING_CALENDAR_SQL = f"""
WITH trained AS (SELECT CAST({_SKILL_START} AS DATE) AS d FROM {_ENTRIES} WHERE {_IS_WORK})
SELECT CAST(d AS DATE) AS "date", CAST(year(d) AS INTEGER) AS "year", CAST(month(d) AS INTEGER) AS "month",
       monthname(d) AS month_name, CAST(day(d) AS INTEGER) AS "day", dayname(d) AS day_name,
       CAST(dayofyear(d) AS INTEGER) AS day_number, strftime(d, '%Y-%m') AS year_month
FROM (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS d FROM trained) ORDER BY d
"""

ENTRY_ERROR_COUNTS_SQL = f"""
SELECT academy_id, count(player || team || training_start_datetime || dauer) AS stored,
       count(*) - count(player || team || training_start_datetime || dauer) AS rejected,
       count(*) - count(player) AS null_keeper, count(*) - count(team) AS null_team,
       count(*) - count(training_start_datetime) AS null_datumzeit, count(*) - count(dauer) AS bad_dauer
FROM (SELECT *, {parse_double("minuten")} AS dauer FROM {_ENTRIES}) GROUP BY academy_id
"""

RETYPED_EXERCISES_SQL = f"""
SELECT academy_id, row_pos, player AS keeper, training_unit_short_text AS uebung,
       {parse_english_timestamp("training_start_datetime")} AS datumzeit
FROM skill_rows
"""

SKILL_ENTRIES_SQL = f"""
SELECT academy_id, row_pos, kategorie, player, training_start_datetime, training_unit_short_text, minuten
FROM {_ENTRIES}
"""

SKILL_MIX_SQL = f"""
SELECT *, minutes / nullif(sum(minutes) OVER (PARTITION BY academy_id, category), 0) AS share
FROM (SELECT academy_id, split_part(kategorie, '_', 1) AS category, kategorie[instr(kategorie, '_') + 1:] AS skill,
             count(*) AS entries, CAST(coalesce(sum({parse_integer("minuten")}), 0) AS BIGINT) AS minutes
      FROM {_ENTRIES} GROUP BY ALL)
"""

SKILL_COLUMN_USAGE_SQL = """
SELECT column_name, CAST(cid AS INTEGER) AS col_pos, non_null, non_null > 0 AS kept,
       CAST(if(non_null > 0, row_number() OVER (PARTITION BY non_null > 0 ORDER BY cid) - 1, NULL) AS INTEGER)
           AS new_pos
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM skill_rows) ON COLUMNS(*) INTO NAME column_name VALUE non_null)
JOIN pragma_table_info('skill_rows') ON name = column_name
"""

KEEPERS_OFF_ROSTER_SQL = """
WITH roster AS (SELECT academy_id, vorname || ' ' || nachname AS name FROM roster_rows)
SELECT *, (person NOT IN (SELECT name FROM roster r WHERE r.academy_id = a.academy_id)) IS TRUE AS passes_not_in
FROM (SELECT academy_id, person, count(*) AS attendance_count FROM attendance_rows
      WHERE position_text = 'Goal' GROUP BY ALL) a
WHERE NOT EXISTS (FROM roster r WHERE r.academy_id = a.academy_id AND r.name = a.person)
"""

ATTENDANCE_RATES_SQL = f"""
SELECT academy_id,
       CASE grouping(stufe, year_month) WHEN 0 THEN 'month' WHEN 1 THEN 'level' ELSE 'academy' END AS grain,
       stufe, year_month, count(*) AS invited, CAST(sum(flag) AS BIGINT) AS present, avg(flag) AS rate
FROM (SELECT DISTINCT *, coalesce(string_split(team, ', ')[-1], 'unknown') AS stufe,
             strftime(started_at, '%Y-%m') AS year_month
      FROM {TYPED_ATTENDANCE} WHERE started_at IS NOT NULL AND flag IN (0, 1))
GROUP BY academy_id, ROLLUP (stufe, year_month)
"""

ABSENCE_STREAKS_SQL = f"""
WITH sessions AS (
    SELECT academy_id, person, started_at, max(flag) AS came FROM {TYPED_ATTENDANCE}
    WHERE person IS NOT NULL AND started_at IS NOT NULL AND flag IN (0, 1) GROUP BY ALL
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY academy_id, person ORDER BY started_at DESC)
            - row_number() OVER (PARTITION BY academy_id, person, came ORDER BY started_at DESC) AS run
    FROM sessions
)
SELECT academy_id, person, min(started_at) AS first_missed, max(started_at) AS last_missed, count(*) AS sessions,
       run = 0 AS ongoing
FROM runs WHERE came = 0 GROUP BY academy_id, person, run HAVING count(*) >= 3
"""

DAILY_TRAINING_LOAD_SQL = f"""
WITH kept AS (
    SELECT academy_id, row_pos, player AS keeper, CAST({_SKILL_START} AS DATE) AS "date" FROM skill_rows
    WHERE player IS NOT NULL AND "date" IS NOT NULL
), worked AS (
    SELECT academy_id, keeper, date, sum({parse_integer("minuten")}) AS total
    FROM kept JOIN {_ENTRIES} USING (academy_id, row_pos) WHERE {_IS_WORK} GROUP BY ALL
), days AS (
    SELECT academy_id, keeper, CAST(unnest(span) AS DATE) AS "date"
    FROM (SELECT academy_id, keeper, generate_series(min(date), max(date), INTERVAL 1 DAY) AS span
          FROM kept GROUP BY ALL)
)
SELECT academy_id, keeper, date, CAST(coalesce(total, 0) AS BIGINT) AS minutes,
       CAST(coalesce(sum(total) OVER (by_day ROWS 6 PRECEDING), 0) AS BIGINT) AS load_7,
       CAST(coalesce(sum(total) OVER (by_day ROWS 27 PRECEDING), 0) AS BIGINT) AS load_28,
       if(row_number() OVER by_day > 27, 4 * load_7 / nullif(load_28, 0), NULL) AS load_ratio
FROM days LEFT JOIN worked USING (academy_id, keeper, date)
WINDOW by_day AS (PARTITION BY academy_id, keeper ORDER BY date)
"""

SITUATIONS_BY_BEHAVIOUR_SQL = f"""
WITH logged AS (
    SELECT academy_id, player, training_start_datetime, training_unit_short_text, max(verhalten_fangen) AS caught,
           max(verhalten_fausten) AS punched, max(verhalten_block) AS blocked, max(verhalten_ablenken) AS parried
    FROM skill_rows GROUP BY ALL
)
SELECT academy_id, substr(kategorie, 5) AS situation, count(*) AS entries,
       CAST(coalesce(sum({parse_integer("minuten")}), 0) AS BIGINT) AS minutes, count(caught) AS fangen,
       count(punched) AS fausten, count(blocked) AS block, count(parried) AS ablenken,
       count(*) - count(coalesce(caught, punched, blocked, parried)) AS no_behaviour
FROM {_ENTRIES} LEFT JOIN logged USING (academy_id, player, training_start_datetime, training_unit_short_text)
WHERE starts_with(kategorie, 'def_') GROUP BY academy_id, situation
"""

UNCONFIRMED_SESSIONS_SQL = f"""
SELECT s.academy_id, keeper, s.started_at, exercises,
       CASE WHEN bool_or(flag = 0) THEN 'absent' WHEN count(person) = 0 THEN 'unlisted' ELSE 'unclear' END AS status,
       min(abscence_reason) AS reason
FROM (SELECT academy_id, player AS keeper, {_SKILL_START} AS started_at, count(*) AS exercises
      FROM skill_rows GROUP BY ALL) s
LEFT JOIN {TYPED_ATTENDANCE} a ON a.academy_id = s.academy_id AND person = keeper AND a.started_at = s.started_at
WHERE keeper IS NOT NULL AND s.started_at IS NOT NULL
GROUP BY s.academy_id, keeper, s.started_at, exercises HAVING count(*) FILTER (flag = 1) = 0
"""

GROWTH_SQL = f"""
SELECT academy_id, athlete_id, measured, height, lag(measured) OVER by_day AS previous_measured,
       (height - lag(height) OVER by_day) * 365.25 / (measured - previous_measured) AS cm_per_year
FROM (SELECT * FROM {_HEIGHTS} WHERE athlete_id IS NOT NULL QUALIFY row_number() OVER (
          PARTITION BY academy_id, athlete_id, measured ORDER BY workbook_id DESC, row_pos DESC) = 1)
WINDOW by_day AS (PARTITION BY academy_id, athlete_id ORDER BY measured)
"""

KEEPER_PROFILES_SQL = f"""
WITH roster AS (
    SELECT academy_id, vorname || ' ' || nachname AS keeper, min({parse_birth_date("geburtsdatum")}) AS born
    FROM roster_rows WHERE keeper IS NOT NULL GROUP BY ALL
), attended AS (
    SELECT academy_id, person AS keeper, count(*) AS asked, sum(flag) AS came
    FROM {TYPED_ATTENDANCE} WHERE flag IN (0, 1) GROUP BY ALL
), trained AS (
    SELECT academy_id, player AS keeper,
           sum({parse_integer("minuten")}) FILTER (starts_with(kategorie, 'def_')) AS defending,
           sum({parse_integer("minuten")}) FILTER (starts_with(kategorie, 'off_')) AS attacking
    FROM {_ENTRIES} GROUP BY ALL
), tallest AS (
    SELECT academy_id, first_name || ' ' || last_name AS keeper, height, measured
    FROM {_HEIGHTS} WHERE position_text = 'Goal' QUALIFY row_number() OVER (
        PARTITION BY academy_id, keeper ORDER BY measured DESC, workbook_id DESC, row_pos DESC) = 1
)
SELECT academy_id, keeper, born, coalesce(asked, 0) AS invited, CAST(coalesce(came, 0) AS BIGINT) AS present,
       CAST(coalesce(defending, 0) AS BIGINT) AS def_minutes, CAST(coalesce(attacking, 0) AS BIGINT) AS off_minutes,
       height, measured
FROM roster LEFT JOIN attended USING (academy_id, keeper) LEFT JOIN trained USING (academy_id, keeper)
LEFT JOIN tallest USING (academy_id, keeper)
"""
