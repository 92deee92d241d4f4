"""The raw input tables and their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

# Numeric columns of a match page's keeper table, in left-to-right order, mapped to their target types.
KEEPER_STAT_TYPES = {
    "min_text": "int",
    "shots": "int",
    "goals": "int",
    "saves": "int",
    "save_perc": "double",
    "psxg": "double",
    "launch_completion": "int",
    "launch_attempts": "int",
    "launch_comp_percentage": "double",
    "pass_attempt": "int",
    "throws": "int",
    "launch_percentage": "double",
    "pass_average_length": "double",
    "goalkicks": "int",
    "goalkicks_launched_percentage": "double",
    "goalkicks_average_length": "double",
    "crosses": "int",
    "crosses_stopped": "int",
    "crosses_stopped_percentage": "double",
    "actions_outside_penaltyarea": "int",
    "actions_average_distance": "double",
}

LINKED_CELL_TYPE = "struct<text: string, href: string>"


def _string_columns_ddl(names: Iterable[str]) -> str:
    return ", ".join(f"{name} string" for name in names)


SCHEMAS = {
    "competitions": "competition_id bigint, history_url string, export_name string, score_mode string",
    "football_pages": "page_id bigint, url string, fetched_at timestamp_ntz, html string",
    "hockey_pages": "page_id bigint, drive_id bigint, url string, fetched_at timestamp_ntz, html string",
    "drive_files": """
        file_id bigint, drive_id bigint, folder string, file_name string, uploaded_at timestamp_ntz,
        content binary""",
    "fixture_extracts": """
        extract_id bigint, row_pos bigint, round_text string, wk string, day_text string, date_text string,
        time_text string, home string, xg string, score string, xg_1 string, away string, attendance string,
        venue string, referee string, match_report string, notes string, url string, match_id string,
        home_id string, away_id string, competition string, season string, inserted_timestamp timestamp_ntz""",
    "keeper_rows": f"""
        match_id string, fetched_at timestamp_ntz, side string, row_pos bigint, competition string,
        season string, player {LINKED_CELL_TYPE}, nation_text string, age string, {_string_columns_ddl(KEEPER_STAT_TYPES)}""",
    "shot_rows": f"""
        match_id string, fetched_at timestamp_ntz, row_pos bigint, competition string, season string,
        minute_text string, player {LINKED_CELL_TYPE}, squad {LINKED_CELL_TYPE}, xg string, psxg string, outcome string,
        distance string, bodypart string, notes string, assist_player1 {LINKED_CELL_TYPE}, assist1 string,
        assist_player2 {LINKED_CELL_TYPE}, assist2 string""",
    "goalie_rows": """
        league_id bigint, file_name string, uploaded_at timestamp_ntz, rk string, player string, age string,
        tm string, team string, gp string, gs string, w string, l string, t_o string, ga string, sa string,
        shots string, sv string, qs string, qs_pct string, so string, min_text string""",
    "roster_rows": "academy_id bigint, vorname string, nachname string, geburtsdatum string, team string",
    # Coaches add skills over time, so this table's schema is inferred and merged from its files.
    "skill_rows": None,
    "attendance_rows": """
        academy_id bigint, person string, position_text string, team string, training_text string,
        training_team string, training_start_datetime string, abscence_reason string, unnamed_7 string,
        received_at timestamp_ntz""",
    "measurement_rows": """
        workbook_id bigint, row_pos bigint, academy_id bigint, athlete_id bigint, first_name string,
        last_name string, birthday string, position_text string, measured string, height string, weight string,
        sitting_height string, arm_span string, body_fat string, comment_text string""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table `<data_dir>/<name>.parquet`, which may be a file or a directory."""
    schema = SCHEMAS[name]
    reader = (
        spark.read.schema(schema) if schema else spark.read.option("mergeSchema", True)
    )
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in names]
