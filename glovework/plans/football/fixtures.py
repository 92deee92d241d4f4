"""Transform fixture extracts and load them into the fixtures, teams and scores tables.

An extract is a snapshot of all matches played so far in one schedule, so a match recurs in later extracts, sometimes
with corrected values. Loads keep the earliest version of a match; reports use the latest.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from glovework.functions.dates import read_date
from glovework.functions.football import (
    away_goals,
    home_goals,
    is_valid_score,
    label_shootout,
)
from glovework.functions.numbers import read_integer, read_number
from glovework.functions.text import without_last_word
from glovework.operators.reshape import unpivot_home_away
from glovework.operators.validation import (
    ValidationResult,
    ValidationRule,
    split_by_rules,
)
from glovework.operators.versions import (
    first_row,
    first_version,
    last_row_per_key,
    last_version,
    filter_to_versions,
)
from glovework.plans.football.tables import FIXTURES, SCORES, TEAMS
from glovework.runtime import run_concurrently, stage
from glovework.sinks.warehouse import Warehouse

EXTRACT_KEYS = ("inserted_timestamp", "extract_id")
EXTRACT_ORDER = (*EXTRACT_KEYS, "row_pos")


def is_international() -> Column:
    """Return the default predicate for international club competitions."""
    return col("competition").startswith("Continental ")


def is_in_competitions(competitions: Sequence[str]) -> Column:
    """Return a predicate that matches the given competitions."""
    return col("competition").isin(*competitions)


def get_first_listing(extracts: DataFrame, *columns: str) -> DataFrame:
    """Return the first row per match in extract order, with `columns` and the ordering columns."""
    return first_row(
        extracts.select("match_id", *EXTRACT_ORDER, *columns),
        ["match_id"],
        EXTRACT_ORDER,
    )


def get_latest_fixtures(extracts: DataFrame, *columns: str) -> DataFrame:
    """Return the last row per match in extract order, with `columns` and the ordering columns."""
    return last_row_per_key(
        extracts.select("match_id", *EXTRACT_ORDER, *columns),
        ["match_id"],
        EXTRACT_ORDER,
    )


def get_first_extract_rows(extracts: DataFrame) -> DataFrame:
    """Return each match's rows from its earliest extract, equivalent to loading the extracts incrementally."""
    return filter_to_versions(
        extracts, first_version(extracts, ["match_id"], EXTRACT_KEYS)
    )


def cast_fixture_columns(extracts: DataFrame) -> DataFrame:
    """Cast the week, date and expected goals columns; unparseable values become null."""
    typed = extracts.withColumns(
        {
            "wk": read_integer("wk"),
            "date_text": read_date("date_text"),
            "xg": read_number("xg"),
            "xg_1": read_number("xg_1"),
        }
    )
    return typed.toDF(*[name.removesuffix("_text") for name in typed.columns]).to(
        FIXTURES.schema()
    )


def build_team_dimension(
    extracts: DataFrame, international: Column | None = None
) -> DataFrame:
    """Return one row per team with its earliest name; within an extract, home rows take precedence.

    Strips the country code that schedules of `international` competitions append to each name.
    """
    international = is_international() if international is None else international
    side_columns = {"team_id": ("home_id", "away_id"), "team_name": ("home", "away")}
    flagged = extracts.withColumn("has_country", international)
    team_rows = unpivot_home_away(
        flagged, [*EXTRACT_ORDER, "has_country"], side_columns
    )
    with_away_flag = team_rows.withColumn("is_away", col("venue") == "away").drop(
        "venue"
    )
    deduplicated = first_row(
        with_away_flag, ["team_id"], [*EXTRACT_KEYS, "is_away", "row_pos"]
    )
    name = when(col("has_country"), without_last_word("team_name")).otherwise(
        col("team_name")
    )
    return deduplicated.select("team_id", name.alias("team_name"), "inserted_timestamp")


def validate_scores(extracts: DataFrame) -> ValidationResult:
    """Split rows into valid and invalid by whether both teams' goals can be parsed from the score."""
    return split_by_rules(
        extracts,
        ["match_id", "url"],
        [ValidationRule("unreadable score", ~is_valid_score("score"), "score")],
    )


def build_team_scores(extracts: DataFrame) -> DataFrame:
    """Unpivot each extract row into two rows, one per team. Scores must be valid."""
    matches = cast_fixture_columns(extracts).withColumns(
        {
            "index": col("row_pos"),
            "home_goals": home_goals("score"),
            "away_goals": away_goals("score"),
            "notes": label_shootout(col("notes")),
        }
    )
    match_columns = [
        "extract_id",
        "index",
        "url",
        "match_id",
        "competition",
        "season",
        "round",
        "wk",
        "day",
        "date",
        "time",
    ]
    side_columns = {
        "team_id": ("home_id", "away_id"),
        "opponent": ("away_id", "home_id"),
        "score": ("home_goals", "away_goals"),
        "score_opp": ("away_goals", "home_goals"),
        "xg": ("xg", "xg_1"),
        "xg_opp": ("xg_1", "xg"),
    }
    return unpivot_home_away(
        matches, [*match_columns, "notes", "inserted_timestamp"], side_columns
    )


def get_first_valid_scores(extracts: DataFrame) -> ValidationResult:
    """Return each match's home and away rows from the earliest extract in which its score is valid."""
    validated = validate_scores(extracts)
    return ValidationResult(
        build_team_scores(get_first_extract_rows(validated.rows)), validated.faults
    )


def get_latest_scores(
    extracts: DataFrame, competition_filter: Column | None = None
) -> tuple[DataFrame, ValidationResult]:
    """Return the selected competitions and the home and away rows of each match in their latest extracts.

    `competition_filter` is a predicate on extract rows and defaults to international competitions.
    """
    filtered = extracts.filter(
        is_international() if competition_filter is None else competition_filter
    )
    latest_versions = stage(last_version(filtered, ["competition"], EXTRACT_KEYS))
    validated = validate_scores(filter_to_versions(filtered, latest_versions))
    return latest_versions.select("competition"), ValidationResult(
        build_team_scores(validated.rows), validated.faults
    )


def load_fixtures(extracts: DataFrame, warehouse: Warehouse) -> int:
    """Insert new matches into the fixtures table and return the number of rows inserted."""
    return warehouse.table(FIXTURES).insert_missing(
        cast_fixture_columns(get_first_extract_rows(extracts))
    )


def load_teams(
    extracts: DataFrame, warehouse: Warehouse, international: Column | None = None
) -> int:
    """Insert new teams into the teams table and return the number of rows inserted."""
    return warehouse.table(TEAMS).insert_missing(
        build_team_dimension(extracts, international)
    )


def load_scores(extracts: DataFrame, warehouse: Warehouse) -> int:
    """Insert home and away rows for new matches into the scores table and return the number of rows inserted.

    A row with an invalid score is quarantined, and a later valid version of the match is loaded instead.
    """
    return warehouse.insert_missing(SCORES, get_first_valid_scores(extracts))


def load_extracts(extracts: DataFrame, warehouse: Warehouse) -> dict[str, int]:
    """Load fixtures, teams and scores concurrently and return the number of rows inserted per table."""
    loaders = {
        FIXTURES.name: load_fixtures,
        TEAMS.name: load_teams,
        SCORES.name: load_scores,
    }
    steps = {
        name: partial(loader, extracts, warehouse) for name, loader in loaders.items()
    }
    return run_concurrently(warehouse.spark, steps)


def restate_scores(
    extracts: DataFrame, warehouse: Warehouse, competition_filter: Column | None = None
) -> None:
    """Overwrite the selected competitions' scores, across all seasons, with the result of `get_latest_scores`.

    A competition whose latest extract has no valid score is left with no rows.
    """
    warehouse.replace_where(SCORES, *get_latest_scores(extracts, competition_filter))
