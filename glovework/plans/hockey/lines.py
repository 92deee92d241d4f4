"""Select and parse goalie stat lines: the snapshot rows that each hold one goalie's season-to-date totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, when

from glovework.functions.dates import file_date
from glovework.functions.numbers import clock_minutes, read_integer
from glovework.operators.validation import ValidationResult, split_by_reason
from glovework.operators.versions import last_version, filter_to_versions

# Values of the player column in repeated header rows and in the summary row.
NON_GOALIE_LABELS = ("Player", "League Average")
# Columns renamed by the source site, mapped from current name to legacy name.
LEGACY_COLUMN_NAMES = {"team": "tm", "shots": "sa"}
# Maps each count column in the history to its source column in the snapshots.
COUNT_COLUMNS = {
    "games_played": "gp",
    "games_started": "gs",
    "wins": "w",
    "losses": "l",
    "ties": "t_o",
    "goals_against": "ga",
    "shots": "shots",
    "saves": "sv",
    "shutouts": "so",
}
HISTORY_COLUMNS = (
    f"player string, age int, team string, {', '.join(f'{name} int' for name in COUNT_COLUMNS)}, "
    "minutes_played double, created_date date"
)
UPLOAD_KEY = ("league_id", "file_name", "uploaded_at")
LEAGUE_DAY_KEY = ("league_id", "created_date")


def coalesce_renamed_columns() -> dict[str, Column]:
    """Return an expression for each renamed column that falls back to the legacy column when null."""
    return {
        name: coalesce(name, legacy_name)
        for name, legacy_name in LEGACY_COLUMN_NAMES.items()
    }


def filter_goalie_lines(df: DataFrame) -> DataFrame:
    """Filter to goalie rows and coalesce the renamed columns."""
    return (
        df.filter(~col("player").isin(*NON_GOALIE_LABELS))
        .withColumns(coalesce_renamed_columns())
        .drop(*LEGACY_COLUMN_NAMES.values())
    )


def cast_goalie_lines(df: DataFrame, passthrough_columns: Sequence[str]) -> DataFrame:
    """The `keep` columns and the typed totals of each goalie line; unreadable numbers are null."""
    return filter_goalie_lines(df).select(
        *passthrough_columns,
        "player",
        read_integer("age").alias("age"),
        "team",
        *[read_integer(source).alias(name) for name, source in COUNT_COLUMNS.items()],
        clock_minutes("min_text").alias("minutes_played"),
    )


def parse_upload_dates(goalie_rows: DataFrame) -> ValidationResult:
    """Return one row per upload with `created_date` parsed from its file name, rejecting names without a date.

    Uploads are selected from this small DataFrame to avoid parsing the file name for every row.
    """
    uploads = (
        goalie_rows.select(*UPLOAD_KEY)
        .distinct()
        .withColumn("created_date", file_date("file_name"))
    )
    return split_by_reason(
        uploads, UPLOAD_KEY, when(isnull("created_date"), "no date in file name")
    )


def get_latest_daily_uploads(uploads: DataFrame) -> DataFrame:
    """Return the latest uploads for each league and day."""
    return filter_to_versions(
        uploads, last_version(uploads, LEAGUE_DAY_KEY, ["uploaded_at"])
    )


def get_upload_rows(goalie_rows: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return the rows that belong to the given uploads, with their `created_date`."""
    return goalie_rows.join(
        uploads.select(*UPLOAD_KEY, "created_date"), list(UPLOAD_KEY)
    )


def get_daily_snapshots(goalie_rows: DataFrame) -> DataFrame:
    """Return the rows of the latest upload for each league and day."""
    return get_upload_rows(
        goalie_rows, get_latest_daily_uploads(parse_upload_dates(goalie_rows).rows)
    )


def get_latest_snapshots(goalie_rows: DataFrame) -> DataFrame:
    """Return the rows of the latest upload for each league's most recent snapshot date."""
    uploads = parse_upload_dates(goalie_rows).rows
    latest_versions = last_version(
        uploads, ["league_id"], ["created_date", "uploaded_at"]
    )
    return get_upload_rows(goalie_rows, filter_to_versions(uploads, latest_versions))
