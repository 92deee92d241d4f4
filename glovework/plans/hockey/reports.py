"""Reports over the union of all daily snapshots.

Rows are aggregated by day first, so every window partition here has at most one row per calendar day.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    datediff,
    greatest,
    lag,
    lead,
    row_number,
    struct,
    try_divide,
)

from glovework.functions.numbers import parse_clock_seconds, read_integer
from glovework.operators.ordered import rank_descending
from glovework.plans.hockey import lines
from glovework.runtime import materialize
from glovework.sources.sql import query_dataframes

GOALIE_KEY = ("league_id", "player", "team")

TOTALS_ON_DATE_QUERY = """
    SELECT DISTINCT league_id, created_date, player, team, games_played, wins, goals_against, saves
    FROM goalie_lines
    JOIN (
        SELECT league_id, max(created_date) AS created_date
        FROM snapshot_files WHERE created_date <= :as_of GROUP BY league_id
    ) USING (league_id, created_date)
    WHERE games_played >= :min_games
"""


def query_history(
    goalie_rows: DataFrame, query: str, **parameters: object
) -> DataFrame:
    """Run SQL with `:name` parameters against `goalie_lines` (the typed history) and `snapshot_files`."""
    uploads = lines.get_latest_daily_uploads(lines.parse_upload_dates(goalie_rows).rows)
    history = lines.cast_goalie_lines(
        lines.get_upload_rows(goalie_rows, uploads), lines.LEAGUE_DAY_KEY
    )
    tables = {"goalie_lines": history, "snapshot_files": uploads}
    return query_dataframes(goalie_rows.sparkSession, query, tables, parameters)


def get_totals_as_of(goalie_rows: DataFrame, as_of: date, min_games: int) -> DataFrame:
    """Return totals for goalies with at least `min_games` in each league's latest snapshot on or before `as_of`."""
    return query_history(
        goalie_rows, TOTALS_ON_DATE_QUERY, as_of=as_of, min_games=min_games
    )


def find_snapshot_gaps(goalie_rows: DataFrame) -> DataFrame:
    """Find the ranges of missing dates between each league's first and last snapshot."""
    previous_date = lag("created_date").over(
        Window.partitionBy("league_id").orderBy("created_date")
    )
    snapshot_dates = (
        lines.parse_upload_dates(goalie_rows)
        .rows.select(*lines.LEAGUE_DAY_KEY)
        .distinct()
    )
    gaps = snapshot_dates.select(
        "league_id",
        date_add(previous_date, 1).alias("gap_start"),
        date_sub("created_date", 1).alias("gap_end"),
        (datediff("created_date", previous_date) - 1).alias("days_missing"),
    )
    return gaps.filter("days_missing > 0")


def summarize_duplicates(goalie_rows: DataFrame) -> DataFrame:
    """Count each league's rows across all files: total, distinct, and distinct after coalescing renamed columns."""
    data_columns = goalie_rows.drop("file_name", "uploaded_at").columns
    unified_columns = [
        name for name in data_columns if name not in lines.LEGACY_COLUMN_NAMES.values()
    ]
    return (
        goalie_rows.groupBy(data_columns)
        .agg(count("*").alias("copies"))
        .withColumns(lines.coalesce_renamed_columns())
        .groupBy(unified_columns)
        .agg(F.sum("copies").alias("copies"), count("*").alias("spellings"))
        .groupBy("league_id")
        .agg(
            F.sum("copies").alias("rows_before"),
            F.sum("spellings").alias("rows_after"),
            count("*").alias("rows_unified"),
        )
    )


def compute_daily_changes(goalie_rows: DataFrame) -> DataFrame:
    """Compute each goalie's stat deltas since their previous snapshot. Corrections appear as negative deltas."""
    totals = {
        "games": read_integer("gp"),
        "wins": read_integer("w"),
        "goals_against": read_integer("ga"),
        "saves": read_integer("sv"),
        "seconds": parse_clock_seconds("min_text"),
    }
    date_window = Window.partitionBy(*GOALIE_KEY).orderBy("created_date")
    changes = _aggregate_daily_totals(goalie_rows, totals).select(
        *GOALIE_KEY,
        "created_date",
        lag("created_date").over(date_window).alias("previous_date"),
        *[
            (col(name).cast("bigint") - lag(name).over(date_window)).alias(name)
            for name in totals
        ],
    )
    return changes.filter(greatest(*map(F.abs, totals)) > 0)


def build_validity_periods(goalie_rows: DataFrame) -> DataFrame:
    """Build SCD Type 2 periods of each goalie's totals; `valid_to` is exclusive, and null for the current period."""
    totals = {
        name: read_integer(lines.COUNT_COLUMNS[name])
        for name in ("games_played", "goals_against", "saves")
    }
    goalie_window = Window.partitionBy(*GOALIE_KEY)
    date_window = goalie_window.orderBy("created_date")
    totals_struct = struct(*totals)
    period_starts = (
        _aggregate_daily_totals(goalie_rows, totals)
        .withColumn(
            "states_left",
            count("*").over(goalie_window) - row_number().over(date_window) + 1,
        )
        .withColumn(
            "is_change", ~totals_struct.eqNullSafe(lag(totals_struct).over(date_window))
        )
        .filter("is_change")
    )
    return period_starts.select(
        *GOALIE_KEY,
        col("created_date").alias("valid_from"),
        lead("created_date").over(date_window).alias("valid_to"),
        *totals,
        (col("states_left") - lead("states_left", 1, 0).over(date_window)).alias(
            "snapshots"
        ),
    )


def build_leaderboard(goalie_rows: DataFrame, min_games: int = 3) -> DataFrame:
    """Rank goalies by save rate in each league's latest snapshot, summing a traded goalie's totals across teams."""
    totals = {
        "games": read_integer("gp"),
        "goals_against": read_integer("ga"),
        "saves": read_integer("sv"),
        "shots": read_integer("shots"),
        "seconds": parse_clock_seconds("min_text"),
    }
    rates = {
        "save_rate": try_divide("saves", "shots"),
        "goals_per_60": try_divide(col("goals_against") * 3600, "seconds"),
    }
    goalies = materialize(
        lines.filter_goalie_lines(lines.get_latest_snapshots(goalie_rows).distinct())
        .withColumns(totals)
        .dropna(subset=list(totals))
        .groupBy("league_id", "player", "created_date")
        .agg(*[F.sum(name).alias(name) for name in totals])
        .filter((col("games") >= min_games) & (col("shots") > 0))
        .withColumns(rates)
        .drop("seconds")
    )
    return rank_descending(goalies, ["league_id"], col("save_rate"), "rank")


def _aggregate_daily_totals(
    goalie_rows: DataFrame, totals: Mapping[str, Column]
) -> DataFrame:
    """Take the maximum of each total per goalie and day, which merges duplicates and teammates with the same name."""
    snapshots = lines.filter_goalie_lines(lines.get_daily_snapshots(goalie_rows))
    return snapshots.groupBy(*GOALIE_KEY, "created_date").agg(
        *[F.max(total).alias(name) for name, total in totals.items()]
    )
