"""Queries that replay a directory of input tables through a streaming job and return its target table.

Rows are split into batches by arrival timestamp, and the job is stopped and resumed between batches. If no
`warehouse` is given, the query uses a new, empty scratch warehouse.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from glovework.operators.waves import split_by_arrival
from glovework.plans.football.tables import SCORES
from glovework.sinks.table import TableSpec
from glovework.sinks.warehouse import Warehouse
from glovework.sources.tables import read_table
from glovework.streaming import football, hockey, youth
from glovework.streaming.runner import Job, replay

NUM_REPLAY_BATCHES = 3
ALL_COLUMNS = ("*",)
ARRIVAL_TIME_COLUMNS = {
    "attendance_rows": "received_at",
    "fixture_extracts": "inserted_timestamp",
    "football_pages": "fetched_at",
    "goalie_rows": "uploaded_at",
    "keeper_rows": "fetched_at",
    "shot_rows": "fetched_at",
}


def stream_goalie_snapshots(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the goalie history, with late and re-uploaded files assigned to their snapshot date."""
    feeds = {"goalie_rows": ALL_COLUMNS}
    return _run_replay(
        spark,
        data_dir,
        warehouse,
        hockey.goalie_snapshots,
        hockey.GOALIE_HISTORY,
        feeds,
    )


def stream_new_matches(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return both teams' first-seen scores for each match, consistent with the batch load."""
    scores = _run_replay(
        spark,
        data_dir,
        warehouse,
        football.new_matches,
        SCORES,
        {"fixture_extracts": ALL_COLUMNS},
    )
    match_columns = [
        "extract_id",
        "index",
        "venue",
        "match_id",
        "competition",
        "season",
    ]
    return scores.select(
        *match_columns,
        "team_id",
        "opponent",
        "score",
        "score_opp",
        "inserted_timestamp",
    )


def stream_match_pages(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return keeper, shot and goal counts from the latest fetch of each match page."""
    feeds = {"football_pages": ALL_COLUMNS}
    return _run_replay(
        spark, data_dir, warehouse, football.match_pages, football.MATCH_PAGES, feeds
    )


def stream_standings(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the season standings with result corrections applied."""
    feeds = {"fixture_extracts": football.LISTING_STREAM_COLUMNS}
    return _run_replay(
        spark, data_dir, warehouse, football.standings, football.STANDINGS, feeds
    )


def stream_weekly_attendance(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return weekly attendance per training team, including late-arriving rows and excluding duplicates."""
    feeds = {"attendance_rows": ALL_COLUMNS}
    return _run_replay(
        spark,
        data_dir,
        warehouse,
        youth.weekly_attendance,
        youth.WEEKLY_ATTENDANCE,
        feeds,
    )


def stream_shots_with_keepers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return each shot on target with the keeper who faced it, joined from two streams."""
    home_teams = football.get_home_teams(
        read_table(spark, data_dir, "fixture_extracts")
    )
    job = partial(football.shots_with_keepers, hosts=home_teams)
    feeds = {
        "shot_rows": football.SHOT_STREAM_COLUMNS,
        "keeper_rows": football.KEEPER_STREAM_COLUMNS,
    }
    return _run_replay(spark, data_dir, warehouse, job, football.SHOTS_FACED, feeds)


def _run_replay(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None,
    job: Job,
    target: TableSpec,
    feeds: dict[str, Sequence[str]],
) -> DataFrame:
    """Run `job` over all input rows and return `target`. `feeds` maps each input table to the columns to select."""
    warehouse = warehouse or Warehouse.scratch(spark)
    batches_by_table = {
        name: split_by_arrival(
            read_table(spark, data_dir, name).select(*columns),
            ARRIVAL_TIME_COLUMNS[name],
            NUM_REPLAY_BATCHES,
        )
        for name, columns in feeds.items()
    }
    replay(job, batches_by_table, warehouse)
    return warehouse.table(target).read().select(target.schema().names)
