"""Football queries over a directory of input tables.

Queries that write accept a `warehouse` and default to a new, empty scratch warehouse.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from glovework.functions.dates import timestamp_ntz_literal
from glovework.operators.waves import split_by_arrival
from glovework.plans.football import (
    audits,
    details,
    drift,
    fixtures,
    keepers,
    models,
    ratings,
    shooting,
)
from glovework.plans.football.tables import FIXTURES, GK_STATS, SCORES, SHOTS, TEAMS
from glovework.runtime import make_scratch_path, ensure_parallelism
from glovework.sinks.warehouse import Warehouse
from glovework.sources.tables import read_table, read_tables

RUN_TIME = datetime(2024, 12, 1)
# A partial run with an early-autumn cutoff, a full run over all pages, and a rerun of the full run.
LEAGUE_RUNS = (datetime(2024, 10, 1), None, None)
# Off-season cutoff between historical data and the data to predict or backfill.
HISTORY_END = datetime(2023, 7, 1)

_PAGE_INPUTS = ("competitions", "football_pages")
_DETAIL_INPUTS = ("fixture_extracts", "keeper_rows", "shot_rows")


def fixtures_load(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    runs: int = 2,
) -> DataFrame:
    """Load all extracts in `runs` incremental batches, oldest first, and return the fixtures table."""
    warehouse = warehouse or Warehouse.scratch(spark)
    for batch in split_by_arrival(
        _read_extracts(spark, data_dir), "inserted_timestamp", runs
    ):
        fixtures.load_fixtures(batch, warehouse)
    return warehouse.read(FIXTURES.name)


def teams_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load and return the team dimension, using each team's earliest name without its country code."""
    warehouse = warehouse or Warehouse.scratch(spark)
    fixtures.load_teams(_read_extracts(spark, data_dir), warehouse)
    return warehouse.read(TEAMS.name)


def team_scores_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load and return the scores table: one row per team and match with goals and expected goals for and against."""
    warehouse = warehouse or Warehouse.scratch(spark)
    fixtures.load_scores(_read_extracts(spark, data_dir), warehouse)
    return warehouse.read(SCORES.name)


def team_scores_replace(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load and return the scores table, restating international competitions from their latest extracts."""
    warehouse = warehouse or Warehouse.scratch(spark)
    extracts = _read_extracts(spark, data_dir)
    fixtures.load_scores(extracts, warehouse)
    fixtures.restate_scores(extracts, warehouse)
    return warehouse.read(SCORES.name)


def pending_matches(
    spark: SparkSession, data_dir: str, limit: int = details.REQUEST_LIMIT
) -> DataFrame:
    """Return each competition's fetch queue of matches that are missing keeper statistics or shots."""
    return details.build_fetch_queue(
        *read_tables(spark, data_dir, *_DETAIL_INPUTS), limit
    )


def keeper_stats_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load and return the gk_stats table: typed keeper rows with their team."""
    warehouse = warehouse or Warehouse.scratch(spark)
    details.load_keeper_stats(
        *read_tables(spark, data_dir, "fixture_extracts", "keeper_rows"), warehouse
    )
    return warehouse.read(GK_STATS.name)


def shots_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load and return the shots table: cleaned shots with their team and the opposing keeper."""
    warehouse = warehouse or Warehouse.scratch(spark)
    details.load_shots(*read_tables(spark, data_dir, *_DETAIL_INPUTS), warehouse)
    return warehouse.read(SHOTS.name)


def match_details_backfill(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    loaded_until: datetime = HISTORY_END,
) -> DataFrame:
    """Load the detail tables up to `loaded_until`, backfill them, and report what was added and is still missing."""
    warehouse = warehouse or Warehouse.scratch(spark)
    extracts, *raw_details = read_tables(spark, data_dir, *_DETAIL_INPUTS)
    details.load_details(
        extracts,
        *[_filter_fetched_before(df, loaded_until) for df in raw_details],
        warehouse,
    )
    return details.backfill_details(extracts, *raw_details, warehouse)


def shot_links_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each scraped shot row into a text row and a link row."""
    return audits.unpivot_text_and_links(_read_shot_rows(spark, data_dir))


def fixture_first_last_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's first and last known score, expected goals and notes, and whether they were corrected."""
    return audits.summarize_corrections(_read_extracts(spark, data_dir))


def shot_refetch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shot rows that were added, removed or changed when a match page was refetched."""
    return audits.find_refetch_changes(_read_shot_rows(spark, data_dir))


def fixtures_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input, inserted and total stored row counts for each extract."""
    return audits.summarize_load_history(_read_extracts(spark, data_dir))


def match_detail_cast_failures(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Return the scraped keeper and shot cells that cannot be cast to their numeric types."""
    return audits.find_cast_failures(
        *read_tables(spark, data_dir, "keeper_rows", "shot_rows"), strict=strict
    )


def match_goal_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each team's goals across the score, its shots and the opposing keepers' statistics."""
    return audits.reconcile_goals(*read_tables(spark, data_dir, *_DETAIL_INPUTS))


def keeper_season_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each keeper's minutes, save rate, clean sheets and goals prevented per season."""
    return keepers.build_season_report(read_table(spark, data_dir, "keeper_rows"))


def keeper_stops_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each keeper's save statistics by distance band, with a separate band for penalties."""
    return keepers.aggregate_saves_by_distance(
        details.shots(*read_tables(spark, data_dir, *_DETAIL_INPUTS))
    )


def shots_after_keeper_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shots faced by substitute keepers."""
    return keepers.get_shots_faced_by_substitutes(
        *read_tables(spark, data_dir, *_DETAIL_INPUTS)
    )


def top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten scorers per competition and season."""
    return shooting.rank_top_scorers(_read_shot_rows(spark, data_dir))


def shots_by_game_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's shot statistics by game state (leading, level or trailing)."""
    return shooting.aggregate_by_game_state(_read_shot_rows(spark, data_dir))


def shot_quality_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shot's expected goals percentile within its competition."""
    return shooting.compute_xg_percentiles(_read_shot_rows(spark, data_dir))


def approx_distinct_shooters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct shooter counts per season, per competition and overall."""
    return shooting.estimate_distinct_shooters(_read_shot_rows(spark, data_dir))


def approx_shot_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate shot distance quantiles per competition and outcome."""
    return shooting.estimate_distance_quantiles(_read_shot_rows(spark, data_dir))


def playmaker_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's PageRank in the graph of shot-creating actions."""
    return shooting.rank_playmakers(_read_shot_rows(spark, data_dir))


def team_link_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the graph of teams linked by matches."""
    return ratings.find_team_components(_read_extracts(spark, data_dir))


def shot_goal_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = HISTORY_END
) -> DataFrame:
    """Predict the goal probability of each shot fetched at or after `cutoff`, training on the earlier shots."""
    return models.predict_goal_probabilities(_read_shot_rows(spark, data_dir), cutoff)


def keeper_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster keepers into four playing styles."""
    return models.cluster_keeper_styles(read_table(spark, data_dir, "keeper_rows"))


def _read_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fixture_extracts")


def _read_shot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shot_rows")


def _filter_fetched_before(rows: DataFrame, cutoff: datetime) -> DataFrame:
    return rows.filter(col("fetched_at") < timestamp_ntz_literal(cutoff))
