"""Reports on professional goalkeepers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    struct,
    try_divide,
    when,
)

from glovework.functions.football import defending_side, is_on_target, read_minute
from glovework.functions.numbers import read_integer, read_number
from glovework.operators.joins import join_summary
from glovework.operators.ordered import with_running_total
from glovework.plans.football.details import (
    get_latest_fetch,
    get_latest_shots_for_matches,
    player_id,
    shooting_team_id,
)
from glovework.plans.football.fixtures import EXTRACT_ORDER, get_latest_fixtures
from glovework.plans.football.results import SEASON
from glovework.runtime import materialize

FULL_MATCH_MINUTES = 90
# Depths of the goal area and the penalty area in yards, the same unit as shot distances.
GOAL_AREA, PENALTY_AREA = 6, 18

_MATCH_SIDE_KEY = ["match_id", "side"]


def build_season_report(keeper_rows: DataFrame) -> DataFrame:
    """Aggregate minutes, clean sheets, save rate and goals prevented per season and keeper (by ID, not name).

    Each rate or difference uses only the matches in which both of its inputs can be parsed.
    """
    keeper_stats = get_latest_fetch(
        keeper_rows,
        *SEASON,
        player_id(),
        col("player.text").alias("name"),
        read_integer("min_text").alias("minutes"),
        *[read_integer(name).alias(name) for name in ("shots", "goals", "saves")],
        read_number("psxg").alias("psxg"),
    ).filter(isnotnull("player_id"))
    has_saves_and_shots = isnotnull("saves") & isnotnull("shots")
    metrics = {
        **{name: col(name) for name in ("minutes", "shots", "goals", "saves")},
        "clean_sheets": when(
            (col("goals") == 0) & (col("minutes") >= FULL_MATCH_MINUTES), 1
        ).otherwise(0),
        "rated_saves": when(has_saves_and_shots, col("saves")),
        "rated_shots": when(has_saves_and_shots, col("shots")),
        "prevented": col("psxg") - col("goals"),
    }
    totals = keeper_stats.groupBy(*SEASON, "player_id").agg(
        F.min("name").alias("player"),
        count_distinct("match_id").alias("matches"),
        *[F.sum(metric).alias(name) for name, metric in metrics.items()],
    )
    return totals.withColumns(
        {
            "save_rate": try_divide("rated_saves", "rated_shots"),
            "goals_prevented": F.round("prevented", 4),
        }
    ).drop("rated_saves", "rated_shots", "prevented")


def aggregate_saves_by_distance(shots: DataFrame) -> DataFrame:
    """Aggregate on-target shots from the shots table by competition, keeper and distance band."""
    distance = col("distance")
    band = (
        when(col("notes") == "Penalty", "penalty")
        .when(distance.isNull(), "unknown")
        .when(distance <= GOAL_AREA, "close")
        .when(distance <= PENALTY_AREA, "box")
        .otherwise("long")
    )
    return (
        shots.filter(isnotnull("goalkeeper") & is_on_target(col("outcome")))
        .groupBy("competition", "goalkeeper", band.alias("band"))
        .agg(
            count("*").alias("on_target"),
            count_if(col("outcome") == "Goal").alias("goals"),
            (count_if(col("outcome") == "Saved") / count("*")).alias("save_rate"),
            F.sum("psxg").alias("psxg"),
        )
    )


def get_substitute_intervals(keeper_rows: DataFrame) -> DataFrame:
    """Return the minute interval (`came_on`, `went_off`] that each `substitute` played in place of the `starter`.

    A side with any unparseable or negative playing time is excluded.
    """
    name = col("player.text").alias("name")
    minutes = read_integer("min_text").alias("minutes")
    keepers = get_latest_fetch(keeper_rows, "side", "row_pos", name, minutes)
    sides_with_substitutes = (
        keepers.groupBy(*_MATCH_SIDE_KEY)
        .agg(
            F.min(struct("row_pos", "name")).alias("starter"),
            count("*").alias("listed"),
            count_if(col("minutes") >= 0).alias("timed"),
        )
        .filter("listed > 1 AND timed = listed")
    )
    appearances = join_summary(
        keepers.filter("minutes > 0"), sides_with_substitutes, _MATCH_SIDE_KEY
    )
    return (
        with_running_total(
            appearances, _MATCH_SIDE_KEY, ["row_pos"], "minutes", "went_off"
        )
        .filter("row_pos > starter.row_pos")
        .select(
            *_MATCH_SIDE_KEY,
            (col("went_off") - col("minutes")).alias("came_on"),
            "went_off",
            col("starter.name").alias("starter"),
            col("name").alias("substitute"),
        )
    )


def get_shots_faced_by_substitutes(
    extracts: DataFrame, keeper_rows: DataFrame, shot_rows: DataFrame
) -> DataFrame:
    """Return the shots faced by substitute keepers, which the shots table attributes to the starter."""
    intervals = materialize(get_substitute_intervals(keeper_rows))
    matches = (
        get_latest_fixtures(extracts, "home_id", "away_id")
        .drop(*EXTRACT_ORDER)
        .join(intervals, "match_id", "left_semi")
    )
    minute = read_minute("minute_text").alias("minute")
    shots = materialize(
        get_latest_shots_for_matches(
            matches, shot_rows, "row_pos", "outcome", shooting_team_id(), minute
        )
        .filter("team_id IN (home_id, away_id)")
        .withColumn("side", defending_side(col("team_id"), col("home_id")))
    )
    # Range-join only each side's distinct minutes to the intervals, then equi-join the result back to the shots.
    substitute_minutes = (
        shots.select(*_MATCH_SIDE_KEY, "minute")
        .distinct()
        .join(intervals, _MATCH_SIDE_KEY)
        .filter("came_on < minute AND minute <= went_off")
    )
    shots_faced = shots.join(substitute_minutes, [*_MATCH_SIDE_KEY, "minute"])
    return shots_faced.select(
        "match_id", "row_pos", "minute", "outcome", "starter", "substitute"
    )
