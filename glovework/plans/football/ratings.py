"""Team ratings from match results."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dense_rank,
    floor,
    lit,
    signum,
    unix_date,
    zeroifnull,
)

from glovework.operators.components import connected_components
from glovework.operators.joins import join_summary
from glovework.operators.networks import (
    MAX_TASK_EDGES,
    Arrays,
    GraphSolver,
    solve_in_tasks,
    solve_graphs,
)
from glovework.operators.reshape import unpivot_home_away
from glovework.plans.football.results import SEASON, appearances
from glovework.runtime import stage

Values = TypeVar("Values", np.ndarray, Column)

_ELO_SCHEMA = "matches bigint, rating double"


@dataclass(frozen=True)
class EloConfig:
    """Elo parameters: initial rating, K-factor (`stake`), home advantage, and the rating gap that gives 10:1 odds."""

    start: float = 1500.0
    stake: float = 20.0
    home_advantage: float = 60.0
    scale: float = 400.0

    def home_gain(
        self, home: Values, away: Values, matches: Values, actual_score: Values
    ) -> Values:
        """Return the home team's rating change. `actual_score` is its wins plus half its draws in `matches`."""
        odds_against = 10.0 ** ((away - home - self.home_advantage) / self.scale)
        return self.stake * (actual_score - matches / (1 + odds_against))


DEFAULT_ELO = EloConfig()


def compute_elo_ratings(
    results: DataFrame, rules: EloConfig = DEFAULT_ELO, task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Compute each team's final Elo rating per competition. All matches on a day use the start-of-day ratings."""
    home_actual_score = (signum(col("home_goals") - col("away_goals")) + 1) / 2
    pairings = (
        results.filter("date IS NOT NULL AND home_id != away_id")
        .withColumnsRenamed({"home_id": "source", "away_id": "target"})
        .groupBy("competition", unix_date("date").alias("day"), "source", "target")
        .agg(count("*").alias("matches"), F.sum(home_actual_score).alias("earned"))
    )
    solver = GraphSolver(
        _ELO_SCHEMA,
        _compute_elo_in_task,
        partial(_compute_elo_in_batches, task_edges=task_edges),
    )
    ratings = solve_graphs(pairings, ["competition"], solver, task_edges, rules=rules)
    return ratings.withColumnRenamed("node", "team_id")


def compute_strength_ratings(
    results: DataFrame, passes: int = 10, task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Compute each team's opponent-adjusted `attack` and `defence` ratings per season.

    Attack is goals scored relative to the defences faced. Defence is goals conceded relative to the attacks
    faced, so lower is better. The two are updated alternately; add-one smoothing keeps the ratios positive.
    """
    meetings = (
        appearances(results)
        .groupBy(
            *SEASON, col("team_id").alias("source"), col("opponent").alias("target")
        )
        .agg(
            count("*").alias("played"),
            *[F.sum(name).alias(name) for name in ("goals_for", "goals_against")],
        )
    )
    solver = GraphSolver(
        "played bigint, attack double, defence double",
        _compute_strength_in_task,
        _compute_strength_with_joins,
    )
    return solve_graphs(
        meetings, SEASON, solver, task_edges, passes=passes
    ).withColumnRenamed("node", "team_id")


def find_team_components(extracts: DataFrame) -> DataFrame:
    """Find the connected components of the match graph. Teams in the same component are comparable."""
    teams = connected_components(extracts, "home_id", "away_id").toDF(
        "team_id", "group_id"
    )
    return join_summary(
        teams,
        teams.groupBy("group_id").agg(count("*").alias("group_size")),
        ["group_id"],
    )


def _compute_elo_in_task(pairings: Arrays, teams: int, rules: EloConfig) -> Arrays:
    """Apply Elo updates day by day, starting from the ratings in `pairings` if present, otherwise `rules.start`."""
    day_order = np.argsort(pairings["day"], kind="stable")
    day_starts = np.flatnonzero(np.diff(pairings["day"][day_order])) + 1
    columns = [
        pairings[name][day_order] for name in ("source", "target", "matches", "earned")
    ]
    ratings = np.empty(teams)
    match_counts = np.zeros(teams, "int64")
    for endpoint in ("source", "target"):
        ratings[pairings[endpoint]] = pairings.get(f"{endpoint}_rating", rules.start)
    for home, away, matches, actual_score in zip(
        *[np.split(column, day_starts) for column in columns]
    ):
        home_delta = rules.home_gain(
            ratings[home], ratings[away], matches, actual_score
        )
        for team_ids, delta in ((home, home_delta), (away, -home_delta)):
            np.add.at(ratings, team_ids, delta)
            np.add.at(match_counts, team_ids, matches)
    return {"matches": match_counts, "rating": ratings}


def _compute_elo_in_batches(
    pairings: DataFrame, teams: DataFrame, rules: EloConfig, task_edges: int
) -> DataFrame:
    """Compute Elo per connected component, in batches of as many days as fit in a task or of one oversized day.

    Components are processed in parallel, so the largest one determines the number of batches. Node IDs are specific
    to one competition, so components are too. Days with more than `task_edges` pairings are processed with joins only.
    """
    components = connected_components(pairings, "source", "target").withColumnRenamed(
        "node", "source"
    )
    pairings = join_summary(pairings.drop("competition"), components, ["source"])
    daily_counts = (
        pairings.groupBy("component", "day")
        .count()
        .withColumn("is_crowded", col("count") > task_edges)
    )
    component_window = Window.partitionBy("component")
    bucket = floor(
        (F.sum("count").over(component_window.orderBy("day")) - col("count"))
        / max(task_edges, 1)
    )
    batch_number = dense_rank().over(component_window.orderBy("stretch", "is_crowded"))
    batches = stage(
        daily_counts.withColumn("stretch", bucket).select(
            "component", "day", "is_crowded", batch_number.alias("step")
        )
    )
    batched_pairings = stage(
        pairings.join(batches, ["component", "day"]), partition_by="step"
    )
    home_delta = rules.home_gain(
        *map(col, ("source_rating", "target_rating", "matches", "earned"))
    )
    side_columns = {"node": ("source", "target"), "change": ("gain", "loss")}

    ratings = teams.select(
        col("id").alias("node"), lit(float(rules.start)).alias("before")
    )
    for step in range(1, batches.agg(F.max("step")).first()[0] + 1):
        batch = batched_pairings.filter(col("step") == step)
        for endpoint in ("source", "target"):
            batch = batch.join(
                ratings.select("node", "before").toDF(endpoint, f"{endpoint}_rating"),
                endpoint,
            )
        task_ratings = solve_in_tasks(
            batch.filter("NOT is_crowded"),
            ["component"],
            _ELO_SCHEMA,
            _compute_elo_in_task,
            rules=rules,
        )
        deltas = unpivot_home_away(
            batch.filter("is_crowded").withColumns(
                {"gain": home_delta, "loss": -home_delta}
            ),
            ["matches"],
            side_columns,
        )
        updated_rating = coalesce(F.max("rating"), F.max("before")) + zeroifnull(
            F.sum("change")
        )
        ratings = stage(
            ratings.unionByName(task_ratings, allowMissingColumns=True)
            .unionByName(deltas, allowMissingColumns=True)
            .groupBy("node")
            .agg(F.sum("matches").alias("matches"), updated_rating.alias("before"))
        )
    return ratings.toDF("id", "matches", "rating")


def _compute_strength_in_task(meetings: Arrays, teams: int, passes: int) -> Arrays:
    team = meetings["source"]
    opponent = meetings["target"]
    match_counts = meetings["played"]
    scored, conceded = (
        np.bincount(team, meetings[name]) for name in ("goals_for", "goals_against")
    )
    attack = defence = np.ones(teams)
    for _ in range(passes):
        attack = (1 + scored) / (
            1 + np.bincount(team, match_counts * defence[opponent])
        )
        defence = (1 + conceded) / (
            1 + np.bincount(team, match_counts * attack[opponent])
        )
    return {
        "played": np.bincount(team, match_counts).astype("int64"),
        "attack": attack,
        "defence": defence,
    }


def _compute_strength_with_joins(
    meetings: DataFrame, teams: DataFrame, passes: int
) -> DataFrame:
    def update_ratings(goals_column: str, opponent_ratings: DataFrame) -> DataFrame:
        joined = meetings.join(opponent_ratings.toDF("target", "rating"), "target")
        rating = (1 + F.sum(goals_column)) / (1 + F.sum(col("played") * col("rating")))
        return stage(
            joined.groupBy(col("source").alias("id")).agg(rating.alias("rating"))
        )

    attack = defence = teams.withColumn("rating", lit(1.0))
    for _ in range(passes):
        attack = update_ratings("goals_for", defence)
        defence = update_ratings("goals_against", attack)
    match_counts = meetings.groupBy(col("source").alias("id")).agg(
        F.sum("played").alias("played")
    )
    return match_counts.join(attack.toDF("id", "attack"), "id").join(
        defence.toDF("id", "defence"), "id"
    )
