"""Machine learning models for football data. Predictive models train on data before a cutoff and score the rest."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    get,
    greatest,
    isnotnull,
    lit,
    log1p,
    signum,
    when,
    zeroifnull,
    zip_with,
)

from glovework.functions.dates import timestamp_ntz_literal
from glovework.functions.football import is_penalty
from glovework.functions.numbers import read_integer, read_number
from glovework.functions.text import is_non_empty
from glovework.operators.joins import join_summary
from glovework.operators.learning import (
    fit_classifier,
    with_kmeans_cluster,
    with_predicted_probability,
)
from glovework.plans.football.details import (
    get_latest_fetch,
    get_latest_shots,
    player_id,
)
from glovework.plans.football.results import appearances
from glovework.plans.football.shooting import is_goal
from glovework.runtime import materialize

OUTCOMES = ("home", "draw", "away")
STYLE_FEATURES = (
    "launch_percentage",
    "pass_average_length",
    "crosses_stopped_percentage",
    "actions_outside_penaltyarea",
)

# Smoothing prior: this many zero-margin matches are added to each team's averages to stabilise small samples.
_PRIOR_MATCHES = 6


def predict_goal_probabilities(shot_rows: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the goal probability of each shot fetched at or after `cutoff`, training on the earlier shots.

    Uses only features known at the time of the shot: distance, body part, notes, the two preceding actions and
    a penalty flag. Identical training shots are aggregated into one weighted row to keep the training set small.
    """
    categorical_columns = ["bodypart", "notes", "assist1", "assist2"]
    shots = get_latest_shots(
        shot_rows,
        "row_pos",
        *categorical_columns,
        is_goal(),
        is_penalty("player.text").alias("is_penalty"),
        is_non_empty("outcome").alias("has_outcome"),
        read_integer("distance").alias("distance"),
        (col("fetched_at") < timestamp_ntz_literal(cutoff)).alias("is_training"),
    ).filter("has_outcome")
    train_df = materialize(
        shots.filter("is_training")
        .groupBy(
            "distance",
            "is_penalty",
            *categorical_columns,
            col("is_goal").cast("int").alias("label"),
        )
        .agg(count("*").alias("weight"))
    )
    in_play = isnotnull("distance") & ~col("is_penalty")
    # Log-transform the distance to limit the effect of outliers.
    log_distance = log1p(when(in_play, greatest("distance", lit(0))).otherwise(0))
    derived = {
        "remoteness": log_distance,
        "remoteness_squared": log_distance**2,
        "in_play": in_play.cast("int"),
    }
    test_df = shots.filter("NOT is_training").withColumns(derived)
    features = [*derived, "is_penalty", *categorical_columns]
    predictions = with_predicted_probability(
        test_df,
        "goal_probability",
        train_df.withColumns(derived),
        features,
        penalty=0.002,
    )
    return predictions.select("match_id", "row_pos", "is_goal", "goal_probability")


def compute_prior_form(results: DataFrame) -> DataFrame:
    """Compute smoothed average goal and expected-goal margins per team and match date, over all earlier dates."""
    goal_margin = col("goals_for") - col("goals_against")
    daily_totals = (
        appearances(results)
        .groupBy("team_id", "date")
        .agg(
            count("*").alias("matches"),
            F.sum(goal_margin).alias("goals"),
            F.sum(coalesce(col("xg_for") - col("xg_against"), goal_margin)).alias("xg"),
        )
    )
    prior_window = (
        Window.partitionBy("team_id")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    matches, goals, xg = (
        zeroifnull(F.sum(name).over(prior_window))
        for name in ("matches", "goals", "xg")
    )
    margins = array(*[total / (matches + _PRIOR_MATCHES) for total in (goals, xg)])
    return daily_totals.select("team_id", "date", margins.alias("margins"))


def predict_outcome_probabilities(results: DataFrame, cutoff: date) -> DataFrame:
    """Predict home win, draw and away win probabilities for matches on or after `cutoff` from both teams' prior form."""
    matches = materialize(results.filter(isnotnull("date")))
    prior_form = compute_prior_form(matches)
    for side in ("home", "away"):
        matches = join_summary(
            matches,
            prior_form.toDF(f"{side}_id", "date", f"{side}_margins"),
            [f"{side}_id", "date"],
        )
    label = (
        (1 - signum(col("home_goals") - col("away_goals"))).cast("int").alias("label")
    )
    margin_diffs = zip_with(
        "home_margins", "away_margins", lambda home, away: home - away
    ).alias("edges")
    matches = materialize(
        matches.select("match_id", "date", label, margin_diffs, lit(1).alias("weight"))
    )
    features = [col("edges")[0], col("edges")[1]]
    probabilities = fit_classifier(
        matches.filter(col("date") < cutoff), features, len(OUTCOMES), penalty=0.01
    )
    return matches.filter(col("date") >= cutoff).select(
        "match_id",
        "date",
        get(lit(list(OUTCOMES)), "label").alias("result"),
        *[
            probability.alias(f"p_{outcome}")
            for probability, outcome in zip(probabilities, OUTCOMES)
        ],
    )


def cluster_keeper_styles(
    keeper_rows: DataFrame, num_clusters: int = 4, min_appearances: int = 3
) -> DataFrame:
    """Cluster keepers with k-means on their distribution, cross-stopping and sweeping statistics."""
    features = [read_number(name).alias(name) for name in STYLE_FEATURES]
    keepers = (
        get_latest_fetch(keeper_rows, player_id(), *features)
        .dropna()
        .groupBy("player_id")
        .agg(
            count("*").alias("appearances"),
            *[avg(name).alias(name) for name in STYLE_FEATURES],
        )
        .filter(col("appearances") >= min_appearances)
    )
    return with_kmeans_cluster(keepers, STYLE_FEATURES, num_clusters)
