"""Test ratings, estimates and models against exact Python references where possible, otherwise by held-out accuracy."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from glovework.functions.dates import timestamp_ntz_literal, read_date
from glovework.plans.football import models, ratings, shooting, sql
from glovework.plans.football import queries as football
from glovework.plans.youth import measurements
from glovework.plans.youth import queries as youth
from glovework.runtime import stage
from glovework.sinks.table import TableSpec
from glovework.sources.tables import read_table
from tests.plain.values import (
    get_dated_results,
    day,
    get_latest_fetches,
    get_latest_shots,
    extract_link_id,
    number,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    read_input,
    rows,
)

CUTOFF = datetime(2023, 7, 1)


def reference_elo(extracts):
    matches_by_day = defaultdict(list)
    for match in get_dated_results(extracts):
        if match["home_id"] != match["away_id"]:
            matches_by_day[match["date"]].append(match)
    team_ratings = defaultdict(lambda: 1500.0)
    match_counts = Counter()
    for match_day in sorted(matches_by_day):
        previous_ratings = team_ratings.copy()
        for match in matches_by_day[match_day]:
            home, away = (
                (match["competition"], match[side]) for side in ("home_id", "away_id")
            )
            actual = {"home": 1, "draw": 0.5, "away": 0}[get_match_outcome(match)]
            delta = 20 * (
                actual
                - 1
                / (
                    1
                    + 10
                    ** ((previous_ratings[away] - previous_ratings[home] - 60) / 400)
                )
            )
            team_ratings[home] += delta
            team_ratings[away] -= delta
            match_counts.update([home, away])
    return [(*team, match_counts[team], team_ratings[team]) for team in match_counts]


def get_match_outcome(match):
    home, away = match["goals"]
    return "home" if home > away else "draw" if home == away else "away"


def log_loss(true_class_probabilities):
    return -np.mean(np.log(true_class_probabilities))


def assert_close_quantiles(estimated, groups, percentiles):
    num_keys = len(next(iter(groups)))
    assert {row[:num_keys]: row[num_keys] for row in estimated} == {
        key: len(values) for key, values in groups.items()
    }
    for row in estimated:
        values = np.array(groups[row[:num_keys]])
        for percentile, estimate in zip(percentiles, row[num_keys + 1 :], strict=True):
            assert estimate in values
            assert (
                np.mean(values < estimate) - 0.01
                <= percentile / 100
                <= np.mean(values <= estimate) + 0.01
            )


def test_elo_batches_by_task_size_not_by_day(spark, monkeypatch):
    schema = "competition string, date date, home_id string, away_id string, home_goals int, away_goals int"
    matches = [
        ("L", date.fromordinal(738_000 + n), f"t{n % 7}", f"t{n % 5 + 7}", n % 3, n % 2)
        for n in range(200)
    ]
    matches_df = make_df(spark, schema, matches)
    stage_calls = []
    single_task_rows = rows(ratings.compute_elo_ratings(matches_df))
    monkeypatch.setattr(
        ratings,
        "stage",
        lambda *args, **kwargs: stage_calls.append(1) or stage(*args, **kwargs),
    )
    assert_same_rows(
        ratings.compute_elo_ratings(matches_df, task_edges=80), single_task_rows
    )
    assert len(stage_calls) == 2 + 3


def test_elo_rates_disconnected_components_in_parallel(spark, monkeypatch):
    schema = "competition string, date date, home_id string, away_id string, home_goals int, away_goals int"
    matches = [
        ("L", date.fromordinal(738_000 + n), f"h{n % 5}", f"a{n % 5}", n % 3, n % 2)
        for n in range(200)
    ]
    matches_df = make_df(spark, schema, matches)
    group_sizes_per_step = []
    original_solve = ratings.solve_in_tasks

    def solve_spy(games_df, keys, *args, **kwargs):
        group_sizes_per_step.append(rows(games_df.groupBy(*keys).count(), "count"))
        return original_solve(games_df, keys, *args, **kwargs)

    single_task_rows = rows(ratings.compute_elo_ratings(matches_df))
    monkeypatch.setattr(ratings, "solve_in_tasks", solve_spy)
    assert_same_rows(
        ratings.compute_elo_ratings(matches_df, task_edges=80), single_task_rows
    )
    assert group_sizes_per_step == [[(40,)] * 5]


def test_join_based_pagerank_matches_sql_for_oversized_graphs(spark, awkward_data_dir):
    ranked_df = shooting.rank_playmakers(
        read_table(spark, awkward_data_dir, "shot_rows"), task_edges=50
    )
    assert_matches_sql(ranked_df, sql.PLAYMAKER_RANK_SQL, awkward_data_dir)


def test_approx_distinct_shooters_are_within_five_percent(spark, any_data_dir):
    shooters = defaultdict(list)
    for shot in get_latest_shots(read_input(any_data_dir, "shot_rows")):
        if player := extract_link_id(shot["player"]["href"], "players"):
            shooters["season", shot["competition"], shot["season"]].append(player)
            shooters["competition", shot["competition"], None].append(player)
            shooters["all", None, None].append(player)
    estimated = rows(football.approx_distinct_shooters(spark, any_data_dir))
    assert {row[:3]: row[3] for row in estimated} == {
        key: len(players) for key, players in shooters.items()
    }
    for row in estimated:
        assert row[4] == pytest.approx(len(set(shooters[row[:3]])), rel=0.05, abs=2)


def test_distance_quantile_rank_error_is_within_one_percent(spark, any_data_dir):
    groups = defaultdict(list)
    for shot in get_latest_shots(read_input(any_data_dir, "shot_rows")):
        if number(shot["distance"]) is not None:
            groups[shot["competition"], shot["outcome"]].append(
                number(shot["distance"])
            )
    assert_close_quantiles(
        rows(football.approx_shot_distance_quantiles(spark, any_data_dir)),
        groups,
        [25, 50, 75, 95],
    )


def test_measurement_norm_rank_error_is_within_one_percent(spark, any_data_dir):
    readings = {
        (
            row["academy_id"],
            row["athlete_id"],
            day(row["birthday"]),
            day(row["measured"]),
            metric,
            number(row[metric]),
        )
        for row in read_input(any_data_dir, "measurement_rows")
        for metric in ("height", "weight", "sitting_height", "arm_span", "body_fat")
        if row["row_pos"] > 0 and row["position_text"] == "Goal"
    }
    groups = defaultdict(list)
    for _, _, birth_date, measurement_date, metric, value in readings:
        if birth_date and measurement_date and value:
            groups[metric, measurement_date.year - birth_date.year].append(value)
    assert_close_quantiles(
        rows(youth.approx_measurement_norms(spark, any_data_dir)), groups, [10, 50, 90]
    )


def test_goal_model_outperforms_training_goal_rate_baseline(spark, data_dir):
    shots = [
        shot
        for shot in get_latest_shots(read_input(data_dir, "shot_rows"))
        if shot["outcome"]
    ]
    goal_rate = np.mean(
        [shot["outcome"] == "Goal" for shot in shots if shot["fetched_at"] < CUTOFF]
    )
    scored = rows(
        football.shot_goal_model(spark, data_dir), "is_goal", "goal_probability"
    )
    baseline_loss = log_loss(
        [goal_rate if is_goal else 1 - goal_rate for is_goal, _ in scored]
    )
    assert (
        log_loss(
            [
                probability if is_goal else 1 - probability
                for is_goal, probability in scored
            ]
        )
        <= 0.92 * baseline_loss
    )


@pytest.mark.parametrize(
    "cutoff", [CUTOFF, datetime(2000, 1, 1)], ids=["with training", "without training"]
)
def test_goal_model_scores_all_holdout_shots(spark, awkward_data_dir, cutoff):
    shots = get_latest_shots(read_input(awkward_data_dir, "shot_rows"))
    holdout_shots = [
        shot | {"is_goal": shot["outcome"] == "Goal"}
        for shot in shots
        if shot["fetched_at"] >= cutoff
    ]
    scored_df = football.shot_goal_model(spark, awkward_data_dir, cutoff)
    assert_same_rows(
        scored_df.drop("goal_probability"),
        [shot for shot in holdout_shots if shot["outcome"]],
    )
    assert all(
        0 < probability < 1 for (probability,) in rows(scored_df, "goal_probability")
    )


def test_goal_model_has_no_target_leakage(spark, small_data_dir):
    shots_df = read_table(spark, small_data_dir, "shot_rows")
    is_holdout = (col("fetched_at") >= timestamp_ntz_literal(CUTOFF)) & (
        col("outcome") != ""
    )
    perturbed_df = shots_df.withColumn(
        "outcome", when(is_holdout, "Goal").otherwise(col("outcome"))
    )
    original_scores_df, perturbed_scores_df = (
        models.predict_goal_probabilities(df, CUTOFF).drop("is_goal")
        for df in (shots_df, perturbed_df)
    )
    assert_same_rows(perturbed_scores_df, rows(original_scores_df))


def test_goal_model_learns_from_high_cardinality_notes(spark):
    def make_shots(fetched_at, repeats):
        base_shot = {
            "match_id": str(fetched_at),
            "fetched_at": fetched_at,
            "player": {"text": "Ada"},
        }
        variants = [
            {"notes": f"kind {n}", "outcome": "Goal" if n % 2 else "Saved"}
            for n in range(100)
        ]
        return [base_shot | variant for variant in variants * repeats]

    shots_df = make_df(
        spark, "shot_rows", make_shots(datetime(2023, 1, 1), 9) + make_shots(CUTOFF, 1)
    )
    scored_df = models.predict_goal_probabilities(shots_df, CUTOFF)
    assert scored_df.filter("abs(goal_probability - int(is_goal)) < 0.2").count() >= 96


def test_goal_model_scores_after_table_write_in_same_session(spark, warehouse):
    warehouse.table(TableSpec("numbers", "id bigint")).append(spark.range(1))
    shots = [
        {
            "match_id": str(fetched_at),
            "fetched_at": fetched_at,
            "player": {"text": "Ada"},
            **variant,
        }
        for fetched_at in [datetime(2023, 1, 1)] * 9 + [CUTOFF]
        for variant in (
            {"distance": "3", "outcome": "Goal"},
            {"distance": "30", "outcome": "Saved"},
        )
    ]
    scored_df = models.predict_goal_probabilities(
        make_df(spark, "shot_rows", shots), CUTOFF
    )
    (_, long_range_probability), (_, close_range_probability) = rows(
        scored_df, "is_goal", "goal_probability"
    )
    assert 0 < long_range_probability < 0.5 < close_range_probability < 1


def test_keeper_styles_are_compact_clusters_of_feature_means(spark, data_dir):
    appearances = defaultdict(list)
    for row in get_latest_fetches(read_input(data_dir, "keeper_rows")):
        values = [number(row[name]) for name in models.STYLE_FEATURES]
        if (
            player := extract_link_id(
                row["player"] and row["player"]["href"], "players"
            )
        ) and None not in values:
            appearances[player].append(values)
    styles_df = football.keeper_style_clusters(spark, data_dir)
    expected = [
        (player, len(vectors), *np.mean(vectors, axis=0))
        for player, vectors in appearances.items()
        if len(vectors) >= 3
    ]
    assert_same_rows(styles_df.drop("cluster"), expected)

    matrix = np.array(rows(styles_df, "cluster", *models.STYLE_FEATURES))
    labels = matrix[:, 0].astype(int)
    points = (matrix[:, 1:] - matrix[:, 1:].mean(0)) / matrix[:, 1:].std(0)
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(0) for label in range(4)])
    assert ((points - centroids[labels]) ** 2).sum() <= 0.5 * (points**2).sum()
    assert (
        np.mean(((points[:, None] - centroids) ** 2).sum(2).argmin(1) == labels) >= 0.95
    )


@pytest.mark.parametrize("keepers", [1, 3])
def test_keeper_styles_with_fewer_keepers_than_clusters(spark, keepers):
    common_fields = dict.fromkeys(models.STYLE_FEATURES, "1") | {"fetched_at": CUTOFF}
    appearances = [
        {
            "match_id": f"{keeper}-{match}",
            "player": {"href": f"/en/players/{keeper}/x"},
            **common_fields,
        }
        for keeper in range(keepers)
        for match in range(3)
    ]
    assert (
        rows(
            models.cluster_keeper_styles(make_df(spark, "keeper_rows", appearances)),
            "cluster",
        )
        == [(0,)] * keepers
    )


def test_height_forecast_outperforms_previous_height_baseline(spark, data_dir):
    forecast_df = youth.height_forecast(spark, data_dir)
    actual, previous, predicted = np.array(
        rows(forecast_df, "height", "previous_height", "predicted_height")
    ).T
    assert np.abs(actual - predicted).mean() <= 0.8 * np.abs(actual - previous).mean()


@pytest.mark.parametrize(
    "cutoff",
    [date(2024, 1, 1), date(2000, 1, 1)],
    ids=["with training", "without training"],
)
def test_height_forecast_covers_all_holdout_intervals(spark, awkward_data_dir, cutoff):
    growth_df = measurements.compute_growth_velocity(
        read_table(spark, awkward_data_dir, "measurement_rows")
    )
    holdout_df = growth_df.filter(
        (col("measured") >= cutoff) & isnotnull("previous_measured")
    )
    forecast_df = youth.height_forecast(spark, awkward_data_dir, cutoff)
    key_columns = ("academy_id", "athlete_id", "measured", "height")
    assert rows(forecast_df, *key_columns) == rows(holdout_df, *key_columns)
    assert all(
        0 < predicted < math.inf
        for (predicted,) in rows(forecast_df, "predicted_height")
    )


def test_height_forecast_has_no_target_leakage(spark, small_data_dir):
    measurements_df = read_table(spark, small_data_dir, "measurement_rows")
    cutoff = date(2024, 7, 1)
    perturbed_df = measurements_df.withColumn(
        "height", when(read_date("measured") >= cutoff, "250").otherwise(col("height"))
    )
    predicted_growth = F.round(col("predicted_height") - col("previous_height"), 6)
    original_forecasts, perturbed_forecasts = (
        set(
            rows(
                measurements.forecast_heights(df, cutoff),
                "athlete_id",
                "measured",
                "previous_height",
                predicted_growth,
            )
        )
        for df in (measurements_df, perturbed_df)
    )
    common_keys = {row[:3] for row in original_forecasts} & {
        row[:3] for row in perturbed_forecasts
    }
    assert common_keys and common_keys == {
        row[:3] for row in original_forecasts & perturbed_forecasts
    }


def test_height_forecast_predicts_no_growth_for_adults(spark):
    def make_athlete_rows(athlete_id, birthday, **heights):
        base_row = {
            "academy_id": 1,
            "athlete_id": athlete_id,
            "workbook_id": 1,
            "row_pos": 1,
            "birthday": birthday,
        }
        return [
            base_row | {"measured": f"{year[1:]}-01-01", "height": str(height)}
            for year, height in heights.items()
        ]

    training_rows = make_athlete_rows(
        1, "2010-01-01", y2022=150, y2023=158
    ) + make_athlete_rows(2, "2005-01-01", y2022=185, y2023=185)
    birthdays = {3: "1994-01-01", 4: "2005-01-01", 5: "unknown"}
    holdout_rows = [
        row
        for athlete_id, birthday in birthdays.items()
        for row in make_athlete_rows(athlete_id, birthday, y2024=190, y2025=190)
    ]
    forecast_df = measurements.forecast_heights(
        make_df(spark, "measurement_rows", training_rows + holdout_rows),
        date(2024, 7, 1),
    )
    assert rows(forecast_df, "athlete_id", F.round("predicted_height")) == [
        (3, 190),
        (4, 190),
        (5, 194),
    ]
