"""Reports on shots, from the latest fetch of each match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from glovework.functions.football import is_penalty, without_annotation
from glovework.functions.numbers import read_integer, read_number
from glovework.operators.networks import MAX_TASK_EDGES, page_rank
from glovework.operators.ordered import with_cume_dist, top_n_per_group
from glovework.operators.sketches import estimate_quantiles
from glovework.plans.football.details import (
    get_latest_shots,
    get_latest_shots_for_matches,
    player_id,
    shooting_team_id,
)
from glovework.plans.football.results import SEASON

# 2^14 HyperLogLog registers keep the standard error of a distinct count below one percent.
_SKETCH_BITS = 14
# Maximum number of a match's rows sorted in one window partition.
_BLOCK_ROWS = 4096


def is_goal() -> Column:
    """Return whether the shot resulted in a goal; never null."""
    return col("outcome").eqNullSafe("Goal").alias("is_goal")


def rank_top_scorers(shot_rows: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` scorers per season, breaking ties by fewest shots."""
    shots = get_latest_shots(
        shot_rows,
        *SEASON,
        player_id(),
        "player.text",
        is_goal(),
        read_number("xg").alias("xg"),
    )
    # min() on strings requires a sort-based aggregate, so pre-aggregate to one row per name variant.
    totals_by_name = shots.groupBy(*SEASON, "player_id", "text").agg(
        count("*").alias("shots"),
        count_if("is_goal").alias("goals"),
        F.sum("xg").alias("xg"),
    )
    player_totals = (
        totals_by_name.filter(isnotnull("player_id"))
        .groupBy(*SEASON, "player_id")
        .agg(
            F.min(without_annotation("text")).alias("player"),
            *[F.sum(name).alias(name) for name in ("shots", "goals", "xg")],
            F.sum(when(is_penalty("text"), col("goals")).otherwise(0)).alias(
                "penalty_goals"
            ),
        )
    )
    top_scorers = top_n_per_group(
        player_totals.filter("goals > 0"),
        SEASON,
        [desc("goals"), "shots", "player_id"],
        top_n,
        "place",
    )
    return top_scorers.select(
        *SEASON, "place", "player_id", "player", "shots", "goals", "penalty_goals", "xg"
    )


def aggregate_by_game_state(shot_rows: DataFrame) -> DataFrame:
    """Aggregate each team's shots by season and game state (leading, level or trailing).

    The running score is computed within blocks of a match's rows and offset by the goal difference from earlier
    blocks, so an oversized match is not processed in a single task.
    """
    block = floor(col("row_pos") / _BLOCK_ROWS).alias("block")
    score_columns = [block, shooting_team_id(), is_goal().cast("int").alias("goals")]
    quality_columns = [
        read_number("xg").alias("xg"),
        read_integer("distance").alias("distance"),
    ]
    shots = get_latest_shots(
        shot_rows, *SEASON, "row_pos", *score_columns, *quality_columns
    ).filter(isnotnull("team_id"))
    oversized_matches = (
        shot_rows.filter(~col("row_pos").between(0, _BLOCK_ROWS - 1))
        .select("match_id")
        .distinct()
    )
    block_offsets = (
        get_latest_shots_for_matches(oversized_matches, shot_rows, *score_columns)
        .filter(isnotnull("team_id"))
        .groupBy("match_id", "block", "team_id")
        .agg(F.sum("goals").alias("goals"))
        .withColumn("lead", _prior_goal_difference(["match_id"], "block"))
        .filter("lead != 0")
        .groupBy("match_id", "block")
        .agg(map_from_entries(collect_list(struct("team_id", "lead"))).alias("leads"))
    )
    goal_difference = zeroifnull(
        try_element_at("leads", "team_id")
    ) + _prior_goal_difference(["match_id", "block"], "row_pos")
    state = (
        when(col("lead") > 0, "leading")
        .when(col("lead") == 0, "level")
        .otherwise("trailing")
    )
    return (
        shots.join(block_offsets, ["match_id", "block"], "left")
        .withColumn("lead", goal_difference)
        .groupBy(*SEASON, "team_id", state.alias("state"))
        .agg(
            count("*").alias("shots"),
            F.sum("goals").alias("goals"),
            F.sum("xg").alias("xg"),
            avg("distance").alias("mean_distance"),
        )
    )


def compute_xg_percentiles(shot_rows: DataFrame) -> DataFrame:
    """Compute each shot's exact expected goals percentile within its competition."""
    shots = get_latest_shots(
        shot_rows, "row_pos", "competition", read_number("xg").alias("xg")
    ).filter(isnotnull("xg"))
    return with_cume_dist(shots, ["competition"], col("xg"), "percentile")


def estimate_distinct_shooters(shot_rows: DataFrame) -> DataFrame:
    """Count shots and estimate distinct shooters per season, per competition and overall.

    The shots are scanned once; coarser grains are rolled up by merging the per-season HyperLogLog sketches.
    """
    season_sketches = (
        get_latest_shots(shot_rows, *SEASON, player_id())
        .filter(isnotnull("player_id"))
        .groupBy(*SEASON)
        .agg(
            count("*").alias("shots"),
            hll_sketch_agg("player_id", _SKETCH_BITS).alias("sketch"),
        )
    )
    rollup_aggs = [
        zeroifnull(F.sum("shots")).alias("shots"),
        hll_union_agg("sketch", True).alias("sketch"),
    ]
    competition_sketches = season_sketches.groupBy("competition").agg(*rollup_aggs)
    return (
        season_sketches.withColumn("grain", lit("season"))
        .unionByName(
            competition_sketches.withColumn("grain", lit("competition")),
            allowMissingColumns=True,
        )
        .unionByName(
            competition_sketches.agg(*rollup_aggs).withColumn("grain", lit("all")),
            allowMissingColumns=True,
        )
        .select(
            "grain", *SEASON, "shots", hll_sketch_estimate("sketch").alias("shooters")
        )
    )


def estimate_distance_quantiles(shot_rows: DataFrame) -> DataFrame:
    """Estimate the quartiles and 95th percentile of shot distance per competition and outcome."""
    shots = get_latest_shots(
        shot_rows, "competition", "outcome", read_number("distance").alias("distance")
    )
    return estimate_quantiles(
        shots, ["competition", "outcome"], "distance", [25, 50, 75, 95], "shots"
    )


def rank_playmakers(
    shot_rows: DataFrame,
    passes: int = 10,
    damping: float = 0.85,
    task_edges: int = MAX_TASK_EDGES,
) -> DataFrame:
    """Compute PageRank per season, with edges from shooter to assister and from assister to secondary assister."""
    assist_chains = get_latest_shots(
        shot_rows,
        *SEASON,
        player_id(),
        player_id("assist_player1"),
        player_id("assist_player2"),
    )
    edge_structs = [
        struct(col(source).alias("source"), col(target).alias("target"))
        for source, target in (
            ("player_id", "assist_player1_id"),
            ("assist_player1_id", "assist_player2_id"),
        )
    ]
    edges = assist_chains.select(*SEASON, inline(array(*edge_structs))).filter(
        "source != target"
    )
    ranked = page_rank(edges, SEASON, passes, damping, task_edges)
    return ranked.withColumnsRenamed({"node": "player_id", "incoming": "assists"})


def _prior_goal_difference(partition_keys: list[str], order_column: str) -> Column:
    """Return the team's `goals` minus those of all other teams, over the preceding rows within `partition_keys`."""

    def sum_prior_goals(*keys: str) -> Column:
        prior_window = (
            Window.partitionBy(*keys)
            .orderBy(order_column)
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        return zeroifnull(F.sum("goals").over(prior_window))

    return 2 * sum_prior_goals(*partition_keys, "team_id") - sum_prior_goals(
        *partition_keys
    )
