"""Audits of the scraped football data: source corrections, load history and reconciliation checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from glovework.functions.numbers import read_integer
from glovework.operators.counting import count_rows
from glovework.operators.joins import diff_by_key
from glovework.operators.ordered import with_running_total
from glovework.operators.reshape import explode_zipped
from glovework.operators.validation import find_rule_violations, raise_on_errors
from glovework.operators.versions import (
    first_known,
    first_version,
    last_known,
    find_revised_keys,
    filter_to_versions,
)
from glovework.plans.football import details
from glovework.plans.football.details import FETCH_KEYS
from glovework.plans.football.fixtures import EXTRACT_KEYS, EXTRACT_ORDER
from glovework.plans.football.results import appearances, match_results
from glovework.plans.football.shooting import is_goal
from glovework.plans.football.tables import FIXTURES, GK_STATS, SCORES, SHOTS
from glovework.runtime import materialize, stage
from glovework.sinks.warehouse import Warehouse

CORRECTABLE_FIELDS = ("score", "xg", "xg_1", "notes")
OPTIONAL_FIELDS = ("wk", "date_text", "time_text", "xg", "notes")


def summarize_corrections(extracts: DataFrame) -> DataFrame:
    """Return each match's first and last non-null values for the fields the source site may later correct."""
    first_last_aggs = [
        agg_func(field, EXTRACT_ORDER).alias(f"{prefix}_{field}")
        for field in CORRECTABLE_FIELDS
        for prefix, agg_func in (("first", first_known), ("last", last_known))
    ]
    first_values, last_values = (
        array(*[f"{prefix}_{field}" for field in CORRECTABLE_FIELDS])
        for prefix in ("first", "last")
    )
    matches = extracts.groupBy("match_id").agg(
        count("*").alias("listings"), *first_last_aggs
    )
    return matches.withColumn("corrected", ~first_values.eqNullSafe(last_values))


def summarize_load_history(extracts: DataFrame) -> DataFrame:
    """Return the input, inserted and cumulative row counts per extract, plus non-null counts for its new rows."""
    first_seen = first_version(extracts, ["match_id"], EXTRACT_KEYS).withColumn(
        "is_new", lit(True)
    )
    non_null_flags = {
        f"{field.removesuffix('_text')}_filled": isnotnull(field)
        for field in OPTIONAL_FIELDS
    }
    counts = (
        extracts.withColumns(non_null_flags)
        .join(first_seen, ["match_id", *EXTRACT_KEYS], "left")
        .groupBy(*EXTRACT_KEYS)
        .agg(
            count("*").alias("batch_rows"),
            count_if("is_new").alias("inserted_rows"),
            *[
                count_if(col("is_new") & col(name)).alias(name)
                for name in non_null_flags
            ],
        )
    )
    totals = with_running_total(counts, [], EXTRACT_KEYS, "inserted_rows", "total_rows")
    return totals.select(
        *EXTRACT_KEYS, "batch_rows", "inserted_rows", "total_rows", *non_null_flags
    )


def count_stored_rows_per_match(warehouse: Warehouse) -> DataFrame:
    """Count the rows in each table for every stored fixture, to detect missing or duplicated matches."""
    table_specs = {
        "fixture_count": FIXTURES,
        "score_count": SCORES,
        "keeper_count": GK_STATS,
        "shot_count": SHOTS,
    }
    tables = {name: warehouse.read(spec.name) for name, spec in table_specs.items()}
    return count_rows(tables, by=["match_id"]).filter("fixture_count > 0")


def find_refetch_changes(shot_rows: DataFrame) -> DataFrame:
    """Diff the earliest and latest fetch of each match's shot table by row position."""
    refetched_matches = stage(find_revised_keys(shot_rows, ["match_id"], "fetched_at"))
    cells = shot_rows.select(
        *FETCH_KEYS, "row_pos", col("player.text").alias("player"), "xg", "outcome"
    )
    earliest_df, latest_df = (
        filter_to_versions(
            cells,
            refetched_matches.select("match_id", col(version_col).alias("fetched_at")),
        ).drop("fetched_at")
        for version_col in ("earliest", "latest")
    )
    return diff_by_key(earliest_df, latest_df, ["match_id", "row_pos"])


def find_cast_failures(
    keeper_rows: DataFrame, shot_rows: DataFrame, *, strict: bool = False
) -> DataFrame:
    """Return the keeper and shot cells that fail numeric parsing. If `strict` is set, raise on any failure."""
    row_keys = ["source", *FETCH_KEYS, "side", "row_pos"]
    keepers = keeper_rows.withColumn("source", lit("keeper_rows"))
    shots = shot_rows.withColumns({"source": lit("shot_rows"), "side": lit("both")})
    failures = (
        find_rule_violations(keepers, row_keys, details.keeper_number_rules())
        .unionByName(find_rule_violations(shots, row_keys, details.shot_number_rules()))
        .select(
            *row_keys,
            col("field").alias("column_name"),
            col("value").alias("raw_value"),
        )
    )
    if strict:
        raise_on_errors(failures, "The scraped match data")
    return failures


def reconcile_goals(
    extracts: DataFrame, keeper_rows: DataFrame, shot_rows: DataFrame
) -> DataFrame:
    """Reconcile each team's score with its scoring shots and the goals conceded by the opposing keepers.

    Own goals and awarded results get the status `differs`, and missing details get `incomplete`.
    """
    goals_scored = materialize(
        details.get_latest_shots(shot_rows, details.shooting_team_id(), is_goal())
        .groupBy("match_id", "team_id")
        .agg(count_if("is_goal").alias("scored"))
    )
    matches_with_shots = (
        goals_scored.select("match_id").distinct().withColumn("has_shots", lit(True))
    )
    scoring_side = when(col("side") == "home", "away").when(
        col("side") == "away", "home"
    )
    goals_conceded = (
        details.get_latest_fetch(
            keeper_rows,
            scoring_side.alias("venue"),
            read_integer("goals").alias("goals"),
        )
        .groupBy("match_id", "venue")
        .agg(F.sum("goals").alias("keeper_goals"))
    )
    status = (
        when(isnull("shot_goals") | isnull("keeper_goals"), "incomplete")
        .when(expr("shot_goals = score_goals AND keeper_goals = score_goals"), "equal")
        .otherwise("differs")
    )
    return (
        appearances(match_results(extracts))
        .join(matches_with_shots, "match_id", "left")
        .join(goals_scored, ["match_id", "team_id"], "left")
        .join(goals_conceded, ["match_id", "venue"], "left")
        .select(
            "match_id",
            "venue",
            "team_id",
            col("goals_for").alias("score_goals"),
            when(col("has_shots"), zeroifnull("scored")).alias("shot_goals"),
            "keeper_goals",
        )
        .withColumn("status", status)
    )


def unpivot_text_and_links(shot_rows: DataFrame) -> DataFrame:
    """Unpivot each shot row's linked cells into two rows: layer 0 holds the text and layer 1 holds the links."""
    layers = {
        name: array(col(name)["text"], col(name)["href"])
        for name in details.LINKED_CELLS
    }
    return explode_zipped(shot_rows, [*FETCH_KEYS, "row_pos"], layers, "layer")
