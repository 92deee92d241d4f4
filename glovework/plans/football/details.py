"""Transform scraped keeper and shot rows and load them into the gk_stats and shots tables.

A match page may be fetched more than once. Loads keep a match's earliest fetch, because a stored match is never
reloaded; reports use the latest.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, min_by, when, zeroifnull

from glovework.functions.football import (
    defending_side,
    is_penalty,
    read_minute,
    strip_added_time,
    without_annotation,
)
from glovework.functions.links import PLAYER_PATH, TEAM_PATH, has_link_id, link_id
from glovework.functions.numbers import (
    is_number,
    read_integer,
    read_number,
    parse_numeric,
)
from glovework.functions.text import blank_to_null, is_non_empty
from glovework.operators.joins import missing_from_any
from glovework.operators.ordered import top_n_per_group
from glovework.operators.reshape import select_without_inlining
from glovework.operators.validation import (
    ValidationResult,
    ValidationRule,
    find_validation_errors,
    numeric_rule,
)
from glovework.operators.versions import (
    first_row,
    first_version,
    last_version,
    find_revised_keys,
)
from glovework.plans.football.fixtures import (
    EXTRACT_ORDER,
    get_first_listing,
    get_latest_fixtures,
)
from glovework.plans.football.tables import GK_STATS, SHOTS
from glovework.runtime import run_concurrently, stage
from glovework.sinks.warehouse import Warehouse
from glovework.sources.tables import KEEPER_STAT_TYPES

FETCH_KEYS = ("match_id", "fetched_at")
# Scraped columns that hold a player or team name together with its link.
LINKED_CELLS = ("player", "squad", "assist_player1", "assist_player2")
# Maximum match pages to request per competition in one run, because the source site is rate-limited.
REQUEST_LIMIT = 6


def is_shot() -> Column:
    """Return true for shot table rows that have a player name; the rest are spacer rows."""
    return is_non_empty("player.text")


def shooting_team_id() -> Column:
    """Extract `team_id` from a shot row's squad link."""
    return link_id("squad.href", TEAM_PATH).alias("team_id")


def player_id(player_col: str = "player") -> Column:
    """Extract the player id from the link in `player_col`."""
    return link_id(f"{player_col}.href", PLAYER_PATH).alias(f"{player_col}_id")


def get_latest_fetch(
    df: DataFrame, *columns: str | Column, where: Column | None = None
) -> DataFrame:
    """Select `match_id` and `columns` from the rows of each match's latest fetch that satisfy `where`.

    Only refetched matches have rows to drop. Their keys are staged so that Spark has size statistics: if they are
    small enough to broadcast, the rows are not shuffled; otherwise only the selected columns are.
    """
    refetched_matches = stage(
        find_revised_keys(df, ["match_id"], "fetched_at").selectExpr(
            "match_id AS refetched_id", "latest"
        )
    )
    selected_df = select_without_inlining(
        df if where is None else df.filter(where), FETCH_KEYS, *columns
    )
    # With a plain `=`, downstream steps would reuse this join's partitioning, preventing skew join optimization.
    is_superseded = expr("match_id <=> refetched_id AND fetched_at < latest")
    return selected_df.join(refetched_matches, is_superseded, "left_anti").drop(
        "fetched_at"
    )


def get_latest_shots(shot_rows: DataFrame, *columns: str | Column) -> DataFrame:
    """Select `match_id` and `columns` from the shots in each match's latest fetch."""
    return get_latest_fetch(shot_rows, *columns, where=is_shot())


def get_latest_shots_for_matches(
    matches: DataFrame, shot_rows: DataFrame, *columns: str | Column
) -> DataFrame:
    """Like `get_latest_shots`, but restricted to `matches` and including its columns.

    Matches are joined to their latest fetch first, because Spark handles skew in one join but not in consecutive ones.
    """
    fetches = stage(
        last_version(shot_rows, ["match_id"], ["fetched_at"]).join(matches, "match_id")
    )
    return (
        select_without_inlining(shot_rows.filter(is_shot()), FETCH_KEYS, *columns)
        .join(fetches, list(FETCH_KEYS))
        .drop("fetched_at")
    )


def keeper_number_rules() -> list[ValidationRule]:
    """Return the validation rules for numeric keeper columns."""
    return [numeric_rule(name) for name in KEEPER_STAT_TYPES]


def shot_number_rules() -> list[ValidationRule]:
    """Return the validation rules for numeric shot columns."""
    is_invalid_minute = is_non_empty("minute_text") & ~is_number(
        strip_added_time("minute_text")
    )
    return [
        ValidationRule("unreadable number", is_invalid_minute, "minute_text"),
        numeric_rule("xg"),
        numeric_rule("psxg"),
        numeric_rule("distance"),
    ]


def build_keeper_stats(keeper_rows: DataFrame) -> DataFrame:
    """Build gk_stats rows from keeper rows that include their match's `home_id` and `away_id`."""
    return _with_keeper_team(_clean_keepers(keeper_rows, "home_id", "away_id"))


def build_shots(shots_df: DataFrame) -> DataFrame:
    """Build shots table rows from shots that include their match's `home_id`, `home_keeper` and `away_keeper`.

    Every shot is attributed to the starting keeper, even after a substitution.
    """
    return _with_defending_keeper(
        _clean_shots(shots_df, "home_id", "home_keeper", "away_keeper")
    )


def keeper_stats(extracts: DataFrame, keeper_rows: DataFrame) -> DataFrame:
    """Return typed keeper rows from the earliest fetch of each match that has a fixture."""
    fixtures = get_first_listing(extracts, "home_id", "away_id").drop(*EXTRACT_ORDER)
    fetches = first_version(keeper_rows, ["match_id"], ["fetched_at"]).join(
        fixtures, "match_id"
    )
    return _with_keeper_team(
        _join_fetches(_clean_keepers(keeper_rows, "fetched_at"), fetches)
    )


def get_starting_keepers(keeper_rows: DataFrame) -> DataFrame:
    """Return the first-listed `home_keeper` and `away_keeper` from each match's earliest fetch."""
    starter_aggs = [
        min_by("player.text", when(col("side") == side, col("row_pos"))).alias(
            f"{side}_keeper"
        )
        for side in ("home", "away")
    ]
    return first_row(
        keeper_rows.groupBy(*FETCH_KEYS).agg(*starter_aggs),
        ["match_id"],
        ["fetched_at"],
    ).drop("fetched_at")


def shots(
    extracts: DataFrame, keeper_rows: DataFrame, shot_rows: DataFrame
) -> DataFrame:
    """Return cleaned shots for each match that has a fixture, using its earliest fetch that contains shots.

    All match-level attributes are joined first, so the shot rows go through only one join. The rows are cleaned
    before that join to avoid shuffling their links.
    """
    shots_df = shot_rows.filter(is_shot())
    fetches = (
        first_version(shots_df, ["match_id"], ["fetched_at"])
        .join(get_first_listing(extracts, "home_id").drop(*EXTRACT_ORDER), "match_id")
        .join(get_starting_keepers(keeper_rows), "match_id", "left")
    )
    return _with_defending_keeper(
        _join_fetches(_clean_shots(shots_df, "fetched_at"), fetches)
    )


def find_matches_missing_details(
    matches: DataFrame, keepers_df: DataFrame, shots_df: DataFrame
) -> DataFrame:
    """Return the matches missing from either detail table, with `lacks_keepers` and `lacks_shots` flags."""
    return missing_from_any(
        matches, {"lacks_keepers": keepers_df, "lacks_shots": shots_df}, "match_id"
    )


def get_next_queued_matches(matches: DataFrame, limit: int) -> DataFrame:
    """Return the first `limit` matches per competition in extract order, numbered in `queue_pos`."""
    return top_n_per_group(matches, ["competition"], EXTRACT_ORDER, limit, "queue_pos")


def build_fetch_queue(
    extracts: DataFrame,
    keeper_rows: DataFrame,
    shot_rows: DataFrame,
    limit: int = REQUEST_LIMIT,
) -> DataFrame:
    """Return the match pages to fetch next: those whose keeper rows or shots have not been scraped yet."""
    matches = get_latest_fixtures(extracts, "competition", "url", "home_id", "away_id")
    queue = get_next_queued_matches(
        find_matches_missing_details(matches, keeper_rows, shot_rows.filter(is_shot())),
        limit,
    )
    return queue.select(
        "competition",
        "queue_pos",
        "match_id",
        "url",
        "home_id",
        "away_id",
        "lacks_keepers",
        "lacks_shots",
    )


def load_keeper_stats(
    extracts: DataFrame, keeper_rows: DataFrame, warehouse: Warehouse
) -> int:
    """Insert the matches that gk_stats lacks, report unreadable numbers, and return the rows added."""
    errors = find_validation_errors(
        keeper_rows, [*FETCH_KEYS, "side", "row_pos"], keeper_number_rules()
    )
    transform = partial(keeper_stats, keeper_rows=keeper_rows)
    return warehouse.insert_missing(
        GK_STATS, ValidationResult(extracts, errors), transform
    )


def load_shots(
    extracts: DataFrame,
    keeper_rows: DataFrame,
    shot_rows: DataFrame,
    warehouse: Warehouse,
) -> int:
    """Insert new matches into the shots table, report invalid numbers and links, and return the inserted row count."""
    rules = [
        *shot_number_rules(),
        ValidationRule(
            "missing team link", ~has_link_id("squad.href", TEAM_PATH), "squad.text"
        ),
    ]
    errors = find_validation_errors(
        shot_rows.filter(is_shot()), [*FETCH_KEYS, "row_pos"], rules
    )
    transform = partial(shots, keeper_rows=keeper_rows, shot_rows=shot_rows)
    return warehouse.insert_missing(
        SHOTS, ValidationResult(extracts, errors), transform
    )


def load_details(
    extracts: DataFrame,
    keeper_rows: DataFrame,
    shot_rows: DataFrame,
    warehouse: Warehouse,
) -> None:
    """Load both detail tables concurrently, inserting only the matches missing from each."""
    load_tasks = {
        GK_STATS.name: partial(load_keeper_stats, extracts, keeper_rows, warehouse),
        SHOTS.name: partial(load_shots, extracts, keeper_rows, shot_rows, warehouse),
    }
    run_concurrently(warehouse.spark, load_tasks)


def backfill_details(
    extracts: DataFrame,
    keeper_rows: DataFrame,
    shot_rows: DataFrame,
    warehouse: Warehouse,
) -> DataFrame:
    """Backfill all matches missing from either detail table, ignoring the request limit.

    Returns one row per previously pending match, with its inserted row counts and a `still_pending` flag.
    """
    keeper_table = warehouse.table(GK_STATS)
    shot_table = warehouse.table(SHOTS)
    # Stage the pending matches first: evaluated lazily, they would change as soon as either table is appended to.
    pending_matches = stage(
        find_matches_missing_details(
            extracts.select("match_id").distinct(),
            keeper_table.read(),
            shot_table.read(),
        )
    )
    load_details(
        extracts.join(pending_matches, "match_id", "left_semi"),
        keeper_rows,
        shot_rows,
        warehouse,
    )

    keeper_counts = (
        keeper_table.read().groupBy("match_id").agg(count("*").alias("keepers"))
    )
    shot_counts = shot_table.read().groupBy("match_id").agg(count("*").alias("shots"))
    return (
        pending_matches.join(keeper_counts, "match_id", "left")
        .join(shot_counts, "match_id", "left")
        .select(
            "match_id",
            zeroifnull(when(col("lacks_keepers"), col("keepers"))).alias(
                "keepers_added"
            ),
            zeroifnull(when(col("lacks_shots"), col("shots"))).alias("shots_added"),
            (isnull("keepers") | isnull("shots")).alias("still_pending"),
        )
    )


def _join_fetches(df: DataFrame, fetches: DataFrame) -> DataFrame:
    """Inner join `df` to `fetches`, which has one row per match.

    `fetches` grows with the number of matches, so this uses a shuffle hash join instead of a broadcast join.
    Unlike a sort-merge join, it has no sort that could spill. Rows older than the earliest fetch cannot match
    and are filtered out first, so loading recent matches does not shuffle historical data.
    """
    fetches = stage(fetches)
    recent_df = df.filter(
        col("fetched_at") >= fetches.agg(F.min("fetched_at")).scalar()
    )
    return recent_df.join(fetches.hint("shuffle_hash"), list(FETCH_KEYS))


def _clean_keepers(keeper_rows: DataFrame, *keep_cols: str) -> DataFrame:
    numeric_cols = [
        parse_numeric(name, data_type).alias(name.removesuffix("_text"))
        for name, data_type in KEEPER_STAT_TYPES.items()
    ]
    player = col("player.text").alias("player")
    return keeper_rows.select(
        *keep_cols,
        "match_id",
        "competition",
        "season",
        "side",
        "row_pos",
        player,
        "age",
        *numeric_cols,
    )


def _with_keeper_team(cleaned_df: DataFrame) -> DataFrame:
    team_id = when(col("side") == "home", col("home_id")).otherwise(col("away_id"))
    return cleaned_df.withColumn("team_id", team_id).select(GK_STATS.schema().names)


def _clean_shots(shots_df: DataFrame, *keep_cols: str) -> DataFrame:
    # Put columns whose values repeat across shots first to improve shuffle compression.
    return shots_df.select(
        *keep_cols,
        "match_id",
        "competition",
        "season",
        shooting_team_id(),
        col("squad.text").alias("squad"),
        when(is_penalty("player.text"), "Penalty")
        .otherwise(col("notes"))
        .alias("notes"),
        "bodypart",
        "outcome",
        "assist1",
        "assist2",
        without_annotation("player.text").alias("player"),
        blank_to_null("assist_player1.text").alias("assist_player1"),
        blank_to_null("assist_player2.text").alias("assist_player2"),
        read_number("xg").alias("xg"),
        read_number("psxg").alias("psxg"),
        read_integer("distance").alias("distance"),
        read_minute("minute_text").alias("minute"),
        "row_pos",
    )


def _with_defending_keeper(cleaned_df: DataFrame) -> DataFrame:
    is_away_defending = defending_side(col("team_id"), col("home_id")) == "away"
    keeper = when(is_away_defending, col("away_keeper")).otherwise(col("home_keeper"))
    return cleaned_df.withColumn("goalkeeper", keeper).select(SHOTS.schema().names)
