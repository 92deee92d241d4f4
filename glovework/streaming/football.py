"""Football streaming jobs: scores, standings, match pages, and shots joined to keepers.

Each micro-batch is staged before it is joined to a wide warehouse table. Spark then knows its size and can
broadcast a small batch to filter the table without shuffling it.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, concat, isnotnull, isnull, lit, when
from pyspark.sql.streaming import DataStreamWriter

from glovework.functions.football import defending_side, is_on_target
from glovework.functions.links import MATCH_PATH, link_id
from glovework.functions.numbers import read_number
from glovework.functions.text import is_non_empty
from glovework.operators.joins import anti_join, semi_join
from glovework.operators.reshape import unpivot_home_away
from glovework.operators.versions import (
    last_version,
    filter_newer_rows,
    filter_to_versions,
)
from glovework.plans.football import pages, results
from glovework.plans.football.details import FETCH_KEYS, is_shot, shooting_team_id
from glovework.plans.football.fixtures import (
    EXTRACT_ORDER,
    get_first_listing,
    get_latest_fixtures,
    load_scores,
)
from glovework.runtime import ensure_parallelism, stage
from glovework.sinks.table import TableSpec, load_in_order
from glovework.sinks.warehouse import Warehouse
from glovework.sources.html import table_body
from glovework.sources.page_store import FETCH_ORDER

# Columns that the jobs read from their landing directories. Spark does not push column pruning through foreachBatch.
LISTING_STREAM_COLUMNS = ("match_id", *EXTRACT_ORDER, *results.RESULT_COLUMNS)
SHOT_STREAM_COLUMNS = (*FETCH_KEYS, "row_pos", "player", "squad", "outcome", "psxg")
KEEPER_STREAM_COLUMNS = (*FETCH_KEYS, "side", "row_pos", "player")

MATCH_PAGES = TableSpec(
    "match_pages",
    """url string, match_id string, page_id bigint, fetched_at timestamp_ntz, keepers bigint, shots bigint,
    goals bigint""",
    key=("url",),
    version=FETCH_ORDER,
)
LATEST_LISTINGS = TableSpec(
    "latest_listings",
    "match_id string, inserted_timestamp timestamp_ntz, extract_id bigint, row_pos bigint, "
    + ", ".join(f"{name} string" for name in results.RESULT_COLUMNS),
    key=("match_id",),
    version=EXTRACT_ORDER,
)
STANDINGS = TableSpec(
    "standings",
    """competition string, season string, team_id string, played bigint, goals_for bigint, goals_against bigint,
    points bigint""",
    key=(*results.SEASON, "team_id"),
    bucket_by="competition",
)
STARTING_KEEPERS = TableSpec(
    "starting_keepers",
    "match_id string, fetched_at timestamp_ntz, side string, goalkeeper string",
    key=(*FETCH_KEYS, "side"),
)
PENDING_SHOTS = TableSpec(
    "shots_waiting",
    "match_id string, fetched_at timestamp_ntz, row_pos bigint, team_id string, outcome string, psxg double",
)
SHOTS_FACED = TableSpec(
    "shots_faced",
    f"{PENDING_SHOTS.columns}, goalkeeper string",
    key=(*FETCH_KEYS, "row_pos"),
)


def new_matches(extracts: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Load scores for new matches. Extracts must arrive complete and in order; the target table is the only state."""
    return extracts.writeStream.foreachBatch(
        lambda batch, _: load_scores(batch, warehouse)
    )


def standings(extracts: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Incrementally update season standings. Listings and their corrections may arrive out of order."""
    return extracts.select(*LISTING_STREAM_COLUMNS).writeStream.foreachBatch(
        lambda batch, _: update_standings(batch, warehouse)
    )


def match_pages(
    fetches: DataFrame, warehouse: Warehouse, site: pages.Site = pages.DEFAULT_SITE
) -> DataStreamWriter:
    """Upsert one summary per match page, based on its latest fetch."""
    return fetches.writeStream.foreachBatch(
        lambda batch, _: update_match_pages(batch, warehouse, site)
    )


def get_home_teams(extracts: DataFrame) -> DataFrame:
    """Return each match's `home_id`, staged once for reuse by all micro-batches of `shots_with_keepers`."""
    return stage(get_first_listing(extracts, "home_id").select("match_id", "home_id"))


def shots_with_keepers(
    shot_rows: DataFrame,
    keeper_rows: DataFrame,
    warehouse: Warehouse,
    *,
    hosts: DataFrame,
) -> DataStreamWriter:
    """Join each shot on target to the starting keeper from the same fetch, regardless of which arrives first.

    The matching row may arrive months later, so a stream-stream join could never evict a shot from state, nor
    split a skewed match key. Instead, a shot stays in a pending table only until its keeper is known.
    """
    on_target = shot_rows.filter(is_shot() & is_on_target(col("outcome")))
    shots = on_target.select(
        *SHOTS_FACED.key,
        shooting_team_id(),
        "outcome",
        read_number("psxg").alias("psxg"),
    )
    starting_keepers = keeper_rows.filter("row_pos = 0").select(
        *STARTING_KEEPERS.key, col("player.text").alias("goalkeeper")
    )
    combined_stream = shots.unionByName(starting_keepers, allowMissingColumns=True)
    return combined_stream.writeStream.foreachBatch(
        lambda batch, _: _join_shots_to_keepers(batch, hosts, warehouse)
    )


def update_standings(extracts: DataFrame, warehouse: Warehouse) -> None:
    """Recompute standings for teams affected by a micro-batch, including those a correction removes from a match."""
    listings_table = warehouse.table(LATEST_LISTINGS)
    standings_table = warehouse.table(STANDINGS)
    incoming = stage(get_latest_fixtures(extracts, *results.RESULT_COLUMNS))
    versions = listings_table.read_versions()
    affected_listings = stage(
        semi_join(versions, incoming, ["match_id"]).unionByName(incoming)
    )
    affected_teams = unpivot_home_away(
        affected_listings, results.SEASON, {"team_id": ("home_id", "away_id")}
    ).select(*STANDINGS.key)

    # Shuffle only the affected seasons' matches. Deduplicating to the latest version handles those that have moved.
    season_match_ids = semi_join(versions, affected_listings, results.SEASON).select(
        "match_id"
    )
    candidates = semi_join(versions, stage(season_match_ids), ["match_id"]).unionByName(
        incoming
    )
    latest_fixtures = get_latest_fixtures(candidates, *results.RESULT_COLUMNS)
    affected_appearances = semi_join(
        results.appearances(results.read_results(latest_fixtures)),
        affected_teams,
        STANDINGS.key,
    )
    updated_standings = results.season_records(affected_appearances).select(
        STANDINGS.schema().names
    )
    # Commit the listings last, so that a retry of this micro-batch still sees the results it has to retract.
    loads = {
        STANDINGS.name: partial(
            standings_table.prepare_replace_where, affected_teams, updated_standings
        ),
        LATEST_LISTINGS.name: partial(listings_table.prepare_append, incoming),
    }
    load_in_order(warehouse.spark, loads)


def update_match_pages(
    fetches: DataFrame, warehouse: Warehouse, site: pages.Site = pages.DEFAULT_SITE
) -> None:
    """Parse the fetches that are newer than the stored version of their URL and upsert their summaries.

    Versions are selected without the HTML column, so superseded pages are neither shuffled nor parsed.
    """
    target = warehouse.table(MATCH_PAGES)
    valid_fetches = fetches.withColumn("match_id", link_id("url", MATCH_PATH)).dropna(
        subset=["html", "match_id"]
    )
    incoming = stage(last_version(valid_fetches, ["url"], FETCH_ORDER))
    newer_versions = filter_newer_rows(
        incoming,
        semi_join(target.read_versions(), incoming, ["url"]),
        ["url"],
        FETCH_ORDER,
    )
    parsed = pages.parse_match_pages(
        filter_to_versions(
            ensure_parallelism(valid_fetches, "page_id"), newer_versions
        ),
        site,
    )
    target.upsert(
        parsed.select("url", "match_id", *FETCH_ORDER, *_page_count_columns())
    )


def _page_count_columns() -> list[Column]:
    """Return the `keepers`, `shots` and `goals` counts for a parsed match page; null if the HTML table is missing."""
    player_index, outcome_index = (
        pages.SHOT_CELLS.index(name) for name in ("player", "outcome")
    )
    shots = F.filter(
        table_body("shot_table"),
        lambda cells: is_non_empty(cells[player_index]["text"]),
    )
    rows_by_metric = {
        "keepers": when(
            pages.has_keeper_tables(), concat("home_table.body", "away_table.body")
        ),
        "shots": shots,
        "goals": F.filter(shots, lambda cells: cells[outcome_index]["text"] == "Goal"),
    }
    return [
        array_size(rows).cast("bigint").alias(name)
        for name, rows in rows_by_metric.items()
    ]


def _join_shots_to_keepers(
    batch: DataFrame, hosts: DataFrame, warehouse: Warehouse
) -> None:
    """Insert a micro-batch's keepers (rows with a non-null `side`), then join incoming and pending shots to keepers.

    A pending shot is retried only once its fixture and a keeper from the same fetch are available.
    """
    keepers_table, pending_table, shots_faced_table = map(
        warehouse.table, (STARTING_KEEPERS, PENDING_SHOTS, SHOTS_FACED)
    )
    shot_columns = PENDING_SHOTS.schema().names
    keepers_table.insert_missing(
        batch.filter(isnotnull("side"))
        .select(STARTING_KEEPERS.schema().names)
        .distinct()
    )
    incoming_shots = batch.filter(isnull("side")).select(shot_columns)
    retryable_shots = semi_join(
        semi_join(pending_table.read(), keepers_table.read(), FETCH_KEYS),
        hosts,
        ["match_id"],
    )
    # Deduplicate, because a replayed micro-batch can contain shots that are already pending.
    shots = stage(retryable_shots.unionByName(incoming_shots).distinct())

    def filter_to_affected_matches(df: DataFrame) -> DataFrame:
        return semi_join(df, shots, ["match_id"])

    side = when(isnotnull("home_id"), defending_side(col("team_id"), col("home_id")))
    joined = stage(
        shots.join(filter_to_affected_matches(hosts), "match_id", "left")
        .withColumn("side", side)
        .join(
            filter_to_affected_matches(keepers_table.read()).withColumn(
                "is_paired", lit(True)
            ),
            list(STARTING_KEEPERS.key),
            "left",
        )
    )
    paired_shots = joined.filter("is_paired").select(*shot_columns, "goalkeeper")
    new_paired_shots = anti_join(
        paired_shots,
        filter_to_affected_matches(shots_faced_table.read()),
        SHOTS_FACED.key,
    )
    new_pending_shots = anti_join(
        joined.filter("is_paired IS NULL").select(shot_columns),
        pending_table.read(),
        shot_columns,
    )
    loads = {
        SHOTS_FACED.name: partial(shots_faced_table.prepare_append, new_paired_shots),
        PENDING_SHOTS.name: partial(
            pending_table.prepare_replace_where,
            paired_shots.select(shot_columns),
            new_pending_shots,
        ),
    }
    load_in_order(warehouse.spark, loads)
