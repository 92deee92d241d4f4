"""Streaming job that maintains the goalie history from uploaded snapshots."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from glovework.operators.versions import last_version, filter_to_versions
from glovework.plans.hockey import lines
from glovework.plans.hockey.lines import HISTORY_COLUMNS, LEAGUE_DAY_KEY
from glovework.runtime import run_concurrently, stage
from glovework.sinks.table import Table, TableSpec, load_in_order
from glovework.sinks.warehouse import Warehouse

GOALIE_HISTORY = TableSpec(
    "goalie_history",
    f"league_id bigint, {HISTORY_COLUMNS}",
    partition_by="created_date",
)
# Tracked separately from the history, because an upload with no goalie rows still supersedes older ones.
UPLOADS = TableSpec(
    "goalie_uploads",
    "league_id bigint, created_date date, uploaded_at timestamp_ntz",
    key=(*LEAGUE_DAY_KEY, "uploaded_at"),
)


def goalie_snapshots(goalie_rows: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain the latest snapshot per league and date. Uploads must arrive complete, but may be out of order."""
    return goalie_rows.writeStream.foreachBatch(
        lambda batch, _: update_history(batch, warehouse)
    )


def update_history(goalie_rows: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite each (league, date) snapshot for which the micro-batch has the latest upload; others are unchanged."""
    history = warehouse.table(GOALIE_HISTORY)
    ledger = warehouse.table(UPLOADS)
    uploads = lines.parse_upload_dates(goalie_rows)
    tasks = {
        "history": partial(
            _overwrite_league_days, goalie_rows, uploads.rows, history, ledger
        ),
        "quarantine": partial(
            warehouse.quarantine, GOALIE_HISTORY.name, uploads.faults
        ),
    }
    run_concurrently(warehouse.spark, tasks)


def _overwrite_league_days(
    goalie_rows: DataFrame, uploads: DataFrame, history: Table, ledger: Table
) -> None:
    existing = last_version(
        ledger.read(), LEAGUE_DAY_KEY, ["uploaded_at"]
    ).withColumnRenamed("uploaded_at", "known_at")
    incoming = lines.get_latest_daily_uploads(uploads).join(
        existing, list(LEAGUE_DAY_KEY), "left"
    )
    accepted = stage(incoming.filter("known_at IS NULL OR uploaded_at >= known_at"))
    rows = lines.cast_goalie_lines(
        lines.get_upload_rows(goalie_rows, accepted), LEAGUE_DAY_KEY
    )
    # Files with the same upload timestamp form one snapshot, even if they arrive in different micro-batches.
    keys_to_merge = accepted.filter("uploaded_at = known_at").select(*LEAGUE_DAY_KEY)
    if not keys_to_merge.isEmpty():
        rows = rows.unionByName(filter_to_versions(history.read(), keys_to_merge))
    new_uploads = accepted.filter("uploaded_at IS DISTINCT FROM known_at").select(
        *UPLOADS.key
    )
    # Commit the upload ledger last, so that a retry of this micro-batch overwrites the same snapshots again.
    loads = {
        GOALIE_HISTORY.name: partial(
            history.prepare_replace_where,
            accepted.select(*LEAGUE_DAY_KEY),
            rows.distinct(),
        ),
        UPLOADS.name: partial(ledger.prepare_append, new_uploads),
    }
    load_in_order(history.spark, loads)
