"""Ice hockey queries over a directory of input tables.

Queries that write accept a `warehouse` and default to a new, empty scratch warehouse.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from glovework.plans.hockey import export, reports, snapshots
from glovework.runtime import make_scratch_path, ensure_parallelism
from glovework.sinks.warehouse import Warehouse
from glovework.sources.tables import read_table

REPORT_DATE = date(2024, 11, 10)


def hockey_daily_run(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Save all fetched pages as snapshots, then rebuild and return the goalie history."""
    warehouse = warehouse or Warehouse.scratch(spark)
    snapshots.run_daily(
        _read_pages(spark, data_dir),
        read_table(spark, data_dir, "drive_files"),
        warehouse,
    )
    return warehouse.read(snapshots.GOALIE_STATS.name)


def goalie_snapshot_save(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Save all fetched pages and return the cells of each day's latest stored snapshot."""
    warehouse = warehouse or Warehouse.scratch(spark)
    snapshots.save_snapshots(_read_pages(spark, data_dir), warehouse)
    return snapshots.explode_snapshot_cells(snapshots.read_latest_versions(warehouse))


def goalie_snapshot_export(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Export each day's snapshot as a dated Parquet file and profile the exported columns."""
    warehouse = warehouse or Warehouse.scratch(spark)
    snapshots.save_snapshots(_read_pages(spark, data_dir), warehouse)
    return export.profile_columns(
        export.export_snapshots(
            warehouse, folder or make_scratch_path(spark, "snapshots")
        )
    )


def goalie_history_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild and return the goalie history from the snapshot files on the leagues' drives."""
    warehouse = warehouse or Warehouse.scratch(spark)
    snapshots.rebuild_history(read_table(spark, data_dir, "drive_files"), warehouse)
    return warehouse.read(snapshots.GOALIE_STATS.name)


def snapshot_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the column names and types found in the snapshot files, with their date ranges."""
    return snapshots.detect_schema_drift(read_table(spark, data_dir, "drive_files"))


def goalie_snapshots_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each league's snapshot rows before and after deduplication."""
    return reports.summarize_duplicates(_rows(spark, data_dir))


def goalie_stats_on_date(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE, min_games: int = 3
) -> DataFrame:
    """Return each league's goalie totals as of the given date."""
    return reports.get_totals_as_of(_rows(spark, data_dir), as_of, min_games)


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which a league has no snapshot."""
    return reports.find_snapshot_gaps(_rows(spark, data_dir))


def goalie_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each goalie's stat deltas between consecutive snapshots."""
    return reports.compute_daily_changes(_rows(spark, data_dir))


def goalie_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each league's goalies by save rate."""
    return reports.build_leaderboard(_rows(spark, data_dir))


def goalie_stat_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the daily snapshots into validity periods of unchanged totals."""
    return reports.build_validity_periods(_rows(spark, data_dir))


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "hockey_pages"), "page_id")


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "goalie_rows")
