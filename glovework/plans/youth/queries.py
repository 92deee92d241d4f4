"""Youth goalkeeping queries over a folder of input tables.

Queries that write data accept an optional `warehouse` and default to a new, empty scratch warehouse.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from glovework.functions.dates import timestamp_ntz_literal
from glovework.plans.youth import (
    exports,
    identity,
    measurements,
    presence,
    skills,
    training,
)
from glovework.runtime import materialize, make_scratch_path
from glovework.sinks.warehouse import Warehouse
from glovework.sources.tables import read_table, read_tables

# Refresh once as of late October, then again over all uploads.
REFRESH_CUTOFFS = (datetime(2024, 10, 26), None)
FORECAST_START = date(2024, 7, 1)


def youth_exports_load(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoffs: Sequence[datetime | None] = REFRESH_CUTOFFS,
) -> DataFrame:
    """Refresh from the files uploaded before each cutoff (all files for `None`) and return file and row counts."""
    warehouse = warehouse or Warehouse.scratch(spark)
    files_df = _read_drive_files(spark, data_dir)
    reports = []
    for run_no, cutoff in enumerate(cutoffs, start=1):
        uploaded_df = (
            files_df.filter(col("uploaded_at") < timestamp_ntz_literal(cutoff))
            if cutoff
            else files_df
        )
        reports.append(
            exports.load_exports(uploaded_df, warehouse).select(
                lit(run_no).alias("run_no"), "*"
            )
        )
    return reduce(DataFrame.unionByName, reports)


def keeper_dimension_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Refresh the keeper dimension from the roster files and return it."""
    return _refresh_and_read(spark, data_dir, warehouse, exports.ROSTER).drop(
        "other_fields"
    )


def training_skills_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Refresh the training fact table from the skill exports and return it."""
    return _refresh_and_read(spark, data_dir, warehouse, exports.SKILLS)


def attendance_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Refresh the attendance table from the attendance lists and return it."""
    return _refresh_and_read(spark, data_dir, warehouse, exports.ATTENDANCE)


def training_skills_matched(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the matched situation-behaviour pairs and offensive training facts, export them as CSV and return them."""
    warehouse = warehouse or Warehouse.scratch(spark)
    exports.publish_matched_trainings(
        _read_drive_files(spark, data_dir),
        warehouse,
        make_scratch_path(spark, "archive"),
    )
    return warehouse.read(exports.MATCHED_TRAININGS)


def skill_export_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns of each skill export with the number of values in each."""
    return skills.profile_export_columns(
        exports.read_exports(_read_drive_files(spark, data_dir), exports.SKILLS).rows
    )


def body_measurements_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Refresh the keeper measurements table from the workbooks and return it."""
    warehouse = warehouse or Warehouse.scratch(spark)
    measurements.load_workbooks(_read_drive_files(spark, data_dir), warehouse)
    return warehouse.read(measurements.KEEPER_MEASUREMENTS.name)


def body_measurements_rebuild(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    only_if_missing: bool = False,
) -> DataFrame:
    """Recreate and return the long-format measurement table for players of every position."""
    warehouse = warehouse or Warehouse.scratch(spark)
    readings_df = measurements.unpivot_athlete_measurements(
        _read_measurement_rows(spark, data_dir)
    )
    warehouse.recreate(
        measurements.ALL_MEASUREMENTS, readings_df, only_if_missing=only_if_missing
    )
    return warehouse.read(measurements.ALL_MEASUREMENTS)


def training_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a date dimension that spans all training days."""
    return training.calendar(_read_skill_rows(spark, data_dir))


def skills_enforce_schema(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Load training entries with schema enforcement and report accepted counts and rejection reasons per academy."""
    return training.load_entries(
        _read_skill_rows(spark, data_dir),
        warehouse or Warehouse.scratch(spark),
        strict=strict,
    )


def skills_retype_start(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Store the exercises, migrate their start column from string to timestamp and return the table."""
    warehouse = warehouse or Warehouse.scratch(spark)
    training.store_exercises(_read_skill_rows(spark, data_dir), warehouse)
    training.migrate_start_to_timestamp(warehouse, training.EXERCISES, strict=strict)
    return warehouse.read(training.EXERCISES)


def skills_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the skill matrix to one row per non-empty cell."""
    exercise_columns = ["player", "training_start_datetime", "training_unit_short_text"]
    return training.unpivot_skill_entries(_read_skill_rows(spark, data_dir)).select(
        *training.ROW_KEY, "kategorie", *exercise_columns, "minuten"
    )


def attendees_not_on_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keepers in the attendance lists who are missing from their academy's roster."""
    return presence.find_keepers_not_on_roster(
        *read_tables(spark, data_dir, "attendance_rows", "roster_rows")
    )


def attendance_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attendance rates by academy, age level and month, with subtotals."""
    return presence.compute_attendance_rates(
        read_table(spark, data_dir, "attendance_rows")
    )


def absence_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive missed sessions."""
    return presence.find_absence_streaks(read_table(spark, data_dir, "attendance_rows"))


def training_load_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each keeper's daily training minutes with rolling 7-day and 28-day loads."""
    return training.compute_daily_training_load(_read_skill_rows(spark, data_dir))


def training_skill_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each skill's share of training minutes per academy and category."""
    return training.compute_skill_mix(_read_skill_rows(spark, data_dir))


def situation_behaviour_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate defensive situations and trained behaviours for each academy."""
    return training.pivot_situations_by_behaviour(_read_skill_rows(spark, data_dir))


def trained_while_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions with logged exercises where the keeper was marked absent, was unlisted or had no valid status."""
    return presence.find_unconfirmed_sessions(
        *read_tables(spark, data_dir, "skill_rows", "attendance_rows")
    )


def growth_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each athlete's growth rate between consecutive measurements."""
    return measurements.compute_growth_velocity(_read_measurement_rows(spark, data_dir))


def keeper_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join roster, attendance, training and latest height into one row per keeper."""
    inputs = read_tables(
        spark,
        data_dir,
        "roster_rows",
        "attendance_rows",
        "skill_rows",
        "measurement_rows",
    )
    return presence.build_keeper_profiles(*inputs)


def approx_measurement_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of each body measure for keepers, by age."""
    return measurements.estimate_keeper_norms(_read_measurement_rows(spark, data_dir))


def height_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = FORECAST_START
) -> DataFrame:
    """Predict heights measured on or after `cutoff` using a growth curve fitted on earlier measurements."""
    return measurements.forecast_heights(
        _read_measurement_rows(spark, data_dir), cutoff
    )


def keeper_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the spellings of each keeper's name across all source tables to a single identity."""
    inputs = read_tables(
        spark,
        data_dir,
        "roster_rows",
        "skill_rows",
        "attendance_rows",
        "measurement_rows",
    )
    return identity.resolve_keepers(identity.extract_keeper_mentions(*inputs))


def _refresh_and_read(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None,
    export: exports.ExportSpec,
) -> DataFrame:
    warehouse = warehouse or Warehouse.scratch(spark)
    exports.load_export(_read_drive_files(spark, data_dir), warehouse, export)
    return warehouse.read(export.table.name)


def _read_drive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "drive_files")


def _read_skill_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "skill_rows")


def _read_measurement_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "measurement_rows")
