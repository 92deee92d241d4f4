"""Queries for inspecting stored pages and files.

Queries that quarantine validation errors accept a `warehouse`, which defaults to a new, empty scratch warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from glovework.operators.validation import ValidationResult
from glovework.plans.files import cells
from glovework.runtime import make_scratch_path, ensure_parallelism
from glovework.sinks.csv_archive import read_archive, write_archive
from glovework.sinks.warehouse import Warehouse
from glovework.sources.files import list_files
from glovework.sources.tables import read_table

ARCHIVE_REPORT_COLUMNS = (
    "extract_id",
    "row_pos",
    "match_id",
    "competition",
    "season",
    "wk",
    "date_text",
    "home",
    "xg",
    "score",
    "away",
    "attendance",
    "venue",
    "notes",
    "inserted_timestamp",
)


def html_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all table body cells from the stored football pages."""
    return cells.extract_html_cells(_read_pages(spark, data_dir))


def html_flat_headers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return a unique flattened name and a normalized name for each scraped table column."""
    return _report_errors(
        cells.flatten_html_headers(_read_pages(spark, data_dir)),
        "column_names",
        warehouse,
    )


def csv_mixed_dialect_cells(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return all fields from the uploaded CSV files, regardless of delimiter or header."""
    return _report_errors(
        cells.extract_csv_cells(_read_files(spark, data_dir)), "csv_files", warehouse
    )


def workbook_cells(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return all values from the first sheet of each uploaded workbook."""
    return _report_errors(
        cells.extract_sheet_cells(_read_files(spark, data_dir)), "workbooks", warehouse
    )


def drive_file_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files in each folder with their latest version, size, type and the date parsed from their name."""
    return list_files(read_table(spark, data_dir, "drive_files"))


def fixtures_csv_archive(
    spark: SparkSession,
    data_dir: str,
    archive_root: str | None = None,
    separator: str = ",",
) -> DataFrame:
    """Write the fixture extracts to a new CSV archive and read them back."""
    extracts = read_table(spark, data_dir, "fixture_extracts")
    root = archive_root or make_scratch_path(spark, "archive")
    archive_dir = write_archive(extracts, root, "fixture_extracts", separator=separator)
    return read_archive(
        spark, archive_dir, extracts.schema, separator=separator
    ).select(*ARCHIVE_REPORT_COLUMNS)


def _report_errors(
    result: ValidationResult, dataset_name: str, warehouse: Warehouse | None
) -> DataFrame:
    (warehouse or Warehouse.scratch(result.rows.sparkSession)).quarantine(
        dataset_name, result.faults
    )
    return result.rows


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "football_pages"), "page_id")


def _read_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "drive_files"), "file_id")
