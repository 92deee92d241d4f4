"""The daily job: save each fetched goalie page as a snapshot, then rebuild the history from all snapshots.

Snapshots have two sources: the Parquet files uploaded to a league's drive and the pages saved here. Both are
represented as a `header` and string `rows`, so a renamed or retyped column never breaks the table schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    col,
    count,
    format_string,
    get,
    greatest,
    inline,
    isnull,
    lit,
    lower,
    max_by,
    posexplode,
    struct,
    transform,
    when,
    zip_with,
)

from glovework.functions.dates import file_date
from glovework.functions.text import blank_to_null
from glovework.operators.joins import join_summary
from glovework.operators.reshape import explode_grid_by_header, explode_rows
from glovework.operators.validation import ValidationResult, split_by_reason
from glovework.plans.hockey.lines import (
    COUNT_COLUMNS,
    LEGACY_COLUMN_NAMES,
    HISTORY_COLUMNS,
    cast_goalie_lines,
)
from glovework.runtime import materialize
from glovework.sinks.table import TableSpec
from glovework.sinks.warehouse import Warehouse
from glovework.sources.decoding import materialize_and_rebalance
from glovework.sources.files import FILE_IDENTITY, get_latest_files
from glovework.sources.html import (
    FIRST_TABLE,
    parse_selected_tables,
    table_body,
    table_header,
)
from glovework.sources.page_store import FETCH_ORDER
from glovework.sources.parquet_files import parse_parquet

SNAPSHOTS = TableSpec(
    "goalie_snapshots",
    """drive_id bigint, page_id bigint, fetched_at timestamp_ntz, header array<string>, rows array<array<string>>,
    created_date date""",
    key=("page_id",),
    partition_by="created_date",
)
GOALIE_STATS = TableSpec("goalie_stats", f"drive_id bigint, {HISTORY_COLUMNS}")

SNAPSHOT_FOLDER = "snapshots"
# The page's table has a grouping row above its column names, and ends in scoring and award columns.
HEADER_ROWS, TRAILING_COLUMNS = 2, 5

_HEADERS = {
    name: name
    for name in (
        "player",
        "age",
        "team",
        *LEGACY_COLUMN_NAMES.values(),
        *COUNT_COLUMNS.values(),
    )
}
_HEADERS |= {"t_o": "t/o", "min_text": "min"}


def parse_page_snapshots(pages: DataFrame) -> ValidationResult:
    """Parse one snapshot per page whose first table is the goalie table. All rows are kept; blank cells become null."""

    def drop_trailing_columns(cells: Column) -> Column:
        return F.slice(cells, 1, greatest(array_size(cells) - TRAILING_COLUMNS, lit(0)))

    def extract_cell_text(cells: Column) -> Column:
        return transform(
            drop_trailing_columns(cells), lambda cell: blank_to_null(cell["text"])
        )

    table = col("goalies")
    is_goalie_table = (array_size(table["header"]) == HEADER_ROWS) & (
        table["width"] > TRAILING_COLUMNS
    )
    snapshots = parse_selected_tables(
        pages.select("drive_id", *FETCH_ORDER, "html"), {"goalies": FIRST_TABLE}
    ).select(
        "drive_id",
        *FETCH_ORDER,
        col("fetched_at").cast("date").alias("created_date"),
        when(
            is_goalie_table,
            drop_trailing_columns(get(table_header(table), HEADER_ROWS - 1)),
        ).alias("header"),
        when(is_goalie_table, transform(table_body(table), extract_cell_text)).alias(
            "rows"
        ),
    )
    reject_reason = when(isnull("header"), "no goalie table")
    return split_by_reason(
        materialize(snapshots), ["page_id", "drive_id"], reject_reason
    )


def save_snapshots(pages: DataFrame, warehouse: Warehouse) -> int:
    """Append each new, valid page as a version of its day's snapshot and return the number appended."""
    return warehouse.append(
        SNAPSHOTS, parse_page_snapshots(warehouse.table(SNAPSHOTS).unseen(pages))
    )


def read_latest_versions(warehouse: Warehouse) -> DataFrame:
    """Read the latest saved snapshot version for each drive and day.

    `version` starts at 1 and follows fetch order. It is derived at read time, so late-arriving pages are ordered correctly.
    """
    latest_snapshot = max_by(struct("header", "rows"), struct(*FETCH_ORDER))
    return (
        warehouse.table(SNAPSHOTS)
        .read()
        .groupBy("drive_id", "created_date")
        .agg(count("*").cast("int").alias("version"), latest_snapshot.alias("newest"))
        .select("drive_id", "created_date", "version", "newest.*")
    )


def dated_file_name() -> Column:
    """Build a snapshot's Parquet file name from its `created_date`."""
    return format_string("goalie_stats_%s.parquet", col("created_date").cast("string"))


def explode_snapshot_cells(snapshots: DataFrame) -> DataFrame:
    """Explode saved snapshots into one row per cell."""
    rows = explode_rows(
        snapshots, ["drive_id", "created_date", "version", "header"], col("rows")
    )
    cells = rows.select("*", posexplode("cells").alias("col_pos", "value"))
    column_name = get("header", "col_pos").alias("column_name")
    return cells.select(
        "drive_id",
        "created_date",
        "row_pos",
        "col_pos",
        "version",
        column_name,
        "value",
    )


def get_uploaded_snapshots(files: DataFrame, *, rows: bool = True) -> ValidationResult:
    """Parse each drive's current snapshot files, dated by file name. Undated and unreadable files are rejected."""
    dated_files = get_latest_files(files, SNAPSHOT_FOLDER).withColumn(
        "created_date", file_date("file_name")
    )
    reject_reason = when(isnull("created_date"), "no date in file name").otherwise(
        col("problem")
    )
    return split_by_reason(
        materialize_and_rebalance(parse_parquet(dated_files, rows=rows)),
        FILE_IDENTITY,
        reject_reason,
    )


def goalie_history(snapshots: DataFrame) -> DataFrame:
    """Return the typed goalie lines of all snapshots, deduplicated within each file but not across files."""
    snapshot_key = ["drive_id", "file_name", "created_date"]
    header = transform("header", lambda name: lower(name))
    rows = explode_grid_by_header(
        snapshots, snapshot_key, header, col("rows"), _HEADERS
    )
    return cast_goalie_lines(rows, snapshot_key).distinct().drop("file_name")


def rebuild_history(files: DataFrame, warehouse: Warehouse) -> int:
    """Overwrite goalie_stats with the rebuilt history and return the row count.

    A saved page takes precedence over the uploaded file `goalie_stats_<date>.parquet` of the same drive.
    """
    snapshots, rejected_df = get_uploaded_snapshots(files)
    if warehouse.has(SNAPSHOTS.name):
        saved_snapshots = read_latest_versions(warehouse).withColumn(
            "file_name", dated_file_name()
        )
        unmatched_uploads = snapshots.join(
            saved_snapshots, ["drive_id", "file_name"], "left_anti"
        )
        snapshots = unmatched_uploads.unionByName(
            saved_snapshots, allowMissingColumns=True
        )
    return warehouse.replace_all(
        GOALIE_STATS, ValidationResult(goalie_history(snapshots), rejected_df)
    )


def run_daily(pages: DataFrame, files: DataFrame, warehouse: Warehouse) -> int:
    """Save the new pages, then rebuild the history. Both steps are idempotent, so a failed job is safe to rerun."""
    save_snapshots(pages, warehouse)
    return rebuild_history(files, warehouse)


def detect_schema_drift(files: DataFrame) -> DataFrame:
    """Report the column names and types in each drive's snapshot files, with their first and last seen dates."""
    snapshots = get_uploaded_snapshots(files, rows=False).rows
    columns = zip_with(
        "header",
        "stored_types",
        lambda name, stored_type: struct(lower(name), stored_type),
    )
    column_usage = (
        snapshots.select(
            "drive_id",
            "created_date",
            inline(array_distinct(columns)).alias("column_name", "stored_type"),
        )
        .groupBy("drive_id", "column_name", "stored_type")
        .agg(
            count("*").alias("files"),
            F.min("created_date").alias("first_date"),
            F.max("created_date").alias("last_date"),
        )
    )
    with_file_counts = join_summary(
        column_usage, snapshots.groupBy("drive_id").count(), ["drive_id"]
    )
    return with_file_counts.select(
        *column_usage.columns, (col("files") == col("count")).alias("in_all_files")
    )
