"""Schema drift in the site's schedules: added or removed columns. The fixtures table does not store added columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    count,
    explode,
    get,
    isnull,
    lit,
    min_by,
    posexplode,
    when,
    zeroifnull,
)

from glovework.functions.text import is_non_empty
from glovework.operators.reshape import explode_rows
from glovework.plans.football.pages import SCHEDULE_HEADERS, schedule_columns
from glovework.sinks.table import TableSpec
from glovework.sinks.warehouse import Warehouse
from glovework.sources.html import table_body

UNKNOWN_CELLS = TableSpec(
    "unknown_schedule_cells",
    "competition_id bigint, row_pos bigint, match_id string, col_pos int, column_name string, text string",
)

_EXPECTED_HEADERS = list(SCHEDULE_HEADERS.values())
_COLUMN_KEYS = ["competition_id", "col_pos"]


def extract_fixture_cells(schedules: DataFrame, played_matches: DataFrame) -> DataFrame:
    """Return one row per schedule cell of `played_matches`, with its column name."""
    with_headers = schedules.select(
        "*", explode(array(schedule_columns())).alias("names")
    )
    rows = explode_rows(
        with_headers, ["competition_id", "names"], table_body("schedule")
    )
    match_keys = played_matches.select(
        col("extract_id").alias("competition_id"), "row_pos", "match_id"
    )
    match_rows = rows.withColumn("cells", col("cells.text")).join(
        match_keys, ["competition_id", "row_pos"]
    )
    cells = match_rows.select("*", posexplode("cells").alias("col_pos", "text"))
    return cells.withColumn("column_name", get("names", "col_pos")).select(
        UNKNOWN_CELLS.schema().names
    )


def store_unknown_cells(
    schedules: DataFrame, cells: DataFrame, warehouse: Warehouse
) -> int:
    """Write the cells of unknown columns, overwriting existing rows for the competitions in `schedules`."""
    unknown_cells = cells.filter(~col("column_name").isin(_EXPECTED_HEADERS))
    return warehouse.table(UNKNOWN_CELLS).replace_where(
        schedules.select("competition_id"), unknown_cells
    )


def build_schema_drift_report(schedules: DataFrame, cells: DataFrame) -> DataFrame:
    """Classify each schedule column as `known`, `unknown` or `missing`, with its non-empty count and first value."""
    actual_columns = schedules.select(
        "competition_id", posexplode(schedule_columns()).alias("col_pos", "column_name")
    )
    missing_column = explode(
        array_except(lit(_EXPECTED_HEADERS), schedule_columns())
    ).alias("column_name")
    non_empty_by_column = cells.filter(is_non_empty("text")).groupBy(_COLUMN_KEYS)
    column_stats = non_empty_by_column.agg(
        count("*").alias("filled"), min_by("text", "row_pos").alias("first_value")
    )
    with_stats = actual_columns.join(column_stats, _COLUMN_KEYS, "left")
    status = when(isnull("col_pos"), "missing").when(
        col("column_name").isin(_EXPECTED_HEADERS), "known"
    )
    return with_stats.unionByName(
        schedules.select("competition_id", missing_column), allowMissingColumns=True
    ).select(
        "competition_id",
        "column_name",
        "col_pos",
        status.otherwise("unknown").alias("status"),
        zeroifnull("filled").alias("filled"),
        "first_value",
    )
