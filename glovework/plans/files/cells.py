"""Extract cells from HTML pages, CSV files and workbooks without shuffling. All positions are zero-based."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_repeat,
    array_size,
    coalesce,
    col,
    explode,
    get,
    inline,
    lit,
    posexplode,
    transform,
    try_element_at,
)

from glovework.operators.columns import clean_name, distinct_names
from glovework.operators.reshape import explode_rows
from glovework.operators.validation import (
    ValidationResult,
    ValidationRule,
    union_errors,
    find_validation_errors,
    split_by_reason,
)
from glovework.runtime import materialize
from glovework.sources.decoding import materialize_and_rebalance
from glovework.sources.delimited import header_record, parse_csv
from glovework.sources.files import FILE_IDENTITY
from glovework.sources.html import parse_tables
from glovework.sources.workbooks import (
    cell_date,
    cell_number,
    cell_text,
    is_out_of_range_date,
    parse_workbooks,
)


def extract_html_cells(pages: DataFrame) -> DataFrame:
    """Return one row per table body cell, with its text, link and column headers joined by `|`."""

    def with_joined_headers(table: Column) -> Column:
        def join_header_levels(_: Column, col_pos: Column) -> Column:
            return array_join(
                transform(table["header"], lambda level: level[col_pos]), "|"
            )

        return table.withField(
            "header", transform(get(table["header"], 0), join_header_levels)
        )

    tables = parse_tables(pages.select("page_id", "html")).select(
        "page_id", "table_count", inline(transform("tables", with_joined_headers))
    )
    rows = explode_rows(
        tables, ["page_id", "table_count", "position", "header"], col("body")
    )
    return rows.select("*", posexplode("cells").alias("col_pos", "cell")).select(
        "page_id",
        col("position").alias("table_pos"),
        "row_pos",
        "col_pos",
        "table_count",
        get("header", "col_pos").alias("header"),
        "cell.*",
    )


def flatten_html_headers(pages: DataFrame) -> ValidationResult:
    """Derive a unique `flat_name` and a `clean_name` for each table column from the last header row.

    A table with duplicate clean names is reported as a validation error, but its rows are kept.
    """
    blank_labels = array_repeat(lit(""), "width")
    labels = coalesce(try_element_at("header", lit(-1)), blank_labels)
    tables = materialize(
        parse_tables(pages.select("page_id", "html"), body=False)
        .select("page_id", inline("tables"))
        .select(
            "page_id",
            col("position").alias("table_pos"),
            distinct_names(labels).alias("flat_names"),
        )
        .withColumn(
            "clean_names", transform("flat_names", lambda name: clean_name(name))
        )
    )
    columns = tables.select(
        "*", posexplode("flat_names").alias("col_pos", "flat_name")
    ).select(
        "page_id",
        "table_pos",
        "col_pos",
        "flat_name",
        get("clean_names", "col_pos").alias("clean_name"),
    )
    has_duplicates = array_size(array_distinct("clean_names")) < array_size(
        "clean_names"
    )
    uniqueness_rule = ValidationRule(
        "clean names collide", has_duplicates, "flat_names"
    )
    return ValidationResult(
        columns,
        find_validation_errors(tables, ["page_id", "table_pos"], [uniqueness_rule]),
    )


def extract_csv_cells(files: DataFrame) -> ValidationResult:
    """Return one row per non-header field of each `.csv` file, reporting unparseable files as validation errors."""
    parse_result = _split_parse_errors(parse_csv(_filter_by_suffix(files, ".csv")))
    with_header_df = parse_result.rows.withColumn("header", header_record())
    rows = explode_rows(with_header_df, ["file_id", "delimiter", "header"], col("rows"))
    fields = rows.select("*", posexplode("cells").alias("col_pos", "value")).select(
        "file_id",
        "row_pos",
        "col_pos",
        "delimiter",
        get("header", "col_pos").alias("header"),
        "value",
    )
    return parse_result._replace(rows=fields)


def extract_sheet_cells(files: DataFrame) -> ValidationResult:
    """Return one typed row per non-header value in the first sheet of each `.xlsx` file.

    Corrupt files are reported as validation errors. Out-of-range dates are also reported, but their rows are kept.
    """
    parse_result = _split_parse_errors(
        parse_workbooks(_filter_by_suffix(files, ".xlsx"))
    )
    rows = parse_result.rows.select("file_id", "header", "day_zero", inline("rows"))
    cells = rows.withColumn("cell", explode("cells"))
    typed_cells = cells.select(
        "file_id",
        "row_pos",
        "cell.col_pos",
        get("header", "cell.col_pos").alias("header"),
        cell_text(col("cell")).alias("text_value"),
        cell_number(col("cell")).alias("number_value"),
        cell_date(col("cell")).alias("date_value"),
    )
    date_range_rule = ValidationRule(
        "impossible date", is_out_of_range_date(col("cell")), "cell.raw"
    )
    return ValidationResult(
        typed_cells,
        union_errors(
            parse_result.faults,
            find_validation_errors(cells, ["file_id", "row_pos"], [date_range_rule]),
        ),
    )


def _filter_by_suffix(files: DataFrame, suffix: str) -> DataFrame:
    return files.filter(col("file_name").endswith(suffix)).select(
        *FILE_IDENTITY, "content"
    )


def _split_parse_errors(parsed_df: DataFrame) -> ValidationResult:
    return split_by_reason(
        materialize_and_rebalance(parsed_df), FILE_IDENTITY, col("problem")
    )
