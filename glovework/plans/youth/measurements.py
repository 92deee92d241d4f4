"""Load body measurements from the quarterly workbooks and build growth reports."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    datediff,
    explode,
    floor,
    get,
    inline,
    isnotnull,
    isnull,
    lag,
    last,
    least,
    lit,
    lower,
    sort_array,
    transform,
    when,
    year,
)

from glovework.functions.dates import read_date
from glovework.functions.numbers import read_integer, read_number
from glovework.operators.reshape import melt
from glovework.operators.sketches import estimate_quantiles
from glovework.operators.validation import (
    ValidationResult,
    union_errors,
    find_validation_errors,
    parseable_rule,
    split_by_reason,
)
from glovework.operators.versions import last_row_per_key
from glovework.runtime import materialize
from glovework.sinks.table import TableSpec
from glovework.sinks.warehouse import Warehouse
from glovework.sources.decoding import materialize_and_rebalance
from glovework.sources.files import FILE_IDENTITY, get_latest_files
from glovework.sources.workbooks import (
    cell_date,
    cell_number,
    cell_text,
    parse_workbooks,
)

KEEPER_MEASUREMENTS = TableSpec(
    "keeper_measurements",
    """drive_id bigint, id bigint, first string, last string, birthday date, position string, measured date,
    variable string, value double""",
)
ALL_MEASUREMENTS = "athlete_measurements"

MEASUREMENT_FOLDER = "measurements"
# The workbooks' leading columns (lowercased), their free-text column, and the position value for goalkeepers.
ID_COLUMNS = ("id", "first", "last", "birthday", "position", "measured")
COMMENT_HEADER = "Comment"
KEEPER_POSITION = "Goal"

MEASURES = ("height", "weight", "sitting_height", "arm_span", "body_fat")
DAYS_PER_YEAR = 365.25

_ATHLETE_KEY = ("academy_id", "athlete_id")
# The growth curve uses half-year age buckets, each smoothed towards the rate of the neighbouring ages. This is the
# weight of that prior, in observed years.
_PRIOR_YEARS = 0.5


def unpivot_keeper_measurements(workbooks_df: DataFrame) -> ValidationResult:
    """Unpivot parsed workbooks to one row per keeper and measure, dropping duplicates and zeros ("not measured")."""

    def get_id_cell(name: str) -> Column:
        column_index = array_position("id_headers", name) - 1
        return get(
            F.filter("cells", lambda cell: cell["col_pos"] == column_index), 0
        ).alias(name)

    def parse_date_cell(name: str) -> Column:
        return coalesce(cell_date(col(name)), read_date(cell_text(col(name))))

    sheet_columns = ["file_id", "drive_id", "header", "day_zero"]
    cells_df = (
        workbooks_df.select(
            *sheet_columns, _id_headers().alias("id_headers"), inline("rows")
        )
        .filter(is_data_row())
        .select(*sheet_columns, "row_pos", "cells", *map(get_id_cell, ID_COLUMNS))
        .filter(col("position.raw") == KEEPER_POSITION)
        .withColumn("cell", explode("cells"))
        .withColumn("variable", get("header", "cell.col_pos"))
        .filter(
            (col("cell.col_pos") >= len(ID_COLUMNS))
            & ~col("variable").eqNullSafe(COMMENT_HEADER)
        )
    )
    typed_columns = {
        "id": coalesce(
            F.round(cell_number(col("id"))).try_cast("bigint"),
            read_integer(cell_text(col("id"))),
        ),
        "birthday": parse_date_cell("birthday"),
        "measured": parse_date_cell("measured"),
        "cell": coalesce(cell_number(col("cell")), read_number(cell_text(col("cell")))),
    }
    id_exprs = [
        typed_columns.get(name, col(name)["raw"]).alias(name) for name in ID_COLUMNS
    ]
    readings_df = (
        cells_df.select(
            "drive_id", *id_exprs, "variable", typed_columns["cell"].alias("value")
        )
        .filter("value != 0")
        .distinct()
    )
    rules = [
        parseable_rule(f"{name}.raw", value, "value")
        for name, value in typed_columns.items()
    ]
    return ValidationResult(
        readings_df, find_validation_errors(cells_df, ["file_id", "row_pos"], rules)
    )


def load_workbooks(
    files_df: DataFrame, warehouse: Warehouse, folder: str = MEASUREMENT_FOLDER
) -> int:
    """Overwrite the keeper measurements table from the folder's latest workbooks and return the row count."""
    is_missing_id_columns = sort_array(_id_headers()) != lit(sorted(ID_COLUMNS))
    error_reason = coalesce(
        "problem", when(is_missing_id_columns, "id columns missing")
    )
    read_result = split_by_reason(
        materialize_and_rebalance(parse_workbooks(get_latest_files(files_df, folder))),
        FILE_IDENTITY,
        error_reason,
    )
    readings_df, errors_df = unpivot_keeper_measurements(read_result.rows)
    return warehouse.replace_all(
        KEEPER_MEASUREMENTS,
        ValidationResult(readings_df, union_errors(read_result.faults, errors_df)),
    )


def is_data_row() -> Column:
    """Return a predicate that excludes the subtitle row following each workbook's header."""
    return col("row_pos") > 0


def unpivot_athlete_measurements(measurement_rows: DataFrame) -> DataFrame:
    """Unpivot each workbook row to one row per recorded measure, for players of every position."""
    typed_df = measurement_rows.filter(is_data_row()).withColumns(
        {"position": col("position_text")}
        | {name: read_date(name) for name in ("birthday", "measured")}
        | {name: read_number(name) for name in MEASURES}
    )
    athlete_columns = [
        *_ATHLETE_KEY,
        "first_name",
        "last_name",
        "birthday",
        "position",
        "measured",
    ]
    readings_df = melt(
        typed_df,
        ["workbook_id", "row_pos", *athlete_columns],
        MEASURES,
        "variable",
        "value",
    )
    return readings_df.filter("value != 0").select(
        "workbook_id", "row_pos", "variable", *athlete_columns, "value"
    )


def estimate_keeper_norms(measurement_rows: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of each measure for keepers, by age in calendar years."""
    readings_df = (
        unpivot_athlete_measurements(
            measurement_rows.filter(col("position_text") == KEEPER_POSITION)
        )
        .select(*_ATHLETE_KEY, "birthday", "measured", "variable", "value")
        .dropna(subset=["birthday", "measured"])
        .distinct()
        .withColumn("age", year("measured") - year("birthday"))
    )
    return estimate_quantiles(
        readings_df, ["variable", "age"], "value", [10, 50, 90], "readings"
    )


def get_valid_heights(measurement_rows: DataFrame) -> DataFrame:
    """Parse `measured` and `height`, and return the data rows with a valid date and a positive height."""
    typed_df = measurement_rows.withColumns(
        {"measured": read_date("measured"), "height": read_number("height")}
    )
    return typed_df.filter(is_data_row() & isnotnull("measured") & (col("height") > 0))


def build_height_intervals(measurement_rows: DataFrame) -> DataFrame:
    """Deduplicate heights by athlete and date, keeping the latest workbook row, and add the previous measurement."""
    order_columns = ["workbook_id", "row_pos"]
    heights_df = (
        get_valid_heights(measurement_rows)
        .filter(isnotnull("athlete_id"))
        .select(
            *_ATHLETE_KEY,
            "measured",
            *order_columns,
            "height",
            read_date("birthday").alias("born"),
        )
    )
    athlete_window = Window.partitionBy(*_ATHLETE_KEY).orderBy("measured")
    return last_row_per_key(
        heights_df, [*_ATHLETE_KEY, "measured"], order_columns
    ).select(
        *_ATHLETE_KEY,
        "measured",
        "height",
        last("born", ignorenulls=True).over(athlete_window).alias("born"),
        lag("measured").over(athlete_window).alias("previous_measured"),
        lag("height").over(athlete_window).alias("previous_height"),
    )


def compute_growth_velocity(measurement_rows: DataFrame) -> DataFrame:
    """Compute each athlete's growth rate since their previous measurement, in centimetres per year."""
    rate = (
        (col("height") - col("previous_height"))
        * DAYS_PER_YEAR
        / datediff("measured", "previous_measured")
    )
    intervals_df = build_height_intervals(measurement_rows)
    return intervals_df.select(
        *_ATHLETE_KEY,
        "measured",
        "height",
        "previous_measured",
        rate.alias("cm_per_year"),
    )


def forecast_heights(measurement_rows: DataFrame, cutoff: date) -> DataFrame:
    """Predict each height measured on or after `cutoff` as the previous height plus the expected growth for that age.

    The growth curve is fitted on intervals that end before `cutoff`. Ages not seen in training use the rate of the
    nearest observed age. Rows without a birth date fall back to the overall rate.
    """
    interval_days = datediff("measured", "previous_measured")
    midpoint_age = (datediff("measured", "born") - interval_days / 2) / DAYS_PER_YEAR
    intervals_df = materialize(
        build_height_intervals(measurement_rows)
        .filter(isnotnull("previous_height"))
        .withColumn("years", interval_days / DAYS_PER_YEAR)
        .withColumn(
            "half_years", when(midpoint_age >= 0, floor(2 * midpoint_age).cast("int"))
        )
    )
    overall_rate, rates_by_age = _fit_growth_curve(
        intervals_df.filter(col("measured") < cutoff)
    )
    age_rate = get(lit(rates_by_age), least("half_years", lit(len(rates_by_age) - 1)))
    rate = when(isnull("half_years"), overall_rate).otherwise(age_rate)
    predicted_height = (col("previous_height") + rate * col("years")).alias(
        "predicted_height"
    )
    holdout_df = intervals_df.filter(col("measured") >= cutoff)
    return holdout_df.select(
        *_ATHLETE_KEY, "measured", "height", "previous_height", predicted_height
    )


def _id_headers() -> Column:
    return transform(F.slice("header", 1, len(ID_COLUMNS)), lambda label: lower(label))


def _fit_growth_curve(intervals_df: DataFrame) -> tuple[float, np.ndarray]:
    """Fit growth rates in cm/year, overall and per half-year age bucket up to the oldest. Rates are clipped at zero."""
    total_growth = F.sum(col("height") - col("previous_height"))
    buckets = (
        intervals_df.groupBy("half_years")
        .agg(total_growth.alias("grown"), F.sum("years").alias("years"))
        .collect()
    )
    overall_rate = (
        max(
            sum(bucket.grown for bucket in buckets)
            / sum(bucket.years for bucket in buckets),
            0.0,
        )
        if buckets
        else 0.0
    )
    known_age_buckets = sorted(
        bucket for bucket in buckets if bucket.half_years is not None
    )
    if not known_age_buckets:
        return overall_rate, np.array([overall_rate])
    ages, growth_cm, years = map(np.array, zip(*known_age_buckets))
    rolling_sums = [
        np.convolve(np.bincount(ages, weights), [1, 1, 1])[ages + 1]
        for weights in (growth_cm, years)
    ]
    rates = (growth_cm + _PRIOR_YEARS * np.divide(*rolling_sums)) / (
        years + _PRIOR_YEARS
    )
    nearest_indices = np.searchsorted(
        (ages[1:] + ages[:-1]) / 2, np.arange(ages[-1] + 1)
    )
    return overall_rate, rates.clip(min=0)[nearest_indices]
