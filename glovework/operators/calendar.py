"""Continuous date ranges and date dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_format,
    dayofmonth,
    dayofyear,
    explode,
    month,
    sequence,
    when,
    year,
)

from glovework.functions.dates import year_month
from glovework.operators.reshape import select_without_inlining


def explode_date_range(start_date: Column, end_date: Column) -> Column:
    """Generate one row per day from `start_date` to `end_date` inclusive, or no rows if the range is empty or null."""
    return explode(when(start_date <= end_date, sequence(start_date, end_date)))


def build_date_dimension(df: DataFrame, date_col: Column) -> DataFrame:
    """Build a date dimension spanning the range of `date_col` in `df`, sorted by date, with English labels."""
    bounds = select_without_inlining(df, [], date_col.alias("day")).agg(
        F.min("day").alias("first"), F.max("day").alias("last")
    )
    dates = bounds.select(explode_date_range(col("first"), col("last")).alias("date"))
    return dates.select(
        "date",
        year("date").alias("year"),
        month("date").alias("month"),
        date_format("date", "MMMM").alias("month_name"),
        dayofmonth("date").alias("day"),
        date_format("date", "EEEE").alias("day_name"),
        dayofyear("date").alias("day_number"),
        year_month(col("date")).alias("year_month"),
    ).orderBy("date")
