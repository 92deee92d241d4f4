"""Deduplication and version selection for records that were fetched, uploaded or extracted more than once.

These operators use aggregates rather than windows, so hot keys are partially aggregated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, max_by, min_by, struct, when


def first_row(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate to the first row per key by `order`. All columns are kept, so prune unneeded ones first."""
    return _pick_row_per_key(df, keys, order, min_by)


def last_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate to the last row per key by `order`. All columns are kept, so prune unneeded ones first."""
    return _pick_row_per_key(df, keys, order, max_by)


def first_version(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return one row per key with the minimum value of `version_cols`."""
    return _pick_version_per_key(df, keys, version_cols, F.min)


def last_version(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return one row per key with the maximum value of `version_cols`."""
    return _pick_version_per_key(df, keys, version_cols, F.max)


def filter_to_versions(df: DataFrame, versions: DataFrame) -> DataFrame:
    """Keep all rows that match one of `versions`. Adaptive query execution splits skewed partitions."""
    return df.join(versions, versions.columns, "left_semi").select(df.columns)


def find_revised_keys(
    df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Return the keys that have multiple versions, with their `earliest` and `latest` values of `version_col`."""
    version_ranges = df.groupBy(*keys).agg(
        F.min(version_col).alias("earliest"), F.max(version_col).alias("latest")
    )
    return version_ranges.filter("earliest < latest")


def filter_newer_rows(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Return the incoming rows that have a new key or are newer by `order` than the existing row for their key."""
    existing_versions = existing_df.select(
        struct(*keys).alias("_key"), struct(*order).alias("_stored")
    )
    return incoming_df.join(
        existing_versions,
        (struct(*keys) == col("_key")) & (struct(*order) <= col("_stored")),
        "left_anti",
    )


def first_known(column: str, order: Sequence[str]) -> Column:
    """Aggregate to the first non-null value of `column` by `order`."""
    return min_by(column, when(isnotnull(column), struct(*order)))


def last_known(column: str, order: Sequence[str]) -> Column:
    """Aggregate to the last non-null value of `column` by `order`."""
    return max_by(column, when(isnotnull(column), struct(*order)))


def _pick_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func: Callable
) -> DataFrame:
    non_key_cols = [name for name in df.columns if name not in keys]
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(struct(*non_key_cols), struct(*order)).alias("picked")
    )
    return deduplicated_df.select(*keys, "picked.*")


def _pick_version_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str], agg_func: Callable
) -> DataFrame:
    grouped = df.groupBy(*keys)
    if len(version_cols) == 1:
        # A fixed-width value allows hash aggregation, whereas a struct requires sort aggregation.
        return grouped.agg(agg_func(version_cols[0]).alias(version_cols[0]))
    return grouped.agg(agg_func(struct(*version_cols)).alias("picked")).select(
        *keys, "picked.*"
    )
