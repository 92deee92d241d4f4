"""Approximate aggregations using bounded-size, mergeable sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, percentile_approx

# The relative rank error of an estimate is at most 1 / _ACCURACY.
_ACCURACY = 2000


def estimate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    count_col: str,
) -> DataFrame:
    """Return the exact non-null count per key and a `p<percent>` column for each approximate percentile.

    Every estimate is a value that occurs in its group.
    """
    estimates = percentile_approx(
        value_col, [percent / 100 for percent in percentiles], _ACCURACY
    )
    summary_df = (
        df.filter(isnotnull(value_col))
        .groupBy(*keys)
        .agg(count("*").alias(count_col), estimates.alias("all"))
    )
    return summary_df.select(
        *keys,
        count_col,
        *[col("all")[i].alias(f"p{percent}") for i, percent in enumerate(percentiles)],
    )
