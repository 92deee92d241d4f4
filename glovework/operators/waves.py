"""Split a stored table into batches to simulate incremental ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx, when

from glovework.functions.dates import timestamp_ntz_literal


def split_by_arrival(
    df: DataFrame, timestamp_col: str, num_batches: int
) -> list[DataFrame]:
    """Split `df` into `num_batches` batches of roughly equal size, oldest first by `timestamp_col`.

    Rows with the same timestamp stay together, so an upload or extract never spans multiple batches.
    """
    if num_batches == 1:
        return [df]
    quantiles = [index / num_batches for index in range(1, num_batches)]
    cutoffs = df.agg(percentile_approx(timestamp_col, quantiles, 100)).first()[0] or []
    batch_index = sum(
        (
            when(col(timestamp_col) > timestamp_ntz_literal(cutoff), 1).otherwise(0)
            for cutoff in cutoffs
        ),
        lit(0),
    )
    return [df.filter(batch_index == index) for index in range(num_batches)]
