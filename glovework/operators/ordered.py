"""Ordered calculations that avoid processing an entire group in a single task.

A standard window sorts all rows of a key in one task. These operators range-partition the rows into evenly sized
blocks, compute within each block, and combine only per-block summaries for each key. Keys must not be null.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lead, spark_partition_id, zeroifnull

from glovework.runtime import materialize, stage


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    output_col: str,
    overall: str | None = None,
) -> DataFrame:
    """Add the running total of `value_col` per key as `output_col`, and optionally the key's total as `overall`."""
    blocked_df = _assign_range_blocks(df, keys, order)
    key_window = Window.partitionBy(*keys)
    total = F.sum("_total")
    block_offsets = (
        blocked_df.groupBy(*keys, "_block")
        .agg(F.sum(value_col).alias("_total"))
        .withColumns(
            {
                "_before": total.over(key_window.orderBy("_block")) - col("_total"),
                "_overall": total.over(key_window),
            }
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = {output_col: col("_before") + F.sum(value_col).over(running_window)} | (
        {overall: col("_overall")} if overall else {}
    )
    return (
        blocked_df.join(block_offsets, [*keys, "_block"])
        .withColumns(sums)
        .select(*df.columns, *sums)
    )


def rank_descending(
    df: DataFrame, keys: Sequence[str], score: Column, output_col: str
) -> DataFrame:
    """Add the rank by descending `score` per key as `output_col`, starting at 1. Ties share a rank and leave a gap."""
    counts_df = _with_cumulative_counts(df, keys, score)
    return counts_df.select(
        *df.columns, (col("_all") - col("_at_most") + 1).cast("int").alias(output_col)
    )


def rank_low_cardinality(
    df: DataFrame, keys: Sequence[str], score: Column, output_col: str
) -> DataFrame:
    """Like `rank_descending`, for a score with few enough distinct values per key to sort in one task.

    The row count can still be large. `df` is scanned twice, and nothing is materialized.
    """
    scored_df = df.withColumn("_score", score)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(desc("_score"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = (
        (zeroifnull(F.sum("count").over(preceding_window)) + 1)
        .cast("int")
        .alias(output_col)
    )
    ranks = scored_df.groupBy(*keys, "_score").count().select(*keys, "_score", rank)
    return scored_df.join(ranks, [*keys, "_score"]).select(*df.columns, output_col)


def with_cume_dist(
    df: DataFrame, keys: Sequence[str], score: Column, output_col: str
) -> DataFrame:
    """Add `output_col`, the exact fraction of the key's rows whose `score` is at most the current row's."""
    counts_df = _with_cumulative_counts(df, keys, score)
    return counts_df.select(
        *df.columns, (col("_at_most") / col("_all")).alias(output_col)
    )


def with_lookback_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    lookback: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add window columns that depend on at most `lookback` preceding rows of the same key.

    Rows whose lookback fits within their block are computed there. Only the first and last `lookback` rows of
    each block go through a per-key window, which gives the leading rows their predecessors from earlier blocks.
    """
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order)
    flagged_df = _assign_range_blocks(df, keys, order).withColumns(
        {
            "_opens": F.row_number().over(block_window) <= lookback,
            "_closes": lead("_block", lookback).over(block_window).isNull(),
        }
    )
    interior_df = flagged_df.withColumns(dict(build_columns(block_window))).filter(
        ~col("_opens")
    )
    boundary_df = flagged_df.filter(col("_opens") | col("_closes"))
    leading_df = boundary_df.withColumns(
        dict(build_columns(Window.partitionBy(*keys).orderBy(*order)))
    ).filter("_opens")
    return interior_df.unionByName(leading_df).drop("_block", "_opens", "_closes")


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    limit: int,
    output_col: str,
) -> DataFrame:
    """Return the first `limit` rows per key, with a 1-based row number in `output_col`.

    Spark applies limits of up to 1,000 in each task before the shuffle, so hot keys need no range partitioning.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(output_col, row_number).filter(col(output_col) <= limit)


def _assign_range_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add the ordered range partition id as `_block`, materializing it because the boundaries are sampled."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(
        df.repartitionByRange(num_partitions, *keys, *order).withColumn(
            "_block", spark_partition_id()
        )
    )


def _with_cumulative_counts(
    df: DataFrame, keys: Sequence[str], score: Column
) -> DataFrame:
    """Add the row count per key (`_all`) and the count of its rows with an equal or lower score (`_at_most`).

    Only the distinct scores are sorted, and `df` is scanned twice.
    """
    scored_df = df.withColumn("_score", score)
    counts = scored_df.groupBy(*keys, "_score").agg(count("*").alias("_rows"))
    cumulative_counts = with_running_total(
        counts, keys, ["_score"], "_rows", "_at_most", overall="_all"
    )
    return scored_df.join(stage(cumulative_counts), [*keys, "_score"])
