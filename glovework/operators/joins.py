"""Join helpers for handling skew, finding unmatched rows and diffing snapshots."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from glovework.operators.reshape import quoted


def join_summary(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed `df` to a summary with one row per key, using null-safe equality.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle, which an
    aggregate on the join key does not. Null-safe join keys force a separate shuffle of the summary.
    """
    aliases = {key: f"_summary_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(
            f"{quoted(key)} <=> {quoted(alias)}" for key, alias in aliases.items()
        )
    )
    return df.join(summary_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows with no matching key in `other`, using null-safe equality."""
    return join_summary(df, other.select(*keys).distinct(), keys, "left_anti")


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows with a matching key in `other`, using null-safe equality."""
    return join_summary(df, other.select(*keys).distinct(), keys, "left_semi")


def missing_from_any(
    df: DataFrame, lookup_dfs: Mapping[str, DataFrame], key: str
) -> DataFrame:
    """Return the rows whose key is missing from at least one of `lookup_dfs`, without duplicating rows.

    Each name in `lookup_dfs` becomes a boolean column that is true where the key is missing from that table.
    """
    for flag, lookup_df in lookup_dfs.items():
        df = df.join(
            lookup_df.select(key).distinct().withColumn(flag, lit(False)), key, "left"
        )
    flagged = df.withColumns({flag: isnull(flag) for flag in lookup_dfs})
    return flagged.filter(reduce(operator.or_, map(col, lookup_dfs)))


def find_unlisted_rows(
    df: DataFrame, lookup_df: DataFrame, column: str, group_keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose `column` has no match in `lookup_df` for the same `group_keys`.

    `passes_not_in` indicates whether SQL's `NOT IN` would also keep the row: a null on either side drops it,
    unless the group has no lookup values. Spark plans a literal `NOT IN` as a broadcast of the whole lookup
    table; these two equi-joins give the same result at any scale.
    """
    lookup_values = lookup_df.select(*group_keys, column).distinct()
    null_flags = lookup_values.groupBy(*group_keys).agg(
        bool_or(isnull(column)).alias("_lists_null")
    )
    passes_not_in = isnull("_lists_null") | (isnotnull(column) & ~col("_lists_null"))
    unmatched = df.join(lookup_values, [*group_keys, column], "left_anti")
    return join_summary(unmatched, null_flags, group_keys, "left").select(
        *df.columns, passes_not_in.alias("passes_not_in")
    )


def diff_by_key(old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare two snapshots on `keys` and return the rows that differ.

    `change` is `added`, `removed` or `changed`; each non-key column appears as `old_<name>` and `new_<name>`.
    """
    value_cols = [name for name in old_df.columns if name not in keys]
    before = old_df.select(*keys, struct(*value_cols).alias("old"))
    after = new_df.select(*keys, struct(*value_cols).alias("new"))
    change_type = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    diff_cols = [
        col(side)[name].alias(f"{side}_{name}")
        for name in value_cols
        for side in ("old", "new")
    ]
    return (
        before.join(after, list(keys), "full")
        .filter(~col("old").eqNullSafe(col("new")))
        .select(*keys, change_type.alias("change"), *diff_cols)
    )
