"""Row counts of several tables in one job."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit


def count_rows(dfs: Mapping[str, DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """Return one row-count column per name in `dfs`, as a single row or grouped by the `by` columns."""
    tagged = reduce(
        DataFrame.union,
        [df.select(*by, lit(name).alias("_frame")) for name, df in dfs.items()],
    )
    return tagged.groupBy(*by).agg(
        *[count_if(col("_frame") == name).alias(name) for name in dfs]
    )
