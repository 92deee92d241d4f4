"""Run user-supplied SQL against named DataFrames."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import ExitStack
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def query_dataframes(
    spark: SparkSession,
    query: str,
    tables: Mapping[str, DataFrame],
    parameters: dict[str, Any] | list[Any] | None = None,
) -> DataFrame:
    """Plan `query` against `tables`, binding `:name` markers from a dict or `?` markers from a list.

    The tables are registered as temporary views only during analysis. An existing view name raises an error.
    """
    with ExitStack() as stack:
        for name, df in tables.items():
            df.createTempView(name)
            stack.callback(spark.catalog.dropTempView, name)
        if not parameters or isinstance(parameters, dict):
            return spark.sql(query, args=parameters)
        # Spark 4.1.2 binds a list of more than four values out of order. A USING clause preserves their order.
        named_args = {
            f"value_{position}": value for position, value in enumerate(parameters)
        }
        markers = ", ".join(f":{name}" for name in named_args)
        return spark.sql(
            f"EXECUTE IMMEDIATE :statement USING {markers}",
            args={"statement": query, **named_args},
        )
