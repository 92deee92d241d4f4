"""Shared helpers for corpus operators: text sanitization, word patterns and Arrow UDF wrappers."""

from __future__ import annotations

import gc
import pickle
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    xxhash64,
)
from pyspark.sql.pandas.group_ops import PandasCogroupedOps
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from glovework.runtime import make_task_function, make_unique_name

# Matches runs of anything except ASCII whitespace, consistent with `bytes.split`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Pre-tokenization pattern for byte-level BPE, applied before merges.
BYTE_LEVEL_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = 1 << 20


def sanitized_text() -> Column:
    """Return `text` with nulls converted to empty strings and invalid UTF-8 to replacement characters."""
    return make_valid_utf8(coalesce(col("text"), lit("")))


def word_count() -> Column:
    """Return the number of words in `text`."""
    return regexp_count(sanitized_text(), lit(WORD_PATTERN)).cast("long")


def row_hash(seed: int = 0) -> Column:
    """Return a seeded hash of `doc_id` and `text`, for use as a deterministic random number per document."""
    return xxhash64(lit(seed), col("doc_id").cast("long"), "text")


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Cap the Arrow batch size in bytes unless already configured; a batch of 10,000 texts can be gigabytes."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _MAX_BATCH_BYTES)


def make_batch_udf(
    spark: SparkSession,
    batch_fn: Callable[[pa.Array], pa.Array],
    return_type: DataType | str,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from `batch_fn`, which may capture a model or vocabulary of bounded size.

    The function is broadcast. Each Python worker deserializes it once and reuses it, with its caches, across tasks.
    """
    limit_arrow_batch_bytes(spark)
    broadcast_state = spark.sparkContext.broadcast(
        {"packed": cloudpickle.dumps(make_task_function(batch_fn))}
    )

    def run(values: pa.Array) -> pa.Array:
        cache = broadcast_state.value
        if "function" not in cache:
            # The previous job's model has reference cycles and would otherwise stay in memory alongside this one.
            gc.collect()
            cache["function"] = pickle.loads(cache["packed"])
        return cache["function"](values)

    # Mark as nondeterministic so Spark does not inline the UDF into a downstream filter and evaluate it twice.
    return arrow_udf(run, return_type).asNondeterministic()


def with_fields(
    df: DataFrame, input_col: Column, row_fn: Callable[..., tuple], schema: str
) -> DataFrame:
    """Apply `row_fn` to each value of `input_col`, adding or replacing the columns in the DDL `schema`."""
    arrow_type = to_arrow_type(StructType.fromDDL(schema))

    def process_batch(values: pa.Array) -> pa.Array:
        return pa.array([row_fn(value) for value in values.to_pylist()], arrow_type)

    return with_batch_fields(df, input_col, process_batch, schema)


def with_batch_fields(
    df: DataFrame,
    input_col: Column,
    batch_fn: Callable[[pa.Array], pa.Array],
    schema: str,
) -> DataFrame:
    """Like `with_fields`, but `batch_fn` takes a batch of values and returns one struct per value."""
    struct_type = StructType.fromDDL(schema)
    result_col = make_unique_name("fields")
    result_df = df.withColumn(
        result_col, make_batch_udf(df.sparkSession, batch_fn, struct_type)(input_col)
    )
    return result_df.withColumns(
        {name: col(result_col)[name] for name in struct_type.names}
    ).drop(result_col)


def apply_per_group(
    groups: GroupedData | PandasCogroupedOps,
    group_fn: Callable[..., pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `group_fn(key, table)` to each single-key group, or `group_fn(key, left, right)` to each cogroup.

    Each group is loaded into memory, so the caller must bound its size.
    """
    task_fn = make_task_function(group_fn)
    if isinstance(groups, GroupedData):
        return groups.applyInArrow(
            lambda key, table: task_fn(key[0].as_py(), table), schema
        )
    return groups.applyInArrow(
        lambda key, left, right: task_fn(key[0].as_py(), left, right), schema
    )
