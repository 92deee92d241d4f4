"""Shared decoding utilities: the only place where stored pages and files are processed in Python.

A file must be decoded sequentially, so a single task reads it. The task emits rows in bounded chunks, which
prevents a large file from becoming one oversized Spark row and lets other tasks share the downstream work.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate, count, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from glovework.runtime import materialize, make_task_function

CHUNK_ROWS = 2000
_CHUNKS_PER_BATCH = 32


class SerializableCache(dict):
    """A cache where `cache[key]` memoizes `loader(key)`, for up to `max_entries` keys of at most `max_key_length`.

    Unlike `lru_cache`, it can be serialized and sent to executors.
    """

    def __init__(
        self, loader: Callable, max_entries: int = 20_000, max_key_length: int = 1000
    ) -> None:
        super().__init__()
        self.read = loader
        self.entries = max_entries
        self.longest = max_key_length

    def __missing__(self, key: Sequence) -> object:
        value = self.read(key)
        if len(self) == self.entries:
            self.clear()
        if len(key) <= self.longest:
            self[key] = value
        return value


def decode_column(
    df: DataFrame,
    input_col: str,
    schema_ddl: str,
    decoder: Callable[..., Iterable[dict]],
    **options: object,
) -> DataFrame:
    """Replace `input_col` with the columns in `schema_ddl`, one row per dict from `decoder(value, **options)`.

    Rows stay in their partitions, other columns pass through, and fields missing from a dict are null. The value of
    an array field may be an Arrow array, which is passed through unchanged.
    """
    decode = make_task_function(decoder, **options)
    passthrough_schema = df.drop(input_col).schema
    decoded_schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(decoded_schema)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = (
                (index, chunk)
                for index, value in enumerate(batch[input_col])
                for chunk in decode(value.as_py())
            )
            while buffer := list(islice(chunks, _CHUNKS_PER_BATCH)):
                passthrough = batch.select(passthrough_schema.names).take(
                    [index for index, _ in buffer]
                )
                arrays = [
                    _to_arrow_array(
                        [chunk.get(field.name) for _, chunk in buffer], field.type
                    )
                    for field in arrow_type
                ]
                yield pa.RecordBatch.from_arrays(
                    passthrough.columns + arrays,
                    passthrough_schema.names + decoded_schema.names,
                )

    return df.mapInArrow(
        decode_batches, StructType(passthrough_schema.fields + decoded_schema.fields)
    )


def split_into_chunks(rows: Iterable = (), **metadata: object) -> Iterator[dict]:
    """Split a file's rows into one or more chunks, each with its `first_row` offset and the `metadata` fields."""
    row_iter = iter(rows)
    for first_row in count(step=CHUNK_ROWS):
        chunk = list(islice(row_iter, CHUNK_ROWS))
        if first_row and not chunk:
            return
        yield {**metadata, "first_row": first_row, "rows": chunk}


def is_first_chunk() -> Column:
    """Return a predicate matching the first chunk of each file. Every file has exactly one."""
    return col("first_row") == 0


def materialize_and_rebalance(chunks: DataFrame) -> DataFrame:
    """Materialize decoded files and repartition all but their first chunks. Single-chunk files are not shuffled."""
    chunks = materialize(chunks)
    remaining_chunks = chunks.where(~is_first_chunk())
    if remaining_chunks.isEmpty():
        return chunks
    return chunks.where(is_first_chunk()).union(
        remaining_chunks.repartition("file_id", "first_row")
    )


def _to_arrow_array(values: list, data_type: pa.DataType) -> pa.Array:
    if not any(isinstance(value, pa.Array) for value in values):
        return pa.array(values, data_type)
    arrays = [pa.array(value or [], data_type.value_type) for value in values]
    offsets = list(accumulate(map(len, arrays), initial=0))
    is_null = pa.array([value is None for value in values])
    return pa.ListArray.from_arrays(
        offsets, pa.concat_arrays(arrays), data_type, mask=is_null
    )
