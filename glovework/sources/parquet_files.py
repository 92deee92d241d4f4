"""Parse Parquet files whose column names and types vary by file.

Spark's schema merging fails when one file stores a column as a string and another as a number, so each file is
read with its own schema and its values are returned as strings. Arrow casts them one column at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from glovework.sources.decoding import CHUNK_ROWS, decode_column, split_into_chunks

_PARSED_SCHEMA = """
    header array<string>, stored_types array<string>, first_row bigint, rows array<array<string>>, problem string"""


def parse_parquet(files: DataFrame, *, rows: bool = True) -> DataFrame:
    """Replace `content` with chunks of string `rows` plus `header` and `stored_types`, or an error in `problem`.

    Each stored type is `string`, `integer`, `float` or `other`. `rows=False` validates the files but omits their rows.
    """
    return decode_column(files, "content", _PARSED_SCHEMA, _read_file, with_rows=rows)


def _read_file(content: bytes | None, with_rows: bool) -> Iterator[dict]:
    """Decode a file one chunk at a time, validating all of it first so that a corrupt file emits no rows."""
    try:
        file = pq.ParquetFile(pa.BufferReader(content or b""))
        for batch in file.iter_batches(CHUNK_ROWS, use_threads=False):
            batch.validate(full=True)
    except (pa.ArrowException, OSError):
        yield from split_into_chunks(problem="not readable Parquet")
        return
    schema, first_row = file.schema_arrow, 0
    metadata = {
        "header": schema.names,
        "stored_types": [_get_type_family(data_type) for data_type in schema.types],
    }
    for batch in (
        file.iter_batches(CHUNK_ROWS, use_threads=False)
        if with_rows and schema.names
        else ()
    ):
        yield {**metadata, "first_row": first_row, "rows": _to_string_rows(batch)}
        first_row += len(batch)
    if not first_row:
        yield from split_into_chunks(**metadata)


def _to_string_rows(batch: pa.RecordBatch) -> pa.Array:
    column_major = pa.concat_arrays(
        [_cast_to_string(column) for column in batch.columns]
    )
    row_major = column_major.take(
        np.arange(len(column_major)).reshape(batch.num_columns, -1).T.ravel()
    )
    return pa.ListArray.from_arrays(
        np.arange(len(batch) + 1) * batch.num_columns, row_major
    )


def _get_type_family(data_type: pa.DataType) -> str:
    if pa.types.is_dictionary(data_type):
        data_type = data_type.value_type
    if data_type in (pa.string(), pa.large_string(), pa.string_view()):
        return "string"
    if pa.types.is_integer(data_type):
        return "integer"
    return "float" if pa.types.is_floating(data_type) else "other"


def _cast_to_string(values: pa.Array) -> pa.Array:
    if pa.types.is_boolean(values.type):
        return pc.if_else(values, "True", "False")
    if pa.types.is_floating(values.type):
        return _expand_scientific_notation(values.cast(pa.float64()))
    try:
        return values.cast(pa.string())
    except pa.ArrowException:
        # Arrow cannot cast nested values or raw bytes to strings.
        return pa.array(
            [None if value is None else str(value) for value in values.to_pylist()],
            pa.string(),
        )


def _expand_scientific_notation(numbers: pa.Array) -> pa.Array:
    """Format finite numbers as plain decimal strings. Only very small and very large values need reformatting."""
    strings = pc.if_else(pc.is_finite(numbers), numbers, None).cast(pa.string())
    has_exponent = pc.match_substring(strings, "e").fill_null(False)
    expanded = [
        format(Decimal(text), "f") for text in strings.filter(has_exponent).to_pylist()
    ]
    return (
        pc.replace_with_mask(strings, has_exponent, pa.array(expanded))
        if expanded
        else strings
    )
