"""Row hashing and streaming deduplication."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, ifnull, lit, octet_length, sha2, unhex

from glovework.operators.reshape import quoted


def row_digest(df: DataFrame) -> Column:
    """Return a 32-byte SHA-256 digest of all columns. Nulls and empty strings hash differently."""
    string_cols = [F.col(quoted(name)).cast("string") for name in df.columns]
    # Length-prefix each value so that different rows never have the same encoding.
    parts = [
        part
        for col in string_cols
        for part in (ifnull(octet_length(col), lit(-1)).cast("string"), col)
    ]
    return unhex(sha2(concat_ws(":", *parts), 256))


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows from a stream.

    Unlike batch deduplication, streaming deduplication shuffles every duplicate to the task that holds the row's
    state. Each Arrow batch is therefore deduplicated before the shuffle, so a hot key does not create a straggler.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(
        deduplicate_batches, stream.schema.toNullable()
    ).dropDuplicates()
