"""Parse CSV files whose delimiter and header vary by file.

Spark's CSV reader applies one delimiter and one header to all files, which silently swaps reordered columns.
"""

from __future__ import annotations

import csv
import io
from collections import Counter
from collections.abc import Iterator
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import get

from glovework.sources.decoding import decode_column, split_into_chunks

# Candidate delimiters, in tie-breaking order.
DELIMITERS = (",", ";", "\t", "|")

_CHUNK_SCHEMA = """
    delimiter string, header array<array<string>>, row_count bigint, first_row bigint, rows array<array<string>>,
    problem string"""


def parse_csv(
    files: DataFrame,
    *,
    header_records: int = 1,
    delimiter: str | None = None,
    skip_lines: int = 0,
) -> DataFrame:
    """Replace `content` with chunks of parsed `rows`, or with a parse error in `problem`.

    Every chunk includes the file's `header` records, `row_count` and `delimiter`. The delimiter defaults to the
    most frequent candidate in the first line after `skip_lines`. Empty lines are skipped, records are padded to
    the width of the first record, and empty fields become null.
    """
    options = {
        "header_records": header_records,
        "delimiter": delimiter,
        "skip_lines": skip_lines,
    }
    return decode_column(files, "content", _CHUNK_SCHEMA, _read_file, **options)


def header_record(position: int = 0) -> Column:
    """Return a parsed file's header record at `position`, or null if there is none."""
    return get("header", position)


def _read_file(
    content: bytes | None, header_records: int, delimiter: str | None, skip_lines: int
) -> Iterator[dict]:
    content = content or b""
    csv.field_size_limit(max(csv.field_size_limit(), len(content)))

    def iter_lines() -> Iterator[str]:
        return islice(
            io.TextIOWrapper(io.BytesIO(content), "utf-8-sig", newline="\n"),
            skip_lines,
            None,
        )

    def iter_records() -> Iterator[list[str]]:
        return filter(None, csv.reader(iter_lines(), delimiter=delimiter, strict=True))

    # Validate the whole file first so that a malformed file emits no rows.
    try:
        delimiter = delimiter or max(DELIMITERS, key=next(iter_lines(), "").count)
        width_counts = Counter(map(len, iter_records()))
    except UnicodeDecodeError:
        return split_into_chunks(problem="not UTF-8")
    except csv.Error:
        return split_into_chunks(problem="broken quoting or line ends")
    if not width_counts:
        return split_into_chunks(problem="empty file")
    width = len(next(iter_records()))
    if max(width_counts) > width:
        return split_into_chunks(problem="record longer than the first")

    padded = (
        [field or None for field in fields] + [None] * (width - len(fields))
        for fields in iter_records()
    )
    header = list(islice(padded, header_records))
    return split_into_chunks(
        padded,
        delimiter=delimiter,
        header=header,
        row_count=width_counts.total() - len(header),
    )
