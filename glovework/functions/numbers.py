"""Column expressions for parsing numbers and durations from strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, split, trim, when

from glovework.functions.text import Text, as_column, matches_pattern, is_non_empty

NUMBER_PATTERN = r"-?[0-9]{1,9}(?:\.[0-9]+)?"
CLOCK_PATTERN = r"[0-9]{1,9}(?::[0-9]{2})?"


def is_number(text: Text) -> Column:
    """Return true for plain decimal notation. Rejects `0,4`, `1e3` and `NaN`, which a cast may accept."""
    return matches_pattern(text, NUMBER_PATTERN)


def is_invalid_number(text: Text) -> Column:
    """Return true if the text is non-empty but not a valid number."""
    return is_non_empty(text) & ~is_number(text)


def read_number(text: Text) -> Column:
    """Parse the text as a double."""
    return when(is_number(text), as_column(text).cast("double"))


def read_integer(text: Text) -> Column:
    """Parse the text as an int, rounding half away from zero: `12.5` becomes 13."""
    return when(is_number(text), as_column(text).cast("decimal(10,0)").cast("int"))


def parse_numeric(text: Text, data_type: str) -> Column:
    """Parse the text as `int` or `double`, according to the column's declared type."""
    return {"int": read_integer, "double": read_number}[data_type](text)


def parse_clock_seconds(text: Text) -> Column:
    """Parse a `minutes[:seconds]` duration into seconds: `125:30` becomes 7530 and `125` becomes 7500."""
    parts = split(trim(text), ":")
    minutes, seconds = (get(parts, position).try_cast("bigint") for position in (0, 1))
    return when(
        matches_pattern(text, CLOCK_PATTERN), minutes * 60 + coalesce(seconds, lit(0))
    )


def clock_minutes(text: Text) -> Column:
    """Parse a `minutes[:seconds]` duration into fractional minutes: `125:30` becomes 125.5."""
    return parse_clock_seconds(text) / 60
