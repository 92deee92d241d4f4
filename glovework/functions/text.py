"""String helpers for empty values, names and file names."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    contains,
    get,
    isnotnull,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_replace,
    rlike,
    split,
    substring,
    substring_index,
    when,
)

Text = Column | str


def as_column(text: Text) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(text) if isinstance(text, str) else text


def is_non_empty(text: Text) -> Column:
    """Return true unless the text is null or empty; never null."""
    return isnotnull(text) & (octet_length(text) > 0)


def blank_to_null(text: Text) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def matches_pattern(text: Text, pattern: str) -> Column:
    """Return true if the entire text matches `pattern`, ignoring leading and trailing spaces."""
    return rlike(text, lit(rf"\A *(?:{pattern}) *\z"))


def full_name(first_name: Text, last_name: Text) -> Column:
    """Concatenate the first and last name with a space; null if either is null."""
    return concat(first_name, lit(" "), last_name)


def initials(first_name: Text, last_name: Text) -> Column:
    """Concatenate the first character of each name; null if either is null."""
    return concat(substring(first_name, 1, 1), substring(last_name, 1, 1))


def without_last_word(text: Text) -> Column:
    """Remove the last space and everything after it; text without a space is unchanged."""
    return regexp_replace(text, r" [^ ]*\z", "")


def split_label(label: Text, separator: str) -> tuple[Column, Column]:
    """Split a label on the first `separator`; the second part is null if there is no separator."""
    parts = split(label, re.escape(separator), 2)
    return get(parts, 0), get(parts, 1)


def age_level(team: Text) -> Column:
    """Extract the age-level suffix from a youth team name: `Club, U17` returns `U17`."""
    return substring_index(team, ", ", -1)


def file_extension(file_name: Text) -> Column:
    """Return the lowercase extension after the last dot; null if there is no dot."""
    return when(
        contains(file_name, lit(".")), lower(substring_index(file_name, ".", -1))
    )
