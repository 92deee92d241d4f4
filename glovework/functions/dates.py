"""Date and timestamp parsing helpers, all independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    find_in_set,
    lit,
    lower,
    regexp_replace,
    substring,
    substring_index,
    trim,
    trunc,
    when,
)

from glovework.functions.text import Text, matches_pattern

MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

_YEAR = "(?!0000)[0-9]{4}"
_TIME = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
_ISO_DATE = _YEAR + "-[0-9]{2}-[0-9]{2}"
_DOTTED_DATE = rf"([0-9][0-9]?)\.([0-9][0-9]?)\.({_YEAR})"
_SLASHED_TIME = f"([0-9][0-9])/([0-9][0-9])/({_YEAR}) ({_TIME})"
_ENGLISH_TIME = f"[A-Za-z]{{3}} [0-9][0-9]?, {_YEAR} [0-9][0-9]?:[0-9][0-9]:[0-9][0-9]"


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a `timestamp_ntz` literal with the wall-clock time of `timestamp`."""
    return lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def read_date(text: Text) -> Column:
    """Parse an ISO date such as `2024-08-23`; invalid dates return null."""
    return when(matches_pattern(text, _ISO_DATE), trim(text).try_cast("date"))


def read_birth_date(text: Text) -> Column:
    """Parse an ISO date or a day-first date such as `03.04.2008` or `3.4.2008`."""
    day_first_date = regexp_replace(trim(text), _DOTTED_DATE, "$3-$2-$1").try_cast(
        "date"
    )
    return when(matches_pattern(text, _DOTTED_DATE), day_first_date).otherwise(
        read_date(text)
    )


def file_date(file_name: Text) -> Column:
    """The date that ends a file's base name, as in `goalie_stats_2024-10-28.parquet`."""
    return read_date(substring_index(substring_index(file_name, ".", 1), "_", -1))


def read_english_time(text: Text) -> Column:
    """A timestamp written as `Oct 7, 2024 9:30:00`, in any case."""
    month_and_day, year_and_time = (
        substring_index(trim(text), ", ", side) for side in (1, -1)
    )
    month = find_in_set(lower(substring(month_and_day, 1, 3)), lit(",".join(MONTHS)))
    iso_text = concat(
        concat_ws(
            "-",
            substring(year_and_time, 1, 4),
            month.cast("string"),
            substring(month_and_day, 5, 2),
        ),
        substring(year_and_time, 5, 9),
    )
    return when(
        matches_pattern(text, _ENGLISH_TIME), iso_text.try_cast("timestamp_ntz")
    )


def read_start_time(text: Text, *, day_first: bool) -> Column:
    """Parse a session start time in English, ISO or slash-separated format; `day_first` disambiguates `07/10/2024`."""
    iso_text = regexp_replace(
        trim(text), _SLASHED_TIME, "$3-$2-$1 $4" if day_first else "$3-$1-$2 $4"
    )
    is_numeric = matches_pattern(text, f"{_ISO_DATE} {_TIME}|{_SLASHED_TIME}")
    return coalesce(
        read_english_time(text), when(is_numeric, iso_text.try_cast("timestamp_ntz"))
    )


def time_of_day(timestamp: Column) -> Column:
    """Extract the `HH:mm:ss` part of a timestamp without time zone."""
    return substring(timestamp.cast("string"), 12, 8)


def year_month(day: Column) -> Column:
    """Format a date or timestamp as `yyyy-MM`, e.g. `2024-10`."""
    return substring(day.cast("string"), 1, 7)


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return trunc(day.cast("date"), "week")
