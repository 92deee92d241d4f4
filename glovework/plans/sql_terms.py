"""DuckDB expressions for parsing raw text. The `sql` modules build their statements from these."""


def parse_double(text: str) -> str:
    """Return SQL that parses a plain decimal string as a double."""
    return f"CAST({_numeric_text_or_null(text)} AS DOUBLE)"


def parse_integer(text: str) -> str:
    """Return SQL that parses a plain decimal string as an integer, rounding half away from zero."""
    return f"CAST(round(CAST({_numeric_text_or_null(text)} AS DECIMAL(38, 28))) AS INTEGER)"


def day(text: str) -> str:
    """Return SQL that parses an ISO date."""
    return f"TRY_CAST({_match_or_null(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')} AS DATE)"


def parse_birth_date(text: str) -> str:
    """Return SQL that parses a date in ISO or `day.month.year` format."""
    dotted_text = _match_or_null(text, "[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}")
    return (
        f"coalesce({day(text)}, CAST(try_strptime({dotted_text}, '%d.%m.%Y') AS DATE))"
    )


def parse_file_date(file_name: str) -> str:
    """Return SQL that parses the date suffix of a file's base name."""
    return day(f"split_part(split_part({file_name}, '.', 1), '_', -1)")


def parse_english_timestamp(text: str) -> str:
    """A timestamp such as `Oct 7, 2024 9:30:00`."""
    english_text = _match_or_null(
        text, "[A-Za-z]{3} [0-9]{1,2}, [0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2}"
    )
    return f"try_strptime({english_text}, '%b %d, %Y %H:%M:%S')"


def parse_start_time(text: str, *, day_first: bool) -> str:
    """Return SQL that parses a timestamp in English, ISO or slash-separated format."""
    numeric_text = _match_or_null(
        text,
        "([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4}) [0-9]{2}:[0-9]{2}:[0-9]{2}",
    )
    slash_format = "%d/%m/%Y" if day_first else "%m/%d/%Y"
    return f"coalesce({parse_english_timestamp(text)}, try_strptime({numeric_text}, ['%Y-%m-%d %H:%M:%S', '{slash_format} %H:%M:%S']))"


def parse_duration_seconds(text: str) -> str:
    """Return SQL that converts a `minutes[:seconds]` duration to total seconds."""
    parts = f"string_split({_match_or_null(text, '[0-9]{1,9}(:[0-9]{2})?')}, ':')"
    return (
        f"(CAST({parts}[1] AS BIGINT) * 60 + coalesce(CAST({parts}[2] AS BIGINT), 0))"
    )


def extract_link_id(href: str, section: str) -> str:
    """Return SQL that extracts the ID from a link to the site's `matches`, `squads` or `players` section."""
    return f"nullif(regexp_extract({href}, '(?s)/en/{section}/(.*)/', 1), '')"


def _numeric_text_or_null(text: str) -> str:
    return _match_or_null(text, "-?[0-9]{1,9}([.][0-9]+)?")


def _match_or_null(text: str, pattern: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({text}, ' '), '{pattern}') THEN trim({text}, ' ') END"
