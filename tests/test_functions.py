"""Tests for column functions on hand-picked strings, with ANSI mode on and off."""

from datetime import date, datetime
from functools import partial

import pytest
from pyspark.sql.functions import array, col, lit

from glovework.functions import dates, football, links, names, numbers, text
from tests.support import make_df, rows

INVALID_NUMBERS = dict.fromkeys(
    ["", " ", "0,4", "1e3", "NaN", "+1", ".5", "5.", "1234567890", "3\n", "٣", None]
)

CASES = {
    "number": (
        numbers.read_number,
        {"1.60": 1.6, " -3 ": -3.0, "007": 7.0} | INVALID_NUMBERS,
    ),
    "integer": (
        numbers.read_integer,
        {
            "12.0": 12,
            "12.5": 13,
            "-12.5": -13,
            "999999999.5": 10**9,
            "0.4" + "9" * 60: 0,
        }
        | INVALID_NUMBERS,
    ),
    "ice time": (
        numbers.clock_minutes,
        {"125:30": 125.5, " 125 ": 125.0, "1:5": None, "-1": None, "1:": None},
    ),
    "date": (
        dates.read_date,
        {
            " 2024-02-29 ": date(2024, 2, 29),
            "2023-02-29": None,
            "2024-1-5": None,
            "0000-01-01": None,
        },
    ),
    "birth date": (
        dates.read_birth_date,
        dict.fromkeys(["03.04.2008", "3.4.2008", "2008-04-03"], date(2008, 4, 3))
        | {"31.02.2010": None},
    ),
    "file date": (
        dates.file_date,
        dict.fromkeys(["a_b_2024-10-28.old.parquet", "2024-10-28"], date(2024, 10, 28))
        | {"a.b_2024-10-28": None},
    ),
    "English time": (
        dates.read_english_time,
        {" mAR 10, 2024 2:30:00 ": datetime(2024, 3, 10, 2, 30)}
        | {"Oct 07, 2024 17:30:05": datetime(2024, 10, 7, 17, 30, 5)}
        | dict.fromkeys(
            [
                "Sep 31, 2024 9:30:00",
                "Okt 7, 2024 9:30:00",
                "Oct  7, 2024 9:30:00",
                "2024-10-07 17:30:00",
            ]
        ),
    ),
    "day first": (
        partial(dates.read_start_time, day_first=True),
        dict.fromkeys(
            ["07/10/2024 17:30:00", "2024-10-07 17:30:00"],
            datetime(2024, 10, 7, 17, 30),
        ),
    ),
    "month first": (
        partial(dates.read_start_time, day_first=False),
        {
            "07/10/2024 17:30:00": datetime(2024, 7, 10, 17, 30),
            "13/10/2024 17:30:00": None,
        },
    ),
    "time of day": (
        lambda c: dates.time_of_day(dates.read_english_time(c)),
        {"Mar 10, 2024 2:30:00": "02:30:00"},
    ),
    "week start": (
        dates.week_start,
        {"2024-10-07": date(2024, 10, 7), "2025-01-05": date(2024, 12, 30)},
    ),
    "home goals": (
        football.home_goals,
        {"2–1": 2, "(4) 1–0 (3)": 1, "2-1": None, "2 – 1": None, "1–2–3": None},
    ),
    "away goals": (
        football.away_goals,
        {"2–1": 1, "(4) 1–0 (3)": 0, "2–": None, "1–1000": None, None: None},
    ),
    "shootout": (
        football.label_shootout,
        {"penalty kicks": "Penalty Shootout", "Penalty": "Penalty", None: None},
    ),
    "minute": (football.read_minute, {"45+2": 45, "120+1": 120, "7": 7, "+2": None}),
    "penalty": (
        football.is_penalty,
        {"Ada (pen)": True, "Ada (pen) ": False, "Ada (og)": False},
    ),
    "shooter": (
        football.without_annotation,
        {"Ada Muster  (pen)": "Ada Muster", " Ada": " Ada", "(pen)": ""},
    ),
    "link id": (
        partial(links.link_id, path=links.MATCH_PATH),
        {"/en/matches/ab12/A-B": "ab12", "x/en/matches/a/b/c": "a/b"}
        | dict.fromkeys(
            ["/en/matches/ab12", "/en/matches//x", "/en/squads/ab12/x", None]
        ),
    ),
    "has link id": (
        partial(links.has_link_id, path=links.MATCH_PATH),
        dict.fromkeys(
            ["/en/matches/ab12/A-B", "x/en/matches/a/b/c", "/en/matches///"], True
        )
        | dict.fromkeys(
            ["/en/matches/ab12", "/en/matches//x", "/en/squads/ab12/x", None], False
        ),
    ),
    "sibling": (
        partial(links.sibling_url, leaf="schedule/"),
        {"/a/1/x": "/a/1/schedule/", "/a/": "/a/schedule/"},
    ),
    "country code": (
        text.without_last_word,
        {"Alpha City eng": "Alpha City", "Solo": "Solo", "Ends ": "Ends"},
    ),
    "label": (
        lambda label: array(*text.split_label(label, "|")),
        {
            "DEF|Block": ["DEF", "Block"],
            "DEF|a|b": ["DEF", "a|b"],
            "DEF": ["DEF", None],
            None: [None, None],
        },
    ),
    "age level": (
        text.age_level,
        {"Club, Youth, U17": "U17", "Club,U15": "Club,U15", None: None},
    ),
    "extension": (text.file_extension, {"a.tar.GZ": "gz", "plain": None, "dot.": ""}),
    "full name": (
        lambda first: text.full_name(first, lit("Muster")),
        {"Ada": "Ada Muster", None: None},
    ),
    "initials": (
        lambda first: text.initials(first, lit("muster")),
        {"Élmar": "Ém", "🧤x": "🧤m", None: None},
    ),
    "folded name": (
        names.folded_name,
        dict.fromkeys(
            ["Jørvón O'Iskić", "OISKIC,  Jorvon ", "Jorvón Oiskić"], "jorvon oiskic"
        ),
    ),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("case", CASES)
def test_column_function_returns_expected_values(spark, configure, case, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    function, expected = CASES[case]
    input_df = make_df(spark, "text string", [(value,) for value in expected])
    assert dict(rows(input_df.select("text", function(col("text"))))) == expected
