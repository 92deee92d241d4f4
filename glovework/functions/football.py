"""Column expressions for parsing football scores, match minutes and penalty annotations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    endswith,
    isnotnull,
    lit,
    regexp_extract,
    rlike,
    rtrim,
    substring_index,
    when,
)

from glovework.functions.numbers import read_integer
from glovework.functions.text import Text

# Capture the numbers adjacent to the first en dash, which excludes the shootout score in `(4) 1–1 (3)`.
_SCORE_PATTERN = r"\A(?:[^–]* )?([0-9]{1,3})–([0-9]{1,3})(?: |\z)"


def is_valid_score(score: Text) -> Column:
    """Return true if both teams' goals can be parsed; never null."""
    return isnotnull(score) & rlike(score, lit(_SCORE_PATTERN))


def home_goals(score: Text) -> Column:
    """Extract the home team's goals, excluding any shootout."""
    return regexp_extract(score, _SCORE_PATTERN, 1).try_cast("int")


def away_goals(score: Text) -> Column:
    """Extract the away team's goals, excluding any shootout."""
    return regexp_extract(score, _SCORE_PATTERN, 2).try_cast("int")


def match_points(goals_for: Column, goals_against: Column) -> Column:
    """Return 3 points for a win, 1 for a draw and 0 otherwise."""
    return (
        when(goals_for > goals_against, 3)
        .when(goals_for == goals_against, 1)
        .otherwise(0)
    )


def label_shootout(notes: Column) -> Column:
    """Normalize match notes containing `penalty` to `Penalty Shootout`."""
    return when(notes.contains("penalty"), "Penalty Shootout").otherwise(notes)


def strip_added_time(minute: Text) -> Column:
    """Strip the added-time suffix: `45+2` becomes `45`."""
    return substring_index(minute, "+", 1)


def read_minute(minute: Text) -> Column:
    """Parse the match minute, ignoring added time. Extra-time minutes exceed 90."""
    return read_integer(strip_added_time(minute))


def is_penalty(player: Text) -> Column:
    """Return true if the shooter's name ends with `(pen)`."""
    return endswith(player, lit("(pen)"))


def without_annotation(player: Text) -> Column:
    """Return the name before any parenthesized annotation, so each player has a consistent name."""
    return rtrim(substring_index(player, "(", 1))


def is_on_target(outcome: Column) -> Column:
    """Return true if the shot resulted in a goal or a save."""
    return outcome.isin("Goal", "Saved")


def defending_side(team_id: Column, home_id: Column) -> Column:
    """Return the side defending a team's shots; any team other than the home team is treated as the away team."""
    return when(team_id == home_id, "away").otherwise("home")
