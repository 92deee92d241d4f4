"""Tests for the football load jobs: reruns, restarts, quarantine and parameters. All pages are synthetic."""

import json
from datetime import datetime

import pytest

from glovework.operators.validation import DataValidationError
from glovework.plans.football import audits, fixtures
from glovework.sinks.table import Table
from glovework.sources.tables import read_tables
from tests.builders import (
    BASE_TIMESTAMP,
    make_fixture_row,
    make_history_page,
    make_match_page,
    make_schedule_page,
    make_shot_row,
    table,
)
from tests.support import make_df, rows

SITE_PAGES = [
    ("/1/history", make_history_page(1, "Liga")),
    ("/2/history", make_history_page(2, "Continental Cup")),
    ("/3/history", make_history_page(3, "Lost League")),
    ("/3/history", "<p>Too many requests."),
    (
        "/en/comps/1/schedule/",
        make_schedule_page(
            make_fixture_row("m1", "2–1"),
            make_fixture_row("m1", "2–1"),
            make_fixture_row("m2", "awarded"),
            make_fixture_row(None, "0–0"),
            make_fixture_row("unplayed", ""),
            make_fixture_row("header", "Score"),
        ),
    ),
    (
        "/en/comps/2/schedule/",
        make_schedule_page(make_fixture_row("c1", "(4) 1–1 (3)", home="x", away="y")),
    ),
    (
        "/en/matches/m1/x",
        make_match_page(
            [
                make_shot_row("Ada (pen)", "h", "90+3"),
                [""] * 13,
                make_shot_row("Bo", "a"),
            ],
            away=["X", "Y"],
        ),
    ),
    ("/en/matches/m2/x", make_match_page(None)),
    (
        "/en/matches/c1/x",
        make_match_page([make_shot_row("Cy", "x")], trailing_tables=1),
    ),
]
LATER_TIMESTAMP = datetime(2024, 11, 1)


def test_team_dimension_prefers_home_name_over_earlier_away_name(spark):
    extract = {
        "extract_id": 1,
        "inserted_timestamp": BASE_TIMESTAMP,
        "competition": "Cup",
    }
    records = [
        {
            **extract,
            "row_pos": 0,
            "home_id": "other",
            "home": "Solo",
            "away_id": "t",
            "away": "B de",
        },
        {
            **extract,
            "row_pos": 5,
            "home_id": "t",
            "home": "A de",
            "away_id": "other",
            "away": "Renamed",
        },
    ]
    teams = fixtures.build_team_dimension(
        make_df(spark, "fixture_extracts", records),
        fixtures.is_in_competitions(["Cup"]),
    )
    assert rows(teams, "team_id", "team_name") == [("other", "Solo"), ("t", "A")]


def test_restate_scores_clears_competition_when_extract_has_no_valid_scores(
    spark, warehouse
):
    fixture_rows = [
        (1, "Liga", "a", "1–0"),
        (2, "Cup", "b", "2–0"),
        (3, "Cup", "b", "abandoned"),
    ]
    columns = ("extract_id", "competition", "match_id", "score")
    records = [
        dict(zip(columns, row), inserted_timestamp=BASE_TIMESTAMP, row_pos=0)
        for row in fixture_rows
    ]
    extracts = make_df(spark, "fixture_extracts", records)
    fixtures.load_scores(extracts, warehouse)
    fixtures.restate_scores(extracts, warehouse, fixtures.is_in_competitions(["Cup"]))
    assert rows(warehouse.read("scores"), "competition") == [("Liga",)] * 2
    ((record, value),) = rows(warehouse.read("scores_quarantine"), "record", "value")
    assert (json.loads(record), value) == ({"match_id": "b"}, "abandoned")


def test_strict_cast_check(spark, awkward_data_dir):
    keeper_rows, shot_rows = read_tables(
        spark, awkward_data_dir, "keeper_rows", "shot_rows"
    )
    with pytest.raises(DataValidationError):
        audits.find_cast_failures(keeper_rows, shot_rows, strict=True)
    valid_shots = make_df(
        spark, "shot_rows", [{"minute_text": "45+2", "xg": "12.0", "psxg": ""}]
    )
    assert audits.find_cast_failures(
        keeper_rows.limit(0), valid_shots, strict=True
    ).isEmpty()
