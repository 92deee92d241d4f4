"""Tests for the daily hockey job using synthetic pages and files."""

from datetime import date, timedelta

import pytest

from glovework.plans.hockey import export, reports, snapshots
from glovework.sinks.warehouse import Warehouse
from glovework.sources.files import read_folder
from tests.builders import (
    BASE_TIMESTAMP,
    make_drive_files_df,
    make_parquet_bytes,
    table,
)
from tests.support import make_df, rows

MONDAY = date(2024, 10, 28)
TUESDAY = date(2024, 10, 29)
HEADER = ["Player", "Team", "GP", "Shots", "MIN", "G", "A", "PTS", "PIM", "Awards"]


def make_goalie_page(*lines):
    return table(
        [[*line, 0, 0, 0, 0, ""] for line in lines], ["Stats"] * len(HEADER), HEADER
    )


@pytest.fixture
def pages(spark):
    fetches = [
        (1, make_goalie_page(["Ada", "ZEX", 1, 30, "60"])),
        (
            2,
            make_goalie_page(
                ["Ada", "ZEX", 2, "", "125:30"],
                HEADER[:5],
                ["League Average", "", 1, 1, 1],
            ),
        ),
        (3, "<p>Too many requests."),
        (24, None),
    ]
    return make_df(
        spark,
        "hockey_pages",
        [
            (n, 1, "url", BASE_TIMESTAMP + timedelta(hours=n), html)
            for n, html in fetches
        ],
    )


@pytest.fixture
def files(spark):
    legacy_parquet = make_parquet_bytes(
        PLAYER=["Bo", "Bo", None],
        Tm=["ARJ"] * 3,
        GP=[2.5, 3.0, 1.0],
        SA=[9, 9, 9],
        min=["125"] * 3,
    )
    names = [
        "goalie_stats_2024-10-28",
        "goalie_stats_2024-10-29",
        "goalie_stats_2024-10-29.old",
        "goalie_stats_latest",
    ]
    return make_drive_files_df(
        spark,
        "snapshots",
        *[(f"{name}.parquet", legacy_parquet) for name in names],
        ("x_2024-10-30.parquet", legacy_parquet[:50]),
    )


def test_daily_run_is_idempotent_after_partial_run(warehouse, pages, files):
    assert snapshots.save_snapshots(pages, warehouse) == 2
    for _ in range(2):
        assert snapshots.run_daily(pages, files, warehouse) == 3
        history_df = warehouse.read("goalie_stats")
        assert rows(
            history_df,
            "created_date",
            "player",
            "team",
            "games_played",
            "shots",
            "minutes_played",
        ) == [
            (MONDAY, "Ada", "ZEX", 2, None, 125.5),
            (TUESDAY, "Bo", "ARJ", 3, 9, 125.0),
            (TUESDAY, "Bo", "ARJ", 3, 9, 125.0),
        ]
    assert (
        warehouse.read("goalie_snapshots").count()
        == warehouse.read("goalie_snapshots_quarantine").count()
        == 2
    )
    reasons = rows(warehouse.read("goalie_stats_quarantine"), "reason")
    assert reasons == [("no date in file name",), ("not readable Parquet",)]


def test_late_arriving_page_is_stored_as_older_version(warehouse, pages):
    snapshots.save_snapshots(pages.filter("page_id = 2"), warehouse)
    assert snapshots.save_snapshots(pages, warehouse) == 1
    games_df = snapshots.explode_snapshot_cells(
        snapshots.read_latest_versions(warehouse)
    ).filter("column_name = 'GP'")
    assert rows(games_df, "row_pos", "version", "value") == [
        (0, 2, "2"),
        (1, 2, "GP"),
        (2, 2, "1"),
    ]


def test_exported_files_are_standard_parquet_accepted_by_history_load(
    spark, warehouse, pages, tmp_path
):
    case_conflict_html = table([[0] * 7], ["Stats"] * 7, ["GP", "gp", *HEADER[5:]])
    other_drives_df = make_df(
        spark,
        "hockey_pages",
        [
            (50, 2, "url", BASE_TIMESTAMP, case_conflict_html),
            (51, 3, "url", BASE_TIMESTAMP, make_goalie_page()),
        ],
    )
    snapshots.save_snapshots(pages.union(other_drives_df), warehouse)
    first_run, second_run = (
        rows(export.profile_columns(export.export_snapshots(warehouse, str(tmp_path))))
        for _ in range(2)
    )
    file_name = "goalie_stats_2024-10-28.parquet"
    assert first_run == second_run
    assert {
        (1, file_name, 3, "Shots", 3, 2, 2, None),
        (3, file_name, 0, "Player", 0, 0, 0, None),
    } < set(first_run)
    assert sorted(tmp_path.glob("*/*")) == [
        tmp_path / "1" / file_name,
        tmp_path / "3" / file_name,
    ]
    assert spark.read.parquet(str(tmp_path / "1" / file_name)).columns == HEADER[:5]
    assert rows(warehouse.read("goalie_export_quarantine"), "reason") == [
        ("column names differ only in case",)
    ]

    scratch_warehouse = Warehouse.scratch(spark)
    snapshots.rebuild_history(
        read_folder(spark, str(tmp_path / "1"), snapshots.SNAPSHOT_FOLDER),
        scratch_warehouse,
    )
    assert rows(
        scratch_warehouse.read("goalie_stats"), "created_date", "player", "games_played"
    ) == [(MONDAY, "Ada", 2)]


def test_profiling_uses_native_scan_for_exports_with_different_schemas(
    spark, warehouse, tmp_path
):
    special_columns_html = table(
        [["a", "b", "", *[0] * 5], ["c", "b", "d", *[0] * 5]],
        ["Stats"] * 8,
        ["_metadata", *["S`V%"] * 7],
    )
    fetches = [
        (0, 0, "url", BASE_TIMESTAMP, make_goalie_page(["Ada", "ZEX", 1, 30, "60"])),
        (1, 1, "url", BASE_TIMESTAMP, special_columns_html),
    ]
    snapshots.save_snapshots(make_df(spark, "hockey_pages", fetches), warehouse)
    exported_df = export.export_snapshots(warehouse, str(tmp_path / "a+b [c]"))
    profiles_df = export.profile_columns(exported_df)
    assert len(profiles_df.inputFiles()) == 2
    assert set(
        rows(
            profiles_df,
            "drive_id",
            "column_name",
            "row_count",
            "filled",
            "distinct_values",
            "first_value",
        )
    ) > {
        (0, "Player", 1, 1, 1, "Ada"),
        (1, "_metadata", 2, 2, 2, "a"),
        (1, "S`V%", 2, 2, 1, "b"),
        (1, "S`V%.1", 2, 1, 1, None),
    }
    assert rows(export.profile_columns(exported_df.limit(0))) == []


def test_query_history_runs_parameterized_sql(spark):
    upload = {
        "league_id": 1,
        "file_name": "x_2024-10-28.parquet",
        "uploaded_at": BASE_TIMESTAMP,
    }
    lines_df = make_df(
        spark,
        "goalie_rows",
        [{**upload, "player": name, "tm": "ZEX", "so": "2"} for name in ("A", "B")],
    )
    result_df = reports.query_history(
        lines_df,
        "SELECT sum(shutouts) FROM goalie_lines WHERE team = :team",
        team="ZEX",
    )
    assert rows(result_df) == [(4,)]
