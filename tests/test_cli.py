"""Tests for the CLI, run in the shared test Spark session."""

import pytest

from glovework.cli import main
from glovework.runtime import make_unique_name
from glovework.sources.tables import read_table
from tests.support import rows


def test_list_prints_available_queries(capsys):
    main(["list"])
    assert "top_scorers" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("extracts", "scores"),
        ("backfill", "shots"),
        ("hockey", "goalie_stats"),
        ("youth", "trainings"),
    ],
)
def test_load_command_populates_table(warehouse, small_data_dir, command, table):
    main([command, "--data", small_data_dir, "--database", warehouse.database])
    assert not warehouse.read(table).isEmpty()


def test_league_load_populates_tables_and_archive(warehouse, small_data_dir, tmp_path):
    main(
        [
            "league",
            "--data",
            small_data_dir,
            "--database",
            warehouse.database,
            "--archive",
            str(tmp_path),
        ]
    )
    assert not warehouse.read("shots").isEmpty() and any(tmp_path.rglob("*.csv"))


def test_stream_processes_available_landing_files(
    spark, warehouse, small_data_dir, tmp_path
):
    read_table(spark, small_data_dir, "fixture_extracts").write.parquet(
        f"{tmp_path}/in/fixture_extracts"
    )
    path_args = ["--landing", f"{tmp_path}/in", "--checkpoint", f"{tmp_path}/progress"]
    main(["stream", "standings", *path_args, "--database", warehouse.database])
    assert not warehouse.read("standings").isEmpty()


def test_exported_snapshots_load_into_another_database(
    warehouse, small_data_dir, tmp_path
):
    export_args = ["--database", make_unique_name("export"), "--output", str(tmp_path)]
    main(["hockey-export", "--data", small_data_dir, *export_args])
    main(["hockey", "--folder", f"{tmp_path}/*", "--database", warehouse.database])
    assert not warehouse.read("goalie_stats").isEmpty()
