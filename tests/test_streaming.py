"""Tests that streaming output matches the batch result regardless of arrival order or which write fails."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit, pmod, xxhash64

from glovework.operators.waves import split_by_arrival
from glovework.sinks.table import Table
from glovework.sources.tables import read_table
from glovework.streaming import football, hockey, sql, youth
from glovework.streaming.runner import STATE_STORE_CONFIG, catch_up, replay
from tests.builders import BASE_TIMESTAMP, make_match_page, make_shot_row, make_pages_df
from tests.support import assert_matches_sql, make_df, rows, run_sql


def split_into_unordered_batches(df, *key_cols):
    """Hash-partition `df` into two batches in arbitrary order, keeping rows with the same `key_cols` together."""
    return [
        df.filter(pmod(xxhash64(*key_cols), lit(2)) == bucket) for bucket in range(2)
    ]


@pytest.fixture
def source(spark, awkward_data_dir):
    return partial(read_table, spark, awkward_data_dir)


@pytest.fixture(params=["old rows remain", "old rows dropped"])
def check(request, warehouse, awkward_data_dir, tmp_path, monkeypatch):
    """Process two batches, crash just after a table write in the second, resume, and compare with the reference SQL."""

    def assert_recovers(
        job, batches_by_source, output_table, expected_sql, crash_after=None
    ):
        original_drop = Table._drop

        def failing_drop(table, partitions):
            should_fail = table.spec.name == (crash_after or output_table)
            if not should_fail or request.param == "old rows dropped":
                original_drop(table, partitions)
            if should_fail:
                raise OSError("power cut")

        def write_batch(batch_index):
            for name, batches in batches_by_source.items():
                batches[batch_index].write.parquet(
                    f"{tmp_path}/landing/{name}", mode="append"
                )

        run_stream = partial(
            catch_up,
            job,
            list(batches_by_source),
            f"{tmp_path}/landing",
            f"{tmp_path}/progress",
            warehouse,
        )
        write_batch(0)
        run_stream()
        write_batch(1)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(Table, "_drop", failing_drop)
            run_stream()
        run_stream()
        columns, _ = run_sql(expected_sql, awkward_data_dir)
        assert_matches_sql(
            warehouse.read(output_table).select(columns), expected_sql, awkward_data_dir
        )

    return assert_recovers


def test_new_matches(source, check):
    batches = {
        "fixture_extracts": split_by_arrival(
            source("fixture_extracts"), "inserted_timestamp", 2
        )
    }
    check(football.new_matches, batches, "scores", sql.FIRST_SEEN_SCORES_SQL)


@pytest.mark.parametrize("crash_after", ["standings", "latest_listings"])
def test_standings(source, check, crash_after):
    batches = {
        "fixture_extracts": split_into_unordered_batches(
            source("fixture_extracts"), "extract_id", "row_pos"
        )
    }
    check(
        football.standings, batches, "standings", sql.CURRENT_STANDINGS_SQL, crash_after
    )


@pytest.mark.parametrize("crash_after", ["goalie_history", "goalie_uploads"])
def test_goalie_history(source, check, crash_after):
    batches = {
        "goalie_rows": split_into_unordered_batches(
            source("goalie_rows"), "league_id", "file_name", "uploaded_at"
        )
    }
    check(
        hockey.goalie_snapshots,
        batches,
        "goalie_history",
        sql.GOALIE_HISTORY_SQL,
        crash_after,
    )


def test_weekly_attendance_with_duplicates_across_batches(spark, source, check):
    attendance_df = source("attendance_rows")
    batches = {
        "attendance_rows": [
            split_into_unordered_batches(attendance_df, "person", "received_at")[0],
            attendance_df,
        ]
    }
    check(
        youth.weekly_attendance, batches, "weekly_attendance", sql.WEEKLY_ATTENDANCE_SQL
    )
    assert not any(spark.conf.get(key, None) for key in STATE_STORE_CONFIG)


@pytest.mark.parametrize("crash_after", ["shots_faced", "shots_waiting"])
def test_joins_shots_and_keepers_across_batches(source, check, crash_after):
    batches = {
        "shot_rows": split_into_unordered_batches(source("shot_rows"), "match_id"),
        "keeper_rows": split_into_unordered_batches(source("keeper_rows"), "match_id")[
            ::-1
        ],
    }
    job = partial(
        football.shots_with_keepers,
        hosts=football.get_home_teams(source("fixture_extracts")),
    )
    check(job, batches, "shots_faced", sql.SHOTS_FACED_SQL, crash_after)


def test_upload_without_goalies_clears_snapshot_despite_late_data(spark, warehouse):
    def process_upload(hour, player, file_name="x_2024-10-28.parquet"):
        record = {
            "league_id": 1,
            "file_name": file_name,
            "uploaded_at": BASE_TIMESTAMP.replace(hour=hour),
            "player": player,
        }
        hockey.update_history(make_df(spark, "goalie_rows", [record]), warehouse)
        return rows(warehouse.read("goalie_history"), "player")

    assert process_upload(1, "Ada") == [("Ada",)]
    assert process_upload(1, "Bo", "y_2024-10-28.parquet") == [("Ada",), ("Bo",)]
    assert process_upload(3, "League Average") == []
    assert process_upload(2, "Late") == []
    assert process_upload(4, "Undated", "latest.parquet") == []
    assert warehouse.read("goalie_history_quarantine").count() == 1


def test_stale_match_page_fetch_is_ignored(spark, warehouse):
    full_page = make_match_page(
        [
            make_shot_row("Ada", "h"),
            [""] * 13,
            make_shot_row("Bo", "a", outcome="Saved"),
        ],
        away=["X", "Y"],
    )
    url_a = "/en/matches/a/x"
    url_b = "/en/matches/b/x"
    pages = [
        (url_a, make_match_page([])),
        (url_b, full_page),
        (url_a, full_page),
        (url_b, "429"),
        (url_a, None),
    ]
    pages_df = make_pages_df(spark, *pages)
    batches = [
        pages_df.filter("page_id IN (1, 2)"),
        pages_df.filter("page_id NOT IN (1, 2)"),
    ]
    replay(football.match_pages, {"football_pages": batches}, warehouse)
    summaries = rows(
        warehouse.read("match_pages"),
        "match_id",
        "page_id",
        "keepers",
        "shots",
        "goals",
    )
    assert summaries == [("a", 2, 3, 2, 1), ("b", 3, None, None, None)]
