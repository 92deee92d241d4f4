"""Check every query that reads pages or files against a pure Python reference implementation."""

from collections import Counter, defaultdict
from datetime import date, datetime

import pytest

from glovework.plans.files import queries as files
from glovework.plans.hockey import queries as hockey
from glovework.plans.youth import queries as youth
from glovework.streaming import queries as streams
from tests.plain import files as plain_files
from tests.plain import pages as plain
from tests.plain.values import extract_link_id
from tests.support import assert_same_rows, read_input

EXPORTS = {
    "goalies": ("roster", plain_files.roster, youth.keeper_dimension_load),
    "trainings": ("skills", plain_files.trainings, youth.training_skills_load),
    "anwesenheiten": ("attendance", plain_files.attendance, youth.attendance_load),
}


@pytest.fixture(scope="module")
def pages(data_dir):
    return read_input(data_dir, "football_pages")


@pytest.fixture(scope="module")
def competitions(data_dir):
    return read_input(data_dir, "competitions")


@pytest.fixture(scope="module")
def played(competitions, pages):
    return list(plain.parse_fixtures(competitions, plain.get_latest_pages(pages)))


@pytest.fixture(scope="module")
def uploads(data_dir):
    return read_input(data_dir, "drive_files")


def make_empty_league_tables():
    return {name: [] for name in ("fixtures", "teams", "scores", "gk_stats", "shots")}


def parse_all_tables(pages):
    return [
        (page, table_pos, table)
        for page in pages
        for table_pos, table in enumerate(plain.tables(page["html"]))
    ]


def test_html_cells(spark, data_dir, pages):
    expected = []
    for page, table_pos, table in parse_all_tables(pages):
        table_count = len(plain.tables(page["html"]))
        headers = ["|".join(levels) for levels in zip(*table.header)] or [
            None
        ] * table.width
        for row_pos, row in enumerate(table.body):
            expected += [
                (
                    page["page_id"],
                    table_pos,
                    row_pos,
                    col_pos,
                    table_count,
                    headers[col_pos],
                    *cell,
                )
                for col_pos, cell in enumerate(row)
            ]
    assert_same_rows(files.html_table_cells(spark, data_dir), expected)


def test_flat_headers(spark, data_dir, pages):
    expected = [
        (
            page["page_id"],
            table_pos,
            col_pos,
            name,
            name.lower().replace(":", "").replace(" ", "_"),
        )
        for page, table_pos, table in parse_all_tables(pages)
        for col_pos, name in enumerate(plain.flatten_header(table))
    ]
    assert_same_rows(files.html_flat_headers(spark, data_dir), expected)


def test_streamed_match_pages(spark, data_dir, pages):
    expected = []
    for url, page in plain.get_latest_pages(pages).items():
        tables = plain.tables(page["html"])
        keeper_tables, shot_table_pos = plain.find_keeper_tables(
            tables
        ), plain.find_shot_table_index(tables)
        keeper_count = keeper_tables and sum(
            len(table.body) for table in keeper_tables.values()
        )
        outcomes = (
            None
            if shot_table_pos is None
            else [row[5].text for row in tables[shot_table_pos].body if row[1].text]
        )
        shot_counts = (
            (None, None)
            if outcomes is None
            else (len(outcomes), outcomes.count("Goal"))
        )
        if extract_link_id(url, "matches"):
            expected.append(
                (
                    url,
                    extract_link_id(url, "matches"),
                    page["page_id"],
                    page["fetched_at"],
                    keeper_count,
                    *shot_counts,
                )
            )
    assert_same_rows(streams.stream_match_pages(spark, data_dir), expected)


def test_csv_cells(spark, data_dir, uploads):
    expected = []
    for file in (file for file in uploads if file["file_name"].endswith(".csv")):
        header, *body = plain_files.read_csv_records(file) or [[]]
        expected += [
            (
                file["file_id"],
                row_pos,
                col_pos,
                plain_files.detect_delimiter(file),
                header[col_pos],
                value,
            )
            for row_pos, fields in enumerate(body)
            for col_pos, value in enumerate(fields)
        ]
    assert_same_rows(files.csv_mixed_dialect_cells(spark, data_dir), expected)


def test_workbook_cells(spark, data_dir, uploads):
    expected = []
    for file in (file for file in uploads if file["file_name"].endswith(".xlsx")):
        sheet = plain_files.read_sheet_values(file)
        header = sheet.pop(1, {})
        for row, cells in sheet.items():
            for column, value in cells.items():
                typed_values = [
                    value if isinstance(value, value_type) else None
                    for value_type in (str, float, date)
                ]
                expected.append(
                    (
                        file["file_id"],
                        row - 2,
                        column,
                        header.get(column),
                        *typed_values,
                    )
                )
    assert_same_rows(files.workbook_cells(spark, data_dir), expected)


@pytest.mark.parametrize("separator", [",", ";"])
def test_csv_archive_round_trip(spark, any_data_dir, separator):
    extracts = read_input(any_data_dir, "fixture_extracts")
    expected = [
        {name: None if value == "" else value for name, value in row.items()}
        for row in extracts
    ]
    assert_same_rows(
        files.fixtures_csv_archive(spark, any_data_dir, separator=separator), expected
    )


@pytest.mark.parametrize("target", EXPORTS)
def test_export_table(spark, data_dir, uploads, target):
    folder, parse_export, query = EXPORTS[target]
    expected = [
        row
        for file in plain_files.get_latest_files(uploads, folder)
        for row in parse_export(file) or []
    ]
    assert_same_rows(query(spark, data_dir), expected)


def test_export_refresh_counts(spark, data_dir, uploads):
    initial_uploads = [
        file for file in uploads if file["uploaded_at"] < datetime(2024, 10, 26)
    ]
    expected = []
    for run_no, available_uploads in enumerate([initial_uploads, uploads], start=1):
        for target, (folder, parse_export, _) in EXPORTS.items():
            parse_results = [
                parse_export(file)
                for file in plain_files.get_latest_files(available_uploads, folder)
            ]
            loaded = [rows for rows in parse_results if rows is not None]
            expected.append(
                (
                    run_no,
                    target,
                    len(loaded),
                    parse_results.count(None),
                    sum(map(len, loaded)),
                )
            )
    assert_same_rows(youth.youth_exports_load(spark, data_dir), expected)


def test_matched_trainings(spark, data_dir, uploads):
    expected = [
        row
        for file in plain_files.get_latest_files(uploads, "skills")
        for row in plain_files.match_trainings(file)
    ]
    assert_same_rows(youth.training_skills_matched(spark, data_dir), expected)


def test_skill_export_columns(spark, data_dir, uploads):
    expected = []
    for file in plain_files.get_latest_files(uploads, "skills"):
        if plain_files.parse_skill_entries(file) is not None:
            for col_pos, (_, category, skill, label, *values) in enumerate(
                zip(*plain_files.read_csv_records(file))
            ):
                name = (
                    label
                    if col_pos < 8
                    else category and skill and f"{category},{skill}"
                )
                expected.append(
                    (file["file_id"], col_pos, name, len(values) - values.count(None))
                )
    assert_same_rows(youth.skill_export_columns(spark, data_dir), expected)


def test_keeper_measurements(spark, data_dir, uploads):
    workbooks = plain_files.get_latest_files(uploads, "measurements")
    expected = {
        row for file in workbooks for row in plain_files.parse_keeper_measurements(file)
    }
    assert_same_rows(youth.body_measurements_load(spark, data_dir), expected)


def test_saved_snapshots(spark, data_dir):
    expected = [
        (
            *snapshot_key,
            row_pos,
            col_pos,
            len(versions),
            versions[-1][0][col_pos],
            value,
        )
        for snapshot_key, versions in plain_files.get_page_versions(
            read_input(data_dir, "hockey_pages")
        ).items()
        for row_pos, row in enumerate(versions[-1][1])
        for col_pos, value in enumerate(row)
    ]
    assert_same_rows(hockey.goalie_snapshot_save(spark, data_dir), expected)


def test_exported_snapshots(spark, data_dir):
    expected = []
    page_versions = plain_files.get_page_versions(read_input(data_dir, "hockey_pages"))
    for (drive_id, day), (*_, (header, body)) in page_versions.items():
        names = plain.flatten_header(plain.Table(len(header), [header], body))
        for col_pos, name in enumerate(
            names if len({name.lower() for name in names}) == len(names) else []
        ):
            values = [row[col_pos] for row in body]
            counts = (
                len(values),
                len(values) - values.count(None),
                len(set(values) - {None}),
            )
            expected.append(
                (
                    drive_id,
                    f"goalie_stats_{day}.parquet",
                    col_pos,
                    name,
                    *counts,
                    next(iter(values), None),
                )
            )
    assert_same_rows(hockey.goalie_snapshot_export(spark, data_dir), expected)


def test_goalie_history_from_files(spark, data_dir, uploads):
    assert_same_rows(
        hockey.goalie_history_load(spark, data_dir), plain_files.goalie_history(uploads)
    )


def test_goalie_history_from_files_and_pages(spark, data_dir, uploads):
    expected = plain_files.goalie_history(uploads, read_input(data_dir, "hockey_pages"))
    assert_same_rows(hockey.hockey_daily_run(spark, data_dir), expected)


def test_schema_drift(spark, data_dir, uploads):
    snapshots = plain_files.read_uploaded_snapshots(uploads)
    type_families = {"string": "string", "int64": "integer", "double": "float"}
    dates_by_column = defaultdict(list)
    for (drive_id, _, created_date), table in snapshots.items():
        for field in table.schema:
            dates_by_column[
                drive_id, field.name.lower(), type_families[str(field.type)]
            ].append(created_date)
    snapshots_per_drive = Counter(drive_id for drive_id, _, _ in snapshots)
    expected = [
        (
            *key,
            len(dates),
            min(dates),
            max(dates),
            len(dates) == snapshots_per_drive[key[0]],
        )
        for key, dates in dates_by_column.items()
    ]
    assert_same_rows(hockey.snapshot_schema_drift(spark, data_dir), expected)
