"""Refresh the keeper, training and attendance tables from every academy's CSV exports."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    coalesce,
    col,
    get,
    lit,
    to_json,
    when,
)

from glovework.functions.dates import read_birth_date, read_start_time, time_of_day
from glovework.functions.numbers import read_integer
from glovework.functions.text import age_level, full_name, initials
from glovework.operators.columns import distinct_names
from glovework.operators.counting import count_rows
from glovework.operators.reshape import explode_grid_by_header
from glovework.operators.validation import (
    ValidationResult,
    union_errors,
    find_validation_errors,
    numeric_rule,
    parseable_rule,
    split_by_reason,
)
from glovework.plans.youth import skills
from glovework.runtime import materialize, run_concurrently
from glovework.sinks.csv_archive import write_archive
from glovework.sinks.table import TableSpec
from glovework.sinks.warehouse import Warehouse
from glovework.sources.decoding import is_first_chunk, materialize_and_rebalance
from glovework.sources.delimited import header_record, parse_csv
from glovework.sources.files import FILE_IDENTITY, get_latest_files

# Map output columns to source headers. Header spellings must match the exports, including typos.
ROSTER_HEADERS = {"vorname": "Vorname", "name": "Name", "geburtsdatum": "Geburtsdatum"}
OPTIONAL_ROSTER_HEADERS = {"team": "Team"}
ATTENDANCE_HEADERS = {
    "keeper": "Person",
    "position": "Position",
    "team": "Team",
    "titel": "Training Text",
    "trainingsteam": "Training Team",
    "start": "Training Start Datetime",
    "abwesenheitsgrund": "Abscence Reason",
}

MATCHED_TRAININGS = "trainings_matched"
_ROW_KEY = ["file_id", "row_pos"]


@dataclass(frozen=True)
class ExportSpec:
    """Configuration for one type of CSV export: drive folder, layout check, transformation and target table."""

    folder: str
    has_layout: Callable[[], Column]
    reshape: Callable[[DataFrame], ValidationResult]
    table: TableSpec
    header_records: int = 1


def is_roster() -> Column:
    """Check whether a parsed CSV file has the required roster headers, in any order."""
    return _contains_labels(header_record(), list(ROSTER_HEADERS.values()))


def is_attendance_list() -> Column:
    """Check whether a parsed CSV file starts with the attendance headers (in any order), then an unnamed column."""
    header_count = len(ATTENDANCE_HEADERS)
    has_flag_column = (array_size(header_record()) > header_count) & get(
        header_record(), header_count
    ).isNull()
    return has_flag_column & _contains_labels(
        F.slice(header_record(), 1, header_count), list(ATTENDANCE_HEADERS.values())
    )


def keeper_dimension(rosters: DataFrame) -> ValidationResult:
    """Build one row per roster record with the keeper's full name, initials and parsed birth date.

    Any additional roster columns are stored in `other_fields` as a JSON list of headers and values.
    """
    headers = ROSTER_HEADERS | OPTIONAL_ROSTER_HEADERS
    raw_df = explode_grid_by_header(
        rosters,
        ["file_id", "drive_id"],
        header_record(),
        col("rows"),
        headers,
        "other_fields",
    )
    birth_date = read_birth_date("geburtsdatum")
    keepers_df = raw_df.withColumns(
        {
            "geburtsdatum": birth_date,
            "player_name": full_name("vorname", "name"),
            "initialen": initials("vorname", "name"),
            "other_fields": to_json("other_fields"),
        }
    )
    return ValidationResult(
        keepers_df,
        find_validation_errors(
            raw_df, _ROW_KEY, [parseable_rule("geburtsdatum", birth_date, "date")]
        ),
    )


def attendance(lists: DataFrame) -> ValidationResult:
    """Build one row per attendance record with its age level, date, time of day and attendance flag."""
    headers = ATTENDANCE_HEADERS | {"anwesend": f"Unnamed: {len(ATTENDANCE_HEADERS)}"}
    raw_df = explode_grid_by_header(
        lists, ["file_id"], distinct_names(header_record()), col("rows"), headers
    )
    timestamped_df = raw_df.withColumn(
        "started_at", read_start_time("start", day_first=False)
    )
    typed_df = timestamped_df.withColumns(
        {
            "stufe": age_level("team"),
            "datum": col("started_at").cast("date"),
            "zeit": time_of_day(col("started_at")),
            "anwesend": read_integer("anwesend"),
        }
    )
    rules = [
        parseable_rule("start", col("started_at"), "start time"),
        numeric_rule("anwesend"),
    ]
    return ValidationResult(
        typed_df.drop("start", "started_at"),
        find_validation_errors(timestamped_df, _ROW_KEY, rules),
    )


ROSTER = ExportSpec(
    "roster",
    is_roster,
    keeper_dimension,
    TableSpec(
        "goalies",
        """file_id bigint, row_pos bigint, drive_id bigint, vorname string, name string, geburtsdatum date,
        team string, player_name string, initialen string, other_fields string""",
    ),
)
SKILLS = ExportSpec(
    "skills",
    skills.is_skill_export,
    skills.training_facts,
    TableSpec(
        "trainings",
        """file_id bigint, index bigint, keeper string, datum date, zeit string, trainingsteam string,
        titel string, uebung string, notizen string, intensitaet string, kategorie string, spielsituation string,
        verhalten string, dauer int""",
    ),
    header_records=skills.HEADER_RECORDS,
)
ATTENDANCE = ExportSpec(
    "attendance",
    is_attendance_list,
    attendance,
    TableSpec(
        "anwesenheiten",
        """file_id bigint, row_pos bigint, keeper string, position string, team string, stufe string,
        titel string, trainingsteam string, datum date, zeit string, abwesenheitsgrund string, anwesend int""",
    ),
)
ALL_EXPORTS = (ROSTER, SKILLS, ATTENDANCE)


def read_exports(files_df: DataFrame, export: ExportSpec) -> ValidationResult:
    """Parse the latest files in an export's folder, rejecting those that are unreadable or have the wrong layout."""
    parsed_df = materialize_and_rebalance(
        parse_csv(
            get_latest_files(files_df, export.folder),
            header_records=export.header_records,
        )
    )
    error_reason = coalesce(
        "problem", when(~export.has_layout(), f"not a {export.folder} export")
    )
    return split_by_reason(parsed_df, FILE_IDENTITY, error_reason)


def load_export(
    files_df: DataFrame, warehouse: Warehouse, export: ExportSpec
) -> ValidationResult:
    """Overwrite an export's table, quarantine invalid files and values, and return the parsed and rejected files."""
    read_result = read_exports(files_df, export)
    rows_df, errors_df = export.reshape(read_result.rows)
    warehouse.replace_all(
        export.table,
        ValidationResult(rows_df, union_errors(read_result.faults, errors_df)),
    )
    return read_result


def load_exports(
    files_df: DataFrame,
    warehouse: Warehouse,
    exports: Sequence[ExportSpec] = ALL_EXPORTS,
) -> DataFrame:
    """Refresh the export tables concurrently and return counts of loaded files, rejected files and stored rows.

    If a load fails, its table keeps its existing rows and the error is raised only after the other loads finish.
    """

    def load_and_count(export: ExportSpec) -> DataFrame:
        read_result = load_export(files_df, warehouse, export)
        dfs_by_metric = {
            "files_loaded": read_result.rows.filter(is_first_chunk()),
            "files_rejected": read_result.faults.distinct(),
            "total_rows": warehouse.read(export.table.name),
        }
        return materialize(
            count_rows(dfs_by_metric).select(
                lit(export.table.name).alias("target"), "*"
            )
        )

    load_tasks = {
        export.table.name: partial(load_and_count, export) for export in exports
    }
    return reduce(
        DataFrame.unionByName, run_concurrently(warehouse.spark, load_tasks).values()
    )


def publish_matched_trainings(
    files_df: DataFrame, warehouse: Warehouse, archive_root: str
) -> str:
    """Recreate the matched training fact table, export it as semicolon-delimited CSV and return the output folder."""
    read_result = read_exports(files_df, SKILLS)
    warehouse.quarantine(MATCHED_TRAININGS, read_result.faults)
    warehouse.recreate(MATCHED_TRAININGS, skills.matched_facts(read_result.rows))
    return write_archive(
        warehouse.read(MATCHED_TRAININGS),
        archive_root,
        MATCHED_TRAININGS,
        separator=";",
    )


def _contains_labels(header: Column, labels: list[str]) -> Column:
    return array_size(array_except(lit(labels), header)) == 0
