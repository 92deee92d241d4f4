"""Reference readers for CSV files, workbooks and snapshots, and the youth and hockey jobs built on them."""

import io
import re
import zipfile
from datetime import date, timedelta
from html import unescape

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from tests.plain.pages import tables
from tests.plain.values import parse_date_and_time, day, integer, number

ATTENDANCE_HEADERS = {
    "Person": "keeper",
    "Position": "position",
    "Team": "team",
    "Training Text": "titel",
    "Training Team": "trainingsteam",
    "Training Start Datetime": "start",
    "Abscence Reason": "abwesenheitsgrund",
}


def get_latest_files(files, folder):
    sorted_files = sorted(
        files, key=lambda file: (file["uploaded_at"], file["file_id"])
    )
    candidates = [
        file
        for file in sorted_files
        if file["folder"] == folder and file["content"] is not None
    ]
    return list(
        {(file["drive_id"], file["file_name"]): file for file in candidates}.values()
    )


def detect_delimiter(file):
    return max(
        ",;\t|",
        key=lambda candidate: file["content"].split(b"\n")[0].count(candidate.encode()),
    )


def read_csv_records(file):
    """Return the file's records, or an empty list if it is unreadable."""
    if not file["content"]:
        return []
    try:
        df = pd.read_csv(
            io.BytesIO(file["content"]),
            sep=detect_delimiter(file),
            header=None,
            dtype=str,
            na_filter=False,
        )
    except (UnicodeDecodeError, pd.errors.ParserError):
        return []
    return [[field or None for field in record] for record in df.values.tolist()]


def roster(file):
    header, *body = read_csv_records(file) or [[]]
    if not {"Vorname", "Name", "Geburtsdatum"} <= set(header):
        return None
    keepers = []
    for row_pos, record in enumerate(dict(zip(header, fields)) for fields in body):
        first, last = record["Vorname"], record["Name"]
        keepers.append(
            file
            | {
                "row_pos": row_pos,
                "vorname": first,
                "name": last,
                "team": record.get("Team"),
            }
            | {"geburtsdatum": day(record["Geburtsdatum"], dotted=True)}
            | {
                "player_name": first and last and f"{first} {last}",
                "initialen": first and last and first[0] + last[0],
            }
        )
    return keepers


def attendance(file):
    header, *body = read_csv_records(file) or [[]]
    if set(header[:7]) != set(ATTENDANCE_HEADERS) or header[7:8] != [None]:
        return None
    records = []
    for row_pos, fields in enumerate(body):
        row = {
            ATTENDANCE_HEADERS[label]: field for label, field in zip(header[:7], fields)
        }
        derived = {
            "stufe": row["team"] and row["team"].split(", ")[-1],
            "anwesend": integer(fields[7]),
        }
        records.append(
            file
            | row
            | derived
            | parse_date_and_time(row["start"], "%m/%d/%Y")
            | {"row_pos": row_pos}
        )
    return records


def parse_skill_entries(file):
    records = read_csv_records(file)
    if len(records) < 4 or len(records[0]) < 9:
        return None
    id_columns = (
        "keeper team start trainingsteam titel uebung notizen intensitaet".split()
    )
    unpivoted = [
        (column, fields)
        for column in range(8, len(records[0]))
        for fields in records[4:]
    ]
    return [
        dict(zip(id_columns, fields))
        | parse_date_and_time(fields[2], "%d/%m/%Y")
        | {
            "file_id": file["file_id"],
            "index": index,
            "exercise": (fields[0], fields[2], fields[5]),
        }
        | {
            "kategorie": records[1][column],
            "spielsituation": records[2][column],
            "cell": fields[column],
        }
        for index, (column, fields) in enumerate(unpivoted)
        if fields[column] is not None
    ]


def _get_exercise_skills(entries, category, exercise_key):
    return [
        e["spielsituation"]
        for e in entries
        if e["kategorie"] == category and e["exercise"] == exercise_key
    ]


def trainings(file):
    entries = parse_skill_entries(file)
    if entries is None:
        return None
    fact_rows = []
    for entry in entries:
        logged_behaviours = (
            []
            if None in entry["exercise"]
            else _get_exercise_skills(entries, "Verhalten", entry["exercise"])
        )
        behaviours = {"DEF": logged_behaviours or [None], "OFF": ["Spielaufbau"]}.get(
            entry["kategorie"], []
        )
        fact_rows += [
            entry | {"verhalten": behaviour, "dauer": integer(entry["cell"])}
            for behaviour in behaviours
        ]
    return fact_rows


def match_trainings(file):
    entries = parse_skill_entries(file) or []
    for entry in entries:
        with_duration = entry | {"dauer": number(entry["cell"])}
        if entry["kategorie"] == "OFF":
            yield with_duration | {"def_off": "OFF", "verhalten": None}
        if entry["kategorie"] == "Verhalten":
            for situation in _get_exercise_skills(entries, "DEF", entry["exercise"]):
                yield with_duration | {
                    "def_off": "DEF",
                    "verhalten": entry["spielsituation"],
                    "spielsituation": situation,
                }


def read_sheet_values(file):
    """Return the first sheet's values by row number and column index, or an empty dict if the file is not a workbook."""
    if not zipfile.is_zipfile(io.BytesIO(file["content"] or b"")):
        return {}
    with zipfile.ZipFile(io.BytesIO(file["content"])) as archive:
        parts = {name: archive.read(name).decode() for name in archive.namelist()}
    rel_id = re.search(r'<sheet [^>]*r:id="(\w+)"', parts["xl/workbook.xml"])[1]
    sheet_path = re.search(
        rf'Id="{rel_id}"[^>]*Target="([^"]+)"', parts["xl/_rels/workbook.xml.rels"]
    )[1]
    shared_strings = re.findall(
        r"<t[^>]*>([^<]*)</t>", parts.get("xl/sharedStrings.xml", "")
    )
    format_ids = re.findall(r'<xf numFmtId="(\d+)"', parts["xl/styles.xml"])
    date_format_ids = [
        "14",
        *re.findall(r'numFmtId="(\d+)" formatCode="[^"]*yy', parts["xl/styles.xml"]),
    ]
    values = {}
    for column_letter, row, attributes, cell_xml in re.findall(
        r'<c r="([A-Z])(\d+)"([^>/]*)>(.*?)</c>', parts[f"xl/{sheet_path}"]
    ):
        raw = re.search(r"<[vt](?: [^>]*)?>([^<]*)<", cell_xml)[1]
        style = re.search(r' s="(\d+)"', attributes)
        if " t=" in attributes:
            value = unescape(shared_strings[int(raw)] if 't="s"' in attributes else raw)
        elif style and format_ids[int(style[1])] in date_format_ids:
            value = date(1899, 12, 30) + timedelta(float(raw))
        else:
            value = float(raw)
        values.setdefault(int(row), {})[ord(column_letter) - ord("A")] = value
    return values


def parse_keeper_measurements(file):
    sheet = read_sheet_values(file)
    header = sheet.get(1, {})
    id_columns = [header.get(column, "").lower() for column in range(6)]
    if set(id_columns) != {"id", "first", "last", "birthday", "position", "measured"}:
        return
    for row, cells in sheet.items():
        record = {name: cells.get(column) for column, name in enumerate(id_columns)}
        birth_date, measurement_date = (
            v if isinstance(v, date) else day(v)
            for v in (record["birthday"], record["measured"])
        )
        for column, value in cells.items():
            if (
                row > 2
                and record["position"] == "Goal"
                and column > 5
                and header[column] != "Comment"
                and number(value)
            ):
                keeper_fields = (
                    integer(record["id"]),
                    record["first"],
                    record["last"],
                    birth_date,
                    "Goal",
                )
                yield file["drive_id"], *keeper_fields, measurement_date, header[
                    column
                ], number(value)


def read_uploaded_snapshots(files):
    """Return Arrow tables keyed by drive ID, file name and snapshot date."""
    snapshots = {}
    for file in get_latest_files(files, "snapshots"):
        snapshot_date = day(file["file_name"].split(".")[0].split("_")[-1])
        try:
            table = pq.read_table(io.BytesIO(file["content"]))
        except pa.ArrowInvalid:
            continue
        if snapshot_date:
            snapshots[file["drive_id"], file["file_name"], snapshot_date] = table
    return snapshots


def get_page_versions(pages):
    """Return the (header, rows) versions for each drive and date, in fetch order."""
    versions = {}
    for page in sorted(pages, key=lambda page: (page["fetched_at"], page["page_id"])):
        page_tables = tables(page["html"])
        if page_tables and len(page_tables[0].header) == 2 and page_tables[0].width > 5:
            rows = [
                [cell.text or None for cell in row[:-5]] for row in page_tables[0].body
            ]
            snapshot = page_tables[0].header[1][:-5], rows
            versions.setdefault(
                (page["drive_id"], page["fetched_at"].date()), []
            ).append(snapshot)
    return versions


def goalie_history(files, pages=()):
    snapshots = {
        key: table.to_pylist() for key, table in read_uploaded_snapshots(files).items()
    }
    for (drive_id, snapshot_date), versions in get_page_versions(pages).items():
        header, rows = versions[-1]
        snapshots[drive_id, f"goalie_stats_{snapshot_date}.parquet", snapshot_date] = [
            dict(zip(header, row)) for row in rows
        ]
    return [
        (drive_id, *stats, snapshot_date)
        for (drive_id, _, snapshot_date), rows in snapshots.items()
        for stats in {_parse_goalie_row(row) for row in rows}
        if stats[0] not in (None, "Player", "League Average")
    ]


def _parse_goalie_row(row):
    row = {name.lower(): value for name, value in row.items() if value is not None}
    row = {"team": row.get("tm"), "shots": row.get("sa")} | row
    time_match = re.fullmatch(r" *(\d+)(?::(\d\d))? *", row.get("min", ""))
    counts = [integer(row.get(name)) for name in "gp gs w l t/o ga shots sv so".split()]
    minutes = time_match and int(time_match[1]) + int(time_match[2] or 0) / 60
    return row.get("player"), integer(row.get("age")), row["team"], *counts, minutes
