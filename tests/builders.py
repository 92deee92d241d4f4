"""Builders for synthetic HTML pages, XLSX workbooks and Parquet files used in tests."""

import io
import zipfile
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import make_df

ORIGIN = "https://stats.example"
BASE_TIMESTAMP = datetime(2024, 10, 28, 12)


def make_link(href, text):
    return f'<a href="{href}">{text}</a>'


def table(body_rows, *header_rows):
    def render_row(row, tag):
        return "<tr>" + "".join(f"<{tag}>{cell}</{tag}>" for cell in row) + "</tr>"

    header_html = "".join(render_row(row, "th") for row in header_rows)
    return f"<table><thead>{header_html}</thead><tbody>{''.join(render_row(row, 'td') for row in body_rows)}</tbody></table>"


def make_history_page(competition_id, competition_name):
    return table(
        [[make_link(f"/en/comps/{competition_id}/Stats", "2024"), competition_name]],
        ["Season", "Competition"],
    )


def make_fixture_row(match_id, score, home="h", away="a"):
    report_cell = (
        make_link(f"/en/matches/{match_id}/x", "Match Report")
        if match_id
        else "Match Report"
    )
    return [
        make_link(f"/en/squads/{home}/x", "Home eng"),
        score,
        make_link(f"/en/squads/{away}/x", "Away fr"),
        report_cell,
    ]


def make_schedule_page(*fixture_rows):
    return table(fixture_rows, ["Home", "Score", "Away", "Match Report"])


def make_shot_row(player, team, minute="7", outcome="Goal"):
    return [
        minute,
        player,
        make_link(f"/en/squads/{team}/x", team),
        "0.1",
        "",
        outcome,
        "11",
        "Head",
        "",
        "",
        "",
        "",
        "",
    ]


def make_match_page(
    shots, home=("Home Keeper",), away=("Away Keeper",), trailing_tables=2
):
    """Build a page with goalkeeper tables at indexes 9 and 16, followed by the shot table unless `shots` is None."""

    def make_goalkeeper_table(names):
        return table(
            [[name, "hy", "27-123", *["1"] * 21] for name in names],
            ["Group"] * 24,
            ["Label"] * 24,
        )

    filler = table([["filler"]])
    shot_table = (
        filler if shots is None else table(shots, ["Group"] * 13, ["Label"] * 13)
    )
    return (
        filler * 9
        + make_goalkeeper_table(home)
        + filler * 6
        + make_goalkeeper_table(away)
        + shot_table
        + filler * trailing_tables
    )


def make_pages_df(spark, *pages):
    """Build a `football_pages` DataFrame from (path, html) pairs given in fetch order."""
    return make_df(
        spark,
        "football_pages",
        [
            (i, ORIGIN + path, BASE_TIMESTAMP, html)
            for i, (path, html) in enumerate(pages)
        ],
    )


def make_drive_files_df(spark, folder, *uploads):
    """Build a `drive_files` DataFrame for one drive from (name, content) pairs given in upload order."""
    files = [
        (name, content.encode() if isinstance(content, str) else content)
        for name, content in uploads
    ]
    return make_df(
        spark,
        "drive_files",
        [
            (i, 1, folder, name, BASE_TIMESTAMP, data)
            for i, (name, data) in enumerate(files)
        ],
    )


def make_parquet_bytes(**columns):
    buffer = io.BytesIO()
    pq.write_table(pa.table(columns), buffer)
    return buffer.getvalue()


def make_workbook(sheet_data, shared_strings="", properties=""):
    """Build an XLSX file whose first sheet is stored as sheet2.xml. Styles 1 and 2 are dates; style 3 is numeric."""
    relationships = {
        "a": ("worksheet", "sheet1.xml"),
        "b": ("worksheet", "/xl/sheet2.xml"),
        "c": ("styles", "styles.xml"),
    }
    relationships["d"] = ("sharedStrings", "strings.xml")
    rels_xml = "".join(
        f'<Relationship Id="{rel_id}" Type="x/{kind}" Target="{target}"/>'
        for rel_id, (kind, target) in relationships.items()
    )
    formats = '<numFmt numFmtId="164" formatCode="dd\\.mm\\.yyyy"/><numFmt numFmtId="165" formatCode=\'0 "yd"\'/>'
    styles = "".join(f'<xf numFmtId="{format_id}"/>' for format_id in (0, 14, 164, 165))
    parts = {
        "workbook.xml": f'{properties}<sheets><sheet sheetId="2" r:id="b"/><sheet sheetId="1" r:id="a"/></sheets>',
        "_rels/workbook.xml.rels": rels_xml,
        "styles.xml": f"<numFmts>{formats}</numFmts><cellXfs>{styles}</cellXfs>",
        "strings.xml": shared_strings,
        "sheet1.xml": '<sheetData><row r="2"><c r="A2"><v>99</v></c></row></sheetData>',
        "sheet2.xml": f"<sheetData>{sheet_data}</sheetData>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(
                f"xl/{name}", f'<root xmlns="urn:main" xmlns:r="urn:links">{xml}</root>'
            )
    return buffer.getvalue()


def make_sheet_data(*rows):
    """Build sheet XML, writing text as inline strings, numbers as numeric cells and None as an empty cell."""

    def render_cell(value):
        if isinstance(value, str):
            return f'<c t="inlineStr"><is><t>{value}</t></is></c>'
        return "<c/>" if value is None else f"<c><v>{value}</v></c>"

    return "".join(f"<row>{''.join(map(render_cell, row))}</row>" for row in rows)
