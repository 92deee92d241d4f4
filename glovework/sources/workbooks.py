"""Parse cell values from the first sheet of XLSX workbooks."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from typing import IO
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_from_unix_date, floor, lit, unix_date, when

from glovework.sources.decoding import decode_column, split_into_chunks

# Built-in number format IDs that display a date, from the Office Open XML standard.
_DATE_FORMAT_IDS = {*range(14, 18), 22, *range(27, 32), *range(34, 37), *range(50, 59)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    RuntimeError,
    ValueError,
)

_CELL_TYPE = "struct<col_pos: int, kind: string, raw: string>"


def parse_workbooks(files: DataFrame) -> DataFrame:
    """Replace `content` with the first sheet's `header` and chunked `rows`, or with a parse error in `problem`.

    `header` holds the text of sheet row 1, indexed by column. Each data row has a `row_pos` (0 for sheet row 2)
    and its non-empty `cells`. `day_zero` is the epoch for the workbook's serial dates. Extract cell values
    with `cell_text`, `cell_number` and `cell_date`.
    """
    output_schema = f"""
        header array<string>, first_row bigint, rows array<struct<row_pos: bigint, cells: array<{_CELL_TYPE}>>>,
        day_zero string, problem string"""
    return decode_column(files, "content", output_schema, _read_workbook)


def cell_text(cell: Column) -> Column:
    """Return the cell's text, or null for a number or date. Text that only looks like one is not coerced."""
    return when(_raw_cell_number(cell).isNull(), cell["raw"])


def cell_number(cell: Column) -> Column:
    """Return the cell's numeric value, or null for text and dates. Requires the `day_zero` column."""
    return when(cell_date(cell).isNull(), _raw_cell_number(cell))


def cell_date(cell: Column) -> Column:
    """Return the cell's date if it is date-formatted and within years 1 to 9999. Requires the `day_zero` column."""
    epoch_days = _raw_cell_number(cell) + unix_date(col("day_zero").cast("date"))
    min_day, max_day = (
        unix_date(lit(day).cast("date")) for day in ("0001-01-01", "9999-12-31")
    )
    is_in_range = (epoch_days >= min_day) & (epoch_days < max_day + 1)
    return when(
        (cell["kind"] == "date") & is_in_range,
        date_from_unix_date(floor(epoch_days).try_cast("int")),
    )


def is_out_of_range_date(cell: Column) -> Column:
    """Check for a date-formatted number outside the date range, such as 20241028. It is read as a number."""
    return (cell["kind"] == "date") & cell_number(cell).isNotNull()


def _raw_cell_number(cell: Column) -> Column:
    return when(cell["kind"] != "text", cell["raw"].try_cast("double"))


def _read_workbook(content: bytes | None) -> Iterator[dict]:
    try:
        with zipfile.ZipFile(io.BytesIO(content or b"")) as archive:
            return split_into_chunks(**_read_first_sheet(archive))
    except _CORRUPT_FILE_ERRORS:
        return split_into_chunks(problem="not an intact workbook")


def _read_first_sheet(archive: zipfile.ZipFile) -> dict:
    def open_part(target: str) -> IO[bytes]:
        return archive.open(posixpath.normpath(posixpath.join("/xl", target))[1:])

    def parse_part(target: str) -> Element:
        return ElementTree.parse(open_part(target)).getroot()

    workbook = parse_part("workbook.xml")
    targets = {}
    for rel in parse_part("_rels/workbook.xml.rels"):
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.attrib["Type"])] = (
            rel.attrib["Target"]
        )
    first_sheet = workbook.findall("{*}sheets/{*}sheet")[0]
    sheet_rel_id = [
        value for name, value in first_sheet.items() if name.endswith("}id")
    ][0]
    shared_strings = (
        [_read_rich_text(item) for item in parse_part(targets["sharedStrings"])]
        if "sharedStrings" in targets
        else []
    )
    date_style_ids = (
        _find_date_style_ids(parse_part(targets["styles"]))
        if "styles" in targets
        else set()
    )

    rows, row_number = {}, 0
    for _, element in ElementTree.iterparse(open_part(targets[sheet_rel_id])):
        if element.tag.endswith("}row"):
            row_number = int(element.get("r", row_number + 1))
            rows[row_number] = _read_row(element, shared_strings, date_style_ids)
            element.clear()
    headers = {column: raw for column, _, raw in rows.pop(1, [])}
    uses_1904_epoch = any(
        item.get("date1904") in ("1", "true")
        for item in workbook.iterfind("{*}workbookPr")
    )
    return {
        "header": [
            headers.get(column) for column in range(max(headers, default=-1) + 1)
        ],
        "rows": [(number - 2, cells) for number, cells in rows.items()],
        "day_zero": "1904-01-01" if uses_1904_epoch else "1899-12-30",
    }


def _read_row(
    row: Element, shared_strings: list[str], date_style_ids: set[str]
) -> list[tuple]:
    namespace = _get_namespace(row)
    cells, column = [], -1
    for cell in row.findall(f"{namespace}c"):
        column = (
            _parse_column_index(address) if (address := cell.get("r")) else column + 1
        )
        cell_type = cell.get("t", "n")
        raw = cell.findtext(f"{namespace}v")
        if cell_type == "inlineStr":
            raw = "".join(map(_read_rich_text, cell.findall(f"{namespace}is")))
        elif cell_type == "s" and raw:
            raw = shared_strings[int(raw)]
        if raw:
            number_kind = "date" if cell.get("s", "0") in date_style_ids else "number"
            cells.append((column, number_kind if cell_type == "n" else "text", raw))
    return cells


def _parse_column_index(address: str) -> int:
    column_number = 0
    for letter in address.rstrip("0123456789"):
        column_number = column_number * 26 + ord(letter) - ord("A") + 1
    if not 1 <= column_number <= 2**14:
        raise ValueError(f"No such cell: {address}")
    return column_number - 1


def _read_rich_text(item: Element) -> str:
    namespace = _get_namespace(item)
    return "".join(
        run.findtext(f"{namespace}t", "")
        for run in [item, *item.findall(f"{namespace}r")]
    )


def _get_namespace(element: Element) -> str:
    """Return the tag's `{...}` namespace. Searching with it is several times faster than with the `{*}` wildcard."""
    return element.tag[: element.tag.find("}") + 1]


def _find_date_style_ids(styles: Element) -> set[str]:
    is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        format_code = _FORMAT_LITERALS.sub("", custom_format.attrib["formatCode"])
        is_date_format[int(custom_format.attrib["numFmtId"])] = (
            re.search("[dy]|mmm", format_code, re.I) is not None
        )
    cell_formats = styles.iterfind("{*}cellXfs/{*}xf")
    return {
        str(index)
        for index, style in enumerate(cell_formats)
        if is_date_format.get(int(style.get("numFmtId", 0)))
    }
