"""Parse HTML tables from stored web pages.

Tables are indexed in document order, skipping those in comments or scripts, styled `display: none`, or without text.
Tags are case-insensitive, end tags are optional, and comments, scripts and styles are excluded from cell text.

Each page is scanned once, matching complete tags, so markup inside an attribute is never mistaken for a tag. Adjacent
columns with no cell boundary between them are stored as one *band*, which only `table_header` and `table_body`
expand. Spans of any size are therefore supported and add no cost for unused tables.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from decimal import Decimal
from html import unescape
from itertools import pairwise, takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_repeat, col, flatten, transform, when, zip_with

from glovework.sources.decoding import SerializableCache, decode_column
from glovework.sources.tables import LINKED_CELL_TYPE

_TABLE_SCHEMA = f"""struct<
    position: int, width: int, bands: array<int>, header: array<array<string>>, body: array<array<{LINKED_CELL_TYPE}>>>"""

# Attributes after a tag name. A quoted value may contain `>`, and an unclosed one extends to the end of the page.
_ATTRIBUTES = r"""(?=>)|[\s/](?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?+)*+"""
# Text and complete tags with no embedded `<`, excluding table, script and style tags.
_ORDINARY_MARKUP = r"""(?:
    <(?!(?:/?table|script|style)[\s/>])/?[a-z][^<>=]*+(?:=\s*+(?:"[^"<]*+"|'[^'<]*+'|(?!["']))[^<>=]*+)*+>[^<]*+
  | [^<]++
  | <(?![a-z/!?])
)*+"""
# Ordinary markup followed by the next token that needs special handling. Unclosed tokens extend to the end of the page.
_SCAN_TOKEN = re.compile(
    rf"""({_ORDINARY_MARKUP})(?:
        <!--(?:-?>|.*?(?:-->|\Z))
      | <(script|style)(?:{_ATTRIBUTES})(?:>.*?(?:</\2(?=[\s/>])[^>]*+>?|\Z)|\Z)
      | <(/?[a-z][^\s/>]*+)({_ATTRIBUTES}|\Z)(>|\Z)
      | <[^>]*+>?
      | \Z
    )""",
    re.IGNORECASE | re.DOTALL | re.ASCII | re.VERBOSE,
)
_ANY_TAG = re.compile(rf"</?[a-zA-Z][^\s/>]*+(?:{_ATTRIBUTES})>")
_TEXT_RUN = re.compile(rf"(?:\s++|{_ANY_TAG.pattern})*+(<?[^<]*)")
_ROW_TAG = re.compile(rf"<(tr|/?t(?:head|body|foot))(?:{_ATTRIBUTES})>", re.I | re.A)
_GRID_TAG = re.compile(rf"</?t(?:[dhr]|head|body|foot)(?:{_ATTRIBUTES})>", re.I)
_CELL_START = re.compile(r"<[tT][dhDH](?=[\s/>])")
_DATA_CELL = re.compile(r"<[tT][dD][\s/>]")
# The rest of a cell after `_CELL_START`: its attributes and its content up to the optional end tag.
_CELL = re.compile(rf"(?:({_ATTRIBUTES})>((?:[^<]++|<(?!/[tT][dhrDHR][\s/>]))*+))?")
_ANCHOR = re.compile(rf"<a({_ATTRIBUTES})>", re.I)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")
_HIDDEN = re.compile(r"display\s*:\s*none", re.I)

# Upper bound on Spark array length. A wider table is still counted, but its width and rows are null.
_MAX_WIDTH = 2**31 - 1
_EMPTY_CELL = ("", None)


class TableSelector(NamedTuple):
    """Selects the first table among `positions` (negative values index from the end) matching `width`, if given."""

    positions: Sequence[int]
    width: int | None = None


FIRST_TABLE = TableSelector([0])


def parse_tables(pages: DataFrame, *, body: bool = True) -> DataFrame:
    """Replace `html` with `table_count` and a `tables` array, both null if `html` is null.

    Each table has a `position`, a `width`, `header` rows of strings, and `body` rows of cells with
    `text` and `href`. Spans are expanded, short rows are padded, and footer rows come last. `body=False` omits
    the body rows.
    """

    def expand_table(table: Column) -> Column:
        return (
            table.withField("header", table_header(table))
            .withField("body", table_body(table))
            .dropFields("bands")
        )

    parsed = decode_column(
        pages,
        "html",
        f"table_count int, tables array<{_TABLE_SCHEMA}>",
        _parse_page,
        picks=None,
        body=body,
    )
    return parsed.withColumn("tables", transform("tables", expand_table))


def parse_selected_tables(
    pages: DataFrame, picks: Mapping[str, TableSelector], *, body: bool = True
) -> DataFrame:
    """Like `parse_tables`, but parse only the tables in `picks`, each into its own column (null if not found).

    Use `table_header` and `table_body` to access their rows.
    """
    schema_ddl = ", ".join(
        ["table_count int", *[f"{name} {_TABLE_SCHEMA}" for name in picks]]
    )
    return decode_column(
        pages, "html", schema_ddl, _parse_page, picks=dict(picks), body=body
    )


def table_header(table: Column | str) -> Column:
    """Return a selected table's header rows, with one string per column."""
    return _expand_column_bands(table, "header")


def table_body(table: Column | str) -> Column:
    """Return a selected table's body rows, with one cell per column."""
    return _expand_column_bands(table, "body")


def _expand_column_bands(table: Column | str, section: str) -> Column:
    table = col(table) if isinstance(table, str) else table

    def expand_row(row: Column) -> Column:
        return flatten(
            zip_with(
                row,
                table["bands"],
                lambda cell, band_width: array_repeat(cell, band_width),
            )
        )

    return when(table["bands"].isNull(), table[section]).otherwise(
        transform(table[section], expand_row)
    )


def _parse_page(
    html: str | None, picks: dict[str, TableSelector] | None, body: bool
) -> list[dict]:
    if html is None:
        return [{}]
    fragments = [markup for markup in _extract_table_markup(html) if _has_text(markup)]
    count = len(fragments)

    def iter_tables(
        positions: Sequence[int], width: int | None = None
    ) -> Iterator[dict]:
        for position in (
            position % count for position in positions if -count <= position < count
        ):
            table = _parse_table(fragments[position], body)
            if width in (None, table["width"]):
                yield {"position": position, **table}

    if picks is None:
        return [{"table_count": count, "tables": list(iter_tables(range(count)))}]
    return [
        {"table_count": count}
        | {name: next(iter_tables(*selector), None) for name, selector in picks.items()}
    ]


def _extract_table_markup(html: str) -> list[str]:
    """Return the inner HTML of each visible table. A nested table's content also appears in its enclosing cell."""
    visible_tables: list[list[str]] = []
    open_tables: list[list[str]] = []
    hidden_depth = 0
    for markup, _, tag, attributes, tag_end in _SCAN_TOKEN.findall(html):
        tag = tag.lower() if tag_end else ""
        if tag not in ("", "table", "/table"):
            # Escape markup inside attributes so the row and cell patterns cannot match it.
            markup += f"<{(tag + attributes).replace('<', '&lt;')}>"
        if markup and open_tables and not hidden_depth:
            open_tables[-1].append(markup)
            for outer_table in open_tables[:-1]:
                outer_table.append(_GRID_TAG.sub("", markup))
        if tag == "/table" and hidden_depth:
            hidden_depth -= 1
        elif tag == "/table":
            del open_tables[-1:]
        elif tag == "table" and (
            hidden_depth or _HIDDEN.search(_get_attribute(attributes, "style") or "")
        ):
            hidden_depth += 1
        elif tag == "table":
            visible_tables.append([])
            open_tables.append(visible_tables[-1])
    return ["".join(parts) for parts in visible_tables]


def _has_text(markup: str) -> bool:
    return any(unescape(match[1]).strip() for match in _TEXT_RUN.finditer(markup))


def _parse_table(markup: str, with_body: bool) -> dict:
    sections = {"thead": [], "tbody": [], "tfoot": []}
    head, body, foot = sections.values()
    section = body
    tokens = _ROW_TAG.split(markup)
    for tag, row in zip(["tbody", *map(str.lower, tokens[1::2])], tokens[::2]):
        if tag != "tr":
            section = sections.get(tag, body)
        if tag == "tr" or (row and _CELL_START.search(row)):
            section.append(row)

    header_row_count = len(
        head or list(takewhile(lambda row: not _DATA_CELL.search(row), body))
    )
    grid, boundaries = _build_cell_grid([_ROWS[row] for row in head + body + foot])
    band_count = len(boundaries) - 1
    width = boundaries[-1]
    if width > _MAX_WIDTH:
        return {"width": None}
    bands = (
        [end - start for start, end in pairwise(boundaries)]
        if band_count < width
        else None
    )
    grid = [
        row + [_EMPTY_CELL] * (band_count - len(row)) if len(row) < band_count else row
        for row in grid
    ]
    header = [[text for text, _ in row] for row in grid[:header_row_count]]
    return {
        "width": width,
        "bands": bands,
        "header": header,
        "body": grid[header_row_count:] if with_body else None,
    }


def _build_cell_grid(rows: list[tuple]) -> tuple[list[list[tuple]], list[int]]:
    """Return a grid with one cell per row and band, and the band boundaries (each start column, then the final end)."""
    grid = [cells for cells, _ in rows]
    resolved = {}
    active_spans = []
    for index, (cells, spans) in enumerate(rows):
        if spans or active_spans:
            grid[index], resolved[index] = [], _resolve_row_spans(
                cells, spans or [(1, 1)] * len(cells), active_spans
            )
            active_spans = [
                (start, end, rowspan - 1, cell)
                for start, end, rowspan, cell in resolved[index]
                if rowspan > 1
            ]
    span_boundaries = {
        boundary
        for row in resolved.values()
        for start, end, *_ in row
        for boundary in (start, end)
    }
    boundaries = sorted(
        span_boundaries.union(range(max(map(len, grid), default=0) + 1))
    )
    band_index = {boundary: band for band, boundary in enumerate(boundaries)}
    for index, row in resolved.items():
        grid[index] = [_EMPTY_CELL] * (len(boundaries) - 1)
        for start, end, _, cell in row:
            grid[index][band_index[start] : band_index[end]] = [cell] * (
                band_index[end] - band_index[start]
            )
    return grid, boundaries


def _resolve_row_spans(
    cells: list[tuple], spans: list[tuple], active_spans: list[tuple]
) -> list[tuple]:
    """Return (start column, end column, remaining rowspan, cell) for each cell in a row, including active rowspans."""
    resolved = list(active_spans)
    occupied = sorted((cell[:2] for cell in active_spans), reverse=True)
    column = 0
    for cell, (colspan, rowspan) in zip(cells, spans):
        while occupied and occupied[-1][0] <= column:
            column = max(column, occupied.pop()[1])
        resolved.append((column, column + colspan, rowspan, cell))
        column += colspan
    return resolved


def _parse_row(markup: str) -> tuple:
    """Return a row's cells and their (colspan, rowspan) pairs. Spans are None if no cell declares any."""
    parsed_cells = list(map(_CELLS.__getitem__, _CELL_START.split(markup)[1:]))
    cells, spans = zip(*parsed_cells) if parsed_cells else ((), ())
    return list(cells), [span or (1, 1) for span in spans] if any(spans) else None


def _parse_cell(markup: str) -> tuple:
    """Return a cell's text and first link, plus its colspan and rowspan if either is declared."""
    attributes, text = _CELL.match(markup).groups("")
    href = None
    if "<" in text:
        links = (_get_attribute(anchor, "href") for anchor in _ANCHOR.findall(text))
        href, text = next(
            (link for link in links if link is not None), None
        ), _ANY_TAG.sub("", text)
    spans = (
        [_parse_span(attributes, name) for name in ("colspan", "rowspan")]
        if "span" in attributes.lower()
        else None
    )
    return (" ".join(unescape(text).split()), href), spans


# Cache parsed rows and cells, since header rows, numbers and names repeat across pages.
_ROWS = SerializableCache(_parse_row)
_CELLS = SerializableCache(_parse_cell)


def _parse_span(attributes: str, name: str) -> int:
    value = (_get_attribute(attributes, name) or "").strip()
    # Parse via `Decimal` because `int` rejects strings with thousands of digits.
    return max(int(Decimal(value)), 1) if value.isdecimal() else 1


def _get_attribute(attributes: str, name: str) -> str | None:
    for attr_name, *value_groups in (
        _ATTRIBUTE.findall(attributes) if name in attributes.lower() else ()
    ):
        if attr_name.lower() == name:
            value = "".join(value_groups)
            # Decode only semicolon-terminated entities so that `?a=1&copy=2` keeps its second parameter.
            return (
                re.sub(r"&#?\w+;", lambda entity: unescape(entity[0]), value)
                if "&" in value
                else value
            )
    return None
