"""Tests for the source readers. All markup and files, including the corrupt ones, are synthetic."""

import random
import time
from datetime import date

import pytest
from pyspark.errors import AnalysisException

from glovework.plans.files import cells
from glovework.sources.decoding import CHUNK_ROWS
from glovework.sources.delimited import parse_csv
from glovework.sources.files import get_latest_files, list_files, read_folder
from glovework.sources.html import TableSelector, parse_tables, parse_selected_tables
from glovework.sources.parquet_files import parse_parquet
from glovework.sources.sql import query_dataframes
from tests.builders import (
    make_drive_files_df,
    make_parquet_bytes,
    make_sheet_data,
    make_pages_df,
    table,
    make_workbook,
)
from tests.plain import pages as plain
from tests.support import make_df, collect_records, rows

# Maps each case name to its markup and the expected (header, body) text of each table.
MARKUP_CASES = {
    "omitted end tags and mixed case": (
        "<TABLE><TR><TH>a<TH>b<TR><TD class=x>1<td>2</TABLE>",
        [([["a", "b"]], [["1", "2"]])],
    ),
    "page cut off": ("<table><tr><td>1</td><td>2", [([], [["1", "2"]])]),
    "decoys": (
        "<!-- <table><td>x</table> --><script>'<table><td>x</table>'</script><style>table{}</style>"
        "<table STYLE='color:red; DISPLAY :none'><td>x</table><table><tr><td>&nbsp;</table>"
        "<table><td>real<!-- </table> --><script>1</script></table>",
        [([], [["real"]])],
    ),
    "spans": (
        "<table><thead><tr><th rowspan=2>a<th COLSPAN='2'>b<tr><th>c<th>d</thead>"
        '<tr><td>1<td colspan="2" rowspan="9">2<tr><td>3<tr></table>',
        [
            (
                [["a", "b", "b"], ["a", "c", "d"]],
                [["1", "2", "2"], ["3", "2", "2"], ["", "2", "2"]],
            )
        ],
    ),
    "meaningless spans": (
        '<table><td colspan="x">1<td colspan=0>2<td data-colspan=3>3',
        [([], [["1", "2", "3"]])],
    ),
    "footer first and short rows": (
        "<table><caption>c</caption><tfoot><tr><th>sum</tfoot><tbody><tr><td>1</td>stray<td>2</tbody></table>",
        [([], [["1", "2"], ["sum", ""]])],
    ),
    "header cells further down": (
        "<table><tr><th>a<tr><td>1<tr><th>a</table>",
        [([["a"]], [["1"], ["a"]])],
    ),
    "text": (
        '<table><td title="a>b">\n 1 &lt;b&gt;&nbsp; <b>&#x27;</b>&ndash;&#246; < 2 &amp;amp;</table>',
        [([], [["1 <b> '–ö < 2 &amp;"]])],
    ),
    "nested table": (
        "<table><tr><td>a <table><tr><td>b </td><td>c</td></tr></table><td>d</table>",
        [([], [["a b c", "d"]]), ([], [["b", "c"]])],
    ),
    "a cell tag in an attribute": (
        '<table><td title="see <td> tag">a</td><td>b</td></table>',
        [([], [["a", "b"]])],
    ),
    "a table in an attribute": (
        '<div data-tip="<table><tr><td>tip</td></tr></table>"><table><td>a</table>',
        [([], [["a"]])],
    ),
    "a comment opened in an attribute": (
        "<p title='<!--'><table><td>a</table>",
        [([], [["a"]])],
    ),
    "names that only begin like known ones": (
        "<style-picker></style-picker><table-of-contents>x</table-of-contents><table><td>a</table>",
        [([], [["a"]])],
    ),
    "wide spans": (
        f"<table><tr><td colspan=1500 rowspan={'9' * 5000}>a<td>b<tr><td>c<td>d</table>",
        [([], [["a"] * 1500 + ["b", ""], ["a"] * 1500 + ["c", "d"]])],
    ),
    "no table": ("<p>Too many requests.", []),
}


@pytest.mark.parametrize("case", MARKUP_CASES)
def test_html_tables(spark, case):
    html, expected = MARKUP_CASES[case]
    (page,) = collect_records(parse_tables(make_pages_df(spark, ("/", html))))
    actual = [
        (t["header"], [[cell["text"] for cell in row] for row in t["body"]])
        for t in page["tables"]
    ]
    assert actual == expected and page["table_count"] == len(expected)


def test_random_markup_matches_reference_parser(spark):
    rng = random.Random(7)
    contents = [
        "",
        "&nbsp;",
        " 1\n2 ",
        "<b>x</b>y",
        '<a href="/a?b&amp;c">x</a> y',
        "<A HREF=/z>span</A>",
    ]
    contents += ["<!-- <td> -->", "<script>'</table>'</script>x"]
    cell_attrs = ["", "", "", " class=x", ' colspan="2"', " ROWSPAN=2"]
    contents += [
        "<i title='</td><tr>'>x</i>",
        '<a title="<!--" href="/<a>">y</a>',
        "<script-link>z</script-link>",
    ]
    cell_attrs += [' title="<table><td>"', " title='<script>' colspan=7"]

    def make_element(tag, inner, attributes=""):
        return f"<{rng.choice([tag, tag.upper()])}{attributes}>{inner}{rng.choice([f'</{tag}>', ''])}"

    def make_section(tag):
        def make_cell():
            return make_element(
                rng.choice(["td", "th"]), rng.choice(contents), rng.choice(cell_attrs)
            )

        html_rows = [
            make_element("tr", "".join(make_cell() for _ in range(rng.randint(1, 3))))
            for _ in range(rng.randint(1, 3))
        ]
        return f"<{tag}>{''.join(html_rows)}</{tag}>"

    def make_page():
        layouts = [
            rng.sample(["thead", "tbody", "tfoot"], rng.randint(1, 3)) for _ in range(3)
        ]
        return "".join(
            f"<table>{''.join(map(make_section, layout))}</table><p>between"
            for layout in layouts
        )

    html_pages = [make_page() for _ in range(500)]
    for parsed in collect_records(
        parse_tables(make_pages_df(spark, *[("/", html) for html in html_pages]))
    ):
        actual = [
            (
                t["width"],
                t["header"],
                [[tuple(cell.values()) for cell in row] for row in t["body"]],
            )
            for t in parsed["tables"]
        ]
        assert actual == plain.tables(html_pages[parsed["page_id"]]), html_pages[
            parsed["page_id"]
        ]


@pytest.mark.parametrize(
    "unclosed",
    ["<a ", '<a href="', "<a href=", "<", "</", "<!--", "<script ", "<td ", "<a<"],
)
def test_unclosed_tags_are_parsed_in_linear_time(spark, unclosed):
    pages_df = make_pages_df(spark, ("/", "<table><td>a<td>" + unclosed * 170_000))
    start_time = time.perf_counter()
    assert rows(parse_tables(pages_df).selectExpr("tables[0].body[0][0].text")) == [
        ("a",)
    ]
    assert time.perf_counter() - start_time < 20


def test_huge_colspan_is_expanded_lazily(spark):
    pages_df = make_pages_df(
        spark, *[("/", f"<table><td colspan={span}>a<td>b") for span in (10**9, 10**30)]
    )
    assert rows(
        parse_selected_tables(pages_df, {"t": TableSelector([0])}),
        "page_id",
        "table_count",
        "t.width",
    ) == [
        (0, 1, 10**9 + 1),
        (1, 1, None),
    ]


def test_extracts_first_link_in_cell(spark):
    html = table(
        [
            [
                "<a name=x></a><A HREF='/a?b=1&amp;c=2&copy=3'>x</A><a href=/z>y</a>",
                "<a href=/p/q>z</a>",
                "w",
            ]
        ]
    )
    links = rows(
        cells.extract_html_cells(make_pages_df(spark, ("/", html))),
        "col_pos",
        "header",
        "text",
        "href",
    )
    assert links == [
        (0, None, "xy", "/a?b=1&c=2&copy=3"),
        (1, None, "z", "/p/q"),
        (2, None, "w", None),
    ]


def test_table_selector_falls_back_on_width_mismatch(spark):
    pages_df = make_pages_df(
        spark,
        ("/", table([[1]]) + table([[1, 2]]) + table([[1]])),
        ("/", table([[1]])),
        ("/", None),
    )
    selected_df = parse_selected_tables(
        pages_df, {"wide": TableSelector([-3, -2], width=2)}
    )
    assert rows(selected_df, "page_id", "table_count", "wide.position") == [
        (0, 3, 1),
        (1, 1, None),
        (2, None, None),
    ]


def test_normalized_column_name_collisions_are_reported(spark):
    result = cells.flatten_html_headers(
        make_pages_df(spark, ("/", table([], ["a", "b"]) + table([], ["A b", "a_b"])))
    )
    assert result.rows.count() == 4
    assert rows(result.faults, "record") == [('{"page_id":0,"table_pos":1}',)]


def test_csv_dialects(spark):
    long_field = "x" * 200_000
    expected_by_content = {
        '\ufeffa;b\r\n"1;""x""\r\n2"; y \r\n\r\nz': (
            ";",
            [["a", "b"], ['1;"x"\r\n2', " y "], ["z", None]],
        ),
        'a|b\tc\n""\t\n': ("\t", [["a|b", "c"], [None, None]]),
        f"a\n{long_field} ": (",", [["a"], [long_field + " "]]),
    }
    parsed_df = parse_csv(
        make_drive_files_df(
            spark, "any", *[("a.csv", content) for content in expected_by_content]
        )
    )
    actual = rows(parsed_df, "file_id", "delimiter", "header", "rows")
    assert [
        (delimiter, header + body) for _, delimiter, header, body in actual
    ] == list(expected_by_content.values())


def test_malformed_csv_files_are_reported(spark):
    malformed = [b"", "gäste".encode("latin-1"), "a,b\n1,2,3", 'a\n"open']
    result = cells.extract_csv_cells(
        make_drive_files_df(
            spark,
            "any",
            *[("a.csv", content) for content in malformed],
            ("a.txt", "a\n1"),
        )
    )
    assert result.rows.isEmpty()
    expected_reasons = [
        "empty file",
        "not UTF-8",
        "record longer than the first",
        "broken quoting or line ends",
    ]
    assert [
        reason for _, reason in rows(result.faults, "record", "reason")
    ] == expected_reasons


def test_chunking_large_files_preserves_row_positions(spark):
    numbers = range(2 * CHUNK_ROWS + 1)
    csv_text = "n\n" + "\n".join(map(str, numbers))
    uploads = [
        ("a.csv", csv_text),
        ("bad_end.csv", csv_text + ",1"),
        ("a.xlsx", make_workbook(make_sheet_data(["n"], *zip(numbers)))),
    ]
    files_df = make_drive_files_df(spark, "any", *uploads)
    assert rows(
        cells.extract_csv_cells(files_df).rows, "row_pos", "header", "value"
    ) == [(n, "n", str(n)) for n in numbers]
    assert rows(
        cells.extract_sheet_cells(files_df).rows, "row_pos", "header", "number_value"
    ) == [(n, "n", n) for n in numbers]
    chunks = rows(
        parse_parquet(
            make_drive_files_df(
                spark, "any", ("a", make_parquet_bytes(n=list(numbers)))
            )
        ),
        "first_row",
        "rows",
    )
    assert [first_row for first_row, _ in chunks] == [0, CHUNK_ROWS, 2 * CHUNK_ROWS]
    assert [row for _, chunk in chunks for row in chunk] == [[str(n)] for n in numbers]


def test_workbook_cells(spark):
    sheet_data = (
        '<row r="1"><c r="A1" t="s"><v>0</v></c></row><row r="4"><c r="A4" t="s"><v>1</v></c><c r="B4" s="3"/>'
        '<c r="C4" s="1"><v>45593.75</v></c><c r="D4" s="2"><v>45593</v></c><c r="E4" s="3"><f>1+1</f><v>2</v></c>'
        '<c r="AB4" t="inlineStr"><is><t>12</t></is></c></row>'
    )
    shared_strings = "<si><t>Name</t></si><si><r><t> A</t></r><r><t>da </t></r><rPh><t>ignored</t></rPh></si>"
    content = make_workbook(sheet_data, shared_strings)
    result = cells.extract_sheet_cells(
        make_drive_files_df(
            spark,
            "any",
            ("a.xlsx", content),
            ("b.xlsx", content[:-30]),
            ("~$a.xlsx", "x"),
        )
    )
    assert rows(result.rows.drop("file_id")) == [
        (2, 0, "Name", " Ada ", None, None),
        (2, 2, None, None, None, date(2024, 10, 28)),
        (2, 3, None, None, None, date(2024, 10, 28)),
        (2, 4, None, None, 2.0, None),
        (2, 27, None, "12", None, None),
    ]
    assert result.faults.count() == 2


def test_every_workbook_cell_has_exactly_one_value(spark):
    cells_xml = "".join(
        f'<c s="1"><v>{value}</v></c>'
        for value in (-1, 2958465.5, 20241028, "1e300", "oops")
    )
    result = cells.extract_sheet_cells(
        make_drive_files_df(
            spark, "any", ("a.xlsx", make_workbook(f'<row r="2">{cells_xml}</row>'))
        )
    )
    assert rows(result.rows, "col_pos", "text_value", "number_value", "date_value") == [
        (0, None, None, date(1899, 12, 29)),
        (1, None, None, date(9999, 12, 31)),
        (2, None, 20241028.0, None),
        (3, None, 1e300, None),
        (4, "oops", None, None),
    ]
    assert rows(result.faults, "reason", "value") == [
        ("impossible date", "1e300"),
        ("impossible date", "20241028"),
    ]


def test_workbook_1904_date_system(spark):
    content = make_workbook(
        '<row r="2"><c s="1"><v>1</v></c></row>',
        properties='<workbookPr date1904="1"/>',
    )
    assert rows(
        cells.extract_sheet_cells(
            make_drive_files_df(spark, "any", ("a.xlsx", content))
        ).rows,
        "date_value",
    ) == [(date(1904, 1, 2),)]


def test_parquet_values_are_converted_to_strings(spark):
    content = make_parquet_bytes(
        GP=[3, None],
        SV=[125.0, 1e-7],
        QS=[float("nan"), 2.5],
        Player=["a", ""],
        Ok=[True, None],
    )
    valid, corrupt = collect_records(
        parse_parquet(
            make_drive_files_df(spark, "any", ("a", content), ("b", content[:-9]))
        ).orderBy("file_id")
    )
    assert valid["stored_types"] == ["integer", "float", "float", "string", "other"]
    assert valid["rows"] == [
        ["3", "125", None, "a", "True"],
        [None, "0.0000001", "2.5", "", None],
    ]
    assert corrupt["problem"] == "not readable Parquet"


def test_get_latest_files_skips_null_content(spark):
    uploads_df = make_drive_files_df(
        spark,
        "roster",
        ("a.csv", "old"),
        ("a.csv", "new"),
        ("a.csv", None),
        ("b.csv", None),
    )
    assert rows(get_latest_files(uploads_df, "roster"), "content") == [(b"new",)]


def test_read_folder_is_compatible_with_files_table(spark, tmp_path):
    folder = tmp_path / "roster"
    folder.mkdir()
    (folder / "a+b 100%_2024-10-28.csv").write_text("x;y\n1;2\n")
    (folder / "c.csv").write_text("y,x\n3,4\n")
    (folder / "d.xlsx").write_bytes(make_workbook(make_sheet_data(["h"], [5])))
    files_df = read_folder(spark, str(folder))
    listing = rows(list_files(files_df), "folder", "file_name", "file_date")
    assert listing[0] == ("roster", "a+b 100%_2024-10-28.csv", date(2024, 10, 28))
    assert rows(cells.extract_csv_cells(files_df).rows, "header", "value") == [
        ("x", "1"),
        ("x", "4"),
        ("y", "2"),
        ("y", "3"),
    ]
    assert rows(cells.extract_sheet_cells(files_df).rows, "header", "number_value") == [
        ("h", 5.0)
    ]


def test_empty_file_in_folder_is_reported(spark, tmp_path):
    (tmp_path / "empty.csv").touch()
    (tmp_path / "full.csv").write_text("x\n1\n")
    assert rows(
        cells.extract_csv_cells(read_folder(spark, str(tmp_path))).faults, "reason"
    ) == [("empty file",)]


def test_many_positional_parameters_are_bound_in_order(spark):
    values = [*range(11), "it's ?", date(2024, 10, 28)]
    assert rows(
        query_dataframes(spark, f"VALUES ({', '.join('?' * len(values))})", {}, values)
    ) == [tuple(values)]


def test_sql_parameters_are_bound_and_temp_views_do_not_leak(spark):
    views = {"keepers": make_df(spark, "name string", [("O'Hara",), ("Ada",)])}
    assert rows(
        query_dataframes(
            spark, "SELECT * FROM keepers WHERE name = ?", views, ["O'Hara"]
        )
    ) == [("O'Hara",)]
    assert query_dataframes(
        spark, "SELECT * FROM keepers WHERE name = :who", views, {"who": "' OR true --"}
    ).isEmpty()
    with pytest.raises(AnalysisException):
        query_dataframes(spark, "SELECT unknown FROM keepers", views)
    assert not spark.catalog.tableExists("keepers")
