import html
import random
import re

import pytest

from glovework.llm import queries
from glovework.llm.extraction import extract_main_text
from tests.llm.corpora import generate_prose, with_conflicting_columns
from tests.support import assert_same_rows, make_df, read_input, rows

PAGE_SCHEMA = "page_id long, url string, html string"
FIRST = generate_prose(1, 70)
SECOND = generate_prose(2, 50)
CHATTER = generate_prose(3, 60)
BODY = f"<h1>Title</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p><p>End.</p>"
ARTICLE = f"Title {FIRST} Short. {SECOND} End."
MENU = (
    "<ul>" + "".join(f'<li><a href="/{i}">Section {i}</a>' for i in range(8)) + "</ul>"
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><p>{CHATTER}</p></header><nav>{MENU}</nav><main><article>{BODY}</article>
        <aside><p>{CHATTER}</p></aside><section id="comments"><article><p>{CHATTER * 5}</p></article></section></main>
        <footer>{CHATTER}</footer>""",
    "named": f"""<div class="cookie-notice"><p>{CHATTER}</p></div><div class="page has-sidebar"><div id="content">{BODY}
        </div><div class="rightSidebar"><p>{CHATTER}</p></div><div class="comment-list"><p>{CHATTER}</p></div></div>""",
    "unnamed": f"""<div class="a1">Welcome back</div><div class="a2">{MENU}</div><div class="a3">{BODY}</div>
        <div class="a4">Buy shoes at half price</div><div class="a5">{MENU}</div><div class="a6">Our imprint</div>""",
    "nameless": f"<div>Welcome back</div><div>{MENU}</div><div>{BODY}</div><div>{MENU}</div><div>All rights kept</div>",
    "undeclared_comments": f"""<div class="w"><div class="b1">{BODY}</div><div class="b2">
        {f'<div class="b3"><a href="/u">Reader</a><p>{CHATTER}</p></div>' * 3}</div></div>""",
    "lead_apart": f"""{MENU}<div><div class="b1"><h1>Title</h1></div><div class="b2"><p>{FIRST}</p></div>
        <div class="b3"><p>Short.</p><p>{SECOND}</p><p>End.</p></div></div><div class="b4"><p>{CHATTER}</p></div>""",
    "tabular": f"<table><tr><td>{MENU}Log in<td>{BODY}<tr><td colspan=2>Imprint</table>",
    "interrupted": f"""<article><header><h1>Title</h1></header><p>{FIRST}</p><div class="ad">{CHATTER}</div><p>Short.
        <form><label>{CHATTER}</label><input></form><script>let p = "<p>x</p>";</script><!-- <p>{CHATTER}</p> -->
        <p hidden>{CHATTER}</p><p>{SECOND}<p>End.</p>{MENU}</article>""",
    "sectioned": f"""{MENU}<div><h1>Title</h1><section><p>{FIRST}</p></section><section><p>Short.</p></section>
        <section><p>{SECOND}</p></section><section><p>End.</p></section></div>{MENU}""",
    "paragraphs_as_divs": f"{MENU}<div class='x'>{BODY.replace('p>', 'div>')}</div>{MENU}<div class='y'>Imprint</div>",
    "line_breaks": f"{MENU}<div><b>Title</b><br>{FIRST}<br><br>Short.<br/>{SECOND}<br>End.</div>{MENU}",
    "inside_a_form": f"<form><nav>{MENU}</nav><div>{BODY}</div><footer><p>{CHATTER}</p></footer></form>",
    "misleading_wrapper": f"""{MENU}<div class="content-sidebar-wrap"><div class="entry">{BODY}</div>
        <div class="sidebar"><p>{CHATTER * 3}</p></div></div>""",
    "misleading_category": f"""{MENU}<article class="post category-social">{BODY}</article>
        <section id="comments"><h1>Comments</h1><p>{CHATTER * 5}</p></section>""",
    "teasers": f"<article>{BODY}</article>"
    + '<article><h2><a href="/n">Next</a></h2><p>Read on.</p></article>' * 3,
}


def run_extraction(spark, pages):
    result = extract_main_text(
        make_df(spark, PAGE_SCHEMA, [(i, None, page) for i, page in enumerate(pages)])
    )
    return [text for _, text in rows(result, "page_id", "text")]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(spark, layout):
    page = f"<!DOCTYPE html><html><head><title>Tab</title><style>p {{}}</style></head><body>{LAYOUTS[layout]}</body>"
    assert run_extraction(spark, [page]) == [ARTICLE]


def test_handles_html_entities_inline_tags_and_whitespace(spark):
    page = "<p>Fish &amp;amp; chips,\n\t un<b>bro</b>ken &lt;i&gt; &#233;<br>see <a href='/x'>this</a>.</p>"
    assert run_extraction(spark, [page]) == [
        "Fish &amp; chips, unbroken <i> é see this."
    ]


def test_handles_edge_case_pages(spark):
    long_text = generate_prose(4, 200_000)
    cases = [
        (1, None, None, ""),
        (2, "u", "", ""),
        (None, "u", "bare text", "bare text"),
        (3, "u", f"<nav>{MENU}</nav><footer>Imprint</footer>", ""),
        (6, "u", f"{MENU}<form><h1>Sign in</h1><p>{CHATTER}</p></form>", ""),
        *[(4, "u", "</p></div><![x]><p>twice", "twice")] * 2,
        (5, "u", "<div>" * 20_000 + long_text + "</span>" * 20_000, long_text),
    ]
    pages = with_conflicting_columns(
        make_df(spark, PAGE_SCHEMA, [row[:3] for row in cases]), "text"
    )
    assert_same_rows(extract_main_text(pages), [(*row, "mine") for row in cases])


def test_malformed_html_does_not_raise(spark):
    rng = random.Random(1)
    fragments = (
        "<p> </p> <li> <td> <tr> </div> <div <main> <article> <b> </b> <br/>".split()
    )
    fragments += '<![ <!-- --> <a href> &# word > "'.split()
    assert (
        len(
            run_extraction(
                spark, ["".join(rng.choices(fragments, k=30)) for _ in range(2000)]
            )
        )
        == 2000
    )


def test_query_returns_each_article(spark, large_data_dir):
    def build_expected_row(row):
        article = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        return row["page_id"], row["url"], text, len(text)

    assert_same_rows(
        queries.page_texts(spark, large_data_dir),
        map(build_expected_row, read_input(large_data_dir, "pages")),
    )


def test_empty_input_returns_no_rows(spark):
    assert run_extraction(spark, []) == []
