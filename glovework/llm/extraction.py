"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

The parser splits a page into one line per block element, so minified markup needs no special handling. Articles have a
high text-to-tag ratio and menus a low one. The ratios are smoothed with a Gaussian kernel and split into a high and a
low cluster, and the high-ratio lines select the content regions. Each region spans its whole container element, which
preserves an article's headline and short paragraphs. Text marked up as boilerplate gets zero weight, unless the
boilerplate element turns out to be a page wrapper.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import compress
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8

from glovework.llm.texts import with_fields
from glovework.runtime import make_task_function

# HTML tag categories.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_CONTAINER_TAGS = frozenset("article center div main section td".split())
_WRAPPER_TAGS = _CONTAINER_TAGS | {"form"}
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | {"blockquote", "p", "pre"}
_BLOCK_TAGS = (_BOILERPLATE_TAGS | _CONTAINER_TAGS | _PROSE_TAGS).union(
    """address body br caption dd details dl dt fieldset figcaption figure header hr html li ol summary table th tr
    ul""".split()
)
# Maps a start tag to the open blocks it implicitly closes. Any block element also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}

# Keywords in a class, id or role that indicate boilerplate. With a layout prefix, they only describe the page layout.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe toolbar
    widget""".split()
)
_LAYOUT_PREFIXES = frozenset(("has", "no", "with", "without"))
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_MAIN_CONTENT_FRACTION = 1 / 3


def extract_main_text(pages: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Add a `text` column with the main content of each full `html` page, without a shuffle.

    `smoothing` is the standard deviation of the Gaussian kernel, in lines. Character references are decoded, blocks are
    joined in document order, and whitespace is collapsed to single spaces. Null, empty and boilerplate-only pages
    produce an empty string. Unclosed and unmatched tags are tolerated, and equally dense regions are all kept.

    Rows are processed independently, so duplicate rows and nulls in other columns pass through. An existing `text`
    column is replaced, and empty input produces empty output.
    """
    html = make_valid_utf8(coalesce("html", lit("")))
    return with_fields(
        pages,
        html,
        make_task_function(_extract_page_text, smoothing=smoothing),
        "text string",
    )


@dataclass(eq=False)
class _Region:
    """A container element spanning lines `start` to `end`. Containers nested in an article share its region."""

    parent: _Region | None = None
    name: tuple[str, str] | None = None
    start: int = 0
    end: int | None = None
    own_lines: int = 0
    has_blocks: bool = False

    def family(self) -> object:
        """Return the grouping key for regions that are selected together.

        Siblings with the same name share a key, as do a container and its paragraph-like children.
        """
        is_paragraph = self.own_lines == 1 and not self.has_blocks and not self.name
        region = (
            self.parent if is_paragraph and self.parent and self.parent.parent else self
        )
        return (region.parent, region.name) if region.name else region


@dataclass(eq=False)
class _BoilerplateBlock:
    """A block element identified as boilerplate by its tag, class, id or role."""

    tag: str
    holds_furniture: bool = False


class _TextContext(NamedTuple):
    """The context that text inherits from its enclosing elements."""

    region: _Region
    block: str = ""
    in_main: bool = False
    in_article: bool = False
    in_header: bool = False
    is_link: bool = False
    furniture: _BoilerplateBlock | None = None
    is_unseen: bool = False


class _Line(NamedTuple):
    text: str
    plain_chars: int
    tags: int
    setting: _TextContext

    def is_heading(self) -> bool:
        return self.setting.block in _HEADING_TAGS

    def can_be_content(self, wrapper: _BoilerplateBlock | None = None) -> bool:
        context = self.setting
        if context.in_header and not (
            self.is_heading() and (context.in_article or context.in_main)
        ):
            return False
        is_text = context.block in _PROSE_TAGS or 4 * self.plain_chars > len(self.text)
        return is_text and context.furniture in (None, wrapper)


class _LineParser(HTMLParser):
    """Streaming parser that collects `lines`, tracking only the open elements rather than the full DOM tree."""

    def __init__(self) -> None:
        super().__init__()
        self.lines: list[_Line] = []
        self._line_setting = _TextContext(_Region())
        self._open = [("", self._line_setting)]
        self._open_counts = Counter()
        self._parts = []
        self._plain_chars = 0
        self._tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            while (block := self._open[-1][1].block) in _IMPLIED_END_TAGS.get(
                tag, ()
            ) or (block == "p" and tag != "br"):
                self._close(block)
        self._tags += 1
        if tag not in _VOID_TAGS:
            self._open.append(
                (tag, self._inside(tag, {name: value or "" for name, value in attrs}))
            )
            self._open_counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in _BLOCK_TAGS:
            self._end_line()
        if self._open_counts[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        context = self._open[-1][1]
        if not context.is_unseen:
            self._parts.append(data)
            self._plain_chars += 0 if context.is_link else len(data.strip())
            self._line_setting = context

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. The default implementation raises in some Python versions."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_line()

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.lines.append(
                _Line(text, self._plain_chars, self._tags, self._line_setting)
            )
            self._line_setting.region.own_lines += 1
            self._tags = 0
        self._parts, self._plain_chars = [], 0

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag, context = self._open.pop()
            self._open_counts[closed_tag] -= 1
            if context.region is not self._open[-1][1].region:
                context.region.end = len(self.lines)

    def _inside(self, tag: str, attributes: dict[str, str]) -> _TextContext:
        parent, updates = self._open[-1][1], {}
        keywords = (
            _attribute_keywords(attributes)
            if attributes and tag not in ("html", "body")
            else set()
        )
        is_boilerplate = tag in _BOILERPLATE_TAGS or not keywords.isdisjoint(
            _BOILERPLATE_KEYWORDS
        )
        if tag in _BLOCK_TAGS:
            parent.region.has_blocks = True
            updates["block"] = tag
            updates["in_header"] = (
                parent.in_header
                or tag == "header"
                or ("header" in keywords and tag not in _PROSE_TAGS)
            )
        if tag in _BLOCK_TAGS and is_boilerplate:
            updates["furniture"] = _BoilerplateBlock(tag)
            if parent.furniture:
                parent.furniture.holds_furniture = True
        if tag in _CONTAINER_TAGS and not parent.in_article:
            is_named = tag == "section" or (tag != "article" and "class" in attributes)
            name = (tag, attributes.get("class", "")) if is_named else None
            updates["region"] = _Region(parent.region, name, start=len(self.lines))
            updates["in_article"] = tag == "article"
        if tag == "main" or attributes.get("role") == "main":
            updates |= {"in_main": True, "in_header": False, "furniture": None}
        if tag == "a" and "href" in attributes:
            updates["is_link"] = True
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style", "")
        )
        if (
            tag in _NON_TEXT_TAGS
            or is_hidden
            or (is_boilerplate and tag not in _BLOCK_TAGS and parent.block != "pre")
        ):
            updates["is_unseen"] = True
        return parent._replace(**updates) if updates else parent


def _attribute_keywords(attributes: dict[str, str]) -> set[str]:
    names = " ".join(
        attributes.get(attr, "") for attr in ("class", "id", "role")
    ).split()
    name_parts = (
        {part.lower() for part in _NAME_PART_PATTERN.findall(name)} for name in names
    )
    return {
        part
        for parts in name_parts
        if parts.isdisjoint(_LAYOUT_PREFIXES)
        for part in parts
    }


def _extract_page_text(html: str, smoothing: float) -> tuple[str]:
    parser = _LineParser()
    parser.feed(html)
    parser.close()
    lines = parser.lines
    wrapper = _find_page_wrapper(parser.lines)
    eligible = np.array([line.can_be_content(wrapper) for line in lines], dtype=bool)
    in_main = eligible & np.array([line.setting.in_main for line in lines], dtype=bool)
    eligible = in_main if in_main.any() else eligible
    ratios = (
        np.array([line.plain_chars / max(line.tags, 1) for line in lines]) * eligible
    )
    if not ratios.any():
        return ("",)
    dense = _dense_line_mask(ratios, smoothing)
    group_keys = {
        line.setting.region.family()
        for line in compress(lines, dense & _main_content_mask(lines, eligible, dense))
    }
    selected = np.flatnonzero(
        eligible
        & np.array([line.setting.region.family() in group_keys for line in lines])
    )
    start, end = selected[0], selected[-1] + 1
    while (
        start
        and eligible[start - 1]
        and lines[start - 1].is_heading()
        and lines[start].setting.block != "h1"
    ):
        start -= 1
    return (
        " ".join(line.text for line in compress(lines[start:end], eligible[start:end])),
    )


def _find_page_wrapper(lines: list[_Line]) -> _BoilerplateBlock | None:
    """Find a page wrapper misclassified as boilerplate, such as a page-wide form or a `content-sidebar-wrap`.

    A wrapper contains the headline and either an article or nested boilerplate. It must also have more text than the
    content outside it, none of which may be prose.
    """
    if any(
        line.setting.block in _PROSE_TAGS and line.can_be_content() for line in lines
    ):
        return None
    chars_by_block, candidates = Counter(), [None]
    for line in lines:
        boilerplate = line.setting.furniture
        if line.can_be_content(boilerplate):
            chars_by_block[boilerplate] += line.plain_chars
            if line.setting.block == "h1" and boilerplate.tag in _WRAPPER_TAGS:
                if line.setting.in_article or boilerplate.holds_furniture:
                    candidates.append(boilerplate)
    return max(candidates, key=chars_by_block.__getitem__)


def _main_content_mask(
    lines: list[_Line], eligible: np.ndarray, dense: np.ndarray
) -> np.ndarray:
    """Return a mask of the main content area, to exclude comments and promotions not marked up as boilerplate.

    Use the article elements if they contain a dense line. Otherwise use the headline's nearest container that holds at
    least `_MAIN_CONTENT_FRACTION` of the dense text.
    """
    in_article = np.array([line.setting.in_article for line in lines])
    if (dense & in_article).any():
        return in_article
    prefix_sums = np.cumsum(
        [0, *(line.plain_chars * is_dense for line, is_dense in zip(lines, dense))]
    )
    region = next(
        (
            line.setting.region
            for line in compress(lines, eligible)
            if line.setting.block == "h1"
        ),
        _Region(),
    )
    while (
        prefix_sums[region.end or -1] - prefix_sums[region.start]
        < _MAIN_CONTENT_FRACTION * prefix_sums[-1]
    ):
        region = region.parent
    in_region = np.zeros(len(lines), dtype=bool)
    in_region[region.start : region.end or None] = True
    return in_region


def _dense_line_mask(ratios: np.ndarray, smoothing: float) -> np.ndarray:
    """Cluster the smoothed ratios around two centroids, the lower fixed at zero, and return the high cluster's mask.

    Taking square roots prevents a single very long paragraph from forming its own cluster.
    """
    radius = int(np.ceil(2 * smoothing))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / smoothing) ** 2)
    density = np.sqrt(ratios)
    smoothed = np.convolve(density, kernel / kernel.sum())[radius:-radius]
    mask = density > 0
    while True:
        threshold = smoothed[mask].mean() / 2
        next_mask = mask & (smoothed >= threshold) & (density >= threshold)
        if next_mask.sum() in (0, mask.sum()):
            return mask
        mask = next_mask
