"""Column expressions for building URLs and extracting ids from them."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import concat, isnotnull, lit, regexp_extract, rlike

from glovework.functions.text import Text, blank_to_null

# Path prefixes under which the statistics site lists matches, teams and players.
MATCH_PATH = "/en/matches/"
TEAM_PATH = "/en/squads/"
PLAYER_PATH = "/en/players/"


def link_id(href: Text, path: str) -> Column:
    """Extract the id between the first `path` and the last slash; null if missing or empty."""
    return blank_to_null(regexp_extract(href, f"(?s){re.escape(path)}(.*)/", 1))


def has_link_id(href: Text, path: str) -> Column:
    """Return true if `link_id` would be non-null. Several times faster in a filter than extracting the id."""
    return isnotnull(href) & rlike(href, lit(f"(?s){re.escape(path)}.+?/"))


def absolute_url(origin: str, href: Text) -> Column:
    """Prefix a site-relative link with the site's origin."""
    return concat(lit(origin), href)


def sibling_url(url: Text, leaf: str) -> Column:
    """Replace everything after the last slash with `leaf`."""
    return concat(regexp_extract(url, r"(?s)\A.*/", 0), lit(leaf))
