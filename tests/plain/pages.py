"""Reference HTML table parser using the standard library, and the football jobs built on it."""

from functools import cache
from html.parser import HTMLParser
from typing import NamedTuple

from tests.plain.values import day, parse_score, integer, extract_link_id, number

ORIGIN = "https://stats.example"
KEEPER_STAT_COLUMNS = """min shots goals saves save_perc* psxg* launch_completion launch_attempts launch_comp_percentage*
    pass_attempt throws launch_percentage* pass_average_length* goalkicks goalkicks_launched_percentage*
    goalkicks_average_length* crosses crosses_stopped crosses_stopped_percentage* actions_outside_penaltyarea
    actions_average_distance*""".split()


class Cell(NamedTuple):
    text: str | None = ""
    href: str | None = None


class Table(NamedTuple):
    width: int
    header: list
    body: list


class _TableParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.tables = []
        self.rows = None
        self.section = None
        self.cell = None

    def handle_starttag(self, tag, attrs):
        attrs = dict(attrs)
        if tag == "table":
            self.rows, self.section = [], "tbody"
            if "display:none" not in attrs.get("style", "").replace(" ", ""):
                self.tables.append(self.rows)
        elif tag in ("thead", "tbody", "tfoot"):
            self.section = tag
        elif tag == "tr":
            self.rows.append((self.section, []))
        elif tag in ("td", "th"):
            self.cell = {**attrs, "tag": tag, "text": ""}
            self.rows[-1][1].append(self.cell)
        elif tag == "a" and self.cell and "href" in attrs:
            self.cell.setdefault("link", attrs["href"])

    def handle_endtag(self, tag):
        if tag in ("td", "th", "tr", "table"):
            self.cell = None

    def handle_data(self, data):
        is_script_source = self.cdata_elem is not None
        if self.cell and not is_script_source:
            self.cell["text"] += data


def _build_table(rows):
    rows = sorted(rows, key=lambda row: ["thead", "tbody", "tfoot"].index(row[0]))
    slots = {}
    for y, (_, cells) in enumerate(rows):
        x = 0
        for cell in cells:
            while (y, x) in slots:
                x += 1
            for row_offset in range(int(cell.get("rowspan", 1))):
                for col_offset in range(int(cell.get("colspan", 1))):
                    slots[y + row_offset, x + col_offset] = Cell(
                        " ".join(cell["text"].split()), cell.get("link")
                    )
    width = max((x + 1 for _, x in slots), default=0)
    grid = [[slots.get((y, x), Cell()) for x in range(width)] for y in range(len(rows))]
    only_th = [
        section == "tbody" and all(cell["tag"] == "th" for cell in cells)
        for section, cells in rows
    ]
    num_header_rows = sum(section == "thead" for section, _ in rows) or [
        *only_th,
        False,
    ].index(False)
    has_text = any(cell.text for cell in slots.values())
    return (
        Table(
            width,
            [[cell.text for cell in row] for row in grid[:num_header_rows]],
            grid[num_header_rows:],
        )
        if has_text
        else None
    )


@cache
def tables(html):
    parser = _TableParser()
    parser.feed(html or "")
    return [table for table in map(_build_table, parser.tables) if table]


def flatten_header(table):
    labels = table.header[-1] if table.header else [""] * table.width
    labels = [label or f"Unnamed: {position}" for position, label in enumerate(labels)]
    return [
        f"{name}.{labels[:n].count(name)}" if name in labels[:n] else name
        for n, name in enumerate(labels)
    ]


def get_latest_pages(pages):
    sorted_pages = sorted(pages, key=lambda page: (page["fetched_at"], page["page_id"]))
    return {page["url"]: page for page in sorted_pages if page["html"] is not None}


def get_tables_for_url(url, latest_pages):
    return tables(latest_pages[url]["html"]) if url in latest_pages else []


def find_keeper_tables(page_tables):
    has_expected_layout = (
        len(page_tables) > 16 and page_tables[9].width == page_tables[16].width == 24
    )
    return (
        {"home": page_tables[9], "away": page_tables[16]}
        if has_expected_layout
        else None
    )


def find_shot_table_index(page_tables):
    return next(
        (
            n
            for n in (len(page_tables) - 3, len(page_tables) - 2)
            if n >= 0 and page_tables[n].width == 13
        ),
        None,
    )


def parse_seasons(competitions, latest_pages):
    for competition in competitions:
        page_tables = get_tables_for_url(competition["history_url"], latest_pages)
        if (
            page_tables
            and page_tables[0].body
            and page_tables[0].width > 1
            and page_tables[0].body[0][0].href is not None
        ):
            season, name = page_tables[0].body[0][:2]
            url = ORIGIN + season.href
            schedule_url = url[: url.rindex("/")] + "/schedule/"
            yield {
                **competition,
                "competition": name.text,
                "season": season.text,
                "url": url,
            } | {
                "schedule_url": schedule_url,
                "schedule": next(
                    iter(get_tables_for_url(schedule_url, latest_pages)), None
                ),
            }


def parse_fixtures(competitions, latest_pages):
    columns = "round wk day date time home xg score xg_1 away attendance venue referee match_report notes".split()
    for season in parse_seasons(competitions, latest_pages):
        schedule = season["schedule"]
        for row_pos, row in enumerate(schedule.body if schedule else []):
            cells = dict.fromkeys(columns, Cell(None)) | {
                "round": Cell("Regular Season")
            }
            cells |= {
                n.lower().replace(" ", "_").replace(".", "_"): c
                for n, c in zip(flatten_header(schedule), row)
            }
            ids = {
                "match_id": extract_link_id(cells["match_report"].href, "matches"),
                "home_id": extract_link_id(cells["home"].href, "squads"),
                "away_id": extract_link_id(cells["away"].href, "squads"),
            }
            if cells["score"].text not in (None, "", "Score") and all(ids.values()):
                texts = {name: cell.text for name, cell in cells.items()}
                parsers = {"wk": integer, "date": day, "xg": number, "xg_1": number}
                parsed = {name: parse(texts[name]) for name, parse in parsers.items()}
                yield season | texts | parsed | ids | {
                    "row_pos": row_pos,
                    "url": ORIGIN + cells["match_report"].href,
                }


def parse_match_details(played_fixtures, latest_pages):
    """Return the goalkeeper rows and shot rows for all distinct matches."""
    fixtures_desc = sorted(
        played_fixtures,
        key=lambda row: (row["competition_id"], row["row_pos"]),
        reverse=True,
    )
    keepers, shots = [], []
    for match in {row["match_id"]: row for row in fixtures_desc}.values():
        page_tables = get_tables_for_url(match["url"], latest_pages)
        keeper_tables = find_keeper_tables(page_tables)
        for side, table in (keeper_tables or {}).items():
            keepers += [
                match | _parse_keeper_row(row, match, side) | {"row_pos": n}
                for n, row in enumerate(table.body)
            ]
        if keeper_tables and find_shot_table_index(page_tables) is not None:
            body = page_tables[find_shot_table_index(page_tables)].body
            shots += [
                match | _parse_shot_row(row, match, keeper_tables) | {"row_pos": n}
                for n, row in enumerate(body)
                if row[1].text
            ]
    return keepers, shots


def _parse_keeper_row(row, match, side):
    stats = {
        n.strip("*"): (number if "*" in n else integer)(cell.text)
        for n, cell in zip(KEEPER_STAT_COLUMNS, row[3:])
    }
    return {
        "player": row[0].text,
        "age": row[2].text,
        "side": side,
        "team_id": match[f"{side}_id"],
        **stats,
    }


def _parse_shot_row(row, match, keeper_tables):
    texts = [cell.text for cell in row]
    team_id = extract_link_id(row[2].href, "squads")
    opposing_keepers = keeper_tables[
        "away" if team_id == match["home_id"] else "home"
    ].body
    return {
        "minute": integer(texts[0].split("+")[0]),
        "player": texts[1].split("(")[0].rstrip(" "),
        "squad": texts[2],
        "xg": number(texts[3]),
        "psxg": number(texts[4]),
        "outcome": texts[5],
        "distance": integer(texts[6]),
        "bodypart": texts[7],
        "notes": "Penalty" if texts[1].endswith("(pen)") else texts[8],
        "assist_player1": texts[9] or None,
        "assist1": texts[10],
        "assist_player2": texts[11] or None,
        "assist2": texts[12],
        "team_id": team_id,
        "goalkeeper": opposing_keepers[0][0].text if opposing_keepers else None,
    }


def simulate_league_load(warehouse, competitions, pages):
    """Apply one load to `warehouse` in place and return the batch, inserted and total row counts per table."""
    latest_pages = get_latest_pages(pages)
    played_fixtures = list(parse_fixtures(competitions, latest_pages))
    existing_keys = {
        name: {row["key"] for row in rows} for name, rows in warehouse.items()
    }
    pending = [
        row
        for row in played_fixtures
        if row["match_id"] not in existing_keys["gk_stats"] & existing_keys["shots"]
    ]
    keepers, shots = parse_match_details(pending, latest_pages)
    scores = [row for row in played_fixtures if parse_score(row["score"])] * 2
    match_tables = {
        "fixtures": played_fixtures,
        "scores": scores,
        "gk_stats": keepers,
        "shots": shots,
    }
    batches = {
        name: [row | {"key": row["match_id"]} for row in rows]
        for name, rows in match_tables.items()
    }
    batches["teams"] = [
        {"key": team}
        for team in {
            row[side] for row in played_fixtures for side in ("home_id", "away_id")
        }
    ]

    scheduled_seasons = [
        season
        for season in parse_seasons(competitions, latest_pages)
        if season["schedule"]
    ]
    competitions_to_replace = {
        season["competition"]
        for season in scheduled_seasons
        if season["score_mode"] == "replace"
    }
    warehouse["scores"] = [
        row
        for row in warehouse["scores"]
        if row["competition"] not in competitions_to_replace
    ]
    counts = []
    for name, batch in batches.items():
        new_rows = [
            r
            for r in batch
            if r["key"] not in existing_keys[name]
            or (name == "scores" and r["score_mode"] == "replace")
        ]
        warehouse[name] += new_rows
        counts.append((name, len(batch), len(new_rows), len(warehouse[name])))
    return counts
