"""Reference helpers for parsing raw text and selecting the latest records."""

import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal


def number(text):
    text = "" if text is None else str(text).strip(" ")
    return float(text) if re.fullmatch(r"-?[0-9]{1,9}(\.[0-9]+)?", text) else None


def integer(text):
    return (
        None
        if number(text) is None
        else int(Decimal(str(text)).quantize(1, ROUND_HALF_UP))
    )


def parse_timestamp(text, *formats):
    for pattern in formats:
        try:
            return datetime.strptime((text or "").strip(" "), pattern)
        except ValueError:
            continue
    return None


def day(text, dotted=False):
    is_iso = re.fullmatch(r" *\d{4}-\d\d-\d\d *", text or "")
    parsed = (
        parse_timestamp(text, "%Y-%m-%d")
        if is_iso
        else parse_timestamp(text, "%d.%m.%Y") if dotted else None
    )
    return parsed and parsed.date()


def parse_date_and_time(text, slash_date_format):
    parsed = parse_timestamp(
        text, "%b %d, %Y %H:%M:%S", "%Y-%m-%d %H:%M:%S", f"{slash_date_format} %H:%M:%S"
    )
    return {"datum": parsed and parsed.date(), "zeit": parsed and f"{parsed:%H:%M:%S}"}


def extract_link_id(href, section):
    return (href or "").partition(f"/en/{section}/")[2].rpartition("/")[0] or None


def parse_score(score):
    left, _, right = score.partition("–")
    tokens = left.split(" ")[-1], right.split(" ")[0]
    return (
        tuple(map(int, tokens))
        if all(re.fullmatch("[0-9]{1,3}", token) for token in tokens)
        else None
    )


def get_latest_fetches(rows):
    latest = {}
    for row in rows:
        latest[row["match_id"]] = max(
            latest.get(row["match_id"], datetime.min), row["fetched_at"]
        )
    return [row for row in rows if row["fetched_at"] == latest[row["match_id"]]]


def get_latest_shots(rows):
    return [
        row
        for row in get_latest_fetches(rows)
        if row["player"] and row["player"]["text"]
    ]


def get_dated_results(extracts):
    sorted_rows = sorted(
        extracts,
        key=lambda row: (row["inserted_timestamp"], row["extract_id"], row["row_pos"]),
    )
    latest_by_match = {
        row["match_id"]: {
            **row,
            "goals": parse_score(row["score"]),
            "date": day(row["date_text"]),
        }
        for row in sorted_rows
    }
    return [row for row in latest_by_match.values() if row["goals"] and row["date"]]
