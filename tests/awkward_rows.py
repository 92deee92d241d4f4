"""Generate small synthetic test tables covering the edge cases that each table's data contract allows.

Values are sampled from small pools of deliberately malformed text, so ties, duplicates, nulls and hot keys are common.
"""

import random
from datetime import datetime, timedelta

from glovework.sources.tables import KEEPER_STAT_TYPES
from tests.support import SKILL_COLUMNS, write_input

VALID_NUMBERS = [
    "0",
    "1",
    "2",
    "3",
    "7",
    "20",
    "0.10",
    "0.1",
    "2.5",
    " 4 ",
    "-1.5",
    "999999999.5",
    "007",
]
INVALID_NUMBERS = [
    None,
    "",
    " ",
    "0,4",
    "1e3",
    "NaN",
    "+1",
    ".5",
    "5.",
    "1234567890",
    "3\n",
    "\t3",
    "٣",
]
VALID_DATES = [
    "2023-06-30",
    "2023-07-01",
    " 2024-02-29 ",
    "2022-01-01",
    "2024-12-31",
] * 2
INVALID_DATES = [None, "", "2023-02-29", "2024-1-5", "2024-01-05 10:00:00"]
START_TIMES = [f"Oct {day}, 2024 9:30:00" for day in range(1, 9)] + [
    " oCT 7, 2024 09:30:00 ",
    "2024-10-07 09:30:00",
    "07/10/2024 09:30:00",
    "10/07/2024 09:30:00",
    "13/10/2024 17:00:00",
    "Mar 10, 2024 2:30:00",
    "Dec 31, 2024 23:59:59",
    "Sep 31, 2024 9:30:00",
    "Oct 7, 2024 24:00:00",
    "October 7, 2024 9:30:00",
    "",
    None,
]
SCORES = ["0–0", "1–0", "0–1", "2–2", "(4) 1–1 (3)", " 3–12 ", "1–2 a–b"] * 2 + [
    "",
    "2-1",
    "1–",
    "1–2–3",
    "1000–1",
]
NAMES = ["Ada Muster", "Ada Muster", "ada muster", "Bö Probe", "Ada Muster ", "", None]
TEAMS = ["a", "a", "a", "b", "B", "é", ""]
COMPETITIONS = [
    "Liga",
    "Liga",
    "Continental Cup",
    "Continental Série/1",
    "continental cup",
    "",
]
MATCH_IDS = [f"m{number}" for number in range(150)]
FETCH_TIMES = [
    datetime(2023, 6, 30, 23, 59, 59, 999999),
    datetime(2023, 7, 1),
    datetime(2024, 3, 10, 2, 30),
]


def write_edge_case_tables(data_dir, seed=1):
    generators = {
        "fixture_extracts": _generate_fixture_extracts,
        "keeper_rows": _generate_keeper_rows,
        "shot_rows": _generate_shot_rows,
        "goalie_rows": _generate_goalie_rows,
        "roster_rows": _generate_roster_rows,
        "skill_rows": _generate_skill_rows,
        "attendance_rows": _generate_attendance_rows,
        "measurement_rows": _generate_measurement_rows,
        "drive_files": _generate_drive_files,
    }
    for name, generate_rows in generators.items():
        write_input(
            data_dir, name, list(generate_rows(random.Random(f"{seed} {name}")))
        )


def _sample_fields(rng, **pools):
    return {name: rng.choice(pool) for name, pool in pools.items()}


def _sample_numeric_fields(rng, *names):
    return {
        name: rng.choice(VALID_NUMBERS if rng.random() < 0.8 else INVALID_NUMBERS)
        for name in names
    }


def _sample_linked_cell(rng, texts, section, ids):
    links = [f"/en/{section}/{rng.choice(ids)}/Name"] * 8 + [
        None,
        f"/en/{section}/x",
        f"/x/en/{section}/a/b/c",
    ]
    return (
        None
        if rng.random() < 0.05
        else {"text": rng.choice(texts), "href": rng.choice(links)}
    )


def _generate_fetches(rng):
    for match_id in [MATCH_IDS[0], *rng.sample(MATCH_IDS[1:], 110), "without fixture"]:
        for fetched_at in rng.sample(FETCH_TIMES, rng.choice([1, 1, 2, 3])):
            yield {"match_id": match_id, "fetched_at": fetched_at}


def _generate_fixture_extracts(rng):
    for extract_id in range(40):
        inserted_timestamp = datetime(2023, 1, 1) + timedelta(
            days=rng.randrange(6), microseconds=rng.randrange(2)
        )
        for row_pos in rng.sample(range(20), rng.randrange(1, 16)):
            teams = (
                TEAMS
                if rng.random() < 0.9
                else [f"x{extract_id}", f"x{extract_id + 1}"]
            )
            yield {
                "extract_id": extract_id,
                "row_pos": row_pos,
                "inserted_timestamp": inserted_timestamp,
                "url": f"https://stats.example/{extract_id}/{row_pos}",
                **_sample_numeric_fields(rng, "wk", "xg", "xg_1"),
                **_sample_fields(
                    rng,
                    match_id=MATCH_IDS,
                    home_id=teams,
                    away_id=teams,
                    competition=COMPETITIONS,
                ),
                **_sample_fields(
                    rng,
                    season=["2023", "2024"],
                    score=SCORES,
                    date_text=VALID_DATES + INVALID_DATES,
                    home=NAMES,
                ),
                **_sample_fields(
                    rng, away=["Solo", "City eng", None], time_text=["20:30", "", None]
                ),
                **_sample_fields(
                    rng,
                    notes=[
                        "",
                        None,
                        "won on penalty kicks",
                        "Penalty",
                        ' "a",\r\n\\b; ',
                        "#c\r",
                    ],
                ),
            }


def _generate_keeper_rows(rng):
    minutes = ["90", "45", "10", "5", "0", "4.5"] * 4 + ["-1", "", None]
    for fetch in _generate_fetches(rng):
        for side in rng.sample(["home", "away", "Home"], rng.choice([1, 3, 3])):
            for row_pos in rng.sample([0, 1, 2, 9000], rng.choice([1, 2, 3, 4])):
                yield {
                    **fetch,
                    "side": side,
                    "row_pos": row_pos,
                    "player": _sample_linked_cell(rng, NAMES, "players", "pqrstu"),
                    **_sample_numeric_fields(rng, *KEEPER_STAT_TYPES),
                    **_sample_fields(
                        rng,
                        competition=COMPETITIONS,
                        season=["2023", "2024"],
                        min_text=minutes,
                    ),
                    **_sample_fields(
                        rng, age=["27-123", "", None], nation_text=["hy HY", "", None]
                    ),
                }


def _generate_shot_rows(rng):
    shooters = [*NAMES, "Ada Muster (pen)", "Ada (x)  (pen)", "(pen)", "Bö (pen) ", " "]
    outcomes = ["Goal", "Goal", "Saved", "Blocked", "goal", "", None]
    for fetch in _generate_fetches(rng):
        is_hot_key = fetch["match_id"] == MATCH_IDS[0]
        for row_pos in (
            rng.sample(range(30_000), 400)
            if is_hot_key
            else rng.sample(range(9), rng.randrange(1, 9))
        ):
            yield {
                **fetch,
                "row_pos": row_pos,
                "player": _sample_linked_cell(
                    rng, shooters, "players", "abcdefghijklmnopq"
                ),
                "squad": _sample_linked_cell(rng, NAMES, "squads", TEAMS),
                "assist_player1": _sample_linked_cell(rng, NAMES, "players", "aabcz"),
                "assist_player2": _sample_linked_cell(rng, NAMES, "players", "abcy"),
                **_sample_numeric_fields(rng, "xg", "psxg", "distance"),
                **_sample_fields(
                    rng,
                    competition=COMPETITIONS,
                    season=["2023", "2024"],
                    outcome=outcomes,
                ),
                **_sample_fields(
                    rng,
                    minute_text=[
                        "5",
                        "6",
                        "10",
                        "45+2",
                        "46",
                        "90 +1",
                        "120",
                        "+2",
                        "",
                        "x",
                        None,
                    ],
                ),
                **_sample_fields(
                    rng,
                    notes=["", "Penalty", "Volley", None],
                    bodypart=["Head", "", None],
                ),
            }


def _generate_goalie_rows(rng):
    file_names = [
        f"goalie_stats_2024-11-{day:02}.parquet" for day in (1, 2, 3, 6, 7, 10, 11, 20)
    ]
    file_names += [
        "goalie_stats_2024-11-10.old.parquet",
        "2024-11-08",
        "goalie_stats_2024-11-31.parquet",
        "latest",
    ]
    for league_id in range(4):
        for upload_index, file_name in enumerate(rng.choices(file_names, k=16)):
            upload = {
                "league_id": league_id,
                "file_name": file_name,
                "uploaded_at": datetime(
                    2024, 11, rng.randrange(1, 30), microsecond=upload_index
                ),
            }
            for _ in range(rng.choice([1, 12, 30, 30])):
                row = {
                    **upload,
                    **_sample_numeric_fields(rng, "age", "w", "sa"),
                    **_sample_fields(
                        rng,
                        player=[*NAMES, "Player", "League Average"],
                        tm=["A", None],
                        team=["A", "", None],
                    ),
                    **_sample_fields(
                        rng,
                        gp=["3", "3.0", "2", "x"],
                        ga=["1", "1", None],
                        sv=["5", "5", "5", "10"],
                    ),
                    **_sample_fields(
                        rng,
                        shots=["10", "20", "0", None],
                        min_text=["125:30", " 125 ", "0", "1:5", None],
                    ),
                }
                yield from [row] * rng.choice([1, 1, 2])


def _generate_roster_rows(rng):
    birth_dates = ["03.04.2008", "3.4.2008", "2008-03-04", "31.02.2010", "3.4.08", None]
    yield {"academy_id": 0, "vorname": "Ada", "nachname": "Muster"}
    for _ in range(30):
        yield {
            **_sample_fields(
                rng,
                academy_id=[1, 2, 9],
                vorname=["Ada", "Bö", "", None],
                nachname=["Muster", "Probe", None],
            ),
            **_sample_fields(
                rng, geburtsdatum=birth_dates, team=["Club, U17 ", "", None]
            ),
        }


def _generate_skill_rows(rng):
    for row_pos in range(400):
        yield {
            "row_pos": row_pos,
            **_sample_numeric_fields(
                rng,
                *rng.sample(SKILL_COLUMNS[:-2] + SKILL_COLUMNS[-1:], rng.randrange(4)),
            ),
            **_sample_fields(
                rng,
                academy_id=[0, 1, 1, 1, 2],
                player=NAMES,
                team=["Club, U17", "", None],
            ),
            **_sample_fields(
                rng,
                training_start_datetime=START_TIMES,
                training_unit_short_text=["E1", "E1", "", None],
            ),
        }


def _generate_attendance_rows(rng):
    for _ in range(500):
        row = {
            **_sample_fields(
                rng,
                academy_id=[0, 1, 1, 2, 3],
                person=NAMES,
                position_text=["Goal", "Goal", "goal", None],
            ),
            **_sample_fields(
                rng,
                team=["Club, A, U17", "U17", "Club,U15", "unknown", "Club, ", "", None],
            ),
            **_sample_fields(
                rng,
                training_team=["U17", "", None],
                training_start_datetime=START_TIMES,
            ),
            **_sample_fields(
                rng,
                unnamed_7=["0", "0", "0", "0", "0.4", "1", "0.5", "2", "x", "", None],
            ),
            **_sample_fields(rng, abscence_reason=["krank", "Schule", "", None]),
        }
        for _ in range(rng.choice([1, 1, 3])):
            yield {
                **row,
                "received_at": datetime(
                    2024, 11, rng.randrange(1, 4), microsecond=rng.randrange(2)
                ),
            }


def _generate_measurement_rows(rng):
    for workbook_id in range(12):
        for row_pos in range(25):
            yield {
                "workbook_id": workbook_id,
                "row_pos": row_pos,
                **_sample_numeric_fields(
                    rng, "height", "weight", "sitting_height", "arm_span", "body_fat"
                ),
                **_sample_fields(
                    rng,
                    academy_id=[0, 1, 2],
                    athlete_id=[1, 2, 3, None],
                    first_name=["Ada", "Bö", None],
                ),
                **_sample_fields(
                    rng,
                    last_name=["Muster", "Probe"],
                    birthday=["2008-04-03", "2010-12-31", "x", None],
                ),
                **_sample_fields(
                    rng,
                    position_text=["Goal", "Goal", "Goal ", "Attack", None],
                    measured=VALID_DATES + INVALID_DATES,
                ),
            }


def _generate_drive_files(rng):
    file_names = [
        "a.CSV",
        "a.csv",
        "plain",
        "dot.",
        ".hidden",
        "x_2024-10-28.tar.gz",
        "2024-10-28",
        "x.y_2024-10-28.z",
    ]
    for file_id in range(120):
        yield {
            "file_id": file_id,
            **_sample_fields(
                rng,
                drive_id=[1, 2],
                folder=["roster", "Roster"],
                file_name=file_names,
                uploaded_at=FETCH_TIMES,
            ),
            **_sample_fields(rng, content=[b"", b"abc", b"\xff", None]),
        }
