"""Table specs for the five football warehouse tables."""

from glovework.sinks.table import TableSpec
from glovework.sources.tables import KEEPER_STAT_TYPES

FIXTURES = TableSpec(
    "fixtures",
    """extract_id bigint, row_pos bigint, round string, wk int, day string, date date, time string, home string,
    xg double, score string, xg_1 double, away string, attendance string, venue string, referee string,
    match_report string, notes string, url string, match_id string, home_id string, away_id string,
    competition string, season string, inserted_timestamp timestamp_ntz""",
    key=("match_id",),
    required=("match_id",),
)

TEAMS = TableSpec(
    "teams",
    "team_id string, team_name string, inserted_timestamp timestamp_ntz",
    key=("team_id",),
    required=("team_id",),
)

SCORES = TableSpec(
    "scores",
    """extract_id bigint, index bigint, url string, match_id string, competition string, season string,
    round string, wk int, day string, date date, time string, team_id string, opponent string, score int,
    score_opp int, xg double, xg_opp double, notes string, inserted_timestamp timestamp_ntz, venue string""",
    key=("match_id",),
    required=("match_id",),
    bucket_by="competition",
)

_KEEPER_NUMBER_COLUMNS = ", ".join(
    f"{name.removesuffix('_text')} {dtype}" for name, dtype in KEEPER_STAT_TYPES.items()
)

GK_STATS = TableSpec(
    "gk_stats",
    f"""player string, age string, {_KEEPER_NUMBER_COLUMNS}, match_id string, competition string, season string,
    team_id string, side string, row_pos bigint""",
    key=("match_id",),
    required=("match_id",),
)

SHOTS = TableSpec(
    "shots",
    """minute int, player string, squad string, xg double, psxg double, outcome string, distance int,
    bodypart string, notes string, assist_player1 string, assist1 string, assist_player2 string, assist2 string,
    team_id string, match_id string, goalkeeper string, competition string, season string, row_pos bigint""",
    key=("match_id",),
    required=("match_id",),
)
