"""Attendance reports and reconciliation against the academies' other tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    grouping,
    isnotnull,
    isnull,
    lead,
    lit,
    trunc,
    when,
)

from glovework.functions.dates import read_birth_date, read_start_time, year_month
from glovework.functions.numbers import read_integer
from glovework.functions.text import age_level, full_name
from glovework.operators.joins import find_unlisted_rows
from glovework.operators.versions import last_row_per_key
from glovework.plans.youth import training
from glovework.plans.youth.measurements import KEEPER_POSITION, get_valid_heights

PRESENT, ABSENT = 1, 0

_KEEPER_KEY = ["academy_id", "keeper"]
_PERSON_KEY = ["academy_id", "person"]


def parse_attendance(attendance_rows: DataFrame) -> DataFrame:
    """Add `started_at` and the integer `flag`. Slash-separated dates in attendance data are month-first."""
    return attendance_rows.withColumns(
        {
            "started_at": read_start_time("training_start_datetime", day_first=False),
            "flag": read_integer("unnamed_7"),
        }
    )


def has_attendance_status() -> Column:
    """Check whether a parsed attendance row is marked either present or absent."""
    return col("flag").isin(PRESENT, ABSENT)


def compute_attendance_rates(attendance_rows: DataFrame) -> DataFrame:
    """Compute attendance rates by academy, age level and month, with subtotals, after dropping duplicate rows."""
    monthly_df = (
        parse_attendance(attendance_rows.distinct())
        .groupBy(
            "academy_id",
            coalesce(age_level("team"), lit("unknown")).alias("stufe"),
            year_month(col("started_at")).alias("year_month"),
        )
        .agg(
            count_if(has_attendance_status() & isnotnull("started_at")).alias(
                "invited"
            ),
            count_if(col("flag") == PRESENT).alias("present"),
        )
        .filter("invited > 0")
    )
    grain = (
        when(grouping("stufe") == 1, "academy")
        .when(grouping("year_month") == 1, "level")
        .otherwise("month")
    )
    group_keys = ["academy_id", "stufe", "year_month"]
    return (
        monthly_df.groupingSets(
            [group_keys, group_keys[:2], group_keys[:1]], *group_keys
        )
        .agg(
            grain.alias("grain"),
            F.sum("invited").alias("invited"),
            F.sum("present").alias("present"),
        )
        .select("academy_id", "grain", "stufe", "year_month", "invited", "present")
        .withColumn("rate", col("present") / col("invited"))
    )


def find_absence_streaks(
    attendance_rows: DataFrame, min_sessions: int = 3
) -> DataFrame:
    """Find each person's streaks of missed sessions. A session counts as attended if any row marks them present.

    Streaks are first computed per month. Only a month's first and last streaks can cross a month boundary, so at most
    two rows per person and month need merging, regardless of the number of sessions.
    """
    streaks_df = _find_monthly_streaks(attendance_rows).filter(
        isnull("enclosed") | (col("sessions") >= min_sessions)
    )
    streak_window = Window.partitionBy(*_PERSON_KEY, "enclosed").orderBy(
        "month", "attended"
    )
    numbered_df = streaks_df.withColumns(
        {
            "chain": count_if(col("attended") > 0).over(streak_window),
            "is_last": isnull("enclosed") & lead("month").over(streak_window).isNull(),
        }
    )
    return (
        numbered_df.groupBy(*_PERSON_KEY, "enclosed", "chain")
        .agg(
            F.min("first_missed").alias("first_missed"),
            F.max("last_missed").alias("last_missed"),
            F.sum("sessions").alias("sessions"),
            bool_or("is_last").alias("ongoing"),
        )
        .filter(col("sessions") >= min_sessions)
        .drop("enclosed", "chain")
    )


def find_keepers_not_on_roster(
    attendance_rows: DataFrame, roster_rows: DataFrame
) -> DataFrame:
    """Find keepers in the attendance lists whose name is not on their academy's roster."""
    keepers_df = attendance_rows.filter(col("position_text") == KEEPER_POSITION)
    attendees_df = keepers_df.groupBy("academy_id", "person").agg(
        count("*").alias("attendance_count")
    )
    roster_df = roster_rows.select(
        "academy_id", full_name("vorname", "nachname").alias("person")
    )
    return find_unlisted_rows(attendees_df, roster_df, "person", ["academy_id"])


def find_unconfirmed_sessions(
    skill_rows: DataFrame, attendance_rows: DataFrame
) -> DataFrame:
    """Find sessions with logged exercises but no attendance row marking the keeper present."""
    sessions_df = (
        skill_rows.groupBy(
            "academy_id", col("player").alias("keeper"), training.started_at()
        )
        .agg(count("*").alias("exercises"))
        .dropna()
    )
    session_attendance_df = (
        parse_attendance(attendance_rows)
        .groupBy("academy_id", col("person").alias("keeper"), "started_at")
        .agg(
            F.max(when(has_attendance_status(), col("flag"))).alias("flag"),
            count("*").alias("listings"),
            F.min("abscence_reason").alias("reason"),
        )
    )
    status = (
        when(col("flag") == ABSENT, "absent")
        .when(isnull("listings"), "unlisted")
        .otherwise("unclear")
    )
    return (
        sessions_df.join(session_attendance_df, [*_KEEPER_KEY, "started_at"], "left")
        .filter(~col("flag").eqNullSafe(PRESENT))
        .select(*sessions_df.columns, status.alias("status"), "reason")
    )


def build_keeper_profiles(
    roster_rows: DataFrame,
    attendance_rows: DataFrame,
    skill_rows: DataFrame,
    measurement_rows: DataFrame,
) -> DataFrame:
    """Build one row per roster keeper with attendance, training minutes and latest height, joined on exact name.

    Each table is reduced to one row per keeper first, so duplicates cannot cause join fan-out.
    """
    roster_df = (
        roster_rows.groupBy(
            "academy_id", full_name("vorname", "nachname").alias("keeper")
        )
        .agg(F.min(read_birth_date("geburtsdatum")).alias("born"))
        .filter(isnotnull("keeper"))
    )
    attendance_totals_df = (
        parse_attendance(attendance_rows)
        .groupBy("academy_id", col("person").alias("keeper"))
        .agg(
            count_if(has_attendance_status()).alias("invited"),
            count_if(col("flag") == PRESENT).alias("present"),
        )
    )
    minute_totals = [
        F.sum(
            training.sum_minutes(training.get_skill_columns(skill_rows, category))
        ).alias(f"{category}minutes")
        for category in (training.DEFENCE, training.OFFENCE)
    ]
    training_totals_df = skill_rows.groupBy(
        "academy_id", col("player").alias("keeper")
    ).agg(*minute_totals)
    order_columns = ["measured", "workbook_id", "row_pos"]
    heights_df = get_valid_heights(
        measurement_rows.filter(col("position_text") == KEEPER_POSITION)
    ).select(
        "academy_id",
        full_name("first_name", "last_name").alias("keeper"),
        "height",
        *order_columns,
    )
    return (
        roster_df.join(attendance_totals_df, _KEEPER_KEY, "left")
        .join(training_totals_df, _KEEPER_KEY, "left")
        .fillna(0, ["invited", "present", "def_minutes", "off_minutes"])
        .join(
            last_row_per_key(heights_df, _KEEPER_KEY, order_columns).drop(
                "workbook_id", "row_pos"
            ),
            _KEEPER_KEY,
            "left",
        )
    )


def _find_monthly_streaks(attendance_rows: DataFrame) -> DataFrame:
    """Group missed sessions into streaks by person, month and running `attended` count. A streak may be empty.

    `enclosed` identifies a streak with attended sessions on both sides in the same month, and is null otherwise.
    """
    month_window = Window.partitionBy(*_PERSON_KEY, "month")
    missed_at = when(col("flag") == ABSENT, col("started_at"))
    return (
        parse_attendance(attendance_rows.filter(isnotnull("person")))
        .groupBy(*_PERSON_KEY, "started_at")
        .agg(
            F.max(
                when(has_attendance_status() & isnotnull("started_at"), col("flag"))
            ).alias("flag")
        )
        .filter(isnotnull("flag"))
        .withColumn("month", trunc(col("started_at").cast("date"), "month"))
        .withColumn("attended", F.sum("flag").over(month_window.orderBy("started_at")))
        .withColumn(
            "closes_month",
            lead("started_at").over(month_window.orderBy("started_at")).isNull(),
        )
        .groupBy(*_PERSON_KEY, "month", "attended")
        .agg(
            F.min(missed_at).alias("first_missed"),
            F.max(missed_at).alias("last_missed"),
            count(missed_at).alias("sessions"),
            when(
                (col("attended") > 0) & ~bool_or("closes_month"), F.min("started_at")
            ).alias("enclosed"),
        )
    )
