"""The skill matrix as a table: one row per keeper and exercise, one column of minutes per skill."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    count,
    count_if,
    date_sub,
    inline,
    isnotnull,
    lead,
    lit,
    row_number,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from glovework.functions.dates import read_english_time, read_start_time
from glovework.functions.numbers import is_number, read_integer, read_number
from glovework.functions.text import split_label
from glovework.operators.calendar import build_date_dimension, explode_date_range
from glovework.operators.reshape import melt_except, quoted
from glovework.operators.validation import (
    ValidationResult,
    ValidationRule,
    find_validation_errors,
    raise_on_errors,
    required,
    split_by_rules,
)
from glovework.sinks.table import TableSpec
from glovework.sinks.warehouse import Warehouse

ROW_KEY = ("academy_id", "row_pos")
# The matrix columns that describe an exercise, mapped to their names in warehouse tables.
EXERCISE_COLUMNS = {
    "player": "keeper",
    "team": "team",
    "training_start_datetime": "datumzeit",
    "training_team_name": "trainingsteam",
    "training_text": "titel",
    "training_unit_short_text": "uebung",
    "training_unit_description": "notizen",
    "training_unit_intensity_text": "intensitaet",
}
# Skill column names are prefixed with their category.
DEFENCE = "def_"
BEHAVIOUR = "verhalten_"
OFFENCE = "off_"

ENTRIES = TableSpec(
    "training_entries",
    """academy_id bigint, row_pos bigint, keeper string, team string, datumzeit string, trainingsteam string,
    titel string, uebung string, notizen string, intensitaet string, kategorie string, dauer double""",
    required=("keeper", "team", "datumzeit", "kategorie", "dauer"),
)
EXERCISES = "training_exercises"


def started_at() -> Column:
    """Parse the session start timestamp. Slash-separated dates in skill data are day-first."""
    return read_start_time("training_start_datetime", day_first=True).alias(
        "started_at"
    )


def get_skill_columns(skill_rows: DataFrame, *categories: str) -> list[str]:
    """Return the names of the skill columns in the given categories."""
    return [name for name in skill_rows.columns if name.startswith(categories)]


def sum_minutes(columns: list[str]) -> Column:
    """Sum `columns` row-wise as integer minutes, treating null or unparseable values as zero."""
    return sum(
        (zeroifnull(read_integer(quoted(name))) for name in columns),
        lit(0).cast("bigint"),
    )


def unpivot_skill_entries(skill_rows: DataFrame) -> DataFrame:
    """Unpivot to one row per non-null skill cell, with the column name in `kategorie` and raw value in `minuten`."""
    return melt_except(
        skill_rows, [*ROW_KEY, *EXERCISE_COLUMNS], "kategorie", "minuten"
    )


def load_entries(
    skill_rows: DataFrame, warehouse: Warehouse, *, strict: bool = False
) -> DataFrame:
    """Overwrite the entries table with the valid entries, and return row and error counts per academy.

    Invalid entries are quarantined. With `strict`, any validation error raises before anything is written.
    """
    entries = unpivot_skill_entries(skill_rows).withColumnsRenamed(
        EXERCISE_COLUMNS | {"minuten": "dauer"}
    )
    rules = {f"null_{name}": required(name) for name in ("keeper", "team", "datumzeit")}
    rules["bad_dauer"] = ValidationRule(
        "unreadable number", ~is_number("dauer"), "dauer"
    )
    validated = split_by_rules(entries, [*ROW_KEY, "kategorie"], list(rules.values()))
    if strict:
        raise_on_errors(validated.faults, "The skill matrix")
    warehouse.replace_all(
        ENTRIES,
        ValidationResult(
            validated.rows.withColumn("dauer", read_number("dauer")), validated.faults
        ),
    )

    error_counts = [count_if(rule.broken).alias(name) for name, rule in rules.items()]
    input_counts = entries.groupBy("academy_id").agg(
        count("*").alias("offered"), *error_counts
    )
    stored_count = zeroifnull("count")
    return input_counts.join(
        warehouse.read(ENTRIES.name).groupBy("academy_id").count(), "academy_id", "left"
    ).select(
        "academy_id",
        stored_count.alias("stored"),
        (col("offered") - stored_count).alias("rejected"),
        *rules,
    )


def store_exercises(skill_rows: DataFrame, warehouse: Warehouse) -> None:
    """Recreate the exercises table with each row's keeper, exercise and unparsed start time."""
    exercises = skill_rows.withColumnsRenamed(EXERCISE_COLUMNS).select(
        *ROW_KEY, "keeper", "uebung", "datumzeit"
    )
    warehouse.recreate(EXERCISES, exercises)


def migrate_start_to_timestamp(
    warehouse: Warehouse, table: str, column: str = "datumzeit", *, strict: bool = False
) -> None:
    """Migrate a table's start column from English-format strings to timestamps; a no-op if already migrated.

    Unparseable values become null and are quarantined with their row. With `strict`, raise without changing the table.
    """
    table_df = warehouse.read(table)
    if dict(table_df.dtypes)[column] == "timestamp_ntz":
        return
    parsed = read_english_time(column)
    parse_rule = ValidationRule(
        "unreadable start time", isnotnull(column) & parsed.isNull(), column
    )
    errors = find_validation_errors(
        table_df, table_df.drop(column).columns, [parse_rule]
    )
    if strict:
        raise_on_errors(errors, f"Table {table}")
    warehouse.quarantine(table, errors)
    warehouse.retype_column(table, column, parsed)


def calendar(skill_rows: DataFrame) -> DataFrame:
    """Build the date dimension from the first to the last day with a defensive or offensive entry."""
    training_rows = skill_rows.dropna(
        how="all", subset=get_skill_columns(skill_rows, DEFENCE, OFFENCE)
    )
    return build_date_dimension(
        training_rows.select("training_start_datetime").distinct(),
        started_at().cast("date"),
    )


def compute_daily_training_load(skill_rows: DataFrame) -> DataFrame:
    """Compute daily minutes over each keeper's training period, with rolling 7-day and 28-day loads and their ratio."""
    minutes = sum_minutes(get_skill_columns(skill_rows, DEFENCE, OFFENCE))
    training_days = (
        skill_rows.filter(isnotnull("player"))
        .groupBy(
            "academy_id",
            col("player").alias("keeper"),
            started_at().cast("date").alias("trained"),
        )
        .agg(F.sum(minutes).alias("minutes"))
    )
    keeper_window = Window.partitionBy("academy_id", "keeper")
    # Fill date gaps by expanding each training day up to the day before the next, which avoids a calendar join.
    range_end = coalesce(
        date_sub(lead("trained").over(keeper_window.orderBy("trained")), 1), "trained"
    )
    daily_minutes = (
        training_days.withColumn("until", range_end)
        .withColumn("date", explode_date_range(col("trained"), col("until")))
        .withColumn(
            "minutes", when(col("date") == col("trained"), col("minutes")).otherwise(0)
        )
    )
    date_window = keeper_window.orderBy("date")
    load_7d, load_28d = (
        F.sum("minutes").over(date_window.rowsBetween(1 - days, 0)) for days in (7, 28)
    )
    ratio = when(
        row_number().over(date_window) >= 28, try_divide(4 * load_7d, load_28d)
    )
    return daily_minutes.select("academy_id", "keeper", "date", "minutes").withColumns(
        {"load_7": load_7d, "load_28": load_28d, "load_ratio": ratio}
    )


def compute_skill_mix(skill_rows: DataFrame) -> DataFrame:
    """Aggregate entries and integer minutes per academy and skill, with each skill's `share` of category minutes."""
    category, skill = split_label("kategorie", "_")
    totals = (
        unpivot_skill_entries(skill_rows)
        .groupBy("academy_id", "kategorie")
        .agg(
            count("*").alias("entries"),
            F.sum(sum_minutes(["minuten"])).alias("minutes"),
        )
        .select(
            "academy_id",
            category.alias("category"),
            skill.alias("skill"),
            "entries",
            "minutes",
        )
    )
    category_minutes = F.sum("minutes").over(
        Window.partitionBy("academy_id", "category")
    )
    return totals.withColumn("share", try_divide("minutes", category_minutes))


def pivot_situations_by_behaviour(skill_rows: DataFrame) -> DataFrame:
    """Aggregate entries and minutes per academy and defensive situation, with an entry count column per behaviour.

    Situations and behaviours are aggregated together per exercise, so duplicate rows cannot cause join fan-out.
    """
    exercise_key = ["player", "training_start_datetime", "training_unit_short_text"]
    situations = {
        name.removeprefix(DEFENCE): name
        for name in get_skill_columns(skill_rows, DEFENCE)
    }
    behaviours = {
        name.removeprefix(BEHAVIOUR): name
        for name in get_skill_columns(skill_rows, BEHAVIOUR)
    }
    situation_aggs = [
        struct(
            lit(situation).alias("situation"),
            count(quoted(column)).alias("entries"),
            F.sum(sum_minutes([column])).alias("minutes"),
        )
        for situation, column in situations.items()
    ]
    has_complete_key = concat(*exercise_key).isNotNull()
    behaviour_flags = [
        has_complete_key & (count(quoted(column)) > 0) for column in behaviours.values()
    ]
    exercises = skill_rows.groupBy("academy_id", *exercise_key).agg(
        array(*situation_aggs).alias("tallies"), array(*behaviour_flags).alias("logged")
    )
    conditions = {
        behaviour: col("logged")[position]
        for position, behaviour in enumerate(behaviours)
    }
    conditions["no_behaviour"] = ~array_contains("logged", True)
    return (
        exercises.select("academy_id", "logged", inline("tallies"))
        .filter("entries > 0")
        .groupBy("academy_id", "situation")
        .agg(
            F.sum("entries").alias("entries"),
            F.sum("minutes").alias("minutes"),
            *[
                F.sum(when(cond, col("entries")).otherwise(0)).alias(name)
                for name, cond in conditions.items()
            ],
        )
    )
