"""Skill exports: CSV matrices of the minutes each keeper spent on each skill in each exercise.

Record 1 is a title. For the skill columns, record 2 holds the category and record 3 the skill name. Record 4 labels
the columns that describe the exercise, and the data rows follow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_repeat,
    array_size,
    col,
    concat,
    count,
    explode,
    explode_outer,
    get,
    inline,
    lit,
    struct,
    transform,
    when,
)

from glovework.functions.dates import read_start_time, time_of_day
from glovework.functions.numbers import read_integer, read_number
from glovework.operators.joins import join_summary
from glovework.operators.reshape import explode_rows
from glovework.operators.validation import (
    ValidationResult,
    find_validation_errors,
    numeric_rule,
    parseable_rule,
)
from glovework.sources.delimited import header_record

# Categories: a defensive situation, the behaviour shown in it, and offensive work.
DEFENCE = "DEF"
BEHAVIOUR = "Verhalten"
OFFENCE = "OFF"
# The behaviour assigned to all offensive entries: build-up play.
BUILD_UP = "Spielaufbau"

EXERCISE_FIELDS = (
    "keeper",
    "team",
    "start",
    "trainingsteam",
    "titel",
    "uebung",
    "notizen",
    "intensitaet",
)
HEADER_RECORDS = 4
_CATEGORIES, _SKILLS, _LABELS = 1, 2, 3

_EXERCISE_KEY = ["file_id", "keeper", "start", "uebung"]
_DESCRIPTION_COLUMNS = ("trainingsteam", "titel", "uebung", "notizen", "intensitaet")


def is_skill_export() -> Column:
    """Return true if a parsed CSV file has all header records and at least one skill column."""
    return (array_size("header") == HEADER_RECORDS) & (
        array_size(header_record()) > len(EXERCISE_FIELDS)
    )


def profile_export_columns(exports: DataFrame) -> DataFrame:
    """Count the non-null values in each export's columns, taking column names from its header records."""

    def profile_column(label: Column, position: Column) -> Column:
        skill = concat(
            header_record(_CATEGORIES)[position],
            lit(","),
            header_record(_SKILLS)[position],
        )
        return struct(
            position.alias("col_pos"),
            when(position < len(EXERCISE_FIELDS), label)
            .otherwise(skill)
            .alias("column_name"),
            array_size(
                F.filter("rows", lambda fields: fields[position].isNotNull())
            ).alias("filled"),
        )

    chunk_counts = exports.select(
        "file_id", inline(transform(header_record(_LABELS), profile_column))
    )
    return chunk_counts.groupBy("file_id", "col_pos", "column_name").agg(
        F.sum("filled").alias("filled")
    )


def entries(exports: DataFrame) -> DataFrame:
    """Unpivot to one row per non-null skill cell, with its exercise, `category`, `skill` and raw `minutes`.

    `index` is the cell's position among the file's skill cells in column-major order.
    """
    offset = len(EXERCISE_FIELDS)
    rows = explode_rows(exports, ["file_id", "header", "row_count"], col("rows"))
    skill_positions = transform(
        "cells", lambda cell, pos: when((pos >= offset) & cell.isNotNull(), pos)
    )
    cells = rows.select(
        "*",
        read_start_time(
            col("cells")[EXERCISE_FIELDS.index("start")], day_first=True
        ).alias("started_at"),
        explode(array_compact(skill_positions)).alias("col_pos"),
    )
    return cells.select(
        "file_id",
        "row_pos",
        ((col("col_pos") - offset) * col("row_count") + col("row_pos")).alias("index"),
        *[
            col("cells")[position].alias(name)
            for position, name in enumerate(EXERCISE_FIELDS)
        ],
        col("started_at").cast("date").alias("datum"),
        time_of_day(col("started_at")).alias("zeit"),
        get(header_record(_CATEGORIES), "col_pos").alias("category"),
        get(header_record(_SKILLS), "col_pos").alias("skill"),
        get("cells", "col_pos").alias("minutes"),
    )


def training_facts(exports: DataFrame) -> ValidationResult:
    """Left-join defensive situations to the behaviours logged for their exercise, and union the offensive entries.

    A situation with several behaviours repeats its `index` and `dauer`, so summing `dauer` overcounts.
    """
    cells = entries(exports)
    behaviours = _count_skills(cells, BEHAVIOUR, "verhalten").dropna(
        subset=_EXERCISE_KEY
    )
    defensive = _replicate_rows(
        join_summary(
            _filter_by_category(cells, DEFENCE), behaviours, _EXERCISE_KEY, "left"
        )
    )
    offensive = _filter_by_category(cells, OFFENCE).withColumn(
        "verhalten", lit(BUILD_UP)
    )
    facts = defensive.unionByName(offensive).select(
        "file_id",
        "index",
        "keeper",
        "datum",
        "zeit",
        *_DESCRIPTION_COLUMNS,
        col("category").alias("kategorie"),
        col("skill").alias("spielsituation"),
        "verhalten",
        read_integer("minutes").alias("dauer"),
    )
    rules = [
        numeric_rule("minutes"),
        parseable_rule("start", col("datum"), "start time"),
    ]
    return ValidationResult(
        facts, find_validation_errors(cells, ["file_id", "row_pos"], rules)
    )


def matched_facts(exports: DataFrame) -> DataFrame:
    """Inner-join behaviours to situations, keeping the behaviour's duration, and union the offensive entries.

    Unlike in `training_facts`, nulls in the join key (keeper, start or exercise) match each other.
    """
    cells = entries(exports)
    situations = _count_skills(cells, DEFENCE, "spielsituation")
    behaviours = _filter_by_category(cells, BEHAVIOUR).withColumnRenamed(
        "skill", "verhalten"
    )
    defensive = _replicate_rows(
        join_summary(behaviours, situations, _EXERCISE_KEY)
    ).withColumn("def_off", lit(DEFENCE))
    offensive = _filter_by_category(cells, OFFENCE).withColumnsRenamed(
        {"category": "def_off", "skill": "spielsituation"}
    )
    return defensive.unionByName(offensive, allowMissingColumns=True).select(
        "file_id",
        "keeper",
        "team",
        *_DESCRIPTION_COLUMNS,
        "verhalten",
        "def_off",
        "spielsituation",
        read_number("minutes").alias("dauer"),
        "datum",
        "zeit",
    )


def _filter_by_category(cells: DataFrame, category: str) -> DataFrame:
    return cells.filter(col("category") == category)


def _count_skills(cells: DataFrame, category: str, skill_alias: str) -> DataFrame:
    """Count a category's entries per exercise and skill, as `times`."""
    grouped = _filter_by_category(cells, category).groupBy(
        *_EXERCISE_KEY, col("skill").alias(skill_alias)
    )
    return grouped.agg(count("*").cast("int").alias("times"))


def _replicate_rows(df: DataFrame) -> DataFrame:
    """Repeat each row by its `times` count. Repartition first, or one task would generate all of an exercise's pairs."""
    repartitioned = df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, "file_id", "row_pos"
    )
    return repartitioned.withColumn(
        "times", explode_outer(array_repeat(lit(1), "times"))
    ).drop("times")
