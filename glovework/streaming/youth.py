"""Streaming aggregation of weekly attendance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull
from pyspark.sql.streaming import DataStreamWriter

from glovework.functions.dates import week_start
from glovework.operators.copies import row_digest, deduplicate_stream
from glovework.operators.reshape import select_without_inlining
from glovework.plans.youth.presence import ABSENT, PRESENT, parse_attendance
from glovework.runtime import stage
from glovework.sinks.table import TableSpec
from glovework.sinks.warehouse import Warehouse

WEEKLY_ATTENDANCE = TableSpec(
    "weekly_attendance",
    "academy_id bigint, training_team string, week_start date, listed bigint, present bigint, absent bigint",
    key=("academy_id", "training_team", "week_start"),
    partition_by="week_start",
)


def weekly_attendance(
    attendance_rows: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Upsert weekly attendance counts per training team, deduplicating identical rows across all micro-batches.

    There is no watermark, because a row counts toward its week however late it arrives. State is therefore kept for
    every row, but only its week and a digest. Each micro-batch emits cumulative totals, so the upsert is idempotent.
    """
    digest = row_digest(attendance_rows).alias("digest")
    week = week_start(col("started_at")).alias("week_start")
    attendance = select_without_inlining(
        parse_attendance(attendance_rows),
        ["academy_id", "training_team", "flag"],
        digest,
        week,
    )
    weekly_counts = (
        deduplicate_stream(attendance.filter(isnotnull("week_start")))
        .groupBy(*WEEKLY_ATTENDANCE.key)
        .agg(
            count("*").alias("listed"),
            count_if(col("flag") == PRESENT).alias("present"),
            count_if(col("flag") == ABSENT).alias("absent"),
        )
    )
    target = warehouse.table(WEEKLY_ATTENDANCE)
    return weekly_counts.writeStream.outputMode("update").foreachBatch(
        lambda batch, _: target.upsert(stage(batch))
    )
