"""Tests for the query plan properties needed to scale to large and skewed inputs."""

import re
from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import (
    broadcast,
    col,
    spark_partition_id,
    udf,
    when,
    xxhash64,
)

from glovework import runtime
from glovework.operators import joins, ordered, versions
from glovework.plans.files import cells
from glovework.plans.football import details
from glovework.plans.football import queries as football
from glovework.plans.youth import skills
from glovework.sinks.table import Table
from glovework.sources.delimited import parse_csv
from glovework.sources.files import get_latest_files
from glovework.sources.tables import read_table
from tests.builders import BASE_TIMESTAMP, make_drive_files_df
from tests.support import make_df, rows

NO_BROADCAST_CONFIG = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
LOW_SKEW_THRESHOLD_CONFIG = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.fixture
def final_plan(capsys):
    def get_final_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which one key accounts for a third of the rows."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000).alias("key")
    return spark.range(120_000, numPartitions=8).select(
        key, (col("key") % 2).alias("version"), xxhash64("id")
    )


@pytest.mark.parametrize(
    "join",
    [
        lambda df: versions.filter_to_versions(
            df, versions.last_version(df, ["key"], ["version"])
        ),
        lambda df: joins.join_summary(df, df.groupBy("key").count(), ["key"]),
        lambda df: joins.anti_join(df, df.filter("key > 100"), ["key"]),
    ],
    ids=["rows of a version", "summary", "unseen keys"],
)
def test_skewed_partition_is_split_when_broadcast_is_disabled(
    configure, final_plan, skewed, join
):
    configure(NO_BROADCAST_CONFIG | LOW_SKEW_THRESHOLD_CONFIG)
    assert "skew=true" in final_plan(join(skewed))


def test_latest_shots_use_anti_join_without_shuffle(spark, final_plan, data_dir):
    plan = final_plan(
        details.get_latest_shots(read_table(spark, data_dir, "shot_rows"), "xg")
    )
    assert "LeftAnti" in plan and "hashpartitioning" not in plan


def test_latest_fetch_uses_skew_join_when_many_matches_are_refetched(
    configure, final_plan, skewed
):
    configure(
        NO_BROADCAST_CONFIG
        | LOW_SKEW_THRESHOLD_CONFIG
        | {"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"}
    )
    fetches_df = skewed.toDF("match_id", "fetched_at", "cell").withColumn(
        "fetched_at", col("cell") % 2
    )
    latest_df = details.get_latest_fetch(fetches_df, (col("cell") / 2).alias("half"))
    assert "skew=true" in final_plan(latest_df) and "skew=true" in final_plan(
        latest_df.groupBy("match_id").sum("half")
    )


def make_scraped_matches(spark, *fetches):
    """Build synthetic fixture extract, keeper and shot DataFrames, each with one row per (match_id, fetched_at)."""
    fixture = {
        "extract_id": 1,
        "inserted_timestamp": BASE_TIMESTAMP,
        "home_id": "h",
        "away_id": "a",
    }
    keeper = {"side": "away", "player": {"text": "Kim"}}
    shot = {
        "player": {"text": "Ada (pen)"},
        "squad": {"text": "Home", "href": "/en/squads/h/Home"},
    }
    row_keys = [
        {"match_id": match_id, "fetched_at": fetched_at, "row_pos": 0}
        for match_id, fetched_at in fetches
    ]
    base_rows = {"fixture_extracts": fixture, "keeper_rows": keeper, "shot_rows": shot}
    return [
        runtime.stage(make_df(spark, name, [row | row_key for row_key in row_keys]))
        for name, row in base_rows.items()
    ]


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_CONFIG], ids=["few matches", "many matches"]
)
def test_shot_match_join_prunes_links_and_avoids_sort_and_broadcast(
    spark, configure, final_plan, settings
):
    configure(settings)
    shots_df = details.shots(*make_scraped_matches(spark, ("m1", BASE_TIMESTAMP)))
    plan = final_plan(shots_df)
    assert (
        "href" not in plan.split("Exchange")[0]
        and "Sort" not in plan
        and "Broadcast" not in plan
    )
    assert rows(shots_df, "player", "notes", "team_id", "goalkeeper") == [
        ("Ada", "Penalty", "h", "Kim")
    ]


def test_shot_match_join_splits_skewed_partition(spark, configure, final_plan, skewed):
    configure(LOW_SKEW_THRESHOLD_CONFIG)
    extracts_df, keepers_df, shot_df = make_scraped_matches(
        spark, ("0", BASE_TIMESTAMP)
    )
    keys_df = skewed.selectExpr("string(key) AS match_id", "`xxhash64(id)` AS row_pos")
    skewed_shots_df = runtime.stage(
        keys_df.crossJoin(broadcast(shot_df.drop(*keys_df.columns)))
    )
    assert "skew=true" in final_plan(
        details.shots(extracts_df, keepers_df, skewed_shots_df)
    )


def test_backfill_joins_new_rows_only_once(
    spark, configure, final_plan, warehouse, monkeypatch
):
    configure(NO_BROADCAST_CONFIG)
    details.load_details(
        *make_scraped_matches(spark, ("stored", BASE_TIMESTAMP)), warehouse
    )
    batches = []
    monkeypatch.setattr(Table, "append", lambda table, batch: batches.append(batch))
    details.backfill_details(
        *make_scraped_matches(
            spark, ("stored", BASE_TIMESTAMP), ("new", BASE_TIMESTAMP)
        ),
        warehouse,
    )
    detail_batches = [batch for batch in batches if "match_id" in batch.columns]
    assert [rows(batch, "match_id") for batch in detail_batches] == [[("new",)]] * 2
    assert [final_plan(batch).count("Join") for batch in detail_batches] == [1, 1]


@pytest.mark.parametrize("days_later", [1, -1])
def test_backfill_adds_missing_matches_per_table_regardless_of_fetch_time(
    spark, warehouse, days_later
):
    fetches = [
        ("stored", BASE_TIMESTAMP),
        *[
            (match_id, BASE_TIMESTAMP + timedelta(days_later))
            for match_id in ("half", "new")
        ],
    ]
    extracts_df, keepers_df, shots_df = make_scraped_matches(spark, *fetches)
    details.load_details(
        extracts_df,
        keepers_df.filter("match_id != 'new'"),
        shots_df.filter("match_id = 'stored'"),
        warehouse,
    )
    report_df = details.backfill_details(extracts_df, keepers_df, shots_df, warehouse)
    assert rows(report_df) == [("half", 0, 1, False), ("new", 1, 1, False)]


def test_shots_older_than_all_requested_fetches_are_filtered_before_shuffle(
    spark, configure
):
    configure(NO_BROADCAST_CONFIG)
    read_count = spark.sparkContext.accumulator(0)
    count_reads_udf = udf(lambda outcome: read_count.add(1) or outcome, "string")
    extracts_df, keepers_df, shots_df = make_scraped_matches(
        spark, ("old", BASE_TIMESTAMP - timedelta(1)), ("new", BASE_TIMESTAMP)
    )
    result_df = details.shots(
        extracts_df.filter("match_id = 'new'"),
        keepers_df,
        shots_df.withColumn("outcome", count_reads_udf("outcome")),
    )
    assert (
        rows(result_df, "match_id", "outcome") == [("new", None)]
        and read_count.value == 1
    )


def test_first_row_and_top_n_reduce_rows_before_shuffle(final_plan, skewed):
    assert (
        "partial_min_by"
        in final_plan(versions.first_row(skewed, ["key"], ["version"])).split(
            "Exchange"
        )[1]
    )
    map_side_plan = final_plan(
        ordered.top_n_per_group(skewed, ["key"], ["version"], 2, "place")
    ).split("Exchange")[1]
    assert re.search("WindowGroupLimit.*Partial", map_side_plan)


@pytest.mark.parametrize(
    "facts",
    [lambda exports_df: skills.training_facts(exports_df).rows, skills.matched_facts],
)
def test_pairs_for_skewed_exercise_are_balanced_across_partitions(spark, facts):
    header = "Export;;;;;;;;;\n;;;;;;;;DEF;Verhalten\n;;;;;;;;Flanke;Fangen\na;b;c;d;e;f;g;h;;\n"
    export_df = make_drive_files_df(
        spark,
        "skills",
        (
            "a.csv",
            header + "Ada;U17;2024-10-07 17:30:00;U17;Abend;E1;;hoch;5;5\n" * 1900,
        ),
    )
    pairs_df = facts(
        runtime.materialize(parse_csv(export_df, header_records=skills.HEADER_RECORDS))
    )
    partition_sizes = [
        count for _, count in rows(pairs_df.groupBy(spark_partition_id()).count())
    ]
    assert (
        sum(partition_sizes) == 1900**2
        and max(partition_sizes)
        <= 1.5 * 1900**2 / spark.sparkContext.defaultParallelism
    )


def test_pages_are_parsed_once_and_without_a_shuffle(spark, final_plan, small_data_dir):
    plan = final_plan(
        cells.extract_html_cells(read_table(spark, small_data_dir, "football_pages"))
    )
    assert plan.count("MapInArrow") == 1 and "Exchange" not in plan


def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, configure, final_plan, small_data_dir
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    files_df = read_table(spark, small_data_dir, "drive_files")
    assert "EqualTo(folder,skills)" in final_plan(get_latest_files(files_df, "skills"))
    schemas = re.findall(
        "ReadSchema: (.*)",
        final_plan(football.shot_quality_percentiles(spark, small_data_dir)),
    )
    assert schemas and not any(
        field in schema for schema in schemas for field in ("href", "squad", "notes")
    )


def test_input_with_enough_partitions_is_not_repartitioned(spark):
    df = spark.range(10, numPartitions=spark.sparkContext.defaultParallelism)
    assert runtime.ensure_parallelism(df, "id") is df


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(settings):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=settings, sparkContext=context)

    assert (
        runtime.get_shared_folder(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///scratch/"})
        )
        == "hdfs:///scratch"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(make_cluster_session({}))
