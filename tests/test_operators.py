"""Tests for the generic operators, mostly against the window functions or SQL they replace at scale."""

import random
from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, cume_dist, rank

from glovework.operators import (
    calendar,
    copies,
    joins,
    ordered,
    reshape,
    validation,
    versions,
)
from glovework.operators.components import connected_components
from glovework.operators.waves import split_by_arrival
from tests.support import assert_same_rows, make_df, rows


@pytest.fixture(scope="module")
def series(spark):
    rng = random.Random(3)
    records = [
        (rng.choice("aaab"), position, rng.randrange(9))
        for position in rng.sample(range(-50, 400), 150)
    ]
    return make_df(spark, "key string, position int, value int", records).repartition(5)


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_total_matches_window_function(series, keys):
    actual_df = ordered.with_running_total(series, keys, ["position"], "value", "total")
    expected_df = series.withColumn(
        "total", F.sum("value").over(Window.partitionBy(*keys).orderBy("position"))
    )
    assert_same_rows(actual_df, rows(expected_df))


def test_rank_and_cume_dist_match_window_functions(series):
    score = col("value")
    window = Window.partitionBy("key")
    rank_df = series.withColumn("rank", rank().over(window.orderBy(score.desc())))
    cume_dist_df = series.withColumn("share", cume_dist().over(window.orderBy(score)))
    assert_same_rows(
        ordered.rank_descending(series, ["key"], score, "rank"), rows(rank_df)
    )
    assert_same_rows(
        ordered.rank_low_cardinality(series, ["key"], score, "rank"), rows(rank_df)
    )
    assert_same_rows(
        ordered.with_cume_dist(series, ["key"], score, "share"), rows(cume_dist_df)
    )


@pytest.mark.parametrize("blocks", [1, 3, 11, 150])
def test_lookback_matches_window_function(series, configure, blocks):
    configure({"spark.sql.shuffle.partitions": blocks})

    def build_lookback_columns(window):
        return {"recent": F.sum("value").over(window.rowsBetween(-3, -1))}

    actual_df = ordered.with_lookback_columns(
        series, ["key"], ["position"], 3, build_lookback_columns
    )
    assert_same_rows(
        actual_df,
        rows(
            series.withColumns(
                build_lookback_columns(Window.partitionBy("key").orderBy("position"))
            )
        ),
    )


def test_row_per_key_preserves_nulls_but_first_and_last_known_skip_them(spark):
    df = make_df(
        spark,
        "key int, at int, note string",
        [(1, 1, None), (1, 2, ""), (1, 3, "x"), (1, 4, None)],
    )
    assert rows(versions.first_row(df, ["key"], ["at"])) == [(1, 1, None)]
    assert rows(versions.last_row_per_key(df, ["key"], ["at"])) == [(1, 4, None)]
    assert rows(
        df.agg(
            versions.first_known("note", ["at"]), versions.last_known("note", ["at"])
        )
    ) == [("", "x")]


def test_near_duplicate_rows_have_different_digests(spark):
    texts = [None, "", "a", "-1", "1:a", ":", "a:-1"]
    timestamps = [
        None,
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 3, 10, 2, 30, 0, 1),
    ]
    df = make_df(
        spark,
        "a string, b string, at timestamp_ntz",
        [*product(texts, texts, timestamps)] * 2,
    )
    distinct_df = copies.deduplicate_stream(
        df.select(copies.row_digest(df).alias("digest"))
    )
    assert distinct_df.count() == df.count() / 2


def test_missing_from_any_returns_each_row_once(spark):
    matches_df, keepers_df, shots_df = (
        make_df(spark, "id int", zip(ids))
        for ids in ([1, 2, 3, 4], [1, 1, 2], [1, 3, 3])
    )
    missing_df = joins.missing_from_any(
        matches_df, {"no_keepers": keepers_df, "no_shots": shots_df}, "id"
    )
    assert rows(missing_df) == [(2, False, True), (3, True, False), (4, True, True)]


@pytest.mark.parametrize(
    ("listed", "passing"), [([1], {2}), ([1, None], set()), ([], {1, 2, None})]
)
def test_not_in_follows_sql_null_semantics(spark, listed, passing):
    source_df, lookup_df = (
        make_df(spark, "list int, id int", [(0, i) for i in ids])
        for ids in ([1, 2, None], listed)
    )
    passes_by_id = dict(
        rows(
            joins.find_unlisted_rows(source_df, lookup_df, "id", ["list"]),
            "id",
            "passes_not_in",
        )
    )
    assert set(passes_by_id) == ({2, None} if listed else {1, 2, None})
    assert set(filter(passes_by_id.get, passes_by_id)) == passing


def test_diff_distinguishes_null_values_from_missing_rows(spark):
    old_df = make_df(spark, "at int, text string", [(0, None), (1, None), (2, None)])
    new_df = make_df(spark, "at int, text string", [(0, None), (1, ""), (3, None)])
    changes_df = joins.diff_by_key(old_df, new_df, ["at"])
    assert rows(changes_df, "at", "change") == [
        (1, "changed"),
        (2, "removed"),
        (3, "added"),
    ]


def test_melt_handles_special_characters_in_column_names(spark):
    wide_df = make_df(
        spark, "id int, `def.new` string, `t/o` string", [(1, "", None), (2, None, "5")]
    )
    assert rows(reshape.melt_except(wide_df, ["id"], "name", "value")) == [
        (1, "def.new", ""),
        (2, "t/o", "5"),
    ]


def test_cells_map_to_columns_by_source_header(spark):
    sources = [
        (1, ["a", "b"], [["1", "2"]]),
        (2, ["b", None, "b"], [["3", "x", "4"]]),
        (3, ["a"], []),
    ]
    grids_df = make_df(
        spark, "id int, header array<string>, rows array<array<string>>", sources
    )
    exploded_df = reshape.explode_grid_by_header(
        grids_df, ["id"], col("header"), col("rows"), {"left": "a", "right": "b"}
    )
    assert rows(exploded_df) == [(1, 0, "1", "2"), (2, 0, None, "3")]


def test_date_dimension_is_sorted_and_includes_both_endpoints(spark):
    dates_df = make_df(
        spark, "day date", [(date(2024, 3, 1),), (None,), (date(2024, 2, 28),)]
    )
    dimension = calendar.build_date_dimension(dates_df, col("day")).collect()
    assert [row.day for row in dimension] == [28, 29, 1]
    assert tuple(dimension[-1]) == (
        date(2024, 3, 1),
        2024,
        3,
        "March",
        1,
        "Friday",
        61,
        "2024-03",
    )
    assert calendar.build_date_dimension(
        dates_df.filter("day IS NULL"), col("day")
    ).isEmpty()


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = random.Random(5).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *[(2000, leaf) for leaf in range(1000, 1050)],
        (5000, 5000),
    ]
    expected = (
        [(node, 0) for node in chain]
        + [(node, 1000) for node in [*range(1000, 1050), 2000]]
        + [(5000, 5000)]
    )
    assert_same_rows(
        connected_components(make_df(spark, "a int, b int", edges), "a", "b"), expected
    )


def test_arrival_batches_contain_each_row_once_and_keep_equal_timestamps_together(
    spark,
):
    arrivals_df = make_df(
        spark,
        "at timestamp_ntz",
        [(datetime(2024, 3, 10, 2, n % 7),) for n in range(70)],
    )
    batches = [rows(batch_df) for batch_df in split_by_arrival(arrivals_df, "at", 3)]
    assert sum(batches, []) == rows(arrivals_df)
    assert all(earlier[-1] < later[0] for earlier, later in zip(batches, batches[1:]))
    assert [
        batch_df.count() for batch_df in split_by_arrival(arrivals_df.limit(0), "at", 3)
    ] == [0, 0, 0]


def test_validation_reports_one_error_per_failed_rule(spark):
    df = make_df(
        spark,
        "id int, name string, size string",
        [(1, "a", ""), (2, None, "x"), (3, "", None)],
    )
    result = validation.split_by_rules(
        df, ["id"], [validation.required("name"), validation.numeric_rule("size")]
    )
    assert rows(result.rows, "id") == [(1,), (3,)]
    assert rows(result.faults) == [
        ('{"id":2}', "missing value", "name", None),
        ('{"id":2}', "unreadable number", "size", "x"),
    ]
