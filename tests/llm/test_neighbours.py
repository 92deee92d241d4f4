import math

import numpy as np
import pytest

from glovework.llm import queries
from glovework.llm.neighbours import build_index, find_nearest_neighbours
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_rows, make_df, read_input, rows

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(vectors, query_ids, k=10):
    for query_id in query_ids:
        query = vectors[query_id]
        distances = sorted(
            (math.dist(query, vector), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(distances[:k], 1)
        )


def assert_recall(result, vectors, query_ids):
    actual_rows = rows(result)
    expected_pairs = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_knn(vectors, query_ids)
    }
    assert len(actual_rows) == len(expected_pairs)
    assert sum(
        (query_id, vec_id) in expected_pairs for query_id, _, vec_id, _ in actual_rows
    ) >= 0.95 * len(expected_pairs)
    assert all(
        score == pytest.approx(math.dist(vectors[a], vectors[b]), rel=1e-12)
        for a, _, b, score in actual_rows
    )
    assert actual_rows == sorted(actual_rows, key=lambda row: (row[0], row[3], row[2]))


def test_query_recall(spark, large_data_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_input(large_data_dir, "embeddings")
    }
    assert_recall(
        queries.nearest_embeddings(spark, large_data_dir),
        vectors,
        [vec_id for vec_id in vectors if vec_id % 100 == 0],
    )


def test_recall_across_blocks_with_clustered_vectors_far_from_origin(spark):
    rng = np.random.default_rng(1)
    points = (
        1e6
        + 5 * rng.normal(size=(20, 24))[rng.integers(20, size=4000)]
        + rng.normal(size=(4000, 24))
    )
    vectors = dict(enumerate(points.tolist()))
    embeddings = make_df(spark, EMBEDDING_SCHEMA, vectors.items())
    index = build_index(embeddings, block_rows=1500)
    result = find_nearest_neighbours(
        index, embeddings.filter("vec_id % 50 = 0"), block_rows=30
    )
    assert_recall(result, vectors, range(0, 4000, 50))


def test_breaks_ties_between_duplicate_vectors_by_id(spark):
    points = np.random.default_rng(2).normal(size=(3000, 8))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    embeddings = make_df(spark, EMBEDDING_SCHEMA, vectors.items())
    result = find_nearest_neighbours(
        build_index(embeddings, block_rows=1000),
        embeddings.filter("vec_id IN (0, 2997)"),
    )
    assert_same_rows(result, brute_force_knn(vectors, [0, 2997]))


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_vectors = {1: [1.0, 0.0], 2: [0.0, 1.0], 3: [0.0, -1.0], 4: [3.0, 4.0]}
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    input_rows = [
        *valid_vectors.items(),
        (1, [1.0, 0.0]),
        (4, [9.0, 9.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    embeddings = with_conflicting_columns(
        make_df(spark, EMBEDDING_SCHEMA, input_rows),
        "block",
        "rank",
        "score",
        "query_id",
    )
    assert_same_rows(
        find_nearest_neighbours(build_index(embeddings), embeddings),
        brute_force_knn(valid_vectors, valid_vectors),
    )


@pytest.mark.parametrize("given", [[], [(1, [1.0])]])
def test_returns_no_rows_without_candidates(spark, given):
    embeddings = make_df(spark, EMBEDDING_SCHEMA, given)
    assert rows(find_nearest_neighbours(build_index(embeddings), embeddings)) == []
