"""Approximate nearest neighbour search using a permutation index (Amato and Savino, 2008).

Nearby vectors rank a set of pivots by distance in a similar order. Each vector is represented by an ordered list of
its nearest pivots and is added, with the pivot's rank, to each of their posting lists. A query reads only the posting
lists of its own nearest pivots, orders candidates by Spearman's footrule, and reranks the best by exact distance.

The index is partitioned into blocks of vectors, each with its own posting lists, so popular pivots and heavily
duplicated vectors do not cause task skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from glovework.llm.texts import limit_arrow_batch_bytes, apply_per_group
from glovework.operators.ordered import top_n_per_group
from glovework.runtime import make_task_function, stage

_INDEX_BLOCK_SCHEMA = (
    "block long, ids binary, vectors binary, offsets binary, rows binary, ranks binary"
)
_QUERY_BLOCK_SCHEMA = (
    "query_block long, query_ids binary, query_vectors binary, permutations binary"
)
_RESULT_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class PermutationIndex:
    """The pivot vectors, the permutation prefix length, and a DataFrame with one row per index block."""

    pivots: np.ndarray
    prefix: int
    block_count: int
    blocks: DataFrame


def build_index(
    embeddings: DataFrame,
    num_pivots: int = 1024,
    prefix_len: int = 128,
    block_rows: int = 4096,
) -> PermutationIndex:
    """Index the valid `vec_id` and `embedding` rows, using a hash-based sample of up to `num_pivots` as pivots.

    Rows are dropped if the id is null, or if the vector is null, empty, all zeros, has a null or non-finite component,
    or differs from the most common dimension. Ids are deduplicated by keeping the lexicographically smallest vector.
    Other columns are ignored.
    """
    cleaned = stage(_clean_embeddings(embeddings))
    dim_mode = (
        cleaned.groupBy(size("embedding").alias("length"))
        .count()
        .orderBy(desc("count"), "length")
        .first()
    )
    dim, num_vectors = dim_mode or (0, 0)
    vectors = cleaned.filter(size("embedding") == dim)
    sample = vectors.orderBy(xxhash64("vec_id"), "vec_id").limit(num_pivots).collect()
    pivots = np.unique(
        np.array([row.embedding for row in sample]).reshape(len(sample), dim), axis=0
    )
    prefix_len = min(prefix_len, math.ceil(len(pivots) / 4))

    def build_block(number: int, table: pa.Table) -> pa.Table:
        ids, matrix = _as_matrix(table)
        pivot_ids = _permutations(matrix, pivots, prefix_len).ravel()
        rows, ranks = np.divmod(np.argsort(pivot_ids, kind="stable"), prefix_len)
        offsets = np.append(0, np.cumsum(np.bincount(pivot_ids, minlength=len(pivots))))
        postings = {
            "offsets": offsets,
            "rows": rows.astype(np.int32),
            "ranks": ranks.astype(np.int16),
        }
        return _pack_arrays("block", number, ids=ids, vectors=matrix, **postings)

    block_count = max(math.ceil(num_vectors / block_rows), 1)
    blocks = apply_per_group(
        vectors.withColumn("block", _block_id(block_count)).groupBy("block"),
        build_block,
        _INDEX_BLOCK_SCHEMA,
    )
    return PermutationIndex(pivots, prefix_len, block_count, blocks)


def find_nearest_neighbours(
    index: PermutationIndex,
    queries: DataFrame,
    k: int = 10,
    rerank_share: float = 0.05,
    block_rows: int = 4096,
) -> DataFrame:
    """Return the approximate `k` nearest neighbours of each query.

    The output columns are `query_id`, `rank` (1-based), `vec_id` and `score` (the exact Euclidean distance).

    Within each block, candidates are reranked in footrule order, `rerank_share` of the block at a time, until the
    result stops improving. A query never matches its own id, and ties go to the smaller id. Queries use the same
    columns and validation rules as indexed rows. If there are fewer than `k` candidates, all are returned. An empty
    query set or index produces empty output.
    """
    pivots, prefix_len = index.pivots, index.prefix
    valid_queries = _clean_embeddings(queries).filter(
        size("embedding") == pivots.shape[1]
    )
    query_block_count = max(math.ceil(valid_queries.count() / block_rows), 1)

    def build_query_block(number: int, table: pa.Table) -> pa.Table:
        ids, matrix = _as_matrix(table)
        permutations = _permutations(matrix, pivots, prefix_len)
        return _pack_arrays(
            "query_block",
            number,
            query_ids=ids,
            query_vectors=matrix,
            permutations=permutations,
        )

    def explode_block_ids(block_count: int) -> Column:
        return explode(sequence(lit(0).cast("long"), lit(block_count - 1)))

    search = make_task_function(_search_blocks, k=k, rerank_share=rerank_share)
    limit_arrow_batch_bytes(queries.sparkSession)
    grouped = valid_queries.withColumn(
        "query_block", _block_id(query_block_count)
    ).groupBy("query_block")
    query_blocks = apply_per_group(
        grouped, build_query_block, _QUERY_BLOCK_SCHEMA
    ).withColumn("block", explode_block_ids(index.block_count))
    index_blocks = index.blocks.withColumn(
        "query_block", explode_block_ids(query_block_count)
    )
    block_pairs = index_blocks.join(
        query_blocks.hint("merge"), ["block", "query_block"]
    )
    top_k = top_n_per_group(
        block_pairs.mapInArrow(search, _RESULT_SCHEMA),
        ["query_id"],
        ["score", "vec_id"],
        k,
        "rank",
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def _clean_embeddings(embeddings: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    valid_df = embeddings.filter(
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    return valid_df.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(vector).alias("embedding")
    )


def _block_id(block_count: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(block_count))


def _as_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids in ascending order and the corresponding embedding matrix."""
    table = table.sort_by("vec_id")
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), values.reshape(len(table), -1)


def _pack_arrays(name: str, number: int, **arrays: np.ndarray) -> pa.Table:
    return pa.table(
        {
            name: [number],
            **{field: [values.tobytes()] for field, values in arrays.items()},
        }
    )


def _permutations(
    matrix: np.ndarray, pivots: np.ndarray, prefix_len: int
) -> np.ndarray:
    """Return the indices of each vector's nearest pivots, nearest first.

    Centring avoids precision loss when the vectors share a large offset.
    """
    centroid = pivots.mean(axis=0)
    centred_pivots = pivots - centroid
    relative_sq_distances = (centred_pivots**2).sum(axis=1) - 2 * (
        matrix - centroid
    ) @ centred_pivots.T
    return np.argsort(relative_sq_distances, axis=1)[:, :prefix_len].astype(np.int32)


def _search_blocks(
    batches: Iterator[pa.RecordBatch], k: int, rerank_share: float
) -> Iterator[pa.RecordBatch]:
    for block_pair in (row for batch in batches for row in batch.to_pylist()):
        ids = np.frombuffer(block_pair["ids"], np.int64)
        query_ids = np.frombuffer(block_pair["query_ids"], np.int64)
        vectors = np.frombuffer(block_pair["vectors"], np.float64).reshape(len(ids), -1)
        queries = np.frombuffer(block_pair["query_vectors"], np.float64).reshape(
            len(query_ids), -1
        )
        permutations = np.frombuffer(block_pair["permutations"], np.int32).reshape(
            len(query_ids), -1
        )
        split_offsets = np.frombuffer(block_pair["offsets"], np.int64)[1:-1]
        rows = np.split(np.frombuffer(block_pair["rows"], np.int32), split_offsets)
        ranks = np.split(np.frombuffer(block_pair["ranks"], np.int16), split_offsets)
        chunk_size, results = max(math.ceil(rerank_share * len(ids)), 10 * k), []
        for query_id, query, permutation in zip(
            query_ids, queries, permutations.tolist()
        ):
            order = np.argsort(
                _footrule_distances(permutation, rows, ranks, len(ids)), kind="stable"
            )
            nearest, scores = _rerank(
                query, vectors, order[ids[order] != query_id], k, chunk_size
            )
            results.append((np.full(len(nearest), query_id), ids[nearest], scores))
        yield pa.record_batch(
            [np.concatenate(column) for column in zip(*results)],
            ["query_id", "vec_id", "score"],
        )


def _footrule_distances(
    permutation: list[int],
    rows: list[np.ndarray],
    ranks: list[np.ndarray],
    num_vectors: int,
) -> np.ndarray:
    """Compute each vector's Spearman footrule distance (sum of rank differences) to the query.

    Pivots missing from a prefix get rank `prefix_len`. Disjoint prefixes have distance `prefix_len * (prefix_len + 1)`,
    and each shared pivot reduces it.
    """
    prefix_len = len(permutation)
    posting_lists = [rows[pivot] for pivot in permutation]
    query_ranks = np.repeat(
        np.arange(prefix_len, dtype=np.int16),
        [len(postings) for postings in posting_lists],
    )
    max_ranks = np.maximum(
        query_ranks, np.concatenate([ranks[pivot] for pivot in permutation])
    )
    return prefix_len * (prefix_len + 1) - 2 * np.bincount(
        np.concatenate(posting_lists), prefix_len - max_ranks, num_vectors
    )


def _rerank(
    query: np.ndarray, vectors: np.ndarray, order: np.ndarray, k: int, chunk_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `k` nearest rows and their distances, scoring candidates in chunks until the top `k` is unchanged."""
    nearest, scores = order[:0], np.empty(0)
    for start in range(0, len(order), chunk_size):
        chunk = order[start : start + chunk_size]
        candidates = np.append(nearest, chunk)
        distances = np.append(
            scores, np.sqrt(((vectors[chunk] - query) ** 2).sum(axis=1))
        )
        top_k = np.lexsort((candidates, distances))[:k]
        if top_k.max() < len(nearest):
            break
        nearest = candidates[top_k]
        scores = distances[top_k]
    return nearest, scores
