"""Iterative algorithms over many independent graphs of widely varying size.

Join-based iteration shuffles all edges on every iteration, which is wasteful for a graph that fits in one task.
Graphs are therefore routed by edge count. Small graphs are solved in parallel with NumPy after a single shuffle,
and only those above the limit use distributed joins.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
)

from glovework.operators.joins import anti_join, semi_join
from glovework.runtime import make_task_function, stage

# Maximum number of edges held in a single task (about 100 MB).
MAX_TASK_EDGES = 1_000_000

Arrays = dict[str, np.ndarray]


class GraphSolver(NamedTuple):
    """In-memory and distributed implementations of one algorithm. Both take edges with integer `source` and `target`.

    `in_task(edges, node_count)` takes an array per column and returns one for each of the DDL `fields`.
    `by_joins(edges, nodes)` works on DataFrames and returns the `fields` for every `id` in `nodes`.
    """

    fields: str
    in_task: Callable[..., Arrays]
    by_joins: Callable[..., DataFrame]


def solve_graphs(
    edges: DataFrame,
    keys: Sequence[str],
    solver: GraphSolver,
    task_edges: int = MAX_TASK_EDGES,
    **options: object,
) -> DataFrame:
    """Return `keys`, `node` and the solver's fields for every node; `keys` identifies the graph an edge belongs to."""
    edges = stage(edges)
    oversized = edges.groupBy(*keys).count().filter(col("count") > task_edges)
    if oversized.isEmpty():
        return solve_in_tasks(edges, keys, solver.fields, solver.in_task, **options)
    oversized = stage(oversized)
    in_task_results = solve_in_tasks(
        anti_join(edges, oversized, keys),
        keys,
        solver.fields,
        solver.in_task,
        **options,
    )
    return in_task_results.unionByName(
        _solve_by_joins(semi_join(edges, oversized, keys), keys, solver, options)
    )


def page_rank(
    edges: DataFrame,
    keys: Sequence[str],
    passes: int,
    damping: float,
    task_edges: int = MAX_TASK_EDGES,
) -> DataFrame:
    """Compute each node's PageRank `score` and in-degree (`incoming`). Duplicate edges add weight.

    Scores are initialized to 1, and the scores of dangling nodes are not redistributed.
    """
    weighted_edges = edges.groupBy(*keys, "source", "target").agg(
        count("*").alias("weight")
    )
    solver = GraphSolver(
        "incoming bigint, score double", _page_rank_in_task, _page_rank_by_joins
    )
    return solve_graphs(
        weighted_edges, keys, solver, task_edges, passes=passes, damping=damping
    )


def solve_in_tasks(
    edges: DataFrame,
    keys: Sequence[str],
    fields: str,
    calculate: Callable[..., Arrays],
    **options: object,
) -> DataFrame:
    """Run a solver's `in_task` implementation on each graph. The caller must ensure each fits in one task's memory."""
    task_fn = make_task_function(calculate, **options)

    def solve(key: tuple[pa.Scalar, ...], graph: pa.Table) -> pa.Table:
        # Sort the edges so that floating-point sums are deterministic regardless of shuffle order.
        graph = graph.drop_columns(list(keys)).sort_by(
            [("source", "ascending"), ("target", "ascending")]
        )
        endpoints = pa.concat_arrays(
            graph["source"].chunks + graph["target"].chunks
        ).dictionary_encode()
        source, target = np.split(endpoints.indices.to_numpy(), 2)
        edge_attrs = {
            name: graph[name].to_numpy()
            for name in graph.column_names
            if name not in ("source", "target")
        }
        nodes = endpoints.dictionary
        results = task_fn(
            {"source": source, "target": target, **edge_attrs}, len(nodes)
        )
        key_cols = {
            name: pa.repeat(value, len(nodes)) for name, value in zip(keys, key)
        }
        return pa.table({**key_cols, "node": nodes, **results})

    node_schema = (
        edges.select(*keys, col("source").alias("node")).schema.toNullable().toDDL()
    )
    return edges.groupBy(*keys).applyInArrow(solve, f"{node_schema}, {fields}")


def _solve_by_joins(
    edges: DataFrame, keys: Sequence[str], solver: GraphSolver, options: dict
) -> DataFrame:
    nodes = edges.select(
        *keys, explode(array("source", "target")).alias("node")
    ).distinct()
    # Stage the generated ids, which are nondeterministic and could change on recomputation.
    nodes = stage(nodes.withColumn("id", monotonically_increasing_id()))
    for endpoint in ("source", "target"):
        edges = (
            edges.join(nodes.withColumnRenamed("node", endpoint), [*keys, endpoint])
            .drop(endpoint)
            .withColumnRenamed("id", endpoint)
        )
    return nodes.join(
        solver.by_joins(stage(edges), nodes.select("id"), **options), "id"
    ).drop("id")


def _page_rank_in_task(
    edges: Arrays, nodes: int, passes: int, damping: float
) -> Arrays:
    source = edges["source"]
    target = edges["target"]
    weight = edges["weight"]
    transition_probs = weight / np.bincount(source, weight)[source]
    scores = np.ones(nodes)
    for _ in range(passes):
        scores = (
            1
            - damping
            + damping * np.bincount(target, transition_probs * scores[source], nodes)
        )
    return {
        "incoming": np.bincount(target, weight, nodes).astype("int64"),
        "score": scores,
    }


def _page_rank_by_joins(
    edges: DataFrame, nodes: DataFrame, passes: int, damping: float
) -> DataFrame:
    out_degrees = stage(edges.groupBy("source").agg(F.sum("weight").alias("outgoing")))
    transitions = edges.join(out_degrees, "source").selectExpr(
        "source AS id", "target", "weight", "weight / outgoing AS share"
    )
    # Add zero-weight self-loops so that nodes with no incoming edges are retained in every iteration.
    transitions = stage(transitions.union(nodes.select("id", "id", lit(0), lit(0.0))))
    score_expr = 1 - damping + damping * F.sum(col("share") * col("score"))
    scores = nodes.withColumn("score", lit(1.0))
    for _ in range(passes):
        scores = stage(
            transitions.join(scores, "id")
            .groupBy("target")
            .agg(score_expr)
            .toDF("id", "score")
        )
    return (
        transitions.groupBy("target")
        .sum("weight")
        .toDF("id", "incoming")
        .join(scores, "id")
    )
