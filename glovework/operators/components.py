"""Connected components using iterative joins and aggregations; no task holds a node's full adjacency list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    struct,
    when,
)

from glovework.operators.joins import join_summary
from glovework.runtime import stage


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Label each `node` of an undirected graph with the smallest node in its `component`.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), so the number of iterations is logarithmic in path length.
    """
    pairs = stage(
        input_edges.select(
            greatest(src_col, dst_col).alias("high"),
            least(src_col, dst_col).alias("low"),
        ).distinct()
    )
    edges = pairs.filter("high != low")
    while not _is_star_forest(edges):
        edges = stage(_small_star(_large_star(edges)))
    self_loops = pairs.select(explode(array("high", "low")).alias("high")).withColumn(
        "low", col("high")
    )
    return (
        edges.unionByName(self_loops)
        .groupBy(col("high").alias("node"))
        .agg(F.min("low").alias("component"))
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directions = [("high", "low"), ("low", "high")]
    edge_structs = [
        struct(col(src).alias("node"), col(dst).alias("neighbour"))
        for src, dst in directions
    ]
    return edges.select(inline(array(*edge_structs)))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("least"), count("*").alias("links"))
    )
    return nodes.filter("least < node AND links > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", "low")
    )
    joined = join_summary(edges, min_neighbours, ["low"], "left")
    return joined.select("high", coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return (
        join_summary(edges, min_neighbours, ["high"])
        .select(new_high.alias("high"), col("least").alias("low"))
        .distinct()
    )
