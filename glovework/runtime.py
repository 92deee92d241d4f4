"""Spark session setup, shared scratch storage, and concurrent execution of independent steps."""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    # Scraped text compresses so well that even a few megabytes of Parquet should be split across several tasks.
    "spark.sql.files.openCostInBytes": "1m",
    # A row may hold a whole page or file, so the default 4,096 rows per batch could use gigabytes of memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # A load runs more stages than the default codegen cache holds, and streams repeat them every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings; without `master`, spark-submit decides where it runs."""
    builder = SparkSession.builder.appName("glovework").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate results, which every executor must be able to access.

    On a cluster, `spark.checkpoint.dir` must be set. Only a local session falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="glovework-"))
    return sc.getCheckpointDir()


def make_unique_name(prefix: str) -> str:
    """Return a name that is unique across runs and valid for both folders and tables."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{make_unique_name(prefix)}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to durable storage, so that all consumers reuse the result and see the same rows."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()


def stage(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize `df` as Parquet, so that Spark has accurate size statistics and can prune later reads.

    Use this instead of `materialize` in loops: a checkpoint keeps its plan's size estimate, which each join multiplies.
    """
    spark = df.sparkSession
    path = make_scratch_path(spark, "stage")
    output_df = df.hint("rebalance", partition_by) if partition_by else df
    output_df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition `df` by `key` if its partitions would use at most half the cores; otherwise skip the shuffle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def make_task_function(func: Callable[..., T], **options: object) -> Callable[..., T]:
    """Bind `options` to `func` and pickle this package by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
    return partial(func, **options)


def run_concurrently(
    spark: SparkSession, steps: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run steps concurrently and return their results by name.

    A failing step does not stop the others. Failures are raised as an `ExceptionGroup` once all steps have finished.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }
    failures = {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    }
    if failures:
        summary = "; ".join(
            f"{name} failed: {error!s:.200}" for name, error in failures.items()
        )
        raise ExceptionGroup(summary, list(failures.values()))
    return {name: future.result() for name, future in futures.items()}
