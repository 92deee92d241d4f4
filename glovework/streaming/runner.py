"""Read landing directories, run streaming jobs from their checkpoints, and replay historical data through them."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from glovework.runtime import is_local, run_concurrently, make_scratch_path
from glovework.sinks.warehouse import Warehouse
from glovework.sources.tables import SCHEMAS

Job = Callable[..., DataStreamWriter]

# Without a watermark, state is unbounded and would exceed executor memory, so it is kept on disk in RocksDB.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_landing_stream(
    spark: SparkSession, landing_root: str, table: str
) -> DataFrame:
    """Stream the Parquet files that arrive in `<landing_root>/<table>`, with the table's declared schema."""
    return spark.readStream.schema(SCHEMAS[table]).parquet(f"{landing_root}/{table}")


def start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a streaming query with the RocksDB state store, unless the session configures another provider.

    The query copies the session config at startup, so the session's original config is restored afterwards.
    """
    defaults = dict(STATE_STORE_CONFIG)
    if is_local(spark):
        # Each shuffle partition opens its own state stores, and Spark's default of 200 overloads a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    missing_config = {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
    try:
        for name, value in missing_config.items():
            spark.conf.set(name, value)
        return writer.start()
    finally:
        for name in missing_config:
            spark.conf.unset(name)


def catch_up(
    job: Job,
    tables: Sequence[str],
    landing_root: str,
    checkpoint: str,
    warehouse: Warehouse,
) -> None:
    """Run `job` over the files that have landed since its checkpoint, then stop."""
    streams = [
        read_landing_stream(warehouse.spark, landing_root, table) for table in tables
    ]
    writer = job(*streams, warehouse).option("checkpointLocation", checkpoint)
    start(warehouse.spark, writer.trigger(availableNow=True)).awaitTermination()


def replay(
    job: Job, batches_by_table: Mapping[str, Sequence[DataFrame]], warehouse: Warehouse
) -> None:
    """Backfill a job's tables from historical data, one batch per input table at a time.

    The job is stopped after each batch and resumed from its checkpoint for the next.
    """
    root = make_scratch_path(warehouse.spark, "replay")
    for batches in zip_longest(*batches_by_table.values()):
        write_tasks = {
            table: partial(
                batch.write.parquet, f"{root}/landing/{table}", mode="append"
            )
            for table, batch in zip(batches_by_table, batches)
            if batch is not None
        }
        run_concurrently(warehouse.spark, write_tasks)
        catch_up(
            job,
            list(batches_by_table),
            f"{root}/landing",
            f"{root}/checkpoint",
            warehouse,
        )
