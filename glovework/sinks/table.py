"""A Parquet table in the session catalog and its write modes. Assumes a single writer per table.

A load has two phases. Prepare writes files to new directories that are invisible to readers; publish points the
table's partitions at them. Each batch has its own partitions (`load_id`), so readers never see a partial batch.
Tables are external and files are never overwritten or deleted, so a running query keeps the files it started with.

A `load_id` starts with the first and last batch numbers it covers. The latest loads are compacted into one whenever
enough of them cover a similar number of batches, so the load count grows logarithmically with the batch count.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    pmod,
    raise_error,
)
from pyspark.sql.types import StructType

from glovework.operators.joins import anti_join, join_summary
from glovework.operators.reshape import quoted
from glovework.operators.versions import last_row_per_key
from glovework.runtime import run_concurrently, make_unique_name

Derivation = Callable[[DataFrame], DataFrame]

LOAD_ID, BUCKET = "load_id", "load_bucket"
# Number of loads merged in one compaction.
MERGED_LOADS = 8
# Column comments that let readers find the current rows of a versioned table without its `TableSpec`.
_KEY = "key of versions"
_VERSION = "version order"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, key and storage layout.

    `key` identifies rows that are loaded together, such as a match, and need not be unique. A null in a `required`
    column fails the write. `partition_by` names a date column to partition by. `bucket_by` names a column whose
    hash distributes rows across `buckets`, so replacing one of its values rewrites only that bucket. A table with
    `version` columns is append-only, and the row with the highest version is the current row for its key.
    """

    name: str
    columns: str
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    partition_by: str | None = None
    bucket_by: str | None = None
    buckets: int = 16
    version: tuple[str, ...] = ()

    def schema(self) -> StructType:
        """Return the declared columns as a Spark schema."""
        return StructType.fromDDL(self.columns)


@dataclass(frozen=True)
class PreparedLoad:
    """Files that have been written but not yet published to a table.

    `added` and `rewritten` map catalog partition names to their directories.
    """

    table: Table
    rows: int
    added: Mapping[str, str]
    rewritten: Mapping[str, str] = field(default_factory=dict)
    superseded: Collection[str] = ()


class _Load(NamedTuple):
    """The range of batches, `first` to `last` inclusive, stored under one `load_id`."""

    first: int
    last: int
    id: str

    @classmethod
    def of(cls, partition: str) -> _Load:
        load_id, first, last = re.match(
            rf"{LOAD_ID}=((?:(\d+)_to_(\d+)_)?[^/]*)", partition
        ).groups("0")
        return cls(int(first), int(last), load_id)

    @property
    def batches(self) -> int:
        return self.last - self.first + 1

    def absorbs(self, other: _Load) -> bool:
        return (
            self.first <= other.first
            and other.last <= self.last
            and self.batches > other.batches
        )


class Table:
    """A table stored under `folder`, created from its spec if missing. Batch columns are resolved by name."""

    def __init__(
        self, spark: SparkSession, database: str, spec: TableSpec, folder: str
    ) -> None:
        self.spark = spark
        self.spec = spec
        self.name = quoted(database, spec.name)
        self.folder = folder
        self._dates = [spec.partition_by] if spec.partition_by else []
        self._layout = [*self._dates, BUCKET] if spec.bucket_by else self._dates
        self._partitioning = [LOAD_ID, *self._layout]
        internal_columns = (
            f"{LOAD_ID} string, {BUCKET} int" if spec.bucket_by else f"{LOAD_ID} string"
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({_build_columns_ddl(spec)}, {internal_columns}) USING parquet "
            f"PARTITIONED BY ({', '.join(self._partitioning)}) LOCATION ?",
            [folder],
        )

    def read(self) -> DataFrame:
        """Read the table. For a versioned table, return only the latest row per key."""
        return _get_current_rows(self._scan())

    def read_versions(self) -> DataFrame:
        """Read all rows, including superseded versions. Unlike `read`, this never shuffles."""
        return self._scan().drop(LOAD_ID, BUCKET)

    def is_empty(self) -> bool:
        """Return whether the table is empty, using only catalog metadata."""
        return not self._partitions()

    def unseen(self, batch: DataFrame) -> DataFrame:
        """Return the rows of `batch` whose key is not in the table."""
        return (
            batch if self.is_empty() else anti_join(batch, self.read(), self.spec.key)
        )

    def append(self, batch: DataFrame) -> int:
        """Append `batch` and return its row count. Missing columns are set to null; unknown ones raise an error."""
        return self.publish(self.prepare_append(batch))

    def insert_missing(self, batch: DataFrame, derive: Derivation | None = None) -> int:
        """Insert all rows whose key is not yet in the table, making the load idempotent.

        If given, `derive` transforms the new rows before they are written and must preserve their keys. This avoids
        computing anything for existing keys, and only the input batch is compared with the table.
        """
        new_df = self.unseen(batch)
        return self.append(derive(new_df) if derive else new_df)

    def replace_all(self, batch: DataFrame) -> int:
        """Overwrite all rows with `batch`, keeping the table definition, and return the row count."""
        return self.publish(self.prepare_replace_all(batch))

    def replace_where(self, scope: DataFrame, batch: DataFrame) -> int:
        """Delete rows that match a row of `scope` on all its columns, insert `batch`, and return its row count.

        Matching rows are deleted even if the batch is empty.
        """
        return self.publish(self.prepare_replace_where(scope, batch))

    def upsert(self, batch: DataFrame) -> int:
        """Insert or replace rows by key. The batch is evaluated more than once, so materialize it if expensive."""
        return (
            self.append(batch)
            if self.spec.version
            else self.replace_where(batch.select(*self.spec.key), batch)
        )

    def prepare_append(self, batch: DataFrame) -> PreparedLoad:
        """Write the files for `append` without publishing them."""
        batch_number = max((load.last for load in self._loads()), default=0) + 1
        return self._prepare_load(self._conform(batch), batch_number, batch_number)

    def prepare_replace_all(self, batch: DataFrame) -> PreparedLoad:
        """Write the files for `replace_all` without publishing them.

        A table that only receives full refreshes has one partition, so it switches to the new files in a single step.
        """
        load = self.prepare_append(batch)
        old_partitions = self._partitions()
        if len(old_partitions) == len(load.added) == 1 and not self._layout:
            return replace(
                load, added={}, rewritten=dict(zip(old_partitions, load.added.values()))
            )
        return replace(load, superseded=old_partitions)

    def prepare_replace_where(self, scope: DataFrame, batch: DataFrame) -> PreparedLoad:
        """Write the files for `replace_where` without publishing them."""
        if self.is_empty():
            return self.prepare_append(batch)
        steps = {
            "new rows": lambda: self.prepare_append(batch),
            "old rows": lambda: self._prepare_delete(scope),
        }
        load, (rewritten, superseded) = run_concurrently(self.spark, steps).values()
        return replace(load, rewritten=rewritten, superseded=superseded)

    def publish(self, load: PreparedLoad) -> int:
        """Make a prepared load visible to readers and return the number of rows added.

        New rows are added before old ones are dropped, so an interruption loses no data and a rerun cleans up.
        """
        self._show(load)
        log.info("Wrote %d rows to %s", load.rows, self.name)
        self._merge_loads()
        return load.rows

    def _show(self, load: PreparedLoad) -> None:
        if load.added:
            locations = {
                f"folder_{index}": folder
                for index, folder in enumerate(load.added.values())
            }
            clauses = [
                f"{_partition_clause(added)} LOCATION :{marker}"
                for added, marker in zip(load.added, locations)
            ]
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD {' '.join(clauses)}", locations
            )
        for partition, folder in load.rewritten.items():
            self.spark.sql(
                f"ALTER TABLE {self.name} {_partition_clause(partition)} SET LOCATION ?",
                [folder],
            )
        self._drop(load.superseded)

    def _prepare_load(
        self, df: DataFrame, first_batch: int, last_batch: int
    ) -> PreparedLoad:
        """Write `df` under a new `load_id`, observing the row count and partition names during the write."""
        load_dir = f"{LOAD_ID}={make_unique_name(f'{first_batch}_to_{last_batch}')}"
        obs = Observation()
        bucketed_df = (
            df.withColumn(BUCKET, self._bucket()) if self.spec.bucket_by else df
        )
        partition = concat_ws(
            "/", lit(load_dir), *map(_partition_path_segment, self._layout)
        )
        observed_df = self._gathered(bucketed_df, self._layout).observe(
            obs, count("*").alias("rows"), collect_set(partition).alias("partitions")
        )
        observed_df.write.parquet(f"{self.folder}/{load_dir}", partitionBy=self._layout)
        return PreparedLoad(
            self,
            obs.get["rows"],
            {name: f"{self.folder}/{name}" for name in obs.get["partitions"]},
        )

    def _merge_loads(self) -> None:
        """Compact the latest loads while their batch counts are similar.

        Superseded loads left by an interrupted compaction are dropped first.
        """
        while True:
            loads = self._loads()
            if superseded := [
                load for load in loads if any(other.absorbs(load) for other in loads)
            ]:
                self._drop(
                    [partition for load in superseded for partition in loads.pop(load)]
                )
            latest_loads = sorted(loads)[-MERGED_LOADS:]
            if (
                len(latest_loads) < MERGED_LOADS
                or latest_loads[0].batches >= MERGED_LOADS * latest_loads[-1].batches
            ):
                return
            first_batch, last_batch = latest_loads[0].first, latest_loads[-1].last
            if first_batch == last_batch:
                return
            df = self._scan().filter(
                col(LOAD_ID).isin(
                    [load.id for load in loads if load.first >= first_batch]
                )
            )
            self._show(
                self._prepare_load(_get_current_rows(df), first_batch, last_batch)
            )

    def _loads(self) -> dict[_Load, list[str]]:
        loads: dict[_Load, list[str]] = {}
        for partition in self._partitions():
            loads.setdefault(_Load.of(partition), []).append(partition)
        return loads

    def _prepare_delete(self, scope: DataFrame) -> tuple[dict[str, str], list[str]]:
        """Rewrite the partitions that partially match `scope`, and list the fully matched ones to drop."""
        fully_matched = self._partitions_in(scope)
        to_rewrite = [
            partition
            for partition, is_full_match in fully_matched.items()
            if not is_full_match
        ]
        rewrite_dir = make_unique_name("rewrite")
        if to_rewrite:
            existing_df = self._scan().filter(self._partition_name().isin(to_rewrite))
            retained_df = self._gathered(
                anti_join(existing_df, scope, scope.columns), self._partitioning
            )
            retained_df.write.parquet(
                f"{self.folder}/{rewrite_dir}", partitionBy=self._partitioning
            )
        locations = {
            partition: f"{self.folder}/{rewrite_dir}/{partition}"
            for partition in to_rewrite
        }
        return locations, [
            partition
            for partition, is_full_match in fully_matched.items()
            if is_full_match
        ]

    def _partitions_in(self, scope: DataFrame) -> dict[str, bool]:
        """Map each partition with rows matching `scope` to whether all of its rows match."""
        existing_df = self._scan()
        if self.spec.partition_by in scope.columns:
            (dates,) = scope.agg(collect_set(self.spec.partition_by)).first()
            existing_df = existing_df.filter(col(self.spec.partition_by).isin(dates))
        if self.spec.bucket_by in scope.columns:
            (buckets,) = scope.agg(collect_set(self._bucket())).first()
            existing_df = existing_df.filter(col(BUCKET).isin(buckets))
        match_counts = (
            join_summary(
                existing_df,
                scope.distinct().withColumn("_hit", lit(1)),
                scope.columns,
                "left",
            )
            .groupBy(self._partitioning)
            .agg(count("_hit").alias("hits"), count("*").alias("rows"))
        )
        return dict(
            match_counts.filter("hits > 0")
            .select(self._partition_name(), expr("hits = rows"))
            .collect()
        )

    def _conform(self, batch: DataFrame) -> DataFrame:
        schema = self.spark.table(self.name).drop(LOAD_ID, BUCKET).schema
        unknown = [name for name in batch.columns if name not in schema.names]
        if unknown:
            raise ValueError(f"Table {self.name} has no column {', '.join(unknown)}.")
        missing = {
            name: lit(None).cast(schema[name].dataType)
            for name in schema.names
            if name not in batch.columns
        }
        null_checks = {
            name: coalesce(
                quoted(name), raise_error(f"{self.spec.name}.{name} must not be null")
            )
            for name in (*self.spec.required, *self._dates)
        }
        return batch.withColumns(missing).withColumns(null_checks).to(schema)

    def _gathered(self, df: DataFrame, partition_by: list[str]) -> DataFrame:
        # Rebalance to avoid writing one file per task and partition; skewed partitions are still split.
        return df.hint("rebalance", *partition_by) if self._layout else df

    def _bucket(self) -> Column:
        return pmod(
            F.hash(col(self.spec.bucket_by).cast("string")), lit(self.spec.buckets)
        )

    def _scan(self) -> DataFrame:
        # When planning a join, Spark only looks up a catalog table's actual size if there is a partition filter.
        return self.spark.table(self.name).filter(f"{LOAD_ID} IS NOT NULL")

    def _partition_name(self) -> Column:
        """Return each row's partition name in catalog format: `column=value` pairs joined by slashes."""
        return concat_ws("/", *map(_partition_path_segment, self._partitioning))

    def _partitions(self) -> list[str]:
        return [
            row.partition
            for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        ]

    def _drop(self, partitions: Collection[str]) -> None:
        if partitions:
            self.spark.sql(
                f"ALTER TABLE {self.name} DROP {', '.join(map(_partition_clause, partitions))}"
            )


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table like `Table.read`, without requiring its `TableSpec`."""
    return _get_current_rows(spark.table(name))


def load_in_order(
    spark: SparkSession, prepare_steps: Mapping[str, Callable[[], PreparedLoad]]
) -> None:
    """Prepare loads for several tables concurrently, then publish them in the given order.

    Every prepare step sees all tables in their original state. If any step fails, nothing is published.
    """
    for load in run_concurrently(spark, prepare_steps).values():
        load.table.publish(load)


def _build_columns_ddl(spec: TableSpec) -> str:
    if not spec.version:
        return spec.columns
    schema = spec.schema()
    roles = dict.fromkeys(spec.key, _KEY) | {
        name: f"{_VERSION} {index}" for index, name in enumerate(spec.version, 1)
    }
    for name, role in roles.items():
        schema[name].metadata["comment"] = role
    return schema.toDDL()


def _get_current_rows(table_df: DataFrame) -> DataFrame:
    df = table_df.drop(LOAD_ID, BUCKET)
    roles = sorted(
        (column.metadata.get("comment", ""), column.name) for column in df.schema
    )
    key, version = (
        [name for comment, name in roles if comment.startswith(role)]
        for role in (_KEY, _VERSION)
    )
    return last_row_per_key(df, key, version).select(df.columns) if version else df


def _partition_clause(partition: str) -> str:
    pairs = (segment.split("=") for segment in partition.split("/"))
    return (
        "PARTITION (" + ", ".join(f"{name} = '{value}'" for name, value in pairs) + ")"
    )


def _partition_path_segment(name: str) -> Column:
    return concat(lit(f"{name}="), col(name).cast("string"))
