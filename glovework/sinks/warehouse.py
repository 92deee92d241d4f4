"""A catalog database of target tables, each with a quarantine table for rejected records."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from glovework.operators.reshape import quoted
from glovework.operators.validation import VALIDATION_ERROR_COLUMNS, ValidationResult
from glovework.runtime import run_concurrently, make_scratch_path, make_unique_name
from glovework.sinks.table import Derivation, Table, TableSpec, read_catalog_table

log = logging.getLogger(__name__)


class Warehouse:
    """A catalog database of target tables, created (at `location`, if given) if it does not exist."""

    def __init__(
        self, spark: SparkSession, database: str, location: str | None = None
    ) -> None:
        self.spark = spark
        self.database = database
        create_sql = f"CREATE DATABASE IF NOT EXISTS {quoted(database)}"
        if location:
            spark.sql(f"{create_sql} LOCATION ?", [location])
        else:
            spark.sql(create_sql)
        self.location = spark.catalog.getDatabase(database).locationUri

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch directory, for trial runs."""
        return cls(
            spark, make_unique_name("glovework"), make_scratch_path(spark, "warehouse")
        )

    def table(self, spec: TableSpec) -> Table:
        """Return the table for `spec`, creating it if needed."""
        self._finish_swap(spec.name)
        return Table(self.spark, self.database, spec, f"{self.location}/{spec.name}")

    def has(self, name: str) -> bool:
        """Return whether a table exists."""
        self._finish_swap(name)
        return self.spark.catalog.tableExists(quoted(self.database, name))

    def read(self, name: str) -> DataFrame:
        """Read a table by name."""
        self._finish_swap(name)
        return read_catalog_table(self.spark, quoted(self.database, name))

    def folders_in_use(self, name: str) -> list[str]:
        """List a table's active data directories. When no load is running, its files elsewhere are orphaned."""
        return sorted(
            {path.rpartition("/")[0] for path in self.read(name).inputFiles()}
        )

    def quarantine(self, name: str, errors_df: DataFrame) -> int:
        """Write deduplicated validation errors to `<name>_quarantine` and return the number of new ones."""
        columns = ", ".join(f"{column} string" for column in VALIDATION_ERROR_COLUMNS)
        table = self.table(
            TableSpec(f"{name}_quarantine", columns, key=VALIDATION_ERROR_COLUMNS)
        )
        inserted_count = table.insert_missing(errors_df.distinct())
        if inserted_count:
            log.warning("%d new faults in %s", inserted_count, table.name)
        return inserted_count

    def append(self, spec: TableSpec, batch: ValidationResult) -> int:
        """Append a batch, quarantine its errors, and return the number of rows written."""
        return self._load(spec, batch, Table.append)

    def insert_missing(
        self, spec: TableSpec, batch: ValidationResult, derive: Derivation | None = None
    ) -> int:
        """Insert rows with new keys, applying `derive` if given; quarantine errors and return the inserted count."""
        return self._load(spec, batch, partial(Table.insert_missing, derive=derive))

    def replace_all(self, spec: TableSpec, batch: ValidationResult) -> int:
        """Overwrite a table with a batch, quarantine its errors, and return the number of rows written."""
        return self._load(spec, batch, Table.replace_all)

    def replace_where(
        self, spec: TableSpec, scope: DataFrame, batch: ValidationResult
    ) -> int:
        """Replace rows matching `scope` with a batch, quarantine its errors, and return the number of rows written."""
        return self._load(spec, batch, lambda table, df: table.replace_where(scope, df))

    def recreate(
        self, name: str, df: DataFrame, *, only_if_missing: bool = False
    ) -> None:
        """Drop a table and recreate it from `df`, regardless of its previous schema.

        The data is first written to a staging table in a separate directory, so `df` may be derived from the
        target table, and a failure while computing it leaves the target unchanged. The staging table is then renamed
        to `<name>__successor`. If the run is interrupted after that, the next access to the table completes the swap.
        """
        if only_if_missing and self.has(name):
            return
        staging_table = self.table(
            TableSpec(make_unique_name(name), df.schema.toNullable().toDDL())
        )
        try:
            staging_table.append(df)
        except Exception:
            self.spark.sql(f"DROP TABLE {staging_table.name}")
            raise
        self._finish_swap(name)
        self.spark.sql(
            f"ALTER TABLE {staging_table.name} RENAME TO {self._successor(name)}"
        )
        self._finish_swap(name)

    def retype_column(self, name: str, column: str, cast_expr: Column) -> None:
        """Rewrite a table with `column` replaced by `cast_expr`, preserving its name and the column order."""
        self.recreate(name, self.read(name).withColumn(column, cast_expr))

    def _successor(self, name: str) -> str:
        return quoted(self.database, f"{name}__successor")

    def _finish_swap(self, name: str) -> None:
        if self.spark.catalog.tableExists(self._successor(name)):
            self.spark.sql(f"DROP TABLE IF EXISTS {quoted(self.database, name)}")
            self.spark.sql(
                f"ALTER TABLE {self._successor(name)} RENAME TO {quoted(self.database, name)}"
            )

    def _load(
        self,
        spec: TableSpec,
        batch: ValidationResult,
        write: Callable[[Table, DataFrame], int],
    ) -> int:
        steps = {
            spec.name: partial(write, self.table(spec), batch.rows),
            "quarantine": partial(self.quarantine, spec.name, batch.faults),
        }
        return run_concurrently(self.spark, steps)[spec.name]
