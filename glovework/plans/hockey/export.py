"""Export saved snapshots as plain Parquet files that other tools and the history load can read.

Spark's writer uses one schema per job and generates its own file names. Each snapshot needs its source page's schema
and a dated file name, so tasks write the files with PyArrow. They are read back with Spark's native reader.
"""

from __future__ import annotations

import re
from functools import reduce

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    lit,
    lower,
    posexplode,
    replace,
    struct,
    substring_index,
    transform,
    url_decode,
    when,
)

from glovework.operators.columns import distinct_names
from glovework.operators.reshape import quoted
from glovework.operators.validation import split_by_reason
from glovework.plans.hockey.snapshots import dated_file_name, read_latest_versions
from glovework.runtime import materialize, ensure_parallelism
from glovework.sinks.warehouse import Warehouse
from glovework.sources.decoding import decode_column

QUARANTINE_NAME = "goalie_export"

_FILE_KEY = ["drive_id", "file_name"]
_CELL_SCHEMA = "place string, row_pos bigint, col_pos int, value string"


def export_snapshots(warehouse: Warehouse, output_dir: str) -> DataFrame:
    """Write each day's latest snapshot to `<output_dir>/<drive_id>/goalie_stats_<date>.parquet` and list the files.

    `output_dir` is an absolute path or a URI. Every export overwrites each day's file, with identical content unless a
    newer version was saved, so task retries are idempotent. Snapshots with column names that differ only in case are
    quarantined, because Spark could not read the resulting file.
    """
    name_exprs = {
        "header": distinct_names(col("header")),
        "file_name": dated_file_name(),
    }
    snapshots = read_latest_versions(warehouse).withColumns(name_exprs)
    distinct_lower_names = array_distinct(transform("header", lambda name: lower(name)))
    reject_reason = when(
        array_size(distinct_lower_names) < array_size("header"),
        "column names differ only in case",
    )
    valid_df, rejected_df = split_by_reason(
        materialize(snapshots), _FILE_KEY, reject_reason
    )
    warehouse.quarantine(QUARANTINE_NAME, rejected_df)
    with_paths = ensure_parallelism(valid_df, "file_name").withColumn(
        "path", concat_ws("/", lit(output_dir), *_FILE_KEY)
    )
    write_requests = with_paths.select(
        *_FILE_KEY, "header", struct("path", "header", "rows").alias("snapshot")
    )
    return materialize(
        decode_column(write_requests, "snapshot", "path string", _write_file)
    )


def profile_columns(files: DataFrame) -> DataFrame:
    """Return each exported column's name, counts and first value, using one scan per distinct header."""
    spark = files.sparkSession
    paths_by_header = files.groupBy("header").agg(collect_list("path")).collect()
    scans = [
        (header, spark.read.parquet(*map(_escape_glob, paths)))
        for header, paths in paths_by_header
    ]
    names_by_header = [(header, scan.columns) for header, scan in scans]
    file_schemas = files.join(
        spark.createDataFrame(
            names_by_header, "header array<string>, names array<string>"
        ),
        "header",
    )
    columns = file_schemas.select(
        *_FILE_KEY,
        _relative_path(col("path")),
        posexplode("names").alias("col_pos", "column_name"),
    )
    cell_dfs = [_explode_cells(scan) for _, scan in scans] or [
        spark.createDataFrame([], _CELL_SCHEMA)
    ]
    all_cells = reduce(lambda acc, df: acc.union(df), cell_dfs)
    profiles = all_cells.groupBy("place", "col_pos").agg(
        count("*").alias("row_count"),
        count("value").alias("filled"),
        count_distinct("value").alias("distinct_values"),
        F.max(when(col("row_pos") == 0, col("value"))).alias("first_value"),
    )
    count_columns = ["row_count", "filled", "distinct_values"]
    profiled_df = columns.join(profiles, ["place", "col_pos"], "left").fillna(
        0, count_columns
    )
    return profiled_df.select(
        *_FILE_KEY, "col_pos", "column_name", *count_columns, "first_value"
    )


def _explode_cells(scan: DataFrame) -> DataFrame:
    metadata = scan.metadataColumn("_metadata")
    path = url_decode(replace(metadata["file_path"], lit("+"), lit("%2B")))
    cells = posexplode(array(*map(quoted, scan.columns))).alias("col_pos", "value")
    return scan.select(
        _relative_path(path), metadata["row_index"].alias("row_pos"), cells
    )


def _relative_path(path: Column) -> Column:
    """Return the parent directory and file name, which do not depend on the file system's path prefix."""
    return substring_index(path, "/", -2).alias("place")


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _write_file(snapshot: dict) -> list[dict]:
    filesystem, path = FileSystem.from_uri(snapshot["path"])
    columns = list(zip(*snapshot["rows"])) or [()] * len(snapshot["header"])
    table = pa.table(
        [pa.array(column, pa.string()) for column in columns], snapshot["header"]
    )
    filesystem.create_dir(path.rpartition("/")[0])
    pq.write_table(table, path, filesystem=filesystem)
    return [{"path": snapshot["path"]}]
