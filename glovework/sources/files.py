"""Read uploaded files from a table or from a folder on any file system Spark supports."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    element_at,
    isnotnull,
    lit,
    octet_length,
    regexp_replace,
    replace,
    split,
    struct,
    url_decode,
    xxhash64,
)

from glovework.functions.dates import file_date
from glovework.functions.text import file_extension
from glovework.operators.versions import last_row_per_key

FILE_KEY = ("drive_id", "folder", "file_name")
UPLOAD_ORDER = ("uploaded_at", "file_id")
# Columns that identify a rejected file in a quarantine record.
FILE_IDENTITY = ("file_id", "drive_id", "file_name")


def read_folder(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    """Read the files in a folder, or a glob of folders, using the schema of the `drive_files` table.

    Paths are parsed as `<drive>/<folder>/<file name>`, or as `<drive>/<file name>` if `folder` is given. Drive
    and file IDs are hashes of their paths.
    """
    raw_df = spark.read.format("binaryFile").load(path)
    non_empty_df = raw_df.select(
        _normalize_uri("_metadata.file_path"),
        col("modificationTime").cast("timestamp_ntz").alias("uploaded_at"),
        "content",
    )
    # Spark lists empty files but returns no rows for them. Add them back so they can be reported.
    paths_df = spark.createDataFrame(
        pa.table({"uri": pa.array(raw_df.inputFiles(), pa.string())})
    ).select(_normalize_uri("uri"))
    empty_files_df = paths_df.join(non_empty_df, "address", "left_anti").withColumn(
        "content", lit(b"")
    )
    segments = split("address", "/")
    return non_empty_df.unionByName(empty_files_df, allowMissingColumns=True).select(
        xxhash64("address").alias("file_id"),
        xxhash64(
            F.slice(segments, 1, array_size(segments) - (1 if folder else 2))
        ).alias("drive_id"),
        (lit(folder) if folder else element_at(segments, -2)).alias("folder"),
        element_at(segments, -1).alias("file_name"),
        "uploaded_at",
        "content",
    )


def get_latest_files(files: DataFrame, folder: str) -> DataFrame:
    """Return the latest upload with non-null content for each file in every drive's `folder`."""
    uploads = files.filter((col("folder") == folder) & isnotnull("content"))
    return last_row_per_key(uploads, FILE_KEY, UPLOAD_ORDER).select(
        *FILE_IDENTITY, "content"
    )


def list_files(files: DataFrame) -> DataFrame:
    """Return one row per file with its latest version, size, extension and the date parsed from its name."""
    upload = struct(
        *UPLOAD_ORDER, octet_length("content").cast("bigint").alias("size_bytes")
    )
    return (
        files.filter(isnotnull("content"))
        .select(*FILE_KEY, upload.alias("upload"))
        .groupBy(*FILE_KEY)
        .agg(count("*").alias("versions"), F.max("upload").alias("current"))
        .select(
            *FILE_KEY,
            "current.file_id",
            "versions",
            "current.uploaded_at",
            "current.size_bytes",
            file_extension("file_name").alias("extension"),
            file_date("file_name").alias("file_date"),
        )
    )


def _normalize_uri(uri_col: str) -> Column:
    """Percent-decode a file URI and normalize its prefix so that `file:/` and `file:///` compare equal."""
    decoded = url_decode(replace(col(uri_col), lit("+"), lit("%2B")))
    return regexp_replace(decoded, r"\A(\w+):/+", "$1:/").alias("address")
