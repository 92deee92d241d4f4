"""CSV archives that can be read back without data loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, explode, get, lit, when
from pyspark.sql.types import StructType

from glovework.runtime import make_unique_name
from glovework.sources.delimited import header_record, parse_csv
from glovework.sources.files import read_folder

# Shared read and write options: escape quotes by doubling, and preserve whitespace and full timestamp precision.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# Stop Hadoop from writing hidden checksum files next to exports on a mounted disk. Other file systems ignore this.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}
# Multiline CSV files are not splittable, so limit their size: each is read by a single task.
_ROWS_PER_FILE = 100_000


def write_archive(
    df: DataFrame,
    root: str,
    prefix: str,
    *,
    separator: str = ",",
    partition_by: str | None = None,
) -> str:
    """Write `df` as CSV files with a header to a new folder under `root`, and return its path.

    Earlier exports are kept. With `partition_by`, the output is partitioned into one sub-folder per column value.
    """
    path = f"{root.rstrip('/')}/{make_unique_name(prefix)}"
    writer = df.write.options(
        **_CSV_OPTIONS, **_NO_CHECKSUM_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE
    )
    (writer.partitionBy(partition_by) if partition_by else writer).csv(
        path, sep=separator, quoteAll=True
    )
    return path


def read_archive(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    separator: str = ",",
    skip_lines: int = 0,
) -> DataFrame:
    """Read CSV files with the given `schema`, skipping `skip_lines` lines before the header in each file.

    Empty fields become null. The read fails if a header does not match the schema or a value cannot be cast.
    """
    if not skip_lines:
        reader = spark.read.options(**_CSV_OPTIONS).schema(schema)
        return reader.csv(
            path, sep=separator, multiLine=True, enforceSchema=False, mode="FAILFAST"
        )

    # Spark's built-in CSV reader cannot skip leading lines in each file.
    files = parse_csv(
        read_folder(spark, path), delimiter=separator, skip_lines=skip_lines
    )
    error = coalesce(
        "problem", when(header_record() != lit(schema.names), "unexpected header")
    )
    raise_error = F.raise_error(concat_ws(": ", "file_name", error))
    records = files.select(
        explode(when(error.isNull(), col("rows")).otherwise(raise_error)).alias("texts")
    )
    return records.select(
        [
            get("texts", i).cast(field.dataType).alias(field.name)
            for i, field in enumerate(schema)
        ]
    )
