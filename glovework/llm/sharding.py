"""Size-bounded sharding with extendible hashing (Fagin et al., 1979), using only the DataFrame API.

A bucket holds the documents whose hash starts with its prefix, and only a bucket over the limit splits on the next bit.
Shard assignments are therefore stable as the corpus grows: a document moves only when its own shard splits.

A bucket id is a 1 bit followed by the hash prefix: the root bucket is 1, and bucket n splits into 2n and 2n + 1.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
)

from glovework.llm.texts import row_hash
from glovework.runtime import stage, make_unique_name

MAX_SHARD_BYTES = 64 << 20

_HASH_BITS = 62
# Number of split levels resolved in each pass over the hashes.
_BITS_PER_PASS = 8


def build_shard_directory(
    docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES
) -> DataFrame:
    """Return one row per non-empty shard: `shard_id`, `depth`, `shard_docs`, `shard_bytes` and `oversized`."""
    pending = stage(
        docs.select(
            _deepest_bucket_id().alias("address"), text_bytes().alias("n_bytes")
        )
    )
    shards = []
    for resolved_depth in range(0, _HASH_BITS, _BITS_PER_PASS):
        max_depth = min(resolved_depth + _BITS_PER_PASS, _HASH_BITS)
        buckets = stage(
            _build_buckets(
                pending,
                resolved_depth + 1 if resolved_depth else 0,
                max_depth,
                max_bytes,
            )
        )
        shards.append(buckets.filter(~col("splits")))
        buckets_to_split = buckets.filter(col("splits") & (col("depth") == max_depth))
        if buckets_to_split.isEmpty():
            break
        in_bucket = _bucket_at_depth(col("address"), max_depth) == col("shard_id")
        pending = stage(pending.join(buckets_to_split, in_bucket, "left_semi"))
    oversized = (col("shard_bytes") > max_bytes).alias("oversized")
    return reduce(DataFrame.union, shards).select(
        "shard_id", "depth", "shard_docs", "shard_bytes", oversized
    )


def assign_shards(docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES) -> DataFrame:
    """Join each row to its `build_shard_directory` entry, limiting each shard to `max_bytes` of UTF-8 text.

    The limit is inclusive. The hash covers both id and text, so duplicate texts and rows with duplicate or null ids are
    spread across shards. A single document or a set of identical rows cannot be split: if it exceeds the limit, it gets
    its own shard, flagged `oversized`. Null and empty texts count as zero bytes. Input columns that share a name with a
    directory column are overwritten, all others pass through, and empty input gives empty output.
    """
    directory = build_shard_directory(docs, max_bytes)
    # With about one slot per shard, a shallow shard spans several slots and the few deep shards share one.
    global_depth = directory.count().bit_length()
    first_address = expr(f"shiftleft(shard_id, {_HASH_BITS} - depth)")
    last_address = first_address + expr(f"shiftleft(1L, {_HASH_BITS} - depth) - 1")
    slots = sequence(
        _bucket_at_depth(first_address, global_depth),
        _bucket_at_depth(last_address, global_depth),
    )
    entry_col = make_unique_name("entry")
    slot_col = make_unique_name("slot")
    address_col = make_unique_name("address")
    slot_lookup = stage(
        directory.select(struct("*").alias(entry_col), explode(slots).alias(slot_col))
    )
    in_slot = _bucket_at_depth(col(address_col), global_depth) == col(slot_col)
    in_shard = (
        _bucket_at_depth(col(address_col), col(entry_col).depth)
        == col(entry_col).shard_id
    )
    joined = docs.withColumn(address_col, _deepest_bucket_id()).join(
        slot_lookup, in_slot & in_shard
    )
    return joined.withColumns(
        {name: col(entry_col)[name] for name in directory.columns}
    ).drop(entry_col, slot_col, address_col)


def write_shards(
    docs: DataFrame, output_dir: str, max_bytes: int = MAX_SHARD_BYTES
) -> DataFrame:
    """Write the output of `assign_shards` to a new `output_dir`, one Parquet file per shard, and read it back."""
    assigned = assign_shards(docs, max_bytes)
    assigned.repartition("shard_id").write.partitionBy("shard_id").parquet(output_dir)
    return docs.sparkSession.read.schema(assigned.schema).parquet(output_dir)


def text_bytes() -> Column:
    """Return the text size in bytes that counts towards the shard limit, or 0 for null text."""
    return coalesce(octet_length("text"), lit(0)).cast("long")


def _deepest_bucket_id() -> Column:
    """Return the row's bucket id at the maximum depth."""
    return shiftrightunsigned(row_hash(), 64 - _HASH_BITS).bitwiseOR(
        lit(1 << _HASH_BITS)
    )


def _bucket_at_depth(address: Column, depth: Column | int) -> Column:
    return call_function("shiftright", address, _HASH_BITS - lit(depth))


def _build_buckets(
    pending: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Return the buckets in the depth range that are the root or whose parent split, each with a `splits` flag."""

    def should_split(size: Column, min_address: Column, max_address: Column) -> Column:
        return (size > max_bytes) & (min_address != max_address)

    leaf_stats = pending.groupBy(
        _bucket_at_depth(col("address"), max_depth).alias("cell")
    ).agg(
        count("*").alias("docs"),
        F.sum("n_bytes").alias("bytes"),
        F.min("address").alias("least"),
        F.max("address").alias("greatest"),
    )
    stats_by_depth = leaf_stats.withColumn(
        "depth", explode(sequence(lit(min_depth), lit(max_depth)))
    )
    buckets = stats_by_depth.groupBy(
        _bucket_at_depth(col("least"), col("depth")).alias("shard_id"), "depth"
    ).agg(
        F.sum("docs").alias("shard_docs"),
        F.sum("bytes").alias("shard_bytes"),
        F.min("least").alias("least"),
        F.max("greatest").alias("greatest"),
    )
    parent_window = Window.partitionBy(shiftright("shard_id", 1))
    parent_splits = should_split(
        F.sum("shard_bytes").over(parent_window),
        F.min("least").over(parent_window),
        F.max("greatest").over(parent_window),
    )
    return buckets.withColumns(
        {
            "exists": parent_splits | (col("depth") == 0),
            "splits": should_split(col("shard_bytes"), col("least"), col("greatest")),
        }
    ).filter(col("exists"))
