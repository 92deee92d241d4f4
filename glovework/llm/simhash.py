"""Near-duplicate detection using SimHash with pigeonring filtering (Qin and Xiao, 2018).

The fingerprint bits are split into m segments arranged in a ring. If two fingerprints differ in at most t bits, some
segment starts a chain whose first l segments differ in at most l * t / m bits, for every l. With m = 2t + 1 the first
two segments of that chain match exactly and serve as the bucket key. Longer chains prune candidates within a bucket.

The key bits are fixed within a bucket, so the remaining bits form a smaller ring with the same guarantee. Oversized
buckets are split recursively on that ring without losing any matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    collect_set,
    create_map,
    lit,
    posexplode,
    row_number,
    struct,
)

from glovework.llm.texts import (
    limit_arrow_batch_bytes,
    row_hash,
    sanitized_text,
    with_fields,
)
from glovework.operators.components import connected_components
from glovework.operators.joins import join_summary
from glovework.runtime import make_task_function, stage, make_unique_name

_SEED = 42
_SHINGLE_BATCH_SIZE = 65_535
_BUCKET_KEYS = ("settled", "start", "key")


@dataclass(frozen=True)
class Pigeonring:
    """Segment layout and per-chain distance thresholds for a maximum Hamming distance."""

    max_distance: int

    @property
    def segments(self) -> int:
        return 2 * self.max_distance + 1

    @property
    def budgets(self) -> list[int]:
        """Maximum number of differing bits for each chain length, from one segment to the full ring."""
        return [
            length * self.max_distance // self.segments
            for length in range(1, self.segments + 1)
        ]

    def chain_masks(self, fixed_mask: int, start: int) -> np.ndarray:
        """Return a bitmask per chain length from segment `start`, on the ring of bits not in `fixed_mask`."""
        bits = [1 << bit for bit in range(64) if not fixed_mask >> bit & 1]
        bounds = [
            len(bits) * segment // self.segments for segment in range(self.segments + 1)
        ]
        masks = [sum(bits[begin:end]) for begin, end in zip(bounds, bounds[1:])]
        return np.array(
            list(accumulate(masks[start:] + masks[:start])), dtype=np.uint64
        )

    def key_masks(self, fixed_mask: int) -> list[int]:
        """Return the bucket key mask per start segment: `fixed_mask` plus the longest chain that must match exactly."""
        last_exact_index = self.budgets.count(0) - 1
        chains = [
            self.chain_masks(fixed_mask, start).view(np.int64)
            for start in range(self.segments)
        ]
        return [fixed_mask | int(chain[last_exact_index]) for chain in chains]


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_size: int = 1024,
) -> DataFrame:
    """Return each input row's `doc_id`, 64-bit `fingerprint` and `component_id` (the smallest id in its group).

    Fingerprints within Hamming distance `max_distance` are grouped transitively. A-Z is lowercased and texts are not
    truncated. A text shorter than a shingle counts as one shingle; null or empty text gets fingerprint zero and is
    matched normally. A bit set in exactly half of the shingles is 0. Duplicate rows are preserved. Rows with null ids
    are matched too, but `component_id` is null only if every id in the group is null. Other columns are ignored, and
    empty input gives empty output. `bucket_size` bounds the work per bucket and does not affect the result.
    """
    grouped = _assign_groups(docs, shingle_words, max_distance, bucket_size)
    return grouped.select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_size: int = 1024,
) -> DataFrame:
    """Keep the row with the smallest id in each `find_near_duplicate_groups` group, preserving all columns.

    Null ids sort last, and exact duplicates are reduced to one row.
    """
    key_col = make_unique_name("key")
    row_num_col = make_unique_name("copy")
    grouped = _assign_groups(docs, shingle_words, max_distance, bucket_size)
    canonical_keys = grouped.filter("row_hash = first.row_hash").select(
        struct("doc_id", "row_hash").alias(key_col)
    )
    canonical_docs = docs.withColumn(
        key_col, struct("doc_id", row_hash().alias("row_hash"))
    ).join(canonical_keys, key_col, "left_semi")
    ranked = canonical_docs.withColumn(
        row_num_col, row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    )
    return ranked.filter(col(row_num_col) == 1).drop(key_col, row_num_col)


def with_fingerprint(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a SimHash `fingerprint` column: the bitwise strict majority of the word shingles' XXH64 hashes."""
    fingerprint_fn = make_task_function(
        _compute_fingerprint, shingle_words=shingle_words
    )
    return with_fields(
        docs, sanitized_text().cast("binary"), fingerprint_fn, "fingerprint long"
    )


def find_fingerprint_links(
    fingerprints: DataFrame, max_distance: int = 2, bucket_size: int = 1024
) -> DataFrame:
    """Return edges (`fingerprint`, `other`) with the same connected components as all pairs within `max_distance`.

    Edges connect distinct fingerprints, and each bucket emits fewer edges than it has members.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("The distance must be between 0 and 31 bits.")
    ring = Pigeonring(max_distance)
    pending, fixed_masks, finished = (
        fingerprints.select("fingerprint", lit(0).cast("long").alias("settled")),
        [0],
        [],
    )
    while fixed_masks:
        members = stage(
            _candidate_buckets(
                pending, {mask: ring.key_masks(mask) for mask in fixed_masks}
            )
        )
        should_split = (col("size") > bucket_size) & (
            64 - bit_count("mask") >= ring.segments
        )
        finished.append(members.filter(~should_split))
        pending = (
            members.filter(should_split)
            .select("fingerprint", col("mask").alias("settled"))
            .distinct()
        )
        # Safe to collect: the number of masks is bounded by the ring layout, regardless of data size.
        fixed_masks = [
            row.mask
            for row in members.filter(should_split).select("mask").distinct().collect()
        ]
    buckets = (
        reduce(DataFrame.union, finished)
        .groupBy(*_BUCKET_KEYS)
        .agg(collect_set("fingerprint").alias("members"))
    )
    limit_arrow_batch_bytes(fingerprints.sparkSession)
    return buckets.drop("key").mapInArrow(
        make_task_function(_link_buckets, ring=ring), "fingerprint long, other long"
    )


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return each row's id, hash and fingerprint, plus the id and hash of its group's canonical row in `first`."""
    hashed = with_fingerprint(
        docs.select("doc_id", "text", row_hash().alias("row_hash")), shingle_words
    )
    doc_hashes = stage(hashed.drop("text"))
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "row_hash")
    fingerprints = stage(
        doc_hashes.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components = connected_components(
        find_fingerprint_links(fingerprints, max_distance, bucket_size),
        "fingerprint",
        "other",
    )
    linked = stage(
        fingerprints.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint"
        )
    )
    canonical_rows = linked.groupBy("component").agg(
        F.min("first").alias("first_linked")
    )
    canonical_lookup = join_summary(linked, canonical_rows, ["component"]).select(
        "fingerprint", "first_linked"
    )
    groups = fingerprints.join(canonical_lookup, "fingerprint", "left")
    return join_summary(
        doc_hashes,
        groups.select("fingerprint", coalesce("first_linked", "first").alias("first")),
        ["fingerprint"],
    )


def _candidate_buckets(
    pending: DataFrame, key_masks: dict[int, list[int]]
) -> DataFrame:
    """Assign each fingerprint to one bucket per start segment, add the bucket `size` and drop singleton buckets."""

    def lit_long(value: int) -> Column:
        return lit(value).cast("long")

    entries = [
        part
        for fixed_mask, masks in key_masks.items()
        for part in (lit_long(fixed_mask), array(*map(lit_long, masks)))
    ]
    exploded = pending.select(
        "*", posexplode(create_map(*entries)[col("settled")]).alias("start", "mask")
    )
    keyed = exploded.withColumn("key", col("fingerprint").bitwiseAND(col("mask")))
    return join_summary(
        keyed,
        keyed.groupBy(*_BUCKET_KEYS).agg(F.count("*").alias("size")).filter("size > 1"),
        _BUCKET_KEYS,
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> tuple[int]:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*[words[offset:] for offset in range(min(shingle_words, len(words)))]),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), dtype=">u8"
    )
    bit_counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return (
        int.from_bytes(
            np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
        ),
    )


def _link_buckets(
    batches: Iterator[pa.RecordBatch], ring: Pigeonring
) -> Iterator[pa.RecordBatch]:
    """Run union-find on each batch and link each fingerprint to the smallest one in its local component."""
    for batch in batches:
        parents: dict[int, int] = {}
        for pair in _find_close_pairs(batch, ring):
            min_root, max_root = sorted(_find_root(parents, member) for member in pair)
            if min_root != max_root:
                parents[max_root] = min_root
        roots = [_find_root(parents, member) for member in parents]
        yield pa.record_batch(
            {
                "fingerprint": pa.array(parents, pa.int64()),
                "other": pa.array(roots, pa.int64()),
            }
        )


def _find_close_pairs(
    batch: pa.RecordBatch, ring: Pigeonring
) -> Iterator[tuple[int, int]]:
    """Yield same-bucket pairs within the maximum distance, vectorized across buckets one offset at a time."""
    members = batch["members"].flatten().to_numpy()
    sizes = batch["members"].value_lengths().to_numpy()
    bucket_ends = np.repeat(np.cumsum(sizes), sizes)
    layouts, layout_ids = np.unique(
        np.column_stack([batch["settled"], batch["start"]]), axis=0, return_inverse=True
    )
    chains = np.array([ring.chain_masks(*layout) for layout in layouts.tolist()]).T
    layout_ids = np.repeat(layout_ids.ravel(), sizes)
    # The bucket key already covers zero-threshold chains. The last chain spans the ring: the full Hamming check.
    checks = [
        (masks, threshold)
        for masks, threshold in zip(chains, ring.budgets)
        if threshold
    ]
    indices = np.arange(len(members))
    for offset in count(1):
        indices = indices[indices + offset < bucket_ends[indices]]
        if not len(indices):
            return
        candidates = indices
        diff_bits = (members[indices] ^ members[indices + offset]).view(np.uint64)
        for masks, threshold in checks:
            within_threshold = (
                np.bitwise_count(diff_bits & masks[layout_ids[candidates]]) <= threshold
            )
            candidates = candidates[within_threshold]
            diff_bits = diff_bits[within_threshold]
        yield from zip(
            members[candidates].tolist(), members[candidates + offset].tolist()
        )


def _find_root(parents: dict[int, int], member: int) -> int:
    while member in parents:
        parents[member] = parents.get(parents[member], parents[member])
        member = parents[member]
    return member
