"""Exact substring deduplication across documents by merging per-shard Burrows-Wheeler transforms (BWTs).

A *window* is a substring of `min_bytes` bytes. A global merge would shuffle the corpus once per byte of a window,
so the windows are first partitioned into *groups* that can be merged independently, each within one task:

1. Each window selects a substring as its *anchor*, based only on content. Identical windows select identical anchors,
   and adjacent windows usually share one. Each shard lists its distinct anchors.
2. Anchors found in multiple documents are assigned a group; windows with any other anchor cannot be duplicates. Anchors
   whose first occurrences are close together share a group, so a duplicated passage is not fragmented.
3. Each shard builds one BWT per group from its distinct text segments.
4. Each group merges the BWTs from its shards. Rows that share a full window form an interval, and that window is
   marked as a duplicate in every document of the interval except the earliest.
5. Hot anchors, which occur too often for one group, are salted across several. Their remaining windows, now one per
   group, are shuffled by hash for a second deduplication pass.
6. Each shard removes the duplicate windows from its texts.

Hashes are used only for partitioning; duplicates are confirmed by comparing bytes. Records are shuffled in batches, one
Spark row per sender and receiver with one binary column per field, and the texts are shuffled once.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from glovework.llm.bwt import (
    END_MARKER,
    run_start_mask,
    uint64_windows,
    merge_bwts,
    build_bwts,
)
from glovework.llm.texts import apply_per_group, row_hash, sanitized_text

_FIELD_TYPES = {
    "anchor": np.uint32,
    "start": np.uint32,
    "copies": np.uint32,
    "several_docs": np.bool_,
    "group": np.int64,
    "symbols": np.uint8,
    "string": np.uint32,
    "doc_id": np.int64,
    "place": np.int64,
    "length": np.uint32,
    "window": np.uint8,
}
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"

# Use many small groups so that each merge fits in the CPU cache.
_GROUPS_PER_SHARD = 32
# Anchors in the same block of 2 ** bits bytes share a group. Frequent anchors use smaller blocks to limit skew.
_COPIES_STEPS = np.array([64, 1024])
_STRETCH_BITS = np.array([12, 9, 6])
_WINDOWS_AT_ONCE = 1 << 15
_SORTED_AT_ONCE = 1 << 16
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_DOC_ID = np.iinfo(np.int64).max
_NONE = -1


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    shard_bytes: int = 8 << 20,
    group_copies: int = 1 << 15,
) -> DataFrame:
    """Remove every substring of at least `min_bytes` UTF-8 bytes that also occurs in a document with a smaller id.

    Returns one row per input row: `doc_id`, `n_bytes`, the maximal `removed` spans (`start`, `end` in bytes, end
    exclusive) and the `kept` bytes. A span may end mid-character, so `kept` is binary. Matches are found in the original
    input and never cross documents. Null texts are treated as empty, and long texts are not truncated. Rows with the
    same id are not deduplicated against each other, and null ids sort last. Other columns are ignored, and empty input
    gives empty output. `shard_bytes` and `group_copies` bound per-task memory and do not affect the result.
    """
    if not 10 <= min_bytes <= _WINDOWS_AT_ONCE:
        raise ValueError(f"min_bytes must be between 10 and {_WINDOWS_AT_ONCE}.")
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_shards = max(
        math.ceil(total_bytes / shard_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    steps = _DedupSteps(min_bytes, num_shards, group_copies)

    def group_by_receiver(df: DataFrame) -> GroupedData:
        return df.repartition(num_shards, "to").groupBy("to")

    def shard_docs() -> GroupedData:
        shard_id = pmod(row_hash(), lit(num_shards))
        data = sanitized_text().cast("binary")
        return group_by_receiver(
            docs.select(
                shard_id.alias("to"),
                col("doc_id").cast("long").alias("id"),
                data.alias("data"),
            )
        )

    def apply_and_shuffle(
        grouped: GroupedData | PandasCogroupedOps,
        step: Callable[..., pa.Table],
        *fields: str,
    ) -> GroupedData:
        schema = ", ".join(
            ["sender long", "to long", *(f"{field} binary" for field in fields)]
        )
        return group_by_receiver(apply_per_group(grouped, step, schema))

    anchors = apply_and_shuffle(
        shard_docs(), steps.list_anchors, "anchor", "start", "copies", "several_docs"
    )
    groups = apply_and_shuffle(anchors, steps.assign_groups, "start", "group")
    bwts = apply_and_shuffle(
        shard_docs().cogroup(groups),
        steps.transform_pieces,
        "string",
        "doc_id",
        "start",
        "symbols",
    )
    merge_results = apply_and_shuffle(
        bwts, steps.merge_group, "place", "length", "doc_id", "window"
    )
    duplicate_spans = apply_and_shuffle(
        merge_results, steps.settle_survivors, "place", "length"
    )
    return apply_per_group(
        shard_docs().cogroup(duplicate_spans), steps.cut_texts, _RESULT_SCHEMA
    )


class _Shard:
    """A shard's documents in deterministic order, concatenated into `text` with `END_MARKER` after each one."""

    def __init__(self, rows: pa.Table) -> None:
        rows = rows.sort_by([("id", "ascending"), ("data", "ascending")])
        self.ids = rows["id"]
        self.documents = rows["data"].to_pylist()
        self.starts = np.cumsum(
            [0, *(len(document) + 1 for document in self.documents)]
        )
        # Byte 255 never occurs in UTF-8, so adding one wraps it to the end marker and keeps all other bytes distinct.
        self.text = np.frombuffer(
            b"\xff".join([*self.documents, b""]), dtype=np.uint8
        ) + np.uint8(1)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, positions, side="right") - 1

    def id_at(self, positions: np.ndarray) -> np.ndarray:
        return self.ids.fill_null(_MAX_DOC_ID).to_numpy()[self.row_at(positions)]


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows: those starting in [`start`, `stop`) share an anchor with the given `hash`."""

    start: np.ndarray
    stop: np.ndarray
    hash: np.ndarray


@dataclass(frozen=True)
class _DedupSteps:
    """Executor-side steps. `place` is a global position: shard id in the high 32 bits, text offset in the low 32."""

    width: int
    shards: int
    group_copies: int

    def list_anchors(self, shard_id: int, rows: pa.Table) -> pa.Table:
        shard = _Shard(rows)
        runs = _find_anchor_runs(shard, self.width)
        order = np.argsort(runs.hash)
        anchor_starts = np.flatnonzero(run_start_mask(runs.hash[order]))
        first = np.minimum.reduceat(order, anchor_starts)
        last = np.maximum.reduceat(order, anchor_starts)
        row_idx = shard.row_at(runs.start)
        hashes = runs.hash[first]
        return _pack(
            shard_id,
            self._receiver(hashes),
            anchor=hashes,
            start=runs.start[first],
            copies=np.diff(anchor_starts, append=len(order)),
            several_docs=row_idx[first] != row_idx[last],
        )

    def assign_groups(self, partition_id: int, batches: pa.Table) -> pa.Table:
        """Send each shared anchor's group id to the shards that contain it. Odd group ids mark salted anchors."""
        batches = batches.sort_by("sender")
        anchors = _unpack(batches, "anchor").astype(np.uint64)
        sort_keys = np.sort(anchors << 32 | np.arange(len(anchors), dtype=np.uint64))
        order = (sort_keys & 0xFFFFFFFF).astype(np.intp)
        is_start = run_start_mask(sort_keys >> 32)
        is_shared = (
            ~(is_start & np.append(is_start[1:], True))
            | _unpack(batches, "several_docs")[order]
        )
        order = order[is_shared]
        is_start = is_start[is_shared]
        shard_ids = _record_senders(batches, "start")[order]
        starts = _unpack(batches, "start")[order]
        counts = _unpack(batches, "copies")[order].astype(np.int64)

        anchor_starts = np.flatnonzero(is_start)
        anchor_idx = np.cumsum(is_start) - 1
        totals = np.add.reduceat(counts, anchor_starts)
        prefix_sums = np.cumsum(counts) - counts
        block_bits = _STRETCH_BITS[np.searchsorted(_COPIES_STEPS, totals)]
        block_hashes = _combine_hashes(
            shard_ids[anchor_starts], starts[anchor_starts] >> block_bits, block_bits
        )
        salts = (
            prefix_sums - prefix_sums[anchor_starts][anchor_idx]
        ) // self.group_copies
        group_ids = (
            _combine_hashes(block_hashes[anchor_idx], salts)
            % (self.shards * _GROUPS_PER_SHARD)
        ).astype(np.int64)
        return _pack(
            partition_id,
            shard_ids,
            start=starts,
            group=2 * group_ids + (totals > self.group_copies)[anchor_idx],
        )

    def transform_pieces(
        self, shard_id: int, rows: pa.Table, batches: pa.Table
    ) -> pa.Table:
        """Build one BWT per group from the shard's distinct segments, with each segment's string id, doc id and start."""
        shard = _Shard(rows)
        group_ids, starts, ends = self._pieces(shard, batches)
        text, segment_to_id = shard.text.tobytes(), {}
        segments = zip(group_ids.tolist(), starts.tolist(), ends.tolist())
        string_ids = [
            segment_to_id.setdefault((group_id, text[start:end]), len(segment_to_id))
            for group_id, start, end in segments
        ]
        string_groups = np.array(
            [group_id for group_id, _ in segment_to_id], dtype=np.int64
        )
        joined = np.frombuffer(
            bytes([END_MARKER]).join([*(segment for _, segment in segment_to_id), b""]),
            dtype=np.uint8,
        )
        offsets = np.append(0, np.flatnonzero(joined == END_MARKER) + 1)

        group_starts = np.flatnonzero(run_start_mask(string_groups))
        chunk_bounds = [
            *group_starts[run_start_mask(offsets[group_starts] // _SORTED_AT_ONCE)],
            len(segment_to_id),
        ]
        symbols = np.empty_like(joined)
        ranks = np.empty(len(segment_to_id), dtype=np.int64)
        for start, end in zip(chunk_bounds, chunk_bounds[1:]):
            chunk = slice(offsets[start], offsets[end])
            symbols[chunk], order = build_bwts(joined[chunk], string_groups[start:end])
            ranks[start + order] = np.arange(start, end)
        ranks -= np.searchsorted(string_groups, string_groups)
        packed = _pack(
            shard_id,
            group_ids,
            string=ranks[string_ids],
            doc_id=shard.id_at(starts),
            start=starts,
        )
        return packed.append_column(
            "symbols",
            _to_binary_array(symbols, np.append(offsets[group_starts], len(symbols))),
        )

    def merge_group(self, group_id: int, batches: pa.Table) -> pa.Table:
        """Merge a group's BWTs and emit duplicate spans per shard. Salted groups also emit their remaining windows."""
        symbols = _unpack(batches, "symbols")
        sizes = _record_counts(batches, "symbols")
        string_counts = np.add.reduceat(
            symbols == END_MARKER, np.cumsum(sizes) - sizes, dtype=np.int64
        )
        string_ids = _unpack(batches, "string") + np.repeat(
            np.cumsum(string_counts) - string_counts, _record_counts(batches, "string")
        )
        doc_ids = _unpack(batches, "doc_id")
        global_starts = _record_senders(batches, "start") << 32 | _unpack(
            batches, "start"
        )
        min_doc_ids = np.full(string_counts.sum(), _MAX_DOC_ID)
        np.minimum.at(min_doc_ids, string_ids, doc_ids)

        merged = merge_bwts(symbols, sizes, self.width)
        string_lengths = np.bincount(merged.string) - 1
        string_starts = np.cumsum(string_lengths + 1) - (string_lengths + 1)
        positions = string_starts[merged.string] + merged.offset
        is_duplicate = np.empty(len(symbols), dtype=bool)
        is_duplicate[positions] = _has_earlier_doc(
            min_doc_ids[merged.string], merged.shares < self.width
        )

        # The interval check applies to each string's earliest document. In later ones the whole string is a duplicate.
        is_later_doc = doc_ids > min_doc_ids[string_ids]
        window_counts = np.where(
            is_later_doc, 0, string_lengths[string_ids] - self.width + 1
        )
        segment_idx = np.repeat(np.arange(len(string_ids)), window_counts)
        offsets = (
            np.arange(len(segment_idx))
            - (np.cumsum(window_counts) - window_counts)[segment_idx]
        )
        local_pos = string_starts[string_ids[segment_idx]] + offsets
        global_pos = global_starts[segment_idx] + offsets
        duplicate_starts = global_pos[is_duplicate[local_pos]]
        starts = np.append(global_starts[is_later_doc], duplicate_starts)
        lengths = string_lengths[string_ids[is_later_doc]]
        removals = [
            _pack_removed_spans(
                group_id,
                starts,
                starts + np.append(lengths, np.full(len(duplicate_starts), self.width)),
            )
        ]

        text = np.empty_like(symbols)
        needs_recheck = ~is_duplicate[local_pos] & bool(group_id % 2)
        text[positions] = merged.first
        candidates = _pack(
            group_id,
            self._receiver(
                _hash_substrings(text, local_pos[needs_recheck], self.width)
            ),
            place=global_pos[needs_recheck],
            doc_id=doc_ids[segment_idx[needs_recheck]],
            window=sliding_window_view(text, self.width)[local_pos[needs_recheck]],
        )
        return pa.concat_tables([*removals, candidates], promote_options="default")

    def settle_survivors(self, partition_id: int, batches: pa.Table) -> pa.Table:
        """Compare the remaining windows of salted groups bytewise and emit the duplicates with those already found."""
        confirmed = batches.filter(batches["window"].is_null())
        candidates = batches.filter(batches["window"].is_valid())
        windows = _unpack(candidates, "window").view(f"S{self.width}")
        order = np.argsort(windows)
        is_duplicate = _has_earlier_doc(
            _unpack(candidates, "doc_id")[order], run_start_mask(windows[order])
        )
        duplicate_starts = _unpack(candidates, "place")[order][is_duplicate]
        starts = _unpack(confirmed, "place")
        ends = np.append(
            starts + _unpack(confirmed, "length"), duplicate_starts + self.width
        )
        return _pack_removed_spans(
            partition_id, np.append(starts, duplicate_starts), ends
        )

    def cut_texts(self, shard_id: int, rows: pa.Table, batches: pa.Table) -> pa.Table:
        shard = _Shard(rows)
        starts = _unpack(batches, "place") - (shard_id << 32)
        starts, ends = _merge_intervals(starts, starts + _unpack(batches, "length"))
        row_idx = shard.row_at(starts)
        removed: list[list[tuple[int, int]]] = [[] for _ in shard.documents]
        for i, start, end in np.column_stack(
            [row_idx, starts - shard.starts[row_idx], ends - shard.starts[row_idx]]
        ).tolist():
            removed[i].append((start, end))
        return pa.table(
            {
                "doc_id": shard.ids,
                "n_bytes": np.diff(shard.starts) - 1,
                "removed": pa.array(
                    removed,
                    pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
                ),
                "kept": pa.array(
                    map(_remove_spans, shard.documents, removed), pa.binary()
                ),
            }
        )

    def _pieces(
        self, shard: _Shard, batches: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the group id, start and end of each maximal segment whose windows share a group, sorted by group."""
        if not len(batches):
            return (np.empty(0, dtype=np.int64),) * 3
        runs = _find_anchor_runs(shard, self.width)
        shared_hashes = runs.hash[
            np.searchsorted(runs.start, _unpack(batches, "start"))
        ]
        order = np.argsort(shared_hashes)
        match_idx = order[np.searchsorted(shared_hashes[order], runs.hash) % len(order)]
        is_shared = shared_hashes[match_idx] == runs.hash
        group_ids = _unpack(batches, "group")[match_idx[is_shared]]
        starts = runs.start[is_shared]
        stops = runs.stop[is_shared]
        is_start = run_start_mask(group_ids) | (starts != np.roll(stops, 1))
        order = np.argsort(group_ids[is_start], kind="stable")
        return (
            group_ids[is_start][order],
            starts[is_start][order],
            stops[np.roll(is_start, -1)][order] + self.width - 1,
        )

    def _receiver(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * self.shards >> 32).astype(np.int64)


def _find_anchor_runs(shard: _Shard, width: int) -> _AnchorRuns:
    """Find each window's anchor as a mod-minimizer (Groot Koerkamp and Pibiri, 2024).

    The anchor has `num_offsets` candidate offsets. Among twice that many, take the offset whose next eight bytes have
    the lowest hash, modulo `num_offsets`. This selects a new anchor about every `2 * num_offsets / 3` bytes.
    """
    num_offsets = (width - 7) // 2
    words = uint64_windows(shard.text)
    anchor_pos = np.full(len(shard.text), _NONE, dtype=np.int32)
    for chunk_start in range(0, len(shard.text) - width, _WINDOWS_AT_ONCE):
        count = min(_WINDOWS_AT_ONCE, len(shard.text) - width - chunk_start)
        offsets = np.arange(count + 2 * num_offsets - 1, dtype=np.int32)
        hashes = (
            words[chunk_start : chunk_start + len(offsets)] * _ODD_MULTIPLIER >> 49
        ).astype(np.int32)
        minima, covered = hashes << 16 | offsets, 1
        while covered < 2 * num_offsets:
            step = min(covered, 2 * num_offsets - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        minima &= 0xFFFF
        anchor_pos[chunk_start : chunk_start + count] = (
            chunk_start
            + minima
            - (minima - offsets[:count] >= num_offsets) * np.int32(num_offsets)
        )
    for doc_start, next_start in zip(shard.starts.tolist(), shard.starts[1:].tolist()):
        anchor_pos[max(doc_start, next_start - width) : next_start] = _NONE
    starts = np.flatnonzero(run_start_mask(anchor_pos))
    valid_idx = np.flatnonzero(anchor_pos[starts] != _NONE)
    return _AnchorRuns(
        starts[valid_idx],
        starts[valid_idx + 1],
        _hash_substrings(
            shard.text, anchor_pos[starts[valid_idx]], width - num_offsets + 1
        ),
    )


def _hash_substrings(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    words = uint64_windows(text)
    return _combine_hashes(
        *(words[starts + offset] for offset in [*range(0, length - 8, 8), length - 8])
    )


def _combine_hashes(*columns: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(columns[0]), dtype=np.uint64)
    for column in columns:
        hashes = (hashes ^ column.astype(np.uint64)) * _ODD_MULTIPLIER
        hashes ^= hashes >> 32
    return hashes


def _has_earlier_doc(doc_ids: np.ndarray, is_start: np.ndarray) -> np.ndarray:
    """Return a mask of rows whose interval contains a smaller doc id. `is_start` marks each interval's first row."""
    return (
        np.minimum.reduceat(doc_ids, np.flatnonzero(is_start))[np.cumsum(is_start) - 1]
        < doc_ids
    )


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping intervals."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_start = np.ones(len(starts), dtype=bool)
    is_start[1:] = starts[1:] > ends[:-1]
    return starts[is_start], ends[np.roll(is_start, -1)]


def _remove_spans(document: bytes, removed: list[tuple[int, int]]) -> bytes:
    bounds = [0, *(bound for span in removed for bound in span), len(document)]
    return b"".join(
        document[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )


def _pack(sender: int, receivers: np.ndarray, **fields: np.ndarray) -> pa.Table:
    """Serialize records into one row per receiver, preserving their order."""
    order = np.argsort(receivers, kind="stable")
    batch_starts = np.flatnonzero(run_start_mask(receivers[order]))
    bounds = np.append(batch_starts, len(order))
    columns = {
        name: _to_binary_array(values[order].astype(_FIELD_TYPES[name]), bounds)
        for name, values in fields.items()
    }
    return pa.table(
        {
            "sender": np.full(len(batch_starts), sender),
            "to": receivers[order[batch_starts]],
            **columns,
        }
    )


def _pack_removed_spans(sender: int, starts: np.ndarray, ends: np.ndarray) -> pa.Table:
    starts, ends = _merge_intervals(starts, ends)
    return _pack(sender, starts >> 32, place=starts, length=ends - starts)


def _to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    offsets = (bounds * values.itemsize * math.prod(values.shape[1:])).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _unpack(batches: pa.Table, field: str) -> np.ndarray:
    return np.frombuffer(
        b"".join(batches[field].to_pylist()), dtype=_FIELD_TYPES[field]
    )


def _record_counts(batches: pa.Table, field: str) -> np.ndarray:
    return (
        pc.binary_length(batches[field]).to_numpy().astype(np.int64)
        // np.dtype(_FIELD_TYPES[field]).itemsize
    )


def _record_senders(batches: pa.Table, field: str) -> np.ndarray:
    return np.repeat(batches["sender"].to_numpy(), _record_counts(batches, field))
