"""Build multi-string Burrows-Wheeler transforms (BWTs) and merge them by interleave refinement.

See Holt and McMillan, "Merging of multi-string BWTs with applications" (2014), and, for longest common prefixes (LCPs),
Egidi and Manzini, "Lightweight BWT and LCP merging via the Gap algorithm" (2017).

Strings are arrays of the symbols 1 to 255, each terminated by `END_MARKER`. A *row* is a suffix in sorted order, and a
BWT stores the symbol preceding each row's suffix.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

END_MARKER = 0


class MergedBwt(NamedTuple):
    """Each merged row's `string` id, `offset` in that string, `first` symbol and LCP with the previous row (`shares`).

    String ids follow the order of the input BWTs, then sorted order within each BWT.
    """

    string: np.ndarray
    offset: np.ndarray
    first: np.ndarray
    shares: np.ndarray


def uint64_windows(text: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return a sliding-window view that reads each complete eight-symbol window as one uint64."""
    return np.ndarray(
        max(len(text) - 7, 0), dtype=f"{byte_order}u8", buffer=text, strides=(1,)
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), dtype=bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied."""
    size, depth = len(text), 5
    suffix_array = np.arange(size)
    tied = np.arange(size)
    rank = np.zeros(size + 1, dtype=np.uint64)
    keys = uint64_windows(np.pad(text, (0, 7)), ">") >> 8 * (8 - depth)
    while len(tied):
        suffix_array[tied] = suffixes = suffix_array[
            tied[_stable_sort_with_indices(keys)]
        ]
        is_run_start = run_start_mask(keys)
        rank[suffixes] = np.maximum.accumulate(tied * is_run_start) + 1
        still_tied = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = rank[suffixes] << size.bit_length() | rank.take(
            suffixes + depth, mode="clip"
        )
        depth = 2 * depth
    return suffix_array


def build_bwts(
    text: np.ndarray, string_set_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build BWTs for several sets of non-empty strings with one suffix sort; `text` holds the concatenated sets.

    Returns the concatenated BWTs and the input string indices in the order the BWTs number them.
    """
    string_ids = np.cumsum(text == END_MARKER) - (text == END_MARKER)
    dense_set_ids = np.cumsum(run_start_mask(string_set_ids))
    suffix_array = build_suffix_array(text)
    suffix_array = suffix_array[
        np.argsort(
            _downcast_keys(dense_set_ids)[string_ids[suffix_array]], kind="stable"
        )
    ]
    bwt = text[suffix_array - 1]
    return bwt, string_ids[suffix_array[bwt == END_MARKER]]


def merge_bwts(
    symbols: np.ndarray, sizes: np.ndarray, depth: int, stride: int = 5
) -> MergedBwt:
    """Merge BWTs of the given `sizes` until their rows are sorted by their first `depth` symbols.

    The interleave starts as the concatenation of the BWTs. Each pass uses the LF mapping to extend every row backward
    by `stride` (at most 8) symbols within its own BWT, then stable-sorts on those symbols, growing the sorted prefix by
    the same amount. Suffixes are never compared or read. The LCP of two adjacent rows is the total number of symbols
    from the passes that left them in the same block, so LCPs below `depth` are rounded down to a multiple of `stride`.
    """
    size = len(symbols)
    lf_mapping = np.empty(size, dtype=np.intp)
    bwt_symbol_keys = _downcast_keys(
        np.repeat(np.arange(len(sizes)) << 8, sizes) | symbols
    )
    lf_mapping[np.argsort(bwt_symbol_keys, kind="stable")] = np.arange(size)
    steps = [
        min(stride, depth - sorted_depth) for sorted_depth in range(0, depth, stride)
    ]
    extensions = {
        step: _extend_backward(symbols, lf_mapping, step) for step in set(steps)
    }

    interleave, block_ids = np.arange(size), np.zeros(size, dtype=np.int32)
    lcp = np.zeros(size, dtype=np.min_scalar_type(depth))
    for step in steps:
        prefix_keys, target_rows = extensions[step]
        keys = prefix_keys.take(interleave)
        sort_order = _stable_sort_with_indices(keys)
        interleave = target_rows.take(interleave.take(sort_order))
        is_block_start = run_start_mask(keys) | run_start_mask(
            block_ids.take(sort_order)
        )
        block_ids = np.cumsum(is_block_start, dtype=np.int32)
        lcp += ~is_block_start * lcp.dtype.type(step)
    string_ids, offsets = (
        column.take(interleave) for column in _locate_rows(symbols, lf_mapping)
    )
    lcp = np.minimum(lcp, (np.bincount(string_ids) - 1).take(string_ids) - offsets)
    lcp = np.where(lcp == depth, depth, lcp // stride * stride)
    first_symbols = np.repeat(
        np.arange(256, dtype=np.uint8), np.bincount(symbols, minlength=256)
    )
    return MergedBwt(string_ids, offsets, first_symbols, lcp)


def _stable_sort_with_indices(keys: np.ndarray) -> np.ndarray:
    """Stable-sort uint64 `keys` in place and return their original indices.

    When a key and its index fit in 64 bits, sorting them as one packed integer is three times as fast as `argsort`.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 64:
        order = np.argsort(keys, kind="stable")
        keys[:] = keys[order]
        return order
    order = np.arange(len(keys), dtype=np.uint64)
    keys <<= index_bits
    keys |= order
    keys.sort()
    np.bitwise_and(keys, (1 << index_bits) - 1, out=order)
    keys >>= index_bits
    return order.view(np.intp)


def _extend_backward(
    symbols: np.ndarray, lf_mapping: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's `count` preceding symbols packed into one integer, and the row that starts with them."""
    prefix_keys = symbols.astype(np.uint64)
    target_rows = lf_mapping
    for byte_index in range(1, count):
        prefix_keys |= symbols.take(target_rows).astype(np.uint64) << 8 * byte_index
        target_rows = lf_mapping.take(target_rows)
    return prefix_keys, target_rows


def _locate_rows(
    symbols: np.ndarray, lf_mapping: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's string id and offset, using pointer jumping to reach the start of the string."""
    is_start = symbols == END_MARKER
    target_rows = np.where(is_start, np.arange(len(symbols)), lf_mapping)
    offsets = (~is_start).astype(np.int32)
    while (jump_lengths := offsets.take(target_rows)).any():
        offsets += jump_lengths
        target_rows = target_rows.take(target_rows)
    return (np.cumsum(is_start) - 1)[target_rows], offsets


def _downcast_keys(values: np.ndarray) -> np.ndarray:
    """Downcast to the smallest dtype that fits, since NumPy radix-sorts keys of up to 16 bits in linear time."""
    return values.astype(np.min_scalar_type(values.max()))
