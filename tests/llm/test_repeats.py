import hashlib
import os
import random
import re

import numpy as np
import pytest

from glovework.llm import queries, sql
from glovework.llm.bwt import merge_bwts, build_suffix_array, build_bwts
from glovework.llm.repeats import remove_duplicate_substrings
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_same_rows, read_input, rows


def reference_remove_repeats(input_rows, width):
    """Remove duplicate substrings by brute force, mapping each `width`-byte window to the lowest doc ID containing it."""
    encoded_docs = [
        (float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text, *_ in input_rows
    ]
    min_id_by_window = {}
    for doc_id, data in sorted(encoded_docs):
        for start in range(len(data) - width + 1):
            min_id_by_window.setdefault(data[start : start + width], doc_id)
    for (original_id, *_), (doc_id, data) in zip(input_rows, encoded_docs):
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if min_id_by_window[data[start : start + width]] < doc_id:
                duplicate_mask[start : start + width] = b"\1" * width
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\1+", duplicate_mask)
        ]
        yield original_id, len(data), spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def to_uint8_array(data):
    return np.frombuffer(data, dtype=np.uint8)


@pytest.mark.parametrize(
    "data",
    [b"\0", b"banana\0", b"a" * 100 + b"\0", b"ab\0" * 40, b"\xff\x01" * 30 + b"\0"],
)
def test_suffix_array_is_sorted(data):
    assert build_suffix_array(to_uint8_array(data)).tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )


@pytest.mark.parametrize("depth", [1, 4, 12, 300])
@pytest.mark.parametrize("stride", [1, 5, 8])
def test_bwt_merge_matches_brute_force_suffix_order_and_lcp(depth, stride):
    rng = random.Random(depth)
    strings = [bytes(rng.choices(b"ab", k=rng.randint(1, 25))) for _ in range(60)]
    shard_ids = np.arange(60) // 20
    bwts, string_order = build_bwts(
        to_uint8_array(b"\0".join([*strings, b""])), shard_ids
    )
    shard_sizes = np.bincount(shard_ids, [len(text) + 1 for text in strings]).astype(
        int
    )
    merged = merge_bwts(bwts, shard_sizes, depth, stride)
    suffixes = [
        strings[string_order[string_id]][offset:][:depth]
        for string_id, offset in zip(merged.string, merged.offset)
    ]
    assert suffixes == sorted(
        text[start:][:depth] for text in strings for start in range(len(text) + 1)
    )
    lcp_lengths = [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])),
    ]
    assert merged.shares.tolist() == [
        length if length == depth else length // stride * stride
        for length in lcp_lengths
    ]


def test_edge_case_rows_match_brute_force(spark):
    passage = generate_prose(7, 40).encode()[:80].decode(errors="ignore")
    input_rows = [
        *EDGE_CASE_ROWS,
        (20, "<" + "0123456789" * 5 + ">", "a"),
        (21, "0123456789" * 5, "a"),
        (22, ("0123456789" * 5)[:49], "a"),
        (23, passage + "é and " + passage, "a"),
        (24, passage + "è", "a"),
        (25, EDGE_CASE_ROWS[12][1][-300:] + "x" * 60, "a"),
        (26, "\0" * 70, "a"),
        (27, "\0" * 50, "a"),
    ]
    docs = with_conflicting_columns(
        documents(spark, input_rows), "to", "id", "data", "kept", "removed"
    )
    assert_same_rows(
        remove_duplicate_substrings(docs), reference_remove_repeats(input_rows, 50)
    )


@pytest.mark.parametrize(
    ("width", "group_copies"), [(10, 1000), (11, 2), (24, 1), (50, 3), (50, 1000)]
)
def test_heavy_overlap_matches_brute_force_regardless_of_anchor_distribution(
    spark, width, group_copies
):
    rng = random.Random(width + group_copies)
    phrases = ["".join(rng.choices("abé", k=rng.randint(1, width))) for _ in range(7)]
    input_rows = [
        (rng.randrange(90), "".join(rng.choices(phrases, k=rng.randrange(14))), "a")
        for _ in range(150)
    ]
    result = remove_duplicate_substrings(
        documents(spark, input_rows), width, shard_bytes=2000, group_copies=group_copies
    )
    assert_same_rows(result, reference_remove_repeats(input_rows, width))


def test_query_matches_brute_force(spark, data_dir):
    reference_rows = reference_remove_repeats(
        [(row["doc_id"], row["text"]) for row in read_input(data_dir, "documents")], 50
    )
    expected = [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, spans, deduped in reference_rows
    ]
    assert_same_rows(queries.repeated_passages(spark, data_dir), expected)


def test_query_matches_reference_sql(spark, small_data_dir):
    assert_matches_sql(
        queries.repeated_passages(spark, small_data_dir),
        sql.REPEATED_PASSAGES_SQL,
        small_data_dir,
    )


def test_final_plan_scans_input_once(spark, small_data_dir, capsys):
    result = queries.repeated_passages(spark, small_data_dir)
    result.collect()
    result.explain()
    assert capsys.readouterr().out.split("Initial Plan")[0].count("FileScan") == 1


@pytest.mark.parametrize(
    "given", [[], [(1, None, "a")], [(1, generate_prose(1, 50), "a")]]
)
def test_handles_corpora_without_duplicates(spark, given):
    assert rows(remove_duplicate_substrings(documents(spark, given))) == list(
        reference_remove_repeats(given, 50)
    )
