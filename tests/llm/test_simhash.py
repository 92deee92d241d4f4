import itertools
import random
import re

import pytest
import xxhash

from glovework.llm import queries
from glovework.llm.simhash import (
    Pigeonring,
    drop_near_duplicates,
    find_fingerprint_links,
    find_near_duplicate_groups,
)
from glovework.llm.texts import WORD_PATTERN
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, read_input, rows


def reference_fingerprint(text):
    words = re.findall(
        WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def find_pairs_within_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in itertools.combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_groups(records):
    fingerprints = [
        (doc_id, reference_fingerprint(text)) for doc_id, text, *_ in records
    ]
    distinct = {value for _, value in fingerprints}
    components = find_connected_components(
        distinct, find_pairs_within_distance(distinct, 2)
    )
    return [
        (
            doc_id,
            value,
            min(
                (
                    other_id
                    for other_id, other in fingerprints
                    if other in components[value] and other_id is not None
                ),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    ]


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def test_groups_match_brute_force_on_edge_cases(spark):
    near_duplicates = [
        (
            100 + extra_words,
            generate_prose(5, 900) + " " + generate_prose(6, extra_words),
            "a",
        )
        for extra_words in range(30)
    ]
    conflicting_columns = ("fingerprint", "component_id", "first", "row_hash")
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS + near_duplicates), *conflicting_columns
    )
    expected = [
        (doc_id, to_signed_int64(value), component_id)
        for doc_id, value, component_id in reference_groups(
            EDGE_CASE_ROWS + near_duplicates
        )
    ]
    assert_same_rows(find_near_duplicate_groups(docs), expected)


def test_query_matches_brute_force(spark, data_dir):
    expected = reference_groups(
        [(row["doc_id"], row["text"]) for row in read_input(data_dir, "documents")]
    )
    assert_same_rows(
        queries.near_duplicates(spark, data_dir),
        [
            (doc_id, f"{value:016x}", component_id)
            for doc_id, value, component_id in expected
        ],
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_every_pair_within_distance_passes_a_chain_filter(distance):
    ring = Pigeonring(distance)
    chains = [ring.chain_masks(0, start).tolist() for start in range(ring.segments)]
    for bits in itertools.combinations(range(64), distance):
        difference = sum(1 << bit for bit in bits)
        assert any(
            all(
                (difference & mask).bit_count() <= budget
                for mask, budget in zip(chain, ring.budgets)
            )
            for chain in chains
        )


@pytest.mark.parametrize(("distance", "bucket_size"), [(2, 1024), (2, 12), (3, 150)])
def test_splitting_oversized_buckets_preserves_connected_components(
    spark, distance, bucket_size
):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64), 2**64 - 1]
    fingerprints = {
        to_signed_int64(
            rng.choice(centres)
            ^ sum(1 << bit for bit in rng.sample(range(0, 64, 3), rng.randint(0, 7)))
        )
        for _ in range(900)
    }
    edges = rows(
        find_fingerprint_links(
            make_df(spark, "fingerprint long", zip(fingerprints)), distance, bucket_size
        )
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )


def test_many_exact_duplicates_form_one_component(spark):
    texts = [generate_prose(1, 30)] * 3000 + [
        generate_prose(seed, 30) for seed in range(2, 50)
    ]
    sizes = rows(
        find_near_duplicate_groups(documents(spark, texts))
        .groupBy("component_id")
        .count()
    )
    assert sizes == [(0, 3000)] + [(doc_id, 1) for doc_id in range(3000, 3048)]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "fingerprint", "row_hash"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df,
        [
            (*EDGE_CASE_ROWS[i], "mine", "mine", "mine")
            for i in (0, 3, 4, 5, 8, 9, 11, 12, 13)
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
