from collections import defaultdict

import pytest

from glovework.llm import queries
from glovework.llm.sharding import assign_shards, write_shards
from glovework.llm.texts import row_hash
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_input, rows


def reference_shards(records, limit, shard_id=1, depth=0):
    """Assign (doc_id, n_bytes, hash) records to shards by recursively splitting on the next hash bit."""
    shard_bytes = sum(n_bytes for _, n_bytes, _ in records)
    if shard_bytes <= limit or len({doc_hash for *_, doc_hash in records}) == 1:
        return [
            (doc_id, shard_id, depth, len(records), shard_bytes, shard_bytes > limit)
            for doc_id, *_ in records
        ]
    buckets = defaultdict(list)
    for record in records:
        buckets[record[2] >> (63 - depth) & 1].append(record)
    return [
        row
        for bit, bucket in buckets.items()
        for row in reference_shards(bucket, limit, 2 * shard_id + bit, depth + 1)
    ]


@pytest.mark.parametrize("limit", [150, 20_000, 10**9])
def test_shard_assignment_matches_reference(spark, limit):
    input_rows = EDGE_CASE_ROWS + [
        (i, generate_prose(i % 3 and i, 5 + i % 10), "a") for i in range(100, 2000)
    ]
    docs = with_conflicting_columns(
        documents(spark, input_rows), "shard_id", "depth", "address", "n_bytes"
    )
    records = [
        (doc_id, len((text or "").encode()), doc_hash)
        for doc_id, text, doc_hash in rows(docs, "doc_id", "text", row_hash())
    ]
    shard_columns = ("shard_id", "depth", "shard_docs", "shard_bytes", "oversized")
    assert_same_rows(
        assign_shards(docs, limit).select("doc_id", *shard_columns),
        reference_shards(records, limit),
    )


def test_shard_at_exact_size_limit_is_not_split(spark):
    assert rows(assign_shards(documents(spark, ["é", "ab"]), 4), "shard_id") == [
        (1,),
        (1,),
    ]


def test_corpus_growth_moves_documents_only_to_descendant_shards(spark):
    texts = [generate_prose(seed, 20) for seed in range(900)]
    before = rows(
        assign_shards(documents(spark, texts[:800]), 8000),
        "doc_id",
        "shard_id",
        "depth",
    )
    after = rows(
        assign_shards(documents(spark, texts), 8000), "doc_id", "shard_id", "depth"
    )
    assert all(
        new_shard >> (new_depth - old_depth) == old_shard
        for (_, old_shard, old_depth), (_, new_shard, new_depth) in zip(before, after)
    )


def test_writes_each_row_once_without_python_udfs_or_cross_joins(
    spark, tmp_path, capsys
):
    written_df = write_shards(
        documents(spark, EDGE_CASE_ROWS), str(tmp_path / "shards"), 1500
    )
    assert_same_rows(written_df.select("doc_id", "text", "source"), EDGE_CASE_ROWS)
    assert (
        len(list(tmp_path.glob("shards/*/*.parquet")))
        == written_df.select("shard_id").distinct().count()
        > 3
    )
    assign_shards(documents(spark, EDGE_CASE_ROWS)).explain()
    plan = capsys.readouterr().out
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "NestedLoop", "Cartesian")
    )


def test_query_lists_every_document(spark, data_dir):
    expected = [
        (row["doc_id"], len((row["text"] or "").encode()))
        for row in read_input(data_dir, "documents")
    ]
    assert_same_rows(
        queries.document_shards(spark, data_dir).select("doc_id", "n_bytes"), expected
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert write_shards(documents(spark, []), str(tmp_path / "shards")).isEmpty()
